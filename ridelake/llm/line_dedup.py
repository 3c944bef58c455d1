"""Repeated lines across documents, exact or within a few edits.

Two lines of almost equal length within k edits agree in at least one of k+1
segments of the shorter one.  Every line is listed under its segments and
looked up under the substrings where a segment of a partner could lie, so only
lines that share one are compared, by a bit-parallel edit distance that keeps
to the band of k around the diagonal.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from xxhash import xxh3_64_intdigest

from ridelake.llm.tables import read_documents, stored
from ridelake.operators.components import connected_components

#: Shorter lines carry too little to be called copies of each other.
SHORTEST = 20
#: One edit for so many characters, up to the most.
CHARS_PER_EDIT = 40
MOST_EDITS = 2
#: A document is a copy if lines first seen in one other make up this share of the longer of both.  Then at least
#: 0.9 / (2 - 0.9), or 82%, of the text of both is common, which near-duplicate detection at 80% finds.
COPY_SHARE = 0.9

_BLOCK = 64
_GROUP_ROWS = 5000
_SLICE_ROWS = 500
_SLICE_BYTES = 2_000_000


def allowed_edits(length: int) -> int:
    return min(MOST_EDITS, length // CHARS_PER_EDIT)


def segments(length: int, edits: int) -> list[tuple[int, int]]:
    """Start and size of the ``edits`` + 1 segments of a line, as even as possible."""
    count = edits + 1
    small, larger = divmod(length, count)
    found, start = [], 0
    for i in range(count):
        size = small + (i >= count - larger)
        found.append((start, size))
        start += size
    return found


def segment_keys(line: str) -> set[int]:
    """Keys of the line's own segments and of all places where those of a shorter partner could be."""
    n = len(line)
    keys = set()
    for length in range(n - MOST_EDITS, n + 1):
        edits, longer = allowed_edits(length), n - length
        if not edits or longer > edits:
            continue
        for i, (start, size) in enumerate(segments(length, edits)):
            # i edits at most lie before a segment, or the rest behind it; otherwise another segment agrees
            low = max(start - i, start + longer - (edits - i), 0)
            high = min(start + i, start + longer + (edits - i), n - size)
            for at in range(low, high + 1):
                keys.add(xxh3_64_intdigest(line[at : at + size], seed=length * (MOST_EDITS + 1) + i))
    return keys


def within_edits(a: str, b: str, most: int) -> bool:
    """True if at most ``most`` insertions, deletions and replacements turn ``a`` into ``b``."""
    if abs(len(a) - len(b)) > most:
        return False
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    a, b = a[start:], b[start:]
    end = next((i for i, (x, y) in enumerate(zip(reversed(a), reversed(b))) if x != y), min(len(a), len(b)))
    a, b = a[: len(a) - end], b[: len(b) - end]
    places: dict[str, int] = {}
    for i, c in enumerate(a):
        places[c] = places.get(c, 0) | 1 << i
    band = (1 << 2 * most + 1) - 1
    # bit j - i + most of row d: the first j characters of a match the first i of b with d edits
    rows = [((1 << d + 1) - 1) << most & band for d in range(most + 1)]
    for i, c in enumerate(b):
        same = places.get(c, 0) << most >> i & band
        before = rows
        rows = [before[0] & same]
        for d in range(1, most + 1):
            rows.append((before[d] & same | before[d - 1] | before[d - 1] >> 1 | rows[-1] << 1) & band)
        if not rows[-1]:
            return False
    return bool(rows[-1] >> len(a) - len(b) + most & 1)


def _name(line: str) -> bytes:
    return hashlib.blake2b(line.encode(), digest_size=16).digest()


def _slices(batches: Iterator[pa.RecordBatch], text: int = 0) -> Iterator[pa.RecordBatch]:
    """Some hundred documents or a few megabytes at a time, whose lines and keys then fit in little memory."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy()
        part = np.maximum.accumulate(np.cumsum(sizes) // _SLICE_BYTES + np.arange(len(batch)) // _SLICE_ROWS)
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(batch)]
        for first, last in zip(cuts[:-1], cuts[1:], strict=True):
            yield batch.slice(first, last - first)


_LINES = pa.list_(pa.struct([("line", pa.int32()), ("name", pa.binary()), ("chars", pa.int32())]))


def _line_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _slices(batches, 1):
        counts, chars, found = [], [], []
        for value in batch.column(1):
            lines = (value.as_py() or "").split("\n")
            counts.append(len(lines))
            chars.append(sum(map(len, lines)))
            found.append([(i, _name(x), len(x)) for i, x in enumerate(lines) if len(x) >= SHORTEST])
        columns = [batch.column(0), batch.column(2), pa.array(counts, pa.int64()), pa.array(chars, pa.int64()), pa.array(found, _LINES)]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "mark", "n_lines", "n_chars", "lines"])


def _key_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _slices(batches):
        keys: list[int] = []
        names: list[int] = []
        for value in batch.column(0):
            for line in {x for x in (value.as_py() or "").split("\n") if len(x) >= CHARS_PER_EDIT}:
                own = segment_keys(line)
                keys += own
                names += [int.from_bytes(_name(line)[:8], "little")] * len(own)
        columns = [pa.array(np.array(c, np.uint64).view(np.int64)) for c in (keys, names)]
        yield pa.RecordBatch.from_arrays(columns, ["key", "mark"])


def _text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _slices(batches):
        lines = list({x for value in batch.column(0) for x in (value.as_py() or "").split("\n") if len(x) >= CHARS_PER_EDIT})
        names = [_name(x) for x in lines]
        marks = np.array([int.from_bytes(n[:8], "little") for n in names], np.uint64).view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(marks), pa.array(names, pa.binary()), pa.array(lines, pa.string())], ["mark", "name", "line"])


def _compared(table: pa.Table) -> pa.Table:
    """Links between the lines of each pair of blocks; no more than join them up."""
    order = sorted(zip(*(table.column(c).to_pylist() for c in ("key", "one", "two", "block", "name", "line")), strict=True))
    links = []
    first = 0
    for last in range(1, len(order) + 1):
        if last < len(order) and order[last][:3] == order[first][:3]:
            continue
        rows = order[first:last]
        crossing = rows[0][1] != rows[0][2]
        counts = np.array([np.bincount(np.frombuffer(r[5].encode(), np.uint8), minlength=256) for r in rows], np.int32)
        joined = list(range(len(rows)))
        for i, (_, _, _, block, name, line) in enumerate(rows):
            # an edit changes at most four bytes on each side
            near = np.abs(counts[i + 1 :] - counts[i]).sum(axis=1) <= 8 * MOST_EDITS
            for j in (np.flatnonzero(near) + i + 1).tolist():
                other = rows[j]
                if joined[i] == joined[j] or crossing and block == other[3]:
                    continue
                if within_edits(line, other[5], allowed_edits(min(len(line), len(other[5])))):
                    links.append((name, other[4]))
                    joined = [joined[i] if x == joined[j] else x for x in joined]
        first = last
    return pa.table({"a": pa.array([x for x, _ in links], pa.binary()), "b": pa.array([y for _, y in links], pa.binary())})


def line_links(docs: DataFrame) -> DataFrame:
    """Pairs of names of different lines within the allowed edits, enough to connect all that are."""
    texts = docs.select(F.col("text").cast("string").alias("text"))
    # keys are dear to make, so they are made once; a key's different lines are few even if one of them is everywhere
    keyed = texts.mapInArrow(_key_batches, "key long, mark long").distinct()
    of_key = Window.partitionBy("key")
    shared = keyed.select("*", F.min("mark").over(of_key).alias("low"), F.max("mark").over(of_key).alias("high")).filter("low != high")
    members = stored(shared.select("key", "mark"), "line-members")

    # the hints keep one plan at every size: what is looked up grows with the corpus
    wanted = stored(members.select("mark").distinct(), "line-wanted")
    lines = texts.mapInArrow(_text_batches, "mark long, name binary, line string").join(wanted.hint("merge"), "mark", "left_semi")
    lines = stored(lines.dropDuplicates(["name"]), "line-texts")

    blocks = members.groupBy("key").agg(F.ceil(F.count(F.lit(1)) / _BLOCK).alias("blocks"))
    rows = members.join(blocks, "key").withColumn("block", F.pmod(F.xxhash64("mark"), F.col("blocks")))
    rows = rows.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
    rows = rows.select("key", "mark", "block", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"))
    groups = members.count() // _GROUP_ROWS + 1
    dealt = rows.join(lines, "mark").groupBy(F.pmod(F.xxhash64("key", "one", "two"), F.lit(groups)).alias("group"))
    return dealt.applyInArrow(_compared, "a binary, b binary")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, mark (a hash of the text), n_lines, n_repeated, n_removed and ``removed``, the removed lines' numbers.

    Lines are of one class if they are equal or connected by links.  The first
    of a class stays, by doc_id and then position; the others repeat it.  They
    are removed, except from a copy of one other document: that loses only what
    repeats within itself, as it is for document deduplication to judge and
    would be left in shreds here.  A missing text has one empty line.  NULL
    doc_ids come first.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, mark long, n_lines long, n_chars long, lines array<struct<line int, name binary, chars int>>"
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"), F.xxhash64("text").alias("mark"))
    rows = stored(texts.mapInArrow(_line_batches, schema).withColumn("row", F.monotonically_increasing_id()), "line-names")
    classes = stored(connected_components(stored(line_links(docs), "line-links")), "line-classes")

    lines = rows.select("doc_id", "row", F.inline("lines"))
    lines = lines.join(classes, lines["name"] == classes["node"], "left")
    lines = lines.select("row", "line", "chars", F.coalesce("component", "name").alias("class"), F.struct("doc_id", "row", "line").alias("place"))
    first = lines.groupBy("class").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    again = lines.join(first, "class").filter("place != first").select("row", "line", "chars", "class", F.col("first.row").alias("origin"))
    # dealt by row once, for all three groupings
    again = again.repartition("row").groupBy("row", "origin", "class").agg(
        F.sum("chars").alias("chars"), F.array_sort(F.collect_list("line")).alias("again")
    )
    within = F.when(F.col("origin") == F.col("row"), F.col("again")).otherwise(F.slice("again", 2, F.size("again")))
    again = again.withColumn("within", within).groupBy("row", "origin").agg(
        F.sum("chars").alias("chars"), *[F.flatten(F.collect_list(c)).alias(c) for c in ("again", "within")]
    )
    other = F.when(F.col("origin") != F.col("row"), F.struct("chars", "origin"))
    again = again.groupBy("row").agg(
        F.max(other).alias("most"), *[F.array_sort(F.flatten(F.collect_list(c))).alias(c) for c in ("again", "within")]
    )
    found = rows.drop("lines").join(again, "row", "left")
    lengths = rows.select(F.col("row").alias("origin"), F.col("n_chars").alias("origin_chars"))
    found = found.join(lengths, F.col("most.origin") == lengths["origin"], "left")
    copy = F.col("most.chars") >= F.greatest("n_chars", "origin_chars") * COPY_SHARE
    removed = F.coalesce(F.when(copy, F.col("within")).otherwise(F.col("again")), F.array().cast("array<int>"))
    return found.select(
        "doc_id", "mark", "n_lines", F.coalesce(F.size("again"), F.lit(0)).cast("long").alias("n_repeated"),
        F.size(removed).cast("long").alias("n_removed"), removed.alias("removed"),
    )


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The repeated lines of all documents."""
    return repeated_lines(read_documents(spark, folder)).drop("mark")


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated lines taken out of their texts; all rows and columns stay.

    Rows that repeat both doc_id and text are one document and keep the lines of the first.
    """
    found = repeated_lines(docs).groupBy(F.col("doc_id").alias("_id"), F.col("mark").alias("_mark"))
    found = found.agg(F.min_by("removed", "n_removed").alias("_removed")).filter(F.size("_removed") > 0)
    same = docs["doc_id"].eqNullSafe(found["_id"]) & (F.xxhash64(docs["text"]) == found["_mark"])
    joined = docs.join(found, same, "left")
    kept = F.filter(F.split(docs["text"], "\n", -1), lambda x, i: ~F.array_contains(found["_removed"], i))
    text = F.when(found["_removed"].isNull(), docs["text"]).otherwise(F.array_join(kept, "\n"))
    return joined.select(*[text.alias(c) if c == "text" else docs[c] for c in docs.columns])
