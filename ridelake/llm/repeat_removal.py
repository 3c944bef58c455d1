"""Removing passages that repeat anywhere in the corpus, by suffix arrays.

A byte goes if it lies in a 100-byte string that also starts earlier.  Texts
are not compared with each other.  Each is reduced to anchors: short strings
picked by their content so that every 100-byte string holds one, the same one
wherever it occurs.  An anchor seen again in the same surroundings settles
everything around it.  Where an anchor recurs in other surroundings, these go
to a shard, whose suffix array finds the strings they share.  Equal strings
share an anchor, and most anchors lie in one shard.  Around a very frequent one,
longer strings take its place, so that only surroundings that share most of a
repeated string meet.  Where even such a string is very frequent, its
surroundings are divided over several shards; these are merged by a binary
search for each shard's strings among those of the others.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ridelake.llm.tables import read_documents, stored

#: Length of the strings that count as repeated, and of anchors, in bytes.
REPEAT = 100
ANCHOR = 32
#: Bytes on either side of an anchor that a repeated string around it can reach.
REACH = REPEAT - ANCHOR
#: Repeated strings around a very frequent anchor are told apart by where they start, in steps of so many bytes.
STEP = 17
#: Surroundings sorted together, about; an anchor with more gives way to longer ones, and these are divided over shards.
SHARD_ROWS = 10_000
#: Strings of divided anchors that are merged together, about.
MERGED_ROWS = 1_000_000

_CHUNK_BYTES = 1_000_000
_RANDOM = np.random.default_rng(7)
_BYTE = _RANDOM.integers(1, 2**63, 256).astype(np.uint64)
_BASE = int(_RANDOM.integers(1, 2**62)) * 2 + 1


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    both = np.ones((2, size), np.uint64)
    both[0, 1:], both[1, 1:] = _BASE, pow(_BASE, -1, 2**64)
    return tuple(np.cumprod(both, axis=1))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _sliding(x: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` consecutive values."""
    span = 1
    while span * 2 <= width:
        x = pick(x[:-span], x[span:])
        span *= 2
    rest = width - span
    return pick(x[:-rest], x[rest:]) if rest else x


def _running_values(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums whose differences, times the second array at the start, give the value of any string of ``data``."""
    power, inverse = _powers(1 << int(max(len(data), _CHUNK_BYTES) * 1.1).bit_length())
    return np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTE[data] * power[: len(data)]))), inverse


def find_anchors(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text index, position, value and value of the surroundings of every anchor.

    An anchor is the string of lowest value among those of its length in some
    100-byte string.
    """
    sizes = np.array([len(t) for t in texts], np.int64)
    data = np.frombuffer(b"".join(texts), np.uint8)
    total = len(data)
    if total < REPEAT:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.uint64, np.uint64))
    sums, inverse = _running_values(data)
    value = _mixed((sums[ANCHOR:] - sums[:-ANCHOR]) * inverse[: total - ANCHOR + 1])
    lowest = _sliding(value, REACH + 1, np.minimum)
    edge = np.zeros(REACH, np.uint64)
    chosen = np.flatnonzero(_sliding(np.concatenate((edge, lowest, edge)), REACH + 1, np.maximum) == value)
    ends = np.cumsum(sizes)
    text = np.searchsorted(ends, chosen, side="right")
    at = chosen - (ends - sizes)[text]
    before, after = np.minimum(at, REACH), np.minimum(sizes[text] - at, REPEAT)
    usable = before + after >= REPEAT
    text, at, chosen, before, after = (x[usable] for x in (text, at, chosen, before, after))
    low = chosen - before
    around = (sums[chosen + after] - sums[low]) * inverse[low]
    return text, at, value[chosen], _mixed(around + (before * (REPEAT + 1) + after).astype(np.uint64))


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[bytes]]]:
    """doc_id and texts of a few megabytes at a time; one longer text comes alone."""
    for batch in batches:
        held: list[bytes] = []
        size = first = 0
        for i, value in enumerate(batch.column(1)):
            held.append((value.as_py() or "").encode())
            size += len(held[-1])
            if size >= _CHUNK_BYTES or i == len(batch) - 1:
                yield batch.column(0).slice(first, len(held)), held
                held, size, first = [], 0, i + 1


def _anchor_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, texts in _chunks(batches):
        # a string across two texts may pick further anchors, which do no harm
        text, at, value, around = find_anchors(texts)
        columns = [ids.take(pa.array(text)), pa.array(at), pa.array(value.view(np.int64)), pa.array(around.view(np.int64))]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "at", "anchor", "around"])


def _cut_surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc, text, wanted in zip(*(batch.column(i) for i in range(3)), strict=True):
            data = text.as_py().encode()
            for w in wanted.as_py():
                start = max(0, w["at"] - REACH)
                rows.append((doc.as_py(), w["anchor"], w["at"], start, data[start : w["at"] + REPEAT]))
        columns = zip(*rows, strict=True) if rows else [[]] * 5
        kinds = (batch.schema.field(0).type, pa.int64(), pa.int64(), pa.int64(), pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], ["doc_id", "anchor", "at", "start", "data"])


def _eights(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every position as one number that sorts like them; zeros follow the end."""
    key = np.zeros(len(data), np.uint64)
    for j in range(8):
        key[: len(data) - j] |= data[j:].astype(np.uint64) << np.uint64(56 - 8 * j)
    return key


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes of ``data``, sorted by their first ``depth`` bytes or more.

    Larsson and Sadakane's refinement: suffixes sorted by h bytes are sorted
    by 2h through the ranks h further on, and only groups that are still tied
    are sorted again.
    """
    n = len(data)
    key = _eights(data)
    order = np.argsort(key, kind="stable")
    key = key[order]
    new = np.concatenate(([True], key[1:] != key[:-1]))
    # a group's rank is the place of its first member, so ranks of finished suffixes never change
    group = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    rank = np.empty(n + 1, np.int64)
    rank[n], rank[order] = -1, group
    where, length = np.arange(n), 8
    while True:
        tied = np.flatnonzero(~(new & np.append(new[1:], True)))
        where, group = where[tied], group[tied]
        if length >= depth or not len(where):
            return order
        members = order[where]
        further = rank[np.minimum(members + length, n)]
        again = np.argsort(group * (n + 1) + further + 1, kind="stable")
        members, further = members[again], further[again]
        new = np.concatenate(([True], (group[1:] != group[:-1]) | (further[1:] != further[:-1])))
        group = np.maximum.accumulate(np.where(new, where, 0))
        order[where], rank[members] = members, group
        length *= 2


def common_prefixes(data: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """Bytes that each suffix shares with the one before it in ``order``, up to ``most``."""
    key = _eights(data)
    shared = np.zeros(len(order), np.int64)
    live = np.arange(1, len(order))
    for step in range(0, most, 8):
        a, b = order[live] + step, order[live - 1] + step
        inside = np.maximum(a, b) < len(data)
        live, a, b = live[inside], a[inside], b[inside]
        differ = key[a] ^ key[b]
        equal = differ == 0
        ends, differ = live[~equal], differ[~equal]
        shared[ends] = step + sum((differ >> np.uint64(56 - 8 * j) == 0).astype(np.int8) for j in range(7))
        live = live[equal]
        shared[live] = step + 8
    shared[1:] = np.minimum(shared[1:], len(data) - np.maximum(order[1:], order[:-1]))
    return np.minimum(shared, most)


def _spans(ids: pa.Array, row: np.ndarray, low: np.ndarray, high: np.ndarray, string: np.ndarray | None = None) -> pa.Table:
    strings = pa.nulls(len(row), pa.int64()) if string is None else pa.array(string.view(np.int64))
    return pa.table({"doc_id": ids.take(pa.array(row)), "low": pa.array(low), "high": pa.array(high), "string": strings})


def _repeats_in_shard(table: pa.Table) -> pa.Table:
    """doc_id, low and high of every string in a shard that also starts earlier there.

    The first place of each string around a divided anchor follows, with the
    string's value, as other shards may hold an earlier one.
    """
    table = table.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    parts = [b.as_py() for b in table.column("data")]
    sizes = np.array([len(b) for b in parts], np.int64)
    data = np.frombuffer(b"".join(parts), np.uint8)
    begins = np.cumsum(sizes) - sizes
    order = suffix_array(data, REPEAT)
    row = np.searchsorted(begins, order, side="right") - 1
    inside = order + REPEAT <= (begins + sizes)[row]  # strings inside one text
    order, row = order[inside], row[inside]
    same = common_prefixes(data, order, REPEAT) >= REPEAT
    divided = table.column("divided").to_numpy()
    # a string that is there once matters only to other shards
    wanted = same | np.append(same[1:], False)[: len(same)] | divided[row]
    order, row, group = order[wanted], row[wanted], np.cumsum(~same)[wanted]
    ids = table.column("doc_id").combine_chunks()
    document = ids.dictionary_encode().indices.to_numpy(zero_copy_only=False)  # in ascending order, as the rows are
    start = table.column("start").to_numpy()[row] + order - begins[row]
    first = np.lexsort((start, document[row], group))
    row, start, group, order = row[first], start[first], group[first], order[first]
    new = np.concatenate(([True], group[1:] != group[:-1]))[: len(group)]
    lead = np.maximum.accumulate(np.where(new, np.arange(len(group)), 0))
    later = (document[row] != document[row[lead]]) | (start != start[lead])
    open_leads = np.unique(lead[divided[row]])
    found = []
    if len(open_leads):
        sums, inverse = _running_values(data)
        at = order[open_leads]
        value = _mixed((sums[at + REPEAT] - sums[at]) * inverse[at])
        found.append(_spans(ids, row[open_leads], start[open_leads], start[open_leads] + REPEAT, value))
    row, start = row[later], start[later]
    by_place = np.lexsort((start, document[row]))
    row, start = row[by_place], start[by_place]
    joins = (document[row][1:] == document[row][:-1]) & (start[1:] <= start[:-1] + REPEAT)
    low = np.flatnonzero(np.concatenate(([True], ~joins))[: len(row)])
    high = np.append(low[1:], len(row))[: len(low)] - 1
    return pa.concat_tables([_spans(ids, row[low], start[low], start[high] + REPEAT), *found])


def _repeats_between_shards(table: pa.Table) -> pa.Table:
    """doc_id, low and high of the strings that start earlier in another shard."""
    table = table.sort_by([("doc_id", "ascending"), ("low", "ascending")])
    string, low = table.column("string").to_numpy(), table.column("low").to_numpy()
    document = table.column("doc_id").combine_chunks().dictionary_encode().indices.to_numpy(zero_copy_only=False)
    strings, first = np.unique(string, return_index=True)
    earliest = first[np.searchsorted(strings, string)]
    # two shards may name the same place, by different anchors
    later = (document != document[earliest]) | (low != low[earliest])
    return table.select(["doc_id", "low", "high"]).filter(pa.array(later))


def _around_longer_anchors(parts: DataFrame) -> DataFrame:
    """The surroundings cut into pieces around longer anchors, which equal strings share as well.

    A repeated string starts up to ``REACH`` bytes before its anchor.  Those
    that start within the same ``STEP`` bytes share all but that many, which
    are their longer anchor.
    """
    pieces = []
    for before in range(0, REACH, STEP):
        low = (F.col("at") - F.col("start")).cast("int") - before
        core = F.substring("data", low + 1, F.lit(REPEAT - STEP))
        first = F.greatest(low - STEP, F.lit(0))
        data = F.substring("data", first + 1, low + REPEAT - first)
        piece = F.struct(F.xxhash64(F.lit(before), core).alias("anchor"), (F.col("start") + first).alias("start"), data.alias("data"))
        pieces.append(F.when((low >= 0) & (F.length(data) >= REPEAT), piece))
    return parts.select("doc_id", F.explode(F.array_compact(F.array(*pieces))).alias("piece")).select("doc_id", "piece.*")


def dealt_to_shards(parts: DataFrame, shard_rows: int) -> DataFrame:
    """doc_id, start, data, shard and ``divided``: whether other shards hold surroundings of the same anchor."""
    shards = parts.count() // shard_rows + 1
    # at most one anchor in ``shard_rows`` rows is this frequent
    frequent = stored(parts.groupBy("anchor").count().filter(F.col("count") > shard_rows).select("anchor"), "repeat-frequent")
    pieces = _around_longer_anchors(parts.join(frequent, "anchor", "left_semi"))
    # a longer anchor seen once has no repeated string around it
    again = pieces.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    again = again.select("anchor", F.ceil(F.col("n") / shard_rows).alias("slices"))
    usual = parts.join(frequent, "anchor", "left_anti").select("anchor", "doc_id", "start", "data", F.lit(1).cast("long").alias("slices"))
    dealt = usual.unionByName(pieces.join(again, "anchor"))
    part = F.pmod(F.xxhash64("doc_id", "start"), "slices")
    return dealt.select(
        "doc_id", "start", "data", (F.col("slices") > 1).alias("divided"), F.pmod(F.xxhash64("anchor", part), F.lit(shards)).alias("shard")
    )


def repeated_spans(docs: DataFrame, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """doc_id, low and high of spans that cover exactly the bytes of repeated strings; spans may overlap.

    Suffix arrays are built over about ``shard_rows`` surroundings each.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).filter("doc_id is not null")
    anchors = texts.mapInArrow(_anchor_batches, f"doc_id {kind}, at long, anchor long, around long")
    anchors = anchors.select("doc_id", F.col("at").cast("int").alias("at"), "anchor", "around")
    ordered = Window.partitionBy("anchor").orderBy("around", "doc_id", "at")
    everywhere = Window.partitionBy("anchor")
    seen = anchors.select(
        "*", F.lag("around").over(ordered).eqNullSafe(F.col("around")).alias("again"),
        (F.min("around").over(everywhere) != F.max("around").over(everywhere)).alias("varied"),
    ).filter("again or varied")
    seen = stored(seen.select("doc_id", "at", "anchor", "again"), "repeat-anchors")

    wanted = seen.filter("not again").groupBy("doc_id").agg(F.collect_set(F.struct("at", "anchor")).alias("wanted"))
    parts = texts.join(wanted, "doc_id").select("doc_id", "text", "wanted")
    parts = stored(parts.mapInArrow(_cut_surroundings, f"doc_id {kind}, anchor long, at long, start long, data binary"), "repeat-parts")
    by_array = dealt_to_shards(parts, shard_rows).groupBy("shard").applyInArrow(_repeats_in_shard, f"doc_id {kind}, low long, high long, string long")
    by_array = stored(by_array, "repeat-arrays")
    strings = by_array.filter("string is not null")
    ranges = strings.count() // MERGED_ROWS + 1
    merged = strings.groupBy(F.pmod("string", F.lit(ranges)).alias("range")).applyInArrow(
        _repeats_between_shards, f"doc_id {kind}, low long, high long"
    )
    # the end is cut to the text where it is removed
    settled = seen.filter("again").select(
        "doc_id", F.greatest(F.col("at") - REACH, F.lit(0)).cast("long").alias("low"), (F.col("at") + REPEAT).cast("long").alias("high")
    )
    return settled.unionByName(by_array.filter("string is null").drop("string")).unionByName(merged)


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for text, spans in zip(batch.column(1), batch.column(2), strict=True):
            data = (text.as_py() or "").encode()
            kept, at, removed, runs = [], 0, 0, 0
            for span in sorted((s["low"], min(s["high"], len(data))) for s in spans.as_py() or ()):
                low, high = max(span[0], at), span[1]
                if high <= low:
                    continue
                runs += low > at or not runs
                kept.append(data[at:low])
                removed += high - low
                at = high
            kept.append(data[at:])
            found.append((len(data), removed, runs, b"".join(kept)))
        columns = [pa.array(c, t) for c, t in zip(zip(*found, strict=True), (pa.int64(),) * 3 + (pa.binary(),), strict=True)] if found else [pa.array([], t) for t in (pa.int64(),) * 3 + (pa.binary(),)]
        yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def without_repeats(docs: DataFrame, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Per row of ``docs``: doc_id, n_bytes, n_removed, n_spans and ``kept``, the bytes that remain.

    Strings are judged on the texts as given, over all documents, and the
    earliest stays: that of the smallest doc_id and then the earliest start.
    A missing text is empty.  A row without doc_id has no place in that order
    and stays whole.  Rows that share a doc_id count as one document.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    spans = repeated_spans(docs, shard_rows).groupBy("doc_id").agg(F.collect_set(F.struct("low", "high")).alias("spans"))
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(spans, "doc_id", "left")
    return rows.mapInArrow(_remove, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of all documents without repeated passages, as counts and a hash."""
    return without_repeats(read_documents(spark, folder)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
