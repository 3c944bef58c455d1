"""Near-duplicate documents by MinHash with tensored banding.

Table keys are made by combining every key of one small collection of hashes
with every key of another: for links at 85%, 12 short keys from 36 hashes fill
36 tables, which would take 216 hashes one by one.  Documents that meet in a table are only
candidates; a link is made when their full sets of word shingles agree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ridelake.llm.tables import read_documents, stored
from ridelake.operators.components import connected_components

SHINGLE_WORDS = 5
#: Links need 100 * intersection >= percent * union; this is the percent unless another is given.
LEAST_PERCENT = 85
#: Hashes joined in each key of the two collections, and the share of pairs at exactly the percent that may meet in no table.
KEY_HASHES = 3
MISSED = 0.007

_CHUNK_BYTES = 4_000_000
_SETS_AT_ONCE = 200
#: In buckets of up to so many members, comparing all with two of them compares every pair.
_COVERED = 3
_SPACES = np.isin(np.arange(256), list(b" \t\n\r\x0b\x0c"))
_RANDOM = np.random.default_rng(5)


def _odd(n: int) -> np.ndarray:
    return _RANDOM.integers(1, 2**63, n).astype(np.uint64) * np.uint64(2) + np.uint64(1)


_BYTE, _BASE = _odd(256), int(_odd(1)[0])
_PLACE = _odd(SHINGLE_WORDS)
_JOIN = _odd(KEY_HASHES + 1)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values over the whole range, one to one."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def _word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of all texts, and the number of words of each text."""
    data = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
    space = _SPACES[data]
    letter = ~space
    first = np.flatnonzero(letter & np.concatenate(([True], space[:-1])))
    ends = np.cumsum([len(t) + 1 for t in texts])
    counts = np.diff(np.searchsorted(first, ends), prepend=0)
    if not len(first):
        return np.zeros(0, np.uint64), counts
    last = np.flatnonzero(space & np.concatenate(([False], letter[:-1])))
    longest = int((last - first).max())
    powers = np.ones(longest, np.uint64)
    powers[1:] = _BASE
    powers = np.cumprod(powers)
    starts = np.repeat(first, last - first)
    at = np.flatnonzero(letter)
    values = _BYTE[data[at]] * powers[at - starts]
    return _mixed(np.add.reduceat(values, np.concatenate(([0], np.cumsum(last - first)[:-1])))), counts


def shingle_sets(texts: list[bytes]) -> list[np.ndarray]:
    """The sorted distinct shingles of each text as 64-bit hashes; A-Z are lowered.

    A text of fewer than five words has all of them as its one shingle, a text
    without words has none.
    """
    words, counts = _word_hashes([t.lower() for t in texts])
    found = []
    start = 0
    for n in counts.tolist():
        own = words[start : start + n]
        start += n
        width = min(n, SHINGLE_WORDS)
        value = np.zeros(max(0, n - width + 1) if n else 0, np.uint64)
        for j in range(width):
            value += own[j : j + len(value)] * _PLACE[j]
        found.append(np.unique(_mixed(value + np.uint64(width))))
    return found


def half_keys(percent: int) -> int:
    """Keys that each of the two collections needs for pairs at ``percent`` to meet."""
    apart, count = 1 - (percent / 100) ** KEY_HASHES, 1
    while 1 - (1 - apart**count) ** 2 > MISSED:
        count += 1
    return count


def table_keys(sets: list[np.ndarray], half: int) -> np.ndarray:
    """One row of table keys for each of the (non-empty) sets, from ``half`` keys in each collection."""
    hashes = np.random.default_rng(6).integers(1, 2**63, 2 * half * KEY_HASHES).astype(np.uint64) * np.uint64(2) + np.uint64(1)
    starts = np.cumsum([0, *map(len, sets)])[:-1]
    flat = np.concatenate(sets)
    lowest = np.array([np.minimum.reduceat(flat * h, starts) for h in hashes])
    joined = lowest.reshape(2, half, KEY_HASHES, -1)
    keys = _mixed((joined * _JOIN[:KEY_HASHES, None]).sum(axis=2, dtype=np.uint64))
    table = np.arange(half**2, dtype=np.uint64).reshape(half, half, 1)
    return _mixed(keys[0][:, None] + keys[1][None] * _JOIN[-1] + table).reshape(half**2, -1).T


def _texts(column: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive texts of a batch with the index of the first, a few megabytes at a time."""
    held: list[bytes] = []
    size = first = 0
    for i, value in enumerate(column):
        held.append((value.as_py() or "").encode())
        size += len(held[-1])
        if size >= _CHUNK_BYTES or i == len(column) - 1:
            yield first, held
            held, size, first = [], 0, i + 1


def _name(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def _sketch(batches: Iterator[pa.RecordBatch], half: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in _texts(batch.column(2)):
            sets = shingle_sets(texts)
            filled = [s for s in sets if len(s)]
            keys = iter(table_keys(filled, half).view(np.int64) if filled else ())
            columns = [
                batch.column(0).slice(first, len(texts)), batch.column(1).slice(first, len(texts)),
                pa.array(map(len, sets), pa.int64()), pa.array(map(_name, sets), pa.binary()),
                pa.array([next(keys) if len(s) else None for s in sets], pa.list_(pa.int64())),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "mark", "n_shingles", "name", "keys"])


def _named_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, texts in _texts(batch.column(0)):
            sets = shingle_sets(texts)
            columns = [pa.array(map(_name, sets), pa.binary()), pa.array([s.tobytes() for s in sets], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["name", "shingles"])


def _linked(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for x, y in zip(batch.column(2), batch.column(3), strict=True):
            x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
            at = np.minimum(np.searchsorted(y, x), len(y) - 1)
            both = int(np.count_nonzero(y[at] == x))
            keep.append(100 * both >= percent * (len(x) + len(y) - both))
        yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))


def _single_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, len(batch), _SETS_AT_ONCE):
            node, part, sets = batch.slice(first, _SETS_AT_ONCE).columns
            found = [np.frombuffer(s.as_buffer(), np.int64) for s in sets]
            sizes = np.array([len(s) for s in found])
            columns = [np.repeat(node.to_numpy(), sizes), np.repeat(part.to_numpy(), sizes), np.repeat(sizes, sizes), np.concatenate(found)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["node", "part", "n", "shingle"])


def _members(nodes: DataFrame) -> DataFrame:
    """node, n_shingles, key and size of every bucket that holds more than one node."""
    rows = nodes.select("node", "n_shingles", F.explode("keys").alias("key"))
    sizes = rows.groupBy("key").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    return stored(rows.join(stored(sizes, "near-buckets"), "key"), "near-members")


def _candidates(shared: DataFrame, percent: int) -> DataFrame:
    """Pairs a < b of nodes that meet in a table, with the number of meetings.

    Within a bucket everyone is compared with two of its members: the one
    that shares most buckets overall, which is the text the others derive
    from, and another that differs from table to table.  That joins most copies
    with pairs in proportion to the rows; ``_open_pairs`` finds the others.
    """
    central = stored(shared.groupBy("node").agg(F.sum("size").alias("meetings")), "near-central")
    scored = shared.join(central, "node")
    member, shuffled = F.struct("node", "n_shingles"), F.xxhash64("node", "key")
    pivots = scored.groupBy("key").agg(
        F.max_by(member, F.struct("meetings", "node")).alias("p"), F.min_by(member, shuffled).alias("q"), F.max_by(member, shuffled).alias("r")
    )
    other = F.when(F.col("q.node") != F.col("p.node"), F.col("q")).otherwise(F.col("r"))
    pivots = stored(pivots.select("key", F.explode(F.array("p", other)).alias("pivot")), "near-pivots")
    few, many = F.least("n_shingles", "pivot.n_shingles"), F.greatest("n_shingles", "pivot.n_shingles")
    return (
        shared.join(pivots, "key")
        .filter((F.col("node") != F.col("pivot.node")) & (few * 100 >= many * percent))
        .groupBy(F.least("node", "pivot.node").alias("a"), F.greatest("node", "pivot.node").alias("b"))
        .agg(F.count(F.lit(1)).alias("meetings"))
    )


def _open_pairs(shared: DataFrame, part: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """All pairs that can still link two components meeting in a bucket, with the number of rare shingles they share.

    The shingles of all sets are put in one order, rarest first.  Two sets
    that agree enough have their first common shingle so early in both that
    the rest can still hold what they must share, so a join on early shingles
    misses no link.  Shingles of a single component come first of all and
    need no rows.
    """
    held = shared.filter(F.col("size") > _COVERED).select("key", "node").join(part, "node")
    mixed = held.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low != high")
    left = stored(held.join(mixed.select("key"), "key").select("node", "component").distinct(), "near-open")
    rows = left.join(sets, "node").select("node", "component", "shingles")
    rows = stored(rows.mapInArrow(_single_shingles, "node long, part long, n long, shingle long"), "near-shingles")
    common = rows.groupBy("shingle").agg(F.min("part").alias("low"), F.max("part").alias("high"), F.count(F.lit(1)).alias("times"))
    rows = rows.join(common.filter("low != high").select("shingle", "times"), "shingle")
    of_node = Window.partitionBy("node")
    after = F.count(F.lit(1)).over(of_node) - F.row_number().over(of_node.orderBy("times", "shingle")) + 1
    # a set of n shingles shares ``percent`` of them at least with any partner, and more with one no larger
    early = rows.withColumn("after", after).filter(F.col("after") * 100 >= F.col("n") * percent)
    early = stored(early.select("shingle", "node", "part", "n", "after"), "near-early")
    x = early.filter(F.col("after") * (100 + percent) >= F.col("n") * 2 * percent).alias("x")
    enough = F.least("x.after", "y.after") * (100 + percent) >= (F.col("x.n") + F.col("y.n")) * percent
    pairs = x.join(early.alias("y"), "shingle").filter((F.col("x.part") != F.col("y.part")) & (F.col("x.n") <= F.col("y.n")) & enough)
    # sets of one size meet both ways round
    return pairs.groupBy(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).agg(
        F.count(F.lit(1)).alias("meetings")
    )


def _joined(part: DataFrame, pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``part`` (node, component) with those components made one between which one of ``pairs`` is a link."""
    for end in ("a", "b"):
        pairs = pairs.join(part.select(F.col("node").alias(end), F.col("component").alias(f"{end}_part")), end)
    pairs = stored(pairs.filter("a_part != b_part").select("a", "b", "a_part", "b_part"), "near-rest")
    first = sets.select(F.col("node").alias("a"), F.col("shingles").alias("x"))
    second = sets.select(F.col("node").alias("b"), F.col("shingles").alias("y"))
    compared = pairs.join(first, "a").join(second, "b").select("a_part", "b_part", "x", "y")
    links = stored(compared.mapInArrow(partial(_linked, percent=percent), "a_part long, b_part long").toDF("a", "b"), "near-links")
    if links.isEmpty():
        return part
    whole = connected_components(links).select(F.col("node").alias("component"), F.col("component").alias("whole"))
    found = part.join(whole, "component", "left").select("node", F.coalesce("whole", "component").alias("component"))
    return stored(found, "near-parts")


def _settled(part: DataFrame, pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """As ``_joined``, but first with the partner that each node meets most often, which settles most."""
    either = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"), "meetings"))
    best = either.groupBy("a").agg(F.max_by("b", F.struct("meetings", "b")).alias("b"))
    return _joined(_joined(part, best, sets, percent), pairs, sets, percent)


def near_groups(docs: DataFrame, percent: int = LEAST_PERCENT) -> DataFrame:
    """Per row of ``docs``: doc_id, mark (a hash of the text), n_shingles, component_id and kept.

    Texts are linked if their shingles agree to ``percent``.
    component_id is the smallest doc_id reachable over links, and the row
    that has it is kept.  A text without words is linked with nothing, a
    missing one counts as empty; its component is its own doc_id.  Equal
    texts are always linked.  Of rows that repeat a doc_id with its text all
    get the same verdict.  A NULL doc_id is the smallest only if no other is
    reachable.  Other columns of ``docs`` are ignored.
    """
    texts = docs.select("doc_id", F.xxhash64("text").alias("mark"), F.col("text").cast("string").alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, mark long, n_shingles long, name binary, keys array<long>"
    sketches = stored(texts.mapInArrow(partial(_sketch, half=half_keys(percent)), schema).withColumn("row", F.monotonically_increasing_id()), "near-sketches")
    nodes = sketches.filter("n_shingles > 0").groupBy("name").agg(
        F.min("row").alias("node"), F.min("doc_id").alias("low"), F.first("mark").alias("mark"),
        F.first("n_shingles").alias("n_shingles"), F.first("keys").alias("keys"),
    )
    nodes = stored(nodes, "near-nodes")
    shared = _members(nodes)
    pairs = stored(_candidates(shared, percent), "near-pairs")

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).unionByName(shared.filter(F.col("size") > _COVERED).select("node"))
    wanted = stored(wanted.distinct().join(nodes, "node").select("node", "name", "mark"), "near-wanted")
    # the hint keeps one plan at every size: the texts wanted grow with the corpus
    marked = texts.join(wanted.select("mark").distinct().hint("merge"), "mark", "left_semi").dropDuplicates(["mark"])
    sets = marked.select("text").mapInArrow(_named_sets, "name binary, shingles binary")
    sets = stored(sets.join(wanted.select("node", "name"), "name").select("node", "shingles"), "near-sets")

    part = _settled(nodes.select("node", F.col("node").alias("component")), pairs, sets, percent)
    pairs = stored(_open_pairs(shared, part, sets, percent), "near-pairs")
    if not pairs.isEmpty():
        part = _settled(part, pairs, sets, percent)
    part = stored(nodes.select("node", "name", "low").join(part, "node").select("name", "low", "component"), "near-parts")
    lowest = part.groupBy("component").agg(F.min("low").alias("component_id"))
    part = part.join(lowest, "component").select("name", "component_id")
    found = sketches.filter("n_shingles > 0").join(part, "name").select("doc_id", "mark", "n_shingles", "component_id")
    empty = sketches.filter("n_shingles = 0").select("doc_id", "mark", "n_shingles", F.col("doc_id").alias("component_id"))
    return found.unionByName(empty).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of each document."""
    return near_groups(read_documents(spark, folder)).select("doc_id", "n_shingles", "component_id", "kept")


def without_near_duplicates(docs: DataFrame, percent: int = LEAST_PERCENT) -> DataFrame:
    """The documents of ``docs`` that are the first of their group; all columns stay.

    Rows that repeat both doc_id and text are one document and stay or go together.
    """
    kept = near_groups(docs, percent).filter("kept").select(F.col("doc_id").alias("_id"), F.col("mark").alias("_mark")).distinct()
    same = docs["doc_id"].eqNullSafe(kept["_id"]) & (F.xxhash64(docs["text"]) == kept["_mark"])
    return docs.join(kept, same, "left_semi")
