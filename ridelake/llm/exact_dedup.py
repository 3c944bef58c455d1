"""Exact deduplication by naming blocks and then pairs of names.

Every text is cut into blocks of a fixed size.  Equal blocks get the same
integer name, then equal pairs of adjacent names get one, and so on until a
document has a single name.  Names are given to whole values, never to hashes
of them, so two documents share a name only if their texts are equal.  A
document that holds a block or pair found nowhere else has no equal and leaves
the rounds at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.tables import read_documents, stored

BLOCK_BYTES = 1024


def _block_batches(block_bytes: int, with_document: bool):
    """Blocks of the normalised texts; ``with_document`` adds whose block it is."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row: list[int] = []
            index: list[int] = []
            blocks: list[bytes] = []
            hashes = []
            for i, value in enumerate(batch.column(1)):
                text = (value.as_py() or "").encode().lower()  # bytes: lowers A-Z only
                n = max(1, -(-len(text) // block_bytes))
                blocks += [text[k * block_bytes : (k + 1) * block_bytes] for k in range(n)]
                if with_document:
                    row += [i] * n
                    index += range(n)
                    hashes.append(hashlib.sha256(text).digest())
            if with_document:
                at = pa.array(row, pa.int32())
                columns = [batch.column(0).take(at), pa.array(hashes, pa.binary()).take(at), pa.array(index, pa.int32()), pa.array(blocks, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "sha", "i", "block"])
            else:
                yield pa.RecordBatch.from_arrays([pa.array(blocks, pa.binary())], ["block"])

    return cut


def _named(values: DataFrame, columns: Sequence[str], level: str) -> DataFrame:
    """Integer names, in sorted order, for the values that occur more than once."""
    shared = values.groupBy(*columns).agg(F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    return stored(shared.sortWithinPartitions(*columns).withColumn("name", F.monotonically_increasing_id()), f"names-{level}")


def _regrouped(parts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per document with its names in order, or NULL if one of its parts is unique."""
    whole = F.count_if(F.col("name").isNull()) == 0
    names = F.transform(F.array_sort(F.collect_set(F.struct("i", "name"))), lambda x: x["name"])
    return parts.groupBy(*keys).agg(F.count_if(F.col("i") == 0).alias("rows"), F.when(whole, names).alias("names"))


def document_names(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """doc_id, sha (of the normalised text), rows, blocks and name.

    Documents with the same ``blocks`` and ``name`` have equal normalised
    texts; a NULL name marks a text that occurs once.  ``rows`` counts rows
    that repeat both doc_id and text.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    names = _named(texts.mapInArrow(_block_batches(block_bytes, False), "block binary"), ["block"], "0")
    parts = texts.mapInArrow(_block_batches(block_bytes, True), f"doc_id {kind}, sha binary, i int, block binary")
    level = stored(
        _regrouped(parts.join(names, "block", "left"), ["doc_id", "sha"]).withColumn("blocks", F.size("names")), "named-0"
    )
    done = []
    while True:
        single = F.col("names").isNull() | (F.size("names") == 1)
        done.append(level.filter(single).select("doc_id", "sha", "rows", "blocks", F.get("names", F.lit(0)).alias("name")))
        open_docs = level.filter(~single)
        if open_docs.isEmpty():
            return reduce(DataFrame.unionByName, done)
        pairs = open_docs.select(
            "doc_id", "sha", F.col("rows").alias("copies"), "blocks", F.posexplode(F.expr(
                "transform(sequence(0, size(names) - 1, 2), k -> struct(names[k] as a, coalesce(get(names, k + 1), -1L) as b))"
            )).alias("i", "pair"),
        ).select("doc_id", "sha", "copies", "blocks", "i", "pair.a", "pair.b")
        # a document stands for all rows that repeat it, which alone make its pairs shared
        repeated = pairs.select("a", "b", F.explode(F.sequence(F.lit(1), F.least("copies", F.lit(2)))).alias("k"))
        names = _named(repeated, ["a", "b"], str(len(done)))
        level = stored(
            _regrouped(pairs.join(names, ["a", "b"], "left"), ["doc_id", "sha", "copies", "blocks"])
            .select("doc_id", "sha", F.col("copies").alias("rows"), "blocks", "names"),
            f"named-{len(done)}",
        )


def exact_groups(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept and text_sha256.

    Texts are equal when they agree after lower-casing A-Z; a missing text
    counts as empty.  Of equal texts the row with the largest doc_id stays, a
    NULL doc_id only if there is no other; of rows that also repeat the doc_id
    one stays.  Other columns of ``docs`` are ignored.
    """
    named = document_names(docs, block_bytes)
    shared = named.filter("name is not null")
    groups = shared.groupBy("blocks", "name").agg(F.max("doc_id").alias("keep_id"), F.sum("rows").alias("group_size"))
    shared = shared.join(groups, ["blocks", "name"])
    alone = named.filter("name is null").withColumns({"keep_id": F.col("doc_id"), "group_size": F.col("rows")})
    columns = ["doc_id", "sha", "rows", "keep_id", "group_size"]
    return (
        shared.select(*columns)
        .unionByName(alone.select(*columns))
        .select("*", F.explode(F.sequence(F.lit(1).cast("long"), F.col("rows"))).alias("copy"))
        .select(
            "doc_id", "keep_id", F.col("group_size").cast("long").alias("group_size"),
            (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"),
            F.lower(F.hex("sha")).alias("text_sha256"),
        )
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts that each document belongs to."""
    return exact_groups(read_documents(spark, folder))
