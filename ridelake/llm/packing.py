"""Packing documents into training sequences of equal cost.

Attention makes a long document cost more than its tokens.  Documents are
placed in descending order, each into the sequence of lowest cost that still
has room, so that sequences of one length also take about the same time.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.tables import read_documents
from ridelake.llm.tokens import ID_BYTES, encoded, tokenizer_file

SEQUENCE_TOKENS = 4096
#: Bytes of text that are packed together, some hundred sequences; bounds what one task holds.
GROUP_BYTES = 1_500_000
#: What a row counts beside its text, so that many empty texts are spread as well.
ROW_BYTES = 100
#: Document length at which attention costs as much as everything else.
EVEN_TOKENS = 8192
END_ID = 2
TOKENIZER = "word_bpe_49k.json"


def cost(tokens: np.ndarray | int) -> np.ndarray | float:
    return tokens + tokens * tokens / EVEN_TOKENS


def place(sizes: np.ndarray, length: int) -> list[tuple[int, int, int, int, int]]:
    """(document, start, tokens, sequence, offset) of pieces that fill every sequence.

    Whole sequences are cut from the front of longer documents.  What is left
    fills sequences of ``length`` and, at the end, one for each power of two
    in the remainder, none of which needs padding.  A document is cut only if
    no sequence has room for all of it.
    """
    placed = []
    sequence = 0
    for doc in np.flatnonzero(sizes >= length):
        for k in range(int(sizes[doc]) // length):
            placed.append((int(doc), k * length, length, sequence, 0))
            sequence += 1
    rest = sizes % length
    full, last = divmod(int(rest.sum()), length)
    room = np.array([length] * full + [1 << i for i in reversed(range(last.bit_length())) if last >> i & 1], np.int64)
    used, costs = np.zeros(len(room), np.int64), np.zeros(len(room))

    def put(doc: int, start: int, tokens: int, to: int) -> None:
        placed.append((doc, start, tokens, sequence + to, int(used[to])))
        used[to] += tokens
        room[to] -= tokens
        costs[to] += cost(tokens)

    cut = []
    for doc in np.argsort(-rest, kind="stable"):
        tokens = int(rest[doc])
        fits = np.flatnonzero(room >= tokens)
        if not tokens:
            break
        if len(fits):
            put(int(doc), int(sizes[doc]) - tokens, tokens, int(fits[np.argmin(costs[fits])]))
        else:
            cut.append(int(doc))
    for doc in cut:
        start = int(sizes[doc] - rest[doc])
        while start < sizes[doc]:
            fits = np.flatnonzero(room)
            to = int(fits[np.argmin(costs[fits])])
            tokens = min(int(sizes[doc]) - start, int(room[to]))
            put(doc, start, tokens, to)
            start += tokens
    return placed


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int = END_ID, length: int = SEQUENCE_TOKENS, group: int = GROUP_BYTES
) -> DataFrame:
    """Pieces of all documents: doc_id, start, length, doc_tokens, sequence_id, offset and ids.

    A document is the ids of its text and ``end_id``, so a missing or empty
    text is one token.  Each id lies in exactly one piece, and pieces fill
    their sequence from offset 0 without gaps.  Repeated rows are packed one by
    one; other columns of ``docs`` are ignored.  ``length`` is a power of two.
    """
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES
    groups = math.ceil((rows.agg(F.sum(size)).first()[0] or 1) / group)

    def pack(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        ids = table.column("ids").to_pylist()
        sizes = np.array([len(b) // ID_BYTES for b in ids], np.int64)
        doc, start, tokens, sequence, offset = (np.array(c, np.int64) for c in zip(*place(sizes, length), strict=True))
        parts = [ids[d][s * ID_BYTES : (s + n) * ID_BYTES] for d, s, n in zip(doc, start, tokens, strict=True)]
        first = key[0].as_py() << 32
        columns = [table.column("doc_id").combine_chunks().take(pa.array(doc)), *map(pa.array, (start, tokens, sizes[doc], sequence + first, offset)),
                   pa.array(parts, pa.binary())]
        return pa.table(columns, ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    # encoded before they are dealt out, while many texts are at hand that share words
    rows = encoded(rows, tokenizer, end_id)
    return rows.groupBy(F.pmod(F.xxhash64("doc_id", "ids"), F.lit(groups)).alias("part")).applyInArrow(pack, schema)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of all documents lies in the packed sequences, with a checksum of its ids."""
    pieces = pack_documents(read_documents(spark, folder), tokenizer_file(TOKENIZER))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
