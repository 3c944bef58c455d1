"""Packing documents into as few training sequences as possible.

What can be packed depends only on how many pieces there are of each length,
so a plan is made from these counts alone.  It is as small for a large corpus
as for a small one: a combination of lengths that fills a sequence exactly is
used as often as the counts allow.  Pieces of one length are then numbered and
take the places that the plan has for their length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.tables import read_documents, stored
from ridelake.llm.tokens import ID_BYTES, encoded, tokenizer_file
from ridelake.operators.numbering import with_start

SEQUENCE_TOKENS = 4096
END_ID = 1
TOKENIZER = "word_bpe_49k.json"


class Lengths:
    """How many pieces of each length are left, and which of them add up to a gap."""

    def __init__(self, counts: np.ndarray) -> None:
        self.left = counts

    def _one(self, gap: int) -> tuple[int, ...] | None:
        return (gap,) if self.left[gap] else None

    def _two(self, gap: int) -> tuple[int, ...] | None:
        """The pair with the longest member; two of one length need two pieces."""
        longer = self.left[(gap + 1) // 2 : gap] > 0
        both = np.flatnonzero(longer & (self.left[gap // 2 : 0 : -1] > 0))
        if not len(both):
            return None
        a = (gap + 1) // 2 + int(both[-1])
        return (a, gap - a) if 2 * a != gap or self.left[a] > 1 else None

    def _pair_sums(self, most: int) -> np.ndarray:
        """True at every sum up to ``most`` of two lengths that are left, or of one with itself."""
        size = 1 << (2 * most + 1).bit_length()
        there = np.fft.rfft(self.left[: most + 1] > 0, size)
        return np.fft.irfft(there * there, size)[: most + 1] > 0.5

    def _three(self, gap: int) -> tuple[int, ...] | None:
        """A length and a pair that fills the rest; sums of one length with itself may turn out to lack pieces."""
        fits = (self.left[: gap + 1] > 0) & self._pair_sums(gap)[::-1]
        for a in np.flatnonzero(fits)[::-1].tolist():
            self.left[a] -= 1
            rest = self._two(gap - a)
            self.left[a] += 1
            if rest:
                return a, *rest
        return None

    def exact(self, gap: int) -> tuple[int, ...] | None:
        """One, two or three lengths that are left and add up to ``gap``."""
        return self._one(gap) or self._two(gap) or self._three(gap)

    def longest(self, most: int) -> int:
        """The longest length left up to ``most``, or 0."""
        found = np.flatnonzero(self.left[1 : most + 1])
        return int(found[-1]) + 1 if len(found) else 0


def plan_sequences(counts: np.ndarray) -> list[tuple[int, tuple[int, ...]]]:
    """(times, lengths) of sequences that use up ``counts``, the number of pieces by length.

    The last index is the length of a sequence.  Each one starts with the
    longest piece left.  A gap that one to three pieces fill exactly is closed
    with them; otherwise the piece that fits best goes in first.
    """
    lengths = Lengths(counts.copy())
    size = len(counts) - 1
    plan = []
    while first := lengths.longest(size):
        own = [first]
        lengths.left[first] -= 1
        gap = size - first
        while gap:
            best = lengths.longest(gap)
            if not best:
                break
            added = 3 * best >= gap and lengths.exact(gap) or (best,)
            own += added
            for n in added:
                lengths.left[n] -= 1
            gap -= sum(added)
        used = Counter(own)
        more = min(int(lengths.left[n]) // k for n, k in used.items())
        for n, k in used.items():
            lengths.left[n] -= more * k
        plan.append((more + 1, tuple(own)))
    return plan


@dataclass(frozen=True)
class Places:
    """Where the pieces of each length go: from the ``first`` on, each into the next sequence, at ``offset``."""

    length: np.ndarray
    first: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray

    @classmethod
    def of(cls, plan: list[tuple[int, tuple[int, ...]]]) -> Places:
        rows, placed, sequence = [], Counter(), 0
        for times, own in plan:
            offset = 0
            for n in own:
                rows.append((n, placed[n], sequence, offset))
                placed[n] += times
                offset += n
            sequence += times
        return cls(*np.array(sorted(rows), np.int64).reshape(-1, 4).T)

    def look_up(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the pieces with these numbers among those of their length."""
        begin = np.searchsorted(self.length, length)
        found = np.empty(len(length), np.int64)
        for n in np.unique(length).tolist():
            rows = np.flatnonzero(length == n)
            low, high = begin[rows[0]], np.searchsorted(self.length, n, side="right")
            found[rows] = low + np.searchsorted(self.first[low:high], number[rows], side="right") - 1
        return self.sequence[found] + number - self.first[found], self.offset[found]


def cut_pieces(docs: DataFrame, tokenizer: str, end_id: int = END_ID, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """doc_id, piece, start, length and ids of all documents; only those longer than ``size`` are cut.

    A document is the ids of its text and ``end_id``, so a missing or empty
    text is one piece of one token.
    """
    rows = encoded(docs, tokenizer, end_id)
    last = (F.octet_length("ids") / ID_BYTES).cast("long") - 1
    # cut before the rows are multiplied, so that no piece carries the whole document
    pieces = F.transform(
        F.sequence(F.lit(0).cast("long"), last, F.lit(size).cast("long")),
        lambda start: F.struct(start.alias("start"), F.substring("ids", start.cast("int") * ID_BYTES + 1, F.lit(size * ID_BYTES)).alias("ids")),
    )
    rows = rows.select("doc_id", F.posexplode(pieces).alias("piece", "_cut"))
    length = (F.octet_length("_cut.ids") / ID_BYTES).cast("long")
    return rows.select("doc_id", "piece", "_cut.start", length.alias("length"), "_cut.ids")


def place_pieces(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with sequence_id and offset; no sequence holds more than ``size`` tokens.

    Needs doc_id, piece and length (1 to ``size``) and keeps all other
    columns.  Within a sequence pieces follow each other from offset 0 without
    gaps.  Repeated rows are placed one by one.  ``pieces`` is read twice.
    """
    counts = np.zeros(size + 1, np.int64)
    for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect():  # a row for each length
        counts[r["length"]] = r["n"]
    places = pieces.sparkSession.sparkContext.broadcast(Places.of(plan_sequences(counts)))
    # spread by document, as one length may hold a large part of all pieces
    numbered = with_start(pieces.withColumn("_one", F.lit(1)), "_one", F.shiftright(F.xxhash64("doc_id", "piece"), 52), ["doc_id", "piece"], ["length"], "_number")
    kept = pieces.columns

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = places.value.look_up(*(batch.column(c).to_numpy() for c in ("length", "_number")))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *map(pa.array, found)], [*kept, "sequence_id", "offset"])

    schema = pieces.withColumns({c: F.lit(0).cast("long") for c in ("sequence_id", "offset")}).schema
    return numbered.select(*kept, "_number").mapInArrow(placed, schema)


def fitted_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of all documents lies in the fewest sequences, with a checksum of its ids."""
    pieces = stored(cut_pieces(read_documents(spark, folder), tokenizer_file(TOKENIZER)), "fit-pieces")
    return place_pieces(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
