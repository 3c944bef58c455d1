"""Grouping spelling variants of words.

Two words are near if one inserted, deleted or replaced letter turns one into
the other.  As multisets of letters, seen as binary vectors, they then differ
in two places at most.  The places are dealt into parts; leaving out every
choice of parts that could hold the differences gives signatures of which near
words share at least one exactly.  Such words also agree in their first or
last half, which is part of the signature, so few others meet.  Spark joins
equal signatures, and an edit distance confirms each pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.tables import stored

SHORTEST = 7
LEAST_COUNT = 2
#: A form is so many times as frequent as its variant.
TIMES = 10
#: Parts that the places of the letter vectors are dealt into.
PARTS = 3

_WORDS_AT_ONCE = 20_000
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def count_words(docs: DataFrame, shortest: int = SHORTEST, least: int = LEAST_COUNT) -> DataFrame:
    """word and n of all runs of Latin letters in the whole texts, A-Z lowered.

    Shorter and rarer words are left out.  A missing text has none.
    """
    runs = F.regexp_extract_all(F.col("text").cast("string"), F.lit(f"[A-Za-zÀ-ÿ]{{{shortest},}}"), F.lit(0))
    # only the distinct runs are lowered
    found = docs.select(F.explode(runs).alias("run")).groupBy("run").agg(F.count(F.lit(1)).alias("n"))
    return found.groupBy(F.translate("run", _UPPER, _LOWER).alias("word")).agg(F.sum("n").alias("n")).filter(F.col("n") >= least)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Letters:
    """The letters of some words, and sums of hashes over any of them."""

    def __init__(self, words: list[str]) -> None:
        self.sizes = np.array([len(w) for w in words], np.int64)
        self.codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.word = np.repeat(np.arange(len(words)), self.sizes)
        self.place = np.arange(len(self.codes)) - self.starts[self.word]

    def parts(self) -> np.ndarray:
        """For each part and word a hash of the word's places in that part.

        A place is a letter together with how many of the same came before it.
        """
        order = np.lexsort((self.codes, self.word))
        codes = self.codes[order]
        new = np.concatenate(([True], (codes[1:] != codes[:-1]) | (self.word[1:] != self.word[:-1])))
        again = np.arange(len(codes)) - np.maximum.accumulate(np.where(new, np.arange(len(codes)), 0))
        value = _mixed(codes << np.uint64(32) | again.astype(np.uint64))
        part = (codes.astype(np.int64) + again) % PARTS
        return np.array([np.add.reduceat(np.where(part == p, value, np.uint64(0)), self.starts) for p in range(PARTS)])

    def ends(self, half: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the first and of the last ``half`` letters of each word."""
        first = np.where(self.place < half[self.word], _mixed(self.codes << np.uint64(32) | self.place.astype(np.uint64)), np.uint64(0))
        back = self.sizes[self.word] - self.place
        last = np.where(back <= half[self.word], _mixed(self.codes << np.uint64(32) | (back + (1 << 20)).astype(np.uint64)), np.uint64(0))
        return np.add.reduceat(first, self.starts), np.add.reduceat(last, self.starts)


def signatures(words: list[str], role: str) -> list[np.ndarray]:
    """The signatures of each word in one role; every array holds one for each word.

    Near words of one length share one in the role 'same'.  Others share one
    that the shorter has as 'short' and the longer as 'long'.
    """
    letters = Letters(words)
    parts = letters.parts()
    everything = parts.sum(axis=0, dtype=np.uint64)
    shorter = letters.sizes - (role == "long")
    found = []
    for side, end in enumerate(letters.ends(shorter // 2)):
        # a replaced letter changes two places, an inserted one a single place
        for left_out in combinations(range(PARTS), 2 if role == "same" else 1):
            kept = everything - parts[list(left_out)].sum(axis=0, dtype=np.uint64)
            kind = np.uint64(sum(1 << p for p in left_out) * 2 + side)
            found.append(_mixed(_mixed(kept + kind) + end + _mixed(shorter.astype(np.uint64))))
    return found


def _signed(words: DataFrame, role: str) -> DataFrame:
    """signature, word and n for every signature that a word has in ``role``."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), _WORDS_AT_ONCE):
                part = batch.slice(first, _WORDS_AT_ONCE)
                for signature in signatures(part.column(0).to_pylist(), role):
                    yield pa.RecordBatch.from_arrays([pa.array(signature.view(np.int64)), *part.columns], ["signature", "word", "n"])

    return words.select("word", "n").mapInArrow(sign, "signature long, word string, n long")


def near_words(words: DataFrame) -> DataFrame:
    """a, b, a_n and b_n of all pairs of near words, once each, from rows of distinct word and n."""
    a, b = ("signature", "a", "a_n"), ("signature", "b", "b_n")
    one = F.levenshtein("a", "b", 1) == 1
    same, short, long = (_signed(words, role) for role in ("same", "short", "long"))
    # the hints keep one plan at every size
    replaced = same.toDF(*a).join(same.toDF(*b).hint("merge"), "signature").filter((F.col("a") < F.col("b")) & one)
    inserted = short.toDF(*a).join(long.toDF(*b).hint("merge"), "signature").filter(one)
    return replaced.unionByName(inserted).drop("signature").distinct()


def follow(links: DataFrame) -> DataFrame:
    """word and root, the end of the chain of forms from each word of ``links`` (word, form).

    Chains have no circles.  Each round doubles the steps taken.
    """
    current = stored(links.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        further = current.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        moved = stored(current.join(further, "root", "left").select("word", "root", "_next"), "word-roots")
        if moved.filter("_next is not null").isEmpty():
            return current
        current = moved.select("word", F.coalesce("_next", "root").alias("root"))


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Every word of the texts with its near words: word, form, root, n, n_near and form_n.

    form is the most frequent near word, the first in code point order among
    equals, if it is ``TIMES`` as frequent as the word; else it is missing.
    root is where following forms ends, the word itself without a form.
    Repeated rows count one by one; only the text column is read.
    """
    words = stored(count_words(docs), "words")
    pairs = stored(near_words(words), "near-words")
    both = F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")),
                   F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n")))
    best = pairs.select(F.inline(both)).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    )
    enough = -F.col("best.less") >= F.col("n") * TIMES
    found = words.join(best, "word", "left").select(
        "word", F.when(enough, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(enough, -F.col("best.less")).alias("form_n"),
    )
    found = stored(found, "word-forms")
    roots = follow(found.filter("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
