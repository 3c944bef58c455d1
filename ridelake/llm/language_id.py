"""Language identification in two steps: the language family, then the language.

Close relatives are hard to tell apart next to distant languages, so one set
of classifiers picks the family and another, trained on that family alone,
separates its members.  All are linear support vector machines between two
classes, over the relative frequencies of letter triples.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.tables import read_documents

#: Languages by family; a language that is not listed forms its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "is"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca"),
    "slavic": ("pl", "cs", "sk", "ru", "uk", "bg", "sr", "hr", "sl"),
}
UNDETERMINED = "und"
#: Labelled documents of each language that the classifiers learn from, on average.
PER_LANGUAGE = 500
#: Texts that score less are in no known language.  Of 3,300 documents that no classifier had learned from, 0.2%
#: scored less, and so did random letters, program code and three languages without labels.
LEAST_SCORE = 0.5

_BUCKETS = 4096
_SPACE = ord(" ")
_LETTERS = bytes(c if chr(c).isalpha() or c >= 128 else _SPACE for c in range(256))


def _triples(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every three bytes around a letter, with the mask of those triples."""
    data = np.frombuffer(b" " + text.lower().encode().translate(_LETTERS) + b" ", np.uint8)
    wide = data.astype(np.uint32)
    code = (wide[:-2] << 16 | wide[1:-1] << 8 | wide[2:]) * np.uint32(2654435761)
    return code >> np.uint32(20), data[1:-1] != _SPACE


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for value in batch.column(1):
            code, letters = _triples(value.as_py())
            found.append(np.bincount(code[letters], minlength=_BUCKETS).astype("<u4").tobytes())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], ["lang", "counts"])


def train_svm(x: np.ndarray, y: np.ndarray, cost: float = 10.0, passes: int = 30) -> np.ndarray:
    """Weights of a linear support vector machine for labels -1 and 1, by dual coordinate descent."""
    alpha, w = np.zeros(len(y)), np.zeros(x.shape[1])
    squares = np.einsum("ij,ij->i", x, x)
    order = np.random.default_rng(0)
    for _ in range(passes):
        for i in order.permutation(len(y)):
            if squares[i]:
                new = min(max(alpha[i] - (y[i] * (x[i] @ w) - 1) / squares[i], 0.0), cost)
                w += (new - alpha[i]) * y[i] * x[i]
                alpha[i] = new
    return w


@dataclass(frozen=True)
class Choice:
    """Classifiers between every two of ``classes``, one column of ``weights`` for each pair."""

    classes: tuple[str, ...]
    weights: np.ndarray

    @classmethod
    def learn(cls, x: np.ndarray, labels: np.ndarray) -> Choice:
        classes = tuple(sorted(set(labels)))
        columns = []
        for a, b in combinations(classes, 2):
            rows = (labels == a) | (labels == b)
            columns.append(train_svm(x[rows], np.where(labels[rows] == a, 1.0, -1.0)))
        return cls(classes, np.array(columns, np.float32).reshape(len(columns), x.shape[1]))

    def pick(self, counts: np.ndarray) -> tuple[str, float]:
        """The class that wins most pairs, and the least certainty among its pairs."""
        margins = self.weights @ counts
        wins, sure = np.zeros(len(self.classes)), np.full(len(self.classes), np.inf)
        for (a, b), m in zip(combinations(range(len(self.classes)), 2), margins, strict=True):
            wins[a if m >= 0 else b] += 1
            sure[a], sure[b] = min(sure[a], m), min(sure[b], -m)
        best = int(np.lexsort((sure, wins))[-1])
        return self.classes[best], float(1 / (1 + np.exp(-4 * min(sure[best], 50.0))))


@dataclass(frozen=True)
class LanguageModel:
    families: Choice
    languages: dict[str, Choice]

    def predict(self, text: str | None) -> tuple[str, float]:
        if not text or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        code, letters = _triples(text)
        counts = np.bincount(code[letters], minlength=_BUCKETS).astype(np.float32)
        counts /= max(np.linalg.norm(counts), 1.0)
        family, sure_family = self.families.pick(counts)
        language, sure_language = self.languages[family].pick(counts)
        return language, sure_family * sure_language


def _family(language: str) -> str:
    main = language.lower().replace("_", "-").split("-")[0]
    return next((name for name, members in FAMILIES.items() if main in members), language)


def learn_languages(docs: DataFrame, per_language: int = PER_LANGUAGE) -> LanguageModel | None:
    """Learn from the labelled rows of ``docs``; None if no row has both a text and a language.

    The rows are chosen by a hash of doc_id, about ``per_language`` of each
    language however many there are; only their counts reach the driver.
    """
    rows = docs.filter("lang is not null and text is not null")
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not sizes:
        return None
    share = F.create_map(*[F.lit(v) for lang, n in sizes.items() for v in (lang, min(1.0, per_language / n))])
    chosen = rows.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.lit(1_000_000) * share[F.col("lang")])
    sample = chosen.select("lang", "text").mapInArrow(_counts, "lang string, counts binary").collect()
    sample.sort(key=lambda r: (r["lang"], bytes(r["counts"])))
    if not sample:
        return None
    x = np.array([np.frombuffer(r["counts"], "<u4") for r in sample], np.float32)
    x /= np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1.0)
    labels = np.array([r["lang"] for r in sample], object)
    families = np.array([_family(v) for v in labels], object)
    return LanguageModel(
        Choice.learn(x, families), {f: Choice.learn(x[families == f], labels[families == f]) for f in set(families)}
    )


def predict_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """doc_id, ``lang_pred`` and ``score`` of every row.

    A text that is missing or has no letter is ``und`` with score 0, and so is
    every text without a model.  Only the text decides; other columns of
    ``docs`` are ignored.
    """

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(v.as_py()) if model else (UNDETERMINED, 0.0) for v in batch.column(1)]
            columns = [batch.column(0), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(predicted, f"doc_id {kind}, lang_pred string, score double")


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the third of all documents that no classifier learns from; a NULL doc_id is one."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(True))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of all documents, learned from those that are not held out."""
    docs = read_documents(spark, folder)
    found = predict_languages(docs, learn_languages(docs.filter(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def in_known_language(spark: SparkSession, docs: DataFrame, folder: str, least_score: float = LEAST_SCORE) -> DataFrame:
    """``docs`` without the documents whose language cannot be told; all columns stay.

    The classifiers learn from the labelled documents of ``folder``.  A text
    goes if it is missing, has no letter or scores less than ``least_score``.
    """
    model = learn_languages(read_documents(spark, folder).filter(~held_out()))

    def known(text: str | None) -> bool:
        language, score = model.predict(text) if model else (UNDETERMINED, 0.0)
        return language != UNDETERMINED and score >= least_score

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([known(v.as_py()) for v in batch.column("text")], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
