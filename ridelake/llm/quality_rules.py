"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once.  The ledger stores its measurements and one bit
for each failed rule, so a new policy, or the question what a rule costs, is a
bitwise expression over the ledger and never another pass over the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.tables import read_documents

MEASURES = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_upper", "n_exclamations",
)

#: Rule name and failure condition; a rule's bit is its position, so new rules go to the end.
RULES: tuple[tuple[str, str], ...] = (
    ("few_words", "n_words < 20"),
    ("repeated_passages", "100 * n_repeat_words > 30 * n_words"),
    ("symbols", "100 * n_symbols > 10 * n_words"),
    ("repeated_lines", "100 * n_dup_lines > 50 * n_lines"),
    ("upper_case", "100 * n_upper > 40 * word_chars"),
    ("exclamations", "100 * n_exclamations > 20 * n_words"),
    ("word_length", "n_words > 0 and (word_chars < 2 * n_words or word_chars > 20 * n_words)"),
)


@dataclass(frozen=True)
class Policy:
    """The rules that reject a document, by name, under a version."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        bits = {name: 1 << i for i, (name, _) in enumerate(RULES)}
        return sum(bits[r] for r in set(self.rules))


BASE = Policy("base-1", ("few_words", "repeated_passages"))
STRICT = Policy("strict-1", tuple(name for name, _ in RULES))

_SPACES = b" \t\n\r\x0b\x0c"
_SYMBOLS = b"#*$%&|<>"
_UPPER = bytes(range(ord("A"), ord("Z") + 1))
_WINDOW = 8
#: Bytes of text whose words are held at a time; one longer text is held alone.
_CHUNK_BYTES = 4_000_000
_MIX = np.random.default_rng(8).integers(1, 2**63, _WINDOW + 1).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def _repeat_words(words: list[list[bytes]]) -> np.ndarray:
    """Per text, the words inside 8-word windows that occur at least twice in that text."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    total = int(sizes.sum())
    out = np.zeros(len(words), np.int64)
    if total < _WINDOW:
        return out
    known: dict[bytes, int] = {}
    ids = np.fromiter((known.setdefault(w, len(known)) for ws in words for w in ws), np.uint64, total)
    text = np.repeat(np.arange(len(words)), sizes)
    n = total - _WINDOW + 1
    windows = text[:n].astype(np.uint64) * _MIX[_WINDOW]
    for j in range(_WINDOW):
        windows += ids[j : j + n] * _MIX[j]
    inside = text[:n] == text[_WINDOW - 1 :]
    ordered = np.sort(windows[inside])
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return out
    at = np.minimum(np.searchsorted(twice, windows), len(twice) - 1)
    found = np.flatnonzero((twice[at] == windows) & inside)
    edges = np.zeros(total + 1, np.int64)
    np.add.at(edges, found, 1)
    np.add.at(edges, found + _WINDOW, -1)
    covered = np.cumsum(edges[:-1]) > 0
    return np.bincount(text[covered], minlength=len(words)).astype(np.int64)


def _measured(texts: pa.Array) -> dict[str, np.ndarray]:
    """The measurements of each text of one batch; a missing text counts as empty."""
    out = {m: np.zeros(len(texts), np.int64) for m in MEASURES}
    points = pc.fill_null(pc.utf8_length(texts), 0).to_numpy(zero_copy_only=False)
    raw = pc.cast(texts, pa.large_binary() if pa.types.is_large_string(texts.type) else pa.binary())
    held: list[list[bytes]] = []
    first = held_bytes = 0
    for i, value in enumerate(raw):
        b = value.as_py() or b""
        words = b.split()
        lines = [line for line in b.split(b"\n") if line.strip()]
        out["n_words"][i] = len(words)
        out["word_chars"][i] = points[i] - len(b) + len(b.translate(None, _SPACES))
        out["n_symbols"][i] = len(b) - len(b.translate(None, _SYMBOLS))
        out["n_upper"][i] = len(b) - len(b.translate(None, _UPPER))
        out["n_exclamations"][i] = b.count(b"!")
        out["n_lines"][i] = len(lines)
        out["n_dup_lines"][i] = len(lines) - len(set(lines))
        held.append(words)
        held_bytes += len(b)
        if held_bytes >= _CHUNK_BYTES or i == len(texts) - 1:
            out["n_repeat_words"][first : i + 1] = _repeat_words(held)
            held, first, held_bytes = [], i + 1, 0
    return out


def _measure_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = _measured(batch.column(1))
        yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, found.values())], ["doc_id", *found])


def failed_bits() -> Column:
    """One bit for each failed rule, from the measurement columns."""
    bits = F.lit(0).cast("long")
    for i, (_, condition) in enumerate(RULES):
        bits = bits.bitwiseOR(F.when(F.expr(condition), F.lit(1 << i)).otherwise(F.lit(0)).cast("long"))
    return bits


def rule_ledger(docs: DataFrame) -> DataFrame:
    """doc_id, all measurements and ``failed_bits`` for every document.

    A missing or empty text has zero in every measurement and fails
    ``few_words``.  Repeated rows are measured one by one; other columns of
    ``docs`` are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, " + ", ".join(f"{m} long" for m in MEASURES)
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(_measure_batches, schema)
    return rows.withColumn("failed_bits", failed_bits())


def passes(policy: Policy) -> Column:
    return F.col("failed_bits").bitwiseAND(F.lit(policy.mask).cast("long")) == 0


def ablation(ledger: DataFrame, policy: Policy) -> DataFrame:
    """Per rule of the policy: documents failing it, and documents rejected by it alone.

    The second figure is what dropping the rule would bring back.
    """
    decisive = F.col("failed_bits").bitwiseAND(F.lit(policy.mask).cast("long"))
    counts = []
    for i, (name, _) in enumerate(RULES):
        if name in policy.rules:
            bit = F.lit(1 << i).cast("long")
            fails = F.count_if(decisive.bitwiseAND(bit) != 0)
            alone = F.count_if(decisive == bit)
            counts.append(F.struct(F.lit(name).alias("rule"), fails.alias("fails"), alone.alias("fails_alone")))
    return ledger.agg(F.array(*counts).alias("r")).select(F.inline("r"))


def quality_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger of all documents with the verdicts of the base and the strict policy."""
    ledger = rule_ledger(read_documents(spark, folder))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes(BASE)).alias("base_failed"),
        (passes(BASE) & passes(STRICT)).alias("kept"),
        "failed_bits", "n_lines", "n_upper", "n_exclamations",
    )
