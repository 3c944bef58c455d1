"""Small documents tables and plain versions of word rules."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark: SparkSession, texts: dict[int | None, str | None] | list[tuple], source: str | None = "a") -> DataFrame:
    """Rows of (doc_id, text[, lang[, source]]); the other columns are filled in."""
    items = list(texts.items()) if isinstance(texts, dict) else texts
    rows = []
    for item in items:
        doc_id, text, lang, own = (*item, None, source)[:4] if len(item) < 4 else item
        rows.append((doc_id, text, lang, own, len(text or "")))
    return spark.createDataFrame(rows, SCHEMA)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def prose(seed: int, words: int) -> str:
    """Made-up words that hardly repeat."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghijklmnoprstuvwäé") for _ in range(rng.randint(2, 9))) for _ in range(words))
