"""From raw documents to packed training sequences.

Each stage reads what the one before it kept.  All but the last return the
columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelake.llm.language_id import in_known_language
from ridelake.llm.line_dedup import without_repeated_lines
from ridelake.llm.mixing import mixed_documents
from ridelake.llm.near_dedup import without_near_duplicates
from ridelake.llm.packing import TOKENIZER, pack_documents
from ridelake.llm.tables import read_documents, stored
from ridelake.llm.tokens import tokenizer_file

#: Documents whose word shingles agree to this percent are near-duplicates in a training corpus.
NEAR_PERCENT = 80


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language cannot be told."""
    return in_known_language(spark, docs, folder)


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take repeated lines out of the texts."""
    return without_repeated_lines(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return without_near_duplicates(docs, NEAR_PERCENT)


def mixing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or drop documents so that the sources reach their target weights."""
    return mixed_documents(docs)


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Fill training sequences with the token ids of the documents."""
    return pack_documents(docs, tokenizer_file(TOKENIZER))


STAGES = [
    ("language ID", known_language),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("mixing", mixing),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; each result is stored before the next stage reads it."""
    docs = read_documents(spark, folder)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.lower().replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
