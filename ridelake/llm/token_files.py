"""Token ids in ORC files, ordered by document.

ORC stores the ids run-length encoded in stripes that are read in parallel.
Row indexes and Bloom filters on doc_id let a reader skip the stripes and rows
that hold none of the documents it wants.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.tables import read_documents, stored
from ridelake.llm.tokens import encoded, tokenizer_file
from ridelake.operators.numbering import with_start
from ridelake.sources.tables import new_run_dir

TOKENIZER = "byte_bpe_50k.json"
END_ID = 0
STRIPE_BYTES = 64 << 20
INDEX_ROWS = 1000


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Write doc_id and ids of every document to ``path`` in ascending order of doc_id.

    Files follow each other in that order.  Each document ends with
    ``end_id``, so a missing or empty text has that id alone.  A NULL doc_id
    comes first; rows that repeat a doc_id stay next to each other.
    """
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    options = {"orc.bloom.filter.columns": "doc_id", "orc.row.index.stride": INDEX_ROWS, "orc.stripe.size": STRIPE_BYTES}
    encoded(ordered, tokenizer, end_id, integers=True).write.options(**options).orc(path)


def read_token_files(spark: SparkSession, path: str, doc_ids: Iterable[int] | None = None) -> DataFrame:
    """The documents stored in ``path``, or those of ``doc_ids``, for which most stripes are skipped."""
    rows = spark.read.orc(path)
    return rows if doc_ids is None else rows.filter(F.col("doc_id").isin(list(doc_ids)))


def _checked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(2)
        ends = ids.offsets.to_numpy()
        flat = ids.values.to_numpy(zero_copy_only=False).astype("<u4")
        sums = [zlib.crc32(flat[a:b].tobytes()) for a, b in zip(ends[:-1], ends[1:], strict=True)]
        columns = [batch.column(0), batch.column(1), pa.array(np.diff(ends).astype(np.int64)), pa.array(sums, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["file", "doc_id", "n_tokens", "ids_crc32"])


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Per stored document its first id's position among all ids, its length and a checksum."""
    rows = spark.read.orc(path)
    kind = rows.schema["doc_id"].dataType.simpleString()
    number = F.regexp_extract(F.col("_metadata.file_name"), r"part-(\d+)", 1).cast("int").alias("file")
    found = rows.select(number, "doc_id", "ids").mapInArrow(_checked, f"file int, doc_id {kind}, n_tokens long, ids_crc32 long")
    placed = with_start(stored(found, "token-index"), "n_tokens", F.col("file"), ["doc_id"])
    return placed.select("doc_id", "start", "n_tokens", "ids_crc32")


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents and return the index read back from the files."""
    path = new_run_dir(spark, "token-files")
    write_token_files(read_documents(spark, folder), path, tokenizer_file(TOKENIZER))
    return token_index(spark, path)
