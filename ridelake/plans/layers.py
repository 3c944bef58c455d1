"""The three batch layers and the end-to-end run.

* bronze: the topic replayed as text rows (``load_bronze``), or appended
  only beyond the offsets already stored (``load_bronze_incremental``);
* silver: cleaned, typed, one row per trimmed booking key, insert-only;
* gold: the star schema, dimensions first and the fact last, so a reader
  never sees a fact key without its dimension row.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.schema import BRONZE_LOG_SCHEMA, RAW_SCHEMA, SILVER_SCHEMA
from ridelake.operators.clean import KEY, silver_rows
from ridelake.operators.decode import decode_raw
from ridelake.operators.star import build_star
from ridelake.sources import tables
from ridelake.sources.log import Source, replay_log

GOLD_TABLES = ("fact_rides", "dim_customer", "dim_driver", "dim_location", "dim_payment", "dim_date")
LOG_POSITION = ("partition", "offset")
# Natural keys of the insert-only gold tables; the other two are rebuilt.
GOLD_KEYS = {
    "fact_rides": ["booking_id"],
    "dim_customer": ["customer_id"],
    "dim_driver": ["driver_id"],
    "dim_location": ["location"],
}


def bronze_rows(log: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Log rows to bronze rows: the 22 fields as text, after the columns of the log to ``keep``."""
    return decode_raw(log, "value", keep)


def load_bronze(spark: SparkSession, source: Source | DataFrame, bronze_path: str) -> None:
    """Replay the whole log and append every message to bronze."""
    tables.append_table(bronze_rows(replay_log(spark, source)), bronze_path)


def committed_bronze_batches(spark: SparkSession, bronze_path: str) -> list[str]:
    return [d for d in tables.list_dirs(spark, bronze_path) if tables.committed(spark, d)]


def read_bronze_log(spark: SparkSession, bronze_path: str) -> DataFrame:
    """Bronze with positions: the union of its committed load batches."""
    return tables.read_folders(spark, committed_bronze_batches(spark, bronze_path), BRONZE_LOG_SCHEMA)


def load_bronze_incremental(
    spark: SparkSession,
    source: Source | DataFrame,
    bronze_path: str,
    keep: Callable[[DataFrame], DataFrame] | None = None,
    position: Sequence[str] = LOG_POSITION,
) -> int:
    """Append messages beyond the stored offsets; returns the batch number written.

    Each run writes its own ``batch=N`` folder and only folders whose write
    committed count as stored, so a run stopped half-way leaves nothing a
    reader or the next run would see, and the next run loads those messages
    again.  ``keep`` may leave out rows that must not be stored.  ``position``
    names the columns of the log to store, among them ``digest``, the SHA-256
    of the message.  Returns -1 when there was nothing new.
    """
    stored = read_bronze_log(spark, bronze_path)
    next_offsets = {r["partition"]: r["o"] + 1 for r in stored.groupBy("partition").agg(F.max("offset").alias("o")).collect()}
    log = replay_log(spark, source, start=next_offsets or "earliest")
    rows = bronze_rows(log.withColumn("digest", F.sha2("value", 256)), position)
    rows = keep(rows) if keep else rows
    if rows.isEmpty():
        return -1
    existing = tables.list_dirs(spark, bronze_path)
    numbers = [int(d.rsplit("batch=", 1)[1]) for d in existing if "batch=" in d.rsplit("/", 1)[-1]]
    batch = max(numbers, default=-1) + 1
    tables.append_table(rows, f"{bronze_path}/batch={batch:06d}")
    return batch


def load_silver(spark: SparkSession, bronze: DataFrame, silver_path: str) -> None:
    """Clean all of bronze and append bookings whose key silver lacks."""
    rows = silver_rows(bronze.select(*RAW_SCHEMA.fieldNames()))
    tables.append_new(rows, silver_path, [KEY], partition_by=("month", "day"), schema=SILVER_SCHEMA, null_keys=False)


def read_silver(spark: SparkSession, silver_path: str) -> DataFrame:
    return tables.read_or_empty(spark, silver_path, SILVER_SCHEMA)


@dataclass
class GoldPaths:
    root: str

    def __getitem__(self, name: str) -> str:
        return f"{self.root}/{name}"


def load_gold(spark: SparkSession, silver: DataFrame, labels: DataFrame, gold_root: str) -> GoldPaths:
    """Write the six gold tables from silver; dimensions first, the fact last."""
    star = build_star(silver, labels).tables()
    paths = GoldPaths(gold_root)
    for name in ("dim_customer", "dim_driver", "dim_location"):
        tables.append_new(star[name], paths[name], GOLD_KEYS[name])
    tables.overwrite_table(star["dim_date"], paths["dim_date"])
    tables.overwrite_table(star["dim_payment"], paths["dim_payment"])
    tables.append_new(star["fact_rides"], paths["fact_rides"], GOLD_KEYS["fact_rides"])
    return paths


def read_gold(spark: SparkSession, gold_root: str) -> dict[str, DataFrame]:
    paths = GoldPaths(gold_root)
    return {name: spark.read.parquet(paths[name]) for name in GOLD_TABLES}


def register_star(spark: SparkSession, gold_root: str) -> list[str]:
    """Register the six gold tables as SQL views under their own names."""
    paths = GoldPaths(gold_root)
    tables.register_tables(spark, {name: paths[name] for name in GOLD_TABLES})
    return list(GOLD_TABLES)


@dataclass
class BatchRun:
    bronze: str
    silver: str
    gold: str
    finished: tuple[str, ...]


def run_batch(spark: SparkSession, source: Source | DataFrame, labels: DataFrame, root: str) -> BatchRun:
    """Bronze, then silver, then gold; a failing layer stops the run.

    The exception of the failing layer propagates after the layers before it
    have been written; the layers after it are not started.
    """
    run = BatchRun(f"{root}/bronze", f"{root}/silver", f"{root}/gold", ())
    load_bronze(spark, source, run.bronze)
    run.finished += ("bronze",)
    load_silver(spark, spark.read.schema(RAW_SCHEMA).parquet(run.bronze), run.silver)
    run.finished += ("silver",)
    load_gold(spark, read_silver(spark, run.silver), labels, run.gold)
    run.finished += ("gold",)
    return run
