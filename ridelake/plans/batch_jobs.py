"""Batch jobs over a data folder: the layer loads and their checks.

Each job takes a Spark session and the folder holding the input tables,
writes what it must into a fresh folder under the session's work root, and
returns its result read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.schema import RAW_SCHEMA, SILVER_SCHEMA
from ridelake.operators.clean import KEY, clean_bronze, dedup_by_key
from ridelake.operators.decode import decode_typed
from ridelake.plans import inputs, lake, layers
from ridelake.sources import tables

#: The corporate account that asked to be erased.
ERASED_CUSTOMER = "CID9990000001"


def bronze_replay_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the whole topic into a new bronze folder and read it back."""
    path = tables.new_run_dir(spark, "bronze") + "/bronze"
    layers.load_bronze(spark, inputs.ride_messages(spark, data_dir), path)
    return spark.read.schema(RAW_SCHEMA).parquet(path)


def bronze_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two incremental loads of the topic; the second finds nothing new."""
    path = tables.new_run_dir(spark, "bronze-log") + "/bronze"
    log = inputs.ride_messages(spark, data_dir)
    layers.load_bronze_incremental(spark, log, path)
    layers.load_bronze_incremental(spark, log, path)
    return layers.read_bronze_log(spark, path)


def dedup_bookings_by_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """First message of each trimmed booking key, by (offset, partition)."""
    path = tables.new_run_dir(spark, "bronze-log") + "/bronze"
    layers.load_bronze_incremental(spark, inputs.ride_messages(spark, data_dir), path)
    bronze = layers.read_bronze_log(spark, path)
    keyed = bronze.filter(F.col(KEY).isNotNull()).withColumn(KEY, F.trim(KEY))
    first = dedup_by_key(keyed, [KEY], order_by=[F.col("offset"), F.col("partition")])
    return first.select(*bronze.columns)


def silver_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all of bronze into an empty silver folder and read it back."""
    path = tables.new_run_dir(spark, "silver") + "/silver"
    layers.load_silver(spark, inputs.ride_bronze(spark, data_dir), path)
    return layers.read_silver(spark, path)


def _gold(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    run = tables.new_run_dir(spark, "gold")
    silver_path, gold_root = f"{run}/silver", f"{run}/gold"
    layers.load_silver(spark, inputs.ride_bronze(spark, data_dir), silver_path)
    layers.load_gold(spark, layers.read_silver(spark, silver_path), inputs.name_labels(spark, data_dir), gold_root)
    return silver_path, gold_root


def gold_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver then the star schema; returns the stored ride fact."""
    _, gold_root = _gold(spark, data_dir)
    return spark.read.parquet(f"{gold_root}/fact_rides")


def _gold_table(name: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        _, gold_root = _gold(spark, data_dir)
        return spark.read.parquet(f"{gold_root}/{name}")

    job.__name__ = name
    job.__doc__ = f"Silver then the star schema; returns the stored {name} table."
    return job


fact_rides = _gold_table("fact_rides")
dim_customer = _gold_table("dim_customer")
dim_driver = _gold_table("dim_driver")
dim_payment = _gold_table("dim_payment")
dim_location = _gold_table("dim_location")
dim_date = _gold_table("dim_date")


def table_counts(spark: SparkSession, gold_root: str) -> DataFrame:
    parts = [
        spark.read.parquet(f"{gold_root}/{name}").groupBy().count().select(
            F.lit(name).alias("table_name"), F.col("count").alias("row_count")
        )
        for name in layers.GOLD_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def gold_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the gold load twice over one silver; report each table's row count."""
    silver_path, gold_root = _gold(spark, data_dir)
    layers.load_gold(spark, layers.read_silver(spark, silver_path), inputs.name_labels(spark, data_dir), gold_root)
    return table_counts(spark, gold_root)


def star_sql_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the six gold tables for SQL and count each through SQL."""
    _, gold_root = _gold(spark, data_dir)
    names = layers.register_star(spark, gold_root)
    parts = []
    for name in names:
        width = len(spark.table(name).columns)
        parts.append(
            spark.sql(f"SELECT '{name}' AS table_name, CAST({width} AS INT) AS column_count, COUNT(*) AS row_count FROM {name}")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def batch_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic log to bronze, silver and gold; returns the stored fact."""
    root = tables.new_run_dir(spark, "batch")
    run = layers.run_batch(spark, inputs.ride_messages(spark, data_dir), inputs.name_labels(spark, data_dir), root)
    return spark.read.parquet(f"{run.gold}/fact_rides")


def cleaned_bronze_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver's cleaning of every keyed bronze row, before deduplication."""
    return clean_bronze(inputs.ride_bronze(spark, data_dir))


def decode_typed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every topic message with the stream's typed schema and its position."""
    return decode_typed(inputs.ride_messages(spark, data_dir), "value", keep=("partition", "offset", "timestamp"))


def silver_partition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and years per stored (month, day) partition of a fresh silver load."""
    path = tables.new_run_dir(spark, "silver") + "/silver"
    layers.load_silver(spark, inputs.ride_bronze(spark, data_dir), path)
    silver = spark.read.schema(SILVER_SCHEMA).parquet(path)
    return silver.groupBy("month", "day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.array_sort(F.collect_set("year")).alias("years"),
    )


def customer_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each layer before one large account was erased, and after all loads ran again."""
    return lake.erased_customer(spark, inputs.ride_messages(spark, data_dir), inputs.name_labels(spark, data_dir), ERASED_CUSTOMER)
