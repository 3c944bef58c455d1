"""Where the jobs find their input tables inside a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelake.functions.schema import LOG_SCHEMA, RAW_SCHEMA
from ridelake.operators.clean import silver_rows
from ridelake.operators.star import Star, build_star
from ridelake.sources.tables import new_run_dir, overwrite_table, read_table


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def ride_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(RAW_SCHEMA).parquet(table_path(data_dir, "ride_bronze"))


def ride_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(LOG_SCHEMA).parquet(table_path(data_dir, "ride_messages"))


def ingest_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "ingest_requests"))


def name_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "name_labels"))


def silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver content over the folder's bronze, as a lazy DataFrame."""
    return silver_rows(ride_bronze(spark, data_dir))


def star(spark: SparkSession, data_dir: str, stored: bool = False) -> Star:
    """The gold star over the folder's bronze, as lazy DataFrames.

    With ``stored`` silver is written to a run folder first, for reports that
    would otherwise compute it once for the fact and again for dimensions.
    """
    rows = silver(spark, data_dir)
    if stored:
        path = new_run_dir(spark, "silver")
        overwrite_table(rows, path)
        rows = read_table(spark, path, rows.schema)
    return build_star(rows, name_labels(spark, data_dir))
