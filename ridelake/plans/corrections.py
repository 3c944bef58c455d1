"""A lake whose rides follow their later corrections.

A booking can be reported again after it was stored, such as a completed ride
that was cancelled after all.  Here silver and the fact hold the newest message
of every booking, so revenue counts only what still stands.  Each run works out
anew the bookings that new messages name and replaces the day partitions that
hold a changed one.

The new content of those partitions is written to ``merges`` before any of
them is touched.  A run that stops half-way is therefore finished by the next,
from that copy.  Readers may meet some days replaced and others not yet.  One
writer at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType, TimestampType

from ridelake.functions.schema import BRONZE_LOG_SCHEMA, FACT_COLUMNS, SILVER_SCHEMA
from ridelake.operators.clean import KEY, add_date_parts, cleaned_columns, dedup_by_key, only_new, require_keys
from ridelake.operators.star import build_star, dim_date, fact_rides
from ridelake.plans import layers
from ridelake.plans.lake import DIMENSIONS, Lake, finished, without_erased
from ridelake.sources import tables
from ridelake.sources.log import Source
from ridelake.sources.tables import read_folders

POSITION = ("timestamp", "partition", "offset")
DAY = ("month", "day")
_SENT = [StructField("timestamp", TimestampType()), StructField("digest", StringType())]
BRONZE = StructType(_SENT + BRONZE_LOG_SCHEMA.fields)
SILVER = StructType([*SILVER_SCHEMA.fields, _SENT[0], *BRONZE_LOG_SCHEMA.fields[:2]])
MERGE = StructType([*SILVER.fields, StructField("current", BooleanType())])


def newest_versions(bronze: DataFrame) -> DataFrame:
    """Of every booking the cleaned row of its newest message by ``POSITION``, NULLs included.

    A message equal to an earlier one of the booking, byte for byte, is a
    re-send and never the newest.  Rows without a key are left out.
    """
    rows = require_keys(bronze).select(*cleaned_columns(), *POSITION, "digest")
    sent = dedup_by_key(rows, [KEY, "digest"], order_by=[F.col(c) for c in POSITION])
    latest_first = [-F.unix_micros("timestamp"), -F.col("partition"), -F.col("offset")]
    return add_date_parts(dedup_by_key(sent.drop("digest"), [KEY], order_by=latest_first)).select(*SILVER.fieldNames())


def stored_silver(spark: SparkSession, lake: Lake) -> DataFrame:
    """Silver with each ride's position in the log."""
    return tables.read_or_empty(spark, lake["silver"], SILVER)


def stored_fact(spark: SparkSession, lake: Lake) -> DataFrame:
    """The ride fact: one row per booking, as its newest message has it."""
    return spark.read.parquet(lake["fact_rides"]).select(*FACT_COLUMNS)


def _day() -> F.Column:
    """The day partition as a number, 0 for rides without a date."""
    return F.coalesce(F.col("month") * 100 + F.col("day"), F.lit(0))


def _changed(spark: SparkSession, lake: Lake, new: list[str], old: list[str]) -> DataFrame:
    """The newest version of each booking named in the ``new`` bronze folders, if silver holds another or none."""
    rows = read_folders(spark, new, BRONZE)
    if old:
        named = rows.select(F.trim(KEY).alias("_named"))
        earlier = read_folders(spark, old, BRONZE)
        rows = rows.unionByName(earlier.join(named, F.trim(earlier[KEY]) == named["_named"], "left_semi"))
    return only_new(newest_versions(rows), stored_silver(spark, lake), [KEY, *POSITION])


def prepare_merge(spark: SparkSession, lake: Lake) -> None:
    """Write the new content of all days with changed bookings, for the bronze batches not merged yet.

    Replaced rows stay in it, marked as no longer current, so that it also
    names the days that corrections leave without any ride.
    """
    bronze, merged = finished(spark, lake["bronze"]), max(finished(spark, lake["merges"]), default="")
    new = [folder for name, folder in bronze.items() if name > merged]
    if not new:
        return
    aside = f"{tables.new_run_dir(spark, 'corrections')}/changed"
    tables.overwrite_table(_changed(spark, lake, new, [d for d in bronze.values() if d not in new]), aside)
    changed, silver = read_folders(spark, [aside], SILVER), stored_silver(spark, lake)
    replaced = silver.join(changed.select(KEY), KEY, "left_semi")
    days = changed.select(_day().alias("d")).union(replaced.select(_day())).distinct()
    touched = silver.filter(_day().isin([r["d"] for r in days.collect()]))
    marked = touched.join(changed.select(KEY, F.lit(False).alias("current")), KEY, "left").fillna(True, ["current"])
    tables.overwrite_table(changed.withColumn("current", F.lit(True)).unionByName(marked), f"{lake['merges']}/{max(bronze)}")


def finish_merge(spark: SparkSession, labels: DataFrame, lake: Lake) -> int:
    """Put the last prepared merge in place and empty it; returns the days replaced.

    Doing it again after a stop gives the same tables.
    """
    merges = finished(spark, lake["merges"])
    if not merges:
        return 0
    folder = merges[max(merges)]
    rows = read_folders(spark, [folder], MERGE)
    days = rows.groupBy(*DAY).agg(F.max("current").alias("has_rides")).collect()
    if days:
        current = rows.filter("current").drop("current")
        star = build_star(current.select(*SILVER_SCHEMA.fieldNames()), labels).tables()
        for table, key in DIMENSIONS.items():
            tables.append_new(star[table], lake[table], [key])
        for table, content in (("silver", current), ("fact_rides", fact_rides(current.toDF(*map(str.lower, current.columns)), keep=DAY))):
            tables.replace_partitions(content, lake[table], DAY)
            for day in days:
                if not day["has_rides"]:
                    part = "/".join(f"{c}={'__HIVE_DEFAULT_PARTITION__' if day[c] is None else day[c]}" for c in DAY)
                    tables.overwrite_table(content.drop(*DAY).limit(0), f"{lake[table]}/{part}")
        tables.overwrite_table(spark.createDataFrame([], MERGE), folder)
    return len(days)


def refresh(spark: SparkSession, source: Source | DataFrame, labels: DataFrame, lake: Lake) -> int:
    """Take what is new in the topic, corrections included, through all layers; returns the days replaced."""
    finish_merge(spark, labels, lake)
    if not tables.table_exists(spark, lake["dim_date"]):
        tables.overwrite_table(dim_date(spark), lake["dim_date"])
    layers.load_bronze_incremental(
        spark, source, lake["bronze"], lambda rows: without_erased(spark, lake, rows), position=(*POSITION, "digest")
    )
    prepare_merge(spark, lake)
    return finish_merge(spark, labels, lake)
