"""Ingest jobs: posted HTTP bodies onto the topic, and on into bronze."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.schema import RAW_SCHEMA
from ridelake.operators import ingest
from ridelake.plans import inputs, layers
from ridelake.sources import tables
from ridelake.sources.log import publish_events, replay_log

TOPIC = "ride-bookings"


def _publish(spark: SparkSession, data_dir: str) -> tuple[str, DataFrame]:
    """Check every request once, publish the accepted ones, store the rejects.

    Returns the run's folder and where in the topic each request went.
    """
    run = tables.new_run_dir(spark, "ingest")
    checked_path = f"{run}/checked"
    tables.append_table(ingest.check_bodies(inputs.ingest_requests(spark, data_dir)), checked_path)
    checked = spark.read.parquet(checked_path)
    placed = publish_events(
        ingest.accepted_messages(checked), f"{run}/log", TOPIC, "message",
        order_cols=("received_at", "request_id"), time_col="received_at",
    )
    tables.append_table(ingest.rejected_requests(checked), f"{run}/rejects")
    return run, placed


def ingest_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish accepted request bodies as unkeyed topic messages; returns what the topic then holds."""
    run, placed = _publish(spark, data_dir)
    log = replay_log(spark, f"{run}/log").select("partition", "offset", F.col("value").cast("string").alias("message"))
    return log.join(placed, ["partition", "offset"]).select("request_id", "received_at", "message")


def ingest_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests the ingest step rejects (a missing body is accepted as an empty object)."""
    checked = ingest.check_bodies(inputs.ingest_requests(spark, data_dir))
    rejects = ingest.rejected_requests(checked)
    return rejects.filter(rejects["body"].isNotNull()).select("request_id", "received_at", "body", "kind")


def ingest_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish accepted bodies, load the topic into bronze, and return each request's bronze row."""
    run, placed = _publish(spark, data_dir)
    layers.load_bronze_incremental(spark, f"{run}/log", f"{run}/bronze")
    bronze = layers.read_bronze_log(spark, f"{run}/bronze")
    return bronze.join(placed, ["partition", "offset"]).select("request_id", *RAW_SCHEMA.fieldNames())
