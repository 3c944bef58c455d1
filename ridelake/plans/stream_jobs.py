"""Streaming jobs over a data folder's topic log.

The folder's ``ride_messages`` table is staged as a file log, which the job
streams with a checkpoint under a fresh run folder.  Jobs that must survive a
restart, and those whose watermark has to move, get the log in consecutive
time ranges and are started again from their checkpoint for each.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridelake.functions import rules
from ridelake.functions.schema import BRONZE_LOG_SCHEMA
from ridelake.operators import reports
from ridelake.operators.clean import timed_silver_rows
from ridelake.plans import inputs, layers
from ridelake.sources import tables
from ridelake.sources.log import from_offsets
from ridelake.streaming import jobs, metrics

#: From here on the messages of the log arrive while the live alert job runs.
LIVE_FROM = "2024-03-07 00:00:00"


def _streamed(
    spark: SparkSession,
    data_dir: str,
    name: str,
    start: Callable[[DataFrame, jobs.StreamRun], StreamingQuery | list[StreamingQuery]],
    parts: int = 1,
) -> jobs.StreamRun:
    """Run ``start`` over the log, once for each of ``parts`` time ranges as they are appended."""
    run = jobs.StreamRun(tables.new_run_dir(spark, name))
    path = f"{run.root}/log"
    log = inputs.ride_messages(spark, data_dir)
    for part in jobs.log_segments(log, parts) if parts > 1 else [log]:
        part.write.mode("append").parquet(path)
        queries = start(jobs.topic_from(spark, path, run, "earliest"), run)
        jobs.await_all(queries if isinstance(queries, list) else [queries])
    return run


def stream_dedup_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """First message per raw booking key; the key's later messages are dropped for good."""
    run = _streamed(
        spark, data_dir, "stream-dedup", lambda log, run: jobs.start_dedup_stream(log, run.table("deduped"), run.checkpoint("dedup"))
    )
    return jobs.read_batches(spark, run.table("deduped"))


def bounded_state_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dedup whose key state expires 10 minutes of message time after the key was seen."""

    def start(log: DataFrame, run: jobs.StreamRun) -> StreamingQuery:
        return jobs.start_bounded_dedup_stream(log, run.table("deduped"), run.checkpoint("dedup"))

    return spark.read.parquet(_streamed(spark, data_dir, "bounded-dedup", start, parts=4).table("deduped"))


def _metric(spark: SparkSession, data_dir: str, metric: str) -> DataFrame:
    run = _streamed(spark, data_dir, f"stream-{metric}", lambda log, run: jobs.metric_stream(log, metric, run))
    return jobs.latest_per(jobs.read_batches(spark, run.table(f"{metric}_updates")), ("window_start",))


def cancellation_rate_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final cancellation metric of every 1-minute window of the deduplicated topic."""
    final = _metric(spark, data_dir, "cancellation")
    return final.select("window_start", "window_end", "total_rides", "driver_cancel", "incomplete", "cancel_percent")


def value_per_km_per_5min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final fare-per-km metric of every 5-minute window of completed, deduplicated rides."""
    final = _metric(spark, data_dir, "value_per_km")
    return final.select("window_start", "window_end", "sum_value", "sum_distance", "value_per_km")


def cancellation_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows whose final cancellation share exceeds 3%, with the alert text."""
    return metrics.cancellation_alerts(_metric(spark, data_dir, "cancellation")).select(
        "window_start", "window_end", "total_rides", "driver_cancel", "incomplete", "cancel_percent", "message"
    )


def value_per_km_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows whose final fare per km exceeds 50, with the alert text."""
    return metrics.value_alerts(_metric(spark, data_dir, "value_per_km")).select(
        "window_start", "window_end", "sum_value", "sum_distance", "value_per_km", "message"
    )


def alert_job_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both alert rules as one job, stopped half-way and restarted from its checkpoint."""
    return jobs.final_alerts(spark, _streamed(spark, data_dir, "alert-job", jobs.start_alerts, parts=2))


def alert_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert windows of one rule that follow each other without a gap, as one incident each."""
    return metrics.incidents(jobs.final_alerts(spark, _streamed(spark, data_dir, "alert-incidents", jobs.start_alerts)))


def live_alert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts of a job that starts on a topic with history and takes in only what arrives afterwards.

    Per partition, the messages before the first of ``LIVE_FROM`` are history.
    """
    run = jobs.StreamRun(tables.new_run_dir(spark, "live-alerts"))
    path = f"{run.root}/log"
    log = inputs.ride_messages(spark, data_dir)
    live = F.col("timestamp") >= F.lit(LIVE_FROM + " UTC").cast("timestamp")
    first = log.groupBy("partition").agg(F.coalesce(F.min(F.when(live, F.col("offset"))), F.max("offset") + 1).alias("o"))
    arrives = from_offsets({r["partition"]: r["o"] for r in first.collect()})
    log.filter(~arrives).write.parquet(path)
    queries = jobs.start_alerts(jobs.topic_from(spark, path, run), run, jobs.FOLLOW)
    try:
        for part in jobs.log_segments(log.filter(arrives), 3):
            part.write.mode("append").parquet(path)
            for q in queries:
                q.processAllAvailable()
    finally:
        for q in queries:
            q.stop()
    return jobs.final_alerts(spark, run).drop("window_end", "subject")


def bronze_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into bronze, stopped half-way and restarted from its checkpoint."""

    def start(log: DataFrame, run: jobs.StreamRun) -> StreamingQuery:
        return jobs.start_bronze_stream(log, run.table("bronze"), run.checkpoint("bronze"))

    run = _streamed(spark, data_dir, "bronze-stream", start, parts=2)
    return spark.read.schema(BRONZE_LOG_SCHEMA).parquet(run.table("bronze"))


def event_time_cancellation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancellation rate per minute of ride time; rides later than the watermark are dropped."""
    run = _streamed(spark, data_dir, "event-time", jobs.event_time_stream, parts=4)
    final = jobs.latest_per(jobs.read_batches(spark, run.table("event_time_updates")), ("window_start",))
    return final.select("window_start", "window_end", "total_rides", "driver_cancel", "incomplete", "cancel_percent")


def processing_time_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert rows of both rules with windows on each micro-batch's wall-clock time."""
    return jobs.final_alerts(spark, _streamed(spark, data_dir, "processing-time", jobs.processing_time_streams))


def approx_distinct_customers_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides and approximate distinct customers per 5-minute window of the deduplicated topic."""
    run = _streamed(spark, data_dir, "distinct-customers", jobs.distinct_customers_stream)
    return jobs.distinct_customers(spark, run)


def stream_vs_batch_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every window's final metrics as the stream has them beside those over batch silver, and whether they drift apart.

    Silver is timed by the message that each row comes from, the first one of its trimmed key.
    """
    run = _streamed(spark, data_dir, "reconciliation", jobs.start_alerts)
    bronze, silver = f"{run.root}/bronze", f"{run.root}/silver"
    tables.append_table(layers.bronze_rows(inputs.ride_messages(spark, data_dir), keep=jobs.POSITION), bronze)
    tables.append_table(timed_silver_rows(spark.read.parquet(bronze)), silver)
    flags = {c: rules.unsigned_number(F.col(c)) for c in metrics.METRICS["cancellation"].columns}
    rows = spark.read.parquet(silver).withColumns(flags)
    sides = []
    for name, metric in metrics.METRICS.items():
        streamed = jobs.latest_per(jobs.read_batches(spark, run.table(f"{name}_updates")), ("window_start",))
        sides.append([
            df.select(F.lit(name).alias("metric"), "window_start", "window_end", F.col(metric.rides).alias("rides"), F.col(metric.value).alias("value"))
            for df in (streamed, metric.with_value(metric.sums(rows)))
        ])
    return metrics.drift(*[one.unionByName(other) for one, other in zip(*sides, strict=True)])


def window_table_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """The metrics' update tables after merging, while the streams ran and at the end: one current row per window."""
    run = _streamed(spark, data_dir, "compaction", lambda log, run: jobs.start_alerts(log, run, merge_every=2), parts=4)
    for metric in metrics.METRICS:
        jobs.merge_updates(spark, run, metric)
    return jobs.stored_windows(spark, run)


def driver_repositioning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where drivers go between rides of the deduplicated topic, to find empty runs."""
    return reports.driver_repositioning(stream_dedup_bookings(spark, data_dir))
