"""Streaming jobs over the ride topic.

Every job takes the topic as a stream from ``topic_from``, so it runs against
Kafka or a file log.  Sinks are exactly-once: the Parquet file sink commits through its
own log, and ``foreachBatch`` sinks overwrite one folder per batch id, so a
batch re-run after a failure replaces its own output instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridelake.functions import rules
from ridelake.functions.schema import LOG_SCHEMA
from ridelake.operators.decode import decode_raw, decode_typed
from ridelake.sources import tables
from ridelake.sources.log import Source, from_offsets, is_kafka, tail_log
from ridelake.streaming import metrics
from ridelake.streaming.dedup import ORDER, store_first

POSITION = ("partition", "offset", "timestamp")

#: Triggers: take what the topic holds and end, or follow it until stopped.
AVAILABLE = {"availableNow": True}
FOLLOW = {"processingTime": "0 seconds"}


def typed_stream(log: DataFrame) -> DataFrame:
    """Streaming log rows decoded with the typed schema, position kept."""
    return decode_typed(log, "value", keep=POSITION)


def bronze_stream(log: DataFrame) -> DataFrame:
    return decode_raw(log, "value", keep=("partition", "offset"))


def stamp_time(df: DataFrame, time_col: str | None = None, name: str = "event_time") -> DataFrame:
    """Add the event time: a given column as TIMESTAMP, or the processing time."""
    t = F.current_timestamp() if time_col is None else F.col(time_col).cast("timestamp")
    return df.withColumn(name, t)


def with_lateness(df: DataFrame, time_col: str, delay: str = "10 minutes") -> DataFrame:
    """Let rows come ``delay`` behind the latest time seen; older ones are dropped as late."""
    return df.withWatermark(time_col, delay)


def log_segments(log: DataFrame, segments: int) -> list[DataFrame]:
    """A bounded log cut into ``segments`` consecutive time ranges of about equal size, in time order."""
    us = F.unix_micros("timestamp").cast("double")
    cuts = sorted(set(log.select(us.alias("us")).approxQuantile("us", [i / segments for i in range(1, segments)], 0.001)))
    bounds = [float("-inf"), *cuts, float("inf")]
    return [log.filter((us >= low) & (us < high)) for low, high in zip(bounds[:-1], bounds[1:], strict=True)]


@dataclass
class StreamRun:
    """Where one streaming job keeps its checkpoint and output."""

    root: str

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"

    def table(self, name: str) -> str:
        return f"{self.root}/tables/{name}"


def topic_from(spark: SparkSession, source: Source, run: StreamRun, start: str = "latest") -> DataFrame:
    """The topic as a stream from 'earliest' or 'latest'.

    Kafka keeps the newest position in the query's checkpoint.  For a file log
    it is written to the run's folder when the job first starts, so a restart
    goes on with what came since.
    """
    log = tail_log(spark, source, start)
    if start != "latest" or is_kafka(source):
        return log
    path = run.table("start")
    if not tables.committed(spark, path):
        stored = spark.read.schema(LOG_SCHEMA).parquet(source)
        stored.groupBy("partition").agg((F.max("offset") + 1).alias("next")).write.mode("overwrite").parquet(path)
    known = {r["partition"]: r["next"] for r in spark.read.parquet(path).collect()}
    return log.filter(from_offsets(known)) if known else log


def update_batches(path: str) -> Callable[[DataFrame, int], None]:
    """A foreachBatch sink writing each update batch to its own folder (idempotent)."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(tables.batch_folder(path, batch_id))

    return sink


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """All committed batch folders written by ``update_batches``."""
    done = tables.batches_before(spark, path)
    if not done:
        raise FileNotFoundError(f"no committed batches under {path}")
    return spark.read.parquet(*done)


def latest_per(updates: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """The last update of each key (highest batch id)."""
    cols = [c for c in updates.columns if c not in keys and c != "batch_id"]
    last = updates.groupBy(*keys).agg(F.max_by(F.struct(*cols), "batch_id").alias("_last"))
    return last.select(*keys, *[F.col(f"_last.{c}").alias(c) for c in cols])


def metric_and_alert_sink(updates_path: str, alerts_path: str, rule: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch sink writing the batch's window updates and its alerts."""
    updates, alerts = update_batches(updates_path), alert_sink(alerts_path, rule)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            updates(batch, batch_id)
            alerts(batch, batch_id)
        finally:
            batch.unpersist()

    return sink


def merge_updates(spark: SparkSession, run: StreamRun, metric: str, batch_id: int | None = None) -> None:
    """Merge a metric's finished micro-batches: the newest row of each window, and every alert."""

    def newest(rows: DataFrame) -> DataFrame:
        return latest_per(rows.withColumn("_batch", F.col("batch_id")), ("window_start",)).withColumnRenamed("_batch", "batch_id")

    tables.merge_batches(spark, run.table(f"{metric}_updates"), newest, batch_id)
    tables.merge_batches(spark, f"{run.table('alerts')}/rule={metric}", batch_id=batch_id)


def stored_windows(spark: SparkSession, run: StreamRun) -> DataFrame:
    """metric, window_start, window_end and value as the update tables hold them: one row per window right after a merge."""
    return reduce(DataFrame.unionByName, [
        read_batches(spark, run.table(f"{name}_updates")).select(
            F.lit(name).alias("metric"), "window_start", "window_end", F.col(metric.value).alias("value")
        )
        for name, metric in metrics.METRICS.items()
    ])


def metric_stream(
    log: DataFrame, metric: str, run: StreamRun, trigger: Mapping[str, object] = AVAILABLE, merge_every: int = 50
) -> StreamingQuery:
    """Start one windowed metric over the deduplicated topic.

    Each micro-batch adds its new rides to the sums of the windows they fall
    in.  Every window changed goes to the metric's update table, and those
    above the rule's threshold to the alert table.  Before every
    ``merge_every``-th batch the finished ones are merged.
    """
    rule = metrics.METRICS[metric]
    updates, write = run.table(f"{metric}_updates"), metric_and_alert_sink(run.table(f"{metric}_updates"), run.table("alerts"), metric)

    def sink(batch: DataFrame, batch_id: int) -> None:
        if batch_id % merge_every == 0:
            merge_updates(batch.sparkSession, run, metric, batch_id)
        changed = rule.sums(store_first(batch, batch_id, run.table(f"{metric}_first")))
        earlier = tables.batches_before(batch.sparkSession, updates, batch_id)
        if earlier:
            before = latest_per(batch.sparkSession.read.parquet(*earlier).drop(rule.value), ("window_start",))
            before = before.join(changed.select("window_start"), "window_start", "left_semi")
            changed = metrics.added_up(changed.unionByName(before))
        write(rule.with_value(changed), batch_id)

    return (
        typed_stream(log).select("Booking_ID", *ORDER, *rule.columns)
        .writeStream.option("checkpointLocation", run.checkpoint(metric)).trigger(**trigger).foreachBatch(sink).start()
    )


def alert_sink(path: str, rule: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch sink: the batch's alerts for one rule, written once per batch id."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        update_batches(f"{path}/rule={rule}")(metrics.alerts_of(rule, batch), batch_id)

    return sink


def start_alerts(
    log: DataFrame, run: StreamRun, trigger: Mapping[str, object] = AVAILABLE, merge_every: int = 50
) -> list[StreamingQuery]:
    """Both alert rules as two queries of one job, writing to one alert table."""
    return [metric_stream(log, metric, run, trigger, merge_every) for metric in ("cancellation", "value_per_km")]


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait until every query has ended; when one fails, stop the others and raise its error."""
    try:
        while True:
            for q in queries:
                if q.exception() is not None:
                    raise q.exception()
            active = [q for q in queries if q.isActive]
            if not active:
                return
            active[0].awaitTermination(1)
    finally:
        for q in queries:
            if q.isActive:
                q.stop()


def final_alerts(spark: SparkSession, run: StreamRun, rules_: tuple[str, ...] = ("cancellation", "value_per_km")) -> DataFrame:
    """Per (rule, window), the alert of the window's last update, if that update alerts.

    A window that crossed its threshold early but ended below it is left out,
    so the result matches the alerts over the windows' final values.
    """
    last = [(rule, latest_per(read_batches(spark, run.table(f"{rule}_updates")), ("window_start",))) for rule in rules_]
    return reduce(DataFrame.unionByName, [metrics.alerts_of(rule, values) for rule, values in last])


def start_bronze_stream(log: DataFrame, bronze_path: str, checkpoint: str, trigger: Mapping[str, object] = AVAILABLE) -> StreamingQuery:
    """Append every message to bronze exactly once, positions kept."""
    rows = bronze_stream(log)
    return (
        rows.writeStream.format("parquet")
        .option("path", bronze_path)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def start_dedup_stream(log: DataFrame, out_path: str, checkpoint: str, trigger: Mapping[str, object] = AVAILABLE) -> StreamingQuery:
    """Keep the first message of each raw booking key for good, in a folder per micro-batch."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        store_first(batch, batch_id, out_path)

    return typed_stream(log).writeStream.option("checkpointLocation", checkpoint).trigger(**trigger).foreachBatch(sink).start()


def start_bounded_dedup_stream(
    log: DataFrame, out_path: str, checkpoint: str, lateness: str = "10 minutes", trigger: Mapping[str, object] = AVAILABLE
) -> StreamingQuery:
    """Keep one message of each raw booking key until the watermark has passed it; then the key is admitted again."""
    deduped = with_lateness(typed_stream(log), "timestamp", lateness).dropDuplicatesWithinWatermark(["Booking_ID"])
    return (
        deduped.writeStream.format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def event_time_stream(
    log: DataFrame, run: StreamRun, lateness: str = "10 minutes", trigger: Mapping[str, object] = AVAILABLE
) -> StreamingQuery:
    """Cancellation rate per minute timed by the ride's own date and time.

    The watermark trails the largest ride time seen by ``lateness``; rides
    older than that are dropped as late, and duplicate keys are dropped while
    they are within the watermark.
    """
    typed = typed_stream(log)
    timed = typed.withColumn("ride_time", rules.ride_moment(rules.strict_date("Date"), rules.strict_time("Time")))
    timed = with_lateness(timed.filter(F.col("ride_time").isNotNull()), "ride_time", lateness)
    deduped = timed.dropDuplicatesWithinWatermark(["Booking_ID"])
    frame = metrics.cancellation_rate(deduped, "ride_time")
    return (
        frame.writeStream.outputMode("update")
        .option("checkpointLocation", run.checkpoint("event_time"))
        .trigger(**trigger)
        .foreachBatch(update_batches(run.table("event_time_updates")))
        .start()
    )


def processing_time_streams(log: DataFrame, run: StreamRun, trigger: Mapping[str, object] = AVAILABLE) -> list[StreamingQuery]:
    """The alert rules timed by the wall clock of each micro-batch.

    Every message of a micro-batch gets that batch's processing time, so the
    windows say when the job saw the rides, not when they were booked.
    """
    queries = []
    for rule in ("cancellation", "value_per_km"):
        typed = typed_stream(log)
        stamped = with_lateness(stamp_time(typed), "event_time").dropDuplicates(["Booking_ID"])
        frame = (
            metrics.cancellation_rate(stamped, "event_time")
            if rule == "cancellation"
            else metrics.value_per_km(stamped, "event_time")
        )
        queries.append(
            frame.writeStream.outputMode("update")
            .option("checkpointLocation", run.checkpoint(f"processing_{rule}"))
            .trigger(**trigger)
            .foreachBatch(metric_and_alert_sink(run.table(f"{rule}_updates"), run.table("alerts"), rule))
            .start()
        )
    return queries


def distinct_customers_stream(
    log: DataFrame, run: StreamRun, window: str = "5 minutes", log_size: int = 14, trigger: Mapping[str, object] = AVAILABLE
) -> StreamingQuery:
    """Rides and a sketch of the customers per window of the deduplicated topic; ``distinct_customers`` adds them up.

    A sketch of 2**14 registers is off by less than 1% in two of three windows.
    """
    updates = update_batches(run.table("distinct_customers_updates"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        first = store_first(batch, batch_id, run.table("distinct_customers_first"))
        found = first.groupBy(F.window("timestamp", window)).agg(
            F.count(F.lit(1)).alias("rides"), F.hll_sketch_agg("Customer_ID", log_size).alias("customers")
        )
        updates(found.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "rides", "customers"), batch_id)

    rows = typed_stream(log).select("Booking_ID", *ORDER, "Customer_ID")
    return rows.writeStream.option("checkpointLocation", run.checkpoint("distinct_customers")).trigger(**trigger).foreachBatch(sink).start()


def distinct_customers(spark: SparkSession, run: StreamRun) -> DataFrame:
    """Rides and approximate distinct customers of every window so far."""
    updates = read_batches(spark, run.table("distinct_customers_updates"))
    return updates.groupBy("window_start", "window_end").agg(
        F.sum("rides").alias("rides"), F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("approx_customers")
    )
