"""The ride topic: bounded replay, streaming tail and publishing.

A source is either Kafka connector options (a mapping that holds
``kafka.bootstrap.servers``) or the path of a *file log*: a Parquet folder of
rows in the Kafka envelope (key, value, topic, partition, offset, timestamp,
timestampType).  Both give the same DataFrame, so every job downstream runs
unchanged against a broker or against files.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.schema import LOG_SCHEMA
from ridelake.operators.numbering import with_start
from ridelake.sources.tables import table_exists

Source = str | Mapping[str, str]


def is_kafka(source: Source) -> bool:
    return isinstance(source, Mapping) and "kafka.bootstrap.servers" in source


def kafka_offsets(topic: str, next_offsets: Mapping[int, int], partitions: int = 0) -> str:
    """Kafka ``startingOffsets`` JSON for the given next offset per partition.

    Kafka wants every partition named: those of ``partitions`` without a next
    offset start at their beginning, which it writes as -2.
    """
    named = dict.fromkeys(range(partitions), -2) | {int(p): int(o) for p, o in next_offsets.items()}
    return json.dumps({topic: {str(p): o for p, o in sorted(named.items())}})


def topic_partitions(spark: SparkSession, source: Mapping[str, str]) -> int:
    """How many partitions the Kafka topic has by now, as its broker says."""
    jvm = spark.sparkContext._jvm
    settings = jvm.java.util.HashMap()
    for name, value in source.items():
        if name.startswith("kafka."):
            settings[name.removeprefix("kafka.")] = value
    bytes_reader = jvm.org.apache.kafka.common.serialization.ByteArrayDeserializer()
    consumer = jvm.org.apache.kafka.clients.consumer.KafkaConsumer(settings, bytes_reader, bytes_reader)
    try:
        return consumer.partitionsFor(source["subscribe"]).size()
    finally:
        consumer.close()


def replay_log(
    spark: SparkSession,
    source: Source | DataFrame,
    start: str | Mapping[int, int] = "earliest",
    end: str = "latest",
) -> DataFrame:
    """Read the log from ``start`` to ``end`` as a bounded DataFrame.

    ``start`` may be a mapping of partition to the next offset to read;
    partitions that it lacks are read from their beginning.
    """
    if isinstance(source, DataFrame):
        log = source
    elif is_kafka(source):
        reader = spark.read.format("kafka").options(**dict(source))
        if isinstance(start, Mapping):
            start = kafka_offsets(source["subscribe"], start, topic_partitions(spark, source))
        return reader.option("startingOffsets", start).option("endingOffsets", end).load()
    else:
        log = spark.read.schema(LOG_SCHEMA).parquet(source)
    if isinstance(start, Mapping) and start:
        log = log.filter(from_offsets(start))
    return log


def from_offsets(next_offsets: Mapping[int, int]) -> Column:
    """Rows at or after the next offset of their partition; unknown partitions pass."""
    pairs = []
    for p, o in next_offsets.items():
        pairs += [F.lit(int(p)), F.lit(int(o))]
    lookup = F.element_at(F.create_map(*pairs), F.col("partition"))
    return F.col("offset") >= F.coalesce(lookup, F.lit(0))


def tail_log(
    spark: SparkSession,
    source: Source,
    start: str = "latest",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Follow the log as a streaming DataFrame.

    Kafka starts at ``start`` ('latest' or 'earliest'); a file log streams the
    files already there and every file added later.
    """
    if is_kafka(source):
        return spark.readStream.format("kafka").options(**dict(source)).option("startingOffsets", start).load()
    reader = spark.readStream.schema(LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def next_offsets_of(log: DataFrame) -> dict[int, int]:
    """Next free offset per log partition (one row per partition reaches the driver)."""
    rows = log.groupBy("partition").agg(F.max("offset").alias("o")).collect()
    return {r["partition"]: r["o"] + 1 for r in rows}


def publish_events(
    messages: DataFrame,
    sink: Source,
    topic: str,
    value_col: str,
    order_cols: tuple[str, ...],
    time_col: str,
    partitions: int = 6,
) -> DataFrame | None:
    """Append messages to the topic, unkeyed.

    Kafka assigns partitions and offsets itself.  A file log spreads messages
    over the topic's ``partitions`` by a hash of ``order_cols`` and numbers
    each partition on from its stored end, by time and then ``order_cols``.
    Returned are ``order_cols`` with the partition and offset each message
    got, or None for Kafka.
    """
    value = F.encode(F.col(value_col), "UTF-8")
    if is_kafka(sink):
        opts = {k: v for k, v in dict(sink).items() if k.startswith("kafka.")}
        messages.select(value.alias("value")).write.format("kafka").options(**opts).option("topic", topic).save()
        return None
    spark = messages.sparkSession
    base = next_offsets_of(spark.read.schema(LOG_SCHEMA).parquet(sink)) if table_exists(spark, sink) else {}
    placed = messages.withColumns({"partition": F.pmod(F.xxhash64(*order_cols), F.lit(partitions)).cast("int"), "_one": F.lit(1)})
    placed = with_start(placed, "_one", F.date_trunc("hour", time_col), [time_col, *order_cols], ["partition"], "offset")
    for p, o in base.items():
        placed = placed.withColumn("offset", F.col("offset") + F.when(F.col("partition") == p, o).otherwise(0))
    placed.select(
        F.lit(None).cast("binary").alias("key"),
        value.alias("value"),
        F.lit(topic).alias("topic"),
        "partition",
        F.col("offset").cast("long").alias("offset"),
        F.col(time_col).cast("timestamp").alias("timestamp"),
        F.lit(0).alias("timestampType"),
    ).write.mode("append").parquet(sink)
    return placed.select(*order_cols, "partition", "offset")
