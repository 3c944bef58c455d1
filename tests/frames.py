"""Comparing query results as multisets of rows."""

from __future__ import annotations

import json
import math

import duckdb
import pandas as pd
from pyspark.sql import functions as F

from ridelake.functions.schema import LOG_SCHEMA

RIDE_TABLES = ("ride_bronze", "ride_messages", "ingest_requests", "name_labels")


def duck_views(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RIDE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None).to_pydatetime() if v.tzinfo else v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, int) and not isinstance(v, bool):
        return float(v)
    return v


def rows_of(records: list[tuple]) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in records]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def spark_rows(df) -> list[tuple]:
    return rows_of([tuple(r) for r in df.collect()])


def duck_rows(con, sql: str) -> list[tuple]:
    return rows_of(con.sql(sql).fetchall())


def assert_same(left: list[tuple], right: list[tuple]) -> None:
    assert len(left) == len(right), f"{len(left)} rows against {len(right)}"
    for a, b in zip(left, right):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=1e-6, abs_tol=1e-6), (a, b)
            else:
                assert x == y, (a, b)


def ride_log(spark, rows):
    """Rows of (partition, offset, second, ride)."""
    start = 1_709_600_000
    values = [(p, o, start + s, json.dumps(r)) for p, o, s, r in rows]
    log = spark.createDataFrame(values, "partition int, offset long, s long, v string")
    named = log.select(
        F.lit(None).cast("binary").alias("key"), F.encode("v", "UTF-8").alias("value"), F.lit("t").alias("topic"),
        "partition", "offset", F.timestamp_seconds("s").alias("timestamp"), F.lit(0).alias("timestampType"),
    )
    return spark.createDataFrame(named.rdd, LOG_SCHEMA)
