"""Data-quality reports over bronze and the topic log.

They show what silver's rules drop or null, and what the stream's typed
schema silently loses, so senders and the cleaning rules can be fixed.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ridelake.functions import rules
from ridelake.functions.json_shape import json_shape
from ridelake.functions.schema import FIELD_NAMES, FLAGS, MEASURES, TYPED_SCHEMA
from ridelake.operators.clean import KEY, cleaned_columns
from ridelake.operators.decode import decode_typed

MEASURE_OR_FLAG = MEASURES + FLAGS


def _stack(df: DataFrame, cols, value_name: str = "raw_text") -> DataFrame:
    """One row per (column_name, value) of the given columns."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias(value_name)) for c in cols])
    return df.select(F.explode(pairs).alias("p")).select("p.column_name", f"p.{value_name}")


def measure_parse_failures(bronze: DataFrame) -> DataFrame:
    """Raw measure texts that silver's numeric rule turns into NULL, with counts."""
    keyed = bronze.filter(F.col(KEY).isNotNull())
    stacked = _stack(keyed, MEASURES)
    bad = stacked.filter(rules.is_unparseable_number(F.trim("raw_text")))
    return bad.groupBy("column_name", "raw_text").agg(F.count(F.lit(1)).alias("rows"))


def _date_fails(c) -> F.Column:
    t = F.trim(c)
    return t.isNotNull() & rules.strict_date(t).isNull()


def _time_fails(c) -> F.Column:
    t = F.trim(c)
    return t.isNotNull() & rules.strict_time(t).isNull()


def date_time_parse_failures(bronze: DataFrame) -> DataFrame:
    keyed = bronze.filter(F.col(KEY).isNotNull())
    stacked = _stack(keyed, ["Date", "Time"])
    fails = F.when(F.col("column_name") == "Date", _date_fails(F.col("raw_text"))).otherwise(_time_fails(F.col("raw_text")))
    return stacked.filter(fails).groupBy("column_name", "raw_text").agg(F.count(F.lit(1)).alias("rows"))


def bronze_quality_report(bronze: DataFrame) -> DataFrame:
    """Per bronze column: NULLs, blanks, padding, unparseable and distinct values."""
    stacked = _stack(bronze, FIELD_NAMES, "v")
    v = F.col("v")
    trimmed = F.trim(v)
    name = F.col("column_name")
    unparseable = (
        F.when(name.isin(*MEASURES), rules.is_unparseable_number(trimmed))
        .when(name == "Date", rules.strict_date(trimmed).isNull())
        .when(name == "Time", rules.strict_time(trimmed).isNull())
        .otherwise(F.lit(False))
    )
    flagged = stacked.select(
        "column_name",
        "v",
        v.isNull().alias("is_null"),
        (trimmed == "").alias("is_blank"),
        (v != trimmed).alias("is_padded"),
        (v.isNotNull() & (trimmed != "") & unparseable).alias("is_bad"),
    )
    # Count distinct values with a pre-aggregation on (column, value), so a
    # value repeated in many rows is combined before it is shuffled.
    per_value = flagged.groupBy("column_name", "v").agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.col("is_null").cast("int")).alias("is_null"),
        F.max(F.col("is_blank").cast("int")).alias("is_blank"),
        F.max(F.col("is_padded").cast("int")).alias("is_padded"),
        F.max(F.col("is_bad").cast("int")).alias("is_bad"),
    )
    return per_value.groupBy("column_name").agg(
        F.sum("n").alias("total"),
        F.coalesce(F.sum(F.when(F.col("is_null") == 1, F.col("n"))), F.lit(0)).alias("nulls"),
        F.coalesce(F.sum(F.when(F.col("is_blank") == 1, F.col("n"))), F.lit(0)).alias("blanks"),
        F.coalesce(F.sum(F.when(F.col("is_padded") == 1, F.col("n"))), F.lit(0)).alias("padded"),
        F.coalesce(F.sum(F.when(F.col("is_bad") == 1, F.col("n"))), F.lit(0)).alias("unparseable"),
        F.count("v").alias("distinct_values"),
    )


def replay_duplicate_rate(bronze: DataFrame) -> DataFrame:
    """Share of exact repeats among bronze rows per booking month."""
    month = F.trunc(rules.strict_date(F.trim("Date")), "month")
    per_row = bronze.groupBy(*FIELD_NAMES).agg(F.count(F.lit(1)).alias("n"))
    agg = per_row.groupBy(month.alias("month_start")).agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return agg.select(
        "month_start", "rows", "distinct_rows", ((F.col("rows") - F.col("distinct_rows")) / F.col("rows")).alias("repeat_share")
    )


def silver_rejects(bronze: DataFrame) -> DataFrame:
    """Bronze rows silver does not keep, each with its reason.

    'null_key' rows lack a key; 'exact_repeat' rows copy an earlier keyed row
    in all 22 fields (every copy beyond the first); 'superseded' rows are the
    further distinct versions of a key beyond the one silver keeps.
    """
    null_key = bronze.filter(F.col(KEY).isNull()).select(*FIELD_NAMES, F.lit("null_key").alias("reason"))
    # One shuffle and one sort bring the rows of a booking together, least cleaned version first and copies
    # side by side.  Silver keeps that version; if several raw ones clean to it, the first counts as kept.
    cleaned = [c.alias(f"_clean_{name}") for name, c in zip(FIELD_NAMES, cleaned_columns(), strict=True)]
    keyed = bronze.filter(F.col(KEY).isNotNull()).withColumn("_key", F.trim(KEY)).repartition("_key")
    order = Window.partitionBy("_key").orderBy(*[f"_clean_{c}" for c in FIELD_NAMES if c != KEY], *FIELD_NAMES)
    copy = reduce(and_, [F.lag(c).over(order).eqNullSafe(F.col(c)) for c in FIELD_NAMES])
    reason = F.when(F.row_number().over(order) > 1, F.when(copy, "exact_repeat").otherwise("superseded"))
    dropped = keyed.select("*", *cleaned).select(*FIELD_NAMES, reason.alias("reason")).filter("reason is not null")
    return null_key.unionByName(dropped)


def silver_reject_counts(rejects: DataFrame) -> DataFrame:
    reasons = rejects.sparkSession.createDataFrame([("null_key",), ("exact_repeat",), ("superseded",)], "reason string")
    agg = rejects.groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))
    return reasons.join(agg, "reason", "left").select("reason", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))


def conflicting_bookings(bronze: DataFrame) -> DataFrame:
    """Keys whose cleaned bronze rows disagree, with the columns that differ."""
    cleaned = bronze.filter(F.col(KEY).isNotNull()).select(*cleaned_columns())
    versions = cleaned.groupBy(*FIELD_NAMES).agg(F.count(F.lit(1)).alias("n"))
    others = [c for c in FIELD_NAMES if c != KEY]
    # A column differs when the key's versions hold more than one value for it
    # (NULL counted as a value): compare the least and greatest value and NULL presence.
    aggs = [F.sum("n").alias("rows"), F.count(F.lit(1)).alias("versions"), F.collect_set("Booking_Status").alias("_statuses")]
    for c in others:
        aggs += [
            F.min(c).alias(f"_min_{c}"),
            F.max(c).alias(f"_max_{c}"),
            F.max(F.col(c).isNull().cast("int")).alias(f"_hasnull_{c}"),
            F.min(F.col(c).isNull().cast("int")).alias(f"_allnull_{c}"),
        ]
    per_key = versions.groupBy(KEY).agg(*aggs).filter(F.col("versions") > 1)
    differs = []
    for c in others:
        d = (F.col(f"_min_{c}") != F.col(f"_max_{c}")) | ((F.col(f"_hasnull_{c}") == 1) & (F.col(f"_allnull_{c}") == 0))
        differs.append(F.when(d, F.lit(c)))
    diff_cols = F.array_sort(F.filter(F.array(*differs), lambda x: x.isNotNull()))
    return per_key.select(
        KEY, "rows", "versions", F.array_sort("_statuses").alias("statuses"), diff_cols.alias("differing_columns")
    )


def _shaped(log: DataFrame) -> DataFrame:
    text = F.col("value").cast("string")
    return log.select("partition", "offset", "timestamp", text.alias("value_text"), json_shape(text).alias("shape"))


def malformed_messages(log: DataFrame) -> DataFrame:
    """Messages that cannot become a keyed ride, with the reason."""
    shaped = _shaped(log)
    kind = F.col("shape.kind")
    key_type = F.col("shape.types")[KEY]
    reason = F.when(kind.isNull() | (kind != "object"), "not_object").when(
        key_type.isNull() | (key_type == "null"), "no_key"
    )
    return shaped.select("partition", "offset", "timestamp", "value_text", reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def schema_drift_keys(log: DataFrame) -> DataFrame:
    """Top-level keys outside the fixed ride schema, with their message span."""
    shaped = _shaped(log).filter(F.col("shape.kind") == "object")
    keys = shaped.select("timestamp", F.explode("shape.keys").alias("key_name"))
    unknown = keys.filter(~F.col("key_name").isin(*FIELD_NAMES))
    return unknown.groupBy("key_name").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    )


def quoted_number_report(log: DataFrame) -> DataFrame:
    """Per numeric field: messages with a value, values the typed schema nulls, quoted values."""
    text = F.col("value").cast("string")
    typed = F.from_json(text, TYPED_SCHEMA)
    shaped = log.select(json_shape(text).alias("shape"), typed.alias("t")).filter(F.col("shape.kind") == "object")
    cells = []
    for f in MEASURE_OR_FLAG:
        jt = F.col("shape.types")[f]
        present = jt.isNotNull() & (jt != "null")
        cells.append(
            F.struct(
                F.lit(f).alias("field"),
                present.alias("present"),
                (present & (F.col(f"t.{f}").isNull() | (jt == "string"))).alias("nulled"),
                (jt == "string").alias("quoted"),
            )
        )
    stacked = shaped.select(F.explode(F.array(*cells)).alias("c")).select("c.*")
    agg = stacked.groupBy("field").agg(
        F.count(F.when(F.col("present"), 1)).alias("present"),
        F.count(F.when(F.col("nulled"), 1)).alias("nulled"),
        F.count(F.when(F.col("quoted"), 1)).alias("quoted"),
    )
    names = log.sparkSession.createDataFrame([(f,) for f in MEASURE_OR_FLAG], "field string")
    return names.join(agg, "field", "left").select(
        "field", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("present", "nulled", "quoted")]
    )


def late_messages(log: DataFrame, minutes: int = 10) -> DataFrame:
    """Messages logged more than ``minutes`` after the ride's own date and time."""
    decoded = decode_typed(log, "value", keep=("partition", "offset", "timestamp"))
    ride_time = rules.ride_moment(rules.strict_date("Date"), rules.strict_time("Time"))
    lag = F.unix_micros("timestamp") - F.unix_micros("ride_time")
    out = decoded.select("partition", "offset", "Booking_ID", ride_time.alias("ride_time"), "timestamp").filter(
        F.col("ride_time").isNotNull()
    )
    return out.withColumn("lag_seconds", F.floor(lag / 1_000_000).cast("long")).filter(
        lag > F.lit(minutes * 60 * 1_000_000)
    )

