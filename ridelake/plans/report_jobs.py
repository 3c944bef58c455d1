"""Report, quality and model jobs over a data folder.

Each job takes a Spark session and the folder holding the input tables and
returns a lazy DataFrame (quarantine jobs write their table first).  Star
reports read the star built from the folder's bronze; Catalyst prunes every
scan down to the columns the report uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.operators import models, quality, reports
from ridelake.operators.clean import KEY, clean_bronze, keep_non_negative, nan_to_null
from ridelake.operators.decode import decode_typed
from ridelake.functions.schema import MEASURES
from ridelake.plans import inputs, layers
from ridelake.plans.batch_jobs import _gold
from ridelake.sources import tables


def _star_report(fn, dimensions: bool = False):
    """A report over the star; with ``dimensions`` it reads them too, so silver is computed once and stored."""

    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(inputs.star(spark, data_dir, stored=dimensions))

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


def _silver_report(fn):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(inputs.silver(spark, data_dir))

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


def _bronze_report(fn):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(inputs.ride_bronze(spark, data_dir))

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


def _log_report(fn):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(inputs.ride_messages(spark, data_dir))

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


revenue_by_time_of_day_payment = _star_report(reports.revenue_by_time_of_day_payment, dimensions=True)
daily_ride_summary = _star_report(reports.daily_ride_summary)
monthly_vehicle_mix = _star_report(reports.monthly_vehicle_mix)
cancellation_reason_breakdown = _star_report(reports.cancellation_reason_breakdown)
top_routes = _star_report(reports.top_routes, dimensions=True)
pickup_zone_monthly_rank = _star_report(reports.pickup_zone_monthly_rank, dimensions=True)
driver_scorecard = _star_report(reports.driver_scorecard)
customer_summary = _star_report(reports.customer_summary, dimensions=True)
top_customers_share = _star_report(reports.top_customers_share)
weekday_time_of_day_matrix = _star_report(reports.weekday_time_of_day_matrix)
revenue_rollup_vehicle_payment = _star_report(reports.revenue_rollup_vehicle_payment, dimensions=True)
turnaround_by_vehicle_hour = _star_report(reports.turnaround_by_vehicle_hour)
high_fare_per_km_rides = _star_report(reports.high_fare_per_km_rides)
rolling_7day_completed = _star_report(reports.rolling_7day_completed)
customer_retention_monthly = _star_report(reports.customer_retention_monthly)
zone_demand_clusters = _star_report(models.zone_demand_clusters, dimensions=True)
fare_anomaly_scores = _star_report(models.fare_anomaly_scores, dimensions=True)

rating_histogram = _silver_report(reports.rating_histogram)
rebook_after_failure = _silver_report(reports.rebook_after_failure)
rating_range_violations = _silver_report(reports.rating_range_violations)
approx_distinct_customers_daily = _silver_report(reports.approx_distinct_customers_daily)
approx_fare_quantiles_by_vehicle = _silver_report(reports.approx_fare_quantiles_by_vehicle)
customer_driver_components = _silver_report(models.customer_driver_components)
fare_rate_model = _silver_report(models.fare_rate_model)
demand_forecast = _silver_report(models.demand_forecast)
driver_utilisation_daily = _silver_report(reports.driver_utilisation_daily)
cancellation_risk_model = _silver_report(models.cancellation_risk_model)

measure_parse_failures = _bronze_report(quality.measure_parse_failures)
date_time_parse_failures = _bronze_report(quality.date_time_parse_failures)
bronze_quality_report = _bronze_report(quality.bronze_quality_report)
replay_duplicate_rate = _bronze_report(quality.replay_duplicate_rate)
conflicting_bookings = _bronze_report(quality.conflicting_bookings)

schema_drift_keys = _log_report(quality.schema_drift_keys)
quoted_number_report = _log_report(quality.quoted_number_report)
late_message_report = _log_report(quality.late_messages)
booking_status_history = _log_report(reports.booking_status_history)


def malformed_message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write unusable topic messages to a quarantine table and read it back."""
    path = tables.new_run_dir(spark, "quarantine") + "/malformed_messages"
    tables.append_table(quality.malformed_messages(inputs.ride_messages(spark, data_dir)), path)
    return spark.read.parquet(path)


def silver_reject_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the bronze rows silver does not keep; count them by reason."""
    path = tables.new_run_dir(spark, "quarantine") + "/silver_rejects"
    tables.append_table(quality.silver_rejects(inputs.ride_bronze(spark, data_dir)), path)
    return quality.silver_reject_counts(spark.read.parquet(path))


def typed_rides_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed topic rides with NaN measures nulled and negative fares or distances dropped."""
    log = inputs.ride_messages(spark, data_dir)
    typed = decode_typed(log, "value", keep=("partition", "offset", "timestamp"))
    return nan_to_null(keep_non_negative(typed), MEASURES)


def fact_key_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL and orphan foreign keys of the stored fact, per key column."""
    _, gold_root = _gold(spark, data_dir)
    gold = layers.read_gold(spark, gold_root)
    return quality_fact_keys(gold)


def quality_fact_keys(gold: dict[str, DataFrame]) -> DataFrame:
    fact = gold["fact_rides"]
    checks = [
        ("customer_id", "dim_customer", "customer_id"),
        ("driver_id", "dim_driver", "driver_id"),
        ("payment_key", "dim_payment", "payment_key"),
        ("pickup_location_key", "dim_location", "location_key"),
        ("drop_location_key", "dim_location", "location_key"),
        ("date_key", "dim_date", "date_key"),
    ]
    parts = []
    for col, dim, dim_col in checks:
        # Pre-aggregate to one row per key value before looking it up.
        keys = fact.groupBy(col).agg(F.count(F.lit(1)).alias("n"))
        members = gold[dim].select(F.col(dim_col).alias("_m")).filter(F.col("_m").isNotNull()).distinct()
        found = keys.join(members, keys[col] == members["_m"], "left")
        parts.append(
            found.agg(
                F.sum("n").alias("fact_rows"),
                F.coalesce(F.sum(F.when(F.col(col).isNull(), F.col("n"))), F.lit(0)).alias("null_rows"),
                F.coalesce(F.sum(F.when(F.col(col).isNotNull() & F.col("_m").isNull(), F.col("n"))), F.lit(0)).alias("orphan_rows"),
            ).select(F.lit(col).alias("key_column"), F.lit(dim).alias("dimension"), "fact_rows", "null_rows", "orphan_rows")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("key_column", "dimension", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("fact_rows", "null_rows", "orphan_rows")])


def gold_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze, silver and fact row counts per booking date."""
    silver_path, gold_root = _gold(spark, data_dir)
    bronze = inputs.ride_bronze(spark, data_dir)
    silver = layers.read_silver(spark, silver_path)
    fact = spark.read.parquet(f"{gold_root}/fact_rides")
    from ridelake.functions import rules

    b = bronze.filter(F.col(KEY).isNotNull()).select(
        rules.strict_date(F.trim("Date")).alias("ride_date"), F.trim(KEY).alias("k")
    )
    b_agg = b.groupBy("ride_date").agg(F.count(F.lit(1)).alias("bronze_rows"), F.countDistinct("k").alias("bronze_keys"))
    s = silver.select(F.col("Date").alias("ride_date"), F.col(KEY).alias("k"))
    s_agg = s.groupBy("ride_date").agg(F.count(F.lit(1)).alias("silver_rows"))
    f_agg = fact.select(F.col("booking_id").alias("k")).join(s, "k").groupBy("ride_date").agg(F.count(F.lit(1)).alias("fact_rows"))
    out = s_agg
    for other in (b_agg, f_agg):
        o = other.withColumnRenamed("ride_date", "_d")
        out = out.join(o, out["ride_date"].eqNullSafe(o["_d"]), "left").drop("_d")
    return out.select(
        "ride_date",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("bronze_rows", "bronze_keys", "silver_rows", "fact_rows")]
    )


def location_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location keys shared by two or more distinct location names."""
    dim = inputs.star(spark, data_dir).dim_location.filter(F.col("location").isNotNull())
    agg = dim.groupBy("location_key").agg(F.count(F.lit(1)).alias("name_count"), F.array_sort(F.collect_list("location")).alias("names"))
    return agg.filter(F.col("name_count") >= 2).select("location_key", F.col("name_count").cast("int"), "names")


def star_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides, revenue and mean distance by quarter, pickup location and payment method."""
    star = inputs.star(spark, data_dir, stored=True)
    measures = {"rides": ("count", None), "revenue": ("sum", "booking_value"), "mean_distance": ("mean", "ride_distance")}
    return reports.star_query(star, ["quarter", "pickup_location", "payment_method"], measures)


def surge_zone_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where and at what hour bookings find no driver, to place drivers before demand peaks."""
    return reports.surge_zone_hours(clean_bronze(inputs.ride_bronze(spark, data_dir)))
