"""Laws that must hold on the copy of the tables with nulls and repeated keys."""

import os

import pytest
from pyspark.sql import functions as F

from ridelake.plans import inputs, report_jobs


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def test_silver_keys_unique_and_fact_complete(spark, odd):
    star = inputs.star(spark, odd)
    silver = inputs.silver(spark, odd)
    n = silver.count()
    assert silver.select("Booking_ID").distinct().count() == n
    assert star.fact_rides.count() == n
    bronze = inputs.ride_bronze(spark, odd)
    assert n == bronze.filter(F.col("Booking_ID").isNotNull()).select(F.trim("Booking_ID")).distinct().count()


def test_rollup_details_sum_to_subtotals(spark, odd):
    rows = report_jobs.revenue_rollup_vehicle_payment(spark, odd).collect()
    detail = {}
    for r in rows:
        if r["level"] == "detail":
            detail[r["vehicle_type"]] = detail.get(r["vehicle_type"], 0) + r["rides"]
    for r in rows:
        if r["level"] == "vehicle":
            assert detail[r["vehicle_type"]] == r["rides"]
    total = [r for r in rows if r["level"] == "total"]
    assert len(total) == 1 and total[0]["rides"] == sum(detail.values())


def test_monthly_shares_sum_to_one(spark, odd):
    per_month = report_jobs.monthly_vehicle_mix(spark, odd).groupBy("month").agg(F.sum("share").alias("s")).collect()
    assert per_month and all(abs(r["s"] - 1.0) < 1e-9 for r in per_month)


def test_reconciliation_law(spark, odd):
    rows = report_jobs.gold_reconciliation(spark, odd).collect()
    assert all(r["silver_rows"] == r["fact_rows"] for r in rows)
    bronze = inputs.ride_bronze(spark, odd)
    keys = bronze.filter(F.col("Booking_ID").isNotNull()).select(F.trim("Booking_ID")).distinct().count()
    assert sum(r["silver_rows"] for r in rows) == keys
