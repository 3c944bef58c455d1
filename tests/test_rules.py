"""Edge cases of the column rules, on small rows built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ridelake.functions import rules
from ridelake.operators.decode import decode_raw, decode_typed
from ridelake.operators.star import dim_date


def one_col(spark, values, ddl="s string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_unsigned_numbers(spark):
    vals = ["12", "007", "3.5", "-5", "+5", ".5", "5.", "1e3", "1,000", "NaN", "null", "", None, "1.2.3", "٣"]
    got = [r[0] for r in one_col(spark, vals).select(rules.unsigned_number("s")).collect()]
    assert got[:3] == [12.0, 7.0, 3.5]
    assert got[3:] == [None] * (len(vals) - 3)


def test_strict_date(spark):
    vals = ["29-02-2024", "31-02-2024", "2024-03-05", "5-3-2024", "15-01-2025", None, "01-13-2024"]
    got = [r[0] for r in one_col(spark, vals).select(rules.strict_date("s")).collect()]
    assert got == [dt.date(2024, 2, 29), None, None, None, dt.date(2025, 1, 15), None, None]


def test_strict_time(spark):
    vals = ["07:05:00", "07:05", "24:00:00", "7:05:00", "noon", "23:59:59", None, "12:60:00"]
    got = [r[0] for r in one_col(spark, vals).select(rules.strict_time("s")).collect()]
    assert got == ["07:05:00", None, None, None, None, "23:59:59", None, None]


def test_time_of_day(spark):
    vals = ["00:00:00", "11:59:59", "12:00:00", "15:59:59", "16:00:00", "19:59:59", "20:00:00", None, "noon"]
    got = [r[0] for r in one_col(spark, vals).select(rules.time_of_day("s")).collect()]
    assert got == ["Morning", "Morning", "Afternoon", "Afternoon", "Evening", "Evening", "Night", "Night", "Night"]


def test_fare_per_distance(spark):
    df = spark.createDataFrame(
        [("Completed", 100.0, 4.0), ("Completed", 100.0, 0.0), ("completed", 100.0, 4.0), (None, 1.0, 1.0)],
        "s string, v double, d double",
    )
    got = [r[0] for r in df.select(rules.fare_per_distance("s", "v", "d")).collect()]
    assert got == [25.0, None, None, None]


def test_surrogate_keys(spark):
    got = [r[0] for r in one_col(spark, ["Cash", "UPI", None]).select(rules.surrogate_key("s")).collect()]
    assert got == [62924315, 195432601, 42]
    member = [r[0] for r in one_col(spark, ["Cash", None]).select(rules.member_key("s")).collect()]
    assert member == [62924315, None]


def _log(spark, texts):
    return spark.createDataFrame([(t,) for t in texts], "value string")


def test_decode_raw_numbers_and_junk(spark):
    texts = [
        '{"Booking_ID": "B1", "Booking_Value": 1.50, "Ride_Distance": 150.0, "Avg_VTAT": 12345678.5, "Avg_CTAT": NaN}',
        '{"Booking_ID": " B2 ", "Cancelled_Rides_by_Driver": 1, "App_Build": "x"}',
        '{"booking_id": "B3"}',
        '{"Booking_ID": "B4", "Time": "10:00:00"',
        "[]",
        "null",
        "",
        "not json",
        "{}",
    ]
    rows = decode_raw(_log(spark, texts)).collect()
    assert rows[0]["Booking_Value"] == "1.5" and rows[0]["Ride_Distance"] == "150.0"
    assert rows[0]["Avg_VTAT"] == "1.23456785E7" and rows[0]["Avg_CTAT"] == "NaN"
    assert rows[1]["Booking_ID"] == " B2 " and rows[1]["Cancelled_Rides_by_Driver"] == "1"
    assert rows[2]["Booking_ID"] is None
    for r in rows[3:]:
        assert all(v is None for v in r)


def test_decode_typed_wrong_types_null_only_their_field(spark):
    texts = ['{"Booking_ID": "B1", "Booking_Value": "1.5", "Ride_Distance": 2.0, "Incomplete_Rides": 1.0, '
             '"Cancelled_Rides_by_Driver": 1, "Avg_VTAT": NaN}']
    r = decode_typed(_log(spark, texts)).collect()[0]
    assert r["Booking_Value"] is None and r["Ride_Distance"] == 2.0
    assert r["Incomplete_Rides"] is None and r["Cancelled_Rides_by_Driver"] == 1
    assert r["Avg_VTAT"] != r["Avg_VTAT"]  # NaN


def test_calendar(spark):
    cal = dim_date(spark)
    assert cal.count() == 366
    first = cal.filter(F.col("date") == F.lit("2024-01-01").cast("date")).collect()[0]
    assert (first["date_key"], first["day_of_week"], first["day_name"], first["week_number"]) == (20240101, 2, "Monday", 1)
    late = cal.filter(F.col("date") == F.lit("2024-12-30").cast("date")).collect()[0]
    assert (late["year"], late["week_number"]) == (2024, 1)
