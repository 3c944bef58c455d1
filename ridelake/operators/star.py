"""The gold star schema: one ride fact and five dimensions.

Dimension keys are hashes of the member text, so the fact computes every
key straight from its own row: building the fact is a projection of silver
with no join and no shuffle, and a key always equals the key its dimension
stores.  The calendar is the only dimension looked up by value.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ridelake.functions import rules
from ridelake.functions.schema import FACT_COLUMNS
from ridelake.operators.clean import union_domain
from ridelake.operators.decode import lowercase_columns

CALENDAR_START = "2024-01-01"
CALENDAR_END = "2024-12-31"


def dim_customer(silver: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per customer id (NULL once) with a label picked by the hash of the id.

    The labels are numbered in the order of their ids, which may have gaps.
    """
    order = Window.orderBy("label_id", "label")
    numbered = labels.select(F.row_number().over(order).alias("_position"), F.col("label").alias("customer_name"))
    position = F.pmod(F.hash("customer_id"), F.lit(max(1, labels.count()))) + 1
    customers = silver.select("customer_id").distinct().withColumn("_position", position)
    return customers.join(numbered, "_position", "left").select("customer_id", "customer_name")


def dim_driver(silver: DataFrame) -> DataFrame:
    """One row per driver id with the vehicle of its lowest booking id."""
    return silver.groupBy("driver_id").agg(
        F.min_by("vehicle_type", "booking_id").alias("vehicle_type")
    )


def dim_payment(silver: DataFrame, wide: bool = False) -> DataFrame:
    methods = silver.select("payment_method").distinct()
    return methods.select(rules.surrogate_key("payment_method", wide).alias("payment_key"), "payment_method")


def dim_location(silver: DataFrame, wide: bool = False) -> DataFrame:
    """Pickups and drops together, one row per distinct name, NULL included."""
    names = union_domain(silver, ["pickup_location", "drop_location"], "location")
    return names.select(rules.surrogate_key("location", wide).alias("location_key"), "location")


def dim_date(spark: SparkSession, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """One row per calendar day, both ends included."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)), F.expr("interval 1 day"))).alias("date")
    )
    return days.select(
        F.date_format("date", "yyyyMMdd").cast("int").alias("date_key"),
        "date",
        F.year("date").alias("year"),
        F.quarter("date").alias("quarter"),
        F.month("date").alias("month"),
        F.date_format("date", "MMMM").alias("month_name"),
        F.dayofmonth("date").alias("day_of_month"),
        F.dayofweek("date").alias("day_of_week"),
        F.date_format("date", "EEEE").alias("day_name"),
        F.weekofyear("date").alias("week_number"),
    )


def date_key(date_col, start: str = CALENDAR_START, end: str = CALENDAR_END):
    """yyyyMMdd of a date inside the calendar, else NULL."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    inside = (d >= F.to_date(F.lit(start))) & (d <= F.to_date(F.lit(end)))
    return F.when(inside, (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int"))


def fact_rides(
    silver: DataFrame, start: str = CALENDAR_START, end: str = CALENDAR_END, wide: bool = False, keep: Sequence[str] = ()
) -> DataFrame:
    """Every silver ride with its time of day, fare per km and dimension keys, then the silver columns to ``keep``."""
    s = silver if "booking_id" in silver.columns else lowercase_columns(silver)
    derived = {
        "date_key": date_key("date", start, end),
        "pickup_location_key": rules.member_key("pickup_location", wide),
        "drop_location_key": rules.member_key("drop_location", wide),
        "payment_key": rules.member_key("payment_method", wide),
        "time_of_day": rules.time_of_day("time"),
        "fare_per_distance": rules.fare_per_distance("booking_status", "booking_value", "ride_distance"),
    }
    return s.select(*[derived[c].alias(c) if c in derived else F.col(c) for c in FACT_COLUMNS], *keep)


@dataclass
class Star:
    fact_rides: DataFrame
    dim_customer: DataFrame
    dim_driver: DataFrame
    dim_payment: DataFrame
    dim_location: DataFrame
    dim_date: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {
            "fact_rides": self.fact_rides,
            "dim_customer": self.dim_customer,
            "dim_driver": self.dim_driver,
            "dim_location": self.dim_location,
            "dim_payment": self.dim_payment,
            "dim_date": self.dim_date,
        }


def build_star(silver: DataFrame, labels: DataFrame, start: str = CALENDAR_START, end: str = CALENDAR_END) -> Star:
    """The six gold tables from silver, as lazy DataFrames."""
    s = lowercase_columns(silver)
    spark = silver.sparkSession
    return Star(
        fact_rides=fact_rides(s, start, end),
        dim_customer=dim_customer(s, labels),
        dim_driver=dim_driver(s),
        dim_payment=dim_payment(s),
        dim_location=dim_location(s),
        dim_date=dim_date(spark, start, end),
    )
