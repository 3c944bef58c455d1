"""The ride event and the schemas derived from it.

One field list drives everything: bronze reads all 22 fields as text, the
stream reads six measures as DOUBLE and three flags as INT, silver types the
six measures as DOUBLE and the date as DATE.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The 22 fields of a ride event, in event order, with their type in the stream.
RIDE_FIELDS: tuple[tuple[str, str], ...] = (
    ("Date", "string"),
    ("Time", "string"),
    ("Booking_ID", "string"),
    ("Booking_Status", "string"),
    ("Customer_ID", "string"),
    ("Vehicle_Type", "string"),
    ("Pickup_Location", "string"),
    ("Drop_Location", "string"),
    ("Avg_VTAT", "double"),
    ("Avg_CTAT", "double"),
    ("Cancelled_Rides_by_Customer", "int"),
    ("Reason_for_cancelling_by_Customer", "string"),
    ("Cancelled_Rides_by_Driver", "int"),
    ("Driver_Cancellation_Reason", "string"),
    ("Incomplete_Rides", "int"),
    ("Incomplete_Rides_Reason", "string"),
    ("Booking_Value", "double"),
    ("Ride_Distance", "double"),
    ("Driver_Ratings", "double"),
    ("Customer_Rating", "double"),
    ("Payment_Method", "string"),
    ("Driver_ID", "string"),
)

FIELD_NAMES: tuple[str, ...] = tuple(name for name, _ in RIDE_FIELDS)

# The six measures silver types as DOUBLE (the three flags stay text).
MEASURES: tuple[str, ...] = tuple(n for n, t in RIDE_FIELDS if t == "double")
FLAGS: tuple[str, ...] = tuple(n for n, t in RIDE_FIELDS if t == "int")

_TYPES: dict[str, DataType] = {
    "string": StringType(),
    "double": DoubleType(),
    "int": IntegerType(),
}

RAW_SCHEMA = StructType([StructField(n, StringType()) for n in FIELD_NAMES])
TYPED_SCHEMA = StructType([StructField(n, _TYPES[t]) for n, t in RIDE_FIELDS])

SILVER_SCHEMA = StructType(
    [
        StructField(
            n,
            DateType() if n == "Date" else DoubleType() if n in MEASURES else StringType(),
        )
        for n in FIELD_NAMES
    ]
    + [StructField(p, IntegerType()) for p in ("year", "month", "day")]
)

# Spark's message-log envelope, as the Kafka source delivers it.
LOG_SCHEMA = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)

POSITION_SCHEMA = StructType(
    [StructField("partition", IntegerType()), StructField("offset", LongType())]
)

BRONZE_LOG_SCHEMA = StructType(POSITION_SCHEMA.fields + RAW_SCHEMA.fields)

FACT_COLUMNS: tuple[str, ...] = (
    "booking_id",
    "customer_id",
    "driver_id",
    "date_key",
    "time",
    "booking_status",
    "vehicle_type",
    "pickup_location_key",
    "drop_location_key",
    "avg_vtat",
    "avg_ctat",
    "cancelled_rides_by_customer",
    "reason_for_cancelling_by_customer",
    "cancelled_rides_by_driver",
    "driver_cancellation_reason",
    "incomplete_rides",
    "incomplete_rides_reason",
    "booking_value",
    "ride_distance",
    "driver_ratings",
    "customer_rating",
    "payment_key",
    "time_of_day",
    "fare_per_distance",
)
