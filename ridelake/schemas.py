"""Column layouts of the booking layers and the star schema."""

from __future__ import annotations

from pyspark.sql import types as T

# Text columns of a delivered booking line (one per CSV field).
RAW_TEXT_COLUMNS = (
    "booking_date",
    "booking_time",
    "booking_id",
    "booking_status",
    "customer_id",
    "vehicle_type",
    "pickup_location",
    "drop_location",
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
    "payment_method",
)

# Columns that record where and when a line was delivered.
DELIVERY_COLUMNS = ("source_file", "line_no", "received_at")

# Status indicator columns that duplicate booking_status; silver drops them.
STATUS_FLAG_COLUMNS = ("cancelled_rides_by_customer", "cancelled_rides_by_driver", "incomplete_rides")

MEASURES = ("avg_vtat", "avg_ctat", "booking_value", "ride_distance", "driver_ratings", "customer_rating")

REASON_COLUMNS = ("reason_for_cancelling_by_customer", "driver_cancellation_reason", "incomplete_rides_reason")

SILVER_SCHEMA = T.StructType(
    [
        T.StructField("booking_id", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("time", T.StringType()),
        T.StructField("booking_status", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("vehicle_type", T.StringType()),
        T.StructField("pickup_location", T.StringType()),
        T.StructField("drop_location", T.StringType()),
        T.StructField("avg_vtat", T.DoubleType()),
        T.StructField("avg_ctat", T.DoubleType()),
        T.StructField("reason_for_cancelling_by_customer", T.StringType()),
        T.StructField("driver_cancellation_reason", T.StringType()),
        T.StructField("incomplete_rides_reason", T.StringType()),
        T.StructField("booking_value", T.DecimalType(12, 2)),
        T.StructField("ride_distance", T.DoubleType()),
        T.StructField("driver_ratings", T.DoubleType()),
        T.StructField("customer_rating", T.DoubleType()),
        T.StructField("payment_method", T.StringType()),
    ]
)
SILVER_COLUMNS = tuple(f.name for f in SILVER_SCHEMA.fields)

# Declared text limits of the silver table (characters).
SILVER_TEXT_LIMITS = {
    "booking_id": 100,
    "booking_status": 100,
    "customer_id": 100,
    "vehicle_type": 100,
    "payment_method": 100,
    "pickup_location": 255,
    "drop_location": 255,
    "reason_for_cancelling_by_customer": 255,
    "driver_cancellation_reason": 255,
    "incomplete_rides_reason": 255,
}

RIDE_ATTRIBUTES = (
    "vehicle_type",
    "booking_status",
    "payment_method",
    "reason_for_cancelling_by_customer",
    "driver_cancellation_reason",
    "incomplete_rides_reason",
    "avg_vtat",
    "avg_ctat",
)

DIM_DATETIME_SCHEMA = T.StructType(
    [
        T.StructField("datetime_sk", T.LongType()),
        T.StructField("minute_key", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("time", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("quarter", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("iso_weekday", T.IntegerType()),
        T.StructField("is_weekend", T.StringType()),
    ]
)

DIM_CUSTOMER_SCHEMA = T.StructType(
    [
        T.StructField("customer_sk", T.LongType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("first_ride_date", T.DateType()),
    ]
)

DIM_LOCATION_SCHEMA = T.StructType(
    [
        T.StructField("location_sk", T.LongType()),
        T.StructField("location_name", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("zone", T.StringType()),
    ]
)

DIM_RIDE_SCHEMA = T.StructType(
    [T.StructField("ride_sk", T.LongType())]
    + [T.StructField(c, T.DoubleType() if c.startswith("avg_") else T.StringType()) for c in RIDE_ATTRIBUTES]
)

FACT_RIDES_SCHEMA = T.StructType(
    [
        T.StructField("booking_sk", T.LongType()),
        T.StructField("booking_id", T.StringType()),
        T.StructField("datetime_sk", T.LongType()),
        T.StructField("customer_sk", T.LongType()),
        T.StructField("ride_sk", T.LongType()),
        T.StructField("pickup_sk", T.LongType()),
        T.StructField("drop_sk", T.LongType()),
        T.StructField("amount", T.DecimalType(12, 2)),
        T.StructField("distance_km", T.DoubleType()),
        T.StructField("driver_rating", T.DoubleType()),
        T.StructField("customer_rating", T.DoubleType()),
        T.StructField("amount_per_km", T.DecimalType(12, 2)),
        T.StructField("is_complete", T.StringType()),
        T.StructField("is_cancelled", T.StringType()),
        T.StructField("is_incomplete", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

GOLD_SCHEMAS = {
    "dim_datetime": DIM_DATETIME_SCHEMA,
    "dim_customer": DIM_CUSTOMER_SCHEMA,
    "dim_location": DIM_LOCATION_SCHEMA,
    "dim_ride": DIM_RIDE_SCHEMA,
    "fact_rides": FACT_RIDES_SCHEMA,
}
GOLD_TABLES = tuple(GOLD_SCHEMAS)

# Stored partition columns: most reports read only flagged facts, so the fact is
# partitioned by its completion flag and those reports skip the other folder.
GOLD_PARTITIONS = {"fact_rides": ["is_complete"]}
