"""Trip schemas and column groups."""

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TRIP_SCHEMA = StructType(
    [
        StructField("id", StringType()),
        StructField("vendor_id", LongType()),
        StructField("pickup_datetime", TimestampNTZType()),
        StructField("dropoff_datetime", TimestampNTZType()),
        StructField("passenger_count", LongType()),
        StructField("pickup_longitude", DoubleType()),
        StructField("pickup_latitude", DoubleType()),
        StructField("dropoff_longitude", DoubleType()),
        StructField("dropoff_latitude", DoubleType()),
        StructField("store_and_fwd_flag", StringType()),
        StructField("trip_duration", LongType()),
    ]
)
TRIP_COLUMNS = tuple(TRIP_SCHEMA.fieldNames())
COORDINATES = (
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
)

# Numeric columns that are treated as categorical.
TRIP_CODES = ("vendor_id", "passenger_count")

# row_id and batch_id are metadata columns, excluded from profiling and duplicate checks.
STORED_SCHEMA = StructType(
    [
        StructField("row_id", LongType()),
        StructField("batch_id", LongType()),
        *TRIP_SCHEMA,
    ]
)
NUMBERED_SCHEMA = StructType([StructField("row_id", LongType()), *TRIP_SCHEMA])

LABEL = "log_trip_duration"
