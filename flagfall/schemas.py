"""Schema definitions for the input tables and the trip tables in each layer."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(schema: StructType, **columns: DataType) -> StructType:
    """Return a copy of ``schema`` with ``columns`` appended."""
    return StructType([*schema, *build_schema(**columns)])


# A slice is the data from one monthly file. These columns are parsed from the file path.
SLICE_COLUMNS = ("taxi_type", "year", "month")

ROUTE_COLUMNS = ("pickup_location_id", "dropoff_location_id")

# Rows with equal values in these columns represent the same trip.
TRIP_NATURAL_KEY = (
    "vendor_id",
    "pickup_datetime",
    "dropoff_datetime",
    *ROUTE_COLUMNS,
    "total_amount",
)

# Bronze columns read from the file contents.
TRIP_FIELDS = build_schema(
    vendor_id=LONG,
    pickup_datetime=TIMESTAMP,
    dropoff_datetime=TIMESTAMP,
    passenger_count=LONG,
    trip_distance=DOUBLE,
    rate_code_id=LONG,
    payment_type=LONG,
    fare_amount=DOUBLE,
    extra=DOUBLE,
    tip_amount=DOUBLE,
    total_amount=DOUBLE,
    pickup_location_id=LONG,
    dropoff_location_id=LONG,
    trip_type=LONG,
)

BRONZE = extend_schema(TRIP_FIELDS, taxi_type=STRING, year=LONG, month=LONG)

SILVER = build_schema(
    trip_id=STRING,
    vendor_id=LONG,
    pickup_datetime=TIMESTAMP,
    dropoff_datetime=TIMESTAMP,
    pickup_location_id=LONG,
    dropoff_location_id=LONG,
    passenger_count=LONG,
    trip_distance=DOUBLE,
    fare_amount=DOUBLE,
    tip_amount=DOUBLE,
    total_amount=DOUBLE,
    taxi_type=STRING,
    trip_type=LONG,
    rate_code_id=LONG,
    payment_type=LONG,
    trip_duration_minutes=DOUBLE,
)

FACT = build_schema(
    trip_id=STRING,
    vendor_id=LONG,
    taxi_type_id=STRING,
    passenger_count=LONG,
    trip_distance=DOUBLE,
    trip_duration_minutes=DOUBLE,
    tip_amount=DOUBLE,
    fare_amount=DOUBLE,
    total_amount=DOUBLE,
    payment_id=LONG,
    rate_code_id=LONG,
    pickup_date_id=LONG,
    pickup_time_id=LONG,
    dropoff_date_id=LONG,
    dropoff_time_id=LONG,
    pickup_location_id=LONG,
    dropoff_location_id=LONG,
    pickup_date=DATE,
)

METRICS = build_schema(
    trip_id=STRING,
    trip_duration_bin=STRING,
    distance_bin=STRING,
    fare_amount_bin=STRING,
    tip_amount_bin=STRING,
    tip_percentage=DOUBLE,
)

DIM_DATE = build_schema(
    date_id=LONG,
    full_date=DATE,
    year=LONG,
    quarter=STRING,
    month=LONG,
    day=LONG,
    day_of_week=STRING,
    day_category=STRING,
)
DIM_TIME = build_schema(
    time_id=LONG, time_value=STRING, hour=LONG, time_of_day_category=STRING
)
DIM_TAXI_TYPES = build_schema(taxi_type_id=LONG, taxi_type=STRING)
DIM_LOCATIONS = build_schema(
    location_id=LONG, borough=STRING, zone=STRING, service_zone=STRING
)
DIM_PAYMENTS = build_schema(payment_id=LONG, payment_method=STRING)
DIM_RATE_TYPES = build_schema(rate_id=LONG, rate_type=STRING)

ZONE_LOOKUP = build_schema(
    LocationID=LONG, Borough=STRING, Zone=STRING, service_zone=STRING
)

CSV_LINES = build_schema(line_no=LONG, line_text=STRING)

LANDING_OBJECTS = build_schema(file_path=STRING, updated_at=TIMESTAMP, content=BINARY)

ACQUIRE_REQUESTS = build_schema(
    request_id=LONG,
    requested_at=TIMESTAMP,
    years=ArrayType(LONG),
    taxi_types=ArrayType(STRING),
    months=ArrayType(LONG),
    force_reprocess=BOOLEAN,
)

# Source columns that are renamed in bronze.
SOURCE_COLUMN_RENAMES = {
    "VendorID": "vendor_id",
    "tpep_pickup_datetime": "pickup_datetime",
    "tpep_dropoff_datetime": "dropoff_datetime",
    "lpep_pickup_datetime": "pickup_datetime",
    "lpep_dropoff_datetime": "dropoff_datetime",
    "RatecodeID": "rate_code_id",
    "PULocationID": "pickup_location_id",
    "DOLocationID": "dropoff_location_id",
}

# Full source-to-bronze column mapping. Names are case-sensitive.
SOURCE_TO_BRONZE_COLUMNS = {
    name: name for name in TRIP_FIELDS.names
} | SOURCE_COLUMN_RENAMES
