"""Column names and declared schemas for trip records and their lookup tables."""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"

ROUTE = ("pulocationid", "dolocationid")

# Records have no trip id, so these columns form a composite natural key.
TRIP_KEY = ("vendorid", PICKUP, DROPOFF, *ROUTE)

# Itemised charges, which should sum to total_amount.
CHARGES = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
    "cbd_congestion_fee",
)

ZONE_LABELS = ("borough", "zone", "service_zone")
# The service_zone values that identify airports across versions of the zone lookup.
AIRPORT_LABELS = ("Airport Zone", "Airports", "EWR")

TRIP_SCHEMA = StructType(
    [
        StructField("vendorid", IntegerType()),
        StructField(PICKUP, TimestampNTZType()),
        StructField(DROPOFF, TimestampNTZType()),
        StructField("passenger_count", DoubleType()),
        StructField("trip_distance", DoubleType()),
        StructField("ratecodeid", LongType()),
        StructField("store_and_fwd_flag", StringType()),
        StructField("pulocationid", LongType()),
        StructField("dolocationid", LongType()),
        StructField("payment_type", LongType()),
        StructField("fare_amount", DoubleType()),
        StructField("extra", DoubleType()),
        StructField("mta_tax", DoubleType()),
        StructField("tip_amount", DoubleType()),
        StructField("tolls_amount", DoubleType()),
        StructField("improvement_surcharge", DoubleType()),
        StructField("total_amount", DoubleType()),
        StructField("congestion_surcharge", DoubleType()),
        StructField("airport_fee", DoubleType()),
        StructField("cbd_congestion_fee", DoubleType()),
        StructField("file_month", DateType()),
    ]
)

# The twelve numeric trip measures. Ids and codes are excluded because they are categorical.
MEASURES = tuple(field.name for field in TRIP_SCHEMA if field.dataType == DoubleType())

CORRECTION_SCHEMA = StructType(
    [
        StructField("correction_id", LongType()),
        StructField("issued_at", TimestampNTZType()),
        StructField("withdrawn", BooleanType()),
        *TRIP_SCHEMA.fields,
    ]
)

DICTIONARY_SCHEMA = StructType(
    [
        StructField("category", StringType(), nullable=False),
        StructField("code", IntegerType(), nullable=False),
        StructField("description", StringType(), nullable=False),
    ]
)
