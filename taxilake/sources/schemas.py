"""Declared schemas of the raw trip files and the lookups."""

from __future__ import annotations

# Raw green trips as the typed loaders declare them.
GREEN_RAW_SCHEMA = (
    "VendorID bigint, lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz, "
    "store_and_fwd_flag string, RatecodeID double, PULocationID bigint, DOLocationID bigint, "
    "passenger_count double, trip_distance double, fare_amount double, extra double, mta_tax double, "
    "tip_amount double, tolls_amount double, ehail_fee double, improvement_surcharge double, "
    "total_amount double, payment_type double, trip_type double, congestion_surcharge double, filename string"
)

# Raw yellow trips, in file order.
YELLOW_RAW_COLUMNS = [
    "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count", "trip_distance",
    "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID", "payment_type", "fare_amount", "extra",
    "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount", "congestion_surcharge",
    "airport_fee", "filename",
]

# Both services' raw columns together, as monthly ingestion presents them.
RAW_TRIP_COLUMNS = [
    "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "lpep_pickup_datetime", "lpep_dropoff_datetime",
    "passenger_count", "trip_distance", "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID",
    "payment_type", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
    "improvement_surcharge", "total_amount", "trip_type", "congestion_surcharge", "airport_fee", "filename",
]

# Types of the raw trip columns, for columns a set of files may lack.
RAW_TRIP_TYPES = {
    "VendorID": "bigint", "tpep_pickup_datetime": "timestamp_ntz", "tpep_dropoff_datetime": "timestamp_ntz",
    "lpep_pickup_datetime": "timestamp_ntz", "lpep_dropoff_datetime": "timestamp_ntz", "passenger_count": "double",
    "trip_distance": "double", "RatecodeID": "double", "store_and_fwd_flag": "string", "PULocationID": "bigint",
    "DOLocationID": "bigint", "payment_type": "double", "fare_amount": "double", "extra": "double",
    "mta_tax": "double", "tip_amount": "double", "tolls_amount": "double", "ehail_fee": "double",
    "improvement_surcharge": "double", "total_amount": "double", "trip_type": "double",
    "congestion_surcharge": "double", "airport_fee": "double", "filename": "string",
}

ZONES_SCHEMA = "locationid int, borough string, zone string, service_zone string"
PAYMENT_TYPES_SCHEMA = "payment_type int, description string"
PAYMENT_LOOKUP_SCHEMA = "payment_type_id int, payment_type_name string"

# Lookup name -> declared schema, for loading them from CSV.
SEEDS = {
    "taxi_zones": ZONES_SCHEMA,
    "payment_types": PAYMENT_TYPES_SCHEMA,
    "payment_lookup": PAYMENT_LOOKUP_SCHEMA,
}
