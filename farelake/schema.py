"""Trip record schemas for the landing, bronze and silver layers."""

from collections.abc import Mapping
from typing import NamedTuple


class TripColumn(NamedTuple):
    raw_name: str
    raw_type: str
    name: str
    type: str
    required: bool = True


# Trip columns in source file order: typical raw name and type, then silver name and type.
TRIP_COLUMNS = (
    TripColumn("vendorid", "bigint", "vendor_id", "int"),
    TripColumn("tpep_pickup_datetime", "timestamp_ntz", "pickup_datetime", "timestamp"),
    TripColumn(
        "tpep_dropoff_datetime", "timestamp_ntz", "dropoff_datetime", "timestamp"
    ),
    TripColumn("passenger_count", "double", "passenger_count", "double"),
    TripColumn("trip_distance", "double", "trip_distance", "double"),
    TripColumn("ratecodeid", "bigint", "rate_code_id", "int"),
    TripColumn("store_and_fwd_flag", "string", "store_and_forward_flag", "string"),
    TripColumn("pulocationid", "bigint", "pickup_location_id", "int"),
    TripColumn("dolocationid", "bigint", "dropoff_location_id", "int"),
    TripColumn("payment_type", "bigint", "payment_type", "int"),
    TripColumn("fare_amount", "double", "fare_amount", "double"),
    TripColumn("extra", "double", "extra", "double"),
    TripColumn("mta_tax", "double", "mta_tax", "double"),
    TripColumn("tip_amount", "double", "tip_amount", "double"),
    TripColumn("tolls_amount", "double", "tolls_amount", "double"),
    TripColumn("improvement_surcharge", "double", "improvement_surcharge", "double"),
    TripColumn("total_amount", "double", "total_amount", "double"),
    TripColumn(
        "congestion_surcharge",
        "double",
        "congestion_surcharge",
        "double",
        required=False,
    ),
    TripColumn("airport_fee", "double", "airport_fee", "double", required=False),
)

RAW_TYPES = {column.raw_name: column.raw_type for column in TRIP_COLUMNS}
TRIP_TYPES = {column.name: column.type for column in TRIP_COLUMNS}

# Trips have no source id, so these eight columns form the natural key used for deduplication.
TRIP_KEY = (
    "vendor_id",
    "pickup_datetime",
    "dropoff_datetime",
    "pickup_location_id",
    "dropoff_location_id",
    "trip_distance",
    "fare_amount",
    "total_amount",
)
TRIP_DETAILS = tuple(name for name in TRIP_TYPES if name not in TRIP_KEY)
ROUTE = ("pickup_location_id", "dropoff_location_id")
TRIP_MEASURES = ("fare_amount", "trip_distance", "trip_duration_minutes")

# Charge columns that normally sum to total_amount.
CHARGES = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
)

TRIP_ENDS = ("pickup", "dropoff")
ZONE_NAMES = ("borough", "zone", "service_zone")
PICKUP_ZONE_NAMES = tuple(f"pickup_{name}" for name in ZONE_NAMES)

PICKUP_MONTH_TYPES = {"pickup_year": "int", "pickup_month": "int"}
LINEAGE_TYPES = {
    "ingestion_timestamp": "timestamp",
    "source_file": "string",
    "batch_id": "string",
}

LANDING_TYPES = RAW_TYPES | {"landing_year": "int", "landing_month": "int"}
REISSUE_TYPES = LANDING_TYPES | {"delivered_at": "timestamp_ntz"}
FEED_TYPES = {"message_id": "bigint", "received_at": "timestamp_ntz"} | RAW_TYPES
BRONZE_TYPES = RAW_TYPES | LINEAGE_TYPES | PICKUP_MONTH_TYPES

# Silver table schema, in output column order.
SILVER_TYPES = {
    "vendor_id": "int",
    "pickup_datetime": "timestamp",
    "dropoff_datetime": "timestamp",
    "pickup_date": "date",
    "dropoff_date": "date",
    "pickup_year": "int",
    "pickup_month": "int",
    "pickup_day": "int",
    "passenger_count": "double",
    "trip_distance": "double",
    "trip_duration_minutes": "double",
    "rate_code_id": "int",
    "store_and_forward_flag": "string",
    "pickup_location_id": "int",
    "pickup_borough": "string",
    "pickup_zone": "string",
    "pickup_service_zone": "string",
    "dropoff_location_id": "int",
    "dropoff_borough": "string",
    "dropoff_zone": "string",
    "dropoff_service_zone": "string",
    "payment_type": "int",
    **dict.fromkeys(CHARGES, "double"),
    "total_amount": "double",
    **LINEAGE_TYPES,
    "silver_processed_timestamp": "timestamp",
}


def to_ddl(types: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in types.items())


def with_utc_timestamps(types: Mapping[str, str]) -> dict[str, str]:
    """Return a read schema that interprets `timestamp_ntz` columns as UTC, avoiding a per-value cast after reading."""
    return {
        name: "timestamp" if sql_type == "timestamp_ntz" else sql_type
        for name, sql_type in types.items()
    }
