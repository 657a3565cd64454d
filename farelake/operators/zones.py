"""Enrich trips with zone names. The zone lookup has the columns location_id, borough, zone and service_zone."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from farelake.operators.joins import broadcast_if_small, size_in_bytes
from farelake.schema import TRIP_ENDS, ZONE_NAMES

AIRPORT_SERVICE_ZONE = "Airfield"


class RepeatedZoneError(ValueError):
    """Raised when the zone lookup has duplicate location IDs, which would duplicate trips in a join."""


def prepare_zone_lookup(zones: DataFrame) -> DataFrame:
    """Validate that location IDs are unique and return the zone lookup, with a broadcast hint if it is small enough."""
    lookup_df = zones.select("location_id", *ZONE_NAMES).filter(
        "location_id IS NOT NULL"
    )
    duplicate_count, size_bytes = lookup_df.selectExpr(
        "count(*) - count(DISTINCT location_id)", size_in_bytes(lookup_df.schema)
    ).first()
    if duplicate_count:
        raise RepeatedZoneError(
            f"{duplicate_count} line(s) of the zone list repeat a location id"
        )
    return broadcast_if_small(lookup_df, size_bytes)


def with_zone_names(
    df: DataFrame, zones: DataFrame, ends: Sequence[str] = TRIP_ENDS
) -> DataFrame:
    """Add or replace the borough, zone and service zone columns for each of `ends`. Unmatched locations get nulls."""
    for end in ends:
        lookup_df = zones.selectExpr(
            *(f"{name} AS {end}_{name}" for name in ("location_id", *ZONE_NAMES))
        )
        df = df.drop(*(f"{end}_{name}" for name in ZONE_NAMES)).join(
            lookup_df, f"{end}_location_id", "left"
        )
    return df


def with_pickup_names(df: DataFrame, zones: DataFrame) -> DataFrame:
    """Add pickup_borough, pickup_zone and pickup_service_zone."""
    return with_zone_names(df, zones, ends=("pickup",))
