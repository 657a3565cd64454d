"""Audits of zone lookup releases and their coverage of trip locations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.catalog import query
from farelake.functions.columns import alias_columns, explode_records, text
from farelake.operators.cleaning import SORTABLE_KEY
from farelake.operators.joins import left_join_all
from farelake.schema import TRIP_ENDS, ZONE_NAMES
from farelake.sources.trip_data import TripData
from farelake.sources.zone_lists import parse_releases


def validate_releases(csv_lines: DataFrame, landed_trips: DataFrame) -> DataFrame:
    """Count each release's invalid, duplicate and conflicting IDs, and the landed rows a join would fan out or miss.

    Landed rows are pre-aggregated by route, and each route joins only to releases that contain one of its endpoints.
    """
    names_struct = f"struct({', '.join(ZONE_NAMES)})"
    id_stats = (
        parse_releases(csv_lines)
        .groupBy("released_on", "location_id")
        .agg(
            *alias_columns(
                lines="count(*)",
                conflicting=f"min({names_struct}) != max({names_struct})",
            )
        )
    )
    release_stats = id_stats.groupBy("released_on").agg(
        *alias_columns(
            data_lines="sum(lines)",
            bad_id_lines="sum(IF(location_id IS NULL, lines, 0))",
            repeated_ids="count_if(location_id IS NOT NULL AND lines > 1)",
            conflicting_ids="count_if(location_id IS NOT NULL AND conflicting)",
        )
    )

    # A null location ID needs no lookup match, so fall back to the other endpoint.
    endpoints = alias_columns(
        origin="coalesce(pulocationid, dolocationid)",
        destination="coalesce(dolocationid, pulocationid)",
    )
    route_counts = (
        landed_trips.select(endpoints)
        .filter("origin IS NOT NULL")
        .groupBy("origin", "destination")
        .count()
    )
    join_stats = (
        route_counts.selectExpr(
            "*", "explode(array(origin, destination)) AS location_id"
        )
        .join(id_stats, "location_id")
        .groupBy("released_on", "origin", "destination")
        .agg(
            *alias_columns(
                landed_rows="max(count)",
                both_listed="count(*) = 2",
                repeated="max(lines) > 1",
            )
        )
        .groupBy("released_on")
        .agg(
            *alias_columns(
                multiplied_rows="sum(IF(repeated, landed_rows, 0))",
                covered="sum(IF(both_listed, landed_rows, 0))",
            )
        )
    )
    rows_with_location = route_counts.selectExpr("coalesce(sum(count), 0)").scalar()
    return (
        left_join_all(
            csv_lines.select("released_on").distinct(),
            [release_stats, join_stats],
            ["released_on"],
        )
        .fillna(0)
        .withColumns(
            {
                "unlisted_rows": rows_with_location - F.col("covered"),
                "accepted": F.expr("repeated_ids = 0"),
            }
        )
        .drop("covered")
    )


def find_unmatched_locations(clean_records: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the trip count, revenue and pickup date range per trip endpoint and location ID missing from `zones`.

    The input may contain duplicates. Deduplication runs after the anti join, when few rows remain.
    """
    endpoints = explode_records(
        {"trip_end": text(end.upper()), "location_id": f"{end}_location_id"}
        for end in TRIP_ENDS
    )
    return (
        clean_records.select(*SORTABLE_KEY, endpoints)
        .join(zones, "location_id", "left_anti")
        .distinct()
        .groupBy("trip_end", "location_id")
        .agg(
            *alias_columns(
                trips="count(*)",
                revenue="sum(total_amount)",
                first_date="to_date(min(pickup_datetime))",
                last_date="to_date(max(pickup_datetime))",
            )
        )
    )


@query
def zone_lookup_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV releases of the zone list into typed rows; a malformed line never stops the load."""
    return parse_releases(TripData(spark, data_dir).table("zone_csv_lines"))


@query
def zone_lookup_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each zone lookup release before use, and count the rows it would duplicate or leave unmatched."""
    data = TripData(spark, data_dir)
    return validate_releases(data.table("zone_csv_lines"), data.table("landing_trips"))


@query
def unlisted_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trip location IDs that are missing from the approved zone lookup."""
    data = TripData(spark, data_dir)
    return find_unmatched_locations(data.clean_records(), data.zones())
