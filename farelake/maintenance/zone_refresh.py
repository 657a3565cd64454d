"""Refresh the silver table's zone names from a new zone lookup without reingesting trips."""

from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from farelake.catalog import query
from farelake.functions.columns import alias_columns
from farelake.months import PICKUP_MONTH, Month
from farelake.operators.joins import is_broadcast
from farelake.operators.zones import prepare_zone_lookup, with_zone_names
from farelake.plans.silver import build_scratch_silver
from farelake.schema import ROUTE, TRIP_ENDS, ZONE_NAMES
from farelake.session import local_frame, one_task_per_file
from farelake.sources.lake import Lake
from farelake.sources.trip_data import TripData
from farelake.sources.zone_lists import get_latest_release


def count_zone_name_changes(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count each month's trips, and those whose zone names differ from `zones` at pickup, dropoff or either."""

    def build_names_struct(end: str) -> str:
        return f"struct({', '.join(f'{end}_{name}' for name in ZONE_NAMES)})"

    old_names = trips.selectExpr(
        *PICKUP_MONTH,
        *ROUTE,
        *(f"{build_names_struct(end)} AS old_{end}" for end in TRIP_ENDS),
    )
    pickup_differs, dropoff_differs = (
        f"old_{end} != {build_names_struct(end)}" for end in TRIP_ENDS
    )
    return (
        with_zone_names(old_names, zones)
        .groupBy(*PICKUP_MONTH)
        .agg(
            *alias_columns(
                trips="count(*)",
                pickup_changed=f"count_if({pickup_differs})",
                dropoff_changed=f"count_if({dropoff_differs})",
                changed_rows=f"count_if({pickup_differs} OR {dropoff_differs})",
            )
        )
    )


def refresh_zone_names(
    lake: Lake, zones: DataFrame, months: Iterable[Month] | None = None
) -> DataFrame:
    """Rewrite the six zone columns in months with stale names, and return the `count_zone_name_changes` result."""
    silver, zones = lake.silver, prepare_zone_lookup(zones)
    silver.recover()
    changes = count_zone_name_changes(silver.read(months), zones)
    change_rows = changes.collect()
    stale_months = {
        Month(row.pickup_year, row.pickup_month): row.trips
        for row in change_rows
        if row.changed_rows
    }
    stored_trips = silver.read_for_rewrite(stale_months)

    def apply_zone_names(trips: DataFrame) -> DataFrame:
        return with_zone_names(trips, zones).select(stored_trips.columns)

    file_counts = [
        stats.file_count
        for month, stats in silver.stored_months().items()
        if month in stale_months
    ]
    if not is_broadcast(zones):
        silver.replace(apply_zone_names(stored_trips), stale_months)
    elif max(file_counts, default=0) > silver.layout.files_per_month:
        silver.replace(stored_trips, stale_months, finish=apply_zone_names)
    else:
        # Zone names don't affect file assignment or row order, so each file is rewritten without a shuffle or sort.
        with one_task_per_file(lake.spark):
            replace(silver, order=()).replace(
                stored_trips, stale_months, finish=apply_zone_names, in_place=True
            )
    return local_frame(lake.spark, change_rows, changes.schema.toDDL())


@query
def silver_zone_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver with the approved zone lookup, refresh it from the latest release, and count the changed rows."""
    data = TripData(spark, data_dir)
    lake = build_scratch_silver(data)
    changes = refresh_zone_names(lake, get_latest_release(data.table("zone_csv_lines")))
    counts = alias_columns(
        silver_rows="count(*)", unnamed_pickups="count_if(pickup_zone IS NULL)"
    )
    return (
        lake.silver.read()
        .groupBy(*PICKUP_MONTH)
        .agg(*counts)
        .join(changes, list(PICKUP_MONTH))
        .select(
            *PICKUP_MONTH,
            "silver_rows",
            "pickup_changed",
            "dropoff_changed",
            "changed_rows",
            "unnamed_pickups",
        )
    )
