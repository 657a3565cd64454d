"""Loading of reissued monthly files, each of which replaces its entire month.

A delivery is the set of rows that share a landing month and a delivered_at timestamp. It is usable if at least one
pickup falls within that month. Applying deliveries chronologically leaves the latest usable one active, so only that
one is loaded.
"""

from collections.abc import Collection, Iterable, Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from farelake.catalog import query
from farelake.functions.columns import matching_labels, alias_columns
from farelake.maintenance.totals import compute_silver_totals
from farelake.months import (
    DEFAULT_PERIOD,
    LANDING_MONTH,
    PICKUP_MONTH,
    Month,
    MonthColumns,
    is_in_month,
    in_months,
)
from farelake.operators.cleaning import SORTABLE_KEY, clean, sort_key_sql
from farelake.operators.conform import conform
from farelake.operators.joins import left_join_all
from farelake.operators.summaries import DAILY
from farelake.plans.bronze import (
    DELIVERY_TIME_COLUMN,
    load_bronze,
    picked_up_in_landing_month,
)
from farelake.plans.gold import publish_gold
from farelake.plans.outcomes import NO_DATA
from farelake.plans.silver import (
    build_silver,
    build_scratch_bronze_and_silver,
    build_scratch_silver,
)
from farelake.schema import TRIP_DETAILS, TRIP_KEY
from farelake.session import local_frame
from farelake.sources.lake import Lake
from farelake.sources.landing import LandingTable
from farelake.sources.trip_data import TripData

# Delivery times are handled as epoch microseconds to avoid Python's time zone conversion and datetime range limits.
DELIVERY_MICROS = "unix_micros(CAST(delivered_at AS timestamp))"


@dataclass(frozen=True)
class Deliveries:
    """The sorted timestamps of usable deliveries and the number of rejected deliveries, by month."""

    usable: dict[Month, list[int]]
    refused: dict[Month, int]

    @property
    def latest(self) -> dict[Month, int]:
        return {
            month: timestamps[-1]
            for month, timestamps in self.usable.items()
            if timestamps
        }

    def one_by_one(self) -> Iterator["Deliveries"]:
        """Yield each month's first delivery, then its second, and so on. Applied in order, each creates a version."""
        for index in range(max(map(len, self.usable.values()), default=0)):
            yield Deliveries(
                {
                    month: timestamps[index : index + 1]
                    for month, timestamps in self.usable.items()
                },
                self.refused,
            )


def evaluate_deliveries(
    reissued_df: DataFrame, months: Iterable[Month] = DEFAULT_PERIOD
) -> Deliveries:
    """Classify the deliveries for `months` as usable or rejected, reading only their pickup times."""
    rows = (
        reissued_df.filter(in_months(months, LANDING_MONTH))
        .groupBy(*LANDING_MONTH, "delivered_at")
        .agg(
            *alias_columns(
                usable=f"count_if({picked_up_in_landing_month(reissued_df)}) > 0"
            )
        )
        .groupBy(*LANDING_MONTH)
        .agg(
            *alias_columns(
                times=f"collect_list(IF(usable, {DELIVERY_MICROS}, NULL))",
                refused="count_if(NOT usable)",
            )
        )
        .collect()
    )
    return Deliveries(
        usable={
            Month(year, month): sorted(timestamps)
            for year, month, timestamps, _ in rows
        },
        refused={
            Month(year, month): rejected_count
            for year, month, _, rejected_count in rows
        },
    )


def select_delivery_rows(
    reissued_df: DataFrame,
    deliveries: Mapping[Month, int],
    month_columns: MonthColumns = LANDING_MONTH,
) -> DataFrame:
    """Return the rows of the given delivery for each month."""
    predicates = [
        f"{in_months([month], month_columns)} AND {DELIVERY_MICROS} = {timestamp}"
        for month, timestamp in deliveries.items()
    ]
    return reissued_df.filter(" OR ".join(predicates) or "false")


def get_active_deliveries(lake: Lake) -> dict[Month, int]:
    """Return each reissued month's active delivery, from metadata stored and replaced with its bronze partition."""
    return {
        month: metadata[DELIVERY_TIME_COLUMN]
        for month, metadata in lake.bronze.notes().items()
        if DELIVERY_TIME_COLUMN in metadata
    }


def apply_deliveries(
    lake: Lake,
    reissued_df: DataFrame,
    zones: DataFrame,
    deliveries: Deliveries,
    *,
    refresh_gold: bool = True,
) -> list[Month]:
    """Reload bronze and downstream tables for the months with a newer usable delivery, and return those months.

    Other months keep their files, and rolled-back deliveries are not reapplied. A version is logged only after every
    table has been updated, so an interrupted job can safely be rerun.
    """
    lake.bronze.recover()
    latest = deliveries.latest
    applied = _get_latest_applied_deliveries(lake, latest)
    if pending := {
        month: timestamp
        for month, timestamp in latest.items()
        if month not in applied or timestamp > applied[month]
    }:
        landing = LandingTable(
            select_delivery_rows(reissued_df, pending).drop("delivered_at")
        )
        load_bronze(
            lake, landing, sorted(pending), deliveries=pending
        ).raise_if_failed()

    logged_versions = lake.files.read_latest_json(lake.delivery_logs, "finished").get(
        "versions", {}
    )
    active_versions = lake.bronze.numbers_in_force()
    reissued_months = latest.keys() & get_active_deliveries(lake).keys()
    if changed_months := sorted(
        month
        for month in reissued_months
        if active_versions[month] > logged_versions.get(str(month), 0)
    ):
        build_silver(lake, zones, changed_months).raise_if_failed()
        if refresh_gold:
            publish_gold(lake, changed_months).raise_if_failed()
        versions = logged_versions | {
            str(month): active_versions[month] for month in changed_months
        }
        lake.files.write_dated_json(
            lake.delivery_logs, "finished", {"versions": versions}
        )
    return changed_months


def _get_latest_applied_deliveries(
    lake: Lake, months: Collection[Month]
) -> dict[Month, int]:
    """Return each month's latest delivery that is either active or was undone by a rollback to the active version."""
    active_versions = lake.bronze.numbers_in_force()
    return {
        version.month: timestamp
        for version in lake.bronze.versions(active_versions.keys() & months)
        if version.number >= active_versions[version.month]
        and (timestamp := lake.bronze.note_of(version).get(DELIVERY_TIME_COLUMN))
        is not None
    }


def diff_trips(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the trips INSERTED, DELETED or UPDATED between two sets of clean records, with their changed columns.

    One aggregation both deduplicates each side and matches the sides by key, so there is a single shuffle.
    """
    details_sql = sort_key_sql(TRIP_DETAILS)
    combined_df = old_df.selectExpr(*TRIP_KEY, f"{details_sql} AS old").unionByName(
        new_df.selectExpr(*TRIP_KEY, f"{details_sql} AS new"), allowMissingColumns=True
    )
    changed_columns_sql = matching_labels(
        {name: f"NOT (old.{name} <=> new.{name})" for name in sorted(TRIP_DETAILS)}
    )
    return (
        combined_df.groupBy(*SORTABLE_KEY)
        .agg(*alias_columns(old="min(old)", new="min(new)"))
        .filter("NOT (old <=> new)")
        .selectExpr(
            *TRIP_KEY,
            "CASE WHEN old IS NULL THEN 'INSERTED' WHEN new IS NULL THEN 'DELETED' ELSE 'UPDATED' END AS change",
            f"IF(old IS NULL OR new IS NULL, array(), {changed_columns_sql}) AS changed_columns",
        )
    )


@query
def reload_reissued_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial load, apply the reissued files to bronze and silver, and summarize each month."""
    data = TripData(spark, data_dir)
    lake = build_scratch_bronze_and_silver(data)
    reissued_df = data.table("reissued_trips")
    deliveries = evaluate_deliveries(reissued_df, data.period)
    apply_deliveries(lake, reissued_df, data.zones(), deliveries, refresh_gold=False)

    active_deliveries = get_active_deliveries(lake)
    months_df = local_frame(
        spark,
        [
            (*month, active_deliveries.get(month), deliveries.refused.get(month, 0))
            for month in data.period
        ],
        "pickup_year int, pickup_month int, micros bigint, refused_deliveries bigint",
    )
    table_totals = [
        lake.bronze.read().groupBy(*PICKUP_MONTH).count(),
        compute_silver_totals(lake.silver.read()),
    ]
    return left_join_all(months_df, table_totals, PICKUP_MONTH).selectExpr(
        *PICKUP_MONTH,
        "timestamp_micros(micros) AS delivered_at",
        "refused_deliveries",
        "coalesce(count, 0) AS bronze_rows",
        "coalesce(silver_rows, 0) AS silver_rows",
        "total_revenue",
    )


@query
def gold_refresh_changed_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold from the initial load, rebuild only the reissued months, and return the stored daily aggregates."""
    data = TripData(spark, data_dir)
    lake = build_scratch_silver(data)
    publish_gold(lake, data.period).raise_if_failed(tolerate=NO_DATA)
    reissued_df = data.table("reissued_trips")
    changed_months = apply_deliveries(
        lake, reissued_df, data.zones(), evaluate_deliveries(reissued_df, data.period)
    )
    daily_df = lake.gold(DAILY).read()
    return daily_df.selectExpr(
        "pickup_date",
        "total_trips",
        "total_revenue",
        f"{in_months(changed_months)} AS refreshed",
    )


@query
def reissue_change_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips that each month's latest usable delivery inserts, deletes or updates versus the initial load."""
    data = TripData(spark, data_dir)
    reissued_df = data.table_in_utc("reissued_trips")
    latest = evaluate_deliveries(reissued_df, data.period).latest
    old_df = data.clean_records().filter(in_months(latest, LANDING_MONTH))
    new_df = conform(select_delivery_rows(reissued_df, latest), *LANDING_MONTH).filter(
        is_in_month("pickup_datetime", LANDING_MONTH)
    )
    return diff_trips(old_df, clean(new_df))
