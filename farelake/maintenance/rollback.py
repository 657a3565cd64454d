"""Rollback of bad deliveries: a month that fails validation is restored to its latest passing version."""

from collections.abc import Collection, Iterable
from datetime import UTC, date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.catalog import query
from farelake.maintenance.reissues import apply_deliveries, evaluate_deliveries
from farelake.maintenance.totals import compute_silver_totals
from farelake.months import DEFAULT_PERIOD, PICKUP_MONTH, Month
from farelake.operators.checks import (
    CHECK_MONTH_COLUMNS,
    evaluate_checks,
    build_trip_checks,
)
from farelake.operators.joins import left_join_all
from farelake.plans.bronze import DELIVERY_TIME_COLUMN
from farelake.plans.partial_run import publish_if_valid
from farelake.plans.quality import AUDIT_DATE
from farelake.plans.silver import build_scratch_bronze_and_silver
from farelake.session import local_frame, month_frame
from farelake.sources.lake import Lake
from farelake.sources.trip_data import TripData
from farelake.sources.versioned_table import Version


def find_failing_versions(
    lake: Lake, versions: Collection[Version], run_date: date | None = None
) -> set[Version]:
    """Return the silver `versions` that fail at least one data quality check."""
    checks = build_trip_checks(run_date or datetime.now(UTC).date())

    def get_failed_checks(version_number: int) -> DataFrame:
        matching_versions = [
            version for version in versions if version.number == version_number
        ]
        months_df = month_frame(
            lake.spark,
            [version.month for version in matching_versions],
            CHECK_MONTH_COLUMNS,
        )
        results = evaluate_checks(
            lake.silver.read_versions(matching_versions),
            PICKUP_MONTH,
            checks,
            months_df,
        )
        return results.filter("status = 'FAIL'").select(
            *CHECK_MONTH_COLUMNS, F.lit(version_number)
        )

    if not versions:
        return set()
    failures = reduce(
        DataFrame.union,
        map(get_failed_checks, {version.number for version in versions}),
    ).collect()
    return {
        version for version in versions if (*version.month, version.number) in failures
    }


def roll_back(
    lake: Lake, months: Iterable[Month] = DEFAULT_PERIOD, run_date: date | None = None
) -> list[Month]:
    """Restore each failing month to its latest passing version in bronze and silver, and return the restored months.

    No landing files are needed. Months with no passing version are left unchanged, and rolled-back versions are kept.
    Silver is restored last, so after an interruption the month still fails and the next call completes the rollback.
    """
    lake.bronze.recover()
    lake.silver.recover()
    versions = lake.silver.versions(set(months))
    active_versions = [version for version in versions if version.in_force]
    failing = {
        version.month: version.number
        for version in find_failing_versions(lake, active_versions, run_date)
    }
    bronze_versions = {
        (version.month, version.number): version
        for version in lake.bronze.versions(failing)
    }
    candidates = {
        version
        for version in versions
        if (version.month, version.number) in bronze_versions
        and version.number < failing[version.month]
    }
    latest_passing = {
        version.month: version
        for version in sorted(
            candidates - find_failing_versions(lake, candidates, run_date)
        )
    }
    lake.bronze.restore(
        bronze_versions[month, version.number]
        for month, version in latest_passing.items()
    )
    lake.silver.restore(latest_passing.values())
    return sorted(latest_passing)


def summarize_versions(
    lake: Lake, months: Iterable[Month] = DEFAULT_PERIOD, run_date: date | None = None
) -> DataFrame:
    """Return one row per stored month version: delivery time, row counts, revenue, quality status and active flag."""
    bronze_versions, silver_versions = (
        table.versions(set(months)) for table in (lake.bronze, lake.silver)
    )
    passing = {
        (version.month, version.number)
        for version in set(silver_versions)
        - find_failing_versions(lake, silver_versions, run_date)
    }
    versions_df = local_frame(
        lake.spark,
        [
            (
                *version.month,
                version.number,
                lake.bronze.note_of(version).get(DELIVERY_TIME_COLUMN),
                version[:2] in passing,
                version.in_force,
            )
            for version in bronze_versions
        ],
        "pickup_year int, pickup_month int, version int, micros bigint, passes boolean, in_force boolean",
    )
    join_keys = (*PICKUP_MONTH, "version")
    table_totals = [
        lake.bronze.read_versions(bronze_versions).groupBy(*join_keys).count(),
        compute_silver_totals(lake.silver.read_versions(silver_versions), "version"),
    ]
    return left_join_all(versions_df, table_totals, join_keys).selectExpr(
        *join_keys,
        "timestamp_micros(micros) AS delivered_at",
        "coalesce(count, 0) AS bronze_rows",
        "coalesce(silver_rows, 0) AS silver_rows",
        "total_revenue",
        "IF(passes, 'PASS', 'FAIL') AS quality_status",
        "in_force",
    )


@query
def rollback_failed_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial load, apply each delivery in order, roll back the failing months, and list all versions."""
    data = TripData(spark, data_dir)
    lake = build_scratch_bronze_and_silver(data)
    reissued_df = data.table("reissued_trips")
    for deliveries in evaluate_deliveries(reissued_df, data.period).one_by_one():
        apply_deliveries(
            lake, reissued_df, data.zones(), deliveries, refresh_gold=False
        )
    roll_back(lake, data.period, AUDIT_DATE)
    publish_if_valid(lake, data.period, AUDIT_DATE)
    return summarize_versions(lake, data.period, AUDIT_DATE)
