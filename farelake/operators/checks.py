"""Monthly data quality checks, evaluated in a single scan."""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from farelake.functions.columns import alias_columns, explode_records, text
from farelake.months import MonthColumns, is_in_month
from farelake.operators.cleaning import MAX_TRIP_SECONDS

CHECK_MONTH_COLUMNS: MonthColumns = ("year", "month")

# Columns that must be non-null in every stored trip.
NOT_NULL_COLUMNS = (
    "pickup_datetime",
    "dropoff_datetime",
    "pickup_date",
    "trip_distance",
    "fare_amount",
    "total_amount",
    "pickup_location_id",
    "dropoff_location_id",
)


class Check(NamedTuple):
    """A data quality check. `failures` is a per-month SQL aggregate; `when_empty` is the count used for empty months."""

    name: str
    failures: str
    description: str
    when_empty: int = 0


def build_row_check(name: str, violation: str, description: str) -> Check:
    """Build a check that counts rows matching the `violation` predicate. Rows where it evaluates to null pass."""
    return Check(name, f"count_if({violation})", description)


def build_trip_checks(run_date: date) -> list[Check]:
    """Build the sixteen data quality checks for trips in the silver schema."""
    max_minutes = MAX_TRIP_SECONDS // 60
    in_partition_month = is_in_month("pickup_datetime", CHECK_MONTH_COLUMNS)
    return [
        Check(
            "row_count_positive",
            "IF(count(*) > 0, 0L, 1L)",
            "The month holds trips.",
            when_empty=1,
        ),
        *(
            build_row_check(
                f"{name}_not_null", f"{name} IS NULL", f"Every trip has a {name}."
            )
            for name in NOT_NULL_COLUMNS
        ),
        build_row_check(
            "trip_distance_positive",
            "trip_distance <= 0",
            "Every trip covers some distance.",
        ),
        build_row_check(
            "fare_amount_non_negative", "fare_amount < 0", "No fare is negative."
        ),
        build_row_check(
            "total_amount_non_negative", "total_amount < 0", "No total is negative."
        ),
        build_row_check(
            "duration_positive",
            "trip_duration_minutes <= 0",
            "Every trip ends after it starts.",
        ),
        build_row_check(
            "duration_reasonable",
            f"trip_duration_minutes > {max_minutes}",
            "No trip lasts over a day.",
        ),
        build_row_check(
            "no_future_pickup_dates",
            f"pickup_date > DATE '{run_date}'",
            "No pickup is after the run date.",
        ),
        build_row_check(
            "expected_year_month",
            f"NOT {in_partition_month}",
            "Every pickup lies in the month that holds it.",
        ),
    ]


def evaluate_checks(
    df: DataFrame,
    month_columns: MonthColumns,
    checks: Sequence[Check],
    expected_months: DataFrame | None = None,
) -> DataFrame:
    """Evaluate `checks` and return one row per month and check with its PASS/FAIL status.

    `expected_months` (columns: year, month) lists the months to report, so that empty months are also checked.
    """
    counts = (
        df.withColumnsRenamed(dict(zip(month_columns, CHECK_MONTH_COLUMNS)))
        .groupBy(*CHECK_MONTH_COLUMNS)
        .agg(
            *alias_columns(
                row_count="count(*)", **{check.name: check.failures for check in checks}
            )
        )
    )
    if expected_months is not None:
        counts = expected_months.join(counts, list(CHECK_MONTH_COLUMNS), "left")
    check_results = explode_records(
        {
            "rule_name": text(check.name),
            "failed_count": f"coalesce({check.name}, {check.when_empty})",
            "description": text(check.description),
        }
        for check in checks
    )
    return counts.select(*CHECK_MONTH_COLUMNS, "row_count", check_results).selectExpr(
        *CHECK_MONTH_COLUMNS,
        "rule_name",
        "IF(failed_count = 0, 'PASS', 'FAIL') AS status",
        "failed_count",
        "coalesce(row_count, 0) AS row_count",
        "description",
    )


def summarize_checks(results: DataFrame) -> DataFrame:
    """Summarize `evaluate_checks` output by month, with details in `checks`. A month passes only if all checks pass."""
    return results.groupBy(
        *alias_columns(year="CAST(year AS bigint)", month="CAST(month AS bigint)")
    ).agg(
        *alias_columns(
            row_count="max(row_count)",
            status="IF(every(failed_count = 0), 'PASS', 'FAIL')",
            total_checks="count(*)",
            passed_checks="count_if(failed_count = 0)",
            failed_checks="count_if(failed_count > 0)",
            checks="sort_array(collect_list(struct(rule_name, status, failed_count, description)))",
        )
    )
