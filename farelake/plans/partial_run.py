"""Best-effort load of all usable months through to silver. Unlike a full run, it continues after a failure."""

from collections.abc import Iterable
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from farelake.months import DEFAULT_PERIOD, Month
from farelake.plans.bronze import load_bronze
from farelake.plans.gold import publish_gold
from farelake.plans.outcomes import StageReport
from farelake.plans.quality import read_validation_reports, validate_silver
from farelake.plans.silver import build_silver
from farelake.session import local_frame
from farelake.sources.lake import Lake
from farelake.sources.landing import Landing


def load_usable_months(
    lake: Lake,
    landing: Landing,
    zones: DataFrame,
    months: Iterable[Month] = DEFAULT_PERIOD,
) -> StageReport:
    """Load bronze, then build silver for the months that succeeded. Report each month's outcome from its last stage."""
    bronze = load_bronze(lake, landing, months)
    load_metadata = {outcome.month: outcome.facts for outcome in bronze.successes}
    silver = build_silver(lake, zones, load_metadata)
    outcomes = [
        replace(outcome, facts={**load_metadata[outcome.month], **outcome.facts})
        for outcome in silver.outcomes
    ]
    return StageReport("load", bronze.failures + outcomes, bronze.facts)


def build_outcome_table(spark: SparkSession, report: StageReport) -> DataFrame:
    """Return the status and the bronze and silver row counts for each month in a `load_usable_months` report."""
    rows = [
        (
            *outcome.month,
            str(outcome.status),
            outcome.facts.get("rows"),
            outcome.facts.get("silver_rows"),
        )
        for outcome in report.outcomes
    ]
    return local_frame(
        spark,
        rows,
        "year int, month int, outcome string, bronze_rows bigint, silver_rows bigint",
    )


def publish_if_valid(
    lake: Lake, months: Iterable[Month] = DEFAULT_PERIOD, run_date: date | None = None
) -> DataFrame:
    """Validate silver and publish gold only if every month passes. Return a one-row summary of the stored report."""
    validation = validate_silver(lake, months, run_date)
    validation_passed = not validation.failures
    if validation_passed:
        publish_gold(lake, validation.good_months).raise_if_failed()

    def format_months(array_expr: str) -> str:
        return f"sort_array(transform({array_expr}, entry -> format_string('%04d-%02d', entry.year, entry.month)))"

    failed_results = "filter(results, result -> result.status = 'FAIL')"
    return read_validation_reports(
        lake.spark, validation.facts["report_path"]
    ).selectExpr(
        "overall_status",
        "months_expected",
        "months_validated",
        "months_passed",
        "months_failed",
        "total_rows_validated",
        f"{format_months(failed_results)} AS failed_months",
        f"{format_months('runtime_failures')} AS runtime_failures",
        f"{validation_passed} AS gold_written",
    )
