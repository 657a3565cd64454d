"""Data quality gate: run sixteen checks on each silver month and write a JSON report and a summary table."""

from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from farelake.catalog import query
from farelake.months import (
    DEFAULT_PERIOD,
    LANDING_MONTH,
    PICKUP_MONTH,
    Month,
    in_months,
)
from farelake.operators.checks import (
    CHECK_MONTH_COLUMNS,
    evaluate_checks,
    summarize_checks,
    build_trip_checks,
)
from farelake.operators.conform import with_calendar_columns
from farelake.plans.outcomes import (
    NO_DATA,
    MonthOutcome,
    StageReport,
    Status,
    isolate_failures,
    get_inventory_failures,
)
from farelake.plans.silver import build_scratch_silver
from farelake.schema import to_ddl
from farelake.session import local_frame, month_frame
from farelake.sources.lake import Lake
from farelake.sources.trip_data import TripData

# Fixed run date for the named queries, so their results don't depend on the current date.
AUDIT_DATE = date(2026, 6, 1)

SUMMARY_TYPES = {
    "year": "bigint",
    "month": "bigint",
    "row_count": "bigint",
    "status": "string",
    "total_checks": "bigint",
    "passed_checks": "bigint",
    "failed_checks": "bigint",
}
CHECK_TYPES = {
    "rule_name": "string",
    "status": "string",
    "failed_count": "bigint",
    "description": "string",
}
RESULT_TYPES = SUMMARY_TYPES | {
    "checks": f"array<struct<{to_ddl(CHECK_TYPES)}>>",
    "validated_at_utc": "timestamp",
}
REPORT_TYPES = {
    "layer": "string",
    "source": "string",
    "run_date": "date",
    "overall_status": "string",
    "months_expected": "bigint",
    "months_validated": "bigint",
    "months_passed": "bigint",
    "months_failed": "bigint",
    "total_rows_validated": "bigint",
    "runtime_failures": "array<struct<year int, month int, status string, error string>>",
    "results": f"array<struct<{to_ddl(RESULT_TYPES)}>>",
    "created_at_utc": "timestamp",
}


def validate_silver(
    lake: Lake,
    months: Iterable[Month] = DEFAULT_PERIOD,
    run_date: date | None = None,
    *,
    keep_others: bool = False,
) -> StageReport:
    """Validate `months` of silver in one scan, then write the report and summary table even if checks fail.

    Missing or unreadable months count as runtime failures. The gate passes only if the returned report has no failures.
    With `keep_others`, existing summary rows are preserved for months outside this run.
    """
    run_date = run_date or datetime.now(UTC).date()
    inventory = lake.silver.inventory(months)

    def validate_batch(batch: Sequence[Month]) -> list[MonthOutcome]:
        expected_months = month_frame(lake.spark, batch, CHECK_MONTH_COLUMNS)
        results = evaluate_checks(
            lake.silver.read(batch),
            PICKUP_MONTH,
            build_trip_checks(run_date),
            expected_months,
        )
        rows = summarize_checks(results).collect()
        audit_fields = {"validated_at_utc": datetime.now(UTC).isoformat()}
        return [
            _to_month_outcome(row.asDict(recursive=True) | audit_fields) for row in rows
        ]

    outcomes = get_inventory_failures(inventory) + isolate_failures(
        inventory.readable, validate_batch
    )
    outcomes.sort(key=lambda outcome: outcome.month)
    report = {
        "layer": "silver",
        "source": lake.silver.path,
        "run_date": run_date,
        **_summarize_outcomes(outcomes),
    }
    report_path = lake.files.write_dated_json(
        lake.quality_reports, "silver_validation_report", report
    )
    summary_rows = [
        [result[name] for name in SUMMARY_TYPES] for result in report["results"]
    ]
    if keep_others:
        month_filter = in_months(
            (outcome.month for outcome in outcomes), CHECK_MONTH_COLUMNS
        )
        summary_rows += (
            read_quality_summary(lake).filter(f"NOT {month_filter}").collect()
        )
    write_quality_summary(
        lake, local_frame(lake.spark, summary_rows, to_ddl(SUMMARY_TYPES))
    )
    return StageReport(
        "quality",
        outcomes,
        {"overall_status": report["overall_status"], "report_path": report_path},
    )


def write_quality_summary(lake: Lake, summary: DataFrame) -> None:
    """Overwrite the summary table with `summary` (one row per month), written as a single file."""
    summary.select(*SUMMARY_TYPES).repartition(1).write.mode("overwrite").parquet(
        lake.quality_summary
    )


def read_quality_summary(lake: Lake) -> DataFrame:
    """Return the latest validation summary, or an empty DataFrame if none exists."""
    if not lake.files.exists(lake.quality_summary):
        return local_frame(lake.spark, [], to_ddl(SUMMARY_TYPES))
    return lake.spark.read.schema(to_ddl(SUMMARY_TYPES)).parquet(lake.quality_summary)


def read_validation_reports(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per validation report from `path`, which can be a single file or the reports directory."""
    return spark.read.schema(to_ddl(REPORT_TYPES)).json(
        path, multiLine=True, mode="FAILFAST"
    )


@query
def silver_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate a newly built silver table and return every check result from the stored report."""
    lake = build_scratch_silver(TripData(spark, data_dir))
    report = validate_silver(lake, run_date=AUDIT_DATE).raise_if_failed(
        tolerate=(*NO_DATA, Status.CHECKS_FAILED)
    )
    return (
        read_validation_reports(spark, report.facts["report_path"])
        .selectExpr("inline(results)")
        .selectExpr(
            "int(year) AS year", "int(month) AS month", "row_count", "inline(checks)"
        )
        .select(
            "year",
            "month",
            "rule_name",
            "status",
            "failed_count",
            "row_count",
            "description",
        )
    )


@query
def uncleaned_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sixteen checks on each monthly landing file to measure data quality before cleaning."""
    records = with_calendar_columns(TripData(spark, data_dir).expected_records())
    return evaluate_checks(records, LANDING_MONTH, build_trip_checks(AUDIT_DATE))


@query
def quality_summary_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one validation result per landing month, including failures, and return the stored table."""
    lake = Lake.scratch(spark)
    write_quality_summary(
        lake, summarize_checks(uncleaned_quality_checks(spark, data_dir))
    )
    return read_quality_summary(lake)


def _to_month_outcome(result: dict) -> MonthOutcome:
    month = Month(result["year"], result["month"])
    failed_rules = [
        check["rule_name"] for check in result["checks"] if check["failed_count"]
    ]
    if failed_rules:
        return MonthOutcome(
            month,
            Status.CHECKS_FAILED,
            f"rules broken: {', '.join(failed_rules)}",
            {"result": result},
        )
    return MonthOutcome(month, facts={"result": result})


def _summarize_outcomes(outcomes: Sequence[MonthOutcome]) -> dict:
    results = [
        outcome.facts["result"] for outcome in outcomes if "result" in outcome.facts
    ]
    passed_count = sum(outcome.status is Status.OK for outcome in outcomes)
    return {
        "overall_status": "PASS" if passed_count == len(outcomes) else "FAIL",
        "months_expected": len(outcomes),
        "months_validated": len(results),
        "months_passed": passed_count,
        "months_failed": len(results) - passed_count,
        "total_rows_validated": sum(result["row_count"] for result in results),
        "runtime_failures": [
            outcome.as_dict() for outcome in outcomes if "result" not in outcome.facts
        ],
        "results": results,
    }
