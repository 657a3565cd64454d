"""Consolidate the validation reports and gold logs from pipeline runs into one history table."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelake.catalog import query
from farelake.functions.columns import alias_columns
from farelake.maintenance.reissues import apply_deliveries, evaluate_deliveries
from farelake.plans.partial_run import publish_if_valid
from farelake.plans.quality import AUDIT_DATE, read_validation_reports
from farelake.plans.silver import build_scratch_silver
from farelake.sources.lake import Lake
from farelake.sources.trip_data import TripData


def load_run_history(lake: Lake) -> DataFrame:
    """Rebuild and return the history table from all stored reports and logs, with one row per run and month checked.

    Each validation report represents a run, and each gold log belongs to the latest preceding report. `row_change` is
    the change in a month's row count since the previous run that checked it.
    """
    reports = read_validation_reports(lake.spark, lake.quality_reports)
    runs = reports.join(_number_runs(lake, reports), "created_at_utc")
    run_cols = ("run_no", "layer", "overall_status", "gold_logged")
    failed_rules = "sort_array(filter(checks, check -> check.status = 'FAIL').rule_name) AS failed_rules"
    validated = runs.selectExpr(*run_cols, "inline(results)").selectExpr(
        *run_cols,
        "int(year) AS year",
        "int(month) AS month",
        "status",
        "row_count",
        failed_rules,
        "validated_at_utc",
    )
    runtime_failures = runs.selectExpr(
        *run_cols, "inline(runtime_failures)"
    ).selectExpr(*run_cols, "year", "month", "'RUNTIME_FAILURE' AS status")
    previous_row_count = F.lag("row_count").over(
        Window.partitionBy("year", "month").orderBy("run_no")
    )
    history = (
        validated.unionByName(runtime_failures, allowMissingColumns=True)
        .withColumn("row_change", F.col("row_count") - previous_row_count)
        .select(
            *(
                "run_no",
                "year",
                "month",
                "layer",
                "status",
                "row_count",
                "failed_rules",
                "validated_at_utc",
            ),
            *("row_change", "overall_status", "gold_logged"),
        )
    )
    history.write.mode("overwrite").parquet(lake.quality_history)
    return lake.spark.read.schema(history.schema).parquet(lake.quality_history)


def _number_runs(lake: Lake, reports: DataFrame) -> DataFrame:
    """Return each report's `created_at_utc`, `run_no` and `gold_logged`, sorting only one timestamp per report or log."""
    events = reports.selectExpr("created_at_utc", "true AS is_report")
    if lake.files.exists(lake.gold_logs):
        logs = lake.spark.read.schema("created_at_utc timestamp").json(
            lake.gold_logs, multiLine=True, mode="FAILFAST"
        )
        events = events.union(logs.selectExpr("created_at_utc", "false"))
    return (
        events.withColumn(
            "run_no",
            F.count_if("is_report").over(Window.orderBy("created_at_utc")).cast("int"),
        )
        .groupBy("run_no")
        .agg(
            *alias_columns(
                created_at_utc="max(IF(is_report, created_at_utc, NULL))",
                gold_logged="any(NOT is_report)",
            )
        )
    )


@query
def run_report_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate silver before and after applying reissued files, and derive each month's changes from the reports."""
    data = TripData(spark, data_dir)
    lake = build_scratch_silver(data)
    reissued = data.table("reissued_trips")
    publish_if_valid(lake, data.period, AUDIT_DATE)
    apply_deliveries(
        lake,
        reissued,
        data.zones(),
        evaluate_deliveries(reissued, data.period),
        refresh_gold=False,
    )
    publish_if_valid(lake, data.period, AUDIT_DATE)
    return load_run_history(lake)
