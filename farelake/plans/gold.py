"""Silver to gold: build the daily, monthly and zone summaries from a single scan and write a run log."""

from collections.abc import Iterable, Sequence
from dataclasses import replace
from functools import reduce
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from farelake.catalog import query
from farelake.functions.columns import alias_columns, text
from farelake.months import DEFAULT_PERIOD, Month
from farelake.operators.summaries import (
    BY_ZONE,
    DAILY,
    GOLD_SUMMARIES,
    MONTHLY,
    Summary,
    roll_up,
    compute_subtotals,
)
from farelake.plans.outcomes import (
    NO_DATA,
    MonthOutcome,
    StageReport,
    Status,
    isolate_failures,
    get_inventory_failures,
)
from farelake.plans.silver import build_scratch_silver
from farelake.session import (
    local_frame,
    materialize,
    month_frame,
    release,
    run_concurrently,
)
from farelake.sources.lake import Lake
from farelake.sources.trip_data import TripData


def publish_gold(
    lake: Lake,
    months: Iterable[Month] = DEFAULT_PERIOD,
    summaries: Sequence[Summary] = GOLD_SUMMARIES,
) -> StageReport:
    """Rebuild `months` of each summary table from the silver table and write the run log.

    The report contains one outcome per table and month. A failure in one does not stop the others.
    """
    inventory = lake.silver.inventory(months)

    def publish_batch(batch: Sequence[Month]) -> list[MonthOutcome]:
        subtotals = compute_subtotals(lake.silver.read(batch), summaries)
        if len(summaries) > 1:
            subtotals = materialize(subtotals)
        table_outcomes = run_concurrently(
            lake.spark,
            lambda summary: _publish(lake, summary, subtotals, batch),
            summaries,
        )
        release(subtotals)
        return list(chain(*table_outcomes))

    outcomes = []
    for outcome in get_inventory_failures(inventory) + isolate_failures(
        inventory.readable, publish_batch
    ):
        # If a month cannot be read from silver, record the failure for every gold table.
        outcomes += (
            [outcome]
            if "table" in outcome.facts
            else [_with_table_name(outcome, summary) for summary in summaries]
        )
    log_path = _write_log(lake, summaries, StageReport("gold", outcomes))
    return StageReport("gold", outcomes, {"log_path": log_path})


@query
def gold_daily_trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish trips, revenue, distance and duration per pickup day, and return the stored table."""
    return _publish_and_read_summary(TripData(spark, data_dir), DAILY)


@query
def gold_monthly_revenue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish trips, revenue, distance and duration per month, and return the stored table."""
    return _publish_and_read_summary(TripData(spark, data_dir), MONTHLY)


@query
def gold_zone_trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish trips and revenue per month and named pickup zone, and return the stored table."""
    return _publish_and_read_summary(TripData(spark, data_dir), BY_ZONE)


@query
def gold_analytics_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all three gold tables and return the status, row count and trip count per table and month."""
    lake = build_scratch_silver(TripData(spark, data_dir))
    outcomes = publish_gold(lake).outcomes
    statuses = local_frame(
        spark,
        [
            (outcome.facts["table"], *outcome.month, outcome.status is Status.OK)
            for outcome in outcomes
        ],
        "table_name string, year int, month int, published boolean",
    )
    tables = [
        lake.gold(summary)
        .read()
        .select(
            *alias_columns(
                table_name=text(summary.name), year="pickup_year", month="pickup_month"
            ),
            "total_trips",
        )
        for summary in GOLD_SUMMARIES
    ]
    keys = ["table_name", "year", "month"]
    counts = (
        reduce(DataFrame.unionByName, tables)
        .groupBy(keys)
        .agg(*alias_columns(lines="count(*)", trips="sum(total_trips)"))
    )
    return statuses.join(counts, keys, "left").selectExpr(
        *keys,
        "IF(published, 'OK', 'FAILED') AS status",
        "IF(published, coalesce(lines, 0), NULL) AS rows_written",
        "IF(published, coalesce(trips, 0), NULL) AS total_trips",
    )


def _publish(
    lake: Lake, summary: Summary, parts: DataFrame, months: Sequence[Month]
) -> list[MonthOutcome]:
    table = lake.gold(summary)

    def write_batch(batch: Sequence[Month]) -> list[MonthOutcome]:
        table.replace(
            roll_up(parts, summary, month_frame(lake.spark, batch)),
            dict.fromkeys(batch, 0),
        )
        counts = table.row_counts(batch)
        return [
            MonthOutcome(
                month,
                facts={
                    "rows": counts.get(month, 0),
                    "output_path": table.month_path(month),
                },
            )
            for month in batch
        ]

    return [
        _with_table_name(outcome, summary)
        for outcome in isolate_failures(months, write_batch)
    ]


def _with_table_name(outcome: MonthOutcome, summary: Summary) -> MonthOutcome:
    return replace(outcome, facts={"table": summary.name, **outcome.facts})


def _write_log(lake: Lake, summaries: Sequence[Summary], report: StageReport) -> str:
    targets = {summary.name: lake.gold(summary).path for summary in summaries}
    run_log = {"layer": "gold", "source": lake.silver.path, "targets": targets}
    for summary in summaries:
        successful, failed = (
            [
                outcome.as_dict()
                for outcome in outcomes
                if outcome.facts["table"] == summary.name
            ]
            for outcomes in (report.successes, report.failures)
        )
        counts = {"successful_months": len(successful), "failed_months": len(failed)}
        run_log[summary.name] = {**counts, "successful": successful, "failed": failed}
    return lake.files.write_dated_json(
        lake.gold_logs, "gold_processing_summary", run_log
    )


def _publish_and_read_summary(data: TripData, summary: Summary) -> DataFrame:
    lake = build_scratch_silver(data)
    publish_gold(lake, data.period, [summary]).raise_if_failed(tolerate=NO_DATA)
    return lake.gold(summary).read()
