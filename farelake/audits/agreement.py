"""Reconciliation audits: reissued vs. original files, feed vs. files, and gold vs. silver."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from farelake.catalog import query
from farelake.functions.columns import alias_columns, text
from farelake.functions.times import PICKUP_DATE
from farelake.maintenance.strays import recover_misplaced_trips
from farelake.months import (
    DEFAULT_PERIOD,
    LANDING_MONTH,
    PICKUP_MONTH,
    Month,
    Period,
    is_in_month,
    in_months,
)
from farelake.operators.cleaning import MEETS_RULES, SORTABLE_KEY
from farelake.operators.conform import conform
from farelake.operators.messages import conform_messages, is_valid_message
from farelake.operators.summaries import (
    GOLD_SUMMARIES,
    Summary,
    roll_up,
    compute_subtotals,
)
from farelake.plans.gold import publish_gold
from farelake.plans.outcomes import NO_DATA
from farelake.plans.silver import build_scratch_silver
from farelake.session import materialize, month_frame
from farelake.sources.lake import Lake
from farelake.sources.trip_data import TripData


def validate_deliveries(
    reissued: DataFrame,
    clean_records: DataFrame,
    period: Period = DEFAULT_PERIOD,
    min_rows_percent: float = 80,
    max_uncovered_percent: float = 2,
) -> DataFrame:
    """Compare each delivery's row counts and day coverage with its month's initial load, and assign a verdict.

    A reissue overwrites its month if even one row belongs to it, so truncated files need to be caught here. A delivery
    is SHORT if it has under `min_rows_percent` of the initial load's clean row count, or if its `missing_days` (days
    with clean rows only in the initial load) account for over `max_uncovered_percent` of it. A typical day is 3%.
    """
    in_month = is_in_month("pickup_datetime", LANDING_MONTH)
    day = f"day({PICKUP_DATE})"
    aggregations = alias_columns(
        delivered_rows="count(*)",
        in_month_rows=f"count_if({in_month})",
        clean_rows=f"count_if({in_month} AND {MEETS_RULES})",
        last_pickup=f"max(IF({in_month}, pickup_datetime, NULL))",
        day_bits=f"bit_or(IF({in_month} AND {MEETS_RULES}, shiftleft(1L, {day}), 0))",
    )
    initial_load = (
        clean_records.groupBy(*LANDING_MONTH, *alias_columns(day=day))
        .count()
        .groupBy(*LANDING_MONTH)
        .agg(
            *alias_columns(
                first_clean_rows="sum(count)",
                first_days="collect_list(struct(day, count))",
            )
        )
    )
    missing_days = "filter(coalesce(first_days, array()), first -> getbit(day_bits, first.day) = 0)"
    uncovered_rows = (
        f"aggregate({missing_days}, 0L, (total, first) -> total + first.count)"
    )
    verdict = f"""CASE WHEN NOT {in_months(period, LANDING_MONTH)} THEN 'UNEXPECTED'
                       WHEN in_month_rows = 0 THEN 'WRONG_MONTH'
                       WHEN clean_rows = 0 THEN 'NO_TRIPS'
                       WHEN clean_rows * 100 < first_clean_rows * {min_rows_percent} THEN 'SHORT'
                       WHEN {uncovered_rows} * 100 > first_clean_rows * {max_uncovered_percent} THEN 'SHORT'
                       ELSE 'OK' END"""
    return (
        conform(
            reissued, *LANDING_MONTH, "CAST(delivered_at AS timestamp) AS delivered_at"
        )
        .groupBy(*LANDING_MONTH, "delivered_at")
        .agg(*aggregations)
        .join(initial_load, list(LANDING_MONTH), "left")
        .fillna(0, ["first_clean_rows"])
        .select(
            "*", *alias_columns(missing_days=f"size({missing_days})", verdict=verdict)
        )
        .drop("day_bits", "first_days")
    )


def reconcile_feed_with_files(
    feed: DataFrame, clean_records: DataFrame, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Count shared, feed-only and file-only trips for each pickup date present in either source."""
    messages = conform_messages(feed).filter(is_valid_message(period))
    return (
        messages.selectExpr(*SORTABLE_KEY, "true AS is_message")
        .unionByName(clean_records.selectExpr(*SORTABLE_KEY, "false AS is_message"))
        .groupBy(*SORTABLE_KEY)
        .agg(*alias_columns(in_feed="any(is_message)", in_files="any(NOT is_message)"))
        .groupBy(*alias_columns(pickup_date=PICKUP_DATE))
        .agg(
            *alias_columns(
                shared_trips="count_if(in_feed AND in_files)",
                feed_only_trips="count_if(NOT in_files)",
                file_only_trips="count_if(NOT in_feed)",
                feed_only_revenue="sum(IF(in_files, 0, total_amount))",
            )
        )
    )


def reconcile_gold_with_silver(
    lake: Lake, months: Iterable[Month] = DEFAULT_PERIOD
) -> DataFrame:
    """Count the rows a rebuild from silver would keep, update, insert and delete, per gold table and month."""
    months = set(months)
    subtotals = materialize(compute_subtotals(lake.silver.read(months), GOLD_SUMMARIES))
    silver_months = month_frame(lake.spark, months & lake.silver.stored_months().keys())

    def serialize(summary: Summary, df: DataFrame, is_stored: bool) -> DataFrame:
        """Serialize keys and metrics to two JSON columns so all three tables share a schema."""
        key = (*PICKUP_MONTH, *summary.keys)
        metrics = ("total_trips", *summary.measures)
        json_cols = alias_columns(
            key=f"to_json(struct({', '.join(key)}))",
            figures=f"to_json(struct({', '.join(metrics)}))",
        )
        return df.select(
            *alias_columns(table_name=text(summary.name), is_stored=str(is_stored)),
            *PICKUP_MONTH,
            *json_cols,
        )

    rebuilt = [
        serialize(summary, roll_up(subtotals, summary, silver_months), False)
        for summary in GOLD_SUMMARIES
    ]
    stored = [
        serialize(summary, lake.gold(summary).read(months), True)
        for summary in GOLD_SUMMARIES
    ]
    return (
        reduce(DataFrame.unionByName, rebuilt + stored)
        .groupBy("table_name", *PICKUP_MONTH, "key")
        .agg(
            *alias_columns(
                stored="max(IF(is_stored, figures, NULL))",
                rebuilt="max(IF(is_stored, NULL, figures))",
            )
        )
        .groupBy("table_name", *PICKUP_MONTH)
        .agg(
            *alias_columns(
                matching_rows="count_if(stored = rebuilt)",
                stale_rows="count_if(stored != rebuilt)",
                missing_rows="count_if(stored IS NULL)",
                surplus_rows="count_if(rebuilt IS NULL)",
            )
        )
    )


@query
def reissue_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each reissued file is for the right month and as complete as the original it would overwrite."""
    data = TripData(spark, data_dir)
    return validate_deliveries(
        data.table_in_utc("reissued_trips"), data.clean_records(), data.period
    )


@query
def feed_file_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the daily trips found in both the feed and the monthly files, and those found in only one."""
    data = TripData(spark, data_dir)
    return reconcile_feed_with_files(
        data.table_in_utc("trip_feed"), data.clean_records(), data.period
    )


@query
def gold_staleness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish gold, recover misplaced trips into silver, and count the gold rows that are now out of sync."""
    data = TripData(spark, data_dir)
    lake = build_scratch_silver(data)
    publish_gold(lake, data.period).raise_if_failed(tolerate=NO_DATA)
    recover_misplaced_trips(lake, data.landing(), data.zones(), data.period)
    return reconcile_gold_with_silver(lake, data.period)
