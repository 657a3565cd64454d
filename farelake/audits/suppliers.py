"""Vendor data quality audits: usable record counts per vendor, and arrival latency of files and feed messages."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelake.catalog import query
from farelake.functions.columns import alias_columns, explode_records, text
from farelake.functions.times import PICKUP_DATE, seconds_between
from farelake.months import (
    DEFAULT_PERIOD,
    LANDING_MONTH,
    PICKUP_MONTH,
    Period,
    is_in_month,
    month_serial,
)
from farelake.operators.cleaning import IS_CLEAN, SORTABLE_KEY, clean
from farelake.operators.conform import with_calendar_columns
from farelake.operators.messages import conform_messages, is_valid_message
from farelake.operators.quantiles import rank_values, value_at_percentile
from farelake.sources.trip_data import TripData

DELAY_PERCENTILES = (50, 90, 99)

# Documented values for each code column.
DOCUMENTED_CODES = {
    "rate_code_id": ("1", "2", "3", "5", "99"),
    "payment_type": ("0", "1", "2", "3", "4"),
    "store_and_forward_flag": ("N", "Y"),
}


def score_vendors(records: DataFrame) -> DataFrame:
    """Count misplaced, invalid, duplicate and usable conformed records per landing month and vendor."""
    in_landing_month = f"({is_in_month('pickup_datetime', LANDING_MONTH)} IS TRUE)"
    return (
        records.groupBy(*SORTABLE_KEY, *LANDING_MONTH)
        .agg(F.count("*").alias("copies"))
        .select(
            "*",
            *alias_columns(
                in_place=in_landing_month, usable=f"{in_landing_month} AND {IS_CLEAN}"
            ),
        )
        .groupBy(*LANDING_MONTH, "vendor_id")
        .agg(
            *alias_columns(
                landed_rows="sum(copies)",
                misplaced_rows="sum(IF(in_place, 0, copies))",
                invalid_rows="sum(IF(in_place AND NOT usable, copies, 0))",
                duplicate_rows="sum(IF(usable, copies - 1, 0))",
                usable_trips="count_if(usable)",
                usable_share="count_if(usable) / sum(copies)",
            )
        )
    )


def find_undocumented_codes(records: DataFrame) -> DataFrame:
    """Return the row count and pickup date range per vendor, column and code not in DOCUMENTED_CODES."""
    unpivoted_codes = explode_records(
        {
            "column_name": text(name),
            "code": f"string({name})",
            "documented": f"string({name}) IN ({', '.join(map(text, codes))})",
        }
        for name, codes in DOCUMENTED_CODES.items()
    )
    return (
        records.select("vendor_id", "pickup_datetime", unpivoted_codes)
        .filter("NOT documented")
        .groupBy("vendor_id", "column_name", "code")
        .agg(
            *alias_columns(
                row_count="count(*)",
                first_date=f"min({PICKUP_DATE})",
                last_date=f"max({PICKUP_DATE})",
            )
        )
    )


def measure_completeness_by_lag(
    records: DataFrame, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return clean trip counts, revenue and cumulative trip share per pickup month and first-arrival lag in months.

    Use this to decide how long to wait before closing a month. A trip in an earlier month's file has a negative lag.
    """
    first_arrivals = (
        clean(records.filter(period.holds("pickup_datetime")))
        .groupBy(*SORTABLE_KEY)
        .agg(*alias_columns(landed=f"min({month_serial(LANDING_MONTH)})"))
    )
    cumulative_window = Window.partitionBy(*PICKUP_MONTH).orderBy("months_late")
    month_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        with_calendar_columns(first_arrivals)
        .groupBy(
            *PICKUP_MONTH,
            *alias_columns(months_late=f"landed - {month_serial(PICKUP_MONTH)}"),
        )
        .agg(*alias_columns(trips="count(*)", revenue="sum(total_amount)"))
        .withColumn(
            "known_share",
            F.sum("trips").over(cumulative_window) / F.sum("trips").over(month_window),
        )
    )


def measure_reporting_delays(
    feed: DataFrame, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compute exact per-vendor percentiles of the delay in seconds from dropoff to a trip's first valid message."""
    delays = (
        conform_messages(feed)
        .filter(is_valid_message(period))
        .groupBy(*SORTABLE_KEY)
        .agg(
            *alias_columns(
                delay=f"min({seconds_between('dropoff_datetime', 'received_at')})"
            )
        )
    )
    percentiles = {
        f"p{percent}_seconds": value_at_percentile("delay", percent)
        for percent in DELAY_PERCENTILES
    }
    ranked = rank_values(delays, ["vendor_id"], "delay")
    return ranked.groupBy("vendor_id").agg(
        *alias_columns(trips="sum(copies)", **percentiles, max_seconds="max(delay)")
    )


@query
def vendor_data_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report misplaced, invalid, duplicate and usable row counts per vendor and month."""
    return score_vendors(TripData(spark, data_dir).expected_records())


@query
def undocumented_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List undocumented rate codes, payment types and flags in bronze; cleaning does not filter them out."""
    return find_undocumented_codes(TripData(spark, data_dir).bronze_records())


@query
def month_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many months it takes for all trips of a pickup month to land."""
    data = TripData(spark, data_dir)
    return measure_completeness_by_lag(data.records(), data.period)


@query
def feed_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute percentiles and the maximum of each vendor's reporting delay, to help choose a late-data threshold."""
    data = TripData(spark, data_dir)
    return measure_reporting_delays(data.table_in_utc("trip_feed"), data.period)
