"""Monitor feed health by counting invalid and late messages per vendor and hour received."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farelake.catalog import query
from farelake.functions.columns import alias_columns
from farelake.functions.times import SECONDS_PER_HOUR, hour_start, seconds_between
from farelake.months import DEFAULT_PERIOD, RECEIVED_MONTH, Period
from farelake.operators.messages import conform_messages, is_valid_message
from farelake.sources.lake import Lake
from farelake.sources.monthly_table import MonthlyTable
from farelake.sources.trip_data import TripData
from farelake.streaming.runner import read_feed_stream, start_foreach_batch
from farelake.streaming.sinks import upsert

LATE_AFTER_SECONDS = SECONDS_PER_HOUR
INVALID_PERCENT_THRESHOLD = 10

MONITOR_TYPES = {
    "hour_start": "timestamp",
    "vendor_id": "int",
    "messages": "bigint",
    "invalid_messages": "bigint",
    "late_messages": "bigint",
    "max_delay_seconds": "bigint",
    "alert": "boolean",
}


def monitor_table(lake: Lake) -> MonthlyTable:
    column_types = MONITOR_TYPES | dict.fromkeys(RECEIVED_MONTH, "int")
    return lake.table(
        "streams/monitor/hours",
        column_types,
        month_columns=RECEIVED_MONTH,
        key=("hour_start", "vendor_id"),
    )


def compute_feed_health(feed: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Compute hourly metrics per vendor for a batch or streaming feed. Delay is measured from dropoff to receipt."""
    delay = seconds_between("dropoff_datetime", "received_at")
    return (
        conform_messages(feed)
        .groupBy(*alias_columns(hour_start=hour_start("received_at")), "vendor_id")
        .agg(
            *alias_columns(
                messages="count(*)",
                invalid_messages=f"count_if({is_valid_message(period)} IS NOT TRUE)",
                late_messages=f"count_if({delay} > {LATE_AFTER_SECONDS})",
                max_delay_seconds=f"max({delay})",
            )
        )
        .withColumn(
            "alert",
            F.expr(f"invalid_messages * 100 > messages * {INVALID_PERCENT_THRESHOLD}"),
        )
    )


def start_monitor_stream(
    lake: Lake,
    feed: DataFrame,
    period: Period = DEFAULT_PERIOD,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that upserts feed health metrics into the monitor table.

    The aggregation state is four counters per vendor and hour, about 9,000 rows per vendor per year regardless of
    volume. No watermark is set, so files replayed out of order are still counted.
    """
    table = monitor_table(lake)
    metrics_df = compute_feed_health(feed, period)
    return start_foreach_batch(
        metrics_df,
        lake,
        "monitor",
        interval,
        lambda batch_df: upsert(table, batch_df, "hour_start"),
    )


@query
def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into the monitor table and return the hourly metrics and alerts."""
    lake = Lake.scratch(spark)
    start_monitor_stream(
        lake, read_feed_stream(TripData(spark, data_dir))
    ).awaitTermination()
    return monitor_table(lake).read().select(*MONITOR_TYPES)
