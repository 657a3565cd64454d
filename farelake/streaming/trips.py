"""Stream the trip feed into silver and the daily summary, counting each trip exactly once however late it arrives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farelake.catalog import query
from farelake.maintenance.feed_merge import (
    get_latest_messages,
    merged_silver_table,
    get_valid_messages,
)
from farelake.months import DEFAULT_PERIOD, Period
from farelake.operators.cleaning import SORTABLE_KEY, deduplicate_trips
from farelake.operators.conform import with_calendar_columns
from farelake.operators.messages import conform_messages, is_valid_message
from farelake.operators.summaries import (
    DAILY,
    SUBTOTAL_TYPES,
    roll_up,
    compute_subtotals,
)
from farelake.operators.zones import prepare_zone_lookup
from farelake.plans.silver import to_silver_schema
from farelake.schema import PICKUP_MONTH_TYPES, TRIP_ENDS, TRIP_KEY, TRIP_TYPES
from farelake.sources.lake import Lake
from farelake.sources.monthly_table import MonthlyTable
from farelake.sources.trip_data import TripData
from farelake.streaming.runner import (
    cached,
    read_feed_stream,
    start_foreach_batch,
    start_named_foreach_batch,
)
from farelake.streaming.sinks import compact_if_needed, insert_new
from farelake.streaming.spans import TimeSpan


def seen_trips_table(lake: Lake, stream_name: str) -> MonthlyTable:
    """Return a stream's state table of distinct trips, used to recompute the aggregates affected by a micro-batch."""
    column_types = {name: TRIP_TYPES[name] for name in TRIP_KEY} | PICKUP_MONTH_TYPES
    return lake.table(
        f"streams/{stream_name}/trips",
        column_types,
        key=SORTABLE_KEY,
        order=("pickup_datetime",),
    )


def start_silver_stream(
    lake: Lake,
    feed: DataFrame,
    zones: DataFrame,
    period: Period = DEFAULT_PERIOD,
    interval: str | None = None,
) -> StreamingQuery:
    """Insert valid feed trips that are not already in silver, enriched with zone names and the source message ID."""
    table, zones = merged_silver_table(lake), prepare_zone_lookup(zones)

    def process_batch(batch_df: DataFrame) -> None:
        trips = to_silver_schema(
            get_latest_messages(batch_df),
            zones,
            "message_id",
            "received_at",
            "true AS inserted_by_feed",
        )
        insert_new(
            table, trips, "pickup_datetime", TimeSpan.of(batch_df, "pickup_datetime")
        )

    return start_foreach_batch(
        get_valid_messages(feed, period), lake, "silver", interval, process_batch
    )


def live_daily_summary(lake: Lake) -> MonthlyTable:
    return lake.table("streams/daily_summary/days", DAILY.types, key=DAILY.keys)


def daily_subtotals_table(lake: Lake) -> MonthlyTable:
    """Return the table of subtotals per pickup date and micro-batch."""
    column_types = {
        "pickup_date": "date",
        "batch": "string",
        **SUBTOTAL_TYPES,
        **PICKUP_MONTH_TYPES,
    }
    return lake.table(
        "streams/daily_summary/subtotals", column_types, key=("pickup_date", "batch")
    )


def start_daily_summary_stream(
    lake: Lake,
    feed: DataFrame,
    period: Period = DEFAULT_PERIOD,
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally maintain the daily trip summary. Late-arriving trips update the row for their pickup date.

    Each micro-batch aggregates only previously unseen trips and stores exact subtotals per day. The summary is rolled
    up from those subtotals, so no trip is double-counted when several batches affect the same day.
    """
    state_table = seen_trips_table(lake, "daily_summary").with_columns(
        {"batch": "string"}
    )
    subtotals_table = daily_subtotals_table(lake)

    def process_batch(batch_df: DataFrame, batch_key: str) -> None:
        with cached(
            deduplicate_trips(batch_df).withColumn("batch", F.lit(batch_key))
        ) as trips:
            if not (span := TimeSpan.of(trips, "pickup_datetime")):
                return
            insert_new(state_table, trips, "pickup_datetime", span)
        # Read the new trips back from the state table so that a replayed batch yields the same trips and subtotals.
        new_trips = span.read(state_table, "pickup_datetime").filter(
            F.col("batch") == batch_key
        )
        months = dict.fromkeys(span.sizes, 0)
        subtotals_table.append(
            compute_subtotals(with_calendar_columns(new_trips), [DAILY]).withColumn(
                "batch", F.lit(batch_key)
            ),
            months,
        )
        live_daily_summary(lake).replace(
            roll_up(subtotals_table.read(months).distinct(), DAILY), months
        )
        compact_if_needed(subtotals_table)

    valid_df = conform_messages(feed).filter(is_valid_message(period)).select(*TRIP_KEY)
    return start_named_foreach_batch(
        valid_df, lake, "daily_summary", interval, process_batch
    )


@query
def stream_silver_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into a new silver table and return the stored trips."""
    data = TripData(spark, data_dir)
    lake = Lake.scratch(spark)
    start_silver_stream(lake, read_feed_stream(data), data.zones()).awaitTermination()
    zone_cols = [f"{end}_{name}" for end in TRIP_ENDS for name in ("borough", "zone")]
    trips = merged_silver_table(lake).read()
    return trips.select(
        *TRIP_KEY,
        "pickup_date",
        "trip_duration_minutes",
        *zone_cols,
        "message_id",
        "payment_type",
        "tip_amount",
    )


@query
def stream_gold_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into a daily summary table and return one row per pickup date."""
    lake = Lake.scratch(spark)
    start_daily_summary_stream(
        lake, read_feed_stream(TripData(spark, data_dir))
    ).awaitTermination()
    return (
        live_daily_summary(lake)
        .read()
        .select("pickup_date", "total_trips", *DAILY.measures)
    )
