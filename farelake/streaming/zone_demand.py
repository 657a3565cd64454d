"""Streaming demand per pickup zone, aggregated from on-time messages into sliding windows and sessions.

Lateness is based on each message's receipt time rather than on a watermark, so a replay gives the same result.
Both jobs pre-aggregate trips into 15-minute slots, so even the busiest zone has at most 96 rows per day.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farelake.catalog import query
from farelake.functions.columns import alias_columns
from farelake.functions.times import MICROS_PER_HOUR, MICROS_PER_MINUTE, floor_div
from farelake.months import DEFAULT_PERIOD, Period
from farelake.operators.cleaning import deduplicate_trips
from farelake.operators.messages import conform_messages, is_valid_message
from farelake.schema import PICKUP_MONTH_TYPES, TRIP_KEY, TRIP_TYPES
from farelake.sources.lake import Lake
from farelake.sources.monthly_table import MonthlyTable
from farelake.sources.trip_data import TripData
from farelake.streaming.runner import read_feed_stream, start_foreach_batch
from farelake.streaming.sinks import insert_new, upsert
from farelake.streaming.spans import TimeSpan
from farelake.streaming.trips import seen_trips_table

IS_ON_TIME = (
    "(received_at BETWEEN pickup_datetime AND pickup_datetime + INTERVAL 2 HOURS)"
)

# Windows slide by one slot. A slot is no longer than the session gap, so it never spans two sessions.
SLOT_MICROS = 15 * MICROS_PER_MINUTE
WINDOW_MICROS = MICROS_PER_HOUR
SESSION_GAP_MICROS = 15 * MICROS_PER_MINUTE

METRIC_TYPES = {"trips": "bigint", "revenue": "double"}
WINDOW_TYPES = {
    "pickup_location_id": "int",
    "window_start": "timestamp",
    "window_end": "timestamp",
} | METRIC_TYPES
SESSION_TYPES = {
    "pickup_location_id": "int",
    "first_pickup": "timestamp",
    "last_pickup": "timestamp",
} | METRIC_TYPES


def to_slots(trips: DataFrame) -> DataFrame:
    """Aggregate trips by pickup location and slot into first and last pickup time, trip count and revenue."""
    slot_start = f"timestamp_micros({floor_div('unix_micros(pickup_datetime)', SLOT_MICROS)} * {SLOT_MICROS})"
    return trips.groupBy(
        "pickup_location_id", *alias_columns(slot_start=slot_start)
    ).agg(
        *alias_columns(
            first_pickup="min(pickup_datetime)",
            last_pickup="max(pickup_datetime)",
            trips="count(*)",
            revenue="sum(total_amount)",
        )
    )


def to_sliding_windows(slots: DataFrame) -> DataFrame:
    """Roll up `slots` into sliding windows per pickup location."""
    window = F.window(
        "slot_start", f"{WINDOW_MICROS} microseconds", f"{SLOT_MICROS} microseconds"
    )
    totals = slots.groupBy("pickup_location_id", window).agg(
        *alias_columns(trips="sum(trips)", revenue="sum(revenue)")
    )
    bounds = alias_columns(window_start="window.start", window_end="window.end")
    return totals.select("pickup_location_id", *bounds, *METRIC_TYPES)


def to_sessions(slots: DataFrame) -> DataFrame:
    """Sessionize pickups per location, starting a new session after a gap longer than SESSION_GAP_MICROS."""
    location_window = Window.partitionBy("pickup_location_id").orderBy("slot_start")
    gap_micros = F.unix_micros("first_pickup") - F.unix_micros(
        F.lag("last_pickup").over(location_window)
    )
    return (
        slots.withColumn("after_break", gap_micros > SESSION_GAP_MICROS)
        .withColumn("spell", F.count_if("after_break").over(location_window))
        .groupBy("pickup_location_id", "spell")
        .agg(
            *alias_columns(
                first_pickup="min(first_pickup)",
                last_pickup="max(last_pickup)",
                trips="sum(trips)",
                revenue="sum(revenue)",
            )
        )
        .drop("spell")
    )


def window_table(lake: Lake) -> MonthlyTable:
    key = ("pickup_location_id", "window_start")
    return lake.table(
        "streams/demand_windows/windows", WINDOW_TYPES | PICKUP_MONTH_TYPES, key=key
    )


def late_message_table(lake: Lake) -> MonthlyTable:
    types = (
        {"message_id": "bigint", "received_at": "timestamp"}
        | TRIP_TYPES
        | PICKUP_MONTH_TYPES
    )
    return lake.table(
        "streams/demand_windows/late_messages",
        types,
        key=("message_id",),
        order=("pickup_datetime",),
    )


def spell_table(lake: Lake) -> MonthlyTable:
    key = ("pickup_location_id", "first_pickup")
    return lake.table(
        "streams/busy_spells/spells", SESSION_TYPES | PICKUP_MONTH_TYPES, key=key
    )


def start_window_stream(
    lake: Lake,
    feed: DataFrame,
    period: Period = DEFAULT_PERIOD,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that upserts windows and routes valid messages that are not on time to the late message table."""
    seen_trips = seen_trips_table(lake, "demand_windows")

    def process_batch(messages: DataFrame) -> None:
        late_messages = messages.filter(f"NOT {IS_ON_TIME}")
        insert_new(
            late_message_table(lake),
            late_messages,
            "pickup_datetime",
            TimeSpan.of(late_messages, "pickup_datetime"),
        )
        if batch_span := _record_trips(seen_trips, messages.filter(IS_ON_TIME)):
            window_starts = batch_span.widened(before=WINDOW_MICROS - SLOT_MICROS)
            windows = to_sliding_windows(
                to_slots(
                    window_starts.widened(after=WINDOW_MICROS - SLOT_MICROS).read(
                        seen_trips, "pickup_datetime"
                    )
                )
            )
            upsert(
                window_table(lake),
                windows.filter(window_starts.holds("window_start")),
                "window_start",
            )

    valid_messages = conform_messages(feed).filter(is_valid_message(period))
    return start_foreach_batch(
        valid_messages, lake, "demand_windows", interval, process_batch
    )


def start_spell_stream(
    lake: Lake,
    feed: DataFrame,
    period: Period = DEFAULT_PERIOD,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that upserts sessions, merging two stored sessions when a delayed message bridges their gap."""
    seen_trips = seen_trips_table(lake, "busy_spells")
    sessions = spell_table(lake)
    # A busy zone's session never closes, so recompute it from stored slot aggregates rather than from its trips.
    slot_types = SESSION_TYPES | {"slot_start": "timestamp"} | PICKUP_MONTH_TYPES
    slots = lake.table(
        "streams/busy_spells/slots",
        slot_types,
        key=("pickup_location_id", "slot_start"),
    )

    def process_batch(messages: DataFrame) -> None:
        if not (batch_span := _record_trips(seen_trips, messages)):
            return
        upsert(
            slots,
            to_slots(batch_span.read(seen_trips, "pickup_datetime")),
            "slot_start",
        )

        sessions.recover()
        merge_span = batch_span.widened(SESSION_GAP_MICROS, SESSION_GAP_MICROS)
        overlap_filter = f"last_pickup >= timestamp_micros({merge_span.first}) AND first_pickup <= timestamp_micros({merge_span.last})"
        affected_sessions = sessions.read().filter(overlap_filter)
        bounds = affected_sessions.selectExpr(
            f"least(unix_micros(min(first_pickup)), {merge_span.first})",
            f"greatest(unix_micros(max(last_pickup)), {merge_span.last})",
        ).first()
        recomputed_sessions = to_sessions(
            TimeSpan([tuple(bounds)], {}).aligned(SLOT_MICROS).read(slots, "slot_start")
        )
        upsert(
            sessions,
            recomputed_sessions.filter(overlap_filter),
            "first_pickup",
            obsolete=affected_sessions,
        )

    on_time_messages = (
        conform_messages(feed)
        .filter(f"{is_valid_message(period)} AND {IS_ON_TIME}")
        .select(*TRIP_KEY)
    )
    return start_foreach_batch(
        on_time_messages, lake, "busy_spells", interval, process_batch
    )


@query
def stream_zone_demand_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into trip counts and revenue per zone, in one-hour windows that slide every 15 minutes."""
    lake = Lake.scratch(spark)
    start_window_stream(
        lake, read_feed_stream(TripData(spark, data_dir))
    ).awaitTermination()
    return window_table(lake).read().select(*WINDOW_TYPES)


@query
def stream_zone_busy_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into gap-based pickup sessions per zone."""
    lake = Lake.scratch(spark)
    start_spell_stream(
        lake, read_feed_stream(TripData(spark, data_dir))
    ).awaitTermination()
    return spell_table(lake).read().select(*SESSION_TYPES)


def _record_trips(seen_trips: MonthlyTable, messages: DataFrame) -> TimeSpan:
    """Insert new, deduplicated trips into `seen_trips` and return the messages' slot-aligned pickup time span."""
    span = TimeSpan.of(messages, "pickup_datetime")
    insert_new(seen_trips, deduplicate_trips(messages), "pickup_datetime", span)
    return span.aligned(SLOT_MICROS)
