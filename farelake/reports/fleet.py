"""Minimum number of vehicle runs needed to serve each day's trips.

Chaining a trip onto an earlier one saves a run, so the result is the daily trip count minus the size of a maximum
bipartite matching of dropoffs to later pickups at each location. By König's theorem, that equals the size of a
minimum vertex cover: select some intervals of the day as vehicle shortages, then count every vehicle that waits
during a shortage interval and every pickup outside those intervals.

A sweep over the day finds the minimum cover. An optimal cover never needs to open two intervals within a time slot no
longer than the maximum wait, so all slots can be reduced to fixed-size summaries in parallel. Events are aggregated
by second and then into slots the length of the maximum wait, leaving about 100 slots per location and day regardless
of trip volume.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelake.catalog import query
from farelake.functions.columns import alias_columns, explode_records, record
from farelake.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    floor_div,
)
from farelake.sources.trip_data import TripData

LOCATION_DAY_KEY = ("location", "pickup_date")
EVENT_COLUMNS = ("pickups", "arrivals", "give_ups")

# A slot holds its sort key (`turn`), its event counts, and the minimum extra cost of opening a shortage interval,
# closing one, or both. `turn` is in half microseconds so that a wait expiry (`give_ups`) sorts just after the last
# timestamp at which the vehicle is available.
EMPTY_SLOT = {
    "turn": "2 * instant",
    **dict.fromkeys((*EVENT_COLUMNS, "opening", "closing", "both"), "0L"),
}

# Sweep state: the minimum cover sizes ending outside and inside a shortage interval, and the waiting vehicle count.
INITIAL_STATE = record(outside="0L", inside="0L", waiting="0L")
STATE_TRANSITION = record(
    outside="slot.pickups + least(cover.outside + least(0, cover.waiting + slot.both), cover.inside + slot.closing)",
    inside="slot.arrivals + least(cover.inside, cover.outside + cover.waiting + slot.opening)",
    waiting="cover.waiting + slot.arrivals - slot.give_ups",
)


def compute_min_vehicle_runs(trips: DataFrame, max_wait_minutes: int = 15) -> DataFrame:
    """Count trips and minimum vehicle runs per pickup date, assuming vehicles wait at their dropoff location."""
    return (
        build_daily_slots(trips, max_wait_minutes * MICROS_PER_MINUTE)
        .groupBy(*LOCATION_DAY_KEY)
        .agg(
            F.sum("pickups").alias("pickups"),
            F.sort_array(F.collect_list(F.struct(*EMPTY_SLOT))).alias("day"),
        )
        .withColumn(
            "matched",
            F.expr(
                f"aggregate(day, {INITIAL_STATE}, (cover, slot) -> {STATE_TRANSITION}).outside"
            ),
        )
        .groupBy("pickup_date")
        .agg(*alias_columns(trips="sum(pickups)", min_runs="sum(pickups - matched)"))
    )


def build_daily_slots(trips: DataFrame, wait: int) -> DataFrame:
    """Build the time slots for each location and day, given a maximum wait of `wait` microseconds."""
    events = _extract_trip_events(trips)
    if not wait:
        # With no waiting, timestamps are independent, so their minimum cover sizes can be summed.
        min_extra_cost = F.sum(F.least(F.lit(0), "both")).alias("both")
        daily_totals = (
            _build_event_slots(events, wait)
            .groupBy(*LOCATION_DAY_KEY)
            .agg(*_aggregate_columns(F.sum, *EVENT_COLUMNS), min_extra_cost)
        )
        return daily_totals.select(
            "*", *alias_columns(turn="0L", opening="0L", closing="0L")
        )
    # Most timestamps are whole seconds and can skip the first merge.
    is_whole_second = F.pmod("instant", MICROS_PER_SECOND) == 0
    subsecond_slots = _merge_slots(
        _build_event_slots(events.filter(~is_whole_second), wait), MICROS_PER_SECOND
    )
    return _merge_slots(
        _build_event_slots(events.filter(is_whole_second), wait).unionByName(
            subsecond_slots
        ),
        wait,
    )


def _extract_trip_events(trips: DataFrame) -> DataFrame:
    """Explode trips into pickup and arrival events, excluding arrivals after the pickup date."""
    event_exprs = [
        {
            "location": "pickup_location_id",
            "instant": "unix_micros(pickup_datetime)",
            "pickups": "1",
        },
        {
            "location": "dropoff_location_id",
            "instant": "unix_micros(dropoff_datetime)",
            "pickups": "0",
        },
    ]
    return (
        trips.select("pickup_date", explode_records(event_exprs))
        .filter(f"instant < (unix_date(pickup_date) + 1) * {MICROS_PER_DAY}")
        .withColumn("arrivals", 1 - F.col("pickups"))
    )


def _build_event_slots(events: DataFrame, wait: int) -> DataFrame:
    """Build one slot per event timestamp, plus a wait-expiry slot for any vehicles that arrive at that time."""
    surplus = "arrivals - pickups"
    slot_exprs = [
        EMPTY_SLOT
        | {
            "pickups": "pickups",
            "arrivals": "arrivals",
            "closing": surplus,
            "both": surplus,
        },
        EMPTY_SLOT | {"turn": f"2 * (instant + {wait}) + 1", "give_ups": "arrivals"},
    ]
    event_counts = events.groupBy("instant", *LOCATION_DAY_KEY).agg(
        *_aggregate_columns(F.sum, "pickups", "arrivals")
    )
    return event_counts.select(*LOCATION_DAY_KEY, explode_records(slot_exprs)).filter(
        "pickups + arrivals + give_ups > 0"
    )


def _merge_slots(slots: DataFrame, width_micros: int) -> DataFrame:
    """Merge slots into buckets of `width_micros`, first making their costs relative to the start of the bucket."""
    slot_window = Window.partitionBy("slot", *LOCATION_DAY_KEY).orderBy("turn")
    preceding_window = slot_window.rowsBetween(Window.unboundedPreceding, -1)
    opening_offset = F.coalesce(
        F.sum(F.expr("pickups - give_ups")).over(preceding_window), F.lit(0)
    )
    closing_offset = F.coalesce(
        F.sum(F.expr("arrivals - pickups")).over(preceding_window), F.lit(0)
    )
    offsets = {
        "opening": opening_offset,
        "closing": closing_offset,
        "both": opening_offset + closing_offset,
    }
    return (
        slots.withColumn("slot", F.expr(floor_div("turn", 2 * width_micros)))
        .withColumns({name: F.col(name) + offset for name, offset in offsets.items()})
        .withColumn(
            "both",
            F.least("both", F.min("opening").over(preceding_window) + F.col("closing")),
        )
        .groupBy("slot", *LOCATION_DAY_KEY)
        .agg(
            *_aggregate_columns(F.sum, *EVENT_COLUMNS),
            *_aggregate_columns(F.min, "turn", "opening", "closing", "both"),
        )
        .drop("slot")
    )


def _aggregate_columns(agg_func: Callable[[str], Column], *names: str) -> list[Column]:
    return [agg_func(name).alias(name) for name in names]


@query
def minimum_fleet_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minimum number of vehicle runs needed to serve each day's trips, with waits of up to 15 minutes."""
    return compute_min_vehicle_runs(TripData(spark, data_dir).trips())
