"""Vehicle utilization reports: concurrent trips, occupied time and wait time until the next fare."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelake.catalog import query
from farelake.functions.columns import alias_columns, explode_records
from farelake.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_MINUTE,
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    floor_div,
    hour_of,
)
from farelake.operators.running import with_running_aggregate
from farelake.sources.trip_data import TripData

QUICK_WAIT_SECONDS = 600


def daily_peak_concurrency(trips: DataFrame) -> DataFrame:
    """Compute each day's peak concurrent trips, when the peak first occurred, and the trips carried over midnight.

    Trips are split at midnight so that days are independent. Each minute is reduced in parallel to its net change
    and local peak, and these partial aggregates are merged to find the daily peak.
    """
    days = f"sequence({floor_div('start', MICROS_PER_DAY)}, {floor_div('(stop - 1)', MICROS_PER_DAY)})"
    event_exprs = [
        {
            "instant": "greatest(start, midnight)",
            "change": "1",
            "carried": "start < midnight",
        },
        {"instant": "stop", "change": "-1", "carried": "false"},
    ]
    concurrency_deltas = (
        trips.selectExpr(
            "unix_micros(pickup_datetime) AS start",
            "unix_micros(dropoff_datetime) AS stop",
        )
        .selectExpr("*", f"explode({days}) AS day")
        .withColumn("midnight", F.col("day") * MICROS_PER_DAY)
        .select("midnight", explode_records(event_exprs))
        .filter(f"instant < midnight + {MICROS_PER_DAY}")
        .groupBy("instant", "midnight")
        .agg(*alias_columns(change="sum(change)", carried="count_if(carried)"))
        .selectExpr(
            "*",
            "change AS high",
            f"{floor_div('instant', MICROS_PER_MINUTE)} AS minute",
        )
    )
    return _merge_spans(
        _merge_spans(concurrency_deltas, "minute", "midnight"), "midnight"
    ).selectExpr(
        "to_date(timestamp_micros(midnight)) AS service_date",
        "high AS peak_trips",
        "timestamp_micros(instant) AS peak_at",
        "carried AS carried_over",
    )


def _merge_spans(spans: DataFrame, *keys: str) -> DataFrame:
    """Merge consecutive time spans by `keys`. Each has a net `change` and a peak (`high`) first reached at `instant`."""
    running_window = Window.partitionBy(*keys).orderBy("instant")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        spans.withColumn(
            "level",
            F.sum("change").over(running_window) - F.col("change") + F.col("high"),
        )
        .withColumn("top", F.max("level").over(full_window))
        .groupBy(*keys)
        .agg(
            *alias_columns(
                instant="min(IF(level = top, instant, NULL))",
                high="max(level)",
                change="sum(change)",
                carried="sum(carried)",
            )
        )
    )


def occupied_time(trips: DataFrame) -> DataFrame:
    """Compute active trips, occupied seconds and prorated revenue by vendor and clock hour."""
    hours = f"sequence({floor_div('start', SECONDS_PER_HOUR)}, {floor_div('(stop - 1)', SECONDS_PER_HOUR)})"
    overlap_seconds = f"least(stop, (hour + 1) * {SECONDS_PER_HOUR}) - greatest(start, hour * {SECONDS_PER_HOUR})"
    interval_cols = alias_columns(
        start="unix_seconds(pickup_datetime)", stop="unix_seconds(dropoff_datetime)"
    )
    return (
        trips.select("vendor_id", "total_amount", *interval_cols)
        .selectExpr("*", f"explode({hours}) AS hour")
        .withColumn("covered", F.expr(overlap_seconds))
        .groupBy(
            "vendor_id",
            *alias_columns(hour_start=f"timestamp_seconds(hour * {SECONDS_PER_HOUR})"),
        )
        .agg(
            *alias_columns(
                active_trips="count(*)",
                occupied_seconds="sum(covered)",
                earned_revenue="sum(total_amount * (covered / (stop - start)))",
            )
        )
    )


def next_fare_wait_times(trips: DataFrame) -> DataFrame:
    """Summarize the wait until the next pickup at the same location by any vehicle, per dropoff location and hour.

    Pickups and dropoffs form one timeline per location, with at most one row per second, scanned in descending order.
    """
    event_exprs = [
        {
            "location": "pickup_location_id",
            "second": "unix_seconds(pickup_datetime)",
            "is_pickup": "true",
        },
        {
            "location": "dropoff_location_id",
            "second": "unix_seconds(dropoff_datetime)",
            "is_pickup": "false",
        },
    ]
    events = trips.select(explode_records(event_exprs)).withColumn(
        "pickup", F.expr("IF(is_pickup, second, NULL)")
    )
    timeline = with_running_aggregate(
        events.groupBy("second", "location").agg(
            *alias_columns(arrivals="count_if(NOT is_pickup)", pickup="min(pickup)")
        ),
        "min",
        "pickup",
        keys=["location"],
        order="second",
        bucket=floor_div("second", SECONDS_PER_DAY),
        descending=True,
        subtotals_from=events,
    )
    return (
        timeline.filter("arrivals > 0")
        .withColumn("wait", F.expr("running - second"))
        .groupBy(
            *alias_columns(
                dropoff_location_id="location",
                dropoff_hour=hour_of("timestamp_seconds(second)"),
            )
        )
        .agg(
            *alias_columns(
                dropoffs="sum(arrivals)",
                followed_dropoffs="sum(IF(wait IS NULL, 0, arrivals))",
                quick_dropoffs=f"sum(IF(wait <= {QUICK_WAIT_SECONDS}, arrivals, 0))",
                avg_wait_seconds="sum(double(wait) * arrivals) / sum(IF(wait IS NULL, NULL, arrivals))",
            )
        )
    )


@query
def peak_trips_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's peak number of concurrent trips and when it was reached."""
    return daily_peak_concurrency(TripData(spark, data_dir).trips())


@query
def hourly_occupied_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prorate each trip's duration and revenue across the clock hours it spans, and aggregate by vendor."""
    return occupied_time(TripData(spark, data_dir).trips())


@query
def dropoff_to_next_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how long a vehicle waits for the next fare in each zone, by hour of dropoff."""
    return next_fare_wait_times(TripData(spark, data_dir).trips())
