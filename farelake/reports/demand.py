"""Trip demand reports by time and location."""

from collections import Counter
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelake.catalog import query
from farelake.functions.columns import alias_columns, explode_records
from farelake.functions.times import PICKUP_DATE, PICKUP_HOUR, hour_start
from farelake.months import DEFAULT_PERIOD, Period
from farelake.sources.trip_data import TripData


def demand_by_weekday_and_hour(
    trips: DataFrame, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Aggregate trips by pickup location, weekday (1 is Monday) and hour, flagging one peak row per location."""
    day_offsets = range((period.last_day - period.first_day).days + 1)
    weekday_counts = Counter(
        (period.first_day + timedelta(days=offset)).isoweekday()
        for offset in day_offsets
    )
    day_count_expr = f"array({', '.join(str(weekday_counts[weekday]) for weekday in range(1, 8))})[weekday - 1]"
    time_cols = alias_columns(
        weekday="weekday(pickup_date) + 1", pickup_hour=PICKUP_HOUR
    )
    rank_window = Window.partitionBy("pickup_location_id").orderBy(
        F.desc("trips"), "weekday", "pickup_hour"
    )
    return (
        trips.select("pickup_location_id", *time_cols, "total_amount")
        .groupBy("pickup_location_id", "weekday", "pickup_hour")
        .agg(
            *alias_columns(
                trips="count(*)",
                trips_per_day=f"count(*) / {day_count_expr}",
                avg_total="avg(total_amount)",
            )
        )
        .withColumn("is_peak", F.row_number().over(rank_window) == 1)
    )


def net_flow(trips: DataFrame) -> DataFrame:
    """Compute departures, arrivals, net flow and its daily running total per location and hour."""
    trip_events = [
        {
            "location_id": "pickup_location_id",
            "hour_start": hour_start("pickup_datetime"),
            "change": "-1",
        },
        {
            "location_id": "dropoff_location_id",
            "hour_start": hour_start("dropoff_datetime"),
            "change": "1",
        },
    ]
    daily_window = Window.partitionBy("location_id", F.to_date("hour_start")).orderBy(
        "hour_start"
    )
    return (
        trips.select(explode_records(trip_events))
        .groupBy("location_id", "hour_start")
        .agg(
            *alias_columns(
                departures="count_if(change < 0)",
                arrivals="count_if(change > 0)",
                net_flow="sum(change)",
            )
        )
        .withColumn("day_balance", F.sum("net_flow").over(daily_window))
    )


def find_service_gaps(
    trips: DataFrame,
    zones: DataFrame,
    period: Period = DEFAULT_PERIOD,
    min_days: int = 7,
) -> DataFrame:
    """Find gaps of at least `min_days` days with no pickups for each zone in `zones`. Duplicate trips have no effect."""
    active_days = (
        trips.filter(period.holds("pickup_datetime"))
        .selectExpr("pickup_location_id AS location_id", f"{PICKUP_DATE} AS day")
        .distinct()
    )
    # Add a sentinel row per zone on the day before the period, so gaps at the start of the period are also detected.
    sentinel_rows = zones.selectExpr(
        "location_id", f"DATE '{period.first_day}' - 1 AS day"
    )
    next_active_day = F.lead("day").over(
        Window.partitionBy("location_id").orderBy("day")
    )
    return (
        active_days.unionByName(sentinel_rows)
        .withColumn(
            "last_date", F.coalesce(next_active_day - 1, F.lit(period.last_day))
        )
        .withColumn("idle_days", F.datediff("last_date", "day"))
        .filter(f"idle_days >= {min_days}")
        .join(zones, "location_id")
        .selectExpr(
            "location_id",
            "zone AS zone_name",
            "day + 1 AS first_date",
            "last_date",
            "idle_days",
        )
    )


@query
def weekday_hour_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pickup zone's demand by weekday and hour, with its peak flagged."""
    data = TripData(spark, data_dir)
    return demand_by_weekday_and_hour(data.trips(), data.period)


@query
def zone_hourly_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's hourly net vehicle flow and its daily running total."""
    return net_flow(TripData(spark, data_dir).trips())


@query
def zone_service_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of a week or more with no pickups for each zone in the lookup table."""
    data = TripData(spark, data_dir)
    return find_service_gaps(data.clean_records(), data.zones(), data.period)
