"""Trip volume and travel time reports by route (an ordered pair of pickup and dropoff locations)."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelake.catalog import query
from farelake.functions.columns import alias_columns, explode_records
from farelake.functions.times import (
    IS_WEEKEND,
    PICKUP_HOUR,
    SECONDS_PER_HOUR,
    TRIP_SECONDS,
)
from farelake.months import DEFAULT_PERIOD, PICKUP_MONTH, Month
from farelake.operators.joins import materialize_lookup
from farelake.operators.quantiles import (
    rank_few_values,
    select_percentile,
    value_at_percentile,
)
from farelake.operators.zones import (
    prepare_zone_lookup,
    with_pickup_names,
    with_zone_names,
)
from farelake.schema import PICKUP_MONTH_TYPES, ROUTE
from farelake.session import materialize
from farelake.sources.lake import Lake
from farelake.sources.monthly_table import MonthlyTable
from farelake.sources.trip_data import TripData

ROUTE_SUMMARY_TYPES = {
    **PICKUP_MONTH_TYPES,
    **dict.fromkeys(ROUTE, "int"),
    "pickup_zone": "string",
    "dropoff_zone": "string",
    "trips": "bigint",
    **dict.fromkeys(
        ("revenue", "avg_distance", "avg_minutes", "origin_share"), "double"
    ),
}
IS_NIGHT_PICKUP = f"{PICKUP_HOUR} <= 5"


def summarize_routes(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Build the origin-destination table with each route's monthly metrics and share of trips from its origin."""
    routes = trips.groupBy(*PICKUP_MONTH, *ROUTE).agg(
        *alias_columns(
            trips="count(*)",
            revenue="sum(total_amount)",
            avg_distance="avg(trip_distance)",
            avg_minutes="avg(trip_duration_minutes)",
        )
    )
    origin_total = F.sum("trips").over(
        Window.partitionBy(*PICKUP_MONTH, "pickup_location_id")
    )
    routes_with_share = routes.withColumn("origin_share", F.col("trips") / origin_total)
    return with_zone_names(routes_with_share, zones).select(*ROUTE_SUMMARY_TYPES)


def publish_route_summary(
    lake: Lake,
    trips: DataFrame,
    zones: DataFrame,
    months: Iterable[Month] = DEFAULT_PERIOD,
) -> MonthlyTable:
    """Overwrite `months` in the lake's origin-destination table and return the table."""
    table = lake.table("gold/route_monthly_summary", ROUTE_SUMMARY_TYPES)
    table.replace(summarize_routes(trips, zones), dict.fromkeys(months, 0))
    return table


def busiest_routes(trips: DataFrame, zones: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` routes by trip count per month and pickup borough, breaking ties by lowest location ids."""
    routes = trips.groupBy(*PICKUP_MONTH, *ROUTE).agg(
        *alias_columns(trips="count(*)", revenue="sum(total_amount)")
    )
    rank_window = Window.partitionBy(*PICKUP_MONTH, "pickup_borough").orderBy(
        F.desc("trips"), *ROUTE
    )
    return (
        with_pickup_names(routes, zones)
        .withColumn("place", F.row_number().over(rank_window))
        .filter(f"place <= {top_n}")
        .select(*PICKUP_MONTH, "pickup_borough", "place", *ROUTE, "trips", "revenue")
    )


def travel_times(trips: DataFrame, *percentiles: int) -> DataFrame:
    """Compute each route's trip count and exact duration percentiles, as `p<percentile>_seconds` columns.

    Clean trips last 1 to 86,400 whole seconds, which bounds each route's histogram size regardless of trip volume.
    """
    ranked = rank_few_values(
        trips.selectExpr(*ROUTE, f"{TRIP_SECONDS} AS seconds"), ROUTE, "seconds"
    )
    percentile_exprs = {
        f"p{percentile}_seconds": value_at_percentile("seconds", percentile)
        for percentile in percentiles
    }
    return ranked.groupBy(*ROUTE).agg(
        *alias_columns(trips="sum(copies)", **percentile_exprs)
    )


def travel_time_buffers(trips: DataFrame) -> DataFrame:
    """Compute each route's p50, p90 and p99 durations in seconds and its buffer ratio (p90 / p50)."""
    return travel_times(trips, 50, 90, 99).withColumn(
        "buffer_ratio", F.expr("p90_seconds / p50_seconds")
    )


def congestion_by_hour(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute median speed and a congestion index by pickup borough, weekend flag and hour.

    The index is the median ratio of a trip's duration to its route's median duration at night.
    """
    night_baseline = travel_times(trips.filter(IS_NIGHT_PICKUP), 50).select(
        *ROUTE, "p50_seconds"
    )
    group_cols = ["pickup_borough", "is_weekend", "pickup_hour"]
    measures = [
        {"is_speed": "false", "value": f"{TRIP_SECONDS} / p50_seconds"},
        {
            "is_speed": "true",
            "value": f"trip_distance * {SECONDS_PER_HOUR} / {TRIP_SECONDS}",
        },
    ]
    measure_values = with_pickup_names(
        trips.join(materialize_lookup(night_baseline), list(ROUTE)),
        prepare_zone_lookup(zones),
    ).select(
        "pickup_borough",
        *alias_columns(is_weekend=IS_WEEKEND, pickup_hour=PICKUP_HOUR),
        explode_records(measures),
    )
    return (
        select_percentile(measure_values, [*group_cols, "is_speed"], "value", 50)
        .groupBy(group_cols)
        .agg(
            *alias_columns(
                trips="max(overall)",
                congestion_index="max(IF(is_speed, NULL, value))",
                median_mph="max(IF(is_speed, value, NULL))",
            )
        )
    )


@query
def route_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the monthly origin-destination table and return the stored rows."""
    data = TripData(spark, data_dir)
    return publish_route_summary(
        Lake.scratch(spark), data.trips(), data.zones(), data.period
    ).read()


@query
def top_routes_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten busiest routes per month and pickup borough."""
    data = TripData(spark, data_dir)
    return busiest_routes(data.trips(), data.zones())


@query
def route_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact p50, p90 and p99 travel times and the buffer ratio for each route."""
    return travel_time_buffers(TripData(spark, data_dir).trips())


@query
def hourly_congestion_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare trip durations with each route's nighttime baseline, by borough and hour."""
    data = TripData(spark, data_dir)
    # Materialize because the report reads the trips three times and deduplication is its only large shuffle.
    trips = materialize(
        data.trips().select(
            *ROUTE, "pickup_datetime", "dropoff_datetime", "trip_distance"
        )
    )
    return congestion_by_hour(trips, data.zones())
