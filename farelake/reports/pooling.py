"""Ride-pooling potential: trips that start on the same route within a short time window.

Pairs are counted without being materialized. Trips are aggregated by route and second, and the number of later trips
within the pooling window is the difference of two running counts. Subsecond precision matters only for two seconds
exactly one window apart, so those boundary pairs are counted separately. Both steps partition by short time ranges,
which limits skew on busy routes.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelake.catalog import query
from farelake.functions.columns import alias_columns, explode_records
from farelake.functions.times import MICROS_PER_SECOND, buckets_in_range
from farelake.months import PICKUP_MONTH, month_of
from farelake.schema import ROUTE
from farelake.sources.trip_data import TripData

# Time bucket length, in pooling windows. Each bucket also receives the boundary rows of the adjacent buckets.
WINDOWS_PER_BUCKET = 12

ORIGIN_MONTH_KEY = (*PICKUP_MONTH, "pickup_location_id")


def pooling_potential(trips: DataFrame, within_minutes: int = 5) -> DataFrame:
    """Count trips that start within `within_minutes` of another on the same route, by month and pickup location.

    Each pair is counted once, in the month of its earlier pickup.
    """
    window_seconds = within_minutes * 60
    time_cols = alias_columns(
        instant="unix_micros(pickup_datetime)",
        second="unix_seconds(pickup_datetime)",
        fraction=f"pmod(unix_micros(pickup_datetime), {MICROS_PER_SECOND})",
    )
    pickups = trips.select(*ROUTE, *PICKUP_MONTH, "trip_distance", *time_cols)
    subtotals = _aggregate_by_second(pickups, window_seconds).unionByName(
        _count_boundary_pairs(pickups, window_seconds), allowMissingColumns=True
    )
    metrics = ("trips", "poolable_trips", "pairs", "poolable_miles")
    return subtotals.groupBy(*ORIGIN_MONTH_KEY).agg(
        *(F.sum(name).alias(name) for name in metrics)
    )


def _aggregate_by_second(pickups: DataFrame, window_seconds: int) -> DataFrame:
    """Compute pooling metrics per route and second.

    In the boundary second, exactly `window_seconds` later, only trips with whole-second timestamps are paired here.
    """
    per_second = pickups.groupBy("second", *ROUTE, *PICKUP_MONTH).agg(
        *alias_columns(
            trips="count(*)",
            with_fraction="count_if(fraction > 0)",
            earliest="min(instant)",
            latest="max(instant)",
            miles="sum(trip_distance)",
        )
    )
    bucket_seconds = WINDOWS_PER_BUCKET * window_seconds
    bucket_window = Window.partitionBy("stretch", *ROUTE).orderBy("second")

    def count_trips_through(offset: int) -> Column:
        return F.sum("trips").over(
            bucket_window.rangeBetween(Window.unboundedPreceding, offset)
        )

    window_cols = {
        "soon_after": count_trips_through(window_seconds) - count_trips_through(0),
        "borderline": F.sum("with_fraction").over(
            bucket_window.rangeBetween(window_seconds, window_seconds)
        ),
        "previous": F.lag("latest").over(bucket_window),
        "next": F.lead("earliest").over(bucket_window),
    }
    is_poolable = f"trips > 1 OR least(earliest - previous, next - latest) <= {window_seconds * MICROS_PER_SECOND}"
    return (
        per_second.selectExpr(
            "*",
            f"explode({buckets_in_range('second', bucket_seconds, window_seconds, window_seconds)}) AS stretch",
        )
        .withColumns(window_cols)
        .filter(
            f"second - stretch * {bucket_seconds} BETWEEN 0 AND {bucket_seconds - 1}"
        )
        .selectExpr(
            *ORIGIN_MONTH_KEY,
            "trips",
            f"IF({is_poolable}, trips, 0) AS poolable_trips",
            "trips * (trips - 1) DIV 2 + trips * (soon_after - coalesce(borderline, 0)) AS pairs",
            f"IF({is_poolable}, miles, 0) AS poolable_miles",
        )
    )


def _count_boundary_pairs(pickups: DataFrame, window_seconds: int) -> DataFrame:
    """Count pairs whose pickup seconds are exactly `window_seconds` apart.

    The later pickup's fractional second must be non-zero and no greater than the earlier pickup's.
    """
    pair_sides = explode_records(
        [
            {"start": "second", "is_later": "false"},
            {"start": f"second - {window_seconds}", "is_later": "true"},
        ]
    )
    fraction_window = Window.partitionBy("start", *ROUTE).orderBy("fraction")
    month_cols = dict(
        zip(PICKUP_MONTH, map(F.expr, month_of("timestamp_seconds(start)")))
    )
    return (
        pickups.filter("fraction > 0")
        .select(*ROUTE, "fraction", pair_sides)
        .groupBy("start", *ROUTE, "fraction")
        .agg(
            *alias_columns(earlier="count_if(NOT is_later)", later="count_if(is_later)")
        )
        .withColumns(
            {
                "pairs": F.col("earlier") * F.sum("later").over(fraction_window),
                **month_cols,
            }
        )
        .filter("pairs > 0")
        .select(*ORIGIN_MONTH_KEY, "pairs")
    )


@query
def poolable_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many trips could have shared a ride with another on the same route at nearly the same time."""
    return pooling_potential(TripData(spark, data_dir).trips())
