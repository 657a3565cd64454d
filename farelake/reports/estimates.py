"""Approximate aggregations and sampling that trade a bounded error for much smaller aggregation state."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelake.catalog import query
from farelake.functions.columns import fingerprint, alias_columns, explode_records, text
from farelake.months import DEFAULT_PERIOD, PICKUP_MONTH, Month
from farelake.operators.conform import with_calendar_columns
from farelake.operators.joins import join_null_safe
from farelake.operators.zones import prepare_zone_lookup, with_pickup_names
from farelake.schema import PICKUP_MONTH_TYPES, ROUTE, TRIP_KEY, TRIP_MEASURES
from farelake.sources.lake import Lake
from farelake.sources.monthly_table import MonthlyTable
from farelake.sources.trip_data import TripData

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# 2^15 HyperLogLog registers take 32 KiB and give a standard error of about 0.6%.
HLL_PRECISION = 15
SKETCH_TYPES = {
    "bronze_rows": "bigint",
    "trips_sketch": "binary",
    "routes_sketch": "binary",
} | PICKUP_MONTH_TYPES


def estimate_quantiles(trips: DataFrame, accuracy: int = 4_000) -> DataFrame:
    """Estimate p50, p90 and p99 of each measure per month and overall, with a rank error of at most n / `accuracy`."""
    probabilities = ", ".join(map(str, QUANTILES.values()))
    quantile_exprs = {
        name: f"percentile_approx({name}, array({probabilities}), {accuracy})"
        for name in TRIP_MEASURES
    }
    measure_rows = explode_records(
        {
            "measure": text(name),
            "trips": "trips",
            **{label: f"{name}[{i}]" for i, label in enumerate(QUANTILES)},
        }
        for name in TRIP_MEASURES
    )
    groups = trips.groupingSets([list(PICKUP_MONTH), []], *PICKUP_MONTH)
    return groups.agg(*alias_columns(trips="count(*)", **quantile_exprs)).select(
        *PICKUP_MONTH, measure_rows
    )


def publish_month_sketches(
    lake: Lake, records: DataFrame, months: Iterable[Month] = DEFAULT_PERIOD
) -> MonthlyTable:
    """Build trip and route HLL sketches from conformed records, overwrite `months`, and return the sketch table."""
    route_key = (
        "shiftleft(bigint(pickup_location_id), 32) | (dropoff_location_id & 4294967295)"
    )
    sketches = (
        with_calendar_columns(records)
        .groupBy(*PICKUP_MONTH)
        .agg(
            *alias_columns(
                bronze_rows="count(*)",
                trips_sketch=f"hll_sketch_agg({fingerprint(*TRIP_KEY)}, {HLL_PRECISION})",
                routes_sketch=f"hll_sketch_agg({route_key}, {HLL_PRECISION})",
            )
        )
    )
    table = lake.table("bronze/month_sketches", SKETCH_TYPES)
    table.replace(sketches, dict.fromkeys(months, 0))
    return table


def estimate_distinct(sketches: DataFrame) -> DataFrame:
    """Estimate distinct trips and routes per month, per year and overall by merging the monthly sketches."""
    return sketches.rollup(*PICKUP_MONTH).agg(
        *alias_columns(
            bronze_rows="sum(bronze_rows)",
            distinct_trips="hll_sketch_estimate(hll_union_agg(trips_sketch))",
            distinct_routes="hll_sketch_estimate(hll_union_agg(routes_sketch))",
        )
    )


def frequent_routes(trips: DataFrame, support_denominator: int = 500) -> DataFrame:
    """Return the routes that account for at least 1 / `support_denominator` of their year's trips.

    Route cardinality is low relative to trips, so exact partial counts in each task cost no more than a sketch.
    """
    route_counts = trips.groupBy("pickup_year", *ROUTE).agg(
        *alias_columns(estimated_trips="count(*)")
    )
    yearly_totals = route_counts.groupBy("pickup_year").agg(
        *alias_columns(year_trips="sum(estimated_trips)")
    )
    # Safe to broadcast: `yearly_totals` has one row per calendar year.
    return route_counts.join(F.broadcast(yearly_totals), "pickup_year").filter(
        f"estimated_trips * {support_denominator} >= year_trips"
    )


def draw_stratified_sample(
    trips: DataFrame, zones: DataFrame, per_stratum: int = 20, seed: int = 0
) -> DataFrame:
    """Sample up to `per_stratum` trips per month and pickup borough, weighted to represent the full stratum.

    Selecting the lowest hashes makes the sample deterministic, and each task shuffles only its local top N.
    """
    stratum_cols = [*PICKUP_MONTH, "pickup_borough"]
    population = with_pickup_names(trips, prepare_zone_lookup(zones)).select(
        *TRIP_KEY, *stratum_cols
    )
    hash_window = Window.partitionBy(stratum_cols).orderBy(
        F.expr(fingerprint(str(seed), *TRIP_KEY)), *TRIP_KEY
    )
    sample = population.withColumn("lot", F.row_number().over(hash_window)).filter(
        f"lot <= {per_stratum}"
    )
    return join_null_safe(
        sample, population.groupBy(stratum_cols).count(), stratum_cols
    ).selectExpr(
        *TRIP_KEY, *stratum_cols, f"count / least(count, {per_stratum}) AS weight"
    )


@query
def approx_trip_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 of fares, distances and durations, per month and over all months."""
    return estimate_quantiles(TripData(spark, data_dir).trips())


@query
def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store HLL sketches for each bronze month and estimate distinct trips and routes at every rollup level."""
    data = TripData(spark, data_dir)
    return estimate_distinct(
        publish_month_sketches(
            Lake.scratch(spark), data.bronze_records(), data.period
        ).read()
    )


@query
def approx_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the routes that account for at least 0.2% of each year's trips."""
    return frequent_routes(TripData(spark, data_dir).trips())


@query
def stratified_trip_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic audit sample of up to 20 trips per month and borough."""
    data = TripData(spark, data_dir)
    return draw_stratified_sample(data.trips(), data.zones())
