"""Fare reports: payments and tips, charge breakdowns, fares by distance and airport fees."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelake.catalog import query
from farelake.functions.columns import alias_columns, explode_records, text
from farelake.functions.exact import exact_sum, round_to_cents
from farelake.months import PICKUP_MONTH
from farelake.operators.joins import is_broadcast
from farelake.operators.quantiles import median, rank_values
from farelake.operators.zones import (
    AIRPORT_SERVICE_ZONE,
    prepare_zone_lookup,
    with_pickup_names,
)
from farelake.schema import CHARGES, TRIP_DETAILS
from farelake.session import materialize, scaled_shuffle_partitions
from farelake.sources.files import Files
from farelake.sources.trip_data import TripData

# Lower bounds of the distance bands, in miles.
DISTANCE_BAND_STARTS = (0, 1, 2, 5, 10, 20, 50)


def payments_and_tips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute trip share and tip metrics by month, pickup borough and payment type.

    Tip metrics include only trips with a positive fare and a non-null, non-negative tip.
    """
    group_cols = [*PICKUP_MONTH, "pickup_borough", "payment_type"]
    tips = (
        with_pickup_names(trips, prepare_zone_lookup(zones))
        .withColumn(
            "counts", F.expr("coalesce(fare_amount > 0 AND tip_amount >= 0, false)")
        )
        .withColumn("tip", F.expr("IF(counts, tip_amount, 0)"))
    )
    metrics = {
        "tipped_trips": "sum(IF(tip > 0, copies, 0))",
        "tip_rate": "sum(tip * copies) / sum(IF(counts, fares, NULL))",
        "median_tip": median("IF(counts, tip, NULL)"),
    }
    borough_total = F.sum("trips").over(
        Window.partitionBy(*PICKUP_MONTH, "pickup_borough")
    )
    return (
        rank_values(
            tips,
            [*group_cols, "counts"],
            "tip",
            *alias_columns(fares="sum(fare_amount)"),
        )
        .groupBy(group_cols)
        .agg(*alias_columns(trips="sum(copies)", **metrics))
        .select(
            *group_cols,
            "trips",
            (F.col("trips") / borough_total).alias("payment_share"),
            *metrics,
        )
    )


def break_down_charges(trips: DataFrame) -> DataFrame:
    """Compute the non-zero count, null count and exact total of each charge by month and vendor."""
    metrics = {}
    for charge in CHARGES:
        metrics[f"{charge}_charged"] = f"count_if({charge} != 0)"
        metrics[f"{charge}_unknown"] = f"count_if({charge} IS NULL)"
        metrics[f"{charge}_total"] = exact_sum(charge)
    charge_rows = explode_records(
        {
            "charge": text(charge),
            "charged_trips": f"{charge}_charged",
            "unknown_trips": f"{charge}_unknown",
            "amount": f"{charge}_total",
        }
        for charge in CHARGES
    )
    return (
        trips.groupBy(*PICKUP_MONTH, "vendor_id")
        .agg(*alias_columns(**metrics))
        .select(*PICKUP_MONTH, "vendor_id", charge_rows)
        .withColumn("amount", F.expr(round_to_cents("amount")))
    )


def fares_by_distance(trips: DataFrame) -> DataFrame:
    """Compute trip share, fare mean and standard deviation, and fare per mile by year and distance band."""
    band_expr = (
        "CASE "
        + " ".join(
            f"WHEN trip_distance >= {start} THEN {start}"
            for start in reversed(DISTANCE_BAND_STARTS)
        )
        + " END"
    )
    metrics = {
        "avg_fare": "avg(fare_amount)",
        "fare_stddev": "stddev_samp(fare_amount)",
        "fare_per_mile": "sum(fare_amount) / sum(trip_distance)",
    }
    year_total = F.sum("trips").over(Window.partitionBy("pickup_year"))
    return (
        trips.groupBy("pickup_year", *alias_columns(band_start=band_expr))
        .agg(*alias_columns(trips="count(*)", **metrics))
        .select(
            "pickup_year",
            "band_start",
            "trips",
            (F.col("trips") / year_total).alias("trip_share"),
            *metrics,
        )
    )


def airport_traffic(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate trips, revenue, duration and airport fees by month, airport and direction.

    A trip that both starts and ends at an airport is counted once in each direction.
    """
    airports = prepare_zone_lookup(
        zones.filter(F.col("service_zone") == AIRPORT_SERVICE_ZONE)
    )
    if is_broadcast(airports):
        # Both locations are in the trip key, so Spark pushes this filter below the deduplication sort and shuffle.
        airport_ids = airports.select("location_id")
        trips = trips.filter(
            F.col("pickup_location_id").isin(airport_ids)
            | F.col("dropoff_location_id").isin(airport_ids)
        )
    endpoints = [
        {"airport_location_id": "pickup_location_id", "direction": "'FROM'"},
        {"airport_location_id": "dropoff_location_id", "direction": "'TO'"},
    ]
    return (
        trips.select("*", explode_records(endpoints))
        .join(airports, F.expr("airport_location_id = location_id"), "left_semi")
        .groupBy(*PICKUP_MONTH, "airport_location_id", "direction")
        .agg(
            *alias_columns(
                trips="count(*)",
                revenue="sum(total_amount)",
                avg_minutes="avg(trip_duration_minutes)",
                fee_trips="count_if(airport_fee > 0)",
                fee_revenue="sum(IF(airport_fee > 0, airport_fee, 0))",
                fee_unknown_trips="count_if(airport_fee IS NULL)",
            )
        )
    )


@query
def payment_tip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize payment types and tips by month and pickup borough."""
    data = TripData(spark, data_dir)
    return payments_and_tips(data.trips("payment_type", "tip_amount"), data.zones())


@query
def charge_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each vendor's monthly revenue into fares, taxes, tolls, tips and surcharges."""
    return break_down_charges(TripData(spark, data_dir).trips(*TRIP_DETAILS))


@query
def distance_band_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trip counts, fare per mile and fare variability by year and distance band."""
    return fares_by_distance(TripData(spark, data_dir).trips())


@query
def airport_trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly trips, revenue and airport fees to and from each airport."""
    data = TripData(spark, data_dir)
    with scaled_shuffle_partitions(
        spark, Files(spark).size(data.path("landing_trips"))
    ):
        return materialize(airport_traffic(data.trips("airport_fee"), data.zones()))
