"""Estimate metered fare tariffs by ordinary least squares from yearly means, variances and covariances."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.catalog import query
from farelake.functions.columns import alias_columns
from farelake.sources.trip_data import TripData

# Metered trips, excluding outliers that would dominate the squared error.
METERED_TRIP_FILTER = "rate_code_id = 1 AND trip_distance <= 50 AND trip_duration_minutes <= 180 AND fare_amount <= 300"

# When 1 - r^2 between miles and minutes is below this, they are collinear and their coefficients are not identifiable.
COLLINEARITY_THRESHOLD = 1e-12


def fit_tariffs(trips: DataFrame) -> DataFrame:
    """Fit fare = base_fare + per_mile * miles + per_minute * minutes per year, and report the RMSE.

    Years without a unique solution are omitted.
    """
    metered = trips.filter(METERED_TRIP_FILTER).select(
        "pickup_year",
        *alias_columns(
            miles="trip_distance", minutes="trip_duration_minutes", fare="fare_amount"
        ),
    )
    moments = metered.groupBy("pickup_year").agg(
        *alias_columns(
            both_vary="min(miles) < max(miles) AND min(minutes) < max(minutes)",
            mean_miles="avg(miles)",
            mean_minutes="avg(minutes)",
            mean_fare="avg(fare)",
            miles_miles="var_pop(miles)",
            minutes_minutes="var_pop(minutes)",
            miles_minutes="covar_pop(miles, minutes)",
            miles_fare="covar_pop(miles, fare)",
            minutes_fare="covar_pop(minutes, fare)",
        )
    )
    tariffs = (
        moments.withColumn(
            "determinant",
            F.expr("miles_miles * minutes_minutes - miles_minutes * miles_minutes"),
        )
        .filter(
            f"both_vary AND determinant > {COLLINEARITY_THRESHOLD} * miles_miles * minutes_minutes"
        )
        .selectExpr(
            "*",
            "(miles_fare * minutes_minutes - minutes_fare * miles_minutes) / determinant AS per_mile",
            "(minutes_fare * miles_miles - miles_fare * miles_minutes) / determinant AS per_minute",
        )
        .withColumn(
            "base_fare",
            F.expr("mean_fare - per_mile * mean_miles - per_minute * mean_minutes"),
        )
    )
    # Compute residuals in a second pass: deriving a small error from the moments causes catastrophic cancellation.
    # `tariffs` has one row per calendar year, so it is safe to broadcast.
    residual = "(fare - base_fare - per_mile * miles - per_minute * minutes)"
    coefficients = ["base_fare", "per_mile", "per_minute"]
    return (
        metered.join(F.broadcast(tariffs), "pickup_year")
        .groupBy("pickup_year", *coefficients)
        .agg(
            *alias_columns(trips="count(*)", rmse=f"sqrt(avg({residual} * {residual}))")
        )
        .select("pickup_year", "trips", *coefficients, "rmse")
    )


@query
def fare_tariff_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each year's effective base fare, price per mile and price per minute."""
    return fit_tariffs(TripData(spark, data_dir).trips("rate_code_id"))
