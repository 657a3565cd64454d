"""Forecast daily pickups per zone from an exponentially smoothed weekly level and day-of-week seasonality."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.catalog import query
from farelake.functions.columns import alias_columns
from farelake.months import Period
from farelake.session import materialize
from farelake.sources.trip_data import TripData

HORIZON_DAYS = 28

# Weight of each week relative to the following week.
WEEKLY_DECAY = 0.85

# Weekly trip count at which a zone's own day-of-week profile and the citywide prior get equal weight.
CITY_PRIOR_TRIPS = 20


def forecast_demand(
    trips: DataFrame, start_date: date, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Return actual, naive and forecast daily pickups over the horizon for locations with trips before `start_date`.

    The forecast uses only trips before `start_date`. The seasonal naive baseline repeats the week before that date.
    """
    daily_counts = materialize(
        trips.groupBy("pickup_location_id", "pickup_date").count()
    )
    history = daily_counts.filter(f"pickup_date < DATE '{start_date}'").selectExpr(
        "*",
        f"pmod(datediff(pickup_date, DATE '{start_date}'), 7) AS day_of_week",
        f"(datediff(DATE '{start_date}', pickup_date) - 1) DIV 7 AS weeks_ago",
    )
    # The weekly weights sum to 1, so days without a row correctly count as zero pickups.
    smoothed = _sum_by_day_of_week(
        f"count * (1 - {WEEKLY_DECAY}D) * pow({WEEKLY_DECAY}D, weeks_ago)"
    )
    zone_profiles = history.groupBy("pickup_location_id").agg(
        *alias_columns(
            own=smoothed, last_week=_sum_by_day_of_week("IF(weeks_ago = 0, count, 0)")
        )
    )
    day_share = f"(own[day % 7] + {CITY_PRIOR_TRIPS} * city[day % 7] / city_level) / (level + {CITY_PRIOR_TRIPS})"
    return (
        zone_profiles.withColumn("city", history.selectExpr(smoothed).scalar())
        .select(
            "*", *alias_columns(level=_array_sum("own"), city_level=_array_sum("city"))
        )
        .selectExpr("*", f"explode(sequence(0, {horizon_days - 1})) AS day")
        .withColumn("pickup_date", F.date_add(F.lit(start_date), "day"))
        .join(daily_counts, ["pickup_location_id", "pickup_date"], "left")
        .selectExpr(
            "pickup_location_id",
            "pickup_date",
            "coalesce(count, 0) AS actual_trips",
            "last_week[day % 7] AS naive_trips",
            f"level * {day_share} AS forecast_trips",
        )
    )


def backtest_forecast(trips: DataFrame, period: Period) -> DataFrame:
    """Forecast the last HORIZON_DAYS of `period` for comparison with actuals."""
    return forecast_demand(trips, period.last_day - timedelta(days=HORIZON_DAYS - 1))


def _sum_by_day_of_week(value: str) -> str:
    return f"array({', '.join(f'sum(IF(day_of_week = {day}, {value}, 0))' for day in range(7))})"


def _array_sum(values: str) -> str:
    return f"aggregate({values}, 0D, (total, value) -> total + value)"


@query
def zone_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily pickups per zone for the period's last four weeks."""
    data = TripData(spark, data_dir)
    return backtest_forecast(data.trips(), data.period)
