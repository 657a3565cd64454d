"""Revenue reports by location and time period.

Each report pre-aggregates by location id, so zone joins and window functions process only a few rows per zone.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelake.catalog import query
from farelake.functions.columns import alias_columns, text
from farelake.functions.exact import exact_sum, merge_totals, round_to_cents
from farelake.maintenance.zone_history import build_zone_versions
from farelake.months import DEFAULT_PERIOD, PICKUP_MONTH, Period, month_serial
from farelake.operators.series import fill_with_zeros
from farelake.operators.zones import with_pickup_names
from farelake.schema import PICKUP_ZONE_NAMES, ZONE_NAMES
from farelake.sources.trip_data import TripData
from farelake.sources.zone_lists import get_zones_by_release, get_release_dates

ROLLUP_COLUMNS = (*PICKUP_MONTH, "pickup_borough", "pickup_zone")
# Indexed by the number of ROLLUP_COLUMNS rolled up at each level.
ROLLUP_LEVELS = ("ZONE", "BOROUGH", "MONTH", "YEAR", "TOTAL")
ROLLING_DAYS = (7, 28)


def roll_up_revenue(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Roll up trips, revenue, average fare and active days by year, month, borough and zone, with a grand total."""
    daily_totals = trips.groupBy(
        *PICKUP_MONTH, "pickup_date", "pickup_location_id"
    ).agg(
        *alias_columns(
            day_trips="count(*)",
            day_revenue="sum(total_amount)",
            day_fares="sum(fare_amount)",
        )
    )
    metrics = {
        "trips": "sum(day_trips)",
        "revenue": "sum(day_revenue)",
        "avg_fare": "sum(day_fares) / sum(day_trips)",
        "active_days": "count(DISTINCT pickup_date)",
    }
    level_expr = (
        f"array({', '.join(map(text, ROLLUP_LEVELS))})[bit_count(grouping_id())]"
    )
    rolled_up = (
        with_pickup_names(daily_totals, zones)
        .rollup(*ROLLUP_COLUMNS)
        .agg(*alias_columns(level=level_expr, **metrics))
    )
    return rolled_up.select("level", *ROLLUP_COLUMNS, *metrics)


def rank_zones(trips: DataFrame) -> DataFrame:
    """Rank pickup locations by monthly revenue, with cumulative share (including ties) and the previous month's rank."""
    monthly_revenue = (
        trips.groupBy(*PICKUP_MONTH, "pickup_location_id")
        .agg(*alias_columns(total=exact_sum("total_amount")))
        .selectExpr(
            *PICKUP_MONTH,
            "pickup_location_id",
            f"{round_to_cents('total')} AS total_revenue",
        )
    )
    rank_window = Window.partitionBy(*PICKUP_MONTH).orderBy(F.desc("total_revenue"))
    month_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    location_window = Window.partitionBy("pickup_location_id").orderBy(
        F.expr(month_serial(PICKUP_MONTH))
    )
    revenue = F.sum("total_revenue")
    ranked = monthly_revenue.withColumns(
        {
            "revenue_rank": F.rank().over(rank_window),
            "cumulative_share": F.try_divide(
                revenue.over(rank_window), revenue.over(month_window)
            ),
        }
    )
    return ranked.withColumn(
        "previous_rank",
        F.max("revenue_rank").over(location_window.rangeBetween(-1, -1)),
    )


def revenue_growth(
    trips: DataFrame, zones: DataFrame, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compute each borough's monthly and year-to-date revenue, with month-over-month and year-over-year ratios."""
    by_location = trips.groupBy(
        "pickup_location_id", *alias_columns(month=month_serial(PICKUP_MONTH))
    ).agg(*alias_columns(trips="count(*)", revenue="sum(total_amount)"))
    by_borough = (
        with_pickup_names(by_location, zones)
        .groupBy("pickup_borough", "month")
        .agg(*alias_columns(trips="sum(trips)", revenue="sum(revenue)"))
    )
    series = fill_with_zeros(
        by_borough,
        ["pickup_borough"],
        "month",
        first=str(period.first.serial),
        last=str(period.last.serial),
    ).selectExpr(
        "*", "int(month DIV 12) AS pickup_year", "int(month % 12 + 1) AS pickup_month"
    )
    borough_window = Window.partitionBy("pickup_borough").orderBy("month")
    ytd_window = Window.partitionBy("pickup_borough", "pickup_year").orderBy("month")
    return series.select(
        "pickup_borough",
        *PICKUP_MONTH,
        "trips",
        "revenue",
        F.sum("revenue").over(ytd_window).alias("year_to_date"),
        F.try_divide("revenue", F.lag("revenue", 1).over(borough_window)).alias(
            "month_ratio"
        ),
        F.try_divide("revenue", F.lag("revenue", 12).over(borough_window)).alias(
            "year_ratio"
        ),
    )


def rolling_revenue(trips: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Compute rolling 7- and 28-day trips and revenue per pickup location, for every day since its first trip."""
    daily_totals = trips.groupBy("pickup_location_id", "pickup_date").agg(
        *alias_columns(trips="count(*)", revenue="sum(total_amount)")
    )
    series = fill_with_zeros(
        daily_totals,
        ["pickup_location_id"],
        "pickup_date",
        last=f"DATE '{period.last_day}'",
    )
    location_window = Window.partitionBy("pickup_location_id").orderBy("pickup_date")
    rolling_sums = {
        f"{measure}_{window_days}d": F.sum(measure).over(
            location_window.rowsBetween(1 - window_days, 0)
        )
        for measure in ("trips", "revenue")
        for window_days in ROLLING_DAYS
    }
    return series.withColumns(rolling_sums).drop("revenue")


def summarize_by_historical_zone(trips: DataFrame, history: DataFrame) -> DataFrame:
    """Aggregate monthly trips and revenue by zone name, using a point-in-time join on the pickup date.

    `history` holds the zone versions returned by `build_zone_versions`.
    """
    daily_totals = trips.groupBy(
        *PICKUP_MONTH, "pickup_date", "pickup_location_id"
    ).agg(*alias_columns(trips="count(*)", revenue=exact_sum("total_amount")))
    valid_at_pickup = (
        "pickup_date >= valid_from AND (valid_to IS NULL OR pickup_date < valid_to)"
    )
    return (
        daily_totals.join(
            history,
            F.expr(f"pickup_location_id = location_id AND {valid_at_pickup}"),
            "left",
        )
        .withColumnsRenamed(dict(zip(ZONE_NAMES, PICKUP_ZONE_NAMES)))
        .groupBy(*PICKUP_MONTH, *PICKUP_ZONE_NAMES)
        .agg(
            *alias_columns(
                total_trips="sum(trips)", total_revenue=merge_totals("revenue")
            )
        )
        .withColumn("total_revenue", F.expr(round_to_cents("total_revenue")))
    )


@query
def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trips and revenue in total and by year, month, borough and zone."""
    data = TripData(spark, data_dir)
    return roll_up_revenue(data.trips(), data.zones())


@query
def zone_revenue_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank pickup zones by monthly revenue, showing revenue concentration and month-over-month rank changes."""
    return rank_zones(TripData(spark, data_dir).trips())


@query
def borough_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report month-over-month and year-over-year revenue growth for each borough."""
    data = TripData(spark, data_dir)
    return revenue_growth(data.trips(), data.zones(), data.period)


@query
def zone_rolling_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report a gap-filled daily series of rolling 7- and 28-day trips and revenue for each pickup zone."""
    data = TripData(spark, data_dir)
    return rolling_revenue(data.trips(), data.period)


@query
def zone_summary_as_of_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly trips and revenue using the zone names as of each pickup date."""
    data = TripData(spark, data_dir)
    csv_lines = data.table("zone_csv_lines")
    return summarize_by_historical_zone(
        data.trips(),
        build_zone_versions(
            get_zones_by_release(csv_lines), get_release_dates(csv_lines)
        ),
    )
