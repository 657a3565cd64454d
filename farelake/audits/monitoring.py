"""Source data monitoring: vendor reporting gaps, daily volume anomalies and distribution drift."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelake.catalog import query
from farelake.functions.columns import alias_columns, explode_records
from farelake.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    floor_div,
)
from farelake.months import DEFAULT_PERIOD, PICKUP_MONTH, Period
from farelake.operators.joins import broadcast_if_small
from farelake.operators.quantiles import rank_values, value_at_percentile
from farelake.operators.running import with_running_aggregate
from farelake.operators.series import fill_with_zeros
from farelake.operators.zones import with_pickup_names
from farelake.schema import TRIP_MEASURES
from farelake.session import materialize
from farelake.sources.trip_data import TripData

BASELINE_WEEKS = 8
DECILES = range(10, 100, 10)


def find_reporting_gaps(records: DataFrame, min_hours: int = 6) -> DataFrame:
    """Find gaps longer than `min_hours` between a vendor's pickups, and count other vendors' rows in each gap."""
    pickups = records.filter("vendor_id IS NOT NULL").selectExpr(
        "vendor_id", "unix_micros(pickup_datetime) AS instant"
    )
    gaps = materialize(_find_pickup_gaps(pickups, min_hours * MICROS_PER_HOUR))
    gaps_with_counts = _sum_counts_within_gaps(
        gaps, _count_pickups_around_gaps(gaps, pickups)
    )
    return gaps_with_counts.selectExpr(
        "vendor_id",
        "timestamp_micros(after) AS gap_start",
        "timestamp_micros(before) AS gap_end",
        f"(before - after) / {MICROS_PER_HOUR} AS gap_hours",
        "pickups_between AS other_vendor_rows",
    )


def _find_pickup_gaps(pickups: DataFrame, threshold_micros: int) -> DataFrame:
    """Find gaps longer than `threshold_micros` between each vendor's consecutive pickups.

    No such gap fits inside a bucket as wide as the threshold, so only each bucket's first and last pickup are needed.
    """
    buckets = pickups.groupBy(
        "vendor_id", *alias_columns(slot=floor_div("instant", threshold_micros))
    ).agg(*alias_columns(before="min(instant)", latest="max(instant)"))
    previous = F.lag("latest").over(Window.partitionBy("vendor_id").orderBy("slot"))
    return buckets.select("vendor_id", previous.alias("after"), "before").filter(
        f"before - after > {threshold_micros}"
    )


def _count_pickups_around_gaps(gaps: DataFrame, pickups: DataFrame) -> DataFrame:
    """Count pickups per hour, or per exact timestamp in the few hours that contain a gap boundary."""
    hour = floor_div("instant", MICROS_PER_HOUR)
    boundary_hours = (
        gaps.selectExpr("explode(array(after, before)) AS instant")
        .selectExpr(f"{hour} AS edge")
        .distinct()
    )
    return (
        pickups.join(
            broadcast_if_small(boundary_hours), F.expr(f"edge = {hour}"), "left"
        )
        .groupBy(
            *alias_columns(
                instant=f"IF(edge IS NULL, {hour} * {MICROS_PER_HOUR}, instant)"
            )
        )
        .count()
    )


def _sum_counts_within_gaps(gaps: DataFrame, counts: DataFrame) -> DataFrame:
    """Sum the counts in each gap by differencing each day's running total at the gap's boundaries within that day."""
    days = f"sequence({floor_div('after', MICROS_PER_DAY)}, {floor_div('(before - 1)', MICROS_PER_DAY)})"
    boundaries = [
        {"instant": "after", "sign": "-1"},
        {"instant": f"least(before, (day + 1) * {MICROS_PER_DAY}) - 1", "sign": "1"},
    ]
    boundary_rows = (
        gaps.selectExpr("*", f"explode({days}) AS day")
        .select("*", explode_records(boundaries))
        .filter(f"instant >= day * {MICROS_PER_DAY}")
    )
    dated_counts = counts.withColumn(
        "day", F.expr(floor_div("instant", MICROS_PER_DAY))
    )
    timeline = dated_counts.unionByName(boundary_rows, allowMissingColumns=True)
    minute = floor_div("instant", MICROS_PER_MINUTE)
    return (
        with_running_aggregate(
            timeline,
            "sum",
            "coalesce(count, 0)",
            keys=["day"],
            order="instant",
            bucket=minute,
        )
        .filter("sign IS NOT NULL")
        .groupBy(gaps.columns)
        .agg(*alias_columns(pickups_between="sum(sign * running)"))
    )


def detect_volume_anomalies(
    trips: DataFrame, zones: DataFrame, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compare each borough's daily trip count with the median for the same weekday over the previous eight weeks."""
    by_location = trips.groupBy("pickup_location_id", "pickup_date").count()
    with_boroughs = with_pickup_names(by_location, zones)
    daily_counts = with_boroughs.groupBy("pickup_borough", "pickup_date").agg(
        *alias_columns(trips="sum(count)")
    )
    series = fill_with_zeros(
        daily_counts,
        ["pickup_borough"],
        "pickup_date",
        first=f"DATE '{period.first_day}'",
        last=f"DATE '{period.last_day}'",
    )
    window = Window.partitionBy("pickup_borough").orderBy("pickup_date")
    lagged_counts = F.array(
        *(
            F.lag("trips", 7 * weeks).over(window)
            for weeks in range(1, BASELINE_WEEKS + 1)
        )
    )
    median = (
        f"(earlier[{(BASELINE_WEEKS - 1) // 2}] + earlier[{BASELINE_WEEKS // 2}]) / 2"
    )
    verdict = "CASE WHEN 2 * trips < baseline THEN 'LOW' WHEN 2 * trips > 3 * baseline THEN 'HIGH' ELSE 'NORMAL' END"
    return (
        series.withColumn("earlier", F.sort_array(lagged_counts))
        .filter(
            f"pickup_date >= DATE '{period.first_day + timedelta(weeks=BASELINE_WEEKS)}'"
        )
        .selectExpr("pickup_borough", "pickup_date", "trips", f"{median} AS baseline")
        .withColumn("verdict", F.expr(verdict))
    )


def measure_distribution_drift(trips: DataFrame, baseline_year: int) -> DataFrame:
    """Compute the population stability index (PSI) per measure and month after `baseline_year`, binned by its deciles."""
    # Use a null month to group the whole baseline year into one sample.
    sample = alias_columns(
        pickup_year="pickup_year",
        pickup_month=f"IF(pickup_year > {baseline_year}, pickup_month, NULL)",
    )
    value_counts = materialize(
        trips.filter(f"pickup_year >= {baseline_year}")
        .unpivot(sample, list(TRIP_MEASURES), "measure", "value")
        .groupBy(*PICKUP_MONTH, "measure", "value")
        .count()
    )
    deciles = ", ".join(value_at_percentile("value", percent) for percent in DECILES)
    bin_edges = (
        rank_values(
            value_counts.filter("pickup_month IS NULL"),
            ["measure"],
            "value",
            weight="count",
        )
        .groupBy("measure")
        .agg(*alias_columns(cuts=f"array_distinct(array({deciles}))"))
    )
    bin_counts = ", ".join(
        f"sum(IF(bin = {bin_index}, count, 0))" for bin_index in range(len(DECILES) + 1)
    )
    proportions = (
        "transform(slice(per_bin, 1, bins), n -> (n + 5e-1) / (trips + 5e-1 * bins))"
    )
    psi = "aggregate(zip_with(shares, baseline, (p, q) -> (p - q) * ln(p / q)), 0D, (sum, term) -> sum + term)"
    baseline_window = Window.partitionBy("measure").orderBy(
        F.asc_nulls_first("pickup_month")
    )
    # `bin_edges` is safe to broadcast: one row of at most nine numbers for each of the three measures.
    return (
        value_counts.join(F.broadcast(bin_edges), "measure")
        .withColumn("bin", F.expr("size(filter(cuts, cut -> cut < value))"))
        .groupBy(*PICKUP_MONTH, "measure")
        .agg(
            *alias_columns(
                trips="sum(count)",
                bins="max(size(cuts)) + 1",
                per_bin=f"array({bin_counts})",
            )
        )
        .withColumn("shares", F.expr(proportions))
        .withColumn("baseline", F.first("shares").over(baseline_window))
        .filter("pickup_month IS NOT NULL")
        .selectExpr(
            *PICKUP_MONTH, "measure", "trips", "bins", f"{psi} AS stability_index"
        )
    )


@query
def vendor_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vendor reporting gaps longer than six hours, with the other vendors' row count during each gap."""
    return find_reporting_gaps(TripData(spark, data_dir).bronze_records())


@query
def daily_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the days on which a borough's trip count was below 50% or above 150% of its baseline."""
    data = TripData(spark, data_dir)
    return detect_volume_anomalies(data.trips(), data.zones(), data.period)


@query
def monthly_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure monthly drift in the fare, distance and duration distributions relative to the first year."""
    data = TripData(spark, data_dir)
    return measure_distribution_drift(data.trips(), data.period.first.year)
