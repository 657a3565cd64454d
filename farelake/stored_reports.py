"""Run reports that depend only on clean trips against a lake's materialized silver table.

The named queries recompute their trips from landing data on every run. Silver is already cleaned and deduplicated,
and a report on it reads only the partitions and columns it needs.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from farelake.audits.money import find_fare_outliers
from farelake.audits.monitoring import (
    measure_distribution_drift,
    detect_volume_anomalies,
)
from farelake.audits.resends import find_resend_clusters
from farelake.audits.zones import find_unmatched_locations
from farelake.models.anomalies import score_anomalies
from farelake.models.forecast import backtest_forecast
from farelake.models.tariffs import fit_tariffs
from farelake.models.zone_clusters import cluster_profiles, build_hourly_profiles
from farelake.months import DEFAULT_PERIOD, Period
from farelake.network.communities import detect_communities, build_zone_edges
from farelake.network.flow_rank import compute_pagerank
from farelake.network.paths import find_fastest_paths, build_route_edges
from farelake.operators.zones import prepare_zone_lookup
from farelake.plans.outcomes import (
    MonthOutcome,
    StageReport,
    Status,
    get_inventory_failures,
)
from farelake.reports import (
    demand,
    estimates,
    fares,
    fleet,
    occupancy,
    pooling,
    revenue,
    routes,
)
from farelake.sources.lake import Lake


class ReportInputs(NamedTuple):
    trips: DataFrame
    zones: DataFrame
    period: Period


# Each report returns the same rows as the query of the same name.
STORED_REPORTS: dict[str, Callable[[ReportInputs], DataFrame]] = {
    "airport_trip_summary": lambda inputs: fares.airport_traffic(
        inputs.trips, inputs.zones
    ),
    "approx_frequent_routes": lambda inputs: estimates.frequent_routes(inputs.trips),
    "approx_trip_quantiles": lambda inputs: estimates.estimate_quantiles(inputs.trips),
    "borough_revenue_growth": lambda inputs: revenue.revenue_growth(*inputs),
    "charge_breakdown": lambda inputs: fares.break_down_charges(inputs.trips),
    "daily_volume_anomalies": lambda inputs: detect_volume_anomalies(*inputs),
    "distance_band_fares": lambda inputs: fares.fares_by_distance(inputs.trips),
    "dropoff_to_next_pickup": lambda inputs: occupancy.next_fare_wait_times(
        inputs.trips
    ),
    "fare_tariff_regression": lambda inputs: fit_tariffs(inputs.trips),
    "fastest_zone_paths": lambda inputs: find_fastest_paths(
        build_route_edges(inputs.trips)
    ),
    "hourly_congestion_index": lambda inputs: routes.congestion_by_hour(
        inputs.trips, inputs.zones
    ),
    "hourly_occupied_time": lambda inputs: occupancy.occupied_time(inputs.trips),
    "minimum_fleet_size": lambda inputs: fleet.compute_min_vehicle_runs(inputs.trips),
    "monthly_distribution_drift": lambda inputs: measure_distribution_drift(
        inputs.trips, inputs.period.first.year
    ),
    "near_duplicate_clusters": lambda inputs: find_resend_clusters(inputs.trips),
    "payment_tip_summary": lambda inputs: fares.payments_and_tips(
        inputs.trips, inputs.zones
    ),
    "peak_trips_in_progress": lambda inputs: occupancy.daily_peak_concurrency(
        inputs.trips
    ),
    "poolable_trips": lambda inputs: pooling.pooling_potential(inputs.trips),
    "revenue_rollup": lambda inputs: revenue.roll_up_revenue(
        inputs.trips, inputs.zones
    ),
    "route_duration_percentiles": lambda inputs: routes.travel_time_buffers(
        inputs.trips
    ),
    "route_fare_outliers": lambda inputs: find_fare_outliers(inputs.trips),
    "route_monthly_summary": lambda inputs: routes.summarize_routes(
        inputs.trips, inputs.zones
    ),
    "stratified_trip_sample": lambda inputs: estimates.draw_stratified_sample(
        inputs.trips, inputs.zones
    ),
    "top_routes_per_month": lambda inputs: routes.busiest_routes(
        inputs.trips, inputs.zones
    ),
    "trip_anomaly_scores": lambda inputs: score_anomalies(inputs.trips),
    "unlisted_locations": lambda inputs: find_unmatched_locations(
        inputs.trips, inputs.zones
    ),
    "weekday_hour_demand": lambda inputs: demand.demand_by_weekday_and_hour(
        inputs.trips, inputs.period
    ),
    "zone_communities": lambda inputs: detect_communities(
        build_zone_edges(inputs.trips, inputs.zones)
    ),
    "zone_demand_clusters": lambda inputs: cluster_profiles(
        build_hourly_profiles(inputs.trips)
    ),
    "zone_demand_forecast": lambda inputs: backtest_forecast(
        inputs.trips, inputs.period
    ),
    "zone_flow_rank": lambda inputs: compute_pagerank(inputs.trips),
    "zone_hourly_net_flow": lambda inputs: demand.net_flow(inputs.trips),
    "zone_revenue_ranking": lambda inputs: revenue.rank_zones(inputs.trips),
    "zone_rolling_revenue": lambda inputs: revenue.rolling_revenue(
        inputs.trips, inputs.period
    ),
    "zone_service_gaps": lambda inputs: demand.find_service_gaps(*inputs),
}


def build_stored_report(
    name: str,
    lake: Lake,
    zones: DataFrame,
    period: Period = DEFAULT_PERIOD,
    *,
    allow_missing: bool = False
) -> DataFrame:
    """Build the report `name` from the silver trips in `period`.

    A report cannot distinguish a missing partition from a month with no trips, so missing months raise StageFailed
    unless `allow_missing` is set. An unreadable month or a partially published write always raises it.
    """
    failures = get_inventory_failures(lake.silver.inventory(period))
    if not lake.silver.is_settled():
        error = "a write is only half published; the next job that writes silver completes it"
        failures.append(MonthOutcome(period.first, Status.ERROR, error))
    StageReport("report", failures).raise_if_failed(
        tolerate=[Status.MISSING] if allow_missing else []
    )
    return STORED_REPORTS[name](
        ReportInputs(lake.silver.read(period), prepare_zone_lookup(zones), period)
    )
