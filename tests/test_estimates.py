"""Test that sketches and samples stay within their error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

from farelake.months import Month
from farelake.reports.estimates import (
    QUANTILES,
    approx_distinct_counts,
    approx_trip_quantiles,
    draw_stratified_sample,
    estimate_distinct,
    publish_month_sketches,
    stratified_trip_sample,
)
from farelake.schema import ROUTE, TRIP_KEY, TRIP_MEASURES
from farelake.sources.trip_data import TripData
from tests.support import (
    query_views,
    collect_rows,
    trip,
    collect_sorted_values,
    write_tables,
)


def key_of(row):
    return tuple(row[name] for name in TRIP_KEY)


def get_stratum_key(row):
    return row["pickup_year"], row["pickup_month"], row["pickup_borough"]


def test_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    groups = defaultdict(list)
    for row in query_views(
        data_dir,
        f"SELECT pickup_year, pickup_month, {', '.join(TRIP_MEASURES)} FROM trips",
    ):
        for measure in TRIP_MEASURES:
            groups[row["pickup_year"], row["pickup_month"], measure].append(
                row[measure]
            )
            groups[None, None, measure].append(row[measure])

    estimates = approx_trip_quantiles(spark, data_dir).collect()

    assert Counter(estimate[:3] for estimate in estimates) == Counter(groups.keys())
    for estimate in estimates:
        values = sorted(groups[estimate[:3]])
        assert estimate.trips == len(values)
        for label, fraction in QUANTILES.items():
            min_rank = bisect_left(values, estimate[label]) + 1
            max_rank = bisect_right(values, estimate[label])
            tolerance = 0.001 * len(values) + 1
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= fraction * len(values) <= max_rank + tolerance
            )


def test_distinct_counts_are_within_five_percent_at_every_rollup_level(spark, data_dir):
    row_counts = Counter()
    trip_keys = defaultdict(set)
    routes = defaultdict(set)
    for row in query_views(
        data_dir, "SELECT pickup_year, pickup_month, unnest(trip_key) FROM bronze"
    ):
        route = tuple(row[column] for column in ROUTE)
        for level in (
            (row["pickup_year"], row["pickup_month"]),
            (row["pickup_year"], None),
            (None, None),
        ):
            row_counts[level] += 1
            trip_keys[level].add(key_of(row))
            if None not in route:
                routes[level].add(route)

    estimates = approx_distinct_counts(spark, data_dir).collect()

    assert Counter(estimate[:2] for estimate in estimates) == Counter(row_counts.keys())
    for year, month, bronze_rows, *approx_counts in estimates:
        assert bronze_rows == row_counts[year, month]
        for estimate, exact in zip(
            approx_counts, (len(trip_keys[year, month]), len(routes[year, month]))
        ):
            assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_rebuilding_month_sketch_preserves_other_months(spark, lake, tmp_path):
    initial_dir = write_tables(
        tmp_path / "first", landing_trips=[trip("2024-01-10"), trip("2024-02-10")]
    )
    updated_dir = write_tables(
        tmp_path / "second",
        landing_trips=[trip("2024-02-10", dropoff_location_id=-2)] * 3,
    )
    publish_month_sketches(lake, TripData(spark, initial_dir).bronze_records())

    table = publish_month_sketches(
        lake, TripData(spark, updated_dir).bronze_records(), [Month(2024, 2)]
    )

    assert collect_sorted_values(
        estimate_distinct(table.read()).filter("pickup_year IS NULL")
    ) == [(None, None, 4, 2, 2)]


def test_sample_draws_up_to_twenty_source_trips_per_stratum_without_bias(
    spark, data_dir
):
    strata = defaultdict(list)
    samples = defaultdict(list)
    for row in query_views(
        data_dir,
        "SELECT unnest(trip_key), pickup_year, pickup_month, pickup_borough FROM silver",
    ):
        strata[get_stratum_key(row)].append(row)
    for row in collect_rows(stratified_trip_sample(spark, data_dir)):
        samples[get_stratum_key(row)].append(row)

    assert samples.keys() == strata.keys()
    percentile_ranks = defaultdict(list)
    for stratum, sample in samples.items():
        population = strata[stratum]
        assert (
            len(sample)
            == len(set(map(key_of, sample)) & set(map(key_of, population)))
            == min(20, len(population))
        )
        assert {row["weight"] for row in sample} == {len(population) / len(sample)}
        for column in ("pickup_datetime", "total_amount"):
            values = sorted(row[column] for row in population)
            ranks = [
                bisect_left(values, row[column]) + bisect_right(values, row[column])
                for row in sample
            ]
            percentile_ranks[column] += [rank / 2 / len(values) for rank in ranks]
    for observed in percentile_ranks.values():
        assert abs(sum(observed) / len(observed) - 0.5) <= 1.5 / math.sqrt(
            len(observed)
        )


def test_sample_depends_on_seed_but_not_row_order(spark, awkward_dir):
    data = TripData(spark, awkward_dir)
    sample = collect_sorted_values(draw_stratified_sample(data.trips(), data.zones()))

    assert (
        collect_sorted_values(
            draw_stratified_sample(data.trips().repartition(5), data.zones())
        )
        == sample
    )
    assert (
        collect_sorted_values(
            draw_stratified_sample(data.trips(), data.zones(), seed=1)
        )
        != sample
    )
