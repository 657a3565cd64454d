"""Test the reusable operators against plain Python reference implementations."""

import random
import statistics
from datetime import date

import pytest

from farelake.functions.columns import alias_columns
from farelake.months import PICKUP_MONTH
from farelake.operators import components, joins
from farelake.operators.checks import (
    evaluate_checks,
    build_row_check,
    build_trip_checks,
)
from farelake.operators.components import connected_components
from farelake.operators.quantiles import (
    median,
    rank_few_values,
    rank_values,
    value_at_percentile,
)
from farelake.operators.running import with_running_aggregate
from farelake.operators.series import fill_with_zeros
from farelake.operators.zones import RepeatedZoneError, prepare_zone_lookup
from farelake.session import local_frame
from farelake.sources.trip_data import TripData
from tests.support import (
    capture_skew_join_keys,
    trip,
    collect_sorted_values,
    write_tables,
)

ZONE_SCHEMA = "location_id int, borough string, zone string, service_zone string"


def test_cleaning_keeps_boundary_values_and_drops_invalid_rows(spark, tmp_path):
    valid_cases = [
        {"seconds": 1},
        {"seconds": 86_400},
        {"fare_amount": 0.0, "total_amount": -0.0},
    ]
    invalid_cases = [
        {"seconds": 0.9},
        {"seconds": 86_401},
        {"trip_distance": 0.0},
        {"fare_amount": -0.01},
        {"total_amount": None},
    ]
    rows = [
        trip(vendor_id=i, **overrides)
        for i, overrides in enumerate(valid_cases + invalid_cases)
    ]

    trips = TripData(spark, write_tables(tmp_path, landing_trips=rows)).trips()

    assert collect_sorted_values(trips, "vendor_id", "trip_duration_minutes") == [
        (0, 0.02),
        (1, 1440.0),
        (2, 10.0),
    ]


def test_deduplication_keeps_smallest_row_intact_with_nulls_last(spark, tmp_path):
    duplicates = [
        (None, 0.0, 0.0),
        (2.0, 1.0, -0.0),
        (1.0, None, 0.0),
        (1.0, 9.0, -0.0),
    ]
    rows = [
        trip(vendor_id=None, passenger_count=n, tip_amount=tip, fare_amount=fare)
        for n, tip, fare in duplicates
    ]

    trips = TripData(spark, write_tables(tmp_path, landing_trips=rows)).trips(
        "tip_amount"
    )

    assert collect_sorted_values(trips, "passenger_count", "tip_amount") == [(1.0, 9.0)]


def test_checks_accept_run_date_and_custom_rules(spark, tmp_path):
    rows = [
        trip("2024-01-10 23:59:59"),
        trip("2024-01-11", fare_amount=900.0),
        trip("2024-01-12"),
    ]
    trips = TripData(spark, write_tables(tmp_path, landing_trips=rows)).trips()
    checks = [
        *build_trip_checks(date(2024, 1, 10)),
        build_row_check("fare_capped", "fare_amount > 500", "A fare isn't over 500."),
    ]

    failed_checks = evaluate_checks(trips, PICKUP_MONTH, checks).filter(
        "status = 'FAIL'"
    )

    assert collect_sorted_values(failed_checks, "rule_name", "failed_count") == [
        ("fare_capped", 1),
        ("no_future_pickup_dates", 2),
    ]


@pytest.mark.parametrize(
    ("function", "descending"), [(sum, False), (min, True), (max, False)]
)
def test_running_aggregates_span_buckets_and_include_ties(spark, function, descending):
    rng = random.Random(2)
    rows = [
        (
            n,
            rng.choice([None, 1, 2]),
            rng.randint(-40, 40),
            rng.choice([None, *range(50)]),
        )
        for n in range(200)
    ]
    df = local_frame(spark, rows, "id int, key int, time int, value int")

    result = with_running_aggregate(
        df,
        function.__name__,
        "value",
        keys=["key"],
        order="time",
        bucket="floor(time / 7)",
        descending=descending,
    )

    def aggregate(key, until=None):
        window_rows = [
            row
            for row in rows
            if until is None or (row[2] >= until if descending else row[2] <= until)
        ]
        values = [
            value
            for _, row_key, _, value in window_rows
            if row_key == key and value is not None
        ]
        return function(values) if values else None

    expected = [
        (row_id, aggregate(key, time), aggregate(key)) for row_id, key, time, _ in rows
    ]
    assert collect_sorted_values(result, "id", "running", "overall") == expected


@pytest.mark.parametrize("rank", [rank_values, rank_few_values])
def test_quantiles_are_exact(spark, rank):
    rng = random.Random(4)
    pool = [
        0.0,
        -0.0,
        1e-300,
        1e300,
        -7.5,
        *(1 + step * 1e-9 for step in range(9)),
        *(step / 3 for step in range(9)),
    ]
    groups = {size: sorted(rng.choices(pool, k=size)) for size in range(1, 60)}
    df = local_frame(
        spark,
        [(size, x) for size, values in groups.items() for x in values],
        "n int, x double",
    )

    quantiles = (
        rank(df, ["n"], "x")
        .groupBy("n")
        .agg(*alias_columns(p90=value_at_percentile("x", 90), middle=median("x")))
    )

    expected = [
        (size, values[-(-size * 90 // 100) - 1], statistics.median(values))
        for size, values in groups.items()
    ]
    assert collect_sorted_values(quantiles) == expected


@pytest.mark.parametrize(("first", "leading"), [(None, []), ("1", [(None, 1, 0)])])
def test_series_gaps_are_filled_with_zeros(spark, first, leading):
    series = local_frame(
        spark, [(None, 2, 7), (None, 4, 8)], "key string, step int, trips int"
    )
    filled = fill_with_zeros(series, ["key"], "step", last="5", first=first)
    assert collect_sorted_values(filled) == [
        *leading,
        (None, 2, 7),
        (None, 3, 0),
        (None, 4, 8),
        (None, 5, 0),
    ]


def test_connected_components_on_long_chains_with_random_ids(spark):
    nodes = random.Random(6).sample(range(1000), 400)
    chains = [nodes[:300], nodes[300:398], nodes[398:]]
    edges = [edge for chain in chains for edge in zip(chain, chain[1:])] + [
        (5000, 5000),
        (nodes[1], nodes[0]),
    ]

    roots = connected_components(local_frame(spark, edges, "a int, b int"))

    assert collect_sorted_values(roots) == sorted(
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    )


def test_connected_components_uses_skew_join_for_high_degree_node(spark, monkeypatch):
    skew_join_keys = capture_skew_join_keys(monkeypatch, components)
    edges = spark.range(20_000, numPartitions=4).selectExpr("id AS a", "1L AS b")

    assert collect_sorted_values(
        connected_components(edges).groupBy("root").count()
    ) == [(0, 19_999)]
    assert "root" in skew_join_keys


def test_zone_lookup_rejects_duplicate_ids(spark):
    null_id_rows = [(None, "a", "b", "c")] * 2
    assert (
        prepare_zone_lookup(
            local_frame(spark, [*null_id_rows, (1, "a", "b", "c")], ZONE_SCHEMA)
        ).count()
        == 1
    )
    with pytest.raises(RepeatedZoneError):
        prepare_zone_lookup(local_frame(spark, [(1, "a", "b", "c")] * 2, ZONE_SCHEMA))


@pytest.mark.parametrize(("name_length", "is_broadcast"), [(10, True), (10_000, False)])
def test_broadcast_depends_on_measured_size(
    spark, monkeypatch, name_length, is_broadcast
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 1_000)
    zones = prepare_zone_lookup(
        local_frame(spark, [(1, None, "z" * name_length, None)], ZONE_SCHEMA)
    )
    assert (
        "broadcast" in zones._jdf.queryExecution().analyzed().toString()
    ) == is_broadcast
