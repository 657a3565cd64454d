"""Test the parallel queue algorithm's vehicle run counts against a reference maximum bipartite matching."""

import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from farelake.reports.fleet import (
    build_daily_slots,
    compute_min_vehicle_runs,
    minimum_fleet_size,
)
from farelake.sources.trip_data import TripData
from tests.support import query_views, trip, collect_sorted_values, write_tables


def runs_by_augmenting_paths(trips, max_wait):
    successors = [
        [
            index
            for index, next_trip in enumerate(trips)
            if next_trip["pickup_location_id"] == previous_trip["dropoff_location_id"]
            and timedelta(0)
            <= next_trip["pickup_datetime"] - previous_trip["dropoff_datetime"]
            <= max_wait
        ]
        for previous_trip in trips
    ]
    predecessor = {}

    def augment(node, visited):
        for successor in successors[node]:
            if successor not in visited:
                visited.add(successor)
                if successor not in predecessor or augment(
                    predecessor[successor], visited
                ):
                    predecessor[successor] = node
                    return True
        return False

    return len(trips) - sum(augment(node, set()) for node in range(len(trips)))


def expected_runs(data_dir, max_wait_minutes=15):
    trips_by_day = defaultdict(list)
    for row in query_views(data_dir, "SELECT pickup_date, unnest(trip_key) FROM trips"):
        trips_by_day[row["pickup_date"]].append(row)
    max_wait = timedelta(minutes=max_wait_minutes)
    return sorted(
        (day, len(trips), runs_by_augmenting_paths(trips, max_wait))
        for day, trips in trips_by_day.items()
    )


def test_minimum_fleet_size_matches_reference(spark, data_dir):
    assert collect_sorted_values(minimum_fleet_size(spark, data_dir)) == expected_runs(
        data_dir
    )


@pytest.mark.parametrize("max_wait_minutes", [0, 2, 15])
def test_vehicle_runs_match_reference_for_dense_subsecond_timestamps(
    spark, tmp_path, max_wait_minutes
):
    rng = random.Random(max_wait_minutes)
    rows = [
        trip(
            datetime(2024, 1, day, 22)
            + timedelta(minutes=rng.randrange(150), seconds=rng.randrange(4) / 4),
            60 * rng.randint(1, 20) + rng.randrange(3) / 4,
            pickup_location_id=rng.randint(1, 2),
            dropoff_location_id=rng.randint(1, 2),
        )
        for day in range(1, 20, 2)
        for _ in range(20 * day)
    ]
    input_dir = write_tables(tmp_path, landing_trips=rows)

    runs_df = compute_min_vehicle_runs(
        TripData(spark, input_dir).trips(), max_wait_minutes
    )

    assert collect_sorted_values(runs_df) == expected_runs(input_dir, max_wait_minutes)


def test_skewed_location_aggregates_to_about_100_slots_per_day(spark):
    trips_df = spark.range(0, 86_000 * 10**6, 1_500_000).selectExpr(
        "DATE '1970-01-01' AS pickup_date",
        "timestamp_micros(id) AS pickup_datetime",
        "timestamp_micros(id + 60000000) AS dropoff_datetime",
        "1 AS pickup_location_id",
        "1 AS dropoff_location_id",
    )

    assert build_daily_slots(trips_df, wait=15 * 60 * 10**6).count() == 97
    assert collect_sorted_values(compute_min_vehicle_runs(trips_df), "min_runs") == [40]
