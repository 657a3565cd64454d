"""Test time-bucketed jobs against their reference SQL when many trips share a route, second or exact timestamp."""

import random
from datetime import datetime, timedelta

import pytest

from farelake.audits.monitoring import vendor_reporting_gaps
from farelake.audits.resends import near_duplicate_clusters
from farelake.reports.occupancy import dropoff_to_next_pickup, peak_trips_in_progress
from farelake.reports.pooling import poolable_trips
from tests.support import assert_matches_sql, trip, write_tables


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write three trip bursts seven hours apart at quarter-second resolution, one spanning a month boundary."""
    rng = random.Random(9)

    def sample_with_jitter(*seconds):
        return rng.choice(seconds) + rng.randint(-5, 5) / 4

    rows = [
        trip(
            datetime(2024, 2, 1)
            + timedelta(
                hours=rng.choice([-7, 0, 0, 7]),
                seconds=sample_with_jitter(-300, -30, 0, 300, 600),
            ),
            sample_with_jitter(270, 300),
            vendor_id=rng.randint(1, 30),
            pickup_location_id=rng.choice([1, 1, 1, 2]),
            dropoff_location_id=rng.choice([1] * 20 + list(range(20))),
        )
        for _ in range(900)
    ]
    return write_tables(
        tmp_path_factory.mktemp("crowded"), landing_trips=rows + rows[:1] * 450
    )


@pytest.mark.parametrize(
    "query",
    [
        poolable_trips,
        peak_trips_in_progress,
        dropoff_to_next_pickup,
        vendor_reporting_gaps,
        near_duplicate_clusters,
    ],
)
def test_query_matches_reference_sql_on_skewed_data(spark, crowded_dir, query):
    assert_matches_sql(query(spark, crowded_dir), query, crowded_dir)
