"""Test every audit and report on small datasets against hand-calculated expected results."""

import math
from datetime import date, datetime

import pytest
from pytest import approx

from farelake.catalog import all_queries, load_reference_sql
from tests.support import ZONES, trip, collect_sorted_values, write_tables

EVE = date(2023, 12, 31)
WEDNESDAY = date(2024, 1, 10)
LAST_RIDE = datetime(2023, 12, 31, 23, 55)
NEW_YEAR = datetime(2024, 1, 1)
EIGHT = datetime(2024, 1, 10, 8)
RESENT = datetime(2024, 1, 10, 8, 0, 20)


def village():
    """Build the default dataset. Trip defaults: vendor 1, zone 1 to 2, 2 miles, 10 minutes, fare 10, total 12."""
    airport_pickup = {
        "vendor_id": 2,
        "pickup_location_id": 2,
        "dropoff_location_id": 9,
        "trip_distance": 20.0,
    }
    csv_lines = [
        "id,borough,zone,service",
        '1,North,"Quay, East",Core',
        "1,North,Pier,Core",
        "x,,,",
    ]
    schemas = [[("a", "int"), ("b", "string")], [("A", "double")]]
    return {
        "landing_trips": [
            trip(LAST_RIDE, tip_amount=2.0),
            trip(EIGHT, tip_amount=2.0),
            trip(EIGHT, tip_amount=3.0),
            trip(EIGHT, tip_amount=-2.0, fare_amount=-10.0, total_amount=-12.0),
            trip(RESENT),
            trip(
                "2024-01-10 08:15",
                3600,
                **airport_pickup,
                fare_amount=50.0,
                airport_fee=10.0,
                total_amount=60.0,
            )
            | {"payment_type": 7},
            trip("2024-01-11 08:00", landing_month=2),
        ],
        "trip_feed": [
            trip(EIGHT, message_id=1, received_at=datetime(2024, 1, 10, 8, 10, 30)),
            trip(
                "2024-01-12 08:00",
                message_id=2,
                received_at=datetime(2024, 1, 12, 8, 12),
            ),
        ],
        "zone_csv_lines": [
            {"released_on": NEW_YEAR.date(), "line_no": line_no, "line_text": line}
            for line_no, line in enumerate(csv_lines, start=1)
        ],
        "drifted_files": [
            {
                "file_id": month,
                "landing_year": 2024,
                "landing_month": month,
                "file_path": "",
                "file_columns": columns,
            }
            for month, columns in enumerate(schemas, start=1)
        ],
        "drifted_rows": [
            {"row_id": row_id, "file_id": file_id, "cells": cells}
            for row_id, (file_id, cells) in enumerate(
                [(1, ["1", None]), (1, ["2", "x"]), (2, ["1.5"])]
            )
        ],
    }


def nightly():
    """Build a dataset with one trip per January night and one slow, high-fare daytime trip.

    The night trips are redelivered three times: complete, truncated after the 26th, and duplicated without the 31st.
    """
    night_pickups = [datetime(2024, 1, day, 3) for day in range(1, 32)]
    deliveries = {1: night_pickups, 2: night_pickups[:26], 3: night_pickups[:30] * 2}
    return {
        "landing_trips": [
            *map(trip, night_pickups),
            trip(EIGHT, 1200, fare_amount=99.0),
        ],
        "reissued_trips": [
            trip(pickup, delivered_at=datetime(2024, 3, day))
            for day, pickups in deliveries.items()
            for pickup in pickups
        ],
    }


def case(*expected_rows, where="true", columns="*", city=village):
    return city, where, columns.split(), list(expected_rows)


CASES = {
    "airport_trip_summary": case(
        (2023, 12, 2, "TO", 1, 12, 10, 0, 0, 0),
        (2024, 1, 2, "FROM", 1, 60, 60, 1, 10, 0),
        (2024, 1, 2, "TO", 2, 24, 10, 0, 0, 0),
    ),
    "approx_frequent_routes": case(
        (2023, 1, 2, 1, 1), (2024, 1, 2, 2, 3), (2024, 2, 9, 1, 3)
    ),
    "borough_revenue_growth": case(
        ("North", 2024, 1, 2, 24, 24, 2, None),
        ("North", 2024, 2, 0, 0, 24, 0, None),
        ("North", 2024, 12, 0, 0, 24, None, 0),
        where="pickup_borough = 'North' AND pickup_year = 2024 AND pickup_month IN (1, 2, 12)",
    ),
    "bronze_month_outcomes": case(
        (2023, 12, 1, 0, 0, 1, "OK"),
        (2024, 1, 5, 0, 0, 5, "OK"),
        (2024, 2, 1, 0, 1, 0, "EMPTY"),
        where="status != 'MISSING'",
    ),
    "charge_breakdown": case(
        (2024, 1, 1, "fare_amount", 2, 0, 20),
        (2024, 1, 1, "tip_amount", 1, 0, 2),
        (2024, 1, 2, "airport_fee", 1, 0, 10),
        (2024, 1, 2, "fare_amount", 1, 0, 50),
        where="pickup_year = 2024 AND amount != 0",
    ),
    "cleaning_rule_impact": case(
        (1, "fare_non_negative", 5, 1, 1, 0),
        (1, "total_non_negative", 5, 1, 0, 0),
        where="failing_rows > 0",
    ),
    "daily_volume_anomalies": case(
        ("North", EVE, 1, 0, "HIGH"),
        ("North", WEDNESDAY, 2, 0, "HIGH"),
        ("South", WEDNESDAY, 1, 0, "HIGH"),
        where="verdict != 'NORMAL'",
    ),
    "distance_band_fares": case(
        (2023, 2, 1, 1, 10, None, 5),
        (2024, 2, 2, 2 / 3, 10, 0, 5),
        (2024, 20, 1, 1 / 3, 50, None, 2.5),
    ),
    "dropoff_to_next_pickup": case(
        (2, 0, 1, 1, 0, 807_000), (2, 8, 2, 2, 2, 290), (9, 9, 1, 0, 0, None)
    ),
    "duplicate_trip_groups": case(
        (EIGHT, 2, 2, 2, 3), columns="pickup_datetime copies variants min_tip max_tip"
    ),
    "fare_component_audit": case(
        (2023, 12, 1, 1, 0, 0, 0, 0),
        (2024, 1, 1, 4, 1, 1, 1, 2),
        (2024, 1, 2, 1, 0, 0, 0, 0),
    ),
    "feed_delay_percentiles": case((1, 2, 30, 120, 120, 120)),
    "feed_file_reconciliation": case(
        (EVE, 0, 0, 1, 0), (WEDNESDAY, 1, 0, 2, 0), (date(2024, 1, 12), 0, 1, 0, 12)
    ),
    "gold_staleness_audit": case(
        ("daily_trip_summary", 2024, 1, 1, 0, 1, 0),
        ("monthly_revenue_summary", 2024, 1, 0, 1, 0, 0),
        ("zone_trip_summary", 2024, 1, 1, 1, 0, 0),
        where="pickup_year = 2024",
    ),
    "hourly_congestion_index": case(
        ("North", False, 3, 23, 1, 12),
        ("North", False, 8, 1, 2, 6),
        ("North", True, 3, 8, 1, 12),
        city=nightly,
    ),
    "hourly_occupied_time": case(
        (1, datetime(2023, 12, 31, 23), 1, 300, 6),
        (1, NEW_YEAR, 1, 300, 6),
        (1, EIGHT, 2, 1200, 24),
        (2, EIGHT, 1, 2700, 45),
        (2, datetime(2024, 1, 10, 9), 1, 900, 15),
    ),
    "month_completeness": case(
        (2023, 12, 0, 1, 12, 1), (2024, 1, 0, 3, 84, 0.75), (2024, 1, 1, 1, 12, 1)
    ),
    "monthly_distribution_drift": case(
        (2024, 1, "fare_amount", 3, 2, approx(math.log(1.8) / 8)),
        where="measure = 'fare_amount'",
    ),
    "near_duplicate_clusters": case(
        (EIGHT, 2, EIGHT, True),
        (RESENT, 2, EIGHT, False),
        columns="pickup_datetime cluster_size keeper_pickup is_keeper",
    ),
    "payment_tip_summary": case(
        (2023, 12, "North", 1, 1, 1, 1, 0.2, 2),
        (2024, 1, "North", 1, 2, 1, 1, 0.1, 1),
        (2024, 1, "South", 7, 1, 1, 0, 0, 0),
    ),
    "peak_trips_in_progress": case(
        (EVE, 1, LAST_RIDE, 0),
        (NEW_YEAR.date(), 1, NEW_YEAR, 1),
        (WEDNESDAY, 2, RESENT, 0),
    ),
    "poolable_trips": case(
        (2023, 12, 1, 1, 0, 0, 0), (2024, 1, 1, 2, 2, 1, 4), (2024, 1, 2, 1, 0, 0, 0)
    ),
    "raw_column_profile": case(
        (2024, 1, "fare_amount", 5, 0, 3, -10, 50, 14),
        where="landing_month = 1 AND column_name = 'fare_amount'",
    ),
    "refund_adjusted_revenue": case(
        (2023, 12, 12, 12, 0, 0, 0), (2024, 1, 84, 72, 1, 1, 0)
    ),
    "reissue_delivery_audit": case(
        (26, 32, 5, "SHORT"),
        (31, 32, 0, "OK"),
        (60, 32, 1, "SHORT"),
        columns="clean_rows first_clean_rows missing_days verdict",
        city=nightly,
    ),
    "revenue_rollup": case(
        ("TOTAL", None, 4, 96, 20, 2),
        ("YEAR", 2023, 1, 12, 10, 1),
        ("YEAR", 2024, 3, 84, approx(70 / 3), 1),
        where="pickup_month IS NULL",
        columns="level pickup_year trips revenue avg_fare active_days",
    ),
    "route_duration_percentiles": case((1, 2, 32, 600, 600, 1200, 1), city=nightly),
    "route_fare_outliers": case(
        (99, 32, 10, 10, "HIGH"),
        columns="fare_amount route_trips lower_quartile upper_quartile side",
        city=nightly,
    ),
    "route_monthly_summary": case(
        (2024, 1, 1, 2, "Harbour", "Runway", 2, 24, 2, 10, 1),
        (2024, 1, 2, 9, "Runway", None, 1, 60, 20, 60, 1),
        where="pickup_year = 2024",
    ),
    "run_report_history": case(
        (1, 1, "PASS", 32, None, False),
        (1, 2, "RUNTIME_FAILURE", None, None, False),
        (2, 1, "PASS", 30, -2, False),
        (2, 2, "RUNTIME_FAILURE", None, None, False),
        where="year = 2024 AND month <= 2",
        columns="run_no month status row_count row_change gold_logged",
        city=nightly,
    ),
    "schema_drift_report": case(
        (2024, 2, "a", "RESPELLED", "a", "A", 1),
        (2024, 2, "a", "RETYPED", "int", "double", 1),
        (2024, 2, "b", "REMOVED", "string", None, 1),
    ),
    "silver_reconciliation": case((2023, 12, 1, 1, 0, 0, 0), (2024, 1, 5, 3, 2, 1, 1)),
    "top_routes_per_month": case(
        (2023, 12, "North", 1, 1, 2, 1, 12),
        (2024, 1, "North", 1, 1, 2, 2, 24),
        (2024, 1, "South", 1, 2, 9, 1, 60),
    ),
    "undocumented_codes": case((2, "payment_type", "7", 1, WEDNESDAY, WEDNESDAY)),
    "unlisted_locations": case(("DROPOFF", 9, 1, 60, WEDNESDAY, WEDNESDAY)),
    "vendor_data_scorecard": case(
        (1, 1, 4, 0, 1, 1, 0.5),
        (1, 2, 1, 0, 0, 0, 1),
        (2, 1, 1, 1, 0, 0, 0),
        where="landing_year = 2024",
        columns="landing_month vendor_id landed_rows misplaced_rows invalid_rows duplicate_rows usable_share",
    ),
    "vendor_reporting_gaps": case(
        (1, LAST_RIDE, EIGHT, approx(9 * 24 + 8 + 5 / 60), 0)
    ),
    "weekday_hour_demand": case(
        (1, 3, 8, 2, 2 / 157, 12, True),
        (1, 7, 23, 1, 1 / 157, 12, False),
        (2, 3, 8, 1, 1 / 157, 60, True),
    ),
    "zone_hourly_net_flow": case(
        (2, NEW_YEAR, 0, 1, 1, 1), (2, EIGHT, 1, 2, 1, 1), where="location_id = 2"
    ),
    "zone_lookup_load": case(
        (2, 1, "Quay, East"),
        (3, 1, "Pier"),
        (4, None, None),
        columns="line_no location_id zone",
    ),
    "zone_lookup_validation": case((NEW_YEAR.date(), 3, 1, 1, 1, 6, 7, False)),
    "zone_revenue_ranking": case(
        (2023, 12, 1, 12, 1, 1, None),
        (2024, 1, 1, 24, 2, 1, 1),
        (2024, 1, 2, 60, 1, approx(60 / 84), None),
    ),
    "zone_rolling_revenue": case(
        (1, date(2024, 1, 6), 0, 1, 1, 12, 12),
        (1, WEDNESDAY, 2, 2, 3, 24, 36),
        (1, date(2024, 1, 28), 0, 0, 2, 0, 24),
        where="pickup_location_id = 1 AND string(pickup_date) IN ('2024-01-06', '2024-01-10', '2024-01-28')",
    ),
    "zone_service_gaps": case(
        (1, "Harbour", date(2023, 1, 1), date(2023, 12, 30), 364),
        (1, "Harbour", date(2024, 1, 1), date(2024, 1, 9), 9),
        (1, "Harbour", date(2024, 1, 11), date(2025, 12, 31), 721),
        where="location_id = 1",
    ),
    "zone_summary_as_of_pickup": case(
        (2023, None, 1, 12),
        (2024, None, 1, 60),
        (2024, "Quay, East", 2, 24),
        columns="pickup_year pickup_zone total_trips total_revenue",
    ),
}


@pytest.fixture(scope="module")
def cities(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("cities")
    return {
        dataset: write_tables(
            base_dir / dataset.__name__, zone_lookup=ZONES, **dataset()
        )
        for dataset in (village, nightly)
    }


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(spark, cities, concurrently, name):
    def check(name):
        dataset, predicate, columns, expected = CASES[name]
        assert (
            collect_sorted_values(
                all_queries()[name](spark, cities[dataset])
                .filter(predicate)
                .select(columns)
            )
            == expected
        )

    concurrently(check)


def test_every_audit_and_report_with_reference_sql_has_a_hand_calculated_case():
    packages = ("farelake.audits", "farelake.reports")
    queries_with_sql = [
        query for query in all_queries().values() if load_reference_sql(query)
    ]
    assert {
        query.__name__
        for query in queries_with_sql
        if query.__module__.startswith(packages)
    } == CASES.keys()
