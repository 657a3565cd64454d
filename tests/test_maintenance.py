"""Test that maintenance jobs are idempotent, can run incrementally and leave unrelated data unchanged."""

from datetime import datetime

import pytest

from farelake.maintenance.feed_merge import merge_feed, merged_silver_table
from farelake.maintenance.quarantine import quarantine_rejects, quarantine_table
from farelake.maintenance.reissues import apply_deliveries, evaluate_deliveries
from farelake.maintenance.strays import recover_misplaced_trips
from farelake.maintenance.zone_history import (
    merge_releases,
    read_zone_history,
    zone_lookup_history,
)
from farelake.maintenance.zone_refresh import refresh_zone_names
from farelake.months import Month
from farelake.operators.summaries import BY_ZONE, DAILY, MONTHLY
from farelake.plans.gold import publish_gold
from farelake.plans.silver import build_scratch_silver
from farelake.schema import RAW_TYPES
from farelake.sources.landing import LandingFolder
from farelake.sources.trip_data import TripData
from tests.support import (
    ZONES,
    assert_matches_sql,
    list_data_files,
    write_landing_file,
    trip,
    collect_sorted_values,
    write_tables,
)


@pytest.fixture
def city(spark, tmp_path_factory):
    return lambda **tables: TripData(
        spark,
        write_tables(tmp_path_factory.mktemp("city"), zone_lookup=ZONES, **tables),
    )


def list_month_files(lake, month):
    return {
        file for file in list_data_files(lake.root) if f"pickup_month={month}/" in file
    }


def test_delivery_overwrites_month_in_all_layers_unless_repeated_or_stale(city):
    invalid_reissue = trip(
        "2024-02-10", trip_distance=0.0, delivered_at=datetime(2024, 6, 1)
    )
    stale_reissue = trip("2024-02-12", delivered_at=datetime(2024, 5, 1))
    data = city(landing_trips=[trip("2024-01-10"), trip("2024-02-10")])
    lake = build_scratch_silver(data)
    publish_gold(lake)
    january_files = list_month_files(lake, 1)

    def apply_reissue(row):
        reissued_df = city(reissued_trips=[row]).table("reissued_trips")
        return apply_deliveries(
            lake, reissued_df, data.zones(), evaluate_deliveries(reissued_df)
        )

    assert [
        apply_reissue(row) for row in (invalid_reissue, invalid_reissue, stale_reissue)
    ] == [[Month(2024, 2)], [], []]
    assert list_month_files(lake, 1) == january_files
    assert collect_sorted_values(
        lake.gold(MONTHLY).read(), "pickup_month", "total_trips"
    ) == [(1, 1), (2, 0)]
    assert (
        lake.gold(DAILY).row_counts()
        == lake.gold(BY_ZONE).row_counts()
        == {Month(2024, 1): 1}
    )


@pytest.mark.parametrize(
    "pieces",
    [[(1, 2, 3, 4, 5), (1, 2, 3, 4, 5)], [(1, 3), (2, 4, 5)], [(2, 4), (1, 3)]],
)
def test_merge_feed_upserts_latest_message_regardless_of_batching(city, pieces):
    early = datetime(2024, 4, 1)
    late = datetime(2024, 4, 2)
    feed = [
        trip("2024-02-10", message_id=1, received_at=late, tip_amount=None),
        trip("2024-02-10", message_id=2, received_at=early, tip_amount=2.0),
        trip(
            "2024-03-10",
            message_id=3,
            received_at=early,
            tip_amount=3.0,
            vendor_id=None,
        ),
        trip(
            "2024-03-10",
            message_id=4,
            received_at=early,
            tip_amount=4.0,
            vendor_id=None,
        ),
        trip("2024-01-10", message_id=5, received_at=late, fare_amount=-1.0),
    ]
    data = city(landing_trips=[trip("2024-01-10"), trip("2024-02-10")], trip_feed=feed)
    lake = build_scratch_silver(data)
    january_files = list_month_files(lake, 1)

    for message_ids in pieces:
        merge_feed(
            lake,
            data.table("trip_feed").filter(f"message_id IN {message_ids}"),
            data.zones(),
        )

    merged = collect_sorted_values(
        merged_silver_table(lake).read(),
        "message_id",
        "tip_amount",
        "inserted_by_feed",
        "pickup_zone",
    )
    assert merged == [
        (None, 0.0, None, "Harbour"),
        (1, None, False, "Harbour"),
        (4, 4.0, True, "Harbour"),
    ]
    assert list_month_files(lake, 1) == january_files


def test_misplaced_trip_recovery_is_idempotent_and_preserves_existing_trips(city):
    misplaced_trips = [
        trip(landing_month=2, tip_amount=9.0),
        trip("2024-01-11", landing_year=2026),
        trip("2024-01-11", landing_month=3),
    ]
    data = city(landing_trips=[trip(), *misplaced_trips])
    lake = build_scratch_silver(data)
    original_files = list_data_files(lake.root)

    summaries = [
        collect_sorted_values(
            recover_misplaced_trips(lake, data.landing(), data.zones())
        )
        for _ in range(2)
    ]

    assert summaries == [[(2024, 1, 3, 0, 1, 1)], [(2024, 1, 3, 0, 3, 0)]]
    trips = collect_sorted_values(
        lake.silver.read(), "pickup_day", "tip_amount", "dropoff_zone"
    )
    assert trips == [(10, 0, "Runway"), (11, 0, "Runway")]
    assert original_files < list_data_files(lake.root)


def test_quarantine_preserves_raw_values_and_is_overwritten_on_rerun(lake, city):
    overflow_trip = trip("2024-02-10", pickup_location_id=2**40)
    quarantine_rejects(
        lake, city(landing_trips=[trip(seconds=0), overflow_trip]).landing()
    )

    quarantine_rejects(lake, city(landing_trips=[trip(), overflow_trip]).landing())

    assert collect_sorted_values(
        quarantine_table(lake).read(), "pulocationid", "reasons"
    ) == [(2**40, ["no_pickup_location"])]


def test_detects_misplaced_and_rejected_trips_across_schemas_and_months(
    spark, lake, zones, tmp_path
):
    string_row = {name: str(value) for name, value in trip("2024-01-11").items()}
    write_landing_file(tmp_path / "landing", "2024-01", [trip(), trip(seconds=0)])
    write_landing_file(
        tmp_path / "landing",
        "2024-02",
        [string_row],
        dict.fromkeys(map(str.upper, RAW_TYPES), "string"),
    )
    write_landing_file(
        tmp_path / "landing", "2030-01", [trip("2024-01-11"), trip("2024-01-12")]
    )
    landing = LandingFolder(spark, str(tmp_path / "landing"))

    assert quarantine_rejects(lake, landing) == {Month(2024, 1): 1, Month(2024, 2): 1}
    assert collect_sorted_values(
        recover_misplaced_trips(lake, landing, zones), "stray_rows", "recovered_trips"
    ) == [(3, 2)]


def test_zone_release_merge_is_order_independent_and_idempotent(
    spark, lake, awkward_dir
):
    csv_lines_df = TripData(spark, awkward_dir).table("zone_csv_lines")

    for months in ("3, 12", "2", "1, 3"):
        merge_releases(lake, csv_lines_df.filter(f"month(released_on) IN ({months})"))

    assert_matches_sql(read_zone_history(lake), zone_lookup_history, awkward_dir)


def test_zone_refresh_updates_only_zone_names(city):
    correction = trip("2024-02-10", message_id=8, received_at=datetime(2024, 4, 1))
    data = city(
        landing_trips=[trip(dropoff_location_id=1), trip("2024-02-10")],
        trip_feed=[correction],
    )
    lake = build_scratch_silver(data)
    merge_feed(lake, data.table("trip_feed"), data.zones())
    january_files = list_month_files(lake, 1)
    original_rows = collect_sorted_values(
        merged_silver_table(lake).read().drop("dropoff_zone")
    )

    changes_df = refresh_zone_names(lake, data.zones().replace("Runway", "Terminal"))

    assert collect_sorted_values(changes_df) == [
        (2024, 1, 1, 0, 0, 0),
        (2024, 2, 1, 0, 1, 1),
    ]
    assert collect_sorted_values(lake.silver.read(), "dropoff_zone") == [
        "Harbour",
        "Terminal",
    ]
    assert (
        collect_sorted_values(merged_silver_table(lake).read().drop("dropoff_zone"))
        == original_rows
    )
    assert list_month_files(lake, 1) == january_files
