"""Test that catch-up reprocesses only the months whose files changed and retries failed months."""

from datetime import datetime

import pytest

from farelake.maintenance.catch_up import catch_up, refresh_gold
from farelake.maintenance.feed_merge import merge_feed
from farelake.months import Month
from farelake.operators.summaries import BY_ZONE, MONTHLY
from farelake.plans.quality import read_quality_summary
from farelake.schema import FEED_TYPES
from farelake.sources.landing import LandingFolder
from tests.support import (
    list_data_files,
    write_landing_file,
    trip,
    collect_sorted_values,
    write_parquet,
)

JANUARY, FEBRUARY = MONTHS = Month(2024, 1), Month(2024, 2)


@pytest.fixture
def landing(spark, tmp_path):
    write_landing_file(tmp_path / "landing", "2024-01", [trip("2024-01-10")])
    return LandingFolder(spark, str(tmp_path / "landing"))


def reprocessed_months(reports):
    return [report.good_months for report in reports]


def test_processes_new_months_and_skips_unchanged_months(lake, landing, zones):
    first_run = catch_up(lake, landing, zones, MONTHS)
    write_landing_file(
        landing.path, "2024-02", [trip("2024-02-10"), trip("2024-02-11")]
    )
    second_run = catch_up(lake, landing, zones, MONTHS)
    files_before = list_data_files(lake.root)
    third_run = catch_up(lake, landing, zones, MONTHS)

    assert [(failure.month, failure.status) for failure in first_run[0].failures] == [
        (FEBRUARY, "MISSING")
    ]
    assert (
        reprocessed_months(first_run),
        reprocessed_months(second_run),
        reprocessed_months(third_run),
    ) == ([[JANUARY]] * 3, [[FEBRUARY]] * 3, [[]] * 3)
    assert list_data_files(lake.root) == files_before
    assert collect_sorted_values(
        lake.gold(MONTHLY).read(), "pickup_month", "total_trips"
    ) == [(1, 1), (2, 2)]
    assert collect_sorted_values(read_quality_summary(lake), "month", "status") == [
        (1, "PASS"),
        (2, "PASS"),
    ]


def test_replaced_file_failing_quality_checks_is_excluded_from_gold_until_fixed(
    spark, lake, landing, zones, tmp_path
):
    catch_up(lake, landing, zones, [JANUARY])
    write_landing_file(landing.path, "2024-01", [trip("2024-01-10", trip_distance=0.0)])

    *_, gold_report = catch_up(lake, landing, zones, [JANUARY])

    assert [failure.status for failure in gold_report.failures] == ["CHECKS_FAILED"]
    assert collect_sorted_values(lake.gold(MONTHLY).read(), "total_revenue") == [12.0]

    message = trip(
        "2024-01-12", total_amount=30.0, message_id=1, received_at=datetime(2024, 3, 1)
    )
    merge_feed(
        lake,
        spark.read.parquet(
            write_parquet(tmp_path / "feed.parquet", [message], FEED_TYPES)
        ),
        zones,
    )

    assert refresh_gold(lake).good_months == [JANUARY]
    assert collect_sorted_values(lake.gold(MONTHLY).read(), "total_revenue") == [30.0]


def test_zone_rename_propagates_to_all_silver_and_gold_months_in_one_run(
    lake, landing, zones
):
    catch_up(lake, landing, zones, MONTHS)
    write_landing_file(landing.path, "2024-02", [trip("2024-02-10")])

    _, silver_report, _ = catch_up(
        lake, landing, zones.replace("Harbour", "Marina"), MONTHS
    )

    assert (silver_report.good_months, silver_report.facts["renamed_months"]) == (
        [FEBRUARY],
        ["2024-01"],
    )
    for table in (lake.silver, lake.gold(BY_ZONE)):
        assert collect_sorted_values(table.read(), "pickup_month", "pickup_zone") == [
            (1, "Marina"),
            (2, "Marina"),
        ]


def test_all_or_nothing_blocks_downstream_stages_until_all_months_pass(
    lake, landing, zones
):
    def run_and_get_stages():
        return [
            report.stage
            for report in catch_up(lake, landing, zones, MONTHS, all_or_nothing=True)
        ]

    assert run_and_get_stages() == ["bronze"]
    write_landing_file(landing.path, "2024-02", [trip("2024-02-10", trip_distance=0.0)])
    assert run_and_get_stages() == ["bronze", "silver", "quality"]
    write_landing_file(
        landing.path, "2024-02", [trip("2024-02-10"), trip("2024-02-11")]
    )
    assert run_and_get_stages() == ["bronze", "silver", "quality", "gold"]

    assert collect_sorted_values(
        lake.gold(MONTHLY).read(), "pickup_month", "total_trips"
    ) == [(1, 1), (2, 2)]
