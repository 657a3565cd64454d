"""Test query plans for pruning, shuffles, and costs that must not grow with data volume."""

import re
import uuid
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from farelake.audits.resends import find_resend_candidates
from farelake.maintenance.feed_merge import merge_feed
from farelake.months import Month, Period
from farelake.operators import joins
from farelake.operators.joins import prefilter_by_keys
from farelake.operators.quantiles import select_percentile
from farelake.operators.summaries import DAILY, summarize
from farelake.plans.full_run import FullRun
from farelake.plans.partial_run import load_usable_months
from farelake.plans.silver import build_scratch_silver
from farelake.reports.fares import airport_traffic
from farelake.schema import FEED_TYPES
from farelake.session import SCAN_SIZE_SETTING, configure, settings
from farelake.sources.lake import Lake
from farelake.sources.landing import LandingFolder
from farelake.sources.monthly_table import FileLayout, MonthlyTable
from farelake.sources.trip_data import TripData
from tests.support import (
    write_landing_file,
    physical_plan,
    trip,
    collect_sorted_values,
    write_parquet,
)


def count_shuffles(plan):
    return len(re.findall(r"\bExchange ", plan))


def test_trips_shuffle_once_and_prune_unused_columns(spark, awkward_dir):
    plan = physical_plan(TripData(spark, awkward_dir).trips())

    assert count_shuffles(plan) == 1
    assert re.search(r"Exchange .*\n.*HashAggregate", plan)
    assert "tip_amount" not in plan


@pytest.fixture
def written_plans(spark, zones, tmp_path, monkeypatch):
    """Provide a function that loads one month with a given layout and returns the lake and captured write plans."""
    plans, original_writer = [], MonthlyTable._writer

    def capture_plan(table, df):
        plans.append(physical_plan(df))
        return original_writer(table, df)

    def load_month(layout):
        lake = Lake(spark, str(tmp_path / "lake"), layout)
        landing = LandingFolder(spark, str(tmp_path / "landing"))
        write_landing_file(
            landing.path, "2024-01", [trip(), trip(), trip("2024-01-11")]
        )
        load_usable_months(lake, landing, zones, [Month(2024, 1)]).raise_if_failed()
        return lake, plans

    monkeypatch.setattr(MonthlyTable, "_writer", capture_plan)
    return load_month


@pytest.mark.parametrize(
    ("layout", "placing"), [(FileLayout(), 1), (FileLayout(max_rows_per_file=10**6), 0)]
)
def test_writes_shuffle_only_for_deduplication_and_file_limit_before_zone_joins(
    written_plans, layout, placing
):
    _, (bronze_plan, silver_plan) = written_plans(layout)

    assert (count_shuffles(bronze_plan), count_shuffles(silver_plan)) == (
        placing,
        placing + 1,
    )
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .* Partial", silver_plan)
    final_stage = re.split(r"\bExchange ", silver_plan)[0]
    assert final_stage.count("BroadcastHashJoin") == silver_plan.count("Join") == 2


def test_merge_writes_partition_once_without_shuffling_unchanged_rows(
    written_plans, zones, tmp_path
):
    lake, plans = written_plans(FileLayout(max_rows_per_file=10**6))
    correction = trip(message_id=1, received_at=datetime(2024, 3, 1))

    merge_feed(
        lake,
        lake.spark.read.parquet(
            write_parquet(tmp_path / "feed", [correction], FEED_TYPES)
        ),
        zones,
    )

    [merge_plan] = plans[2:]
    assert count_shuffles(merge_plan) == 0 and "Window" not in merge_plan


def test_resends_are_filtered_before_shuffle_if_broadcast_else_after_deduplication(
    spark, awkward_dir, monkeypatch
):
    records = TripData(spark, awkward_dir).clean_records()

    assert re.search(
        r"(?s)Exchange .*BroadcastHashJoin .*LeftSemi",
        plan := physical_plan(find_resend_candidates(records, 10**8)),
    )
    assert count_shuffles(plan) == 1

    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", -1)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert re.search(
            r"(?s)LeftSemi.*HashAggregate.*Exchange ",
            physical_plan(find_resend_candidates(records, 10**8)),
        )


def test_percentile_shuffles_only_target_bucket(spark):
    df = spark.range(1, 20_001).selectExpr(
        "nullif(id % 2, 0) AS parity", "id / 7 AS value"
    )

    medians = select_percentile(df, ["parity"], "value", 50)

    assert collect_sorted_values(medians) == [
        (None, 10_000, 10_000 / 7),
        (1, 10_000, 9_999 / 7),
    ]
    assert "BroadcastHashJoin" in re.split(r"\bExchange ", physical_plan(medians))[-1]


def test_silver_is_sorted_by_pickup_time_and_supports_partition_and_column_pruning(
    spark, awkward_dir
):
    silver = build_scratch_silver(TripData(spark, awkward_dir)).silver

    plan = physical_plan(summarize(silver.read([Month(2024, 2)]), DAILY))

    assert re.search(r"PartitionFilters: \[[^\]]*pickup_year#\d+ = 2024", plan)
    assert "pickup_zone" not in plan
    for partition in silver.stored_months().values():
        pickups = (
            pq.ParquetFile(partition.first_file.removeprefix("file:"))
            .read()["pickup_datetime"]
            .to_pylist()
        )
        assert pickups == sorted(pickups)


def test_job_count_does_not_grow_with_month_count(spark, lake, zones, tmp_path):
    sc = spark.sparkContext
    landing = LandingFolder(spark, str(tmp_path / "landing"))
    all_months = tuple(Period(Month(2024, 1), Month(2024, 12)))
    for month in all_months:
        write_landing_file(landing.path, str(month), [trip(f"{month}-10")])

    def run_and_count_jobs(months):
        sc.setLocalProperty("spark.jobGroup.id", group_id := uuid.uuid4().hex)
        FullRun(lake, landing, zones, months).execute()
        sc.setLocalProperty("spark.jobGroup.id", None)
        return len(sc.statusTracker().getJobIdsForGroup(group_id))

    assert run_and_count_jobs(all_months) == pytest.approx(
        run_and_count_jobs(all_months[:2]), abs=2
    )


@pytest.mark.parametrize(
    ("wanted_at_most", "kept"), [(2, [None, 0.0]), (3, [None, 0.0, 1.0])]
)
def test_prefilter_applies_only_when_keys_fit_broadcast_limit(
    spark, monkeypatch, wanted_at_most, kept
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 2 * joins.BYTES_PER_HASH)
    stored_df = spark.sql("SELECT explode(array(NULL, 0D, 1D)) AS fare")
    keys_df = spark.sql("SELECT explode(array(NULL, double('-0.0'))) AS fare")

    assert (
        collect_sorted_values(
            prefilter_by_keys(stored_df, keys_df, ["fare"], wanted_at_most), "fare"
        )
        == kept
    )


def test_airport_report_filters_trips_before_sorting(spark, awkward_dir):
    data = TripData(spark, awkward_dir)

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan = physical_plan(airport_traffic(data.trips("airport_fee"), data.zones()))

    assert re.search(r"Exchange .*\n.*WindowGroupLimit .* Partial", plan)
    assert re.split(r"\bSort ", plan)[-1].count("BroadcastHashJoin") == 2


@pytest.mark.parametrize(
    ("own", "in_force"), [({}, "33554432"), ({SCAN_SIZE_SETTING: "1m"}, "1m")]
)
def test_scan_partition_size_is_capped_unless_session_overrides_it(
    spark, own, in_force
):
    session = spark.newSession()

    with settings(session, own):
        assert configure(session).conf.get(SCAN_SIZE_SETTING) == in_force
