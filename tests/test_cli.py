"""End-to-end tests for the CLI commands, from landing files to reports and exit codes."""

import json
from datetime import datetime
from pathlib import Path

import pytest

from farelake.audits.run_history import load_run_history
from farelake.catalog import all_queries
from farelake.cli import LAKE_COMMANDS, main
from farelake.operators.summaries import MONTHLY
from farelake.plans.bronze import load_bronze
from farelake.schema import FEED_TYPES, LINEAGE_TYPES, RAW_TYPES, REISSUE_TYPES
from farelake.sources.lake import Lake
from farelake.sources.landing import LandingFolder
from farelake.streaming.monitor import monitor_table
from farelake.streaming.refunds import refund_table
from tests.support import (
    list_data_files,
    write_landing_file,
    trip,
    collect_sorted_values,
    write_parquet,
    write_tables,
)


@pytest.fixture
def run(spark, lake, capsys):
    """Provide a function that runs a CLI command on the lake and returns its exit code and parsed JSON output."""

    def run_command(*args):
        exit_code = main([*map(str, args), "--lake", lake.root])
        return exit_code, json.loads(capsys.readouterr().out or "null")

    return run_command


@pytest.fixture
def zone_csv(tmp_path):
    path = tmp_path / "zones.csv"
    path.write_text(
        'LocationID,Borough,Zone,service_zone\n1,N/A,"Quay, East",\n\ntbd,a,b,c\n2,South\n'
    )
    return path


def test_each_stage_publishes_valid_month_and_exits_nonzero_on_partial_failure(
    run, lake, zone_csv, tmp_path
):
    write_landing_file(tmp_path / "landing", "2024-01", [trip()])
    stages = [
        ("bronze", "--landing", tmp_path / "landing"),
        ("silver", "--zones", zone_csv),
        ("quality",),
        ("gold",),
    ]

    for stage in stages:
        exit_code, report = run(*stage, "--first", "2024-01", "--last", "2024-02")
        assert exit_code == 1
        assert {month["month"] for month in report["successful_months"]} == {1}
        assert {month["month"] for month in report["failed_months"]} == {2}

    zone_names = collect_sorted_values(
        lake.silver.read(),
        "pickup_borough",
        "pickup_zone",
        "pickup_service_zone",
        "dropoff_borough",
    )
    assert zone_names == [("N/A", "Quay, East", None, "South")]
    assert collect_sorted_values(lake.gold(MONTHLY).read(), "total_trips") == [1]


def test_maintenance_commands_after_full_run(run, lake, zone_csv, tmp_path):
    input_dir = write_tables(
        tmp_path / "data",
        landing_trips=[trip(), trip(seconds=0), trip("2024-01-11", landing_month=2)],
        reissued_trips=[trip("2024-01-12", delivered_at=datetime(2024, 3, 1))],
        trip_feed=[trip("2024-01-13", message_id=1, received_at=datetime(2024, 3, 1))],
    )
    landing_path = f"{input_dir}/landing_trips.parquet"
    zone_args = ("--zones", zone_csv)
    january_changed = {"changed_months": ["2024-01"]}

    assert (
        run(
            "run",
            "--landing",
            landing_path,
            *zone_args,
            "--first",
            "2024-01",
            "--last",
            "2024-01",
        )[0]
        == 0
    )
    assert run(
        "reissue", "--reissued", f"{input_dir}/reissued_trips.parquet", *zone_args
    ) == (0, january_changed)
    assert run("merge", "--feed", f"{input_dir}/trip_feed.parquet", *zone_args) == (
        0,
        january_changed,
    )
    assert (
        run("strays", "--landing", landing_path, *zone_args)[1][0]["recovered_trips"]
        == 1
    )
    assert run("quarantine", "--landing", landing_path) == (
        0,
        {"rejected_rows": {"2024-01": 1, "2024-02": 1}},
    )
    assert run("compact-silver", "--files-per-month", 1) == (0, january_changed)
    assert (
        run("rename-zones", "--zones", f"{input_dir}/zone_lookup.parquet")[1][0][
            "changed_rows"
        ]
        == 3
    )
    assert collect_sorted_values(lake.silver.read(), "pickup_day", "pickup_zone") == [
        (11, None),
        (12, None),
        (13, None),
    ]
    differences = [
        (row["stale_rows"], row["missing_rows"], row["surplus_rows"])
        for row in run("audit-gold")[1]
    ]
    assert differences == [(0, 2, 0), (1, 0, 0), (0, 1, 1)]


def test_failed_run_exits_with_code_one(run, zone_csv, tmp_path):
    assert (
        run(
            "run",
            "--landing",
            tmp_path / "nothing",
            "--zones",
            zone_csv,
            "--retry-delay",
            0,
        )[0]
        == 1
    )


def test_lists_and_runs_named_queries(spark, awkward_dir, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "zone_lookup_load: Read the CSV releases" in capsys.readouterr().out
    assert (
        main(
            [
                "query",
                "bronze_month_outcomes",
                "--data",
                awkward_dir,
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert "MISSING" in collect_sorted_values(
        spark.read.parquet(str(tmp_path / "out")), "status"
    )


def test_update_loads_new_data_for_reports(run, spark, zone_csv, tmp_path):
    write_landing_file(tmp_path / "landing", "2024-01", [trip(), trip("2024-01-11")])
    landing_args = (
        "--landing",
        tmp_path / "landing",
        "--first",
        "2024-01",
        "--last",
        "2024-02",
    )

    exit_code, update_report = run("update", *landing_args, "--zones", zone_csv)

    assert (
        exit_code,
        [len(step["failed_months"]) for step in update_report["steps"]],
    ) == (1, [1, 0, 0])
    assert run("conform", *landing_args)[1]["successful_months"][0]["rows"] == 2
    report_command = (
        "report",
        "top_routes_per_month",
        "--zones",
        zone_csv,
        "--output",
        tmp_path / "out",
    )
    assert run(*report_command) == (1, None)
    assert run(*report_command, "--allow-missing") == (0, None)
    assert collect_sorted_values(
        spark.read.parquet(str(tmp_path / "out")), "pickup_borough", "trips"
    ) == [("N/A", 2)]


@pytest.mark.parametrize("load", ["run", "update"])
def test_reload_preserves_reissued_month_unless_forced(
    run, lake, zone_csv, tmp_path, load
):
    write_landing_file(tmp_path / "landing", "2024-01", [trip()])
    delivery = [
        trip(f"2024-01-{day}", delivered_at=datetime(2024, 3, 1)) for day in (20, 21)
    ]
    landing_args = (
        "--landing",
        tmp_path / "landing",
        "--first",
        "2024-01",
        "--last",
        "2024-01",
    )
    zone_args = ("--zones", zone_csv)
    reissue_command = (
        "reissue",
        "--reissued",
        write_parquet(tmp_path / "reissued.parquet", delivery, REISSUE_TYPES),
        *zone_args,
    )

    for command in (
        ("run", *landing_args, *zone_args),
        reissue_command,
        (load, *landing_args, *zone_args),
        reissue_command,
    ):
        assert run(*command)[0] == 0

    assert collect_sorted_values(lake.silver.read(), "pickup_day") == [20, 21]
    assert collect_sorted_values(lake.gold(MONTHLY).read(), "total_trips") == [2]
    assert (
        run("bronze", *landing_args, "--overrule")[1]["successful_months"][0]["rows"]
        == 1
    )
    assert run(*reissue_command) == (0, {"changed_months": ["2024-01"]})


def test_bad_delivery_is_rolled_back_and_not_reapplied(run, lake, zone_csv, tmp_path):
    write_landing_file(tmp_path / "landing", "2024-01", [trip()])
    delivery = [trip(trip_distance=0.0, delivered_at=datetime(2024, 3, 1))]
    month_args = ("--first", "2024-01", "--last", "2024-01")
    zone_args = ("--zones", zone_csv)
    reissue_command = (
        "reissue",
        "--reissued",
        write_parquet(tmp_path / "reissued.parquet", delivery, REISSUE_TYPES),
        *zone_args,
    )
    run("load-usable", "--landing", tmp_path / "landing", *zone_args, *month_args)
    original_files = [
        list_data_files(table.path) for table in (lake.bronze, lake.silver)
    ]
    run(*reissue_command)

    rollback_command = ("rollback", *month_args)
    changes = [
        run(*command)[1]["changed_months"]
        for command in (rollback_command, reissue_command, rollback_command)
    ]

    assert changes == [["2024-01"], [], []]
    assert [
        list_data_files(table.path) for table in (lake.bronze, lake.silver)
    ] == original_files
    assert collect_sorted_values(lake.gold(MONTHLY).read(), "total_trips") == [1]
    for command, *options in (("versions", *month_args), ("history",)):
        assert run(command, *options, "--output", tmp_path / command) == (0, None)
    versions_df = lake.spark.read.parquet(str(tmp_path / "versions"))
    assert collect_sorted_values(versions_df, "version", "in_force") == [
        (1, True),
        (2, False),
    ]
    [first_run, second_run] = collect_sorted_values(
        load_run_history(lake), "run_no", "gold_logged", "validated_at_utc"
    )
    assert (first_run[:2], second_run[:2]) == ((1, True), (2, True)) and first_run[
        2
    ] < second_run[2]


def test_streaming_bronze_matches_batch_load(run, spark, lake, tmp_path):
    write_landing_file(
        tmp_path / "landing",
        "2024-01",
        [trip(), trip("2024-01-11"), trip("2024-02-01")],
    )
    write_landing_file(tmp_path / "landing", "2024-02", [trip("2024-02-10")])
    batch_lake = Lake(spark, str(tmp_path / "loaded"))
    load_bronze(batch_lake, LandingFolder(spark, str(tmp_path / "landing")))

    assert run("stream", "bronze", "--source", tmp_path / "landing") == (0, None)

    streamed, expected = (
        collect_sorted_values(table.read().drop(*LINEAGE_TYPES))
        for table in (lake.bronze, batch_lake.bronze)
    )
    assert streamed == expected and len(expected) == 3


def test_stream_fails_on_files_without_landing_month(run, lake, tmp_path):
    write_parquet(tmp_path / "landing" / "trips.parquet", [trip()], RAW_TYPES)

    assert run("stream", "bronze", "--source", tmp_path / "landing") == (1, None)
    assert not list(Path(lake.stream_checkpoint("bronze")).glob("commits/[0-9]*"))


def test_streams_stop_after_processing_available_files(run, lake, zone_csv, tmp_path):
    charge = trip(message_id=1, received_at=datetime(2024, 1, 10, 9))
    refund = charge | {"message_id": 2, "fare_amount": -10.0, "total_amount": -12.0}
    write_parquet(tmp_path / "feed" / "0.parquet", [charge, refund], FEED_TYPES)

    for command in (
        ("stream", "monitor"),
        ("stream-silver", "--zones", zone_csv),
        ("stream-refunds",),
    ):
        assert run(*command, "--source", tmp_path / "feed") == (0, None)

    assert collect_sorted_values(
        monitor_table(lake).read(), "messages", "invalid_messages"
    ) == [(2, 1)]
    assert collect_sorted_values(lake.silver.read(), "pickup_zone") == ["Quay, East"]
    assert collect_sorted_values(
        refund_table(lake).read(), "refund_message_id", "charge_message_id"
    ) == [(2, 1)]


def test_all_commands_and_queries_are_documented():
    root = Path(__file__).parents[1]
    readme = (root / "README.md").read_text()
    query_docs = (root / "docs" / "queries.md").read_text()

    assert [
        command
        for command in LAKE_COMMANDS
        if f"`{command.__name__.replace('_', '-')}" not in readme
    ] == []
    assert [name for name in all_queries() if f"`{name}`" not in query_docs] == []
