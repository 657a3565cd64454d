"""Integration tests for the bronze, silver, quality gate and gold stages, covering each per-month failure mode."""

import json
import re
from datetime import date
from pathlib import Path

import pytest

from farelake.months import Month, Period
from farelake.operators.summaries import BY_ZONE, DAILY, GOLD_SUMMARIES, MONTHLY
from farelake.plans import full_run
from farelake.plans.bronze import load_bronze
from farelake.plans.drifted import compute_control_totals, load_conformed
from farelake.plans.full_run import FullRun, summarize_run
from farelake.plans.gold import publish_gold
from farelake.plans.outcomes import StageFailed
from farelake.plans.partial_run import (
    load_usable_months,
    build_outcome_table,
    publish_if_valid,
)
from farelake.plans.quality import read_quality_summary, validate_silver
from farelake.plans.silver import build_silver
from farelake.schema import LINEAGE_TYPES, RAW_TYPES, SILVER_TYPES
from farelake.sources.landing import LandingFolder
from tests.support import (
    list_data_files,
    write_landing_file,
    trip,
    collect_sorted_values,
)

FIRST_QUARTER = tuple(Period(Month(2024, 1), Month(2024, 3)))


@pytest.fixture
def landing(spark, tmp_path):
    return LandingFolder(spark, str(tmp_path / "landing"))


def raw_types_without(*names):
    return {name: sql_type for name, sql_type in RAW_TYPES.items() if name not in names}


def write_valid_landing_files(landing, months=FIRST_QUARTER):
    for month in months:
        rows = [
            trip(f"{month}-10"),
            trip(f"{month}-10"),
            trip(f"{month}-11"),
            trip("2001-01-01"),
        ]
        write_landing_file(landing.path, str(month), rows)


def corrupt_data_pages(path):
    """Simulate corruption by overwriting a Parquet file's data pages while leaving its footer readable."""
    content = Path(path).read_bytes()
    footer_size = int.from_bytes(content[-8:-4], "little") + 8
    Path(path).write_bytes(
        content[:4]
        + b"\xff" * (len(content) - footer_size - 4)
        + content[-footer_size:]
    )


def failure_statuses(report):
    return {str(outcome.month): outcome.status for outcome in report.failures}


def test_bronze_preserves_raw_columns_and_adds_lineage(spark, lake, landing, zones):
    path = write_landing_file(
        landing.path,
        "2024-01",
        [trip(**{"a.note": " x "})] * 2,
        RAW_TYPES | {"A.note": "string"},
    )

    report = load_bronze(lake, landing, [Month(2024, 1)]).raise_if_failed()
    build_silver(lake, zones, [Month(2024, 1)]).raise_if_failed()

    bronze_df = spark.read.parquet(lake.bronze.path)
    assert set(bronze_df.columns) == {
        *RAW_TYPES,
        "A.note",
        *LINEAGE_TYPES,
        "pickup_year",
        "pickup_month",
    }
    expected_row = (" x ", f"file:{path}", report.facts["batch_id"])
    assert (
        collect_sorted_values(bronze_df, "`A.note`", "source_file", "batch_id")
        == [expected_row] * 2
    )
    assert (
        collect_sorted_values(lake.silver.read(), *LINEAGE_TYPES)
        == collect_sorted_values(bronze_df, *LINEAGE_TYPES)[:1]
    )
    assert dict(spark.read.parquet(lake.silver.path).dtypes) == SILVER_TYPES


def test_files_with_schema_drift_are_conformed_to_one_schema(lake, landing, zones):
    string_types = {name.upper(): "string" for name in reversed(RAW_TYPES)}
    string_row = {
        name: f" {value} "
        for name, value in trip("2024-03-10", airport_fee=2.5, vendor_id="x").items()
    }
    write_landing_file(
        landing.path,
        "2024-01",
        [trip("2024-01-10")],
        raw_types_without("airport_fee", "congestion_surcharge"),
    )
    write_landing_file(
        landing.path,
        "2024-02",
        [trip("2024-02-10", passenger_count=3, airport_fee=1.75)],
        raw_types_without("airport_fee")
        | {"passenger_count": "bigint", "vendorid": "int", "Airport_fee": "double"},
    )
    write_landing_file(landing.path, "2024-03", [string_row], string_types)
    write_landing_file(
        landing.path,
        "2024-04",
        [trip("2024-04-10")],
        raw_types_without("extra", "tip_amount"),
    )

    load_usable_months(lake, landing, zones, FIRST_QUARTER).raise_if_failed()
    [failure] = load_conformed(lake, landing, [*FIRST_QUARTER, Month(2024, 4)]).failures

    silver_rows = collect_sorted_values(
        lake.silver.read(),
        "pickup_month",
        "vendor_id",
        "passenger_count",
        "airport_fee",
    )
    assert silver_rows == [(1, 1, 1.0, None), (2, 1, 3.0, 1.75), (3, None, 1.0, 2.5)]
    assert collect_sorted_values(
        compute_control_totals(lake), "pickup_month", "sum_airport_fee"
    ) == [(1, None), (2, 1.75), (3, 2.5)]
    assert failure.facts["missing_columns"] == ["extra", "tip_amount"]


def test_failed_months_keep_previous_output_and_do_not_block_others(
    spark, lake, landing, zones, tmp_path
):
    months = tuple(Period(Month(2024, 1), Month(2024, 7)))
    write_valid_landing_files(landing, months)
    load_usable_months(lake, landing, zones, months).raise_if_failed()
    new_landing = LandingFolder(spark, str(tmp_path / "second"))
    # Simulate a corrupt upload.
    Path(write_landing_file(new_landing.path, "2024-02", [])).write_text("not Parquet")
    write_landing_file(new_landing.path, "2024-03", [trip("2023-03-10")])
    write_landing_file(
        new_landing.path,
        "2024-04",
        [trip("2024-04-10")],
        raw_types_without("total_amount"),
    )
    corrupt_data_pages(
        write_landing_file(new_landing.path, "2024-05", [trip("2024-05-10")])
    )
    write_landing_file(
        new_landing.path, "2024-06", [trip("2024-06-10", trip_distance=0.0)]
    )
    write_landing_file(new_landing.path, "2024-07", [trip("2024-07-10")])

    report = load_usable_months(lake, new_landing, zones, months)

    assert [
        row[2:] for row in collect_sorted_values(build_outcome_table(spark, report))
    ] == [
        ("MISSING", None, None),
        ("UNREADABLE", None, None),
        ("EMPTY", 0, None),
        ("BAD_SCHEMA", 1, None),
        ("ERROR", None, None),
        ("OK", 1, 0),
        ("OK", 1, 1),
    ]
    assert all(outcome.error for outcome in report.failures)
    assert [lake.silver.row_counts().get(month, 0) for month in months] == [
        2,
        2,
        2,
        2,
        2,
        0,
        1,
    ]
    with pytest.raises(StageFailed, match="2024-04 BAD_SCHEMA: .*total_amount"):
        report.raise_if_failed()


def test_silver_reports_row_counts_and_fails_month_missing_from_bronze(
    lake, landing, zones
):
    write_valid_landing_files(landing, FIRST_QUARTER[:2])
    load_bronze(lake, landing, FIRST_QUARTER)

    report = build_silver(lake, zones, FIRST_QUARTER)

    counts = {"bronze_rows": 3, "silver_rows": 2, "rejected_rows": 1}
    assert report.successes[0].facts == {
        **counts,
        "output_path": f"{lake.silver.path}/pickup_year=2024/pickup_month=1",
    }
    assert failure_statuses(report) == {"2024-03": "MISSING"}


def test_failed_validation_writes_full_report_and_blocks_gold(lake, landing, zones):
    months = tuple(Period(Month(2024, 1), Month(2024, 5)))
    write_valid_landing_files(landing, [months[0], *months[3:]])
    write_landing_file(landing.path, "2024-02", [trip("2024-02-10", trip_distance=0.0)])
    load_usable_months(lake, landing, zones, months)
    corrupt_data_pages(
        lake.silver.stored_months()[Month(2024, 4)].first_file.removeprefix("file:")
    )

    validation_df = publish_if_valid(lake, months, run_date=date(2024, 5, 10))

    assert collect_sorted_values(validation_df) == [
        ("FAIL", 5, 3, 1, 2, 4, ["2024-02", "2024-05"], ["2024-03", "2024-04"], False)
    ]
    [report_path] = Path(lake.quality_reports).glob("*.json")
    assert re.fullmatch(
        r"silver_validation_report_\d{8}_\d{6}_\d{6}\.json", report_path.name
    )
    assert [
        len(result["checks"])
        for result in json.loads(report_path.read_text())["results"]
    ] == [16] * 3
    assert collect_sorted_values(
        read_quality_summary(lake), "month", "failed_checks"
    ) == [(1, 0), (2, 1), (5, 1)]
    assert not Path(lake.root, "gold").exists()

    assert publish_if_valid(lake, months[:1]).first().gold_written
    assert (
        len(list_data_files(lake.quality_summary))
        == read_quality_summary(lake).count()
        == 1
    )


def test_trip_in_wrong_month_partition_fails_validation(lake, landing, zones):
    write_valid_landing_files(landing, [Month(2024, 1)])
    load_usable_months(lake, landing, zones, [Month(2024, 1)])
    lake.silver.read().drop("pickup_year", "pickup_month").write.parquet(
        lake.silver.month_path(Month(2024, 2))
    )

    [failure] = validate_silver(lake, FIRST_QUARTER[:2]).failures

    assert (failure.month, failure.error) == (
        Month(2024, 2),
        "rules broken: expected_year_month",
    )


def test_gold_clears_emptied_month_and_logs_missing_month(lake, landing, zones):
    write_valid_landing_files(landing, FIRST_QUARTER[:2])
    load_usable_months(lake, landing, zones, FIRST_QUARTER)
    publish_gold(lake, FIRST_QUARTER)
    write_landing_file(landing.path, "2024-02", [trip("2024-02-10", trip_distance=0.0)])
    load_usable_months(lake, landing, zones, FIRST_QUARTER)

    report = publish_gold(lake, FIRST_QUARTER)

    assert collect_sorted_values(lake.gold(DAILY).read(), "pickup_date") == [
        date(2024, 1, 10),
        date(2024, 1, 11),
    ]
    assert collect_sorted_values(
        lake.gold(BY_ZONE).read(), "pickup_month", "pickup_zone"
    ) == [(1, "Harbour")]
    assert collect_sorted_values(
        lake.gold(MONTHLY).read(), "total_trips", "total_revenue"
    ) == [(0, None), (2, 24.0)]
    log = lake.files.read_json(report.facts["log_path"])
    for summary in GOLD_SUMMARIES:
        assert (
            len(list_data_files(log["targets"][summary.name]))
            == log[summary.name]["successful_months"]
            == 2
        )
        assert [failure["month"] for failure in log[summary.name]["failed"]] == [3]


def test_gold_write_failure_does_not_block_other_tables(lake, landing, zones):
    write_valid_landing_files(landing, [Month(2024, 1)])
    load_usable_months(lake, landing, zones, [Month(2024, 1)])
    lake.files.write_json(
        lake.gold(DAILY).path, {"a file": "where the table's folder belongs"}
    )

    report = publish_gold(lake, [Month(2024, 1)])

    assert [outcome.facts["table"] for outcome in report.failures] == [DAILY.name]
    assert lake.gold(MONTHLY).read().count() == lake.gold(BY_ZONE).read().count() == 1


def test_full_run_is_idempotent(lake, landing, zones):
    write_valid_landing_files(landing)
    for _ in range(2):
        run = FullRun(lake, landing, zones, FIRST_QUARTER)
        assert [report.stage for report in run.execute()] == [
            "bronze",
            "silver",
            "quality",
            "gold",
        ]
        assert collect_sorted_values(summarize_run(run)) == [
            (*month, 3, 2, "PASS", 2, 24.0) for month in FIRST_QUARTER
        ]
        assert set(collect_sorted_values(lake.silver.read(), "batch_id")) == {
            run.run_id
        }


def test_failing_quality_gate_is_attempted_three_times_and_blocks_gold(
    lake, landing, zones
):
    write_landing_file(landing.path, "2024-01", [trip(trip_distance=0.0)])
    run = FullRun(lake, landing, zones, FIRST_QUARTER[:1])

    with pytest.raises(StageFailed, match="quality"):
        run.execute()

    assert len(run.logged_steps("quality")) == 3
    assert collect_sorted_values(summarize_run(run)) == [
        (2024, 1, 1, 0, "FAIL", None, None)
    ]


def test_resumed_run_loads_only_the_failed_month(lake, landing, zones):
    write_valid_landing_files(landing, FIRST_QUARTER[:2])
    with pytest.raises(StageFailed, match="2024-03 MISSING"):
        FullRun(lake, landing, zones, FIRST_QUARTER, run_id="nightly").execute()
    files_before = list_data_files(lake.bronze.path)
    assert lake.silver.stored_months() == {}
    write_valid_landing_files(landing, FIRST_QUARTER[2:])

    bronze_report, *_ = FullRun(
        lake, landing, zones, FIRST_QUARTER, run_id="nightly"
    ).execute()

    assert bronze_report.good_months == [Month(2024, 3)]
    assert files_before < list_data_files(lake.bronze.path)


def test_run_interrupted_during_silver_resumes_from_run_log(
    lake, landing, zones, monkeypatch
):
    def interrupt_on_march(lake, zones, months):
        if Month(2024, 3) in months:
            raise KeyboardInterrupt
        return build_silver(lake, zones, months)

    write_valid_landing_files(landing)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(full_run, "build_silver", interrupt_on_march)
        FullRun(
            lake, landing, zones, FIRST_QUARTER, run_id="nightly", months_per_step=2
        ).execute()
    files_before = list_data_files(lake.root)

    resumed_run = FullRun(lake, landing, zones, FIRST_QUARTER, run_id="nightly")

    assert [
        (report.stage, len(report.good_months)) for report in resumed_run.execute()
    ] == [
        ("silver", 1),
        ("quality", 3),
        ("gold", 3),
    ]
    assert files_before < list_data_files(lake.root)
    assert resumed_run.execute() == []
