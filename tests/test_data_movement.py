"""Tests for the number of shuffles and sorts in jobs that write whole monthly partitions."""

import re
from collections import defaultdict
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from farelake.maintenance.catch_up import catch_up
from farelake.maintenance.compaction import compact
from farelake.maintenance.reissues import apply_deliveries, evaluate_deliveries
from farelake.maintenance.rollback import roll_back
from farelake.months import Month
from farelake.operators.conform import conform
from farelake.operators.zones import prepare_zone_lookup
from farelake.plans.bronze import load_bronze
from farelake.plans.full_run import FullRun, summarize_run
from farelake.plans.partial_run import load_usable_months
from farelake.plans.silver import write_silver
from farelake.plans.star_schema import fact_table, publish_star
from farelake.schema import LANDING_TYPES, LINEAGE_TYPES, RAW_TYPES, REISSUE_TYPES
from farelake.session import settings
from farelake.sources.lake import Lake
from farelake.sources.landing import LandingFolder, open_landing
from farelake.sources.monthly_table import FileLayout, MonthlyTable
from tests.support import (
    list_data_files,
    write_landing_file,
    physical_plan,
    trip,
    collect_sorted_values,
    write_parquet,
)

MONTHS = JANUARY, FEBRUARY = Month(2024, 1), Month(2024, 2)
DAYS = range(20, 0, -1)


@pytest.fixture
def lake(spark, tmp_path):
    """Return a lake with a low rows-per-file threshold, so a few trips behave like a large partition."""
    return Lake(spark, str(tmp_path / "lake"), FileLayout(min_rows_per_file=2))


@pytest.fixture
def landing(spark, tmp_path):
    folder = LandingFolder(spark, str(tmp_path / "landing"))
    for month in MONTHS:
        trips = [
            trip(f"{month}-{day:02d}", fare_amount=0.0, tip_amount=1.0) for day in DAYS
        ]
        duplicates = [
            trip(f"{month}-{day:02d}", fare_amount=-0.0, tip_amount=2.0)
            for day in DAYS[:4]
        ]
        write_landing_file(folder.path, str(month), duplicates + trips)
    return folder


@pytest.fixture
def moves(monkeypatch):
    """Record the shuffle and sort counts of each write, keyed by table path."""
    counts = defaultdict(list)
    original_writer = MonthlyTable._writer

    def writer_spy(table, df):
        plan = physical_plan(df)
        counts[table.path].append(
            tuple(
                len(re.findall(rf"\b{operator} ", plan))
                for operator in ("Exchange", "Sort")
            )
        )
        return original_writer(table, df)

    monkeypatch.setattr(MonthlyTable, "_writer", writer_spy)
    return counts


def assert_file_layout(table):
    assert all(month.file_count <= 4 for month in table.stored_months().values())
    for file in list_data_files(table.path):
        arrow_table = pq.ParquetFile(f"{table.path}/{file}").read()
        pickups = arrow_table["pickup_datetime"].to_pylist()
        assert pickups == sorted(pickups) and {
            *arrow_table.column_names,
            *table.month_columns,
        } == set(table.types)


def test_silver_deduplication_reuses_write_shuffle_and_sort(
    lake, landing, zones, moves
):
    load_usable_months(lake, landing, zones, MONTHS).raise_if_failed()

    assert moves[lake.silver.path] == [(1, 1)]
    assert collect_sorted_values(lake.silver.read(), "tip_amount") == [1.0] * 40
    assert_file_layout(lake.silver)


def test_heavily_duplicated_month_is_deduplicated_early_to_avoid_skew(
    lake, landing, zones, moves
):
    write_landing_file(
        landing.path,
        str(JANUARY),
        [trip(tip_amount=float(tip)) for tip in range(50, 0, -1)],
    )

    load_usable_months(lake, landing, zones, MONTHS).raise_if_failed()

    assert [shuffles for shuffles, _ in moves[lake.silver.path]] == [2]
    assert (
        collect_sorted_values(lake.silver.read(), "pickup_month", "tip_amount")
        == [(1, 1.0)] + [(2, 1.0)] * 20
    )


def test_catch_up_avoids_shuffle_for_bronze_load_and_zone_rename(
    lake, landing, zones, moves
):
    for zones_df in (zones, zones.replace("Harbour", "Quay")):
        for stage in catch_up(lake, landing, zones_df, MONTHS):
            stage.raise_if_failed()

    assert (moves[lake.bronze.path], moves[lake.silver.path]) == (
        [(0, 0)],
        [(1, 1), (0, 0)],
    )
    assert lake.bronze.row_counts() == dict.fromkeys(MONTHS, 24)
    assert collect_sorted_values(lake.silver.read(), "pickup_zone") == ["Quay"] * 40
    assert_file_layout(lake.silver)


@pytest.fixture(params=[2, 15], ids=["several files a month", "one file a month"])
def fragmented(request, lake, landing, zones, tmp_path):
    """Return a copy of the silver table split into files of at most two trips."""
    load_usable_months(lake, landing, zones, MONTHS).raise_if_failed()
    table = Lake(
        lake.spark,
        str(tmp_path / "fragmented"),
        FileLayout(min_rows_per_file=request.param),
    ).silver
    lake.silver.read().write.partitionBy(*table.month_columns).option(
        "maxRecordsPerFile", 2
    ).parquet(table.path)
    return table


def test_compaction_uses_one_task_per_output_file_without_shuffle(
    lake, fragmented, moves, monkeypatch
):
    staged_files = []
    original_overwrite = MonthlyTable._overwrite

    def overwrite_spy(table, df, sizes):
        staged_files.extend(df.inputFiles())
        original_overwrite(table, df, sizes)

    monkeypatch.setattr(MonthlyTable, "_overwrite", overwrite_spy)

    assert (compact(fragmented), compact(fragmented)) == (list(MONTHS), [])

    assert moves[fragmented.path] == [(0, 1), (0, 0)]
    assert len({re.search(r"/part-(\d+)", file)[1] for file in staged_files}) == len(
        list_data_files(fragmented.path)
    )
    assert collect_sorted_values(fragmented.read()) == collect_sorted_values(
        lake.silver.read()
    )
    assert_file_layout(fragmented)


def test_interrupted_shuffle_free_compaction_recovers_without_data_loss(
    lake, fragmented, monkeypatch
):
    original_overwrite = MonthlyTable._overwrite

    def truncate_and_interrupt(table, df, sizes):
        original_overwrite(table, df.filter("false"), sizes)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(MonthlyTable, "_overwrite", truncate_and_interrupt)
        compact(fragmented)
    compact(fragmented)

    assert collect_sorted_values(fragmented.read()) == collect_sorted_values(
        lake.silver.read()
    )
    assert_file_layout(fragmented)


def test_fact_key_assignment_reuses_write_shuffle(lake, landing, zones, moves):
    load_usable_months(lake, landing, zones, MONTHS).raise_if_failed()
    facts = fact_table(lake)

    publish_star(lake, zones, MONTHS).raise_if_failed()

    assert moves[facts.path] == [(1, 2)]
    assert len(set(collect_sorted_values(facts.read(), "trip_key"))) == 40
    assert_file_layout(facts)


def redeliver_january(lake, zones, **overrides):
    delivery = {
        "landing_year": 2024,
        "landing_month": 1,
        "delivered_at": datetime(2024, 3, 1),
    }
    rows = [trip(f"{JANUARY}-{day:02d}", **delivery, **overrides) for day in DAYS]
    reissued_df = lake.spark.read.parquet(
        write_parquet(f"{lake.root}/reissued.parquet", rows, REISSUE_TYPES)
    )
    apply_deliveries(
        lake,
        reissued_df,
        zones,
        evaluate_deliveries(reissued_df, MONTHS),
        refresh_gold=False,
    )


def test_reissued_month_is_written_to_silver_with_one_shuffle(
    lake, landing, zones, moves
):
    load_usable_months(lake, landing, zones, MONTHS).raise_if_failed()

    redeliver_january(lake, zones, tip_amount=3.0)

    assert moves[lake.silver.path] == [(1, 1)] * 2
    assert (
        collect_sorted_values(lake.silver.read(), "pickup_month", "tip_amount")
        == [(1, 3.0)] * 20 + [(2, 1.0)] * 20
    )


def test_version_needs_one_shuffle_to_build_and_none_to_restore(
    lake, landing, zones, moves
):
    load_usable_months(lake, landing, zones, MONTHS).raise_if_failed()
    original_files = list_data_files(lake.silver.path)
    redeliver_january(lake, zones, trip_distance=0.0)

    assert roll_back(lake, MONTHS) == [JANUARY]

    assert moves[lake.silver.path] == [(1, 1)] * 2
    assert list_data_files(lake.silver.path) == original_files


def test_full_run_shuffles_full_trip_rows_once(lake, landing, zones, moves):
    run = FullRun(lake, landing, zones, MONTHS)

    run.execute()

    assert (moves[lake.bronze.path], moves[lake.silver.path]) == ([(0, 0)], [(1, 1)])
    assert (
        collect_sorted_values(
            summarize_run(run), "bronze_rows", "silver_rows", "daily_rows"
        )
        == [(24, 20, 20)] * 2
    )


def test_resumed_run_shuffles_remaining_months_once(
    lake, landing, zones, moves, monkeypatch
):
    run = FullRun(lake, landing, zones, MONTHS, months_per_step=1)
    original_step = FullRun._step

    def interrupt_before_february(self, name, stage, months):
        if (name, months) == ("silver", [FEBRUARY]):
            raise KeyboardInterrupt
        return original_step(self, name, stage, months)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(FullRun, "_step", interrupt_before_february)
        run.load()
    FullRun(lake, landing, zones, MONTHS, run.run_id).load()

    assert (moves[lake.bronze.path], moves[lake.silver.path]) == (
        [(0, 0)] * 2,
        [(1, 1)] * 2,
    )
    assert collect_sorted_values(lake.silver.read(), "batch_id") == [run.run_id] * 40


def create_landing_table(spark, folder, row_batches):
    for index, rows in enumerate(row_batches):
        write_parquet(folder / f"part-{index}.parquet", rows, LANDING_TYPES)
    return open_landing(spark, str(folder))


@pytest.fixture
def table_of_files(spark, tmp_path):
    """Return a landing table of three-row files, with a mixed-month file, a duplicate and an out-of-month trip."""
    rows = [trip(f"{month}-{day:02d}") for month in MONTHS for day in DAYS]
    rows += [rows[-1], trip("2024-03-01", landing_month=2)]
    return create_landing_table(
        spark,
        tmp_path / "landed 100% é",
        [rows[start : start + 3] for start in range(0, len(rows), 3)],
    )


def test_landing_table_and_reissues_load_to_bronze_without_shuffle(
    lake, table_of_files, zones, moves
):
    report = load_usable_months(lake, table_of_files, zones, [*MONTHS, Month(2024, 3)])
    assert (report.good_months, lake.bronze.row_counts()) == (
        list(MONTHS),
        {JANUARY: 20, FEBRUARY: 21},
    )

    redeliver_january(lake, zones, tip_amount=3.0)

    assert moves[lake.bronze.path] == [(0, 0)] * 2
    assert (
        collect_sorted_values(lake.bronze.read(), "pickup_month", "tip_amount")
        == [(1, 3.0)] * 20 + [(2, 0.0)] * 21
    )
    assert 1 < lake.bronze.stored_months()[FEBRUARY].file_count <= 4


def test_files_spanning_many_months_are_shuffled_to_avoid_repeated_scans(
    lake, tmp_path, moves
):
    months = [Month(2024, number) for number in range(1, 13)]
    mixed_landing = create_landing_table(
        lake.spark, tmp_path / "mixed", [[trip(f"{month}-01") for month in months]] * 2
    )

    load_bronze(lake, mixed_landing, months).raise_if_failed()

    assert (moves[lake.bronze.path], lake.bronze.row_counts()) == (
        [(1, 0)],
        dict.fromkeys(months, 2),
    )


def get_compression_codecs(*folders):
    footers = [
        pq.read_metadata(f"{folder}/{file}")
        for folder in folders
        for file in list_data_files(folder)
    ]
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


def test_retained_versions_use_zstd_unless_session_sets_codec(lake, landing, zones):
    load_usable_months(lake, landing, zones, MONTHS).raise_if_failed()
    with settings(lake.spark, {"spark.sql.parquet.compression.codec": "snappy"}):
        redeliver_january(lake, zones, trip_distance=0.0)

    assert roll_back(lake, MONTHS) == [JANUARY]

    assert get_compression_codecs(lake.bronze.path, lake.silver.path) == {"ZSTD"}
    assert get_compression_codecs(lake.bronze.history) == {"SNAPPY"}
    assert (
        collect_sorted_values(
            lake.bronze.read_versions(lake.bronze.versions([JANUARY])), "version"
        )
        == [1] * 24 + [2] * 20
    )


@pytest.fixture
def shuffled(monkeypatch):
    """Record the DataFrames passed to `MonthlyTable.place` for repartitioning, keyed by table path."""
    dfs_by_path = defaultdict(list)
    original_place = MonthlyTable.place

    def place_spy(table, df, sizes):
        dfs_by_path[table.path].append(df)
        return original_place(table, df, sizes)

    monkeypatch.setattr(MonthlyTable, "place", place_spy)
    return dfs_by_path


def test_full_run_stores_full_source_paths_without_shuffling_common_prefix(
    lake, table_of_files, zones, shuffled
):
    FullRun(lake, table_of_files, zones, MONTHS).execute()

    [trips_df] = shuffled[lake.silver.path]
    assert set(collect_sorted_values(trips_df, "source_file")) == {
        f"{index}.parquet" for index in range(14)
    }
    bronze_lineage = set(
        collect_sorted_values(lake.bronze.read(), "tpep_pickup_datetime", "source_file")
    )
    assert collect_sorted_values(
        lake.silver.read(), "pickup_datetime", "source_file"
    ) == sorted(bronze_lineage)


@pytest.mark.parametrize(
    "texts", [[None, None], [None, "a"], ["", "a"], ["a", "ab"], ["é/🚕/à", "é/🚕/á"]]
)
def test_shuffle_preserves_lineage_values(lake, zones, tmp_path, texts):
    rows = [
        trip(vendor_id=index, source_file=text, batch_id=text)
        for index, text in enumerate(texts)
    ]
    column_types = RAW_TYPES | LINEAGE_TYPES | {"ingestion_timestamp": "timestamp_ntz"}
    conformed_df = conform(
        lake.spark.read.parquet(write_parquet(tmp_path / "rows", rows, column_types)),
        *LINEAGE_TYPES,
    )

    write_silver(lake, conformed_df, prepare_zone_lookup(zones), {JANUARY: 2}, notes={})

    assert collect_sorted_values(lake.silver.read(), "source_file", "batch_id") == [
        (text, text) for text in texts
    ]


def test_resumed_run_stores_batch_id_without_shuffling_it(
    lake, table_of_files, zones, moves, shuffled
):
    initial_run = FullRun(lake, table_of_files, zones, [JANUARY])
    initial_run.load()

    FullRun(lake, table_of_files, zones, MONTHS, initial_run.run_id).load()

    assert moves[lake.bronze.path] == [(0, 0)] * 2
    assert [
        set(collect_sorted_values(trips_df, "batch_id"))
        for trips_df in shuffled[lake.silver.path]
    ] == [{""}] * 2
    assert (
        collect_sorted_values(lake.silver.read(), "batch_id")
        == [initial_run.run_id] * 40
    )
