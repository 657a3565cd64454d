"""Test replacing, appending to and rewriting monthly partitions, including crash recovery."""

import dataclasses
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from farelake.maintenance.compaction import compact
from farelake.months import Month
from farelake.schema import PICKUP_MONTH_TYPES
from farelake.sources.files import Files
from farelake.sources.monthly_table import (
    METADATA_FILE,
    ROW_POSITION,
    FileLayout,
    MonthlyTable,
)
from farelake.sources.versioned_table import VersionedTable
from tests.support import list_data_files, collect_sorted_values, write_parquet

JANUARY = Month(2024, 1)
FEBRUARY = Month(2024, 2)
MARCH = Month(2024, 3)


@pytest.fixture(params=[MonthlyTable, VersionedTable])
def table(request, spark, tmp_path):
    return request.param(
        spark,
        str(tmp_path / "numbers"),
        {"id": "bigint"} | PICKUP_MONTH_TYPES,
        key=["id"],
    )


@pytest.fixture
def versioned(spark, tmp_path):
    table = VersionedTable(
        spark,
        str(tmp_path / "numbers"),
        {"id": "bigint"} | PICKUP_MONTH_TYPES,
        key=["id"],
    )
    table.replace(
        numbers(spark, JANUARY, 0, 1).union(numbers(spark, FEBRUARY, 1, 2)),
        {JANUARY: 1, FEBRUARY: 1},
    )
    return table


def numbers(spark, month, start, end):
    return spark.range(start, end).selectExpr(
        "id", f"{month.year} AS pickup_year", f"{month.month} AS pickup_month"
    )


def file_counts(table):
    return {
        month: partition.file_count
        for month, partition in table.stored_months().items()
    }


def test_unwritten_table_is_empty(table):
    assert (table.stored_months(), table.read().collect(), table.read().columns) == (
        {},
        [],
        list(table.types),
    )


def test_replace_overwrites_only_target_months_and_keeps_empty_partitions(spark, table):
    all_months = (
        numbers(spark, JANUARY, 0, 2)
        .union(numbers(spark, FEBRUARY, 2, 4))
        .union(numbers(spark, MARCH, 4, 6))
    )
    table.replace(all_months, {JANUARY: 2, FEBRUARY: 2, MARCH: 2})
    march_files = list_data_files(table.month_path(MARCH))

    table.replace(
        numbers(spark, JANUARY, 7, 8).union(numbers(spark, MARCH, 8, 9)),
        {JANUARY: 1, FEBRUARY: 1},
    )

    assert collect_sorted_values(table.read(), "id") == [4, 5, 7]
    assert list(table.stored_months()) == [JANUARY, FEBRUARY, MARCH]
    assert list_data_files(table.month_path(MARCH)) == march_files


def test_failed_replace_leaves_partition_unchanged(spark, table):
    table.replace(numbers(spark, JANUARY, 0, 3), {JANUARY: 3})
    failing_df = numbers(spark, JANUARY, 0, 9).filter("assert_true(id < 8) IS NULL")

    with pytest.raises(PySparkException):
        table.replace(failing_df, {JANUARY: 9})

    assert collect_sorted_values(table.read(), "id") == [0, 1, 2]


@pytest.mark.parametrize(
    ("rows", "files"), [(0, 1), (600_000, 2), (100_000_001, 4), (10**9, 4)]
)
def test_default_layout_caps_partition_at_four_files(rows, files):
    assert FileLayout().files_for(rows) == files


def test_max_rows_per_file_overrides_file_count_limit(spark, table):
    table = dataclasses.replace(table, layout=FileLayout(max_rows_per_file=10))

    table.replace(numbers(spark, JANUARY, 0, 100), {JANUARY: 100})

    row_counts = collect_sorted_values(
        spark.read.parquet(table.path).groupBy("_metadata.file_path").count(), "count"
    )
    assert (sum(row_counts), max(row_counts)) == (100, 10)
    assert FileLayout(max_rows_per_file=25_000_000).files_for(10**9) == 40


def test_duplicate_rows_are_distributed_evenly_across_files(spark, table):
    table = dataclasses.replace(table, layout=FileLayout(min_rows_per_file=10))
    duplicates = numbers(spark, JANUARY, 0, 4_000).selectExpr(
        "0L AS id", *PICKUP_MONTH_TYPES, f"id AS {ROW_POSITION}"
    )

    table.replace(duplicates, {JANUARY: 4_000})

    stored_df = spark.read.parquet(table.path)
    assert stored_df.columns == list(table.types)
    assert (
        collect_sorted_values(stored_df.groupBy("_metadata.file_path").count(), "count")
        == [pytest.approx(1_000, rel=0.1)] * 4
    )


def test_append_ignores_uncommitted_files_from_killed_job(spark, table):
    orphan_file = "_temporary/0/task_202401010000_0001_m_000000/pickup_year=2024/pickup_month=1/part-0.parquet"
    write_parquet(f"{table.path}/{orphan_file}", [{"id": 99}], {"id": "bigint"})

    table.append(numbers(spark, JANUARY, 0, 2), {JANUARY: 2})

    assert collect_sorted_values(table.read(), "id") == [0, 1]


def test_compaction_preserves_all_columns_and_is_idempotent(spark, table):
    for i in range(5):
        table.append(numbers(spark, JANUARY, i, i + 1), {JANUARY: 1})
    table.append(
        numbers(spark, JANUARY, 5, 6).selectExpr("*", "'kept' AS note"), {JANUARY: 1}
    )
    table.append(numbers(spark, FEBRUARY, 6, 7), {FEBRUARY: 1})

    assert compact(table) == [JANUARY]
    compacted_files = list_data_files(table.path)
    assert compact(table) == []

    assert list_data_files(table.path) == compacted_files
    assert file_counts(table) == {JANUARY: 1, FEBRUARY: 1}
    assert collect_sorted_values(
        table.with_columns({"note": "string"}).read(), "note"
    ) == [None] * 6 + ["kept"]
    assert list(Path(table.staging, "rewrites").iterdir()) == []


def test_compaction_interrupted_mid_commit_is_recovered_exactly_once(
    spark, table, monkeypatch
):
    for i in range(5):
        table.append(numbers(spark, JANUARY, i, i + 1), {JANUARY: 1})
    table.files.write_json(
        f"{table.month_path(JANUARY)}/{METADATA_FILE}", {"version": 7}
    )
    original_replace = MonthlyTable._replace

    def truncate_partition_and_interrupt(self, df, row_counts):
        original_replace(self, df.filter("false"), row_counts)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(MonthlyTable, "_replace", truncate_partition_and_interrupt)
        compact(table)

    assert not table.is_settled()
    compact(table)
    assert collect_sorted_values(table.read(), "id") == [0, 1, 2, 3, 4]
    assert table.is_settled() and table.notes() == {JANUARY: {"version": 7}}

    table.append(numbers(spark, JANUARY, 5, 6), {JANUARY: 1})
    table.recover()
    assert collect_sorted_values(table.read(), "id") == [0, 1, 2, 3, 4, 5]


def fail_after_calls(patch, method, calls):
    """Patch a `Files` method to raise `KeyboardInterrupt` after `calls` calls, simulating a killed job."""
    original = getattr(Files, method)
    remaining_calls = iter(range(calls))

    def call_or_interrupt(*args):
        if next(remaining_calls, None) is None:
            raise KeyboardInterrupt
        return original(*args)

    patch.setattr(Files, method, call_or_interrupt)


def list_all_files(table):
    """Return relative paths of all table files, including those in hidden directories, except local checksums."""
    files = [
        path
        for path in Path(table.path).rglob("*")
        if path.is_file() and path.suffix != ".crc"
    ]
    return {str(path.relative_to(table.path)) for path in files}


@pytest.mark.parametrize(
    ("method", "calls", "ids"),
    [
        ("write_json", 0, [0, 1]),
        ("move", 0, [5, 6]),
        ("move", 1, [5, 6]),
        ("move", 3, [5, 6]),
    ],
)
def test_interrupted_write_is_atomic_and_leaves_no_orphan_files(
    spark, versioned, monkeypatch, method, calls, ids
):
    df = numbers(spark, JANUARY, 5, 6).union(numbers(spark, FEBRUARY, 6, 7))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        fail_after_calls(patch, method, calls)
        versioned.replace(df, {JANUARY: 1, FEBRUARY: 1})

    versioned.recover()

    assert collect_sorted_values(versioned.read(), "id") == ids
    assert versioned.is_settled() and list_all_files(versioned) == list_data_files(
        versioned.path
    )


def test_append_with_idempotency_key_applies_once_despite_interruption(
    spark, versioned, monkeypatch
):
    df = numbers(spark, JANUARY, 5, 6).union(numbers(spark, MARCH, 6, 7))
    row_counts = {JANUARY: 1, MARCH: 1}
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        fail_after_calls(patch, "move", 1)
        versioned.append(df, row_counts, once="first")

    for idempotency_key in ("first", "second", "second"):
        versioned.append(df, row_counts, once=idempotency_key)

    assert collect_sorted_values(versioned.read(), "id") == [0, 1, 5, 5, 6, 6]


def test_replaced_versions_stay_readable_and_can_be_restored(spark, versioned):
    original_files = list_data_files(versioned.path)
    versioned.replace(
        numbers(spark, JANUARY, 5, 6), {JANUARY: 1}, notes={JANUARY: {"version": 2}}
    )

    versioned.restore(versioned.versions([JANUARY])[:1])

    assert list_data_files(versioned.path) == original_files
    assert [
        (version.number, version.in_force) for version in versioned.versions([JANUARY])
    ] == [(1, True), (2, False)]
    assert collect_sorted_values(
        versioned.read_versions(versioned.versions([JANUARY])), "version", "id"
    ) == [(1, 0), (2, 5)]
