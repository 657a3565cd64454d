"""Helpers for building test data and comparing results."""

import math
import re
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from farelake.catalog import SHARED_VIEWS, load_reference_sql
from farelake.schema import RAW_TYPES, TRIP_COLUMNS
from farelake.session import settings
from farelake.sources.trip_data import SOURCE_TYPES

ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    SOURCE_TYPES["drifted_files"]["file_columns"]: pa.list_(
        pa.struct({"column_name": pa.string(), "column_type": pa.string()})
    ),
}
RAW_NAMES = {column.name: column.raw_name for column in TRIP_COLUMNS}

# Names of the fixtures that provide a directory of source tables.
DATA_DIRS = ("sample_dir", "awkward_dir", "empty_dir")

# Simulate large joins on a few thousand rows: disable auto-broadcast and make AQE split skewed partitions.
LARGE_JOIN_SETTINGS = {
    "spark.sql.shuffle.partitions": 16,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1024,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 1024,
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
}

ZONES = [
    {"locationid": 1, "borough": "North", "zone": "Harbour", "service_zone": "Core"},
    {"locationid": 2, "borough": "South", "zone": "Runway", "service_zone": "Airfield"},
]


def trip(pickup="2024-01-10 08:00:00", seconds=600, **overrides):
    """Build a valid raw trip record. `overrides` replace values by silver column name or add extra columns."""
    start = datetime.fromisoformat(pickup) if isinstance(pickup, str) else pickup
    record = {
        **dict.fromkeys(RAW_NAMES, 0.0),
        "vendor_id": 1,
        "pickup_datetime": start,
        "dropoff_datetime": start + timedelta(seconds=seconds),
        "passenger_count": 1.0,
        "trip_distance": 2.0,
        "rate_code_id": 1,
        "store_and_forward_flag": "N",
        "pickup_location_id": 1,
        "dropoff_location_id": 2,
        "payment_type": 1,
        "fare_amount": 10.0,
        "total_amount": 12.0,
        "landing_year": start.year,
        "landing_month": start.month,
        **overrides,
    }
    return {RAW_NAMES.get(name, name): value for name, value in record.items()}


def write_parquet(path, rows, column_types):
    """Write dict rows to a single Parquet file with the schema given by `column_types`."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    schema = pa.schema(
        {name: ARROW_TYPES[sql_type] for name, sql_type in column_types.items()}
    )
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)
    return str(path)


def write_tables(data_dir, **tables):
    """Write all source tables to `data_dir`. Omitted tables are written with no rows."""
    for name, column_types in SOURCE_TYPES.items():
        write_parquet(
            Path(data_dir) / f"{name}.parquet", tables.get(name, []), column_types
        )
    return str(data_dir)


def write_landing_file(landing_dir, month, rows, column_types=RAW_TYPES):
    """Write the landing file for a yyyy-MM month partition. Names in `column_types` may use any letter case."""
    year, month_number = month.split("-")
    renamed_rows = [
        {name: row.get(name.lower()) for name in column_types} for row in rows
    ]
    return write_parquet(
        Path(landing_dir)
        / f"year={year}"
        / f"month={month_number}"
        / f"trips_{month}.parquet",
        renamed_rows,
        column_types,
    )


def list_data_files(directory):
    """Return the relative paths of Parquet files in a directory, excluding hidden paths that readers ignore."""
    directory = directory.removeprefix("file:")
    return {
        str(file.relative_to(directory))
        for file in Path(directory).rglob("*.parquet")
        if not any(part[0] in "_." for part in file.relative_to(directory).parts)
    }


def run_duckdb(data_dir, sql):
    """Run SQL against the source tables in DuckDB and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SOURCE_TYPES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def query_views(data_dir, sql):
    """Run SQL against the shared views and return the rows as dicts."""
    return run_duckdb(data_dir, SHARED_VIEWS.read_text() + sql).to_pylist()


def collect_rows(df, *columns):
    """Collect rows as dicts, with timezone-naive UTC timestamps regardless of the local timezone."""
    table = (df.selectExpr(*columns) if columns else df).toArrow()
    fields = [
        (
            field.with_type(pa.timestamp("us"))
            if pa.types.is_timestamp(field.type)
            else field
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(fields)).to_pylist()


def collect_sorted_values(df, *columns):
    """Collect values for one column, or tuples for multiple columns, sorted with nulls first."""
    rows = sorted(
        (tuple(row.values()) for row in collect_rows(df, *columns)),
        key=lambda row: list(map(_sort_key, row)),
    )
    return [row[0] for row in rows] if len(columns) == 1 else rows


def assert_same_rows(actual, expected):
    """Assert that two lists of dict rows match within floating-point tolerance, ignoring row order."""
    assert len(actual) == len(expected)
    if not expected:
        return
    columns = sorted(
        expected[0],
        key=lambda name: any(isinstance(row[name], float) for row in expected),
    )

    def row_sort_key(row):
        return [_sort_key(row[name]) for name in columns]

    for left, right in zip(
        sorted(actual, key=row_sort_key), sorted(expected, key=row_sort_key)
    ):
        mismatches = {
            name: (left[name], right[name])
            for name in columns
            if not _is_close(left[name], right[name])
        }
        assert not mismatches, f"{mismatches} in {right}"


def assert_matches_sql(actual_df, query_name, data_dir, extra_columns=()):
    """Assert that `actual_df` matches the query's reference SQL, apart from `extra_columns`, which the SQL omits."""
    expected = run_duckdb(data_dir, load_reference_sql(query_name))
    assert sorted(actual_df.columns) == sorted([*expected.column_names, *extra_columns])
    assert_same_rows(collect_rows(actual_df), expected.to_pylist())


def physical_plan(df):
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def get_skew_join_keys(df):
    """Execute the DataFrame under `LARGE_JOIN_SETTINGS` and return the first left join key of each skew join."""
    with settings(df.sparkSession, LARGE_JOIN_SETTINGS):
        return re.findall(r"Join\(skew=true\) \[(\w+)", physical_plan(df.select("*")))


def capture_skew_join_keys(monkeypatch, module):
    """Patch `module.materialize` and return a list that accumulates the `get_skew_join_keys` result for each call."""
    keys, materialize = [], module.materialize

    def materialize_spy(df):
        keys.extend(get_skew_join_keys(df))
        with settings(df.sparkSession, LARGE_JOIN_SETTINGS):
            return materialize(df)

    monkeypatch.setattr(module, "materialize", materialize_spy)
    return keys


def _sort_key(value):
    if value is None:
        return (0, 0)
    return (2, 0) if value != value else (1, value)


def _is_close(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return type(left) is type(right) and left == right
