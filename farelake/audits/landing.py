"""Landing zone audits: monthly row counts, raw column profiles and schema drift."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.catalog import query
from farelake.functions.columns import (
    matching_labels,
    alias_columns,
    explode_records,
    text,
)
from farelake.functions.convert import finite_or_null
from farelake.functions.exact import exact_sum, total_to_double
from farelake.months import (
    DEFAULT_PERIOD,
    LANDING_MONTH,
    Period,
    is_in_month,
    in_months,
)
from farelake.schema import RAW_TYPES
from farelake.session import local_frame, month_frame
from farelake.sources.trip_data import TripData


def audit_landing_months(
    records: DataFrame, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Count null-pickup, out-of-month and in-month rows for each expected or landed month, and assign a status."""
    in_month = is_in_month("pickup_datetime", LANDING_MONTH)
    counts = {
        "landed_rows": "count(*)",
        "null_pickup_rows": "count_if(pickup_datetime IS NULL)",
        "stray_rows": f"count_if(NOT {in_month})",
        "in_month_rows": f"count_if({in_month})",
    }
    status = f"""CASE WHEN NOT {in_months(period, LANDING_MONTH)} THEN 'UNEXPECTED'
                      WHEN landed_rows = 0 THEN 'MISSING'
                      WHEN in_month_rows = 0 THEN 'EMPTY'
                      ELSE 'OK' END"""
    return (
        records.groupBy(*LANDING_MONTH)
        .agg(*alias_columns(**counts))
        .join(
            month_frame(records.sparkSession, period, LANDING_MONTH),
            list(LANDING_MONTH),
            "full",
        )
        .fillna(0, list(counts))
        .withColumn("status", F.expr(status))
    )


def profile_columns(raw_records: DataFrame) -> DataFrame:
    """Compute null and exact distinct counts per landing month and raw column, plus min, max and mean if numeric.

    All statistics are derived from value counts, so most columns reduce to a few rows before the shuffle.
    """

    def build_cell_fields(position: int, name: str, sql_type: str) -> dict[str, str]:
        bigint_exprs = {
            "bigint": name,
            "timestamp_ntz": f"unix_micros(CAST({name} AS timestamp))",
        }
        return {
            "position": str(position),
            "whole": bigint_exprs.get(sql_type, "bigint(NULL)"),
            "real": finite_or_null(name) if sql_type == "double" else "double(NULL)",
            "word": name if sql_type == "string" else "string(NULL)",
        }

    cells = explode_records(
        build_cell_fields(position, *column)
        for position, column in enumerate(RAW_TYPES.items())
    )
    bigint_positions = ", ".join(
        str(i) for i, sql_type in enumerate(RAW_TYPES.values()) if sql_type == "bigint"
    )
    value_counts = (
        raw_records.select(*LANDING_MONTH, cells)
        .groupBy(*LANDING_MONTH, "position", "whole", "real", "word")
        .agg(F.count("*").alias("copies"))
        .selectExpr(
            "*",
            f"IF(position IN ({bigint_positions}), double(whole), real) AS number",
            "whole IS NULL AND real IS NULL AND word IS NULL AS is_null",
        )
    )
    metrics = alias_columns(
        row_count="sum(copies)",
        null_count="sum(IF(is_null, copies, 0))",
        distinct_count="count_if(NOT is_null)",
        min_value="min(number)",
        max_value="max(number)",
        total=exact_sum("number", weight="copies"),
    )
    return (
        value_counts.groupBy(*LANDING_MONTH, "position")
        .agg(*metrics)
        .selectExpr(
            *LANDING_MONTH,
            f"array({', '.join(map(text, RAW_TYPES))})[position] AS column_name",
            "row_count",
            "null_count",
            "distinct_count",
            "min_value",
            "max_value",
            f"{total_to_double('total')} / nullif(row_count - null_count, 0) AS mean_value",
        )
    )


def detect_schema_changes(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Diff each readable file's schema against the previous one and count the non-null cells each change affects.

    `files` describes at most one file per month; `rows` holds their cell values as strings.
    """
    sorted_files = sorted(
        files.filter("file_columns IS NOT NULL")
        .select(*LANDING_MONTH, "file_id")
        .collect()
    )
    comparison_files = local_frame(
        files.sparkSession,
        [
            (current.landing_year, current.landing_month, file.file_id, file is current)
            for previous, current in pairwise(sorted_files)
            for file in (previous, current)
        ],
        "landing_year int, landing_month int, file_id bigint, is_later boolean",
    )
    non_null_counts = (
        rows.select("file_id", F.posexplode("cells").alias("position", "cell"))
        .groupBy("file_id", "position")
        .agg(F.count("cell").alias("cells"))
    )
    # Position is the first struct field, so min() picks the first occurrence of a duplicate column name.
    column = "struct(position, entry.column_name AS spelling, entry.column_type AS type, coalesce(cells, 0) AS cells)"
    changes = matching_labels(
        {
            "ADDED": "old IS NULL",
            "REMOVED": "new IS NULL",
            "RETYPED": "old IS NOT NULL AND new IS NOT NULL AND NOT (old.type <=> new.type)",
            "RESPELLED": "old.spelling != new.spelling",
        }
    )
    return (
        files.select("file_id", F.posexplode("file_columns").alias("position", "entry"))
        .filter("entry.column_name IS NOT NULL")
        .join(non_null_counts, ["file_id", "position"], "left")
        .join(comparison_files, "file_id")
        .groupBy(*LANDING_MONTH, F.lower("entry.column_name").alias("column_name"))
        .agg(
            *alias_columns(
                old=f"min(IF(is_later, NULL, {column}))",
                new=f"min(IF(is_later, {column}, NULL))",
            )
        )
        .selectExpr("*", f"explode({changes}) AS change")
        .selectExpr(
            *LANDING_MONTH,
            "column_name",
            "change",
            "IF(change = 'RESPELLED', old.spelling, old.type) AS old_value",
            "IF(change = 'RESPELLED', new.spelling, new.type) AS new_value",
            "coalesce(new.cells, old.cells) AS filled_cells",
        )
    )


@query
def bronze_month_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the status of every expected or landed month, with the number of rows bronze keeps and drops."""
    return audit_landing_months(TripData(spark, data_dir).records())


@query
def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column of each landed month, before any cleaning."""
    return profile_columns(TripData(spark, data_dir).table_in_utc("landing_trips"))


@query
def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List column additions, removals, type changes and name case changes between consecutive monthly files."""
    data = TripData(spark, data_dir)
    return detect_schema_changes(
        data.table("drifted_files"), data.table("drifted_rows")
    )
