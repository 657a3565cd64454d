"""Idempotent inserts and upserts by table key, so that micro-batches can be replayed safely."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.maintenance.compaction import compact
from farelake.months import count_by_month, month_of
from farelake.operators.joins import join_null_safe, prefilter_by_keys
from farelake.sources.monthly_table import MonthlyTable
from farelake.streaming.runner import cached
from farelake.streaming.spans import TimeSpan

# Each micro-batch adds files to the partitions it writes. A partition is compacted once it has this many excess files.
SPARE_FILES = 200


def compact_if_needed(table: MonthlyTable) -> None:
    compact(table, SPARE_FILES)


def conform_to_table(
    table: MonthlyTable, rows: DataFrame, timestamp_col: str
) -> DataFrame:
    """Select the table's columns from `rows`, deriving the partition columns from `timestamp_col`."""
    return rows.withColumns(
        dict(zip(table.month_columns, map(F.expr, month_of(timestamp_col))))
    ).selectExpr(*table.types)


def insert_new(
    table: MonthlyTable, rows: DataFrame, timestamp_col: str, span: TimeSpan
) -> None:
    """Append the rows whose keys are not already in the table.

    Keys must be unique within `rows`, and `span` must cover their `timestamp_col` values. The table itself serves as
    the deduplication state, so no watermark is needed to bound state and late rows are never dropped.
    """
    table.recover()
    existing_df = prefilter_by_keys(
        span.read(table, timestamp_col), rows, table.key, span.rows
    )
    table.append(
        join_null_safe(
            conform_to_table(table, rows, timestamp_col),
            existing_df,
            table.key,
            "left_anti",
        ),
        span.sizes,
    )
    compact_if_needed(table)


def upsert(
    table: MonthlyTable,
    rows: DataFrame,
    timestamp_col: str,
    obsolete: DataFrame | None = None,
) -> None:
    """Upsert `rows` by table key and delete existing rows whose keys are in `obsolete`.

    Only partitions with updates or deletes are rewritten; the rest are appended to. Appends run first, so a failure
    between the two steps never leaves a row deleted before its replacement is written.
    """
    table.recover()
    with cached(conform_to_table(table, rows, timestamp_col)) as incoming_df:
        incoming_counts = count_by_month(incoming_df, table.month_columns)
        changes_df = (
            incoming_df if obsolete is None else incoming_df.unionByName(obsolete)
        )
        rewrite_counts = {}
        if table.stored_months():
            affected_months = (
                incoming_counts
                if obsolete is None
                else count_by_month(changes_df, table.month_columns)
            )
            matched_df = join_null_safe(
                table.read(affected_months), changes_df, table.key, "left_semi"
            )
            rewrite_counts = table.row_counts(
                count_by_month(matched_df, table.month_columns)
            )
        unchanged_df = join_null_safe(
            table.read(rewrite_counts), changes_df, table.key, "left_anti"
        )
        table.append(
            incoming_df,
            {
                month: count
                for month, count in incoming_counts.items()
                if month not in rewrite_counts
            },
        )
        merged_counts = {
            month: count + incoming_counts.get(month, 0)
            for month, count in rewrite_counts.items()
        }
        table.rewrite(unchanged_df.unionByName(incoming_df), merged_counts)
    compact_if_needed(table)
