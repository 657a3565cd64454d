"""Small-file compaction for monthly partitions fragmented by frequent small writes."""

from pyspark.sql import DataFrame

from farelake.maintenance.totals import compute_silver_totals
from farelake.months import PICKUP_MONTH, Month
from farelake.session import local_frame, separate_union_partitions
from farelake.sources.monthly_table import MonthlyTable


def compact(table: MonthlyTable, max_extra_files: int = 0) -> list[Month]:
    """Rewrite each month that has more files than the table's layout and `max_extra_files` allow; return those months.

    The data is unchanged. An interrupted run loses nothing: the next job on the table completes the rewrite.
    """
    table.recover()
    file_counts = {
        month: folder.file_count - max_extra_files
        for month, folder in table.stored_months().items()
    }
    candidate_months = [
        month
        for month, count in file_counts.items()
        if count > table.layout.files_per_month
    ]
    if not candidate_months:
        return []
    row_counts = dict.fromkeys(candidate_months, 0) | table.row_counts(candidate_months)
    # A task that slightly exceeds the per-file row limit writes two files.
    files_per_task = 2 if table.layout.max_rows_per_file else 1
    fragmented = {
        month: count
        for month, count in row_counts.items()
        if file_counts[month] > files_per_task * table.layout.files_for(count)
    }
    existing_df = table.read_for_rewrite(fragmented)
    if table.worth_gathering(fragmented) and not table.layout.max_rows_per_file:
        with separate_union_partitions(table.spark):
            table.rewrite(
                table.gather(existing_df, fragmented), fragmented, in_place=True
            )
    else:
        table.rewrite(existing_df, fragmented)
    return list(fragmented)


def compact_and_report(silver: MonthlyTable) -> DataFrame:
    """Compact silver and return the before and after file counts and control totals of each month with trips."""
    silver.recover()
    before = silver.stored_months()
    compact(silver)
    after = silver.stored_months()
    file_counts_df = local_frame(
        silver.spark,
        [
            (*month, before[month].file_count, after[month].file_count)
            for month in before
        ],
        "pickup_year int, pickup_month int, files_before bigint, files_after bigint",
    )
    return file_counts_df.join(compute_silver_totals(silver.read()), list(PICKUP_MONTH))
