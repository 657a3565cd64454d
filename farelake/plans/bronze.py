"""Bronze ingestion: store raw landing columns unchanged, with lineage metadata, partitioned by pickup month."""

import uuid
from collections.abc import Collection, Iterable, Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.catalog import query
from farelake.months import (
    DEFAULT_PERIOD,
    LANDING_MONTH,
    PICKUP_MONTH,
    Month,
    is_in_month,
    month_serial,
)
from farelake.operators.conform import build_conversion_exprs
from farelake.plans.outcomes import (
    NO_DATA,
    MonthOutcome,
    StageReport,
    Status,
    isolate_failures,
    get_inventory_failures,
)
from farelake.session import run_concurrently, separate_union_partitions
from farelake.sources.lake import Lake
from farelake.sources.landing import Landing, LandingFolder, LandingTable
from farelake.sources.monthly_table import MonthlyTable, MonthSizes
from farelake.sources.trip_data import TripData

# Partition metadata key for the delivery time of the month's reissued file, in microseconds since the Unix epoch.
DELIVERY_TIME_COLUMN = "delivered_at_micros"

# Approximate Parquet size of a raw trip row. Only used to decide whether a month needs more than one file.
BYTES_PER_LANDED_ROW = 20


def new_batch_id() -> str:
    return str(uuid.uuid4())


def with_batch_metadata(df: DataFrame, batch_id: str) -> DataFrame:
    """Add the ingestion_timestamp and batch_id lineage columns to rows that already have source_file."""
    return df.withColumns(
        {"ingestion_timestamp": F.current_timestamp(), "batch_id": F.lit(batch_id)}
    )


def picked_up_in_landing_month(raw_df: DataFrame) -> str:
    """Return a SQL predicate matching rows picked up in their landing month, regardless of the pickup column's type."""
    return is_in_month(
        build_conversion_exprs(raw_df.schema)["pickup_datetime"], LANDING_MONTH
    )


def to_bronze(raw_df: DataFrame, batch_id: str) -> DataFrame:
    """Filter to rows picked up in their landing month and add the ingestion timestamp and batch ID."""
    in_month_df = raw_df.filter(picked_up_in_landing_month(raw_df)).drop(*PICKUP_MONTH)
    return with_batch_metadata(in_month_df, batch_id).withColumnsRenamed(
        dict(zip(LANDING_MONTH, PICKUP_MONTH))
    )


def build_load_outcomes(
    table: MonthlyTable, months: Iterable[Month], row_counts: Mapping[Month, int]
) -> list[MonthOutcome]:
    """Report the months in `row_counts` as loaded and the remaining `months` as failed with status EMPTY."""
    return [
        (
            MonthOutcome(
                month,
                facts={
                    "rows": row_counts[month],
                    "output_path": table.month_path(month),
                },
            )
            if month in row_counts
            else MonthOutcome(
                month,
                Status.EMPTY,
                "no row was picked up inside the month",
                {"rows": 0},
            )
        )
        for month in months
    ]


def get_superseded_months(lake: Lake, months: Collection[Month]) -> set[Month]:
    """Return the months whose landing file has been superseded by a reissued file or a restored version."""
    reissued_months = {
        month
        for month, metadata in lake.bronze.notes().items()
        if DELIVERY_TIME_COLUMN in metadata and month in months
    }
    latest_versions = {
        version.month: version
        for version in lake.bronze.versions(lake.bronze.stored_months().keys() & months)
    }
    return reissued_months | {
        month for month, version in latest_versions.items() if not version.in_force
    }


def build_next_version_metadata(
    lake: Lake, months: Collection[Month], deliveries: Mapping[Month, int]
) -> dict[Month, dict]:
    """Build the metadata for each month's next version. An initial load from the landing zone needs none."""
    metadata = {
        version.month: {"version": version.number + 1}
        for version in lake.bronze.versions(months)
    }
    return metadata | {
        month: {**metadata.get(month, {}), DELIVERY_TIME_COLUMN: delivered_at}
        for month, delivered_at in deliveries.items()
    }


def load_bronze(
    lake: Lake,
    landing: Landing,
    months: Iterable[Month] = DEFAULT_PERIOD,
    batch_id: str | None = None,
    *,
    overrule: Collection[Month] = (),
    deliveries: Mapping[Month, int] | None = None,
) -> StageReport:
    """Overwrite the bronze partitions for `months` from `landing`, with one scan and write per distinct file schema.

    A month that is missing, unreadable or has no in-month pickups fails and keeps its existing data. A month superseded
    by a reissue or rollback is left unchanged and reported as superseded, unless it is listed in `overrule`. When
    loading reissued files, `deliveries` provides their delivery times.
    """
    months, batch_id, deliveries = (
        list(months),
        batch_id or new_batch_id(),
        deliveries or {},
    )
    lake.bronze.recover()
    superseded_months = get_superseded_months(lake, months) - {*overrule, *deliveries}
    metadata = build_next_version_metadata(lake, months, deliveries)

    def load_group(group: Sequence[Month]) -> list[MonthOutcome]:
        sizes = dict.fromkeys(
            group, landing.stored_bytes(group) // len(group) // BYTES_PER_LANDED_ROW
        )
        bronze_df, is_coalesced = _coalesce_by_month_if_cheaper(
            lake.bronze, landing, to_bronze(landing.read(group), batch_id), sizes
        )
        loaded_months = lake.bronze.replace(
            bronze_df, sizes, notes=metadata, store_empty=False, in_place=is_coalesced
        )
        return build_load_outcomes(
            lake.bronze, group, lake.bronze.row_counts(loaded_months)
        )

    inventory = landing.inventory(
        month for month in months if month not in superseded_months
    )
    with separate_union_partitions(lake.spark):
        outcomes = run_concurrently(
            lake.spark,
            lambda group: isolate_failures(group, load_group),
            inventory.groups,
        )
    if superseded_months:
        skipped_outcomes = build_load_outcomes(
            lake.bronze, superseded_months, lake.bronze.row_counts(superseded_months)
        )
        outcomes.append(
            [
                MonthOutcome(outcome.month, facts={**outcome.facts, "superseded": True})
                for outcome in skipped_outcomes
            ]
        )
    return StageReport(
        "bronze",
        [*get_inventory_failures(inventory), *chain(*outcomes)],
        {"batch_id": batch_id},
    )


@query
def bronze_ingestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed trips into a new bronze table and return the stored rows."""
    lake = Lake.scratch(spark)
    load_bronze(lake, TripData(spark, data_dir).landing()).raise_if_failed(
        tolerate=NO_DATA
    )
    return lake.bronze.read()


def _coalesce_by_month_if_cheaper(
    bronze: MonthlyTable, landing: Landing, df: DataFrame, sizes: MonthSizes
) -> tuple[DataFrame, bool]:
    """Return the DataFrame and whether it was coalesced so that each month is read by the tasks that write it."""
    if bronze.layout.max_rows_per_file or not bronze.worth_gathering(sizes):
        return df, False
    if isinstance(landing, LandingFolder):
        return bronze.gather(df, sizes), True
    if isinstance(landing, LandingTable) and (
        files_by_month := landing.files_by_month(list(sizes))
    ):
        row_counts = {
            month: sum(files.values()) for month, files in files_by_month.items()
        }
        return (
            bronze.gather(
                df,
                row_counts,
                {
                    month: _month_file_filter(month, files)
                    for month, files in files_by_month.items()
                },
            ),
            True,
        )
    return df, False


def _month_file_filter(month: Month, files: Iterable[str]) -> Column:
    # Codegen inlines numeric literals but not arrays, so using an array lets all months reuse the same generated code.
    in_month = F.expr(
        f"array_contains(array({month.serial}L), {month_serial(PICKUP_MONTH)})"
    )
    return in_month & F.col("source_file").isin(*files)
