"""Conform landing files with schema drift (changed column names, order or types) to the silver schema."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.catalog import query
from farelake.functions.columns import alias_columns
from farelake.functions.convert import parse_text
from farelake.functions.exact import exact_sum, total_to_double
from farelake.months import DEFAULT_PERIOD, PICKUP_MONTH, Month, count_by_month
from farelake.plans.bronze import new_batch_id, build_load_outcomes, to_bronze
from farelake.plans.outcomes import (
    MonthOutcome,
    StageReport,
    isolate_failures,
    get_inventory_failures,
)
from farelake.plans.silver import conform_scans
from farelake.schema import LINEAGE_TYPES, PICKUP_MONTH_TYPES, TRIP_COLUMNS, TRIP_TYPES
from farelake.session import run_concurrently
from farelake.sources.lake import Lake
from farelake.sources.landing import Landing
from farelake.sources.monthly_table import MonthlyTable
from farelake.sources.trip_data import TripData

CONTROL_COLUMNS = (
    "passenger_count",
    "total_amount",
    "congestion_surcharge",
    "airport_fee",
)


def conformed_table(lake: Lake) -> MonthlyTable:
    return lake.table(
        "bronze/conformed_trips", TRIP_TYPES | LINEAGE_TYPES | PICKUP_MONTH_TYPES
    )


def load_conformed(
    lake: Lake, landing: Landing, months: Iterable[Month] = DEFAULT_PERIOD
) -> StageReport:
    """Load files with different schemas into one table of uncleaned records that, unlike bronze, has a single schema.

    A file missing required columns is skipped, and its outcome lists those columns.
    """
    table = conformed_table(lake)
    batch_id = new_batch_id()
    inventory = landing.inventory(months)

    def load_batch(batch: Sequence[Month]) -> list[MonthOutcome]:
        schema_groups = inventory.groups_of(batch)
        scans = run_concurrently(
            lake.spark,
            lambda group: (group, to_bronze(landing.read(group), batch_id)),
            schema_groups,
        )
        records, valid_months, skipped_outcomes = conform_scans(scans)
        if not valid_months:
            return skipped_outcomes
        row_counts = count_by_month(records)
        table.replace(records, row_counts)
        return skipped_outcomes + build_load_outcomes(table, valid_months, row_counts)

    outcomes = get_inventory_failures(inventory) + isolate_failures(
        inventory.readable, load_batch
    )
    return StageReport("conform", outcomes, {"batch_id": batch_id})


def compute_control_totals(lake: Lake) -> DataFrame:
    """Compute monthly control totals for the conformed table. A sum is null if the month's file lacked the column."""
    totals = {f"sum_{name}": exact_sum(name) for name in CONTROL_COLUMNS}
    monthly_totals = (
        conformed_table(lake)
        .read()
        .groupBy(*PICKUP_MONTH)
        .agg(*alias_columns(row_count="count(*)", **totals))
    )
    return monthly_totals.withColumns(
        {name: F.expr(total_to_double(name)) for name in totals}
    )


def conform_cells(file_schemas: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Conform rows stored as string arrays in their source file's column order.

    Column positions are resolved once per file. Rows from files missing a required column are dropped.
    """
    column_positions = (
        file_schemas.selectExpr(
            "file_id",
            "transform(file_columns, entry -> lower(entry.column_name)) AS names",
        )
        .selectExpr(
            "file_id",
            *(
                f"int(array_position(names, '{column.raw_name}')) AS {column.name}_at"
                for column in TRIP_COLUMNS
            ),
        )
        .filter(
            " AND ".join(
                f"{column.name}_at > 0" for column in TRIP_COLUMNS if column.required
            )
        )
    )
    return (
        raw_df.join(column_positions, "file_id")
        .selectExpr(
            "row_id", *(f"get(cells, {name}_at - 1) AS {name}" for name in TRIP_TYPES)
        )
        .selectExpr(
            "row_id",
            *(
                f"{parse_text(name, sql_type)} AS {name}"
                for name, sql_type in TRIP_TYPES.items()
            ),
        )
    )


@query
def conform_drifted_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform rows from files with schema drift to the silver schema; values that cannot be parsed become null."""
    data = TripData(spark, data_dir)
    return conform_cells(data.table("drifted_files"), data.table("drifted_rows"))
