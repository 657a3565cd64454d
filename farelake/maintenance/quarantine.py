"""Quarantine for landing rows rejected before silver, stored unmodified with all their rejection reasons."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from farelake.catalog import query
from farelake.functions.columns import matching_labels
from farelake.months import (
    DEFAULT_PERIOD,
    LANDING_MONTH,
    Month,
    count_by_month,
    is_in_month,
)
from farelake.operators.cleaning import CLEANING_RULES
from farelake.operators.conform import conform
from farelake.schema import LANDING_TYPES, TRIP_KEY
from farelake.sources.lake import Lake
from farelake.sources.landing import Landing
from farelake.sources.monthly_table import MonthlyTable
from farelake.sources.trip_data import TripData

# A null timestamp has its own rejection reason, so rules that depend on that timestamp don't also fire.
REJECT_REASONS = {
    "no_pickup_time": "pickup_datetime IS NULL",
    "no_dropoff_time": f"NOT ({CLEANING_RULES['dropoff_present']})",
    "outside_month": f"NOT {is_in_month('pickup_datetime', LANDING_MONTH)}",
    "bad_distance": f"({CLEANING_RULES['distance_positive']}) IS NOT TRUE",
    "bad_fare": f"({CLEANING_RULES['fare_non_negative']}) IS NOT TRUE",
    "bad_total": f"({CLEANING_RULES['total_non_negative']}) IS NOT TRUE",
    "too_short": f"NOT ({CLEANING_RULES['duration_positive']})",
    "too_long": f"NOT ({CLEANING_RULES['duration_reasonable']})",
    "no_pickup_location": f"NOT ({CLEANING_RULES['pickup_location_present']})",
    "no_dropoff_location": f"NOT ({CLEANING_RULES['dropoff_location_present']})",
}


def quarantine_table(lake: Lake) -> MonthlyTable:
    column_types = LANDING_TYPES | {"source_file": "string", "reasons": "array<string>"}
    return lake.table("quarantine/trips", column_types, month_columns=LANDING_MONTH)


def find_rejects(landing_df: DataFrame) -> DataFrame:
    """Return the landing rows that ingestion or cleaning would drop, unchanged except for an added `reasons` column."""
    return (
        conform(landing_df, *LANDING_MONTH, "struct(*) AS raw")
        .filter(" OR ".join(f"({condition})" for condition in REJECT_REASONS.values()))
        .selectExpr("raw.*", f"{matching_labels(REJECT_REASONS)} AS reasons")
    )


def quarantine_rejects(
    lake: Lake, landing: Landing, months: Iterable[Month] = DEFAULT_PERIOD
) -> dict[Month, int]:
    """Overwrite the quarantine partition of each readable month in `months`, and return rejected row counts by month.

    As in bronze, each month keeps the column types of its source file.
    """
    table, counts = quarantine_table(lake), {}
    for group in landing.inventory(months).groups:
        rejected_df = find_rejects(landing.read(group))
        group_counts = count_by_month(rejected_df, LANDING_MONTH)
        months_to_clear = dict.fromkeys(table.stored_months().keys() & group, 0)
        table.replace(rejected_df, months_to_clear | group_counts)
        counts |= group_counts
    return counts


@query
def rejected_trip_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the rows that ingestion or cleaning drops, and return the stored rows with their rejection reasons."""
    lake = Lake.scratch(spark)
    quarantine_rejects(lake, TripData(spark, data_dir).landing())
    quarantined_df = conform(quarantine_table(lake).read(), *LANDING_MONTH, "reasons")
    return quarantined_df.select(*LANDING_MONTH, *TRIP_KEY, "reasons")
