"""Cleaning rules and deduplication for conformed trip records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.times import SECONDS_PER_DAY, TRIP_SECONDS
from farelake.schema import TRIP_DETAILS, TRIP_KEY

MAX_TRIP_SECONDS = SECONDS_PER_DAY

# Listed in the order audits use to assign a rejection reason. A null fails any rule that depends on the value.
CLEANING_RULES = {
    "dropoff_present": "dropoff_datetime IS NOT NULL",
    "distance_positive": "trip_distance > 0",
    "fare_non_negative": "fare_amount >= 0",
    "total_non_negative": "total_amount >= 0",
    "duration_positive": f"{TRIP_SECONDS} > 0",
    "duration_reasonable": f"{TRIP_SECONDS} <= {MAX_TRIP_SECONDS}",
    "pickup_location_present": "pickup_location_id IS NOT NULL",
    "dropoff_location_present": "dropoff_location_id IS NOT NULL",
}

MEETS_RULES = f"({' AND '.join(CLEANING_RULES.values())})"
IS_CLEAN = f"coalesce({MEETS_RULES}, false)"

# The trip key with its highest-cardinality column first, so Spark resolves most sort comparisons on that column alone.
SORTABLE_KEY = (
    "pickup_datetime",
    *(name for name in TRIP_KEY if name != "pickup_datetime"),
)


def clean(records: DataFrame) -> DataFrame:
    """Return the conformed records that pass every cleaning rule."""
    return records.filter(MEETS_RULES)


def sort_key_sql(columns: Sequence[str]) -> str:
    """Return SQL for a struct that sorts by `columns` in the given order, with nulls last."""
    return (
        "struct("
        + ", ".join(f"{name} IS NULL AS {name}_is_null, {name}" for name in columns)
        + ")"
    )


def get_tiebreak_columns(*columns: str) -> tuple[str, ...]:
    """Return the tiebreak columns `deduplicate_trips` needs to reproduce the silver values of `columns`."""
    return TRIP_DETAILS[
        : max((TRIP_DETAILS.index(name) + 1 for name in columns), default=0)
    ]


def deduplicate_trips(
    records: DataFrame, extra_columns: Sequence[str] = (), placed_by: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate deterministically by trip key, taking `extra_columns` from the record whose details sort first.

    Duplicates are removed map-side before the shuffle, however many a trip has. No shuffle is needed if the records
    are already partitioned by the `placed_by` columns, which must be functionally dependent on the trip key.
    """
    if not extra_columns:
        return records.groupBy(*SORTABLE_KEY, *placed_by).count().select(*TRIP_KEY)
    detail_columns = [name for name in extra_columns if name in TRIP_DETAILS]
    order_by = map(F.asc_nulls_last, detail_columns or extra_columns)
    return deduplicate_trips_by_order(
        records.select(*TRIP_KEY, *extra_columns, *placed_by),
        *order_by,
        placed_by=placed_by,
    ).drop(*placed_by)


def deduplicate_trips_by_order(
    records: DataFrame, *order_by: Column, placed_by: Sequence[str] = ()
) -> DataFrame:
    """Keep the first record per trip key, sorted by `order_by`. Spark also applies this limit before the shuffle."""
    row_number = F.row_number().over(
        Window.partitionBy(*SORTABLE_KEY, *placed_by).orderBy(*order_by)
    )
    return records.withColumn("_place", row_number).filter("_place = 1").drop("_place")
