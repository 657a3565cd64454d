"""Recovery of misplaced trips, which bronze drops because they landed in another month's file."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from farelake.catalog import query
from farelake.functions.columns import alias_columns
from farelake.months import (
    DEFAULT_PERIOD,
    LANDING_MONTH,
    PICKUP_MONTH,
    Period,
    count_by_month,
    is_in_month,
)
from farelake.operators.cleaning import IS_CLEAN, SORTABLE_KEY, sort_key_sql
from farelake.operators.conform import conform, with_calendar_columns
from farelake.operators.joins import join_null_safe, prefilter_by_keys
from farelake.operators.zones import prepare_zone_lookup
from farelake.plans.bronze import new_batch_id, with_batch_metadata
from farelake.plans.silver import to_silver_schema, build_scratch_silver
from farelake.schema import LINEAGE_TYPES, TRIP_DETAILS, TRIP_KEY
from farelake.session import materialize
from farelake.sources.lake import Lake
from farelake.sources.landing import Landing
from farelake.sources.trip_data import TripData


def find_misplaced_trips(landing: Landing, period: Period) -> DataFrame:
    """Return one row per trip key picked up in `period` but outside its landing month, with `copies` and `valid`."""
    batch_id = new_batch_id()
    scans = [
        conform(with_batch_metadata(df, batch_id), *LINEAGE_TYPES, *LANDING_MONTH)
        for df in landing.read_all()
    ]
    if not scans:
        raise FileNotFoundError("the landing holds no readable file")
    records = reduce(DataFrame.unionByName, scans)
    misplaced_df = records.filter(
        f"{period.holds('pickup_datetime')} AND NOT {is_in_month('pickup_datetime', LANDING_MONTH)}"
    )
    value_columns = (*TRIP_DETAILS, *LINEAGE_TYPES)
    return with_calendar_columns(
        misplaced_df.groupBy(*SORTABLE_KEY)
        .agg(
            *alias_columns(
                copies="count(*)", survivor=f"min({sort_key_sql(value_columns)})"
            )
        )
        .selectExpr(
            *TRIP_KEY,
            *(f"survivor.{name}" for name in value_columns),
            "copies",
            f"{IS_CLEAN} AS valid",
        )
    )


def recover_misplaced_trips(
    lake: Lake, landing: Landing, zones: DataFrame, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Append the valid misplaced trips missing from silver, and return recovery counts by pickup month.

    Existing files are never modified, and a rerun inserts nothing.
    """
    lake.silver.recover()
    misplaced_df = materialize(find_misplaced_trips(landing, period))
    existing_df = prefilter_by_keys(
        lake.silver.read(period), misplaced_df, TRIP_KEY, misplaced_df.count()
    )
    # Materialize before the append, because afterwards every valid misplaced trip would match an existing row.
    flagged_df = materialize(
        join_null_safe(
            misplaced_df,
            existing_df.selectExpr(*TRIP_KEY, "true AS known"),
            SORTABLE_KEY,
            "left",
        )
    )
    recovered_df = flagged_df.filter("valid AND known IS NULL")
    lake.silver.append(
        to_silver_schema(recovered_df, prepare_zone_lookup(zones)),
        count_by_month(recovered_df),
    )
    return flagged_df.groupBy(*PICKUP_MONTH).agg(
        *alias_columns(
            stray_rows="sum(copies)",
            invalid_rows="sum(IF(valid, 0, copies))",
            known_rows="sum(IF(valid AND known, copies, 0))",
            recovered_trips="count_if(valid AND known IS NULL)",
        )
    )


@query
def stray_trip_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver, merge misplaced trips into their pickup months, and return recovery counts by month."""
    data = TripData(spark, data_dir)
    lake = build_scratch_silver(data)
    recovery_counts = recover_misplaced_trips(
        lake, data.landing(), data.zones(), data.period
    )
    silver_counts = (
        lake.silver.read()
        .groupBy(*PICKUP_MONTH)
        .agg(*alias_columns(silver_rows="count(*)"))
    )
    return recovery_counts.join(silver_counts, list(PICKUP_MONTH), "left").fillna(
        0, ["silver_rows"]
    )
