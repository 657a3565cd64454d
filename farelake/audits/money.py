"""Fare and revenue audits: mismatched totals, refunded trips and fare outliers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.catalog import query
from farelake.functions.columns import alias_columns
from farelake.functions.exact import (
    exact_linear_combination,
    exact_sum,
    total_to_double,
)
from farelake.months import PICKUP_MONTH
from farelake.operators.cleaning import MEETS_RULES, SORTABLE_KEY, deduplicate_trips
from farelake.operators.conform import with_calendar_columns
from farelake.operators.joins import materialize_lookup
from farelake.operators.quantiles import rank_values, value_at_percentile
from farelake.operators.refunds import IS_REFUND, charge_key
from farelake.schema import CHARGES, ROUTE, TRIP_KEY
from farelake.sources.trip_data import TripData

AMOUNT_TOLERANCE = 0.01


def audit_totals(records: DataFrame) -> DataFrame:
    """Measure how often and by how much total_amount differs from the sum of the charges, per month and vendor."""
    discrepancy = exact_linear_combination(
        {"total_amount": 1, **dict.fromkeys(CHARGES, -1)}
    )
    return (
        with_calendar_columns(records.filter("total_amount IS NOT NULL"))
        .withColumn("gap", F.expr(discrepancy))
        .groupBy(*PICKUP_MONTH, "vendor_id")
        .agg(
            *alias_columns(
                checked_rows="count(*)",
                over_rows=f"count_if(gap > {AMOUNT_TOLERANCE})",
                under_rows=f"count_if(gap < -{AMOUNT_TOLERANCE})",
                net_gap=exact_sum("gap"),
                max_abs_gap="max(abs(gap))",
            )
        )
        .withColumn("net_gap", F.expr(total_to_double("net_gap")))
    )


def compute_net_revenue(records: DataFrame) -> DataFrame:
    """Compute monthly revenue before and after excluding refunded trips.

    Grouping trips and refunds by the original charge's key deduplicates and matches them in one aggregation.
    """
    charges = (
        records.filter(f"{IS_REFUND} OR {MEETS_RULES}")
        .selectExpr(*charge_key(), f"{IS_REFUND} AS is_refund")
        .groupBy(*SORTABLE_KEY)
        .agg(
            *alias_columns(is_trip="any(NOT is_refund)", refunds="count_if(is_refund)")
        )
    )
    return (
        with_calendar_columns(charges)
        .groupBy(*PICKUP_MONTH)
        .agg(
            *alias_columns(
                gross_revenue="sum(IF(is_trip, total_amount, 0))",
                net_revenue="sum(IF(is_trip AND refunds = 0, total_amount, 0))",
                cancelled_trips="count_if(is_trip AND refunds > 0)",
                refund_rows="sum(refunds)",
                unmatched_refund_rows="sum(IF(is_trip, 0, refunds))",
            )
        )
    )


def find_fare_outliers(
    clean_records: DataFrame, min_trips: int = 8, iqr_factor: int = 3
) -> DataFrame:
    """Return trips whose fare is more than `iqr_factor` interquartile ranges outside their route's quartiles.

    The input may contain duplicates. Only the few outliers are deduplicated a second time.
    """
    quartiles = (
        rank_values(deduplicate_trips(clean_records), ROUTE, "fare_amount")
        .groupBy(*ROUTE)
        .agg(
            *alias_columns(
                route_trips="max(overall)",
                lower_quartile=value_at_percentile("fare_amount", 25),
                upper_quartile=value_at_percentile("fare_amount", 75),
            )
        )
        .filter(f"route_trips >= {min_trips}")
    )
    above_fence = exact_linear_combination(
        {
            "fare_amount": 1,
            "upper_quartile": -1 - iqr_factor,
            "lower_quartile": iqr_factor,
        }
    )
    below_fence = exact_linear_combination(
        {
            "fare_amount": -1,
            "lower_quartile": 1 + iqr_factor,
            "upper_quartile": -iqr_factor,
        }
    )
    side = f"""CASE WHEN fare_amount > upper_quartile AND {above_fence} > 0 THEN 'HIGH'
                    WHEN fare_amount < lower_quartile AND {below_fence} > 0 THEN 'LOW' END"""
    return (
        clean_records.join(materialize_lookup(quartiles), list(ROUTE))
        .selectExpr(
            *TRIP_KEY,
            "route_trips",
            "lower_quartile",
            "upper_quartile",
            f"{side} AS side",
        )
        .filter("side IS NOT NULL")
        .distinct()
    )


@query
def fare_component_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure discrepancies between bronze totals and the sum of their charges, per month and vendor."""
    return audit_totals(TripData(spark, data_dir).bronze_records())


@query
def refund_adjusted_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match refunds dropped by cleaning to their original trips, and report gross and net revenue."""
    return compute_net_revenue(TripData(spark, data_dir).bronze_records())


@query
def route_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the trips whose fare is an outlier for their pickup and dropoff zone pair."""
    return find_fare_outliers(TripData(spark, data_dir).clean_records())
