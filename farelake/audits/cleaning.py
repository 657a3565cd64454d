"""Audits of the records removed by cleaning and deduplication between bronze and silver."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.catalog import query
from farelake.functions.columns import alias_columns, explode_records, text
from farelake.operators.cleaning import CLEANING_RULES, IS_CLEAN, SORTABLE_KEY
from farelake.schema import TRIP_DETAILS, TRIP_KEY
from farelake.sources.trip_data import TripData


def reconcile_record_counts(records: DataFrame) -> DataFrame:
    """Count the conformed bronze records per month that reach silver, fail a rule or are duplicates."""
    # The rules only reference key columns, so duplicates of a key either all pass or all fail.
    key_counts = (
        records.groupBy(*SORTABLE_KEY)
        .agg(F.count("*").alias("copies"))
        .withColumn("clean", F.expr(IS_CLEAN))
    )
    return key_counts.groupBy(
        *alias_columns(year="year(pickup_datetime)", month="month(pickup_datetime)")
    ).agg(
        *alias_columns(
            bronze_rows="sum(copies)",
            silver_rows="count_if(clean)",
            rejected_rows="sum(copies) - count_if(clean)",
            invalid_rows="sum(IF(clean, 0, copies))",
            duplicate_rows="sum(IF(clean, copies - 1, 0))",
        )
    )


def measure_rule_impact(records: DataFrame) -> DataFrame:
    """Count failing records per vendor and cleaning rule: in total, as the first failure and as the only failure.

    Records are pre-aggregated by a bitmask of the rules they fail, with one bit per rule.
    """
    rule_bits = {name: 1 << position for position, name in enumerate(CLEANING_RULES)}
    failure_mask = " + ".join(
        f"IF({CLEANING_RULES[name]}, 0, {bit})" for name, bit in rule_bits.items()
    )
    rules = explode_records(
        {"rule_name": text(name), "bit": str(bit)} for name, bit in rule_bits.items()
    )
    return (
        records.groupBy("vendor_id", *alias_columns(failed=failure_mask))
        .agg(F.count("*").alias("records"))
        .select("*", rules)
        .groupBy("vendor_id", "rule_name")
        .agg(
            *alias_columns(
                checked_rows="sum(records)",
                failing_rows="sum(IF((failed & bit) != 0, records, 0))",
                first_failing_rows="sum(IF((failed & (2 * bit - 1)) = bit, records, 0))",
                only_failing_rows="sum(IF(failed = bit, records, 0))",
            )
        )
    )


def find_duplicate_trips(clean_records: DataFrame) -> DataFrame:
    """Return each duplicated trip with its record count, number of distinct variants and tip range."""
    variants = clean_records.groupBy(*SORTABLE_KEY, *TRIP_DETAILS).agg(
        F.count("*").alias("repeats")
    )
    metrics = {
        "copies": "sum(repeats)",
        "variants": "count(*)",
        "min_tip": "min(tip_amount)",
        "max_tip": "max(tip_amount)",
    }
    return (
        variants.groupBy(*SORTABLE_KEY)
        .agg(*alias_columns(**metrics))
        .filter("copies > 1")
        .select(*TRIP_KEY, *metrics)
    )


@query
def silver_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile bronze with silver per month, counting invalid rows and duplicates separately."""
    return reconcile_record_counts(TripData(spark, data_dir).bronze_records())


@query
def cleaning_rule_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per vendor how many rows each cleaning rule rejects, and how many would pass without that rule."""
    return measure_rule_impact(TripData(spark, data_dir).bronze_records())


@query
def duplicate_trip_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the trips that were delivered more than once, and whether their duplicates conflict."""
    return find_duplicate_trips(TripData(spark, data_dir).clean_records())
