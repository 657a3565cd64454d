"""Impute missing rate codes with the most frequent code among the most similar trips.

The predictors are the route and whether the fare is a whole-dollar amount. Unlike the fare itself, neither changes
when prices rise. The model is a lookup table keyed by context and trained by a single aggregation query.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.catalog import query
from farelake.functions.columns import fingerprint, alias_columns, explode_records
from farelake.operators.joins import broadcast_if_small
from farelake.operators.zones import prepare_zone_lookup, with_zone_names
from farelake.schema import TRIP_KEY
from farelake.session import scratch_path
from farelake.sources.trip_data import TripData

PICKUP_AREA = ("pickup_borough", "pickup_service_zone")
DROPOFF_AREA = ("dropoff_borough", "dropoff_service_zone")
IS_WHOLE_DOLLAR_FARE = "(fare_amount = rint(fare_amount))"

# Fallback levels from most to least specific, as (grouping keys, minimum trip count).
CONTEXTS = (
    (("pickup_location_id", "dropoff_location_id", IS_WHOLE_DOLLAR_FARE), 10),
    ((*PICKUP_AREA, *DROPOFF_AREA, IS_WHOLE_DOLLAR_FARE), 3),
    ((*PICKUP_AREA, *DROPOFF_AREA), 1),
    (PICKUP_AREA, 1),
    ((), 1),
)
MODEL_SCHEMA = "context bigint, code int"


def train_rate_code_model(trips: DataFrame, model_path: str) -> None:
    """Save the most frequent non-null rate code for each context with enough trips. Requires zone names."""
    contexts = explode_records(
        {"context": _context_id(level), "needed": str(min_trips)}
        for level, (_, min_trips) in enumerate(CONTEXTS)
    )
    model = (
        trips.filter("rate_code_id IS NOT NULL")
        .select("rate_code_id", contexts)
        .groupBy("context", "needed", "rate_code_id")
        .count()
        .groupBy("context", "needed")
        .agg(
            *alias_columns(
                code="min_by(rate_code_id, struct(-count, rate_code_id))",
                seen="sum(count)",
            )
        )
        .filter("seen >= needed")
    )
    model.select("context", "code").write.parquet(model_path)


def fill_rate_codes(trips: DataFrame, model_path: str) -> DataFrame:
    """Add `predicted_code` and `filled_code` (the reported code, or else the prediction). Requires zone names."""
    model = trips.sparkSession.read.schema(MODEL_SCHEMA).parquet(model_path)
    *levels, global_level = range(len(CONTEXTS))
    scored, lookup = trips, broadcast_if_small(model)
    for level in levels:
        level_lookup = lookup.toDF(f"context_{level}", f"code_{level}")
        scored = scored.join(
            level_lookup, F.expr(f"context_{level} = {_context_id(level)}"), "left"
        )
    global_mode = (
        model.filter(f"context = {_context_id(global_level)}").select("code").scalar()
    )
    predicted = F.coalesce(*(f"code_{level}" for level in levels), global_mode).alias(
        "predicted_code"
    )
    filled = F.coalesce("rate_code_id", "predicted_code")
    return scored.select(*trips.columns, predicted).withColumn("filled_code", filled)


def _context_id(level: int) -> str:
    group_keys, _ = CONTEXTS[level]
    return fingerprint(str(level), *group_keys)


@query
def rate_code_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on earlier years, impute missing rate codes, and predict all final-year codes for validation."""
    data = TripData(spark, data_dir)
    model_path = scratch_path(spark, "rate-code-model")
    trips = with_zone_names(
        data.trips("rate_code_id"), prepare_zone_lookup(data.zones())
    )
    last_year = data.period.last.year
    train_rate_code_model(trips.filter(f"pickup_year < {last_year}"), model_path)
    filled = fill_rate_codes(
        trips.filter(f"rate_code_id IS NULL OR pickup_year = {last_year}"), model_path
    )
    return filled.select(*TRIP_KEY, "rate_code_id", "predicted_code", "filled_code")
