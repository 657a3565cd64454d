"""Predict trip duration at pickup, using ridge regression of log minutes on distance, time of day and zones."""

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    FeatureHasher,
    OneHotEncoder,
    SQLTransformer,
    VectorAssembler,
)
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession

from farelake.catalog import query
from farelake.functions.columns import alias_columns
from farelake.functions.times import IS_WEEKEND, PICKUP_HOUR
from farelake.models.features import MAX_PLAUSIBLE_MILES, log_bin
from farelake.operators.cleaning import MAX_TRIP_SECONDS
from farelake.schema import ROUTE, TRIP_KEY
from farelake.session import materialize, scratch_path
from farelake.sources.trip_data import TripData

# Log duration is piecewise linear in log distance with these knots, because longer trips take faster roads.
DISTANCE_KNOTS_MILES = (0.05, 0.5, 2, 8, 30)
_LOG_MILES = log_bin("trip_distance", DISTANCE_KNOTS_MILES[0], MAX_PLAUSIBLE_MILES, 32)
DISTANCE_FEATURES = {
    f"beyond_bend_{index}": f"greatest({_LOG_MILES} - ln({miles}), 0)"
    for index, miles in enumerate(DISTANCE_KNOTS_MILES)
}
FEATURES = DISTANCE_FEATURES | {"time_slot": f"{PICKUP_HOUR} + IF({IS_WEEKEND}, 24, 0)"}

# Feature hashing keeps the model size fixed regardless of which ids occur, and handles unseen locations.
ZONE_BUCKETS = 1024


def train_duration_model(trips: DataFrame, model_path: str) -> None:
    """Fit the model in one pass over weighted examples and save it. If `trips` is empty, the model predicts null."""
    examples = materialize(
        trips.groupBy(*ROUTE, *alias_columns(**FEATURES)).agg(
            *alias_columns(label="avg(ln(trip_duration_minutes))", trips="count(*)")
        )
    )
    if examples.isEmpty():
        stages = [
            SQLTransformer(
                statement="SELECT *, double(NULL) AS prediction FROM __THIS__"
            )
        ]
    else:
        stages = [
            FeatureHasher(
                inputCols=ROUTE,
                categoricalCols=ROUTE,
                numFeatures=ZONE_BUCKETS,
                outputCol="zones",
            ),
            OneHotEncoder(inputCol="time_slot", handleInvalid="keep", outputCol="time"),
            VectorAssembler(
                inputCols=[*DISTANCE_FEATURES, "time", "zones"], outputCol="features"
            ),
            LinearRegression(weightCol="trips", regParam=1e-3, solver="normal"),
        ]
    Pipeline(stages=stages).fit(examples).save(model_path)


def predict_durations(trips: DataFrame, model_path: str) -> DataFrame:
    """Add `predicted_minutes` using the saved model. Requires only the pickup time, locations and distance."""
    scored = PipelineModel.load(model_path).transform(
        trips.select("*", *alias_columns(**FEATURES))
    )
    clamped = f"least(greatest(prediction, {math.log(1 / 60)}D), {math.log(MAX_TRIP_SECONDS / 60)}D)"
    return scored.selectExpr(
        *trips.columns,
        f"IF(prediction IS NULL, NULL, exp({clamped})) AS predicted_minutes",
    )


@query
def trip_duration_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on earlier years and return predicted and actual trip durations for the final year."""
    data = TripData(spark, data_dir)
    model_path = scratch_path(spark, "duration-model")
    trips = data.trips()
    last_year = data.period.last.year
    train_duration_model(trips.filter(f"pickup_year < {last_year}"), model_path)
    scored = predict_durations(trips.filter(f"pickup_year = {last_year}"), model_path)
    return scored.selectExpr(
        *TRIP_KEY, "trip_duration_minutes AS actual_minutes", "predicted_minutes"
    )
