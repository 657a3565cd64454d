"""Logistic regression for the probability that a card trip is tipped at least 20% of the fare."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.catalog import query
from farelake.functions.columns import alias_columns
from farelake.functions.exact import exact_linear_combination
from farelake.functions.times import PICKUP_HOUR
from farelake.models.features import MAX_PLAUSIBLE_MILES, log_bin
from farelake.operators.zones import prepare_zone_lookup, with_zone_names
from farelake.schema import TRIP_KEY
from farelake.session import local_frame, materialize, scratch_path
from farelake.sources.trip_data import TripData

CARD_PAYMENT = 1

# FeatureHasher treats strings as categorical and numbers as continuous, and skips nulls.
FEATURES = {
    "vendor": "string(vendor_id)",
    "hour": f"string({PICKUP_HOUR})",
    "origin": "concat_ws('/', pickup_borough, pickup_service_zone)",
    "destination": "concat_ws('/', dropoff_borough, dropoff_service_zone)",
    "log_miles": log_bin("trip_distance", 0.05, MAX_PLAUSIBLE_MILES, 2),
    "log_fare": log_bin("fare_amount", 1, 500, 4),
}
FEATURE_BUCKETS = 4096


def label_card_trips(trips: DataFrame) -> DataFrame:
    """Return card trips with a positive fare and known tip, adding the `generous` label. Cash tips aren't recorded."""
    card_trips = trips.filter(
        f"payment_type = {CARD_PAYMENT} AND fare_amount > 0 AND tip_amount IS NOT NULL"
    )
    return card_trips.withColumn(
        "generous",
        F.expr(
            f"{exact_linear_combination({'tip_amount': 5, 'fare_amount': -1})} >= 0"
        ),
    )


def train_tip_model(trips: DataFrame, model_path: str) -> None:
    """Fit the model on the output of `label_card_trips` and save it. Requires zone names."""
    examples = trips.groupBy(*alias_columns(**FEATURES, label="double(generous)")).agg(
        *alias_columns(trips="count(*)")
    )
    # One featureless example per class acts as a prior, so the fit is defined even if a class is absent.
    prior = local_frame(
        trips.sparkSession, [(0.0, 1), (1.0, 1)], "label double, trips bigint"
    )
    stages = [
        FeatureHasher(
            inputCols=list(FEATURES), numFeatures=FEATURE_BUCKETS, outputCol="features"
        ),
        LogisticRegression(
            weightCol="trips", regParam=1e-2, tol=1e-4, probabilityCol="chances"
        ),
    ]
    Pipeline(stages=stages).fit(
        materialize(examples.unionByName(prior, allowMissingColumns=True))
    ).save(model_path)


def predict_tips(trips: DataFrame, model_path: str) -> DataFrame:
    """Add `probability` using the saved model. Requires zone names; the tip and total amounts are not used."""
    scored = PipelineModel.load(model_path).transform(
        trips.select("*", *alias_columns(**FEATURES))
    )
    return scored.select(
        *trips.columns, vector_to_array(F.col("chances"))[1].alias("probability")
    )


@query
def generous_tip_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on earlier years and predict the probability of a generous tip for the final year's card trips."""
    data = TripData(spark, data_dir)
    model_path = scratch_path(spark, "tip-model")
    trips = with_zone_names(
        label_card_trips(data.trips("payment_type", "tip_amount")),
        prepare_zone_lookup(data.zones()),
    )
    last_year = data.period.last.year
    train_tip_model(trips.filter(f"pickup_year < {last_year}"), model_path)
    return predict_tips(trips.filter(f"pickup_year = {last_year}"), model_path).select(
        *TRIP_KEY, "generous", "probability"
    )
