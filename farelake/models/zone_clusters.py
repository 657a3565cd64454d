"""Cluster zones by their hourly pickup distribution using k-means."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.catalog import query
from farelake.functions.columns import alias_columns
from farelake.functions.times import PICKUP_HOUR
from farelake.session import materialize, run_concurrently
from farelake.sources.trip_data import TripData

HOURS = range(24)


def build_hourly_profiles(trips: DataFrame, min_trips: int = 20) -> DataFrame:
    """Return the trip count and hourly shares (`profile`) for each pickup location with at least `min_trips` trips."""
    shares = ", ".join(
        f"sum(IF(hour = {hour}, count, 0)) / sum(count)" for hour in HOURS
    )
    return (
        trips.groupBy("pickup_location_id", *alias_columns(hour=PICKUP_HOUR))
        .count()
        .groupBy("pickup_location_id")
        .agg(*alias_columns(trips="sum(count)", profile=f"array({shares})"))
        .filter(f"trips >= {min_trips}")
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 4, num_seeds: int = 4
) -> DataFrame:
    """Return each location's cluster, identified by its lowest location id, and its distance to the centroid."""
    profiles = materialize(profiles.sortWithinPartitions("pickup_location_id"))
    if profiles.select("profile").distinct().count() <= num_clusters:
        assignments = profiles.withColumn("cluster", F.col("profile"))
    else:
        points = profiles.withColumn("features", array_to_vector(F.col("profile")))
        assignments = _fit_best_model(points, num_clusters, num_seeds).transform(points)
    centroid = f"array({', '.join(f'avg(profile[{hour}])' for hour in HOURS)})"
    centroids = assignments.groupBy("cluster").agg(
        *alias_columns(cluster_id="min(pickup_location_id)", centre=centroid)
    )
    squared_diffs = (
        "zip_with(profile, centre, (own, mean) -> (own - mean) * (own - mean))"
    )
    # `centroids` has at most `num_clusters` rows, so it is safe to broadcast.
    return assignments.join(F.broadcast(centroids), "cluster").selectExpr(
        "pickup_location_id",
        "trips",
        "cluster_id",
        f"sqrt(aggregate({squared_diffs}, 0D, (total, square) -> total + square)) AS centre_distance",
    )


def _fit_best_model(
    points: DataFrame, num_clusters: int, num_seeds: int
) -> KMeansModel:
    """Run k-means to convergence per seed and pick the model with the most non-empty clusters, then the lowest cost."""

    def fit_and_score(seed: int) -> tuple[tuple[int, float], KMeansModel]:
        k_means = KMeans(
            k=num_clusters,
            seed=seed,
            initSteps=num_clusters,
            tol=1e-12,
            maxIter=1_000,
            predictionCol="cluster",
        )
        model = k_means.fit(points)
        num_non_empty = sum(size > 0 for size in model.summary.clusterSizes)
        return (-num_non_empty, model.summary.trainingCost), model

    return min(
        run_concurrently(points.sparkSession, fit_and_score, range(num_seeds)),
        key=lambda result: result[0],
    )[1]


@query
def zone_demand_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into four clusters by hourly pickup profile, such as office, nightlife and residential areas."""
    return cluster_profiles(build_hourly_profiles(TripData(spark, data_dir).trips()))
