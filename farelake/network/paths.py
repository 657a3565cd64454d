"""All-pairs shortest paths between zones over observed routes, weighted by travel time."""

from pyspark.sql import DataFrame, SparkSession

from farelake.catalog import query
from farelake.functions.columns import alias_columns
from farelake.reports.routes import travel_times
from farelake.session import materialize, release
from farelake.sources.trip_data import TripData

LOCATION_PAIR_KEY = ["from_location_id", "to_location_id"]


def build_route_edges(trips: DataFrame, min_trips: int = 3) -> DataFrame:
    """Return routes between distinct locations with at least `min_trips` trips, weighted by median duration in seconds."""
    route_times = travel_times(
        trips.filter("pickup_location_id != dropoff_location_id"), 50
    ).filter(f"trips >= {min_trips}")
    return route_times.select(
        alias_columns(
            from_location_id="pickup_location_id",
            to_location_id="dropoff_location_id",
            direct_seconds="p50_seconds",
        )
    )


def find_fastest_paths(edges: DataFrame) -> DataFrame:
    """Return the minimum travel time, the fewest legs that achieve it, and the direct time for each connected pair.

    Runs Bellman-Ford from all origins at once. Each iteration extends only the paths improved by the previous one.
    """
    edges = materialize(edges)
    next_edges = edges.toDF("via", "to_location_id", "seconds")
    paths = edges.selectExpr(
        *LOCATION_PAIR_KEY,
        "direct_seconds AS path_seconds",
        "1 AS legs",
        "true AS improved",
    )
    while not (frontier := paths.filter("improved")).isEmpty():
        extended_paths = (
            frontier.withColumnRenamed("to_location_id", "via")
            .join(next_edges, "via")
            .filter("from_location_id != to_location_id")
            .selectExpr(
                *LOCATION_PAIR_KEY,
                "path_seconds + seconds AS path_seconds",
                "legs + 1 AS legs",
                "true AS improved",
            )
        )
        known_paths = paths.selectExpr(
            *LOCATION_PAIR_KEY, "path_seconds", "legs", "false AS improved"
        )
        best_paths = (
            known_paths.unionByName(extended_paths)
            .groupBy(LOCATION_PAIR_KEY)
            .agg(*alias_columns(best="min(struct(path_seconds, legs, improved))"))
        )
        previous_paths = paths
        paths = materialize(best_paths.select(*LOCATION_PAIR_KEY, "best.*"))
        release(previous_paths)
    return paths.drop("improved").join(edges, LOCATION_PAIR_KEY, "left")


@query
def fastest_zone_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete the zone-to-zone travel time table by chaining observed routes."""
    return find_fastest_paths(build_route_edges(TripData(spark, data_dir).trips()))
