"""Community detection by modularity optimization, to find service areas whose trips are mostly internal.

The search converges when neither moving a zone nor merging two communities increases modularity, as in Blondel et al.,
"Fast unfolding of communities in large networks" (2008). Each iteration advances two searches: one initialized from
single zones, so it can split a borough, and one from the boroughs, so the result is never worse than that baseline.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelake.catalog import query
from farelake.functions.columns import alias_columns, explode_records
from farelake.operators.joins import join_null_safe
from farelake.schema import ROUTE
from farelake.session import materialize, release
from farelake.sources.trip_data import TripData

MIN_GAIN = 1e-9


def build_zone_edges(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Build undirected edges between distinct zones in the lookup, weighted by trip count.

    Each edge appears once per endpoint, with that endpoint's borough.
    """
    directions = explode_records(
        {"location_id": src, "neighbour": dst} for src, dst in (ROUTE, reversed(ROUTE))
    )
    return (
        trips.filter("pickup_location_id != dropoff_location_id")
        .select(directions)
        .groupBy("location_id", "neighbour")
        .agg(*alias_columns(trips="count(*)"))
        .join(
            zones.select(F.col("location_id").alias("neighbour")),
            "neighbour",
            "left_semi",
        )
        .join(zones.select("location_id", "borough"), "location_id")
    )


def detect_communities(edges: DataFrame) -> DataFrame:
    """Return each zone's weighted degree (`trip_ends`) and community, along with the overall modularity.

    A community is identified by its lowest location id.
    """
    edges = materialize(edges)
    total_degree = edges.selectExpr("sum(trips)").first()[0] or 1
    assignments = materialize(_initial_communities(edges))
    while not (
        moves := materialize(
            _select_compatible_moves(
                _find_best_moves(edges, assignments, total_degree), total_degree
            )
        )
    ).isEmpty():
        previous = assignments
        assignments = materialize(_apply_moves(moves, assignments))
        release(previous, moves)
    release(moves)

    internal_weight = "sum(IF(group = target, trips, 0))"
    communities = materialize(
        _label_edges_with_communities(edges, assignments)
        .groupBy("start", "group")
        .agg(
            *alias_columns(
                community_id="min(location_id)",
                worth=f"{internal_weight} / {total_degree} - pow(sum(trips) / {total_degree}, 2)",
            )
        )
    )
    release(edges)
    results = (
        communities.groupBy("start")
        .agg(*alias_columns(modularity="sum(worth)"))
        .collect()
    )
    best_start, modularity = max(
        results,
        key=lambda result: (round(result.modularity, 9), result.start),
        default=("", 0.0),
    )
    best_assignments = assignments.join(communities, ["start", "group"]).filter(
        F.col("start") == best_start
    )
    return best_assignments.select(
        "location_id",
        "trip_ends",
        "community_id",
        F.lit(modularity).alias("modularity"),
    )


def _initial_communities(edges: DataFrame) -> DataFrame:
    zones = edges.groupBy("location_id", "borough").agg(
        *alias_columns(trip_ends="sum(trips)")
    )
    boroughs = zones.groupBy("borough").agg(
        *alias_columns(first_zone="min(location_id)")
    )
    initializations = [
        {"start": "'zones'", "group": "location_id"},
        {"start": "'boroughs'", "group": "first_zone"},
    ]
    return join_null_safe(zones, boroughs, ["borough"]).select(
        "location_id", "trip_ends", explode_records(initializations)
    )


def _label_edges_with_communities(
    edges: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Label each edge, per search, with the communities of its zone (`group`) and its neighbour (`target`)."""
    targets = assignments.selectExpr(
        "start", "location_id AS neighbour", "group AS target"
    )
    return edges.join(assignments, "location_id").join(targets, ["start", "neighbour"])


def _find_best_moves(
    edges: DataFrame, assignments: DataFrame, total_degree: int
) -> DataFrame:
    """Return the `target` with the highest positive modularity gain for each `mover` (a zone or `whole` community)."""
    community_degrees = assignments.groupBy("start", "group").agg(
        *alias_columns(group_ends="sum(trip_ends)")
    )
    move_types = [
        {"whole": "false", "mover": "location_id", "zone_ends": "trip_ends"},
        {"whole": "true", "mover": "group", "zone_ends": "NULL"},
    ]
    mover_window = Window.partitionBy("start", "whole", "mover")
    # Merging a whole community preserves its internal edges, so only single-zone moves lose internal weight.
    lost_weight = F.sum(F.expr("IF(group = target AND NOT whole, pull, 0)")).over(
        mover_window
    )
    expected_change = F.expr(
        f"mover_ends / {total_degree} * (target_ends - group_ends + mover_ends)"
    )
    return (
        _label_edges_with_communities(edges, assignments)
        .select("start", "group", "target", "trips", explode_records(move_types))
        .groupBy("start", "whole", "mover", "zone_ends", "group", "target")
        .agg(*alias_columns(pull="sum(trips)"))
        .join(community_degrees, ["start", "group"])
        .join(
            community_degrees.toDF("start", "target", "target_ends"),
            ["start", "target"],
        )
        .withColumn("mover_ends", F.coalesce("zone_ends", "group_ends"))
        .withColumn(
            "gain", (F.col("pull") - lost_weight - expected_change) / total_degree
        )
        .filter(f"group != target AND gain > {MIN_GAIN}")
        .withColumn(
            "choice",
            F.row_number().over(mover_window.orderBy(F.desc("gain"), "target")),
        )
        .filter("choice = 1")
    )


def _select_compatible_moves(moves: DataFrame, total_degree: int) -> DataFrame:
    """Select moves that are guaranteed to increase modularity when applied together, always including the best one.

    In each iteration a community has one role, set by the best move involving it: it receives zones, loses zones, or
    merges into another. No move can then invalidate an edge that another relies on. Moves into or out of the same
    community still change its degree, so each must keep a positive gain after accounting for all higher-ranked moves.
    """
    roles = [
        {"touched": "target", "role": "'takes'"},
        {"touched": "group", "role": "IF(whole, 'moves', 'gives')"},
    ]
    gain_window = Window.partitionBy("start", "touched").orderBy(
        F.desc("gain"), "target", "whole", "mover"
    )
    preceding_window = gain_window.rowsBetween(Window.unboundedPreceding, -1)
    move_columns = ("start", "whole", "mover", "target", "mover_ends", "gain")
    return (
        moves.select(*move_columns, explode_records(roles))
        .withColumn("fits", F.col("role") == F.first("role").over(gain_window))
        .withColumn(
            "crowd", F.sum(F.expr("IF(fits, mover_ends, 0)")).over(preceding_window)
        )
        .groupBy(*move_columns)
        .agg(*alias_columns(fits="every(fits)", crowd="coalesce(sum(crowd), 0)"))
        .filter(
            f"fits AND gain - (mover_ends / {total_degree}) * (crowd / {total_degree}) > {MIN_GAIN}"
        )
        .select("start", "whole", "mover", "target")
    )


def _apply_moves(moves: DataFrame, assignments: DataFrame) -> DataFrame:
    zone_moves = moves.filter("NOT whole").selectExpr(
        "start", "mover AS location_id", "target AS zone_target"
    )
    community_moves = moves.filter("whole").selectExpr(
        "start", "mover AS group", "target AS group_target"
    )
    return (
        assignments.join(zone_moves, ["start", "location_id"], "left")
        .join(community_moves, ["start", "group"], "left")
        .selectExpr(
            "start",
            "location_id",
            "trip_ends",
            "coalesce(zone_target, group_target, group) AS group",
        )
    )


@query
def zone_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into service areas whose trips are mostly internal."""
    data = TripData(spark, data_dir)
    return detect_communities(build_zone_edges(data.trips(), data.zones()))
