"""Detect near-duplicate trips: resends whose slightly shifted timestamps are missed by exact deduplication.

Trips that match on all non-timestamp key columns are treated as (pickup time, dropoff time) points, linked if they are
within a tolerance on both axes. On a grid with cells of that size, all points in a cell are linked, and links between
cells require adjacency. Clusters are therefore connected components of cells, which avoids pairwise trip comparisons.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelake.catalog import query
from farelake.functions.columns import alias_columns, explode_records, record
from farelake.functions.times import MICROS_PER_SECOND, floor_div
from farelake.operators.cleaning import deduplicate_trips
from farelake.operators.components import connected_components
from farelake.operators.joins import materialize_lookup, broadcast_if_small
from farelake.schema import TRIP_KEY
from farelake.session import materialize
from farelake.sources.trip_data import TripData

NON_TIMESTAMP_KEY = ", ".join(
    name for name in TRIP_KEY if not name.endswith("_datetime")
)
TOLERANCES_PER_SLOT = 16

# Cell offsets along the pickup and dropoff axes; together with their opposites they cover all eight neighbours.
NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def find_resend_clusters(
    clean_records: DataFrame, tolerance_seconds: int = 30
) -> DataFrame:
    """Return trips in clusters of two or more, with the cluster's size and earliest trip. Exact duplicates count once."""
    tolerance = tolerance_seconds * MICROS_PER_SECOND
    cell = _cell_key(
        f"struct({NON_TIMESTAMP_KEY})",
        floor_div("pickup", tolerance),
        floor_div("dropoff", tolerance),
    )
    points = materialize(
        find_resend_candidates(clean_records, tolerance)
        .selectExpr(
            "*",
            "unix_micros(pickup_datetime) AS pickup",
            "unix_micros(dropoff_datetime) AS dropoff",
        )
        .selectExpr("*", f"{cell} AS cell")
    )
    # Cell keys stay unique as strings and are much cheaper to compare in each iteration than nested structs.
    edges = _find_linked_cells(points, tolerance).selectExpr(
        "string(a) AS a", "string(b) AS b"
    )
    members = (
        points.withColumn("node", F.expr("string(cell)"))
        .join(broadcast_if_small(connected_components(edges)), "node", "left")
        .selectExpr(*TRIP_KEY, "coalesce(root, node) AS cluster")
    )
    clusters = (
        members.groupBy("cluster")
        .agg(
            *alias_columns(
                cluster_size="count(*)",
                keeper="min(struct(pickup_datetime, dropoff_datetime))",
            )
        )
        .filter("cluster_size > 1")
    )
    return members.join(materialize_lookup(clusters), "cluster").selectExpr(
        *TRIP_KEY,
        "cluster_size",
        "keeper.pickup_datetime AS keeper_pickup",
        "keeper.dropoff_datetime AS keeper_dropoff",
        "keeper = struct(pickup_datetime, dropoff_datetime) AS is_keeper",
    )


def _cell_key(blocking_key: str, pickup_index: str, dropoff_index: str) -> str:
    return record(alike=blocking_key, pickup=pickup_index, dropoff=dropoff_index)


def find_resend_candidates(records: DataFrame, tolerance: int) -> DataFrame:
    """Return one row per candidate trip, aggregating over a few columns to prune most trips with no near duplicate.

    Pickups are bucketed into slots many tolerances wide. Only records near the end of a slot are also assigned to the
    next one; if that slot then has differing timestamps, both are kept. Hash collisions only add a few false positives.
    """
    width = TOLERANCES_PER_SLOT * tolerance
    slot = f"(shiftright(xxhash64({NON_TIMESTAMP_KEY}), 1) + {floor_div('unix_micros(pickup_datetime)', width)})"
    near_slot_end = (
        f"pmod(unix_micros(pickup_datetime), {width}) >= {width - tolerance}"
    )
    times_differ = "min(pickup_datetime) < max(pickup_datetime) OR min(dropoff_datetime) < max(dropoff_datetime)"
    shared_slots = (
        records.selectExpr("*", f"explode(sequence(0, int({near_slot_end}))) AS ahead")
        .groupBy(*alias_columns(slot=f"{slot} + ahead"))
        .agg(*alias_columns(shared=times_differ, ahead="max(ahead)"))
        .filter("shared")
        .selectExpr("explode(sequence(slot - ahead, slot)) AS shared_slot")
    )
    # If the slots are broadcast, Spark filters before deduplicating; otherwise it deduplicates before the join.
    return deduplicate_trips(records).join(
        materialize_lookup(shared_slots), F.expr(f"{slot} = shared_slot"), "left_semi"
    )


def _find_linked_cells(points: DataFrame, tolerance: int) -> DataFrame:
    """Return pairs of adjacent cells `a` and `b` connected by at least one pair of linked points.

    Orient both axes from a to b and shift a's points forward by the tolerance. A link exists if a point in b is <= a
    point in a on both axes. A single sweep along the first axis with a running minimum of the second detects this.
    """
    roles = explode_records(
        {"dx": str(dx), "dy": str(dy), "in_b": str(in_b)}
        for dx, dy in NEIGHBOUR_OFFSETS
        for in_b in (0, 1)
    )
    sweep_events = (
        points.select("cell", "pickup", "dropoff", roles)
        .selectExpr(
            f"{_cell_key('cell.alike', 'cell.pickup - in_b * dx', 'cell.dropoff - in_b * dy')} AS a",
            "dx",
            "dy",
            "in_b",
            f"dx * pickup + (1 - in_b) * {tolerance} AS x",
            f"dy * dropoff + (1 - in_b) * {tolerance} AS y",
        )
        .groupBy("a", "dx", "dy", "x")
        .agg(
            *alias_columns(
                top_of_a="max(IF(in_b = 0, y, NULL))",
                bottom_of_b="min(IF(in_b = 1, y, NULL))",
            )
        )
    )
    sweep_window = Window.partitionBy("a", "dx", "dy").orderBy("x")
    return (
        sweep_events.withColumn(
            "lowest_behind", F.min("bottom_of_b").over(sweep_window)
        )
        .filter("lowest_behind <= top_of_a")
        .selectExpr(
            "a", f"{_cell_key('a.alike', 'a.pickup + dx', 'a.dropoff + dy')} AS b"
        )
    )


@query
def near_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transitively cluster resends with timestamps up to 30 seconds apart, and flag the trip to keep in each cluster."""
    return find_resend_clusters(TripData(spark, data_dir).clean_records())
