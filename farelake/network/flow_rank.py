"""Yearly PageRank over passenger flows: the stationary distribution of a random walk along trips.

Each teleport restarts the walk at a random location, so scores are proportional to the visit counts of walks that start
once at each location and end at their first teleport. Each iteration, a join and an aggregation, propagates the
residual weight (`walking`) one hop. Propagated weight accumulates in `visits`.

Without acceleration, the residual decays by only 15% per iteration. Every few iterations the job therefore truncates
lineage, measures the residual, and combines the iterates to minimize it (reduced rank extrapolation;
Sidi, "Vector extrapolation methods with applications to ... PageRank computations", 2008).
"""

from collections.abc import Mapping
from itertools import product

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.catalog import query
from farelake.functions.columns import alias_columns, explode_records
from farelake.session import local_frame, materialize, release
from farelake.sources.trip_data import TripData

NODE_KEY = ["pickup_year", "location_id"]
ITERATIONS_PER_ROUND = 6


def compute_pagerank(
    trips: DataFrame, follow: float = 0.85, tolerance: float = 1e-12
) -> DataFrame:
    """Return the PageRank score, departure count and arrival count per year and location.

    `follow` is the damping factor: the probability of following a random outgoing trip. Otherwise, or at a dangling
    node, the walk teleports to a random location. Stops when another iteration would change each year's scores by less
    than `tolerance`.
    """
    route = alias_columns(
        location_id="pickup_location_id", destination="dropoff_location_id"
    )
    flows = materialize(
        trips.groupBy("pickup_year", *route).agg(*alias_columns(trips="count(*)"))
    )
    endpoints = [
        {"location_id": "location_id", "departures": "trips", "arrivals": "0L"},
        {"location_id": "destination", "departures": "0L", "arrivals": "trips"},
    ]
    counts = alias_columns(departures="sum(departures)", arrivals="sum(arrivals)")
    nodes = materialize(
        flows.select("pickup_year", explode_records(endpoints))
        .groupBy(NODE_KEY)
        .agg(*counts)
    )
    transition_probability = alias_columns(chance=f"{follow}D * trips / departures")
    edges = materialize(
        flows.join(nodes, NODE_KEY).select(
            *NODE_KEY, "destination", *transition_probability
        )
    )
    release(flows)

    state = checkpoint = nodes.select(
        *NODE_KEY, *alias_columns(visits="0D", walking="array(1D)")
    )
    while True:
        for _ in range(ITERATIONS_PER_ROUND):
            state = _propagate_weights(state, edges)
        previous = checkpoint
        checkpoint = materialize(state)
        release(previous)
        state, residual = _extrapolate(checkpoint)
        if residual < tolerance:
            break
    release(edges)
    # One row per calendar year, so it is safe to broadcast.
    yearly_totals = F.broadcast(
        state.groupBy("pickup_year").agg(*alias_columns(all_visits="sum(visits)"))
    )
    scored = nodes.join(state, NODE_KEY).join(yearly_totals, "pickup_year")
    return scored.select(
        *NODE_KEY, *alias_columns(score="visits / all_visits"), "departures", "arrivals"
    )


def _propagate_weights(state: DataFrame, edges: DataFrame) -> DataFrame:
    """Run one iteration, appending each location's incoming weight to its `walking` array."""
    # Each row emits a weight message to the edge's destination and a self-message that preserves the source's state.
    messages = [
        {
            "location_id": "destination",
            "arriving": "chance * element_at(walking, -1)",
            "state": "NULL",
        },
        {
            "location_id": "location_id",
            "arriving": "0D",
            "state": "struct(visits, walking)",
        },
    ]
    return (
        state.join(edges, NODE_KEY, "left")
        .select("pickup_year", explode_records(messages))
        .filter("location_id IS NOT NULL")
        .groupBy(NODE_KEY)
        .agg(*alias_columns(state="first(state, true)", arriving="sum(arriving)"))
        .select(
            *NODE_KEY,
            "state.visits",
            *alias_columns(walking="concat(state.walking, array(arriving))"),
        )
    )


def _extrapolate(state: DataFrame) -> tuple[DataFrame, float]:
    """Return the state extrapolated from this round's iterates, and the largest yearly bound on the mean residual.

    Only a few dozen aggregates per year are collected to the driver.
    """
    steps = range(ITERATIONS_PER_ROUND + 1)
    dot_products = ", ".join(
        f"sum(walking[{i}] * walking[{j}])" for i, j in product(steps, steps)
    )
    aggregates = alias_columns(
        products=f"array({dot_products})",
        last=f"sum(abs(walking[{ITERATIONS_PER_ROUND}]))",
        locations="count(*)",
    )
    solutions = {
        row["pickup_year"]: _solve_extrapolation_weights(row)
        for row in state.groupBy("pickup_year").agg(*aggregates).collect()
    }

    # Iterate k has accumulated the first k entries of `walking`, and the next entry is its residual.
    weight_rows = [
        (year, weights.tolist(), (1 - weights.cumsum()).tolist())
        for year, (weights, _) in solutions.items()
    ]
    yearly_weights = local_frame(
        state.sparkSession,
        weight_rows,
        "pickup_year int, unbooked array<double>, booked array<double>",
    )
    added_visits, residual = (
        " + ".join(f"{name}[{i}] * walking[{i}]" for i in steps)
        for name in ("booked", "unbooked")
    )
    extrapolated = state.join(F.broadcast(yearly_weights), "pickup_year").select(
        *NODE_KEY,
        *alias_columns(visits=f"visits + {added_visits}", walking=f"array({residual})"),
    )
    return extrapolated, max((bound for _, bound in solutions.values()), default=0.0)


def _solve_extrapolation_weights(year_stats: Mapping) -> tuple[np.ndarray, float]:
    """Return extrapolation weights that sum to 1, and a bound on the mean absolute residual per location.

    Falls back to the last iterate if extrapolation does not improve on it.
    """
    gram_matrix = np.reshape(year_stats["products"], (ITERATIONS_PER_ROUND + 1, -1))
    fallback_weights = np.eye(len(gram_matrix))[-1]
    if not year_stats["last"]:
        return fallback_weights, 0.0
    # Ridge regularization keeps the solution from amplifying floating-point error in the sums.
    gram_matrix = gram_matrix + 1e-12 * np.diag(np.diag(gram_matrix))
    weights = np.linalg.solve(gram_matrix, np.ones(len(gram_matrix)))
    weights /= weights.sum()
    bound = np.sqrt(abs(weights @ gram_matrix @ weights) / year_stats["locations"])
    last_residual = year_stats["last"] / year_stats["locations"]
    return (
        (weights, bound) if bound < last_residual else (fallback_weights, last_residual)
    )


@query
def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each zone per year by its PageRank in the passenger flow graph."""
    return compute_pagerank(TripData(spark, data_dir).trips())
