"""Test the graph jobs against reference implementations of standard algorithms."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from farelake.network.communities import (
    detect_communities,
    zone_communities,
    build_zone_edges,
)
from farelake.network.flow_rank import compute_pagerank, zone_flow_rank
from farelake.network.paths import find_fastest_paths, fastest_zone_paths
from farelake.session import local_frame
from farelake.sources.trip_data import TripData
from tests.support import (
    DATA_DIRS,
    query_views,
    trip,
    collect_sorted_values,
    write_tables,
)

ROUTES = "SELECT pickup_year, pickup_location_id AS origin, dropoff_location_id AS goal, seconds FROM trips"


def assert_stationary(ranks, data_dir, follow, tolerance):
    """Assert that ranks match the solution of the PageRank linear system with damping factor `follow`."""
    routes_by_year, expected = defaultdict(list), []
    for row in query_views(data_dir, ROUTES):
        routes_by_year[row["pickup_year"]].append((row["origin"], row["goal"]))
    for year, routes in sorted(routes_by_year.items()):
        locations, endpoint_indices = np.unique(routes, return_inverse=True)
        num_nodes = len(locations)
        trips = np.zeros((num_nodes, num_nodes))
        np.add.at(trips, tuple(endpoint_indices.reshape(-1, 2).T), 1)
        out_degree = trips.sum(axis=1, keepdims=True)
        transitions = np.where(
            out_degree > 0, trips / np.maximum(out_degree, 1), 1 / num_nodes
        )
        scores = np.linalg.solve(
            np.eye(num_nodes) - follow * transitions.T,
            np.full(num_nodes, (1 - follow) / num_nodes),
        )
        expected += [
            (year, location, pytest.approx(score, abs=tolerance), departures, arrivals)
            for location, score, departures, arrivals in zip(
                locations, scores, trips.sum(axis=1), trips.sum(axis=0)
            )
        ]
    assert collect_sorted_values(ranks) == expected


def flow_rank_is_the_stationary_distribution(spark, data_dir):
    assert_stationary(
        zone_flow_rank(spark, data_dir), data_dir, follow=0.85, tolerance=1e-10
    )


def test_pagerank_with_custom_damping_and_tolerance(spark, awkward_dir):
    ranks = compute_pagerank(
        TripData(spark, awkward_dir).trips(), follow=0.3, tolerance=1e-6
    )
    assert_stationary(ranks, awkward_dir, follow=0.3, tolerance=1e-6)


def floyd_warshall(edges):
    locations = sorted({node for edge in edges for node in edge})
    num_nodes = len(locations)
    cost = np.full((num_nodes, num_nodes), np.inf)
    for (src, dst), seconds in edges.items():
        cost[locations.index(src), locations.index(dst)] = seconds * 1000 + 1
    for via in range(num_nodes):
        cost = np.minimum(cost, cost[:, [via]] + cost[[via], :])
    return [
        (src, dst, *divmod(int(cost[row, column]), 1000), edges.get((src, dst)))
        for row, src in enumerate(locations)
        for column, dst in enumerate(locations)
        if row != column and cost[row, column] < np.inf
    ]


def fastest_paths_chain_the_median_legs(spark, data_dir):
    durations = defaultdict(list)
    for row in query_views(data_dir, f"{ROUTES} WHERE origin != goal"):
        durations[row["origin"], row["goal"]].append(row["seconds"])
    edges = {
        route: sorted(times)[(len(times) - 1) // 2]
        for route, times in durations.items()
        if len(times) >= 3
    }

    assert collect_sorted_values(fastest_zone_paths(spark, data_dir)) == floyd_warshall(
        edges
    )


def test_fastest_paths_break_ties_by_fewest_hops(spark):
    rng = random.Random(3)
    edges = {tuple(rng.sample(range(-5, 15), 2)): rng.randint(1, 3) for _ in range(45)}
    schema = "from_location_id int, to_location_id int, direct_seconds bigint"
    df = local_frame(
        spark, [(*edge, seconds) for edge, seconds in edges.items()], schema
    )

    assert collect_sorted_values(find_fastest_paths(df)) == floyd_warshall(edges)


def assert_local_optimum(communities, data_dir):
    """Assert that the rows are consistent and modularity is locally optimal.

    Modularity must be at least that of grouping by borough, and no single node move or community merge may improve it.
    """
    boroughs = {
        zone["locationid"]: zone["borough"]
        for zone in query_views(data_dir, "SELECT * FROM zone_lookup")
    }
    routes = Counter(
        (row["origin"], row["goal"])
        for row in query_views(data_dir, f"{ROUTES} WHERE origin != goal")
    )
    routes = {
        route: trips for route, trips in routes.items() if set(route) <= boroughs.keys()
    }
    rows = collect_sorted_values(communities)
    locations = [row[0] for row in rows]
    assert locations == sorted({node for route in routes for node in route})
    if not rows:
        return
    src, dst = np.searchsorted(locations, list(routes)).T
    weights = np.array(list(routes.values())) / sum(routes.values())

    def modularity(labels):
        _, group = np.unique(labels, return_inverse=True)
        degrees = np.bincount(group[src], weights, len(group)) + np.bincount(
            group[dst], weights, len(group)
        )
        return weights[group[src] == group[dst]].sum() - ((degrees / 2) ** 2).sum()

    labels = np.array([row[2] for row in rows])
    computed_modularity = modularity(labels)
    for index, (location, degree, label, reported_modularity) in enumerate(rows):
        assert degree == sum(
            trips for route, trips in routes.items() if location in route
        )
        assert label == locations[list(labels).index(label)]
        assert reported_modularity == pytest.approx(computed_modularity, abs=1e-12)
        for other_label in set(labels):
            assert (
                modularity(np.where(np.arange(len(rows)) == index, other_label, labels))
                <= computed_modularity + 1e-6
            )
            assert (
                modularity(np.where(labels == label, other_label, labels))
                <= computed_modularity + 1e-6
            )
    assert (
        computed_modularity
        >= modularity([repr(boroughs[location]) for location in locations]) - 1e-12
    )


def communities_cannot_be_improved_by_a_move_or_a_merge(spark, data_dir):
    assert_local_optimum(zone_communities(spark, data_dir), data_dir)


@pytest.mark.parametrize(
    "boroughs",
    [["West", "West", None, None, "West", "East", "East", "East"], ["West"] * 8],
)
def test_communities_match_trip_cliques_regardless_of_boroughs(
    spark, tmp_path, boroughs
):
    zones = [
        {"locationid": location, "borough": borough}
        for location, borough in enumerate(boroughs)
    ]
    routes = (
        [(a, b) for a in range(8) for b in range(8) if a // 4 == b // 4]
        + [(0, 1), (2, 3)] * 3
        + [(3, 4)]
    )
    rows = [
        trip(seconds=60 + n, pickup_location_id=a, dropoff_location_id=b)
        for n, (a, b) in enumerate(routes)
    ]
    data = TripData(
        spark, write_tables(tmp_path, landing_trips=rows, zone_lookup=zones)
    )

    communities = detect_communities(build_zone_edges(data.trips(), data.zones()))

    assert [
        row[1]
        for row in collect_sorted_values(communities, "location_id", "community_id")
    ] == [0, 0, 0, 0, 4, 4, 4, 4]
    assert_local_optimum(communities, data.folder)


@pytest.mark.parametrize(
    "claim",
    [
        flow_rank_is_the_stationary_distribution,
        fastest_paths_chain_the_median_legs,
        communities_cannot_be_improved_by_a_move_or_a_merge,
    ],
)
@pytest.mark.parametrize("folder", DATA_DIRS)
def test_named_queries(spark, data_dirs, concurrently, folder, claim):
    concurrently(lambda folder, claim: claim(spark, data_dirs[folder]))
