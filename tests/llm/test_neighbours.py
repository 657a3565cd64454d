import numpy as np
import pytest

from farelake.llm.neighbours import (
    GraphSettings,
    build_index,
    exact_search,
    compute_recall,
    search,
)
from farelake.llm.queries import nearest_embeddings
from farelake.llm.small_world import NO_NODE, SmallWorld
from farelake.session import local_frame
from tests.llm.corpus import read_sample_rows, with_conflicting_columns


def embeddings(spark, rows):
    return local_frame(spark, rows, "vec_id long, embedding array<double>")


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force_knn(rows, k):
    """Map (query_id, rank, vec_id) to cosine similarity for the k nearest neighbours of each ID divisible by 50."""
    ids = [row[0] for row in rows]
    vectors = l2_normalize(np.array([row[1] for row in rows], np.float64))
    return {
        (query_id, rank, vec_id): -neg_score
        for query_id, vector in zip(ids, vectors)
        if query_id % 50 == 0
        for rank, (neg_score, vec_id) in enumerate(
            sorted(p for p in zip(-vectors @ vector, ids) if p[1] != query_id)[:k], 1
        )
    }


def collect_scores_by_rank(df):
    return {(row.query_id, row.rank, row.vec_id): row.score for row in df.collect()}


@pytest.mark.parametrize(
    "spread", [3.0, 0.1, 1e-4], ids=["scattered", "clustered", "near copies"]
)
def test_graph_is_well_formed_and_finds_nearest_neighbours(spread):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(20, 32))[np.minimum(rng.integers(0, 30, 1600), 19)]
    vectors, queries = np.split(
        l2_normalize(centres + spread * rng.normal(size=centres.shape)), [1500]
    )
    graph = SmallWorld.build(vectors, degree=16, beam=64)
    assert [layer.shape for layer in graph.layers()] == [(5, 16), (93, 16), (1500, 32)]
    for layer in graph.layers():
        for node, adjacency_row in enumerate(layer):
            links = adjacency_row[adjacency_row != NO_NODE].tolist()
            assert (
                links
                and len(set(links)) == len(links)
                and node not in links
                and max(links) < len(layer)
            )
    exact_knn = np.argsort(-queries @ vectors.T, axis=1)[:, :5]
    assert (
        np.mean(
            [
                np.isin(expected, actual)
                for expected, actual in zip(exact_knn, graph.search(queries, 48))
            ]
        )
        >= 0.95
    )


def test_recall_across_multiple_shards(spark):
    rows = list(enumerate(np.random.default_rng(1).normal(size=(3000, 24)).tolist()))
    df = embeddings(spark, rows)
    index = build_index(df, GraphSettings(shard_rows=500))
    queries_df = df.filter("vec_id % 50 = 0")
    assert sorted(
        vec_id for shard in index.select("vec_ids").collect() for vec_id in shard[0]
    ) == list(range(3000))
    exact_df = exact_search(index, queries_df, 5)
    assert collect_scores_by_rank(exact_df) == pytest.approx(
        brute_force_knn(rows, 5), abs=1e-14
    )
    assert compute_recall(search(index, queries_df, 5), exact_df) >= 0.95


def test_handles_edge_case_rows_and_ties(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors, 200),
        (None, [1.0, 0.0]),
        (1, [1e300, 0.0]),
        (2, [0.0, 1e-300]),
        (2, [0.0, 1e-300]),
    ]
    rows += [
        *((vec_id, [3.0, 4.0]) for vec_id in range(10, 110)),
        (300, [1.0, 2.0, 2.0]),
        (301, [0.0, 0.0, -1.0]),
    ]
    df = with_conflicting_columns(
        embeddings(spark, rows), "shard", "score", "dimensions"
    )
    result = search(
        build_index(df),
        df.filter("vec_id IS NULL OR vec_id IN (1, 2, 11) OR vec_id >= 200"),
        3,
    )
    expected = {1: ([10, 11, 12], 0.6), 2: ([10, 11, 12], 0.8), 11: ([10, 12, 13], 1.0)}
    expected |= {300: ([301], -2 / 3), 301: ([300], -2 / 3)}
    assert collect_scores_by_rank(result) == pytest.approx(
        {
            (query_id, rank, vec_id): score
            for query_id, (ids, score) in expected.items()
            for rank, vec_id in enumerate(ids, 1)
        }
    )


def test_breaks_ties_between_distinct_vectors_by_lowest_id(spark):
    df = embeddings(
        spark, [(vec_id, [2.0 ** (vec_id % 40), 0.0]) for vec_id in range(120)]
    )
    result = search(build_index(df), df.filter("vec_id IN (0, 2, 119)"), 3)
    expected = {0: [1, 2, 3], 2: [0, 1, 3], 119: [0, 1, 2]}
    assert collect_scores_by_rank(result) == {
        (query_id, rank, vec_id): 1.0
        for query_id, ids in expected.items()
        for rank, vec_id in enumerate(ids, 1)
    }


def test_empty_or_single_row_input_has_no_neighbours(spark):
    for rows in ([], [(0, [1.0])]):
        df = embeddings(spark, rows)
        assert search(build_index(df), df, 5).collect() == []


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    expected = brute_force_knn(
        read_sample_rows(sample_dir, "embeddings", "vec_id", "embedding"), 5
    )
    assert collect_scores_by_rank(
        nearest_embeddings(spark, sample_dir)
    ) == pytest.approx(expected, abs=1e-14)
