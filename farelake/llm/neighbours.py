"""Approximate nearest neighbour search by cosine similarity, merging results from one small-world graph per shard.

Rows are hash-partitioned into shards, so clusters of similar vectors don't cause skew. The index is a regular table
with one row of flat arrays per shard. Queries are replicated to every shard in blocks of bounded size.

Both inputs have `vec_id` and `embedding` columns; other columns are ignored. A row is dropped if its id is null, or its
vector is null, empty or zero, or has a null or non-finite component. Identical rows are deduplicated, and vectors are
only compared with vectors of the same dimension.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.llm.batches import get_bucket_count
from farelake.llm.small_world import BATCH, NO_NODE, SmallWorld
from farelake.session import materialize, eager_shuffle_cleanup

QUERIES_PER_BLOCK = 1024
MIN_SHARDS = 4


@dataclass(frozen=True)
class GraphSettings:
    """Index settings: about `shard_rows` rows per graph, each linked to `degree` of its `beam` nearest candidates."""

    shard_rows: int = 4096
    degree: int = 16
    beam: int = 64

    def __post_init__(self) -> None:
        if self.shard_rows < 1 or not 2 <= self.degree <= self.beam:
            raise ValueError(
                "needs shards of a row or more, and a degree from 2 up to the beam"
            )


DEFAULT_GRAPH = GraphSettings()


def build_index(
    embeddings: DataFrame, settings: GraphSettings = DEFAULT_GRAPH
) -> DataFrame:
    """Index all valid rows. The result is materialized in shared storage and can be written and read like any table.

    Identical vectors share a node. The ids of node i are `vec_ids[id_starts[i]:id_starts[i + 1]]`, in ascending order.
    """
    valid_rows = _filter_valid_embeddings(embeddings)
    n_shards = max(
        MIN_SHARDS, get_bucket_count(embeddings.count(), settings.shard_rows)
    )

    def build_shard(key: tuple, group: pa.Table) -> pa.Table:
        dimensions, shard = (part.as_py() for part in key)
        vec_ids = group["vec_id"].to_numpy()
        distinct, inverse = np.unique(
            _to_matrix(group["embedding"].combine_chunks()), axis=0, return_inverse=True
        )
        permutation = np.random.default_rng(shard).permutation(len(distinct))
        vectors = distinct[permutation]
        nodes = np.argsort(permutation)[inverse.ravel()]
        node_order = np.lexsort((vec_ids, nodes))
        arrays = {
            "vec_ids": vec_ids[node_order],
            "id_starts": np.searchsorted(
                nodes[node_order], np.arange(len(vectors) + 1)
            ),
            "vectors": vectors.ravel(),
            "neighbours": SmallWorld.build(
                _l2_normalize(vectors), settings.degree, settings.beam
            ).neighbours,
        }
        list_columns = {
            name: pa.ListArray.from_arrays([0, len(values)], values)
            for name, values in arrays.items()
        }
        return pa.table(
            {
                "dimensions": [dimensions],
                "shard": [shard],
                "degree": [settings.degree],
                **list_columns,
            }
        )

    schema = (
        "dimensions long, shard long, degree long, vec_ids array<long>, id_starts array<long>, "
        f"vectors {dict(valid_rows.dtypes)['embedding']}, neighbours array<int>"
    )
    sharded = valid_rows.withColumn(
        "shard", F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(n_shards))
    )
    with eager_shuffle_cleanup(embeddings.sparkSession):
        return materialize(
            sharded.groupBy("dimensions", "shard").applyInArrow(build_shard, schema)
        )


def search(index: DataFrame, queries: DataFrame, k: int, beam: int = 96) -> DataFrame:
    """Return up to `k` approximate nearest neighbours per query, as `query_id`, `rank`, `vec_id` and `score`.

    The score is the cosine similarity of the original vectors in double precision, with ties broken by lowest `vec_id`.
    Rows with the query's own id are excluded, and queries that share an id are ranked together. A wider `beam` improves
    recall but is slower.
    """
    return _search_shards(
        index,
        queries,
        k,
        lambda graph, query_vectors: graph.search(query_vectors, max(beam, k + 1)),
    )


def exact_search(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Run a brute-force version of `search`, to provide the ground truth for measuring recall on a set of queries."""

    def brute_force_search(graph: SmallWorld, query_vectors: np.ndarray) -> np.ndarray:
        scores = query_vectors @ graph.vectors.T
        ranked = np.argsort(-scores, axis=1)
        threshold = (
            np.take_along_axis(scores, ranked[:, : k + 1], axis=1)[:, -1:] - 1e-12
        )
        return ranked[:, : (scores >= threshold).sum(axis=1).max()]

    return _search_shards(index, queries, k, brute_force_search)


def compute_recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of the `exact` neighbours present in `retrieved`, or 1 if `exact` is empty."""
    join_keys = ["query_id", "vec_id"]
    hits = exact.join(
        retrieved.select(*join_keys, F.lit(1.0).alias("hit")).distinct(),
        join_keys,
        "left",
    )
    return hits.agg(
        F.coalesce(F.avg(F.coalesce("hit", F.lit(0.0))), F.lit(1.0))
    ).first()[0]


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    is_finite = F.forall(
        "embedding", lambda value: value.isNotNull() & (F.abs(value) < float("inf"))
    )
    return (
        embeddings.select(F.col("vec_id").cast("long"), "embedding")
        .filter(
            F.col("vec_id").isNotNull()
            & is_finite
            & F.exists("embedding", lambda value: value != 0)
        )
        .distinct()
        .withColumn("dimensions", F.size("embedding").cast("long"))
    )


def _search_shards(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    find_candidates: Callable[[SmallWorld, np.ndarray], np.ndarray],
) -> DataFrame:
    """Run `find_candidates` for each shard and query block, rescore exactly, and merge the per-shard top `k`."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for record in (row for batch in batches for row in batch.to_struct_array()):
            vectors = (
                record["vectors"]
                .values.to_numpy()
                .reshape(-1, record["dimensions"].as_py())
            )
            graph = SmallWorld(
                _l2_normalize(vectors),
                record["neighbours"].values.to_numpy(),
                record["degree"].as_py(),
            )
            id_arrays = (
                record["vec_ids"].values.to_numpy(),
                record["id_starts"].values.to_numpy(),
            )
            for start in range(0, len(record["queries"]), BATCH):
                query_ids, embeddings = (
                    record["queries"].values.slice(start, BATCH).flatten()
                )
                query_vectors = _l2_normalize(_to_matrix(embeddings))
                nodes = find_candidates(graph, query_vectors)
                # Sum along each vector so that identical vectors get exactly the same score in every shard.
                scores = np.column_stack(
                    [
                        (graph.vectors[column] * query_vectors).sum(axis=1)
                        for column in nodes.T
                    ]
                )
                yield _select_top_k(query_ids.to_numpy(), nodes, scores, *id_arrays, k)

    n_shards = index.agg(F.max("shard") + 1).first()[0] or 1
    block_id = F.pmod(
        F.xxhash64("vec_id", "embedding"),
        F.lit(get_bucket_count(queries.count(), QUERIES_PER_BLOCK)),
    )
    query_blocks = (
        _filter_valid_embeddings(queries)
        .groupBy("dimensions", block_id)
        .agg(F.collect_list(F.struct("vec_id", "embedding")).alias("queries"))
        .select(
            "dimensions",
            "queries",
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_shards - 1))).alias(
                "shard"
            ),
        )
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        query_blocks.join(index.hint("merge"), ["dimensions", "shard"])
        .mapInArrow(search_partition, "query_id long, vec_id long, score double")
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


def _select_top_k(
    query_ids: np.ndarray,
    nodes: np.ndarray,
    scores: np.ndarray,
    vec_ids: np.ndarray,
    id_starts: np.ndarray,
    k: int,
) -> pa.RecordBatch:
    """Expand each query's candidate nodes to vector ids and return the top `k`.

    Only the top `k` nodes, ranked by their first eligible row, and the first k + 1 ids of each need to be considered.
    """
    first_offsets = id_starts[nodes] + (
        vec_ids.take(id_starts[nodes], mode="clip") == query_ids[:, None]
    )
    scores = np.where(
        (nodes != NO_NODE) & (first_offsets < id_starts[nodes + 1]), scores, -np.inf
    )
    top_indices = np.lexsort((vec_ids.take(first_offsets, mode="clip"), -scores))[:, :k]
    nodes, scores = (
        np.take_along_axis(values, top_indices, axis=1) for values in (nodes, scores)
    )
    offsets = id_starts[nodes][:, :, None] + np.arange(k + 1)
    ids = vec_ids.take(offsets, mode="clip")
    is_valid = (offsets < id_starts[nodes + 1][:, :, None]) & (
        ids != query_ids[:, None, None]
    )
    ids, scores = (
        values.reshape(len(nodes), -1)
        for values in (ids, np.where(is_valid, scores[:, :, None], -np.inf))
    )
    order = np.lexsort((ids, -scores))[:, :k]
    ids, scores = (
        np.take_along_axis(values, order, axis=1) for values in (ids, scores)
    )
    rows, cols = np.nonzero(np.isfinite(scores))
    return pa.record_batch(
        {
            "query_id": query_ids[rows],
            "vec_id": ids[rows, cols],
            "score": scores[rows, cols],
        }
    )


def _to_matrix(embeddings: pa.ListArray) -> np.ndarray:
    return embeddings.flatten().to_numpy().reshape(len(embeddings), -1)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Normalize to unit length in double precision, rescaling first to avoid overflow or underflow when squaring."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))
