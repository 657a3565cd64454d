"""Near-duplicate detection using SimHash (Charikar, 2002) and the pigeonring principle (Qin and Xiao, 2018).

The 64 bits of a fingerprint form a ring of d + 1 segments. If two fingerprints differ in at most d bits, there is a
segment from which every chain of l consecutive segments differs in at most l * d / (d + 1) bits. A chain of length 1
must match exactly and a chain of length 2 differs in at most one bit, so one half of the second segment matches too.
These matching bits are the blocking key that buckets fingerprints into cells. Longer chains then prune each cell's
candidate pairs, and only the remaining pairs get the full Hamming distance check.
"""

from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.llm.batches import get_bucket_count
from farelake.llm.expressions import row_key, text_or_empty
from farelake.operators.components import connected_components
from farelake.operators.joins import broadcast_if_small, prepare_for_skew_join
from farelake.session import materialize, release, eager_shuffle_cleanup

BITS = 64
HASH_SEED = 42
# Blocking key: fingerprints with equal bits under `mask` are candidates for a chain beginning at segment `start`.
CELL_KEY = ["start", "mask", "bits"]
ENTRIES_PER_TASK = 100_000


@dataclass(frozen=True)
class SimHash:
    """SimHash settings. Fingerprints match within `max_distance` bits; cells over `max_cell` entries are split."""

    shingle_words: int = 3
    max_distance: int = 3
    max_cell: int = 2048

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 <= self.max_distance < BITS // 2
            or self.max_cell < 2**self.max_distance
        ):
            raise ValueError(
                "needs shingles of a word or more, a distance below 32 and cells of 2 ** distance or more"
            )

    @property
    def segments(self) -> int:
        return self.max_distance + 1

    def segment_bits(self, segment: int) -> range:
        segment %= self.segments
        return range(
            segment * BITS // self.segments, (segment + 1) * BITS // self.segments
        )

    def chains(self, start: int) -> list[tuple[int, int]]:
        """Return (mask, distance threshold) for each chain from `start`, shortest first. The last is the full ring."""
        return [
            (
                _mask(
                    [
                        bit
                        for offset in range(length)
                        for bit in self.segment_bits(start + offset)
                    ]
                ),
                length * self.max_distance // self.segments,
            )
            for length in range(1, self.segments + 1)
        ]

    def key_masks(self, start: int) -> set[int]:
        """Return the blocking key masks. A pair within every chain threshold from `start` matches on at least one."""
        return {
            _mask([*self.segment_bits(start), *self.segment_bits(start + 1)[half::2]])
            for half in (0, 1)
        }


def _mask(bits: list[int]) -> int:
    """Build a signed 64-bit mask with the given bit positions set."""
    return sum(-(1 << bit) if bit == BITS - 1 else 1 << bit for bit in set(bits))


DEFAULT_SIMHASH = SimHash()


def find_near_duplicate_groups(
    documents: DataFrame, config: SimHash = DEFAULT_SIMHASH
) -> DataFrame:
    """Return `doc_id`, the 64-bit `fingerprint` and `component_id` (the minimum id in the connected component) for
    every row of `documents` (`doc_id`, `text`).

    Text that is null or has no words gets fingerprint 0 and is matched normally. Rows with a null or duplicate id are
    each grouped by their own text; a group with only null ids has a null `component_id`. Other columns are ignored.
    """
    members = _assign_groups(documents, config)
    component_ids = members.groupBy("root").agg(
        F.min("key.doc_id").alias("component_id")
    )
    return members.join(materialize(component_ids), "root").select(
        "key.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimHash = DEFAULT_SIMHASH
) -> DataFrame:
    """Keep the row with the minimum id (nulls last) in each `find_near_duplicate_groups` group, with all its columns.

    Ties on both id and text are broken arbitrarily. Only tied rows go through `dropDuplicates`, which deduplicates
    within each task first.
    """
    sort_key = F.struct(F.col("key.doc_id").isNull(), "key", "count")
    key_counts = _assign_groups(documents, config).groupBy("root", "key").count()
    canonical_keys = materialize(
        key_counts.groupBy("root")
        .agg(F.min(sort_key).alias("best"))
        .select("best.key", "best.count")
    )
    keyed_rows = documents.select(
        row_key(documents).alias("key"), F.struct("*").alias("row")
    )
    # Force a sort-merge join: these keys grow with the corpus, and use far more memory than Spark's file-size estimate.
    unique_rows = keyed_rows.join(
        canonical_keys.filter("count = 1").hint("merge"), "key", "left_semi"
    )
    duplicate_rows = keyed_rows.join(
        broadcast_if_small(canonical_keys.filter("count > 1")), "key", "left_semi"
    )
    return unique_rows.union(
        prepare_for_skew_join(duplicate_rows, "key").dropDuplicates(["key"])
    ).select("row.*")


def fingerprint(text: Column, shingle_words: int) -> Column:
    """Compute the SimHash fingerprint: the bits set in more than half of the XXH64 hashes of the text's shingles.

    ASCII letters are lowercased and every occurrence of a shingle counts. Text with fewer than `shingle_words` words
    forms a single shingle. The text must not be null.
    """

    def compute_fingerprint(encoded: bytes) -> bytes:
        words = encoded.lower().split()
        shingles = zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)),
            np.uint64,
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint32)
        )
        return np.packbits(bit_counts > len(hashes) // 2).tobytes()

    @F.arrow_udf("long")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(
                b"".join(compute_fingerprint(value.as_py()) for value in texts),
                np.int64,
            )
        )

    return fingerprint_udf(text.cast("binary"))


def link_fingerprints(
    fingerprints: DataFrame, config: SimHash = DEFAULT_SIMHASH
) -> DataFrame:
    """Return the connected components of distinct `fingerprint` values as (`node`, `root`), with no rows for roots."""
    blocking_keys = [
        F.struct(F.lit(start).alias("start"), F.lit(mask).cast("long").alias("mask"))
        for start in range(config.segments)
        for mask in config.key_masks(start)
    ]
    entries = fingerprints.select("fingerprint", F.inline(F.array(*blocking_keys)))
    num_entries = fingerprints.count() * len(blocking_keys)
    edges, intermediates = None, []
    while True:
        entries = entries.withColumn(
            "bits", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        oversized_cells = materialize(
            entries.groupBy(*CELL_KEY).count().filter(F.col("count") > config.max_cell)
        )
        intermediates.append(oversized_cells)
        new_edges = _link_cells(
            entries.join(oversized_cells, CELL_KEY, "left_anti"), num_entries, config
        )
        edges = new_edges if edges is None else edges.union(new_edges)
        if not (
            num_entries := (oversized_cells.agg(F.sum("count")).first()[0] or 0)
            * config.segments
        ):
            break
        entries = materialize(_split_cells(entries, oversized_cells, config))
        intermediates.append(entries)
    groups = connected_components(edges)
    release(*intermediates)
    return groups


def _assign_groups(documents: DataFrame, config: SimHash) -> DataFrame:
    """Return each row's `key`, `fingerprint` and group `root`. Fingerprints are deduplicated before the search."""
    with eager_shuffle_cleanup(documents.sparkSession):
        fingerprinted = materialize(
            documents.select(
                row_key(documents).alias("key"),
                fingerprint(text_or_empty(documents), config.shingle_words).alias(
                    "fingerprint"
                ),
            )
        )
        distinct_fingerprints = materialize(
            fingerprinted.select("fingerprint").distinct()
        )
        groups = link_fingerprints(distinct_fingerprints, config)
    release(distinct_fingerprints)
    joined = fingerprinted.join(groups, F.col("fingerprint") == F.col("node"), "left")
    return joined.select(
        "key", "fingerprint", F.coalesce("root", "fingerprint").alias("root")
    )


def _split_cells(
    entries: DataFrame, oversized_cells: DataFrame, config: SimHash
) -> DataFrame:
    """Split oversized cells by extending their blocking keys, without losing any matching pair.

    Bits outside a cell's mask are assigned round-robin to d + 1 parts, and any matching pair agrees on at least one.
    Because the fingerprints are distinct, repeated splitting eventually brings every cell within the size limit.
    """
    unmasked_bits = f"filter(sequence(0, {BITS - 1}), bit -> getbit(mask, bit) = 0)"
    longer_masks = f"""transform(sequence(0, {config.max_distance}), part -> aggregate(
        filter({unmasked_bits}, (bit, place) -> place % {config.segments} = part),
        mask, (longer, bit) -> longer | shiftleft(1L, bit)))"""
    return entries.join(
        oversized_cells.withColumn("longer_masks", F.expr(longer_masks)), CELL_KEY
    ).select("fingerprint", "start", F.explode("longer_masks").alias("mask"))


def _link_cells(entries: DataFrame, num_entries: int, config: SimHash) -> DataFrame:
    """Return spanning edges (`a`, `b`) for the matches within each cell: at most one per entry, even in dense cells."""
    chains = np.array(
        [config.chains(start) for start in range(config.segments)], np.int64
    )
    masks = chains[:, :, 0].astype(np.uint64)
    thresholds = chains[0, :, 1]

    def build_edges(cells: pa.Table) -> pa.Table:
        cells = cells.sort_by([(name, "ascending") for name in CELL_KEY])
        fingerprints = cells["fingerprint"].to_numpy()
        start = cells["start"].to_numpy()
        keys = np.column_stack([cells[name].to_numpy() for name in CELL_KEY])
        same_cell_as_next = np.append((keys[1:] == keys[:-1]).all(axis=1), False)
        distinct_fingerprints, node_ids = np.unique(fingerprints, return_inverse=True)
        parent = np.arange(len(distinct_fingerprints))

        # Compare each entry with the one `offset` rows ahead, as long as both are in the same cell.
        active = np.flatnonzero(same_cell_as_next)
        offset = 1
        while len(active):
            left = active
            diff_bits = (fingerprints[active] ^ fingerprints[active + offset]).view(
                np.uint64
            )
            for chain in range(1, config.segments):
                within_threshold = (
                    np.bitwise_count(diff_bits & masks[start[left], chain])
                    <= thresholds[chain]
                )
                left = left[within_threshold]
                diff_bits = diff_bits[within_threshold]
            _union_nodes(parent, node_ids[left], node_ids[left + offset])
            active = active[same_cell_as_next[active + offset]]
            offset = offset + 1

        non_roots = np.flatnonzero(parent != np.arange(len(parent)))
        return pa.table(
            {
                "a": distinct_fingerprints[non_roots],
                "b": distinct_fingerprints[_find_roots(parent, non_roots)],
            }
        )

    task = F.pmod(
        F.xxhash64(*CELL_KEY),
        F.lit(get_bucket_count(num_entries, ENTRIES_PER_TASK) * config.segments),
    )
    return (
        entries.withColumn("task", task)
        .groupBy("task")
        .applyInArrow(build_edges, "a long, b long")
    )


def _find_roots(parent: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    roots = parent[nodes]
    while ((ancestors := parent[roots]) != roots).any():
        parent[nodes] = roots = ancestors
    return roots


def _union_nodes(parent: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the trees of each pair of nodes in a union-find forest."""
    while len(left):
        left = _find_roots(parent, left)
        right = _find_roots(parent, right)
        roots_differ = left != right
        left, right = (
            np.minimum(left, right)[roots_differ],
            np.maximum(left, right)[roots_differ],
        )
        np.minimum.at(parent, right, left)
