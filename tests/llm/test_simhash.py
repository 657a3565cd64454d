import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from farelake.llm.queries import simhash_groups
from farelake.llm.simhash import (
    SimHash,
    drop_near_duplicates,
    link_fingerprints,
    find_near_duplicate_groups,
)
from farelake.operators import joins
from farelake.session import local_frame
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import get_skew_join_keys


def reference_fingerprint(text):
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(fingerprints, max_distance):
    """Group fingerprints into connected components by comparing the Hamming distance of all pairs."""
    groups = []
    for value in set(fingerprints):
        adjacent = [
            group
            for group in groups
            if any(
                ((value ^ other) % 2**64).bit_count() <= max_distance for other in group
            )
        ]
        groups = [group for group in groups if group not in adjacent] + [
            frozenset({value}).union(*adjacent)
        ]
    return set(groups)


def flip_bits(value, bits):
    return value ^ sum(1 << bit for bit in bits)


@pytest.mark.parametrize("distance", [0, 1, 3, 6])
def test_pairs_within_max_distance_share_blocking_key_and_pass_chain_filters(distance):
    method = SimHash(max_distance=distance)
    rng = random.Random(distance)
    segment_filters = [
        (method.key_masks(start), method.chains(start))
        for start in range(method.segments)
    ]
    for _ in range(3000):
        diff_bits = flip_bits(0, rng.sample(range(rng.choice([16, 40, 64])), distance))
        assert any(
            any(not diff_bits & key_mask for key_mask in key_masks)
            and all(
                (diff_bits & mask).bit_count() <= threshold
                for mask, threshold in chains
            )
            for key_masks, chains in segment_filters
        )


@pytest.mark.parametrize(
    "method", [SimHash(), SimHash(max_cell=24), SimHash(max_distance=5)], ids=str
)
def test_components_match_brute_force_even_when_buckets_are_split(spark, method):
    rng = random.Random(3)
    centres = [rng.getrandbits(64) for _ in range(40)] + [2**64 - 1] * 40
    unsigned = {
        flip_bits(c, rng.sample(range(64), rng.randrange(6)))
        for c in centres
        for _ in range(8)
    }
    fingerprints = np.array(list(unsigned), np.uint64).view(np.int64).tolist()
    roots = dict(
        link_fingerprints(
            local_frame(spark, zip(fingerprints), "fingerprint long"), method
        ).collect()
    )
    actual = {
        frozenset(v for v in fingerprints if roots.get(v, v) == root)
        for root in fingerprints
        if root not in roots
    }
    assert actual == reference_connected_components(fingerprints, method.max_distance)


def test_handles_edge_case_rows(spark):
    long_text = generate_text("long", 5000)
    other_text = generate_text("other", 50)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, long_text + " more"),
        (11, long_text.upper()),
        (11, other_text),
        (11, other_text),
    ]
    rows += [(None, long_text), (None, "only a null id has this text")]
    df = with_conflicting_columns(
        documents(spark, rows), "key", "row", "root", "fingerprint"
    )
    components = [0, 0, 0, 3, 4, 5, 6, 10, 10, 11, 11, 10, None]
    actual = find_near_duplicate_groups(df).collect()
    assert Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    ) == Counter(
        (doc_id, reference_fingerprint(text), component)
        for (doc_id, text), component in zip(rows, components, strict=True)
    )
    expected = [rows[i] for i in (0, 3, 4, 5, 6, 7, 9, 12)]
    assert Counter(map(tuple, drop_near_duplicates(df).collect())) == Counter(
        (*row, *["mine"] * 4) for row in expected
    )


def test_skew_join_splits_heavily_duplicated_rows(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    skewed_df = spark.range(12_000, numPartitions=4).selectExpr(
        "least(id, 2) AS doc_id", "id AS arrival"
    )
    deduplicated_df = drop_near_duplicates(
        skewed_df.selectExpr("*", "md5(string(doc_id)) AS text")
    )
    assert get_skew_join_keys(deduplicated_df) == ["key", "key"]
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [0, 1, 2]


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_query_matches_brute_force_on_sample_data(spark, small_dir):
    fingerprints = {
        doc_id: reference_fingerprint(text)
        for doc_id, text in read_sample_rows(small_dir, "documents", "doc_id", "text")
    }
    expected = [
        (
            doc_id,
            f"{fingerprint:016x}",
            min(
                other_id for other_id in fingerprints if fingerprints[other_id] in group
            ),
        )
        for group in reference_connected_components(fingerprints.values(), 3)
        for doc_id, fingerprint in fingerprints.items()
        if fingerprint in group
    ]
    assert sorted(map(tuple, simhash_groups(spark, small_dir).collect())) == sorted(
        expected
    )
