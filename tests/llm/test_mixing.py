import math
import random
from collections import Counter, defaultdict
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from farelake.llm.hypergeometric import multivariate_hypergeometric
from farelake.llm.mixing import (
    MixConfig,
    assign_cyclic_weights,
    allocate_shard_quotas,
    mix_sources,
)
from farelake.llm.queries import source_mix_usage
from farelake.session import local_frame
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    read_sample_rows,
    uses_python_udf,
    with_conflicting_columns,
    split_words,
)

SMALL_BLOCKS = MixConfig(budget=1.5, block_words=7, blocks_per_shard=50, min_shards=1)


def make_documents_df(spark, rows):
    return local_frame(spark, rows, "doc_id long, source string, text string")


def expected_targets(sizes, budget=1.5, max_epochs=2):
    """Compute word targets for cyclic weights 3, 1, 2, redistributing the budget until no source exceeds its cap."""
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source or "")),
            cycle((3, 1, 2)),
        )
    )
    capped = {}
    while True:
        remaining = budget * sum(sizes.values()) - sum(capped.values())
        uncapped_weight = sum(
            weight for source, weight in weights.items() if source not in capped
        )
        targets = {
            source: remaining * weight / uncapped_weight
            for source, weight in weights.items()
            if source not in capped
        }
        over_cap = {
            source: max_epochs * sizes[source]
            for source in targets
            if targets[source] > max_epochs * sizes[source]
        }
        if not over_cap:
            return capped | targets
        capped |= over_cap


def assert_targets_are_met(usage, rows):
    sizes, sampled_words = Counter(), Counter()
    for _, source, text in rows:
        sizes[source] += len(split_words(text))
    targets = expected_targets(sizes)
    assert Counter((r.doc_id, r.source, r.size) for r in usage) == Counter(
        (i, s, len(split_words(t))) for i, s, t in rows
    )
    for row in usage:
        assert row.source_size == sizes[row.source] and row.target == pytest.approx(
            targets[row.source]
        )
        assert 0 <= row.taken <= 2 * row.size
        sampled_words[row.source] += row.taken
    assert sampled_words == pytest.approx(targets, abs=0.5)


def collect_samples(spark, counts, num_draws, num_trials):
    sample_col = multivariate_hypergeometric(
        F.lit(counts).cast("array<long>"), F.lit(num_draws), F.col("id")
    )
    return [
        tuple(row[0]) for row in spark.range(num_trials).select(sample_col).collect()
    ]


def test_small_samples_follow_hypergeometric_distribution(spark):
    counts, num_trials = [5, 0, 3, 2], 20_000
    for outcome, observed in Counter(
        collect_samples(spark, counts, 4, num_trials)
    ).items():
        expected = (
            num_trials * math.prod(map(math.comb, counts, outcome)) / math.comb(10, 4)
        )
        assert sum(outcome) == 4 and abs(observed - expected) < 4.5 * math.sqrt(
            expected
        )


def test_large_samples_have_expected_mean_and_variance(spark):
    first_counts = [
        count for count, _ in collect_samples(spark, [30_000, 10**12], 5 * 10**11, 300)
    ]
    assert sum(first_counts) / 300 == pytest.approx(15_000, abs=20)
    assert sum((count - 15_000) ** 2 for count in first_counts) / 300 == pytest.approx(
        7500, rel=0.3
    )


def test_shard_allocation_assigns_each_draw_once_and_balances_shards(spark):
    quotas = {1: 5000, 2: 0, 3: 1, 4: 1502}
    sources_df = local_frame(spark, quotas.items(), "source_no int, quota long")
    allocations = allocate_shard_quotas(
        sources_df, MixConfig(blocks_per_shard=100)
    ).collect()
    draws = [
        (row.source_no, row.first_draw + offset)
        for row in allocations
        for offset in range(row["count"])
    ]
    assert sorted(draws) == [
        (source, draw) for source, quota in quotas.items() for draw in range(quota)
    ]
    shard_sizes = Counter(row.shard for row in allocations for _ in range(row["count"]))
    assert sorted(shard_sizes) == list(range(66)) and set(shard_sizes.values()) == {
        98,
        99,
    }
    assert len({row["count"] for row in allocations if row.source_no == 4}) > 8


def test_chunks_are_disjoint_text_slices_independent_of_row_order(spark):
    rng = random.Random(5)
    rows = [
        (
            doc_id,
            rng.choice("aaabbbbbbcd"),
            " ".join(f"{doc_id}.{i}" for i in range(rng.randrange(40))),
        )
        for doc_id in range(80)
    ]

    def build_mix(df):
        return mix_sources(df, assign_cyclic_weights(df, (3, 1, 2)), SMALL_BLOCKS)

    df = make_documents_df(spark, rows)
    mix = build_mix(df)
    usage = mix.usage().collect()
    chunks = mix.texts(df).collect()
    assert_targets_are_met(usage, rows)
    assert sorted(chunks) == sorted(
        build_mix(make_documents_df(spark, rows[::-1]).repartition(5))
        .texts(df)
        .collect()
    )

    blocks = defaultdict(list)
    for chunk in chunks:
        assert chunk.text.split() == [
            f"{chunk.doc_id}.{chunk.first_word + i}" for i in range(chunk.n_words)
        ]
        blocks[chunk.shard, chunk.position] += range(
            chunk.offset, chunk.offset + chunk.n_words
        )
    assert all(
        sorted(offsets) == list(range(len(offsets))) and len(offsets) <= 7
        for offsets in blocks.values()
    )
    words = [(chunk.epoch, word) for chunk in chunks for word in chunk.text.split()]
    assert len(set(words)) == len(words) == sum(row.taken for row in usage)


def test_handles_edge_case_rows(spark):
    rows = [(doc_id, "é", text) for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (None, None, "a b c"),
        (9, "Z", "twice over"),
        (9, "Z", "twice over"),
        (9, "", "x"),
        (10, "mute", None),
    ]
    rows += [(11, "\U0001f600", "word " * 30_000), (12, "￿", "few words here")]
    df = with_conflicting_columns(
        make_documents_df(spark, rows), "row", "key", "size", "weight"
    )
    mix = mix_sources(df, assign_cyclic_weights(df, (3, 1, 2)), MixConfig(budget=1.5))
    assert_targets_are_met(usage := mix.usage().collect(), rows)
    assert sum(
        len(split_words(chunk.text)) for chunk in mix.texts(df).collect()
    ) == sum(row.taken for row in usage)


def test_excludes_sources_with_zero_or_missing_weight_even_if_budget_is_unmet(spark):
    df = make_documents_df(
        spark, [(doc_id, source, "a b c d") for doc_id, source in enumerate("abc")]
    )
    weights_df = local_frame(
        spark, [("a", 1.0), ("b", 0.0), ("absent", 5.0)], "source string, weight double"
    )
    usage_df = mix_sources(df, weights_df, MixConfig(min_shards=1)).usage()
    assert {row.source: row.taken for row in usage_df.collect()} == {
        "a": 8,
        "b": 0,
        "c": 0,
    }


def test_handles_empty_input(spark):
    df = make_documents_df(spark, [])
    assert (
        mix_sources(df, assign_cyclic_weights(df, (1,)), MixConfig()).usage().collect()
        == []
    )


def test_query_meets_targets_on_sample_data(spark, sample_dir):
    result = source_mix_usage(spark, sample_dir)
    assert_targets_are_met(
        result.collect(),
        read_sample_rows(sample_dir, "documents", "doc_id", "source", "text"),
    )
    assert not uses_python_udf(result)
