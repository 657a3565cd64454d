import random
import re
from collections import Counter
from itertools import combinations

import pytest

from farelake.llm.decontamination import (
    WORDS_PER_CHUNK,
    SeedFamily,
    contamination_report,
    drop_contaminated,
    find_overlaps,
)
from farelake.llm.queries import benchmark_contamination
from farelake.session import local_frame
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_rows,
    uses_python_udf,
    with_conflicting_columns,
)
from tests.support import get_skew_join_keys

BENCHMARK_ITEM = generate_text("item", 13)


def benchmark(spark, *items):
    return local_frame(spark, items, "item_id long, text string")


def brute_force_overlap(text, item):
    """Return the word positions in `text` covered by a 13-gram within two substitutions of a 13-gram in `item`."""
    doc_words, item_words = text.split(), item.split()
    return {
        position
        for doc_start in range(len(doc_words) - 12)
        for item_start in range(len(item_words) - 12)
        if sum(
            a != b
            for a, b in zip(
                doc_words[doc_start : doc_start + 13], item_words[item_start:]
            )
        )
        <= 2
        for position in range(doc_start, doc_start + 13)
    }


def collect_contaminated_ids(report):
    return {row.doc_id for row in report.collect() if row.contaminated}


def test_overlaps_match_brute_force(spark):
    rng = random.Random(1)
    texts = [generate_text(seed, rng.randrange(60), vocabulary=2) for seed in range(40)]
    items = [
        generate_text(f"item {seed}", rng.randrange(13, 20), vocabulary=2)
        for seed in range(5)
    ]
    expected = {
        (doc_id, item_id): (min(positions), max(positions) + 1, len(positions))
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (positions := brute_force_overlap(text, item))
    }
    overlaps = find_overlaps(
        documents(spark, enumerate(texts)), benchmark(spark, *enumerate(items))
    ).collect()
    assert 20 < len(expected) < 180
    assert {
        (r.key.doc_id, r.item_id): (r.first_word, r.end_word, r.overlap_words)
        for r in overlaps
    } == expected


def test_matches_with_two_substitutions_but_not_three(spark):
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    texts = [
        " ".join(
            "other" if i in positions else word
            for i, word in enumerate(BENCHMARK_ITEM.split())
        )
        for positions in substitutions
    ]
    report = contamination_report(
        documents(spark, enumerate(texts)), benchmark(spark, (1, BENCHMARK_ITEM))
    )
    assert collect_contaminated_ids(report) == {
        doc_id for doc_id, positions in enumerate(substitutions) if len(positions) == 2
    }


def test_finds_overlap_at_any_offset_ignoring_case_and_punctuation(spark):
    reformatted_item = BENCHMARK_ITEM.upper().replace(" ", ",\n ")
    offsets = [*range(WORDS_PER_CHUNK - 14, WORDS_PER_CHUNK + 2), 50_000]
    rows = [
        (offset, f"{generate_text(offset, offset)} {reformatted_item}")
        for offset in offsets
    ]
    overlaps = find_overlaps(
        documents(spark, rows), benchmark(spark, (1, BENCHMARK_ITEM))
    ).collect()
    assert sorted(
        (row.key.doc_id, row.first_word, row.overlap_words) for row in overlaps
    ) == [(offset, offset, 13) for offset in offsets]


def test_short_items_require_full_length_match_and_very_short_items_are_ignored(spark):
    short = generate_text("short", 8)
    very_short = generate_text("very short", 7)
    truncated = short.rsplit(" ", 1)[0]
    rows = [
        (1, f"a {short} b"),
        (2, short),
        (3, f"{truncated} other"),
        (4, f"a {very_short} b"),
        (5, truncated),
    ]
    report = contamination_report(
        documents(spark, rows), benchmark(spark, (1, short), (2, very_short))
    )
    assert collect_contaminated_ids(report) == {1, 2, 3}


def test_short_items_match_with_one_substitution_but_not_two(spark):
    items = {
        length: generate_text(f"short {length}", length) for length in range(8, 13)
    }
    substitutions = [
        (length, positions)
        for length in items
        for n in (1, 2)
        for positions in combinations(range(length), n)
    ]
    texts = [
        " ".join(
            "other" if i in positions else word
            for i, word in enumerate(items[length].split())
        )
        for length, positions in substitutions
    ]
    overlaps = find_overlaps(
        documents(spark, enumerate(texts)), benchmark(spark, *items.items())
    ).collect()
    assert sorted(
        (row.key.doc_id, row.item_id, row.overlap_words, row.substitutions)
        for row in overlaps
    ) == [
        (doc_id, length, length, 1)
        for doc_id, (length, positions) in enumerate(substitutions)
        if len(positions) == 1
    ]


def test_edge_case_rows_are_evaluated_independently(spark):
    clean = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "clean"),
        (20, "clean"),
        (21, "twice"),
        (21, "twice"),
    ]
    contaminated = [
        (None, BENCHMARK_ITEM),
        (20, BENCHMARK_ITEM),
        (22, BENCHMARK_ITEM),
        (22, BENCHMARK_ITEM),
    ]
    docs = with_conflicting_columns(
        documents(spark, clean + contaminated), "key", "seed", "item_id"
    )
    items = benchmark(
        spark,
        (None, BENCHMARK_ITEM),
        (1, BENCHMARK_ITEM),
        (1, BENCHMARK_ITEM),
        (2, None),
        (3, ""),
    )
    assert Counter(
        (row.doc_id, row.n_items) for row in contamination_report(docs, items).collect()
    ) == Counter(
        [(doc_id, 0) for doc_id, _ in clean]
        + [(doc_id, 2) for doc_id, _ in contaminated]
    )
    assert Counter(map(tuple, drop_contaminated(docs, items).collect())) == Counter(
        (*r, *["mine"] * 3) for r in clean
    )


def test_handles_empty_input(spark):
    assert (
        contamination_report(
            documents(spark, []), benchmark(spark, (1, BENCHMARK_ITEM))
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            documents(spark, [(1, BENCHMARK_ITEM)]), benchmark(spark)
        ).count()
        == 1
    )


def test_seed_family_rejects_masks_that_could_miss_a_match():
    with pytest.raises(ValueError, match="no mask finds"):
        SeedFamily(masks=("111111",))
    with pytest.raises(ValueError, match="no mask finds a window of 8 words"):
        SeedFamily(short_masks=())
    with pytest.raises(ValueError, match="no mask finds a window of 13 words"):
        SeedFamily(substitutions=3)


def test_query_finds_all_exact_matches_in_sample_data_without_python_udfs(
    spark, sample_dir
):
    def extract_ngrams(text):
        words = re.findall(r"[^\W_]+", text.lower())
        return {tuple(words[i : i + 13]) for i in range(len(words) - 12)}

    benchmark_ngrams = set().union(
        *(
            extract_ngrams(text)
            for (text,) in read_sample_rows(sample_dir, "benchmark", "text")
        )
    )
    texts = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    exact_match_ids = {
        doc_id for doc_id, text in texts if extract_ngrams(text) & benchmark_ngrams
    }
    report = benchmark_contamination(spark, sample_dir)
    assert (
        exact_match_ids
        and exact_match_ids <= (contaminated_ids := collect_contaminated_ids(report))
        and len(contaminated_ids) <= len(exact_match_ids) + 3
    )
    assert not uses_python_udf(report)


def test_heavily_duplicated_row_triggers_skew_join(spark):
    skewed_docs = spark.range(20_000, numPartitions=4).selectExpr(
        "IF(id = 0, 0L, NULL) AS doc_id", f"IF(id = 0, '{BENCHMARK_ITEM}', '') AS text"
    )
    report = contamination_report(skewed_docs, benchmark(spark, (1, BENCHMARK_ITEM)))
    assert "key" in get_skew_join_keys(report)
