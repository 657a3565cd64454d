import random
from collections import Counter

import duckdb
import pytest

from farelake.llm.queries import load_reference_sql, repeated_passage_removal
from farelake.llm.substrings import remove_duplicate_substrings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)


def find_duplicate_word_positions(rows, length):
    """Return each row's word positions covered by an n-gram of `length` words that also occurs in a lower doc_id."""
    doc_ngrams = [
        (doc_id, list(zip(*(split_words(text)[offset:] for offset in range(length)))))
        for doc_id, text in rows
    ]
    min_doc_ids = {}
    for doc_id, ngrams in sorted(row for row in doc_ngrams if row[0] is not None):
        for ngram in ngrams:
            min_doc_ids.setdefault(ngram, doc_id)
    return [
        {
            pos + k
            for pos, ngram in enumerate(ngrams)
            if doc_id is not None and min_doc_ids[ngram] < doc_id
            for k in range(length)
        }
        for doc_id, ngrams in doc_ngrams
    ]


def brute_force_deduplicate(rows, window):
    duplicates_by_length = {
        window * 2**power: find_duplicate_word_positions(rows, window * 2**power)
        for power in range(6)
    }
    return Counter(
        (
            doc_id,
            tuple(
                word
                for pos, word in enumerate(split_words(text))
                if pos not in duplicates_by_length[window][i]
            ),
            len(split_words(text)),
            len(duplicates_by_length[window][i]),
            max(
                (
                    length
                    for length, duplicates in duplicates_by_length.items()
                    if duplicates[i]
                ),
                default=0,
            ),
        )
        for i, (doc_id, text) in enumerate(rows)
    )


@pytest.mark.parametrize("window, vocabulary", [(13, 2), (3, 12)])
def test_matches_brute_force_on_edge_case_and_random_rows(spark, window, vocabulary):
    rng = random.Random(window)
    passage = generate_text("passage", 20)
    rows = [
        (rng.randrange(-20, 20), generate_text(seed, rng.randrange(70), vocabulary))
        for seed in range(50)
    ]
    rows += [
        *enumerate(EDGE_CASE_TEXTS),
        (None, passage),
        (30, f"{passage} {passage}"),
        (31, passage),
        (31, passage),
    ]
    rows += [
        (2**63 - 1, f"{generate_text('long', 20_000)} {passage}"),
        (32, passage.upper()),
    ]
    df = with_conflicting_columns(documents(spark, rows), "count", "variant", "spans")
    result = remove_duplicate_substrings(df, window, records_per_bucket=4000).collect()
    actual = Counter(
        (r.doc_id, tuple(split_words(r.text)), r.n_words, r.n_removed, r.longest_repeat)
        for r in result
    )
    assert actual == brute_force_deduplicate(rows, window)


def test_preserves_whitespace_and_detects_duplicates_in_original_text(spark):
    rows = [(1, "a b c"), (2, " x\ta  b\nc d\n\né"), (3, "b c d y")]
    deduplicated_rows = remove_duplicate_substrings(
        documents(spark, rows), window=3
    ).collect()
    result = {
        row.doc_id: (row.text, list(map(tuple, row.spans))) for row in deduplicated_rows
    }
    assert result == {1: ("a b c", []), 2: (" x\td\n\né", [(1, 4)]), 3: ("y", [(0, 3)])}


def test_handles_empty_input(spark):
    assert remove_duplicate_substrings(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, small_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{small_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(
            load_reference_sql("repeated_passage_removal")
        ).fetchall()
    result = repeated_passage_removal(spark, small_dir).drop("longest_repeat")
    assert sorted(map(tuple, result.collect())) == sorted(expected)
