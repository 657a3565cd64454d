from collections import Counter

import pytest

import corpus_pipeline
from farelake.llm.queries import read_table
from farelake.session import local_frame, materialize
from tests.llm.corpus import generate_text, with_conflicting_columns, split_words

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM = generate_text("item", 30)
# The token and the low-quality text are synthetic test data.
TEXT_WITH_SECRET = f'{generate_text("before", 150)} token = "MadeUp0MadeUp0MadeUp" {generate_text("after", 150)}'


def generate_low_quality_text(seed):
    return generate_text(seed, 60).replace(" ", "!!! ")


def write_corpus(spark, data_dir, texts, labels):
    rows = [
        (doc_id, text, None, ["web", "books", None][(doc_id or 0) % 3], len(text or ""))
        for doc_id, text in texts
    ]
    tables = {
        "documents": with_conflicting_columns(
            local_frame(spark, rows, DOCUMENT_SCHEMA), "key", "row", "score", "secrets"
        ),
        "labels": local_frame(spark, labels, "doc_id long, quality int"),
        "benchmark": local_frame(
            spark, [(1, BENCHMARK_ITEM), (2, None)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.coalesce(2).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_changes_only_targeted_documents(spark, tmp_path):
    clean = [(doc_id, generate_text(doc_id, 80)) for doc_id in range(40)]
    clean += [
        (40, None),
        (42, generate_text("long", 20_000)),
        (None, generate_text("no id", 80)),
        (1, generate_text("shared id", 80)),
    ]
    low_quality = [
        (doc_id, generate_low_quality_text(doc_id)) for doc_id in range(100, 120)
    ]
    duplicates = [
        (200, generate_text(0, 80)),
        (201, generate_text("long", 20_000) + " w1"),
        (202, ""),
        clean[5],
    ]
    contaminated = (300, f"{generate_text('leak', 50)} {BENCHMARK_ITEM}")
    with_secret = (301, TEXT_WITH_SECRET)
    labels = (
        [(doc_id, 1) for doc_id in [*range(43), 202, 301]]
        + [(doc_id, 0) for doc_id, _ in low_quality]
        + [(None, None)]
    )
    data_dir = write_corpus(
        spark,
        tmp_path,
        [*clean, *low_quality, *duplicates, contaminated, with_secret],
        labels,
    )

    docs = read_table(spark, data_dir, "documents")
    schema = docs.dtypes
    redacted = (301, TEXT_WITH_SECRET.replace("MadeUp0MadeUp0MadeUp", "[REDACTED]"))
    expected = [
        [*clean, *duplicates, contaminated, with_secret],
        [*clean, contaminated, with_secret],
        [*clean, with_secret],
        [*clean, redacted],
    ]
    for (name, stage), rows in zip(corpus_pipeline.STAGES, expected):
        docs = materialize(stage(spark, docs, data_dir))
        assert docs.dtypes == schema, name
        assert Counter(
            (row.doc_id, row.text, row.n_chars, row.secrets) for row in docs.collect()
        ) == Counter(
            (doc_id, text, len(text or ""), "mine") for doc_id, text in rows
        ), name

    mix = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir).collect()
    retained_word_count = sum(len(split_words(text)) for _, text in expected[-1])
    assert sum(len(split_words(row.text)) for row in mix) == pytest.approx(
        1.5 * retained_word_count, abs=1.5
    )


def test_empty_corpus_produces_empty_mix(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )
