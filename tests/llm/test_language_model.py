import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from farelake.llm.language_model import (
    FALLBACK_DISCOUNTS,
    load_language_model,
    score_documents,
    train_language_model,
)
from farelake.llm.ngram_tables import STATISTICS, NgramTable
from farelake.llm.queries import language_model_scores
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
    split_words,
)

START, END = object(), object()


def tokens_of(text):
    return (START, *split_words(ascii_lower(text)), END)


class ReferenceKneserNey:
    """Dictionary-based reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts, order):
        self.order = order
        self.counts = Counter(
            tokens[end - length : end]
            for tokens in map(tokens_of, texts)
            for end in range(2, len(tokens) + 1)
            for length in range(1, min(order, end) + 1)
        )
        continuation_counts = Counter(ngram[1:] for ngram in self.counts)
        self.adjusted = {
            ngram: (
                count
                if len(ngram) == order or ngram[0] is START
                else continuation_counts[ngram]
            )
            for ngram, count in self.counts.items()
        }
        self.discounts = {
            length: self._discounts(length) for length in range(1, order + 1)
        }
        self.totals = Counter()
        self.set_aside = defaultdict(float)
        for ngram, count in self.adjusted.items():
            self.totals[ngram[:-1]] += count
            self.set_aside[ngram[:-1]] += self.discounts[len(ngram)][min(count, 3)]
        self.vocabulary = [ngram[0] for ngram in self.counts if len(ngram) == 1]
        self.size = sum(self.counts[(word,)] for word in self.vocabulary)

    def _discounts(self, length):
        n = Counter(
            count for ngram, count in self.adjusted.items() if len(ngram) == length
        )
        if all(n[k] for k in (1, 2, 3, 4)):
            estimates = [
                k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                for k in (1, 2, 3)
            ]
            if min(estimates) > 0:
                return (0, *estimates)
        return (0, *FALLBACK_DISCOUNTS)

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.vocabulary) + 1)
        lower_order_prob = self.probability(ngram[1:])
        context = ngram[:-1]
        count = self.adjusted.get(ngram, 0)
        if not self.totals[context]:
            return lower_order_prob
        discounted_count = count - self.discounts[len(ngram)][min(count, 3)]
        return (
            discounted_count + self.set_aside[context] * lower_order_prob
        ) / self.totals[context]

    def scores(self, text):
        tokens = tokens_of(text)
        counts = [self.counts[(token,)] for token in tokens[1:]]
        ngrams = [
            tokens[max(0, end - self.order) : end] for end in range(2, len(tokens) + 1)
        ]
        return (
            len(counts),
            sum(count > 0 for count in counts),
            sum(
                math.log10(
                    (count + 0.5) / (self.size + 0.5 * (len(self.vocabulary) + 1))
                )
                for count in counts
            ),
            sum(math.log10(self.probability(ngram)) for ngram in ngrams),
        )


def get_scores(row):
    return (row.n_tokens, row.n_known, row.base_score, row.score)


def test_reference_probabilities_sum_to_one_for_any_context():
    model = ReferenceKneserNey(
        [generate_text(seed, 40, vocabulary=9) for seed in range(20)], 3
    )
    for context in [
        (START,),
        (START, "w1"),
        ("w1", "w2"),
        ("unseen", "w2"),
        ("w2", "unseen"),
    ]:
        assert sum(
            model.probability((*context, word))
            for word in [*model.vocabulary, "unseen"]
        ) == pytest.approx(1)


@pytest.mark.parametrize("order, passes", [(1, 1), (4, 2)])
def test_edge_case_scores_match_reference(spark, tmp_path, order, passes):
    training_texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed % 25, seed, vocabulary=12) for seed in range(60)),
        "same " * 3000,
    ]
    model_dir = str(tmp_path / "a model")
    train_language_model(
        documents(spark, enumerate(training_texts)), model_dir, order, passes
    )
    unseen_texts = ["W1 w2 never seen w3", generate_text("new", 30_000, vocabulary=14)]
    rows = [*enumerate(training_texts + unseen_texts), (None, "w1"), (3, "w2")]
    scored = score_documents(
        with_conflicting_columns(documents(spark, rows), "score"),
        load_language_model(spark, model_dir),
    )
    reference = ReferenceKneserNey(training_texts, order)
    for (doc_id, text), row in zip(rows, scored.collect(), strict=True):
        assert row.doc_id == doc_id and get_scores(row) == pytest.approx(
            reference.scores(text), rel=1e-10
        )
    with pytest.raises(FileExistsError):
        train_language_model(documents(spark, []), model_dir)


def test_remote_model_scores_match_mounted_model(spark, tmp_path):
    docs = documents(spark, [(1, "a b a c")])
    mounted_model = train_language_model(docs, str(tmp_path / "far-model"), order=1)
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.models.link./all", tmp_path.as_uri()
    )

    remote_model = load_language_model(spark, "viewfs://models/all/far-model")

    assert (
        not remote_model.is_mounted
        and score_documents(docs, remote_model).collect()
        == score_documents(docs, mounted_model).collect()
    )


def test_handles_empty_input(spark, tmp_path):
    model = train_language_model(
        documents(spark, []), str(tmp_path / "model"), order=2, passes=1
    )
    assert score_documents(documents(spark, []), model).collect() == []
    assert get_scores(
        score_documents(documents(spark, [(1, "a b")]), model).first()
    ) == (3, 0, 0.0, 0.0)


def test_ngram_table_round_trips_and_returns_zeros_for_missing_keys(tmp_path):
    rng = np.random.default_rng(0)
    table = NgramTable(tmp_path.as_uri(), shard_bits=3)
    keys = np.unique(
        np.append(
            rng.integers(0, 2**63, 5000, np.uint64), np.array([0, 2**64 - 1], np.uint64)
        )
    )
    statistics = rng.integers(1, 4, (len(STATISTICS), len(keys))) * 2**40
    for shard in range(8):
        shard_mask = table.shard_of(keys) == shard
        table.write(shard, keys[shard_mask], statistics[:, shard_mask])
    values, column_indices = table.look_up(
        np.concatenate([keys[::-1], rng.integers(1, 2**64 - 1, 5000, np.uint64)])
    )
    assert (
        values[:, column_indices[: len(keys)]] == statistics[:, ::-1]
    ).all() and not values[:, column_indices[len(keys) :]].any()


def test_query_matches_reference_on_sample_data(spark, small_dir):
    texts = dict(read_sample_rows(small_dir, "documents", "doc_id", "text"))
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    reference = ReferenceKneserNey(
        [text for doc_id, text in texts.items() if doc_id not in held_out_ids], 3
    )
    rows = language_model_scores(spark, small_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        assert (row.held_out, row.train_tokens) == (
            row.doc_id in held_out_ids,
            reference.size,
        )
        assert get_scores(row) == pytest.approx(
            reference.scores(texts[row.doc_id]), rel=1e-10
        )
        assert row.perplexity == pytest.approx(10 ** (-row.score / row.n_tokens))
