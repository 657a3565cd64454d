import zlib

import numpy as np
import pytest

from farelake.llm import quality
from farelake.llm.byte_network import STRIDE, ByteNetwork, fit_network
from farelake.llm.quality import (
    TrainingConfig,
    drop_low_quality,
    train_classifier,
    with_quality_score,
)
from farelake.llm.queries import quality_scores
from farelake.session import local_frame
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)

# Synthetic noise that marks a text as low quality regardless of where it appears.
SYMBOL_NOISE = " #@#@# "


def labels(spark, rows):
    return local_frame(spark, rows, "doc_id long, label int")


@pytest.fixture(scope="module")
def blot_detector():
    texts = [
        generate_text(seed, seed % 37)
        + (" " if seed % 2 else SYMBOL_NOISE)
        + generate_text(-seed, seed % 41)
        for seed in range(200)
    ]
    return fit_network(
        [text.encode() for text in texts], np.arange(200) % 2, 200, 16, 0.01, seed=0
    )


@pytest.fixture
def samples_drawn(monkeypatch):
    samples = []
    monkeypatch.setattr(
        quality,
        "fit_network",
        lambda texts, targets, *_: samples.append(list(zip(texts, targets))),
    )
    return samples


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(
        *(w + rng.normal(0, 0.1, w.shape) for w in ByteNetwork.untrained(rng))
    )
    texts = [b"", b"short", rng.bytes(STRIDE), rng.bytes(300)]
    targets = np.array([0, 1, 1, 0])

    def compute_loss(model):
        return -np.log(np.abs(1 - targets - model.probabilities(texts))).mean()

    for name, gradient in network.gradients(texts, targets)._asdict().items():
        delta = rng.normal(0, 1e-7, gradient.shape)
        model_plus, model_minus = (
            network._replace(**{name: getattr(network, name) + sign * delta})
            for sign in (1, -1)
        )
        assert (
            compute_loss(model_plus) - compute_loss(model_minus)
        ) / 2 == pytest.approx((gradient * delta).sum(), rel=1e-4), name


def test_score_covers_entire_long_text_and_is_independent_of_batch(blot_detector):
    text = generate_text("long", 6000).encode()
    noisy_texts = [
        text[:pos] + SYMBOL_NOISE.encode() + text[pos:]
        for pos in (0, STRIDE - 3, 20_000, len(text))
    ]
    clean_score, *noisy_scores = blot_detector.probabilities([text, *noisy_texts])
    assert all(score < clean_score - 1e-4 for score in noisy_scores)
    assert blot_detector.probabilities([text])[0] == pytest.approx(
        clean_score, abs=1e-6
    )


def test_scores_edge_case_rows_and_filters_by_score(spark, blot_detector):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, generate_text(1, 30)),
        (9, generate_text(2, 30)),
        (9, generate_text(2, 9) + SYMBOL_NOISE),
        (9, generate_text(2, 30)),
    ]
    df = with_conflicting_columns(documents(spark, rows), "score")
    scores = [row.score for row in with_quality_score(df, blot_detector).collect()]
    assert all(0 <= score <= 1 for score in scores) and scores[0] == pytest.approx(
        scores[1]
    )
    assert [score >= 0.5 for score in scores[-4:]] == [True, True, False, True]
    expected = [
        (*row, "mine") for row, score in zip(rows, scores, strict=True) if score >= 0.5
    ]
    assert list(map(tuple, drop_low_quality(df, blot_detector).collect())) == expected


def test_training_sample_excludes_invalid_labels(spark, samples_drawn):
    rows = [
        (1, "good"),
        (1, "good"),
        (2, None),
        (3, "disputed"),
        (4, "unmarked"),
        (5, "odd mark"),
        (None, "no id"),
    ]
    label_rows = [
        (1, 1),
        (1, 1),
        (2, 0),
        (3, 0),
        (3, 1),
        (4, None),
        (5, 7),
        (None, 1),
        (99, 1),
    ]
    train_classifier(
        with_conflicting_columns(documents(spark, rows), "label", "lot"),
        labels(spark, label_rows),
    )
    assert sorted(samples_drawn[0]) == [(b"", 0), (b"good", 1)]


def test_training_sample_respects_size_limits_and_ignores_row_order(
    spark, samples_drawn
):
    rows = [(n, f"{n:010}") for n in range(50)]
    labels_df = labels(spark, [(n, n % 2) for n in range(50)])
    train_classifier(documents(spark, rows), labels_df, TrainingConfig(max_rows=20))
    train_classifier(
        documents(spark, rows[::-1]),
        labels_df,
        TrainingConfig(max_rows=20, max_bytes=75),
    )
    assert len(samples_drawn[0]) == 20 and samples_drawn[1] == samples_drawn[0][:7]


def test_handles_empty_input(spark):
    network = train_classifier(documents(spark, []), labels(spark, []))
    assert with_quality_score(documents(spark, []), network).collect() == []
    assert (
        with_quality_score(documents(spark, [(1, "anything")]), network).first().score
        == 0.5
    )


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    rows = {row.doc_id: row for row in quality_scores(spark, sample_dir).collect()}
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in rows.items()
    )
    label_rows = read_sample_rows(sample_dir, "labels", "doc_id", "quality")
    for label, min_recall in ((1, 0.98), (0, 0.85)):
        hits = [
            rows[doc_id].predicted == label
            for doc_id, target in label_rows
            if target == label and rows[doc_id].held_out
        ]
        assert np.mean(hits) >= min_recall
