"""Text quality classifier: train a byte-level network on a bounded sample of labelled texts, then score every text."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.llm.batches import slice_batches
from farelake.llm.byte_network import ByteNetwork, fit_network
from farelake.llm.expressions import text_or_empty
from farelake.session import materialize, release

QUALITY_THRESHOLD = 0.5


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. The sample is capped at `max_rows` documents and `max_bytes` of text for any corpus size."""

    max_rows: int = 8192
    max_bytes: int = 32 * 1024 * 1024
    steps: int = 500
    batch_size: int = 16
    learning_rate: float = 0.01
    seed: int = 0


DEFAULT_TRAINING_CONFIG = TrainingConfig()


def train_classifier(
    documents: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = DEFAULT_TRAINING_CONFIG,
) -> ByteNetwork:
    """Train a classifier to predict `labels` (`doc_id`, `label`) using only the `text` column of `documents`.

    Sampling uses a hash of the id, so it is independent of row order. Sampled texts are not truncated.
    Labels other than 0 and 1, null ids and ids with conflicting labels are excluded; duplicate rows count once.
    If there are no valid labels, every text scores 0.5.
    """
    sample_hash = F.xxhash64("doc_id", F.lit(config.seed))
    sampled_labels = (
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .filter(F.col("label").isin(0, 1))
        .join(documents.select("doc_id"), "doc_id", "left_semi")
        .orderBy(sample_hash, "doc_id")
        .limit(config.max_rows)
    )
    texts = documents.select(
        "doc_id", text_or_empty(documents).cast("binary").alias("text")
    )
    candidates = materialize(
        texts.join(F.broadcast(sampled_labels), "doc_id")
        .distinct()
        .withColumn("lot", F.xxhash64(sample_hash, "text"))
    )
    within_limits = (
        candidates.select("lot", F.length("text").alias("bytes"))
        .filter(F.col("bytes") <= config.max_bytes)
        .orderBy("lot")
        .limit(config.max_rows)
        .select("lot", F.sum("bytes").over(Window.orderBy("lot")).alias("bytes_so_far"))
        .filter(F.col("bytes_so_far") <= config.max_bytes)
    )
    sample = (
        candidates.join(F.broadcast(within_limits), "lot", "left_semi")
        .toArrow()
        .sort_by("lot")
    )
    release(candidates)
    return fit_network(
        sample["text"].to_pylist(),
        sample["label"].to_numpy().astype(np.int64),
        config.steps,
        config.batch_size,
        config.learning_rate,
        config.seed,
    )


def with_quality_score(documents: DataFrame, network: ByteNetwork) -> DataFrame:
    """Add or replace the `score` column: the probability that the row's full `text` has label 1.

    Null text is scored as an empty string.
    """
    return documents.withColumn("score", _score(text_or_empty(documents), network))


def drop_low_quality(
    documents: DataFrame, network: ByteNetwork, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Keep rows that score at least `threshold` in `with_quality_score`, leaving their columns unchanged."""
    return documents.filter(_score(text_or_empty(documents), network) >= threshold)


def _score(text: Column, network: ByteNetwork) -> Column:
    @F.arrow_udf("double")
    def predict_probabilities(texts: pa.Array) -> pa.Array:
        batches = slice_batches([pa.record_batch({"text": texts})], "text")
        return pa.array(
            np.concatenate(
                [
                    [],
                    *(
                        network.probabilities(batch["text"].to_pylist())
                        for batch in batches
                    ),
                ]
            )
        )

    return predict_probabilities(text.cast("binary"))
