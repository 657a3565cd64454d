"""An unpruned interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998), trained in Spark.

Orders are counted from highest to lowest, each with map-side aggregation followed by a shuffle on the n-gram hash.
Kneser-Ney needs the continuation counts (distinct neighbours) of each lower-order n-gram. These equal its raw count if
all higher-order n-grams are unique, so only repeated n-grams emit a correction for their prefix and suffix.

Scoring needs no shuffle: workers memory-map the tables and look up each batch of n-grams in sorted order.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import islice
from typing import NamedTuple
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.llm.batches import (
    get_bucket_count,
    combine,
    estimate_word_count,
    group_hashes,
    hash_words,
    pack_records,
    packed_schema,
    positions_in_runs,
    slice_batches,
    materialize_packed,
    unpack_records,
)
from farelake.llm.expressions import text_or_empty
from farelake.llm.ngram_tables import STATISTICS, NgramTable
from farelake.session import release, eager_shuffle_cleanup
from farelake.sources.files import Files

# Sentinel word hashes marking the start and end of a text. The start token is only used as context.
TEXT_START, TEXT_END = 1, 2

OCCURRENCE_FIELDS = {"prefix": np.uint64, "suffix": np.uint64, "count": np.uint32}
CORRECTION_FIELDS = {"key": np.uint64, **dict.fromkeys(STATISTICS[1:], np.int64)}
SCORE_SCHEMA = "n_tokens long, n_known long, base_score double, score double"

WORDS_PER_SHARD = 1_000_000
MIN_SHARD_BITS = 3
# Discounts for adjusted counts of 1, 2 and 3+, used when the corpus is too small or atypical to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)


class NgramStats(NamedTuple):
    """Aggregate statistics for one n-gram order; `n1` to `n4` count the n-grams with that adjusted count."""

    occurrences: int
    distinct: int
    adjusted: int
    n1: int
    n2: int
    n3: int
    n4: int

    def discounts(self) -> tuple[float, ...]:
        counts = (self.n1, self.n2, self.n3, self.n4)
        if not all(counts):
            return FALLBACK_DISCOUNTS
        scale = self.n1 / (self.n1 + 2 * self.n2)
        estimates = tuple(
            k - (k + 1) * scale * counts[k] / counts[k - 1] for k in (1, 2, 3)
        )
        return estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS


@dataclass(frozen=True)
class LanguageModel:
    """A saved model: the location of its tables and the statistics for each order, starting with unigrams."""

    uri: str
    shard_bits: int
    tallies: tuple[NgramStats, ...]

    @property
    def train_tokens(self) -> int:
        return self.tallies[0].occurrences

    @property
    def is_mounted(self) -> bool:
        """Whether workers can memory-map the tables in place. Otherwise, Spark copies them to each executor."""
        return self.uri.startswith("file:")

    def score(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Score batches of `doc_id` and `text`, yielding the rows for `score_documents`."""
        model_dir = (
            self.uri
            if self.is_mounted
            else SparkFiles.get(unquote(self.uri.rpartition("/")[2]))
        )
        tables = [
            _get_ngram_table(model_dir, order, self.shard_bits)
            for order in range(1, len(self.tallies) + 1)
        ]
        base_total = self.train_tokens + 0.5 * (self.tallies[0].distinct + 1)
        for batch in slice_batches(batches, "text"):
            tokens, positions = _tokenize(batch["text"])
            counts, probabilities = self._predict(tables, tokens, positions)
            is_predicted, text_starts = positions > 0, np.flatnonzero(positions == 0)
            per_token = {
                "n_tokens": np.ones(len(tokens), np.int64),
                "n_known": (counts > 0).astype(np.int64),
                "base_score": np.log10((counts + 0.5) / base_total),
                "score": np.log10(probabilities),
            }
            sums = {
                name: np.add.reduceat(values * is_predicted, text_starts)
                for name, values in per_token.items()
            }
            yield pa.record_batch({"doc_id": batch["doc_id"], **sums})

    def _predict(
        self, tables: list[NgramTable], tokens: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each token's training count and its probability given the preceding tokens."""
        unigrams = self.tallies[0]
        # Unigrams are interpolated with a uniform distribution over the vocabulary plus one unknown word.
        probabilities = np.full(len(tokens), 1 / (unigrams.distinct + 1))
        contexts = np.array(
            [
                [unigrams.adjusted],
                [unigrams.n1],
                [unigrams.n2],
                [unigrams.distinct - unigrams.n1 - unigrams.n2],
            ]
        )
        context_idx = np.zeros(len(tokens), np.int64)
        for context_len, (table, order_stats, (_, _, keys)) in enumerate(
            zip(tables, self.tallies, _iter_ngram_keys(tokens))
        ):
            statistics, columns = table.look_up(keys)
            if context_len == 0:
                counts = statistics[0][columns]
            discounts = np.array([0, *order_stats.discounts()])
            discounted_counts = (
                statistics[1] - discounts[np.minimum(statistics[1], 3)]
            )[columns]
            total = contexts[0][context_idx]
            backoff_mass = (discounts[1:] @ contexts[1:])[context_idx]
            has_context = (total > 0) & (positions >= context_len)
            np.divide(
                discounted_counts + backoff_mass * probabilities,
                total,
                out=probabilities,
                where=has_context,
            )
            contexts = statistics[2:]
            context_idx = np.roll(columns, 1)
        return counts, probabilities


def train_language_model(
    documents: DataFrame,
    model_dir: str,
    order: int = 3,
    passes: int = 2,
    words_per_shard: int = WORDS_PER_SHARD,
) -> LanguageModel:
    """Count every n-gram in the `text` of `documents` and save the model to `model_dir`, a new path on shared storage.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end-of-text token appended. Null texts are treated
    as empty, and rows are not deduplicated. With empty input, every token is unknown and has probability 1.

    Each order above unigrams is shuffled in `passes` sequential parts to limit disk usage.
    """
    spark = documents.sparkSession
    files = Files(documents.sparkSession)
    if min(order, passes) < 1:
        raise ValueError("order and passes must be positive")
    if files.exists(model_dir):
        raise FileExistsError(f"{model_dir} exists already")
    texts = documents.select(text_or_empty(documents).alias("text"))
    shard_bits = max(
        MIN_SHARD_BITS,
        (
            get_bucket_count(estimate_word_count(texts), words_per_shard) - 1
        ).bit_length(),
    )
    # An empty packed row per shard ensures that every shard is written, even if no n-gram hashes to it.
    empty_rows = spark.range(1 << shard_bits, numPartitions=1).select(
        F.col("id").alias("bucket"),
        *(F.lit(b"").alias(name) for name in CORRECTION_FIELDS),
    )
    stats_by_order, prev_results = [], []
    with eager_shuffle_cleanup(spark):
        for length in range(order, 0, -1):
            table = _get_ngram_table(files.uri(model_dir), length, shard_bits)
            corrections = reduce(
                DataFrame.union,
                [df.filter("tally IS NULL").drop("tally") for df in prev_results],
                empty_rows,
            )
            parts = passes if length > 1 else 1
            results = [
                materialize_packed(
                    _count(texts, corrections, table, length, part, parts)
                )
                for part in range(parts)
            ]
            sums = [
                F.sum(F.col("tally")[index]) for index in range(len(NgramStats._fields))
            ]
            stats_by_order.insert(
                0, list(reduce(DataFrame.union, results).agg(*sums).first())
            )
            release(*prev_results)
            prev_results = results
    release(*prev_results)
    files.write_json(
        f"{model_dir}/model.json", {"shard_bits": shard_bits, "tallies": stats_by_order}
    )
    return load_language_model(spark, model_dir)


def load_language_model(spark: SparkSession, model_dir: str) -> LanguageModel:
    files = Files(spark)
    metadata = files.read_json(f"{model_dir}/model.json")
    return LanguageModel(
        files.uri(model_dir),
        metadata["shard_bits"],
        tuple(NgramStats(*sums) for sums in metadata["tallies"]),
    )


def score_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Score the full `text` of every row, regardless of `doc_id`. Null texts count as empty; other columns are ignored.

    Columns: `doc_id`; `n_tokens`, including the end token; `n_known`, the tokens seen in training; `score`, the log10
    probability of the text; its `perplexity` per token; and `base_score`, the baseline score under a unigram model with
    add-0.5 smoothing.
    """
    if not model.is_mounted:
        documents.sparkSession.sparkContext.addFile(model.uri, recursive=True)
    texts = documents.select("doc_id", text_or_empty(documents).alias("text"))
    scored = texts.mapInArrow(
        model.score, f"doc_id {texts.dtypes[0][1]}, {SCORE_SCHEMA}"
    )
    return scored.withColumn(
        "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    )


def _get_ngram_table(uri: str, order: int, shard_bits: int) -> NgramTable:
    return NgramTable(f"{uri}/order-{order}", shard_bits)


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed tokens, with start and end tokens around each text, and each token's position in its text."""
    words, counts = hash_words(pc.ascii_lower(texts))
    positions = positions_in_runs(counts + 2)
    is_start = positions == 0
    tokens = np.where(is_start, np.uint64(TEXT_START), np.uint64(TEXT_END))
    tokens[~is_start & ~np.roll(is_start, -1)] = words
    return tokens, positions


def _iter_ngram_keys(
    tokens: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the prefix, suffix and full keys of the n-gram ending at each token, for order 1, 2, and so on.

    Keys are invalid where the n-gram would begin before the start of its text.
    """
    prefixes, suffixes = np.zeros_like(tokens), tokens
    while True:
        keys = combine(prefixes, suffixes)
        yield prefixes, suffixes, keys
        prefixes, suffixes = np.roll(keys, 1), keys


def _count(
    texts: DataFrame,
    corrections: DataFrame,
    table: NgramTable,
    length: int,
    part: int,
    parts: int,
) -> DataFrame:
    """Write the shards for one pass. Return their corrections for the next lower order and a `tally` per shard."""

    def write_shard(
        key: tuple, occurrences: pa.Table, shard_corrections: pa.Table
    ) -> pa.Table:
        return _write_shard(
            table, length, key[0].as_py(), occurrences, shard_corrections
        )

    count_partition = partial(
        _count_occurrences, table=table, length=length, part=part, parts=parts
    )
    return (
        texts.mapInArrow(count_partition, packed_schema(OCCURRENCE_FIELDS))
        .groupBy("bucket")
        .cogroup(corrections.filter(F.col("bucket") % parts == part).groupBy("bucket"))
        .applyInArrow(
            write_shard, f"{packed_schema(CORRECTION_FIELDS)}, tally array<long>"
        )
    )


def _count_occurrences(
    batches: Iterator[pa.RecordBatch],
    table: NgramTable,
    length: int,
    part: int,
    parts: int,
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        tokens, positions = _tokenize(batch["text"])
        prefixes, suffixes, keys = next(
            islice(_iter_ngram_keys(tokens), length - 1, None)
        )
        selected_idx = np.flatnonzero(
            (positions >= length - 1) & (table.shard_of(keys) % parts == part)
        )
        sort_order, starts = group_hashes(keys[selected_idx])
        unique_idx = selected_idx[sort_order[starts]]
        counts = np.diff(starts, append=len(selected_idx))
        records = {
            "prefix": prefixes[unique_idx],
            "suffix": suffixes[unique_idx],
            "count": counts,
        }
        yield pack_records(records, OCCURRENCE_FIELDS, table.shard_of(keys[unique_idx]))


def _write_shard(
    table: NgramTable,
    length: int,
    shard: int,
    occurrences: pa.Table,
    corrections: pa.Table,
) -> pa.Table:
    ngrams = unpack_records(occurrences, OCCURRENCE_FIELDS)
    deltas = unpack_records(corrections, CORRECTION_FIELDS)
    keys = combine(ngrams["prefix"], ngrams["suffix"])
    unique_idx, (count,) = _sum_by_key(keys, ngrams["count"][np.newaxis])
    keys = keys[unique_idx]

    statistics = np.outer([1, 1, 1, 1, 0, 0], count)
    delta_idx, delta_sums = _sum_by_key(
        deltas["key"], np.stack([deltas[name] for name in STATISTICS[1:]])
    )
    statistics[1:, np.searchsorted(keys, deltas["key"][delta_idx])] += delta_sums
    if length == 1:
        statistics[:2, ngrams["suffix"][unique_idx] == TEXT_START] = 0
    table.write(shard, keys, statistics)

    count, adjusted = statistics[:2]
    repeated_idx = np.flatnonzero((count > 1) & (length > 1))
    lower_order_keys = (
        ngrams[field][unique_idx[repeated_idx]] for field in ("prefix", "suffix")
    )
    shard_stats = [
        count.sum(),
        np.count_nonzero(count),
        adjusted.sum(),
        *(np.sum(adjusted == k) for k in (1, 2, 3, 4)),
    ]
    packed = pa.table(
        _compute_corrections(
            table, *lower_order_keys, count[repeated_idx], adjusted[repeated_idx]
        )
    )
    return pa.concat_tables(
        [packed, pa.table({"tally": [np.array(shard_stats)]})],
        promote_options="default",
    )


def _compute_corrections(
    table: NgramTable,
    prefixes: np.ndarray,
    suffixes: np.ndarray,
    count: np.ndarray,
    adjusted: np.ndarray,
) -> pa.RecordBatch:
    """Compute corrections for the next lower order, which counts a repeated n-gram as `count` neighbours, not one."""
    zeros = np.zeros_like(count)
    prefix_deltas = [
        zeros,
        adjusted - count,
        (adjusted == 1) - count,
        adjusted == 2,
        adjusted > 2,
    ]
    suffix_deltas = [1 - count, zeros, zeros, zeros, zeros]
    keys = np.concatenate([prefixes, suffixes])
    unique_idx, delta_sums = _sum_by_key(
        keys, np.hstack([prefix_deltas, suffix_deltas])
    )
    records = dict(zip(CORRECTION_FIELDS, [keys[unique_idx], *delta_sums]))
    return pack_records(records, CORRECTION_FIELDS, table.shard_of(records["key"]))


def _sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a representative index and the summed columns of `values` for each distinct key, in ascending order."""
    sort_order, starts = group_hashes(keys)
    return sort_order[starts], np.add.reduceat(
        values.take(sort_order, axis=1), starts, axis=1, dtype=np.int64
    )
