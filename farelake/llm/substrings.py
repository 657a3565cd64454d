"""Cross-document substring deduplication using prefix doubling (Karp, Miller and Rosenberg, 1972).

A window of words can only be a duplicate if both its halves are, so only the shortest windows are extracted from the
texts. Each level keeps the windows that occur in two or more documents and merges adjacent pairs into candidates of
twice the length, identified by a 64-bit hash of the pair's hashes. One level overlaps its halves to match the removal
threshold exactly. Iteration continues until no candidates remain, which also bounds each document's longest repeat.

Map-side deduplication avoids hot keys, even for a window shared by a third of the corpus: a task resolves locally every
occurrence that has an earlier one in the same batch, and shuffles only the first to the bucket for that hash.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm.batches import (
    RECORDS_PER_BUCKET,
    Records,
    to_binary_array,
    get_bucket_count,
    combine,
    estimate_word_count,
    from_binary_array,
    group_hashes,
    hash_words,
    is_whitespace,
    pack_records,
    packed_schema,
    select_records,
    positions_in_runs,
    find_run_starts,
    slice_batches,
    materialize_packed,
    unpack_records,
)
from farelake.llm.expressions import text_or_empty
from farelake.operators.joins import materialize_lookup
from farelake.session import materialize, release, eager_shuffle_cleanup

# `name` is the window's hash. `variant` distinguishes different texts that share an id, and is 0 if the id is unique.
WINDOW_FIELDS = {
    "name": np.uint64,
    "doc_id": np.int64,
    "variant": np.int64,
    "start": np.int32,
    "state": np.uint8,
}
UNMATCHED, ORIGINAL, COPIED = range(3)

SPANS_TYPE = "array<struct<start: int, end: int>>"
# Per-document output of a level: the spans of its copied windows and its candidates for the next level.
LEVEL_SCHEMA = f"doc_id long, variant long, spans {SPANS_TYPE}, candidates long, starts binary, names binary"
RESULT_SCHEMA = f"doc_id long, text string, n_words long, n_removed long, spans {SPANS_TYPE}, longest_repeat int"


def remove_duplicate_substrings(
    documents: DataFrame,
    window: int = 13,
    first_length: int = 4,
    passes: int = 2,
    records_per_bucket: int = RECORDS_PER_BUCKET,
) -> DataFrame:
    """Remove every sequence of `window` words that also occurs in a document with a smaller `doc_id`.

    Output columns: `doc_id`, the remaining `text` with its original whitespace, `n_words` before removal, `n_removed`,
    the removed `spans` as zero-based word offsets, and `longest_repeat`: the window length of the last level at which
    the document had a copied window, or 0 if none. The longest copied sequence is at least that long and less than
    twice as long.

    Sequences are matched exactly against the original input; repeats within one document are kept. Null text is treated
    as empty. Null ids have no ordering, so those rows are excluded from matching and returned intact. Rows that share
    an id are not deduplicated against each other, and each produces an output row. Other columns are ignored.

    Only the first level processes every word. It is shuffled in `passes` sequential parts to limit disk usage.
    """
    if min(window, first_length, passes) < 1:
        raise ValueError("window, first_length and passes must be positive")
    texts = _with_variants(documents)
    # A window's target bucket depends on its batch, so a retried task must see the same batches.
    sorted_texts = texts.filter("doc_id IS NOT NULL").sortWithinPartitions(
        "doc_id", "variant"
    )
    level_matches = []
    with eager_shuffle_cleanup(documents.sparkSession):
        for length, level_df in _iter_levels(
            sorted_texts, window, first_length, passes, records_per_bucket
        ):
            if length >= window:
                spans = (
                    F.col("spans") if length == window else F.lit(None).cast(SPANS_TYPE)
                )
                matches = level_df.filter(F.size("spans") > 0).select(
                    "doc_id", "variant", spans.alias("spans")
                )
                level_matches.append(
                    materialize(matches.withColumn("length", F.lit(length)))
                )
        spans_to_remove = materialize_lookup(
            reduce(DataFrame.union, level_matches)
            .groupBy("doc_id", "variant")
            .agg(
                F.first("spans", ignorenulls=True).alias("spans"),
                F.max("length").alias("longest_repeat"),
            )
        )
    release(*level_matches)
    return (
        texts.join(spans_to_remove, ["doc_id", "variant"], "left")
        .withColumn("spans", F.coalesce("spans", F.array()))
        .fillna(0, ["longest_repeat"])
        .mapInArrow(_remove_spans_from_batches, RESULT_SCHEMA)
    )


def _with_variants(documents: DataFrame) -> DataFrame:
    texts = documents.select(
        F.col("doc_id").cast("long"), text_or_empty(documents).alias("text")
    )
    duplicate_ids = materialize_lookup(
        texts.groupBy("doc_id").count().filter("count > 1")
    )
    variant = F.when(F.col("count") > 1, F.xxhash64("text")).otherwise(0)
    return texts.join(duplicate_ids, "doc_id", "left").select(
        "doc_id", variant.alias("variant"), "text"
    )


def _iter_levels(
    texts: DataFrame,
    window: int,
    first_length: int,
    passes: int,
    records_per_bucket: int,
) -> Iterator[tuple[int, DataFrame]]:
    """Yield each level's length and DataFrame, at least up to `window`. Each is released once the next is built."""

    def get_step(length: int) -> int:
        return min(length, window - length) if length < window else length

    def materialize_level(duplicates: DataFrame, length: int) -> DataFrame:
        step = get_step(length)
        by_document = duplicates.groupBy("bucket")
        return materialize_packed(
            by_document.applyInArrow(
                lambda packed: _extend_windows(packed, length, step), LEVEL_SCHEMA
            )
        )

    length = min(first_length, window)
    num_buckets = get_bucket_count(
        estimate_word_count(texts) // passes, records_per_bucket
    )
    parts = [
        materialize_packed(
            _find_duplicate_windows(
                texts,
                partial(_text_windows, length=length, part=part, parts=passes),
                num_buckets,
            )
        )
        for part in range(passes)
    ]
    level_df = materialize_level(reduce(DataFrame.union, parts), length)
    release(*parts)
    yield length, level_df

    while (
        num_candidates := level_df.agg(F.sum("candidates")).first()[0] or 0
    ) or length < window:
        length += get_step(length)
        duplicates = _find_duplicate_windows(
            level_df,
            _candidate_windows,
            get_bucket_count(num_candidates, records_per_bucket),
        )
        previous_df = level_df
        level_df = materialize_level(duplicates, length)
        release(previous_df)
        yield length, level_df
    release(level_df)


def _find_duplicate_windows(
    df: DataFrame,
    extract_windows: Callable[[Iterator[pa.RecordBatch]], Iterator[Records]],
    num_buckets: int,
) -> DataFrame:
    """Return the windows of `df` that occur under two or more ids, as packed records bucketed by document."""

    def get_document_buckets(windows: Records) -> np.ndarray:
        return combine(windows["doc_id"], windows["variant"]) % np.uint64(num_buckets)

    def partition_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for windows in map(_update_window_states, extract_windows(batches)):
            hash_buckets = windows["name"] % np.uint64(num_buckets)
            yield pack_records(
                windows,
                WINDOW_FIELDS,
                np.where(
                    windows["state"] == COPIED,
                    get_document_buckets(windows),
                    hash_buckets,
                ),
            )

    def select_duplicates(packed: pa.Table) -> pa.Table:
        windows = _update_window_states(unpack_records(packed, WINDOW_FIELDS))
        windows = select_records(windows, np.flatnonzero(windows["state"] != UNMATCHED))
        return pa.table(
            pack_records(windows, WINDOW_FIELDS, get_document_buckets(windows))
        )

    schema = packed_schema(WINDOW_FIELDS)
    return (
        df.mapInArrow(partition_windows, schema)
        .groupBy("bucket")
        .applyInArrow(select_duplicates, schema)
    )


def _text_windows(
    batches: Iterator[pa.RecordBatch], length: int, part: int, parts: int
) -> Iterator[Records]:
    """Yield the windows of `length` words that belong to hash partition `part` out of `parts`."""
    for batch in slice_batches(batches, "text"):
        word_hashes, word_counts = hash_words(batch["text"])
        window_hashes = word_hashes
        for offset in range(1, length):
            window_hashes = combine(window_hashes[:-1], word_hashes[offset:])
        row_indices = np.repeat(np.arange(len(batch)), word_counts)
        starts = positions_in_runs(word_counts)
        in_bounds = (starts + length <= word_counts[row_indices])[: len(window_hashes)]
        selected = np.flatnonzero(
            in_bounds
            & ((window_hashes >> np.uint64(48)).astype(np.uint16) % parts == part)
        )
        yield {
            "name": window_hashes[selected],
            "start": starts[selected],
            **_get_document_keys(batch, row_indices[selected]),
        }


def _candidate_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[Records]:
    for batch in slice_batches(batches, "names"):
        yield {
            "name": from_binary_array(batch["names"], np.uint64),
            "start": from_binary_array(batch["starts"], np.int32),
            **_get_document_keys(
                batch, np.repeat(np.arange(len(batch)), batch["candidates"].to_numpy())
            ),
        }


def _get_document_keys(batch: pa.RecordBatch, row_indices: np.ndarray) -> Records:
    return {name: batch[name].to_numpy()[row_indices] for name in ("doc_id", "variant")}


def _update_window_states(windows: Records) -> Records:
    """Update each window's `state` by comparing document ids among windows with the same hash. States never decrease."""
    order, group_starts = group_hashes(windows["name"])
    doc_ids = windows["doc_id"][order]
    group_sizes = np.diff(group_starts, append=len(order))
    min_ids, max_ids = (
        np.repeat(ufunc.reduceat(doc_ids, group_starts), group_sizes)
        for ufunc in (np.minimum, np.maximum)
    )
    state = np.empty(len(order), np.uint8)
    state[order] = np.where(
        doc_ids > min_ids, COPIED, np.where(max_ids > min_ids, ORIGINAL, UNMATCHED)
    )
    return windows | {"state": np.maximum(state, windows.get("state", UNMATCHED))}


def _extend_windows(packed: pa.Table, length: int, step: int) -> pa.Table:
    """Build the level's row for each document in a bucket, pairing duplicates `step` words apart into candidates."""
    windows = unpack_records(packed, WINDOW_FIELDS)
    doc_indices = (
        pc.dictionary_encode(combine(windows["doc_id"], windows["variant"]))
        .indices.to_numpy()
        .astype(np.int64)
    )
    positions = doc_indices << 32 | windows["start"]
    order = np.argsort(positions)
    order = order[find_run_starts(positions[order])]
    windows = select_records(windows, order)
    positions = positions[order]
    doc_starts = find_run_starts(positions >> 32)

    right_indices = np.minimum(
        np.searchsorted(positions, positions + step), len(positions) - 1
    )
    extendable = np.flatnonzero(positions[right_indices] == positions + step)
    offsets = np.searchsorted(extendable, doc_starts)
    return pa.table(
        {
            "doc_id": windows["doc_id"][doc_starts],
            "variant": windows["variant"][doc_starts],
            "spans": _covered_spans(
                positions[windows["state"] == COPIED], length, len(doc_starts)
            ),
            "candidates": np.diff(offsets, append=len(extendable)),
            "starts": to_binary_array(windows["start"][extendable], offsets),
            "names": to_binary_array(
                combine(
                    windows["name"][extendable],
                    windows["name"][right_indices[extendable]],
                ),
                offsets,
            ),
        }
    )


def _covered_spans(positions: np.ndarray, length: int, num_docs: int) -> pa.Array:
    """Merge windows into word spans per document. `positions` are sorted and encoded as doc_index * 2 ** 32 + start."""
    first_positions = positions[np.diff(positions, prepend=-length - 1) > length]
    last_positions = positions[
        np.diff(positions, append=np.iinfo(np.int64).max) > length
    ]
    spans = pa.StructArray.from_arrays(
        [first_positions.astype(np.int32), last_positions.astype(np.int32) + length],
        ["start", "end"],
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(first_positions >> 32, np.arange(num_docs + 1)).astype(
            np.int32
        ),
        spans,
    )


def _remove_spans_from_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        spans = batch["spans"].to_pylist()
        cleaned_texts, n_words = zip(
            *map(
                _remove_spans, batch["text"].cast(pa.large_binary()).to_pylist(), spans
            )
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": pa.array(cleaned_texts, pa.binary()).view(pa.string()),
                "n_words": pa.array(n_words, pa.int64()),
                "n_removed": pa.array(
                    [
                        sum(span["end"] - span["start"] for span in doc_spans)
                        for doc_spans in spans
                    ],
                    pa.int64(),
                ),
                "spans": batch["spans"],
                "longest_repeat": batch["longest_repeat"],
            }
        )


def _remove_spans(text: bytes, spans: list[dict]) -> tuple[bytes, int]:
    """Remove the words in `spans` and their trailing whitespace; return the text and its original word count."""
    is_space = is_whitespace(np.frombuffer(b" " + text, np.uint8))
    offsets = np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text))
    bounds = [
        0,
        *(offsets[span[side]] for span in spans for side in ("start", "end")),
        len(text),
    ]
    return (
        b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2])),
        len(offsets) - 1,
    )
