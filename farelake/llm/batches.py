"""Vectorized NumPy text processing within tasks, and record packing for word-level shuffles.

One Spark row per word would be several times the size of the word itself. Instead, a task packs all its records for a
bucket into a single row with one binary column per field, and Spark groups the packed rows by bucket.
"""

from collections.abc import Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.session import materialize

# Records maps field names to equal-length arrays; Fields maps them to NumPy dtypes.
Records = dict[str, np.ndarray]
Fields = Mapping[str, type]

# These two limits bound the memory usage of a Python worker.
BYTES_PER_SLICE = 4 * 1024 * 1024
RECORDS_PER_BUCKET = 750_000

BYTES_PER_WORD = 6

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def estimate_word_count(documents: DataFrame) -> int:
    """Estimate the total word count from the text size in bytes, for choosing a bucket count."""
    return (
        documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // BYTES_PER_WORD


def get_bucket_count(
    record_count: int, records_per_bucket: int = RECORDS_PER_BUCKET
) -> int:
    return record_count // records_per_bucket + 1


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about BYTES_PER_SLICE of a non-null string or binary column."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch[column]).to_numpy(), dtype=np.int64
        )
        for start, end in pairwise(
            [*find_run_starts(end_offsets // BYTES_PER_SLICE), len(batch)]
        ):
            yield batch.slice(start, end - start)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every word, in order, and the word count of each text.

    Words are read in 8-byte chunks, and each chunk is hashed with the number of bytes from its start to the word's end.
    """
    joined_text = pc.binary_join(
        pa.ListArray.from_arrays([0, len(texts)], texts), pa.scalar(" ", texts.type)
    )[0]
    text_bytes = np.frombuffer(
        b"".join([b" ", joined_text.as_buffer(), b" " * 8]), np.uint8
    )
    whitespace_mask = is_whitespace(text_bytes)
    word_starts, word_ends = (
        (np.flatnonzero(whitespace_mask[1:] != whitespace_mask[:-1]) + 1)
        .reshape(-1, 2)
        .T
    )
    chunk_counts = (word_ends - word_starts + 7) >> 3
    first_chunk_idx = np.cumsum(chunk_counts) - chunk_counts
    word_idx = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
    offsets = (word_starts - 8 * first_chunk_idx)[word_idx] + np.arange(
        0, 8 * len(word_idx), 8
    )
    remaining = word_ends[word_idx] - offsets
    chunks = np.ndarray(len(text_bytes) - 7, "<u8", text_bytes, strides=1)[
        offsets
    ] & _LOW_BYTE_MASKS.take(remaining, mode="clip")
    hashes = np.diff(
        np.cumsum(combine(remaining, chunks))[first_chunk_idx + chunk_counts - 1],
        prepend=np.uint64(0),
    )
    text_ends = np.cumsum(pc.binary_length(texts).to_numpy() + 1, dtype=np.int64)
    return hashes, np.diff(np.searchsorted(word_starts, text_ends), prepend=0)


def is_whitespace(text_bytes: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (text_bytes == 0x20) | ((text_bytes >= 0x09) & (text_bytes <= 0x0D))


def group_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the 64-bit hashes, and the start of each distinct hash in the sorted order.

    Sorting values is several times faster than `argsort`, so each hash's low bits are replaced with its index. The few
    hashes that differ only in those bits are reordered by a second sort if needed.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    sort_keys = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    sort_keys.sort()
    order = (sort_keys & index_mask).view(np.int64)
    sorted_hashes = hashes[order]
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        order = order[np.argsort(sorted_hashes, kind="stable")]
        sorted_hashes = hashes[order]
    return order, find_run_starts(sorted_hashes)


def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each ordered pair of 64-bit values, using the SplitMix64 constants."""
    mixed = left.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(30)
    mixed += right.view(np.uint64)
    for multiplier, shift in ((0xBF58476D1CE4E5B9, 27), (0x94D049BB133111EB, 31)):
        mixed *= np.uint64(multiplier)
        mixed ^= mixed >> np.uint64(shift)
    return mixed


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run, given the lengths of consecutive runs."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def select_records(records: Records, indexer: np.ndarray) -> Records:
    return {name: values[indexer] for name, values in records.items()}


def packed_schema(fields: Fields) -> str:
    return ", ".join(["bucket long", *(f"{name} binary" for name in fields)])


def materialize_packed(rows: DataFrame) -> DataFrame:
    """Materialize packed numeric columns with zstd, which compresses them far better than Spark's default codec."""
    return materialize(rows, compression="zstd")


def pack_records(
    records: Records, fields: Fields, buckets: np.ndarray
) -> pa.RecordBatch:
    """Pack records into one row per non-empty bucket, preserving order so that runs of equal values compress well."""
    buckets = buckets.astype(np.min_scalar_type(buckets.max(initial=0)))
    order = np.argsort(buckets, kind="stable")
    starts = find_run_starts(buckets[order])
    columns = {
        name: to_binary_array(records[name].astype(dtype, copy=False)[order], starts)
        for name, dtype in fields.items()
    }
    return pa.record_batch(
        {"bucket": buckets[order[starts]].astype(np.int64), **columns}
    )


def unpack_records(packed_rows: pa.Table, fields: Fields) -> Records:
    return {
        name: from_binary_array(packed_rows[name].combine_chunks(), dtype)
        for name, dtype in fields.items()
    }


def to_binary_array(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Split `values` at the `starts` indices and return each segment's bytes as an element of an Arrow binary array."""
    offsets = (np.append(starts, len(values)) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    )


def from_binary_array(cells: pa.Array, kind: type) -> np.ndarray:
    """Concatenate the elements of an Arrow binary array into a NumPy array of dtype `kind`."""
    list_array = pa.ListArray.from_arrays([0, len(cells)], cells)
    return np.frombuffer(
        pc.binary_join(list_array, pa.scalar(b"", cells.type))[0].as_buffer(), kind
    )
