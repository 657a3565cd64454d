import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as some

from farelake.llm import batches
from farelake.llm.batches import (
    group_hashes,
    hash_words,
    pack_records,
    slice_batches,
    unpack_records,
)
from tests.llm.corpus import split_words

TEXT_FRAGMENTS = ["a", "aaaaaaaa", "bbbbbbbb", "\0", "é", "\x1c", " ", "\n"]
no_database_settings = settings(database=None, deadline=None)


@no_database_settings
@given(some.lists(some.lists(some.sampled_from(TEXT_FRAGMENTS)).map("".join)))
def test_hashes_are_equal_iff_words_are_equal(texts):
    hashes, counts = hash_words(pa.array(["cut off", *texts], pa.string())[1:])
    words = [word for text in texts for word in split_words(text)]

    assert counts.tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes, strict=True)))
    )


@no_database_settings
@given(some.lists(some.integers(0, 9) | some.integers(0, 2**64 - 1)))
def test_hashes_are_sorted_and_grouped_even_if_only_low_bits_differ(values):
    hashes = np.array(values, np.uint64)
    order, starts = group_hashes(hashes)

    assert hashes[order].tolist() == sorted(values) and hashes[
        order[starts]
    ].tolist() == sorted(set(values))


def test_pack_records_groups_by_bucket_and_preserves_order():
    fields = {"wide": np.uint64, "narrow": np.int8}
    buckets = np.array([70_000, 3, 70_000, 0])
    packed = pa.table(
        pack_records(
            {"wide": np.arange(4) << 60, "narrow": -np.arange(4)}, fields, buckets
        )
    )

    assert packed["bucket"].to_pylist() == [0, 3, 70_000]
    assert unpack_records(packed[1:], fields)["narrow"].tolist() == [-1, 0, -2]
    assert unpack_records(packed[:0], fields)["wide"].tolist() == []


def test_batches_are_sliced_by_size_without_splitting_texts(monkeypatch):
    monkeypatch.setattr(batches, "BYTES_PER_SLICE", 10)
    texts = ["", "four", "four", "four", "x" * 50, "four"]

    slices = [
        batch["text"].to_pylist()
        for batch in slice_batches([pa.record_batch({"text": texts})], "text")
    ]

    assert slices == [texts[:3], texts[3:4], texts[4:]]
