"""Memory-mapped lookup tables that store the n-grams of one order as sorted hash arrays.

A table is sharded by the leading bits of the hash. Each shard is an array of 64-bit integers: the codebook size, the
codebook of distinct statistics tuples, and one sorted entry per n-gram. An entry holds the remaining hash bits, with
its codebook index in the lowest bits. This dictionary encoding stores each n-gram in eight bytes with exact counts.
"""

import uuid
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem

from farelake.llm.batches import combine, group_hashes, find_run_starts

# Statistics stored per n-gram: its raw count; its adjusted count; and, as a context, the sum of its extensions'
# adjusted counts and the number of extensions with an adjusted count of one, two, and three or more.
STATISTICS = ("count", "adjusted", "total", "once", "twice", "more")
MAX_MAPPED_SHARDS = 8192


@dataclass(frozen=True)
class NgramTable:
    """An n-gram table stored as 2 ** `shard_bits` shard files under `uri`.

    Shards can be written to any file system that Arrow supports. Lookups require a locally mounted one, so workers on
    the same machine share a single copy in the page cache and read only the pages they need.
    """

    uri: str
    shard_bits: int
    _mapped: dict[int, np.ndarray] = field(
        default_factory=dict, compare=False, repr=False
    )

    def shard_of(self, keys: np.ndarray) -> np.ndarray:
        return (keys >> np.uint64(64 - self.shard_bits)).astype(np.uint32)

    def write(self, shard: int, keys: np.ndarray, statistics: np.ndarray) -> None:
        """Write a shard from sorted, distinct `keys`, with one column of `statistics` per key.

        The write is atomic and idempotent, so task retries are safe.
        """
        codes = pc.dictionary_encode(reduce(combine, statistics)).indices.to_numpy()
        codebook_columns = np.zeros(codes.max(initial=-1) + 1, np.int64)
        codebook_columns[codes] = np.arange(len(codes))
        entries = self._remainders(keys, len(codebook_columns)) | codes.astype(
            np.uint64
        )
        fs, folder = FileSystem.from_uri(self.uri)
        fs.create_dir(folder)
        temp_path = f"{folder}/.draft-{uuid.uuid4().hex}"
        with fs.open_output_stream(temp_path) as stream:
            for section in (
                np.int64(len(codebook_columns)),
                statistics[:, codebook_columns],
                entries,
            ):
                stream.write(section.tobytes())
        fs.move(temp_path, f"{folder}/{shard}.bin")

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return one column of statistics per distinct key (zeros if missing), and each input key's column index."""
        order, group_starts = group_hashes(keys)
        unique_keys = keys[order[group_starts]]
        inverse = np.empty_like(order)
        inverse[order] = np.repeat(
            np.arange(len(group_starts)), np.diff(group_starts, append=len(order))
        )
        statistics = np.zeros((len(STATISTICS), len(unique_keys)), np.int64)
        shards = self.shard_of(unique_keys)
        shard_starts = find_run_starts(shards)
        for start, end in zip(shard_starts, [*shard_starts[1:], len(unique_keys)]):
            content = self._read(int(shards[start]))
            n_codes = int(content[0])
            codebook = (
                content[1 : 1 + n_codes * len(STATISTICS)]
                .view(np.int64)
                .reshape(len(STATISTICS), n_codes)
            )
            entries = content[1 + codebook.size :]
            if len(entries):
                remainders = self._remainders(unique_keys[start:end], n_codes)
                # A matching entry differs from the key's remainder only in the code bits, so XOR recovers the code.
                codes = (
                    entries.take(np.searchsorted(entries, remainders), mode="clip")
                    ^ remainders
                )
                statistics[:, start:end] = codebook.take(
                    codes.view(np.int64), axis=1, mode="clip"
                ) * (codes < n_codes)
        return statistics, inverse

    def _remainders(self, keys: np.ndarray, n_codes: int) -> np.ndarray:
        code_bits = np.uint64(n_codes.bit_length())
        return keys << np.uint64(self.shard_bits) >> code_bits << code_bits

    def _read(self, shard: int) -> np.ndarray:
        if shard in self._mapped:
            return self._mapped[shard]
        with pa.memory_map(f"{FileSystem.from_uri(self.uri)[1]}/{shard}.bin") as file:
            content = np.frombuffer(file.read_buffer(), np.uint64)
        if len(self._mapped) < MAX_MAPPED_SHARDS:
            self._mapped[shard] = content
        return content
