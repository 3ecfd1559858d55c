"""NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# 2**64 divided by the golden ratio.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

SLICE_BYTES = 1 << 20


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on 64-bit integers with pseudorandom output."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def enumerate_groups(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and position within its group, given consecutive group sizes."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return group_ids, np.arange(len(group_ids)) - np.repeat(
        counts_to_offsets(counts)[:-1], counts
    )


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the first row and every row that differs from the previous one."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


class HashIndex:
    """Index for finding a small set of hash keys in a large array. A low-bit lookup table rejects most non-matches."""

    _LOW_BITS = (1 << 20) - 1

    def __init__(self, keys: np.ndarray):
        self.order = np.argsort(keys.view(np.int64))
        self.keys = keys.view(np.int64)[self.order]
        self.possible = np.zeros(self._LOW_BITS + 1, bool)
        self.possible[self.keys & self._LOW_BITS] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices in ``hashes`` that match a key, and the original index of each matched key."""
        hashes = hashes.view(np.int64)
        candidate_indices = np.flatnonzero(self.possible[hashes & self._LOW_BITS])
        key_indices = np.minimum(
            np.searchsorted(self.keys, hashes[candidate_indices]), len(self.keys) - 1
        )
        is_match = self.keys[key_indices] == hashes[candidate_indices]
        return candidate_indices[is_match], self.order[key_indices[is_match]]


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack ``values`` into an Arrow binary array, with one entry per pair of consecutive element offsets."""
    values = np.ascontiguousarray(values)
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)],
    )


def from_binary_array(
    column: pa.Array | pa.ChunkedArray, dtype: np.dtype | str
) -> np.ndarray:
    """Concatenate a binary column's non-null values into a flat NumPy array. Inverse of ``to_binary_array``."""
    return np.frombuffer(b"".join(column.drop_null().to_pylist()), dtype)


def iter_text_slices(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield row slices of about ``target_bytes`` each to bound task memory. Individual texts are never split."""
    offsets = counts_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    slice_starts = np.flatnonzero(mark_run_starts(offsets // target_bytes)).tolist()
    return (slice(start, end) for start, end in pairwise([*slice_starts, len(texts)]))


def split_text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about ``target_bytes`` in its ``text`` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch["text"], target_bytes)
    )
