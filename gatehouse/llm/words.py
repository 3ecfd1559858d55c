"""Vectorised word tokenisation and hashing, without allocating a Python object per word."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, coalesce, lit, regexp_count, split

from gatehouse.llm.arrays import (
    GOLDEN_GAMMA,
    counts_to_offsets,
    enumerate_groups,
    splitmix64_mix,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_WORD_END = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words(NamedTuple):
    """Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` has the words from ``bounds[t]`` to ``bounds[t + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def count_words(text: Column) -> Column:
    """Return the number of words in a text, or 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("bigint")


def first_words(text: Column, count: Column) -> Column:
    """Truncate a text after its first ``count`` words, preserving the original whitespace."""
    return array_join(F.slice(split(text, _WORD_END), 1, count.cast("int")), "")


def not_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that ``WORD_PATTERN`` matches."""
    return (data - np.uint8(0x09) > 4) & (data != 0x20)


def is_digit(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII digit bytes."""
    return data - np.uint8(ord("0")) < 10


def alphanumeric(data: np.ndarray) -> np.ndarray:
    """Return a mask of alphanumeric UTF-8 bytes. All non-ASCII counts, except U+0080 to U+00BF and U+2000 to U+20BF."""
    mask = ((data | 0x20) - np.uint8(ord("a")) < 26) | is_digit(data) | (data >= 0x80)
    latin1_symbol_starts = np.flatnonzero(data == 0xC2)
    general_symbol_starts = np.flatnonzero((data[:-1] == 0xE2) & (data[1:] <= 0x82))
    mask[latin1_symbol_starts[:, None] + np.arange(2)] = False
    mask[general_symbol_starts[:, None] + np.arange(3)] = False
    return mask


def split_words(
    texts: pa.Array, is_word_byte: Callable[[np.ndarray], np.ndarray] = not_space
) -> Words:
    """Tokenise an array of texts into words. A null text produces no words."""
    encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    # Pad the buffer so that an eight-byte read from the start of any word stays in bounds.
    data = np.frombuffer(b" ".join([b"", *encoded, b" " * 8]), np.uint8)
    word_mask = is_word_byte(data)
    edges = np.flatnonzero(word_mask[1:] != word_mask[:-1]) + 1
    starts = edges[0::2].copy()
    ends = edges[1::2].copy()
    return Words(
        data,
        starts,
        ends,
        np.searchsorted(starts, counts_to_offsets([len(text) + 1 for text in encoded])),
    )


def _uint64_windows(words: Words) -> np.ndarray:
    """Return a strided view of the eight bytes at each offset as a little-endian uint64."""
    return np.ndarray(len(words.data) - 7, "<u8", words.data, strides=(1,))


def hash_stems(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and prefix hashes of words with at least ``length`` bytes, the prefix length (at most 8)."""
    word_indices = np.flatnonzero(words.ends - words.starts >= length)
    return word_indices, splitmix64_mix(
        _uint64_windows(words)[words.starts[word_indices]] & _LOW_BYTE_MASKS[length]
    )


def hash_words(words: Words) -> np.ndarray:
    """Return a 64-bit hash of each whole word."""
    windows = _uint64_windows(words)
    lengths = words.ends - words.starts
    hashes = splitmix64_mix(
        windows[words.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    long_indices = np.flatnonzero(lengths > 8)
    tail_block_counts = (lengths[long_indices] - 1) // 8
    word_indices, block_indices = enumerate_groups(tail_block_counts)
    offsets = 8 * (block_indices + 1)
    blocks = (
        windows[words.starts[long_indices][word_indices] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[long_indices][word_indices] - offsets, 8)]
    )
    hashes[long_indices] += np.add.reduceat(
        splitmix64_mix(blocks + offsets.astype(np.uint64) * GOLDEN_GAMMA),
        counts_to_offsets(tail_block_counts)[:-1],
    )
    return splitmix64_mix(hashes)


def hash_windows(
    hashes: np.ndarray, bounds: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, first word position and hash of every word n-gram within each text."""
    window_count = max(len(hashes) - ngram_size + 1, 0)
    window_hashes = hashes[:window_count].copy()
    for offset in range(1, ngram_size):
        window_hashes *= GOLDEN_GAMMA
        window_hashes += hashes[offset : offset + window_count]
    text_indices, positions = enumerate_groups(
        np.maximum(np.diff(bounds) - ngram_size + 1, 0)
    )
    return (
        text_indices,
        positions,
        splitmix64_mix(window_hashes[bounds[text_indices] + positions]),
    )
