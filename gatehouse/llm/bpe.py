"""Byte-pair encoding (BPE) and decoding, using an inverted index from each pair to its positions.

Instead of encoding word by word, a task concatenates the distinct words in a block of its partition and applies each
merge once, to every occurrence in the block.
"""

from heapq import heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from gatehouse.llm.arrays import counts_to_offsets, mark_run_starts, iter_text_slices
from gatehouse.llm.byte_vocabulary import Vocabulary, pretokenize_texts

BLOCK_BYTES = 16 << 20

# Sentinels for a word separator and for the right-hand position of a merged pair. Neither is part of any pair.
_GAP, _ABSORBED = -1, -2
_IDS_PER_SLICE = 1 << 20


def encode_texts(
    docs: DataFrame, vocabulary: Vocabulary, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Add an ``ids`` column with the token ids of the full ``text``, exactly matching the ``tokenizers`` library.

    No special tokens are added, but one that appears literally in a text is encoded as its own id. No shuffle is
    needed. A task indexes about ``block_bytes`` of text at a time, or a single longer text. The block size affects
    memory use but never the result.

    Null or empty texts produce no ids, and invalid UTF-8 is read as U+FFFD. Duplicate rows are preserved, and empty
    input gives empty output. Other columns pass through, but an existing ``ids`` column is overwritten.
    """

    @arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        blocks = (
            _encode_block(texts[rows], vocabulary)
            for rows in iter_text_slices(texts, block_bytes)
        )
        return pa.chunked_array(
            [ids for block in blocks for ids in block], pa.list_(pa.int32())
        ).combine_chunks()

    return docs.withColumn("ids", encode(make_valid_utf8("text")))


def decode_ids(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a ``decoded`` column with the text decoded from ``ids``, including special tokens.

    Null and unknown ids are skipped, and a null or empty list decodes to an empty string. Invalid UTF-8 becomes U+FFFD.
    Duplicate rows are preserved. Other columns pass through, but an existing ``decoded`` column is overwritten.
    """
    token_bytes = pa.concat_arrays(
        [vocabulary.spellings, pa.array([b""], vocabulary.spellings.type)]
    )

    @arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        offsets = counts_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())[
            :-1
        ]
        slice_bounds = [
            *np.flatnonzero(mark_run_starts(offsets // _IDS_PER_SLICE)),
            len(ids),
        ]
        slices = (ids[start:end] for start, end in pairwise(slice_bounds))
        return pa.array(
            [text for chunk in slices for text in _decode_id_lists(chunk, token_bytes)],
            pa.string(),
        )

    return docs.withColumn("decoded", decode("ids"))


def _decode_id_lists(ids: pa.Array, token_bytes: pa.Array) -> list[str]:
    """Decode lists of token ids. The last entry of ``token_bytes`` is the empty value used for unknown ids."""
    unknown_id = len(token_bytes) - 1
    flat_ids = ids.flatten().fill_null(unknown_id).to_numpy()
    decoded_tokens = token_bytes.take(
        np.where((flat_ids >= 0) & (flat_ids < unknown_id), flat_ids, unknown_id)
    )
    _, offsets, data = decoded_tokens.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        counts_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
    ]
    return [
        str(data[start:end], "utf-8", "replace")
        for start, end in pairwise(bounds.tolist())
    ]


def _encode_block(texts: pa.Array, vocabulary: Vocabulary) -> list[pa.Array]:
    """Encode a block of texts into one array of token ids per slice. Each distinct word is encoded only once."""
    words, text_bounds = zip(
        *(
            pretokenize_texts(texts[rows], vocabulary)
            for rows in iter_text_slices(texts)
        )
    )
    dict_encoded = pa.concat_arrays(words).dictionary_encode()
    tokens = _encode_words(dict_encoded.dictionary, vocabulary)
    encoded = []
    for (start, end), bounds in zip(
        pairwise(counts_to_offsets([len(chunk) for chunk in words])), text_bounds
    ):
        word_tokens = tokens.take(dict_encoded.indices[start:end])
        encoded.append(
            pa.ListArray.from_arrays(
                word_tokens.offsets.take(bounds), word_tokens.values
            )
        )
    return encoded


def _encode_words(words: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    bounds = counts_to_offsets(pc.binary_length(words).to_numpy())
    data = np.frombuffer(words.buffers()[2] or b"", np.uint8, bounds[-1])
    symbols = np.insert(vocabulary.byte_ids[data], bounds, _GAP)
    gap_positions = bounds + np.arange(len(bounds))

    added_tokens = pa.array(
        [token.encode() for token in vocabulary.added_tokens], pa.binary()
    )
    for word_idx, token_id in zip(
        pc.index_in(added_tokens, words).to_pylist(), vocabulary.added_tokens.values()
    ):
        if word_idx is not None:
            symbols[gap_positions[word_idx] + 1 : gap_positions[word_idx + 1]] = (
                _ABSORBED
            )
            symbols[gap_positions[word_idx] + 1] = token_id

    PairIndex(symbols, vocabulary.merges).merge_all()
    token_positions = np.flatnonzero(symbols >= 0)
    return pa.ListArray.from_arrays(
        np.searchsorted(token_positions, gap_positions).astype(np.int32),
        symbols[token_positions],
    )


class PairIndex:
    """A doubly linked list of symbols, with ``_GAP`` at both ends, and an index of each mergeable pair's positions.

    Pairs are keyed by merge rank and located by their left symbol. A merge indexes the new pairs it creates. Entries it
    invalidates are removed lazily, when their own rank is processed.
    """

    def __init__(self, symbols: np.ndarray, merges: np.ndarray):
        self.symbols, self.merges = symbols, merges
        positions = np.arange(len(symbols), dtype=np.int32)
        self.before = positions - 1
        self.after = positions + 1
        keys = _pack_pair_keys(merges[:, 0], merges[:, 1])
        self.ranks = np.argsort(keys).astype(np.int32)
        self.keys = np.append(keys[self.ranks], np.iinfo(np.int64).max)
        self.occurrences: dict[int, list[np.ndarray]] = {}
        self.active_ranks: list[int] = []
        self._enter(positions[:-1])

    def merge_all(self) -> None:
        """Apply all applicable merges to ``symbols`` in place, in ascending rank order."""
        symbols = self.symbols
        before = self.before
        after = self.after
        while self.active_ranks:
            rank = heappop(self.active_ranks)
            left, right, merged = self.merges[rank].tolist()
            positions = np.concatenate(self.occurrences.pop(rank))
            positions = positions[
                (symbols[positions] == left) & (symbols[after[positions]] == right)
            ]
            if not len(positions):
                continue
            if left == right:
                positions = self._without_overlaps(np.unique(positions))
            right_positions = after[positions]
            symbols[positions], symbols[right_positions] = merged, _ABSORBED
            after[positions] = next_positions = after[right_positions]
            before[next_positions] = positions
            self._enter(np.concatenate([before[positions], positions]))

    def _enter(self, positions: np.ndarray) -> None:
        keys = _pack_pair_keys(
            self.symbols[positions], self.symbols[self.after[positions]]
        )
        key_indices = self.keys.searchsorted(keys)
        is_mergeable = self.keys[key_indices] == keys
        ranks = self.ranks[key_indices[is_mergeable]]
        order = ranks.argsort()
        ranks = ranks[order]
        positions = positions[is_mergeable][order]
        start = 0
        while start < len(ranks):
            rank = ranks[start]
            end = ranks.searchsorted(rank, "right")
            postings = self.occurrences.setdefault(int(rank), [])
            if not postings:
                heappush(self.active_ranks, int(rank))
            postings.append(positions[start:end])
            start = end

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Drop overlaps from sorted ``positions``, keeping every other pair from the left in each run of one symbol."""
        indices = np.arange(len(positions))
        is_run_start = np.append(True, self.after[positions[:-1]] != positions[1:])
        return positions[
            (indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0
        ]


def _pack_pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left.astype(np.int64) << 32) + right
