"""Byte-level BPE vocabulary loading, and pre-tokenization of texts into the words that merges apply to."""

import json
import re
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gatehouse.llm.arrays import to_binary_array, from_binary_array, counts_to_offsets

# Contraction suffixes that form a single word with a word-initial apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_SINGLE_BYTES = [bytes([value]) for value in range(0x100)]
_ASCII_CLASSES = np.array(
    [
        _LETTER * byte.isalpha() + _NUMBER * byte.isdigit() + _SPACE * byte.isspace()
        for byte in _SINGLE_BYTES
    ],
    np.uint8,
)


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary. ``merges`` maps each rank to (left, right, merged) ids, and ``spellings`` maps ids to bytes."""

    byte_ids: np.ndarray
    merges: np.ndarray
    spellings: pa.Array
    added_tokens: dict[str, int]


def load_vocabulary(file: str | Path) -> Vocabulary:
    """Load a ``tokenizers`` JSON file. Raises ``ValueError`` for anything other than plain byte-level BPE."""
    tokenizer = json.loads(Path(file).read_text(encoding="utf-8"))
    _validate_byte_level_bpe(tokenizer)
    token_to_id = tokenizer["model"]["vocab"]
    alphabet = _build_byte_alphabet()
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in tokenizer["model"]["merges"]
    )
    merges = np.array(
        [
            (token_to_id[left], token_to_id[right], token_to_id[left + right])
            for left, right in pairs
        ],
        np.int32,
    ).reshape(-1, 3)
    added_tokens = {
        token["content"]: token["id"] for token in tokenizer["added_tokens"]
    }
    vocab_size = max((token_to_id | added_tokens).values()) + 1

    merge_rank_by_id = np.full(vocab_size, -1)
    merge_rank_by_id[merges[:, 2]] = np.arange(len(merges))
    if (merge_rank_by_id[merges[:, :2]] > np.arange(len(merges))[:, None]).any():
        raise ValueError(
            "A merge uses a token that a later one makes, so ranks cannot be applied in ascending order."
        )

    char_to_byte = {character: byte for byte, character in enumerate(alphabet)}
    token_bytes = [b""] * vocab_size
    for token, token_id in (token_to_id | added_tokens).items():
        byte_values = [char_to_byte.get(character) for character in token]
        token_bytes[token_id] = (
            token.encode() if None in byte_values else bytes(byte_values)
        )
    byte_ids = np.array([token_to_id[character] for character in alphabet], np.int32)
    return Vocabulary(
        byte_ids, merges, pa.array(token_bytes, pa.large_binary()), added_tokens
    )


def _build_byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if visible, otherwise the next unused code point from U+0100."""
    substitutes = map(chr, range(0x100, 0x200))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(0x100))
    ]


def _validate_byte_level_bpe(tokenizer: dict) -> None:
    model = tokenizer["model"]
    pre_tokenizer = tokenizer["pre_tokenizer"] or {}
    added_tokens = tokenizer["added_tokens"]
    component_types = (
        model.get("type"),
        pre_tokenizer.get("type"),
        (tokenizer["decoder"] or {}).get("type"),
    )
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported = {
        "another model, pre-tokenizer or decoder": component_types
        != ("BPE", "ByteLevel", "ByteLevel"),
        "a normalizer": tokenizer["normalizer"] is not None,
        "pre-tokenizer options": pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        "model options": any(model.get(option) for option in model_options),
        "options of added tokens": any(
            token["single_word"] or token["lstrip"] or token["rstrip"]
            for token in added_tokens
        ),
        "bytes without a token": not set(_build_byte_alphabet()).issubset(
            model["vocab"]
        ),
    }
    if violations := [name for name, present in unsupported.items() if present]:
        raise ValueError(
            f"This is not plain byte-level BPE. It has {', '.join(violations)}."
        )


def pretokenize_texts(
    texts: pa.Array, vocabulary: Vocabulary
) -> tuple[pa.Array, np.ndarray]:
    r"""Split texts into words. Return a flat array of words and the offsets that delimit each text in it.

    Nulls are treated as empty, and each added token is one word. The text between added tokens is split by a vectorized
    equivalent of this regex:
    ``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``
    """
    encoded = texts.cast(pa.large_binary()).fill_null(b"")
    data = from_binary_array(encoded, np.uint8)
    text_bounds = counts_to_offsets(pc.binary_length(encoded).to_numpy())
    added_spans = _find_added_token_spans(encoded, text_bounds, vocabulary)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_bounds] = is_boundary[added_spans] = True

    is_word_start = _mark_word_starts(data, is_boundary)
    for start, end in added_spans:
        is_word_start[start + 1 : end] = False
    word_offsets = np.flatnonzero(is_word_start)
    return to_binary_array(data, word_offsets), np.searchsorted(
        word_offsets, text_bounds
    )


def _find_added_token_spans(
    encoded: pa.Array, text_bounds: np.ndarray, vocabulary: Vocabulary
) -> np.ndarray:
    """Return the start and end byte offsets of each added token, using leftmost-longest matching."""
    spans = []
    if vocabulary.added_tokens:
        longest_first = sorted(
            (token.encode() for token in vocabulary.added_tokens), key=len, reverse=True
        )
        pattern = re.compile(b"|".join(map(re.escape, longest_first)))
        for offset, text in zip(text_bounds, encoded.to_pylist()):
            spans += [
                (offset + match.start(), offset + match.end())
                for match in pattern.finditer(text)
            ]
    return np.array(spans, np.int64).reshape(-1, 2)


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return, for each byte, the class of the UTF-8 character it belongs to."""
    classes = _ASCII_CLASSES[data]
    non_ascii = np.flatnonzero(data >= 0x80)
    bounds = np.append(np.flatnonzero(data[non_ascii] >= 0xC0), len(non_ascii))
    characters = to_binary_array(data[non_ascii], bounds).view(pa.string())
    predicates = {
        _LETTER: pc.utf8_is_alpha,
        _NUMBER: pc.utf8_is_numeric,
        _SPACE: pc.utf8_is_space,
    }
    char_classes = sum(
        np.uint8(class_id) * predicate(characters).to_numpy(zero_copy_only=False)
        for class_id, predicate in predicates.items()
    )
    classes[non_ascii] = np.repeat(char_classes, np.diff(bounds))
    return classes


def _mark_word_starts(data: np.ndarray, is_boundary: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a word. Neither words nor lookaheads cross a marked boundary."""
    classes = _classify_bytes(data)
    class_changes = classes[1:] != classes[:-1]
    is_word_start = is_boundary.copy()
    is_word_start[1:-1] |= class_changes & (data[:-1] != ord(" "))

    # If text follows a whitespace run, the run's last character (up to three bytes long) starts a new word.
    last_whitespace = np.flatnonzero(
        class_changes & (classes[:-1] == _SPACE) & ~is_boundary[1:-1]
    )
    for _ in range(2):
        last_whitespace -= data[last_whitespace] & 0xC0 == 0x80
    is_word_start[last_whitespace] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_word_start[:-1])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[data[matches + offset] == byte]
        is_word_start[matches + 1], is_word_start[matches + 1 + len(suffix)] = (
            False,
            True,
        )
    return is_word_start
