"""Normalise text into templates, replacing numbers, names and units with typed placeholders."""

from enum import IntEnum
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gatehouse.llm.arrays import HashIndex, splitmix64_mix
from gatehouse.llm.words import Words, alphanumeric, hash_words, is_digit, split_words

# English number words.
NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million dozen"""
# Units grouped by dimension. A word is only treated as a unit when it directly follows a number.
UNITS = {
    "length": """mm cm m km meter meters metre metres kilometer kilometers kilometre kilometres centimeters centimetres
        inch inches foot feet ft yard yards mile miles""",
    "mass": "mg g kg gram grams kilogram kilograms ounce ounces oz lb lbs pound pounds ton tons tonne tonnes",
    "volume": "ml l liter liters litre litres gallon gallons pint pints cup cups",
    "time": "second seconds minute minutes min hour hours h day days week weeks month months year years",
    "money": "cent cents dollar dollars euro euros yen rupee rupees usd eur gbp",
    "speed": "mph kph knots",
    "scale": "percent degree degrees",
}
# Pronouns become placeholders too, because they change when a name is substituted.
PRONOUNS = "he she they him her them his hers their himself herself themselves"
# Common sentence-initial words, which are not treated as names even when capitalised.
SENTENCE_STARTERS = """a after all an and as at before but by calculate does each every find for from given how i if in is it on
    so suppose that the then there these this to we what when where which who why with you"""
# Scripts written without spaces between words. Each character is tokenized as a separate word.
UNSPACED_SCRIPTS = r"\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}"
# CJK punctuation and the full-width forms of ASCII punctuation.
CJK_PUNCTUATION = (
    r"\x{3000}-\x{3004}\x{3008}-\x{301F}\x{FF01}-\x{FF0F}\x{FF1A}-\x{FF20}"
)


class TokenKind(IntEnum):
    """Token type. Every kind except ``LITERAL`` is a placeholder."""

    LITERAL = 0
    NUMBER = 1
    NAME = 2
    UNIT = 3
    PRONOUN = 4


class TokenBatch(NamedTuple):
    """A tokenized batch of texts: lowercased words if ``verbatim`` is true, otherwise template tokens.

    ``bounds`` holds each text's token offsets. Token ``t`` spans words ``words[t]`` to ``words[t + 1]`` (exclusive) and
    is ``fixed`` unless it is a placeholder. ``bound`` holds the value of a placeholder that must be substituted
    consistently: a single-word name or a unit's dimension. It is 0 elsewhere, since a multi-word name may recur as any
    of its parts. Verbatim and template tokens share no ``hashes``. A token's ``weight`` is 0.5 for an ideograph or kana,
    0.25 for a letter of an unspaced alphabet, and 1 otherwise.
    """

    verbatim: bool
    bounds: np.ndarray
    words: np.ndarray
    hashes: np.ndarray
    fixed: np.ndarray
    bound: np.ndarray
    weight: np.ndarray


def _mark_token_bytes(data: np.ndarray) -> np.ndarray:
    """Return a mask of letters, digits, and separators inside numbers such as 1,250.50 or 3/4."""
    token_mask = alphanumeric(data)
    digit_mask = is_digit(data)
    between_digits = np.flatnonzero(digit_mask[:-2] & digit_mask[2:]) + 1
    token_mask[between_digits] |= np.isin(data[between_digits], list(b".,/:"))
    return token_mask


def _pad_unspaced_scripts(texts: pa.Array) -> pa.Array:
    """Add spaces around characters of unspaced scripts, all of which take at least three bytes in UTF-8."""
    if np.frombuffer(texts.buffers()[2] or b"", np.uint8).max(initial=0) < 0xE0:
        return texts
    texts = pc.replace_substring_regex(texts, f"[{CJK_PUNCTUATION}]", ", ")
    return pc.replace_substring_regex(texts, f"[{UNSPACED_SCRIPTS}]", r" \0 ")


def _compute_word_weights(words: Words) -> np.ndarray:
    weights = np.ones(len(words.starts), np.float32)
    three_byte_indices = np.flatnonzero(words.ends - words.starts == 3)
    lead_bytes = words.data[words.starts[three_byte_indices]]
    weights[three_byte_indices] = np.select(
        [lead_bytes > 0xE1, lead_bytes >= 0xE0], [0.5, 0.25], 1
    )
    return weights


def _find_token_starts(words: Words, kinds: np.ndarray) -> np.ndarray:
    """Return each template token's first word index, plus the end offset. "Mary Ann" and "twenty-five" are single tokens."""
    candidates = np.flatnonzero(
        (kinds[1:] == kinds[:-1])
        & np.isin(kinds[1:], [TokenKind.NUMBER, TokenKind.NAME])
    )
    separator_offsets = words.ends[candidates]
    should_merge = (words.starts[candidates + 1] == separator_offsets + 1) & np.isin(
        words.data[separator_offsets], list(b" \n-")
    )
    is_token_start = np.ones(len(kinds) + 1, bool)
    is_token_start[candidates[should_merge] + 1] = False
    is_token_start[words.bounds] = True
    return np.flatnonzero(is_token_start)


class Canonicaliser:
    """Tokenizes texts both verbatim and as templates. Punctuation only ends placeholders, and case only identifies names."""

    def __init__(self) -> None:
        word_lists = [
            (SENTENCE_STARTERS, TokenKind.LITERAL),
            (NUMBER_WORDS, TokenKind.NUMBER),
            (PRONOUNS, TokenKind.PRONOUN),
        ]
        word_lists += [(units, TokenKind.UNIT) for units in UNITS.values()]
        words = split_words(pa.array([text for text, _ in word_lists]))
        self.lexicon = HashIndex(hash_words(words))
        self.list_of = np.repeat(np.arange(len(word_lists)), np.diff(words.bounds))
        self.kind_of = np.array([kind for _, kind in word_lists], np.uint8)[
            self.list_of
        ]

    def __call__(self, texts: pa.Array) -> tuple[TokenBatch, TokenBatch]:
        texts = _pad_unspaced_scripts(pa.concat_arrays([texts]))
        words = split_words(pc.utf8_lower(texts), _mark_token_bytes)
        word_hashes = hash_words(words)
        weights = _compute_word_weights(words)
        kinds = np.zeros(len(word_hashes), np.uint8)
        kinds[hash_words(split_words(texts, _mark_token_bytes)) != word_hashes] = (
            TokenKind.NAME
        )
        kinds[is_digit(words.data[words.starts])] = TokenKind.NUMBER
        positions, lexicon_indices = self.lexicon.find(word_hashes)
        kinds[positions] = self.kind_of[lexicon_indices]
        follows_number = (kinds[positions - 1] == TokenKind.NUMBER) & ~np.isin(
            positions, words.bounds
        )
        kinds[positions[(kinds[positions] == TokenKind.UNIT) & ~follows_number]] = (
            TokenKind.LITERAL
        )

        template_hashes = ~word_hashes
        placeholders = np.flatnonzero(kinds)
        template_hashes[placeholders] = splitmix64_mix(kinds[placeholders])
        bindings = word_hashes * (kinds == TokenKind.NAME)
        is_unit = kinds[positions] == TokenKind.UNIT
        bindings[positions[is_unit]] = self.list_of[lexicon_indices[is_unit]]
        num_words = len(word_hashes)
        token_offsets = _find_token_starts(words, kinds)
        bounds = np.searchsorted(token_offsets, words.bounds)
        starts = token_offsets[:-1]
        bindings = bindings[starts] * (np.diff(token_offsets) == 1)
        all_fixed = np.ones(num_words, bool)
        no_bindings = np.zeros_like(word_hashes)
        return (
            TokenBatch(
                True,
                words.bounds,
                np.arange(num_words + 1),
                word_hashes,
                all_fixed,
                no_bindings,
                weights,
            ),
            TokenBatch(
                False,
                bounds,
                token_offsets,
                template_hashes[starts],
                kinds[starts] == TokenKind.LITERAL,
                bindings,
                weights[starts],
            ),
        )
