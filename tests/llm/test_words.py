"""Tests for the vectorised text helpers against a Python reference."""

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, count, count_if

from gatehouse.llm.arrays import HashIndex, iter_text_slices
from gatehouse.llm.bloom import bloom_prefilter
from gatehouse.llm.sampling import bounded_sample
from gatehouse.llm.words import alphanumeric, hash_windows, hash_words, split_words
from tests.builders import collect_sorted_rows
from tests.llm.corpus import extract_words

TEXTS = st.lists(
    st.none() | st.text("aaab \t\n\x0b\r\x00\x1c\xa0é𠮷", max_size=60), max_size=6
)


def to_word_lists(words) -> list[list[str]]:
    decoded_words = [
        bytes(words.data[start:end]).decode()
        for start, end in zip(words.starts, words.ends)
    ]
    return [
        decoded_words[start:end] for start, end in zip(words.bounds, words.bounds[1:])
    ]


@given(TEXTS)
def test_split_words_matches_regex_reference(texts):
    assert to_word_lists(split_words(pa.array(texts, pa.string()))) == [
        extract_words(text) for text in texts
    ]


@given(TEXTS, st.integers(1, 3))
def test_window_hashes_match_iff_windows_are_equal(texts, width):
    words = split_words(pa.array(texts, pa.string()))
    rows, offsets, hashes = hash_windows(hash_words(words), words.bounds, width)
    windows = [
        tuple(extract_words(texts[row])[offset : offset + width])
        for row, offset in zip(rows, offsets)
    ]
    assert len(windows) == sum(
        max(len(extract_words(text)) - width + 1, 0) for text in texts
    )
    assert len(set(windows)) == len(set(hashes)) == len(set(zip(windows, hashes)))


def test_alphanumeric_words_exclude_unicode_punctuation_and_symbols():
    assert to_word_lists(
        split_words(pa.array(["“Née”\xa0¿5€, x_y—𠮷"]), alphanumeric)
    ) == [["Née", "5", "x", "y", "𠮷"]]


def test_slices_cover_all_texts_without_splitting_them():
    texts = pa.array(["aaaa", None, "b" * 25, "", "cc"])
    assert [
        texts[row_slice].to_pylist() for row_slice in iter_text_slices(texts, 10)
    ] == [["aaaa", None, "b" * 25], ["", "cc"]]


def test_hash_index_distinguishes_hashes_with_equal_low_bits():
    positions, key_indices = HashIndex(np.array([9, -5])).find(
        np.array([-5, 9 + (1 << 40), 9, 1])
    )
    assert (positions.tolist(), key_indices.tolist()) == ([0, 2], [1, 0])


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    filtered_df = bloom_prefilter(
        spark.range(100_000), "id", spark.range(0, 100_000, 10)
    )
    member_count, total_count = filtered_df.agg(
        count_if(col("id") % 10 == 0), count("*")
    ).first()
    assert member_count == 10_000 and total_count < 10_500


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    first, second = (
        collect_sorted_rows(
            bounded_sample(spark.range(9000, numPartitions=n), "id", 500)
        )
        for n in (1, 7)
    )
    assert first == second and 450 < len(first) <= 500
