"""Tests for repeated passage removal against a brute-force reference."""

import hashlib
import random
import re

import pytest

from gatehouse.llm.queries import repeated_passage_removals
from gatehouse.llm.repeated_passages import remove_repeated_passages
from gatehouse.llm.tables import read_corpus
from gatehouse.sources.storage import stage
from tests.builders import collect_sorted_rows
from tests.llm.corpus import create_documents_df, random_words, text, extract_words


def brute_force_passage_removals(rows, window):
    def extract_ngrams(doc_text):
        words = extract_words(doc_text)
        return [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    min_doc_ids = {}
    for doc_id, doc_text in rows:
        for ngram in extract_ngrams(doc_text) if doc_id is not None else ():
            min_doc_ids[ngram] = min(min_doc_ids.get(ngram, doc_id), doc_id)
    for doc_id, doc_text in rows:
        starts = [
            i
            for i, ngram in enumerate(extract_ngrams(doc_text))
            if doc_id is not None and min_doc_ids[ngram] < doc_id
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(window)
        }
        words = extract_words(doc_text)
        yield doc_id, " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        ), len(words), len(removed_positions)


def assert_matches_brute_force(spark, rows, window, **options):
    docs_df = create_documents_df(spark, rows, "shard", "owner", "n_words", "key")
    actual = collect_sorted_rows(
        remove_repeated_passages(docs_df, window, **options),
        "doc_id",
        "text",
        "n_words",
        "n_removed",
    )
    assert sorted(actual, key=repr) == sorted(
        brute_force_passage_removals(rows, window), key=repr
    )


def test_removes_exact_whole_word_matches_from_later_documents_only(spark):
    rows = [
        (5, "x a\tb\n\nc y a b c"),
        (-2, "a b c d a b c"),
        (7, "A b c. a b xa b c"),
        (9, "b c y a"),
    ]
    assert collect_sorted_rows(
        remove_repeated_passages(create_documents_df(spark, rows), 3),
        "doc_id",
        "text",
        "removed",
    ) == [
        (-2, "a b c d a b c", []),
        (5, "x y", [{"start": 1, "end": 4}, {"start": 5, "end": 8}]),
        (7, "A b c. a b xa b c", []),
        (9, "", [{"start": 0, "end": 4}]),
    ]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("shard_bytes", [500, 1 << 20])
def test_removes_overlapping_repeats_regardless_of_shard_count(spark, shard_bytes):
    ids = random.Random(1).sample(range(-500, 500), 150)
    rows = [
        (doc_id, " ".join(random_words(doc_id, doc_id % 60, vocabulary=4)))
        for doc_id in ids
    ]
    assert_matches_brute_force(spark, rows, 6, shard_bytes=shard_bytes)


def test_removes_overlapping_repeats_with_two_stage_shuffle(spark):
    rows = [
        (doc_id, " ".join(random_words(doc_id, doc_id % 60, vocabulary=4)))
        for doc_id in range(-70, 70)
    ]
    assert_matches_brute_force(
        spark, [*rows, (99, None), (None, rows[0][1])], 6, shard_bytes=1000, fan_out=2
    )


@pytest.mark.usefixtures("as_if_large")
def test_texts_are_shuffled_once_and_partition_count_scales_with_size(spark):
    rows = [(doc_id, text(doc_id % 50, 40)) for doc_id in range(200)]
    shard_count = spark.sparkContext.defaultParallelism + 3
    shard_bytes = sum(len(doc_text.encode()) for _, doc_text in rows) // shard_count + 1
    cleaned_df = remove_repeated_passages(
        stage(create_documents_df(spark, rows)), shard_bytes=shard_bytes
    )
    assert sum(row.n_removed for row in cleaned_df.collect()) == 150 * 40
    final_plan = (
        cleaned_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert re.search(r"ReusedExchange \[doc_id#\w+, text#", final_plan)
    assert "hashpartitioning(shard" not in final_plan
    assert cleaned_df.rdd.getNumPartitions() == shard_count


def test_handles_nulls_duplicate_rows_and_texts_exceeding_automaton_size(spark):
    long_text = text(1, 200_000)
    shared_text = text(2, 13)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, shared_text),
        (4, shared_text),
        (4, shared_text),
        (5, shared_text),
        (5, shared_text),
    ]
    rows += [
        (2**62, f"own {long_text} words"),
        (6, long_text),
        (7, "la " * 5000),
        (8, "la " * 7000),
        (9, text(2, 12)),
    ]
    assert_matches_brute_force(spark, rows, 13)


def test_handles_empty_input(spark):
    assert_matches_brute_force(spark, [], 13)


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    expected = brute_force_passage_removals(
        collect_sorted_rows(
            read_corpus(spark, sample_dir, "documents"), "doc_id", "text"
        ),
        13,
    )
    assert collect_sorted_rows(repeated_passage_removals(spark, sample_dir)) == [
        (doc_id, n_words, n_removed, hashlib.sha256(cleaned_text.encode()).hexdigest())
        for doc_id, cleaned_text, n_words, n_removed in expected
    ]
