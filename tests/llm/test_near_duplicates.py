"""Tests for near-duplicate grouping against a brute-force all-pairs reference."""

import random
from itertools import combinations

import numpy as np
import pytest

from gatehouse.llm import near_duplicates
from gatehouse.llm.near_duplicates import (
    LEAF_SIZE,
    MAX_DEPTH,
    _iter_prefix_neighbours,
    group_near_duplicates,
)
from gatehouse.llm.queries import near_duplicate_groups
from gatehouse.llm.tables import read_corpus
from gatehouse.session import session_settings
from tests.builders import collect_sorted_rows
from tests.llm.corpus import create_documents_df, random_words, text, extract_words


def brute_force_duplicate_groups(rows, threshold_percent):
    shingles = {}
    for doc_id, doc_text in rows:
        words = [word.encode().lower() for word in extract_words(doc_text)]
        shingles[doc_id] = {
            hash(tuple(words[i : i + 5]))
            for i in range(max(len(words) - 4, bool(words)))
        }
    group_ids = {doc_id: doc_id for doc_id in shingles}
    for (left_id, left), (right_id, right) in combinations(shingles.items(), 2):
        overlap = len(left & right)
        if (
            group_ids[left_id] != group_ids[right_id]
            and overlap
            and 100 * overlap >= threshold_percent * (len(left) + len(right) - overlap)
        ):
            min_id, max_id = sorted([group_ids[left_id], group_ids[right_id]])
            group_ids = {
                doc_id: min_id if group_id == max_id else group_id
                for doc_id, group_id in group_ids.items()
            }
    return sorted(
        (doc_id, len(shingles[doc_id]), group_ids[doc_id], group_ids[doc_id] == doc_id)
        for doc_id, _ in rows
    )


def apply_random_edits(
    words: list[str], num_edits: int, rng: random.Random
) -> list[str]:
    words = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice(
            [[], [f"new{rng.randrange(3)}"], [words[index], "extra"]]
        )
    return words


@pytest.mark.usefixtures("as_if_large")
def test_dense_clusters_and_transitive_chains_match_brute_force(spark):
    rng = random.Random(5)
    without_original = [
        apply_random_edits(random_words(1, 150), rng.randint(1, 4), rng)
        for _ in range(250)
    ]
    with_original = [
        apply_random_edits(random_words(2, 100), rng.randint(0, 3), rng)
        for _ in range(250)
    ]
    chain = [random_words(3, 120)]
    for _ in range(60):
        chain.append(apply_random_edits(chain[-1], 1, rng))
    texts = [" ".join(words) for words in without_original + with_original + chain]
    rows = list(zip(rng.sample(range(5000), len(texts)), texts))
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "97"}
    ):
        assert collect_sorted_rows(
            group_near_duplicates(create_documents_df(spark, rows), 0.85)
        ) == brute_force_duplicate_groups(rows, 85)


def make_templated_documents(num_docs: int) -> list[tuple[int, str]]:
    """Generate documents from a template with 20 four-valued fields. Every tenth resamples only 1-4 fields of the previous one."""
    rng = random.Random(3)
    template = random_words(1, 200)
    rows = []
    for doc_id in range(num_docs):
        for field in rng.sample(
            range(20), rng.randint(1, 4) if doc_id % 10 == 9 else 20
        ):
            template[10 * field + 5] = f"value{rng.randrange(4)}"
        rows.append((doc_id, " ".join(template)))
    return rows


@pytest.fixture
def met(monkeypatch) -> list[int]:
    """Record the number of rows joined by each candidate search over densely clustered documents."""
    candidate_counts = []
    original_plausible = near_duplicates._plausible
    monkeypatch.setattr(
        near_duplicates,
        "_plausible",
        lambda *args: candidate_counts.append(args[0].count())
        or original_plausible(*args),
    )
    return candidate_counts


def test_templated_documents_match_brute_force_with_few_candidate_pairs(
    spark, met, scratch_tables
):
    rows = make_templated_documents(1500)
    assert collect_sorted_rows(
        group_near_duplicates(create_documents_df(spark, rows), 0.85)
    ) == brute_force_duplicate_groups(rows, 85)
    assert len(met) > 1 and sum(met) < 100 * len(rows)
    assert scratch_tables() == 1


def test_handles_threshold_boundary_and_edge_case_rows(spark):
    long_text = text(9, 100_000)
    rows = [
        (1, text(1, 24)),
        (2, text(1, 21)),
        (3, text(2, 104)),
        (4, text(2, 88)),
        (5, "One TWO"),
        (6, "one\ntwo "),
    ]
    rows += [
        (7, "É"),
        (8, "é"),
        (9, None),
        (10, None),
        (11, " "),
        (12, long_text),
        (13, long_text + " end"),
        (13, long_text + " end"),
    ]
    docs_df = create_documents_df(
        spark, [*rows, (None, "one two")], "node", "size", "digest", "kept"
    )
    actual = collect_sorted_rows(group_near_duplicates(docs_df, 0.85))
    assert actual == [(None, 1, None, True), *brute_force_duplicate_groups(rows, 85)]
    assert [doc_id for doc_id, _, _, is_kept in actual if not is_kept] == [2, 6, 13, 13]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(group_near_duplicates(create_documents_df(spark, []))) == []
    )


def test_identical_paths_yield_bounded_number_of_pairs_per_row():
    num_pairs = sum(
        len(left)
        for left, *_ in _iter_prefix_neighbours(np.zeros((5000, MAX_DEPTH), np.uint16))
    )
    assert num_pairs <= 5000 * (LEAF_SIZE + 1)


def test_sample_corpus_groups_match_brute_force(spark, sample_dir):
    rows = collect_sorted_rows(
        read_corpus(spark, sample_dir, "documents"), "doc_id", "text"
    )
    assert collect_sorted_rows(
        near_duplicate_groups(spark, sample_dir)
    ) == brute_force_duplicate_groups(rows, 85)
