"""Tests for the toxicity model on held-out rows. The insults and their targets are fictional."""

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from gatehouse.llm.factorization import (
    FactorizationMachine,
    SparseRows,
    fit_factorization_machine,
)
from gatehouse.llm.queries import TOXICITY_THRESHOLD, is_held_out, toxicity_scores
from gatehouse.llm.tables import read_corpus
from gatehouse.llm.toxicity import fit_toxicity, score_toxicity
from tests.builders import create_df, collect_sorted_rows
from tests.llm.corpus import create_documents_df, text

LABELS_SCHEMA = "doc_id bigint, toxic int"
# Each insult is toxic with only one group, an interaction that a linear model cannot represent.
PHRASES = [
    ("rotten elves", 1),
    ("filthy gnomes", 1),
    ("rotten gnomes", 0),
    ("filthy elves", 0),
]


def test_factorization_machine_learns_interactions_that_linear_model_cannot():
    columns = np.tile([0, 2, 1, 3, 0, 3, 1, 2], 50)
    features = SparseRows(np.arange(0, 401, 2), columns, np.ones(400))
    labels = np.tile([1.0, 1, 0, 0], 50)
    fits = (fit_factorization_machine(features, labels, 4, rank) for rank in (0, 2))
    linear_probs, pairwise_probs = (
        model.probabilities(features.of_features(feature_ids, 4))
        for feature_ids, model in fits
    )
    assert (
        np.abs(pairwise_probs - labels).max() < 0.1
        and np.abs(linear_probs - labels).max() >= 0.5
    )


def test_score_matches_explicit_pairwise_sum():
    rng = np.random.default_rng(1)
    model = FactorizationMachine(-0.5, rng.normal(size=9), rng.normal(size=(3, 9)))
    dense = rng.random((30, 9)) * (rng.random((30, 9)) < np.linspace(0, 1, 30)[:, None])
    rows, columns = np.nonzero(dense)
    features = SparseRows(
        np.searchsorted(rows, np.arange(31)), columns, dense[rows, columns]
    )
    interaction_weights = model.factors.T @ model.factors
    pairwise_sum = sum(
        interaction_weights[i, j] * dense[:, i] * dense[:, j]
        for i, j in combinations(range(9), 2)
    )
    assert model.probabilities(features) == pytest.approx(
        1 / (1 + np.exp(0.5 - dense @ model.weights - pairwise_sum))
    )


@pytest.mark.parametrize(
    "phrases",
    [
        PHRASES,
        PHRASES + [("", 0)] * 6,
        # Texts that name the group are toxic at the base rate, so the name alone is not predictive.
        [
            ("rotten elves", 1),
            ("rotten", 0),
            ("elves", 0),
            ("elves", 0),
            ("vile", 1),
            ("", 0),
        ],
    ],
)
def test_term_interactions_generalise_to_unseen_texts(spark, phrases):
    examples = [phrases[doc_id % len(phrases)] for doc_id in range(1000)]
    docs_df = create_documents_df(
        spark,
        [
            (doc_id, f"{text(doc_id, 40)} {phrase}!")
            for doc_id, (phrase, _) in enumerate(examples)
        ],
    )
    labels_df = create_df(
        spark, LABELS_SCHEMA, [(doc_id, examples[doc_id][1]) for doc_id in range(800)]
    )
    scores = collect_sorted_rows(
        score_toxicity(
            docs_df.filter("doc_id >= 800"), fit_toxicity(docs_df, labels_df, 700)
        ),
        "doc_id",
        "score",
    )
    assert all(
        (score >= TOXICITY_THRESHOLD) == examples[doc_id][1] for doc_id, score in scores
    )


def test_toxic_near_duplicates_do_not_make_benign_words_toxic(spark):
    benign_text = " ".join(f"{letter}garden" for letter in "abcdefghijklmnopqrstuvxyz")
    rows = [
        (doc_id, text(doc_id, 40) + " rotten" * 2 * (doc_id % 5 == 0))
        for doc_id in range(400)
    ]
    near_duplicates = [
        (doc_id, f"{benign_text} rotten rotten {doc_id % 2}")
        for doc_id in range(400, 600)
    ]
    labels_df = create_df(
        spark,
        LABELS_SCHEMA,
        [(doc_id, int(doc_id % 5 == 0 or doc_id >= 400)) for doc_id in range(600)],
    )
    model = fit_toxicity(create_documents_df(spark, rows + near_duplicates), labels_df)
    unseen_df = create_documents_df(
        spark, [(1, benign_text), (2, text(1000, 40) + " rotten rotten")]
    )
    assert collect_sorted_rows(
        score_toxicity(unseen_df, model), "doc_id", col("score") >= TOXICITY_THRESHOLD
    ) == [(1, False), (2, True)]


def test_handles_nulls_duplicates_and_empty_or_long_texts(spark):
    rows = [
        (doc_id, text(doc_id, 30) + " Rotten" * 2 * (doc_id % 5 == 0))
        for doc_id in range(200)
    ]
    edge_cases = [
        (None, "rotten rotten"),
        (200, None),
        (201, ""),
        (202, text(1, 100_000) + " ROTTEN" * 4),
    ]
    docs_df = create_documents_df(
        spark, [*rows, rows[0], *edge_cases], "score", "toxic"
    )
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(200)] + [
        (0, 0),
        (None, 1),
        (200, 0),
        (201, None),
    ]
    scores = collect_sorted_rows(
        score_toxicity(
            docs_df, fit_toxicity(docs_df, create_df(spark, LABELS_SCHEMA, labels))
        ),
        "doc_id",
        "score",
    )
    assert [doc_id for doc_id, score in scores if score >= TOXICITY_THRESHOLD] == [
        None,
        0,
        *range(0, 200, 5),
        202,
    ]
    assert 0 < dict(scores)[200] == dict(scores)[201]


def test_handles_empty_input(spark):
    model = fit_toxicity(
        create_documents_df(spark, []), create_df(spark, LABELS_SCHEMA, [])
    )
    assert (
        collect_sorted_rows(score_toxicity(create_documents_df(spark, []), model)) == []
    )
    assert (
        score_toxicity(create_documents_df(spark, [(1, "anything")]), model)
        .first()
        .score
        < TOXICITY_THRESHOLD
    )


def test_held_out_accuracy_without_label_leakage(spark, data_root, tmp_path):
    corpus_dir = str(data_root / "sf0.1")
    labels_df = read_corpus(spark, corpus_dir, "labels")
    scored_df = toxicity_scores(spark, corpus_dir)
    positive_rates = dict(
        scored_df.filter("held_out")
        .join(labels_df, "doc_id")
        .groupBy("toxic")
        .avg("predicted")
        .collect()
    )
    assert positive_rates[1] > 0.9 and positive_rates[0] < 0.01

    (tmp_path / "documents.parquet").symlink_to(f"{corpus_dir}/documents.parquet")
    flipped_label = when(is_held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert collect_sorted_rows(
        toxicity_scores(spark, str(tmp_path))
    ) == collect_sorted_rows(scored_df)
