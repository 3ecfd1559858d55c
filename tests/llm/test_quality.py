"""Tests for text statistics against a Python reference, and for robust outlier detection on injected outliers."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from gatehouse.llm.quality import evaluate_quality, text_statistics
from gatehouse.llm.queries import quality_verdicts
from gatehouse.llm.robust_covariance import chi_squared_quantile, fit_robust_covariance
from gatehouse.llm.tables import read_corpus
from tests.builders import evaluate_column_function, create_df, collect_sorted_rows
from tests.llm.corpus import random_words, text, with_conflicting_columns, extract_words

SCHEMA = "doc_id bigint, text string, lang string, source string"
BASE_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def base_statistics(value):
    words = extract_words(value)
    lines = [line for line in (value or "").split("\n") if extract_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", value or ""))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_statistics_match_python_reference(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("aa𠮷#  \n\r\x0b\xa0", k=length)) for length in range(200)
    ]
    texts += [
        None,
        "a a a",
        "a a a a",
        "x\n x\nx\n \n \n",
        " ".join(random_words(1, 60_000, vocabulary=60)),
    ]
    actual = evaluate_column_function(spark, text_statistics, texts)
    assert [tuple(row[name] for name in BASE_METRIC_COLUMNS) for row in actual] == list(
        map(base_statistics, texts)
    )


def test_chi_squared_quantiles():
    assert [
        chi_squared_quantile(0.975, 6),
        chi_squared_quantile(0.5, 1),
    ] == pytest.approx([14.449, 0.455], abs=1e-3)


@pytest.mark.usefixtures("as_if_large")
def test_robust_covariance_tolerates_20_percent_outliers(spark):
    rng = np.random.default_rng(0)
    inliers = rng.multivariate_normal([1, -2], [[1, 0.9], [0.9, 1]], 2400)
    outliers = rng.normal([3, -5], 0.2, (600, 2))
    rows = [(1, point) for point in np.vstack([inliers, outliers]).tolist()] + [
        (2, [7.0, 7.0])
    ] * 3
    estimates_df = fit_robust_covariance(
        create_df(spark, "group bigint, point array<double>", rows), 2, 0.75, 0.01
    )
    (_, centre, precision), constant_group = collect_sorted_rows(estimates_df)
    covariance = np.linalg.inv(np.reshape(precision, (2, 2)))
    assert centre == pytest.approx([1, -2], abs=0.1)
    assert covariance[0, 1] / np.sqrt(
        covariance[0, 0] * covariance[1, 1]
    ) == pytest.approx(0.9, abs=0.03)
    assert constant_group == (2, [7, 7], pytest.approx([10_000, 0, 0, 10_000]))


def test_robust_covariance_matches_exhaustive_search_on_small_group(spark):
    rng = np.random.default_rng(1)
    inliers = rng.multivariate_normal([0, 0], [[4, 1.5], [1.5, 1]], 12)
    points = np.vstack([inliers, rng.normal([-2, 4], 1, (4, 2))])
    best_subset = min(
        map(np.array, combinations(points, 12)),
        key=lambda subset: np.linalg.det(np.cov(subset.T)),
    )
    points_df = create_df(
        spark,
        "group bigint, point array<double>",
        [(1, point) for point in points.tolist()],
    )
    [(_, centre, precision)] = collect_sorted_rows(
        fit_robust_covariance(points_df, 2, 0.75, 0.01, reweight=False)
    )
    ratios = np.linalg.inv(np.reshape(precision, (2, 2))) / np.cov(best_subset.T)
    assert centre == pytest.approx(
        best_subset.mean(axis=0)
    ) and ratios == pytest.approx(ratios[0, 1], rel=0.05)


def test_rejects_document_that_only_violates_group_correlation(spark):
    def make_catalogue_text(seed: int, n_capitalised: int, n_digits: int) -> str:
        words = enumerate(random_words(seed, 600))
        return " ".join(
            (word.title() if i < n_capitalised else word) + "1" * (i < n_digits)
            for i, word in words
        )

    inliers = [
        make_catalogue_text(seed, 100 + 3 * seed, 100 + 3 * seed) for seed in range(100)
    ]
    rows = [
        (doc_id, value, "en", "shop")
        for doc_id, value in enumerate([*inliers, make_catalogue_text(1, 330, 170)])
    ]
    assert collect_sorted_rows(
        evaluate_quality(create_df(spark, SCHEMA, rows)).filter("NOT kept"), "doc_id"
    ) == [(100,)]


def test_detects_outliers_per_group_and_classifies_edge_cases(spark):
    def make_table_text(seed):
        return " | ".join(random_words(seed, 60 + seed))

    inliers = [(text(seed, 50 + seed), "en", None) for seed in range(80)]
    inliers += [(make_table_text(seed), "en", "tables") for seed in range(60)] + [
        (text(1, 30_000), "en", None)
    ]
    inliers += [
        (text(seed, 50 + seed), None, f"small {seed % 20}") for seed in range(80)
    ]
    outliers = [(make_table_text(1), "en", None)] * 100 + [
        (text(1, 90), "en", "tables"),
        (make_table_text(2), None, "alone"),
    ]
    base_failures = [
        (value, "en", None)
        for value in (None, "", text(1, 49), text(1, 30) + " " + text(1, 89))
    ]
    rows = [
        (doc_id, *row) for doc_id, row in enumerate(inliers + outliers + base_failures)
    ]
    verdicts_df = evaluate_quality(
        with_conflicting_columns(
            create_df(spark, SCHEMA, [(None, *inliers[0]), *rows]),
            "group",
            "point",
            "n_words",
        )
    )
    expected = (
        [(False, True)] * (len(inliers) + 1)
        + [(False, False)] * len(outliers)
        + [(True, False)] * len(base_failures)
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(verdicts_df, "doc_id", "base_failed", "kept")
    ] == expected


def test_handles_empty_input(spark):
    assert collect_sorted_rows(evaluate_quality(create_df(spark, SCHEMA, []))) == []


def test_sample_corpus_matches_reference_statistics_and_labels(spark, sample_dir):
    verdicts_df = quality_verdicts(spark, sample_dir)
    docs = collect_sorted_rows(
        read_corpus(spark, sample_dir, "documents"), "doc_id", "text"
    )
    assert collect_sorted_rows(verdicts_df, "doc_id", *BASE_METRIC_COLUMNS) == [
        (doc_id, *base_statistics(value)) for doc_id, value in docs
    ]
    labelled_df = verdicts_df.filter("NOT base_failed").join(
        read_corpus(spark, sample_dir, "labels"), "doc_id"
    )
    pass_rates = dict(
        labelled_df.selectExpr("quality", "int(kept)")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert pass_rates[1] > 0.97 and pass_rates[0] < 0.1
