"""Reject documents whose text statistics are outliers for their language and source, using only Spark SQL."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    flatten,
    inline,
    least,
    length,
    lit,
    log,
    min_by,
    posexplode,
    regexp_count,
    regexp_extract_all,
    rint,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    to_json,
    transform,
    try_divide,
    when,
    xxhash64,
)

from gatehouse.functions.binding import bind_once
from gatehouse.llm.robust_covariance import (
    chi_squared_quantile,
    fit_robust_covariance,
    squared_mahalanobis_distance,
)
from gatehouse.llm.words import WORD_PATTERN
from gatehouse.operators.skew import lookup_join
from gatehouse.sources.storage import stage

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOL_PATTERN = "[#*$%&|<>]"

# Ratios in a document's feature vector, as (numerator, denominator). Their square roots have similar variance.
_RATIO_FEATURES = [
    ("n_symbols", "n_words"),
    ("n_dup_lines", "n_lines"),
    ("n_repeat_words", "n_words"),
    ("n_capitals", "word_chars"),
    ("n_non_letters", "word_chars"),
]
# Added to each denominator, because one duplicate line in three is weaker evidence than ten in thirty.
_RATIO_SMOOTHING = 10
_COUNT_COLUMNS = list(
    dict.fromkeys(name for ratio in _RATIO_FEATURES for name in ratio)
)
_DIMENSIONS = len(_RATIO_FEATURES) + 1
_QUANTISATION_SCALE = 1024


def text_statistics(text: Column) -> Column:
    """Return a struct of counts over the full text, all 0 for null. Words are split on ASCII whitespace.

    ``n_lines`` counts lines containing a word, and ``n_dup_lines`` those that duplicate an earlier line.
    ``n_repeat_words`` counts words covered by a trigram that occurs more than once, including its first occurrence.
    """
    text = coalesce(text, lit(""))

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_non_letters": regexp_count(text, lit(r"[^\p{L}\p{M}\s]")),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *(value.cast("bigint").alias(name) for name, value in counts.items())
        )

    all_words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return bind_once(
        all_words,
        lambda words: bind_once(
            non_blank_lines, lambda lines: build_counts(words, lines)
        ),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams, by sorting the trigrams and comparing adjacent ones."""

    def build_trigram(pos: Column) -> Column:
        return struct(
            concat_ws(" ", words[pos], words[pos + 1], words[pos + 2]).alias("words"),
            pos.alias("at"),
        )

    def count_covered_words(sorted_trigrams: Column) -> Column:
        def get_positions(i: Column) -> Column:
            return sequence(sorted_trigrams[i]["at"], sorted_trigrams[i]["at"] + 2)

        indices = sequence(lit(1), size(sorted_trigrams) - 1)
        duplicate_indices = F.filter(
            indices,
            lambda i: sorted_trigrams[i]["words"] == sorted_trigrams[i - 1]["words"],
        )
        covered_positions = transform(
            duplicate_indices, lambda i: concat(get_positions(i - 1), get_positions(i))
        )
        return size(array_distinct(flatten(covered_positions)))

    trigrams = transform(sequence(lit(0), size(words) - 3), build_trigram)
    return when(
        size(words) > 3, bind_once(sort_array(trigrams), count_covered_words)
    ).otherwise(0)


def evaluate_quality(
    docs: DataFrame,
    by: Sequence[str] = ("lang", "source"),
    confidence: float = 0.9999,
    support_fraction: float = 0.75,
    tied_spread: float = 0.1,
    min_stable_words: int = 600,
    min_group_size: int = 50,
) -> DataFrame:
    """Evaluate each document against base rules, and then by its robust Mahalanobis distance within its group.

    Returns one row per input row: ``doc_id``, the ``by`` columns, the ``text_statistics``, ``base_failed`` (too short
    or too repetitive), ``distance`` (null if ``base_failed``) and ``kept``. Documents that pass the base rules are
    compared with the most concentrated ``support_fraction`` of their group, and rejected if their distance exceeds the
    ``confidence`` quantile for normally distributed data. Texts shorter than ``min_stable_words`` have noisier
    statistics, so their squared distance is scaled down in proportion to their length. ``tied_spread`` is the spread
    assumed for a statistic that is constant within a group. A group with fewer than ``min_group_size`` distinct
    documents falls back to the next coarser group: its language, and then the whole corpus.

    Null and empty texts fail the base rules, and long texts are not truncated. A null language or source forms its own
    group. Duplicates get the same result and count once in the estimates, so heavy duplication cannot bias the fit.
    Other columns are ignored, and empty input gives empty output.
    """
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    doc_stats = docs.select("doc_id", *by, inline(array(text_statistics(col("text")))))
    doc_stats = stage(
        doc_stats.withColumn(
            "base_failed", (col("n_words") < MIN_WORDS) | is_repetitive
        )
    )

    features = [
        sqrt(col(num) / (col(denom) + _RATIO_SMOOTHING))
        for num, denom in _RATIO_FEATURES
    ]
    features.append(log(try_divide("word_chars", "n_words")))
    feature_vector = array(
        *(rint(x * _QUANTISATION_SCALE) / _QUANTISATION_SCALE for x in features)
    ).alias("point")
    group_keys = [
        xxhash64(to_json(struct(lit(level), *by[:level])))
        for level in range(len(by), -1, -1)
    ]
    distinct_stats = stage(
        doc_stats.filter(~col("base_failed")).select(*by, *_COUNT_COLUMNS).distinct()
    )

    levels = (
        distinct_stats.groupBy(*by)
        .count()
        .select(group_keys[0].alias("own"), "count", posexplode(array(*group_keys)))
    )
    group_sizes = levels.groupBy("col").agg(F.sum("count").alias("total"))
    eligible = levels.join(group_sizes, "col").filter(
        (col("total") >= min_group_size) | (col("pos") == len(by))
    )
    group_mapping = stage(
        eligible.groupBy("own").agg(min_by("col", "pos").alias("group"))
    )

    points = distinct_stats.select(
        feature_vector, explode(array(*group_keys)).alias("group")
    )
    points = stage(
        lookup_join(points, group_mapping.select("group"), ["group"], "left_semi")
    )
    estimates = stage(
        group_mapping.join(
            fit_robust_covariance(points, _DIMENSIONS, support_fraction, tied_spread),
            "group",
        )
    )
    length_weight = least(col("n_words") / min_stable_words, lit(1.0))
    distance = when(
        ~col("base_failed"),
        F.round(sqrt(length_weight * squared_mahalanobis_distance(_DIMENSIONS)), 6),
    )
    max_distance = chi_squared_quantile(confidence, _DIMENSIONS) ** 0.5
    return (
        lookup_join(
            doc_stats.select("*", feature_vector, group_keys[0].alias("own")),
            estimates,
            ["own"],
        )
        .select(*doc_stats.columns, distance.alias("distance"))
        .withColumn("kept", coalesce(col("distance") <= max_distance, lit(False)))
    )
