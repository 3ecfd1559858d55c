"""Allow or block URLs using explicit rules, falling back to boosted trees trained on lexical features."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    avg,
    coalesce,
    col,
    concat,
    count_if,
    get,
    greatest,
    length,
    lit,
    lower,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    substring_index,
    when,
)

from gatehouse.functions.text import ascii_lower
from gatehouse.llm.arrays import from_binary_array, sigmoid
from gatehouse.llm.boosting import BoostedTrees, fit_boosted_trees
from gatehouse.llm.sampling import bounded_sample
from gatehouse.operators.skew import lookup_join
from gatehouse.sources.storage import stage

ALLOW, BLOCK = "allow", "block"

# Words that suggest gambling, adult content, pills, advertising or spam.
SUSPICIOUS_WORDS = """ads adserver adult bet bets betting casino escort gambling lottery malware payday phishing pills
    poker porn slots spam tracker viagra warez xxx""".split()

# Pseudo-count used to smooth each suffix's block rate towards the global rate.
_SMOOTHING = 20
_FOLDS = 5


class Rule(NamedTuple):
    """A verdict for URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


class UrlModel(NamedTuple):
    """The fitted ``trees``, a lookup table of block rates and counts per suffix type, and the global block rate."""

    trees: BoostedTrees
    suffix_tables: list[DataFrame]
    blocked_share: float


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased text from the first ``://`` up to ``/``, ``?`` or ``#``, or an empty string."""
    return ascii_lower(regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1))


def extract_path(url: Column) -> Column:
    """Return the text after the host, up to ``?`` or ``#``."""
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*([^?#]*)", 1)


def label_by_content(
    pages: DataFrame, keywords: Sequence[str] = SUSPICIOUS_WORDS, min_mentions: int = 5
) -> DataFrame:
    """Derive weak labels from visible page content, never from the ``url``, for use when reviewed labels are missing.

    A page is ``blocked`` if any of ``keywords`` appears in its title, header or footer, or if its text contains at
    least ``min_mentions`` keyword matches. The label is null when ``html`` is null.
    """

    def count_mentions(markup: Column) -> Column:
        return regexp_count(
            regexp_replace(markup, "<[^<>]*>", " "),
            lit(rf"(?i)\b(?:{'|'.join(keywords)})\b"),
        )

    visible_html = regexp_replace(
        "html", r"(?is)<(script|style)\b.*?(?:</\1|\z)|<!--.*?(?:-->|\z)", "<"
    )
    site_sections = regexp_extract_all(
        visible_html, lit(r"(?is)<(title|header|footer)\b.*?(?:</\1>|\z)"), 0
    )
    blocked = (count_mentions(array_join(site_sections, " ")) > 0) | (
        count_mentions(visible_html) >= min_mentions
    )
    return pages.select("url", blocked.alias("blocked"))


def fit_url_model(labelled_df: DataFrame, max_examples: int = 50_000) -> UrlModel:
    """Fit a model on ``url`` and ``blocked``. Suffix statistics use all rows; the trees use up to ``max_examples``.

    Rows with a null are dropped. URLs are deduplicated and labelled blocked if any duplicate is blocked. A model
    fitted on no rows allows everything.
    """
    examples_df = labelled_df.groupBy("url").agg(
        F.max(col("blocked").cast("int")).alias("blocked")
    )
    examples_df = stage(_with_url_parts(examples_df.dropna()))
    blocked_share = examples_df.agg(avg("blocked")).first()[0] or 0.0
    suffix_tables = [
        stage(_suffix_statistics(examples_df, suffix, blocked_share))
        for suffix in _suffix_columns()
    ]
    sample_df = _with_features(
        stage(bounded_sample(examples_df, "url", max_examples)),
        suffix_tables,
        blocked_share,
    )
    table = (
        sample_df.select("url", "host", "features", "blocked").toArrow().sort_by("url")
    )
    features = _feature_matrix(
        *(table[name].combine_chunks() for name in ("url", "host", "features"))
    )
    return UrlModel(
        fit_boosted_trees(features, table["blocked"].to_numpy(), depth=4),
        suffix_tables,
        blocked_share,
    )


def filter_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Classify each ``url``. Returns ``page_id``, ``url``, ``host``, ``path``, ``rule``, ``score`` and ``verdict``.

    The longest matching rule applies, and block rules win ties. If none matches, ``rule`` is null and the URL is
    blocked when ``score``, the predicted block probability, exceeds ``threshold``. A null, empty or schemeless URL has
    an empty host and path and falls back to the model. Long URLs are not truncated, and duplicate rows are kept and get
    the same verdict. Other columns are ignored, and empty input gives an empty result.
    """
    trees = model.trees

    @arrow_udf("double")
    def score(urls: pa.Array, hosts: pa.Array, features: pa.Array) -> pa.Array:
        return pa.array(sigmoid(trees.log_odds(_feature_matrix(urls, hosts, features))))

    def apply_rule(rule: Rule) -> Column:
        is_match = concat(lit("."), "host").endswith(f".{rule.host.lower()}") & col(
            "path"
        ).startswith(rule.path)
        return when(is_match, array(lit(rule.host + rule.path), lit(rule.verdict)))

    ranked_rules = sorted(
        rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK, rule),
    )
    model_decision = array(
        lit(None), when(col("score") > threshold, BLOCK).otherwise(ALLOW)
    )
    decision = coalesce(*map(apply_rule, ranked_rules), model_decision)
    return (
        _with_features(
            _with_url_parts(pages.select("page_id", "url")),
            model.suffix_tables,
            model.blocked_share,
        )
        .withColumn("score", score("url", "host", "features"))
        .select(
            "page_id",
            "url",
            "host",
            "path",
            decision[0].alias("rule"),
            "score",
            decision[1].alias("verdict"),
        )
    )


def _with_url_parts(df: DataFrame) -> DataFrame:
    host = extract_host(col("url"))
    return df.withColumns(
        {
            "host": host,
            "path": extract_path(col("url")),
            "fold": pmod(F.hash(host), lit(_FOLDS)),
        }
    )


def _suffix_statistics(
    examples_df: DataFrame, suffix: Column, blocked_share: float
) -> DataFrame:
    """Compute each suffix's block rate and count out of fold, so a host's labels do not leak into its features."""

    def out_of_fold_stats(fold: int) -> Column:
        in_other_fold = col("fold") != fold
        blocked_count = count_if(in_other_fold & (col("blocked") == 1))
        count = count_if(in_other_fold)
        return array(
            (blocked_count + _SMOOTHING * blocked_share) / (count + _SMOOTHING), count
        )

    return examples_df.groupBy(suffix.alias("suffix")).agg(
        array(*map(out_of_fold_stats, range(_FOLDS))).alias("seen")
    )


def _suffix_columns() -> list[Column]:
    """Return expressions for the top-level domain, the host's last two labels, and the file extension."""
    return [
        substring_index("host", ".", -1),
        substring_index("host", ".", -2),
        lower(regexp_extract("path", r"\.(\w{1,8})\z", 1)),
    ]


def _with_features(
    df: DataFrame, suffix_tables: Sequence[DataFrame], blocked_share: float
) -> DataFrame:
    url = coalesce("url", lit(""))
    host = col("host")
    path = col("path")
    query = regexp_extract(url, r"\A[^?#]*\?([^#]*)", 1)

    def count_matches(text: Column, pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def match_ratio(text: Column, pattern: str) -> Column:
        return count_matches(text, pattern) / greatest(length(text), lit(1))

    lexical_features = [
        *(count_matches(host, pattern) for pattern in ("-", r"\.", "[@:]")),
        *(length(part) for part in (url, host, path, query)),
        *(match_ratio(part, "[0-9]") for part in (url, host, path)),
        match_ratio(host, "[aeiou]"),
        count_matches(path, "[^/]+"),
        count_matches(query, "[^&]+"),
        count_matches(url, "%"),
    ]
    df = df.withColumn("features", array(*lexical_features).cast("array<double>"))
    for suffix, stats_df in zip(_suffix_columns(), suffix_tables):
        extended_features = concat(
            "features", coalesce(get("seen", "fold"), lit([blocked_share, 0.0]))
        )
        df = lookup_join(df.withColumn("suffix", suffix), stats_df, ["suffix"])
        df = df.withColumn("features", extended_features).drop("suffix", "seen")
    return df


def _feature_matrix(urls: pa.Array, hosts: pa.Array, features: pa.Array) -> np.ndarray:
    base_features = (
        features.flatten().to_numpy().reshape(len(urls), -1 if len(urls) else 0)
    )
    return np.column_stack([base_features, _entropy(urls), _entropy(hosts)])


def _entropy(texts: pa.Array) -> np.ndarray:
    """Return the Shannon entropy of each text's bytes, in bits."""
    encoded = texts.cast(pa.large_binary()).fill_null(b"")
    lengths = pc.binary_length(encoded).to_numpy()
    row_byte_keys = np.repeat(np.arange(len(texts)) << 8, lengths) | from_binary_array(
        encoded, np.uint8
    )
    row_byte_keys, counts = np.unique(row_byte_keys, return_counts=True)
    probabilities = counts / lengths[row_byte_keys >> 8]
    return np.bincount(
        row_byte_keys >> 8, -probabilities * np.log2(probabilities), len(texts)
    )
