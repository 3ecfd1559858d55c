"""Tests for URL filtering rules and the fallback model. All URLs are synthetic."""

import random
from itertools import product

import pytest

from gatehouse.llm.queries import URL_RULES, url_verdicts
from gatehouse.llm.tables import SCHEMAS
from gatehouse.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    filter_urls,
    fit_url_model,
    label_by_content,
)
from gatehouse.sources.tables import table_path
from tests.builders import create_df, collect_sorted_rows
from tests.llm.corpus import random_words, with_conflicting_columns

LABELLED_URLS_SCHEMA = "url string, blocked boolean"


def create_pages_df(spark, urls):
    return with_conflicting_columns(
        create_df(spark, "page_id bigint, url string", list(enumerate(urls))),
        "host",
        "score",
        "suffix",
    )


@pytest.fixture(scope="module")
def untrained(spark):
    return fit_url_model(create_df(spark, LABELLED_URLS_SCHEMA, []))


def test_longest_matching_rule_takes_precedence(spark, untrained):
    expected = {
        "https://A.Example.ORG/es/x?q=/#f": (
            "a.example.org",
            "/es/x",
            "example.org/es/",
            BLOCK,
        ),
        "https://example.org/en/17": (
            "example.org",
            "/en/17",
            "example.org/en/1",
            BLOCK,
        ),
        "https://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
        "https://badexample.org/es/": ("badexample.org", "/es/", "org/", ALLOW),
        "https://example.org?next=/es/": ("example.org", "", None, ALLOW),
        "https://example.com:80/de/": ("example.com:80", "/de/", None, ALLOW),
        "x://com/de/http://org/": ("com", "/de/http://org/", "com/de/", BLOCK),
        "http://É.com/fr/\n"
        + "a" * 100_000: ("É.com", "/fr/\n" + "a" * 100_000, "com/fr/", ALLOW),
        "example.com/de/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    verdicts_df = filter_urls(
        create_pages_df(spark, [*expected, *expected]), untrained, URL_RULES
    )
    rows = collect_sorted_rows(
        verdicts_df, "page_id", "host", "path", "rule", "verdict"
    )
    assert [row[1:] for row in rows] == [*expected.values()] * 2


def test_block_rule_wins_ties_and_empty_input_returns_no_rows(spark, untrained):
    rules = [Rule(ALLOW, "net"), Rule(BLOCK, "net")]
    assert collect_sorted_rows(
        filter_urls(create_pages_df(spark, ["http://a.net/"]), untrained, rules),
        "verdict",
    ) == [(BLOCK,)]
    assert collect_sorted_rows(filter_urls(create_pages_df(spark, []), untrained)) == []


@pytest.mark.usefixtures("as_if_large")
def test_held_out_accuracy(spark):
    rng = random.Random(2)

    def make_example(seed):
        site, *path = random_words(seed, rng.randint(2, 4))
        blocked_urls = [
            f"http://{rng.getrandbits(64):x}.example/{path[0]}",
            f"https://{site}.invalid/{'/'.join(path)}",
            f"https://{site}.example/{path[0]}?a=1&b=2&c=3&d={seed}",
            f"https://{site}.example/{path[0]}.exe",
        ]
        allowed_url = f"https://{site}.example/{'/'.join(path)}{rng.choice(['', '.htm', '?page=2'])}"
        return (
            (rng.choice(blocked_urls), True) if seed % 3 == 0 else (allowed_url, False)
        )

    training = [make_example(seed) for seed in range(900)]
    held_out = [make_example(seed) for seed in range(900, 1200)]
    model = fit_url_model(
        create_df(
            spark,
            LABELLED_URLS_SCHEMA,
            [*training, training[0], (None, True), ("x", None)],
        ),
        max_examples=600,
    )
    verdicts = collect_sorted_rows(
        filter_urls(create_pages_df(spark, [url for url, _ in held_out]), model),
        "page_id",
        "verdict",
    )
    assert (
        sum(
            (verdict == BLOCK) == blocked
            for (_, verdict), (_, blocked) in zip(verdicts, held_out)
        )
        >= 294
    )


def test_weak_labels_use_visible_page_content(spark):
    expected = {
        "<title>Free-Bets</title><p>Welcome": True,
        "<p>" + "Poker and <b>slots</b>. " * 3: True,
        "<title>Alphabets</title><p>A casino closed.<footer class=ads>Imprint</footer>": False,
        "<script>" + "ads " * 9 + "</script><!-- " + "ads " * 9 + "--><p>News": False,
        None: None,
    }
    rows = [(f"http://casino.example/{i}", html) for i, html in enumerate(expected)]
    labelled_df = label_by_content(create_df(spark, "url string, html string", rows))
    assert [blocked for _, blocked in collect_sorted_rows(labelled_df)] == list(
        expected.values()
    )


def test_rules_match_brute_force_and_fallback_model_uses_reviewed_labels(
    spark, tmp_path
):
    hosts = [
        "org",
        "example.org",
        "a.example.org",
        "anexample.org",
        "com",
        "x.com",
        "xcom",
        "x.net",
        "com.net",
    ]
    url_parts = list(
        product(hosts, ["", "/", "/es/", "/es", "/en/1", "/en/2", "/fr/de/", "/de/x"])
    )
    urls = [f"http://{host.upper()}{path}?/es/" for host, path in url_parts]
    tlds = ("net", "org", "com")
    tables = {
        "pages": [
            (page_id, url, "<title>Casino</title>") for page_id, url in enumerate(urls)
        ],
        "url_labels": [
            (f"http://{name}.{tld}/", tld == "net")
            for name, tld in product(random_words(1, 50), tlds)
        ],
    }
    for name, rows in tables.items():
        create_df(spark, SCHEMAS[name], rows).write.parquet(
            table_path(str(tmp_path), name)
        )
    for (host, path), (_, *actual, verdict, _) in zip(
        url_parts, collect_sorted_rows(url_verdicts(spark, str(tmp_path))), strict=True
    ):
        matching_rules = [
            rule
            for rule in URL_RULES
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        rule = max(
            matching_rules, key=lambda rule: len(rule.host + rule.path), default=None
        )
        assert actual == [host, path, rule and rule.host + rule.path]
        assert verdict == (
            rule.verdict if rule else BLOCK if host.endswith(".net") else ALLOW
        )


def test_model_blocks_spam_hosts_and_allows_most_sample_pages(spark, sample_dir):
    model_verdicts = collect_sorted_rows(
        url_verdicts(spark, sample_dir).filter("rule IS NULL"), "host", "verdict"
    )
    assert {
        verdict
        for host, verdict in model_verdicts
        if "casino" in host or "pills" in host
    } == {BLOCK}
    assert sum(verdict == ALLOW for _, verdict in model_verdicts) > 0.85 * len(
        model_verdicts
    )
