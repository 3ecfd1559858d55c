"""Tests for main text extraction, using synthetic pages not seen during training."""

import html
import random
import re
from itertools import product

import numpy as np
import pytest

from gatehouse.llm.boosting import fit_boosted_trees
from gatehouse.llm.dom import DomBlocks
from gatehouse.llm.layouts import generate_labelled_page
from gatehouse.llm.main_text import (
    decode_hierarchy,
    extract_main_text,
    fit_extractor,
    extract_page_texts,
)
from gatehouse.llm.queries import page_main_texts
from gatehouse.llm.tables import read_corpus
from tests.builders import create_df, collect_sorted_rows
from tests.llm.corpus import text, with_conflicting_columns

SCHEMA = "page_id bigint, html string"
FIRST = text(1, 70)
SECOND = text(2, 45)
CHATTER = text(3, 120)
ARTICLE_HTML = f"<h1>The title</h1><p>{FIRST}</p><h2>More</h2><p>Yes.</p><ul><li>one<li>two</ul><p>{SECOND}</p>"
EXPECTED_TEXT = f"The title\n\n{FIRST}\n\nMore\n\nYes.\n\none\n\ntwo\n\n{SECOND}"
MENU_HTML = "<ul>" + "<li><a href=/x>Section</a></li>" * 6 + "</ul>"

PAGES = {
    "elements": f"""<header><h1>Site</h1><nav>{MENU_HTML}</nav></header><main><article>{ARTICLE_HTML}</article>
        <section id="comments"><h2>Comments</h2><article><p>{CHATTER}</p></article></section></main>
        <aside><p>{CHATTER}</p></aside><footer><p>All rights reserved</p></footer>""",
    "classes": f"""<body class="has-sidebar"><div class="cookie-bar"><p>We use cookies to improve the site.</p></div>
        <div id="topNav">{MENU_HTML}</div><div class="row"><div class="col entry-content">{ARTICLE_HTML}</div>
        <div class="col sidebar"><h3>About</h3><p>{CHATTER}</p></div></div><div class="site-footer">Imprint</div>""",
    "clutter inside": f"""<article>{ARTICLE_HTML.replace("<h2>", '<div class="ad-slot">Buy this now</div><h2>')}
        <form><label>Your email</label><input><button>Send</button></form><p hidden>Secret</p>
        <div class="comment-list"><p>{CHATTER}</p><p>{CHATTER}</p></div><footer>Filed under news</footer></article>""",
    "no names": f"<div><div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div><div><a>Terms</a> | <a>Privacy</a></div></div>",
    "table layout": f"<table><tr><td>{MENU_HTML}</td><td>{ARTICLE_HTML}</td></tr><tr><td><a>Terms</a></td></tr></table>",
    "table with plain cells": f"""<table><tr><td>Our site</td></tr><tr><td>{MENU_HTML}</td><td>{ARTICLE_HTML}</td></tr>
        <tr><td>All rights reserved by the owner</td></tr></table>""",
    "bars of links": f"<body><p><a>Home</a> | <a>News</a></p><hr>{ARTICLE_HTML}<hr><p><a>Terms</a> | <a>Privacy</a></p>",
    "modifiers": f'<nav>{MENU_HTML}</nav><article>{ARTICLE_HTML.replace("<h2>", "<div class=no-ads><h2>")}</div></article>',
    "names in one word": f"""<div id="topnav">{MENU_HTML}</div><div id="maincontent">{ARTICLE_HTML}<div class="adbox">Buy now</div>
        <div class="commentlist"><p>{CHATTER}</p></div></div><div id="pagefooter"><p>Imprint</p></div>""",
    "custom elements": f"<app-nav>{MENU_HTML}</app-nav><main>{ARTICLE_HTML}<app-comments><p>{CHATTER}</p></app-comments></main>",
    "title above columns": f"""<div>{ARTICLE_HTML.replace("</h1>", "</h1><div><article>")}</article>
        <div><h4>About us</h4><p>{text(4, 20)}</p>{MENU_HTML}</div></div></div>""",
    "wrapped in a form": f'<form><div class="menu">{MENU_HTML}</div><div id="content">{ARTICLE_HTML}</div></form>',
    "nothing else": ARTICLE_HTML,
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_extractor(create_df(spark, SCHEMA, []))


@pytest.mark.parametrize("layout", PAGES)
def test_extracts_main_text_from_handwritten_layouts(model, layout):
    assert extract_page_texts([PAGES[layout]], model) == [EXPECTED_TEXT]


def test_accuracy_on_held_out_layouts(model):
    pages = [generate_labelled_page(seed) for seed in range(10_000, 10_200)]
    blocks = DomBlocks(pages)
    expected_texts = blocks.kept_texts(blocks.label == 1)
    assert (
        np.mean(
            [
                actual == expected
                for actual, expected in zip(
                    extract_page_texts(pages, model), expected_texts
                )
            ]
        )
        > 0.85
    )


def test_parses_blocks_from_malformed_html():
    page = """<?xml?><!DOCTYPE html><TITLE>no</TITLE><script>let end = "</p>"</script><!-- <p>no -->
        <P title="a > b">x &lt; y &amp;&#233;<B>z</b><br>next\n\t line</div><p>1 < 2<hr>end<style>open"""
    assert list(filter(None, DomBlocks([page]).text)) == [
        "x < y &éz next line",
        "1 < 2",
        "end",
    ]


@pytest.mark.parametrize(
    ("markup", "expected"),
    [
        ("<p>one <span hidden>no <span>no</span> <b>no</b></span>two", "one two"),
        ("<p>two <ins class=adsbygoogle>no</ins> three", "two three"),
        ("<p>four <a class=ad>never closed", "four"),
        (
            '<p>five <emoji-icon>six</emoji-icon> <span class="not-hidden">seven</span>',
            "five six seven",
        ),
        (
            '<p>The bill by <a class="sponsor">Senator Lee</a> passed</p>',
            "The bill by Senator Lee passed",
        ),
        (
            f'<section id="related-work"><h2>Related work</h2><p>{CHATTER}</p></section>',
            f"Related work\n\n{CHATTER}",
        ),
        (
            f'<section id="social-impact"><h2>Effects</h2><p>{text(5, 25)}</p></section>',
            f"Effects\n\n{text(5, 25)}",
        ),
        ('<h2 id="side-effects">Side effects</h2>', "Side effects"),
        ('<h2><span id="Banner_of_arms">Banner of arms</span></h2>', "Banner of arms"),
        (
            "<ul><li><a href=/1>First source</a><li><a href=/2>Second source</a></ul>",
            "First source\n\nSecond source",
        ),
        (
            "<p>a<script src=//x.example/a/>var leak = 1;</script> b<svg/> c</p>",
            "a b c",
        ),
    ],
    ids=lambda value: value[:24],
)
def test_drops_only_boilerplate_from_article_without_splitting_blocks(
    model, markup, expected
):
    page = f"<nav>{MENU_HTML}</nav><article><h1>The title</h1><p>{FIRST}</p>{markup}<p>{SECOND}</p></article>"
    assert extract_page_texts([page], model) == [
        f"The title\n\n{FIRST}\n\n{expected}\n\n{SECOND}"
    ]


def test_decode_hierarchy_finds_highest_scoring_rooted_subtree():
    rng = random.Random(1)
    for _ in range(50):
        parents = [0, *(rng.randrange(node) for node in range(1, 8))]
        log_odds = [rng.gauss(0, 1) for _ in parents]
        candidate_masks = ([True, *rest] for rest in product([False, True], repeat=7))
        valid_masks = [
            mask
            for mask in candidate_masks
            if all(mask[parent] >= is_kept for parent, is_kept in zip(parents, mask))
        ]
        assert decode_hierarchy(parents, log_odds) == max(
            valid_masks, key=lambda mask: np.dot(mask, log_odds)
        )


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).normal(size=(4000, 4))
    labels = (features[:, 0] > 0.3) ^ (features[:, 2] > -0.5)
    trees = fit_boosted_trees(features[:3000], labels[:3000].astype(float))
    assert np.mean((trees.log_odds(features[3000:]) > 0) == labels[3000:]) > 0.96


def test_labelled_pages_override_default_markup_semantics(spark):
    def make_page(seed, label=""):
        return f"<nav>{MENU_HTML}</nav><footer {label}><pre>{text(seed, 300)}</pre></footer>"

    trained_model = fit_extractor(
        create_df(
            spark,
            SCHEMA,
            [(seed, make_page(seed, "data-main=1")) for seed in range(60)],
        ),
        layouts=50,
    )
    assert extract_page_texts([make_page(99)], trained_model) == [text(99, 300)]


def test_handles_edge_case_rows(spark, model):
    long_page = f"<nav>{MENU_HTML}</nav><article>{f'<p>{FIRST}' * 5000}"
    rows = [
        (None, ARTICLE_HTML),
        (1, None),
        (2, ""),
        (3, f"<nav>{MENU_HTML}"),
        (4, ARTICLE_HTML),
        (4, ARTICLE_HTML),
        (5, long_page),
    ]
    rows += [(6, "<div>" * 50_000 + "</b>" * 50_000 + "<a b='" * 50_000)]
    actual = collect_sorted_rows(
        extract_main_text(
            with_conflicting_columns(create_df(spark, SCHEMA, rows), "text"), model
        ),
        "page_id",
        "text",
    )
    assert [page_text for _, page_text in actual] == [
        EXPECTED_TEXT,
        "",
        "",
        "",
        EXPECTED_TEXT,
        EXPECTED_TEXT,
        "\n\n".join([FIRST] * 5000),
        "",
    ]
    assert (
        collect_sorted_rows(extract_main_text(create_df(spark, SCHEMA, []), model))
        == []
    )


def test_extracts_article_text_from_sample_pages(spark, sample_dir):
    def extract_article_text(page):
        blocks = re.split(
            "<p>|</h1>", re.search("<article>(.*)</article>", page, re.S)[1]
        )
        return "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
                    for block in blocks
                ),
            )
        )

    pages = collect_sorted_rows(read_corpus(spark, sample_dir, "pages"))
    expected = [
        (page_id, url, extract_article_text(page), len(extract_article_text(page)))
        for page_id, url, page in pages
    ]
    assert collect_sorted_rows(page_main_texts(spark, sample_dir)) == expected
