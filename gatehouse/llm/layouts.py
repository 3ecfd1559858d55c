"""Synthetic labelled pages with common layouts and placeholder text, used to bootstrap the extractor for any site."""

import random

from gatehouse.llm.dom import AMBIGUOUS_WORDS, LABEL_ATTRIBUTE, SEMANTIC_MARKERS

# How a page marks up its sections: with semantic HTML5 elements, with class names, or not at all.
MARKUP_STYLES = ("elements", "elements", "classes", "classes", "bare")


class _SyntheticPage:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.style = self.random.choice(MARKUP_STYLES)

    def words(self, max_words: int) -> str:
        return " ".join(
            ["lorem"] * self.random.randint(max(max_words // 12, 1), max_words)
        )

    def some(self, template: str, max_repeats: int, max_words: int) -> str:
        return "".join(
            template.format(self.words(max_words))
            for _ in range(self.random.randint(1, max_repeats))
        )

    def maybe(self, probability: float, fragment: str) -> str:
        return fragment if self.random.random() < probability else ""

    def links(self) -> str:
        link_list = (
            "<ul>"
            + self.some("<li><a>{}</a></li>", 8, self.random.choice([2, 8]))
            + "</ul>"
        )
        return self.random.choice([link_list, link_list, self.some("<a>{}</a> ", 6, 2)])

    def box(
        self,
        marker: str,
        inner_html: str,
        label: int | None = None,
        vague: bool = False,
    ) -> str:
        """Wrap ``inner_html`` in an element in the page's markup style. ``vague`` allows an ambiguous class or id."""
        tags, class_names = SEMANTIC_MARKERS[marker]
        tag = (
            tags.split()[0]
            if tags and self.style == "elements" and self.random.random() < 0.85
            else "div"
        )
        name = self.random.choice(class_names.split()) + self.maybe(
            0.25 * vague, "-lorem"
        )
        attribute = self.maybe(0.2 * vague, "id") or "class"
        attributes = (
            f' {attribute}="{name}"' if tag == "div" and self.style != "bare" else ""
        )
        attributes += "" if label is None else f' {LABEL_ATTRIBUTE}="{label}"'
        return f"<{tag}{attributes}>{self.random.choice(['{}', '{}', '<div>{}</div>']).format(inner_html)}</{tag}>"

    def clutter(self, marker: str, in_article: bool = False) -> str:
        prose = self.random.choice([self.words(25), self.some("<p>{}</p>", 3, 50)])
        heading = self.maybe(0.4, f"<h3>{self.words(3)}</h3>")
        if marker == "comments":
            comment_body = self.random.choice(
                [
                    "<p>{}</p>",
                    self.box("main", "<p>{}</p>"),
                    self.box("article", "<p>{}</p>"),
                ]
            )
            comment = (
                self.maybe(0.7, f"<div><a>{self.words(2)}</a></div>") + comment_body
            )
            inner_html = self.some(
                self.random.choice(
                    [self.box(marker, comment), f"<div>{comment}</div>"]
                ),
                12,
                90,
            )
        elif marker == "sidebar":
            teasers = self.some(
                self.box("article", f"<h3><a>{self.words(6)}</a></h3><p>{{}}</p>"),
                3,
                30,
            )
            inner_html = self.random.choice(
                [self.links(), self.links() + prose, prose, teasers]
            )
        elif marker in ("menu", "extras"):
            heading, inner_html = "", self.links()
        elif marker == "header":
            heading = self.maybe(0.3, f"<h1>{self.words(3)}</h1>")
            inner_html = self.words(6) + self.maybe(0.6, self.links())
        else:
            inner_html = (
                prose
                + self.maybe(0.3, self.links())
                + self.maybe(0.3, f"<button>{self.words(2)}</button>")
            )
        # Link-free prose inside an article counts as main text unless its markup unambiguously marks it as boilerplate.
        return self.box(
            marker, heading + inner_html, 0, vague=not in_article or "<a>" in inner_html
        )

    def clutters(
        self, markers: str, probability: float, in_article: bool = False
    ) -> str:
        return "".join(
            self.clutter(marker, in_article)
            for marker in markers.split()
            if self.random.random() < probability
        )

    def topic_name(self) -> str:
        word = self.random.choice(AMBIGUOUS_WORDS.split())
        return self.random.choice(
            [f'id="{word}"', f'id="{word}-lorem"', f'class="{word}-lorem"']
        )

    def section(self, attribute: str) -> str:
        tag = self.random.choice(["section", "div"])
        prose = self.some("<p>{}</p>", 3, self.random.choice([15, 150]))
        return f"<{tag} {attribute}><h2>{self.words(4)}</h2>{prose}</{tag}>"

    def misleading(self) -> str:
        """Generate a hard example: main text with a boilerplate-like class or id, or with possible inline boilerplate."""
        attribute = self.topic_name()
        boilerplate_class = self.random.choice(
            SEMANTIC_MARKERS[
                self.random.choice(["advert", "advert", "extras", "footer"])
            ][1].split()
        )
        ad_class = self.random.choice(SEMANTIC_MARKERS["advert"][1].split())
        before, after = (self.words(self.random.choice([2, 20, 40])) for _ in range(2))
        choices = [
            self.section(attribute),
            f"<h2 {attribute}>{self.words(5)}</h2>",
            f"<h2><span {attribute}>{self.words(5)}</span></h2>",
            f"<p {attribute}>{self.words(80)}</p>",
            f"<p>{before} <span {attribute}>{self.words(4)}</span> {after}</p>",
            f'<p>{before} <a class="{boilerplate_class}">{self.words(4)}</a> {after}</p>',
            f'<p>{before}. <a class="{ad_class}" {LABEL_ATTRIBUTE}="0">{self.words(6)}</a> {after.title()}</p>',
            f'<p>{before} <a class="{ad_class}" {LABEL_ATTRIBUTE}="0">{self.words(6)}</a></p>',
            f'<p>{before} <ins class="{ad_class}" {LABEL_ATTRIBUTE}="0">{self.words(6)}</ins> {after}</p>',
            f'<p>{before}{self.maybe(0.5, ".")} <span hidden {LABEL_ATTRIBUTE}="0">{self.words(6)}</span> {after}</p>',
            f"<p>{self.words(60)}</p>{self.links()}<p>{self.words(60)}</p>",
        ]
        return self.random.choice(choices)

    def passage(self) -> str:
        if self.random.random() < 0.2:
            return self.misleading()
        rich_blocks = [
            f"<h2>{self.words(8)}</h2>",
            "<ul>" + self.some("<li>{}</li>", 5, 15) + "</ul>",
            f"<blockquote><p>{self.words(40)}</p></blockquote>",
            "<table>"
            + self.some("<tr><td>{0}</td><td>{0}</td></tr>", 4, 4)
            + "</table>",
            f"<p>{self.words(20)} <a>{self.words(8)}</a> <b>{self.words(9)}</b></p>",
            f"<section><h2>{self.words(6)}</h2>{self.some('<p>{}</p>', 3, 80)}</section>",
            f"<div>{self.words(80)}</div>",
        ]
        return (
            self.maybe(0.3, self.random.choice(rich_blocks))
            or f"<p>{self.words(self.random.choice([5, 40, 150]))}</p>"
        )

    def table(self, content: str) -> str:
        def random_cell() -> str:
            return f"<td>{self.random.choice([self.links(), self.words(14), self.words(14) + self.links()])}</td>"

        top, bottom = (self.maybe(0.6, f"<tr>{random_cell()}</tr>") for _ in range(2))
        middle = f'<td>{self.links()}</td><td {LABEL_ATTRIBUTE}="1">{content}</td>{self.maybe(0.4, random_cell())}'
        return f"<table>{top}<tr>{middle}</tr>{bottom}</table>{self.maybe(0.3, f'<p>{self.words(14)}</p>')}"

    def columns(self, title: str, body: str) -> str:
        article = self.box("article", body, 1)
        sidebar = f"<div><h4>{self.words(3)}</h4>{self.maybe(0.6, f'<p>{self.words(30)}</p>')}{self.links()}</div>"
        row = (self.maybe(0.5, f"<div>{article}</div>") or article) + (
            self.maybe(0.5, sidebar) or self.clutter("sidebar")
        )
        return f'<div {LABEL_ATTRIBUTE}="1">{title}<div {LABEL_ATTRIBUTE}="0">{row}</div></div>'

    def flat(self, title: str) -> str:
        nav_bars = (
            f'<p {LABEL_ATTRIBUTE}="0">{self.some("<a>{}</a> | ", 8, 2)}</p>'
            for _ in range(2)
        )
        top, bottom = (self.maybe(0.7, nav_bar) for nav_bar in nav_bars)
        content = title + "".join(
            self.passage() for _ in range(self.random.randint(1, 8))
        )
        return f'<body {LABEL_ATTRIBUTE}="1">{top}{content}{bottom}'

    def html(self) -> str:
        boilerplate_rate = 0 if self.style == "bare" else 0.03
        title = self.maybe(0.9, f"<h1>{self.words(12)}</h1>")
        title = self.maybe(0.2, self.box("header", title)) or title
        passage_indices = range(self.random.choice([1, 2, 4, 8, 16]))
        inline_boilerplate = (
            self.clutters(
                "advert sidebar form notice hidden", boilerplate_rate, in_article=True
            )
            for _ in passage_indices
        )
        body = "".join(
            self.passage() + boilerplate for boilerplate in inline_boilerplate
        )
        sections = "".join(
            self.section(self.maybe(0.5, self.topic_name()))
            for _ in passage_indices[:4]
        )
        body = (
            self.maybe(
                0.15 * bool(title),
                self.maybe(0.5, f"<p>{self.words(90)}</p>") + sections,
            )
            or body
        )
        body = self.maybe(0.3, self.box("main", body)) or body
        trailing_boilerplate = self.clutters(
            "extras menu footer comments", 5 * boilerplate_rate, in_article=True
        )
        page = self.box(
            self.random.choice(["article", "article", "main"]),
            title + body + trailing_boilerplate,
            1,
        )
        page = (
            self.maybe(0.15, f'<div {LABEL_ATTRIBUTE}="1">{title}{body}</div>') or page
        )
        page = (
            self.clutters("advert sidebar", 0.2)
            + page
            + self.clutters("extras comments form sidebar", 0.35)
        )
        page = (
            self.maybe(0.12, self.table(title + body))
            or self.maybe(0.08, self.columns(title, body))
            or page
        )
        page = self.maybe(0.4, self.box("main", page)) or page
        page = (
            self.clutters("notice header menu advert", 0.55)
            + page
            + self.clutters("advert footer notice", 0.5)
        )
        page = (
            self.maybe(
                0.1 * bool(title),
                self.box(self.random.choice(["form", "sidebar"]), page),
            )
            or page
        )
        return self.maybe(0.05, self.flat(title)) or f"<body>{page}"


def generate_labelled_page(seed: int) -> str:
    """Generate the HTML of one labelled page. The output is deterministic for a given seed."""
    return _SyntheticPage(seed).html()
