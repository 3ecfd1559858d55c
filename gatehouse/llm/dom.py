"""Fault-tolerant HTML parsing into block-level DOM trees, and numeric feature extraction for each node."""

import html
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from functools import cache
from itertools import groupby, takewhile
from operator import itemgetter, or_
from typing import NamedTuple

import numpy as np

# Tags and class/id/role keywords for each marker. The first two indicate main content, the rest boilerplate.
SEMANTIC_MARKERS = {
    "article": ("article", "article post entry story articlebody"),
    "main": ("main", "main content"),
    "menu": (
        "nav menu",
        "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toc toolbar skip",
    ),
    "header": ("header", "header masthead topbar logo"),
    "footer": ("footer", "footer foot copyright legal contentinfo colophon"),
    "sidebar": (
        "aside",
        "aside sidebar side rail widget related recommended popular trending complementary",
    ),
    "advert": (
        "",
        "ad ads adv advert adverts advertisement adsbygoogle banner promo sponsor sponsored",
    ),
    "notice": (
        "dialog",
        "notice cookie cookies consent gdpr alert popup modal dialog overlay paywall disclaimer",
    ),
    "form": ("form fieldset button", "form search login signup subscribe newsletter"),
    "comments": (
        "",
        "comment comments reply replies respond responses discussion disqus",
    ),
    "extras": ("", "share sharing social tags byline meta"),
    "hidden": ("", "hidden"),
}
# Marker keywords that can also describe a topic, as in "related-work" or "side-effects".
AMBIGUOUS_WORDS = """alert banner consent cookie cookies copyright dialog discussion foot form hidden legal logo menu
    meta navigation notice popular rail recommended related reply responses search share sharing side skip social
    sponsor"""
# Prefixes and suffixes often concatenated with a marker keyword, as in "topnav" or "cookiebar".
NAME_PREFIXES = "top bottom left right page site main sub global user reader"
NAME_SUFFIXES = (
    "bar box list wrap wrapper area block container section slot unit links body text"
)
# Words after a modifier are ignored: they describe an element's contents or topic, as in "no-ads", not its role.
MODIFIER_WORDS = "has with without no not tag category"
# The remaining block-level tags. Unlisted tags are inline, except custom elements named with a marker keyword.
TAG_CATEGORIES = {
    "box": "div section body center details figure hgroup",
    "paragraph": "p pre blockquote address figcaption summary caption",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "list": "ul ol dl table thead tbody tfoot tr",
    "item": "li dt dd td th",
}
# Elements whose content is never rendered as text.
NON_RENDERED_TAGS = "script style title template noscript svg iframe select textarea canvas video audio object"
# Inline elements that become separate nodes if they have a boilerplate marker.
INLINE_TAGS = "a span ins small sup sub b i em strong font label"
# Maps a start tag to the open elements it implicitly closes. Every block-level tag also closes an open paragraph.
IMPLIED_END_TAGS = {
    "li": "li",
    "dt": "dt dd",
    "dd": "dt dd",
    "td": "td th",
    "th": "td th",
    "tr": "tr td th",
}
# Training label attribute: "1" on a main content element, and "0" on an excluded element nested inside it.
LABEL_ATTRIBUTE = "data-main"

NUM_CONTENT_MARKERS = 0b11

# Set in an element's hints bitmask if any hint comes from its id.
_ID_MARKER_BIT = 1 << len(SEMANTIC_MARKERS)
_TAG_MARKER_BITS = {
    tag: 1 << bit
    for bit, (tags, _) in enumerate(SEMANTIC_MARKERS.values())
    for tag in tags.split()
}
_WORD_MARKER_BITS = {
    word: 1 << bit
    for bit, (_, words) in enumerate(SEMANTIC_MARKERS.values())
    for word in words.split()
}
_WRAPPERS = frozenset(INLINE_TAGS.split())
_EVERYDAY = frozenset(AMBIGUOUS_WORDS.split())
_LAYOUT_WORDS = frozenset([*NAME_PREFIXES.split(), *NAME_SUFFIXES.split()])
_CATEGORY_BY_TAG = dict.fromkeys(_TAG_MARKER_BITS, 0) | {
    tag: n for n, tags in enumerate(TAG_CATEGORIES.values()) for tag in tags.split()
}
_IMPLICITLY_CLOSED_TAGS = {
    tag: {"p", *closed_tags.split()} for tag, closed_tags in IMPLIED_END_TAGS.items()
}
_TEXT_SHAPE = len(TAG_CATEGORIES)
_INLINE_SHAPE = len(TAG_CATEGORIES) + 1
_PARAGRAPH_SHAPE, _TITLE_SHAPE, _HEADING_SHAPE = map(
    list(TAG_CATEGORIES).index, ("paragraph", "title", "heading")
)
_NON_RENDERED_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.I) for tag in NON_RENDERED_TAGS.split()
}

_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?|!--.*?(?:-->|\Z)|[!?/][^>]*>?)""",
    re.S,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_MARKER_ATTRIBUTE_PATTERN = re.compile("class|id|role|style|hidden", re.I)
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_MARKER_WORD_PATTERN = re.compile(
    f"(?:{'|'.join(NAME_PREFIXES.split())})?({'|'.join(_WORD_MARKER_BITS)})(?:{'|'.join(NAME_SUFFIXES.split())})?"
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)


def _read_names(names: str, is_id: bool = False) -> tuple[int, int]:
    """Parse element names, such as classes, into bitmasks of marks (strong markers) and hints (possible topic words).

    A boilerplate keyword is downgraded to a hint if it is ambiguous or part of an id, and appears alongside words
    unrelated to layout. Ids are often generated from headings, so an ambiguous keyword in an id is always a hint.
    """
    marks = 0
    hints = 0
    modifiers = MODIFIER_WORDS.split()
    for name in names.split():
        words = list(
            takewhile(
                lambda word: word not in modifiers,
                map(str.lower, _NAME_WORD_PATTERN.findall(name)),
            )
        )
        matches = [_MARKER_WORD_PATTERN.fullmatch(word) for word in words]
        has_topic = any(
            not match and word not in _LAYOUT_WORDS
            for word, match in zip(words, matches)
        )
        for match in filter(None, matches):
            marker_bit = _WORD_MARKER_BITS[match[1]]
            if (
                marker_bit > NUM_CONTENT_MARKERS
                and has_topic + is_id + (match[0] in _EVERYDAY) >= 2
            ):
                hints |= marker_bit
            else:
                marks |= marker_bit
    return marks, hints


def _read_attributes(source: str) -> tuple[int, int, int | None]:
    """Parse an element's attributes into its marks bitmask, hints bitmask and optional training label."""
    attributes = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(source)
    }
    marks, hints = _read_names(
        " ".join(attributes.get(name, "") for name in ("class", "role", "itemprop"))
    )
    id_marks, id_hints = _read_names(attributes.get("id", ""), is_id=True)
    if "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
        attributes.get("style", "")
    ):
        marks |= _WORD_MARKER_BITS["hidden"]
    label = {"0": 0, "1": 1}.get(attributes.get(LABEL_ATTRIBUTE))
    return marks | id_marks, hints | id_hints | _ID_MARKER_BIT * bool(id_hints), label


def _normalise_whitespace(fragments: Iterable[str]) -> str:
    return " ".join("".join(fragments).split())


class _InlineElement(NamedTuple):
    """An inline element with a boilerplate marker. ``place`` is its page offset, which distinguishes identical ones."""

    place: int
    tag: str
    marks: int
    hints: int
    label: int | None


class DomBlocks:
    """Columnar representation of the block elements and text runs in a batch of pages, in document order.

    Each page has a root node, which is its own ``parent``. The subtree of node ``n`` spans indices ``n`` to ``end[n]``,
    exclusive. Only text runs have ``text``. ``label`` is inherited from the nearest labelled element, defaulting to -1.

    An inline element with a boilerplate marker is a child of its text run, and ``chars`` is the length of its own text.
    Its ``in_sentence`` is 1 if it occurs mid-sentence, and 2 if it is also a link.
    """

    def __init__(self, pages: Iterable[str | None]):
        self.text: list[str] = []
        self._rows: list[tuple[int, ...]] = []
        self._parts: dict[int, list[tuple[int, str]]] = {}
        self._read_attributes = cache(_read_attributes)
        self._read_names = cache(_read_names)
        for page in pages:
            self._read(page or "")
        columns = np.array(self._rows, np.int64).reshape(-1, 10).T.copy()
        self.parent, self.depth, self.shape, self.marks, self.hints, self.label = (
            columns[:6]
        )
        self.chars, self.link_chars, self.inline_tags, self.in_sentence = columns[6:]
        self.roots = np.flatnonzero(self.depth == 0)
        self.page = np.cumsum(self.depth == 0) - 1
        end = list(range(1, len(self.text) + 1))
        for node, parent in zip(reversed(range(len(end))), self.parent[::-1].tolist()):
            if end[node] > end[parent]:
                end[parent] = end[node]
        self.end = np.array(end, np.int64)

    def kept_texts(self, keep_mask: Sequence[bool]) -> list[str]:
        """Return each page's selected text runs joined by blank lines, omitting any dropped inline elements."""
        runs = [text if keep else "" for text, keep in zip(self.text, keep_mask)]
        for run, parts in self._parts.items():
            runs[run] = _normalise_whitespace(
                part for node, part in parts if keep_mask[node]
            )
        return [
            "\n\n".join(filter(None, runs[root : self.end[root]]))
            for root in self.roots
        ]

    def subtree_sum(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its descendants."""
        prefix_sums = np.append(0, np.cumsum(values))
        return prefix_sums[self.end] - prefix_sums[:-1]

    def nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor-or-self selected by ``mask``, falling back to its root."""
        ancestors = np.where(mask, np.arange(len(mask)), self.parent)
        while not np.array_equal(ancestors, next_ancestors := ancestors[ancestors]):
            ancestors = next_ancestors
        return ancestors

    def _read(self, page: str) -> None:
        rows, texts = self._rows, self.text
        stack = [("", len(rows), -1)]
        open_tags = Counter()
        rows.append((len(rows), 0, 0, 0, 0, -1, 0, 0, 0, 0))
        texts.append("")
        fragments = []
        inline_tags = 0
        in_link = False
        position = 0
        inline_stack: list[_InlineElement] = []
        while True:
            markup = _MARKUP_PATTERN.search(page, position)
            if fragment := page[position : markup.start() if markup else len(page)]:
                fragments.append(
                    (
                        inline_stack[-1] if inline_stack else None,
                        html.unescape(fragment),
                        in_link,
                    )
                )
            if markup:
                position, (closing, tag, attributes) = markup.end(), markup.groups("")
                tag = tag.lower()
                if (
                    tag not in _CATEGORY_BY_TAG
                    and tag != "hr"
                    and not ("-" in tag and any(self._read_names(tag)))
                ):
                    inline_tags += bool(tag)
                    if tag == "a":
                        in_link = not closing
                    elif tag == "br":
                        fragments.append((None, " ", False))
                    elif (
                        tag in _NON_RENDERED_END_PATTERNS
                        and not closing
                        and not (tag == "svg" and attributes.endswith("/"))
                    ):
                        position = (
                            _NON_RENDERED_END_PATTERNS[tag].search(page, position).end()
                        )
                    if tag in _WRAPPERS:
                        self._track_names(
                            inline_stack, position, tag, bool(closing), attributes
                        )
                    continue
            if fragments:
                self._add_run(fragments, *stack[-1][1:], len(stack), inline_tags)
            fragments, inline_tags, inline_stack = [], 0, []
            if not markup:
                return
            if closing and open_tags[tag]:
                in_link, closed_tag = False, None
                while closed_tag != tag:
                    open_tags[closed_tag := stack.pop()[0]] -= 1
            elif not closing and tag != "hr":
                while stack[-1][0] in _IMPLICITLY_CLOSED_TAGS.get(tag, {"p"}):
                    open_tags[stack.pop()[0]] -= 1
                marks, hints, label = self._read_attributes(attributes)
                _, parent, parent_label = stack[-1]
                label = parent_label if label is None else label
                stack.append((tag, len(rows), label))
                open_tags[tag] += 1
                marks |= _TAG_MARKER_BITS.get(tag) or or_(*self._read_names(tag))
                # Ignore markers on <body>: its classes describe the page theme, not the element's role.
                markers = (0, 0) if tag == "body" else (marks, hints)
                rows.append(
                    (
                        parent,
                        len(stack) - 1,
                        _CATEGORY_BY_TAG.get(tag, 0),
                        *markers,
                        label,
                        0,
                        0,
                        0,
                        0,
                    )
                )
                texts.append("")

    def _track_names(
        self,
        stack: list[_InlineElement],
        offset: int,
        tag: str,
        closing: bool,
        attributes: str,
    ) -> None:
        """Update the stack of open marked inline elements. An unmarked nested tag of the same type repeats the top."""
        matches_top = bool(stack) and stack[-1].tag == tag
        if closing:
            del stack[len(stack) - matches_top :]
        elif (
            _MARKER_ATTRIBUTE_PATTERN.search(attributes)
            and max((parsed := self._read_attributes(attributes))[:2])
            > NUM_CONTENT_MARKERS
        ):
            stack.append(_InlineElement(offset, tag, *parsed))
        elif matches_top:
            stack.append(stack[-1])

    def _add_run(
        self,
        fragments: list[tuple],
        parent: int,
        label: int,
        depth: int,
        inline_tags: int,
    ) -> None:
        """Append a text run and its marked inline children, given ``(inline element, text, in_link)`` fragments."""
        if not (
            text := _normalise_whitespace(fragment for _, fragment, _ in fragments)
        ):
            return
        run, parts, children = len(self._rows), [], []
        groups = [
            (inline, *list(zip(*group))[1:])
            for inline, group in groupby(fragments, itemgetter(0))
        ]
        spans = ["", *("".join(texts) for _, texts, _ in groups), ""]
        for (inline, _, link_flags), before, part, after in zip(
            groups, spans, spans[1:], spans[2:]
        ):
            if inline and (chars := len(_normalise_whitespace(part))):
                inline_label = label if inline.label is None else inline.label
                in_sentence = (
                    before.rstrip()[-1:] not in ".!?"
                    and after.strip() != ""
                    or after.lstrip()[:1].islower()
                )
                stats = chars, 0, 0, in_sentence * (1 + any(link_flags))
                children.append(
                    (
                        run,
                        depth + 1,
                        _INLINE_SHAPE,
                        inline.marks,
                        inline.hints,
                        inline_label,
                        *stats,
                    )
                )
                parts.append((run + len(children), part))
            else:
                parts.append((run, part))
        if children:
            self._parts[run] = parts
        chars = (
            len(_normalise_whitespace(part for node, part in parts if node == run))
            if children
            else len(text)
        )
        link_chars = sum(
            len(fragment.strip())
            for inline, fragment, in_link in fragments
            if in_link and not inline
        )
        self._rows += [
            (
                parent,
                depth,
                _TEXT_SHAPE,
                0,
                0,
                label,
                chars,
                min(link_chars, chars),
                inline_tags,
                0,
            ),
            *children,
        ]
        self.text += [text, *[""] * len(children)]


def extract_node_features(blocks: DomBlocks) -> np.ndarray:
    """Return one feature row per node: subtree densities, page position, and markers on it and its ancestors."""
    nodes = np.arange(len(blocks.text))
    parent = blocks.parent
    root = blocks.roots[blocks.page]
    is_text = blocks.shape == _TEXT_SHAPE
    is_content = (blocks.marks & NUM_CONTENT_MARKERS) > 0
    is_boilerplate = blocks.marks > NUM_CONTENT_MARKERS
    chars = blocks.subtree_sum(blocks.chars)
    runs = blocks.subtree_sum(is_text)
    char_fraction = chars / np.maximum(chars[root], 1)
    link_density = blocks.subtree_sum(blocks.link_chars) / np.maximum(chars, 1)
    text_density = chars / blocks.subtree_sum(blocks.inline_tags + 1)
    has_title = blocks.subtree_sum(blocks.shape == _TITLE_SHAPE) > 0
    n_siblings = np.bincount(parent, minlength=len(nodes))[parent]
    sibling_key = parent * (_INLINE_SHAPE + 1) + blocks.shape
    chars_before = np.cumsum(blocks.chars) - blocks.chars
    content = blocks.nearest(is_content & ~is_boilerplate)
    boilerplate = blocks.nearest(is_boilerplate)
    container = blocks.nearest(blocks.shape == 0)
    # A wrapper around the title or most of the page, such as "layout-with-sidebar", is not really boilerplate.
    aside = blocks.nearest(is_boilerplate & ~has_title)
    # The core of a page is the element whose child blocks contain the most non-link text.
    prose_chars = np.bincount(
        parent[parent],
        (blocks.chars - blocks.link_chars) * ~is_boilerplate[aside],
        len(nodes),
    )
    is_core = (prose_chars > 0) & (
        prose_chars == np.maximum.reduceat(prose_chars, blocks.roots)[blocks.page]
    )
    core_ancestor = blocks.nearest(blocks.subtree_sum(is_core) > 0)
    title_ancestor = blocks.nearest(has_title)
    has_title_child = np.bincount(parent, blocks.shape == _TITLE_SHAPE, len(nodes)) > 0
    hint_node = blocks.nearest(blocks.hints > 0)
    # An article section contains a heading, has a title or paragraph sibling, and often has an id for anchor links.
    has_paragraphs = (
        np.bincount(parent, blocks.shape == _PARAGRAPH_SHAPE, len(nodes)) > 0
    )
    is_section = (blocks.subtree_sum(blocks.shape == _HEADING_SHAPE) > 0) & (
        has_title_child | has_paragraphs
    )[parent]
    anchor_score = is_section * (1 + (blocks.hints >= _ID_MARKER_BIT))
    # A node's branch is its ancestor that is a direct child of the core, or that forks off the root-to-core path.
    branch = blocks.nearest(
        (core_ancestor[parent] == parent) & (core_ancestor != nodes)
    )
    prose_start = np.append(
        0, np.cumsum((blocks.chars - blocks.link_chars) * ~is_boilerplate[aside])
    )
    branch_parent = parent[branch]
    prose_end = prose_start[blocks.end]
    surrounding_chars = np.minimum(
        prose_start[branch] - prose_start[branch_parent],
        prose_end[branch_parent] - prose_end[branch],
    )
    columns = [
        np.where(
            is_core[branch_parent] & ~is_boilerplate[aside], surrounding_chars, -1
        ),
        np.where(blocks.shape == _INLINE_SHAPE, blocks.in_sentence, -1),
        np.where(blocks.shape == _INLINE_SHAPE, blocks.marks, -1),
        *(
            np.where(blocks.hints[hint_node] > 0, values[hint_node], -1)
            for values in (anchor_score, link_density, blocks.shape)
        ),
        *(
            is_core[core_ancestor],
            blocks.shape[core_ancestor],
            blocks.depth - blocks.depth[core_ancestor],
        ),
        *(
            has_title_child[title_ancestor],
            blocks.shape[title_ancestor],
            blocks.depth - blocks.depth[title_ancestor],
        ),
        blocks.shape,
        blocks.shape[parent],
        blocks.depth,
        chars,
        runs,
        char_fraction,
        link_density,
        text_density,
        has_title,
        blocks.subtree_sum(is_content & ~is_boilerplate) > 0,
        (blocks.subtree_sum(is_content & ~is_boilerplate) > 0)[root],
        (chars_before - chars_before[root]) / np.maximum(chars[root], 1),
        n_siblings,
        np.bincount(sibling_key)[sibling_key] / n_siblings,
        chars / np.maximum(chars[parent], 1),
        link_density[parent],
        link_density[parent[parent]],
        *(
            values[container]
            for values in (char_fraction, link_density, text_density, runs, has_title)
        ),
        blocks.depth[container]
        - blocks.depth[blocks.nearest(has_title & (blocks.shape == 0))],
        has_title[root],
        np.sign(blocks.depth[content] - blocks.depth[boilerplate]),
        np.where(is_boilerplate[aside], char_fraction[aside], 2),
        np.where(is_boilerplate[boilerplate], has_title[boilerplate], 2),
    ]
    for bit in range(len(SEMANTIC_MARKERS)):
        has_marker = (blocks.marks >> bit) & 1 > 0
        nearest = blocks.nearest(has_marker)
        columns.append(np.where(has_marker[nearest], char_fraction[nearest], -1))
    return np.array(columns, np.float32).T
