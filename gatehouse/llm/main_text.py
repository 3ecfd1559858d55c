"""Main text extraction from web pages, using boosted trees over DOM nodes.

The model scores each node with the log odds that its subtree contains main text. Decoding then selects the most likely
set of nodes in which every selected node's parent is also selected. As a result, a long comment is dropped along with
its comment section, while a low-scoring wrapper is kept if it contains the article.
"""

from collections.abc import Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from gatehouse.llm.arrays import from_binary_array, splitmix64_mix, iter_text_slices
from gatehouse.llm.boosting import BoostedTrees, fit_boosted_trees
from gatehouse.llm.dom import NUM_CONTENT_MARKERS, DomBlocks, extract_node_features
from gatehouse.llm.layouts import generate_labelled_page
from gatehouse.llm.sampling import bounded_sample


def fit_extractor(
    pages_df: DataFrame,
    max_pages: int = 300,
    nodes_per_page: int = 200,
    layouts: int = 600,
) -> BoostedTrees:
    """Train the extractor on the ``html`` of up to ``max_pages`` sampled pages, plus ``layouts`` synthetic pages.

    To label a page, set ``data-main="1"`` on the elements that contain its main text and ``"0"`` on descendants to
    exclude. Unlabelled pages get weak labels from their markup: article or main elements, excluding parts marked as
    boilerplate. Pages with neither, or with null html, are skipped. Each sampled page contributes at most
    ``nodes_per_page`` nodes.
    """

    @arrow_udf("binary")
    def build_examples_udf(html: pa.Array) -> pa.Array:
        return pa.array(
            [
                _build_training_examples([page], nodes_per_page).tobytes()
                for page in html.to_pylist()
            ],
            pa.binary(),
        )

    sample_df = bounded_sample(
        pages_df.select("page_id", "html").dropna(), "page_id", max_pages
    )
    sampled_examples = (
        sample_df.select(build_examples_udf("html").alias("rows"))
        .toArrow()
        .sort_by("rows")
    )
    synthetic_examples = _build_training_examples(
        [generate_labelled_page(seed) for seed in range(layouts)],
        layouts * nodes_per_page,
    )
    training_data = np.vstack(
        [
            synthetic_examples,
            from_binary_array(sampled_examples["rows"], np.float32).reshape(
                -1, synthetic_examples.shape[1]
            ),
        ]
    )
    return fit_boosted_trees(training_data[:, 1:], training_data[:, 0])


def extract_main_text(pages_df: DataFrame, model: BoostedTrees) -> DataFrame:
    """Add a ``text`` column with the main text blocks of ``html``, in document order and separated by blank lines.

    Pages are parsed in full and no shuffle is needed. Character references are decoded, and whitespace within a block
    is collapsed to a single space. Null or empty html, or a page without main text, yields an empty string. Duplicate
    rows are preserved and get the same text, an existing ``text`` column is overwritten, and empty input returns an
    empty DataFrame.
    """

    @arrow_udf("string")
    def extract_text_udf(html: pa.Array) -> pa.Array:
        text_batches = (
            extract_page_texts(html[row_slice].to_pylist(), model)
            for row_slice in iter_text_slices(html)
        )
        return pa.array(list(chain.from_iterable(text_batches)), pa.string())

    return pages_df.withColumn("text", extract_text_udf("html"))


def extract_page_texts(pages: Sequence[str | None], model: BoostedTrees) -> list[str]:
    """Extract the main text of each page in a small batch."""
    blocks = DomBlocks(pages)
    keep_mask = decode_hierarchy(
        blocks.parent.tolist(), model.log_odds(extract_node_features(blocks)).tolist()
    )
    return blocks.kept_texts(keep_mask)


def decode_hierarchy(parents: list[int], log_odds: list[float]) -> list[bool]:
    """Select the nodes that maximise total log odds, subject to every selected node's parent being selected.

    Parents must precede their children. A root is its own parent and is always selected.
    """
    subtree_scores = list(log_odds)
    for node in reversed(range(len(subtree_scores))):
        if subtree_scores[node] > 0:
            subtree_scores[parents[node]] += subtree_scores[node]
    keep_mask: list[bool] = []
    for node, parent in enumerate(parents):
        keep_mask.append(
            parent == node or (keep_mask[parent] and subtree_scores[node] > 0)
        )
    return keep_mask


def _build_training_examples(pages: Sequence[str], max_nodes: int) -> np.ndarray:
    """Build ``[label, *features]`` rows for nodes that contain text, skipping pages without main text."""
    blocks = DomBlocks(pages)
    in_content = (
        blocks.depth[blocks.nearest((blocks.marks & NUM_CONTENT_MARKERS) > 0)] > 0
    )
    in_boilerplate = (
        blocks.depth[blocks.nearest(blocks.marks > NUM_CONTENT_MARKERS)] > 0
    )
    root = blocks.roots[blocks.page]
    page_is_labelled = blocks.subtree_sum(blocks.label >= 0)[root] > 0
    is_main = np.where(
        page_is_labelled, blocks.label == 1, in_content & ~in_boilerplate
    )
    # Weak labels are unreliable when a class or id may just describe the topic, or its element appears mid-sentence.
    has_reliable_label = page_is_labelled | (
        blocks.depth[blocks.nearest((blocks.hints > 0) | (blocks.in_sentence > 0))] == 0
    )
    labels = blocks.subtree_sum(blocks.chars * is_main) > 0
    nodes = np.flatnonzero(
        labels[root]
        & has_reliable_label
        & (blocks.depth > 0)
        & (blocks.subtree_sum(blocks.chars) > 0)
    )
    nodes = nodes[np.argsort(splitmix64_mix(nodes))[:max_nodes]]
    return np.column_stack([labels, extract_node_features(blocks)])[nodes].astype(
        np.float32
    )
