"""Near-duplicate document clustering with an LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree is a sort order over one slice (a path) of the MinHash signatures. Documents that share ``MIN_DEPTH`` leading
values form a bucket. A bucket with more than ``LEAF_SIZE`` documents is oversized (``crowded``) and is searched at a
greater depth, until only a few neighbours share the longer prefix. Neighbours become candidate pairs, which are
verified against their full shingle sets.

Searching deeper skips pairs, so a second pass finds the missing edges between documents in oversized buckets: by prefix
filtering on rare shingles where possible, and otherwise with a deeper forest of more trees. The sort is
range-partitioned and each document has a bounded number of neighbours, so a huge duplicate cluster does not cause skew.
"""

import math
from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    bit_count,
    coalesce,
    col,
    desc,
    explode,
    floor,
    lit,
    row_number,
    size,
    struct,
    substring,
    when,
)

from gatehouse.llm.arrays import from_binary_array, mark_run_starts
from gatehouse.llm.bloom import bloom_prefilter
from gatehouse.llm.shingles import (
    PARITY_WORDS,
    build_lsh_keys,
    build_minhash_sketches,
    build_shingle_sets,
)
from gatehouse.operators.graph import components_of_edges
from gatehouse.operators.skew import lookup_join, salt_hot_keys
from gatehouse.sources.storage import drop_temp_tables, leaves_only_result, stage

MIN_DEPTH = 4
MAX_DEPTH = 10
LEAF_SIZE = 4

_INITIAL_CANDIDATES = 2
_DEPTH_STEP = 8
# Indexing a document in one more tree costs about as much as this many pairwise comparisons.
_COMPARISONS_PER_TREE = 16


@leaves_only_result
def group_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    miss_rate: float = 1e-6,
) -> DataFrame:
    """Cluster documents by linking those whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its connected
    component) and ``kept`` (whether that is its own id). Text is split on ASCII whitespace, with A to Z lowercased.
    The number of trees is chosen so that a pair exactly at the threshold is missed with probability ``miss_rate``.

    A text with fewer than ``shingle_words`` words is one shingle, and long texts are not truncated. Rows with a null or
    empty text are never linked and are kept. So are rows with a null id, whose component is null. Each id must map to
    a single text; duplicate rows get the same result. Other columns are ignored, and empty input gives empty output.
    The temporary tables of sketches and shingle sets are dropped before returning.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    num_trees = _required_tree_count(threshold, MIN_DEPTH, miss_rate)
    similarity = Fraction(threshold).limit_denominator(10_000)
    docs = docs.select(col("doc_id").cast("bigint"), "text")

    sketches = stage(build_minhash_sketches(docs, shingle_words, num_trees * MAX_DEPTH))
    is_linkable = col("doc_id").isNotNull() & (col("size") > 0)
    # Deduplicate documents with identical shingle sets into a single node.
    nodes = (
        sketches.filter(is_linkable)
        .groupBy("digest", "size", "signature")
        .agg(F.min("doc_id").alias("node"))
    )
    neighbours = stage(_search_lsh_forest(nodes, num_trees, similarity))

    candidate_ids = neighbours.select(explode(array("node", "other")))
    sets = stage(
        build_shingle_sets(docs, candidate_ids, shingle_words).withColumnRenamed(
            "doc_id", "node"
        )
    )
    components = components_of_edges(
        _verify_pairs(_select_candidate_pairs(neighbours), sets, similarity)
    )

    hot_ids = stage(neighbours.filter("crowded").select("node").distinct())
    hot_sets = (
        bloom_prefilter(sets, "node", hot_ids)
        .join(hot_ids, "node", "left_semi")
        .dropDuplicates(["node"])
    )
    hot_sets = stage(
        hot_sets.join(components, "node", "left").withColumn(
            "component", coalesce("component", "node")
        )
    )
    drop_temp_tables(neighbours, sets, hot_ids)
    missed_edges = _verify_pairs(
        _find_cross_component_pairs(hot_sets, similarity, miss_rate),
        hot_sets,
        similarity,
    )
    drop_temp_tables(hot_sets)
    if not missed_edges.isEmpty():
        components = components_of_edges(
            missed_edges.unionByName(components.withColumnRenamed("component", "other"))
        )

    min_ids = stage(
        components.groupBy("component").agg(F.min("node").alias("smallest"))
    )
    labels = (
        sketches.filter(is_linkable)
        .groupBy("digest")
        .agg(F.min("doc_id").alias("node"))
    )
    labels = labels.join(
        lookup_join(components, min_ids, ["component"]), "node", "left"
    )
    labels = stage(labels.select("digest", coalesce("smallest", "node").alias("label")))
    component_id = when(is_linkable, col("label")).otherwise(col("doc_id"))
    return lookup_join(sketches.drop("signature"), labels, ["digest"]).select(
        "doc_id",
        col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def _required_tree_count(threshold: float, depth: int, miss_rate: float) -> int:
    """Return how many trees of this depth keep the false negative rate at the threshold within ``miss_rate``."""
    return (
        1
        if threshold == 1
        else math.ceil(math.log(miss_rate) / math.log1p(-(threshold**depth)))
    )


def _search_lsh_forest(
    signatures: DataFrame, num_trees: int, similarity: Fraction
) -> DataFrame:
    """Return ``node`` and ``other`` pairs, with their common prefix lengths summed over the trees as ``shared``.

    ``crowded`` pairs come from buckets that were not searched exhaustively. Every node in such a bucket has one.
    """

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = batch["node"].to_numpy()
            sizes = batch["size"].to_numpy()
            paths = from_binary_array(batch["path"], np.uint16).reshape(-1, MAX_DEPTH)
            for left, right, prefix_lengths, is_oversized in _iter_prefix_neighbours(
                paths
            ):
                min_size = np.minimum(sizes[left], sizes[right])
                max_size = np.maximum(sizes[left], sizes[right])
                node, other = nodes[left], nodes[right]
                swap = ~is_oversized & (node > other)
                endpoints = {
                    "node": np.where(swap, other, node),
                    "other": np.where(swap, node, other),
                }
                pairs = pa.record_batch(
                    {**endpoints, "crowded": is_oversized, "shared": prefix_lengths}
                )
                yield pairs.filter(
                    min_size * similarity.denominator >= max_size * similarity.numerator
                )

    # The trees use different hash functions, so their paths do not collide and can share one sort.
    paths = array(
        *(
            substring("signature", 1 + 2 * MAX_DEPTH * tree, 2 * MAX_DEPTH)
            for tree in range(num_trees)
        )
    )
    return (
        signatures.select("node", "size", explode(paths).alias("path"))
        .repartitionByRange("path", "node")
        .sortWithinPartitions("path", "node")
        .mapInArrow(
            search_partition,
            "node bigint, other bigint, crowded boolean, shared bigint",
        )
        .groupBy("node", "other", "crowded")
        .agg(F.sum("shared").alias("shared"))
    )


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.logical_and.accumulate(left == right, axis=1).sum(axis=1)


def _iter_prefix_neighbours(
    paths: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Pair up a sorted batch of paths, yielding both row indices, the common prefix length and an oversized flag."""
    adjacent_lengths = _common_prefix_length(paths[:-1], paths[1:])
    buckets_by_depth = [
        np.append(0, np.cumsum(adjacent_lengths < depth))
        for depth in range(MIN_DEPTH, MAX_DEPTH + 1)
    ]
    bucket_sizes = np.stack(
        [np.bincount(bucket_ids)[bucket_ids] for bucket_ids in buckets_by_depth]
    )
    depth = MIN_DEPTH + (bucket_sizes[:-1] > LEAF_SIZE).sum(axis=0)
    bucket_ids = buckets_by_depth[0]
    # The first and last buckets may continue in another batch, so treat them as oversized too.
    is_oversized = (
        (depth > MIN_DEPTH) | (bucket_ids == 0) | (bucket_ids == bucket_ids[-1])
    )

    prefix_lengths = adjacent_lengths
    for offset in range(1, LEAF_SIZE):
        matches = np.flatnonzero(prefix_lengths >= depth[:-offset])
        yield matches, matches + offset, prefix_lengths[matches], is_oversized[matches]
        prefix_lengths = np.minimum(prefix_lengths[:-1], adjacent_lengths[offset:])

    # Variants are closer to their original than to each other, so pair each row with its bucket's most common path.
    rows = np.flatnonzero(is_oversized)
    rows = rows[np.lexsort((-bucket_sizes[:, rows].sum(axis=0), bucket_ids[rows]))]
    is_bucket_start = mark_run_starts(bucket_ids[rows])
    representatives = rows[is_bucket_start][np.cumsum(is_bucket_start) - 1]
    yield rows, representatives, _common_prefix_length(
        paths[rows], paths[representatives]
    ), is_oversized[rows]
    yield rows, rows, np.zeros_like(rows), is_oversized[rows]


def _select_candidate_pairs(neighbours: DataFrame) -> DataFrame:
    """Select all pairs from small buckets, and each node's top few from oversized ones, which connect most nodes."""
    rank_window = Window.partitionBy("node", "crowded").orderBy(desc("shared"), "other")
    return (
        neighbours.filter(col("node") != col("other"))
        .withColumn("rank", row_number().over(rank_window))
        .filter(~col("crowded") | (col("rank") <= _INITIAL_CANDIDATES))
        .select("node", "other")
        .distinct()
    )


@leaves_only_result
def _verify_pairs(pairs: DataFrame, sets: DataFrame, similarity: Fraction) -> DataFrame:
    """Keep the pairs whose exact Jaccard similarity meets the threshold. Salts ``other``, which can be skewed."""
    sets = sets.select("node", "shingles").dropDuplicates(["node"])
    other_sets = sets.select(
        col("node").alias("other"), col("shingles").alias("their_shingles")
    )
    pairs, other_sets, join_keys = salt_hot_keys(
        stage(pairs), other_sets, ["other"], spread_by=["node"]
    )
    overlap = size(array_intersect("shingles", "their_shingles")).cast("bigint")
    return (
        pairs.join(sets, "node")
        .join(other_sets, join_keys)
        .filter(
            _max_combined_size(overlap, similarity)
            >= size("shingles") + size("their_shingles")
        )
        .select("node", "other")
    )


def _max_combined_size(common: Column, similarity: Fraction) -> Column:
    """Return the largest combined size at which two sets sharing ``common`` shingles still meet the threshold."""
    return floor(
        common * (similarity.numerator + similarity.denominator) / similarity.numerator
    )


def _find_cross_component_pairs(
    crowd: DataFrame, similarity: Fraction, miss_rate: float
) -> DataFrame:
    """Find candidate pairs across components, with a bounded number of comparisons per document.

    Documents are joined on blocking keys, initially their rare shingles. Those that would need too many comparisons,
    such as filled-in forms, are flagged ``dense``. They are still compared with all non-dense documents, but with each
    other only on the paths of a deeper forest, which gets as many extra trees as ``miss_rate`` requires. This repeats
    until at most one component has dense documents.
    """
    postings = _build_prefix_filter_keys(crowd, similarity)
    candidates = []
    for depth in count(MIN_DEPTH + _DEPTH_STEP, _DEPTH_STEP):
        num_trees = _required_tree_count(float(similarity), depth, miss_rate)
        candidate_postings = _find_cross_component_postings(
            postings, crowd, num_trees * _COMPARISONS_PER_TREE
        )
        drop_temp_tables(postings)
        candidates.append(
            _plausible(_join_candidate_postings(candidate_postings), similarity)
        )
        dense_postings = candidate_postings.filter("dense")
        if not dense_postings.agg(F.min("component") < F.max("component")).first()[0]:
            return reduce(DataFrame.union, candidates).distinct()
        dense_sets = crowd.join(
            dense_postings.select("node").distinct(), "node", "left_semi"
        )
        max_match_size = _max_combined_size(col("size"), similarity) - col("size")
        lsh_keys = build_lsh_keys(
            dense_sets.select("node", "component", "size", "shingles"), depth, num_trees
        )
        postings = stage(lsh_keys.withColumn("reach", max_match_size))


@leaves_only_result
def _build_prefix_filter_keys(crowd: DataFrame, similarity: Fraction) -> DataFrame:
    """Build blocking keys by prefix and position filtering (Xiao et al., 2008). Any two similar sets share a key.

    With shingles ordered rarest first, the position of the first shared shingle bounds the overlap of two sets. Each
    shingle of a set therefore gets a ``reach``: the size of the largest similar set that could first match on it.
    """
    postings = crowd.select(
        "node", "component", "size", explode("shingles").alias("key")
    )
    shared_keys = stage(postings.groupBy("key").count().filter(col("count") > 1))
    suffix_length = row_number().over(
        Window.partitionBy("node").orderBy(desc("count"), desc("key"))
    )
    return (
        lookup_join(postings, shared_keys, ["key"], "inner")
        .withColumn(
            "reach",
            _max_combined_size(suffix_length.cast("bigint"), similarity) - col("size"),
        )
        .filter(
            col("reach") * similarity.denominator >= col("size") * similarity.numerator
        )
        .drop("count")
    )


@leaves_only_result
def _find_cross_component_postings(
    postings: DataFrame, crowd: DataFrame, max_meetings: int
) -> DataFrame:
    """Keep postings whose key spans components, adding its most frequent one as ``leader`` and a ``dense`` flag."""
    # The smaller set of a pair has a reach of at least its own size. Pairs within a key's leader are never generated.
    cross_component_keys = stage(
        postings.groupBy("key", "component")
        .agg(
            F.count("*").alias("n"),
            F.min(when(col("reach") >= col("size"), col("size"))).alias("least"),
        )
        .groupBy("key")
        .agg(
            F.max(struct("n", "component")).alias("top"),
            F.min("least").alias("least"),
            F.sum("n").alias("n"),
        )
        .filter((col("n") > col("top.n")) & col("least").isNotNull())
    )
    leader = col("top.component")
    num_comparisons = col("n") - when(
        col("component") == leader, col("top.n")
    ).otherwise(0)
    is_dense = F.sum(num_comparisons).over(Window.partitionBy("node")) > max_meetings
    return (
        lookup_join(postings, cross_component_keys, ["key"], "inner")
        .filter(col("reach") >= col("least"))
        .select(*postings.columns, leader.alias("leader"), is_dense.alias("dense"))
        .join(crowd.select("node", "parity"), "node")
    )


def _join_candidate_postings(postings: DataFrame) -> DataFrame:
    """Join each posting to its key's non-leader postings (``outsider``). The join key excludes dense-dense pairs."""
    dense_key = explode(array_distinct(array(lit(False), ~col("dense")))).alias("dense")
    non_leaders = postings.filter(col("component") != col("leader"))
    non_leaders = non_leaders.select("key", dense_key, struct("*").alias("outsider"))
    salted_postings, non_leaders, join_keys = salt_hot_keys(
        postings, non_leaders, ["key", "dense"], spread_by=["node"]
    )
    return salted_postings.join(non_leaders, join_keys)


def _plausible(meetings: DataFrame, similarity: Fraction) -> DataFrame:
    """Keep the cross-component pairs that pass the size and parity bitmap filters."""
    other = col("outsider")
    total_size = col("size") + col("outsider.size")
    hamming_distance = sum(
        bit_count(col("parity")[i].bitwiseXOR(other["parity"][i]))
        for i in range(PARITY_WORDS)
    )
    return (
        meetings.filter(
            (col("component") == col("leader"))
            | (col("component") < other["component"])
        )
        .filter((col("reach") >= other["size"]) & (other["reach"] >= col("size")))
        .filter(
            _max_combined_size(floor((total_size - hamming_distance) / 2), similarity)
            >= total_size
        )
        .select(other["node"].alias("node"), col("node").alias("other"))
    )
