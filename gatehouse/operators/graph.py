"""Connected components and shortest paths for nodes that share links, such as people who share contact details.

The input is a bipartite graph of memberships: rows of ``node`` and ``link``. All members of a link
are neighbours, but the pairs are never materialised, so the row count is linear rather than
quadratic in the size of a link, even with millions of members.
"""

import sys
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import count

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    concat,
    explode,
    inline,
    lit,
    shiftright,
    spark_partition_id,
    struct,
    substr,
    xxhash64,
)

from gatehouse.operators.skew import lookup_join
from gatehouse.sources.storage import drop_temp_tables, leaves_only_result, stage

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROWS_PER_TASK = 1_000_000


def connected_components(
    members: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Label every non-isolated node with its ``component``, identified by a representative node."""
    edges = _star_edges(members)
    components = components_of_edges(edges, rows_per_task)
    drop_temp_tables(edges)
    return components


@leaves_only_result
def _star_edges(members: DataFrame) -> DataFrame:
    """Build an edge from each member of a shared link to the link's smallest member."""
    link_bounds = members.groupBy("link").agg(
        F.min("node").alias("other"), F.max("node").alias("last")
    )
    shared_links = link_bounds.where(col("other") != col("last")).select(
        "link", "other"
    )
    return lookup_join(members, shared_links, ["link"], "inner").select("node", "other")


def components_of_edges(
    edges: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Like ``connected_components``, but for an edge list of ``node`` and ``other``, which is scanned twice.

    In each pass, tasks contract the nodes connected within their own partition, and the remaining
    edges between contracted nodes go to the next pass. Edges are partitioned by node and roots are
    chosen by a reseeded hash, so each pass removes a constant fraction of the nodes. The number of
    passes is logarithmic even for one long chain. Only the labels remain in temporary storage.
    """
    return reduce(
        _propagate_parent_labels, reversed(_merge_in_passes(edges, rows_per_task))
    ).select("node", "component")


def _merge_in_passes(edges: DataFrame, rows_per_task: int) -> list[DataFrame]:
    """Return one DataFrame per pass, mapping each remaining ``node`` to its ``component`` and position (``place``)."""
    parents_by_pass = []
    for pass_index in count():
        merged = stage(_merge_within_tasks(edges, pass_index, rows_per_task))
        # The first pass reads the caller's edges, which must not be dropped.
        if pass_index > 0:
            drop_temp_tables(edges)
        min_root = F.min(struct(col("root").alias("component"), "place")).alias("first")
        parents = merged.groupBy("node").agg(min_root, F.max("root").alias("last"))
        parents = stage(parents.select("node", "first.*", "last"))
        parents_by_pass.append(parents)
        split = parents.where(col("component") != col("last"))
        if split.isEmpty():
            drop_temp_tables(merged)
            return parents_by_pass
        edges = _edges_between_roots(merged, split)
        drop_temp_tables(merged)


@leaves_only_result
def _edges_between_roots(merged: DataFrame, split: DataFrame) -> DataFrame:
    """Build edges between the roots that different tasks assigned to the same node."""
    joined = lookup_join(merged, split, ["node"], "inner")
    return joined.select(
        col("root").alias("node"), col("component").alias("other")
    ).distinct()


@leaves_only_result
def _propagate_parent_labels(labels: DataFrame, parents: DataFrame) -> DataFrame:
    """Relabel the nodes of an earlier pass with their parents' labels from later passes. Drops both input tables."""
    final_labels = labels.select(
        col("node").alias("component"), col("component").alias("final")
    )
    joined = lookup_join(
        parents.select("node", "component"), final_labels, ["component"]
    )
    propagated = stage(
        joined.select("node", coalesce("final", "component").alias("component"))
    )
    drop_temp_tables(labels, parents)
    return propagated


def _merge_within_tasks(edges: DataFrame, seed: int, rows_per_task: int) -> DataFrame:
    """Return a row of ``node``, ``root`` and ``place`` for each chunk of edges in which a node occurs.

    A task with more edges can merge more nodes, so partitions are coalesced to about one chunk each.
    """
    num_partitions = 2 * edges.count() // rows_per_task + 1
    both_directions = array(
        struct("node", "other"),
        struct(col("other").alias("node"), col("node").alias("other")),
    )
    schema = "node {0}, root {0}, place bigint".format(
        edges.schema["node"].dataType.simpleString()
    )
    return (
        edges.where(col("node") != col("other"))
        .select(inline(both_directions))
        .hint("rebalance", "node")
        .coalesce(num_partitions)
        .sortWithinPartitions("node")
        .withColumns(
            {f"{end}_rank": xxhash64(end, lit(seed)) for end in ("node", "other")}
        )
        .mapInPandas(
            lambda batches: map(_find_roots, _iter_chunks(batches, rows_per_task)),
            schema,
        )
    )


def _iter_chunks(batches: Iterable[pd.DataFrame], rows: int) -> Iterator[pd.DataFrame]:
    """Concatenate a task's batches into chunks of about ``rows`` rows to bound memory usage."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += len(batch)
        if buffered_rows >= rows:
            yield pd.concat(buffer)
            buffer, buffered_rows = [], 0
    if buffered_rows:
        yield pd.concat(buffer)


def _find_roots(edges: pd.DataFrame) -> pd.DataFrame:
    """Map each node to the lowest-ranked node in its local component, using vectorised union-find.

    Components merge incrementally, and ``place`` orders the nodes so that each intermediate component is contiguous.
    """
    endpoints = np.concatenate([edges["node"], edges["other"]])
    rank_order = np.argsort(
        np.concatenate([edges["node_rank"], edges["other_rank"]]), kind="stable"
    )
    codes = np.empty(len(endpoints), dtype=np.int64)
    codes[rank_order], nodes = pd.factorize(endpoints[rank_order])
    left, right = np.split(codes, 2)
    root = np.arange(len(nodes))
    order = np.arange(len(nodes))
    while (root[left] != root[right]).any():
        np.minimum.at(
            root,
            np.maximum(root[left], root[right]),
            np.minimum(root[left], root[right]),
        )
        while (root != root[root]).any():
            root = root[root]
        order = order[np.argsort(root[order], kind="stable")]
    return pd.DataFrame(
        {"node": nodes, "root": nodes[root], "place": np.argsort(order)}
    )


@leaves_only_result
def nearest_sources(
    members: DataFrame, sources: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Return the nearest ``source`` and its distance in ``hops`` for each ``node`` reachable from ``sources``.

    Ties go to the smallest source. Memberships are split into partitions (``share``) of about ``rows_per_task`` rows
    that co-locate neighbours. In each pass, tasks propagate distances through whole partitions and exchange only the
    labels of boundary vertices. A path therefore costs one pass per boundary crossed, regardless of its hop count.
    """
    partitioned_edges = _partition_by_merge_order(members, rows_per_task)
    seeds = stage(
        sources.select(_vertex_id("node"), lit(0), "node").toDF(
            "vertex", "steps", "source"
        )
    )
    vertex_partitions = partitioned_edges.select(
        "share", explode(array("node", "link")).alias("vertex")
    ).distinct()
    boundary_vertices = stage(
        vertex_partitions.groupBy("vertex")
        .count()
        .where(col("count") > 1)
        .select("vertex")
    )
    entry_vertices = stage(
        vertex_partitions.join(
            boundary_vertices.union(seeds.select("vertex")), "vertex", "left_semi"
        )
    )

    def propagate(edges: DataFrame, labels: DataFrame) -> DataFrame:
        offers = entry_vertices.join(labels, "vertex")
        return (
            edges.groupBy("share")
            .cogroup(offers.groupBy("share"))
            .applyInPandas(_propagate_labels, seeds.schema)
        )

    def merge_labels(current: DataFrame, candidates: DataFrame) -> DataFrame:
        combined = current.withColumn("improved", lit(False)).unionByName(
            candidates.withColumn("improved", lit(True))
        )
        min_label = F.min(struct("steps", "source", "improved")).alias("best")
        return combined.groupBy("vertex").agg(min_label).select("vertex", "best.*")

    labels = improved = seeds
    while not (boundary_vertices.isEmpty() or improved.isEmpty()):
        active_partitions = stage(
            entry_vertices.join(improved, "vertex", "left_semi")
            .select("share")
            .distinct()
        )
        candidates = propagate(
            partitioned_edges.join(active_partitions, "share", "left_semi"), labels
        ).join(boundary_vertices, "vertex", "left_semi")
        previous_labels, labels = labels, stage(merge_labels(labels, candidates))
        drop_temp_tables(previous_labels, active_partitions)
        improved = labels.where("improved")
    node_labels = merge_labels(labels, propagate(partitioned_edges, labels)).where(
        col("vertex").startswith("n")
    )
    node = substr("vertex", lit(2)).cast(sources.schema["node"].dataType)
    return node_labels.select(
        node.alias("node"), shiftright("steps", 1).alias("hops"), "source"
    )


def _vertex_id(end: str) -> Column:
    """Build a vertex id prefixed with ``n`` for a node or ``l`` for a link. A hop is two steps: node, link, node."""
    return concat(lit(end[0]), col(end).cast("string")).alias(end)


@leaves_only_result
def _partition_by_merge_order(members: DataFrame, rows_per_task: int) -> DataFrame:
    """Range-partition memberships by each node's merge lineage, which keeps every intermediate component contiguous."""
    last_pass, *earlier_passes = reversed(
        _merge_in_passes(_star_edges(members), rows_per_task)
    )
    root_lineage = array(xxhash64("component"))
    lineages = last_pass.select(
        "node", array_append(root_lineage, col("place")).alias("lineage")
    )
    for parents in earlier_passes:
        joined = lookup_join(
            parents, lineages.withColumnRenamed("node", "component"), ["component"]
        )
        lineage = array_append(coalesce("lineage", root_lineage), col("place"))
        lineages = stage(joined.select("node", lineage.alias("lineage")))
    return (
        lookup_join(members, lineages, ["node"], "inner")
        .repartitionByRange(
            members.count() // rows_per_task + 1, "lineage", "node", "link"
        )
        .select(
            spark_partition_id().alias("share"), _vertex_id("node"), _vertex_id("link")
        )
    )


def _propagate_labels(edges: pd.DataFrame, offers: pd.DataFrame) -> pd.DataFrame:
    """Relax a partition's edges until no label improves. A label packs steps, then source rank, into one integer."""
    if edges.empty or offers.empty:
        return offers.loc[[], ["vertex", "steps", "source"]]
    endpoints, vertices = pd.factorize(pd.concat([edges["node"], edges["link"]]))
    neighbours = np.roll(endpoints, len(edges))[np.argsort(endpoints, kind="stable")]
    degrees = np.bincount(endpoints)
    end_offsets = np.cumsum(degrees)
    ranks, sources = pd.factorize(offers["source"], sort=True)
    unreached = np.iinfo(np.int64).max
    step_cost = len(sources)
    labels = np.full(len(vertices), unreached)
    frontier = vertices.get_indexer(offers["vertex"])
    labels[frontier] = offers["steps"].to_numpy(np.int64) * step_cost + ranks
    while len(frontier):
        counts = degrees[frontier]
        targets = neighbours[
            np.repeat(end_offsets[frontier] - np.cumsum(counts), counts)
            + np.arange(counts.sum())
        ]
        candidate_labels = np.repeat(labels[frontier] + step_cost, counts)
        frontier = np.unique(targets[candidate_labels < labels[targets]])
        np.minimum.at(labels, targets, candidate_labels)
    reached = labels < unreached
    steps, ranks = np.divmod(labels[reached], step_cost)
    return pd.DataFrame(
        {"vertex": vertices[reached], "steps": steps, "source": sources[ranks]}
    )
