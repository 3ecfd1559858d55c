"""Test connected components, shortest paths and fuzzy name matching against brute-force implementations."""

import random
import re
from collections import defaultdict
from functools import cache
from itertools import combinations

import pytest

from gatehouse.operators import graph
from gatehouse.operators.graph import (
    components_of_edges,
    connected_components,
    nearest_sources,
)
from gatehouse.operators.similarity import find_similar_pairs
from gatehouse.operators.skew import SALT
from gatehouse.session import session_settings
from gatehouse.sources.storage import stage
from tests.builders import create_df, collect_sorted_rows


def make_chain_memberships(nodes: list[int], link_prefix: str) -> list[tuple[int, str]]:
    return [
        (node, f"{link_prefix}{i}")
        for i in range(len(nodes) - 1)
        for node in nodes[i : i + 2]
    ]


@pytest.fixture(scope="module")
def memberships() -> list[tuple[int, str]]:
    """Build a hot link with an attached path, a cycle, a long shuffled chain, a random graph and an isolated node."""
    rng = random.Random(3)
    hot_link = [(node, "crowd") for node in range(300)] + make_chain_memberships(
        [0, *range(300, 330)], "tail"
    )
    cycle = make_chain_memberships([*range(400, 408), 400], "ring")
    long_chain = make_chain_memberships(rng.sample(range(1000, 1400), 400), "chain")
    random_graph = {
        (rng.randrange(2000, 2100), f"tangle{rng.randrange(90)}") for _ in range(200)
    }
    return [*hot_link, *cycle, *long_chain, *sorted(random_graph), (9000, "alone")]


def compute_shortest_distances(source: int, memberships) -> dict[int, int]:
    distances, frontier = {}, {source}
    for hops in range(len(memberships)):
        distances |= dict.fromkeys(frontier, hops)
        links = {link for node, link in memberships if node in frontier}
        frontier = {node for node, link in memberships if link in links} - set(
            distances
        )
        if not frontier:
            break
    return distances


@pytest.mark.usefixtures("as_if_large")
def test_connected_components_across_tasks(spark, memberships, scratch_tables):
    components = defaultdict(set)
    members_df = create_df(spark, "node bigint, link string", memberships)
    for node, label in collect_sorted_rows(
        connected_components(members_df, rows_per_task=200)
    ):
        components[label].add(node)
    assert all(
        nodes == set(compute_shortest_distances(label, memberships))
        for label, nodes in components.items()
    )
    unlabelled = {node for node, _ in memberships}.difference(*components.values())
    assert all(
        len(compute_shortest_distances(node, memberships)) == 1 for node in unlabelled
    )
    assert scratch_tables() == 1


def test_iterations_clean_up_intermediate_tables_and_preserve_input(
    spark, scratch_tables
):
    edges_df = stage(spark.range(60).selectExpr("id AS node", "id + 1 AS other"))
    assert (
        components_of_edges(edges_df, rows_per_task=30)
        .select("component")
        .distinct()
        .count()
        == 1
    )
    assert edges_df.count() == 60 and scratch_tables() == 2

    members_df = create_df(
        spark,
        "node bigint, link string",
        make_chain_memberships(list(range(30)), "link"),
    )
    distances_df = nearest_sources(
        members_df, create_df(spark, "node bigint", [(0,)]), rows_per_task=30
    )
    assert (
        collect_sorted_rows(distances_df) == [(node, node, 0) for node in range(30)]
        and scratch_tables() == 3
    )


@pytest.mark.parametrize(
    ("sources", "rows_per_task"),
    [
        ([7, 3, 400, 404, 1000, 1001, 2001, 2002, 9000, 9999], 1_000_000),
        ([7, 3, 400, 404, 2001, 2002], 100),
    ],
    ids=["one share", "many shares"],
)
def test_nearest_sources(spark, memberships, sources, rows_per_task):
    nearest_by_node = {}
    for source in sources:
        for node, hops in compute_shortest_distances(source, memberships).items():
            nearest_by_node[node] = min(
                nearest_by_node.get(node, (hops, source)), (hops, source)
            )
    members_df = create_df(spark, "node bigint, link string", memberships)
    actual_df = nearest_sources(
        members_df,
        create_df(spark, "node bigint", [(source,) for source in sources]),
        rows_per_task,
    )
    assert collect_sorted_rows(actual_df) == sorted(
        (node, *nearest) for node, nearest in nearest_by_node.items()
    )


def test_chain_across_partitions_converges_in_far_fewer_steps_than_hops(
    spark, monkeypatch
):
    nodes = random.Random(5).sample(range(10**6), 20_001)
    stage_calls, stage = [], graph.stage
    monkeypatch.setattr(graph, "stage", lambda df: stage_calls.append(1) or stage(df))
    members_df = create_df(
        spark, "node bigint, link string", make_chain_memberships(nodes, "chain")
    )
    actual_df = nearest_sources(
        members_df,
        create_df(spark, "node bigint", [(nodes[0],), (nodes[-1],)]),
        rows_per_task=12_000,
    )
    nearest = (
        min((hops, nodes[0]), (20_000 - hops, nodes[-1])) for hops in range(20_001)
    )
    assert collect_sorted_rows(actual_df) == sorted(
        (node, *label) for node, label in zip(nodes, nearest)
    )
    assert len(stage_calls) < 100


@cache
def edit_distance(first: str, second: str) -> int:
    if not first or not second:
        return len(first) + len(second)
    substitution_cost = edit_distance(first[1:], second[1:]) + (first[0] != second[0])
    return min(
        substitution_cost,
        edit_distance(first[1:], second) + 1,
        edit_distance(first, second[1:]) + 1,
    )


def test_similar_pairs_in_large_block_of_long_names_with_common_prefix(spark):
    rng = random.Random(6)
    names = ["robin " + "".join(rng.choices("abcdefgh", k=300)) for _ in range(3000)]
    names += [names[0][:100] + names[0][101:] + "x", "z" + names[1][1:]]
    people_df = create_df(
        spark,
        "id int, area int, name string",
        [(i, 0, name) for i, name in enumerate(names)],
    )
    assert collect_sorted_rows(find_similar_pairs(people_df, ["area"], 2)) == [
        (0, 3000, 2),
        (1, 3001, 1),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_similarity_join_is_salted_for_names_with_long_common_prefix(spark, capsys):
    rng = random.Random(7)
    suffixes = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(2000)]
    rows = [(i, 0, f"robin lee {suffix}") for i, suffix in enumerate(suffixes)]
    with session_settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        pairs_df = find_similar_pairs(
            create_df(spark, "id int, area int, name string", rows), ["area"], 1
        )
    pairs_df.explain()
    assert re.search(
        rf"hashpartitioning\(.*signature#\d+L, {SALT}", capsys.readouterr().out
    )
    distances = (
        (a, b, sum(map(str.__ne__, suffixes[a], suffixes[b])))
        for a, b in combinations(range(2000), 2)
    )
    assert collect_sorted_rows(pairs_df) == [pair for pair in distances if pair[2] <= 1]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("max_distance", [1, 2])
def test_similar_pairs_in_large_and_small_blocks(spark, max_distance):
    rng = random.Random(4)
    people = [
        (i, 0 if i < 120 else i // 5, "".join(rng.choices("abé𠮷", k=rng.randrange(7))))
        for i in range(180)
    ]
    expected = [
        (left[0], right[0], edit_distance(left[2], right[2]))
        for left, right in combinations(people, 2)
        if left[1] == right[1] and edit_distance(left[2], right[2]) <= max_distance
    ]
    pairs_df = find_similar_pairs(
        create_df(spark, "id int, area int, name string", people),
        ["area"],
        max_distance,
    )
    assert collect_sorted_rows(pairs_df) == expected
