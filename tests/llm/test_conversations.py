"""Tests for conversation repair. All chat turns are synthetic."""

import hashlib
import random

import pytest
from pyspark.sql.functions import length, lit, replace

from gatehouse.llm.conversations import (
    explode_turns,
    repair_conversations,
    summarise_repairs,
)
from gatehouse.llm.derivations import (
    DONE,
    START,
    EditCosts,
    PrefixItem,
    as_one_part,
    find_min_cost_derivations,
    lightest_steps,
    build_edit_steps,
)
from tests.builders import create_df, collect_sorted_rows
from tests.llm.chats import expected_summaries
from tests.llm.corpus import with_conflicting_columns

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ROLES = ["user"] * 4 + ["assistant"] * 4 + ["system", "admin", "User", "tool", "", None]
TEXTS = [
    "Hello.",
    "Why?",
    "No! \n",
    "é 𠮷.",
    "So",
    "and then",
    "Done.\xa0",
    "",
    " \t\x0b",
    None,
    "a:b\nc.",
]


def random_turns(seed: int, turn_counts: dict) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (
            conv_id,
            rng.choice([None, *range(-1, 2 * num_turns)]),
            rng.choice(ROLES),
            rng.choice(TEXTS),
        )
        for conv_id, num_turns in turn_counts.items()
        for _ in range(num_turns)
    ]


def collect_repair_summaries(spark, turns, **options) -> dict:
    summary_df = summarise_repairs(
        repair_conversations(create_df(spark, SCHEMA, turns), **options)
    )
    return {conv_id: tuple(rest) for conv_id, *rest in collect_sorted_rows(summary_df)}


def test_repair_matches_hand_computed_example(spark):
    turns = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hi!"),
        (1, 1, "user", "Hi!"),
        (1, 2, "user", "Hello there."),
        (1, 5, "user", " "),
        (1, 6, "user", "Tell me a story."),
        (1, 7, "assistant", "Once upon a"),
    ]
    [(conv_id, chunk_index, is_last, *counts, audit, messages)] = collect_sorted_rows(
        repair_conversations(create_df(spark, SCHEMA, turns))
    )
    assert (conv_id, chunk_index, is_last, counts, audit) == (
        1,
        0,
        True,
        [2, 1, 1, 1, 4, 9],
        "KDDKDRD",
    )
    assert [tuple(message.values()) for message in messages] == [
        ("system", "Be brief."),
        ("user", "Hello there."),
        ("assistant", "Tell me a story."),
    ]


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(rerole=3, delete=3, insert=1, truncated=1)]
)
def test_repairs_match_brute_force_optimum(spark, costs):
    turns = random_turns(
        1, {None: 5} | {conv_id: 1 + conv_id % 7 for conv_id in range(280)}
    )
    expected = expected_summaries(turns, costs)
    assert collect_repair_summaries(spark, turns, costs=costs) == expected
    assert set("KRD") <= set("".join(summary[-2] for summary in expected.values()))


def test_search_stops_once_goal_is_finalised():
    steps = build_edit_steps(EditCosts())
    parts = [steps[symbol] for symbol in "ua" * 500 + "$"]
    assert (
        len(find_min_cost_derivations(parts, START, PrefixItem(len(parts), DONE)))
        == len(parts) + 1
    )


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(2, 2, 1, 0), EditCosts(0, 0, 1, 0)]
)
def test_chunked_derivation_preserves_tie_breaking(costs):
    rng = random.Random(2)
    steps = build_edit_steps(costs)
    for _ in range(300):
        parts = [
            steps[symbol]
            for symbol in [*rng.choices("suuaaoUAx", k=rng.randrange(1, 30)), "$"]
        ]
        chunk_size = rng.randrange(1, 6)
        chunks = [
            parts[start : start + chunk_size]
            for start in range(0, len(parts), chunk_size)
        ]
        chunk_path = lightest_steps(
            [as_one_part(chunk) for chunk in chunks], START, DONE
        )
        full_path = [
            step
            for index, edge in chunk_path
            for _, step in lightest_steps(chunks[index], edge.source, edge.target)
        ]
        assert full_path == [step for _, step in lightest_steps(parts, START, DONE)]


@pytest.mark.usefixtures("as_if_large")
def test_chunking_long_conversations_does_not_change_repair(spark):
    varied_turns = [
        (*row[:3], row[3] and f"{index % 400} {row[3]}")
        for index, row in enumerate(random_turns(3, {7: 600}))
    ]
    duplicate_turns = [(None, 1, "user", "Again?")] * 300
    turns = (
        varied_turns + duplicate_turns + random_turns(4, {None: 9, 1: 3, 2: 12, 3: 13})
    )
    chunks_df = repair_conversations(
        create_df(spark, SCHEMA, turns), piece_rows=12
    ).cache()
    assert max(collect_sorted_rows(chunks_df, length(replace("audit", lit("I"))))) == (
        12,
    )
    assert {
        conv_id: tuple(rest)
        for conv_id, *rest in collect_sorted_rows(summarise_repairs(chunks_df))
    } == collect_repair_summaries(spark, turns)
    chunks_df.unpersist()


def test_long_texts_produce_smaller_chunks_without_truncation(spark):
    turns = [
        (1, turn, role, f"{turn} " * 400_000 + ".")
        for turn, role in enumerate(["user", "assistant"] * 2)
    ]
    chunks_df = repair_conversations(create_df(spark, SCHEMA, turns), piece_rows=64)
    assert collect_sorted_rows(chunks_df, "piece", "last", "audit") == [
        (0, False, "KK"),
        (1, False, "K"),
        (2, True, "K"),
    ]
    assert collect_sorted_rows(summarise_repairs(chunks_df)) == [
        (1, *expected_summaries(turns)[1])
    ]


def test_ignores_conflicting_columns_and_handles_empty_input(spark):
    turns_df = create_df(
        spark,
        SCHEMA,
        [(1, -(2**63), "user", "Hi."), (1, 2**63 - 1, "assistant", "Hi.")],
    )
    conflicting_df = with_conflicting_columns(
        turns_df,
        "conversation",
        "piece",
        "position",
        "weight",
        "audit",
        "cost",
        "messages",
    )
    assert collect_sorted_rows(
        repair_conversations(conflicting_df), "cost", "audit"
    ) == [(0, "KK")]
    assert (
        collect_sorted_rows(
            summarise_repairs(repair_conversations(conflicting_df.limit(0)))
        )
        == []
    )


def test_rejects_costs_that_break_search_order():
    for invalid_costs in ({"insert": 0}, {"delete": -1}):
        with pytest.raises(ValueError, match="cost"):
            EditCosts(**invalid_costs)


def test_repaired_turns_are_numbered_consecutively_across_chunks(spark):
    rng = random.Random(5)
    turns = [(None, turn, rng.choice(ROLES), f"Line {turn}.") for turn in range(7)]
    turns += [
        (-1, 0, "user", " "),
        *random_turns(5, {conv_id: 1 + conv_id % 7 for conv_id in range(40)}),
    ]
    repaired_df = explode_turns(
        repair_conversations(create_df(spark, SCHEMA, turns), piece_rows=3)
    )
    assert repaired_df.dtypes == create_df(spark, SCHEMA, []).dtypes

    rows = collect_sorted_rows(repaired_df)
    assert sum(conv_id is None for conv_id, *_ in rows) > 3
    for conv_id, summary in expected_summaries(turns, EditCosts()).items():
        conv_turns = [row[1:] for row in rows if row[0] == conv_id]
        assert [turn for turn, _, _ in conv_turns] == list(range(len(conv_turns)))
        transcript = "\n".join(f"{role}:{text}" for _, role, text in conv_turns)
        assert hashlib.sha256(transcript.encode()).hexdigest() == summary[-1]
    assert explode_turns(repair_conversations(create_df(spark, SCHEMA, []))).isEmpty()
