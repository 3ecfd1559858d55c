"""Tests for allocating a token budget across sources and packing the mix into blocks."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, explode, expr, lit

from gatehouse.llm.mixing import mix_documents, mix_sources, allocate_token_budget
from gatehouse.llm.queries import source_mix, count_mixed_words
from gatehouse.session import session_settings
from tests.builders import create_df, collect_sorted_rows
from tests.llm.corpus import text, with_conflicting_columns, extract_words

SCHEMA = "doc_id bigint, source string, size bigint"
TEXT_SCHEMA = "doc_id bigint, text string, source string"


def reference_budget_allocation(sizes, weights, budget, max_epochs):
    """Allocate exact weighted shares, repeatedly capping sources at ``max_epochs`` and redistributing the excess."""
    capped = {}
    while uncapped := sizes.keys() - capped.keys():
        tokens_per_weight = Fraction(
            budget - sum(capped.values()), sum(weights[source] for source in uncapped)
        )
        shares = {source: tokens_per_weight * weights[source] for source in uncapped}
        newly_capped = {
            source: max_epochs * sizes[source]
            for source in uncapped
            if shares[source] > max_epochs * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped
    return capped


def reference_token_packing(shuffled_rows, targets, block_tokens):
    """Yield the expected segments of a mix, given (source, epoch, doc_id, size) rows in shuffled order."""
    blocks = {}
    for source, target in targets.items():
        source_rows = [row for row in shuffled_rows if row[0] == source]
        tokens = [
            (source, epoch, doc_id, position)
            for _, epoch, doc_id, size in source_rows
            for position in range(size)
        ][:target]
        blocks[source] = [
            tokens[start : start + block_tokens]
            for start in range(0, target, block_tokens)
        ]
    block_sources = [source for source in blocks for _ in blocks[source]]
    fibonacci = [1, 1]
    while fibonacci[-1] < len(block_sources):
        fibonacci.append(sum(fibonacci[-2:]))
    *_, stride, num_slots = fibonacci
    for slot in range(num_slots):
        *_, source = (
            block_source
            for i, block_source in enumerate(block_sources)
            if i * num_slots // len(block_sources) <= slot * stride % num_slots
        )
        block = blocks[source].pop(0) if blocks[source] else []
        for _, segment in groupby(enumerate(block), key=lambda token: token[1][:3]):
            (offset, first_token), *remaining_tokens = segment
            yield slot, offset, *first_token, 1 + len(remaining_tokens)


def test_budget_allocation_matches_iterative_reference():
    rng = random.Random(1)
    for _ in range(500):
        sizes = {
            source: rng.choice([0, 1, 10, 10, 35, 900])
            for source in "abcdef"[: rng.randint(1, 6)]
        }
        weights, budget = {
            source: rng.choice([5, 2, 1]) for source in sizes
        }, rng.randrange(2000)
        expected = {
            source: float(share)
            for source, share in reference_budget_allocation(
                sizes, weights, budget, 2
            ).items()
        }
        assert allocate_token_budget(sizes, weights, budget, 2) == pytest.approx(
            expected
        )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("block_tokens", [7, 64])
def test_mix_matches_reference_token_packing(spark, block_tokens):
    rows = [(i, ["a", "a", "b", None][i % 4], i * 37 % 90) for i in range(120)]
    docs_df = create_df(spark, SCHEMA, rows)
    targets = {"a": 4001, "b": 448, None: 1500}
    shuffled_df = docs_df.withColumn("epoch", explode(lit([0, 1]))).orderBy(
        "epoch", expr("xxhash64(doc_id, epoch, 3)")
    )
    expected = reference_token_packing(
        shuffled_df.select("source", "epoch", "doc_id", "size").collect(),
        targets,
        block_tokens,
    )
    assert collect_sorted_rows(
        mix_sources(docs_df, targets, block_tokens, seed=3)
    ) == list(expected)


def test_redistributes_excess_budget_until_no_source_exceeds_its_cap():
    sizes = {"a": 10, "b": 40, None: 200, "unweighted": 5}
    weights = {"a": 5, "b": 2, None: 1}
    assert allocate_token_budget(sizes, weights, 24, 2) == {
        "a": 15,
        "b": 6,
        None: 3,
        "unweighted": 0,
    }
    assert allocate_token_budget(sizes, weights, 200, 2) == {
        "a": 20,
        "b": 80,
        None: 100,
        "unweighted": 0,
    }
    assert allocate_token_budget(sizes, weights, 900, 2) == {
        "a": 20,
        "b": 80,
        None: 400,
        "unweighted": 0,
    }


@pytest.mark.usefixtures("as_if_large")
def test_blocks_are_full_evenly_interleaved_and_independent_of_partitioning(spark):
    rows = [
        (i, ["hot", "hot", "cold", None][i % 4], 1 + i * 37 % 90) for i in range(1200)
    ]
    targets = {"hot": 40_000, "cold": 16_000, None: 8_000}
    docs_df = with_conflicting_columns(
        create_df(spark, SCHEMA, rows), "slot", "run", "block", "position"
    )
    segments = collect_sorted_rows(mix_sources(docs_df, targets, block_tokens=64))
    with session_settings(spark, {"spark.sql.shuffle.partitions": "9"}):
        assert (
            collect_sorted_rows(
                mix_sources(docs_df.repartition(3), targets, block_tokens=64)
            )
            == segments
        )
    assert (
        collect_sorted_rows(mix_sources(docs_df, targets, block_tokens=64, seed=1))
        != segments
    )

    tokens_by_slot = Counter()
    source_by_slot = {}
    tokens_read = defaultdict(int)
    for slot, offset, source, epoch, doc_id, start, num_tokens in segments:
        assert (offset, start, source) == (
            tokens_by_slot[slot],
            tokens_read[doc_id, epoch],
            source_by_slot.setdefault(slot, source),
        )
        tokens_by_slot[slot] += num_tokens
        tokens_read[doc_id, epoch] += num_tokens
    assert set(tokens_by_slot.values()) == {64} and len(tokens_by_slot) == 1000
    assert all(
        tokens_read[doc_id, 0] == size
        for doc_id, source, size in rows
        if source is not None
    )
    block_counts = Counter()
    for num_blocks, source in enumerate(source_by_slot.values(), 1):
        block_counts[source] += 1
        assert all(
            abs(block_counts[name] - num_blocks * target / 64_000) < 4
            for name, target in targets.items()
        )


def test_handles_edge_case_rows_and_small_targets(spark):
    rows = [
        (1, "a", None),
        (2, "a", 0),
        (3, "a", 5),
        (3, "a", 5),
        (None, "a", 2),
        (4, "b", 10**7),
        (5, "c", 9),
    ]
    mixed_df = mix_sources(
        create_df(spark, SCHEMA, [*rows, (6, "d", 3)]),
        {"a": 12, "b": 10**7, "c": 0.6, "absent": 4},
    )
    assert collect_sorted_rows(mixed_df.groupBy("doc_id").sum("tokens")) == [
        (None, 2),
        (3, 10),
        (4, 10**7),
        (5, 1),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_mixed_word_counts_match_targets_exactly(spark):
    rows = [(i, text(i, 1 + i % 40), ["a", "b", None][i % 3]) for i in range(300)]
    rows += [(300, "the same row", "a")] * 2000
    docs_df = create_df(spark, TEXT_SCHEMA, rows)
    targets = {"a": 12_000, "b": 500, None: 2500}
    mixed_rows = collect_sorted_rows(
        mix_documents(docs_df, lambda sizes: targets, block_words=32)
    )
    assert (
        collect_sorted_rows(
            mix_documents(docs_df.repartition(3), lambda sizes: targets, block_words=32)
        )
        == mixed_rows
    )

    word_counts = Counter()
    truncated_counts = Counter()
    for doc_id, doc_text, source, _, _, _, num_words in mixed_rows:
        assert (
            rows[doc_id][1].startswith(doc_text)
            and len(extract_words(doc_text)) == num_words
        )
        word_counts[source] += num_words
        truncated_counts[source] += doc_text != rows[doc_id][1]
    assert word_counts == targets and max(truncated_counts.values()) == 1
    assert len({(slot, offset) for *_, slot, offset, _ in mixed_rows}) == len(
        mixed_rows
    )
    source_epochs = {(source, epoch) for _, _, source, epoch, *_ in mixed_rows}
    assert source_epochs == {("a", 0), ("a", 1), ("b", 0), (None, 0), (None, 1)}


def test_mix_documents_handles_edge_case_texts(spark):
    long_text = text(1, 100_000)
    rows = [
        (None, "one", "a"),
        (None, "two words ", "a"),
        (1, None, "a"),
        (2, " ", "a"),
        (3, long_text, "a"),
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, TEXT_SCHEMA, [*rows, (3, " x\t😀\n\ny z", "b")]),
        "row",
        "cut",
        "size",
        "taken",
    )
    mixed_df = mix_documents(docs_df, lambda sizes: {"a": sizes["a"], "b": 2})
    assert collect_sorted_rows(
        mixed_df, "doc_id", "text", "taken", concat("row", "cut", "size") == "clash" * 3
    ) == [
        (None, "one", 1, True),
        (None, "two words ", 2, True),
        (3, " x\t😀", 2, True),
        (3, long_text, 100_000, True),
    ]


def test_assigns_source_weights_in_code_point_order_with_nulls_last(spark):
    rows = [
        (1, "x " * 100, "Z"),
        (2, "x " * 100, "a"),
        (3, "x " * 100, "é"),
        (4, "x " * 100, None),
        (5, None, "a"),
    ]
    word_counts_df = count_mixed_words(create_df(spark, TEXT_SCHEMA, rows))
    assert collect_sorted_rows(
        word_counts_df, "doc_id", "size", "source_size", F.round("target", 1), "taken"
    ) == [
        (1, 100, 100, 200, 200),
        (2, 100, 100, 133.3, 133),
        (3, 100, 100, 66.7, 67),
        (4, 100, 100, 200, 200),
        (5, 0, 100, 133.3, 0),
    ]


def test_aggregates_rows_with_same_id_and_source(spark):
    rows = [
        (1, "x y", "a"),
        (1, "x y", "a"),
        (None, "x", "a"),
        (None, "x y z", "a"),
        (None, "x " * 100, "b"),
    ]
    word_counts_df = count_mixed_words(create_df(spark, TEXT_SCHEMA, rows))
    assert collect_sorted_rows(word_counts_df, "doc_id", "size", "taken") == [
        (None, 4, 8),
        (None, 100, 146),
        (1, 4, 8),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(mix_sources(create_df(spark, SCHEMA, []), {"a": 5})) == []
    )
    assert (
        collect_sorted_rows(mix_documents(create_df(spark, TEXT_SCHEMA, []), dict))
        == []
    )


def test_sample_corpus_mix_meets_targets_within_epoch_cap(spark, sample_dir):
    mixed_pdf = source_mix(spark, sample_dir).toPandas()
    source_totals = mixed_pdf.groupby("source").agg({"target": "first", "taken": "sum"})
    assert source_totals["target"].sum() == pytest.approx(1.5 * mixed_pdf["size"].sum())
    assert (source_totals["taken"] - source_totals["target"]).abs().max() <= 0.5
    assert (mixed_pdf["taken"] <= 2 * mixed_pdf["size"]).all() and mixed_pdf[
        "doc_id"
    ].is_unique
