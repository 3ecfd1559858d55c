"""Weighted mixing of data sources using a low-discrepancy schedule.

Each source's documents are shuffled, concatenated and split into fixed-size blocks. The golden-ratio sequence, mapped
through the cumulative weights, assigns each slot in the mix to a source, and a source's n-th slot holds its n-th block.
Any contiguous range of the mix therefore approximates the target proportions, as does the mix as a whole.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    md5,
    sequence,
    shiftright,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from gatehouse.llm.words import count_words, first_words
from gatehouse.operators.skew import lookup_join
from gatehouse.sources.storage import stage

# Weights are configured per source, so the number of sources must be small. Exceeding this limit raises an error.
MAX_SOURCES = 100_000
ROWS_PER_RUN = 100_000

Source = str | None


def compute_source_sizes(docs_df: DataFrame) -> dict[Source, int]:
    """Return the total ``size`` per ``source``, with sources sorted by code point and null last."""
    totals = (
        docs_df.groupBy("source")
        .agg(F.sum(greatest("size", lit(0))))
        .take(MAX_SOURCES + 1)
    )
    if len(totals) > MAX_SOURCES:
        raise ValueError(
            f"There are over {MAX_SOURCES} sources. Group them before mixing."
        )
    return dict(sorted(totals, key=lambda row: (row[0] is None, row[0])))


def allocate_token_budget(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    budget: float,
    max_epochs: float,
) -> dict[Source, float]:
    """Allocate a token budget by weight, capping each source at ``max_epochs`` times its size.

    Any excess is redistributed to the other sources. Sources without a positive weight get no tokens. If every source
    reaches its cap, the remaining budget is unused.
    """
    targets = dict.fromkeys(sizes, 0.0)
    weighted_sources = [source for source in sizes if weights.get(source, 0) > 0]
    remaining_weight = sum(weights[source] for source in weighted_sources)
    for source in sorted(
        weighted_sources, key=lambda source: sizes[source] / weights[source]
    ):
        targets[source] = min(
            float(max_epochs * sizes[source]),
            budget * weights[source] / remaining_weight,
        )
        budget = budget - targets[source]
        remaining_weight = remaining_weight - weights[source]
    return targets


def mix_sources(
    docs_df: DataFrame,
    targets: Mapping[Source, float],
    block_tokens: int = 2048,
    seed: int = 0,
) -> DataFrame:
    """Build a mix layout from ``doc_id``, ``source`` and ``size`` that meets each target, rounded to whole tokens.

    Returns one row per document segment: ``tokens`` tokens of ``doc_id`` from ``start``, to be read in ``slot`` and
    ``offset`` order. ``source`` and ``epoch`` identify the segment's origin. No document repeats until all documents in
    its source have been read. Every slot holds ``block_tokens`` tokens, except the last slot of each source. The result
    is deterministic for a given ``seed``.

    A null source is treated as a regular source. Sources without a target and rows with a null or zero size are skipped.
    Duplicate rows and rows with a null id count as separate documents. Other columns are ignored, and empty input
    returns an empty DataFrame.
    """
    return _build_mix_layout(docs_df, targets, block_tokens, seed).drop("size", "taken")


def mix_documents(
    docs_df: DataFrame,
    compute_targets: Callable[[dict[Source, int]], Mapping[Source, float]],
    block_words: int = 2048,
    seed: int = 0,
) -> DataFrame:
    """Build the mixed dataset, with one row each time a document is read. Tokens are counted as words.

    ``compute_targets`` maps the available word count per ``source`` to target word counts. A document appears once per
    ``epoch`` that samples it, and is omitted if none does. The last document of each source is truncated to meet the
    target. ``taken`` is the word count of the row's ``text``, which starts at ``offset`` in block ``slot`` and continues
    in its source's subsequent blocks. Text goes through a single shuffle, regardless of how often it is read.

    Null and empty texts are skipped, and there is no length limit. Nulls and duplicate rows are handled as in
    ``mix_sources``. Other columns pass through, but any that share a name with an added column are overwritten.
    """
    layout_cols = ["epoch", "slot", "offset", "taken"]
    docs_df = docs_df.drop(*layout_cols)
    # Ids may be null or duplicated, so use a hash of the whole row as the join key.
    row_struct = struct("*")
    row_hash = unhex(md5(to_json(row_struct)))
    sizes_df = stage(
        docs_df.select(
            row_hash.alias("doc_id"), "source", count_words(col("text")).alias("size")
        )
    )
    segments_df = _build_mix_layout(
        sizes_df, compute_targets(compute_source_sizes(sizes_df)), block_words, seed
    )
    occurrences_df = stage(
        segments_df.filter("start = 0").select(
            "doc_id", *layout_cols, expr("taken < size AS cut")
        )
    )
    unique_docs_df = docs_df.select(
        row_hash.alias("doc_id"), row_struct.alias("row")
    ).dropDuplicates(["doc_id"])
    text = when(col("cut"), first_words(col("row.text"), col("taken"))).otherwise(
        col("row.text")
    )
    mixed_df = lookup_join(occurrences_df, unique_docs_df, ["doc_id"], "inner")
    return mixed_df.withColumn("row", col("row").withField("text", text)).select(
        "row.*", *layout_cols
    )


def _build_mix_layout(
    docs_df: DataFrame, targets: Mapping[Source, float], block_tokens: int, seed: int
) -> DataFrame:
    """Return the mix's segments, each with its document's ``size`` and the tokens ``taken`` from it in that epoch."""
    spark = docs_df.sparkSession
    docs_df = docs_df.select("doc_id", "source", col("size").cast("bigint")).filter(
        col("size") > 0
    )
    sizes = compute_source_sizes(docs_df)
    quotas = {
        source: quota
        for source in sizes
        if (quota := round(targets.get(source, 0))) > 0
    }
    plan = {
        "planned": pa.array(list(quotas), pa.string()),
        "stream": pa.array(range(len(quotas)), pa.int64()),
        "quota": pa.array(list(quotas.values()), pa.int64()),
        "epochs": pa.array(
            [-(-quota // sizes[source]) for source, quota in quotas.items()], pa.int32()
        ),
    }
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_key = xxhash64("doc_id", "epoch", lit(seed))
    shuffled_df = (
        docs_df.join(
            broadcast(spark.createDataFrame(pa.table(plan))),
            col("source").eqNullSafe(col("planned")),
        )
        .withColumn("epoch", explode(sequence(lit(0), col("epochs") - 1)))
        .withColumn(
            "run",
            shiftright(
                sort_key,
                64 - max(docs_df.count() // ROWS_PER_RUN, num_partitions).bit_length(),
            ),
        )
        .withColumn("draw", sort_key)
        .drop("planned", "epochs")
    )
    positioned_df = _add_cumulative_position(
        shuffled_df, ["epoch", "run"], ["draw", "doc_id", "size"]
    ).filter("position < quota")

    doc_start = col("position")
    doc_end = least(col("position") + col("size"), "quota")
    block_start = col("block") * block_tokens
    segment_start = greatest(doc_start, block_start)
    block_ids = sequence(
        *(
            call_function("div", position, lit(block_tokens))
            for position in (doc_start, doc_end - 1)
        )
    )
    slots_df = _schedule_blocks(
        spark, [-(-quota // block_tokens) for quota in quotas.values()], num_partitions
    )
    return (
        positioned_df.withColumn("block", explode(block_ids))
        .join(slots_df, ["stream", "block"])
        .select(
            "slot",
            (segment_start - block_start).alias("offset"),
            "source",
            "epoch",
            "doc_id",
            (segment_start - doc_start).alias("start"),
            (least(doc_end, block_start + block_tokens) - segment_start).alias(
                "tokens"
            ),
            "size",
            (doc_end - doc_start).alias("taken"),
        )
    )


def _schedule_blocks(
    spark: SparkSession, block_counts: Sequence[int], num_partitions: int
) -> DataFrame:
    """Assign each ``slot`` to a ``stream``, with its rank within that stream as ``block``.

    Two consecutive Fibonacci numbers approximate the golden ratio. This keeps the arithmetic exact and visits every
    point once, so each stream is guaranteed enough slots. Surplus slots, nearly all at the end, match no block.
    """
    total_blocks, stride, num_slots = sum(block_counts), 1, 1
    while num_slots < total_blocks:
        stride, num_slots = num_slots, stride + num_slots
    stream_starts = lit(
        [
            0,
            *(
                cumulative * num_slots // total_blocks
                for cumulative in accumulate(block_counts[:-1])
            ),
        ]
    )

    def binary_search_step(stream: Column, step: Column) -> Column:
        return when(
            get(stream_starts, stream + step) <= col("point"), stream + step
        ).otherwise(stream)

    steps = lit([1 << bit for bit in range(len(block_counts).bit_length(), -1, -1)])
    points_df = spark.range(num_slots).withColumn(
        "point", (col("id").cast("decimal(18)") * stride % num_slots).cast("bigint")
    )
    slots_df = points_df.select(
        col("id").alias("slot"),
        aggregate(steps, lit(0), binary_search_step).cast("bigint").alias("stream"),
        call_function(
            "div", "id", lit(min(ROWS_PER_RUN, math.ceil(num_slots / num_partitions)))
        ).alias("run"),
        lit(1).alias("size"),
    )
    return _add_cumulative_position(slots_df, ["run"], ["slot"]).select(
        "slot", "stream", col("position").alias("block")
    )


def _add_cumulative_position(
    df: DataFrame, run_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add ``position``, the total ``size`` of all preceding rows in the same ``stream``.

    Uses a two-level prefix sum, so only a stream's per-run totals are gathered in a single task.
    """

    def sum_preceding_sizes(window):
        return coalesce(
            F.sum("size").over(window.rowsBetween(Window.unboundedPreceding, -1)),
            lit(0),
        )

    run_offsets_df = (
        df.groupBy("stream", *run_cols)
        .agg(F.sum("size").alias("size"))
        .select(
            "stream",
            *run_cols,
            sum_preceding_sizes(Window.partitionBy("stream").orderBy(*run_cols)).alias(
                "base"
            ),
        )
    )
    offset_in_run = sum_preceding_sizes(
        Window.partitionBy("stream", *run_cols).orderBy(*order_cols)
    )
    return (
        df.join(run_offsets_df, ["stream", *run_cols])
        .withColumn("position", col("base") + offset_in_run)
        .drop("base")
    )
