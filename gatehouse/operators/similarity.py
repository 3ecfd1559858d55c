"""Fuzzy name matching within blocks, avoiding an all-pairs comparison in large blocks."""

from collections.abc import Sequence
from itertools import combinations, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    length,
    levenshtein,
    lit,
    overlay,
    struct,
    xxhash64,
)

from gatehouse.operators.skew import lookup_join, salt_hot_keys
from gatehouse.sources.storage import checkpoint_df

# More segments make signatures more selective, at the cost of more signatures per name.
SEGMENTS_PER_EDIT = 3


def find_similar_pairs(
    people_df: DataFrame, blocking_keys: Sequence[str], max_distance: int
) -> DataFrame:
    """Find all pairs of rows in the same block whose ``name`` values are within an edit distance. Results are exact.

    ``people_df`` must have one row per ``id``. Returns ``id_a``, ``id_b`` and ``distance``, with ``id_a < id_b``.

    Names are deduplicated and split into segments. Two names are compared only if they agree outside
    ``max_distance`` of the segments, which holds for every true match. Candidates must share two thirds of
    their text, so a common forename is not enough, and the number of signatures does not depend on name length.
    The cost therefore scales with the number of near matches rather than quadratically with block size.
    Hot signatures are salted to spread their comparisons across tasks.
    """
    people_df = checkpoint_df(
        people_df.select(struct(*blocking_keys).alias("block"), "name", "id")
    )
    name_counts_df = people_df.groupBy("block", "name").agg(count("*").alias("bearers"))
    blocks_df = name_counts_df.groupBy("block").agg(
        count("*").alias("names"), F.sum("bearers").alias("people")
    )
    candidates_df = checkpoint_df(
        lookup_join(
            name_counts_df, blocks_df.filter(col("people") > 1), ["block"], "inner"
        )
    )
    exact_df = candidates_df.filter(col("bearers") > 1).select(
        "block", "name", col("name").alias("other"), lit(0).alias("distance")
    )
    matches_df = (
        exact_df.unionByName(_find_similar_names(candidates_df, max_distance))
        if max_distance
        else exact_df
    )

    left_df = lookup_join(people_df, matches_df, ["block", "name"], "inner").select(
        "block", col("other").alias("name"), col("id").alias("first_id"), "distance"
    )
    return (
        lookup_join(left_df, people_df, ["block", "name"], "inner")
        .filter((col("distance") > 0) | (col("first_id") < col("id")))
        .select(
            least("first_id", "id").alias("id_a"),
            greatest("first_id", "id").alias("id_b"),
            "distance",
        )
    )


def _find_similar_names(names_df: DataFrame, max_distance: int) -> DataFrame:
    """Return pairs of distinct names in the same block within ``max_distance``, with ``name < other``."""
    num_segments = SEGMENTS_PER_EDIT * max_distance
    all_deltas = product(range(-max_distance, max_distance + 1), repeat=max_distance)
    valid_deltas = [
        list(delta)
        for delta in all_deltas
        if sum(delta) >= 0 and sum(map(abs, delta)) <= max_distance
    ]
    masks = [
        list(indices) for indices in combinations(range(num_segments), max_distance)
    ]

    # Use the segment boundaries of the shorter name in the pair, adjusting each masked segment by its length delta.
    base_length = length("name") - sum(col("growth")[i] for i in range(max_distance))
    remainder, removed_length = col("name"), 0
    for i in range(max_distance):
        start, end = (
            floor((col("blanks")[i] + side) * base_length / num_segments).cast("int")
            for side in (0, 1)
        )
        remainder = overlay(
            remainder,
            lit(""),
            start - removed_length + 1,
            end - start + col("growth")[i],
        )
        removed_length += end - start

    # Repartition before exploding: signatures are much larger than names, so input-sized partitions would be too few.
    candidates_df = names_df.filter(col("names") > 1).repartition(
        names_df.sparkSession.sparkContext.defaultParallelism
    )

    def build_signatures(deltas: list[list[int]], alias: str) -> DataFrame:
        df = candidates_df.withColumn("blanks", explode(lit(masks))).withColumn(
            "growth", explode(lit(deltas))
        )
        return df.select(
            "block",
            col("name").alias(alias),
            xxhash64(base_length, "blanks", remainder).alias("signature"),
        )

    longer_df = build_signatures(valid_deltas, "name")
    shorter_df = build_signatures([[0] * max_distance], "other")
    longer_df, shorter_df, join_keys = salt_hot_keys(
        longer_df, shorter_df, ["block", "signature"], spread_by=["name"]
    )
    return (
        longer_df.join(shorter_df, join_keys)
        .withColumn("distance", levenshtein("name", "other", max_distance))
        .filter((col("name") != col("other")) & (col("distance") > 0))
        .select(
            "block",
            least("name", "other").alias("name"),
            greatest("name", "other").alias("other"),
            "distance",
        )
        .distinct()
    )
