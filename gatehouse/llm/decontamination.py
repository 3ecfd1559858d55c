"""Detect benchmark contamination in documents, including copies with changed numbers, names or units.

Documents and benchmark items are split into windows (n-grams) of template tokens and joined on the window hash. A
bounded-size Bloom filter first drops document windows that cannot match, so the corpus is scanned once and very little
of it is shuffled.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    bit_xor,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_set,
    count_distinct,
    desc,
    flatten,
    least,
    row_number,
    sequence,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from gatehouse.llm.arrays import counts_to_offsets, split_text_batches
from gatehouse.llm.bloom import BloomFilter
from gatehouse.llm.question_templates import Canonicaliser, TokenBatch
from gatehouse.llm.words import hash_windows
from gatehouse.operators.skew import lookup_join
from gatehouse.sources.storage import stage

WINDOW_SIZE = 8
# With fewer fixed words than this, a window would match any table of figures or list of names.
MIN_FIXED_WORDS = 4

_WINDOW_SCHEMA = """
    id bigint, length bigint, weight double, verbatim boolean, place bigint, first_word bigint, last_word bigint,
    window bigint, slots array<bigint>"""


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_tokens: int = 13,
    min_coverage: float = 0.6,
    max_sharers: int = 3,
) -> DataFrame:
    """Return one row per document and benchmark item it contains, either verbatim or with different parameters.

    Matching windows at the same offset form a verbatim or template alignment. In a template alignment, a name or number
    is a single token regardless of its word count, and names and unit types must map one to one. An item matches if one
    alignment covers ``min_tokens`` of its tokens, or if all alignments together cover the fraction ``min_coverage`` of
    its words. The output columns are ``doc_id``, ``item_id``, ``coverage`` and ``reparameterised``, which is true when
    template matches cover more than verbatim matches alone.

    Boilerplate shared by more than ``max_sharers`` distinct items, such as an instruction, is not evidence of
    contamination. An item with boilerplate must meet the thresholds on its remaining tokens and words, and an item that
    is all boilerplate must match in full. In scripts without spaces, each character counts as one word and a fraction
    of a token.

    Texts are not truncated. An item of fewer than four words only matches a text with no other words. Null or empty
    texts and rows with a null id never match. Duplicate rows count once, other columns are ignored, and either input
    may be empty.
    """
    items = (
        benchmark.select(col("item_id").cast("bigint").alias("id"), "text")
        .dropna()
        .distinct()
    )
    item_forms, windows = _deduplicate_item_forms(
        stage(items.mapInArrow(_generate_benchmark_windows, _WINDOW_SCHEMA)),
        max_sharers,
    )
    widths, all_are_seeds = windows.agg(
        collect_set(size("slots")), bool_and("seeds")
    ).first()
    bloom_filter = BloomFilter(windows.select("window"), bits_per_key=256)
    candidates = stage(
        docs.select(col("doc_id").cast("bigint").alias("id"), "text")
        .dropna()
        .mapInArrow(
            lambda batches: _generate_candidate_windows(batches, widths, bloom_filter),
            _WINDOW_SCHEMA,
        )
        .select(col("id").alias("doc_id"), "place", "window", "slots")
    )
    item_windows = windows.select("form", "window", "seeds", struct("*").alias("item"))
    matches = lookup_join(candidates, item_windows.filter("seeds"), ["window"], "inner")
    if not all_are_seeds:
        matches = _extend_alignments(
            stage(matches), item_windows.filter(~col("seeds")), candidates
        )

    covered_count = size(_array_union_agg(col("words")))
    verbatim_count = size(_array_union_agg(when(col("verbatim"), col("words"))))
    return (
        lookup_join(
            stage(_find_matched_forms(matches, windows, min_tokens, min_coverage)),
            item_forms,
            ["form"],
            "inner",
        )
        .groupBy("doc_id", col("id").alias("item_id"), "length")
        .agg(
            (covered_count / col("length")).alias("coverage"),
            bool_or("long").alias("long"),
            (covered_count > verbatim_count).alias("reparameterised"),
        )
        .filter(col("long") | (col("coverage") >= min_coverage))
        .select("doc_id", "item_id", "coverage", "reparameterised")
    )


def _array_union_agg(arrays: Column) -> Column:
    return array_distinct(flatten(collect_set(arrays)))


def _word_positions(window: Column) -> Column:
    return sequence(window["first_word"], window["last_word"])


def _token_positions(window: Column) -> Column:
    return sequence(window["place"], window["place"] + size(window["slots"]) - 1)


def _deduplicate_item_forms(
    windows: DataFrame, max_sharers: int
) -> tuple[DataFrame, DataFrame]:
    """Return each item's verbatim and template ``form`` (a fingerprint of its windows), and each form's windows once.

    A window is ``common`` if it occurs in more than ``max_sharers`` distinct items. All other windows are ``seeds``. A
    form with only common windows uses its rarest window as the seed.
    """
    content_hash = xxhash64(*windows.drop("id").columns)
    item_forms = stage(
        windows.groupBy("id", "verbatim", "length").agg(
            bit_xor(content_hash).alias("form")
        )
    )
    forms = item_forms.groupBy("form", "verbatim").agg(F.min("id").alias("id"))
    distinct_item_windows = windows.join(forms.filter("verbatim"), "id", "left_semi")
    item_counts = stage(
        distinct_item_windows.groupBy("window").agg(
            count_distinct("id").alias("sharers")
        )
    )
    is_common = col("sharers") > max_sharers
    is_rarest = (
        row_number().over(Window.partitionBy("form").orderBy("sharers", desc("place")))
        == 1
    )
    form_windows = lookup_join(
        windows.join(forms, ["id", "verbatim"]), item_counts, ["window"], "inner"
    )
    return item_forms, stage(
        form_windows.withColumns({"common": is_common, "seeds": ~is_common | is_rarest})
    )


def _extend_alignments(
    seed_matches: DataFrame, non_seed_windows: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Extend seed alignments with common windows, joining each window only at its expected position."""
    alignments = seed_matches.select(
        "doc_id", "form", (col("place") - col("item.place")).alias("offset")
    ).distinct()
    expected = lookup_join(alignments, non_seed_windows, ["form"], "inner").withColumn(
        "place", col("offset") + col("item.place")
    )
    return seed_matches.unionByName(
        expected.drop("offset").join(candidates, ["doc_id", "place", "window"])
    )


def _find_matched_forms(
    matches: DataFrame, windows: DataFrame, min_tokens: int, min_coverage: float
) -> DataFrame:
    """Return, per document and form, the ``words`` covered by consistent alignments and whether any is ``long``."""
    window = struct(*windows.columns)
    item = col("item")
    is_common = col("common")
    form_stats = windows.groupBy("form", "weight").agg(
        size(_array_union_agg(_word_positions(window))).alias("n_words"),
        _array_union_agg(when(is_common, _word_positions(window))).alias(
            "common_words"
        ),
        _array_union_agg(when(is_common, _token_positions(window))).alias(
            "common_tokens"
        ),
    )
    slot_pairs = zip_with(
        item["slots"],
        "slots",
        lambda old, new: struct(old.alias("old"), new.alias("new")),
    )
    alignments = matches.groupBy("doc_id", "form", col("place") - item["place"]).agg(
        _array_union_agg(_word_positions(item)).alias("words"),
        _array_union_agg(_token_positions(item)).alias("tokens"),
        _array_union_agg(
            F.filter(slot_pairs, lambda slot: (slot["old"] != 0) & (slot["new"] != 0))
        ).alias("bindings"),
    )
    old_count, new_count = (
        size(array_distinct(f"bindings.{side}")) for side in ("old", "new")
    )
    consistent = alignments.filter(
        least(old_count, new_count) == size("bindings")
    ).select("doc_id", "form", "words", "tokens")

    is_long = (
        size(array_except("tokens", "common_tokens")) * col("weight") >= min_tokens
    )
    non_common_coverage = try_divide(
        size(array_except("words", "common_words")),
        col("n_words") - size("common_words"),
    )
    meets_coverage = coalesce(
        non_common_coverage >= min_coverage, size("words") == col("n_words")
    )
    return (
        lookup_join(stage(consistent), form_stats, ["form"], "inner")
        .groupBy("doc_id", "form", "n_words", "common_words")
        .agg(
            _array_union_agg(col("words")).alias("words"),
            bool_or(is_long).alias("long"),
        )
        .filter((size("common_words") == 0) | col("long") | meets_coverage)
        .select("doc_id", "form", "words", "long")
    )


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` flagged by ``find_contamination``, preserving all columns."""
    contaminated = stage(
        find_contamination(docs, benchmark).select("doc_id").distinct()
    )
    return docs.join(
        contaminated, docs["doc_id"] == contaminated["doc_id"], "left_anti"
    )


class _WindowBatch:
    """All windows of one width for one tokenization of a batch. Verbatim windows match case-insensitively."""

    def __init__(self, ids: pa.Array, tokens: TokenBatch, width: int):
        self.ids = ids.to_numpy()
        self.tokens = tokens
        self.width = width
        self.rows, self.places, self.hashes = hash_windows(
            tokens.hashes, tokens.bounds, width
        )
        if width < MIN_FIXED_WORDS:
            is_full_text = np.diff(tokens.bounds)[self.rows] == width
            self.rows, self.places, self.hashes = (
                self.rows[is_full_text],
                self.places[is_full_text],
                self.hashes[is_full_text],
            )

    def select(self, selection: np.ndarray) -> pa.RecordBatch:
        tokens = self.tokens
        rows = self.rows[selection]
        positions = self.places[selection]
        first_token = tokens.bounds[rows] + positions
        text_start = tokens.words[tokens.bounds[rows]]
        slots = tokens.bound[first_token[:, None] + np.arange(self.width)]
        weights = np.add.reduceat(
            np.append(tokens.weight, np.float32(0)), tokens.bounds
        )[rows]
        return pa.record_batch(
            {
                "id": self.ids[rows],
                "length": tokens.words[tokens.bounds[rows + 1]] - text_start,
                "weight": weights / np.diff(tokens.bounds)[rows],
                "verbatim": np.full(len(rows), tokens.verbatim),
                "place": positions,
                "first_word": tokens.words[first_token] - text_start,
                "last_word": tokens.words[first_token + self.width] - text_start - 1,
                "window": self.hashes[selection].view(np.int64),
                "slots": pa.ListArray.from_arrays(
                    np.arange(len(rows) + 1) * self.width, slots.ravel().view(np.int64)
                ),
            }
        )


def _generate_benchmark_windows(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the windows of benchmark items. An item shorter than ``WINDOW_SIZE`` is one window of its own length."""
    canonicalise = Canonicaliser()
    for batch in split_text_batches(batches):
        for tokens, width in product(
            map(_normalise_slot_ids, canonicalise(batch["text"])),
            range(1, WINDOW_SIZE + 1),
        ):
            windows = _WindowBatch(batch["id"], tokens, width)
            cumulative_fixed = counts_to_offsets(tokens.fixed)
            has_target_width = (
                np.minimum(np.diff(tokens.bounds), WINDOW_SIZE)[windows.rows] == width
            )
            first_token = tokens.bounds[windows.rows] + windows.places
            yield windows.select(
                has_target_width
                & (
                    tokens.verbatim
                    | (
                        cumulative_fixed[first_token + width]
                        - cumulative_fixed[first_token]
                        >= MIN_FIXED_WORDS
                    )
                )
            )


def _normalise_slot_ids(tokens: TokenBatch) -> TokenBatch:
    """Renumber bound values by first position in their text, so items differing only in parameters compare equal."""
    slot_positions = np.flatnonzero(tokens.bound)
    text_starts = tokens.bounds[
        np.searchsorted(tokens.bounds, slot_positions, "right") - 1
    ]
    values = np.column_stack([text_starts, tokens.bound[slot_positions].view(np.int64)])
    _, first_indices, inverse = np.unique(
        values, axis=0, return_index=True, return_inverse=True
    )
    slot_ids = np.zeros_like(tokens.bound)
    slot_ids[slot_positions] = (
        1 + (slot_positions - text_starts)[first_indices][inverse.ravel()]
    )
    return tokens._replace(bound=slot_ids)


def _generate_candidate_windows(
    batches: Iterable[pa.RecordBatch], widths: Sequence[int], bloom_filter: BloomFilter
) -> Iterator[pa.RecordBatch]:
    canonicalise = Canonicaliser()
    for batch in split_text_batches(batches):
        for tokens, width in product(canonicalise(batch["text"]), widths):
            windows = _WindowBatch(batch["id"], tokens, width)
            yield windows.select(bloom_filter.passing(windows.hashes))
