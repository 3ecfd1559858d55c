"""Template mining for free-text messages.

First, values with a known format (identifiers, addresses, numbers) are masked to produce a
message's skeleton. The remaining parameters are inferred from the data: a word is a parameter when
many skeletons share all their constant words but differ at its position. A message with no
similar messages keeps its words, so a new failure type is not hidden behind a wildcard.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    explode,
    flatten,
    get,
    inline,
    isnotnull,
    lit,
    md5,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from gatehouse.functions.nino import MASK_TOKEN, NINO_PATTERN, SEPARATED_NINO_PATTERN
from gatehouse.functions.text import clean
from gatehouse.operators.claimants import UUID_PATTERN
from gatehouse.operators.skew import lookup_join
from gatehouse.sources.storage import checkpoint_df

WILDCARD = "<*>"

# Applied in order: strip logger prefixes, strip JSON keys and markup, then mask values.
_MASKS = (
    (r"\AFor NINO \[[^\]]*\], ", ""),
    (r"\Afor CorrelationId [^,]*, ", ""),
    (r'"\w++":\s*+(?:null,|(?=["{]))', " "),
    (r'</?\w+>|"\s*+[:,]|[{}"]', " "),
    (r"(?<![\w.+-])[\w.+-]++@[\w.-]+", "<EMAIL>"),
    (UUID_PATTERN, "<ID>"),
    (f"{NINO_PATTERN}|{SEPARATED_NINO_PATTERN}", MASK_TOKEN),
    (r"\b(?=[a-f]*+[0-9])[0-9a-f]{6,}+\b|[0-9]+", "#"),
)

# Offsets of the two words that form each context, relative to the current word.
_CONTEXTS = ((-2, -1), (-1, 1), (1, 2))


def extract_skeleton(text: Column) -> Column:
    """Mask values, deduplicate repeated lines such as stack frames, and collapse the text to one line."""
    for pattern, placeholder in _MASKS:
        text = regexp_replace(text, pattern, placeholder)
    return clean(array_join(array_distinct(split(text, r"\R")), " "))


def learn_templates(skeletons: DataFrame, min_variants: int) -> DataFrame:
    """Add ``template`` to distinct rows of ``source`` and ``skeleton``. The input is scanned several times.

    A position is a candidate when its two-word context occurs with at least ``min_variants`` distinct words.
    Masking all candidates gives a skeleton's ``frame``. A candidate becomes a wildcard if at least half of the
    frame's words are constant and it still has ``min_variants`` variants among skeletons with that frame.
    """
    tokenized = skeletons.withColumns(
        {
            "text_id": md5(concat_ws(" ", "source", "skeleton")),
            "words": split("skeleton", " "),
        }
    )
    contexts = flatten(transform("words", _context_hashes))
    positions = tokenized.select("text_id", inline(contexts)).filter(
        isnotnull("context")
    )
    with_frames = tokenized.join(
        _find_variable_positions(positions, min_variants), "text_id"
    )
    with_frames = with_frames.filter(2 * size("varied") <= size("words")).withColumn(
        "frame", xxhash64("source", _mask_variable_words())
    )
    candidates = with_frames.withColumn("place", explode("varied")).select(
        "text_id",
        "place",
        get("words", "place").alias("word"),
        xxhash64("frame", "place").alias("context"),
    )
    parameters = _find_variable_positions(checkpoint_df(candidates), min_variants)
    return tokenized.join(parameters, "text_id", "left").select(
        *skeletons.columns, _mask_variable_words().alias("template")
    )


def _find_variable_positions(positions: DataFrame, min_variants: int) -> DataFrame:
    """Collect into ``varied`` each text's positions whose ``context`` has at least ``min_variants`` distinct words.

    Texts with no such position are omitted.
    """
    variant_counts = positions.groupBy("context").agg(
        count_distinct("word").alias("variants")
    )
    variable_positions = lookup_join(
        positions,
        variant_counts.filter(col("variants") >= min_variants),
        ["context"],
        "left_semi",
    )
    return variable_positions.groupBy("text_id").agg(
        collect_set("place").alias("varied")
    )


def _mask_variable_words() -> Column:
    words = transform(
        "words",
        lambda word, index: when(array_contains("varied", index), WILDCARD).otherwise(
            word
        ),
    )
    return array_join(words, " ")


def _context_hashes(word: Column, place: Column) -> Column:
    """Hash each context of a word. An out-of-bounds context is not selective enough, so its hash is null."""
    contexts = []
    for offsets in _CONTEXTS:
        first, second = (get("words", place + offset) for offset in offsets)
        context = xxhash64(
            "source", size("words"), place, lit(offsets[0]), first, second
        )
        contexts.append(
            when(first.isNotNull() & second.isNotNull(), context).alias("context")
        )
    return array(
        *(
            struct(context, word.alias("word"), place.alias("place"))
            for context in contexts
        )
    )
