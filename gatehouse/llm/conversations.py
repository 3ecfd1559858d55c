"""Validate conversations and repair their structure with minimum-cost edits.

Spark orders the turns, detects faults and applies the edits. Only a one-letter code per turn is sent to Python, where
the edits are computed. Long conversations are split into pieces across tasks, which does not change the repair.
"""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    arrow_udf,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    floor,
    get,
    greatest,
    inline,
    lag,
    left,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    right,
    row_number,
    rtrim,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    try_subtract,
    try_sum,
    upper,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema

from gatehouse.llm import derivations
from gatehouse.llm.derivations import (
    DONE,
    END,
    OTHER,
    START,
    UNUSABLE,
    EditCosts,
    EditStep,
)
from gatehouse.operators.ordered import last_before, ordered_scan, total_before
from gatehouse.operators.skew import lookup_join
from gatehouse.sources.storage import stage

COUNT_COLUMNS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
SENTENCE_TERMINATORS = (".", "!", "?")
DEFAULT_EDIT_COSTS = EditCosts()

_WHITE_SPACE = " \t\n\x0b\x0c\r"
# When sizing pieces, a turn counts as one extra row for every this many bytes of text.
_BYTES_PER_ROW = 1 << 14
_SUMMARIES_PER_BATCH = 10_000

_STEP_TYPE = pa.struct(
    {
        "source": pa.int32(),
        "target": pa.int32(),
        "cost": pa.int64(),
        "audit": pa.string(),
    }
)
_STEP_LIST_TYPE = pa.list_(_STEP_TYPE)
_OUTPUT_TURN_TYPE = pa.struct({"row": pa.int32(), "role": pa.string()})
_REPAIR_TYPE = pa.struct(
    {"cost": pa.int64(), "audit": pa.string(), "picks": pa.list_(_OUTPUT_TURN_TYPE)}
)


def repair_conversations(
    turns: DataFrame, costs: EditCosts = DEFAULT_EDIT_COSTS, piece_rows: int = 1024
) -> DataFrame:
    """Repair rows of ``conv_id``, ``turn``, ``role`` and ``text`` so that the role initials match ``(s?(ua)+)?``.

    Each turn is counted under the first fault that applies: ``blank``, ``duplicate`` (same role and text as an earlier
    turn) or ``truncated`` (no sentence terminator at the end). Blank and duplicate turns are deleted. Other turns are
    kept, deleted or assigned a new role, and empty turns are inserted, to minimize ``cost``. ``audit`` records the
    initial of each edit, and ties on cost are broken by the lexicographically smallest audit. ``gaps`` counts skipped
    turn numbers, and ``illegal`` counts invalid role transitions between adjacent turns.

    Returns one row per ``piece`` of at most ``piece_rows`` turns (fewer if the texts are very long), with the columns
    above and the repaired ``messages``. Most conversations fit in a single piece, numbered 0 and flagged ``last``.

    Turns are ordered by number (nulls first), then by role and text. Repeated rows count as duplicates. A null role or
    text is treated as empty, and rows with a null ``conv_id`` form one conversation. Other columns are ignored, and
    empty input gives empty output.
    """
    if piece_rows < 2:
        raise ValueError("A piece must be able to hold two turns.")
    role, text = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    rows = turns.select(
        struct("conv_id").alias("conversation"), col("turn").cast("bigint"), role, text
    )
    rows = rows.withColumn("weight", 1 + floor(octet_length("text") / _BYTES_PER_ROW))
    sizes = rows.groupBy("conversation").agg(F.sum("weight").alias("size"))
    long_conversations = stage(sizes.where(col("size") > piece_rows))
    if long_conversations.isEmpty():
        return _apply_edits(_group_conversations(rows), costs)
    single_pieces = _group_conversations(
        lookup_join(rows, long_conversations, ["conversation"], "left_anti")
    )
    split_pieces = _split_conversations(
        lookup_join(rows, long_conversations, ["conversation"], "inner"),
        costs,
        piece_rows,
    )
    return _apply_edits(single_pieces.unionByName(split_pieces), costs)


def _role_initial() -> Column:
    return left("role", lit(1))


def _neighbour_struct() -> Column:
    return struct("turn", _role_initial().alias("initial"))


def _group_conversations(rows: DataFrame) -> DataFrame:
    """Aggregate each conversation into a single piece, using one shuffle."""
    turn_window = Window.partitionBy("conversation").orderBy("turn", "role", "text")
    duplicate_window = Window.partitionBy("conversation", "role", "text").orderBy(
        "position"
    )
    position = row_number().over(turn_window)
    previous = lag(_neighbour_struct()).over(turn_window)
    indexed_turns = rows.withColumns({"position": position, "previous": previous})
    indexed_turns = indexed_turns.withColumns(
        {
            "seen": row_number().over(duplicate_window) - 1,
            "piece": lit(0).cast("bigint"),
        }
    )
    return _aggregate_turns(indexed_turns, lit(True)).withColumns(
        {"entry": lit(START), "outlet": lit(DONE)}
    )


def _split_conversations(
    rows: DataFrame, costs: EditCosts, piece_rows: int
) -> DataFrame:
    """Split conversations into pieces and find each piece's entry and exit states in the optimal repair."""
    steps = derivations.build_edit_steps(costs)

    @arrow_udf(from_arrow_type(_STEP_LIST_TYPE))
    def find_piece_paths(shapes: pa.Array) -> pa.Array:
        return pa.array(
            [
                derivations.as_one_part([steps[turn] for turn in shape])
                for shape in shapes.tolist()
            ],
            _STEP_LIST_TYPE,
        )

    indexed_turns = ordered_scan(
        stage(rows.withColumn("row", monotonically_increasing_id())),
        ["conversation"],
        ["turn", "role", "text", "row"],
        position=total_before(col("weight")),
        previous=last_before(_neighbour_struct()),
    )
    content_hash = sha2(concat(sha2("role", 256), "text"), 256)
    indexed_turns = stage(
        indexed_turns.withColumns(
            {"content": content_hash, "piece": floor(col("position") / piece_rows)}
        )
    )
    indexed_turns = ordered_scan(
        indexed_turns,
        ["conversation", "content"],
        ["position"],
        seen=total_before(lit(1)),
    )
    pieces = stage(
        _aggregate_turns(indexed_turns, col("position") + col("weight") == col("size"))
    )
    boundary_states = _resolve_boundary_states(
        pieces.select("conversation", "piece", find_piece_paths("shape").alias("ways")),
        piece_rows,
    )
    return pieces.join(boundary_states, ["conversation", "piece"])


def _aggregate_turns(indexed_turns: DataFrame, is_last: Column) -> DataFrame:
    """Classify each turn's fault and aggregate the turns by piece.

    Expects the columns ``position``, ``previous`` (the preceding turn) and ``seen`` (the number of earlier duplicates).
    """
    last_char = col("ending")
    fault = col("fault")
    initial = _role_initial()
    is_truncated = ~last_char.isin(*SENTENCE_TERMINATORS)
    first_fault = (
        when(last_char == "", "blank")
        .when(col("seen") > 0, "duplicate")
        .when(is_truncated, "truncated")
    )
    role_code = when(initial.isin(*"sua"), initial).otherwise(OTHER)
    turn_code = (
        when(fault.isNull(), role_code)
        .when(fault == "truncated", upper(role_code))
        .otherwise(UNUSABLE)
    )
    skipped_turns = greatest(try_subtract("turn", "previous.turn") - 1, lit(0))
    return (
        indexed_turns.withColumn(
            "ending", right(rtrim("text", lit(_WHITE_SPACE)), lit(1))
        )
        .withColumn("fault", first_fault)
        .groupBy("conversation", "piece")
        .agg(
            try_sum(skipped_turns).alias("gaps"),
            *(
                count_if(fault == name).alias(name)
                for name in ("blank", "duplicate", "truncated")
            ),
            count_if(
                ~concat("previous.initial", initial).isin(*VALID_ROLE_TRANSITIONS)
            ).alias("illegal"),
            bool_or(is_last).alias("last"),
            sort_array(
                collect_list(
                    struct("position", turn_code.alias("letter"), "role", "text")
                )
            ).alias("rows"),
        )
        .withColumn("shape", concat_ws("", "rows.letter", when(col("last"), END)))
    )


def _resolve_boundary_states(pieces: DataFrame, fan_in: int) -> DataFrame:
    """Select the optimal path from each piece's ``ways``, recursively combining ``fan_in`` consecutive pieces."""

    def deserialize_groups(groups: pa.Array) -> Iterator[list[list[EditStep]]]:
        return (
            [[EditStep(**path) for path in paths] for paths in group.as_py()]
            for group in groups
        )

    @arrow_udf(from_arrow_type(_STEP_LIST_TYPE))
    def find_group_paths(groups: pa.Array) -> pa.Array:
        return pa.array(
            list(map(derivations.as_one_part, deserialize_groups(groups))),
            _STEP_LIST_TYPE,
        )

    @arrow_udf(from_arrow_type(_STEP_LIST_TYPE))
    def select_paths(
        groups: pa.Array, entry_states: pa.Array, exit_states: pa.Array
    ) -> pa.Array:
        best_paths = map(
            derivations.lightest_steps,
            deserialize_groups(groups),
            entry_states.tolist(),
            exit_states.tolist(),
        )
        return pa.array(
            [[step for _, step in steps] for steps in best_paths], _STEP_LIST_TYPE
        )

    parts = sort_array(collect_list(struct("piece", "ways"))).alias("parts")
    groups = stage(
        pieces.groupBy("conversation", floor(col("piece") / fan_in).alias("piece")).agg(
            parts
        )
    )
    if groups.where(col("piece") > 0).isEmpty():
        groups = groups.withColumns({"entry": lit(START), "outlet": lit(DONE)})
    else:
        parent_pieces = groups.select(
            "conversation", "piece", find_group_paths("parts.ways").alias("ways")
        )
        groups = groups.join(
            _resolve_boundary_states(parent_pieces, fan_in), ["conversation", "piece"]
        )
    selected_paths = arrays_zip(
        col("parts.piece").alias("piece"),
        select_paths("parts.ways", "entry", "outlet").alias("way"),
    )
    return groups.select("conversation", inline(selected_paths)).select(
        "conversation",
        "piece",
        col("way.source").alias("entry"),
        col("way.target").alias("outlet"),
    )


def _apply_edits(pieces: DataFrame, costs: EditCosts) -> DataFrame:
    """Compute and apply each piece's edits. Each distinct ``shape`` and state pair is solved once per batch."""
    steps = derivations.build_edit_steps(costs)

    def find_min_cost_repair(
        shape: str, entry_state: int, exit_state: int
    ) -> tuple[int, str, list[tuple]]:
        edits = derivations.lightest_steps(
            [steps[turn] for turn in shape], entry_state, exit_state
        )
        output_turns = []
        for row_idx, edit in edits:
            if edit.audit == derivations.KEEP:
                output_turns.append((row_idx, None))
            elif edit.audit in (derivations.REROLE, derivations.INSERT):
                output_turns.append(
                    (
                        row_idx if edit.audit == derivations.REROLE else None,
                        derivations.INSERTED_ROLES[edit.target],
                    )
                )
        return (
            sum(edit.cost for _, edit in edits),
            "".join(edit.audit for _, edit in edits),
            output_turns,
        )

    @arrow_udf(from_arrow_type(_REPAIR_TYPE))
    def compute_repairs(
        shapes: pa.Array, entry_states: pa.Array, exit_states: pa.Array
    ) -> pa.Array:
        key_to_index: dict[tuple, int] = {}
        keys = zip(shapes.tolist(), entry_states.tolist(), exit_states.tolist())
        indices = pa.array(
            [key_to_index.setdefault(key, len(key_to_index)) for key in keys],
            pa.int64(),
        )
        return pa.array(
            [find_min_cost_repair(*key) for key in key_to_index], _REPAIR_TYPE
        ).take(indices)

    def build_message(output_turn: Column) -> Column:
        row = get("rows", output_turn["row"])
        role = coalesce(output_turn["role"], row["role"])
        text = coalesce(row["text"], lit(""))
        return struct(role.alias("role"), text.alias("text"))

    return (
        pieces.withColumn("repair", compute_repairs("shape", "entry", "outlet"))
        .select(
            "*",
            "repair.cost",
            "repair.audit",
            transform("repair.picks", build_message).alias("messages"),
        )
        .select(
            "conversation.conv_id", "piece", "last", *COUNT_COLUMNS, "audit", "messages"
        )
    )


def explode_turns(pieces: DataFrame) -> DataFrame:
    """Explode repaired pieces into the input schema: ``conv_id``, ``turn`` (consecutive from 0), ``role`` and ``text``.

    A conversation whose turns were all deleted produces no rows. Only multi-piece conversations are shuffled.
    """
    staged_pieces = stage(pieces.select("conv_id", "piece", "last", "messages"))
    is_single_piece = (col("piece") == 0) & col("last")
    split_pieces = ordered_scan(
        staged_pieces.where(~is_single_piece),
        ["conv_id"],
        ["piece"],
        earlier=total_before(size("messages")),
    )
    return (
        split_pieces.unionByName(
            staged_pieces.where(is_single_piece).withColumn("earlier", lit(0))
        )
        .select("conv_id", "earlier", posexplode("messages").alias("place", "message"))
        .select("conv_id", (col("earlier") + col("place")).alias("turn"), "message.*")
    )


def summarise_repairs(pieces: DataFrame) -> DataFrame:
    """Return one row per repaired conversation with its counts, full ``audit`` and ``repaired_sha256``.

    The digest covers the messages formatted as ``role:text`` and joined by newlines. Partial SHA-256 digests cannot be
    combined, so the pieces of a long conversation are streamed through one task. Single-piece conversations are hashed
    before the shuffle, so their text is not shuffled.
    """
    is_single_piece = (col("piece") == 0) & col("last")
    lines = array_join(
        transform("messages", lambda turn: concat_ws(":", turn["role"], turn["text"])),
        "\n",
    )
    digest = when(is_single_piece, sha2(lines, 256)).alias("repaired_sha256")
    unhashed_lines = when(
        ~is_single_piece & (size("messages") > 0), lines.cast("binary")
    ).alias("lines")
    projected = pieces.select(
        "conv_id", *COUNT_COLUMNS, "audit", digest, "piece", unhashed_lines
    )
    schema = projected.drop("piece", "lines").schema
    arrow_schema = to_arrow_schema(schema)

    def summarise_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summaries = []
        for _, group in groupby(
            (row for batch in batches for row in batch.to_pylist()),
            lambda row: row["conv_id"],
        ):
            summaries.append(_summarise_conversation(group))
            if len(summaries) == _SUMMARIES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(summaries, arrow_schema)
                summaries = []
        yield pa.RecordBatch.from_pylist(summaries, arrow_schema)

    return (
        projected.repartition("conv_id")
        .sortWithinPartitions("conv_id", "piece")
        .mapInArrow(summarise_partition, schema)
    )


def _summarise_conversation(pieces: Iterable[dict]) -> dict:
    counts, audits, digest, separator = (
        dict.fromkeys(COUNT_COLUMNS, 0),
        [],
        hashlib.sha256(),
        b"",
    )
    for piece in pieces:
        if piece["repaired_sha256"] is not None:
            return piece
        counts = {name: count + (piece[name] or 0) for name, count in counts.items()}
        audits.append(piece["audit"])
        if piece["lines"] is not None:
            digest.update(separator + piece["lines"])
            separator = b"\n"
    return (
        piece
        | counts
        | {"audit": "".join(audits), "repaired_sha256": digest.hexdigest()}
    )
