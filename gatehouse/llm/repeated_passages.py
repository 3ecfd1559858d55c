"""Deduplicate passages across documents with sharded Aho-Corasick automata, keeping those in the earliest document.

1. Fingerprint every sliding window of words and link it to an earlier document with the same fingerprint.
2. Merge consecutive links into repeated passages, and extract their text from that earlier document (the ``owner``).
3. Hash-partition documents into shards of bounded size. Each shard compiles its repeated passages into automata and
   scans all its documents with them to locate every occurrence.

A shard's automata contain only its own passages, so work is linear in corpus size and nothing is broadcast. Words are
removed only on an exact match with the owner's text, so fingerprint collisions never cause false removals.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, when, xxhash64

from gatehouse.llm.arrays import mark_run_starts, split_text_batches
from gatehouse.llm.packets import (
    FAN_OUT,
    FieldArrays,
    PacketRouter,
    group_by_bucket,
    unpack_records,
)
from gatehouse.llm.words import hash_windows, hash_words, split_words
from gatehouse.session import session_settings
from gatehouse.sources.storage import stage

SHARD_BYTES = 8 << 20

_AUTOMATON_BYTES = 1 << 20
_WINDOWS_PER_PASSAGE = 512
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Record layouts for windows and links, which are packed into packets for the shuffle.
_WINDOW_LAYOUT = {"fingerprint": "<u8", "doc": "<i8", "place": "<i4"}
_LINK_LAYOUT = {"copy": "<i8", "owner": "<i8", "shift": "<i4", "start": "<i4"}

_SPAN_LIST_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_RESULT_SCHEMA = "doc_id bigint, text string, n_words bigint, n_removed bigint, removed array<struct<start:bigint,end:bigint>>"


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 13,
    shard_bytes: int = SHARD_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Remove every run of ``window`` consecutive words that also appears in a document with a smaller ``doc_id``.

    Returns one row per input row: ``doc_id``, ``text`` (the remaining words, joined by single spaces), ``n_words``,
    ``n_removed``, and the ``removed`` spans as zero-based, end-exclusive word offsets. Words are split on ASCII
    whitespace and compared without normalisation. ``shard_bytes`` is the amount of text a task processes at once, and so
    sets the task count. With more than ``fan_out`` shards, windows are shuffled in two stages. Neither affects the result.

    Null and empty texts have no words, and long texts are not truncated. Rows with a null id lose no words and cause no
    removals from other rows. Each id must map to one text: duplicate rows get the same result and are not deduplicated
    against each other. Other columns are ignored, and empty input gives an empty result.
    """
    spark = docs.sparkSession
    docs = docs.select(col("doc_id").cast("bigint"), "text")
    total_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_shards = max(
        total_bytes // shard_bytes + 1, spark.sparkContext.defaultParallelism
    )
    router = PacketRouter((_WINDOW_LAYOUT, _LINK_LAYOUT), num_shards, fan_out)
    with session_settings(spark, _SHUFFLE_CLEANUP_CONF):
        repeated_passages = stage(
            _find_repeated_passages(
                docs.dropna(subset="doc_id"), window, router, shard_bytes
            )
        )

    def hash_to_shard(*columns):
        return pmod(xxhash64(*columns), lit(num_shards)).cast("int")

    def group_by_shard(df):
        return group_by_bucket(df, "shard", num_shards)

    def group_docs_by_shard():
        null_id_salt = when(col("doc_id").isNull(), col("text"))
        return group_by_shard(
            docs.toDF("doc_id", "text").withColumn(
                "shard", hash_to_shard("doc_id", null_id_salt)
            )
        )

    # Extract each passage once, however many shards need it. The join that distributes it to them can be split.
    shard_requests = repeated_passages.select(
        "owner", "start", "length", hash_to_shard("copy").alias("shard")
    ).distinct()
    locations = (
        repeated_passages.select("owner", "start", "length")
        .distinct()
        .withColumn("shard", hash_to_shard("owner"))
    )
    passages = (
        group_docs_by_shard()
        .cogroup(group_by_shard(locations))
        .applyInArrow(
            _extract_passages, "owner bigint, start int, length int, passage binary"
        )
    )
    patterns = shard_requests.join(passages, ["owner", "start", "length"]).select(
        "shard", "owner", "passage"
    )
    return (
        group_docs_by_shard()
        .cogroup(group_by_shard(patterns))
        .applyInArrow(_deduplicate_shard, _RESULT_SCHEMA)
    )


def _find_repeated_passages(
    docs: DataFrame, window: int, router: PacketRouter, batch_bytes: int
) -> DataFrame:
    """Return one row per passage: document ``copy`` repeats the ``length`` words at ``start`` in the earlier ``owner``."""

    def link_bucket(packets: pa.Table) -> pa.Table:
        new_links, _ = _link_to_earliest(unpack_records(packets, _WINDOW_LAYOUT))
        links = {
            field: np.concatenate([new_links[field], received])
            for field, received in unpack_records(packets, _LINK_LAYOUT).items()
        }
        return pa.Table.from_batches([router.pack(links, links["copy"])])

    def merge_links(packets: pa.Table) -> pa.Table:
        return _merge_links(unpack_records(packets, _LINK_LAYOUT), window)

    build_packets = partial(
        _build_window_packets, window=window, router=router, batch_bytes=batch_bytes
    )
    link_packets = router.deliver(
        docs.mapInArrow(build_packets, router.schema), link_bucket, router.schema
    )
    return router.deliver(
        link_packets, merge_links, "copy bigint, owner bigint, start int, length int"
    )


def _build_window_packets(
    batches: Iterable[pa.RecordBatch],
    window: int,
    router: PacketRouter,
    batch_bytes: int,
) -> Iterator[pa.RecordBatch]:
    """Fingerprint windows and link duplicates map-side, so each batch emits even a hot window from only one document."""
    for batch in split_text_batches(batches, batch_bytes):
        words = split_words(batch["text"])
        hashes = hash_words(words)
        row_indices, positions, fingerprints = hash_windows(
            hashes, words.bounds, window
        )
        windows = {
            "fingerprint": fingerprints,
            "doc": batch["doc_id"].to_numpy()[row_indices],
            "place": positions,
        }
        links, is_earliest = _link_to_earliest(windows)
        # Partition by a second hash so the collision probability within a bucket is independent of corpus size.
        prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes)])
        starts = (words.bounds[row_indices] + positions)[is_earliest]
        yield router.pack(
            _take_rows(windows, is_earliest),
            prefix_sums[starts + window] - prefix_sums[starts],
        )
        yield router.pack(links, links["copy"])


def _link_to_earliest(windows: FieldArrays) -> tuple[FieldArrays, np.ndarray]:
    """Return links to each fingerprint's first occurrence, and a mask of the windows found in no earlier document."""
    fingerprint_order = np.argsort(windows["fingerprint"])
    is_run_start = mark_run_starts(windows["fingerprint"][fingerprint_order])
    duplicate_rows = np.sort(
        fingerprint_order[~(is_run_start & np.roll(is_run_start, -1))]
    )
    fingerprints, doc_ids, positions = (
        windows[field][duplicate_rows] for field in _WINDOW_LAYOUT
    )
    order = np.lexsort((positions, doc_ids, fingerprints))
    is_run_start = mark_run_starts(fingerprints[order])
    first_idx = np.empty_like(order)
    first_idx[order] = order[is_run_start][np.cumsum(is_run_start) - 1]
    is_copy = doc_ids > doc_ids[first_idx]
    is_earliest = np.ones(len(fingerprint_order), bool)
    is_earliest[duplicate_rows[is_copy]] = False
    links = {
        "copy": doc_ids,
        "owner": doc_ids[first_idx],
        "shift": positions - positions[first_idx],
        "start": positions[first_idx],
    }
    return _take_rows(links, is_copy), is_earliest


def _merge_links(links: FieldArrays, window: int) -> pa.Table:
    """Merge windows that are consecutive in both documents. Long passages are split to keep automata small."""
    links = _take_rows(
        links, np.lexsort([links[field] for field in reversed(_LINK_LAYOUT)])
    )
    copy, owner, shift, start = links.values()
    is_run_start = mark_run_starts(copy, owner, shift, start // _WINDOWS_PER_PASSAGE)
    is_run_start[1:] |= np.diff(start) > 1
    length = start[np.roll(is_run_start, -1)] - start[is_run_start] + np.int32(window)
    return pa.table(
        {
            "copy": copy[is_run_start],
            "owner": owner[is_run_start],
            "start": start[is_run_start],
            "length": length,
        }
    )


def _take_rows(fields: FieldArrays, rows: np.ndarray) -> FieldArrays:
    return {field: values[rows] for field, values in fields.items()}


def _iter_encoded_texts(docs: pa.Table) -> Iterator[tuple[int | None, bytes]]:
    return zip(
        docs["doc_id"].to_pylist(),
        docs["text"].cast(pa.large_binary()).fill_null(b"").to_pylist(),
    )


def _join_with_boundary_spaces(words: list[bytes]) -> bytes:
    """Join words with single spaces and pad both ends, so that matches start and end at word boundaries."""
    return b" ".join([b"", *words, b""])


def _extract_passages(docs: pa.Table, places: pa.Table) -> pa.Table:
    locations_by_owner: dict[int, list[tuple[int, dict]]] = {}
    for row_index, location in enumerate(places.to_pylist()):
        locations_by_owner.setdefault(location["owner"], []).append(
            (row_index, location)
        )
    row_indices, passages = [], []
    for doc_id, text in _iter_encoded_texts(docs):
        words = text.split() if doc_id in locations_by_owner else []
        for row_index, location in locations_by_owner.get(doc_id, ()):
            if (end := location["start"] + location["length"]) <= len(words):
                row_indices.append(row_index)
                passages.append(
                    _join_with_boundary_spaces(words[location["start"] : end])
                )
    matched_locations = places.select(["owner", "start", "length"]).take(
        pa.array(row_indices, pa.int64())
    )
    return matched_locations.append_column("passage", pa.array(passages, pa.binary()))


def _build_automata(patterns: pa.Table) -> Iterator[ahocorasick.Automaton]:
    """Compile passages into automata of bounded size. Each match returns the passage's length and earliest owner."""
    automaton, num_bytes = ahocorasick.Automaton(), 0
    for pattern in (
        patterns.group_by("passage", use_threads=False)
        .aggregate([("owner", "min")])
        .to_pylist()
    ):
        passage = pattern["passage"]
        automaton.add_word(
            passage.decode("latin-1"), (len(passage), pattern["owner_min"])
        )
        num_bytes += len(passage)
        if num_bytes >= _AUTOMATON_BYTES:
            automaton.make_automaton()
            yield automaton
            automaton, num_bytes = ahocorasick.Automaton(), 0
    if num_bytes:
        automaton.make_automaton()
        yield automaton


def _deduplicate_shard(docs: pa.Table, patterns: pa.Table) -> pa.Table:
    texts = [
        (doc_id, _join_with_boundary_spaces(text.split()).decode("latin-1"))
        for doc_id, text in _iter_encoded_texts(docs)
    ]
    spans_per_doc: list[list[tuple[int, int]]] = [[] for _ in texts]
    for automaton in _build_automata(patterns):
        for (doc_id, text), spans in zip(texts, spans_per_doc):
            if doc_id is not None:
                matches = automaton.iter(text)
                spans += _merge_spans(
                    (end + 1 - length, end)
                    for end, (length, owner) in matches
                    if owner < doc_id
                )
    rows = [
        _remove_spans(text, _merge_spans(sorted(spans, key=lambda span: span[1])))
        for (_, text), spans in zip(texts, spans_per_doc)
    ]
    schema = pa.schema(
        {
            "text": pa.string(),
            "n_words": pa.int64(),
            "n_removed": pa.int64(),
            "removed": _SPAN_LIST_TYPE,
        }
    )
    return pa.Table.from_pylist(rows, schema).add_column(0, "doc_id", docs["doc_id"])


def _merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans. The input must be sorted by end offset."""
    merged: list[tuple[int, int]] = []
    for start, end in spans:
        while merged and merged[-1][1] >= start:
            start = min(start, merged.pop()[0])
        merged.append((start, end))
    return merged


def _remove_spans(text: str, spans: list[tuple[int, int]]) -> dict:
    """Remove spans from space-padded text. Each runs from the space before its first word to the space after its last."""
    retained_parts = []
    removed_spans = []
    offset = 0
    end_word = 0
    for start, end in spans:
        retained_parts.append(text[offset:start])
        start_word = end_word + text.count(" ", offset, start)
        offset = end
        end_word = start_word + text.count(" ", start, end)
        removed_spans.append({"start": start_word, "end": end_word})
    return {
        "text": "".join([*retained_parts, text[offset:]])
        .strip(" ")
        .encode("latin-1")
        .decode(errors="replace"),
        "n_words": text.count(" ") - 1,
        "n_removed": sum(span["end"] - span["start"] for span in removed_spans),
        "removed": removed_spans,
    }
