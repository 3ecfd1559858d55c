"""Word shingle sets and their MinHash signatures."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from gatehouse.llm.arrays import (
    to_binary_array,
    counts_to_offsets,
    enumerate_groups,
    mark_run_starts,
    splitmix64_mix,
    split_text_batches,
)
from gatehouse.llm.bloom import bloom_prefilter
from gatehouse.llm.words import hash_windows, hash_words, split_words

PARITY_WORDS = 16


def build_shingle_sets(
    docs: DataFrame, target_ids: DataFrame, shingle_size: int
) -> DataFrame:
    """Return the hashed ``shingles``, set ``size`` and ``parity`` bitmap for each ``doc_id`` in ``target_ids``.

    Bloom filter false positives may add a few extra documents. Each shingle flips one bit of the bitmap, so the Hamming
    distance between two bitmaps is a lower bound on the number of shingles in which their sets differ.
    """

    def shingle_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            shingles, sizes = _hash_distinct_shingles(batch["text"], shingle_size)
            parity = np.zeros(len(sizes) * PARITY_WORDS, np.uint64)
            parity_indices = np.repeat(np.arange(len(sizes)) * PARITY_WORDS, sizes) + (
                shingles % PARITY_WORDS
            ).astype(np.int64)
            np.bitwise_xor.at(
                parity, parity_indices, np.uint64(1) << (shingles >> np.uint64(58))
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "size": sizes,
                    "shingles": pa.ListArray.from_arrays(
                        counts_to_offsets(sizes), shingles.view(np.int64)
                    ),
                    "parity": pa.ListArray.from_arrays(
                        np.arange(len(sizes) + 1) * PARITY_WORDS, parity.view(np.int64)
                    ),
                }
            )

    schema = "doc_id bigint, size bigint, shingles array<bigint>, parity array<bigint>"
    return bloom_prefilter(
        docs.select("doc_id", "text").dropna(),
        "doc_id",
        target_ids,
        shingle_batches,
        schema,
    )


def build_minhash_sketches(
    docs: DataFrame, shingle_size: int, num_hashes: int
) -> DataFrame:
    """Return the shingle set ``size``, 128-bit ``digest`` and ``signature`` of 16-bit MinHashes for each ``doc_id``."""
    multipliers = splitmix64_mix(np.arange(1, num_hashes + 1)).astype(
        np.uint32
    ) | np.uint32(1)

    def sketch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            shingles, sizes = _hash_distinct_shingles(batch["text"], shingle_size)
            non_empty = sizes > 0
            row_offsets = np.arange(len(sizes) + 1)
            starts = counts_to_offsets(sizes)[:-1][non_empty]
            digests = np.zeros((len(sizes), 2), np.uint64)
            digests[non_empty] = np.stack(
                [
                    np.add.reduceat(hashes, starts)
                    for hashes in (shingles, splitmix64_mix(shingles))
                ],
                1,
            )
            shingles_u32 = shingles.astype(np.uint32) | np.uint32(1)
            minhashes = np.stack(
                [
                    np.minimum.reduceat(shingles_u32 * multiplier, starts)
                    for multiplier in multipliers
                ],
                1,
            )
            signatures = np.zeros((len(sizes), num_hashes), np.uint16)
            signatures[non_empty] = splitmix64_mix(minhashes).astype(np.uint16)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "size": sizes,
                    "digest": to_binary_array(digests.ravel(), row_offsets * 2),
                    "signature": to_binary_array(
                        signatures.ravel(), row_offsets * num_hashes
                    ),
                }
            )

    schema = "doc_id bigint, size bigint, digest binary, signature binary"
    return docs.select("doc_id", "text").mapInArrow(sketch_batches, schema)


def build_lsh_keys(shingle_sets: DataFrame, depth: int, num_trees: int) -> DataFrame:
    """Expand each row into one row per LSH tree, replacing ``shingles``, which must be non-empty, with a ``key``.

    The key is a hash of ``depth`` MinHashes, so two sets with Jaccard similarity ``s`` share it with probability ``s ** depth``.
    """
    multipliers = (
        splitmix64_mix((depth << 40) + np.arange(num_trees * depth)) | np.uint64(1)
    ).reshape(num_trees, depth)

    def compute_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles = batch["shingles"].flatten().to_numpy().view(np.uint64)
            starts = counts_to_offsets(
                pc.list_value_length(batch["shingles"]).to_numpy()
            )[:-1]
            for tree_multipliers in multipliers:
                keys = sum(
                    splitmix64_mix(np.minimum.reduceat(shingles * multiplier, starts))
                    for multiplier in tree_multipliers
                )
                yield batch.drop_columns("shingles").append_column(
                    "key", pa.array(keys.view(np.int64))
                )

    return shingle_sets.mapInArrow(
        compute_keys, f"{shingle_sets.drop('shingles').schema.toDDL()}, key bigint"
    )


def compute_single_minhash(texts: pa.Array, shingle_size: int) -> np.ndarray:
    """Return one MinHash per text, or 0 if it has no words. Two texts collide with probability equal to their Jaccard similarity."""
    shingles, sizes = _hash_distinct_shingles(texts, shingle_size)
    minhashes = np.zeros(len(texts), np.uint64)
    minhashes[sizes > 0] = shingles[counts_to_offsets(sizes)[:-1][sizes > 0]]
    return minhashes.view(np.int64)


def _hash_distinct_shingles(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes in one flat array, along with the count per text."""
    words = split_words(pc.ascii_lower(texts))
    word_counts = np.diff(words.bounds)
    # Pad non-empty texts shorter than the shingle size so that they produce exactly one shingle.
    pad_counts = np.where(word_counts > 0, np.maximum(shingle_size - word_counts, 0), 0)
    padded_hashes = np.insert(
        hash_words(words), words.bounds[1:][enumerate_groups(pad_counts)[0]], 0
    )
    text_indices, _, shingles = hash_windows(
        padded_hashes, counts_to_offsets(word_counts + pad_counts), shingle_size
    )
    for text_shingles in np.split(
        shingles, np.flatnonzero(mark_run_starts(text_indices))[1:]
    ):
        text_shingles.sort()
    is_distinct = mark_run_starts(text_indices, shingles)
    return shingles[is_distinct], np.bincount(
        text_indices[is_distinct], minlength=len(texts)
    )
