"""Toxicity scoring with a factorization machine over hashed terms.

The model learns pairwise interactions as well as per-term weights, so an insult combined with the name of a group can
score high even if neither does alone. Terms are lowercased words and their stems, which generalise to inflected forms.
All terms are hashed into a fixed-size feature space, and regularisation alone determines which features stay zero.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, struct

from gatehouse.llm.arrays import (
    HashIndex,
    to_binary_array,
    counts_to_offsets,
    enumerate_groups,
    split_text_batches,
    iter_text_slices,
)
from gatehouse.llm.factorization import (
    FactorizationMachine,
    SparseRows,
    fit_factorization_machine,
)
from gatehouse.llm.sampling import bounded_sample
from gatehouse.llm.shingles import compute_single_minhash
from gatehouse.llm.words import alphanumeric, hash_stems, hash_words, split_words

PREFIX_LENGTHS_BYTES = (4, 6, 8)
HASH_TABLE_BITS = 24
# Passage length in words. Consecutive passages overlap by 50%.
PASSAGE_WORDS = 200

_SMOOTHING_WORDS = 100
_SHINGLE_WORDS = 5


class TermOccurrences(NamedTuple):
    """The hash slot and word index of each term occurrence. The words of text ``t`` start at ``bounds[t]``."""

    slots: np.ndarray
    words: np.ndarray
    bounds: np.ndarray

    def texts(self) -> np.ndarray:
        """Return the text index of each occurrence."""
        return np.searchsorted(self.bounds, self.words, "right") - 1


class ToxicityModel(NamedTuple):
    """The hash ``slots`` with a non-zero weight or factors, and the factorization ``machine`` over those features."""

    slots: np.ndarray
    machine: FactorizationMachine

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return each text's maximum predicted probability over the full text and its passages."""
        terms = hashed_terms(texts)
        positions, columns = HashIndex(self.slots).find(terms.slots)
        terms = TermOccurrences(columns, terms.words[positions], terms.bounds)
        text_idx = terms.texts()
        lengths = np.diff(terms.bounds)
        stride = PASSAGE_WORDS // 2
        scores = self.machine.probabilities(
            compute_term_densities(text_idx, columns, lengths)
        )

        passage_counts = np.where(lengths > PASSAGE_WORDS, (lengths - 1) // stride, 0)
        stride_idx = (terms.words - terms.bounds[text_idx]) // stride
        passage_idx = np.append(stride_idx - 1, stride_idx)
        text_idx = np.tile(text_idx, 2)
        columns = np.tile(columns, 2)
        in_bounds = (passage_idx >= 0) & (passage_idx < passage_counts[text_idx])
        passage_to_text, _ = enumerate_groups(passage_counts)
        rows = (counts_to_offsets(passage_counts)[text_idx] + passage_idx)[in_bounds]
        passage_features = compute_term_densities(
            rows, columns[in_bounds], np.full(len(passage_to_text), PASSAGE_WORDS)
        )
        np.maximum.at(
            scores, passage_to_text, self.machine.probabilities(passage_features)
        )
        return scores


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = 30_000
) -> ToxicityModel:
    """Train on the full ``text`` of at most ``max_examples`` documents that have a ``toxic`` label of 0 or 1 in ``labels``.

    Rows with a null id or label are dropped, and a document with conflicting labels is treated as toxic. Exact duplicates
    and most near-duplicates with the same label count once. With no training examples, every text gets a low score. The
    corpus is scanned once.
    """

    def featurize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            terms = hashed_terms(batch["text"])
            offsets, slots, values = compute_term_densities(
                terms.texts(), terms.slots, np.diff(terms.bounds)
            )
            labelled_batch = batch.select(["doc_id", "toxic"]).append_column(
                "slots", to_binary_array(slots, offsets)
            )
            yield labelled_batch.append_column(
                "values", to_binary_array(values.astype(np.float16), offsets)
            )

    doc_labels = (
        labels.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg((F.max("toxic") > 0).alias("toxic"))
    )
    sampled_labels = bounded_sample(doc_labels, "doc_id", max_examples).toArrow()
    examples = docs.select("doc_id", "text").join(
        broadcast(docs.sparkSession.createDataFrame(sampled_labels)), "doc_id"
    )
    features_df = _deduplicate_examples(examples).mapInArrow(
        featurize_batches, "doc_id bigint, toxic boolean, slots binary, values binary"
    )
    features, targets = _collect_training_data(features_df.toArrow())
    pa.default_memory_pool().release_unused()
    slots, features = _compact_feature_indices(features)
    active_features, machine = fit_factorization_machine(features, targets, len(slots))
    return ToxicityModel(slots[active_features], machine)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` column with the probability that ``text`` is toxic. Reads no other data and needs no shuffle.

    Long texts are scored both in full and in overlapping passages, and take the maximum, so surrounding clean text does
    not dilute a toxic passage. Null and empty texts score the same as text with no known terms. Duplicate rows are kept
    and get the same score, an existing ``score`` column is overwritten, and empty input gives an empty result.
    """

    @arrow_udf("double")
    def score_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    [],
                    *(
                        model.scores(texts[row_slice])
                        for row_slice in iter_text_slices(texts)
                    ),
                ]
            )
        )

    return docs.withColumn("score", score_udf("text"))


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Keep the lowest ``doc_id`` per MinHash and label, so the model does not overfit to heavily duplicated texts."""

    def add_minhash(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            yield batch.append_column(
                "minhash",
                pa.array(compute_single_minhash(batch["text"], _SHINGLE_WORDS)),
            )

    return (
        examples.mapInArrow(
            add_minhash, "doc_id bigint, text string, toxic boolean, minhash bigint"
        )
        .groupBy("minhash", "toxic")
        .agg(F.min(struct("doc_id", "text")).alias("first"))
        .select("first.*", "toxic")
    )


def hashed_terms(texts: pa.Array) -> TermOccurrences:
    """Hash every word and stem in ``texts`` to a feature slot."""
    words = split_words(pc.utf8_lower(texts), alphanumeric)
    term_groups = [
        (np.arange(len(words.starts)), hash_words(words)),
        *(hash_stems(words, length) for length in PREFIX_LENGTHS_BYTES),
    ]
    word_indices, hashes = map(np.concatenate, zip(*term_groups))
    return TermOccurrences(
        (hashes >> np.uint64(64 - HASH_TABLE_BITS)).view(np.int64),
        word_indices,
        words.bounds,
    )


def compute_term_densities(
    rows: np.ndarray, columns: np.ndarray, lengths: np.ndarray
) -> SparseRows:
    """Convert occurrences to square-root term densities. Length smoothing limits the impact of one word in a short text."""
    packed_keys, counts = np.unique(rows << 32 | columns, return_counts=True)
    values = np.sqrt(
        12.5 * counts / (lengths[packed_keys >> 32] + _SMOOTHING_WORDS)
    ).astype(np.float32)
    return SparseRows(
        counts_to_offsets(np.bincount(packed_keys >> 32, minlength=len(lengths))),
        packed_keys.astype(np.int32),
        values,
    )


def _collect_training_data(examples: pa.Table) -> tuple[SparseRows, np.ndarray]:
    """Return features and labels sorted by ``doc_id``. Each row is copied only once, directly to its sorted position."""
    order = pc.sort_indices(
        examples, [(name, "ascending") for name in examples.column_names]
    ).to_numpy()
    offsets = counts_to_offsets(
        pc.binary_length(examples["slots"]).to_numpy()[order] // np.int32().itemsize
    )
    columns = np.empty(offsets[-1], np.int32)
    values = np.empty(offsets[-1], np.float16)
    for position, row_slots, row_values in zip(
        np.argsort(order), examples["slots"], examples["values"]
    ):
        row_slice = slice(offsets[position], offsets[position + 1])
        columns[row_slice] = np.frombuffer(row_slots.as_buffer(), np.int32)
        values[row_slice] = np.frombuffer(row_values.as_buffer(), np.float16)
    return SparseRows(offsets, columns, values), examples["toxic"].to_numpy()[
        order
    ].astype(float)


def _compact_feature_indices(features: SparseRows) -> tuple[np.ndarray, SparseRows]:
    """Return the hash slots in use, and the features with their column indices remapped in place to a contiguous range."""
    is_used = np.zeros(1 << HASH_TABLE_BITS, bool)
    chunks = np.array_split(features.columns, 64)
    for chunk in chunks:
        is_used[chunk] = True
    slots = np.flatnonzero(is_used)
    slot_to_column = np.zeros(len(is_used), np.int32)
    slot_to_column[slots] = np.arange(len(slots))
    for chunk in chunks:
        chunk[:] = slot_to_column[chunk]
    return slots, features._replace(values=features.values.astype(np.float32))
