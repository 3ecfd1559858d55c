"""Replace personal identifiers with keyed, format-preserving pseudonyms."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from gatehouse.llm.feistel import FeistelPermutation
from gatehouse.llm.identifiers import (
    PREFILTER_PATTERN,
    IDENTIFIER_TYPES,
    find_pseudonyms,
)

COUNT_COLUMNS = ["n_replaced", *(f"n_{id_type}" for id_type in IDENTIFIER_TYPES)]


def pseudonymise(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace all identifiers in ``text``, adding a total ``n_replaced`` and an ``n_<type>`` count for each type.

    Card numbers, IBANs, social security and insurance numbers, phone numbers, IP addresses and dates are validated
    first, and their pseudonyms are also valid. Email addresses, access keys and assigned secrets keep their format at
    any length. The mapping is deterministic and one-to-one across all documents and layouts, and needs no lookup table
    or shuffle. Anyone with ``key`` can ``restore`` the original values, so keep it secret.

    Null and empty texts are unchanged, with counts of 0. Duplicate rows are kept and rewritten identically. Other
    columns pass through, but any with the name of a count column is overwritten. Empty input gives empty output.
    """
    return _rewrite_documents(docs, FeistelPermutation(key))


def restore(docs: DataFrame, key: bytes) -> DataFrame:
    """Undo ``pseudonymise`` with the same key."""
    return _rewrite_documents(docs, FeistelPermutation(key, reverse=True))


def replace_identifiers(
    text: str, permutation: FeistelPermutation
) -> tuple[str, Counter]:
    """Return the text with its identifiers replaced, and the number of replacements per identifier type."""
    type_counts: Counter = Counter()
    segments, position = [], 0
    for id_type, start, end, pseudonym in find_pseudonyms(text, permutation):
        type_counts[id_type] += 1
        segments += [text[position:start], pseudonym]
        position = end
    return "".join([*segments, text[position:]]), type_counts


def _rewrite_documents(docs: DataFrame, permutation: FeistelPermutation) -> DataFrame:
    @arrow_udf("text string, " + ", ".join(f"{name} bigint" for name in COUNT_COLUMNS))
    def rewrite_texts(texts: pa.Array) -> pa.Array:
        is_candidate = pc.match_substring_regex(texts, PREFILTER_PATTERN).fill_null(
            False
        )
        results = [
            replace_identifiers(text, permutation)
            for text in texts.filter(is_candidate).to_pylist()
        ]
        counts = np.zeros((len(IDENTIFIER_TYPES), len(texts)), np.int64)
        counts[:, np.flatnonzero(is_candidate)] = [
            [n[id_type] for _, n in results] for id_type in IDENTIFIER_TYPES
        ]
        rewritten = pc.replace_with_mask(
            texts, is_candidate, pa.array([text for text, _ in results], texts.type)
        )
        return pa.StructArray.from_arrays(
            [rewritten, counts.sum(axis=0), *counts], ["text", *COUNT_COLUMNS]
        )

    result: Column = rewrite_texts("text")
    return docs.withColumns({name: result[name] for name in ["text", *COUNT_COLUMNS]})
