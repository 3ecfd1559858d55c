"""Size-bounded Bloom filters for prefiltering a large table before a shuffle."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, expr, shiftright, xxhash64

# From 128 KB to 64 MB. Exceeding the capacity only increases the false positive rate.
_FILTER_SIZE_BITS = (1 << 20, 1 << 29)
_HASH_SHIFTS = (0, 32)

BatchMap = Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]


class BloomFilter:
    """Bloom filter over the 64-bit hashes in single-column ``hashes_df``, which is read twice. No false negatives."""

    def __init__(self, hashes_df: DataFrame, bits_per_key: int):
        num_bits = int(
            np.clip(
                1 << (bits_per_key * hashes_df.count()).bit_length(), *_FILTER_SIZE_BITS
            )
        )
        bit_positions = array(
            *(
                shiftright(hashes_df[0], shift).bitwiseAND(num_bits - 1)
                for shift in _HASH_SHIFTS
            )
        )
        nonzero_words = (
            hashes_df.select(explode(bit_positions).alias("bit"))
            .groupBy(shiftright("bit", 6).alias("word"))
            .agg(expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("bits"))
            .toArrow()
        )
        self.words = np.zeros(num_bits // 64, np.int64)
        self.words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that might be in the filter."""
        indices = np.arange(len(hashes))
        hashes = hashes.view(np.int64)
        for shift in _HASH_SHIFTS:
            bit_positions = (hashes >> shift) & (64 * len(self.words) - 1)
            hits = np.flatnonzero(
                (self.words[bit_positions >> 6] >> (bit_positions & 63)) & 1
            )
            indices, hashes = indices[hits], hashes[hits]
        return indices


def bloom_prefilter(
    df: DataFrame,
    key_col: str,
    keys_df: DataFrame,
    batch_fn: BatchMap = iter,
    schema: str | None = None,
) -> DataFrame:
    """Keep rows whose ``key_col`` is in single-column ``keys_df``, plus some false positives, without shuffling ``df``.

    ``batch_fn`` can transform the filtered batches to a different ``schema``. Running it as a separate step would
    require a second Python worker per task.
    """
    bloom = BloomFilter(
        keys_df.select(xxhash64(keys_df[0].cast(df.schema[key_col].dataType))),
        bits_per_key=16,
    )

    def filter_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return batch_fn(
            batch.take(bloom.passing(batch[0].to_numpy())).remove_column(0)
            for batch in batches
        )

    return df.select(xxhash64(key_col).alias("_key_hash"), "*").mapInArrow(
        filter_batches, schema or df.schema
    )
