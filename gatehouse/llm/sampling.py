"""Size-limited sampling of labelled rows for training classifiers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

_HASH_RANGE = 1 << 40


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Return a deterministic sample of at most ``max_rows`` rows, selected by a hash of ``key``.

    Rows are prefiltered by hash before sorting, so the sorting task never receives much more than the sample.
    """
    fraction = min(1.0, 1.1 * max_rows / max(df.count(), 1))
    key_hash = pmod(xxhash64(key), lit(_HASH_RANGE))
    return (
        df.filter(key_hash < fraction * _HASH_RANGE)
        .orderBy(key_hash, key)
        .limit(max_rows)
    )
