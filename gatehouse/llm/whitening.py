"""PCA whitening: project embeddings onto their principal components and scale them to unit variance.

The covariance matrix is never materialised. Each task multiplies its centred vectors by a few dozen trial vectors,
Spark sums the products, and Jacobi-Davidson chooses the next trial vectors. Memory is O(dimensions * components).
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, forall, lit, size

from gatehouse.llm.arrays import counts_to_offsets
from gatehouse.llm.jacobi_davidson import largest_eigenpairs
from gatehouse.sources.manifests import read_latest_manifest, write_manifest

# A variance below this fraction of the largest is mostly rounding error, which whitening would amplify.
MIN_VARIANCE = 1e-11

_ENTRIES_PER_SLICE = 1 << 21


@dataclass(frozen=True)
class Centre:
    """A mean stored as one input vector plus an offset, to avoid precision loss when all vectors share a large shift."""

    origin: np.ndarray
    offset: np.ndarray

    def deviations(self, vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield a validity mask for each chunk, with its valid vectors mean-centred as the rows of a matrix."""
        dim = len(self.origin)
        chunk_size = max(_ENTRIES_PER_SLICE // dim, 1)
        for start in range(0, len(vectors), chunk_size):
            chunk = vectors[start : start + chunk_size]
            is_valid = pc.list_value_length(chunk).fill_null(0).to_numpy() == dim
            rows = (
                chunk.filter(is_valid)
                .flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(-1, dim)
            )
            is_finite = np.isfinite(rows).all(axis=1)
            is_valid[is_valid] = is_finite
            yield is_valid, rows[is_finite] - self.origin - self.offset


@dataclass(frozen=True)
class Whitening:
    """A PCA model fitted on ``count`` vectors. ``components`` are stored as columns, in descending variance order."""

    count: int
    centre: Centre
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def project(self, centred_rows: np.ndarray) -> np.ndarray:
        """Whiten centred rows."""
        return centred_rows @ (self.components / np.sqrt(self.variances))


def is_finite_vector(vector: Column | str) -> Column:
    """Return whether a vector is non-null and contains no null, NaN or infinite elements."""
    return forall(vector, lambda x: F.abs(x.cast("double")) < float("inf")).eqNullSafe(
        True
    )


def fit_whitening(
    embeddings: DataFrame, n_components: int, column: str = "embedding"
) -> Whitening:
    """Compute the top principal components of all valid vectors to double precision, using population covariance.

    A vector is valid if it is finite and has the most common length, with ties going to the longer. Rows are not
    deduplicated. Zero-variance directions cannot be whitened, so the model may have fewer than ``n_components``, and
    has none for empty input or identical vectors. Each component's largest-magnitude entry is positive. Tied variances
    get an arbitrary orthonormal basis of their eigenspace. The input is scanned once per matrix product, so persist it
    first if it is expensive to compute.
    """
    if n_components < 1:
        raise ValueError("Ask for at least one component.")
    vectors_df = embeddings.select(col(column).alias("vector"))
    most_common_size_row = (
        vectors_df.filter(is_finite_vector("vector") & (size("vector") > 0))
        .groupBy(size("vector").alias("size"))
        .agg(F.count("*").alias("count"), F.min("vector").alias("origin"))
        .orderBy(desc("count"), desc("size"))
        .first()
    )
    if most_common_size_row is None:
        return Whitening(
            0, Centre(np.empty(0), np.empty(0)), np.empty((0, 0)), np.empty(0), 0.0
        )
    dim, count, origin = most_common_size_row
    centre = Centre(np.array(origin, np.float64), np.zeros(dim))
    centre = replace(
        centre,
        offset=_sum_over_slices(vectors_df, centre, lambda rows: rows.sum(axis=0))
        / count,
    )
    trace = 0.0

    def multiply_by_covariance(trial_vectors: np.ndarray) -> np.ndarray:
        nonlocal trace
        means = (
            _sum_over_slices(
                vectors_df,
                centre,
                lambda rows: np.append(
                    rows.T @ (rows @ trial_vectors), np.vdot(rows, rows)
                ),
            )
            / count
        )
        trace = float(means[-1])
        return means[:-1].reshape(trial_vectors.shape)

    variances, eigenvectors = largest_eigenpairs(
        multiply_by_covariance, dim, n_components
    )
    eigenvectors = eigenvectors * np.sign(
        eigenvectors[np.abs(eigenvectors).argmax(axis=0), np.arange(len(variances))]
    )
    has_variance = variances > MIN_VARIANCE * variances[0]
    return Whitening(
        count, centre, eigenvectors[:, has_variance], variances[has_variance], trace
    )


def whiten(
    embeddings: DataFrame, model: Whitening, column: str = "embedding"
) -> DataFrame:
    """Add ``whitened``, each vector's projection onto the components in standard deviations, without a shuffle.

    It is null for a null, non-finite or wrong-length vector, and for every row if the model has no components.
    All rows and other columns are preserved, except that an existing ``whitened`` column is replaced.
    """
    n_components = len(model.variances)

    @arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        chunks = []
        for is_valid, rows in model.centre.deviations(vectors):
            offsets = counts_to_offsets(is_valid * n_components).astype(np.int32)
            chunks.append(
                pa.ListArray.from_arrays(
                    offsets, model.project(rows).ravel(), mask=pa.array(~is_valid)
                )
            )
        return pa.chunked_array(chunks, pa.list_(pa.float64())).combine_chunks()

    return embeddings.withColumn(
        "whitened", project(column) if n_components else lit(None).cast("array<double>")
    )


def identity_error(
    embeddings: DataFrame, model: Whitening, column: str = "embedding"
) -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity matrix.

    This validates the fit on training data and measures drift on new data. Returns 0 if no vector can be whitened.
    """

    def compute_moments(rows: np.ndarray) -> np.ndarray:
        augmented = np.column_stack([model.project(rows), np.ones(len(rows))])
        return augmented.T @ augmented

    n_components = len(model.variances)
    sums = (
        _sum_over_slices(
            embeddings.select(col(column).alias("vector")),
            model.centre,
            compute_moments,
        )
        if n_components
        else np.empty(0)
    )
    if not sums.any():
        return 0.0
    means = sums.reshape(n_components + 1, n_components + 1) / sums[-1]
    covariance = means[:-1, :-1] - np.outer(means[-1, :-1], means[-1, :-1])
    return float(np.abs(covariance - np.eye(n_components)).max())


def save_whitening(spark: SparkSession, model: Whitening, directory: str) -> None:
    """Save a model losslessly so that new vectors can be projected into the same space."""
    arrays = {
        **vars(model.centre),
        "components": model.components.ravel(),
        "variances": model.variances,
    }
    serialized_arrays = {name: values.tolist() for name, values in arrays.items()}
    write_manifest(
        spark,
        directory,
        {
            "count": model.count,
            "total_variance": model.total_variance,
            **serialized_arrays,
        },
    )


def load_whitening(spark: SparkSession, directory: str) -> Whitening | None:
    """Load the latest model saved in ``directory``, or return None if there is none."""
    if (manifest := read_latest_manifest(spark, directory)) is None:
        return None
    centre = Centre(np.array(manifest["origin"]), np.array(manifest["offset"]))
    variances = np.array(manifest["variances"])
    components = np.reshape(
        manifest["components"], (len(centre.origin), len(variances))
    )
    return Whitening(
        manifest["count"], centre, components, variances, manifest["total_variance"]
    )


def _sum_over_slices(
    vectors_df: DataFrame, centre: Centre, map_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Return the flattened sum of ``map_fn`` over all chunks of centred vectors. Only the sum reaches the driver."""

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = (
            map_fn(rows).ravel()
            for batch in batches
            for _, rows in centre.deviations(batch["vector"])
        )
        if (first := next(terms, None)) is not None:
            yield pa.record_batch(
                {"cell": np.arange(len(first)), "value": sum(terms, first)}
            )

    sums_df = (
        vectors_df.mapInArrow(sum_partition, "cell bigint, value double")
        .groupBy("cell")
        .agg(F.sum("value").alias("value"))
    )
    return sums_df.toArrow().sort_by("cell")["value"].to_numpy()
