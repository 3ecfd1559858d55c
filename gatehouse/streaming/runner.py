"""Shared streaming utilities: job options, deduplication, sinks and query execution."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, lit
from pyspark.sql.streaming import DataStreamWriter

from gatehouse.session import session_settings

# By default ids stay in state indefinitely, because a duplicate can arrive at any time. RocksDB keeps them off-heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Counting state rows for the progress report would cost a lookup on every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Changelog checkpointing commits faster, but a restart must replay the changelog from the last snapshot, and only
# long-running jobs get to upload snapshots. Jobs using the availableNow trigger upload RocksDB's new files instead.
POLLING_SETTINGS = {
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true"
}

_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"


@dataclass(frozen=True)
class StreamOptions:
    """Ingestion options for a streaming job.

    ``files_per_batch`` limits the micro-batch size. By default a batch reads all available files.
    ``poll_seconds`` makes the job poll for new files instead of stopping once it has caught up.
    ``remember_days`` limits deduplication state retention, for logs whose duplicates are known to
    arrive within that many days of the original. It must not change for the lifetime of a checkpoint.
    """

    files_per_batch: int | None = None
    poll_seconds: int | None = None
    remember_days: int | None = None


DEFAULT_STREAM_OPTIONS = StreamOptions()


def deduplicate_within_partitions(stream: DataFrame, row_id: str) -> DataFrame:
    """Drop duplicates within each Arrow batch of a partition, before any shuffle.

    Unlike the batch version, streaming ``dropDuplicates`` does no map-side deduplication, so a row
    delivered a million times would send all of its duplicates to a single task.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch[row_id]
            yield batch.take(pc.index_in(pc.unique(ids), ids))

    return stream.mapInArrow(deduplicate_batches, stream.schema)


def without_copies(stream: DataFrame, row_id: str, options: StreamOptions) -> DataFrame:
    """Deduplicate a stream, keeping the first row for each id. Rows are never dropped for arriving late."""
    locally_deduplicated = deduplicate_within_partitions(stream, row_id)
    if options.remember_days is None:
        return locally_deduplicated.dropDuplicates([row_id])
    return (
        locally_deduplicated.withColumn("_arrived_at", current_timestamp())
        .withWatermark("_arrived_at", f"{options.remember_days} days")
        .dropDuplicatesWithinWatermark([row_id])
        .drop("_arrived_at")
    )


def build_append_writer(stream: DataFrame, path: str) -> DataStreamWriter:
    """Build a writer that appends to a Parquet table. The file sink's metadata log gives exactly-once output."""
    return stream.writeStream.format("parquet").option("path", path)


def write_batch(
    df: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = ()
) -> None:
    """Write a micro-batch to its own ``batch`` partitions. Replaying the batch overwrites those partitions."""
    writer = df.withColumn("batch", lit(batch_id)).write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(path, "overwrite", [*partition_by, "batch"])


def for_each_batch(
    stream: DataFrame, handler: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Build a writer that passes each non-empty micro-batch and its id to ``handler``, which must be idempotent."""
    # Spark disables adaptive query execution for stateful queries, but the handler's own plans are stateless.
    aqe_settings = {_AQE_ENABLED_KEY: stream.sparkSession.conf.get(_AQE_ENABLED_KEY)}

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            # count() evaluates every partition, which stateful operators need in order to commit their state.
            if batch_df.count():
                with session_settings(batch_df.sparkSession, aqe_settings):
                    handler(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    return stream.writeStream.foreachBatch(process_batch)


def run_queries(
    spark: SparkSession,
    output_dir: str,
    options: StreamOptions,
    **writers: DataStreamWriter,
) -> None:
    """Run streaming queries concurrently, each checkpointed under its name. If one fails, all are stopped."""
    is_polling = options.poll_seconds is not None
    trigger = (
        {"processingTime": f"{options.poll_seconds} seconds"}
        if is_polling
        else {"availableNow": True}
    )
    settings = (
        STATE_STORE_SETTINGS | POLLING_SETTINGS if is_polling else STATE_STORE_SETTINGS
    )
    missing_settings = {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
    queries = []
    try:
        with session_settings(spark, missing_settings):
            for name, writer in writers.items():
                queries.append(
                    writer.trigger(**trigger).start(
                        checkpointLocation=f"{output_dir}/checkpoints/{name}"
                    )
                )
        active_queries = queries
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in queries:
            query.stop()
