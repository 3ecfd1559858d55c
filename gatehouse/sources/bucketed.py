"""Hash-bucketed tables that let a batch avoid shuffling or rewriting the full table."""

import math
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple, TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, pmod, struct, xxhash64

from gatehouse.sources.manifests import read_latest_manifest, write_manifest
from gatehouse.sources.storage import create_empty_df, qualify_path

MAX_BUCKET_BYTES = 128 << 20

_BUCKET_COLUMN = "bucket"
_VERSION_COLUMN = "_version"
# Each part of a bucket is more than this many times the size of the next newer part.
_COMPACTION_RATIO = 2

AnyPart = TypeVar("AnyPart")


def compute_bucket_count(spark: SparkSession, stored_bytes: int) -> int:
    """Return a bucket count that keeps each bucket within ``MAX_BUCKET_BYTES``, with at least one per core."""
    return max(
        math.ceil(stored_bytes / MAX_BUCKET_BYTES),
        spark.sparkContext.defaultParallelism,
    )


def get_or_create_bucketed_copy(
    table: DataFrame, key: str, buckets: int, folder: str
) -> DataFrame:
    """Return a copy of ``table`` bucketed by ``key`` for shuffle-free joins, writing it to ``folder`` if missing.

    The first complete copy is reused with its original bucket count. Spark reads bucketing metadata only from the
    catalog, so the copy is registered there temporarily while it is written or opened.
    """
    spark = table.sparkSession
    table_name = f"gatehouse_{uuid.uuid4().hex}"
    manifest = read_latest_manifest(spark, folder)
    try:
        if manifest is None:
            writer = (
                table.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key)
            )
            writer.saveAsTable(
                table_name,
                "parquet",
                path=qualify_path(spark, f"{folder}/{table_name}", encoded=False),
            )
            write_manifest(spark, folder, {"buckets": buckets, "rows": table_name})
        else:
            spark.sql(
                f"""CREATE TABLE {table_name} ({table.schema.toDDL()}) USING parquet
                CLUSTERED BY ({key}) SORTED BY ({key}) INTO {manifest["buckets"]:d} BUCKETS LOCATION :rows""",
                {
                    "rows": qualify_path(
                        spark, f"{folder}/{manifest['rows']}", encoded=False
                    )
                },
            )
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


class BucketPart(NamedTuple):
    """Metadata for the data that one version wrote to one bucket."""

    version: int
    rows: int


@dataclass(frozen=True)
class BucketedTable:
    """A keyed table whose upsert cost scales with the number of changed rows rather than the table size.

    A manifest lists each bucket's parts, oldest first. An upsert adds a part to each affected bucket and compacts the
    bucket's newest parts into it as long as they are not much larger. A bucket therefore has a logarithmic number of
    parts, its base part is rewritten only after half of it has changed, and unaffected buckets are not read.

    A version is committed once its manifest is written. Upserts are idempotent per version, so replaying a micro-batch
    has no effect. Concurrent writers are not supported. ``buckets`` is fixed by the first write. Parts that the latest
    manifest does not reference are safe to expire.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: tuple[str, ...]
    buckets: int = 64

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        _, _, parts = self._state()
        base_df = self._read_parts(
            {bucket: bucket_parts[:1] for bucket, bucket_parts in parts.items()}
        )
        changes_df = self._newest(
            self._read_parts(
                {bucket: bucket_parts[1:] for bucket, bucket_parts in parts.items()}
            ),
            self.keys,
        )
        return changes_df.unionByName(
            base_df.join(changes_df, list(self.keys), "left_anti")
        ).drop(_VERSION_COLUMN)

    def upsert(self, rows: DataFrame, version: int) -> None:
        """Insert or update rows. Keys must be unique and non-null, and ``rows`` is evaluated twice."""
        latest_version, buckets, parts = self._state()
        if version <= latest_version:
            return
        bucket = pmod(xxhash64(*self.keys), lit(buckets)).cast("int")
        row_counts = _count_rows_by_bucket(rows, bucket)
        parts_to_compact = {
            bucket_id: pop_parts_to_compact(parts.setdefault(bucket_id, []), row_count)
            for bucket_id, row_count in row_counts.items()
        }

        merged_df = self._read_parts(parts_to_compact).unionByName(
            rows.withColumn(_VERSION_COLUMN, lit(version).cast("bigint"))
        )
        merged_df = merged_df.withColumn(_BUCKET_COLUMN, bucket).repartitionById(
            buckets, _BUCKET_COLUMN
        )
        self._newest(merged_df, (_BUCKET_COLUMN, *self.keys)).write.parquet(
            self._folder(version), "overwrite", _BUCKET_COLUMN
        )

        if any(parts_to_compact.values()):
            row_counts = _count_rows_by_bucket(
                self.spark.read.schema(merged_df.schema).parquet(self._folder(version)),
                col(_BUCKET_COLUMN),
            )
        for bucket_id, row_count in row_counts.items():
            parts[bucket_id].append(BucketPart(version, row_count))
        write_manifest(
            self.spark,
            self.path,
            {"version": version, "buckets": buckets, "parts": parts},
        )

    def _state(self) -> tuple[int, int, dict[int, list[BucketPart]]]:
        """Return the latest version, the bucket count and the parts of each bucket."""
        manifest = read_latest_manifest(self.spark, self.path) or {
            "version": -1,
            "buckets": self.buckets,
            "parts": {},
        }
        parts = {
            int(bucket): [BucketPart(*part) for part in bucket_parts]
            for bucket, bucket_parts in manifest["parts"].items()
        }
        return manifest["version"], manifest["buckets"], parts

    def _folder(self, version: int) -> str:
        return f"{self.path}/{version:010d}"

    def _read_parts(self, parts: Mapping[int, Sequence[BucketPart]]) -> DataFrame:
        schema = f"{self.schema}, {_VERSION_COLUMN} bigint"
        paths = [
            f"{self._folder(part.version)}/{_BUCKET_COLUMN}={bucket}"
            for bucket in parts
            for part in parts[bucket]
        ]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_empty_df(self.spark, schema)
        )

    @staticmethod
    def _newest(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        return (
            rows.groupBy(*keys)
            .agg(max_by(struct(*rows.columns), _VERSION_COLUMN).alias("row"))
            .select("row.*")
        )


def _count_rows_by_bucket(rows: DataFrame, bucket: Column) -> dict[int, int]:
    return dict(rows.groupBy(bucket).count().collect())


def pop_parts_to_compact(stack: list[AnyPart], incoming_count: int) -> list[AnyPart]:
    """Pop and return the newest parts whose row counts are small enough to compact with the incoming rows."""
    selected_parts: list[AnyPart] = []
    while stack and stack[-1].rows <= _COMPACTION_RATIO * (
        incoming_count + sum(part.rows for part in selected_parts)
    ):
        selected_parts.append(stack.pop())
    return selected_parts
