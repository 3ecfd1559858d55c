"""Materialised tables that are expensive to derive from a log, refreshed incrementally by file and shared by all jobs."""

import hashlib
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, expr, zeroifnull

from gatehouse.sources.manifests import read_latest_manifest, write_manifest
from gatehouse.sources.storage import create_empty_df

# Parts derived from fewer input bytes than this count as small for compaction.
SMALL_PART_BYTES = 256 << 20
MAX_SMALL_PARTS = 16

_FILE_ID_COLUMN = "_file"
# Spark pushes filters on these metadata fields down to file listing, so pruned files are never opened.
_FILE_ID_EXPR = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)"

# Maps each stored part to the ids of its source files.
FileIdsByPart = Mapping[str, Sequence[int]]


def refresh_derived_table(
    spark: SparkSession,
    folder: str,
    source: str,
    schema: str,
    recipe: str,
    derive: Callable[[DataFrame], DataFrame],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Incrementally apply ``derive`` to the Parquet table at ``source``, store the result under ``folder`` and return it.

    ``derive`` must be a row-wise transformation that passes unknown columns through. A manifest tracks each part's
    source files, so only new or modified files are processed, and rows from deleted files are filtered out.
    ``recipe`` is part of the cache key and must capture everything else that the result depends on.

    Small parts are compacted into one when there are too many, as are parts that have lost most of their source files.
    This limits the files readers open and the stale rows they filter, however often input is added or expired.

    Each attempt writes its own part, which is committed once a manifest references it, so jobs can safely fail or run
    concurrently. The table's owner is responsible for expiring parts that the latest manifest does not reference.
    """
    file_sizes = dict(
        zip(*_list_source_files(spark, source).toArrow().to_pydict().values())
    )
    current_ids = set(file_sizes)
    source_df = (
        spark.read.schema(schema)
        .parquet(source)
        .withColumn(_FILE_ID_COLUMN, expr(_FILE_ID_EXPR))
    )
    output_schema = derive(source_df).schema
    table_path = f"{folder}/{hashlib.sha256(f'{source} {output_schema.simpleString()} {recipe}'.encode()).hexdigest()}"

    def read_parts(parts: FileIdsByPart) -> DataFrame:
        reader = spark.read.schema(output_schema).option("basePath", table_path)
        derived_df = (
            reader.parquet(*(f"{table_path}/{part}" for part in parts))
            if parts
            else create_empty_df(spark, output_schema)
        )
        if deleted_ids := _get_file_ids(parts) - current_ids:
            derived_df = derived_df.filter(f"NOT {_build_file_filter(deleted_ids)}")
        return derived_df.select(*output_schema.names)

    stored_parts = (read_latest_manifest(spark, table_path) or {"parts": {}})["parts"]
    parts = {
        part: file_ids
        for part, file_ids in stored_parts.items()
        if not current_ids.isdisjoint(file_ids)
    }
    new_ids = current_ids - _get_file_ids(parts)
    parts_to_compact = {
        part: parts.pop(part) for part in _select_parts_to_compact(parts, file_sizes)
    }
    if new_ids or parts_to_compact:
        part = f"part={uuid.uuid4().hex}"
        part_df = (
            read_parts(parts_to_compact).unionByName(
                derive(source_df.filter(_build_file_filter(new_ids)))
            )
            if new_ids
            else read_parts(parts_to_compact)
        )
        part_df.write.parquet(f"{table_path}/{part}", partitionBy=list(partition_by))
        parts[part] = sorted(new_ids | (_get_file_ids(parts_to_compact) & current_ids))
        write_manifest(spark, table_path, {"parts": parts})
    return read_parts(parts).drop(_FILE_ID_COLUMN)


def fingerprint(spark: SparkSession, source: str) -> str:
    """Return a hash that changes when any of a table's files is added, removed or rewritten."""
    return (
        _list_source_files(spark, source)
        .agg(F.hex(zeroifnull(bit_xor(_FILE_ID_COLUMN))))
        .first()[0]
    )


def _list_source_files(spark: SparkSession, source: str) -> DataFrame:
    """List each file's id (a hash of its path, size and modification time) and length, without reading its content."""
    files_df = spark.read.load(source, "binaryFile", recursiveFileLookup=True)
    return files_df.select(expr(_FILE_ID_EXPR).alias(_FILE_ID_COLUMN), "length")


def _get_file_ids(parts: FileIdsByPart) -> set[int]:
    return {file_id for file_ids in parts.values() for file_id in file_ids}


def _select_parts_to_compact(
    parts: FileIdsByPart, file_sizes: Mapping[int, int]
) -> set[str]:
    """Select parts that have lost over half their source files, plus all small parts if there are too many."""
    live_file_sizes = {
        part: [file_sizes[file_id] for file_id in file_ids if file_id in file_sizes]
        for part, file_ids in parts.items()
    }
    small_parts = {
        part for part in parts if sum(live_file_sizes[part]) < SMALL_PART_BYTES
    }
    stale_parts = {
        part for part in parts if 2 * len(live_file_sizes[part]) < len(parts[part])
    }
    return (
        stale_parts | small_parts if len(small_parts) > MAX_SMALL_PARTS else stale_parts
    )


def _build_file_filter(file_ids: Collection[int]) -> str:
    return f"{_FILE_ID_COLUMN} IN ({', '.join(f'{file_id}L' for file_id in file_ids)})"
