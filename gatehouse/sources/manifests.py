"""Manifests: small JSON documents that list a table's files so that updates commit atomically."""

import json
import uuid

from pyspark.sql import SparkSession

from gatehouse.sources.storage import find_max_file_name, read_text, write_text

# A stream writes a manifest every batch. Sharding them into directories lets two short listings find the latest.
MANIFESTS_PER_SHELF = 1000


def read_latest_manifest(spark: SparkSession, table: str) -> dict | None:
    """Return a table's latest manifest, or None if it has none. Older manifests are safe to expire."""
    latest_name = _newest(spark, table)
    return latest_name and json.loads(
        read_text(spark, _manifest_path(table, latest_name))
    )


def write_manifest(spark: SparkSession, table: str, content: dict) -> None:
    """Commit a new manifest. If two are written concurrently, exactly one takes effect, in full."""
    latest_name = _newest(spark, table)
    sequence_number = _parse_manifest_number(latest_name) + 1 if latest_name else 0
    write_text(
        spark,
        _manifest_path(table, f"{sequence_number:010d}-{uuid.uuid4().hex}.json"),
        json.dumps(content),
    )


def _newest(spark: SparkSession, table: str) -> str | None:
    def find_latest_in_shard(shard: int) -> str | None:
        return find_max_file_name(spark, f"{_shard_path(table, shard)}/[0-9]*.json")

    last_shard = find_max_file_name(spark, f"{table}/_manifests/[0-9]*")
    # An interrupted writer may have left the last shard empty, so fall back to the previous one.
    return last_shard and (
        find_latest_in_shard(int(last_shard))
        or find_latest_in_shard(int(last_shard) - 1)
    )


def _parse_manifest_number(name: str) -> int:
    return int(name.split("-")[0])


def _manifest_path(table: str, name: str) -> str:
    return f"{_shard_path(table, _parse_manifest_number(name) // MANIFESTS_PER_SHELF)}/{name}"


def _shard_path(table: str, shard: int) -> str:
    return f"{table}/_manifests/{shard:07d}"
