"""Tests that bucketed tables match a reference dictionary and that upsert I/O scales with the changed data."""

import math
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, pmod, xxhash64

from gatehouse.sources import bucketed
from gatehouse.sources.bucketed import (
    BucketedTable,
    BucketPart,
    get_or_create_bucketed_copy,
    pop_parts_to_compact,
)
from tests.builders import create_df, collect_sorted_rows

SCHEMA = "key bigint, value int"


def create_entries_df(spark, keys, value: int | None):
    return create_df(spark, SCHEMA, [(key, value) for key in keys])


def count_written_rows(table_dir: str, version: int) -> dict[str, int]:
    files = Path(table_dir, f"{version:010d}").glob("*/*.parquet")
    return {file.parent.name: pq.read_metadata(file).num_rows for file in files}


def test_upserts_match_reference_dict_and_ignore_replays(spark, output_dir):
    rng, expected = random.Random(1), {}
    assert (
        collect_sorted_rows(BucketedTable(spark, output_dir, SCHEMA, ("key",)).read())
        == []
    )
    for version, size in enumerate([0, 60, 6, 1, 6, 40]):
        table = BucketedTable(spark, output_dir, SCHEMA, ("key",), buckets=3 + version)
        keys = rng.sample(range(80), size)
        value = None if version == 4 else version
        table.upsert(create_entries_df(spark, keys, value), version)
        table.upsert(create_entries_df(spark, [-1], -1), version)
        expected |= dict.fromkeys(keys, value)
        assert collect_sorted_rows(table.read()) == sorted(expected.items())


def test_upsert_reads_and_rewrites_only_small_parts_of_affected_bucket(
    spark, output_dir
):
    table = BucketedTable(spark, output_dir, SCHEMA, ("key",), buckets=4)
    table.upsert(create_entries_df(spark, range(4000), 0), 0)
    table.upsert(create_entries_df(spark, range(400), 1), 1)
    first_bucket_df = spark.range(300, 700).filter(pmod(xxhash64("id"), lit(4)) == 0)
    keys = [key for (key,) in collect_sorted_rows(first_bucket_df)]

    # Corrupt every file except the small part the next upsert must merge, so any other read fails.
    files = Path(output_dir).glob("0*/*/*.parquet")
    original_contents = {
        file: file.read_bytes()
        for file in files
        if not file.match("0000000001/bucket=0/*")
    }
    for file in original_contents:
        file.write_text("not a table")
    table.upsert(create_entries_df(spark, keys, 2), 2)
    for file, content in original_contents.items():
        file.write_bytes(content)

    rows_by_bucket = count_written_rows(output_dir, 2)
    assert (
        list(rows_by_bucket) == ["bucket=0"]
        and len(keys) < rows_by_bucket["bucket=0"] < 250
    )
    expected = (
        dict.fromkeys(range(4000), 0)
        | dict.fromkeys(range(400), 1)
        | dict.fromkeys(keys, 2)
    )
    assert collect_sorted_rows(table.read()) == sorted(expected.items())


def test_compaction_bounds_part_count_and_write_amplification():
    parts = [BucketPart(0, 10_000_000)]
    rows_written = 0
    batch_count = 10_000
    for version in range(1, batch_count + 1):
        merged_row_count = 100 + sum(
            part.rows for part in pop_parts_to_compact(parts, 100)
        )
        parts.append(BucketPart(version, merged_row_count))
        rows_written += merged_row_count
        assert len(parts) <= 2 + math.log2(batch_count)
    assert parts[0].version == 0 and rows_written <= 100 * batch_count * math.log2(
        batch_count
    )


def test_upsert_failure_before_manifest_write_preserves_previous_version(
    spark, output_dir, monkeypatch
):
    table = BucketedTable(spark, output_dir, SCHEMA, ("key",), buckets=2)
    table.upsert(create_entries_df(spark, [1], 0), 0)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(bucketed, "write_manifest", lambda *_: 1 / 0)
        table.upsert(create_entries_df(spark, range(9), -1), 1)
    assert collect_sorted_rows(table.read()) == [(1, 0)]
    table.upsert(create_entries_df(spark, [2], 1), 1)
    assert collect_sorted_rows(table.read()) == [(1, 0), (2, 1)]


def test_existing_bucketed_copy_is_reused_and_catalog_is_unchanged(spark, tmp_path):
    copy_dir = str(tmp_path / "it's a copy")
    original_tables = spark.catalog.listTables()
    get_or_create_bucketed_copy(
        create_entries_df(spark, range(100), 0), "key", 5, copy_dir
    )
    reopened_df = get_or_create_bucketed_copy(
        create_entries_df(spark, [], 0), "key", 9, copy_dir
    )
    assert reopened_df.groupBy("key").count().rdd.getNumPartitions() == 5
    assert collect_sorted_rows(reopened_df.filter("key IN (3, 77)")) == [
        (3, 0),
        (77, 0),
    ]
    assert spark.catalog.listTables() == original_tables
