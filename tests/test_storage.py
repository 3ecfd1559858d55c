"""Tests that output tables tolerate reruns and interruptions, and that temp tables stay in the shared directory."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from gatehouse.sources import manifests
from gatehouse.sources.sinks import (
    JSON_LINES,
    append_new_rows,
    append_new_rows_by_day,
    overwrite_partitions,
    replace_table,
    run_writes_concurrently,
)
from gatehouse.sources.storage import (
    drop_temp_tables,
    leaves_only_result,
    shared_folder,
    stage,
    store,
)
from gatehouse.sources.versioned import VersionedTable
from tests.builders import timestamp_at, create_df, collect_sorted_rows

SCHEMA = "key string, value int"


def test_json_lines_round_trip(spark, output_dir):
    rows = [
        (1, None, timestamp_at(microseconds=1)),
        (2, "", timestamp_at()),
        (3, 'a"\\\n\x00 𠮷', timestamp_at()),
    ]
    stored_df = replace_table(
        create_df(spark, "id int, text string, ts timestamp", rows),
        output_dir,
        file_format=JSON_LINES,
    )
    assert collect_sorted_rows(stored_df) == rows


def test_overwrite_replaces_only_partitions_in_input(spark, output_dir):
    overwrite_partitions(
        create_df(spark, SCHEMA, [("a", 1), ("b", 1)]), output_dir, ["key"]
    )
    assert collect_sorted_rows(
        overwrite_partitions(create_df(spark, SCHEMA, [("b", 2)]), output_dir, ["key"])
    ) == [("a", 1), ("b", 2)]


def test_append_skips_existing_keys(spark, output_dir):
    append_new_rows(create_df(spark, SCHEMA, [("a", 1)]), output_dir, ["key"])
    assert collect_sorted_rows(
        append_new_rows(
            create_df(spark, SCHEMA, [("a", 2), ("b", 2)]), output_dir, ["key"]
        )
    ) == [("a", 1), ("b", 2)]


@pytest.mark.usefixtures("far_from_utc")
def test_append_by_day_skips_existing_keys_and_prunes_other_partitions(
    spark, output_dir
):
    def append(*rows):
        append_new_rows_by_day(
            create_df(spark, "id int, ts timestamp", list(rows)), output_dir, ["id"]
        )

    # Write a deliberately corrupt file so that any read of this partition fails.
    corrupt_file = Path(output_dir, "day=2001-01-01", "part-0.parquet")
    corrupt_file.parent.mkdir(parents=True)
    corrupt_file.write_text("not a table")
    append((1, timestamp_at()), (2, None))
    append()
    append(
        (1, timestamp_at()), (2, None), (3, timestamp_at()), (4, timestamp_at(hours=48))
    )
    stored_df = (
        spark.read.schema("id int, day date")
        .parquet(output_dir)
        .filter("day IS DISTINCT FROM '2001-01-01'")
    )
    assert collect_sorted_rows(stored_df, "id") == [(1,), (2,), (3,), (4,)]


def test_concurrent_writes_propagate_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        run_writes_concurrently(spark, lambda: spark.range(1), lambda: 1 / 0)


def test_upsert_writes_changes_with_periodic_snapshots_and_ignores_replays(
    spark, output_dir
):
    table = VersionedTable(spark, output_dir, SCHEMA, ("key",), changes_per_snapshot=2)
    expected = {}
    for version, keys in enumerate(["ab", "b", "bc", "a", "d"]):
        table.upsert(
            create_df(spark, SCHEMA, [(key, version) for key in keys]), version
        )
        table.upsert(create_df(spark, SCHEMA, [("replayed", -1)]), version)
        expected |= dict.fromkeys(keys, version)
        assert collect_sorted_rows(table.read()) == sorted(expected.items())
    version_types = [
        version_dir.name.split("-")[1]
        for version_dir in sorted(Path(output_dir).iterdir())
    ]
    assert version_types == ["snapshot", "changes", "changes", "snapshot", "changes"]


def test_failed_write_preserves_previous_version(spark, output_dir):
    table = VersionedTable(spark, output_dir, SCHEMA, ("key",))
    table.replace(create_df(spark, SCHEMA, [("a", 1)]), 1)
    with pytest.raises(PySparkException):
        table.replace(
            table.read().withColumn("value", raise_error("stop").cast("int")), 2
        )
    assert (table.latest_version(), collect_sorted_rows(table.read())) == (
        1,
        [("a", 1)],
    )
    table.replace(create_df(spark, SCHEMA, [("a", 2)]), 2)
    assert collect_sorted_rows(table.read()) == [("a", 2)]


def test_reads_latest_manifest_across_shards_even_after_interrupted_write(
    spark, output_dir, monkeypatch
):
    monkeypatch.setattr(manifests, "MANIFESTS_PER_SHELF", 3)
    for version in range(7):
        # A writer interrupted before committing its manifest leaves only the shard directory.
        Path(output_dir, f"_manifests/{version // 3:07d}").mkdir(
            parents=True, exist_ok=True
        )
        assert manifests.read_latest_manifest(spark, output_dir) == (
            {"number": version - 1} if version else None
        )
        manifests.write_manifest(spark, output_dir, {"number": version})
    shard_dirs = sorted(Path(output_dir, "_manifests").iterdir())
    assert [len(list(shard_dir.glob("[0-9]*.json"))) for shard_dir in shard_dirs] == [
        3,
        3,
        1,
    ]
    assert manifests.read_latest_manifest(spark, output_dir) == {"number": 6}


def test_temp_tables_are_written_to_shared_directory(spark):
    files = stage(spark.range(3)).inputFiles()
    assert files
    assert all(
        urlsplit(file).path.startswith(urlsplit(shared_folder(spark)).path)
        for file in files
    )


def test_drop_temp_tables_drops_only_dataframes_stored_by_current_run(
    spark, output_dir
):
    stored_df, table_dir = store(spark.range(3), output_dir, "numbers")
    for untracked_df in (spark.read.parquet(table_dir), stored_df.limit(1)):
        drop_temp_tables(untracked_df)
    assert stored_df.count() == 3
    drop_temp_tables(stored_df)
    assert list(Path(output_dir).iterdir()) == []


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(mock_spark)


def test_nested_job_cleanup_preserves_result_and_caller_tables(spark, scratch_tables):
    @leaves_only_result
    def double_ids(df):
        return stage(df).selectExpr("2 * id AS id")

    @leaves_only_result
    def quadruple_ids(df):
        return double_ids(double_ids(df))

    input_df = stage(spark.range(3))
    result_df = quadruple_ids(input_df)
    assert (
        collect_sorted_rows(result_df) == [(0,), (4,), (8,)] and scratch_tables() == 2
    )
    drop_temp_tables(result_df, leaves_only_result(lambda df: df)(input_df))
    assert collect_sorted_rows(input_df) == [(0,), (1,), (2,)] and scratch_tables() == 1


def test_failed_job_cleans_up_temp_tables(spark, scratch_tables):
    @leaves_only_result
    def run_failing_job():
        stage(spark.range(3))
        raise InterruptedError

    with pytest.raises(InterruptedError):
        run_failing_job()
    assert scratch_tables() == 0
