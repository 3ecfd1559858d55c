"""Tests that the backlog avoids rewriting pending rows every batch and keeps pairing exact. All rows are synthetic."""

import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit

from gatehouse.operators.exchanges import EXCHANGE_COLUMNS, pair_exchanges
from gatehouse.sources.backlog import DONE, DUE, Backlog, BacklogPart
from gatehouse.sources.manifests import read_latest_manifest
from gatehouse.sources.tables import read_table
from gatehouse.streaming import pairing
from gatehouse.streaming.replies import stream_exchanges
from gatehouse.streaming.runner import StreamOptions
from tests.builders import timestamp_at, write_input_file, collect_sorted_rows


def part_sizes(spark, output_dir: str) -> list[int]:
    return [
        BacklogPart(*part).rows
        for part in read_latest_manifest(spark, f"{output_dir}/open")["parts"]
    ]


def test_emits_each_row_exactly_once_when_due(spark, output_dir):
    backlog, parts, rewritten_count = Backlog(spark, output_dir, "id bigint"), [], 0
    batches = [
        range(1000),
        *(range(start, start + 10) for start in range(1000, 1080, 10)),
    ]
    for batch_id, new_ids in enumerate(batches):
        horizon = 10 * batch_id
        dequeued_df, remaining_parts = backlog.take(parts, len(new_ids), horizon)
        batch_df = dequeued_df.union(
            spark.range(new_ids.start, new_ids.stop, numPartitions=1)
        )
        done_df, folder = backlog.write(
            batch_df.withColumns({DUE: col("id"), DONE: col("id") < horizon}), parts
        )
        assert folder not in [part.folder for part in parts]
        assert collect_sorted_rows(done_df) == [
            (value,) for value in range(max(horizon - 10, 0), horizon)
        ]
        parts = remaining_parts + backlog.parts_in(folder)
        rewritten_count += parts[-1].rows - len(new_ids)

    assert collect_sorted_rows(backlog.read(parts)) == [
        (value,) for value in range(80, 1080)
    ]
    assert parts[0] == BacklogPart(folder=0, rows=1000, first=80, last=999)
    assert rewritten_count <= 3 * 80
    assert len(list(Path(output_dir).iterdir())) <= 4


def test_reads_only_due_rows_from_large_part(spark, output_dir):
    backlog = Backlog(spark, output_dir, "id bigint")
    _, folder = backlog.write(
        spark.range(100, 200).withColumns({DUE: col("id"), DONE: lit(False)}), []
    )
    parts = backlog.parts_in(folder)

    early_df, remaining_parts = backlog.take(parts, 1, horizon=100)
    assert (early_df.inputFiles(), remaining_parts) == ([], parts)
    due_df, remaining_parts = backlog.take(parts, 1, horizon=199)
    assert "LessThan(due,199)" in due_df._jdf.queryExecution().executedPlan().toString()
    assert collect_sorted_rows(backlog.read(remaining_parts)) == [(199,)]
    assert backlog.take(remaining_parts, 1, horizon=200)[1] == []


def test_small_batch_deduplicates_replies_without_rewriting_pending_calls(
    spark, input_dir, output_dir, scratch_tables
):
    write_input_file(
        input_dir,
        "provider_calls",
        [
            {"request_id": request_id, "ts": timestamp_at(10)}
            for request_id in range(100_000)
        ],
    )
    write_input_file(
        input_dir,
        "provider_replies",
        [{"reply_id": -1, "request_id": 0, "ts": timestamp_at(50)}],
    )
    stream_exchanges(spark, input_dir, output_dir)
    original_files = set(Path(output_dir, "open/0").rglob("*.parquet"))

    hot_key_replies = [
        {"reply_id": reply_id, "request_id": 0, "ts": timestamp_at(reply_id / 200)}
        for reply_id in range(20_000)
    ]
    write_input_file(
        input_dir,
        "provider_replies",
        [*hot_key_replies, {"reply_id": -2, "request_id": 1, "ts": timestamp_at(70)}],
    )
    stream_exchanges(spark, input_dir, output_dir)
    assert part_sizes(spark, output_dir) == [100_000, 2]
    assert set(Path(output_dir, "open/0").rglob("*.parquet")) == original_files
    assert scratch_tables() == 0

    closed_df = stream_exchanges(spark, input_dir, output_dir, close=True)
    assert collect_sorted_rows(
        closed_df.filter("state != 'timeout'"), "request_id", "reply_id"
    ) == [(0, 2_000), (1, -2)]
    assert closed_df.count() == 100_000


@pytest.mark.usefixtures("as_if_large")
def test_pairing_across_backlog_parts_matches_batch_result(
    spark, input_dir, output_dir, monkeypatch
):
    rng = random.Random(2)

    def make_log_row(event_second: int, **columns) -> dict:
        delay = rng.choices([0, 600, 3540, 3600], [30, 1, 1, 1])[0]
        return {
            "ts": timestamp_at(event_second),
            "logged_at": timestamp_at(event_second + delay),
            **columns,
        }

    # Traffic decays over time so that later batches are small relative to the backlog.
    call_times = {
        request_id: 60 * int(rng.expovariate(1 / 20)) for request_id in range(6000)
    }
    latencies = [
        (request_id, rng.choice([-1, 0, 1, 60, 61]))
        for request_id in rng.choices(range(6000), k=9000)
    ]
    logs = {
        "provider_calls": [
            make_log_row(event_second, request_id=request_id)
            for request_id, event_second in call_times.items()
        ],
        "provider_replies": [
            make_log_row(
                call_times[request_id] + latency,
                request_id=request_id,
                reply_id=reply_id,
                upstream_status=reply_id % 3 or None,
            )
            for reply_id, (request_id, latency) in enumerate(latencies)
        ],
    }
    batch_boundaries = [
        timestamp_at(minutes=minute)
        for minute in (-1, 40, 50, 61, 62, 99, 100, 101, 10_000)
    ]
    for table, rows in logs.items():
        for start, end in zip(batch_boundaries, batch_boundaries[1:]):
            write_input_file(
                input_dir,
                table,
                [row for row in rows if start <= row["logged_at"] <= end],
            )

    original_write_manifest = pairing.write_manifest
    options = StreamOptions(files_per_batch=1)
    part_counts = []

    def fail_on_fifth_batch(spark, table, progress):
        assert progress["batch"] != 4, "stopped"
        part_counts.append(len(progress["parts"]))
        original_write_manifest(spark, table, progress)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(pairing, "write_manifest", fail_on_fifth_batch)
        stream_exchanges(spark, input_dir, output_dir, options=options)
    streamed_df = stream_exchanges(
        spark, input_dir, output_dir, options=options, close=True
    )

    assert max(part_counts) >= 3
    expected_df = pair_exchanges(
        *(read_table(spark, input_dir, table) for table in logs)
    )
    assert collect_sorted_rows(streamed_df) == collect_sorted_rows(
        expected_df, *EXCHANGE_COLUMNS
    )
