"""Tests that micro-batch cost scales with batch size, not history. All people, calls and replies are synthetic."""

import random
import re
from collections import Counter
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import count, format_string, lit
from pyspark.sql.streaming import DataStreamWriter

from gatehouse.operators.exchanges import EXCHANGE_COLUMNS, pair_exchanges
from gatehouse.sources.tables import read_table, table_path
from gatehouse.streaming import pairing, replies, requests
from gatehouse.streaming.pairing import StreamingExchangeJoiner
from gatehouse.streaming.runner import StreamOptions, write_batch
from gatehouse.streaming.sightings import select_first_seen_rows
from tests.builders import (
    timestamp_at,
    body,
    write_input_file,
    make_nino,
    collect_sorted_rows,
)

pytestmark = pytest.mark.usefixtures("as_if_large")

ACCOUNT_COUNT = 400_000
BATCH_PERSON_IDS = range(ACCOUNT_COUNT - 15_000, ACCOUNT_COUNT + 5_000)


@pytest.fixture
def queries(monkeypatch) -> list:
    """Record the streaming queries started during the test."""
    started_queries = []
    original_start = DataStreamWriter.start

    def start_and_record(writer, **options):
        started_queries.append(original_start(writer, **options))
        return started_queries[-1]

    monkeypatch.setattr(DataStreamWriter, "start", start_and_record)
    return started_queries


def write_people_table(spark, input_dir: str, table: str, **columns) -> None:
    people_df = spark.range(ACCOUNT_COUNT).withColumns(
        {"nino": format_string("AB%06dC", "id"), **columns}
    )
    people_df.drop("id").write.parquet(table_path(input_dir, table), "overwrite")


def write_applications(input_dir: str, operation: str, person_ids: list[int]) -> None:
    body_template = body()
    rows = [
        {
            "request_id": i,
            "operation": operation,
            "body": body_template.replace(make_nino(1), make_nino(person_id)),
        }
        for i, person_id in enumerate(person_ids)
    ]
    for file_index in range(8):
        write_input_file(input_dir, "applications", rows[file_index::8])


def count_updated_state_rows(query) -> int:
    return sum(
        operator.numRowsUpdated for operator in query.lastProgress.stateOperators
    )


def count_input_rows(query, table: str) -> int:
    return sum(
        source.numInputRows
        for source in query.lastProgress.sources
        if f"{table}.parquet" in source.description
    )


def test_registration_looks_up_only_accounts_in_batch(
    spark, input_dir, output_dir, queries
):
    write_people_table(spark, input_dir, "accounts")
    requests.stream_registrations(spark, input_dir, output_dir)
    person_ids = [*BATCH_PERSON_IDS, *[BATCH_PERSON_IDS[-1]] * 5_000]
    write_applications(input_dir, "create", person_ids)
    decisions_df = requests.stream_registrations(spark, input_dir, output_dir)

    assert collect_sorted_rows(decisions_df, "request_id", "status") == [
        (i, 201 if person_id >= ACCOUNT_COUNT and i < len(BATCH_PERSON_IDS) else 409)
        for i, person_id in enumerate(person_ids)
    ]
    assert count_updated_state_rows(queries[-1]) == len(BATCH_PERSON_IDS) + len(
        person_ids
    )
    assert count_input_rows(queries[-1], "accounts") == 0
    # Applications are scanned twice: once for screening and once for their IDs only.
    assert count_input_rows(queries[-1], "applications") == 2 * len(person_ids)


def test_registration_requires_accounts_table(spark, input_dir, output_dir):
    write_input_file(input_dir, "applications", [{"request_id": 1, "body": body()}])
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        requests.stream_registrations(spark, input_dir, output_dir)


def test_email_updates_write_only_accounts_in_batch(
    spark, input_dir, output_dir, queries
):
    write_people_table(spark, input_dir, "accounts", email=lit("old@example.com"))
    requests.stream_email_updates(spark, input_dir, output_dir)
    write_applications(input_dir, "update_email", list(BATCH_PERSON_IDS))
    registry_df = requests.stream_email_updates(spark, input_dir, output_dir)

    email_counts = collect_sorted_rows(registry_df.groupBy("email").count())
    assert email_counts == [
        ("old@example.com", ACCOUNT_COUNT - 15_000),
        ("robin@example.com", 15_000),
    ]
    assert spark.read.parquet(f"{output_dir}/unmatched_updates").count() == 5_000
    assert (
        count_updated_state_rows(queries[-1])
        == count_input_rows(queries[-1], "applications")
        == len(BATCH_PERSON_IDS)
    )
    written_files = Path(output_dir, "registry/0000000001").rglob("*.parquet")
    assert sum(pq.read_metadata(file).num_rows for file in written_files) == 15_000


def test_claimant_lookup_avoids_shuffle_and_reads_new_snapshot(
    spark, input_dir, output_dir, monkeypatch
):
    plans = []

    def record_plan_and_write(answers_df, *write_args):
        plans.append(answers_df._jdf.queryExecution().executedPlan().toString())
        write_batch(answers_df, *write_args)

    monkeypatch.setattr(requests, "write_batch", record_plan_and_write)
    write_people_table(
        spark, input_dir, "claimants", earnings=lit(Decimal(650)).cast("decimal(18,2)")
    )
    write_input_file(
        input_dir,
        "claimant_checks",
        [
            {"request_id": person_id, "nino": make_nino(person_id)}
            for person_id in BATCH_PERSON_IDS
        ],
    )
    requests.stream_claimant_checks(spark, input_dir, output_dir)
    assert re.search(
        r"ShuffledHashJoin .*LeftSemi.*\n(.*(Filter|Project).*\n)*.*FileScan .*Bucketed: true",
        plans[0],
    )

    write_input_file(
        input_dir, "claimants", [{"nino": "newcomer", "earnings": Decimal(651)}]
    )
    write_input_file(
        input_dir, "claimant_checks", [{"request_id": -1, "nino": "newcomer"}]
    )
    answers_df = requests.stream_claimant_checks(spark, input_dir, output_dir)
    assert "SelectedBucketsCount: 1 out of" in plans[1]
    counts = Counter(collect_sorted_rows(answers_df, "claimant", "within_threshold"))
    assert counts == {("Y", "Y"): 15_000, ("N", None): 5_000, ("Y", "N"): 1}


def test_intake_avoids_python_workers_and_stores_only_ids(
    spark, input_dir, output_dir, queries, capsys
):
    write_input_file(
        input_dir,
        "applications",
        [{"request_id": 1, "body": body()}] * 500 + [{"request_id": 2, "body": "{"}],
    )
    assert collect_sorted_rows(
        requests.stream_intake(spark, input_dir, output_dir), "request_id"
    ) == [(1,), (2,)]
    queries[-1].explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)
    assert count_updated_state_rows(queries[-1]) == 2


def test_duplicates_are_partially_aggregated_before_shuffle(spark, capsys):
    df = spark.range(30_000, numPartitions=3).selectExpr(
        "if(id < 100, id, -1) AS request_id"
    )
    occurrence_counts_df = (
        df.union(spark.range(50))
        .groupBy("request_id")
        .agg(count("*").alias("sightings"))
    )
    first_seen_df = select_first_seen_rows(df, occurrence_counts_df, "request_id")
    first_seen_df.explain()
    assert re.search(
        r"Exchange hashpartitioning.*\n.*partial_first\(row", capsys.readouterr().out
    )
    assert collect_sorted_rows(first_seen_df) == [(-1,)] + [
        (i,) for i in range(50, 100)
    ]


def test_hot_key_replies_reduce_to_one_row_regardless_of_call_arrival_order(
    spark, input_dir, output_dir
):
    def make_hot_key_replies(
        request_id: int, first_reply_id: int, num_timestamps: int
    ) -> list[dict]:
        return [
            {
                "reply_id": first_reply_id + i,
                "request_id": request_id,
                "ts": timestamp_at(100 * (i % num_timestamps) / num_timestamps),
            }
            for i in range(20_000)
        ]

    read_pending_rows = StreamingExchangeJoiner(
        spark, output_dir, replies.EXCHANGE_LATENESS
    ).open_rows
    write_input_file(
        input_dir,
        "provider_calls",
        [{"request_id": i, "ts": timestamp_at(10)} for i in range(20_000)] * 2,
    )
    write_input_file(
        input_dir,
        "provider_replies",
        make_hot_key_replies(0, 0, 20_000) + make_hot_key_replies(-1, 100_000, 10),
    )
    replies.stream_exchanges(spark, input_dir, output_dir)
    assert Counter(collect_sorted_rows(read_pending_rows(), "request_id")) == {
        (i,): 1 for i in range(20_000)
    } | {(-1,): 10}

    write_input_file(
        input_dir, "provider_calls", [{"request_id": -1, "ts": timestamp_at(25)}]
    )
    write_input_file(
        input_dir, "provider_replies", make_hot_key_replies(1, 200_000, 20_000)
    )
    replies.stream_exchanges(spark, input_dir, output_dir)
    best_matches = collect_sorted_rows(
        read_pending_rows(), "request_id", "reply.reply_id"
    )
    assert best_matches == [(-1, 100_003), (0, 2_000), (1, 202_000)] + [
        (i, None) for i in range(2, 20_000)
    ]


def test_streaming_exchanges_match_batch_when_sources_advance_unevenly(
    spark, input_dir, output_dir, monkeypatch
):
    rng = random.Random(1)

    def make_log_row(second: int, **columns) -> dict:
        return {
            "ts": timestamp_at(second),
            "logged_at": timestamp_at(second + rng.choice([0, 60, 3540, 3600, 3601])),
            **columns,
        }

    call_times = {request_id: 60 * rng.randrange(300) for request_id in range(3000)}
    reply_delays = [
        (request_id, rng.choice([-60, -1, 0, 1, 60, 61]))
        for request_id in rng.choices(range(3000), k=5000)
    ]
    logs = {
        "provider_calls": [
            make_log_row(second, request_id=request_id)
            for request_id, second in call_times.items()
        ]
        * 2,
        "provider_replies": [
            make_log_row(
                call_times[request_id] + delay,
                request_id=request_id,
                reply_id=reply_id,
                upstream_status=reply_id % 3 or None,
            )
            for reply_id, (request_id, delay) in enumerate(reply_delays)
        ],
    }
    for (table, rows), rows_per_file in zip(logs.items(), (1501, 2500)):
        rows.sort(key=lambda row: row["logged_at"])
        for start in range(0, len(rows), rows_per_file):
            write_input_file(input_dir, table, rows[start : start + rows_per_file])

    def fail_on_third_batch(spark, table, progress):
        assert progress["batch"] != 2, "stopped"
        original_write_manifest(spark, table, progress)

    original_write_manifest = pairing.write_manifest
    options = StreamOptions(files_per_batch=1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(pairing, "write_manifest", fail_on_third_batch)
        replies.stream_exchanges(spark, input_dir, output_dir, options=options)
    streamed_df = replies.stream_exchanges(
        spark, input_dir, output_dir, options=options, close=True
    )

    on_time_dfs = (
        read_table(spark, input_dir, table).where("logged_at <= ts + INTERVAL 1 HOUR")
        for table in logs
    )
    assert collect_sorted_rows(streamed_df) == collect_sorted_rows(
        pair_exchanges(*on_time_dfs), *EXCHANGE_COLUMNS
    )
    assert set(
        collect_sorted_rows(spark.read.parquet(f"{output_dir}/too_late"), "reason")
    ) == {("logged_late",)}
