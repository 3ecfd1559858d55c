"""Tests for streaming jobs on synthetic input files. Each job invocation restarts from its checkpoint."""

from decimal import Decimal
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from gatehouse.session import session_settings
from gatehouse.streaming import replies, requests
from gatehouse.streaming.pairing import StreamingExchangeJoiner
from gatehouse.streaming.runner import (
    StreamOptions,
    for_each_batch,
    deduplicate_within_partitions,
)
from tests.builders import (
    MISSING,
    timestamp_at,
    body,
    write_input_file,
    make_nino,
    collect_sorted_rows,
)


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def crash_before_commit(spark, input_dir, output_dir, monkeypatch):
    """Return a runner that fails a job's next batch after its writes but before commit, so a restart replays it."""

    def build_failing_writer(stream_df, process_batch):
        def process_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise InterruptedError

        return for_each_batch(stream_df, process_then_fail)

    def run(module, job):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="InterruptedError"
        ):
            # NOTE: The patch target must match the name under which the module imports for_each_batch.
            patch.setattr(module, "for_each_batch", build_failing_writer)
            job(spark, input_dir, output_dir)

    return run


def make_create_request(request_id: int, person_id: int, **columns) -> dict:
    return {
        "request_id": request_id,
        "body": body({"/nino": make_nino(person_id)}),
        **columns,
    }


def make_email_update_request(
    request_id: int, person_id: int, email, seconds: int
) -> dict:
    payload = body({"/nino": make_nino(person_id), "/contactDetails/email": email})
    return {
        "request_id": request_id,
        "ts": timestamp_at(seconds),
        "operation": "update_email",
        "body": payload,
    }


def test_deduplicates_within_partitions_before_shuffle(spark):
    df = spark.range(30_000, numPartitions=3).selectExpr(
        "if(id < 100, id, -1) AS request_id"
    )
    deduplicated_rows = collect_sorted_rows(
        deduplicate_within_partitions(df, "request_id")
    )
    assert deduplicated_rows == [(-1,)] * 3 + [(i,) for i in range(100)]


@pytest.mark.parametrize("remember_days", [None, 7])
def test_intake_routes_each_request_once(
    spark, input_dir, output_dir, crash_before_commit, remember_days
):
    job = partial(
        requests.stream_intake, options=StreamOptions(remember_days=remember_days)
    )
    write_input_file(
        input_dir,
        "applications",
        [make_create_request(1, 1), make_create_request(9, 1, operation="other")],
    )
    job(spark, input_dir, output_dir)
    write_input_file(
        input_dir,
        "applications",
        [
            make_create_request(1, 1),
            {"request_id": 2, "ts": timestamp_at(days=-400), "body": "{"},
        ],
    )
    crash_before_commit(requests, job)
    routed_df = job(spark, input_dir, output_dir)
    assert collect_sorted_rows(routed_df, "request_id", "destination") == [
        (1, "outbox"),
        (2, "quarantine"),
    ]
    [(raw_body, failure)] = collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/requests").filter("request_id = 2"),
        "raw_body",
        "failure",
    )
    assert raw_body == "{"
    assert "JSON body required" in failure


def test_registrations_persist_across_restarts_and_replays(
    spark, input_dir, output_dir, crash_before_commit
):
    write_input_file(input_dir, "accounts", [{"nino": make_nino(9)}])
    write_input_file(
        input_dir,
        "applications",
        [
            make_create_request(5, 1),
            make_create_request(6, 1),
            make_create_request(7, 9),
        ],
    )
    requests.stream_registrations(spark, input_dir, output_dir)
    write_input_file(
        input_dir,
        "applications",
        [
            make_create_request(5, 1),
            make_create_request(1, 1, ts=timestamp_at(-99), logged_at=timestamp_at(9)),
            make_create_request(8, 2, ts=timestamp_at(9)),
        ],
    )
    crash_before_commit(requests, requests.stream_registrations)
    decisions_df = requests.stream_registrations(spark, input_dir, output_dir)
    assert collect_sorted_rows(decisions_df, "request_id", "status") == [
        (1, 409),
        (5, 201),
        (6, 409),
        (7, 409),
        (8, 201),
    ]


def test_late_update_does_not_overwrite_newer_update(
    spark, input_dir, output_dir, crash_before_commit
):
    write_input_file(
        input_dir,
        "accounts",
        [
            {"nino": make_nino(person_id), "email": "old@example.com"}
            for person_id in (1, 2, 3)
        ],
    )
    unmatched_update = make_email_update_request(2, 7, "stray@example.com", 0)
    write_input_file(
        input_dir,
        "applications",
        [make_email_update_request(1, 1, MISSING, 10), unmatched_update],
    )
    requests.stream_email_updates(spark, input_dir, output_dir)
    write_input_file(
        input_dir,
        "applications",
        [
            make_email_update_request(3, 1, "late@example.com", 5),
            make_email_update_request(4, 2, "new@example.com", 5),
            unmatched_update,
        ],
    )
    crash_before_commit(requests, requests.stream_email_updates)
    assert collect_sorted_rows(
        requests.stream_email_updates(spark, input_dir, output_dir)
    ) == [
        (make_nino(1), None, timestamp_at(10), 1),
        (make_nino(2), "new@example.com", timestamp_at(5), 4),
        (make_nino(3), "old@example.com", None, None),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/unmatched_updates"), "request_id"
    ) == [(2,)]


def test_claimant_checks_are_deduplicated_across_single_file_batches(
    spark, input_dir, output_dir
):
    write_input_file(input_dir, "claimants", [{"nino": "a", "earnings": Decimal(650)}])
    for rows in (
        [{"request_id": 1}],
        [{"request_id": 1}, {"request_id": 2, "transaction_id": "?"}],
    ):
        write_input_file(
            input_dir, "claimant_checks", [{"nino": "a", **row} for row in rows]
        )
    answers_df = requests.stream_claimant_checks(
        spark, input_dir, output_dir, options=StreamOptions(files_per_batch=1)
    )
    assert collect_sorted_rows(answers_df) == [(1, 200, "Y", "Y"), (2, 400, None, None)]
    assert Path(output_dir, "checkpoints/claimant_checks/commits/1").exists()


def test_exchanges_wait_for_late_replies_then_evict_state(spark, input_dir, output_dir):
    def make_reply(reply_id, request_id, ts, **columns):
        return {
            "reply_id": reply_id,
            "request_id": request_id,
            "ts": ts,
            "upstream_status": 200,
            **columns,
        }

    write_input_file(
        input_dir,
        "provider_calls",
        [
            {"request_id": 1},
            {"request_id": 2},
            {"request_id": 8, "ts": timestamp_at(hours=1)},
        ],
    )
    write_input_file(
        input_dir,
        "provider_replies",
        [
            make_reply(11, 1, timestamp_at(30)),
            make_reply(31, 3, timestamp_at(60)),
            make_reply(81, 8, timestamp_at(hours=1)),
        ],
    )
    assert replies.stream_exchanges(spark, input_dir, output_dir).isEmpty()

    late_calls = [
        {"request_id": 3, "logged_at": timestamp_at(hours=1)},
        {"request_id": 4, "logged_at": timestamp_at(1, hours=1)},
    ]
    write_input_file(
        input_dir,
        "provider_calls",
        [
            {"request_id": 1},
            *late_calls,
            {"request_id": 9, "ts": timestamp_at(hours=5)},
        ],
    )
    write_input_file(
        input_dir,
        "provider_replies",
        [
            make_reply(12, 1, timestamp_at(), logged_at=timestamp_at(hours=1)),
            make_reply(99, 77, timestamp_at(hours=5)),
        ],
    )
    finalized_rows = [
        (1, "replied", 12),
        (2, "timeout", None),
        (3, "replied", 31),
        (8, "replied", 81),
    ]
    assert (
        collect_sorted_rows(
            replies.stream_exchanges(spark, input_dir, output_dir),
            "request_id",
            "state",
            "reply_id",
        )
        == finalized_rows
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/too_late"), "request_id"
    ) == [(4,)]
    read_pending_rows = StreamingExchangeJoiner(
        spark, output_dir, replies.EXCHANGE_LATENESS
    ).open_rows
    assert collect_sorted_rows(read_pending_rows(), "request_id", "reply.reply_id") == [
        (9, None),
        (77, 99),
    ]

    closed_df = replies.stream_exchanges(spark, input_dir, output_dir, close=True)
    assert collect_sorted_rows(closed_df, "request_id", "state", "reply_id") == [
        *finalized_rows,
        (9, "timeout", None),
    ]
    assert read_pending_rows().isEmpty()

    write_input_file(
        input_dir, "provider_calls", [{"request_id": 9, "ts": timestamp_at(hours=5)}]
    )
    assert (
        replies.stream_exchanges(spark, input_dir, output_dir, close=True).count() == 5
    )
    too_late_rows = collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/too_late"), "request_id", "reason"
    )
    assert too_late_rows == [(4, "logged_late"), (9, "out_of_order")]


@pytest.mark.parametrize("remember_days", [None, 7])
def test_very_late_reply_updates_its_window(
    spark, input_dir, output_dir, crash_before_commit, remember_days
):
    job = partial(
        replies.stream_metrics, options=StreamOptions(remember_days=remember_days)
    )
    first_reply = {"reply_id": 1, "upstream_status": 201, "elapsed_ns": 10}
    write_input_file(
        input_dir,
        "provider_replies",
        [first_reply, {"reply_id": 2, "ts": timestamp_at(days=90), "elapsed_ns": -1}],
    )
    job(spark, input_dir, output_dir)
    write_input_file(
        input_dir,
        "provider_replies",
        [
            first_reply,
            {"reply_id": 3, "ts": timestamp_at(299.999999), "elapsed_ns": 30},
        ],
    )
    crash_before_commit(replies, job)
    assert collect_sorted_rows(job(spark, input_dir, output_dir)) == [
        (timestamp_at(), "create", 2, 1, 20.0, 30),
        (timestamp_at(days=90), "create", 1, 1, None, None),
    ]


def test_metrics_support_sliding_windows(spark, input_dir, output_dir):
    write_input_file(input_dir, "provider_replies", [{"reply_id": 1}])
    windows_df = replies.stream_metrics(
        spark, input_dir, output_dir, window_minutes=10, slide_minutes=5
    )
    assert collect_sorted_rows(windows_df, "window_start") == [
        (timestamp_at(minutes=-5),),
        (timestamp_at(),),
    ]


def test_future_dated_reply_does_not_close_windows_early(spark, input_dir, output_dir):
    future_dated_reply = {
        "reply_id": 9,
        "ts": timestamp_at(days=30),
        "logged_at": timestamp_at(minutes=10),
        "upstream_status": 201,
    }
    write_input_file(
        input_dir, "provider_replies", [{"reply_id": 1}, future_dated_reply]
    )
    assert replies.stream_error_alarms(spark, input_dir, output_dir).isEmpty()
    delay_by_reply_id = {1: 0, 2: 600, 3: 601}
    write_input_file(
        input_dir,
        "provider_replies",
        [
            {"reply_id": reply_id, "logged_at": timestamp_at(delay)}
            for reply_id, delay in delay_by_reply_id.items()
        ],
    )
    replies.stream_error_alarms(
        spark,
        input_dir,
        output_dir,
        options=StreamOptions(files_per_batch=1),
        close=True,
    )
    alarms_df = replies.stream_error_alarms(spark, input_dir, output_dir, close=True)
    assert collect_sorted_rows(alarms_df) == [
        (timestamp_at(minutes=start), "account", 2, 2, 1.0)
        for start in (-45, -30, -15, 0)
    ]


def test_polling_job_rejects_close_option(spark, input_dir, output_dir):
    with pytest.raises(ValueError, match="polling"):
        replies.stream_error_alarms(
            spark,
            input_dir,
            output_dir,
            options=StreamOptions(poll_seconds=1),
            close=True,
        )


def test_late_alert_merges_two_incidents(
    spark, input_dir, output_dir, crash_before_commit
):
    write_input_file(
        input_dir,
        "provider_replies",
        [{"reply_id": 1}, {"reply_id": 2, "ts": timestamp_at(minutes=30)}],
    )
    assert replies.stream_alert_incidents(spark, input_dir, output_dir).count() == 2
    write_input_file(
        input_dir,
        "provider_replies",
        [{"reply_id": 1}, {"reply_id": 3, "ts": timestamp_at(minutes=15)}],
    )
    crash_before_commit(replies, replies.stream_alert_incidents)
    incidents_df = replies.stream_alert_incidents(spark, input_dir, output_dir)
    assert collect_sorted_rows(incidents_df) == [
        ("create_call", timestamp_at(), timestamp_at(minutes=30), 3)
    ]
