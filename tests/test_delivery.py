"""Tests for outbox delivery using fake transports. Hosts, credentials and replies are synthetic."""

import json
import math
import os
import re
import time
import weakref
from concurrent.futures import ThreadPoolExecutor
from http.client import HTTPException
from pathlib import Path
from threading import Barrier
from types import SimpleNamespace
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyarrow.fs import LocalFileSystem
from pyspark.errors import PySparkException

from gatehouse.operators import delivery, journal
from gatehouse.operators.delivery import _send_lane
from gatehouse.operators.journal import LaneJournal
from gatehouse.plans.delivery import deliver_outbox, trace_forwarded_calls
from gatehouse.plans.gateway import create_accounts, dispatch_requests
from gatehouse.plans.intake import replay_quarantine
from gatehouse.sources.tables import read_table
from gatehouse.sources.transport import ProviderRequest, HttpTransport
from tests.builders import (
    SAMPLE_UUID,
    timestamp_at,
    body,
    write_input_file,
    make_nino,
    collect_sorted_rows,
)


class RecordingConnection:
    def __init__(self):
        self.requests, self.closed = [], False

    def request(self, *request):
        if "drop" in request[1]:
            raise ConnectionResetError("reset")
        self.requests.append(request)

    def getresponse(self):
        return SimpleNamespace(status=201, read=lambda: "é".encode())

    def close(self):
        self.closed = True


@pytest.fixture
def connections(monkeypatch):
    opened = []
    monkeypatch.setattr(
        HttpTransport,
        "connect",
        lambda *_: opened.append(RecordingConnection()) or opened[-1],
    )
    return opened


def test_http_transport_encodes_requests_sets_idempotency_key_and_reuses_connection(
    connections, monkeypatch
):
    monkeypatch.setenv("PROVIDER_LOGIN", "Basic made-up")
    transport = HttpTransport(
        {"account": "https://provider.example/api/"}, {"account": "PROVIDER_LOGIN"}
    )
    assert transport.send(
        ProviderRequest(7, "account", "POST", "/account", [], '"ü"')
    ) == (201, "é")
    transport.send(
        ProviderRequest(
            8, "account", "GET", "/a b?", [("nino", "x&y"), ("nino", "")], None
        )
    )
    transport.close()
    [connection] = connections
    auth_header = {"Authorization": "Basic made-up"}
    assert connection.closed
    assert connection.requests == [
        (
            "POST",
            "/api/account",
            '"ü"'.encode(),
            {"Idempotency-Key": "7", "Content-Type": "application/json", **auth_header},
        ),
        (
            "GET",
            "/api/a%20b%3F?nino=x%26y&nino=",
            None,
            {"Idempotency-Key": "8", **auth_header},
        ),
    ]


def test_http_transport_reconnects_after_reset_and_rejects_path_traversal(connections):
    transport = HttpTransport({"account": "https://provider.example/api"})
    with pytest.raises(ConnectionResetError):
        transport.send(ProviderRequest(1, "account", "GET", "/drop", [], None))
    with pytest.raises(HTTPException):
        transport.send(ProviderRequest(2, "account", "GET", "/../admin", [], None))
    transport.send(ProviderRequest(3, "account", "GET", "/account", [], None))
    assert [
        (connection.closed, len(connection.requests)) for connection in connections
    ] == [(True, 0), (False, 1)]


@pytest.fixture
def provider(tmp_path):
    """Return a fake provider class. ``provider.calls()`` lists the request IDs received by all instances, in order."""
    log_path = tmp_path / "calls.txt"
    log_path.touch()

    class FakeProvider:
        def __init__(self, failures=None):
            self.failures = failures or {}

        def send(self, call):
            with log_path.open("a") as log_file:
                log_file.write(f"{call.request_id}\n")
            if (failure := self.failures.get(call.request_id)) == "crash":
                os._exit(1)
            if failure:
                raise failure
            if call.method == "POST":
                return 201, json.dumps(
                    {"accountNumber": json.loads(call.body)["nino"][2:8]}
                )
            return 200, f"{call.provider} {call.method} {call.path} {call.query}"

        def close(self):
            pass

        @staticmethod
        def calls():
            return list(map(int, log_path.read_text().split()))

    return FakeProvider


def submit(input_dir, submissions, refused=()):
    """Write (request ID, offset in seconds, operation, body) submissions, with access log rows unless ``refused``."""
    rows = [
        {"request_id": i, "ts": timestamp_at(s), "operation": op, "body": payload}
        for i, s, op, payload in submissions
    ]
    write_input_file(input_dir, "applications", rows)
    write_input_file(
        input_dir,
        "access_log",
        [{"request_id": row[0]} for row in submissions if row[0] not in refused],
    )
    for table in ("account_queries", "claimant_checks"):
        write_input_file(input_dir, table, [])


def test_replies_and_failures_are_recorded_and_readable_by_endpoints(
    spark, input_dir, output_dir, provider
):
    create_requests = [(request_id, 0, "create", body()) for request_id in (1, 2, 6, 7)]
    submit(
        input_dir,
        [*create_requests, (3, 0, "update_email", body()), (8, 0, "create", "{")],
        refused=[7],
    )
    write_input_file(
        input_dir,
        "account_queries",
        [{"request_id": i, "params": {"nino": ["a", "b"]}} for i in (4, 4, 9)],
    )
    write_input_file(input_dir, "claimant_checks", [{"request_id": 5, "nino": " a"}])
    write_input_file(input_dir, "access_log", [{"request_id": 4}, {"request_id": 5}])

    ledger_df = deliver_outbox(
        spark,
        input_dir,
        output_dir,
        transport=provider({2: TimeoutError(), 6: ValueError("odd")}),
    )
    check_params = [
        ("systemId", "607"),
        ("thresholdAmount", "650.0"),
        ("transactionId", SAMPLE_UUID),
    ]
    assert collect_sorted_rows(
        ledger_df,
        "request_id",
        "nino",
        "turn",
        "state",
        "response_body",
        "transport_error",
    ) == [
        (1, make_nino(1), 1, "replied", '{"accountNumber": "000001"}', None),
        (2, make_nino(1), 2, "timeout", None, None),
        (3, make_nino(1), 3, "replied", "account PUT /account []", None),
        (
            4,
            "a",
            None,
            "replied",
            "account GET /account [('nino', 'a'), ('nino', 'b')]",
            None,
        ),
        (5, " a", None, "replied", f"claimant GET /claimants/ a {check_params}", None),
        (6, make_nino(1), 4, "transport_error", None, "ValueError: odd"),
    ]
    Path(input_dir, "provider_replies.parquet").symlink_to(
        f"{output_dir}/provider_replies.parquet"
    )
    responses_df = create_accounts(spark, input_dir)
    assert collect_sorted_rows(
        responses_df, "request_id", "outcome", "account_number", "error_detail"
    )[:3] == [
        (1, "created", "000001", None),
        (2, "transport_error", None, None),
        (6, "transport_error", None, "ValueError: odd"),
    ]


def test_resume_preserves_per_person_order_without_duplicate_sends(
    spark, input_dir, output_dir, provider
):
    updates = [
        (i, -(i // 20), "update_email", body({"/nino": make_nino(i % 10)}))
        for i in range(60)
    ]
    submit(input_dir, updates)
    first_run_rows = collect_sorted_rows(
        deliver_outbox(
            spark,
            input_dir,
            output_dir,
            transport=provider(),
            connections=2,
            claim_size=4,
            max_claims=2,
        )
    )
    assert len(first_run_rows) == len(provider.calls()) == 16
    submit(input_dir, [(60, -99, "update_email", body({"/nino": make_nino(0)}))])
    ledger_df = deliver_outbox(
        spark, input_dir, output_dir, transport=provider(), connections=5, claim_size=7
    )

    assert set(first_run_rows) < set(collect_sorted_rows(ledger_df)) and set(
        collect_sorted_rows(ledger_df, "sends", "state")
    ) == {(1, "replied")}
    sequence_numbers = dict(collect_sorted_rows(ledger_df, "request_id", "turn"))
    for person in range(10):
        sent_ids = [
            request_id for request_id in provider.calls() if request_id % 10 == person
        ]
        assert sent_ids == [person + offset for offset in (40, 50, 20, 30, 0, 10)] + [
            60
        ] * (person == 0)
        assert [sequence_numbers[request_id] for request_id in sent_ids] == list(
            range(1, len(sent_ids) + 1)
        )


@pytest.mark.parametrize(
    ("failure", "doubtful"), [("crash", [8, 9, 10, 11]), (SystemExit(1), [10, 11])]
)
def test_crash_leaves_calls_in_doubt_without_resending(
    spark, input_dir, output_dir, provider, failure, doubtful
):
    submit(
        input_dir, [(i, i, "create", body({"/nino": make_nino(i)})) for i in range(20)]
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        deliver_outbox(
            spark,
            input_dir,
            output_dir,
            transport=provider({10: failure}),
            connections=1,
            claim_size=4,
        )
    ledger_df = deliver_outbox(spark, input_dir, output_dir, transport=provider())
    assert provider.calls() == [
        request_id for request_id in range(20) if request_id != 11
    ]
    expected_states = [
        (request_id, "in_doubt" if request_id in doubtful else "replied")
        for request_id in range(20)
    ]
    assert collect_sorted_rows(ledger_df, "request_id", "state") == expected_states


def send_lane(
    journal_dir: Path,
    num_calls: int,
    sent_ids: list,
    filesystem=LocalFileSystem(),
    max_claims=None,
) -> bool:
    """Run one delivery attempt for a lane, with two calls per claim, appending each sent request ID to ``sent_ids``."""
    calls = (
        {"operation": "query", "request_id": i, "correlation_id": None}
        for i in range(num_calls)
    )
    lane_journal = LaneJournal(filesystem, str(journal_dir))
    return _send_lane(
        calls,
        lane_journal,
        lambda call: sent_ids.append(call["request_id"]) or {"state": "replied"},
        2,
        max_claims,
    )


def read_journal_entries(journal_dir: Path) -> set[tuple]:
    return {
        (entry["request_id"], entry["state"])
        for entry in pq.read_table(journal_dir).to_pylist()
    }


def test_stale_attempt_does_not_send_already_claimed_call(tmp_path):
    stale_journal = LaneJournal(LocalFileSystem(), str(tmp_path))
    sent_ids = []
    assert send_lane(tmp_path, 1, sent_ids)
    call = {"operation": "query", "request_id": 0, "correlation_id": None}
    with pytest.raises(RuntimeError, match="Another attempt"):
        _send_lane(iter([call]), stale_journal, sent_ids.append, 2, None)
    assert sent_ids == [0]


def test_concurrent_attempts_do_not_send_duplicates(tmp_path, monkeypatch):
    monkeypatch.setattr(journal, "CLAIMS_PER_SEGMENT", 2)
    for lane in range(40):
        journal_dir, sent_ids, barrier = (
            tmp_path / str(lane),
            [],
            Barrier(3, timeout=30),
        )

        def run_attempt(delay: float) -> bool:
            barrier.wait()
            time.sleep(delay)
            return send_lane(journal_dir, 30, sent_ids)

        with ThreadPoolExecutor(3) as pool:
            futures = [pool.submit(run_attempt, lane % 10 * i / 1000) for i in range(3)]
        assert {type(future.exception()) for future in futures} - {RuntimeError} == {
            type(None)
        }
        entries = read_journal_entries(journal_dir)
        assert sorted(sent_ids) == sorted(
            request_id for request_id, state in entries if state == "replied"
        )
        assert {request_id for request_id, _ in entries} == set(range(30))


@pytest.mark.parametrize("claims", [1, 1000])
def test_resume_makes_constant_number_of_filesystem_calls(tmp_path, claims):
    sent_ids = []
    assert not send_lane(tmp_path, 2 * claims + 1, sent_ids, max_claims=claims)
    assert len(list(tmp_path.glob("*.parquet"))) == math.ceil(
        claims / journal.CLAIMS_PER_SEGMENT
    )
    filesystem_spy = Mock(wraps=LocalFileSystem())
    assert not send_lane(
        tmp_path, 2 * claims + 1, sent_ids, filesystem_spy, max_claims=0
    )
    assert len(filesystem_spy.method_calls) == 4
    assert send_lane(tmp_path, 2 * claims + 1, sent_ids)
    assert [(request_id, "replied") for request_id in sent_ids] == sorted(
        read_journal_entries(tmp_path)
    )


def test_resume_rejects_journal_without_markers(spark, input_dir, output_dir):
    Path(output_dir, "journal/claims").mkdir(parents=True)
    with pytest.raises(ValueError, match="repeat its calls"):
        deliver_outbox(spark, input_dir, output_dir)


def test_each_call_forwards_only_its_correlation_header(
    spark, input_dir, output_dir, tmp_path
):
    class EchoingProvider:
        def send(self, call):
            if call.request_id == 2:
                raise TimeoutError
            return 200, json.dumps(dict(call.headers))

        def close(self):
            pass

    def make_access_log_row(
        request_id: int, method: str, path: str, *headers: tuple
    ) -> dict:
        request_headers = [
            {"name": name, "value": value}
            for name, value in [("Authorization", "Bearer made-up"), *headers]
        ]
        return {
            "request_id": request_id,
            "method": method,
            "path": path,
            "headers": request_headers,
        }

    access_log_rows = [
        make_access_log_row(
            1, "POST", "/create-account", ("X-Visit", " Ab "), ("X-Visit", "second")
        ),
        make_access_log_row(2, "PUT", "/update-email", ("X-Visit", " Ab ")),
        make_access_log_row(
            3,
            "GET",
            "/account-services/account",
            ("x-visit", "other case"),
            ("X-Correlation-ID", "other name"),
        ),
        make_access_log_row(4, "GET", "/claimant-check", ("X-Visit", "")),
    ]
    write_input_file(input_dir, "access_log", access_log_rows * 2)
    write_input_file(input_dir, "applications", [{"request_id": 1, "body": body()}])
    write_input_file(
        input_dir,
        "applications",
        [{"request_id": 2, "operation": "update_email", "body": body()}],
    )
    write_input_file(
        input_dir,
        "account_queries",
        [{"request_id": 3, "params": {"X-Visit": ["parameter"]}}],
    )
    write_input_file(input_dir, "claimant_checks", [{"request_id": 4, "nino": "a"}])
    write_input_file(input_dir, "provider_replies", [])
    options = {
        "dispatch_dir": str(tmp_path / "dispatch"),
        "correlation_header": "X-Visit",
    }
    dispatch_requests(
        spark, input_dir, options["dispatch_dir"], correlation_header="X-Visit"
    )

    traced_df = trace_forwarded_calls(
        spark,
        str(tmp_path / "no logs"),
        output_dir,
        transport=EchoingProvider(),
        **options,
    )
    assert collect_sorted_rows(traced_df, "request_id", "correlation_id", "state") == [
        (1, " Ab ", "replied"),
        (2, " Ab ", "timeout"),
        (3, None, "replied"),
        (4, "", "replied"),
    ]
    echoed_headers = collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/provider_replies.parquet"),
        "request_id",
        "response_body",
    )
    assert echoed_headers == [
        (1, '{"X-Visit": " Ab "}'),
        (2, None),
        (3, "{}"),
        (4, '{"X-Visit": ""}'),
    ]
    with pytest.raises(ValueError, match="never passed on"):
        trace_forwarded_calls(spark, input_dir, correlation_header="authorization")


def test_http_transport_sends_headers_verbatim(connections):
    call = ProviderRequest(
        1, "account", "GET", "/account", [], None, (("X-Correlation-ID", " ü "),)
    )
    HttpTransport({"account": "https://provider.example"}).send(call)
    assert connections[0].requests[0][-1] == {
        "X-Correlation-ID": " ü ".encode(),
        "Idempotency-Key": "1",
    }


def test_delivers_persisted_outboxes_and_rows_released_from_quarantine(
    spark, input_dir, output_dir, tmp_path, provider
):
    long_name_body = body({"/nino": make_nino(2), "/forename": "x" * 27})
    submit(
        input_dir,
        [
            (1, 0, "create", body()),
            (2, 0, "create", long_name_body),
            (3, 0, "create", long_name_body),
        ],
        refused=[3],
    )
    write_input_file(input_dir, "provider_replies", [])
    dirs = {
        "dispatch_dir": str(tmp_path / "dispatch"),
        "replay_dir": str(tmp_path / "replay"),
    }
    dispatch_requests(spark, input_dir, dirs["dispatch_dir"])
    replay_quarantine(spark, input_dir, dirs["replay_dir"])
    submit(input_dir, [(4, 0, "create", body())])
    deliver_outbox(spark, input_dir, output_dir, transport=provider(), **dirs)
    assert sorted(provider.calls()) == [1, 2]


def test_journal_converts_each_reply_once_and_releases_its_reference(tmp_path):
    class WeakReferenceableStr(str):
        pass

    lane_journal = LaneJournal(LocalFileSystem(), str(tmp_path))
    live_bodies = weakref.WeakSet()
    for request_id in range(5):
        [entry] = lane_journal.claim([{"operation": "query", "request_id": request_id}])
        entry.update(state="replied", response_body=WeakReferenceableStr(request_id))
        live_bodies.add(entry["response_body"])
    assert set(live_bodies) == {"4"}
    lane_journal.compact()
    assert pq.read_table(tmp_path)["response_body"].to_pylist() == list("01234")


def test_arrow_conversion_preserves_nulls_and_integer_precision():
    calls = [
        {
            "id": 2**63 - 1,
            "body": "ü\0",
            "query": [{"name": "a", "value": None}],
            "reply": {"status": None},
        },
        {"id": None, "body": None, "query": None, "reply": None},
        {"id": 0, "body": "", "query": [], "reply": {"status": 200}},
        {
            "id": -(2**53) - 1,
            "body": "{}",
            "query": [None, {"name": "b", "value": ""}],
            "reply": {"status": 0},
        },
    ]
    for start in range(len(calls) + 1):
        assert delivery._to_python_list(pa.array(calls)[start:]) == calls[start:]


def test_dry_run_stages_only_submissions_and_matches_replies_without_payloads(
    spark, input_dir, output_dir, tmp_path, scratch_tables, as_if_large, capsys
):
    submit(input_dir, [(1, 0, "create", body()), (2, 0, "create", body())])
    write_input_file(input_dir, "account_queries", [{"request_id": 1}])
    recorded_replies = [
        (1, "create", -1, 500),
        (1, "create", 3, 201),
        (1, "query", 2, 200),
        (2, "create", 61, 201),
    ]
    reply_rows = [
        {
            "reply_id": reply_id,
            "request_id": request_id,
            "operation": operation,
            "ts": timestamp_at(seconds),
            "upstream_status": status,
        }
        for reply_id, (request_id, operation, seconds, status) in enumerate(
            recorded_replies + [(1, "create", 4, 409)] * 3000
        )
    ]
    write_input_file(input_dir, "provider_replies", reply_rows)
    deliver_outbox(spark, input_dir, output_dir, connections=2)

    ledger_df = read_table(spark, output_dir, "provider_replies")
    assert collect_sorted_rows(
        ledger_df, "request_id", "operation", "ts", "upstream_status"
    ) == [
        (1, "create", timestamp_at(3), 201),
        (1, "query", timestamp_at(2), 200),
        (2, "create", timestamp_at(60), None),
    ]
    plan_df = spark.read.parquet(f"{output_dir}/plans/0")
    delivery.with_recorded_replies(
        plan_df, read_table(spark, input_dir, "provider_replies")
    ).explain("formatted")
    assert set(re.findall(r"first\((\w+)", capsys.readouterr().out)) == {"ts"}
    [staging_dir] = tmp_path.glob("stage-*")
    assert pq.read_table(staging_dir)["operation"].to_pylist() == ["create", "create"]


def test_ledger_prefers_replies_and_counts_distinct_replied_attempts(spark, tmp_path):
    entries = [(request_id, "z", "in_doubt") for request_id in range(3)] + [
        (1, "a", "replied"),
        (2, "a", "replied"),
    ] * 2
    rows = [
        {
            "operation": "query",
            "request_id": request_id,
            "attempt": attempt,
            "state": state,
        }
        for request_id, attempt, state in [*entries, (2, "b", "replied")]
    ]
    pq.write_table(
        pa.Table.from_pylist(rows, journal.ENTRY_SCHEMA), tmp_path / "entries.parquet"
    )
    calls = [
        {"operation": "query", "request_id": request_id} for request_id in range(4)
    ]
    ledger_df = delivery.build_ledger(
        spark, spark.createDataFrame(calls, delivery.PLAN_SCHEMA), str(tmp_path)
    )
    assert collect_sorted_rows(ledger_df, "request_id", "state", "sends") == [
        (0, "in_doubt", 1),
        (1, "replied", 1),
        (2, "replied", 2),
    ]
