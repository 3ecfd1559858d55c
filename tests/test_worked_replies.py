"""Test call, reply and log reports against hand-computed boundary and tie-breaking cases. All data is synthetic."""

import pytest

from tests.builders import START_TIME, timestamp_at, body, make_nino

DAY = START_TIME.date()
CLAIMANT_CHECK_REPLY = {"operation": "claimant_check", "upstream_status": 200}
ONE_MICROSECOND = 1e-6


def make_replies(*rows: dict) -> list[dict]:
    return [{"reply_id": reply_id, **row} for reply_id, row in enumerate(rows)]


def make_log_rows(*messages: str | None) -> list[dict]:
    return [
        {"log_id": log_id, "ts": timestamp_at(log_id), "message": message}
        for log_id, message in enumerate(messages)
    ]


def make_correlated_request(
    request_id: int, correlation_id: str | None, **overrides
) -> dict:
    return {
        "request_id": request_id,
        "headers": [{"name": "X-Correlation-ID", "value": correlation_id}],
        **overrides,
    }


def test_decode_replies(report):
    cases = [
        (201, '{"accountNumber": "007", "x": 1}'),
        (201, '{"accountNumber": 7}'),
        (201, f"<{make_nino(1)}>"),
        (
            400,
            '{"error": {"errorMessage": "m", "errorDetail": "d", "errorMessageId": null}}',
        ),
        (400, '{"Error": {}}'),
        (400, '{"error": null}'),
        (400, None),
        (200, "{}"),
    ]
    rows = make_replies(
        *(
            {"upstream_status": status, "response_body": payload}
            for status, payload in cases
        )
    )
    assert report("decode_replies", provider_replies=rows)[::2] == [
        (0, "ok", "007", None, None, None, None),
        (1, "wrong_shape", None, None, None, None, '{"accountNumber": 7}'),
        (2, "unreadable", None, None, None, None, "<<NINO>>"),
        (3, "ok", None, None, "m", "d", None),
        (4, "key_absent", None, None, None, None, None),
        (5, "wrong_shape", None, None, None, None, '{"error": null}'),
        (6, "unreadable", None, None, None, None, None),
    ]


def test_export_query_params(report):
    queries = [
        {
            "request_id": 1,
            "params": {"a": ["x", "x", None], "A": [""], "b": [], "c": None},
        },
        {"request_id": 2},
    ]
    assert report("export_query_params", account_queries=queries) == [
        (1, "account", "A", 0, ""),
        (1, "account", "a", 0, "x"),
        (1, "account", "a", 1, "x"),
        (1, "account", "a", 2, None),
    ]


def test_export_claimant_checks_preserves_negative_zero(report):
    [row] = report(
        "export_claimant_checks",
        claimant_checks=[{"request_id": 1, "nino": "", "threshold": -0.0}],
    )
    assert row[:4] == (1, "/claimants/", "607", "-0.0")


def test_attach_correlation_id(report):
    header_pairs = [
        ("x-correlation-id", "lower"),
        ("X-Correlation-ID", ""),
        ("X-Correlation-ID", "second"),
    ]
    headers = [None, *({"name": name, "value": value} for name, value in header_pairs)]
    access_log = [
        {"request_id": 1, "headers": headers},
        {"request_id": 2, "headers": headers[:2]},
        {"request_id": 3},
    ]
    assert report("attach_correlation_id", access_log=access_log)[::2] == [
        (1, ""),
        (2, None),
        (3, None),
    ]


MIXED_REPLIES = make_replies(
    {"upstream_status": 409},
    {"upstream_status": 200, "nino": "a", "ts": timestamp_at(5)},
    {"upstream_status": 200, "nino": "A", "ts": timestamp_at(9)},
    {"upstream_status": 200, "ts": timestamp_at(7)},
    {"operation": "query", "upstream_status": 500},
    {"operation": "query"},
    {**CLAIMANT_CHECK_REPLY, "response_body": "1"},
    {**CLAIMANT_CHECK_REPLY, "response_body": "{"},
    {"operation": "other"},
)


def test_count_errors(report):
    assert report("count_errors", provider_replies=MIXED_REPLIES) == [
        ("all", "all", 8, 5, 0.625),
        ("claimant_check", "200", 2, 1, 0.5),
        ("claimant_check", "all", 2, 1, 0.5),
        ("create", "200", 3, 3, 1.0),
        ("create", "409", 1, 0, 0.0),
        ("create", "all", 4, 3, 0.75),
        ("query", "500", 1, 0, 0.0),
        ("query", "all", 2, 1, 0.5),
        ("query", "none", 1, 1, 1.0),
    ]


def test_summarize_alerts(report):
    assert report("summarize_alerts", provider_replies=MIXED_REPLIES) == [
        ("claimant_call", 1, 0, START_TIME, START_TIME),
        ("create_status", 3, 2, timestamp_at(5), timestamp_at(9)),
        ("query_call", 1, 0, START_TIME, START_TIME),
    ]


def test_lookup_resources(report):
    queries = [
        ("transactions", 10, ["a", "b"]),
        ("transactions", 0, ["a"]),
        ("account", 0, ["a"]),
        ("Account", 0, ["a"]),
    ]
    queries += [("transactions", 10, ["b"]), ("account", 0, [])]
    transactions = [
        (9, "a", 1, 5),
        (2, "a", 10, None),
        (1, "a", 10, -2),
        (3, "a", 10 + ONE_MICROSECOND, 100),
        (4, "b", 0, 7),
    ]
    assert report(
        "lookup_resources",
        account_queries=[
            {
                "request_id": request_id,
                "resource": resource,
                "ts": timestamp_at(seconds),
                "params": {"nino": ninos},
            }
            for request_id, (resource, seconds, ninos) in enumerate(queries)
        ],
        accounts=[{"nino": "a", "email": "e"}],
        account_transactions=[
            {
                "entry_id": entry_id,
                "nino": nino,
                "ts": timestamp_at(seconds),
                "amount": amount,
            }
            for entry_id, nino, seconds, amount in transactions
        ],
    ) == [
        (0, "transactions", "a", True, None, None, 3, 3, 2),
        (1, "transactions", "a", True, None, None, 0, 0, None),
        (2, "account", "a", True, "0001", "e", None, None, None),
        (3, "Account", "a", False, None, None, None, None, None),
        (4, "transactions", "b", False, None, None, None, None, None),
        (5, "account", None, False, None, None, None, None, None),
    ]


def test_reconcile_creations(report):
    replies = [
        ("held", 201, "0001"),
        ("held", 201, "2"),
        ("twice", 201, "3"),
        ("twice", 201, "3"),
        ("ghost", 409, ""),
    ]
    replies += [
        ("fine", 201, "4"),
        ("fine", 409, ""),
        ("old", 409, ""),
        (None, 409, ""),
    ]
    rows = [
        {
            "nino": nino,
            "upstream_status": status,
            "response_body": f'{{"accountNumber": "{account_number}"}}',
        }
        for nino, status, account_number in replies
    ]
    accounts = [{"nino": "held"}, {"nino": "old"}]
    assert report(
        "reconcile_creations", provider_replies=make_replies(*rows), accounts=accounts
    ) == [
        ("ghost", "conflict_without_account", False, 0, 1, 0),
        ("held", "opened_though_registered", True, 2, 0, 2),
        ("twice", "opened_twice", False, 2, 0, 1),
    ]


def test_audit_claimant_answers(report):
    within_threshold_body = '{"ucClaimant": "Y", "withinThreshold": "Y"}'
    assert report(
        "audit_claimant_answers",
        claimant_checks=[
            {"request_id": request_id, "nino": nino}
            for request_id, nino in enumerate("aabc")
        ],
        claimants=[{"nino": "a", "earnings": 650}],
        provider_replies=make_replies(
            {
                **CLAIMANT_CHECK_REPLY,
                "request_id": 0,
                "ts": timestamp_at(days=9),
                "response_body": within_threshold_body,
            },
            {
                **CLAIMANT_CHECK_REPLY,
                "request_id": 0,
                "ts": timestamp_at(days=9),
                "response_body": "{}",
            },
            {**CLAIMANT_CHECK_REPLY, "request_id": 1, "response_body": "not JSON"},
            {
                **CLAIMANT_CHECK_REPLY,
                "request_id": 1,
                "response_body": within_threshold_body,
            },
            {
                **CLAIMANT_CHECK_REPLY,
                "request_id": 2,
                "response_body": '{"ucClaimant": "n"}',
            },
        ),
    ) == [("Y/Y", "Y/Y", True, 2, 1), ("n/-", "N/-", False, 1, 1)]


def test_threshold_sweep(report):
    claimants = [
        {"nino": str(earnings), "earnings": earnings}
        for earnings in (-1, 25, 26, 2000, 2001, None)
    ]
    rows = report("threshold_sweep", claimants=claimants, accounts=[{"nino": "25"}])
    assert rows[:4] == [
        (0, 1, 1, 1, 0.2),
        (25, 2, 1, 1, 0.4),
        (50, 3, 2, 1, 0.6),
        (75, 3, 2, 0, 0.6),
    ]
    assert rows[80:] == [(2000, 4, 3, 1, 0.8)]


def test_heavy_hitter_ninos(report):
    ninos = ["hot"] * 900 + ["edge"] * 3 + [None] * 50 + [str(i) for i in range(2097)]
    calls = [
        {"request_id": request_id, "nino": nino}
        for request_id, nino in enumerate(ninos)
    ]
    assert report("heavy_hitter_ninos", provider_calls=calls) == [
        ("edge", 3, 3000),
        ("hot", 900, 3000),
    ]


def test_feature_switch_timings(report):
    format_message = "Feature a-1 (enabled: {}) executed in {}".format
    valid_messages = [
        format_message("true", "1ms 2μs"),
        "x\n" + format_message("true", "8ns"),
        format_message("false", "1d 1m"),
    ]
    invalid_messages = [
        format_message("true", "1000ms"),
        format_message("True", "1s"),
        format_message("true", "1s\n"),
        format_message("true", "1h 1m 1s"),
        None,
    ]
    assert report(
        "feature_switch_timings",
        service_logs=make_log_rows(*valid_messages, *invalid_messages),
    ) == [
        (
            "a-1",
            False,
            1,
            86_460 * 10**9,
            86_460e9,
            86_460 * 10**9,
            timestamp_at(2),
            timestamp_at(2),
        ),
        ("a-1", True, 2, 8, 501_004.0, 1_002_000, timestamp_at(0), timestamp_at(1)),
    ]


def test_slowest_calls(report):
    rows = [{"elapsed_ns": 5}] * 10 + [
        {"elapsed_ns": 6, "request_id": 1, "ts": timestamp_at(-ONE_MICROSECOND, days=1)}
    ]
    rows += [
        {"elapsed_ns": elapsed_ns, "ts": timestamp_at(days=1)}
        for elapsed_ns in (0, -1, None)
    ]
    assert report(
        "slowest_calls",
        provider_replies=make_replies(*rows),
        access_log=[make_correlated_request(1, "v")],
    ) == [
        (DAY, "create", 1, 10, 1, 6, None, "v"),
        *(
            (DAY, "create", reply_id + 2, reply_id, 0, 5, None, None)
            for reply_id in range(9)
        ),
        (timestamp_at(days=1).date(), "create", 1, 11, 0, 0, None, None),
    ]


def test_top_provider_errors(report):
    rows = [{"upstream_status": 400, "response_body": f" z {make_nino(1)}\n at 12"}]
    rows += [{"transport_error": f"z {make_nino(2)} at 3"}]
    rows += [
        {"upstream_status": 399},
        {"upstream_status": 500, "response_body": "A" * 121, "ts": timestamp_at(1)},
        {},
    ]
    rows += [{"transport_error": letter} for letter in "hgfedcba"]
    result = report("top_provider_errors", provider_replies=make_replies(*rows))
    assert result[:3] == [
        ("create", 1, "z <NINO> at #", 2, START_TIME, 0),
        ("create", 2, "", 1, START_TIME, 4),
        ("create", 3, "A" * 120, 1, timestamp_at(1), 3),
    ]
    assert [row[2] for row in result[3:]] == list("abcdefg")


def test_fit_latency_model(report):
    points = [
        ("a", 0, 1),
        ("a", 1, 3),
        ("a", 2, 2),
        ("b", 1, 2),
        ("b", 1, 4),
        ("c", 0, 5),
        ("c", 1, 5),
        ("c", 2, -1),
    ]
    rows = [
        {
            "operation": operation,
            "upstream_status": 201,
            "response_body": "é" * 1000 * x or None,
            "elapsed_ns": y * 10**6,
        }
        for operation, x, y in points
    ]
    result = report(
        "fit_latency_model",
        provider_replies=make_replies(*rows, {**rows[0], "upstream_status": 202}),
    )
    assert result == list(
        map(
            pytest.approx,
            [("a", 3, 1.5, 0.5, 0.25), ("b", 2, 3, None, None), ("c", 2, 5, 0, None)],
        )
    )


def test_identifier_leak_scan(report):
    log_rows = make_log_rows(
        f"x{make_nino(1)}{make_nino(2).lower()}",
        "AB 12-34 56 C, AB  12 34 56 C",
        "a@b@c, @d, e@f",
        "",
        None,
    )
    result = report(
        "identifier_leak_scan",
        service_logs=log_rows,
        provider_replies=make_replies({"response_body": make_nino(1)}),
    )
    assert [row[1:] for row in result[:3]] == [
        ("email", 4, 1, 2),
        ("nino", 4, 1, 2),
        ("split_nino", 4, 1, 1),
    ]
    assert [row[2:] for row in result[3:]] == [
        (1, 0, 0),
        (1, 1, 1),
        (1, 0, 0),
        (0, 0, 0),
        (0, 0, 0),
        (0, 0, 0),
    ]


def test_person_activity(report):
    assert report(
        "person_activity",
        applications=[
            {
                "request_id": 1,
                "ts": timestamp_at(-5),
                "body": '{"nino": " ab 000001\\tc"}',
            }
        ],
        account_queries=[
            {
                "request_id": 2,
                "params": {
                    "nino": [make_nino(1), make_nino(1).lower(), make_nino(2)],
                    "NINO": [make_nino(3)],
                },
            }
        ],
        claimant_checks=[{"request_id": 3, "nino": make_nino(1) + "X"}],
        service_logs=make_log_rows(None, f"{make_nino(2)} and {make_nino(2)}"),
        accounts=[{"nino": make_nino(2)}, {"nino": make_nino(1).lower()}],
    ) == [
        (make_nino(1), 1, 1, 0, 0, timestamp_at(-5), START_TIME, False),
        (make_nino(2), 0, 1, 0, 1, START_TIME, timestamp_at(1), True),
    ]


def test_provider_outages(report):
    replies = [
        (-1, 500, "a"),
        (-1, 499, "b"),
        (0, None, "a"),
        (899, 503, "c"),
        (900, 500, "d"),
        (900, 200, "d"),
    ]
    replies += [(901, 200, "d"), (1200, 500, "e"), (1500, 500, "e")]
    rows = [
        {"ts": timestamp_at(seconds), "upstream_status": status, "nino": nino}
        for seconds, status, nino in replies
    ]
    result = report(
        "provider_outages",
        provider_replies=make_replies(
            *rows, {**CLAIMANT_CHECK_REPLY, "ts": timestamp_at(300)}
        ),
    )
    assert result == [("account", timestamp_at(-300), timestamp_at(900), 4, 3, 2)]


def test_rolling_availability(report):
    calls = [{"request_id": 0}, {"request_id": 1, "ts": timestamp_at(3599)}]
    calls += [{"request_id": 2, "ts": timestamp_at(hours=24), "operation": "query"}]
    replies = make_replies(
        {"upstream_status": 500},
        {"request_id": 1, "ts": timestamp_at(3659), "upstream_status": 499},
    )
    result = report(
        "rolling_availability", provider_calls=calls, provider_replies=replies
    )
    assert [result[0], *result[23:26], *result[49:]] == [
        ("create", START_TIME, 2, 1, 2, 0.5),
        ("create", timestamp_at(hours=23), 0, 0, 2, 0.5),
        ("create", timestamp_at(hours=24), 0, 0, 0, None),
        ("query", START_TIME, 0, 0, 0, None),
        ("query", timestamp_at(hours=24), 1, 0, 1, 0.0),
    ]


def test_correlation_traces(report):
    access_log = [
        make_correlated_request(2, "v", path="/b"),
        make_correlated_request(1, "v", path="/a", auth_reason="x"),
        make_correlated_request(3, "V"),
        make_correlated_request(4, ""),
    ]
    replies = make_replies(
        {"request_id": 1, "upstream_status": 499, "elapsed_ns": 7},
        {"request_id": 2, "upstream_status": 500, "elapsed_ns": -1},
        {"request_id": 2, "elapsed_ns": 7},
    )
    assert report(
        "correlation_traces", access_log=access_log, provider_replies=replies
    ) == [
        (
            "V",
            1,
            0,
            START_TIME,
            START_TIME,
            "/create-account",
            "/create-account",
            0,
            0,
            0,
        ),
        ("v", 2, 1, START_TIME, START_TIME, "/a", "/b", 3, 2, 14),
    ]


def test_late_confirmations(report):
    replies = [
        (0, 60, 201),
        (1, 60 + ONE_MICROSECOND, 201),
        (1, 70, 201),
        (2, 1, 500),
        (2, 3, 201),
        (3, 90, 200),
        (4, 1, 409),
    ]
    rows = [
        {
            "request_id": request_id,
            "ts": timestamp_at(seconds),
            "upstream_status": status,
        }
        for request_id, seconds, status in [*replies, (4, 2, 201)]
    ]
    calls = [{"request_id": request_id} for request_id in range(5)]
    assert report(
        "late_confirmations", provider_calls=calls, provider_replies=make_replies(*rows)
    ) == [
        (1, "create", None, "timeout", 1, 1),
        (2, "create", None, "replied", 4, 2_000_000),
    ]


def test_log_delivery_delays(report):
    calls = [
        {"request_id": delay, "logged_at": timestamp_at(delay)}
        for delay in (600, 601, 3600, 3601)
    ]
    result = report(
        "log_delivery_delays",
        provider_calls=calls,
        access_log=[],
        applications=[],
        provider_replies=[],
    )
    assert result == [("provider_calls", DAY, 4, 4, 3, 1, 3_601_000_000)]


def test_reconcile_outbox(report):
    bodies = {1: "{", 2: "{", 3: body(), 4: body(), 5: "{", 6: body()}
    calls = [
        {"request_id": request_id, "ts": timestamp_at(1)} for request_id in (0, 1, 2, 4)
    ] + [{"request_id": 3, "operation": "query"}]
    assert report(
        "reconcile_outbox",
        applications=[
            {"request_id": request_id, "body": payload}
            for request_id, payload in bodies.items()
        ],
        access_log=[{"request_id": request_id} for request_id in (2, 3, 4, 5)],
        provider_calls=calls,
    ) == [
        (0, "create", timestamp_at(1), "no_request", None),
        (1, "create", START_TIME, "sent_though_refused", "no_json"),
        (2, "create", START_TIME, "sent_though_rejected", "no_json"),
        (3, "create", START_TIME, "not_sent", "accepted"),
    ]


def test_load_service_logs(report):
    log_rows = make_log_rows(
        f"For NINO [a], b], for CorrelationId v, \n{make_nino(1)}",
        "For NINO [], for CorrelationId v, x, y",
        "for CorrelationId v, For NINO [a], ",
        "for CorrelationId , z",
        "for CorrelationId w, ",
        "For NINO [a]",
        None,
    )
    access_log = [
        make_correlated_request(1, "v", ts=timestamp_at(-59)),
        make_correlated_request(2, "v", ts=timestamp_at(-59)),
        make_correlated_request(3, "", ts=timestamp_at(3)),
    ]
    access_log += [
        make_correlated_request(4, "w", ts=timestamp_at(4)),
        make_correlated_request(5, "w", ts=timestamp_at(4 + ONE_MICROSECOND)),
        make_correlated_request(6, "w", ts=timestamp_at(3)),
    ]
    assert [
        row[3:]
        for row in report(
            "load_service_logs", service_logs=log_rows, access_log=access_log
        )
    ] == [
        ("a", None, "b], for CorrelationId v, \n<NINO>", None),
        ("", "v", "x, y", 2),
        (None, "v", "For NINO [a], ", None),
        (None, "", "z", None),
        (None, "w", "", 4),
        (None, None, "For NINO [a]", None),
        (None, None, None, None),
    ]


def test_audit_lookups(report):
    transaction_id = "ABCDEF00-0000-0000-0000-000000000000"
    result = report(
        "audit_lookups",
        account_queries=[{"request_id": request_id} for request_id in (3, 4, 9)],
        claimant_checks=[
            {
                "request_id": request_id,
                "nino": make_nino(1),
                "transaction_id": transaction_id,
            }
            for request_id in (1, 2)
        ],
        access_log=[{"request_id": request_id} for request_id in range(5)],
        provider_replies=make_replies(
            {**CLAIMANT_CHECK_REPLY, "request_id": 1, "response_body": "{}"},
            {
                **CLAIMANT_CHECK_REPLY,
                "request_id": 2,
                "response_body": f"<{make_nino(2)}",
            },
            {"operation": "query", "request_id": 3, "upstream_status": 400},
        ),
    )
    suffix = f", transactionId: {transaction_id.lower()}, thresholdAmount: 650.0"
    assert [
        (request_id, stage, entry) for _, request_id, stage, _, entry, _ in result
    ] == [
        (
            1,
            "answered",
            f"For NINO [{make_nino(1)}], Claimant check returned 200 with details: {{}}{suffix}",
        ),
        (1, "sent", f"Trying to query claimant status: /claimants/{make_nino(1)}"),
        (
            2,
            "failed",
            f"Could not perform claimant check: transport_error, <<NINO>{suffix}",
        ),
        (2, "sent", f"Trying to query claimant status: /claimants/{make_nino(1)}"),
        (3, "sent", "Trying to query account: account"),
        (
            4,
            "failed",
            "Could not retrieve account due to : Encountered error while trying to query account: ",
        ),
        (4, "sent", "Trying to query account: account"),
    ]
    assert not any(
        make_nino(1) in redacted_entry or "For NINO" in redacted_entry
        for *_, redacted_entry in result
    )
