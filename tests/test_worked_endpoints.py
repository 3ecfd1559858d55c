"""Boundary and tie-breaking tests for endpoints and selected reports, with hand-computed results. All data is synthetic."""

from datetime import date

from tests.builders import SAMPLE_UUID, MISSING, timestamp_at, body, make_nino

ONE_MICROSECOND = 1e-6
EMAIL_PATH = "/contactDetails/email"


def make_access_log_rows(*allowed: int, **refused: int) -> list[dict]:
    """Build access log rows from allowed request IDs and refused requests given as reason=request_id."""
    refused_rows = [
        {"request_id": request_id, "auth_reason": reason}
        for reason, request_id in refused.items()
    ]
    return [{"request_id": request_id} for request_id in allowed] + refused_rows


def make_replies(operation: str, *reply_specs: tuple) -> list[dict]:
    """Build reply rows from (request_id, seconds, status, body) tuples, with reply IDs starting at 0."""
    columns = (
        "reply_id",
        "operation",
        "request_id",
        "ts",
        "upstream_status",
        "response_body",
    )
    return [
        dict(
            zip(
                columns, (reply_id, operation, request_id, timestamp_at(seconds), *rest)
            )
        )
        for reply_id, (request_id, seconds, *rest) in enumerate(reply_specs)
    ]


def test_update_emails(report):
    bodies = [
        body({EMAIL_PATH: " A@x"}),
        body({EMAIL_PATH: MISSING}),
        body(),
        body(),
        "{",
        "{",
        body(),
    ]
    reply_specs = [
        (0, -ONE_MICROSECOND, 500, ""),
        (0, 60, 200, ""),
        (1, 0, 200, ""),
        (1, 0, 500, ""),
        (2, 60 + ONE_MICROSECOND, 200, ""),
    ]
    responses = report(
        "update_emails",
        applications=[
            {"request_id": i, "operation": "update_email", "body": payload}
            for i, payload in enumerate(bodies)
        ],
        access_log=make_access_log_rows(0, 1, 2, 3, 4, InsufficientEnrolments=5),
        provider_replies=make_replies(
            "update_email", *reply_specs, (3, 2, 200, ""), (3, 1, 201, "")
        ),
    )
    assert [(*row[1:4], row[5]) for row in responses] == [
        ("updated", 200, " A@x", None),
        ("updated", 200, None, None),
        ("transport_error", 500, "robin@example.com", "Could not update email"),
        ("unexpected_status", 500, "robin@example.com", "Could not update email"),
        ("no_json", 400, None, "JSON body required"),
        ("refused", 403, None, None),
        ("refused", 401, None, None),
    ]


def test_query_resources(report):
    replies = make_replies(
        "query",
        (0, 60, 400, make_nino(1)),
        (1, 0, 200, None),
        (2, 0, 404, make_nino(1)),
    )
    responses = report(
        "query_resources",
        account_queries=[{"request_id": i, "resource": " any/thing"} for i in range(5)],
        access_log=make_access_log_rows(0, 1, 2, 3, BearerTokenExpired=4),
        provider_replies=[
            *replies,
            {
                "reply_id": 9,
                "request_id": 3,
                "operation": "create",
                "upstream_status": 200,
            },
        ],
    )
    assert [row[2] for row in responses] == [
        "passed",
        "passed",
        "unexpected_status",
        "transport_error",
        "refused",
    ]
    assert [row[3] for row in responses] == [400, 200, 500, 500, 401]
    passthrough_body, empty_body, error_body, timeout_body, refused_body = (
        row[4] for row in responses
    )
    assert (passthrough_body, empty_body, refused_body) == (
        make_nino(1),
        None,
        None,
    ) and "<NINO>" in error_body
    assert all(
        text.startswith("Could not retrieve  any/thing due to : ")
        for text in (error_body, timeout_body)
    )


def test_answer_claimant_checks(report):
    overrides = [
        {"transaction_id": SAMPLE_UUID.upper()},
        {},
        {},
        {"threshold": None},
        {"transaction_id": f"{SAMPLE_UUID}\n"},
        {},
    ]
    response_body = '{"ucClaimant": "Y", "withinThreshold": "N"}'
    assert report(
        "answer_claimant_checks",
        claimant_checks=[
            {"request_id": i, "nino": "", **override}
            for i, override in enumerate(overrides)
        ],
        access_log=make_access_log_rows(0, 1, 2, 4, MissingBearerToken=3, Unheard=5),
        provider_replies=make_replies(
            "claimant_check",
            (0, 60, 200, response_body),
            (1, 0, 200, "<xml>"),
            (2, 0, 201, response_body),
        ),
    ) == [
        (0, "answered", 200, "Y", "N"),
        (1, "transport_error", 500, None, None),
        (2, "unexpected_status", 500, None, None),
        (3, "invalid", 400, None, None),
        (4, "invalid", 400, None, None),
        (5, "refused", 500, None, None),
    ]


def test_write_quarantine(report):
    applications = [
        {"request_id": i, "body": payload}
        for i, payload in enumerate([body({"/nino": " AB 000001 C"}), None, " { "])
    ]
    failure = '{"errorMessageId":"","errorMessage":"No JSON found in request","errorDetail":"JSON body required"}'
    assert report("write_quarantine", applications=applications) == [
        (0, "create", "accepted", make_nino(1), None, None),
        (1, "create", "rejected", None, failure, None),
        (2, "create", "rejected", None, failure, " { "),
    ]


def test_peak_concurrency(report):
    # Call 0 gets no reply, so it stays in flight until it times out at 00:00:30 the next day. Call 2 gets an immediate reply.
    start_times = [-30, 10, 10, 20, 30 - ONE_MICROSECOND, 30]
    assert report(
        "peak_concurrency",
        provider_calls=[
            {"request_id": i, "ts": timestamp_at(second)}
            for i, second in enumerate(start_times)
        ],
        provider_replies=make_replies("create", (1, 20, 200, ""), (2, 10, 200, "")),
    ) == [
        (date(2025, 2, 2), "create", 1, 1, timestamp_at(-30)),
        (date(2025, 2, 3), "create", 5, 3, timestamp_at(30 - ONE_MICROSECOND)),
    ]


def test_retry_bursts(report):
    call_times = {2: 0, 1: 0, 3: 300, 4: 600 + ONE_MICROSECOND, 5: 601}
    calls = [
        {"request_id": request_id, "ts": timestamp_at(second), "nino": "a"}
        for request_id, second in call_times.items()
    ]
    unrelated_calls = [
        {"request_id": 6, "ts": timestamp_at(601), "nino": "A"},
        *({"request_id": request_id} for request_id in (7, 8, 9)),
    ]
    assert report("retry_bursts", provider_calls=calls + unrelated_calls) == [
        (1, "a", "create", timestamp_at(0), timestamp_at(300), 3)
    ]


def test_access_failure_bursts(report):
    auth_failures = [("a", second) for second in (0, 1, 2, 3, 600, 601)] + [
        ("b", second) for second in (0, 1, 2, 3, 600 + ONE_MICROSECOND)
    ]
    log_rows = [
        {
            "request_id": i,
            "caller": caller,
            "ts": timestamp_at(second),
            "auth_reason": "",
        }
        for i, (caller, second) in enumerate(auth_failures)
    ]
    ninos_by_request_id = {0: ["x", None, "X"], 1: ["x"], 99: ["y"]}
    assert report(
        "access_failure_bursts",
        access_log=[*log_rows, {"request_id": 99, "caller": "a"}],
        account_queries=[
            {"request_id": request_id, "params": {"nino": ninos}}
            for request_id, ninos in ninos_by_request_id.items()
        ],
    ) == [("a", 5, timestamp_at(600), 6, 2)]


def test_summarize_latency(report):
    latencies_ns = [None, -1, 0, *[3000] * 9, *[4000] * 8, 5000, 61_500_000_000]
    replies = [
        {"reply_id": i, "elapsed_ns": elapsed_ns}
        for i, elapsed_ns in enumerate(latencies_ns)
    ]
    assert report("summarize_latency", provider_replies=replies) == [
        (
            "create",
            20,
            0,
            3_075_003_200.0,
            61_500_000_000,
            3000,
            5000,
            61_500_000_000,
            "3μs",
            "1m 1s",
        )
    ]
