"""Tests for the sign-in, provider reply and registry request decision tables. All rows are synthetic."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from gatehouse.operators import outcomes
from gatehouse.operators.access import classify_access
from gatehouse.operators.claimants import check_claimants
from gatehouse.operators.exchanges import pair_exchanges
from gatehouse.operators.registry import apply_email_updates, register_accounts
from tests.builders import timestamp_at, create_df, collect_sorted_rows

DECLINED_BODY = '{"error": {"errorMessage": "Too young", "errorDetail": "AB000001C"}}'

# For each operation, maps (upstream status, body) to the expected (outcome, status, alert).
REPLY_DECISIONS = {
    ("create", outcomes.classify_creations): {
        (201, '{"accountNumber": "007"}'): ("created", 201, None),
        (201, '{"accountNumber": 7}'): ("missing_account_number", 500, None),
        (409, ""): ("conflict", 409, None),
        (400, DECLINED_BODY): ("rejected", 500, "create_status"),
        (400, "{}"): ("bad_request", 500, "create_status"),
        (200, '{"accountNumber": "007"}'): ("unexpected_status", 500, "create_status"),
        (None, None): ("transport_error", 500, "create_call"),
    },
    ("update_email", outcomes.classify_email_updates): {
        (200, None): ("updated", 200, None),
        (204, None): ("unexpected_status", 500, "update_status"),
        (None, None): ("transport_error", 500, "update_call"),
    },
    ("query", outcomes.classify_queries): {
        (200, "{}"): ("passed", 200, None),
        (400, DECLINED_BODY): ("passed", 400, None),
        (503, ""): ("unexpected_status", 500, None),
        (None, None): ("transport_error", 500, "query_call"),
    },
    ("claimant_check", outcomes.classify_claimant_checks): {
        (200, "null"): ("answered", 200, None),
        (200, "<ok/>"): ("transport_error", 500, "claimant_call"),
        (500, "{}"): ("unexpected_status", 500, "claimant_status"),
        (None, "{}"): ("transport_error", 500, "claimant_call"),
    },
}


def create_replies_df(spark, rows):
    return create_df(
        spark, "upstream_status int, response_body string", rows
    ).withColumn("transport_error", lit("lost"))


@pytest.mark.parametrize(("operation", "classify"), REPLY_DECISIONS)
def test_reply_decisions(spark, operation, classify):
    expected = REPLY_DECISIONS[operation, classify]
    classified_df = classify(
        create_replies_df(spark, list(expected)).withColumn("operation", lit(operation))
    )
    actual = collect_sorted_rows(
        classified_df, "upstream_status", "response_body", "outcome", "status", "alert"
    )
    assert {row[:2]: row[2:] for row in actual} == expected
    for classifier_alert, generic_alert, counted_error in collect_sorted_rows(
        classified_df, "alert", outcomes.alert(), "counted_error"
    ):
        assert classifier_alert == generic_alert
        assert counted_error == (classifier_alert is not None)


def test_body_is_masked_in_error_messages_and_unchanged_on_success(spark):
    classified_df = outcomes.classify_queries(
        create_replies_df(spark, [(200, "AB000001C"), (503, "AB000001C")])
    )
    assert collect_sorted_rows(classified_df, "body", "error_message") == [
        (
            None,
            "Received unexpected status 503 from provider while trying to query account. Body was <NINO>",
        ),
        ("AB000001C", None),
    ]


def test_sign_in_decisions(spark):
    expected = {
        ("GovernmentGateway", None): (True, None),
        ("PrivilegedApplication", None): (True, None),
        ("governmentgateway", None): (False, 403),
        (None, None): (False, 403),
        ("GovernmentGateway", "SessionRecordNotFound"): (False, 401),
        (None, "UnsupportedAffinityGroup"): (False, 403),
        ("GovernmentGateway", ""): (False, 500),
    }
    classified_df = classify_access(
        create_df(spark, "auth_provider string, auth_reason string", list(expected))
    )
    assert {row[:2]: row[2:] for row in collect_sorted_rows(classified_df)} == expected


def test_timeout_window_is_inclusive_and_lowest_reply_id_breaks_ties(spark):
    calls_df = create_df(
        spark,
        "request_id bigint, ts timestamp",
        [(request_id, timestamp_at()) for request_id in (1, 1, 2, 3, 4)],
    )
    reply_rows = [
        (12, 1, timestamp_at(), 200),
        (11, 1, timestamp_at(), None),
        (21, 2, timestamp_at(60), 201),
        (31, 3, timestamp_at(60, microseconds=1), 200),
        (32, 3, timestamp_at(microseconds=-1), 200),
        (91, 9, timestamp_at(), 200),
    ]
    paired_df = pair_exchanges(
        calls_df,
        create_df(
            spark,
            "reply_id bigint, request_id bigint, ts timestamp, upstream_status int",
            reply_rows,
        ),
    )
    assert collect_sorted_rows(
        paired_df, "request_id", "state", "reply_id", "wait_us"
    ) == [
        (1, "transport_error", 11, 0),
        (2, "replied", 21, 60_000_000),
        (3, "timeout", None, None),
        (4, "timeout", None, None),
    ]


def test_account_is_created_only_once(spark):
    rows = [
        (3, timestamp_at(), "new"),
        (2, timestamp_at(), "new"),
        (1, timestamp_at(1), "new"),
        (4, timestamp_at(), "old"),
    ]
    accepted_df = create_df(spark, "request_id bigint, ts timestamp, nino string", rows)
    registry_df = create_df(
        spark, "nino string, account_number string", [("old", "007")]
    )
    decisions_df = register_accounts(accepted_df, registry_df)
    assert collect_sorted_rows(
        decisions_df, "request_id", "status", "existing_account", "winner_id"
    ) == [
        (1, 409, None, 2),
        (2, 201, None, 2),
        (3, 409, None, 2),
        (4, 409, "007", None),
    ]
    updated_registry_df = registry_df.unionByName(
        decisions_df.filter("status = 201").select("nino"), allowMissingColumns=True
    )
    assert set(
        collect_sorted_rows(
            register_accounts(accepted_df, updated_registry_df), "outcome"
        )
    ) == {("conflict",)}


def test_latest_update_wins_even_when_email_is_null(spark):
    registry_df = create_df(
        spark,
        "nino string, email string",
        [("a", "old@example.com"), ("b", "kept@example.com")],
    )
    rows = [
        (1, timestamp_at(), "a", "new@example.com"),
        (2, timestamp_at(), "a", None),
        (3, timestamp_at(), "c", "stray@example.com"),
    ]
    updates_df = create_df(
        spark, "request_id bigint, ts timestamp, nino string, email string", rows
    )
    assert collect_sorted_rows(apply_email_updates(registry_df, updates_df)) == [
        ("a", "updated", None, 2, 2),
        ("b", "untouched", "kept@example.com", 0, None),
        ("c", "no_account", None, 1, 3),
    ]


def test_earnings_threshold_is_inclusive(spark):
    claimants_df = create_df(
        spark,
        "nino string, earnings decimal(18,2)",
        [("a", Decimal("604.17")), ("b", None)],
    )
    rows = [
        (1, "a", 604.17),
        (2, "a", 604.169),
        (3, "a", float("nan")),
        (4, "b", 650.0),
        (5, "A", 650.0),
    ]
    result_df = check_claimants(
        create_df(spark, "request_id int, nino string, threshold double", rows),
        claimants_df,
    )
    assert collect_sorted_rows(
        result_df, "request_id", "claimant", "within_threshold"
    ) == [
        (1, "Y", "Y"),
        (2, "Y", "N"),
        (3, "Y", None),
        (4, "Y", None),
        (5, "N", None),
    ]
