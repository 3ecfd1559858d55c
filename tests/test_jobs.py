"""Tests for batch job output tables, idempotency and recovery. All requests are synthetic."""

import json
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from gatehouse.plans import (
    accounts,
    gateway,
    intake,
    metrics,
    outboxes,
    privacy,
    reliability,
    validation,
)
from gatehouse.plans.expected import load_expected_sql
from gatehouse.sources.versioned import VersionedTable
from tests.builders import (
    VALID_APPLICATION,
    timestamp_at,
    body,
    write_input_file,
    make_nino,
    collect_sorted_rows,
)
from tests.compare import assert_matches_sql

MONDAY = date(2025, 2, 3)
TUESDAY = date(2025, 2, 4)
ACCOUNT_CREATED_BODY = '{"accountNumber": "0042"}'


def list_subdirs(path: str) -> list[str]:
    return sorted(entry.name for entry in Path(path).iterdir() if entry.is_dir())


@pytest.fixture
def creations(input_dir):
    """Write create requests: 1 is valid, 2 is malformed, 3 fails auth, 4 has both faults, and 5 uses another path."""
    bodies = {1: body({"/surname": " Marsh\n"}), 2: "{", 3: body(), 4: "{", 5: body()}
    write_input_file(
        input_dir,
        "applications",
        [
            {"request_id": request_id, "body": text}
            for request_id, text in bodies.items()
        ]
        * 2,
    )
    access_log_overrides = {
        1: {},
        2: {},
        3: {"auth_reason": "x"},
        4: {"auth_reason": "x"},
        5: {"path": "/elsewhere"},
    }
    write_input_file(
        input_dir,
        "access_log",
        [
            {"request_id": request_id, **overrides}
            for request_id, overrides in access_log_overrides.items()
        ],
    )
    write_input_file(
        input_dir,
        "provider_replies",
        [
            {
                "reply_id": 1,
                "request_id": 1,
                "upstream_status": 201,
                "response_body": ACCOUNT_CREATED_BODY,
            }
        ],
    )


@pytest.fixture
def lookups(input_dir):
    """Write account queries 11-13 and claimant checks 21-22. All but 13 are authenticated, and 22 is malformed."""
    params = {11: {"nino": ["a", "a"], "none": []}, 12: {}, 13: {"nino": ["b"]}}
    write_input_file(
        input_dir,
        "account_queries",
        [
            {"request_id": request_id, "params": value}
            for request_id, value in params.items()
        ],
    )
    write_input_file(
        input_dir,
        "claimant_checks",
        [{"request_id": 21, "nino": "a b"}, {"request_id": 22}],
    )
    paths = {
        11: "/account-services/account",
        12: "/account-services/account",
        21: "/claimant-check",
        22: "/claimant-check",
    }
    write_input_file(
        input_dir,
        "access_log",
        [
            {"request_id": request_id, "method": "GET", "path": path}
            for request_id, path in paths.items()
        ],
    )
    reply = {
        "operation": "claimant_check",
        "upstream_status": 200,
        "response_body": '{"ucClaimant": "N", "x": 1}',
    }
    write_input_file(
        input_dir, "provider_replies", [{"reply_id": 21, "request_id": 21, **reply}]
    )


@pytest.mark.usefixtures("creations")
def test_create_accounts_writes_only_valid_authorised_requests_to_outbox_once(
    spark, input_dir, output_dir
):
    gateway.create_accounts(spark, input_dir, output_dir)
    responses_df = gateway.create_accounts(spark, input_dir, output_dir)
    assert collect_sorted_rows(responses_df, "request_id", "status") == [
        (1, 201),
        (2, 400),
        (3, 500),
        (4, 500),
        (5, 500),
    ]
    bodies = dict(
        collect_sorted_rows(
            spark.read.parquet(f"{output_dir}/responses"), "request_id", "body"
        )
    )
    assert (bodies[1], bodies[3]) == ('{"accountNumber":"0042"}', None)
    assert json.loads(bodies[2])["errorMessageId"] == ""
    assert (
        bodies[5]
        == '{"errorMessage":"Encountered error while trying to create account"}'
    )
    payload = json.dumps(VALID_APPLICATION, separators=(",", ":"))
    outbox_df = spark.read.json(f"{output_dir}/outbox")
    assert collect_sorted_rows(outbox_df, "request_id", "method", "payload") == [
        (1, "POST", payload),
        (5, "POST", payload),
    ]
    [(request_id, raw_body, failure)] = collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/quarantine"),
        "request_id",
        "raw_body",
        "failure",
    )
    assert (request_id, raw_body, json.loads(failure)["errorDetail"]) == (
        2,
        "{",
        "JSON body required",
    )


@pytest.mark.usefixtures("creations", "lookups")
def test_dispatch_recovers_from_interruption_and_writes_all_tables(
    spark, input_dir, output_dir, monkeypatch
):
    original_replace_table = gateway.replace_table

    def fail_on_responses_write(df, path, *args, **kwargs):
        if path.endswith("responses"):
            raise InterruptedError
        return original_replace_table(df, path, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(gateway, "replace_table", fail_on_responses_write)
        gateway.dispatch_requests(spark, input_dir, output_dir)
    assert gateway.dispatch_requests(spark, input_dir, output_dir).count() == 9

    assert collect_sorted_rows(
        spark.read.json(f"{output_dir}/outbox/create"), "request_id"
    ) == [(1,)]
    queries_df = spark.read.json(f"{output_dir}/outbox/query")
    assert collect_sorted_rows(queries_df, "request_id", "pairs.value") == [
        (11, ["a", "a"]),
        (12, []),
    ]
    checks_df = spark.read.json(f"{output_dir}/outbox/claimant_check")
    assert collect_sorted_rows(checks_df, "request_id", "path", "system_id") == [
        (21, "/claimants/a b", "607")
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/quarantine/create"), "request_id"
    ) == [(2,)]
    responses_df = spark.read.parquet(f"{output_dir}/responses/endpoint=claimant_check")
    assert collect_sorted_rows(responses_df, "request_id", "body") == [
        (21, '{"ucClaimant": "N", "x": 1}'),
        (22, None),
    ]


@pytest.mark.usefixtures("creations", "lookups")
def test_exports_are_idempotent_and_quarantine_malformed_checks(
    spark, input_dir, output_dir
):
    for _ in range(2):
        submissions_df = outboxes.export_submissions(
            spark, input_dir, f"{output_dir}/submissions"
        )
        checks_df = outboxes.export_claimant_checks(
            spark, input_dir, f"{output_dir}/checks"
        )
    assert collect_sorted_rows(submissions_df, "request_id") == [(1,), (3,), (5,)]
    assert list_subdirs(f"{output_dir}/submissions/outbox") == ["operation=create"]
    assert collect_sorted_rows(checks_df, "request_id") == [(21,)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/checks/malformed"), "request_id"
    ) == [(22,)]


def test_quarantine_replay_normalises_and_releases_exactly_once(
    spark, input_dir, output_dir
):
    write_input_file(
        input_dir,
        "applications",
        [{"request_id": 1, "body": body({"/contactDetails/countryCode": "GB-SCT-N"})}],
    )
    assert collect_sorted_rows(
        intake.replay_quarantine(spark, input_dir, output_dir, validate=True), "action"
    ) == [("held",)]
    for quarantine_dir in (output_dir, None):
        replayed_df = intake.replay_quarantine(
            spark, input_dir, output_dir, quarantine_dir=quarantine_dir
        )
        assert collect_sorted_rows(replayed_df, "action") == [("released",)]
    [(payload,)] = collect_sorted_rows(
        spark.read.json(f"{output_dir}/outbox"), "payload"
    )
    assert json.loads(payload)["contactDetails"]["countryCode"] == "GB-SCT"


@pytest.mark.usefixtures("creations")
def test_intake_partitions_by_disposition_and_registers_new_ninos(
    spark, input_dir, output_dir
):
    write_input_file(input_dir, "accounts", [])
    summary_df = intake.intake_summary(spark, input_dir, output_dir)
    assert collect_sorted_rows(summary_df) == [
        ("conflict", 409, 2, 0.4),
        ("created", 201, 1, 0.2),
        ("no_json", 400, 2, 0.4),
    ]
    assert list_subdirs(f"{output_dir}/screened") == [
        "disposition=accepted",
        "disposition=rejected",
    ]
    accepted_df = spark.read.parquet(f"{output_dir}/screened/disposition=accepted")
    assert set(
        collect_sorted_rows(accepted_df, "record.surname", "record.dateOfBirth")
    ) == {("Marsh", date(1970, 1, 1))}
    assert collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/registered"), "nino", "request_id"
    ) == [(make_nino(1), 1)]


def test_file_load_counts_each_line_exactly_once(spark, input_dir, output_dir):
    lines_by_day = {
        MONDAY: [
            body(),
            '{"forename": "cut',
            " \t",
            "",
            "[]",
            body({"/nino": "AB 000002 C"}),
        ],
        TUESDAY: [body()],
    }
    for day, lines in lines_by_day.items():
        partition_dir = Path(input_dir, f"day={day}", "operation=create")
        partition_dir.mkdir(parents=True)
        (partition_dir / "part.jsonl").write_text("\n".join(lines))
    expected_counts = [(MONDAY, "create", 4, 1, 1, 2), (TUESDAY, "create", 1, 0, 0, 1)]
    assert (
        collect_sorted_rows(intake.load_application_files(spark, input_dir, output_dir))
        == expected_counts
    )
    assert (
        collect_sorted_rows(
            intake.load_application_files(spark, input_dir, output_dir, days=[MONDAY])
        )
        == expected_counts[:1]
    )
    loaded_df = spark.read.parquet(f"{output_dir}/applications")
    assert collect_sorted_rows(loaded_df, "day", "nino") == [
        (MONDAY, make_nino(1)),
        (MONDAY, make_nino(2)),
        (TUESDAY, make_nino(1)),
    ]
    bad_lines_df = spark.read.parquet(f"{output_dir}/bad_lines")
    assert collect_sorted_rows(
        bad_lines_df, "line", "errors.rule", col("source_file").endswith("part.jsonl")
    ) == [
        ("[]", ["type"], True),
        ('{"forename": "cut', [], True),
    ]

    Path(input_dir, f"day={MONDAY}", "operation=create", "part.jsonl").write_text(
        body()
    )
    intake.load_application_files(spark, input_dir, output_dir)
    assert spark.read.parquet(f"{output_dir}/bad_lines").isEmpty()


def test_empty_landing_directory_loads_no_rows(spark, input_dir, output_dir):
    Path(input_dir).mkdir()
    assert intake.load_application_files(spark, input_dir, output_dir).isEmpty()


def test_daily_intake_resumes_after_run_limit_and_partial_write(
    spark, awkward_dir, output_dir, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    assert (
        intake.resume_daily_intake(
            spark, awkward_dir, output_dir, days_per_run=1, max_runs=1
        ).count()
        == 1
    )
    first_partition_dir = Path(
        output_dir, "decisions", list_subdirs(f"{output_dir}/decisions")[0]
    )
    original_files = set(first_partition_dir.iterdir())
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(VersionedTable, "replace", raise_interrupted)
        intake.resume_daily_intake(spark, awkward_dir, output_dir)
    intake.resume_daily_intake(spark, awkward_dir, output_dir, before=TUESDAY)
    intake.resume_daily_intake(spark, awkward_dir, output_dir)
    daily_summary_df = intake.resume_daily_intake(spark, awkward_dir, output_dir)

    assert_matches_sql(
        daily_summary_df, load_expected_sql()["resume_daily_intake"], awkward_dir
    )
    assert (
        spark.read.parquet(f"{output_dir}/decisions").count()
        == daily_summary_df.agg(F.sum("requests")).first()[0]
    )
    assert set(first_partition_dir.iterdir()) == original_files


def test_merge_registry_is_idempotent(spark, awkward_dir, output_dir):
    first_run_df = accounts.merge_registry(spark, awkward_dir, output_dir)
    second_run_df = accounts.merge_registry(spark, awkward_dir, output_dir)
    assert collect_sorted_rows(first_run_df.drop("change")) == collect_sorted_rows(
        second_run_df.drop("change")
    )
    assert {("inserted",), ("updated",)} <= set(
        collect_sorted_rows(first_run_df, "change")
    )
    assert set(collect_sorted_rows(second_run_df, "change")) == {("unchanged",)}
    unmatched_df = spark.read.parquet(f"{output_dir}/unmatched_updates").drop(
        "opened_at"
    )
    assert not unmatched_df.isEmpty()
    assert unmatched_df.join(second_run_df, "nino").filter("ts >= opened_at").isEmpty()


@pytest.fixture
def failures_on_two_days(input_dir):
    failure = {
        "nino": make_nino(1),
        "transport_error": f"lost {make_nino(1)}",
        "response_body": make_nino(2),
    }
    write_input_file(
        input_dir,
        "provider_replies",
        [
            {"reply_id": day, "ts": timestamp_at(days=day), **failure}
            for day in (0, 0, 1)
        ],
    )


def write_extra_daily_failures(input_dir):
    write_input_file(
        input_dir,
        "provider_replies",
        [{"reply_id": 10 + day, "ts": timestamp_at(days=day)} for day in (0, 1)],
    )


@pytest.mark.usefixtures("failures_on_two_days")
def test_archive_rerun_overwrites_only_requested_day(spark, input_dir, output_dir):
    privacy.archive_provider_replies(spark, input_dir, output_dir)
    write_extra_daily_failures(input_dir)
    manifest_df = privacy.archive_provider_replies(
        spark, input_dir, output_dir, days=[TUESDAY]
    )
    assert collect_sorted_rows(manifest_df) == [
        (MONDAY, "create", 2, 1, 0, 2),
        (TUESDAY, "create", 2, 2, 0, 2),
    ]
    archived_rows = collect_sorted_rows(spark.read.parquet(f"{output_dir}/archive"))
    assert len(archived_rows) == 3
    assert "AB0000" not in repr(archived_rows)


@pytest.mark.usefixtures("failures_on_two_days")
def test_metrics_rerun_overwrites_only_requested_day(spark, input_dir, output_dir):
    metrics.publish_service_metrics(spark, input_dir, output_dir)
    write_extra_daily_failures(input_dir)
    published_df = metrics.publish_service_metrics(
        spark, input_dir, output_dir, days=[TUESDAY]
    )
    assert collect_sorted_rows(published_df, "day", "errors", "errors_to_date") == [
        (MONDAY, 1, 1),
        (TUESDAY, 2, 4),
    ]
    alerts_df = spark.read.parquet(f"{output_dir}/alerts")
    assert collect_sorted_rows(alerts_df, "reply_id", "alert") == [
        (0, "create_call"),
        (1, "create_call"),
        (11, "create_call"),
    ]
    assert "AB0000" not in repr(collect_sorted_rows(alerts_df))


def test_retry_backlog_overwrites_previous_output(spark, input_dir, output_dir):
    write_input_file(
        input_dir, "provider_calls", [{"request_id": 1, "nino": make_nino(1)}]
    )
    write_input_file(input_dir, "provider_replies", [])
    assert reliability.retry_backlog(spark, input_dir, output_dir).count() == 1
    write_input_file(
        input_dir,
        "provider_replies",
        [{"reply_id": 1, "request_id": 1, "upstream_status": 409}],
    )
    assert reliability.retry_backlog(spark, input_dir, output_dir).isEmpty()


@pytest.mark.usefixtures("creations")
def test_audit_trail_respects_nino_and_payload_flags(spark, input_dir, output_dir):
    audit_trail_df = privacy.build_audit_trail(
        spark, input_dir, output_dir, show_nino=False, show_payload=True
    )
    entries = [entry for (entry,) in collect_sorted_rows(audit_trail_df, "entry")]
    assert sum('"nino":"<NINO>"' in entry for entry in entries) == 3
    assert not any("For NINO" in entry or make_nino(1) in entry for entry in entries)
    assert list_subdirs(f"{output_dir}/audit_trail") == [f"day={MONDAY}"]


def test_redacted_log_excludes_original_message(spark, input_dir, output_dir):
    write_input_file(
        input_dir, "service_logs", [{"log_id": 1, "message": f"about {make_nino(1)}"}]
    )
    privacy.redact_identifiers(spark, input_dir, output_dir)
    assert collect_sorted_rows(spark.read.parquet(f"{output_dir}/redacted_logs")) == [
        (1, timestamp_at(), "INFO", "about <NINO>", 1)
    ]


def test_rule_change_impact_matches_sql_when_rules_are_batched(spark, awkward_dir):
    impact_df = validation.rule_change_impact(spark, awkward_dir, rules_per_pass=3)
    assert_matches_sql(
        impact_df, load_expected_sql()["rule_change_impact"], awkward_dir
    )
