"""Tests for validation rules shared across jobs and for incremental loads. All personal data is synthetic."""

import json
from pathlib import Path

import pytest

from gatehouse.plans import accounts, configured, gateway, intake, outboxes, privacy
from gatehouse.records.application import APPLICATION_FIELDS, FIELD_RULES
from gatehouse.records.rules import build_json_schema, load_rules
from tests.builders import (
    MISSING,
    START_TIME,
    timestamp_at,
    body,
    write_input_file,
    make_nino,
    collect_sorted_rows,
)


@pytest.fixture
def revised_rules(tmp_path):
    schema = build_json_schema(APPLICATION_FIELDS, FIELD_RULES)
    schema["properties"]["forename"]["maxLength"] = 40
    schema["properties"]["nbaDetails"]["required"].append("rollNumber")
    del schema["properties"]["contactDetails"]["properties"]["address3"]
    (tmp_path / "schema.json").write_text(json.dumps(schema))
    return load_rules(tmp_path / "schema.json")


def test_jobs_apply_custom_validation_rules_consistently(
    spark, input_dir, output_dir, revised_rules
):
    no_bank_details = {"/nbaDetails": MISSING}
    overrides = [
        {**no_bank_details, "/forename": "x" * 40},
        {"/contactDetails/address3": ""},
        no_bank_details,
    ]
    bodies = [
        body({**override, "/nino": make_nino(request_id)})
        for request_id, override in enumerate(overrides)
    ]
    success_response = {
        "upstream_status": 201,
        "response_body": '{"accountNumber": "1"}',
    }
    write_input_file(
        input_dir,
        "applications",
        [
            {"request_id": request_id, "body": payload}
            for request_id, payload in enumerate(bodies)
        ],
    )
    write_input_file(
        input_dir, "access_log", [{"request_id": request_id} for request_id in range(3)]
    )
    write_input_file(
        input_dir,
        "provider_replies",
        [{"reply_id": i, "request_id": i, **success_response} for i in range(3)],
    )
    for table in ("accounts", "account_queries", "claimant_checks"):
        write_input_file(input_dir, table, [])

    job_kwargs = {"rules": revised_rules}
    assert collect_sorted_rows(
        gateway.dispatch_requests(spark, input_dir, **job_kwargs),
        "request_id",
        "status",
    ) == [
        (0, 201),
        (1, 400),
        (2, 201),
    ]
    assert collect_sorted_rows(
        outboxes.export_submissions(spark, input_dir, **job_kwargs), "request_id"
    ) == [(0,), (2,)]
    assert collect_sorted_rows(
        accounts.merge_registry(spark, input_dir, **job_kwargs), "nino"
    ) == [(make_nino(0),), (make_nino(2),)]
    expected_errors = "/contactDetails/address3: [additionalProperties]; /nbaDetails/rollNumber: [required]"
    for _ in range(2):
        assert collect_sorted_rows(
            configured.run_intake(spark, input_dir, output_dir, **job_kwargs)
        ) == [
            (0, "created", 201, None, True, True),
            (1, "contract", 400, expected_errors, False, False),
            (2, "created", 201, None, True, True),
        ]


def test_resume_processes_late_arriving_requests_for_completed_days(
    spark, input_dir, output_dir
):
    def append_applications(person_ids_by_request: dict[int, int], day: int):
        bodies = {
            request_id: body({"/nino": make_nino(person_id)})
            for request_id, person_id in person_ids_by_request.items()
        }
        rows = [
            {"request_id": i, "ts": timestamp_at(100 - i, days=day), "body": payload}
            for i, payload in bodies.items()
        ]
        write_input_file(input_dir, "applications", rows)

    def resume_intake():
        daily_summary_df = intake.resume_daily_intake(spark, input_dir, output_dir)
        return [
            row[1:]
            for row in collect_sorted_rows(
                daily_summary_df, "batch_day", "requests", "created", "registry_size"
            )
        ]

    write_input_file(input_dir, "accounts", [{"nino": make_nino(99)}])
    append_applications({i: i for i in range(3)}, day=0)
    assert resume_intake() == [(3, 3, 4)]
    append_applications({i: i for i in range(2, 8)}, day=0)
    append_applications({8: 8, 9: 9}, day=1)
    assert resume_intake() == [(8, 8, 9), (2, 2, 11)]
    append_applications({10: 9, 11: 11}, day=0)
    assert resume_intake() == [(10, 9, 10), (2, 2, 12)]
    decisions = collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/decisions"), "request_id", "outcome"
    )
    assert decisions == [
        (request_id, "conflict" if request_id == 10 else "created")
        for request_id in range(12)
    ]


def test_reloading_service_logs_appends_only_new_records(spark, input_dir, output_dir):
    write_input_file(input_dir, "access_log", [])
    write_input_file(input_dir, "service_logs", [{"log_id": 1}])
    privacy.load_service_logs(spark, input_dir, output_dir)
    write_input_file(input_dir, "service_logs", [{"log_id": 1}, {"log_id": 2}])
    assert collect_sorted_rows(
        privacy.load_service_logs(spark, input_dir, output_dir), "log_id"
    ) == [(1,), (2,)]
    assert Path(output_dir, "service_log", f"day={START_TIME.date()}").is_dir()
