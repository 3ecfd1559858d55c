"""Tests for erasing data subjects from the logs. All people, requests and replies are synthetic."""

from datetime import date
from pathlib import Path

import pytest

from gatehouse.operators.erasure import ROW_ID_COLUMNS
from gatehouse.plans.erasure import erase_people
from gatehouse.sources.tables import read_table
from tests.builders import (
    timestamp_at,
    body,
    create_df,
    write_input_file,
    make_nino,
    collect_sorted_rows,
)

LISTED, OTHER = make_nino(1), make_nino(2)
CORRELATION_HEADERS = [{"name": "X-Correlation-ID", "value": "shared visit"}]
LOGS = {
    "access_log": [
        {"request_id": request_id, "headers": CORRELATION_HEADERS}
        for request_id in (1, 1, 5, 8, 20, 20)
    ],
    "applications": [
        {"request_id": 1, "body": body({"/nino": " ab 00 00 01 c"})},
        {"request_id": 2, "body": '{"cut short": "x' + LISTED.lower()},
        {"request_id": 20, "body": body({"/nino": OTHER, "/surname": "AB 00 00 01 C"})},
        {"request_id": 21, "body": None},
    ],
    "account_queries": [
        {"request_id": 3, "params": {"nino": [OTHER, None, LISTED]}},
        {"request_id": 6, "params": {"nino": [OTHER]}},
        {"request_id": 22, "params": {"nino": None}},
    ],
    "claimant_checks": [
        {"request_id": 4, "nino": f"{LISTED}\n"},
        {"request_id": 23, "nino": None, "ts": timestamp_at(days=1)},
    ],
    "provider_calls": [
        {"request_id": 5, "nino": LISTED},
        {"request_id": 1},
        {"request_id": 24, "nino": "junk"},
    ],
    "provider_replies": [
        {
            "reply_id": 1,
            "request_id": 6,
            "nino": OTHER,
            "response_body": f"<no>{OTHER} or {LISTED}</no>",
        },
        {"reply_id": 2, "request_id": 6, "nino": OTHER},
        {
            "reply_id": 3,
            "request_id": 7,
            "transport_error": f"GET /claimants/{LISTED} failed",
        },
        {"reply_id": 4, "request_id": 20, "nino": OTHER},
    ],
    "service_logs": [
        {"log_id": 8, "message": f"For NINO [{LISTED}], done"},
        {"log_id": 1, "message": OTHER},
    ],
}


def read_ids_by_log(spark, data_dir: str) -> dict[str, list[int]]:
    return {
        log: [
            row[0]
            for row in collect_sorted_rows(read_table(spark, data_dir, log), id_col)
        ]
        for log, id_col in ROW_ID_COLUMNS.items()
    }


@pytest.mark.usefixtures("far_from_utc")
def test_erases_only_matching_rows_and_their_related_requests(
    spark, input_dir, output_dir, tmp_path
):
    for log, rows in LOGS.items():
        write_input_file(input_dir, log, rows)
    input_snapshot = {file: file.read_bytes() for file in Path(input_dir).glob("*/*")}
    people_df = create_df(
        spark, "nino string", [("ab 000001 c",), (LISTED,), ("junk",), (None,)]
    )
    erase_people(spark, input_dir, output_dir, people=people_df)
    manifest_df = erase_people(spark, input_dir, output_dir, people=people_df)

    assert read_ids_by_log(spark, output_dir) == {
        "access_log": [8, 20, 20],
        "applications": [20, 21],
        "account_queries": [22],
        "claimant_checks": [23],
        "provider_calls": [24],
        "provider_replies": [20],
        "service_logs": [1],
    }
    first_day = date(2025, 2, 3)
    second_day = date(2025, 2, 4)
    assert collect_sorted_rows(manifest_df) == [
        ("access_log", first_day, 6, 3, 3),
        ("account_queries", first_day, 3, 2, 1),
        ("applications", first_day, 4, 2, 2),
        ("claimant_checks", first_day, 1, 1, 0),
        ("claimant_checks", second_day, 1, 0, 1),
        ("provider_calls", first_day, 3, 2, 1),
        ("provider_replies", first_day, 4, 3, 1),
        ("service_logs", first_day, 2, 1, 1),
    ]
    assert input_snapshot == {
        file: file.read_bytes() for file in Path(input_dir).glob("*/*")
    }

    people_df.write.parquet(str(tmp_path / "people"))
    rerun_manifest_df = erase_people(spark, output_dir, people=str(tmp_path / "people"))
    assert collect_sorted_rows(
        rerun_manifest_df.groupBy().sum("rows_erased", "rows_kept")
    ) == [(0, 10)]


def test_rejects_overwriting_input_dir(spark, input_dir):
    with pytest.raises(ValueError, match="other than its input"):
        erase_people(spark, input_dir, f"file://{input_dir}/")
