"""Tests for reports that share materialized screening results. All personal data is synthetic."""

import os
from functools import partial
from pathlib import Path
from urllib.parse import urlsplit

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, struct, to_json

from gatehouse.cli import COMMANDS, build_parser, run_command
from gatehouse.plans.inputs import SCREENED_DIR_CONFIG_KEY, read_screened_rows
from gatehouse.records.rules import FieldRule
from gatehouse.session import session_settings
from gatehouse.sources import derived
from gatehouse.sources.derived import refresh_derived_table
from gatehouse.sources.sinks import run_writes_concurrently
from gatehouse.sources.tables import SCHEMAS, table_path
from tests.builders import body, write_input_file, make_nino, collect_sorted_rows


@pytest.fixture
def store(spark, tmp_path):
    with session_settings(spark, {SCREENED_DIR_CONFIG_KEY: str(tmp_path / "store")}):
        yield tmp_path / "store"


def count_committed_tables(store_dir: Path) -> int:
    return len(list(store_dir.glob("*/*/_SUCCESS")))


def corrupt_file(file: Path) -> None:
    """Corrupt a file, preserving its size and mtime so it looks unchanged but fails if read again."""
    original_stat = file.stat()
    file.write_bytes(b"?" * original_stat.st_size)
    os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


@pytest.mark.usefixtures("far_from_utc")
def test_materialized_rows_match_recomputed_rows(spark, awkward_dir, tmp_path):
    def collect_screened_rows(*operations):
        return collect_sorted_rows(
            read_screened_rows(spark, awkward_dir, *operations), to_json(struct("*"))
        )

    expected = collect_screened_rows(), collect_screened_rows("create")
    with session_settings(spark, {SCREENED_DIR_CONFIG_KEY: str(tmp_path)}):
        assert (collect_screened_rows(), collect_screened_rows("create")) == expected
    assert count_committed_tables(tmp_path) == 1


def test_new_files_and_changed_settings_trigger_screening(spark, input_dir, store):
    def collect_verdicts(**settings):
        return collect_sorted_rows(
            read_screened_rows(spark, input_dir, **settings), "request_id", "verdict"
        )

    write_input_file(input_dir, "applications", [])
    assert collect_verdicts() == []
    write_input_file(input_dir, "applications", [{"request_id": 1, "body": body()}])
    assert collect_verdicts() == collect_verdicts() == [(1, "accepted")]
    strict_rules = [FieldRule("/surname", max_length=1)]
    assert collect_verdicts(rules=strict_rules) == [(1, "contract")]
    assert collect_verdicts(rules=strict_rules, validate=False) == [(1, "accepted")]
    assert count_committed_tables(store) == 4


def test_only_new_and_rewritten_files_are_screened(spark, input_dir, store):
    def collect_verdicts():
        return collect_sorted_rows(
            read_screened_rows(spark, input_dir), "request_id", "verdict"
        )

    def write_application_file(request_id: int, payload: str) -> Path:
        existing_files = set(Path(input_dir).glob("applications.parquet/*"))
        write_input_file(
            input_dir, "applications", [{"request_id": request_id, "body": payload}] * 2
        )
        [file] = set(Path(input_dir).glob("applications.parquet/*")) - existing_files
        return file

    unchanged_file = write_application_file(1, body())
    rewritten_file = write_application_file(2, "{")
    assert collect_verdicts() == [(1, "accepted")] * 2 + [(2, "no_json")] * 2

    corrupt_file(unchanged_file)
    new_file = write_application_file(3, "[]")
    assert (
        collect_verdicts()
        == [(1, "accepted")] * 2 + [(2, "no_json")] * 2 + [(3, "decode")] * 2
    )

    rewritten_file.write_bytes(new_file.read_bytes())
    assert (
        collect_verdicts()
        == collect_verdicts()
        == [(1, "accepted")] * 2 + [(3, "decode")] * 4
    )
    assert count_committed_tables(store) == 3


def get_part_dirs(df) -> set[Path]:
    return {Path(urlsplit(file).path).parents[1] for file in df.inputFiles()}


def test_small_parts_are_compacted_without_rescreening(
    spark, input_dir, store, monkeypatch
):
    monkeypatch.setattr(derived, "MAX_SMALL_PARTS", 2)
    part_counts = []
    for request_id, payload in enumerate([body(), "{", "[]", body()]):
        for file in Path(input_dir).glob("applications.parquet/*"):
            corrupt_file(file)
        write_input_file(
            input_dir, "applications", [{"request_id": request_id, "body": payload}]
        )
        screened_df = read_screened_rows(spark, input_dir)
        part_counts.append(len(get_part_dirs(screened_df)))
    assert part_counts == [1, 2, 3, 1]
    assert collect_sorted_rows(screened_df, "request_id", "verdict") == list(
        enumerate(["accepted", "no_json", "decode", "accepted"])
    )


def test_part_is_rewritten_when_most_rows_are_from_deleted_files(
    spark, input_dir, store
):
    for request_id in range(4):
        write_input_file(
            input_dir, "applications", [{"request_id": request_id, "body": body()}]
        )
    read_screened_rows(spark, input_dir)
    counts = []
    for file in sorted(Path(input_dir).glob("applications.parquet/*"))[:3]:
        file.unlink()
        screened_df = read_screened_rows(spark, input_dir)
        [part_dir] = get_part_dirs(screened_df)
        counts.append((screened_df.count(), spark.read.parquet(str(part_dir)).count()))
    assert counts == [(3, 4), (2, 4), (1, 1)]


def derived_ids(spark, input_dir: str, output_dir: str, value):
    def add_id_column(df):
        return df.withColumn("id", value.cast("bigint"))

    source_path = table_path(input_dir, "service_logs")
    return collect_sorted_rows(
        refresh_derived_table(
            spark,
            output_dir,
            source_path,
            SCHEMAS["service_logs"],
            "ids",
            add_id_column,
        ),
        "id",
    )


def test_output_of_failed_refresh_is_ignored(spark, input_dir, output_dir):
    write_input_file(input_dir, "service_logs", [{"log_id": 1}])
    with pytest.raises(PySparkException):
        derived_ids(spark, input_dir, output_dir, raise_error("stopped"))
    assert derived_ids(spark, input_dir, output_dir, col("log_id")) == [(1,)]


def test_concurrent_refreshes_do_not_duplicate_rows(spark, input_dir, output_dir):
    write_input_file(input_dir, "service_logs", [{"log_id": 1}])
    job = partial(derived_ids, spark, input_dir, output_dir, col("log_id"))
    assert [*run_writes_concurrently(spark, job, job, job), job()] == [[(1,)]] * 4


def test_report_prunes_unused_materialized_columns(spark, input_dir, tmp_path, capsys):
    write_input_file(
        input_dir,
        "applications",
        [{"request_id": i, "body": body({"/nino": make_nino(i)})} for i in range(2)],
    )
    command = [
        "shared_bank_accounts",
        "--input",
        input_dir,
        "--screened",
        str(tmp_path / "store"),
    ]
    report_df = run_command(spark, build_parser().parse_args(command))
    assert (
        collect_sorted_rows(report_df, "people") == [(2,)]
        and count_committed_tables(tmp_path / "store") == 1
    )
    report_df.explain("formatted")
    plan = capsys.readouterr().out
    assert "sortCode" in plan and not any(
        term in plan for term in ("from_json", "body", "surname")
    )


@pytest.mark.parametrize(
    ("command", "count"),
    [
        ("shared_bank_accounts", 1),
        ("duplicate_applicants", 1),
        ("linked_applicant_groups", 2),
        ("eligibility_at_application", 2),
        ("resubmission_outcomes", 0),
        ("quarantine_review_sample", 0),
    ],
)
def test_reports_respect_relaxed_validation_rules(spark, input_dir, command, count):
    bodies = [body({"/nino": make_nino(i), "/forename": "x" * 40}) for i in range(2)]
    write_input_file(
        input_dir,
        "applications",
        [{"request_id": i, "body": payload} for i, payload in enumerate(bodies)],
    )
    write_input_file(input_dir, "provider_replies", [])
    assert (
        COMMANDS[command](
            spark, input_dir, rules=[FieldRule("/forename", max_length=40)]
        ).count()
        == count
    )
