"""Tests for the command-line interface. All rows are synthetic."""

import json
from datetime import date

import pytest

from gatehouse.cli import COMMANDS, build_parser, run_command
from tests.builders import body, write_input_file, collect_sorted_rows


def run_cli(spark, *argv):
    return run_command(spark, build_parser().parse_args(argv))


def test_every_command_has_help_text(capsys):
    parser = build_parser()
    for name in COMMANDS:
        with pytest.raises(SystemExit):
            parser.parse_args([name, "--help"])
        assert "--input" in capsys.readouterr().out
        assert name in parser.format_help()


def test_parses_date_arguments():
    path_args = ["--input", "in", "--output", "out"]
    parser = build_parser()
    assert parser.parse_args(
        ["archive_provider_replies", *path_args, "--days", "2025-02-03"]
    ).days == [date(2025, 2, 3)]
    assert parser.parse_args(
        ["resume_daily_intake", *path_args, "--before", "2025-02-03"]
    ).before == date(2025, 2, 3)


def test_report_accepts_rules_and_flags_and_writes_output(
    spark, input_dir, output_dir, tmp_path
):
    write_input_file(input_dir, "applications", [{"request_id": 1, "body": body()}])
    rules_path = tmp_path / "rules.json"
    rules_path.write_text(json.dumps([{"path": "/surname", "max_length": 2}]))
    command = ["screen_applications", "--input", input_dir, "--rules", str(rules_path)]
    assert collect_sorted_rows(
        run_cli(spark, *command, "--no-validate"), "verdict"
    ) == [("accepted",)]
    run_cli(spark, *command, "--output", output_dir)
    assert collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/screen_applications"), "verdict"
    ) == [("contract",)]


def test_runs_streaming_command(spark, input_dir, output_dir):
    write_input_file(input_dir, "provider_replies", [{"reply_id": 1}])
    incidents_df = run_cli(
        spark,
        "stream_alert_incidents",
        "--input",
        input_dir,
        "--output",
        output_dir,
        "--files-per-batch",
        "1",
    )
    assert collect_sorted_rows(incidents_df, "alert") == [("create_call",)]
