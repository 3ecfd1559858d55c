import os
from pathlib import Path

import pytest

from gatehouse.cli import COMMANDS
from gatehouse.session import build_session, session_settings
from gatehouse.sources import storage
from tests.awkward import write_edge_case_tables
from tests.builders import write_input_file, collect_sorted_rows
from tests.settings import LARGE_DATA_SETTINGS, NON_UTC_SETTINGS


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        # On tiny inputs the JVM's optimising compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("gatehouse tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    edge_case_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(edge_case_dir)
    return str(edge_case_dir)


@pytest.fixture
def as_if_large(spark):
    with session_settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture
def far_from_utc(spark):
    with session_settings(spark, NON_UTC_SETTINGS):
        yield


@pytest.fixture
def input_dir(spark, tmp_path) -> str:
    return str(tmp_path / "input")


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def scratch_tables(tmp_path, monkeypatch):
    """Redirect staging tables to an isolated directory and return a function that counts them."""
    monkeypatch.setattr(storage, "shared_folder", lambda spark: str(tmp_path))
    return lambda: len(list(tmp_path.glob("stage-*")))


@pytest.fixture
def report(spark, input_dir):
    """Return a function that runs a command and collects its sorted rows. Input log rows are written twice."""

    def run_command(command: str, **tables: list[dict]) -> list[tuple]:
        for table, rows in tables.items():
            write_input_file(
                input_dir,
                table,
                (
                    rows
                    if table in ("accounts", "claimants", "proposed_rules")
                    else rows * 2
                ),
            )
        return collect_sorted_rows(COMMANDS[command](spark, input_dir))

    return run_command
