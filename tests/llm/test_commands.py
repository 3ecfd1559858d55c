"""Tests for the CLI, including checks of the deduplication output against reference SQL."""

import duckdb
import pyarrow.parquet as pq
import pytest

from gatehouse.llm.__main__ import COMMANDS, main
from gatehouse.llm.expected import (
    NEAR_DUPLICATE_GROUPS_SQL,
    REPEATED_PASSAGE_REMOVALS_SQL,
)
from gatehouse.sources.tables import table_path
from tests.compare import assert_tables_equal

SQL_BY_COMMAND = {
    "near_duplicate_groups": NEAR_DUPLICATE_GROUPS_SQL,
    "repeated_passage_removals": REPEATED_PASSAGE_REMOVALS_SQL,
}


def test_help_lists_every_command(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(command.__name__ in help_text for command in COMMANDS)


@pytest.mark.usefixtures("spark")
@pytest.mark.parametrize("command", SQL_BY_COMMAND)
def test_output_matches_reference_sql(command, sample_dir, output_dir):
    main([command, "--input", sample_dir, "--output", output_dir])
    with duckdb.connect() as connection:
        connection.read_parquet(table_path(sample_dir, "documents")).create_view(
            "documents"
        )
        assert_tables_equal(
            pq.read_table(output_dir),
            connection.sql(SQL_BY_COMMAND[command]).to_arrow_table(),
        )
