"""Tests for physical plan properties that affect job scalability."""

import re

import pytest
from pyspark.sql.functions import col, raise_error

from gatehouse.cli import COMMANDS
from gatehouse.operators.ordered import ordered_scan, total_before
from gatehouse.operators.screen import is_accepted, screen_applications
from gatehouse.sources.tables import read_table

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_screening_parses_json_once_without_shuffles_or_python_udfs(
    spark, sample_dir, plan_of
):
    accepted_df = screen_applications(
        read_table(spark, sample_dir, "applications")
    ).where(is_accepted())
    plan = plan_of(
        accepted_df.where("operation = 'create' AND nino LIKE 'A%'").select(
            "request_id", "record"
        )
    )
    assert plan.count("from_json(") == 1
    assert "EqualTo(operation,create)" in plan
    assert not re.search("Exchange|Python|Pandas", plan)


@pytest.mark.parametrize(
    "name", ["pair_exchanges", "approx_latency_percentiles", "correlation_traces"]
)
def test_unused_response_body_column_is_pruned(spark, sample_dir, plan_of, name):
    assert "response_body" not in plan_of(COMMANDS[name](spark, sample_dir))


def test_pair_exchanges_shuffles_each_log_once(spark, data_root, plan_of):
    plan = plan_of(COMMANDS["pair_exchanges"](spark, str(data_root / "sf0.1")))
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 2


def test_ordered_scan_shuffles_input_rows_once(spark, plan_of):
    df = spark.range(5000).withColumns(
        {"key": col("id") % 2, "payload": col("id").cast("string")}
    )
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput.*",
        plan_of(ordered_scan(df, ["key"], ["id"], sum=total_before(col("id")))),
    )
    assert sum("payload" in columns for columns in shuffle_inputs) == 1


def test_ordered_scan_computes_boundaries_from_key_and_order_columns_without_checkpointing(
    spark, plan_of
):
    df = spark.range(5000).withColumns(
        {"key": col("id") % 2, "payload": raise_error("read").cast("long")}
    )
    plan = plan_of(ordered_scan(df, ["key"], ["id"], sum=total_before(col("payload"))))
    assert "_cuts" in plan and "ExistingRDD" not in plan


@pytest.mark.parametrize(
    "name", ["count_errors", "fit_latency_model", "top_provider_errors"]
)
def test_response_body_is_not_shuffled(spark, sample_dir, plan_of, name):
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput.*", plan_of(COMMANDS[name](spark, sample_dir))
    )
    assert shuffle_inputs
    assert not any("response_body" in columns for columns in shuffle_inputs)


@pytest.mark.parametrize("name", ["top_provider_errors", "quarantine_review_sample"])
def test_rankings_apply_partial_limit_before_shuffle(spark, sample_dir, plan_of, name):
    assert re.search(
        r"row_number\(\), \d+, Partial", plan_of(COMMANDS[name](spark, sample_dir))
    )


@pytest.mark.parametrize(
    "name",
    [
        "threshold_sweep",
        "rolling_availability",
        "rule_change_impact",
        "heavy_hitter_ninos",
    ],
)
def test_grids_and_totals_avoid_cross_joins(spark, sample_dir, plan_of, name):
    assert not re.search(
        "Cartesian|NestedLoop", plan_of(COMMANDS[name](spark, sample_dir))
    )
