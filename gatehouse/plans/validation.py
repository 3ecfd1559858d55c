"""Application screening and validation reports."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.errors import IllegalArgumentException
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    least,
    lit,
    row_number,
    size,
    struct,
    unix_date,
    when,
    xxhash64,
)

from gatehouse.functions.json_values import as_string, get_json_field
from gatehouse.functions.numbers import safe_divide
from gatehouse.functions.times import utc_day
from gatehouse.operators import validate as checks
from gatehouse.operators.ordered import ordered_scan, total_after
from gatehouse.operators.screen import CONTRACT_VIOLATION, is_accepted
from gatehouse.plans.inputs import (
    read_accepted_requests,
    deduplicate_requests,
    read_raw_applications,
    read_screened_rows,
    raw_string_field,
)
from gatehouse.records.application import APPLICATION_FIELDS, FIELD_RULES
from gatehouse.records.rules import FieldRule, Rule
from gatehouse.records.shape import get_leaf_strings
from gatehouse.sources.storage import checkpoint_df
from gatehouse.sources.tables import read_table

UNKNOWN_SYSTEM = "(unknown)"


def screen_applications(
    spark: SparkSession,
    input_dir: str,
    *,
    validate: bool = True,
    rules: Sequence[Rule] = FIELD_RULES,
) -> DataFrame:
    """Return the verdict for each raw application, with the error message its sender would receive."""
    screened_df = read_screened_rows(spark, input_dir, validate=validate, rules=rules)
    return screened_df.select(
        "request_id", "verdict", "nino", "error_message", "error_detail"
    )


def validate_fields(
    spark: SparkSession, input_dir: str, *, rules: Sequence[Rule] = FIELD_RULES
) -> DataFrame:
    """List the length and pattern violations of each normalised application."""
    invalid_df = read_screened_rows(spark, input_dir, rules=rules).filter(
        col("verdict") == CONTRACT_VIOLATION
    )
    return invalid_df.select("request_id", inline("violations")).distinct()


def _read_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    return checks.parse_documents(read_raw_applications(spark, input_dir))


def validate_structure(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the missing, wrongly typed and undeclared keys of each raw application."""
    validated_df = checks.validate_structure(_read_documents(spark, input_dir))
    return validated_df.select("request_id", inline("violations")).distinct()


def validate_date_bounds(spark: SparkSession, input_dir: str) -> DataFrame:
    """Strictly validate each raw birth date: present, a valid date, not in the future and not before 1800."""
    validated_df = checks.validate_date_bounds(
        _read_documents(spark, input_dir), "dateOfBirth", as_of=utc_day("ts")
    )
    return validated_df.select("request_id", "result")


def summarize_violations(
    spark: SparkSession, input_dir: str, *, rules: Sequence[Rule] = FIELD_RULES
) -> DataFrame:
    """Count rejected applications per field and rule, and how often that violation is the only cause."""
    invalid_df = read_screened_rows(spark, input_dir, rules=rules).filter(
        size("violations") > 0
    )
    return checks.summarize_violations(
        deduplicate_requests(invalid_df, "ts", "verdict", "violations"), by=["verdict"]
    )


def schema_drift_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report JSON schema violations per source system, with when each was first and last seen.

    ``share_since`` is the fraction of the system's applications that have the violation, counted from its
    first occurrence. A value near 1 indicates a client change, and a small value a sporadic error.
    """
    system_id = coalesce(
        as_string(get_json_field(col("document"), "systemId")), lit(UNKNOWN_SYSTEM)
    ).alias("system_id")
    requests_df = checkpoint_df(
        deduplicate_requests(
            checks.validate_structure(_read_documents(spark, input_dir)),
            "ts",
            system_id,
            "violations",
        )
    )
    drift_df = (
        requests_df.select("system_id", "ts", inline("violations"))
        .groupBy("system_id", "path", "rule")
        .agg(
            count("*").alias("requests"),
            F.min("ts").alias("first_seen"),
            F.max("ts").alias("last_seen"),
        )
    )
    counts_by_ts_df = requests_df.groupBy(
        "system_id", col("ts").alias("first_seen")
    ).agg(count("*").alias("then"))
    traffic_df = ordered_scan(
        counts_by_ts_df, ["system_id"], ["first_seen"], later=total_after(col("then"))
    )
    share = safe_divide("requests", col("then") + col("later"))
    return drift_df.join(traffic_df, ["system_id", "first_seen"]).select(
        *drift_df.columns, share.alias("share_since")
    )


def rejection_rates_by_source(
    spark: SparkSession,
    input_dir: str,
    *,
    prior_days: int = 7,
    validate: bool = True,
    rules: Sequence[Rule] = FIELD_RULES,
) -> DataFrame:
    """Compare each source system's daily rejection rate with the preceding ``prior_days``, to detect a bad release."""
    requests_df = deduplicate_requests(
        read_screened_rows(spark, input_dir, validate=validate, rules=rules),
        utc_day("ts").alias("day"),
        coalesce(raw_string_field("systemId"), lit(UNKNOWN_SYSTEM)).alias("system_id"),
        (~is_accepted()).alias("is_rejected"),
    )
    prior_window = (
        Window.partitionBy("system_id")
        .orderBy(unix_date("day"))
        .rangeBetween(-prior_days, -1)
    )
    return (
        requests_df.groupBy("day", "system_id")
        .agg(count("*").alias("requests"), count_if("is_rejected").alias("rejected"))
        .withColumn("rate", safe_divide("rejected", "requests"))
        .withColumn(
            "prior_rate",
            safe_divide(
                F.sum("rejected").over(prior_window),
                F.sum("requests").over(prior_window),
            ),
        )
    )


def quarantine_review_sample(
    spark: SparkSession,
    input_dir: str,
    *,
    per_stratum: int = 25,
    seed: int = 0,
    validate: bool = True,
    rules: Sequence[Rule] = FIELD_RULES,
) -> DataFrame:
    """Return a deterministic sample of rejected applications, stratified by operation and verdict.

    The requests with the lowest id hashes are selected, so the sample is independent of row order and
    partitioning. ``weight`` is the number of requests that each sampled row represents.
    """
    stratum_cols = ["operation", "verdict"]
    screened_df = read_screened_rows(spark, input_dir, validate=validate, rules=rules)
    rejected_df = checkpoint_df(
        deduplicate_requests(screened_df.filter(~is_accepted()), *stratum_cols)
    )
    sample_window = Window.partitionBy(*stratum_cols).orderBy(
        xxhash64(lit(seed), "request_id"), "request_id"
    )
    sample_df = rejected_df.withColumn(
        "ticket", row_number().over(sample_window)
    ).filter(col("ticket") <= per_stratum)
    sizes_df = rejected_df.groupBy(*stratum_cols).agg(count("*").alias("stratum_size"))
    weight = safe_divide("stratum_size", least("stratum_size", lit(per_stratum)))
    return sample_df.join(sizes_df, stratum_cols).select(
        "request_id", *stratum_cols, "stratum_size", weight.alias("weight")
    )


def rule_change_impact(
    spark: SparkSession,
    input_dir: str,
    *,
    rules_per_pass: int = 100,
    validate: bool = True,
    rules: Sequence[Rule] = FIELD_RULES,
) -> DataFrame:
    """Count the previously accepted applications that each proposed field rule would reject.

    ``rules`` are the current rules. Proposed rules are also configuration, and are collected into literal
    expressions so that each pattern is compiled once per task instead of once per value.
    """
    proposals_df = read_table(spark, input_dir, "proposed_rules")
    records_df = read_accepted_requests(
        spark, input_dir, validate=validate, rules=rules, record=col("record")
    )
    proposed_rules = proposals_df.collect()
    rule_batches = [
        proposed_rules[start : start + rules_per_pass]
        for start in range(0, len(proposed_rules) or 1, rules_per_pass)
    ]
    if len(rule_batches) > 1:
        records_df = checkpoint_df(records_df)
    impact_df = reduce(
        DataFrame.unionByName,
        (_evaluate_proposed_rules(records_df, batch) for batch in rule_batches),
    )
    return (
        proposals_df.select("rule_id", "path")
        .join(impact_df, "rule_id", "left")
        .fillna(0)
    )


def _evaluate_proposed_rules(
    records_df: DataFrame, proposed_rules: Sequence[Row]
) -> DataFrame:
    values_by_path = get_leaf_strings(col("record"), APPLICATION_FIELDS)
    rule_results = []
    for row in proposed_rules:
        if row.path in values_by_path:
            value = values_by_path[row.path]
            rule = FieldRule(
                row.path,
                row.min_length,
                row.max_length,
                _valid_pattern_or_none(records_df.sparkSession, row.pattern),
            )
            fails = reduce(
                operator.or_,
                (is_violated for _, _, is_violated in rule.checks(value)),
                lit(False),
            )
            rule_results.append(
                when(value.isNotNull(), struct(lit(row.rule_id), fails))
            )
    return (
        records_df.select(
            "nino",
            inline(
                array(*rule_results).cast(
                    "array<struct<rule_id: bigint, fails: boolean>>"
                )
            ),
        )
        .groupBy("rule_id")
        .agg(
            count("*").alias("checked"),
            count_if("fails").alias("failing"),
            count_distinct(when(col("fails"), col("nino"))).alias("failing_people"),
        )
    )


def _valid_pattern_or_none(spark: SparkSession, pattern: str | None) -> str | None:
    """Return the pattern if it compiles in Java's regex engine, which Spark uses, otherwise None."""
    try:
        spark._jvm.java.util.regex.Pattern.compile(pattern or "")
    except IllegalArgumentException:
        return None
    return pattern
