"""Input readers and deduplication helpers shared across plans."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when

from gatehouse import __version__
from gatehouse.functions.json_values import get_top_level_string
from gatehouse.operators.endpoints import Endpoint
from gatehouse.operators.exchanges import pair_exchanges
from gatehouse.operators.privacy import (
    attach_correlation_id,
    validate_forwardable_header,
)
from gatehouse.operators.screen import is_accepted, screen_applications
from gatehouse.operators.skew import fan_out
from gatehouse.records.application import FIELD_RULES
from gatehouse.records.exchange import SUBMISSION_OPERATIONS, is_operation
from gatehouse.records.rules import Rule
from gatehouse.sources.derived import refresh_derived_table
from gatehouse.sources.tables import SCHEMAS, read_table, table_path

SCREENED_DIR_CONFIG_KEY = "spark.gatehouse.screened.dir"


def read_raw_applications(
    spark: SparkSession, input_dir: str, *operations: str
) -> DataFrame:
    """Read application rows for the given operations (all by default), repartitioned for parallel decoding."""
    applications = read_table(spark, input_dir, "applications")
    return fan_out(
        applications.filter(is_operation(*operations)) if operations else applications
    )


def read_screened_rows(
    spark: SparkSession,
    input_dir: str,
    *operations: str,
    validate: bool = True,
    rules: Sequence[Rule] = FIELD_RULES,
) -> DataFrame:
    """Read application rows with their screening verdicts, including duplicates.

    If ``SCREENED_DIR_CONFIG_KEY`` is set on the session, each log file is screened once and cached in that directory.
    Later jobs then parse only newly arrived files, and read only the verdict partitions and columns they need.
    """
    screen = partial(screen_applications, validate=validate, rules=rules)
    cache_dir = spark.conf.get(SCREENED_DIR_CONFIG_KEY, None)
    if not cache_dir:
        return screen(read_raw_applications(spark, input_dir, *operations))
    screened = refresh_derived_table(
        spark,
        cache_dir,
        table_path(input_dir, "applications"),
        SCHEMAS["applications"],
        recipe=repr((__version__, validate, tuple(rules))),
        derive=lambda df: screen(fan_out(df)),
        partition_by=["verdict"],
    )
    return screened.filter(is_operation(*operations)) if operations else screened


def deduplicate_requests(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``request_id`` and the given columns first, then deduplicate by ``request_id``."""
    return df.select("request_id", *columns).dropDuplicates(["request_id"])


def deduplicate_replies(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``reply_id`` and the given columns first, then drop duplicate rows."""
    return df.select("reply_id", *columns).distinct()


def read_accepted_requests(
    spark: SparkSession,
    input_dir: str,
    *operations: str,
    validate: bool = True,
    rules: Sequence[Rule] = FIELD_RULES,
    **columns: Column,
) -> DataFrame:
    """Read deduplicated accepted applications: ``request_id``, ``ts``, the normalised ``nino`` and any extra columns."""
    accepted = read_screened_rows(
        spark, input_dir, *operations, validate=validate, rules=rules
    ).filter(is_accepted())
    return deduplicate_requests(
        accepted,
        "ts",
        "nino",
        *(column.alias(name) for name, column in columns.items()),
    )


def read_correlated_access_log(
    spark: SparkSession, input_dir: str, header: str
) -> DataFrame:
    """Read the access log, adding the value of ``header`` as the ``correlation_id`` to forward with each request."""
    return attach_correlation_id(
        read_table(spark, input_dir, "access_log"),
        name=validate_forwardable_header(header),
    )


def read_admitted_requests(
    endpoint: Endpoint,
    input_dir: str,
    access_log: DataFrame,
    validate: bool = True,
    rules: Sequence[Rule] = FIELD_RULES,
) -> DataFrame:
    """Read an endpoint's deduplicated requests, each marked as rejected by the gateway or ready to forward."""
    spark = access_log.sparkSession
    if endpoint.operation in SUBMISSION_OPERATIONS:
        requests = read_screened_rows(
            spark, input_dir, endpoint.operation, validate=validate, rules=rules
        )
    else:
        requests = read_table(spark, input_dir, endpoint.table)
    return endpoint.admit(requests, access_log)


def raw_string_field(key: str) -> Column:
    """Extract a raw top-level string field from a screened row, even if other parts of the body are invalid."""
    return when(isnotnull("sent"), col("sent")[key]).otherwise(
        get_top_level_string(col("body"), key)
    )


def read_replies(spark: SparkSession, input_dir: str, *operations: str) -> DataFrame:
    """Read provider replies for the given operations, including duplicates."""
    return read_table(spark, input_dir, "provider_replies").filter(
        is_operation(*operations)
    )


def read_exchanges(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read deduplicated provider calls, each paired with the reply that completed it."""
    return pair_exchanges(
        read_table(spark, input_dir, "provider_calls"),
        read_table(spark, input_dir, "provider_replies"),
    )
