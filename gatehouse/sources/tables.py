"""Schemas and readers for the gateway's input tables.

Each table is a Parquet file or directory named ``<table_name>.parquet``. Log delivery is at-least-once:
rows with the same id are exact duplicates. Jobs deduplicate after selecting the columns they need,
so that request and reply bodies are not shuffled.
"""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "access_log": """
        request_id bigint, ts timestamp, logged_at timestamp, method string, path string, caller string,
        headers array<struct<name: string, value: string>>, auth_provider string, auth_reason string""",
    "applications": "request_id bigint, ts timestamp, logged_at timestamp, operation string, body string",
    "account_queries": "request_id bigint, ts timestamp, resource string, params map<string, array<string>>",
    "claimant_checks": "request_id bigint, ts timestamp, nino string, transaction_id string, threshold double",
    "provider_calls": "request_id bigint, ts timestamp, logged_at timestamp, operation string, nino string",
    "provider_replies": """
        reply_id bigint, request_id bigint, ts timestamp, logged_at timestamp, operation string, nino string,
        upstream_status int, response_body string, transport_error string, elapsed_ns bigint""",
    "accounts": "nino string, account_number string, opened_at timestamp, email string, blocked boolean",
    "account_transactions": "entry_id bigint, nino string, ts timestamp, amount decimal(18,2)",
    "claimants": "nino string, earnings decimal(18,2)",
    "service_logs": "log_id bigint, ts timestamp, severity string, message string",
    "proposed_rules": "rule_id bigint, path string, min_length int, max_length int, pattern string",
}


def table_path(input_dir: str, table_name: str) -> str:
    """Return the path of a table in an input directory."""
    return f"{input_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, input_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema, without deduplicating it."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(input_dir, table_name)
    )


def read_stream(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a table as a file stream, processing the oldest files first."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Using a glob allows the path to be a single file, or a directory that does not exist yet.
    return reader.parquet(f"{input_dir}/{{{table_name}.parquet}}")
