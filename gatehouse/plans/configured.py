"""End-to-end intake pipeline, from raw request to merged registry, configured by one schema and one validation flag."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, explode, lit

from gatehouse.operators.endpoints import (
    CREATE_ACCOUNT,
    UPDATE_ACCOUNT_EMAIL,
    admit_submissions,
    select_quarantined,
    submission_outbox,
)
from gatehouse.operators.outcomes import CREATED, UPDATED
from gatehouse.operators.privacy import CORRELATION_HEADER
from gatehouse.operators.registry import merge_confirmed, with_update_metadata
from gatehouse.plans.inputs import read_correlated_access_log, read_screened_rows
from gatehouse.records.application import APPLICATION_FIELDS, FIELD_RULES
from gatehouse.records.exchange import SUBMISSION_OPERATIONS, is_operation
from gatehouse.records.rules import Rule, build_json_schema, rules_from_json_schema
from gatehouse.sources.sinks import (
    JSON_LINES,
    resolve_output_dir,
    replace_table,
    run_writes_concurrently,
)
from gatehouse.sources.storage import checkpoint_df
from gatehouse.sources.tables import read_table

_RESPONSE_COLUMNS = (
    "request_id",
    "ts",
    "operation",
    "nino",
    "email",
    "outcome",
    "status",
    "body",
)


def run_intake(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    validate: bool = True,
    rules: Sequence[Rule] = FIELD_RULES,
    correlation_header: str = CORRELATION_HEADER,
) -> DataFrame:
    """Screen all submissions once, and write the ``outbox``, ``quarantine``, ``responses`` and merged ``registry``.

    All four tables derive from the same screening results, so they are consistent. The registry is seeded from the
    input accounts, which are not modified. Returns each request's response, whether it is ``in_outbox``, and whether
    the merge ``applied`` it as an account insert or an email update.
    """
    folder = resolve_output_dir(spark, output_dir, "intake")
    screened = read_screened_rows(
        spark, input_dir, *SUBMISSION_OPERATIONS, validate=validate, rules=rules
    )
    admitted = checkpoint_df(
        admit_submissions(
            screened, read_correlated_access_log(spark, input_dir, correlation_header)
        )
    )
    replies = read_table(spark, input_dir, "provider_replies")
    creations, updates = (
        endpoint.respond(
            admitted.filter(is_operation(endpoint.operation)), replies
        ).select(*dict.fromkeys([*_RESPONSE_COLUMNS, *endpoint.results]))
        for endpoint in (CREATE_ACCOUNT, UPDATE_ACCOUNT_EMAIL)
    )
    responses, outbox, _ = run_writes_concurrently(
        spark,
        partial(
            replace_table,
            creations.unionByName(updates, allowMissingColumns=True),
            f"{folder}/responses",
        ),
        partial(
            replace_table,
            submission_outbox(admitted),
            f"{folder}/outbox",
            file_format=JSON_LINES,
        ),
        partial(replace_table, select_quarantined(admitted), f"{folder}/quarantine"),
    )
    confirmed = (
        responses.filter(col("outcome") == outcome) for outcome in (CREATED, UPDATED)
    )
    merged = merge_confirmed(
        with_update_metadata(read_table(spark, input_dir, "accounts")), *confirmed
    )
    applied_requests = replace_table(merged, f"{folder}/registry").select(
        explode(array_compact(array("opened_by", "request_id"))).alias("request_id"),
        lit(True).alias("applied"),
    )
    return (
        responses.select("request_id", "outcome", "status", "error_detail")
        .join(
            outbox.select("request_id", lit(True).alias("in_outbox")),
            "request_id",
            "left",
        )
        .join(applied_requests, "request_id", "left")
        .fillna(False)
    )


def run_configured_intake(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare ``run_intake`` with validation ``off`` and with a ``revised`` schema, each in its own directory.

    The revised schema requires an email, drops the fifth address line and the version, and allows unknown root keys.
    """
    folder = resolve_output_dir(spark, output_dir, "configured")
    revised_schema = build_json_schema(APPLICATION_FIELDS, FIELD_RULES) | {
        "additionalProperties": True
    }
    contact_schema = revised_schema["properties"]["contactDetails"]
    contact_schema["required"].append("email")
    del (
        contact_schema["properties"]["address5"],
        revised_schema["properties"]["version"],
    )

    def run_setting(setting: str, **validation_options) -> DataFrame:
        result = run_intake(
            spark, input_dir, f"{folder}/{setting}", **validation_options
        )
        return result.select(lit(setting).alias("setting"), "*")

    runs = partial(run_setting, "off", validate=False), partial(
        run_setting, "revised", rules=tuple(rules_from_json_schema(revised_schema))
    )
    return reduce(DataFrame.unionByName, run_writes_concurrently(spark, *runs))
