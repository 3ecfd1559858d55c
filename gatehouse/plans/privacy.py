"""Redact PII from diagnostic logs and audit the personal data that is stored."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from gatehouse.functions.json_values import get_top_level_string
from gatehouse.functions.nino import (
    NINO_PATTERN,
    SEPARATED_NINO_PATTERN,
    count_matches,
    find_ninos,
    mask,
    person_key,
)
from gatehouse.functions.text import concat_message, anchor_pattern
from gatehouse.functions.times import MINUTE, is_on_days, logged_late, utc_day
from gatehouse.operators import privacy
from gatehouse.operators.endpoints import (
    CHECK_CLAIMANT,
    QUERY_ACCOUNT,
    Endpoint,
    is_forwarded,
)
from gatehouse.operators.outbox import canonical_json, claimant_request
from gatehouse.operators.outcomes import ANSWERED, PASSED
from gatehouse.operators.registry import queried_ninos
from gatehouse.operators.skew import fan_out
from gatehouse.plans.inputs import (
    read_accepted_requests,
    read_admitted_requests,
    deduplicate_replies,
    read_replies,
)
from gatehouse.records.application import FIELD_RULES
from gatehouse.records.exchange import CREATE, SUBMISSION_OPERATIONS
from gatehouse.records.rules import Rule
from gatehouse.sources.sinks import (
    append_new_rows,
    resolve_output_dir,
    overwrite_partitions,
    replace_table,
)
from gatehouse.sources.storage import checkpoint_df
from gatehouse.sources.tables import read_table

# Matching just one character of an email's local part finds the same number of addresses and runs in linear time.
LEAK_PATTERNS = {
    "nino": NINO_PATTERN,
    "split_nino": SEPARATED_NINO_PATTERN,
    "email": "[A-Za-z0-9._+-]@[A-Za-z0-9.-]+",
}

ARCHIVE_LATENESS_THRESHOLD = 10 * MINUTE


def redact_identifiers(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``redacted_logs``, a shareable copy of the service log with every NINO masked."""
    logs = read_table(spark, input_dir, "service_logs")
    redacted = privacy.redact_identifiers(logs, ["message"]).withColumnRenamed(
        "message", "redacted"
    )
    written = replace_table(
        redacted, f"{resolve_output_dir(spark, output_dir, 'redaction')}/redacted_logs"
    )
    return written.select("log_id", "redacted", "hits")


def attach_correlation_id(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the correlation ID from the headers of each request in the access log."""
    access_log = read_table(spark, input_dir, "access_log")
    return privacy.attach_correlation_id(access_log).select(
        "request_id", "correlation_id"
    )


def identifier_leak_scan(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count PII in service logs and replies: NINOs that masking covers, plus the split NINOs and emails it misses."""
    log_leaks = _count_leaks(
        read_table(spark, input_dir, "service_logs"), "log_id", ["message"]
    )
    reply_leaks = _count_leaks(
        read_table(spark, input_dir, "provider_replies"),
        "reply_id",
        ["response_body", "transport_error"],
    )
    return log_leaks.unionByName(reply_leaks)


def _count_leaks(
    rows: DataFrame, id_column: str, source_columns: Sequence[str]
) -> DataFrame:
    scans = {
        f"{source}_{kind}": (source, kind)
        for source in source_columns
        for kind in LEAK_PATTERNS
    }
    match_counts = (
        when(isnotnull(source), count_matches(col(source), LEAK_PATTERNS[kind])).alias(
            name
        )
        for name, (source, kind) in scans.items()
    )
    totals = (
        struct(
            lit(source).alias("source"),
            lit(kind).alias("kind"),
            count(name).alias("scanned"),
            count_if(col(name) > 0).alias("affected"),
            zeroifnull(F.sum(name)).alias("matches"),
        )
        for name, (source, kind) in scans.items()
    )
    distinct_rows = fan_out(rows).select(id_column, *match_counts).distinct()
    return distinct_rows.agg(array(*totals).alias("totals")).select(inline("totals"))


def build_audit_trail(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    show_nino: bool = True,
    show_payload: bool = False,
    validate: bool = True,
    rules: Sequence[Rule] = FIELD_RULES,
) -> DataFrame:
    """Write ``audit_trail``, partitioned by day, with one entry per accepted create request and per submission reply.

    ``show_nino`` prefixes each entry with the NINO. ``show_payload`` includes the JSON payload that was sent.
    """
    payload = (
        canonical_json(col("record")) if show_payload else lit(None).cast("string")
    )
    accepted = read_accepted_requests(
        spark, input_dir, CREATE, validate=validate, rules=rules, payload=payload
    )
    attempts = accepted.withColumns(
        {
            "source": lit("application"),
            "source_id": col("request_id"),
            "message": lit("Trying to create an account"),
        }
    )
    status_text = coalesce(
        concat(lit(" returned "), col("upstream_status").cast("string")), lit(" failed")
    )
    replies = deduplicate_replies(
        read_replies(spark, input_dir, *SUBMISSION_OPERATIONS),
        "request_id",
        "ts",
        "nino",
        lit("reply").alias("source"),
        concat_message(col("operation"), status_text).alias("message"),
    ).withColumnRenamed("reply_id", "source_id")
    events = checkpoint_df(
        attempts.unionByName(replies, allowMissingColumns=True)
    ).withColumn("day", utc_day("ts"))
    audit_trail = privacy.build_audit_trail(
        events, read_table(spark, input_dir, "access_log"), show_nino
    )
    written = overwrite_partitions(
        audit_trail,
        f"{resolve_output_dir(spark, output_dir, 'audit')}/audit_trail",
        ["day"],
    )
    return written.select(
        "source", "source_id", "request_id", "ts", "entry", "private_entry"
    )


def audit_lookups(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    show_nino: bool = True,
) -> DataFrame:
    """Write forwarded account queries and claimant checks, with outcomes, to ``lookup_audit``, partitioned by day.

    Each request gets a ``sent`` entry, plus a ``failed`` entry on failure or an ``answered`` entry for a successful
    check. NINOs are masked in ``private_entry``. When ``show_nino`` is false, ``entry`` equals ``private_entry``.
    """
    access_log, replies = (
        read_table(spark, input_dir, name)
        for name in ("access_log", "provider_replies")
    )

    def build_entries(
        endpoint: Endpoint, nino_prefix: Column, **messages: Column
    ) -> DataFrame:
        responses = endpoint.respond(
            read_admitted_requests(endpoint, input_dir, access_log).filter(
                is_forwarded()
            ),
            replies,
        )
        stages = (
            struct(lit(name).alias("stage"), text.alias("message"))
            for name, text in messages.items()
        )
        masked = mask(col("message"))
        entry = (
            concat_message(when(col("stage") == ANSWERED, nino_prefix), col("message"))
            if show_nino
            else masked
        )
        return (
            responses.select("*", inline(array(*stages)))
            .filter(isnotnull("message"))
            .withColumns(
                {
                    "operation": lit(endpoint.operation),
                    "entry": entry,
                    "private_entry": masked,
                }
            )
            .select(
                "operation",
                "request_id",
                "stage",
                "ts",
                "entry",
                "private_entry",
                utc_day("ts").alias("day"),
            )
        )

    outcome = col("outcome")
    body = col("response_body")
    request = claimant_request()
    query_entries = build_entries(
        QUERY_ACCOUNT,
        lit(""),
        sent=concat_message("Trying to query account: ", col("resource")),
        failed=when(outcome != PASSED, col("body")),
    )
    suffix = concat_message(
        ", transactionId: ",
        request["transaction_id"],
        ", thresholdAmount: ",
        request["threshold_amount"],
    )
    cause = mask(
        when(isnull("upstream_status"), col("transport_error")).otherwise(body)
    )
    check_entries = build_entries(
        CHECK_CLAIMANT,
        concat_message("For NINO [", col("nino"), "], "),
        sent=concat_message("Trying to query claimant status: ", request["path"]),
        answered=when(
            outcome == ANSWERED,
            concat_message("Claimant check returned 200 with details: ", body, suffix),
        ),
        failed=when(
            outcome != ANSWERED,
            concat_message(
                "Could not perform claimant check: ", outcome, ", ", cause, suffix
            ),
        ),
    )
    path = f"{resolve_output_dir(spark, output_dir, 'audit')}/lookup_audit"
    return overwrite_partitions(
        query_entries.unionByName(check_entries), path, ["day"]
    ).drop("day")


def load_service_logs(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse log prefixes, match each line to its request and append to ``service_log``, partitioned by day.

    The load is idempotent: lines already in the table are skipped.
    """
    parsed_logs = privacy.split_log_prefixes(
        read_table(spark, input_dir, "service_logs").distinct()
    )
    matched_requests = privacy.match_logs_to_requests(
        parsed_logs, read_table(spark, input_dir, "access_log")
    )
    enriched_logs = parsed_logs.join(matched_requests, "log_id", "left").withColumn(
        "day", utc_day("ts")
    )
    path = f"{resolve_output_dir(spark, output_dir, 'service-log')}/service_log"
    return append_new_rows(
        enriched_logs, path, ["day", "log_id"], partition_by=["day"]
    ).drop("day")


def archive_provider_replies(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    days: Sequence[date] = (),
) -> DataFrame:
    """Write deduplicated, redacted replies to ``archive``, and input and archived row counts to ``manifest``.

    Both tables are partitioned by day. Only the partitions for ``days`` (default: all days in the input)
    are overwritten.
    """
    base_dir = resolve_output_dir(spark, output_dir, "archive")
    replies = read_table(spark, input_dir, "provider_replies").withColumn(
        "day", utc_day("ts")
    )
    if days:
        replies = replies.filter(is_on_days("ts", days))
    redacted = privacy.redact_identifiers(
        replies.drop("nino").distinct(), ["response_body", "transport_error"]
    )
    archive = overwrite_partitions(
        redacted.withColumnRenamed("hits", "masked"), f"{base_dir}/archive", ["day"]
    )
    if days:
        archive = archive.filter(col("day").isin(*days))
    archive_counts = archive.groupBy("day", "operation").agg(
        count("*").alias("rows_kept"),
        count_if(logged_late(ARCHIVE_LATENESS_THRESHOLD)).alias("late_rows"),
        F.sum("masked").alias("masked"),
    )
    input_counts = replies.groupBy("day", "operation").agg(count("*").alias("rows_in"))
    return overwrite_partitions(
        input_counts.join(archive_counts, ["day", "operation"], "left").fillna(0),
        f"{base_dir}/manifest",
        ["day"],
    )


def person_activity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize each NINO's activity across the logs, for support enquiries and data access requests."""
    sources = {
        "applications": (
            "applications",
            "request_id",
            array(get_top_level_string(col("body"), "nino")),
        ),
        "queries": ("account_queries", "request_id", queried_ninos()),
        "checks": ("claimant_checks", "request_id", array("nino")),
        "log_lines": ("service_logs", "log_id", find_ninos(col("message"))),
    }
    mentions = reduce(
        DataFrame.unionByName,
        (
            _extract_nino_mentions(
                read_table(spark, input_dir, table), source, id_column, raw_ninos
            )
            for source, (table, id_column, raw_ninos) in sources.items()
        ),
    )
    activity = (
        mentions.distinct()
        .groupBy("nino")
        .agg(
            *(count_if(col("source") == source).alias(source) for source in sources),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
    account_holders = read_table(spark, input_dir, "accounts").select(
        "nino", lit(True).alias("registered")
    )
    return activity.join(account_holders, "nino", "left").fillna(False, ["registered"])


def _extract_nino_mentions(
    rows: DataFrame, source: str, id_column: str, raw_ninos: Column
) -> DataFrame:
    return (
        rows.select(
            col(id_column).alias("row_id"), "ts", explode(raw_ninos).alias("typed")
        )
        .select(
            lit(source).alias("source"),
            "row_id",
            "ts",
            person_key(col("typed")).alias("nino"),
        )
        .filter(col("nino").rlike(anchor_pattern(NINO_PATTERN)))
    )
