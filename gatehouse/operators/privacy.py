"""PII redaction, correlation IDs and audit entries."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    get,
    isnotnull,
    isnull,
    lit,
    regexp_extract,
    struct,
    when,
)

from gatehouse.functions.nino import MASK_TOKEN, NINO_PATTERN, count_matches, mask
from gatehouse.functions.text import concat_message
from gatehouse.functions.times import MINUTE, shift_timestamp
from gatehouse.operators.ordered import last_before, ordered_scan
from gatehouse.operators.skew import lookup_join
from gatehouse.sources.storage import stage

CORRELATION_HEADER = "X-Correlation-ID"
CREDENTIAL_HEADERS = ("authorization", "proxy-authorization", "cookie")

_LOG_PREFIXES = r"(?s)\A(For NINO \[(.*?)\], )?(for CorrelationId (.*?), )?(.*)"


def redact_identifiers(
    df: DataFrame,
    columns: Sequence[str],
    pattern: str = NINO_PATTERN,
    token: str = MASK_TOKEN,
) -> DataFrame:
    """Mask identifiers in the given text columns and add ``hits``, the number of replacements per row."""
    match_count = sum((count_matches(col(name), pattern) for name in columns), lit(0))
    return df.withColumns(
        {
            "hits": match_count,
            **{name: mask(col(name), pattern, token) for name in columns},
        }
    )


def attach_correlation_id(
    df: DataFrame, headers_col: str = "headers", name: str = CORRELATION_HEADER
) -> DataFrame:
    """Add ``correlation_id`` from the first header that exactly matches ``name``, even if its value is empty."""
    position = array_position(col(headers_col)["name"], name).cast("int")
    return df.withColumn("correlation_id", get(col(headers_col)["value"], position - 1))


def validate_forwardable_header(header: str) -> str:
    """Return the header name if it can be forwarded to a provider. Raise ``ValueError`` for credential headers."""
    if header.strip().lower() in CREDENTIAL_HEADERS:
        raise ValueError(f"The caller's {header} header is never passed on.")
    return header


def correlation_ids(access_log_df: DataFrame) -> DataFrame:
    """Return one ``correlation_id`` per ``request_id``, omitting requests that have none."""
    ids_df = attach_correlation_id(access_log_df).select("request_id", "correlation_id")
    return ids_df.filter(isnotnull("correlation_id")).dropDuplicates(["request_id"])


def audit_entry(show_nino: bool) -> Column:
    """Format an audit entry from ``message``, with a ``correlation_id`` prefix and ``payload`` suffix if present.

    If ``show_nino`` is true, the entry starts with the NINO. Otherwise it is omitted and payload NINOs are masked.
    """
    correlation_prefix = concat(lit("for CorrelationId "), "correlation_id", lit(", "))
    payload_suffix = concat(lit(". Payload: "), "payload")
    if show_nino:
        return concat_message(
            "For NINO [",
            col("nino"),
            "], ",
            correlation_prefix,
            col("message"),
            payload_suffix,
        )
    return concat_message(correlation_prefix, col("message"), mask(payload_suffix))


def build_audit_trail(
    events_df: DataFrame, access_log_df: DataFrame, show_nino: bool = True
) -> DataFrame:
    """Format each event's ``nino``, ``message`` and ``payload`` as ``entry`` and a redacted ``private_entry``."""
    return (
        lookup_join(events_df, correlation_ids(access_log_df), ["request_id"])
        .withColumns(
            {
                "entry": audit_entry(show_nino),
                "private_entry": audit_entry(show_nino=False),
            }
        )
        .drop("nino", "message", "payload", "correlation_id")
    )


def split_log_prefixes(logs_df: DataFrame) -> DataFrame:
    """Parse ``message`` into ``nino``, ``correlation_id`` and masked ``text``. Missing or partial prefixes are null."""
    nino_prefix, nino, id_prefix, corr_id, text = (
        regexp_extract("message", _LOG_PREFIXES, i) for i in range(1, 6)
    )
    cols = {
        "nino": when(nino_prefix != "", nino),
        "correlation_id": when(id_prefix != "", corr_id),
        "text": mask(text),
    }
    return logs_df.withColumns(cols).drop("message")


def match_logs_to_requests(
    logs_df: DataFrame, access_log_df: DataFrame, tolerance: timedelta = MINUTE
) -> DataFrame:
    """As-of join each distinct ``log_id`` to the latest ``request_id`` with the same correlation ID.

    The request must be at most ``tolerance`` earlier than the log line. Unmatched log lines are dropped.
    """
    requests_df = (
        attach_correlation_id(access_log_df)
        .select("correlation_id", "ts", "request_id")
        .distinct()
    )
    events_df = logs_df.select("correlation_id", "ts", "log_id").unionByName(
        requests_df, allowMissingColumns=True
    )
    last_request = last_before(when(isnull("log_id"), struct("ts", "request_id")))
    events_df = stage(events_df.filter(col("correlation_id") != ""))
    # Requests have a null log_id and nulls sort first, so they precede log lines with the same timestamp.
    return (
        ordered_scan(
            events_df,
            ["correlation_id"],
            ["ts", "log_id", "request_id"],
            last=last_request,
        )
        .filter(
            isnotnull("log_id") & (col("ts") <= shift_timestamp("last.ts", tolerance))
        )
        .select("log_id", "last.request_id")
    )
