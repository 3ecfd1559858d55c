"""Row-level reports on how the gateway classifies authentication results and provider replies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from gatehouse.operators import access, outcomes
from gatehouse.plans.inputs import read_replies
from gatehouse.records.exchange import CLAIMANT_CHECK, CREATE, QUERY, UPDATE_EMAIL
from gatehouse.sources.tables import read_table


def _select_verdicts(classified: DataFrame, *results: str) -> DataFrame:
    return classified.select(
        "reply_id", "outcome", "status", *results, "alert", "counted_error"
    )


def classify_access(spark: SparkSession, input_dir: str) -> DataFrame:
    """Label each inbound request as allowed or refused, with the HTTP status for its authentication result."""
    return access.classify_access(read_table(spark, input_dir, "access_log")).select(
        "request_id", "allowed", "status"
    )


def decode_replies(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse the account number from each 201 and the error object from each 400, or report why parsing failed."""
    replies = read_table(spark, input_dir, "provider_replies").filter(
        outcomes.has_status(201, 400)
    )
    new_account = col("new_account")
    declined = col("declined")
    result, quoted_body = (
        when(outcomes.has_status(201), new_account[name])
        .otherwise(declined[name])
        .alias(name)
        for name in ("result", "quoted_body")
    )
    return outcomes.parse_refusals(outcomes.parse_new_accounts(replies)).select(
        "reply_id",
        result,
        new_account["value"]["accountNumber"].alias("account_number"),
        declined["value"]["errorMessageId"].alias("error_message_id"),
        declined["value"]["errorMessage"].alias("error_message"),
        declined["value"]["errorDetail"].alias("error_detail"),
        quoted_body,
    )


def classify_creations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Classify account creation replies as created, conflict or one of five failures, with the response and alert."""
    classified = outcomes.classify_creations(read_replies(spark, input_dir, CREATE))
    return _select_verdicts(
        classified,
        "account_number",
        "error_message_id",
        "error_message",
        "error_detail",
    )


def classify_email_updates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Classify email update replies: only 200 is a success, and failures include the redacted body."""
    classified = outcomes.classify_email_updates(
        read_replies(spark, input_dir, UPDATE_EMAIL)
    )
    return _select_verdicts(
        classified, "error_message_id", "error_message", "error_detail"
    )


def classify_queries(spark: SparkSession, input_dir: str) -> DataFrame:
    """Classify query replies: pass 200 and 400 through unchanged, and map everything else to a 500."""
    return _select_verdicts(
        outcomes.classify_queries(read_replies(spark, input_dir, QUERY)),
        "body",
        "error_message",
    )


def classify_claimant_checks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Classify claimant check replies: a 200 with any valid JSON succeeds, and everything else maps to an empty 500."""
    classified = outcomes.classify_claimant_checks(
        read_replies(spark, input_dir, CLAIMANT_CHECK)
    )
    return _select_verdicts(classified, "claimant", "within_threshold")
