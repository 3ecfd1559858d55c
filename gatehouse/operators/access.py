"""Authorise requests using the authentication service's access log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, when

TRUSTED_PROVIDERS = ("GovernmentGateway", "PrivilegedApplication")

# Authentication failure reasons by HTTP status code. Any other reason maps to 500.
REASONS_BY_STATUS = {
    401: (
        "BearerTokenExpired",
        "MissingBearerToken",
        "InvalidBearerToken",
        "SessionRecordNotFound",
    ),
    403: (
        "InsufficientConfidenceLevel",
        "InsufficientEnrolments",
        "UnsupportedAffinityGroup",
        "UnsupportedCredentialRole",
        "UnsupportedAuthProvider",
        "IncorrectCredentialStrength",
    ),
}


def classify_access(
    access_log: DataFrame, providers: Sequence[str] = TRUSTED_PROVIDERS
) -> DataFrame:
    """Add ``allowed``, and the HTTP ``status`` of denied requests. An untrusted auth provider maps to 403."""
    reason = col("auth_reason")
    allowed = reason.isNull() & col("auth_provider").isin(*providers).eqNullSafe(True)
    status = when(allowed, None).when(reason.isNull(), 403)
    for code, reasons in REASONS_BY_STATUS.items():
        status = status.when(reason.isin(*reasons), code)
    return access_log.withColumns({"allowed": allowed, "status": status.otherwise(500)})


def authorise(
    requests: DataFrame, access_log: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Add ``refusal`` to deduplicated requests: null when allowed, otherwise an HTTP status code.

    A request missing from the access log gets 401. The access log columns in ``extra_columns`` are also added.
    """
    auth_df = classify_access(access_log).select(
        "request_id", "allowed", col("status").alias("refusal"), *extra_columns
    )
    return (
        requests.join(auth_df.dropDuplicates(["request_id"]), "request_id", "left")
        .withColumn("refusal", when(isnull("allowed"), 401).otherwise(col("refusal")))
        .drop("allowed")
    )
