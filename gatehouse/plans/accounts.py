"""Account registry maintenance, lookups and reconciliation with the provider."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    col,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from gatehouse.operators import registry
from gatehouse.operators.endpoints import (
    CREATE_ACCOUNT,
    UPDATE_ACCOUNT_EMAIL,
    admit_submissions,
    is_forwarded,
)
from gatehouse.operators.ordered import (
    first_after,
    last_before,
    ordered_scan,
    total_before,
)
from gatehouse.operators.outcomes import (
    CREATED,
    UPDATED,
    has_status,
    parse_new_accounts,
)
from gatehouse.operators.screen import submitted_email
from gatehouse.operators.skew import lookup_join
from gatehouse.plans.inputs import (
    read_accepted_requests,
    deduplicate_replies,
    read_replies,
    read_screened_rows,
)
from gatehouse.records.application import FIELD_RULES
from gatehouse.records.exchange import (
    CREATE,
    SUBMISSION_OPERATIONS,
    UPDATE_EMAIL,
    is_operation,
)
from gatehouse.records.rules import Rule
from gatehouse.sources.sinks import resolve_output_dir, replace_table
from gatehouse.sources.storage import checkpoint_df, stage
from gatehouse.sources.tables import read_table
from gatehouse.sources.versioned import VersionedTable


def register_accounts(
    spark: SparkSession,
    input_dir: str,
    *,
    validate: bool = True,
    rules: Sequence[Rule] = FIELD_RULES,
) -> DataFrame:
    """Resolve accepted applications against the registry, creating at most one account per person."""
    accepted = checkpoint_df(
        read_accepted_requests(spark, input_dir, CREATE, validate=validate, rules=rules)
    )
    decisions = registry.register_accounts(
        accepted, read_table(spark, input_dir, "accounts")
    )
    return decisions.select(
        "request_id", "nino", "outcome", "status", "existing_account", "winner_id"
    )


def _email_updates(
    spark: SparkSession, input_dir: str, validate: bool, rules: Sequence[Rule]
) -> DataFrame:
    return read_accepted_requests(
        spark,
        input_dir,
        UPDATE_EMAIL,
        validate=validate,
        rules=rules,
        email=submitted_email(),
    )


def apply_email_updates(
    spark: SparkSession,
    input_dir: str,
    *,
    validate: bool = True,
    rules: Sequence[Rule] = FIELD_RULES,
) -> DataFrame:
    """Apply each account's latest accepted email, and report updates with no matching account."""
    updates = _email_updates(spark, input_dir, validate, rules)
    return registry.apply_email_updates(
        read_table(spark, input_dir, "accounts"), updates
    )


def lookup_resources(spark: SparkSession, input_dir: str) -> DataFrame:
    """Resolve account and transaction queries against the provider's tables, as of each query's timestamp."""
    tables = (
        read_table(spark, input_dir, name)
        for name in ("account_queries", "accounts", "account_transactions")
    )
    return registry.lookup_resources(*tables)


def email_history(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    validate: bool = True,
    rules: Sequence[Rule] = FIELD_RULES,
) -> DataFrame:
    """Write ``email_history``, an SCD Type 2 table of each account's email versions and validity periods.

    Version 1 is the stored address. An update starts a new version only when it changes the address.
    """
    accounts = read_table(spark, input_dir, "accounts")
    updates = checkpoint_df(_email_updates(spark, input_dir, validate, rules))
    updates = lookup_join(
        updates, accounts.select("nino", "opened_at"), ["nino"], "inner"
    )
    # The account-opening row has a null request ID and nulls sort first, so it precedes updates with the same timestamp.
    timeline = accounts.select(
        "nino", "email", col("opened_at").alias("ts")
    ).unionByName(
        updates.filter(col("ts") >= col("opened_at")).drop("opened_at"),
        allowMissingColumns=True,
    )
    order_by = ["ts", "request_id"]
    email_struct = struct("email")
    with_previous = ordered_scan(
        timeline, ["nino"], order_by, previous=last_before(email_struct)
    )
    changes = stage(
        with_previous.filter(~email_struct.eqNullSafe(col("previous"))).drop("previous")
    )
    versions = ordered_scan(
        changes,
        ["nino"],
        order_by,
        older=total_before(lit(1)),
        valid_to=first_after(col("ts")),
    )
    history = versions.select(
        "nino",
        (col("older") + 1).cast("int").alias("version"),
        "email",
        col("ts").alias("valid_from"),
        "valid_to",
        "request_id",
    )
    return replace_table(
        history, f"{resolve_output_dir(spark, output_dir, 'emails')}/email_history"
    )


def merge_registry(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    validate: bool = True,
    rules: Sequence[Rule] = FIELD_RULES,
) -> DataFrame:
    """Upsert provider-confirmed account creations and email updates into the stored ``registry``.

    The first merge is seeded from the input accounts, which are not modified. Later merges start from the
    latest registry version. Confirmed updates that match no open account are written to ``unmatched_updates``.
    """
    folder = resolve_output_dir(spark, output_dir, "registry")
    registry_table = VersionedTable(
        spark,
        f"{folder}/registry",
        f"{registry.STORED_REGISTRY_SCHEMA}, change string",
        ("nino",),
    )
    version = registry_table.latest_version() or 0
    if version:
        existing = registry_table.read().drop("change")
    else:
        existing = registry.with_update_metadata(
            read_table(spark, input_dir, "accounts")
        )

    creations, updates = _confirmed_submissions(spark, input_dir, validate, rules)
    registry_table.replace(
        registry.merge_confirmed(existing, creations, updates).drop("opened_by"),
        version + 1,
    )
    merged = registry_table.read()
    joined_updates = lookup_join(updates, merged.select("nino", "opened_at"), ["nino"])
    unmatched = joined_updates.filter(
        isnull("opened_at") | (col("ts") < col("opened_at"))
    )
    replace_table(unmatched, f"{folder}/unmatched_updates")
    return merged.drop("updated_at", "request_id")


def _confirmed_submissions(
    spark: SparkSession, input_dir: str, validate: bool, rules: Sequence[Rule]
) -> tuple[DataFrame, DataFrame]:
    """Return the creations and email updates that the gateway forwarded and the provider confirmed in time."""
    access_log, replies = (
        read_table(spark, input_dir, name)
        for name in ("access_log", "provider_replies")
    )
    screened = read_screened_rows(
        spark, input_dir, *SUBMISSION_OPERATIONS, validate=validate, rules=rules
    )
    admitted = admit_submissions(screened, access_log)
    forwarded = checkpoint_df(
        admitted.filter(is_forwarded()).select(
            "request_id", "ts", "operation", "nino", "email", "stop"
        )
    )
    creations = CREATE_ACCOUNT.respond(forwarded.filter(is_operation(CREATE)), replies)
    updates = UPDATE_ACCOUNT_EMAIL.respond(
        forwarded.filter(is_operation(UPDATE_EMAIL)), replies
    )
    return (
        creations.filter(col("outcome") == CREATED),
        checkpoint_df(
            updates.filter(col("outcome") == UPDATED).select(
                "request_id", "ts", "nino", "email"
            )
        ),
    )


def reconcile_creations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check the provider's create-once guarantee: find duplicate accounts and conflicts with no existing account."""
    created_or_conflict = read_replies(spark, input_dir, CREATE).filter(
        isnotnull("nino") & has_status(201, 409)
    )
    account_number = col("new_account.value.accountNumber").alias("account_number")
    replies = deduplicate_replies(
        parse_new_accounts(created_or_conflict),
        "nino",
        "upstream_status",
        account_number,
    )
    existing_accounts = read_table(spark, input_dir, "accounts").select(
        "nino", "account_number"
    )
    counts_by_nino = (
        replies.unionByName(existing_accounts, allowMissingColumns=True)
        .groupBy("nino")
        .agg(
            bool_or(isnull("reply_id")).alias("registered"),
            count_if(has_status(201)).alias("openings"),
            count_if(has_status(409)).alias("conflicts"),
            count_distinct("account_number").alias("account_numbers"),
        )
    )
    registered = col("registered")
    openings = col("openings")
    finding = (
        when(registered & (openings > 0), "opened_though_registered")
        .when(openings > 1, "opened_twice")
        .when(~registered & (openings == 0), "conflict_without_account")
    )
    findings = counts_by_nino.select(
        "nino",
        finding.alias("finding"),
        "registered",
        "openings",
        "conflicts",
        "account_numbers",
    )
    return findings.filter(isnotnull("finding"))
