"""Resolve requests against the account registry, which has one row per ``nino``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from gatehouse.operators.ordered import last_before, ordered_scan, total_before
from gatehouse.operators.outcomes import CONFLICT, CREATED, UPDATED
from gatehouse.operators.skew import lookup_join
from gatehouse.sources.storage import stage
from gatehouse.sources.tables import SCHEMAS

NO_ACCOUNT = "no_account"

STORED_REGISTRY_SCHEMA = (
    SCHEMAS["accounts"] + ", updated_at timestamp, request_id bigint"
)


def register_accounts(
    accepted_df: DataFrame,
    registry_df: DataFrame,
    order: Sequence[str] = ("ts", "request_id"),
) -> DataFrame:
    """Create one account per unregistered NINO from its earliest request. Requests must be deduplicated.

    Adds ``outcome`` (``created`` or ``conflict``), ``status``, the registry's ``existing_account``
    and ``winner_id``, the request that created the account in this batch. ``accepted_df`` is read twice.
    """
    earliest_df = accepted_df.groupBy("nino").agg(
        min_by("request_id", struct(*order)).alias("first_id")
    )
    existing_df = registry_df.select(
        "nino",
        col("account_number").alias("existing_account"),
        lit(True).alias("registered"),
    )
    lookup_df = earliest_df.join(existing_df, "nino", "left").select(
        "nino",
        "existing_account",
        when(isnull("registered"), col("first_id")).alias("winner_id"),
    )
    is_created = col("winner_id") == col("request_id")
    return lookup_join(accepted_df, lookup_df, ["nino"]).withColumns(
        {
            "outcome": when(is_created, CREATED).otherwise(CONFLICT),
            "status": when(is_created, 201).otherwise(409),
        }
    )


def get_latest_updates(updates_df: DataFrame) -> DataFrame:
    """Return each NINO's email update count and its ``latest`` update (timestamp, request ID and email)."""
    return updates_df.groupBy("nino").agg(
        count("*").alias("updates"),
        F.max(struct("ts", "request_id", "email")).alias("latest"),
    )


def apply_email_updates(registry_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Set each account's email from the latest of its deduplicated updates. A null email clears the existing one.

    ``result`` is ``updated``, ``untouched``, or ``no_account`` if the NINO is not in the registry.
    """
    existing_df = registry_df.select("nino", "email", lit(True).alias("registered"))
    is_registered = isnotnull("registered")
    has_update = isnotnull("latest")
    return existing_df.join(get_latest_updates(updates_df), "nino", "full").select(
        "nino",
        when(~is_registered, NO_ACCOUNT)
        .when(has_update, UPDATED)
        .otherwise("untouched")
        .alias("result"),
        when(is_registered & has_update, col("latest.email"))
        .otherwise(col("email"))
        .alias("email"),
        zeroifnull("updates").alias("updates"),
        col("latest.request_id").alias("request_id"),
    )


def with_update_metadata(accounts: DataFrame) -> DataFrame:
    """Add null ``updated_at`` and ``request_id`` columns, which track the last email update in a stored registry."""
    return accounts.withColumns(
        {
            "updated_at": lit(None).cast("timestamp"),
            "request_id": lit(None).cast("long"),
        }
    )


def take_newer_email(accounts: DataFrame) -> DataFrame:
    """Apply the joined ``latest`` update to each account if it is newer than the stored one.

    Adds an ``applied`` flag. Stale and duplicate updates are ignored, so the operation is idempotent.
    """
    # Null struct fields sort first, so any update counts as newer for an account that was never updated.
    is_newer = isnotnull("latest") & (
        struct("latest.ts", "latest.request_id")
        > struct(col("updated_at").alias("ts"), "request_id")
    )
    sources = {
        "email": "latest.email",
        "updated_at": "latest.ts",
        "request_id": "latest.request_id",
    }
    changes = {
        name: when(is_newer, col(source)).otherwise(col(name))
        for name, source in sources.items()
    }
    return accounts.withColumns({**changes, "applied": is_newer})


def merge_confirmed(
    registry_df: DataFrame, created_df: DataFrame, updated_df: DataFrame
) -> DataFrame:
    """Upsert into a stored registry: insert the earliest creation for each new NINO, then apply email updates.

    Updates from before an account was opened are ignored. Adds ``change``: ``inserted``,
    ``updated`` if an existing account's email changed, otherwise ``unchanged``. Also adds ``opened_by``,
    the request that inserted the account.
    """
    first_creation = F.min(struct("ts", "request_id", "account_number", "email")).alias(
        "first"
    )
    new_accounts_df = (
        created_df.groupBy("nino")
        .agg(first_creation)
        .join(registry_df, "nino", "left_anti")
        .select("nino", "first.*", lit(False).alias("blocked"))
        .withColumnsRenamed({"ts": "opened_at", "request_id": "opened_by"})
    )
    merged_df = (
        registry_df.unionByName(
            with_update_metadata(new_accounts_df), allowMissingColumns=True
        )
        .join(get_latest_updates(updated_df), "nino", "left")
        .withColumns(
            {
                "latest": when(col("latest.ts") >= col("opened_at"), col("latest")),
                "old_email": col("email"),
            }
        )
        .transform(take_newer_email)
    )
    is_same_email = col("email").eqNullSafe(col("old_email"))
    change_type = (
        when(isnotnull("opened_by"), "inserted")
        .when(is_same_email, "unchanged")
        .otherwise(UPDATED)
    )
    return merged_df.select(
        *registry_df.columns, change_type.alias("change"), "opened_by"
    )


def queried_ninos() -> Column:
    """Return the raw values of an account query's ``nino`` parameter."""
    return try_element_at("params", lit("nino"))


def lookup_resources(
    queries_df: DataFrame, accounts: DataFrame, transactions_df: DataFrame
) -> DataFrame:
    """Return one result per ``account`` or ``transactions`` query, with transactions as of the query timestamp.

    Queries for an unknown resource or NINO are kept, with ``found`` set to false.
    """
    requests_df = queries_df.select(
        "request_id", "ts", "resource", get(queried_ninos(), 0).alias("nino")
    )
    joined_df = lookup_join(
        requests_df, accounts.select("nino", "account_number", "email"), ["nino"]
    )
    is_account_query, is_ledger_query = (
        col("resource") == name for name in ("account", "transactions")
    )
    results_df = stage(
        joined_df.select(
            "request_id",
            "resource",
            "nino",
            (isnotnull("account_number") & (is_account_query | is_ledger_query)).alias(
                "found"
            ),
            when(is_account_query, col("account_number")).alias("account_number"),
            when(is_account_query, col("email")).alias("email"),
            "ts",
        ).distinct()
    )
    needs_ledger = col("found") & is_ledger_query
    balances_df = _ledger_as_of(
        results_df.filter(needs_ledger).drop("account_number", "email"), transactions_df
    )
    return (
        results_df.filter(~needs_ledger)
        .unionByName(balances_df, allowMissingColumns=True)
        .drop("ts")
    )


def _ledger_as_of(queries_df: DataFrame, transactions_df: DataFrame) -> DataFrame:
    """Compute point-in-time ledger totals for each query, including entries with the same timestamp."""
    ledger_df = transactions_df.select("entry_id", "nino", "ts", "amount")
    entries_df = lookup_join(
        ledger_df, queries_df.select("nino").distinct(), ["nino"], "left_semi"
    ).distinct()
    # Ledger entries have a null request_id and nulls sort first, so they precede queries with the same timestamp.
    running_totals_df = ordered_scan(
        queries_df.unionByName(entries_df, allowMissingColumns=True),
        ["nino"],
        ["ts", "request_id", "entry_id"],
        like=queries_df.unionByName(ledger_df, allowMissingColumns=True),
        entries=total_before(isnotnull("entry_id").cast("long")),
        balance=total_before(col("amount")),
        last_entry_id=last_before(col("entry_id")),
    )
    return running_totals_df.filter(isnotnull("request_id")).select(
        *queries_df.columns,
        "entries",
        col("balance").cast("decimal(28,2)"),
        "last_entry_id"
    )
