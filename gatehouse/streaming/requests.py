"""Streaming jobs for applications and claimant checks. Late rows are always processed."""

from collections.abc import Sequence
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, struct, when

from gatehouse.operators.claimants import (
    check_claimants,
    filter_requested_claimants,
    is_well_formed_check,
)
from gatehouse.operators.outbox import canonical_json
from gatehouse.operators.outcomes import CONFLICT, CREATED
from gatehouse.operators.registry import (
    STORED_REGISTRY_SCHEMA,
    take_newer_email,
    with_update_metadata,
)
from gatehouse.operators.screen import (
    failure_envelope,
    is_accepted,
    screen_applications,
    submitted_email,
)
from gatehouse.operators.skew import estimated_bytes, lookup_join
from gatehouse.records.application import FIELD_RULES
from gatehouse.records.exchange import (
    CREATE,
    SUBMISSION_OPERATIONS,
    UPDATE_EMAIL,
    is_operation,
)
from gatehouse.records.rules import Rule
from gatehouse.sources.bucketed import (
    BucketedTable,
    compute_bucket_count,
    get_or_create_bucketed_copy,
)
from gatehouse.sources.derived import fingerprint
from gatehouse.sources.sinks import (
    append_new_rows_by_day,
    read_output_table,
    run_writes_concurrently,
)
from gatehouse.sources.tables import read_stream, read_table, table_path
from gatehouse.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    StreamOptions,
    for_each_batch,
    run_queries,
    write_batch,
)
from gatehouse.streaming.sightings import (
    multiplex_streams,
    count_occurrences,
    select_first_seen_rows,
    shuffle_for_reuse,
    demultiplex_batch,
)

_DECISIONS_SCHEMA = "request_id bigint, nino string, outcome string, status int"
_ANSWERS_SCHEMA = (
    "request_id bigint, status int, claimant string, within_threshold string"
)


def _read_applications_stream(
    spark: SparkSession, input_dir: str, options: StreamOptions, *operations: str
) -> DataFrame:
    return read_stream(
        spark, input_dir, "applications", options.files_per_batch
    ).filter(is_operation(*operations))


def _read_initial_accounts_stream(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream all accounts in the job's first batch. A missing table raises an error instead of reading as empty."""
    return read_stream(spark, input_dir, "accounts").select(
        *read_table(spark, input_dir, "accounts").columns
    )


def stream_intake(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    *,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
    validate: bool = True,
    rules: Sequence[Rule] = FIELD_RULES,
) -> DataFrame:
    """Validate and deduplicate incoming applications, routing each to the outbox or the quarantine.

    Each batch adds a partition to ``requests/destination=outbox`` and ``requests/destination=quarantine`` in a single
    write. Rejected rows keep their raw body and failure envelope. Streaming state holds only ids.
    """
    is_valid = is_accepted()
    output_path = f"{output_dir}/requests"
    applications_df = _read_applications_stream(
        spark, input_dir, options, *SUBMISSION_OPERATIONS
    )
    routed_df = screen_applications(
        applications_df, validate=validate, rules=rules
    ).select(
        "request_id",
        "ts",
        "operation",
        "verdict",
        when(is_valid, "outbox").otherwise("quarantine").alias("destination"),
        when(is_valid, canonical_json(col("record"))).alias("payload"),
        "error_message",
        failure_envelope().alias("failure"),
        when(~is_valid, col("body")).alias("raw_body"),
    )

    def write_requests(batch_df: DataFrame, batch_id: int) -> None:
        write_batch(
            select_first_seen_rows(*demultiplex_batch(batch_df), "request_id"),
            output_path,
            batch_id,
            ["destination"],
        )

    multiplexed_df = multiplex_streams(
        requests=routed_df,
        sightings=count_occurrences(applications_df, "request_id", options),
    )
    run_queries(
        spark,
        output_dir,
        options,
        intake=for_each_batch(multiplexed_df, write_requests).outputMode("update"),
    )
    return read_output_table(spark, output_path, routed_df.schema).drop(
        "ts", "failure", "raw_body"
    )


def stream_registrations(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    *,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
    validate: bool = True,
    rules: Sequence[Rule] = FIELD_RULES,
) -> DataFrame:
    """Create at most one account per NINO across batches and restarts, marking later applications as conflicts.

    The first batch loads existing accounts into keyed state. Later batches are reduced to one row per NINO, with
    map-side partial aggregation, and look up only those keys. Batch cost is therefore independent of registry size, and
    no single task receives all requests for one NINO. Each batch adds its own partition to ``decisions``.
    """
    output_path = f"{output_dir}/decisions"
    applications_df = _read_applications_stream(spark, input_dir, options, CREATE)
    accepted_df = screen_applications(
        applications_df, validate=validate, rules=rules
    ).filter(is_accepted())
    accepted_df = shuffle_for_reuse(
        accepted_df.select("request_id", "ts", "logged_at", "nino")
    )
    applicant_state_df = (
        accepted_df.select(
            "nino", struct("logged_at", "ts", "request_id").alias("request")
        )
        .unionByName(
            _read_initial_accounts_stream(spark, input_dir).select("nino"),
            allowMissingColumns=True,
        )
        .groupBy("nino")
        .agg(count("*").alias("sightings"), F.min("request").alias("first"))
        .filter(isnotnull("first"))
    )

    def write_decisions(batch_df: DataFrame, batch_id: int) -> None:
        requests_df, occurrences_df, batch_state_df = demultiplex_batch(batch_df)
        # A new NINO has no account and appears in no earlier batch, so its total count equals its count in this batch.
        new_applicants_df = batch_state_df.join(
            requests_df.groupBy("nino").agg(count("*").alias("sightings")),
            ["nino", "sightings"],
        )
        created_df = new_applicants_df.select(
            "first.request_id", lit(CREATED).alias("outcome"), lit(201).alias("status")
        )
        deduplicated_df = select_first_seen_rows(
            requests_df.select("request_id", "nino"), occurrences_df, "request_id"
        )
        decisions_df = deduplicated_df.join(created_df, "request_id", "left").fillna(
            {"outcome": CONFLICT, "status": 409}
        )
        write_batch(decisions_df, output_path, batch_id)

    multiplexed_df = multiplex_streams(
        requests=accepted_df,
        sightings=count_occurrences(applications_df, "request_id", options),
        people=applicant_state_df,
    )
    run_queries(
        spark,
        output_dir,
        options,
        registrations=for_each_batch(multiplexed_df, write_decisions).outputMode(
            "update"
        ),
    )
    return read_output_table(spark, output_path, _DECISIONS_SCHEMA)


def stream_email_updates(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    *,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
    validate: bool = True,
    rules: Sequence[Rule] = FIELD_RULES,
) -> DataFrame:
    """Upsert email updates into the ``registry`` table, handling late and duplicate updates.

    Keyed state holds each account and its latest update, so a batch looks up only its own NINOs and never scans the
    registry. Changed accounts are appended to their buckets, which are compacted individually. Updates with no matching
    account are deduplicated and appended to ``unmatched_updates``, where a batch reads only the days it covers.
    """
    num_buckets = compute_bucket_count(
        spark, estimated_bytes(read_table(spark, input_dir, "accounts"))
    )
    registry = BucketedTable(
        spark, f"{output_dir}/registry", STORED_REGISTRY_SCHEMA, ("nino",), num_buckets
    )
    applications_df = _read_applications_stream(spark, input_dir, options, UPDATE_EMAIL)
    accepted_df = screen_applications(
        applications_df, validate=validate, rules=rules
    ).filter(is_accepted())
    accepted_df = shuffle_for_reuse(
        accepted_df.select("request_id", "ts", "nino", submitted_email().alias("email"))
    )
    initial_accounts_df = with_update_metadata(
        _read_initial_accounts_stream(spark, input_dir)
    )
    account_state_df = (
        accepted_df.select("nino", struct("ts", "request_id", "email").alias("latest"))
        .unionByName(
            initial_accounts_df.select("nino", struct("*").alias("account")),
            allowMissingColumns=True,
        )
        .groupBy("nino")
        .agg(F.max("account").alias("account"), F.max("latest").alias("latest"))
    )

    def upsert_accounts(batch_df: DataFrame, batch_id: int) -> None:
        updates_df, batch_state_df = demultiplex_batch(batch_df)
        current_df = take_newer_email(
            batch_state_df.filter(isnotnull("account")).select("account.*", "latest")
        )
        # Skip accounts whose latest update came in an earlier batch, as their stored row is already up to date.
        updated_df = current_df.join(
            updates_df.select("request_id").distinct(), "request_id", "left_semi"
        )
        changed_df = (
            current_df.filter(isnull("latest"))
            .unionByName(updated_df)
            .select(*initial_accounts_df.columns)
        )
        unmatched_df = lookup_join(
            updates_df,
            batch_state_df.filter(isnull("account")).select("nino"),
            ["nino"],
            "left_semi",
        ).distinct()
        run_writes_concurrently(
            spark,
            lambda: registry.upsert(changed_df, batch_id),
            lambda: append_new_rows_by_day(
                unmatched_df, f"{output_dir}/unmatched_updates", ["request_id"]
            ),
        )

    multiplexed_df = multiplex_streams(updates=accepted_df, people=account_state_df)
    run_queries(
        spark,
        output_dir,
        options,
        email_updates=for_each_batch(multiplexed_df, upsert_accounts).outputMode(
            "update"
        ),
    )
    return registry.read().select("nino", "email", "updated_at", "request_id")


def stream_claimant_checks(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    *,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Evaluate incoming checks against the claimant snapshot and append to ``answers``. Malformed checks get a 400.

    Each snapshot is copied once into a table bucketed by NINO, under ``claimants``. After that, only the checks are
    shuffled, never the claimants, and bucket pruning lets a small batch read only the buckets for its own NINOs.
    """
    output_path = f"{output_dir}/answers"
    snapshot_path = table_path(input_dir, "claimants")

    @lru_cache(maxsize=1)
    def get_bucketed_claimants(version: str) -> DataFrame:
        snapshot_df = read_table(spark, input_dir, "claimants")
        num_buckets = compute_bucket_count(spark, estimated_bytes(snapshot_df))
        return get_or_create_bucketed_copy(
            snapshot_df, "nino", num_buckets, f"{output_dir}/claimants/{version}"
        )

    def write_answers(batch_df: DataFrame, batch_id: int) -> None:
        batch_checks_df, occurrences_df = demultiplex_batch(batch_df)
        is_well_formed = is_well_formed_check()
        claimants_df = get_bucketed_claimants(fingerprint(spark, snapshot_path))
        deduplicated_df = select_first_seen_rows(
            batch_checks_df, occurrences_df, "request_id"
        )
        answers_df = check_claimants(
            deduplicated_df,
            filter_requested_claimants(
                batch_checks_df.filter(is_well_formed), claimants_df
            ),
        ).select(
            "request_id",
            when(is_well_formed, 200).otherwise(400).alias("status"),
            *(
                when(is_well_formed, col(name)).alias(name)
                for name in ("claimant", "within_threshold")
            ),
        )
        write_batch(answers_df, output_path, batch_id)

    checks_df = read_stream(
        spark, input_dir, "claimant_checks", options.files_per_batch
    )
    multiplexed_df = multiplex_streams(
        checks=checks_df, sightings=count_occurrences(checks_df, "request_id", options)
    )
    run_queries(
        spark,
        output_dir,
        options,
        claimant_checks=for_each_batch(multiplexed_df, write_answers).outputMode(
            "update"
        ),
    )
    return read_output_table(spark, output_path, _ANSWERS_SCHEMA)
