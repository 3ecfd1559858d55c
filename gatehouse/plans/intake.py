"""Batch ingestion of applications: quarantine and replay, file loading, and daily registration."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    lit,
    when,
    zeroifnull,
)

from gatehouse.functions.numbers import safe_divide
from gatehouse.functions.times import is_on_days, start_of_day, utc_day
from gatehouse.operators.decode import DECODED, NO_JSON, UNDECODABLE
from gatehouse.operators.outbox import (
    REJECTED,
    export_submissions,
    split_for_quarantine,
)
from gatehouse.operators.outcomes import CONFLICT, CREATED
from gatehouse.operators.registry import register_accounts
from gatehouse.operators.screen import (
    ACCEPTED,
    is_accepted,
    normalize_applications,
    screen_applications,
)
from gatehouse.operators.skew import fan_out, lookup_join
from gatehouse.plans.inputs import deduplicate_requests, read_screened_rows
from gatehouse.records.application import FIELD_RULES
from gatehouse.records.exchange import CREATE, is_operation, request_sort_key
from gatehouse.records.rules import Rule
from gatehouse.sources.json_lines import read_lines
from gatehouse.sources.sinks import (
    JSON_LINES,
    append_new_rows,
    resolve_output_dir,
    read_output_table,
    overwrite_partitions,
    replace_table,
    run_writes_concurrently,
)
from gatehouse.sources.storage import exists, checkpoint_df
from gatehouse.sources.tables import read_table
from gatehouse.sources.versioned import VersionedTable

_FINISHED_DAYS_SCHEMA = """
    batch_day date, requests bigint, rejected bigint, created bigint, conflicts bigint, late bigint,
    registry_size bigint"""


def _write_by_disposition(screened: DataFrame, folder: str) -> DataFrame:
    """Deduplicate screened requests and write them in a single pass, partitioned by ``disposition``."""
    requests = split_for_quarantine(screened).dropDuplicates(["request_id"])
    return replace_table(requests, f"{folder}/screened", ["disposition"])


def _filter_by_disposition(df: DataFrame, disposition: str) -> DataFrame:
    return df.filter(col("disposition") == disposition)


def write_quarantine(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    validate: bool = True,
    rules: Sequence[Rule] = FIELD_RULES,
) -> DataFrame:
    """Write applications to ``screened/disposition=accepted`` and ``screened/disposition=rejected``.

    Accepted rows are typed and normalised. Rejected rows include their raw body and failure envelope.
    """
    screened = read_screened_rows(spark, input_dir, validate=validate, rules=rules)
    stored = _write_by_disposition(
        screened, resolve_output_dir(spark, output_dir, "quarantine")
    )
    return stored.select(
        "request_id", "operation", "disposition", "nino", "failure", "raw_body"
    )


def replay_quarantine(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    validate: bool = False,
    rules: Sequence[Rule] = FIELD_RULES,
    quarantine_dir: str | None = None,
) -> DataFrame:
    """Rescreen quarantined applications, either with validation disabled or with different ``rules``.

    ``quarantine_dir`` is the output directory of ``write_quarantine``. If omitted, the input is quarantined
    first. A request that still fails is ``held``. One that passes is ``superseded`` if the person has a later
    accepted request for the same operation; otherwise it is ``released`` and appended to ``outbox`` at most once.
    """
    folder = resolve_output_dir(spark, output_dir, "replay")
    if quarantine_dir is None:
        stored = _write_by_disposition(read_screened_rows(spark, input_dir), folder)
    else:
        stored = spark.read.parquet(f"{quarantine_dir}/screened")
    join_keys = ["operation", "nino"]
    last_accepted = (
        _filter_by_disposition(stored, ACCEPTED)
        .groupBy(*join_keys)
        .agg(F.max(request_sort_key()).alias("last_accepted"))
    )
    rejected = _filter_by_disposition(stored, REJECTED).select(
        "request_id",
        "ts",
        "operation",
        col("verdict").alias("first_verdict"),
        col("raw_body").alias("body"),
    )
    rescreened = screen_applications(rejected, validate=validate, rules=rules)
    rescreened = checkpoint_df(
        rescreened.select(
            "request_id", "ts", *join_keys, "first_verdict", "verdict", "record"
        )
    )
    action = (
        when(~is_accepted(), "held")
        .when(col("last_accepted") > request_sort_key(), "superseded")
        .otherwise("released")
    )
    decisions = lookup_join(rescreened, last_accepted, join_keys).withColumn(
        "action", action
    )
    released = export_submissions(decisions.filter(col("action") == "released"))
    append_new_rows(released, f"{folder}/outbox", ["request_id"], JSON_LINES)
    return decisions.select("request_id", "first_verdict", "nino", "action")


def intake_summary(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    validate: bool = True,
    rules: Sequence[Rule] = FIELD_RULES,
) -> DataFrame:
    """Count raw applications by outcome: account created, duplicate, or the reason for rejection.

    Writes the requests to ``screened``, as ``write_quarantine`` does, and the new NINOs to ``registered``.
    """
    folder = resolve_output_dir(spark, output_dir, "intake")
    stored = _write_by_disposition(
        read_screened_rows(spark, input_dir, CREATE, validate=validate, rules=rules),
        folder,
    )
    accepted = _filter_by_disposition(stored, ACCEPTED).select(
        "request_id", "ts", "nino"
    )
    decisions = checkpoint_df(
        register_accounts(accepted, read_table(spark, input_dir, "accounts"))
    )
    replace_table(
        decisions.filter(col("outcome") == CREATED).select("nino", "request_id", "ts"),
        f"{folder}/registered",
    )
    rejected = _filter_by_disposition(stored, REJECTED).select(
        col("verdict").alias("outcome"), lit(400).alias("status")
    )
    return (
        rejected.unionByName(decisions.select("outcome", "status"))
        .groupBy("outcome", "status")
        .agg(F.count("*").alias("requests"))
        .withColumn("share", safe_divide("requests", stored.agg(F.count("*")).scalar()))
    )


def load_application_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    days: Sequence[date] = (),
) -> DataFrame:
    """Load JSON Lines files partitioned by ``day`` and ``operation`` into ``applications``, and reconcile line counts.

    Records are typed and normalised. Invalid lines are written to ``bad_lines`` with their source file and errors.
    Each loaded day (by default, every day in the input) overwrites its existing partition.
    """
    folder = resolve_output_dir(spark, output_dir, "load")
    lines = read_lines(spark, input_dir)
    if days:
        lines = lines.filter(col("day").isin(*days))
    result = col("result")
    lineage_columns = ["day", "operation", "source_file"]
    bad_line = when(result != DECODED, col("body")).alias("line")
    parsed = checkpoint_df(
        normalize_applications(lines).select(
            *lineage_columns, "result", "record", "errors", bad_line
        )
    )
    valid = parsed.filter(result == DECODED).select(*lineage_columns, "record.*")
    invalid = parsed.filter(result != DECODED).drop("record")
    applications, _ = run_writes_concurrently(
        spark,
        lambda: _overwrite_day_partitions(valid, f"{folder}/applications", parsed),
        lambda: _overwrite_day_partitions(invalid, f"{folder}/bad_lines", parsed),
    )
    if days:
        applications = applications.filter(col("day").isin(*days))
    line_counts = parsed.groupBy("day", "operation").agg(
        F.count("*").alias("lines"),
        count_if(result == NO_JSON).alias("no_json"),
        count_if(result == UNDECODABLE).alias("undecodable"),
    )
    loaded_counts = applications.groupBy("day", "operation").agg(
        F.count("*").alias("loaded")
    )
    return line_counts.join(loaded_counts, ["day", "operation"], "left").fillna(0)


def _overwrite_day_partitions(
    rows: DataFrame, path: str, batch: DataFrame
) -> DataFrame:
    """Overwrite the partition for every day in ``batch``, clearing any that now have no rows (e.g. after a data fix)."""
    if exists(rows.sparkSession, path):
        for (day,) in (
            batch.select("day")
            .distinct()
            .exceptAll(rows.select("day").distinct())
            .collect()
        ):
            replace_table(rows.drop("day").limit(0), f"{path}/day={day}")
    return overwrite_partitions(rows, path, ["day"])


def resume_daily_intake(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    days_per_run: int = 21,
    max_runs: int | None = None,
    before: date | None = None,
    validate: bool = True,
    rules: Sequence[Rule] = FIELD_RULES,
) -> DataFrame:
    """Incrementally register applications by the day they were logged, resuming after the last finished day.

    Each run processes up to ``days_per_run`` pending days and relies only on state persisted by earlier
    runs. The job stops after ``max_runs`` and skips days on or after ``before``, which may still be
    receiving data. If late requests arrive for a finished day, only those requests are processed and
    earlier decisions are unchanged. Returns the table of all finished days.
    """
    folder = resolve_output_dir(spark, output_dir, "daily-intake")
    finished = VersionedTable(
        spark, f"{folder}/finished_days", _FINISHED_DAYS_SCHEMA, ("batch_day",)
    )
    requests = read_table(spark, input_dir, "applications").filter(is_operation(CREATE))
    if before is not None:
        requests = requests.filter(col("logged_at") < start_of_day(before))
    requests = requests.withColumn("batch_day", utc_day("logged_at"))
    daily_counts = requests.groupBy("batch_day").agg(
        count_distinct("request_id").alias("landed")
    )
    backlog = daily_counts.join(finished.read(), "batch_day", "left").filter(
        col("landed") > zeroifnull("requests")
    )
    pending_days = sorted(
        row.batch_day for row in backlog.select("batch_day").collect()
    )

    if finished.latest_version() is None:
        accounts = read_table(spark, input_dir, "accounts")
        replace_table(
            accounts.select("nino", "account_number"), f"{folder}/registry/run=0"
        )
    day_batches = [
        pending_days[start : start + days_per_run]
        for start in range(0, len(pending_days), days_per_run)
    ]
    for days in day_batches[:max_runs]:
        pending_requests = _find_pending_requests(
            requests.filter(is_on_days("logged_at", days)), days, folder, finished
        )
        _register_days(
            screen_applications(
                fan_out(pending_requests), validate=validate, rules=rules
            ),
            folder,
            finished,
        )
    return finished.read()


def _find_pending_requests(
    requests: DataFrame, days: Sequence[date], folder: str, finished: VersionedTable
) -> DataFrame:
    """Return the requests on the given days that have no committed decision, with their target ``part`` partition.

    ``part`` is the number of requests already committed for that day, so a retry overwrites a partial write.
    """
    committed_counts = dict(
        finished.read()
        .filter(col("batch_day").isin(*days))
        .select("batch_day", "requests")
        .collect()
    )
    next_part = coalesce(
        *(
            when(col("batch_day") == day, count)
            for day, count in committed_counts.items()
        ),
        lit(0),
    )
    if committed_counts:
        decisions = read_output_table(
            finished.spark,
            f"{folder}/decisions",
            "request_id bigint, batch_day date, part bigint",
        )
        requests = requests.join(
            decisions.filter(col("part") < next_part), "request_id", "left_anti"
        )
    return requests.withColumn("part", next_part)


def _register_days(screened: DataFrame, folder: str, finished: VersionedTable) -> None:
    """Process one run: write ``decisions`` by day and new NINOs to ``registry/run=<n>``, then commit the days.

    The run takes effect only once its days are committed to ``finished``; until then, a retry overwrites its output.
    All its days are processed together: ordering by day first gives the same result as processing them sequentially.
    """
    spark = screened.sparkSession
    run_id = (finished.latest_version() or 0) + 1
    registry = read_output_table(
        spark, f"{folder}/registry", "nino string, account_number string, run int"
    )
    existing_accounts = registry.filter(col("run") < run_id)
    screened = checkpoint_df(
        deduplicate_requests(screened, "batch_day", "part", "ts", "nino", "verdict")
    )
    registered = register_accounts(
        screened.filter(is_accepted()),
        existing_accounts,
        order=["batch_day", "ts", "request_id"],
    )
    rejected = screened.filter(~is_accepted()).withColumn("outcome", lit(REJECTED))
    decisions = checkpoint_df(
        rejected.unionByName(registered.select(*rejected.columns))
    )

    outcome = col("outcome")
    run_writes_concurrently(
        spark,
        lambda: overwrite_partitions(
            decisions, f"{folder}/decisions", ["batch_day", "part"]
        ),
        lambda: replace_table(
            decisions.filter(outcome == CREATED).select("nino"),
            f"{folder}/registry/run={run_id}",
        ),
    )
    daily_stats = decisions.groupBy("batch_day").agg(
        F.count("*").alias("requests"),
        count_if(outcome == REJECTED).alias("rejected"),
        count_if(outcome == CREATED).alias("created"),
        count_if(outcome == CONFLICT).alias("conflicts"),
        count_if(utc_day("ts") < col("batch_day")).alias("late"),
    )
    sum_exprs = (F.sum(name).alias(name) for name in daily_stats.columns[1:])
    daily_stats = (
        daily_stats.unionByName(finished.read().drop("registry_size"))
        .groupBy("batch_day")
        .agg(*sum_exprs)
    )
    # An unpartitioned window is safe here because there is only one row per day.
    registry_size = (
        F.sum("created").over(Window.orderBy("batch_day"))
        + registry.filter(col("run") == 0).count()
    )
    finished.replace(daily_stats.withColumn("registry_size", registry_size), run_id)
