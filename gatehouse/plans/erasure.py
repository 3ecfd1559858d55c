"""Erase personal data from the gateway's logs, on request or when the retention period expires."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from gatehouse.functions.times import start_of_day
from gatehouse.operators.erasure import (
    ROW_ID_COLUMNS,
    reconcile_row_counts,
    find_ids_to_erase,
    exclude_ids,
)
from gatehouse.plans.privacy import person_activity
from gatehouse.sources.sinks import (
    resolve_output_dir,
    replace_table,
    run_writes_concurrently,
)
from gatehouse.sources.storage import qualify_path
from gatehouse.sources.tables import read_table, table_path

RETENTION_CUTOFF = date(2025, 2, 10)


def erase_people(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    people: str | DataFrame | None = None,
    last_seen_before: date = RETENTION_CUTOFF,
) -> DataFrame:
    """Write all seven logs with the given people removed, plus a PII-free ``manifest`` that reconciles row counts.

    ``people`` is a DataFrame with a ``nino`` column, or the path to such a table in Parquet. It defaults to everyone
    last active before the UTC day ``last_seen_before``. A row is removed if it references one of them, in a field or
    anywhere in its text, along with all rows for the same request in every log. Erasure does not cascade any further.

    The input is not modified, and the output directory can be used as an input in its place. Reruns overwrite the output.
    """
    output_root = resolve_output_dir(spark, output_dir, "erasure")
    if qualify_path(spark, output_root) == qualify_path(spark, input_dir):
        raise ValueError("Erasure needs an output folder other than its input.")
    if people is None:
        people = person_activity(spark, input_dir).filter(
            col("last_ts") < start_of_day(last_seen_before)
        )
    elif isinstance(people, str):
        people = spark.read.parquet(people)
    logs = {name: read_table(spark, input_dir, name) for name in ROW_ID_COLUMNS}
    ids_to_erase = find_ids_to_erase(logs, people)

    def rewrite_log(name: str) -> DataFrame:
        log = logs[name]
        ids = ids_to_erase[ROW_ID_COLUMNS[name]]
        written = replace_table(exclude_ids(log, ids), table_path(output_root, name))
        return reconcile_row_counts(log, ids, written).select(
            lit(name).alias("log_name"), "*"
        )

    reconciliations = run_writes_concurrently(
        spark, *(partial(rewrite_log, name) for name in logs)
    )
    return replace_table(
        reduce(DataFrame.union, reconciliations), f"{output_root}/manifest"
    )
