"""Idempotent writers for job output tables: rerunning a job never duplicates rows.

Writers that return a DataFrame read it back from storage.
"""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from gatehouse.functions.times import utc_day
from gatehouse.sources.storage import create_empty_df, exists, list_names, new_temp_path

PARQUET = "parquet"
JSON_LINES = "json"

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def resolve_output_dir(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return ``output_dir`` if set, otherwise a new temporary path in the cluster's shared storage."""
    return output_dir or new_temp_path(spark, job_name)


def read_output_table(
    spark: SparkSession, path: str, schema: StructType | str, file_format: str = PARQUET
) -> DataFrame:
    """Read an output table in the schema's column order, or return an empty DataFrame if it does not exist."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if not exists(spark, path):
        return create_empty_df(spark, schema)
    return spark.read.load(
        path, file_format, schema, **_get_format_options(file_format)
    ).select(*schema.names)


def replace_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    file_format: str = PARQUET,
) -> DataFrame:
    """Overwrite the entire table at ``path``."""
    return _write(
        df,
        path,
        partition_by,
        file_format,
        "overwrite",
        partitionOverwriteMode="static",
    )


def overwrite_partitions(
    df: DataFrame, path: str, partition_by: Sequence[str]
) -> DataFrame:
    """Overwrite the partitions present in ``df``, leaving the others unchanged.

    Rows are rebalanced by the partition columns first to avoid small files. Spark splits oversized partitions.
    """
    rebalanced_df = df.hint("rebalance", *partition_by)
    return _write(
        rebalanced_df,
        path,
        partition_by,
        PARQUET,
        "overwrite",
        partitionOverwriteMode="dynamic",
    )


def append_new_rows(
    df: DataFrame,
    path: str,
    keys: Sequence[str],
    file_format: str = PARQUET,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Append rows whose key is not already in the table. Rerunning completes an interrupted append."""
    existing_df = read_output_table(df.sparkSession, path, df.schema, file_format)
    new_df = df.join(existing_df, list(keys), "left_anti").select(*df.columns)
    rebalanced_df = new_df.hint("rebalance", *partition_by) if partition_by else new_df
    return _write(rebalanced_df, path, partition_by, file_format, "append")


def append_new_rows_by_day(df: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Like ``append_new_rows``, for small log batches whose duplicates share a ``ts``. ``df`` is evaluated twice.

    The table is partitioned by UTC ``day``. Only partitions present in ``df`` are listed and read, whatever its size.
    """
    spark = df.sparkSession
    dated_df = df.withColumn("day", utc_day("ts"))
    days = dated_df.select(col("day").cast("string")).distinct().collect()
    target_partitions = {f"day={day or _NULL_PARTITION}" for (day,) in days}
    if partition_paths := [
        f"{path}/{name}"
        for name in list_names(spark, path)
        if name in target_partitions
    ]:
        existing_df = spark.read.schema(df.schema).parquet(*partition_paths)
        dated_df = dated_df.join(existing_df, list(keys), "left_anti").select(
            *dated_df.columns
        )
    dated_df.hint("rebalance", "day").write.parquet(path, "append", "day")


def run_writes_concurrently(
    spark: SparkSession, *writes: Callable[[], DataFrame]
) -> list[DataFrame]:
    """Run independent writes concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(len(writes)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(write)) for write in writes
        ]
        return [future.result() for future in futures]


def _get_format_options(file_format: str) -> dict[str, str]:
    return _JSON_OPTIONS if file_format == JSON_LINES else {}


def _write(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    file_format: str,
    mode: str,
    **options: str,
) -> DataFrame:
    df.write.save(
        path,
        file_format,
        mode,
        list(partition_by),
        **_get_format_options(file_format),
        **options,
    )
    return read_output_table(df.sparkSession, path, df.schema, file_format)
