"""File system helpers for shared storage, and temporary storage that survives executor loss."""

import re
import tempfile
import uuid
from collections.abc import Callable
from contextlib import closing
from contextvars import ContextVar
from functools import wraps
from typing import ParamSpec
from weakref import WeakKeyDictionary

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_TEMP_DIRS_BY_DF: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_STAGED_BY_JOB: ContextVar[list[DataFrame]] = ContextVar("staged_by_job")

Arguments = ParamSpec("Arguments")


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists, on any file system that Spark can read."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str, encoded: bool = True) -> str:
    """Return the fully qualified URI of a path. Spark itself expects paths without percent-encoding."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    qualified_path = file_system.makeQualified(hadoop_path)
    return (
        qualified_path.toUri().toASCIIString() if encoded else qualified_path.toString()
    )


def to_arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert a Spark path to a URI that PyArrow can open inside a task."""
    return re.sub(r"\As3[an]://", "s3://", qualify_path(spark, path))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def find_max_file_name(spark: SparkSession, pattern: str) -> str | None:
    """Return the last file name, in sort order, that matches a glob. The other matches stay in the JVM."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    sorted_statuses = file_system.globStatus(hadoop_path)
    return sorted_statuses[-1].getPath().getName() if sorted_statuses else None


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically write a small new file by renaming a temporary file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    _, temp_path = _resolve_hadoop_path(
        spark, f"{hadoop_path.getParent()}/.{uuid.uuid4().hex}"
    )
    with closing(file_system.create(temp_path)) as stream:
        stream.write(text.encode())
    if not file_system.rename(temp_path, hadoop_path):
        raise OSError(f"Could not put {path} in place.")


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame for a table with no data yet. The limit tells the optimiser that it is empty."""
    return spark.createDataFrame([], schema).limit(0)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, setting it on the context if needed.

    Only a local session may leave it unconfigured, in which case a temporary directory is used.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="gatehouse-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_temp_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def checkpoint_df(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame as a reliable checkpoint, for plans that read it several times."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame as a temporary Parquet table.

    Unlike ``checkpoint_df``, this lets later joins be planned from its actual size. The table is deleted by
    ``drop_temp_tables`` or ``leaves_only_result``, or otherwise when the application exits.
    """
    staged_df, temp_dir = store(df, shared_folder(df.sparkSession), "stage")
    file_system, hadoop_path = _resolve_hadoop_path(df.sparkSession, temp_dir)
    file_system.deleteOnExit(hadoop_path)
    _STAGED_BY_JOB.get([]).append(staged_df)
    return staged_df


def store(df: DataFrame, parent_dir: str, label: str) -> tuple[DataFrame, str]:
    """Write a DataFrame to a unique directory under ``parent_dir``. Return the re-read DataFrame and the directory."""
    table_dir = f"{parent_dir}/{label}-{uuid.uuid4().hex}"
    df.write.parquet(table_dir)
    stored_df = df.sparkSession.read.schema(df.schema).parquet(table_dir)
    _TEMP_DIRS_BY_DF[stored_df] = table_dir
    return stored_df, table_dir


def drop_temp_tables(*dfs: DataFrame) -> None:
    """Delete tables returned by ``stage`` or ``store`` in this run. Any other DataFrame is ignored."""
    for df in dfs:
        if temp_dir := _TEMP_DIRS_BY_DF.pop(df, None):
            file_system, hadoop_path = _resolve_hadoop_path(df.sparkSession, temp_dir)
            file_system.delete(hadoop_path, True)


def leaves_only_result(
    job: Callable[Arguments, DataFrame],
) -> Callable[Arguments, DataFrame]:
    """Decorate a job to stage its result and drop its intermediate staged tables, even on failure.

    Tables staged by the caller or by another thread are not affected. Decorated jobs can be nested.
    """

    @wraps(job)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> DataFrame:
        caller_staged_dfs = _STAGED_BY_JOB.get([])
        staged_dfs = []
        token = _STAGED_BY_JOB.set(staged_dfs)
        try:
            result_df = job(*args, **kwargs)
            if result_df not in staged_dfs:
                result_df = stage(result_df)
            staged_dfs.remove(result_df)
            caller_staged_dfs.append(result_df)
            return result_df
        finally:
            _STAGED_BY_JOB.reset(token)
            drop_temp_tables(*staged_dfs)

    return wrapper
