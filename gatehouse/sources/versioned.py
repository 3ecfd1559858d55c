"""A versioned, keyed Parquet table with atomic commits, for jobs that update the table they read."""

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct

from gatehouse.sources.storage import create_empty_df, exists, list_names

_VERSION_DIR_PATTERN = re.compile(r"(?P<number>\d{10})-(?P<kind>snapshot|changes)")


@dataclass(frozen=True)
class VersionedTable:
    """A table stored as version directories, each holding a full snapshot or a delta of changed rows.

    A version is committed once Spark writes its ``_SUCCESS`` marker, and is immutable from then on.
    An interrupted write therefore leaves the previous version readable, and rewriting a committed
    version, as a replayed micro-batch does, is a no-op. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: tuple[str, ...]
    changes_per_snapshot: int = 20

    def latest_version(self) -> int | None:
        """Return the latest committed version number, or None if there is none."""
        active_dirs = self._live_folders()
        return _parse_version_number(active_dirs[-1]) if active_dirs else None

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        active_dirs = self._live_folders()
        if not active_dirs:
            return create_empty_df(self.spark, self.schema)
        snapshot_df, *delta_dfs = (
            self.spark.read.schema(self.schema).parquet(f"{self.path}/{name}")
            for name in active_dirs
        )
        if not delta_dfs:
            return snapshot_df
        versioned_dfs = (
            df.withColumn("_version", lit(index)) for index, df in enumerate(delta_dfs)
        )
        latest_df = (
            reduce(DataFrame.unionByName, versioned_dfs)
            .groupBy(*self.keys)
            .agg(max_by(struct(*snapshot_df.columns), "_version").alias("row"))
        )
        return self._overlay(snapshot_df, latest_df.select("row.*"))

    def replace(self, rows: DataFrame, version: int) -> None:
        """Overwrite the table with ``rows`` by writing a new snapshot."""
        self._write(rows, version, "snapshot")

    def upsert(self, rows: DataFrame, version: int) -> None:
        """Upsert rows by key. Only a delta is written, unless a new snapshot is due."""
        if 0 < len(self._live_folders()) <= self.changes_per_snapshot:
            self._write(rows, version, "changes")
        else:
            self.replace(self._overlay(self.read(), rows), version)

    def _overlay(self, base_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return (
            base_df.join(updates_df, list(self.keys), "left_anti")
            .select(*base_df.columns)
            .union(updates_df.select(*base_df.columns))
        )

    def _write(self, rows: DataFrame, version: int, kind: str) -> None:
        latest_version = self.latest_version()
        if latest_version is None or version > latest_version:
            writer = rows.write.mode("overwrite").option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
            )
            writer.parquet(f"{self.path}/{version:010d}-{kind}")

    def _live_folders(self) -> list[str]:
        """List the directories of the latest committed snapshot and the committed deltas after it, oldest first."""
        active_dirs = []
        for name in reversed(list_names(self.spark, self.path)):
            if _VERSION_DIR_PATTERN.fullmatch(name) and exists(
                self.spark, f"{self.path}/{name}/_SUCCESS"
            ):
                active_dirs.insert(0, name)
                if name.endswith("snapshot"):
                    break
        return active_dirs


def _parse_version_number(dir_name: str) -> int:
    return int(_VERSION_DIR_PATTERN.fullmatch(dir_name)["number"])
