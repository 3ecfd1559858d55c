"""Integrity audits of WARC file replicas using Merkle trees.

The leaves of a file's tree are the SHA-256 digests of its records. Each internal node covers a fixed offset range, so
the trees of different replicas stay aligned regardless of corruption. The audit compares roots and descends only into
mismatched branches. Each byte is read once and hashed in the task that reads it, so only digests are shuffled.
"""

import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import reduce
from itertools import islice, starmap

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    element_at,
    explode,
    expr,
    lit,
    lower,
    sequence,
    sha2,
    shiftleft,
    shiftright,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from gatehouse.llm.warc import PagedFile, Record, split_records
from gatehouse.session import session_settings
from gatehouse.sources.storage import (
    to_arrow_uri,
    drop_temp_tables,
    qualify_path,
    stage,
)

# Log2 of the byte range covered by a node at each level, from the lowest internal nodes to the root.
RANGE_BITS = (16, 21, 26, 63)

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_LEAVES_PER_BATCH = 10_000
_LEAF_SCHEMA = pa.schema(
    {
        "replica": pa.string(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_id": pa.string(),
        "sound": pa.bool_(),
        "digest": pa.binary(),
    }
)


def read_replicas(spark: SparkSession, folders: Mapping[str, str]) -> DataFrame:
    """Recursively read the WARC files in each replica's folder into the input schema of ``audit_replicas``.

    ``file`` is the path relative to that folder. This works on any file system Spark can read, but each task loads one
    whole file at a time, and Spark rejects files over 2 GB. ``audit_folders`` has neither limitation.
    """

    def read_replica(replica: str, folder: str) -> DataFrame:
        depth = len(re.findall("[^/]+", qualify_path(spark, folder)))
        files_df = spark.read.load(
            folder,
            "binaryFile",
            pathGlobFilter="*.{warc,warc.gz}",
            recursiveFileLookup=True,
        )
        relative_path = element_at(split("path", "/+", depth + 1), -1)
        replica_df = files_df.withColumns(
            {"replica": lit(replica), "file": relative_path, "offset": lit(0)}
        )
        return replica_df.select("replica", "file", "offset", "length", "content")

    return reduce(DataFrame.unionByName, starmap(read_replica, folders.items()))


def audit_replicas(archives_df: DataFrame, replicas: Sequence[str]) -> DataFrame:
    """Compare each file across the given replicas and locate the records that differ.

    ``archives_df`` has ``replica``, ``file``, and the ``content`` starting at ``offset``: either whole files or chunks
    that start on a record boundary. For each file and replica, the result has the Merkle ``root``, ``n_records``, and
    ``n_unsound``, the number of records that fail their own checksum. There is one row per ``fault``, with ``offset``,
    ``length`` and ``record_id``, or a single row with these set to null if there are no faults. At each offset, the
    trusted version is chosen by checksum validity first and by majority vote second.

    - ``altered``: the trusted record is replaced by different bytes.
    - ``missing``: the trusted record is absent. A replica without the file has a null root and is missing every record.
    - ``moved``: the trusted record is present at a different offset.
    - ``stray``: extra bytes that the other replicas do not have.
    - ``disputed``: the vote is tied, so no version is trusted.

    Corruption common to all replicas is counted but not located. Null or empty content has no records, so a file that
    is empty in every replica produces no row. A null offset is treated as 0. Rows with a null file or an unlisted
    replica are ignored, as are extra columns. Duplicate rows count once, and empty input gives an empty result.
    """
    archives_df = archives_df.where(
        col("replica").isin(*replicas) & col("file").isNotNull()
    )
    chunks_df = archives_df.select(
        "replica", "file", coalesce("offset", lit(0)).alias("offset"), "content"
    )
    return _compare_merkle_trees(
        stage(chunks_df.mapInArrow(_hash_records, from_arrow_schema(_LEAF_SCHEMA))),
        replicas,
    )


def audit_folders(
    spark: SparkSession, folders: Mapping[str, str], split_bytes: int = 128 << 20
) -> DataFrame:
    """Run the same audit as ``audit_replicas`` on the WARC files in each replica's folder, with no file size limit.

    Each file is distributed across tasks in splits of ``split_bytes``, and a task buffers only a few pages at a time.
    Tasks read with PyArrow, so the folders must be on a file system that it supports. Empty files have no records.
    """
    if split_bytes < 1:
        raise ValueError("split_bytes must be positive")
    uris = {replica: to_arrow_uri(spark, folder) for replica, folder in folders.items()}

    def hash_splits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystems = {
            replica: FileSystem.from_uri(uri) for replica, uri in uris.items()
        }
        for replica, file, split_start in (
            row.values() for batch in batches for row in batch.to_pylist()
        ):
            filesystem, folder = filesystems[replica]
            with filesystem.open_input_file(f"{folder}/{file}") as input_file:
                records = split_records(
                    PagedFile(input_file), split_start, split_start + split_bytes
                )
                for leaf_batch in _to_leaf_batches(records, replica, file, 0):
                    yield leaf_batch.append_column(
                        "split", pa.repeat(split_start, len(leaf_batch))
                    )

    files_df = stage(
        read_replicas(spark, folders)
        .select("replica", "file", "length")
        .where("length > 0")
    )
    split_starts = sequence(lit(0), col("length") - 1, lit(split_bytes))
    total_bytes = files_df.agg(F.sum("length")).first()[0] or 0
    candidates_df = stage(
        files_df.select("replica", "file", explode(split_starts).alias("split"))
        .repartition(
            max(total_bytes // split_bytes, spark.sparkContext.defaultParallelism)
        )
        .mapInArrow(hash_splits, from_arrow_schema(_LEAF_SCHEMA).add("split", "long"))
    )
    # Drop false positives: candidates that lie inside a record already read in full by an earlier split.
    end_offset = col("offset") + col("length")
    prior_splits = (
        Window.partitionBy("replica", "file")
        .orderBy("split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    split_ends_df = candidates_df.groupBy("replica", "file", "split").agg(
        F.max(end_offset).alias("reach")
    )
    covered_df = split_ends_df.select(
        "replica",
        "file",
        "split",
        zeroifnull(F.max("reach").over(prior_splits)).alias("covered"),
    )
    leaves_df = (
        candidates_df.join(covered_df, ["replica", "file", "split"])
        .where(end_offset > col("covered"))
        .select(_LEAF_SCHEMA.names)
    )
    # Each remaining step is materialised to a staging table, so its shuffle files are never read again.
    with session_settings(spark, _SHUFFLE_CLEANUP_CONF):
        leaves_df = stage(leaves_df)
        drop_temp_tables(candidates_df)
        return _compare_merkle_trees(leaves_df, list(folders))


def _compare_merkle_trees(leaves_df: DataFrame, replicas: Sequence[str]) -> DataFrame:
    levels = build_merkle_trees(leaves_df)
    mismatched_df = _find_mismatched_leaves(leaves_df, levels, len(replicas))
    roots_df = levels[-1].select(
        "file",
        "replica",
        lower(F.hex("digest")).alias("root"),
        "n_records",
        "n_unsound",
    )
    file_replicas_df = (
        roots_df.select("file")
        .distinct()
        .withColumn("replica", explode(lit(list(replicas))))
    )
    return (
        file_replicas_df.join(roots_df, ["file", "replica"], "left")
        .fillna(0, ["n_records", "n_unsound"])
        .join(_name_faults(mismatched_df, replicas), ["file", "replica"], "left")
    )


def build_merkle_trees(leaves_df: DataFrame) -> list[DataFrame]:
    """Return the nodes of each level, bottom-up. Each ``digest`` hashes the child offsets and digests in order."""
    nodes_df = leaves_df.withColumns(
        {"n_records": lit(1), "n_unsound": (~col("sound")).cast("int")}
    )
    child = struct("offset", "digest", "n_records", "n_unsound")
    levels = []
    totals = {
        name: expr(f"aggregate(children.{name}, 0L, (a, b) -> a + b)")
        for name in ("n_records", "n_unsound")
    }
    for bits in RANGE_BITS:
        hash_inputs = transform(
            "children",
            lambda node: concat_ws(":", node["offset"], F.hex(node["digest"])),
        )
        parents_df = (
            nodes_df.groupBy("file", "replica", _range_start(bits).alias("offset"))
            .agg(array_distinct(sort_array(collect_list(child))).alias("children"))
            .withColumn(
                "digest", unhex(sha2(concat_ws(",", lit(bits), hash_inputs), 256))
            )
            .withColumns(totals)
        )
        nodes_df = stage(parents_df.drop("children"))
        levels.append(nodes_df)
    return levels


def _range_start(bits: int) -> Column:
    return shiftleft(shiftright("offset", bits), bits)


def _hash_records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in zip(*batch.columns):
            replica, file, offset, content = (value.as_py() for value in row)
            yield from _to_leaf_batches(
                split_records(content or b""), replica, file, offset
            )


def _to_leaf_batches(
    records: Iterator[Record], replica: str, file: str, offset: int
) -> Iterator[pa.RecordBatch]:
    leaves = (
        (replica, file, offset + start, end - start, record_id, is_valid, digest)
        for start, end, digest, record_id, is_valid in records
    )
    while rows := list(islice(leaves, _LEAVES_PER_BATCH)):
        yield pa.record_batch(list(map(list, zip(*rows))), schema=_LEAF_SCHEMA)


def _find_mismatched_leaves(
    leaves_df: DataFrame, levels: Sequence[DataFrame], n_replicas: int
) -> DataFrame:
    """Traverse the trees top-down and return the leaves in ranges where the replicas differ."""
    nodes_df = levels[-1]
    for bits, children_df in reversed(list(zip(RANGE_BITS, [leaves_df, *levels]))):
        mismatched_df = (
            nodes_df.groupBy("file", col("offset").alias("range"))
            .agg(
                (
                    (count("*") < n_replicas) | (F.min("digest") != F.max("digest"))
                ).alias("differs")
            )
            .where("differs")
        )
        nodes_df = children_df.withColumn("range", _range_start(bits)).join(
            stage(mismatched_df), ["file", "range"], "left_semi"
        )
    return stage(nodes_df.drop("range").distinct())


def _name_faults(suspects: DataFrame, replicas: Sequence[str]) -> DataFrame:
    """Choose the trusted version at each offset by vote, and classify each replica's discrepancies from it."""
    offset_window = Window.partitionBy("file", "offset")
    priority = struct("sound", "votes")
    versions_df = (
        suspects.groupBy("file", "offset", "digest", "length", "record_id", "sound")
        .agg(count("*").alias("votes"), collect_list("replica").alias("holders"))
        .withColumn("absent", len(replicas) - F.sum("votes").over(offset_window))
        .withColumn("leads", priority == F.max(priority).over(offset_window))
        .withColumn("tied", count_if("leads").over(offset_window) > 1)
    )
    is_outvoted = (col("absent") > col("votes")) | ((col("absent") > 0) & ~col("sound"))
    is_trusted = col("leads") & ~col("tied") & ~is_outvoted
    # A replica is divergent if it lacks a trusted version or has an untrusted one.
    divergent = when(
        is_trusted, array_except(lit(list(replicas)), "holders")
    ).otherwise(col("holders"))
    discrepancies_df = versions_df.withColumn("lacks", is_trusted).withColumn(
        "replica", explode(divergent)
    )

    def has_missing_and_extra(*partition_cols: str) -> Column:
        window = Window.partitionBy("file", "replica", *partition_cols)
        return F.max("lacks").over(window) != F.min("lacks").over(window)

    fault = (
        when(col("moved"), "moved")
        .when(col("altered"), "altered")
        .when(col("lacks"), "missing")
        .when(col("tied"), "disputed")
        .otherwise("stray")
    )
    return (
        discrepancies_df.withColumn("moved", has_missing_and_extra("digest"))
        .withColumn("altered", has_missing_and_extra("offset", "moved"))
        .where(col("lacks") | ~(col("moved") | col("altered")))
        .select(
            "file", "replica", fault.alias("fault"), "offset", "length", "record_id"
        )
    )
