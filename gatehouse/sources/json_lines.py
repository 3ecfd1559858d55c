"""Reader for raw JSON Lines files partitioned as ``day=<yyyy-MM-dd>/operation=<operation>``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gatehouse.sources.storage import create_empty_df, exists, list_names


def read_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read each non-blank line as ``body``, with its ``day``, ``operation`` and ``source_file``.

    Lines are read as text and parsed later, so that malformed records can be preserved verbatim.
    """
    if exists(spark, input_dir) and all(
        name.startswith(("_", ".")) for name in list_names(spark, input_dir)
    ):
        return create_empty_df(
            spark, "day date, operation string, source_file string, body string"
        )
    lines_df = (
        spark.read.schema("value string, day date, operation string")
        .option("basePath", input_dir)
        .text(input_dir)
    )
    return lines_df.filter(col("value").rlike(r"[^ \t]")).select(
        "day",
        "operation",
        col("_metadata.file_path").alias("source_file"),
        col("value").alias("body"),
    )
