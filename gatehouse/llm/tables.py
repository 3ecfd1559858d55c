"""Schemas and reader for the corpus tables."""

from pyspark.sql import DataFrame, SparkSession

from gatehouse.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "url_labels": "url string, blocked boolean",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "embeddings": "vec_id bigint, embedding array<float>",
}


def read_corpus(spark: SparkSession, input_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table from ``input_dir`` using its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(input_dir, table_name)
    )
