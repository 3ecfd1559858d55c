"""Build a training mix from raw documents: remove toxic, duplicate and contaminated ones, pseudonymise, and mix."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit, when

from gatehouse.llm.decontamination import remove_contaminated
from gatehouse.llm.mixing import mix_documents
from gatehouse.llm.near_duplicates import group_near_duplicates
from gatehouse.llm.pseudonyms import pseudonymise
from gatehouse.llm.queries import (
    TOXICITY_THRESHOLD,
    get_pseudonym_key,
    train_toxicity_model,
    word_targets,
)
from gatehouse.llm.tables import read_corpus
from gatehouse.llm.toxicity import score_toxicity
from gatehouse.sources.derived import fingerprint
from gatehouse.sources.manifests import read_latest_manifest, write_manifest
from gatehouse.sources.sinks import resolve_output_dir
from gatehouse.sources.storage import drop_temp_tables, stage, store
from gatehouse.sources.tables import table_path

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
INPUT_TABLES = ["documents", "labels", "benchmark"]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``.

    A long text is dropped if any of its passages is toxic. Null and empty texts are kept, and duplicate rows are
    either all kept or all dropped.
    """
    scored_df = score_toxicity(
        docs.select(COLUMNS), train_toxicity_model(spark, sf_dir)
    )
    return scored_df.filter(
        (col("score") < TOXICITY_THRESHOLD) | (coalesce("text", lit("")) == "")
    ).select(COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate group and deduplicate its rows.

    Documents with no words or a null ID are never treated as duplicates. Distinct texts that share an ID are all kept,
    unless every one of them duplicates an earlier document.
    """
    docs = docs.select(COLUMNS)
    decisions_df = group_near_duplicates(docs, threshold=0.8).dropna(subset="doc_id")
    decisions_df = decisions_df.groupBy("doc_id").agg(
        F.max("kept").alias("kept"), count("*").alias("count")
    )
    affected_df = stage(decisions_df.filter(~col("kept") | (col("count") > 1)))
    deduped_df = docs.join(
        affected_df.filter("kept"), "doc_id", "left_semi"
    ).dropDuplicates(["doc_id", "text"])
    unaffected_df = docs.join(affected_df, "doc_id", "left_anti")
    return (
        unaffected_df
        if affected_df.filter("kept").isEmpty()
        else unaffected_df.unionByName(deduped_df)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item from ``sf_dir`` anywhere in their text, regardless of length.

    Documents with no text or no ID are kept. Rows that share an ID are either all kept or all dropped.
    """
    return remove_contaminated(
        docs.select(COLUMNS), read_corpus(spark, sf_dir, "benchmark")
    )


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace personal identifiers with pseudonyms in texts of any length.

    All rows are kept, including null or empty texts and duplicates. ``n_chars`` is recomputed for modified texts.
    """
    n_chars = when(col("n_replaced") > 0, length("text")).otherwise(col("n_chars"))
    return (
        pseudonymise(docs.select(COLUMNS), get_pseudonym_key(spark))
        .withColumn("n_chars", n_chars)
        .select(COLUMNS)
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target, and assign each row a ``slot`` and ``offset``.

    Returns one row per sampled occurrence of a document, excluding null and empty texts. A null source is treated as
    a regular source. Duplicate rows and rows with a null ID count as separate documents.
    """
    mixed_df = mix_documents(docs.select(COLUMNS), word_targets)
    return mixed_df.withColumn("n_chars", length("text").cast("bigint"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("pseudonyms", replace_personal_data),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each writes a table, which the next stage reads and then deletes.

    Tables are written to ``output_dir``, or by default to a new directory under the cluster's shared directory. Only
    the final mix is retained. Given the ``output_dir`` of an interrupted run, the pipeline resumes after the last
    completed stage, unless the input has changed. That stage's table must be deleted by its owner, and may contain
    text that has not been pseudonymised.

    Stages ignore columns outside the ``documents`` schema and return an empty table for empty input.
    """
    run_dir = resolve_output_dir(spark, output_dir, "corpus")
    docs = read_corpus(spark, sf_dir, "documents")
    input_fingerprints = output_dir and [
        fingerprint(spark, table_path(sf_dir, table)) for table in INPUT_TABLES
    ]
    manifest = read_latest_manifest(spark, run_dir)
    completed_stages = 0
    if manifest and manifest["inputs"] == input_fingerprints:
        docs = spark.read.parquet(manifest["table"])
        completed_stages = manifest["stages"]
    for stage_number, (stage_name, stage_fn) in enumerate(
        STAGES[completed_stages:], completed_stages + 1
    ):
        result_df, table = store(stage_fn(spark, docs, sf_dir), run_dir, stage_name)
        write_manifest(
            spark,
            run_dir,
            {"inputs": input_fingerprints, "stages": stage_number, "table": table},
        )
        drop_temp_tables(docs)
        docs = result_df
    return docs
