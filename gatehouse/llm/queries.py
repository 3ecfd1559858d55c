"""Queries that apply each operator to a full corpus table with production settings."""

import hashlib
import os
import warnings
from itertools import cycle
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    crc32,
    expr,
    floor,
    get,
    length,
    lit,
    max_by,
    posexplode,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    try_sum,
    when,
    zip_with,
)

from gatehouse.llm.bpe import decode_ids, encode_texts
from gatehouse.llm.byte_vocabulary import Vocabulary, load_vocabulary
from gatehouse.llm.conversations import explode_turns, repair_conversations
from gatehouse.llm.decontamination import find_contamination
from gatehouse.llm.main_text import extract_main_text, fit_extractor
from gatehouse.llm.mixing import (
    Source,
    mix_sources,
    allocate_token_budget,
    compute_source_sizes,
)
from gatehouse.llm.near_duplicates import group_near_duplicates
from gatehouse.llm.pseudonyms import pseudonymise
from gatehouse.llm.quality import evaluate_quality
from gatehouse.llm.rank_files import RANK_FILE_SUFFIX, load_rank_file
from gatehouse.llm.repeated_passages import remove_repeated_passages
from gatehouse.llm.tables import read_corpus
from gatehouse.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from gatehouse.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    filter_urls,
    fit_url_model,
    label_by_content,
)
from gatehouse.llm.whitening import (
    fit_whitening,
    identity_error,
    is_finite_vector,
    load_whitening,
    save_whitening,
    whiten,
)
from gatehouse.llm.words import count_words
from gatehouse.sources.storage import exists, stage
from gatehouse.sources.tables import table_path

# Weights are assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SIZE_RATIO = 1.5
MAX_EPOCHS = 2

TOXICITY_THRESHOLD = 0.3

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)

TOKENIZER_FILE = "byte_bpe_50k.json"

# Embeddings are quantised to fixed point before whitening, with a step of 1/64 and this zero-point offset.
FIXED_POINT_SCALE = 64
FIXED_POINT_OFFSET = 1_000_000
WHITENED_COMPONENTS = 32

# Spark redacts config values from logs when the key contains "secret".
PSEUDONYM_KEY_CONF = "spark.gatehouse.pseudonyms.secret"
_PUBLIC_FALLBACK_KEY = "public key for trial runs"


def get_pseudonym_key(spark: SparkSession) -> bytes:
    """Return the pseudonymisation key from the session config. If unset, warn and fall back to a public key."""
    key = spark.conf.get(PSEUDONYM_KEY_CONF, None)
    if not key:
        warnings.warn(
            f"{PSEUDONYM_KEY_CONF} is not set, so anyone can reverse these pseudonyms.",
            stacklevel=2,
        )
    return (key or _PUBLIC_FALLBACK_KEY).encode()


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents whose labels are held out for evaluation."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def train_toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Fit the toxicity model on the labels that are not held out."""
    labels = read_corpus(spark, folder, "labels").filter(~is_held_out())
    return fit_toxicity(read_corpus(spark, folder, "documents"), labels)


def word_targets(sizes: dict[Source, int]) -> dict[Source, float]:
    """Return the target word count for each source, given the available word counts ordered by source name."""
    return allocate_token_budget(
        sizes,
        dict(zip(sizes, cycle(SOURCE_WEIGHTS))),
        MIX_SIZE_RATIO * sum(sizes.values()),
        MAX_EPOCHS,
    )


def count_mixed_words(docs: DataFrame) -> DataFrame:
    """Mix documents by word count, and return each one's sampled word count (``taken``) and spans (``pieces``).

    Rows with the same id and source, including nulls, are mixed as separate documents but aggregated into one row.
    """
    doc_sizes = stage(
        docs.select("doc_id", "source", count_words(col("text")).alias("size"))
    )
    source_sizes = compute_source_sizes(doc_sizes)
    targets = word_targets(source_sizes)
    plan = {
        "planned": pa.array(list(source_sizes), pa.string()),
        "source_size": pa.array(list(source_sizes.values()), pa.int64()),
        "target": pa.array(list(targets.values()), pa.float64()),
    }
    span = struct("slot", "offset", "start", "tokens").alias("piece")
    return (
        doc_sizes.unionByName(
            mix_sources(doc_sizes, targets).select("doc_id", "source", span),
            allowMissingColumns=True,
        )
        .groupBy("doc_id", "source")
        .agg(
            F.sum("size").alias("size"),
            coalesce(F.sum("piece.tokens"), lit(0)).alias("taken"),
            sort_array(collect_list("piece")).alias("pieces"),
        )
        .join(
            broadcast(docs.sparkSession.createDataFrame(pa.table(plan))),
            expr("source <=> planned"),
        )
        .select("doc_id", "size", "source_size", "target", "taken", "source", "pieces")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Build a mix of 1.5 times the corpus word count, with at most two epochs over any document."""
    mix = count_mixed_words(read_corpus(spark, folder, "documents"))
    return mix.withColumn("first_slot", get("pieces.slot", 0)).drop("pieces")


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's pseudonymised text, with replacement counts per identifier type."""
    return pseudonymise(
        read_corpus(spark, folder, "documents").select("doc_id", "text"),
        get_pseudonym_key(spark),
    )


def repeated_passage_removals(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 13-word passages seen in earlier documents, returning word counts and a digest of the remaining text."""
    cleaned = remove_repeated_passages(
        read_corpus(spark, folder, "documents"), window=13
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents containing benchmark items, with the count and best-covered item (lowest id on ties)."""
    docs = read_corpus(spark, folder, "documents")
    best_match = max_by(
        struct("item_id", "coverage", "reparameterised"),
        struct("coverage", -col("item_id")),
    )
    matches = find_contamination(docs, read_corpus(spark, folder, "benchmark"))
    matches = matches.groupBy("doc_id").agg(
        F.count("*").alias("n_items"), best_match.alias("best")
    )
    return (
        docs.join(matches, "doc_id", "left")
        .select(
            "doc_id", col("best").isNotNull().alias("contaminated"), "n_items", "best.*"
        )
        .fillna({"n_items": 0, "coverage": 0.0, "reparameterised": False})
    )


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = read_corpus(spark, folder, "pages")
    extracted = extract_main_text(pages, fit_extractor(pages))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page's URL. The model trains on ``url_labels`` if it exists, or else on the page text."""
    pages = read_corpus(spark, folder, "pages")
    has_url_labels = exists(spark, table_path(folder, "url_labels"))
    labelled = (
        read_corpus(spark, folder, "url_labels")
        if has_url_labels
        else label_by_content(pages)
    )
    verdicts = filter_urls(pages, fit_url_model(labelled), URL_RULES)
    return verdicts.select("page_id", "host", "path", "rule", "verdict", "score")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents at a Jaccard similarity of 0.85 over five-word shingles, keeping each cluster's lowest id."""
    return group_near_duplicates(
        read_corpus(spark, folder, "documents"), threshold=0.85
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity, and flag those held out from training."""
    scored = score_toxicity(
        read_corpus(spark, folder, "documents"), train_toxicity_model(spark, folder)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Mark documents as kept if they pass the base rules and are not outliers for their language and source."""
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    verdicts = evaluate_quality(read_corpus(spark, folder, "documents"))
    return verdicts.select("doc_id", *count_columns, "base_failed", "kept", "distance")


def repaired_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Return each conversation's validation errors, its minimum-cost repair and the repaired messages."""
    return repair_conversations(read_corpus(spark, folder, "conversations"))


def repaired_turns(spark: SparkSession, folder: str) -> DataFrame:
    """Return the conversations after their minimum-cost repair, with one row per turn as in the input."""
    return explode_turns(repaired_conversations(spark, folder))


def token_ids(
    spark: SparkSession, folder: str, tokenizer: str | None = None
) -> DataFrame:
    """Return the token ids of every document."""
    return encode_texts(
        read_corpus(spark, folder, "documents"), _load_tokenizer_vocabulary(tokenizer)
    ).select("doc_id", "ids")


def token_round_trips(
    spark: SparkSession, folder: str, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning its token count and digests of the ids and the decoded text."""

    @arrow_udf("string")
    def hash_ids(ids: pa.Array) -> pa.Array:
        return pa.array(
            [
                hashlib.sha256(row.values.to_numpy().astype("<u4")).hexdigest()
                for row in ids
            ],
            pa.string(),
        )

    vocabulary = _load_tokenizer_vocabulary(tokenizer)
    return decode_ids(
        encode_texts(read_corpus(spark, folder, "documents"), vocabulary), vocabulary
    ).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        hash_ids("ids").alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def _load_tokenizer_vocabulary(tokenizer: str | None) -> Vocabulary:
    path = Path(tokenizer or _default_tokenizer_path())
    return (
        load_rank_file(path)
        if path.suffix == RANK_FILE_SUFFIX
        else load_vocabulary(path)
    )


def _default_tokenizer_path() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Name a tokenizer file, or set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}."
        )
    return Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def whitened_vectors(
    spark: SparkSession,
    folder: str,
    components: int = WHITENED_COMPONENTS,
    model_dir: str | None = None,
) -> DataFrame:
    """Return each embedding as a whitened vector, or null if invalid. A saved model is reused without refitting."""
    embeddings = read_corpus(spark, folder, "embeddings")
    model = load_whitening(spark, model_dir) if model_dir else None
    if model is None:
        model = fit_whitening(embeddings, components)
        if model_dir and len(model.variances):
            save_whitening(spark, model, model_dir)
    return whiten(embeddings, model).select("vec_id", "whitened")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each finite embedding's whitened coordinate on each of the top 32 components, with fit diagnostics."""

    def to_fixed_point(value: Column) -> Column:
        scaled = value.cast("double") * FIXED_POINT_SCALE
        return when(
            F.abs(scaled) < 2.0**63, try_add(floor(scaled), lit(FIXED_POINT_OFFSET))
        )

    embeddings = read_corpus(spark, folder, "embeddings")
    vectors = stage(
        embeddings.select(
            "vec_id", transform("embedding", to_fixed_point).alias("embedding")
        )
    )
    model = fit_whitening(vectors, WHITENED_COMPONENTS)
    valid_vectors = vectors.filter(
        is_finite_vector("embedding") & (size("embedding") == len(model.centre.origin))
    )
    return (
        whiten(
            valid_vectors.withColumn(
                "deviation", _exact_scaled_squared_distance(valid_vectors, model.count)
            ),
            model,
        )
        .select(
            "vec_id", "deviation", posexplode("whitened").alias("index", "whitened")
        )
        .select(
            "vec_id",
            (col("index") + 1).alias("component"),
            lit(model.count).cast("bigint").alias("n"),
            "deviation",
            "whitened",
            get(lit(model.explained.tolist()).cast("array<double>"), "index").alias(
                "explained"
            ),
            lit(identity_error(vectors, model)).alias("identity_error"),
        )
    )


def _exact_scaled_squared_distance(vectors: DataFrame, count: int) -> Column:
    """Return an integer vector's squared distance from the mean times ``count`` squared, or null on bigint overflow."""
    entries = vectors.select(posexplode("embedding").alias("dimension", "entry"))
    dimension_sums = [
        total
        for _, total in sorted(
            entries.groupBy("dimension").agg(try_sum("entry")).collect()
        )
    ]

    def scaled_deviation(value: Column, total: Column) -> Column:
        return try_subtract(try_multiply(value, lit(count)), total)

    deviations = zip_with(
        "embedding", lit(dimension_sums).cast("array<bigint>"), scaled_deviation
    )
    return aggregate(
        deviations,
        lit(0).cast("bigint"),
        lambda acc, x: try_add(acc, try_multiply(x, x)),
    )
