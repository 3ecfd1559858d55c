"""Builders for small test corpora. All texts are synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from gatehouse.llm.words import WORD_PATTERN
from tests.builders import create_df


def random_words(seed: int, num_words: int, vocabulary: int = 5000) -> list[str]:
    """Generate random lower-case words. Different seeds produce texts with no passages in common."""
    word_ids = random.Random(seed).choices(range(vocabulary), k=num_words)
    return [
        "w" + str(word_id).translate(str.maketrans("0123456789", "abcdefghié"))
        for word_id in word_ids
    ]


def text(seed: int, num_words: int) -> str:
    return " ".join(random_words(seed, num_words))


def extract_words(value: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, value or "")


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add placeholder columns whose names collide with those an operator uses."""
    return df.withColumns({name: lit("clash") for name in column_names})


def create_documents_df(
    spark: SparkSession,
    rows: list[tuple[int | None, str | None]],
    *conflicting_columns: str
) -> DataFrame:
    return with_conflicting_columns(
        create_df(spark, "doc_id bigint, text string", rows), *conflicting_columns
    )
