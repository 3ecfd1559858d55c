"""Find the people referenced in each log and erase all rows linked to a given set of people."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    isnull,
    lit,
)

from gatehouse.functions.json_values import get_top_level_string
from gatehouse.functions.nino import NINO_PATTERN, find_ninos, person_key
from gatehouse.functions.text import anchor_pattern
from gatehouse.functions.times import utc_day
from gatehouse.operators.registry import queried_ninos
from gatehouse.operators.skew import lookup_join
from gatehouse.sources.storage import stage

# The id column used to erase rows from each log. A request has the same id in all logs.
ROW_ID_COLUMNS = {
    "access_log": "request_id",
    "applications": "request_id",
    "account_queries": "request_id",
    "claimant_checks": "request_id",
    "provider_calls": "request_id",
    "provider_replies": "request_id",
    "service_logs": "log_id",
}


def raw_nino_columns() -> dict[str, list[Column]]:
    """Return array columns of raw candidate NINOs for each log that can reference people."""
    body, nino = col("body"), array("nino")
    return {
        "applications": [array(get_top_level_string(body, "nino")), find_ninos(body)],
        "account_queries": [queried_ninos()],
        "claimant_checks": [nino],
        "provider_calls": [nino],
        "provider_replies": [
            nino,
            find_ninos(col("response_body")),
            find_ninos(col("transport_error")),
        ],
        "service_logs": [find_ninos(col("message"))],
    }


def find_ids_to_erase(
    logs: Mapping[str, DataFrame], people: DataFrame
) -> dict[str, DataFrame]:
    """Return the distinct ``request_id`` and ``log_id`` values of rows that match ``people`` by normalised NINO.

    Text is searched before any shuffle. Only ids and NINOs are shuffled, and only for matches if ``people`` is small.
    """
    target_ninos = people.select(person_key(col("nino")).alias("nino")).filter(
        col("nino").rlike(anchor_pattern(NINO_PATTERN))
    )
    target_ninos = stage(target_ninos.distinct())

    def extract_mentions(log_name: str, nino_arrays: list[Column]) -> DataFrame:
        raw_ninos = array_distinct(
            concat(*(coalesce(ninos, array()) for ninos in nino_arrays))
        )
        mentions = logs[log_name].select(
            ROW_ID_COLUMNS[log_name], explode(raw_ninos).alias("nino")
        )
        return mentions.withColumn("nino", person_key(col("nino")))

    def find_matching_ids(id_column: str) -> DataFrame:
        mentions = (
            extract_mentions(name, arrays)
            for name, arrays in raw_nino_columns().items()
            if ROW_ID_COLUMNS[name] == id_column
        )
        return stage(
            lookup_join(
                reduce(DataFrame.union, mentions), target_ninos, ["nino"], "left_semi"
            )
            .select(id_column)
            .distinct()
        )

    return {
        id_column: find_matching_ids(id_column)
        for id_column in dict.fromkeys(ROW_ID_COLUMNS.values())
    }


def exclude_ids(log: DataFrame, ids: DataFrame) -> DataFrame:
    """Drop the rows that match ``ids``, leaving all other rows unchanged, including duplicates."""
    return lookup_join(log, ids, ids.columns, "left_anti").select(*log.columns)


def reconcile_row_counts(
    log: DataFrame, ids: DataFrame, written: DataFrame
) -> DataFrame:
    """Count ``rows_in`` and ``rows_erased`` in ``log``, and ``rows_kept`` in ``written``, per UTC day."""
    flagged = lookup_join(
        log.select(*ids.columns, "ts"), ids.withColumn("erased", lit(True)), ids.columns
    )
    return (
        flagged.unionByName(
            written.select("ts", lit(True).alias("kept")), allowMissingColumns=True
        )
        .groupBy(utc_day("ts").alias("day"))
        .agg(
            count_if(isnull("kept")).alias("rows_in"),
            count("erased").alias("rows_erased"),
            count("kept").alias("rows_kept"),
        )
    )
