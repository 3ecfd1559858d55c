"""Fraud signals: shared applicant details, duplicate identities and callers probing the gateway."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    explode,
    explode_outer,
    isnotnull,
    lit,
    max_by,
    min_by,
    nullif,
    struct,
)

from gatehouse.functions.text import ascii_lower
from gatehouse.functions.times import MICROSECOND, MINUTE, shift_timestamp
from gatehouse.operators.access import classify_access
from gatehouse.operators.graph import connected_components, nearest_sources
from gatehouse.operators.ordered import count_overlaps, peak_overlap
from gatehouse.operators.registry import queried_ninos
from gatehouse.operators.screen import is_accepted, submitted_email
from gatehouse.operators.similarity import find_similar_pairs
from gatehouse.operators.skew import lookup_join
from gatehouse.plans.inputs import (
    read_accepted_requests,
    deduplicate_requests,
    read_screened_rows,
)
from gatehouse.records.application import FIELD_RULES
from gatehouse.records.exchange import request_sort_key
from gatehouse.records.rules import Rule
from gatehouse.sources.storage import checkpoint_df, stage
from gatehouse.sources.tables import read_table


def shared_bank_accounts(
    spark: SparkSession,
    input_dir: str,
    *,
    validate: bool = True,
    rules: Sequence[Rule] = FIELD_RULES,
) -> DataFrame:
    """Find bank accounts nominated by multiple people. Many distinct roll numbers indicate a benign pooled account."""
    nominations = read_accepted_requests(
        spark,
        input_dir,
        validate=validate,
        rules=rules,
        sort_code=col("record.nbaDetails.sortCode"),
        account_number=col("record.nbaDetails.accountNumber"),
        roll_number=col("record.nbaDetails.rollNumber"),
    )
    return (
        nominations.filter(isnotnull("sort_code"))
        .groupBy("sort_code", "account_number")
        .agg(
            count_distinct("nino").alias("people"),
            count("*").alias("requests"),
            count_distinct("roll_number").alias("roll_numbers"),
            min_by("nino", request_sort_key()).alias("first_nino"),
        )
        .filter(col("people") > 1)
    )


def duplicate_applicants(
    spark: SparkSession,
    input_dir: str,
    *,
    max_distance: int = 2,
    validate: bool = True,
    rules: Sequence[Rule] = FIELD_RULES,
) -> DataFrame:
    """Find likely duplicate applicants: different NINOs with the same birth date and postcode, and a fuzzy name match."""
    identity = struct(
        col("record.dateOfBirth").alias("born"),
        ascii_lower(col("record.contactDetails.postcode")).alias("postcode"),
        ascii_lower(concat_ws(" ", "record.forename", "record.surname")).alias("name"),
    )
    applicants = (
        read_screened_rows(spark, input_dir, validate=validate, rules=rules)
        .filter(is_accepted())
        .groupBy(col("nino").alias("id"))
        .agg(max_by(identity, request_sort_key()).alias("latest"))
        .select("id", "latest.*")
        .filter(col("postcode") != "")
    )
    return find_similar_pairs(applicants, ["born", "postcode"], max_distance).toDF(
        "nino_a", "nino_b", "distance"
    )


def _applicant_details(screened: DataFrame) -> DataFrame:
    """Return edges from accepted applicants (``node``) to their bank account, email and phone (``link``, null if none)."""
    bank = col("record.nbaDetails")
    phone = col("record.contactDetails.phoneNumber")
    account = concat_ws(
        " ", bank["sortCode"], bank["accountNumber"], bank["rollNumber"]
    )
    details = {"bank": account, "email": ascii_lower(submitted_email()), "phone": phone}
    links = array(
        *(
            concat(lit(f"{kind}:"), nullif(value, lit("")))
            for kind, value in details.items()
        )
    )
    accepted = screened.filter(is_accepted())
    return stage(
        accepted.select(
            col("nino").alias("node"), explode_outer(array_compact(links)).alias("link")
        ).distinct()
    )


def linked_applicant_groups(
    spark: SparkSession,
    input_dir: str,
    *,
    validate: bool = True,
    rules: Sequence[Rule] = FIELD_RULES,
) -> DataFrame:
    """Group applicants into connected components, linked by a shared bank account, email or phone."""
    edges = _applicant_details(
        read_screened_rows(spark, input_dir, validate=validate, rules=rules)
    )
    applicants = checkpoint_df(
        edges.select("node")
        .distinct()
        .join(connected_components(edges.filter(isnotnull("link"))), "node", "left")
        .select(
            col("node").alias("nino"), coalesce("component", "node").alias("component")
        )
    )
    groups = applicants.groupBy("component").agg(
        F.min("nino").alias("group_id"), count("*").alias("group_size")
    )
    return lookup_join(applicants, groups, ["component"], "inner").drop("component")


def distance_to_blocked_accounts(
    spark: SparkSession,
    input_dir: str,
    *,
    validate: bool = True,
    rules: Sequence[Rule] = FIELD_RULES,
) -> DataFrame:
    """Count the hops, via shared details, from each applicant to the nearest holder of a blocked account."""
    edges = _applicant_details(
        read_screened_rows(spark, input_dir, validate=validate, rules=rules)
    )
    blocked = (
        read_table(spark, input_dir, "accounts")
        .filter("blocked")
        .select(col("nino").alias("node"))
    )
    source_nodes = blocked.join(edges.select("node").distinct(), "node")
    return nearest_sources(edges.filter(isnotnull("link")), source_nodes).toDF(
        "nino", "hops", "nearest_blocked"
    )


def access_failure_bursts(
    spark: SparkSession, input_dir: str, *, minutes: int = 10, min_refusals: int = 5
) -> DataFrame:
    """Flag callers denied at least ``min_refusals`` times within ``minutes``, and count the NINOs they tried to query."""
    access_attempts = classify_access(read_table(spark, input_dir, "access_log"))
    denied_attempts = access_attempts.filter(~col("allowed") & isnotnull("caller"))
    refusals = checkpoint_df(deduplicate_requests(denied_attempts, "caller", "ts"))
    rolling_counts = count_overlaps(
        refusals,
        ["caller"],
        col("ts"),
        shift_timestamp("ts", minutes * MINUTE + MICROSECOND),
    )
    flagged_callers = peak_overlap(rolling_counts, ["caller"]).filter(
        col("peak") >= min_refusals
    )
    queries = read_table(spark, input_dir, "account_queries").select(
        "request_id", queried_ninos().alias("ninos")
    )
    queried_nino_counts = (
        lookup_join(queries, refusals, ["request_id"], "inner")
        .select("caller", explode("ninos").alias("nino"))
        .groupBy("caller")
        .agg(count_distinct("nino").alias("people_asked"))
    )
    return (
        flagged_callers.select(
            "caller", "peak", "peak_at", col("started").alias("refusals")
        )
        .join(queried_nino_counts, "caller", "left")
        .fillna(0, ["people_asked"])
    )
