"""Reports on decoding and cleansing, and their effect on submitted data."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    length,
    lit,
    posexplode,
    size,
    when,
)

from gatehouse.functions.violations import format_violation_codes
from gatehouse.operators import cleanse
from gatehouse.operators.decode import DECODED, UNDECODABLE, ingest_records
from gatehouse.operators.skew import lookup_join
from gatehouse.operators.validate import validate_fields
from gatehouse.plans.inputs import deduplicate_requests, read_raw_applications
from gatehouse.records.application import (
    APPLICATION_FIELDS,
    BANK_DETAILS_FIELDS,
    APPLICATION_CLEANERS,
)
from gatehouse.records.shape import (
    ObjectField,
    RecordSchema,
    TextField,
    format_path,
    get_nested_field,
    walk_fields,
)
from gatehouse.sources.tables import read_table


def _read_decoded_applications(
    spark: SparkSession, input_dir: str, shape: RecordSchema
) -> DataFrame:
    """Read the applications that decode against a schema, which may cover only a subset of the fields."""
    return ingest_records(
        read_raw_applications(spark, input_dir), col("body"), shape
    ).filter(col("result") == DECODED)


def decode_applications(spark: SparkSession, input_dir: str) -> DataFrame:
    """Decode each raw body, distinguishing missing JSON from a schema mismatch and listing every invalid field."""
    return ingest_records(
        read_raw_applications(spark, input_dir), col("body"), APPLICATION_FIELDS
    ).select(
        "request_id",
        "result",
        when(col("result") == UNDECODABLE, format_violation_codes(col("errors"))).alias(
            "errors"
        ),
        "record.nino",
        "record.surname",
        col("record.dateOfBirth").alias("date_of_birth"),
    )


def normalize_applications(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each decoded application as normalized for validation and forwarding, with one column per field."""
    leaf_columns = (
        get_nested_field(col("record"), keys).alias(
            re.sub("(?=[A-Z])", "_", field.name).lower()
        )
        for keys, field in walk_fields(APPLICATION_FIELDS)
        if not isinstance(field, ObjectField)
    )
    normalized = cleanse.normalize_records(
        _read_decoded_applications(spark, input_dir, APPLICATION_FIELDS),
        {"record": APPLICATION_CLEANERS},
    )
    return normalized.select("request_id", *leaf_columns)


def clean_text(spark: SparkSession, input_dir: str) -> DataFrame:
    """Normalize each log message to a single line, and flag whether it changed."""
    logs = read_table(spark, input_dir, "service_logs").withColumn(
        "cleaned", col("message")
    )
    changed = ~col("cleaned").eqNullSafe(col("message"))
    return cleanse.clean_text(logs, ["cleaned"]).select(
        "log_id", "cleaned", changed.alias("changed")
    )


def compact_identifiers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Strip whitespace from each claimant check's NINO, showing which lookups fail only because of whitespace."""
    checks = read_table(spark, input_dir, "claimant_checks").withColumn(
        "compact_nino", col("nino")
    )
    checks = cleanse.compact_identifiers(checks, ["compact_nino"])
    claimants = read_table(spark, input_dir, "claimants")
    for join_key, label in (("nino", "as_typed"), ("compact_nino", "after_compacting")):
        checks = lookup_join(
            checks,
            claimants.select(col("nino").alias(join_key), lit(label).alias(label)),
            [join_key],
        )
    matched = coalesce("as_typed", "after_compacting", lit("no"))
    return checks.select("request_id", "compact_nino", matched.alias("matched"))


def standardize_countries(spark: SparkSession, input_dir: str) -> DataFrame:
    """Map each raw country value to its country code, with a request count and a validity flag."""
    shape = (ObjectField("contactDetails", (TextField("countryCode"),)),)
    country_path = "record.contactDetails.countryCode"
    country_counts = (
        deduplicate_requests(
            _read_decoded_applications(spark, input_dir, shape), "record"
        )
        .groupBy("record")
        .agg(count("*").alias("requests"))
        .withColumn("raw_country", col(country_path))
    )
    return validate_fields(
        cleanse.standardize_countries(country_counts, country_path), shape=shape
    ).select(
        "raw_country",
        col(country_path).alias("country_code"),
        (size("violations") == 0).alias("valid"),
        "requests",
    )


def standardize_bank_details(spark: SparkSession, input_dir: str) -> DataFrame:
    """Standardize nominated bank details, and flag whether they pass the provider's validation rules."""
    shape = (ObjectField("nbaDetails", BANK_DETAILS_FIELDS),)
    applications = _read_decoded_applications(spark, input_dir, shape).withColumn(
        "sent", col("record")
    )
    bank_details = col("record.nbaDetails")
    return validate_fields(
        cleanse.standardize_bank_details(applications, "record.nbaDetails"), shape=shape
    ).select(
        "request_id",
        bank_details["sortCode"].alias("sort_code"),
        bank_details["accountNumber"].alias("account_number"),
        bank_details["rollNumber"].alias("roll_number"),
        bank_details["accountName"].alias("account_name"),
        (col("record") != col("sent")).alias("changed"),
        (size("violations") == 0).alias("usable"),
    )


def standardize_dates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse each birth date leniently and strictly, showing which were clamped to month end or unparseable."""
    return (
        _read_decoded_applications(spark, input_dir, (TextField("dateOfBirth"),))
        .select("request_id", col("record.dateOfBirth").alias("raw_date"))
        .transform(cleanse.standardize_dates, "raw_date", into="lenient_date")
        .transform(
            cleanse.standardize_dates, "raw_date", into="strict_date", clamp=False
        )
        .select(
            "request_id",
            "raw_date",
            col("lenient_date_state").alias("state"),
            "lenient_date",
            "strict_date",
        )
    )


def profile_fields(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile every text field of the decoded applications, and measure how often cleansing changes it."""
    field_keys = [
        keys
        for keys, field in walk_fields(APPLICATION_FIELDS)
        if isinstance(field, TextField)
    ]
    text_values = array(*(get_nested_field(col("record"), keys) for keys in field_keys))
    value_counts = (
        deduplicate_requests(
            _read_decoded_applications(spark, input_dir, APPLICATION_FIELDS), "record"
        )
        .withColumn("sent", text_values)
        .transform(cleanse.normalize_records, {"record": APPLICATION_CLEANERS})
        .select(
            posexplode(arrays_zip("sent", text_values.alias("value"))).alias(
                "field", "cell"
            )
        )
        .filter(isnotnull("cell.sent"))
        .groupBy("field", "cell.value")
        .agg(
            count("*").alias("sent"),
            count_if(~col("cell.value").eqNullSafe(col("cell.sent"))).alias("changed"),
        )
    )
    profiles = value_counts.groupBy("field").agg(
        F.sum("sent").alias("sent"),
        F.sum("changed").alias("changed"),
        F.sum(when(col("value") == "", col("sent"))).alias("empty"),
        count("value").alias("distinct_values"),
        F.min(length("value")).alias("min_length"),
        F.max(length("value")).alias("max_length"),
    )
    paths = spark.tvf.posexplode(lit([format_path(keys) for keys in field_keys])).toDF(
        "field", "path"
    )
    return (
        paths.join(profiles, "field", "left")
        .drop("field")
        .fillna(0, ["sent", "changed", "empty", "distinct_values"])
    )
