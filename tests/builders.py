"""Builders for small test tables. All people, addresses, accounts and replies are synthetic."""

import json
import uuid
from copy import deepcopy
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gatehouse.sources.tables import SCHEMAS, table_path

START_TIME = datetime(2025, 2, 3, tzinfo=timezone.utc)
MISSING = object()
SAMPLE_UUID = "123e4567-e89b-12d3-a456-426614174000"

VALID_APPLICATION = {
    "forename": "Robin",
    "surname": "Marsh",
    "dateOfBirth": "19700101",
    "nino": "AB000001C",
    "contactDetails": {
        "address1": "1 Mill Lane",
        "address2": "Northfield",
        "postcode": "ZZ11ZZ",
        "countryCode": "GB",
        "email": "robin@example.com",
        "phoneNumber": "07700900000",
        "communicationPreference": "00",
    },
    "registrationChannel": "online",
    "nbaDetails": {
        "sortCode": "12-34-56",
        "accountNumber": "00123456",
        "accountName": "R Marsh",
    },
    "version": "V2.0",
    "systemId": "fixture",
}

_DEFAULTS = {
    "access_log": {
        "method": "POST",
        "path": "/create-account",
        "auth_provider": "GovernmentGateway",
    },
    "applications": {"operation": "create"},
    "account_queries": {"resource": "account", "params": {}},
    "claimant_checks": {"transaction_id": SAMPLE_UUID, "threshold": 650.0},
    "provider_calls": {"operation": "create"},
    "provider_replies": {"operation": "create", "request_id": 0},
    "accounts": {
        "account_number": "0001",
        "opened_at": START_TIME - timedelta(days=30),
        "blocked": False,
    },
    "service_logs": {"severity": "INFO"},
}


def timestamp_at(seconds: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return the timestamp at the given offset from ``START_TIME``."""
    return START_TIME + timedelta(seconds=seconds, **timedelta_kwargs)


def make_nino(number: int) -> str:
    return f"AB{number:06d}C"


def make_application(overrides: dict | None = None) -> dict:
    """Return a copy of the valid application with overrides applied by path. ``MISSING`` removes a key."""
    record = deepcopy(VALID_APPLICATION)
    for path, value in (overrides or {}).items():
        *parent_keys, key = path[1:].split("/")
        parent = record.get(parent_keys[0]) if parent_keys else record
        if isinstance(parent, dict):
            parent[key] = deepcopy(value)
            if value is MISSING:
                del parent[key]
    return record


def body(overrides: dict | None = None) -> str:
    return json.dumps(make_application(overrides))


def _to_arrow_table(rows: list[dict], schema: str) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(schema)))


def create_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from the given rows via Arrow, so that the optimiser knows its size."""
    columns = StructType.fromDDL(schema).names
    return spark.createDataFrame(
        _to_arrow_table([dict(zip(columns, row, strict=True)) for row in rows], schema)
    )


def write_input_file(input_dir: Path | str, table: str, rows: list[dict]) -> None:
    """Append a Parquet file to an input table. Omitted columns are filled with a default value or null."""
    filled_rows = [
        {
            "ts": START_TIME,
            "logged_at": row.get("ts", START_TIME),
            **_DEFAULTS.get(table, {}),
            **row,
        }
        for row in rows
    ]
    table_dir = Path(table_path(str(input_dir), table))
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(filled_rows, SCHEMAS[table]),
        table_dir / f"{uuid.uuid4().hex}.parquet",
    )


def collect_sorted_rows(df: DataFrame, *columns: Column | str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def evaluate_column_function(
    spark: SparkSession, column_fn, values: list, value_type: str = "string"
) -> list:
    """Apply a column function to each value and return the results in input order."""
    df = create_df(
        spark, f"position int, value {value_type}", list(enumerate(values))
    ).repartition(1)
    return [
        result
        for _, result in collect_sorted_rows(
            df, "position", column_fn(col("value")).alias("result")
        )
    ]
