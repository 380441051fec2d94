"""Explicit schemas and readers for the tables the jobs work on.

Every read names its schema: inference would turn an app called ``007`` into
a number when tables are partitioned by app, and would let a malformed export
silently change column types.  Tables are Parquet files or folders named
``<data_dir>/<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidemark.session import prepare_session

LOG_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("app", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("ts", T.TimestampType()),
    ]
)

ACCOUNTS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("password_hash", T.StringType()),
        T.StructField("verified", T.BooleanType()),
        T.StructField("admin", T.BooleanType()),
    ]
)

RAW_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("req_seq", T.LongType()),
        T.StructField("user_b64", T.StringType()),
        T.StructField("app", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

CLIENTS_SCHEMA = T.StructType(
    [
        T.StructField("req_seq", T.LongType()),
        T.StructField("client_id", T.LongType()),
    ]
)

LEGACY_USERS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("email", T.StringType()),
    ]
)

LEGACY_DATA_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("timestamp", T.StringType()),
    ]
)

DELETIONS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

SCHEMAS = {
    "user_data": LOG_SCHEMA,
    "accounts": ACCOUNTS_SCHEMA,
    "sync_requests": RAW_REQUESTS_SCHEMA,
    "request_clients": CLIENTS_SCHEMA,
    "legacy_users": LEGACY_USERS_SCHEMA,
    "legacy_data": LEGACY_DATA_SCHEMA,
    "user_deletions": DELETIONS_SCHEMA,
}

LOG_COLUMNS = [f.name for f in LOG_SCHEMA.fields]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of ``data_dir`` with its declared schema."""
    prepare_session(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw change log (copies of a row, same id, may occur)."""
    return read_table(spark, data_dir, "user_data")


def read_log_path(spark: SparkSession, path: str) -> DataFrame:
    """A change log stored at an arbitrary path (e.g. a compacted output)."""
    prepare_session(spark)
    return spark.read.schema(LOG_SCHEMA).parquet(path)


def read_export(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read an exported table in ``parquet``, ``csv`` (with a header row) or
    ``json`` (one object per line) format with the table's declared schema.

    CSV cells are read as written: an empty cell is an empty string, and
    only the literal ``\\N`` marks a missing value, so JSON text and empty
    app names survive unchanged.
    """
    prepare_session(spark)
    reader = spark.read.schema(SCHEMAS[name])
    if fmt == "csv":
        reader = reader.option("header", "true").option("nullValue", "\\N").option(
            "emptyValue", ""
        ).option("escape", '"').option("multiLine", "true").option("mode", "FAILFAST")
        return reader.csv(path)
    if fmt == "json":
        return reader.option("mode", "FAILFAST").json(path)
    if fmt == "parquet":
        return reader.parquet(path)
    raise ValueError(f"unsupported export format {fmt!r}")
