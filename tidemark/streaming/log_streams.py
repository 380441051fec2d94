"""Streaming views of the change log.

* ``latest_stream``: the current value of every register.  The state store
  keeps one entry per register (``max(struct(id, ...))``, never expired,
  since the newest version is kept forever); every micro-batch writes the
  registers it changed.  The view is the newest row per register over all
  written batches, which equals the state.
* ``scope_hwm_stream``: per scope, the highest id seen and the distinct ids.
* ``write_rate_stream``: writes and clears per app and UTC hour of ``ts``.

Repeated rows (same id) are removed with streaming deduplication on ``id``
where a count depends on them; ``max`` needs no deduplication.  No watermark
is set: late rows must still count in the window of their own ``ts``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.log import REGISTER, SCOPE, newest_versions
from tidemark.sources.tables import LOG_COLUMNS, LOG_SCHEMA
from tidemark.streaming.runner import read_batches, run_to_end, write_batch

SCOPE_HWM_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("app", T.StringType()),
        T.StructField("max_id", T.LongType()),
        T.StructField("rows", T.LongType()),
    ]
)

WRITE_RATE_SCHEMA = T.StructType(
    [
        T.StructField("app", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("writes", T.LongType()),
        T.StructField("cleared", T.LongType()),
    ]
)


def latest_stream(log_stream: DataFrame, out: str, checkpoint: str, cursor: int = 0, **run) -> None:
    """Maintain newest-per-register from a log stream into ``out``."""
    if cursor:
        log_stream = log_stream.where(F.col("id") > F.lit(cursor))
    state = log_stream.groupBy(*REGISTER).agg(F.max(F.struct("id", "value", "ts")).alias("v"))
    changed = state.select(F.col("v.id").alias("id"), *REGISTER, "v.value", "v.ts")

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select(*LOG_COLUMNS), out, batch_id)

    run_to_end(changed, handle, checkpoint, output_mode="update", **run)


def latest_view(spark: SparkSession, out: str) -> DataFrame:
    """Current register values from the batches written by ``latest_stream``."""
    return newest_versions(read_batches(spark, out, LOG_SCHEMA).select(*LOG_COLUMNS))


def _latest_per_group(
    spark: SparkSession, out: str, schema: T.StructType, keys: list[str]
) -> DataFrame:
    """For update-mode outputs: each group's row from its last batch."""
    rows = read_batches(spark, out, schema)
    values = [c for c in schema.fieldNames() if c not in keys]
    picked = rows.groupBy(*keys).agg(
        F.max(F.struct("batch_id", *[F.col(c) for c in values])).alias("r")
    )
    return picked.select(*keys, *[F.col(f"r.{c}").alias(c) for c in values])


def scope_hwm_stream(log_stream: DataFrame, out: str, checkpoint: str, **run) -> None:
    """Maintain per-scope highest id and distinct id count into ``out``."""
    distinct_ids = log_stream.dropDuplicates(["id"])
    per_scope = distinct_ids.groupBy(*SCOPE).agg(
        F.max("id").alias("max_id"), F.count(F.lit(1)).alias("rows")
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select(*SCOPE_HWM_SCHEMA.fieldNames()), out, batch_id)

    run_to_end(per_scope, handle, checkpoint, output_mode="update", **run)


def scope_hwm_view(spark: SparkSession, out: str) -> DataFrame:
    return _latest_per_group(spark, out, SCOPE_HWM_SCHEMA, SCOPE)


def write_rate_stream(log_stream: DataFrame, out: str, checkpoint: str, **run) -> None:
    """Maintain hourly writes and clears per app into ``out``."""
    distinct_ids = log_stream.dropDuplicates(["id"])
    hourly = distinct_ids.groupBy("app", F.window("ts", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("writes"),
        F.count_if(F.col("value").isNull()).alias("cleared"),
    )
    rows = hourly.select(
        "app", F.col("w.start").alias("window_start"), "writes", "cleared"
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select(*WRITE_RATE_SCHEMA.fieldNames()), out, batch_id)

    run_to_end(rows, handle, checkpoint, output_mode="update", **run)


def write_rate_view(spark: SparkSession, out: str) -> DataFrame:
    return _latest_per_group(spark, out, WRITE_RATE_SCHEMA, ["app", "window_start"])
