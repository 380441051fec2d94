"""Serving sync requests as they arrive, with Structured Streaming.

Each micro-batch of archived requests is answered and stored as one sync batch
(``tidemark.plans.writers``): its uploads join the published log, and its
responses, conflicts and rejected requests are named in the same manifest.
Only a manifest makes a micro-batch count.  One that was interrupted is answered
anew, and one that was published before the stream stopped is skipped, because
its name holds the stream's checkpoint folder and the number of the micro-batch.
A ``req_seq`` seen in an earlier micro-batch is dropped by streaming
deduplication, whose state is kept with the checkpoint.

Micro-batches read the snapshot, in the buckets of their own users and apps,
and the rows appended since it was refreshed, every few micro-batches.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators import requests as rq
from tidemark.operators import sync as sy
from tidemark.plans.writers import run_snapshot_upsert, run_sync_batch
from tidemark.sources import managed
from tidemark.streaming.runner import read_batches, run_to_end, write_batch

#: Stored jobs of streams have names that start like this.
STREAM = "stream-"

RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("req_seq", T.LongType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("message", T.StringType()),
        T.StructField("data", T.ArrayType(sy.DATA_ELEM)),
        T.StructField("saved", T.ArrayType(sy.SAVED_ELEM)),
        T.StructField("conflicted", T.ArrayType(sy.CONFLICT_ELEM)),
        T.StructField("last_synced_id", T.LongType()),
    ]
)

CONFLICT_FEED_SCHEMA = T.StructType(
    [
        T.StructField("req_seq", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("app", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("data", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("timestamp", T.StringType()),
    ]
)

REJECTION_SCHEMA = T.StructType(
    [
        T.StructField("req_seq", T.LongType()),
        T.StructField("rule", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("message", T.StringType()),
    ]
)


def serve_stream(
    spark: SparkSession, request_stream: DataFrame, data_dir: str, root: str, checkpoint: str, fold_every: int = 16, **run
) -> None:
    """Answer, append and record every request of the stream in the tables under ``root``.

    The snapshot is refreshed first and after every ``fold_every`` micro-batches.
    """
    name = STREAM + hashlib.sha256(checkpoint.rstrip("/").encode()).hexdigest()[:16]
    run_snapshot_upsert(spark, data_dir, root)
    served = []

    def handle(batch: DataFrame, batch_id: int) -> None:
        # only the first micro-batch after a start can have been published before
        run_sync_batch(spark, data_dir, root, f"{name}/{batch_id}", batch, known_new=bool(served))
        served.append(batch_id)
        if (batch_id + 1) % fold_every == 0:
            run_snapshot_upsert(spark, data_dir, root)

    run_to_end(request_stream.dropDuplicates(["req_seq"]), handle, checkpoint, **run)


def _view(spark: SparkSession, root: str, name: str, schema: T.StructType) -> DataFrame:
    """One output of all micro-batches served under ``root``."""
    paths = managed.outputs(spark, root, name, STREAM)
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def responses_view(spark: SparkSession, root: str) -> DataFrame:
    return _view(spark, root, "responses", RESPONSE_SCHEMA)


def conflicts_view(spark: SparkSession, root: str) -> DataFrame:
    return _view(spark, root, "conflicts", CONFLICT_FEED_SCHEMA)


def quarantine_view(spark: SparkSession, root: str) -> DataFrame:
    return _view(spark, root, "quarantine", REJECTION_SCHEMA)


def rejections_stream(request_stream: DataFrame, out: str, checkpoint: str, **run) -> None:
    """Append each newly seen rejected request to the quarantine at ``out``.

    Streaming deduplication on ``req_seq`` keeps a request that arrives
    again from being checked, and written, twice.
    """
    checked = rq.with_verdict(rq.requests_ingest(request_stream))
    rejected = checked.where(F.col("rule").isNotNull()).select(*REJECTION_SCHEMA.fieldNames())

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out, batch_id)

    run_to_end(rejected, handle, checkpoint, **run)


def rejections_view(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, out, REJECTION_SCHEMA).drop("batch_id")
