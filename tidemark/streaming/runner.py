"""Shared pieces of the streaming jobs.

Every streaming job writes each micro-batch to its own ``batch_id=<n>``
folder with overwrite, from a ``foreachBatch`` function.  A micro-batch
replayed after a failure therefore replaces its own earlier output instead
of adding to it, and state read from earlier batches never includes the
batch being written.  Queries keep their progress in a checkpoint folder on
shared storage and resume from it after a stop.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tidemark.session import local_path, prepare_session


def batch_dir(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch's rows to its own folder, replacing a replay."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(batch_dir(root, batch_id))


def read_batches(
    spark: SparkSession, root: str, schema: StructType, before: int | None = None
) -> DataFrame:
    """Rows of all committed micro-batches, or only those before ``before``.

    Batch folders are read with their declared schema; the ``batch_id``
    partition column is added by partition discovery.
    """
    prepare_session(spark)
    full = StructType(list(schema.fields) + [StructType().add("batch_id", "long").fields[0]])
    try:
        df = spark.read.schema(full).option("basePath", root).parquet(f"{root.rstrip('/')}/batch_id=*")
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            # the limit tells Spark that there are no rows, so joins with them fall away
            return spark.createDataFrame([], full).limit(0)
        raise
    if before is not None:
        df = df.where(df["batch_id"] < before)
    return df


def file_stream(spark: SparkSession, path: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    """Parquet files of a table read as a stream with an explicit schema.

    A table is either a folder of files or a single file; a single local
    file is streamed from its folder with a file-name filter, since a
    streaming file source watches folders.
    """
    prepare_session(spark)
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    is_remote = "://" in path and not path.startswith("file:")
    if not is_remote and os.path.isfile(local_path(path)):
        folder, name = os.path.split(local_path(path))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session chose a provider.

    The jobs keep one state entry per register, scope or id and never
    expire them, so state can outgrow executor memory; RocksDB keeps it on
    local disk and checkpoints it incrementally.
    """
    if spark.conf.get(STATE_PROVIDER_KEY, None) is None:
        spark.conf.set(STATE_PROVIDER_KEY, ROCKSDB_PROVIDER)


def run_to_end(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
    stop_after_batches: int | None = None,
) -> StreamingQuery:
    """Process everything available now with ``handler`` per micro-batch.

    ``stop_after_batches`` stops the query early (to exercise restarts).
    """
    use_rocksdb_state(stream.sparkSession)
    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handler)
        .trigger(availableNow=True)
        .start()
    )
    if stop_after_batches is None:
        query.awaitTermination()
    else:
        while query.isActive and (query.lastProgress is None or
                                  query.lastProgress.get("batchId", -1) + 1 < stop_after_batches):
            query.awaitTermination(0.2)
        query.stop()
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(f"streaming query failed: {exc}")
    return query
