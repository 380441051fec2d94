"""Named ingest jobs: load log exports into the managed, app-partitioned log.

``log_ingest`` returns the accepted rows of a folder's ``user_data`` export;
``run_log_ingest`` also writes them (partitioned by app) with the
quarantine and the high-water mark.  ``log_stream_ingest`` appends export
files as they land, one folder per micro-batch partitioned by app and id
block, checking every new row against the rows accepted by earlier
micro-batches in the same id blocks only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators import ingest as ig
from tidemark.plans.streams import _where
from tidemark.plans.sync import materialise
from tidemark.sources.tables import LOG_COLUMNS, LOG_SCHEMA, read_log, table_path
from tidemark.streaming.runner import file_stream, read_batches, run_to_end, write_batch

QUARANTINE_SCHEMA = T.StructType(
    list(LOG_SCHEMA.fields) + [T.StructField("reason", T.StringType())]
)
STORED_SCHEMA = T.StructType(list(LOG_SCHEMA.fields) + [T.StructField("app_part", T.StringType())])
STREAM_STORED_SCHEMA = T.StructType(
    list(STORED_SCHEMA.fields) + [T.StructField("id_block", T.LongType())]
)
# Ids per block of the streamed table: a micro-batch compares its rows only
# with stored rows of the blocks its own ids fall in.
ID_BLOCK_BITS = 24


def log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted rows of the log export: copies once, bad rows left out."""
    accepted, _ = ig.log_ingest(read_log(spark, data_dir))
    return accepted


LOG_INGEST_SQL = """
WITH v AS (SELECT DISTINCT * FROM user_data
           WHERE id IS NOT NULL AND user_id IS NOT NULL AND app IS NOT NULL
             AND key IS NOT NULL AND ts IS NOT NULL),
ok AS (SELECT id FROM v GROUP BY id HAVING count(*) = 1)
SELECT v.* FROM v JOIN ok USING (id)"""


def run_log_ingest(spark: SparkSession, data_dir: str, out: str) -> int:
    """Write accepted rows (partitioned by app), the quarantine and the
    high-water mark under ``out``; returns the high-water mark."""
    accepted, quarantined = ig.log_ingest(read_log(spark, data_dir))
    accepted.withColumn("app_part", ig.app_part(F.col("app"))).write.mode("overwrite").partitionBy(
        "app_part"
    ).parquet(f"{out}/log")
    quarantined.write.mode("overwrite").parquet(f"{out}/quarantine")
    stored = spark.read.schema(STORED_SCHEMA).parquet(f"{out}/log")
    top = stored.agg(F.max("id")).first()[0]
    hwm = int(top) if top is not None else 0
    spark.createDataFrame([(hwm,)], "hwm long").write.mode("overwrite").json(f"{out}/hwm")
    return hwm


def ingest_stream(
    spark: SparkSession, source: str, out: str, checkpoint: str, max_files: int | None = None, **run
) -> None:
    """Append log export files under ``source`` to the table at ``out``."""
    accepted_root = f"{out}/log"
    quarantine_root = f"{out}/quarantine"

    def handle(batch: DataFrame, batch_id: int) -> None:
        valid, bad = ig.split_valid(batch)
        settled, conflicting = ig.settle_ids(valid, materialise)
        block = F.shiftright(F.col("id"), ID_BLOCK_BITS)
        # The distinct id blocks of one micro-batch: a short list of numbers.
        blocks = [r[0] for r in settled.select(block.alias("b")).distinct().collect()]
        stored = read_batches(spark, accepted_root, STREAM_STORED_SCHEMA, before=batch_id)
        stored = stored.where(F.col("id_block").isin(blocks))
        fresh, differs = ig.against_stored(settled, stored.select(*LOG_COLUMNS))
        write_batch(
            fresh.withColumn("app_part", ig.app_part(F.col("app"))).withColumn("id_block", block),
            accepted_root,
            batch_id,
            partition_by=["app_part", "id_block"],
        )
        write_batch(bad.unionByName(conflicting).unionByName(differs), quarantine_root, batch_id)

    stream = file_stream(spark, source, LOG_SCHEMA, max_files)
    run_to_end(stream, handle, checkpoint, **run)


def log_stream_ingest(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    checkpoint: str | None = None,
    max_files: int | None = None,
    **run,
) -> DataFrame:
    """Accepted log rows after streaming the export files in."""
    out, checkpoint = _where(spark, "log_stream_ingest", out, checkpoint)
    ingest_stream(spark, table_path(data_dir, "user_data"), out, checkpoint, max_files, **run)
    stored = read_batches(spark, f"{out}/log", STREAM_STORED_SCHEMA)
    return stored.select(*LOG_COLUMNS)
