"""Named streaming jobs over a data folder.

Each job reads a table of the folder as a stream of files with its explicit
schema, runs until everything available is processed (``availableNow``),
and returns the result it maintained, read back from its output.  Outputs
and stream checkpoints go to a new folder below the session's checkpoint
folder, so every call is a fresh, complete run; pass ``out`` and
``checkpoint`` to resume an earlier run instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.session import scratch_path
from tidemark.sources.tables import LOG_SCHEMA, RAW_REQUESTS_SCHEMA, table_path
from tidemark.streaming import log_streams as ls
from tidemark.streaming import sync_stream as ss
from tidemark.streaming.runner import file_stream


def _where(spark: SparkSession, name: str, out: str | None, checkpoint: str | None):
    base = scratch_path(spark, name)
    return out or f"{base}/out", checkpoint or f"{base}/checkpoint"


def stream_latest(
    spark: SparkSession,
    data_dir: str,
    cursor: int = 0,
    out: str | None = None,
    checkpoint: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Current value of every register, maintained from the log as a stream."""
    out, checkpoint = _where(spark, "stream_latest", out, checkpoint)
    stream = file_stream(spark, table_path(data_dir, "user_data"), LOG_SCHEMA, max_files)
    ls.latest_stream(stream, out, checkpoint, cursor)
    return ls.latest_view(spark, out)


def stream_scope_hwm(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    checkpoint: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Per user and app: highest id and distinct ids seen in the log stream."""
    out, checkpoint = _where(spark, "stream_scope_hwm", out, checkpoint)
    stream = file_stream(spark, table_path(data_dir, "user_data"), LOG_SCHEMA, max_files)
    ls.scope_hwm_stream(stream, out, checkpoint)
    return ls.scope_hwm_view(spark, out)


def stream_write_rate(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    checkpoint: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Hourly writes and clears per app from the log stream."""
    out, checkpoint = _where(spark, "stream_write_rate", out, checkpoint)
    stream = file_stream(spark, table_path(data_dir, "user_data"), LOG_SCHEMA, max_files)
    ls.write_rate_stream(stream, out, checkpoint)
    return ls.write_rate_view(spark, out)


def stream_rejections(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    checkpoint: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Quarantine of rejected requests, kept as requests arrive."""
    out, checkpoint = _where(spark, "stream_rejections", out, checkpoint)
    stream = file_stream(spark, table_path(data_dir, "sync_requests"), RAW_REQUESTS_SCHEMA, max_files)
    ss.rejections_stream(stream, out, checkpoint)
    return ss.rejections_view(spark, out)


def serve_requests(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    checkpoint: str | None = None,
    max_files: int | None = None,
    **run,
) -> str:
    """Serve the request archive as a stream; returns the root of the tables it keeps."""
    out, checkpoint = _where(spark, "stream_sync", out, checkpoint)
    stream = file_stream(spark, table_path(data_dir, "sync_requests"), RAW_REQUESTS_SCHEMA, max_files)
    ss.serve_stream(spark, stream, data_dir, out, checkpoint, **run)
    return out


def stream_sync(spark: SparkSession, data_dir: str, **kwargs) -> DataFrame:
    """One response per request, served micro-batch by micro-batch."""
    return ss.responses_view(spark, serve_requests(spark, data_dir, **kwargs))


def stream_conflict_feed(spark: SparkSession, data_dir: str, **kwargs) -> DataFrame:
    """Every conflict a stale client caused, as requests are served."""
    return ss.conflicts_view(spark, serve_requests(spark, data_dir, **kwargs))
