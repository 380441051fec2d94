"""Streaming jobs equal their batch counterparts, across micro-batch splits
and restarts."""

import os
import tempfile
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.oracle import rows_of
from tidemark.plans import ingest, log_views, streams, sync
from tidemark.plans.params import max_id
from tidemark.streaming.runner import read_batches


def _split(table_path: str, out_dir: str, order_col: str, parts: int, shuffle: bool):
    """Write a table as ``parts`` files, oldest first in the order they
    should arrive (by ``order_col`` ranges, or interleaved when shuffled)."""
    table = pq.read_table(table_path)
    os.makedirs(out_dir)
    table = table.sort_by(order_col)
    n = table.num_rows
    if shuffle:
        chunks = [table.take(list(range(i, n, parts))) for i in range(parts)]
        chunks = chunks[::-1]
    else:
        step = (n + parts - 1) // parts
        chunks = [table.slice(i * step, step) for i in range(parts)]
    base = time.time() - 1000
    for i, chunk in enumerate(chunks):
        path = os.path.join(out_dir, f"part-{i:03d}.parquet")
        pq.write_table(chunk, path)
        os.utime(path, (base + i, base + i))


@pytest.fixture(scope="module")
def split_dir(sf001):
    folder = tempfile.mkdtemp(prefix="tidemark-stream-in-")
    _split(os.path.join(sf001, "user_data.parquet"), os.path.join(folder, "user_data.parquet"),
           "id", 5, shuffle=True)
    _split(os.path.join(sf001, "sync_requests.parquet"),
           os.path.join(folder, "sync_requests.parquet"), "req_seq", 4, shuffle=False)
    for name in ("accounts", "legacy_users", "legacy_data", "user_deletions"):
        os.symlink(os.path.join(sf001, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    return folder


def _same(a, b):
    assert a.columns == b.columns or sorted(a.columns) == sorted(b.columns)
    cols = a.columns
    assert rows_of(a.toPandas(), cols) == rows_of(b.select(*cols).toPandas(), cols)


def _fresh():
    base = tempfile.mkdtemp(prefix="tidemark-stream-out-")
    return os.path.join(base, "out"), os.path.join(base, "checkpoint")


def test_stream_latest_equals_batch_after_restart(spark, split_dir):
    out, ckpt = _fresh()
    streams.stream_latest(spark, split_dir, out=out, checkpoint=ckpt, max_files=1)
    _same(streams.stream_latest(spark, split_dir, max_files=2), log_views.latest_per_key(spark, split_dir))
    out2, ckpt2 = _fresh()
    from tidemark.streaming import log_streams as ls
    from tidemark.sources.tables import LOG_SCHEMA, table_path
    from tidemark.streaming.runner import file_stream

    src = file_stream(spark, table_path(split_dir, "user_data"), LOG_SCHEMA, 1)
    ls.latest_stream(src, out2, ckpt2, stop_after_batches=2)
    src = file_stream(spark, table_path(split_dir, "user_data"), LOG_SCHEMA, 1)
    ls.latest_stream(src, out2, ckpt2)
    _same(ls.latest_view(spark, out2), log_views.latest_per_key(spark, split_dir))


def test_stream_scope_hwm_counts_distinct_ids(spark, split_dir):
    got = streams.stream_scope_hwm(spark, split_dir, max_files=1)
    want = log_views.scope_summary(spark, split_dir).select("user_id", "app", "max_id", "rows")
    _same(got, want)


def test_stream_write_rate_matches_batch(spark, split_dir, sf001):
    from tests.oracle import duck, duck_rows

    got = streams.stream_write_rate(spark, split_dir, max_files=1)
    sql = """SELECT app, time_bucket(INTERVAL 1 HOUR, ts) AS window_start, count(*) AS writes,
               count(*) FILTER (WHERE value IS NULL) AS cleared
             FROM (SELECT DISTINCT * FROM user_data) GROUP BY ALL"""
    cols = got.columns
    assert rows_of(got.toPandas(), cols) == duck_rows(duck(sf001), sql, cols)


def test_stream_rejections_equal_validation(spark, split_dir):
    got = streams.stream_rejections(spark, split_dir, max_files=1)
    _same(got, sync.requests_validate(spark, split_dir))


def test_log_stream_ingest_equals_batch_ingest(spark, split_dir):
    got = ingest.log_stream_ingest(spark, split_dir, max_files=1)
    _same(got, ingest.log_ingest(spark, split_dir))


def test_log_stream_ingest_drops_repeats_and_quarantines_conflicts(spark):
    import datetime as dt

    import pyarrow as pa

    from tidemark.streaming.runner import read_batches

    folder = tempfile.mkdtemp(prefix="tidemark-ingest-in-")
    table = os.path.join(folder, "user_data.parquet")
    os.makedirs(table)
    # Made-up log rows: a repeat, a conflicting repeat and a row missing its key.
    t = dt.datetime(2024, 1, 1)
    schema = pa.schema([("id", pa.int64()), ("user_id", pa.string()), ("app", pa.string()),
                        ("key", pa.string()), ("value", pa.string()), ("ts", pa.timestamp("us", tz="UTC"))])
    first = [(1, "u", "a", '"k"', "1", t), (2, "u", "a", '"k"', "2", t)]
    second = [(1, "u", "a", '"k"', "1", t), (2, "u", "a", '"k"', "changed", t),
              (3, "u", "", '"k"', None, t), (4, "u", "a", None, "x", t)]
    base = time.time() - 100
    for i, rows in enumerate([first, second]):
        path = os.path.join(table, f"part-{i}.parquet")
        pq.write_table(pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path)
        os.utime(path, (base + i, base + i))
    out, ckpt = _fresh()
    got = ingest.log_stream_ingest(spark, folder, out=out, checkpoint=ckpt, max_files=1)
    assert sorted((r["id"], r["app"], r["value"]) for r in got.collect()) == [
        (1, "a", "1"), (2, "a", "2"), (3, "", None)
    ]
    quarantine = read_batches(spark, f"{out}/quarantine", ingest.QUARANTINE_SCHEMA)
    assert sorted((r["id"], r["reason"]) for r in quarantine.collect()) == [
        (2, "conflicting_id"), (4, "null_required")
    ]


def test_first_rows_are_not_compared_with_stored_ones(spark, scratch):
    rows = spark.range(5).withColumn("value", F.lit("x"))
    stored = read_batches(spark, f"{scratch}/none", rows.schema)
    joined = rows.join(stored.withColumnRenamed("value", "known"), "id", "left")
    assert joined.count() == 5
    assert "Join" not in joined._jdf.queryExecution().optimizedPlan().toString()
