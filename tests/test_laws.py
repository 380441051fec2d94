"""Laws the jobs must obey, on the sample tables and on generated logs."""

import datetime as dt
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.operators import log as lo
from tidemark.plans import sync as ps
from tidemark.sources.tables import LOG_COLUMNS, read_log

AS_OF = "2024-06-30 03:30:00"


def _rows(df, cols=LOG_COLUMNS):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def _same(a, b) -> bool:
    return _rows(a) == _rows(b)


def test_cursor_result_is_a_filter_of_the_snapshot(spark, sf001):
    log = read_log(spark, sf001)
    full = lo.latest_per_key(log)
    for cursor in (1, 5000, 12345):
        assert _same(lo.latest_per_key(log, cursor), full.where(F.col("id") > cursor))


def test_cursors_never_go_back_and_stay_in_scope(spark, sf001):
    batch = ps.prepare_batch(spark, read_log(spark, sf001), ps.read_table(spark, sf001, "sync_requests"))
    acc = batch.requests.where(F.col("rule").isNull()).select("req_seq", "user_id", "app", "last_synced_id")
    out = batch.responses.where(F.col("status") == 200).select(
        "req_seq", F.col("last_synced_id").alias("next_cursor")
    )
    assert acc.join(out, "req_seq").where(F.col("next_cursor") < F.col("last_synced_id")).count() == 0
    log = read_log(spark, sf001).select("id", F.col("user_id").alias("u"), F.col("app").alias("a"))
    crossed = batch.delta.join(acc, "req_seq").join(log, "id").where(
        (F.col("u") != F.col("user_id")) | (F.col("a") != F.col("app"))
    )
    assert crossed.count() == 0


_row = st.tuples(
    st.integers(min_value=1, max_value=60),
    st.sampled_from(["u1", "u2"]),
    st.sampled_from(["a", "A", "a "]),
    st.sampled_from(['"k"', '"K"', "1", '"1"']),
    st.sampled_from(['"v"', None, "1"]),
    st.integers(min_value=0, max_value=90),
)
