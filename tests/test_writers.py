"""Jobs that write: outputs, manifests, high-water marks and reruns."""

import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from tidemark.operators.log import latest_per_key
from tidemark.sources.tables import read_log, read_table
from tidemark.plans.sync import  prepare_batch
from tidemark.session import groups_in_order


def _root():
    return os.path.join(tempfile.mkdtemp(prefix="tidemark-root-"), "tables")


def test_log_ingest_writes_partitioned_log_quarantine_and_hwm(spark, odd):
    from tidemark.plans import ingest

    out = os.path.join(tempfile.mkdtemp(prefix="tidemark-ingest-"), "log")
    hwm = ingest.run_log_ingest(spark, odd, out)
    stored = spark.read.schema(ingest.STORED_SCHEMA).parquet(f"{out}/log")
    assert stored.count() == ingest.log_ingest(spark, odd).count()
    assert hwm == stored.agg(F.max("id")).first()[0]
    assert spark.read.json(f"{out}/hwm").first()["hwm"] == hwm
    parts = [p for p in os.listdir(f"{out}/log") if p.startswith("app_part=")]
    assert len(parts) == stored.select("app").distinct().count()


def ids_of(df):
    return {r["id"] for r in df.select("id").collect()}


def test_answers_to_busy_clients_are_put_together_one_request_at_a_time(spark, sf0001):
    batch = prepare_batch(spark, read_log(spark, sf0001), read_table(spark, sf0001, "sync_requests"))
    with groups_in_order(spark):
        plan = batch.responses._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"SortAggregate\(key=\[req_seq#\d+L\], functions=\[collect_list", plan)
    assert spark.conf.get("spark.sql.execution.replaceHashWithSortAgg") == "false"
