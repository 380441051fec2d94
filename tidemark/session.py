"""Session settings the jobs rely on.

All times in the log are UTC instants, so every job pins the session time
zone to UTC before it builds a plan (time-zone aware expressions resolve the
zone when the plan is analysed).

Jobs that must cut lineage or keep state (checkpoints, user maps written
once, streaming sinks) use the folder named by ``spark.checkpoint.dir``.  On
a cluster that folder must be shared storage and must be configured; only in
local mode, where every executor runs on this one machine, is a fresh local
folder created when the setting is absent.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


_SHIPPED: set[str] = set()


def _ship_package(spark: SparkSession) -> None:
    """In local mode, make this package importable by Python workers.

    Python UDFs and ``foreachBatch`` functions run in worker processes that
    do not share the caller's ``sys.path``.  On a cluster the package is
    installed on the executors (or passed with ``--py-files``); in local
    mode it is zipped once per Spark application and added with
    ``addPyFile``, which is what ``--py-files`` does.
    """
    sc = spark.sparkContext
    app_id = sc.applicationId
    if app_id in _SHIPPED or not (sc.master or "").startswith("local"):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="tidemark-pyfiles-")
    archive = shutil.make_archive(
        os.path.join(folder, "tidemark"), "zip", os.path.dirname(package_dir), "tidemark"
    )
    sc.addPyFile(archive)
    _SHIPPED.add(app_id)


SKEW_JOIN_KEY = "spark.sql.adaptive.forceOptimizeSkewedJoin"


def prepare_session(spark: SparkSession) -> None:
    """Settings every job relies on (idempotent).

    * The session time zone is UTC: all times in the log are UTC instants.
    * Adaptive execution may split a skewed join partition even when that
      costs a shuffle afterwards (unless the session decided otherwise):
      joins keyed by register or scope are often followed by an aggregation
      on the same keys, and without this a register holding a large share of
      the log would stay in one task.
    * In local mode the package is made importable by Python workers.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    if spark.conf.get(SKEW_JOIN_KEY, None) is None:
        spark.conf.set(SKEW_JOIN_KEY, "true")
    _ship_package(spark)


SORTED_GROUPS_KEY = "spark.sql.execution.replaceHashWithSortAgg"


@contextmanager
def groups_in_order(spark: SparkSession) -> Iterator[None]:
    """Within this block, jobs take rows that arrive sorted by their group one group at a time.

    When lists are collected, Spark would otherwise hold all rows of a task, twice.
    """
    before = spark.conf.get(SORTED_GROUPS_KEY)
    spark.conf.set(SORTED_GROUPS_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(SORTED_GROUPS_KEY, before)


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf_dir = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if conf_dir:
        sc.setCheckpointDir(conf_dir)
        return sc.getCheckpointDir()
    return None


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job state.

    Reads ``spark.checkpoint.dir`` from the session.  When it is unset and
    the master is local, a new folder under the system temp directory is
    created and registered; on a cluster an unset value is an error, because
    a machine-local folder is not visible to other executors.
    """
    found = _configured_checkpoint_dir(spark)
    if found:
        return found
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an HDFS or object-store folder) before running this job"
        )
    local = tempfile.mkdtemp(prefix="tidemark-checkpoints-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path below the checkpoint folder for one job run."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex}"


def materialise(df: DataFrame) -> DataFrame:
    """Store rows in the shared checkpoint folder and read them from there.

    Later steps read only the columns they need, and Spark knows the size.
    """
    path = scratch_path(df.sparkSession, "rows")
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python code can inspect a local path."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)
