"""Named sync jobs over a data folder: answer the archived requests in order.

``prepare_batch`` runs the shared part once per call: it parses and checks
the archived requests, stores them (the body parser is Python, so it must
not rerun in every branch), numbers the uploads and joins requests to
versions.  The named jobs pick their part of
the result.  The job that stores a batch's outputs (appended rows,
responses, quarantine, new high-water mark) is
``tidemark.plans.writers.run_sync_batch``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import requests as rq
from tidemark.operators import sync as sy
from tidemark.operators.log import REGISTER, SCOPE, distinct_log
from tidemark.operators.ordered import group_running_sum, split_points
from tidemark.plans.params import max_id
from tidemark.session import materialise
from tidemark.sources.tables import read_log, read_table


def check_requests(raw: DataFrame) -> DataFrame:
    """Parsed requests with their verdict (rule, status, message)."""
    return rq.with_verdict(rq.requests_ingest(raw))


def number_requests(spark: SparkSession, raw_requests: DataFrame, hwm: int) -> DataFrame:
    """Checked requests with the ids that their uploads take after ``hwm``."""
    n = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    points = split_points(raw_requests.select("req_seq"), "req_seq", n)
    # numbering reads the requests twice, and the body parser must run once
    return materialise(sy.assign_visibility(materialise(check_requests(raw_requests)), hwm, points))


def prepare_batch(
    spark: SparkSession,
    log: DataFrame | Callable[[DataFrame], DataFrame],
    raw_requests: DataFrame,
    hwm: int | None = None,
    bits: int = 4,
) -> sy.BatchResult:
    """Answer every archived request against ``log``; nothing is written.

    ``log`` may be a function that gets the accepted requests and returns the
    log rows of their users and apps; ``hwm`` must then be given.
    """
    if hwm is None:
        hwm = max_id(log)
    assigned = number_requests(spark, raw_requests, hwm)
    accepted = assigned.where(F.col("rule").isNull())
    if callable(log):
        log = log(accepted)
    next_hwm = hwm + int(accepted.agg(F.sum(F.size("items"))).first()[0] or 0)
    new_rows = sy.log_append(assigned)
    # The versions are read several times: build them once.
    versions = materialise(sy.visible_versions(log, accepted, new_rows))
    quiet, busy = sy.answer_rows(assigned, versions, hwm, next_hwm, bits)
    return sy.BatchResult(
        responses=sy.sync_responses(assigned, quiet, busy), saved=new_rows, delta=sy.delta_rows(quiet, busy),
        requests=assigned, next_hwm=next_hwm,
    )


def _batch(spark: SparkSession, data_dir: str, hwm: int | None = None) -> sy.BatchResult:
    return prepare_batch(
        spark, read_log(spark, data_dir), read_table(spark, data_dir, "sync_requests"), hwm
    )


def sync_batch(spark: SparkSession, data_dir: str, hwm: int | None = None) -> DataFrame:
    """One response per archived request, answered in ``req_seq`` order."""
    return _batch(spark, data_dir, hwm).responses.select(*sy.RESPONSE_COLUMNS)


def sync_pull(spark: SparkSession, data_dir: str, hwm: int | None = None) -> DataFrame:
    """Versions each request downloads and does not overwrite."""
    return sy.sync_pull(_batch(spark, data_dir, hwm).delta)


def sync_conflicts(spark: SparkSession, data_dir: str, hwm: int | None = None) -> DataFrame:
    """Unseen versions of keys each request overwrites."""
    return sy.sync_conflicts(_batch(spark, data_dir, hwm).delta)


def cursor_advance(spark: SparkSession, data_dir: str, hwm: int | None = None) -> DataFrame:
    """The cursor each accepted request hands back."""
    return sy.cursor_advance(_batch(spark, data_dir, hwm).responses)


def sync_response(spark: SparkSession, data_dir: str, hwm: int | None = None) -> DataFrame:
    """The JSON body each accepted request returns."""
    return sy.response_json(_batch(spark, data_dir, hwm).responses)


def log_append(spark: SparkSession, data_dir: str, hwm: int | None = None) -> DataFrame:
    """The rows the batch appends to the log, with their new ids."""
    if hwm is None:
        hwm = max_id(read_log(spark, data_dir))
    return sy.log_append(number_requests(spark, read_table(spark, data_dir, "sync_requests"), hwm))


def sync_request_stats(spark: SparkSession, data_dir: str, hwm: int | None = None) -> DataFrame:
    """Per accepted request: answer sizes and cursor movement."""
    batch = _batch(spark, data_dir, hwm)
    ok = batch.responses.where(F.col("status") == 200)
    cursors = batch.requests.where(F.col("rule").isNull()).select(
        "req_seq", F.col("last_synced_id").alias("cursor_in")
    )
    out = ok.join(cursors, on="req_seq", how="inner")
    return out.select(
        "req_seq",
        F.size("data").cast("int").alias("pulled"),
        F.size("conflicted").cast("int").alias("conflicted"),
        F.size("saved").cast("int").alias("saved"),
        "cursor_in",
        F.col("last_synced_id").alias("cursor_out"),
        (F.col("last_synced_id") - F.col("cursor_in")).alias("advance"),
    )


def sync_app_summary(spark: SparkSession, data_dir: str, hwm: int | None = None) -> DataFrame:
    """Per app: accepted and rejected requests, pulled, conflicted, saved."""
    batch = _batch(spark, data_dir, hwm)
    apps = batch.requests.select("req_seq", "app")
    sized = batch.responses.select(
        "req_seq",
        (F.col("status") == 200).alias("ok"),
        F.coalesce(F.size("data"), F.lit(0)).alias("pulled"),
        F.coalesce(F.size("conflicted"), F.lit(0)).alias("conflicted"),
        F.coalesce(F.size("saved"), F.lit(0)).alias("saved"),
    ).join(apps, on="req_seq", how="inner")
    return sized.groupBy("app").agg(
        F.count_if(F.col("ok")).cast("long").alias("accepted"),
        F.count_if(~F.col("ok")).cast("long").alias("rejected"),
        F.sum(F.when(F.col("ok"), F.col("pulled")).otherwise(0)).cast("long").alias("pulled"),
        F.sum(F.when(F.col("ok"), F.col("conflicted")).otherwise(0)).cast("long").alias("conflicted"),
        F.sum(F.when(F.col("ok"), F.col("saved")).otherwise(0)).cast("long").alias("saved"),
    )


def requests_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed requests with decoded user ids and normalised items."""
    parsed = rq.requests_ingest(read_table(spark, data_dir, "sync_requests"))
    return parsed.select(*rq.PARSED_COLUMNS)


def requests_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected requests with the rule, status and message each gets."""
    return rq.requests_validate(rq.requests_ingest(read_table(spark, data_dir, "sync_requests")))


def items_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per item of the accepted requests."""
    parsed = rq.requests_ingest(read_table(spark, data_dir, "sync_requests"))
    return rq.items_normalize(rq.accepted_requests(parsed))


def uploaded_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct keys each accepted request writes."""
    parsed = rq.requests_ingest(read_table(spark, data_dir, "sync_requests"))
    return rq.uploaded_keys(rq.items_normalize(rq.accepted_requests(parsed)))


def rejected_requests_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected requests per app and rule."""
    checked = check_requests(read_table(spark, data_dir, "sync_requests"))
    return rq.rejected_requests_summary(checked)


def cursor_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far behind the stored log each accepted request's client is.

    Rows and registers above a cursor are counted as totals minus a running
    count taken at the cursor, in id order within the scope; the running
    count is chunked by id, so a busy scope is never one task and no
    request is paired with the versions of its scope.  Counts are taken once
    per distinct (scope, cursor), so many clients at the same cursor add one
    mark, and each chunk holds at most its ids and as many distinct cursors.
    """
    log = read_log(spark, data_dir)
    # Three branches read the requests, and the body parser is Python: parse once.
    checked = materialise(check_requests(read_table(spark, data_dir, "sync_requests")))
    accepted = checked.where(F.col("rule").isNull()).select(
        "req_seq", *SCOPE, F.col("last_synced_id").alias("cursor")
    )
    asked = accepted.select(*SCOPE).distinct()
    rows = distinct_log(log.select("id", *REGISTER).join(asked, on=SCOPE, how="left_semi"))
    newest = rows.groupBy(*REGISTER).agg(F.max("id").alias("id"))
    marks = (
        rows.select(*SCOPE, F.col("id").alias("pos"), F.lit(0).alias("kind"),
                    F.lit(1).alias("w_rows"), F.lit(0).alias("w_regs"),
                    F.lit(None).cast("long").alias("req_seq"))
        .unionByName(
            newest.select(*SCOPE, F.col("id").alias("pos"), F.lit(0).alias("kind"),
                          F.lit(0).alias("w_rows"), F.lit(1).alias("w_regs"),
                          F.lit(None).cast("long").alias("req_seq"))
        )
        .unionByName(
            accepted.select(*SCOPE, F.col("cursor").alias("pos")).distinct().select(
                *SCOPE, "pos", F.lit(1).alias("kind"), F.lit(0).alias("w_rows"),
                F.lit(0).alias("w_regs"), F.lit(None).cast("long").alias("req_seq"),
            )
        )
    )
    summed = group_running_sum(
        marks, SCOPE, ["pos", "kind"], {"w_rows": "upto_rows", "w_regs": "upto_regs"},
        totals={"w_rows": "scope_rows", "w_regs": "scope_regs"},
    )
    at_cursor = summed.where(F.col("kind") == 1).select(
        *SCOPE, "pos", "upto_rows", "upto_regs", "scope_rows", "scope_regs"
    )
    scope_max = rows.groupBy(*SCOPE).agg(F.max("id").alias("scope_max_id"))
    per_request = accepted.join(
        at_cursor.withColumnRenamed("pos", "cursor"), on=[*SCOPE, "cursor"], how="inner"
    ).withColumnRenamed("cursor", "pos")
    out = per_request.join(scope_max, on=SCOPE, how="left")
    return out.select(
        "req_seq",
        "scope_max_id",
        (F.col("scope_rows") - F.col("upto_rows")).cast("long").alias("behind_rows"),
        (F.col("scope_regs") - F.col("upto_regs")).cast("long").alias("behind_registers"),
        F.when(F.col("scope_max_id").isNull(), F.col("pos") > 0)
        .otherwise(F.col("pos") > F.col("scope_max_id"))
        .alias("ahead"),
    )


def sync_conflict_rate(spark: SparkSession, data_dir: str, hwm: int | None = None) -> DataFrame:
    """Per app and UTC day of arrival: accepted requests, those that reported
    at least one conflict, and their share."""
    batch = _batch(spark, data_dir, hwm)
    days = batch.requests.where(F.col("rule").isNull()).select(
        "req_seq", "app", F.to_date("received_at").alias("day")
    )
    sized = batch.responses.where(F.col("status") == 200).select(
        "req_seq", (F.size("conflicted") > 0).alias("hit")
    )
    per_day = days.join(sized, on="req_seq", how="inner").groupBy("app", "day").agg(
        F.count(F.lit(1)).cast("long").alias("accepted"),
        F.count_if(F.col("hit")).cast("long").alias("with_conflict"),
    )
    return per_day.withColumn("rate", (F.col("with_conflict") / F.col("accepted")).cast("double"))
