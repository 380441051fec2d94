"""Audits and profiles of the log: integrity, JSON validity, key shapes,
approximate sketches, deletions and app wipes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.json_udfs import json_type_of, key_shape
from tidemark.operators.log import REGISTER, distinct_log
from tidemark.sources.tables import LOG_COLUMNS


#: Numbers, literals and strings without escapes: valid JSON that needs no parser.
PLAIN_JSON = (
    r"\A[ \t\n\r]*(?:-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?|true|false|null"
    r'|"[^"\\\x00-\x1f]*")[ \t\n\r]*\z'
)


def log_integrity_check(log: DataFrame, accounts: DataFrame) -> DataFrame:
    """Pairs (id, violation) for what the log's table definition forbids:
    ``duplicate_id``, ``null_required`` and ``unknown_user``."""
    dup = (
        log.groupBy("id")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select("id", F.lit("duplicate_id").alias("violation"))
    )
    required = [F.col(c).isNull() for c in ("user_id", "app", "key", "ts")]
    any_null = required[0]
    for cond in required[1:]:
        any_null = any_null | cond
    nulls = log.where(any_null).select("id", F.lit("null_required").alias("violation"))
    known = accounts.select("user_id").where(F.col("user_id").isNotNull())
    unknown = (
        log.where(F.col("user_id").isNotNull())
        .join(known, on="user_id", how="left_anti")
        .select("id", F.lit("unknown_user").alias("violation"))
    )
    return dup.unionByName(nulls).unionByName(unknown).distinct()


def app_wipe(log: DataFrame, app: str) -> tuple[DataFrame, DataFrame]:
    """The log without one app (byte-for-byte name), and the wiped count."""
    target = F.col("app") == F.lit(app)
    kept = distinct_log(log.select(*LOG_COLUMNS).where(~target | F.col("app").isNull()))
    wiped = log.where(target).select("id").distinct()
    return kept, wiped.agg(F.count(F.lit(1)).cast("long").alias("wiped"))


def user_cascade_delete(
    log: DataFrame, accounts: DataFrame, deletions: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Remove the named users from the directory and all their log rows."""
    gone = deletions.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    kept_log = distinct_log(log.select(*LOG_COLUMNS)).join(gone, on="user_id", how="left_anti")
    kept_accounts = accounts.join(gone, on="user_id", how="left_anti")
    return kept_log.select(*LOG_COLUMNS), kept_accounts.select(*accounts.columns)


def invalid_json_values(log: DataFrame, legacy_data: DataFrame) -> DataFrame:
    """(source, id, column) of every key or value text that is not JSON.

    Texts are checked where they are read; only the few bad cells are shuffled.
    """

    def texts(df: DataFrame, source: str) -> DataFrame:
        cells = F.explode(
            F.array(
                F.struct(F.lit("key").alias("column"), F.col("key").alias("text")),
                F.struct(F.lit("value").alias("column"), F.col("value").alias("text")),
            )
        )
        return df.select(F.lit(source).alias("source"), "id", cells.alias("c")).select(
            "source", "id", "c.column", "c.text"
        )

    cells = texts(log, "user_data").unionByName(texts(legacy_data, "legacy_data"))
    cells = cells.where(F.col("text").isNotNull() & ~F.col("text").rlike(PLAIN_JSON))
    bad = cells.where(json_type_of(F.col("text")) == F.lit("invalid"))
    return bad.select("source", "id", "column").distinct()


def key_type_profile(log: DataFrame) -> DataFrame:
    """Registers per app by the JSON type of the key and its compactness.

    Keys are classified once per distinct (app, key) text, not once per row.
    """
    regs = log.select(*REGISTER).distinct()
    per_key = regs.groupBy("app", "key").agg(F.count(F.lit(1)).alias("registers"))
    shaped = per_key.withColumn("shape", key_shape(F.col("key")))
    return shaped.groupBy("app", F.col("shape.key_type").alias("key_type"),
                          F.col("shape.compact").alias("compact")).agg(
        F.sum("registers").cast("long").alias("registers")
    )


def approx_distinct_registers(log: DataFrame) -> DataFrame:
    """Registers and users per app.

    Counted exactly, per user first: a sketch's relative error is too large
    for apps with few users, and the exact count needs one narrow shuffle.
    """
    registers = log.select(*REGISTER).distinct()
    per_user = registers.groupBy("app", "user_id").agg(F.count(F.lit(1)).alias("n"))
    return per_user.groupBy("app").agg(
        F.sum("n").cast("double").alias("registers_est"),
        F.count("user_id").cast("double").alias("users_est"),
    )


def approx_daily_active_users(log: DataFrame) -> DataFrame:
    """Distinct writers per app and UTC day.

    Counted exactly, in two combining aggregations (per app, day and user,
    then per app and day): per-day writer sets are small enough that the
    exact count costs one narrow shuffle, and a sketch's relative error is
    largest exactly on the small per-day counts.
    """
    writers = log.select("app", F.to_date("ts").alias("day"), "user_id").distinct()
    return writers.groupBy("app", "day").agg(F.count(F.lit(1)).cast("double").alias("users_est"))


def approx_value_size_quantiles(log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate p50/p90/p99 of value byte sizes per app."""
    sizes = log.where(F.col("value").isNotNull()).select("id", "app", F.octet_length("value").alias("size"))
    rows = distinct_log(sizes)
    pct = F.percentile_approx("size", [0.5, 0.9, 0.99], accuracy)
    out = rows.groupBy("app").agg(F.count(F.lit(1)).alias("n"), pct.alias("p"))
    return out.select(
        "app",
        F.col("n").cast("long").alias("n"),
        F.col("p")[0].cast("long").alias("p50"),
        F.col("p")[1].cast("long").alias("p90"),
        F.col("p")[2].cast("long").alias("p99"),
    )


def heavy_registers(log: DataFrame, share: float = 0.001) -> DataFrame:
    """Registers holding more than ``share`` of all distinct log rows.

    Counts are exact (partial aggregation keeps the hot registers cheap), so
    ``versions_est`` is the exact count.
    """
    ids = distinct_log(log.select("id", *REGISTER))
    per_reg = ids.groupBy(*REGISTER).agg(F.count(F.lit(1)).alias("versions"))
    total = per_reg.agg(F.sum("versions").alias("__n")).withColumn("__one", F.lit(1))
    joined = per_reg.withColumn("__one", F.lit(1)).join(F.broadcast(total), on="__one")
    return joined.where(F.col("versions") > F.col("__n") * F.lit(share)).select(
        *REGISTER, F.col("versions").cast("double").alias("versions_est")
    )
