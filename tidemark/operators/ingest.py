"""Loading exported change-log files into the managed log table.

A row is valid when ``id``, ``user_id``, ``app``, ``key`` and ``ts`` are all
present.  Valid rows sharing an id and equal in every column are one row;
when valid rows share an id but differ, every row with that id is
quarantined, since no rule says which one is right.  Rows of users missing
from the user directory are kept.

The stored table is partitioned by ``app_part``, an encoding of ``app``
(``a`` followed by the hex of its UTF-8 bytes): partition folders cannot
tell an empty app name from a missing one, and app names may hold any text,
so ``app`` itself stays an ordinary column and round-trips byte for byte.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.sources.tables import LOG_COLUMNS

REQUIRED = ["id", "user_id", "app", "key", "ts"]


def app_part(app: Column) -> Column:
    """Partition value of an app name: its bytes in hex, never empty.

    Names whose hex form is too long for a folder name have their digest instead.
    """
    name = F.encode(app, "UTF-8")
    return F.when(F.octet_length(name) <= 100, F.concat(F.lit("a"), F.lower(F.hex(name)))).otherwise(
        F.concat(F.lit("s"), F.sha2(name, 256))
    )


def split_valid(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, rows with a missing required value + reason)."""
    missing = F.lit(False)
    for c in REQUIRED:
        missing = missing | F.col(c).isNull()
    valid = raw.where(~missing).select(*LOG_COLUMNS)
    bad = raw.where(missing).select(*LOG_COLUMNS, F.lit("null_required").alias("reason"))
    return valid, bad


def settle_ids(valid: DataFrame, store: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> tuple[DataFrame, DataFrame]:
    """(one row per consistent id, all rows of ids whose rows differ + reason).

    ``store`` may keep rows that are used more than once.  Spark then knows how
    few ids have rows that differ, and needs no shuffle to find these rows.
    """
    row = F.struct(*[F.col(c) for c in LOG_COLUMNS])
    per_id = valid.groupBy("id").agg(F.min(row).alias("lo"), F.max(row).alias("hi"))
    per_id = store(per_id.select("lo.*", F.col("lo").eqNullSafe(F.col("hi")).alias("same")))
    accepted = per_id.where("same")
    conflicting = store(per_id.where("not same").select("id"))
    quarantined = valid.join(conflicting, on="id", how="left_semi").select(
        *LOG_COLUMNS, F.lit("conflicting_id").alias("reason")
    )
    return accepted.select(*LOG_COLUMNS), quarantined


def log_ingest(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted log rows, quarantined rows with a reason)."""
    valid, bad = split_valid(raw)
    accepted, conflicting = settle_ids(valid)
    return accepted, bad.unionByName(conflicting)


def against_stored(batch_rows: DataFrame, stored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split settled rows of a new batch against already accepted rows:
    (new rows, rows whose id was accepted with different content + reason).
    Rows identical to an accepted one are dropped."""
    row = F.struct(*[F.col(c) for c in LOG_COLUMNS])
    known = stored.select("id", row.alias("__stored"))
    joined = batch_rows.join(known, on="id", how="left")
    fresh = joined.where(F.col("__stored").isNull()).select(*LOG_COLUMNS)
    differs = joined.where(
        F.col("__stored").isNotNull() & ~F.struct(*[F.col(c) for c in LOG_COLUMNS]).eqNullSafe(
            F.col("__stored")
        )
    ).select(*LOG_COLUMNS, F.lit("conflicting_id").alias("reason"))
    return fresh, differs
