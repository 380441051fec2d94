"""Migrating a legacy user and data export into the log.

Legacy users are matched to accounts by byte-identical email (no trimming,
no case folding); an unmatched legacy user becomes one new account with a
fresh random id.  Legacy rows whose user does not exist are dropped (and can
be listed as orphans).  The remaining rows are appended in legacy id order
with consecutive new ids after the high-water mark, keeping key, value and
write time verbatim, so imported rows supersede live versions of the same
register.

Random ids are drawn once: callers materialise the user map (write it and
read it back) before using it twice, so a retried task cannot hand the
directory and the log different ids for the same user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.ids import new_user_id
from tidemark.operators.log import REGISTER, fold_name, newest_versions
from tidemark.operators.ordered import running_total

# The two text forms of legacy write times, both UTC.
LEGACY_TS_FORMATS = [
    (r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$", "yyyy-MM-dd HH:mm:ss"),
    (r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z$", "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"),
]

ACCOUNT_COLUMNS = ["user_id", "email", "password_hash", "verified", "admin"]


def parse_legacy_ts(text):
    """UTC instant of a legacy time text in either form, else null."""
    out = None
    for pattern, fmt in LEGACY_TS_FORMATS:
        parsed = F.when(text.rlike(pattern), F.try_to_timestamp(text, F.lit(fmt)))
        out = parsed if out is None else F.coalesce(out, parsed)
    return out


def legacy_rows(legacy_data: DataFrame) -> DataFrame:
    """Typed legacy rows, parse failures included (``ts`` null)."""
    return legacy_data.select(
        F.col("id").alias("legacy_id"),
        F.col("user_id").alias("legacy_user_id"),
        "key",
        "value",
        parse_legacy_ts(F.col("timestamp")).alias("ts"),
        F.col("timestamp").alias("ts_text"),
    )


def legacy_load(legacy_data: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows, quarantine): rows whose time parses, and those that do not."""
    rows = legacy_rows(legacy_data)
    good = rows.where(F.col("ts").isNotNull()).drop("ts_text")
    bad = rows.where(F.col("ts").isNull()).select(
        "legacy_id", "legacy_user_id", "key", "value", "ts_text",
        F.lit("unparseable timestamp").alias("reason"),
    )
    return good, bad


def import_new_users(legacy_users: DataFrame, accounts: DataFrame) -> DataFrame:
    """Legacy users with no account of the byte-identical email."""
    return legacy_users.join(
        accounts.select("email").where(F.col("email").isNotNull()), on="email", how="left_anti"
    ).select("id", "email")


def import_user_map(legacy_users: DataFrame, accounts: DataFrame) -> DataFrame:
    """Legacy user id to account id; new random ids for unmatched users.

    The result is nondeterministic for new users: materialise it once.
    """
    matched = legacy_users.join(
        accounts.select(F.col("email"), F.col("user_id").alias("__match")),
        on="email",
        how="left",
    )
    return matched.select(
        F.col("id").alias("legacy_user_id"),
        F.coalesce(F.col("__match"), new_user_id()).alias("user_id"),
        "email",
        F.col("__match").isNull().alias("is_new"),
    )


def import_remap_rows(rows: DataFrame, user_map: DataFrame, app: str) -> DataFrame:
    """Legacy rows attached to their new user and the target app; orphans drop."""
    joined = rows.join(
        user_map.select("legacy_user_id", "user_id"), on="legacy_user_id", how="inner"
    )
    return joined.select("legacy_id", "user_id", F.lit(app).alias("app"), "key", "value", "ts")


def import_resequence(remapped: DataFrame, hwm: int, points=None) -> DataFrame:
    """New consecutive ids ``hwm + 1, hwm + 2, ...`` in legacy id order."""
    return running_total(
        remapped, ["legacy_id"], start=F.lit(hwm), points=points, out_col="id"
    )


def import_merge_users(accounts: DataFrame, user_map: DataFrame) -> DataFrame:
    """Accounts unchanged plus one verified, password-less account per new user."""
    new = user_map.where(F.col("is_new")).select(
        "user_id",
        "email",
        F.lit("").alias("password_hash"),
        F.lit(True).alias("verified"),
        F.lit(False).alias("admin"),
    )
    return accounts.select(*ACCOUNT_COLUMNS).unionByName(new)


def import_orphan_rows(legacy_users: DataFrame, legacy_data: DataFrame) -> DataFrame:
    """Legacy rows whose user id names no legacy user."""
    users = legacy_users.select(F.col("id").alias("user_id"))
    return legacy_data.join(users, on="user_id", how="left_anti").select(
        "id", "user_id", "key", "value", "timestamp"
    )


def import_email_near_matches(legacy_users: DataFrame, accounts: DataFrame) -> DataFrame:
    """Unmatched legacy users whose email equals an account's up to case and
    surrounding white space: they would get a second account."""
    unmatched = import_new_users(legacy_users, accounts)
    left = unmatched.select(
        F.col("id").alias("legacy_id"),
        F.col("email").alias("legacy_email"),
        fold_name(F.col("email")).alias("__loose"),
    )
    right = accounts.select(
        "user_id", F.col("email").alias("account_email"), fold_name(F.col("email")).alias("__loose")
    )
    return left.join(right, on="__loose", how="inner").select(
        "legacy_id", "legacy_email", "user_id", "account_email"
    )


def import_cursor_translate(
    legacy_users: DataFrame, legacy_data: DataFrame, hwm: int, points=None
) -> DataFrame:
    """Legacy cursor (a legacy row id) to the log cursor after the import."""
    users = legacy_users.select(F.col("id").alias("user_id"), F.lit(1).alias("__known"))
    flagged = legacy_data.select("id", "user_id").join(users, on="user_id", how="left")
    counted = running_total(
        flagged,
        ["id"],
        weight=F.coalesce(F.col("__known"), F.lit(0)),
        start=F.lit(hwm),
        points=points,
        out_col="new_cursor",
    )
    return counted.select(F.col("id").alias("legacy_cursor"), "new_cursor")


def import_overwrites_live(
    rows: DataFrame, user_map: DataFrame, log: DataFrame, app: str
) -> DataFrame:
    """Imported rows of existing users that supersede a live register."""
    existing = user_map.where(~F.col("is_new")).select("legacy_user_id", "user_id")
    mine = rows.join(existing, on="legacy_user_id", how="inner").select(
        "legacy_id", "user_id", F.lit(app).alias("app"), "key", F.col("value").alias("legacy_value")
    )
    live = newest_versions(log.where(F.col("app") == F.lit(app))).select(
        *REGISTER, F.col("id").alias("live_id"), F.col("value").alias("live_value")
    )
    return mine.join(live, on=REGISTER, how="inner").select(
        "legacy_id", "user_id", "key", "live_id", "live_value", "legacy_value"
    )


def import_report(legacy_users: DataFrame, legacy_data: DataFrame, accounts: DataFrame) -> DataFrame:
    """One row: new users, users already present, data rows to import."""
    emails = accounts.select("email").where(F.col("email").isNotNull()).distinct()
    flagged = legacy_users.join(emails.withColumn("__present", F.lit(True)), on="email", how="left")
    users = flagged.agg(
        F.count_if(F.col("__present").isNull()).cast("long").alias("new_users"),
        F.count_if(F.col("__present").isNotNull()).cast("long").alias("present_users"),
    )
    ids = legacy_users.select(F.col("id").alias("user_id"))
    rows = legacy_data.join(ids, on="user_id", how="left_semi").agg(
        F.count(F.lit(1)).cast("long").alias("data_rows")
    )
    return users.withColumn("__one", F.lit(1)).join(
        F.broadcast(rows.withColumn("__one", F.lit(1))), on="__one"
    ).drop("__one")
