"""Named jobs over the change log of a data folder: snapshots and reports.

Each job reads ``<data_dir>/user_data.parquet`` (and companions) with an
explicit schema and returns a DataFrame.  The ``*_SQL`` constants state the
same results in plain SQL over tables registered under their names; the
test suite runs them in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timeexpr import ts_lit
from tidemark.operators import log as ops
from tidemark.plans.params import (
    DEFAULT_AS_OF,
    DEFAULT_AT,
    DEFAULT_INACTIVE_DAYS,
    max_id,
    newest_scope,
)
from tidemark.sources.tables import LOG_COLUMNS, read_log, read_table

_DISTINCT_LOG = "(SELECT DISTINCT * FROM user_data)"


def _newest_sql(where: str = "TRUE") -> str:
    return f"""
SELECT id, user_id, app, key, value, ts FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, app, key ORDER BY id DESC) AS rn
  FROM {_DISTINCT_LOG} WHERE {where}) WHERE rn = 1"""


def latest_per_key(spark: SparkSession, data_dir: str, cursor: int = 0) -> DataFrame:
    """Newest version of every register changed since ``cursor``; cursor 0
    gives the full snapshot a fresh client downloads."""
    return ops.latest_per_key(read_log(spark, data_dir), cursor)


LATEST_PER_KEY_SQL = _newest_sql()


def version_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct version, numbered 1 for current and up for older."""
    return ops.version_rank(read_log(spark, data_dir))


VERSION_RANK_SQL = f"""
SELECT id, user_id, app, key, value, ts,
  CAST(row_number() OVER (PARTITION BY user_id, app, key ORDER BY id DESC) AS INTEGER) AS version
FROM {_DISTINCT_LOG}"""


def log_scan_since(
    spark: SparkSession,
    data_dir: str,
    user_id: str | None = None,
    app: str | None = None,
    cursor: int = 0,
) -> DataFrame:
    """One scope's versions after ``cursor``, as its client scans them.

    Without an explicit scope, scans the scope of the most recent write.
    """
    log = read_log(spark, data_dir)
    if user_id is None or app is None:
        user_id, app = newest_scope(log)
    return ops.log_scan_since(log, user_id, app, cursor)


LOG_SCAN_SINCE_SQL = f"""
WITH s AS (SELECT user_id, app FROM user_data ORDER BY id DESC LIMIT 1)
SELECT DISTINCT l.id, l.user_id, l.app, l.key, l.value, l.ts
FROM user_data l JOIN s ON l.user_id = s.user_id AND l.app = s.app
WHERE l.id > 0"""


def register_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version with its predecessor, for audits and undo."""
    return ops.register_history(read_log(spark, data_dir))


REGISTER_HISTORY_SQL = f"""
SELECT id, user_id, app, key, value, ts,
  lag(id) OVER w AS prev_id, lag(value) OVER w AS prev_value,
  CAST(row_number() OVER w AS INTEGER) AS version_no
FROM {_DISTINCT_LOG}
WINDOW w AS (PARTITION BY user_id, app, key ORDER BY id)"""


def deleted_registers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registers whose current value is cleared."""
    return ops.deleted_registers(read_log(spark, data_dir))


DELETED_REGISTERS_SQL = f"""
WITH d AS {_DISTINCT_LOG},
r AS (SELECT *, row_number() OVER (PARTITION BY user_id, app, key ORDER BY id DESC) AS rn,
        count(*) OVER (PARTITION BY user_id, app, key) AS versions FROM d)
SELECT user_id, app, key, id, ts, versions FROM r WHERE rn = 1 AND value IS NULL"""


def redundant_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes that repeated their register's previous value."""
    return ops.redundant_writes(read_log(spark, data_dir))


REDUNDANT_WRITES_SQL = f"""
WITH h AS (SELECT *, lag(id) OVER w AS prev_id, lag(value) OVER w AS prev_value
  FROM {_DISTINCT_LOG} WINDOW w AS (PARTITION BY user_id, app, key ORDER BY id))
SELECT id, user_id, app, key, value, ts, prev_id FROM h
WHERE prev_id IS NOT NULL AND value IS NOT DISTINCT FROM prev_value"""


def storage_by_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and bytes per user and app: live versus superseded."""
    return ops.storage_by_scope(read_log(spark, data_dir))


STORAGE_BY_SCOPE_SQL = f"""
WITH d AS (SELECT *, strlen(key) + coalesce(strlen(value), 0) AS bytes,
  row_number() OVER (PARTITION BY user_id, app, key ORDER BY id DESC) AS rn FROM {_DISTINCT_LOG})
SELECT user_id, app, count(*) AS rows, count(*) FILTER (WHERE rn = 1) AS registers,
  count(*) FILTER (WHERE rn > 1) AS superseded_rows,
  coalesce(sum(bytes) FILTER (WHERE rn = 1), 0) AS live_bytes,
  coalesce(sum(bytes) FILTER (WHERE rn > 1), 0) AS history_bytes
FROM d GROUP BY user_id, app"""


def scope_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per user and app with its caught-up cursor."""
    return ops.scope_summary(read_log(spark, data_dir), read_table(spark, data_dir, "accounts"))


SCOPE_SUMMARY_SQL = f"""
WITH d AS (SELECT *, row_number() OVER (PARTITION BY user_id, app, key ORDER BY id DESC) AS rn
  FROM {_DISTINCT_LOG})
SELECT user_id, app, max(id) AS max_id, count(*) AS rows,
  count(*) FILTER (WHERE rn = 1) AS registers,
  count(*) FILTER (WHERE rn = 1 AND value IS NULL) AS cleared,
  min(ts) AS first_ts, max(ts) AS last_ts,
  user_id IN (SELECT user_id FROM accounts WHERE user_id IS NOT NULL) AS known_user
FROM d GROUP BY user_id, app"""


def top_scopes_by_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 busiest user and app scopes."""
    return ops.top_scopes_by_writes(read_log(spark, data_dir))


TOP_SCOPES_BY_WRITES_SQL = f"""
WITH c AS (SELECT user_id, app, count(*) AS writes FROM {_DISTINCT_LOG} GROUP BY user_id, app),
r AS (SELECT *, row_number() OVER (ORDER BY writes DESC, user_id, app) AS rank,
  writes / (SELECT sum(writes) FROM c) AS share FROM c)
SELECT CAST(rank AS INTEGER) AS rank, user_id, app, writes, CAST(share AS DOUBLE) AS share
FROM r WHERE rank <= 100"""


def top_rewritten_registers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 registers with the longest histories."""
    return ops.top_rewritten_registers(read_log(spark, data_dir))


TOP_REWRITTEN_REGISTERS_SQL = f"""
WITH c AS (SELECT user_id, app, key, count(*) AS versions, max(id) AS last_id
  FROM {_DISTINCT_LOG} GROUP BY user_id, app, key),
r AS (SELECT *, row_number() OVER (ORDER BY versions DESC, user_id, app, key) AS rank FROM c)
SELECT CAST(rank AS INTEGER) AS rank, user_id, app, key, versions, last_id FROM r WHERE rank <= 100"""


def snapshot_as_of_id(spark: SparkSession, data_dir: str, hi: int | None = None) -> DataFrame:
    """Registers as they stood at log id ``hi`` (default: half the highest id)."""
    log = read_log(spark, data_dir)
    if hi is None:
        hi = max_id(log) // 2
    return ops.snapshot_as_of_id(log, hi)


SNAPSHOT_AS_OF_ID_SQL = _newest_sql("id <= (SELECT max(id) // 2 FROM user_data)")


def snapshot_at_time(spark: SparkSession, data_dir: str, at: str = DEFAULT_AT) -> DataFrame:
    """Point-in-time view: newest version among those written by ``at``."""
    return ops.snapshot_at_time(read_log(spark, data_dir), at)


SNAPSHOT_AT_TIME_SQL = _newest_sql(f"ts <= TIMESTAMPTZ '{DEFAULT_AT}+00'")


def changes_between_cursors(
    spark: SparkSession, data_dir: str, lo: int | None = None, hi: int | None = None
) -> DataFrame:
    """What a client at ``lo`` downloads from a log that stopped at ``hi``
    (defaults: a quarter and a half of the highest id)."""
    log = read_log(spark, data_dir)
    if lo is None or hi is None:
        top = max_id(log)
        lo, hi = top // 4, top // 2
    return ops.changes_between_cursors(log, lo, hi)


CHANGES_BETWEEN_CURSORS_SQL = (
    "SELECT * FROM ("
    + _newest_sql("id <= (SELECT max(id) // 2 FROM user_data)")
    + ") WHERE id > (SELECT max(id) // 4 FROM user_data)"
)


def snapshot_upsert(spark: SparkSession, data_dir: str, hi: int | None = None) -> DataFrame:
    """Merge the log rows above ``hi`` into the snapshot as of ``hi``."""
    log = read_log(spark, data_dir)
    if hi is None:
        hi = max_id(log) // 2
    snapshot = ops.snapshot_as_of_id(log, hi)
    increment = log.where(F.col("id") > F.lit(hi))
    return ops.snapshot_upsert(snapshot, increment)


SNAPSHOT_UPSERT_SQL = LATEST_PER_KEY_SQL


def daily_writes_per_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes, writers and clears per app and UTC day."""
    return ops.daily_writes_per_app(read_log(spark, data_dir))


DAILY_WRITES_PER_APP_SQL = f"""
SELECT app, CAST(timezone('UTC', ts) AS DATE) AS day, count(*) AS writes,
  count(DISTINCT user_id) AS users, count(*) FILTER (WHERE value IS NULL) AS cleared
FROM {_DISTINCT_LOG} GROUP BY ALL"""


def out_of_order_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes timed earlier than the previous write of their scope."""
    return ops.out_of_order_writes(read_log(spark, data_dir))


OUT_OF_ORDER_WRITES_SQL = f"""
WITH h AS (SELECT id, user_id, app, ts, lag(id) OVER w AS prev_id, lag(ts) OVER w AS prev_ts
  FROM {_DISTINCT_LOG} WINDOW w AS (PARTITION BY user_id, app ORDER BY id))
SELECT id, user_id, app, ts, prev_id, prev_ts,
  epoch_ms(prev_ts) - epoch_ms(ts) AS lag_ms
FROM h WHERE prev_id IS NOT NULL AND ts < prev_ts"""


def app_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """All app names, their size, and look-alike names."""
    return ops.app_inventory(read_log(spark, data_dir))


APP_INVENTORY_SQL = f"""
WITH a AS (SELECT app, count(*) AS rows, count(DISTINCT user_id) AS users,
  count(DISTINCT (user_id, key)) AS registers,
  lower(regexp_replace(app, '^\\s+|\\s+$', '', 'g')) AS folded
  FROM {_DISTINCT_LOG} GROUP BY app)
SELECT app, rows, users, registers, folded,
  CAST(count(*) OVER (PARTITION BY folded) AS INTEGER) AS variants FROM a"""


def repeated_import_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions duplicated under different ids by a repeated import."""
    return ops.repeated_import_rows(read_log(spark, data_dir))


REPEATED_IMPORT_ROWS_SQL = f"""
SELECT user_id, app, key, value, ts, count(*) AS copies, min(id) AS first_id,
  list(id ORDER BY id) AS ids
FROM {_DISTINCT_LOG} GROUP BY user_id, app, key, value, ts HAVING count(*) > 1"""


def inactive_accounts(
    spark: SparkSession,
    data_dir: str,
    as_of: str = DEFAULT_AS_OF,
    days: int = DEFAULT_INACTIVE_DAYS,
) -> DataFrame:
    """Accounts with no write in the ``days`` before ``as_of``."""
    log = ops.distinct_log(read_log(spark, data_dir).select("id", "user_id", "ts"))
    per_user = log.groupBy("user_id").agg(
        F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("rows")
    )
    since = ts_lit(as_of) - F.make_interval(days=F.lit(days))
    accounts = read_table(spark, data_dir, "accounts").select("user_id", "email")
    joined = accounts.join(per_user, on="user_id", how="left")
    return joined.where(F.col("last_ts").isNull() | (F.col("last_ts") < since)).select(
        "user_id",
        "email",
        "last_ts",
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
    )


INACTIVE_ACCOUNTS_SQL = f"""
WITH u AS (SELECT user_id, max(ts) AS last_ts, count(*) AS rows FROM {_DISTINCT_LOG} GROUP BY user_id)
SELECT a.user_id, a.email, u.last_ts, coalesce(u.rows, 0) AS rows
FROM accounts a LEFT JOIN u ON a.user_id = u.user_id
WHERE u.last_ts IS NULL OR u.last_ts < TIMESTAMPTZ '{DEFAULT_AS_OF}+00' - INTERVAL {DEFAULT_INACTIVE_DAYS} DAY"""


def deletion_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current data of every user asked to be deleted, before deletion."""
    log = read_log(spark, data_dir)
    users = read_table(spark, data_dir, "user_deletions").select("user_id").distinct()
    return ops.latest_per_key(log.join(users, on="user_id", how="left_semi")).select(*LOG_COLUMNS)


DELETION_EXPORT_SQL = _newest_sql("user_id IN (SELECT user_id FROM user_deletions)")


def deletion_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per requested deletion: is the account known, and what goes."""
    users = read_table(spark, data_dir, "user_deletions").select("user_id").distinct()
    accounts = read_table(spark, data_dir, "accounts").select("user_id").distinct()
    log = read_log(spark, data_dir).select("id", "user_id", "app", "key")
    mine = ops.distinct_log(log.join(users, on="user_id", how="left_semi"))
    per_reg = mine.groupBy("user_id", "app", "key").agg(F.count(F.lit(1)).alias("n"))
    per_app = per_reg.groupBy("user_id", "app").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("regs")
    )
    per_user = per_app.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("apps"), F.sum("n").alias("rows"), F.sum("regs").alias("registers")
    )
    out = users.join(per_user, on="user_id", how="left").join(
        accounts.withColumn("in_accounts", F.lit(True)), on="user_id", how="left"
    )
    return out.select(
        "user_id",
        F.coalesce(F.col("in_accounts"), F.lit(False)).alias("in_accounts"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("apps", "rows", "registers")],
    )


DELETION_IMPACT_SQL = f"""
WITH u AS (SELECT DISTINCT user_id FROM user_deletions),
d AS (SELECT * FROM {_DISTINCT_LOG} WHERE user_id IN (SELECT user_id FROM u))
SELECT u.user_id, u.user_id IN (SELECT user_id FROM accounts WHERE user_id IS NOT NULL) AS in_accounts,
  count(DISTINCT d.app) AS apps, count(d.id) AS rows,
  count(DISTINCT CASE WHEN d.id IS NOT NULL THEN (d.app, d.key) END) AS registers
FROM u LEFT JOIN d ON u.user_id = d.user_id GROUP BY u.user_id"""


def register_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per register: time span of its writes, versions and clears."""
    return ops.register_lifetime(read_log(spark, data_dir))


REGISTER_LIFETIME_SQL = f"""
SELECT user_id, app, key, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS versions,
  count(*) FILTER (WHERE value IS NULL) AS clears,
  arg_max(value IS NULL, id) AS cleared_now
FROM {_DISTINCT_LOG} GROUP BY user_id, app, key"""
