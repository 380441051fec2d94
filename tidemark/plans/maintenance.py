"""Named maintenance jobs: retention, wipes, deletions, audits and profiles.

These functions return results as DataFrames without writing; the jobs that
change stored tables (compaction, wipes, deletions) are in
``tidemark.plans.writers``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.timeexpr import months_before
from tidemark.operators import audit, retention
from tidemark.plans.params import DEFAULT_AS_OF, DEFAULT_WIPE_APP
from tidemark.sources.tables import read_log, read_table

_DISTINCT_LOG = "(SELECT DISTINCT * FROM user_data)"


def _cutoff_sql(months: int) -> str:
    return f"TIMESTAMPTZ '{months_before(DEFAULT_AS_OF, months).isoformat(sep=' ')}+00'"


_RANKED_SQL = f"""(SELECT *, row_number() OVER (PARTITION BY user_id, app, key ORDER BY id DESC) AS rn
  FROM {_DISTINCT_LOG})"""


def prune_candidates(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Rows the nightly retention run at ``as_of`` deletes."""
    return retention.prune_candidates(read_log(spark, data_dir), as_of)


PRUNE_CANDIDATES_SQL = f"""
SELECT id, user_id, app, key, value, ts FROM {_RANKED_SQL}
WHERE rn > 1 AND ts < {_cutoff_sql(1)}"""


def prune_report(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The retention run's count and report line."""
    return retention.prune_report(read_log(spark, data_dir), as_of)


PRUNE_REPORT_SQL = f"""
SELECT count(*) AS deleted, 'pruned ' || count(*) || ' overwritten row(s)' AS message
FROM ({PRUNE_CANDIDATES_SQL})"""


def log_compact(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The log after the retention run at ``as_of``."""
    return retention.log_compact(read_log(spark, data_dir), as_of)


LOG_COMPACT_SQL = f"""
SELECT id, user_id, app, key, value, ts FROM {_RANKED_SQL}
WHERE NOT (rn > 1 AND ts < {_cutoff_sql(1)})"""


def prune_report_by_app(
    spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF
) -> DataFrame:
    """Per app preview of what retention removes and keeps."""
    return retention.prune_report_by_app(read_log(spark, data_dir), as_of)


PRUNE_REPORT_BY_APP_SQL = f"""
SELECT app,
  count(*) FILTER (WHERE rn > 1 AND ts < {_cutoff_sql(1)}) AS candidates,
  count(*) FILTER (WHERE rn = 1 AND ts < {_cutoff_sql(1)}) AS kept_old_newest,
  count(*) FILTER (WHERE rn > 1 AND ts >= {_cutoff_sql(1)}) AS kept_recent,
  count(*) FILTER (WHERE rn = 1) AS newest
FROM {_RANKED_SQL} GROUP BY app"""


def retention_what_if(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Rows and bytes removed for 1, 3, 6 and 12 month windows."""
    return retention.retention_what_if(read_log(spark, data_dir), as_of)


RETENTION_WHAT_IF_SQL = " UNION ALL ".join(
    f"""SELECT CAST({m} AS INTEGER) AS months, count(*) AS rows,
  coalesce(sum(strlen(key) + coalesce(strlen(value), 0)), 0) AS bytes
FROM {_RANKED_SQL} WHERE rn > 1 AND ts < {_cutoff_sql(m)}"""
    for m in (1, 3, 6, 12)
)


def app_wipe(spark: SparkSession, data_dir: str, app: str = DEFAULT_WIPE_APP) -> DataFrame:
    """The log with one app removed for every user."""
    kept, _ = audit.app_wipe(read_log(spark, data_dir), app)
    return kept


APP_WIPE_SQL = f"SELECT * FROM {_DISTINCT_LOG} WHERE app <> '{DEFAULT_WIPE_APP}'"


def user_cascade_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log without the rows of users named in deletion requests."""
    kept, _ = audit.user_cascade_delete(
        read_log(spark, data_dir),
        read_table(spark, data_dir, "accounts"),
        read_table(spark, data_dir, "user_deletions"),
    )
    return kept


USER_CASCADE_DELETE_SQL = f"""
SELECT * FROM {_DISTINCT_LOG}
WHERE user_id NOT IN (SELECT user_id FROM user_deletions WHERE user_id IS NOT NULL)"""


def log_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, violation) pairs: duplicate ids, nulls, unknown users."""
    return audit.log_integrity_check(
        read_log(spark, data_dir), read_table(spark, data_dir, "accounts")
    )


LOG_INTEGRITY_CHECK_SQL = """
SELECT id, 'duplicate_id' AS violation FROM user_data GROUP BY id HAVING count(*) > 1
UNION
SELECT id, 'null_required' FROM user_data
  WHERE user_id IS NULL OR app IS NULL OR key IS NULL OR ts IS NULL
UNION
SELECT id, 'unknown_user' FROM user_data
  WHERE user_id IS NOT NULL
    AND user_id NOT IN (SELECT user_id FROM accounts WHERE user_id IS NOT NULL)"""


def invalid_json_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys and values in the log or legacy export that are not JSON."""
    return audit.invalid_json_values(
        read_log(spark, data_dir), read_table(spark, data_dir, "legacy_data")
    )


def key_type_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registers per app by key JSON type and compactness."""
    return audit.key_type_profile(read_log(spark, data_dir))


def approx_distinct_registers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch estimates of registers and users per app."""
    return audit.approx_distinct_registers(read_log(spark, data_dir))


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch estimate of writers per app and UTC day."""
    return audit.approx_daily_active_users(read_log(spark, data_dir))


def approx_value_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate value-size percentiles per app."""
    return audit.approx_value_size_quantiles(read_log(spark, data_dir))


def approx_heavy_registers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registers holding more than 0.1% of the log."""
    return audit.heavy_registers(read_log(spark, data_dir))


def cutoff_of(as_of: str, months: int = 1):
    """The retention cutoff for ``as_of`` (exposed for reports and tests)."""
    return months_before(as_of, months)

