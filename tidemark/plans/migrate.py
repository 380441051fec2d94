"""Named migration jobs over a data folder: load, match, resequence, import.

Jobs that hand out new random user ids materialise the user map once with a
reliable checkpoint (written to the shared checkpoint folder and read back),
so every output of one run uses the same ids.  ``import_legacy`` fails, and
writes nothing, when a legacy time does not parse or a legacy email repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import migrate as mg
from tidemark.operators.log import distinct_log
from tidemark.operators.ordered import split_points
from tidemark.plans.params import DEFAULT_IMPORT_APP, max_id
from tidemark.plans.sync import materialise
from tidemark.sources.tables import LOG_COLUMNS, read_log, read_table


class ImportRejected(RuntimeError):
    """The legacy export breaks a rule the import cannot repair."""


def _tables(spark: SparkSession, data_dir: str):
    return (
        read_table(spark, data_dir, "legacy_users"),
        read_table(spark, data_dir, "legacy_data"),
        read_table(spark, data_dir, "accounts"),
    )


def legacy_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed legacy rows with UTC write times; unparseable times excluded."""
    rows, _ = mg.legacy_load(read_table(spark, data_dir, "legacy_data"))
    return rows


LEGACY_LOAD_SQL = """
SELECT id AS legacy_id, user_id AS legacy_user_id, key, value,
  coalesce(try_strptime(timestamp, '%Y-%m-%d %H:%M:%S'),
           try_strptime(timestamp, '%Y-%m-%dT%H:%M:%S.%gZ')) AS ts
FROM legacy_data
WHERE coalesce(try_strptime(timestamp, '%Y-%m-%d %H:%M:%S'),
               try_strptime(timestamp, '%Y-%m-%dT%H:%M:%S.%gZ')) IS NOT NULL"""


def legacy_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy rows whose write time is in neither accepted form."""
    _, bad = mg.legacy_load(read_table(spark, data_dir, "legacy_data"))
    return bad


def check_import_input(legacy_users: DataFrame, quarantine: DataFrame) -> None:
    """Raise ``ImportRejected`` on unparseable times or repeated emails."""
    if quarantine.limit(1).count() > 0:
        raise ImportRejected("legacy rows with unparseable timestamps; see the quarantine")
    repeated = legacy_users.groupBy("email").count().where(
        (F.col("count") > 1) | F.col("email").isNull()
    )
    if repeated.limit(1).count() > 0:
        raise ImportRejected("legacy emails are null or repeated")


def import_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy users the import will create accounts for."""
    users, _, accounts = _tables(spark, data_dir)
    return mg.import_new_users(users, accounts)


IMPORT_NEW_USERS_SQL = """
SELECT id, email FROM legacy_users
WHERE email NOT IN (SELECT email FROM accounts WHERE email IS NOT NULL)"""


def user_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """The materialised user map of one import run."""
    users, _, accounts = _tables(spark, data_dir)
    return materialise(mg.import_user_map(users, accounts))


def import_user_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every legacy user id mapped to its existing or new account id."""
    return user_map(spark, data_dir)


def import_remap_rows(spark: SparkSession, data_dir: str, app: str = DEFAULT_IMPORT_APP) -> DataFrame:
    """Legacy rows with their new user id and target app; orphans dropped."""
    users, data, accounts = _tables(spark, data_dir)
    rows, _ = mg.legacy_load(data)
    umap = materialise(mg.import_user_map(users, accounts))
    return mg.import_remap_rows(rows, umap, app)


def import_resequence(spark: SparkSession, data_dir: str, hwm: int | None = None) -> DataFrame:
    """New consecutive log ids for the importable rows, in legacy order."""
    users, data, _ = _tables(spark, data_dir)
    if hwm is None:
        hwm = max_id(read_log(spark, data_dir))
    ids = users.select(F.col("id").alias("user_id"))
    keep = data.join(ids, on="user_id", how="left_semi").select(F.col("id").alias("legacy_id"))
    n = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    points = split_points(data.select("id"), "id", n)
    return mg.import_resequence(keep, hwm, points).select("legacy_id", F.col("id").cast("long"))


IMPORT_RESEQUENCE_SQL = """
SELECT id AS legacy_id,
  (SELECT max(id) FROM user_data) + row_number() OVER (ORDER BY id) AS id
FROM legacy_data WHERE user_id IN (SELECT id FROM legacy_users)"""


def import_merge_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user directory after the import."""
    users, _, accounts = _tables(spark, data_dir)
    umap = materialise(mg.import_user_map(users, accounts))
    return mg.import_merge_users(accounts, umap)


def import_orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy rows of no legacy user, which the import drops."""
    users, data, _ = _tables(spark, data_dir)
    return mg.import_orphan_rows(users, data)


IMPORT_ORPHAN_ROWS_SQL = """
SELECT id, user_id, key, value, timestamp FROM legacy_data
WHERE user_id NOT IN (SELECT id FROM legacy_users)"""


def import_email_near_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy users whose email matches an account only loosely."""
    users, _, accounts = _tables(spark, data_dir)
    return mg.import_email_near_matches(users, accounts)


IMPORT_EMAIL_NEAR_MATCHES_SQL = """
WITH l AS (SELECT id, email FROM legacy_users
           WHERE email NOT IN (SELECT email FROM accounts WHERE email IS NOT NULL))
SELECT l.id AS legacy_id, l.email AS legacy_email, a.user_id, a.email AS account_email
FROM l JOIN accounts a
  ON lower(regexp_replace(l.email, '^\\s+|\\s+$', '', 'g'))
   = lower(regexp_replace(a.email, '^\\s+|\\s+$', '', 'g'))"""


def import_cursor_translate(spark: SparkSession, data_dir: str, hwm: int | None = None) -> DataFrame:
    """Legacy cursors translated into log cursors after the import."""
    users, data, _ = _tables(spark, data_dir)
    if hwm is None:
        hwm = max_id(read_log(spark, data_dir))
    n = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    points = split_points(data.select("id"), "id", n)
    out = mg.import_cursor_translate(users, data, hwm, points)
    return out.select("legacy_cursor", F.col("new_cursor").cast("long"))


IMPORT_CURSOR_TRANSLATE_SQL = """
SELECT id AS legacy_cursor,
  (SELECT max(id) FROM user_data)
  + sum(CASE WHEN user_id IN (SELECT id FROM legacy_users) THEN 1 ELSE 0 END)
      OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS new_cursor
FROM legacy_data"""


def import_overwrites_live(spark: SparkSession, data_dir: str, app: str = DEFAULT_IMPORT_APP) -> DataFrame:
    """Imported rows of existing users that replace a live value."""
    users, data, accounts = _tables(spark, data_dir)
    rows, _ = mg.legacy_load(data)
    matched = mg.import_user_map(users, accounts).where(~F.col("is_new"))
    return mg.import_overwrites_live(rows, matched, read_log(spark, data_dir), app)


IMPORT_OVERWRITES_LIVE_SQL = f"""
WITH m AS (SELECT l.id AS legacy_user_id, a.user_id FROM legacy_users l JOIN accounts a ON l.email = a.email),
live AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id, app, key ORDER BY id DESC) AS rn
         FROM (SELECT DISTINCT * FROM user_data) WHERE app = '{DEFAULT_IMPORT_APP}') WHERE rn = 1)
SELECT d.id AS legacy_id, m.user_id, d.key, live.id AS live_id, live.value AS live_value,
  d.value AS legacy_value
FROM legacy_data d JOIN m ON d.user_id = m.legacy_user_id
JOIN live ON live.user_id = m.user_id AND live.key = d.key"""


def import_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of what an import would do; writes nothing."""
    users, data, accounts = _tables(spark, data_dir)
    return mg.import_report(users, data, accounts)


IMPORT_DRY_RUN_SQL = """
SELECT
  (SELECT count(*) FROM legacy_users
    WHERE email NOT IN (SELECT email FROM accounts WHERE email IS NOT NULL)) AS new_users,
  (SELECT count(*) FROM legacy_users
    WHERE email IN (SELECT email FROM accounts WHERE email IS NOT NULL)) AS present_users,
  (SELECT count(*) FROM legacy_data WHERE user_id IN (SELECT id FROM legacy_users)) AS data_rows"""


def imported_rows(
    spark: SparkSession, data_dir: str, app: str, hwm: int, umap: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """(rows with new ids and legacy_id, the user map used)."""
    users, data, accounts = _tables(spark, data_dir)
    rows, bad = mg.legacy_load(data)
    check_import_input(users, bad)
    if umap is None:
        umap = materialise(mg.import_user_map(users, accounts))
    remapped = mg.import_remap_rows(rows, umap, app)
    n = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    points = split_points(data.select("id"), "id", n)
    seq = mg.import_resequence(remapped, hwm, points)
    out = seq.select(F.col("id").cast("long"), "user_id", "app", "key", "value", "ts", "legacy_id")
    return out, umap


def import_legacy(
    spark: SparkSession, data_dir: str, app: str = DEFAULT_IMPORT_APP, hwm: int | None = None
) -> DataFrame:
    """The log rows a legacy import appends, with their legacy ids."""
    if hwm is None:
        hwm = max_id(read_log(spark, data_dir))
    rows, _ = imported_rows(spark, data_dir, app, hwm)
    return rows


def import_legacy_wipe(
    spark: SparkSession, data_dir: str, app: str = DEFAULT_IMPORT_APP, hwm: int | None = None
) -> DataFrame:
    """The whole log after wiping ``app`` and importing into it."""
    log = read_log(spark, data_dir)
    if hwm is None:
        hwm = max_id(log)
    rows, _ = imported_rows(spark, data_dir, app, hwm)
    kept = distinct_log(log.select(*LOG_COLUMNS).where(F.col("app") != F.lit(app)))
    return kept.unionByName(rows.select(*LOG_COLUMNS))
