"""Views of the change log: current values, snapshots, histories, reports.

A register is ``(user_id, app, key)``, compared byte for byte.  Its current
value is the row with the highest ``id``; write times never decide.  The log
may hold exact copies of a row (same ``id``); every view counts them once.

Choosing the newest version per register is an aggregation,
``max(struct(id, ...))`` grouped by register, not a ``row_number`` window:
the aggregation combines map-side, so a register rewritten millions of times
costs one partial row per input partition instead of one task holding all of
its history.  Views that need the neighbours or rank of every version go
through ``tidemark.operators.ordered.neighbours``, which splits long
histories into bounded chunks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.timeexpr import ts_lit
from tidemark.operators.dedup import keep_one
from tidemark.operators.ordered import DEFAULT_CHUNK_IDS, neighbours
from tidemark.sources.tables import LOG_COLUMNS

REGISTER = ["user_id", "app", "key"]
SCOPE = ["user_id", "app"]


def distinct_log(log: DataFrame) -> DataFrame:
    """The log with copies of a row (same id) kept once."""
    return keep_one(log, ["id"])


def row_bytes(key: Column | None = None, value: Column | None = None) -> Column:
    """UTF-8 size of a version: key plus value, a null value counting 0."""
    key = F.col("key") if key is None else key
    value = F.col("value") if value is None else value
    return (F.octet_length(key) + F.coalesce(F.octet_length(value), F.lit(0))).cast("long")


def newest_versions(log: DataFrame) -> DataFrame:
    """One row per register: all columns of its highest-id version."""
    newest = log.groupBy(*REGISTER).agg(F.max(F.struct("id", "value", "ts")).alias("v"))
    return newest.select(F.col("v.id").alias("id"), *REGISTER, "v.value", "v.ts")


def latest_per_key(log: DataFrame, cursor: int = 0) -> DataFrame:
    """Newest version of every register changed after ``cursor``.

    Filtering ``id > cursor`` before choosing is exact: a register's newest
    id is above the cursor exactly when it has some version above it.  The
    filter therefore reaches the Parquet scan.
    """
    if cursor:
        log = log.where(F.col("id") > F.lit(cursor))
    return newest_versions(log)


def snapshot_as_of_id(log: DataFrame, hi: int) -> DataFrame:
    """Registers as they stood when the log ended at id ``hi``."""
    return newest_versions(log.where(F.col("id") <= F.lit(hi)))


def snapshot_at_time(log: DataFrame, at) -> DataFrame:
    """Per register, the highest id among versions written at or before ``at``."""
    return newest_versions(log.where(F.col("ts") <= ts_lit(at)))


def changes_between_cursors(log: DataFrame, lo: int, hi: int) -> DataFrame:
    """What a client at cursor ``lo`` downloads if the log had stopped at ``hi``.

    The upper bound must apply before choosing the newest version; applying
    the lower bound before it too is exact (see ``latest_per_key``).
    """
    window = log.where((F.col("id") > F.lit(lo)) & (F.col("id") <= F.lit(hi)))
    return newest_versions(window)


def snapshot_upsert(snapshot: DataFrame, increment: DataFrame) -> DataFrame:
    """Merge newer log rows into a current-state table; highest id wins."""
    cols = LOG_COLUMNS
    return newest_versions(snapshot.select(*cols).unionByName(increment.select(*cols)))


def log_scan_since(log: DataFrame, user_id: str, app: str, cursor: int = 0) -> DataFrame:
    """Every version of one scope with id above the cursor (copies once)."""
    scoped = log.where(
        (F.col("user_id") == F.lit(user_id))
        & (F.col("app") == F.lit(app))
        & (F.col("id") > F.lit(cursor))
    )
    return distinct_log(scoped).select(*LOG_COLUMNS)


def version_rank(log: DataFrame, chunk: int = DEFAULT_CHUNK_IDS) -> DataFrame:
    """All distinct rows with ``version``: 1 for the current one, 2 for the
    one it replaced, and so on."""
    ranked = neighbours(log.select(*LOG_COLUMNS), REGISTER, chunk=chunk)
    return ranked.select(
        *LOG_COLUMNS, (F.col("group_rows") - F.col("pos") + 1).cast("int").alias("version")
    )


def register_history(log: DataFrame, chunk: int = DEFAULT_CHUNK_IDS) -> DataFrame:
    """Every version with its predecessor's id and value and its ordinal."""
    hist = neighbours(log.select(*LOG_COLUMNS), REGISTER, carry=["value"], chunk=chunk)
    return hist.select(
        *LOG_COLUMNS,
        F.col("prev_id"),
        F.when(F.col("prev_id").isNotNull(), F.col("prev_value")).alias("prev_value"),
        F.col("pos").alias("version_no"),
    )


def redundant_writes(log: DataFrame, chunk: int = DEFAULT_CHUNK_IDS) -> DataFrame:
    """Versions whose value equals the previous version's (two nulls equal)."""
    hist = neighbours(log.select(*LOG_COLUMNS), REGISTER, carry=["value"], chunk=chunk)
    return hist.where(
        F.col("prev_id").isNotNull() & F.col("value").eqNullSafe(F.col("prev_value"))
    ).select(*LOG_COLUMNS, "prev_id")


def out_of_order_writes(log: DataFrame, chunk: int = DEFAULT_CHUNK_IDS) -> DataFrame:
    """Writes older than the previous id's write in the same scope."""
    hist = neighbours(
        log.select("id", "user_id", "app", "ts"), SCOPE, carry=["ts"], chunk=chunk
    )
    late = hist.where(F.col("prev_id").isNotNull() & (F.col("ts") < F.col("prev_ts")))
    return late.select(
        "id",
        "user_id",
        "app",
        "ts",
        "prev_id",
        "prev_ts",
        (F.unix_millis("prev_ts") - F.unix_millis("ts")).alias("lag_ms"),
    )


def register_summary(log: DataFrame) -> DataFrame:
    """Per register: versions, newest version, time span and total bytes.

    Works on distinct rows; every aggregate combines map-side.  Values are
    measured at the scan and never shuffled.
    """
    cleared = F.col("value").isNull().alias("cleared")
    rows = distinct_log(log.select("id", *REGISTER, "ts", row_bytes().alias("bytes"), cleared))
    return rows.groupBy(*REGISTER).agg(
        F.count(F.lit(1)).alias("versions"),
        F.max(F.struct("id", "ts", "bytes", "cleared")).alias("newest"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.sum("bytes").alias("bytes"),
    )


def deleted_registers(log: DataFrame) -> DataFrame:
    """Registers whose current value is null, with their version counts."""
    regs = register_summary(log)
    return regs.where(F.col("newest.cleared")).select(
        *REGISTER,
        F.col("newest.id").alias("id"),
        F.col("newest.ts").alias("ts"),
        F.col("versions").cast("long").alias("versions"),
    )


def storage_by_scope(log: DataFrame) -> DataFrame:
    """Rows and bytes per user and app, live registers versus history."""
    regs = register_summary(log)
    scopes = regs.groupBy(*SCOPE).agg(
        F.sum("versions").alias("rows"),
        F.count(F.lit(1)).alias("registers"),
        F.sum("newest.bytes").alias("live_bytes"),
        F.sum("bytes").alias("all_bytes"),
    )
    return scopes.select(
        *SCOPE,
        F.col("rows").cast("long").alias("rows"),
        F.col("registers").cast("long").alias("registers"),
        (F.col("rows") - F.col("registers")).cast("long").alias("superseded_rows"),
        F.col("live_bytes").cast("long").alias("live_bytes"),
        (F.col("all_bytes") - F.col("live_bytes")).cast("long").alias("history_bytes"),
    )


def scope_summary(log: DataFrame, accounts: DataFrame) -> DataFrame:
    """One line per user and app: size, time span, caught-up cursor."""
    regs = register_summary(log)
    scopes = regs.groupBy(*SCOPE).agg(
        F.max("newest.id").alias("max_id"),
        F.sum("versions").cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("registers"),
        F.count_if(F.col("newest.cleared")).cast("long").alias("cleared"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )
    known = accounts.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    known = known.withColumn("known_user", F.lit(True))
    out = scopes.join(known, on="user_id", how="left")
    return out.select(
        *SCOPE,
        "max_id",
        "rows",
        "registers",
        "cleared",
        "first_ts",
        "last_ts",
        F.coalesce(F.col("known_user"), F.lit(False)).alias("known_user"),
    )


def _with_total(df: DataFrame, total: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row (broadcast)."""
    return df.withColumn("__one", F.lit(1)).join(
        F.broadcast(total.withColumn("__one", F.lit(1))), on="__one"
    ).drop("__one")


def top_scopes_by_writes(log: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` scopes with the most distinct writes and their share."""
    ids = distinct_log(log.select("id", *SCOPE))
    per_scope = ids.groupBy(*SCOPE).agg(F.count(F.lit(1)).alias("writes"))
    order = [F.desc("writes"), F.asc("user_id"), F.asc("app")]
    top = per_scope.orderBy(*order).limit(k)
    total = per_scope.agg(F.sum("writes").alias("__all"))
    ranked = _with_total(top, total).withColumn(
        "rank", F.row_number().over(Window.orderBy(*order))
    )
    return ranked.select(
        F.col("rank").cast("int").alias("rank"),
        *SCOPE,
        F.col("writes").cast("long").alias("writes"),
        (F.col("writes") / F.col("__all")).cast("double").alias("share"),
    )


def top_rewritten_registers(log: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` registers with the most versions."""
    ids = distinct_log(log.select("id", *REGISTER))
    per_reg = ids.groupBy(*REGISTER).agg(
        F.count(F.lit(1)).alias("versions"), F.max("id").alias("last_id")
    )
    order = [F.desc("versions"), F.asc("user_id"), F.asc("app"), F.asc("key")]
    top = per_reg.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select(
        F.col("rank").cast("int").alias("rank"),
        *REGISTER,
        F.col("versions").cast("long").alias("versions"),
        F.col("last_id").cast("long").alias("last_id"),
    )


def daily_writes_per_app(log: DataFrame) -> DataFrame:
    """Writes, distinct writers and clears per app and UTC day of ``ts``."""
    clear = F.col("value").isNull().alias("clear")
    rows = distinct_log(log.select("id", "user_id", "app", F.to_date("ts").alias("day"), clear))
    per_user = rows.groupBy("app", "day", "user_id").agg(
        F.count(F.lit(1)).alias("writes"),
        F.count_if(F.col("clear")).alias("cleared"),
    )
    return per_user.groupBy("app", "day").agg(
        F.sum("writes").cast("long").alias("writes"),
        F.count(F.lit(1)).cast("long").alias("users"),
        F.sum("cleared").cast("long").alias("cleared"),
    )


def fold_name(col: Column) -> Column:
    """Surrounding Unicode white space removed, then lower-cased."""
    return F.lower(F.regexp_replace(col, r"(?U)^\s+|\s+$", ""))


def app_inventory(log: DataFrame) -> DataFrame:
    """Every app text with its size and the count of look-alike names."""
    rows = distinct_log(log.select("id", "user_id", "app", "key"))
    per_reg = rows.groupBy("app", "user_id", "key").agg(F.count(F.lit(1)).alias("n"))
    per_user = per_reg.groupBy("app", "user_id").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("regs")
    )
    per_app = per_user.groupBy("app").agg(
        F.sum("n").cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("users"),
        F.sum("regs").cast("long").alias("registers"),
    )
    per_app = per_app.withColumn("folded", fold_name(F.col("app")))
    return per_app.withColumn(
        "variants", F.count(F.lit(1)).over(Window.partitionBy("folded")).cast("int")
    )


def repeated_import_rows(log: DataFrame) -> DataFrame:
    """Versions repeated under different ids: same register, value and time."""
    rows = distinct_log(log.select(*LOG_COLUMNS))
    groups = rows.groupBy(*REGISTER, "value", "ts").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("id").alias("first_id"),
        F.sort_array(F.collect_list("id")).alias("ids"),
    )
    return groups.where(F.col("copies") > 1).select(
        *REGISTER,
        "value",
        "ts",
        F.col("copies").cast("long").alias("copies"),
        "first_id",
        "ids",
    )


def register_lifetime(log: DataFrame) -> DataFrame:
    """Per register: first and last write time, versions, clears, and
    whether the register is currently cleared."""
    clear = F.col("value").isNull().alias("clear")
    rows = distinct_log(log.select("id", *REGISTER, "ts", clear))
    return rows.groupBy(*REGISTER).agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).cast("long").alias("versions"),
        F.count_if(F.col("clear")).cast("long").alias("clears"),
        F.max(F.struct("id", "clear")).alias("__newest"),
    ).select(
        *REGISTER, "first_ts", "last_ts", "versions", "clears",
        F.col("__newest.clear").alias("cleared_now"),
    )
