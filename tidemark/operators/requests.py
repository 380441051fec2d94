"""Sync requests: from raw archived bodies to typed, validated uploads.

An archived request has the caller's user id in URL-safe base64 (or null
when the call was unauthenticated), the app path segment, and the raw body
``{"lastSyncedId": n, "data": [{"key": K, "data": V}, ...]}``.  Requests are
checked by these rules, in order; the first that fails decides the answer:

====  ============  ======  ============================================
rule  name          status  message
====  ============  ======  ============================================
1     unauthorized  401     ``Unauthorized``
2     bad_user_id   500     ``bad user id``
3     app_required  400     ``app id is required``
4     bad_json      400     ``bad json: <detail>``
5     bad_cursor    400     ``Last Sync ID must be whole number but is "n".``
6     empty_key     400     ``Key [i] is required.`` (first null or ``""`` key)
====  ============  ======  ============================================
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.ids import decode_user_b64
from tidemark.functions.json_udfs import parse_body
from tidemark.operators.dedup import keep_one
from tidemark.session import prepare_session

# The six request rules in the order they are checked: name, status, message.
RULES = [
    ("unauthorized", 401, "Unauthorized"),
    ("bad_user_id", 500, "bad user id"),
    ("app_required", 400, "app id is required"),
    ("bad_json", 400, "bad json: <detail>"),
    ("bad_cursor", 400, 'Last Sync ID must be whole number but is "<n>".'),
    ("empty_key", 400, "Key [<i>] is required."),
]

PARSED_COLUMNS = [
    "req_seq",
    "user_id",
    "app",
    "last_synced_id",
    "items",
    "parse_ok",
    "parse_error",
    "received_at",
]


def requests_ingest(raw: DataFrame) -> DataFrame:
    """Typed requests: decoded user id, cursor and normalised items.

    Archived repeats of a request (same ``req_seq``) are kept once before
    the bodies are parsed.  Unparseable bodies stay as rows with
    ``parse_ok = false`` and an error text.  ``user_b64`` is kept for the
    validation rules.
    """
    # the body parser runs in Python workers, which must be able to import it
    prepare_session(raw.sparkSession)
    raw = keep_one(raw, ["req_seq"])
    parsed = raw.select(
        "req_seq",
        "user_b64",
        "app",
        "received_at",
        decode_user_b64(F.col("user_b64")).alias("user_id"),
        parse_body(F.col("body")).alias("p"),
    )
    return parsed.select(
        "req_seq",
        "user_id",
        "app",
        F.col("p.last_synced_id").alias("last_synced_id"),
        F.col("p.items").alias("items"),
        F.col("p.parse_error").isNull().alias("parse_ok"),
        F.col("p.parse_error").alias("parse_error"),
        "received_at",
        "user_b64",
    )


def with_verdict(parsed: DataFrame) -> DataFrame:
    """Add ``rule``, ``status`` and ``message`` (null for accepted requests)."""
    first_empty = F.array_position(
        F.transform(F.col("items"), lambda it: it["key"].isin("null", '""')), True
    ) - F.lit(1)
    rule = (
        F.when(F.col("user_b64").isNull(), F.lit("unauthorized"))
        .when(F.col("user_id").isNull(), F.lit("bad_user_id"))
        .when(F.col("app").isNull() | (F.col("app") == ""), F.lit("app_required"))
        .when(~F.col("parse_ok"), F.lit("bad_json"))
        .when(F.col("last_synced_id") < 0, F.lit("bad_cursor"))
        .when(first_empty >= 0, F.lit("empty_key"))
    )
    out = parsed.withColumn("rule", rule).withColumn("__empty_at", first_empty)
    status = F.when(F.col("rule").isNull(), F.lit(None))
    message = F.when(F.col("rule").isNull(), F.lit(None))
    for name, code, text in RULES:
        status = status.when(F.col("rule") == name, F.lit(code))
        if name == "bad_json":
            msg = F.col("parse_error")
        elif name == "bad_cursor":
            msg = F.format_string(
                'Last Sync ID must be whole number but is "%d".', F.col("last_synced_id")
            )
        elif name == "empty_key":
            msg = F.format_string("Key [%d] is required.", F.col("__empty_at"))
        else:
            msg = F.lit(text)
        message = message.when(F.col("rule") == name, msg)
    return (
        out.withColumn("status", status.cast("int"))
        .withColumn("message", message)
        .drop("__empty_at")
    )


def requests_validate(parsed: DataFrame) -> DataFrame:
    """One row per rejected request: rule, status and message."""
    checked = with_verdict(parsed)
    return checked.where(F.col("rule").isNotNull()).select("req_seq", "rule", "status", "message")


def accepted_requests(parsed: DataFrame) -> DataFrame:
    """Requests that pass every rule."""
    checked = with_verdict(parsed)
    return checked.where(F.col("rule").isNull()).select(*PARSED_COLUMNS)


def items_normalize(accepted: DataFrame) -> DataFrame:
    """One row per uploaded item: request, zero-based position, key, value."""
    return accepted.select("req_seq", F.posexplode("items").alias("pos", "item")).select(
        "req_seq", F.col("pos").cast("int").alias("pos"), "item.key", "item.value"
    )


def uploaded_keys(items: DataFrame) -> DataFrame:
    """Distinct normalised keys each request writes."""
    return items.select("req_seq", "key").distinct()


def rejected_requests_summary(checked: DataFrame) -> DataFrame:
    """Rejected requests per app and rule (a null app is its own group)."""
    rejected = checked.where(F.col("rule").isNotNull())
    return rejected.groupBy("app", "rule").agg(
        F.first("status").cast("int").alias("status"),
        F.count(F.lit(1)).cast("long").alias("requests"),
    ).select("app", "rule", "status", "requests")
