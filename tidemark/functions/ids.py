"""User id expressions: URL-safe base64 decoding and fresh UUIDv4 ids.

User ids are 16 bytes, written as 32 lower-case hex digits in the log and as
URL-safe base64 with ``=`` padding in requests.  Only canonical text is
accepted: the URL-safe alphabet, padding to a multiple of four, and zero
unused bits in the last character (so re-encoding gives the same text).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

URL_SAFE_B64 = r"^(?:[A-Za-z0-9_-]{4})*(?:[A-Za-z0-9_-]{2}==|[A-Za-z0-9_-]{3}=)?$"


def decode_user_b64(col: Column) -> Column:
    """Lower-case hex of canonical padded URL-safe base64, else null."""
    shaped = col.rlike(URL_SAFE_B64)
    raw = F.try_to_binary(F.translate(col, "-_", "+/"), F.lit("base64"))
    reencoded = F.translate(F.base64(raw), "+/", "-_")
    return F.when(shaped & (reencoded == col), F.lower(F.hex(raw)))


def new_user_id() -> Column:
    """A fresh random UUIDv4 as 32 lower-case hex digits (nondeterministic)."""
    return F.regexp_replace(F.expr("uuid()"), "-", "")
