"""Default parameters of the named jobs, and scalar parameters taken from data.

Jobs whose parameter is an id (a cursor, a snapshot bound) take it from the
log when the caller gives none, so that the default run covers the whole
table at any scale.  Only single scalars are collected to the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The nightly retention run after the last writes of the sample period.
DEFAULT_AS_OF = "2024-06-30 03:30:00"
# Instant for the point-in-time view.
DEFAULT_AT = "2024-04-01 00:00:00"
# Inactivity window, in days.
DEFAULT_INACTIVE_DAYS = 90
# App namespace that imports go to.
DEFAULT_IMPORT_APP = "gallery"
# App removed by the wipe job.
DEFAULT_WIPE_APP = "memo"


def max_id(log: DataFrame) -> int:
    """Highest id of the log (0 for an empty log): the high-water mark."""
    value = log.agg(F.max("id")).first()[0]
    return int(value) if value is not None else 0


def newest_scope(log: DataFrame) -> tuple[str, str]:
    """``(user_id, app)`` of the row with the highest id."""
    row = log.orderBy(F.desc("id")).select("user_id", "app").first()
    return (row[0], row[1]) if row is not None else ("", "")
