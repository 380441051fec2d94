"""Keeping one row of each group of copies.

Copies of a row are equal in every column, so any one of them may be kept.
Batch inputs use an aggregation keyed by the identifying columns, which
combines map-side: a large group of copies collapses before any shuffle.
It is written as ``groupBy(...).agg(first(...))`` rather than
``dropDuplicates`` (Spark plans both the same way) because Spark 4.1 fails
to plan ``exceptAll`` over a ``dropDuplicates`` result.  Streaming inputs
use ``dropDuplicates``, whose state remembers keys across micro-batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits that mark wanted keys; at most 4 MB of table rows.
SPOTS = 1 << 24


def keep_one(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per distinct value of ``keys``, columns in their order."""
    keys = list(keys)
    if df.isStreaming:
        return df.dropDuplicates(keys)
    others = [c for c in df.columns if c not in keys]
    kept = df.groupBy(*keys).agg(*[F.first(c).alias(c) for c in others]) if others else df.select(
        *keys
    ).distinct()
    return kept.select(*df.columns)


def split_rows(rows: DataFrame, wanted: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Rows whose keys are among ``wanted``, and possibly a few others; and the rest.

    Wanted keys are marked by their hashes in a table of ``SPOTS`` bits.  It has
    the same size however many there are, so ``rows`` are never shuffled.  Rows
    with equal keys stay together.
    """
    spot = F.pmod(F.xxhash64(*keys), F.lit(SPOTS))
    word, bit = F.shiftright(spot, 6), (spot % 64).cast("int")
    marks = wanted.select(word.alias("__word"), bit.alias("__bit")).groupBy("__word").agg(
        F.bit_or(F.expr("shiftleft(1L, __bit)")).alias("__bits")
    )
    placed, marks = rows.withColumns({"__word": word, "__bit": bit}), F.broadcast(marks)
    marked = F.getbit("__bits", "__bit") == 1
    found = placed.join(marks, "__word").where(marked)
    rest = placed.join(marks, "__word", "left").where(~F.coalesce(marked, F.lit(False)))
    return found.select(*rows.columns), rest.select(*rows.columns)
