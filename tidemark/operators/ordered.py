"""Ordered computations that stay balanced when one group is huge.

A plain ``Window.partitionBy(group).orderBy(id)`` sends every row of a group
to one task.  In a change log a single shared register, or a single scope,
can hold a large share of all rows, so the helpers here never window over a
whole group:

* ``neighbours`` cuts the few groups of more than about ``chunk`` rows into
  ranges of ids, windows inside these, and stitches them together from a
  summary with one row per range.  It yields the position of each row in its
  group, the group size, and the previous and next rows.
* ``running_total`` assigns a running sum of a weight in a global order
  (consecutive ids, cursors) using quantile buckets and a bounded table of
  bucket totals, instead of a window with no partition key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.dedup import keep_one

DEFAULT_CHUNK_IDS = 1 << 20


def _ranges(df: DataFrame, group_cols: Sequence[str], order_col: str, chunk: int) -> DataFrame:
    """Groups of more than about ``chunk`` rows, with the ``__width`` of id ranges that hold about so many.

    Large groups are found from a fixed part of the ids, about a thousand for
    each ``chunk`` rows.  Results don't depend on which groups are cut.
    """
    every = max(1, chunk >> 10)
    some = df.where(F.pmod(F.xxhash64(order_col), F.lit(every)) == 0)
    rows = F.count(F.lit(1)) * every
    span = F.max(order_col) - F.min(order_col) + 1
    large = some.groupBy(*group_cols).agg(rows.alias("__rows"), span.alias("__span")).where(F.col("__rows") > chunk)
    width = F.greatest(F.lit(1), F.ceil(F.col("__span") / F.col("__rows") * chunk)).cast("long")
    return large.select(*group_cols, width.alias("__width"))


def neighbours(
    df: DataFrame,
    group_cols: Sequence[str],
    carry: Sequence[str] = (),
    order_col: str = "id",
    chunk: int = DEFAULT_CHUNK_IDS,
) -> DataFrame:
    """Add ordered-neighbour columns within each group, skew-safe.

    Rows sharing ``order_col`` inside a group are copies and are kept once.
    Adds ``pos`` (1-based position by ascending ``order_col``), ``group_rows``
    (distinct rows in the group), ``prev_<order_col>``/``next_<order_col>`` and
    ``prev_<c>``/``next_<c>`` for every column ``c`` in ``carry``.
    ``order_col`` must be a whole number.  Groups much larger than ``chunk`` are
    cut into ranges; only their ranges have a summary, so it holds about one
    row for each ``chunk`` rows of the table.
    """
    o, group_cols, carry = order_col, list(group_cols), list(carry)
    keys = [*group_cols, "__range"]

    # Copies of a row are removed by an aggregation that combines map-side,
    # so even a huge group of copies never reaches one window task whole.
    rows = keep_one(df, group_cols + [o]).join(_ranges(df, group_cols, o, chunk), group_cols, "left")
    rows = rows.withColumn("__range", F.coalesce(F.floor(F.col(o) / F.col("__width")), F.lit(0)))
    edge = F.struct(o, *carry)
    inside = Window.partitionBy(*keys).orderBy(o)
    placed = rows.withColumns(
        {
            "__pos": F.row_number().over(inside),
            "__size": F.count(F.lit(1)).over(Window.partitionBy(*keys)),
            "__prev": F.lag(edge).over(inside),
            "__next": F.lead(edge).over(inside),
        }
    )

    ranges = rows.where(F.col("__width").isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("__count"), F.min_by(edge, o).alias("__first"), F.max_by(edge, o).alias("__last")
    )
    along, whole = Window.partitionBy(*group_cols).orderBy("__range"), Window.partitionBy(*group_cols)
    ranges = ranges.select(
        *keys,
        (F.sum("__count").over(along) - F.col("__count")).alias("__offset"),
        F.sum("__count").over(whole).alias("__total"),
        F.lag("__last").over(along).alias("__before"),
        F.lead("__first").over(along).alias("__after"),
    )
    # the first and last row of a range have their neighbours in the ranges beside it
    out = placed.join(ranges, keys, "left").withColumns(
        {"__prev": F.coalesce("__prev", "__before"), "__next": F.coalesce("__next", "__after")}
    )
    return out.select(
        *df.columns,
        (F.coalesce("__offset", F.lit(0)) + F.col("__pos")).cast("int").alias("pos"),
        F.coalesce("__total", "__size").alias("group_rows"),
        *(F.col(f"__{side}.{c}").alias(f"{side}_{c}") for c in (o, *carry) for side in ("prev", "next")),
    )


def split_points(df: DataFrame, col: str, buckets: int, rel_error: float = 0.001) -> list:
    """Approximate quantile boundaries of a numeric column (at most buckets-1).

    Only this bounded list of scalars reaches the Spark driver.
    """
    if buckets <= 1:
        return []
    probs = [i / buckets for i in range(1, buckets)]
    points = df.approxQuantile(col, probs, rel_error)
    return sorted(set(p for p in points if p is not None))


def bucket_of(col: Column, points: Sequence) -> Column:
    """Index of the quantile bucket holding ``col``: a monotone function of it."""
    if not points:
        return F.lit(0)
    bounds = F.array(*[F.lit(p) for p in points])
    return F.size(F.filter(bounds, lambda b: b < col))


def running_total(
    df: DataFrame,
    order_cols: Sequence[str],
    weight: Column | None = None,
    start: Column | int = 0,
    points: Sequence | None = None,
    buckets: int | None = None,
    out_col: str = "running",
) -> DataFrame:
    """Add ``out_col`` = start + sum of ``weight`` over all rows up to and
    including this one in ``order_cols`` order (weight 1 gives 1-based ranks).

    ``order_cols`` must identify rows uniquely and its first column must be
    numeric.  Rows are split into quantile buckets of the first order column;
    each bucket is windowed on its own and the bucket totals (one row per
    bucket, a bounded table) are summed and broadcast back.  The result is
    deterministic, so a recomputed task yields the same numbers.
    """
    order_cols = list(order_cols)
    first = order_cols[0]
    if points is None:
        n = buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
        points = split_points(df, first, n)
    w_col = weight if weight is not None else F.lit(1)
    start_col = start if isinstance(start, Column) else F.lit(start)

    rows = df.withColumn("__bucket", bucket_of(F.col(first), points)).withColumn(
        "__w", w_col.cast("long")
    )
    w = Window.partitionBy("__bucket").orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    rows = rows.withColumn("__local", F.sum("__w").over(w))
    totals = rows.groupBy("__bucket").agg(F.sum("__w").alias("__bucket_total"))
    # One row per bucket: at most len(points) + 1 rows, so a global window and
    # a broadcast are both bounded.
    totals = totals.select(
        "__bucket",
        F.coalesce(
            F.sum("__bucket_total").over(
                Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("__before"),
    )
    out = rows.join(F.broadcast(totals), on="__bucket", how="inner")
    out = out.withColumn(out_col, start_col + F.col("__before") + F.col("__local"))
    return out.drop("__bucket", "__w", "__local", "__before")


def group_running_sum(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    weights: dict[str, str],
    totals: dict[str, str] | None = None,
    chunk: int = DEFAULT_CHUNK_IDS,
) -> DataFrame:
    """Running sums of weight columns within each group, in ``order_cols``
    order, inclusive of the row itself; skew-safe like ``neighbours``.

    ``weights`` maps a weight column to its output column; ``totals`` maps a
    weight column to a column holding its whole-group sum.  The first order
    column must be a whole number; it also decides the chunks.
    """
    group_cols = list(group_cols)
    order_cols = list(order_cols)
    totals = totals or {}
    chunk_col = "__chunk"
    keys = group_cols + [chunk_col]
    rows = df.withColumn(chunk_col, F.floor(F.col(order_cols[0]) / F.lit(chunk)).cast("long"))
    w = Window.partitionBy(*keys).orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    for src in weights:
        rows = rows.withColumn(f"__local_{src}", F.sum(src).over(w))
    summary = rows.groupBy(*keys).agg(*[F.sum(src).alias(f"__chunk_{src}") for src in weights])
    sw = Window.partitionBy(*group_cols).orderBy(chunk_col)
    cols = list(keys)
    for src in weights:
        cols.append(
            F.coalesce(
                F.sum(f"__chunk_{src}").over(sw.rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            ).alias(f"__before_{src}")
        )
    for src, out in totals.items():
        cols.append(F.sum(f"__chunk_{src}").over(Window.partitionBy(*group_cols)).alias(out))
    summary = summary.select(*cols)
    out = rows.join(summary, on=keys, how="inner")
    for src, name in weights.items():
        out = out.withColumn(name, F.col(f"__before_{src}") + F.col(f"__local_{src}"))
        out = out.drop(f"__before_{src}", f"__local_{src}")
    return out.drop(chunk_col)
