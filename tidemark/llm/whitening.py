"""Whitening of embeddings by shifted CholeskyQR.

The centred vectors, one per row, are a tall matrix X with covariance X'X / n.
Its eigenvectors could be taken from X'X, but that squares the range of the
singular values and loses the small ones.  Instead X = QR is found in passes
over the table: each sums the Gram matrix of the rows as they stand, factors it
into R'R, and solves with R so that the rows come closer to orthonormal columns.
A small shift of the diagonal keeps the factorization possible where columns
depend on each other.  The product of the factors has the singular values and
right singular vectors of X and is as small as one Gram matrix.

A pass moves one Gram matrix per task, summed by Spark; the driver only sees
the total.  Every task solves with the factors anew, so no pass stores rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import scratch_path

#: Passes end when no column product is further from that of orthonormal columns.
ORTHONORMAL = 1e-8
MAX_PASSES = 10
#: Directions with a smaller share of the largest singular value are rounding errors.
LEAST_SHARE = 1e-12
EPS = float(np.finfo("f8").eps)


class Centre(NamedTuple):
    """Number of fitted vectors and the sum of each component."""

    n: int
    sums: np.ndarray

    def deviations(self, x: np.ndarray) -> np.ndarray:
        """n * x - sums, exactly: both are first reduced by the rounded mean."""
        base = self.sums // self.n
        return self.n * (x - base) - (self.sums - self.n * base)

    def centred(self, x: np.ndarray) -> np.ndarray:
        return self.deviations(x) / self.n


class Whitening(NamedTuple):
    """``projection`` maps centred vectors to components of variance 1."""

    centre: Centre
    projection: np.ndarray
    explained: np.ndarray
    identity_error: float


def solve(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """Q with Q @ factor = rows for an upper triangular factor, column by column."""
    out = np.empty_like(rows)
    for j in range(len(factor)):
        out[:, j] = (rows[:, j] - out[:, :j] @ factor[:j, j]) / factor[j, j]
    return out


def _vectors(batch: pa.RecordBatch, width: int) -> np.ndarray:
    return batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _totals(table: DataFrame, width: int, kind: str, of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over all batches of vectors of the array that ``of`` makes of one; its size is that of one result."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = of(_vectors(batch, width))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "value"])

    cells = table.select("vector").mapInArrow(run, f"cell long, value {kind}")
    sums = cells.groupBy("cell").agg(F.sum("value").alias("value")).orderBy("cell").toPandas()
    return sums["value"].to_numpy()


def triangular_factor(table: DataFrame, centre: Centre) -> np.ndarray:
    """R of the QR factorization of the centred vectors."""
    width = len(centre.sums)
    factors, product = [], np.eye(width)

    def gram(x: np.ndarray) -> np.ndarray:
        rows = centre.centred(x)
        for factor in factors:
            rows = solve(rows, factor)
        return rows.T @ rows

    for _ in range(MAX_PASSES):
        total = _totals(table, width, "double", gram).reshape(width, width)
        size = np.linalg.eigvalsh(total)
        # directions in which no vector differs stay empty in every pass
        done = bool(factors) and ((np.abs(size - 1) < ORTHONORMAL) | (np.abs(size) < ORTHONORMAL)).all()
        shift = 0.0 if factors else 11 * width * (width + 1) * EPS * np.trace(total)
        while True:
            try:
                factor = np.linalg.cholesky(total + shift * np.eye(width)).T
                break
            except np.linalg.LinAlgError:
                shift = max(10 * shift, width * EPS * np.trace(total))
        factors.append(factor)
        product = factor @ product
        if done:
            break
    return product


def fit(vectors: DataFrame, width: int, components: int) -> Whitening | None:
    """Whitening learned from each distinct row of ``vectors`` once; None if they do not differ."""
    path = scratch_path(vectors.sparkSession, "whitening-vectors")
    vectors.select("vector").distinct().write.parquet(path)
    table = vectors.sparkSession.read.parquet(path)
    sums = _totals(table, width, "long", lambda x: np.append(x.sum(0), len(x)))
    if len(sums) == 0:
        return None
    centre = Centre(int(sums[-1]), sums[:-1])
    if centre.n < 2:
        return None
    _, size, directions = np.linalg.svd(triangular_factor(table, centre))
    rank = int((size > size[0] * LEAST_SHARE).sum())
    kept = min(components, rank)
    projection = directions[:kept].T * (np.sqrt(centre.n) / size[:kept])
    explained = size[:kept] ** 2 / (size**2).sum()

    def products(x: np.ndarray) -> np.ndarray:
        rows = np.column_stack([centre.centred(x) @ projection, np.ones(len(x))])
        return rows.T @ rows

    total = _totals(table, width, "double", products).reshape(kept + 1, kept + 1) / centre.n
    covariance = total[:-1, :-1] - np.outer(total[-1, :-1], total[-1, :-1])
    return Whitening(centre, projection, explained, float(np.abs(covariance - np.eye(kept)).max()))


def squared_lengths(rows: np.ndarray) -> list[int | None]:
    """Exact sum of the squares of each row of integers; None where it exceeds 64 bits."""
    most = int(np.abs(rows).max(initial=0))
    if most * most * rows.shape[1] < 1 << 63:
        return (rows * rows).sum(1).tolist()
    exact = [sum(v * v for v in row) for row in rows.tolist()]
    return [v if v < 1 << 63 else None for v in exact]


def whiten(rows: DataFrame, components: int = 16, id_col: str = "vec_id") -> DataFrame:
    """Rows of (id, component, n, deviation, whitened, explained, identity_error).

    ``rows`` has an id and an array of whole numbers, ``vector``.  The model is
    learned from each distinct vector once.  Every row gets one result for each
    component, numbered from 1 by falling variance; there are fewer than
    ``components`` if the vectors lie in a smaller space, and none if all are
    equal.  ``whitened`` has mean 0 and variance 1 over the distinct vectors,
    ``explained`` is the component's share of the total variance, and
    ``identity_error`` the largest error of the covariance of all components.
    ``deviation`` is the squared distance from the mean times n squared, null
    beyond 64 bits.

    Vectors that are null, hold a null, are empty or have another length than
    most take no part.  Null ids and repeated rows are kept.
    """
    spark = rows.sparkSession
    vector = F.col("vector").cast("array<long>")
    rows = rows.select(F.col(id_col).alias("id"), vector.alias("vector")).filter("size(vector) > 0 and forall(vector, x -> x is not null)")
    kind = dict(rows.dtypes)["id"]
    schema = f"id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    lengths = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    model = None
    if lengths is not None:
        width = lengths["width"]
        rows = rows.filter(F.size("vector") == width)
        model = fit(rows, width, components)
    if model is None:
        return spark.createDataFrame([], schema).withColumnRenamed("id", id_col)
    centre, projection, explained, error = model
    kept = len(explained)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            m = batch.num_rows
            x = _vectors(batch, width) if m else np.zeros((0, width), "i8")
            each = np.repeat(np.arange(m), kept)
            columns = [
                batch.column("id").take(pa.array(each)),
                pa.array(np.tile(np.arange(1, kept + 1, dtype="i4"), m)),
                pa.array(np.full(m * kept, centre.n)),
                pa.array(squared_lengths(centre.deviations(x)), pa.int64()).take(pa.array(each)),
                pa.array((centre.centred(x) @ projection).ravel()),
                pa.array(np.tile(explained, m)),
                pa.array(np.full(m * kept, error)),
            ]
            names = ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
            yield pa.RecordBatch.from_arrays(columns, names)

    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)
