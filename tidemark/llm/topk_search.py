"""Exact top-k search by inner product, as a join over Voronoi cells.

Vectors are grouped by their nearest pivot.  A cell is summarised by its
radius and its longest vector, which bound the score that any of its vectors
can reach for a query.  The scores of the pivots, which are vectors of the
table too, give each query a score that its k-th result has at least.  A query
goes to the cells whose bound reaches it and is solved there against packed
blocks of vectors; the best k of all cells are its result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import scratch_path

MAX_PIVOTS = 1024
#: Vectors in a packed block of data and of queries.
BLOCK, QUERY_BLOCK = 4096, 1024

BLOCKS = "cell long, ids binary, vectors binary"


def quantise(vector: Column, scale: int = 256) -> Column:
    """floor(scale * x) of each component; null if any component is null or not finite."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.when(F.forall(vector, finite), F.transform(vector, lambda x: F.floor(scale * x.cast("double"))))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """One row per vector; shorter ones are filled up with zeros."""
    if all(len(v) == width for v in vectors):
        return np.array(vectors.tolist(), "f8").reshape(len(vectors), width)
    out = np.zeros((len(vectors), width))
    for row, v in zip(out, vectors):
        row[:len(v)] = v
    return out


def _best(scores: np.ndarray, ids: np.ndarray, query_ids: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each query with the places of its k highest scores of different other ids, ties to the smaller id."""
    # so many places hold k different ids besides the query's own
    keep = min(len(ids), k + 1 + len(ids) - len(np.unique(ids)))
    least = np.partition(scores, -keep, axis=1)[:, -keep]
    for query, row, low in zip(query_ids.tolist(), scores, least):
        places = np.flatnonzero(row >= low)
        places = places[ids[places] != query]
        places = places[np.lexsort((ids[places], -row[places]))]
        yield query, places[np.sort(np.unique(ids[places], return_index=True)[1])[:k]]


def _sample(data: DataFrame, rows: int, wanted: int) -> pd.DataFrame:
    """The ``wanted`` rows whose ids have the lowest hashes.

    Each partition would send so many to the driver; a limit for the hash that
    about four times as many rows of the whole table meet leaves few of them.
    """
    order = F.xxhash64("id")
    lowest = lambda some: some.orderBy(order, "id").limit(wanted).toPandas()
    limit = -(1 << 63) + (4 * wanted << 64) // max(rows, 1)
    found = lowest(data.where(order < limit)) if limit < 1 << 63 else None
    return lowest(data) if found is None or len(found) < wanted else found


def top_k(data: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """Rows of (query_id, rank, vec_id, score) for the ``k`` best vectors of each query.

    Both tables have vec_id and an integer array ``vector``.  Vectors with the
    query's own id are no candidates.  Ties go to the smaller vec_id.  Rows with
    a null take no part, an id is found once even if rows repeat it, and
    missing last components count as zero.  Scores are exact below 2**53.
    """
    spark = data.sparkSession
    data, queries = (d.select(F.col("vec_id").cast("long").alias("id"), "vector").dropna() for d in (data, queries))
    size = data.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("width")).first()
    width = max(size["width"] or 0, 1)
    pivots = min(MAX_PIVOTS, max(8 * k, -(-size["n"] // BLOCK)))
    chosen = _sample(data, size["n"], pivots)
    pivot_ids, points = chosen["id"].to_numpy("i8"), _matrix(chosen["vector"], width)

    def assign(batches):
        for b in batches:
            x = _matrix(b["vector"], width)
            apart = (points**2).sum(1) - 2 * x @ points.T
            cell = apart.argmin(1)
            gap = np.linalg.norm(x - points[cell], axis=1)
            rows = [v.astype("<i8").tobytes() for v in x]
            yield pd.DataFrame({"cell": cell, "id": b["id"], "gap": gap, "norm": np.linalg.norm(x, axis=1), "row": rows})

    path = scratch_path(spark, "vector-cells")
    data.mapInPandas(assign, "cell long, id long, gap double, norm double, row binary").write.parquet(path)
    cells = spark.read.parquet(path)
    # at most one row per pivot
    summary = cells.groupBy("cell").agg(F.max("gap").alias("gap"), F.max("norm").alias("norm"), F.count("*").alias("n")).toPandas()
    numbers, radius, longest = (summary[c].to_numpy() for c in ("cell", "gap", "norm"))
    parts = {int(c): -(-int(n) // BLOCK) for c, n in zip(summary["cell"], summary["n"])}

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        block = (rows["cell"].iloc[0], rows["id"].to_numpy("<i8").tobytes(), b"".join(rows["row"]))
        return pd.DataFrame([block], columns=["cell", "ids", "vectors"])

    n_parts = F.create_map(*(F.lit(x) for item in parts.items() for x in item)) if parts else F.create_map(F.lit(0), F.lit(1))
    part = F.pmod(F.xxhash64("id"), n_parts[F.col("cell").cast("int")])
    blocks = cells.groupBy("cell", part.alias("part")).applyInPandas(pack, BLOCKS)

    def send(batches):
        """Packs queries for each cell that may hold one of their results."""
        for b in batches:
            for start in range(0, len(b), QUERY_BLOCK):
                some = b.iloc[start:start + QUERY_BLOCK]
                q, ids = _matrix(some["vector"], width), some["id"].to_numpy("i8")
                scores = q @ points.T
                others = np.where(pivot_ids[None] == ids[:, None], -np.inf, scores)
                known = np.full(len(q), -np.inf)
                if others.shape[1] >= k and len(set(pivot_ids.tolist())) == len(pivot_ids):
                    known = np.partition(others, -k, axis=1)[:, -k]
                length = np.linalg.norm(q, axis=1)[:, None]
                bound = np.minimum(scores[:, numbers] + length * radius, length * longest)
                goes = bound * (1 + 1e-9) + 1e-6 >= known[:, None]
                out = [(c, ids[g].astype("<i8").tobytes(), q[g].astype("<i8").tobytes()) for c, g in zip(numbers, goes.T) if g.any()]
                yield pd.DataFrame(out, columns=["cell", "ids", "vectors"])

    def solve(batches):
        for b in batches:
            found = []
            for ids, vectors, query_ids, query_vectors in zip(b["ids"], b["vectors"], b["query_ids"], b["query_vectors"]):
                ids, query_ids = np.frombuffer(ids, "<i8"), np.frombuffer(query_ids, "<i8")
                x, q = (np.frombuffer(v, "<i8").reshape(-1, width).astype("f8") for v in (vectors, query_vectors))
                scores = q @ x.T
                for row, (query, best) in zip(scores, _best(scores, ids, query_ids, k)):
                    found += [(query, i, int(s)) for i, s in zip(ids[best].tolist(), row[best])]
            yield pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    sent = queries.repartition(max(1, -(-queries.count() // QUERY_BLOCK))).mapInPandas(send, BLOCKS)
    pairs = blocks.join(sent.toDF("cell", "query_ids", "query_vectors"), "cell")
    found = pairs.mapInPandas(solve, "query_id long, vec_id long, score long").groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
