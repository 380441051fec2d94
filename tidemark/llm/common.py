"""What the corpus operators share: reading tables, held-out rows, piece caches."""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import prepare_session, scratch_path
from tidemark.sources.tables import table_path

#: Most bytes and rows per Arrow batch: documents can be long, and a task holds a batch in memory several times.
BATCH_BYTES, BATCH_ROWS = str(4 << 20), "1024"


def prepare(spark: SparkSession) -> None:
    """Session settings for text columns: small Arrow batches."""
    prepare_session(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of ``data_dir`` with the columns and types it is stored with."""
    prepare(spark)
    return spark.read.parquet(table_path(data_dir, name))


def stored(table: DataFrame, name: str) -> DataFrame:
    """The table written to the shared folder and read back: its plan ends here, and lost executors cost no more."""
    path = scratch_path(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


#: Most bits of the table of wanted keys, 32 MB.
MARKS = 1 << 28


class Among:
    """Tells which hashes are, almost surely, among the ``keys``, a table of one column of hashes.

    A table of bits, 16 for each key and at most ``MARKS``, holds them.  Spark
    sets the bits.  No key is missed; others pass now and then, and more of them
    where too many keys fill the table.  It spares moving texts.
    """

    def __init__(self, keys: DataFrame):
        self.size = min(MARKS, 1 << max(15, (16 * keys.count()).bit_length()))
        mark = self.place(F.col(keys.columns[0]))
        blocks = keys.groupBy(F.bitmap_bucket_number(mark).alias("block")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(mark)).alias("bits"))
        table = np.zeros((self.size >> 15, 4096), "u1")
        for block, part in blocks.toPandas().itertuples(index=False):
            table[block - 1] = np.frombuffer(part, "u1")
        self.bits = keys.sparkSession.sparkContext.broadcast(table.ravel())

    def place(self, key: Column) -> Column:
        """Place of a hash in the table, from 1."""
        return F.pmod(key, F.lit(self.size)) + 1

    def test(self) -> Callable[[pd.Series], np.ndarray]:
        """Function for workers from places to whether their bits are set."""
        bits = self.bits
        return lambda places: (bits.value[(places - 1) >> 3] >> ((places - 1) & 7) & 1).astype(bool)


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents that no model may learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=1)
def resident(kind: type, *args):
    """``kind(*args)``, made once per worker process.

    Workers outlive a job; the tables of one operator make room for those of the next.
    """
    return kind(*args)


class PieceCache(dict):
    """Results for pieces of text, computed on first use and kept by the worker.

    Holds at most ``limit`` pieces and starts anew when full; pieces longer
    than 64 characters are computed each time.
    """

    def __init__(self, compute: Callable, limit: int = 400_000):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, piece: str):
        value = self.compute(piece)
        if len(piece) <= 64:
            if len(self) >= self.limit:
                self.clear()
            self[piece] = value
        return value
