"""From raw documents to packed training sequences.

Documents in no known language and those of low quality are dropped, one of
each group of near-duplicates stays, and the rest is packed into sequences.
Each stage is written as Parquet and read again by the next, so that a lost
executor never costs more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm import jobs
from tidemark.llm.common import read
from tidemark.session import scratch_path

STAGES = [
    ("language", jobs.keep_known_languages),
    ("quality", jobs.keep_good_quality),
    ("near_duplicates", jobs.keep_one_of_each),
    ("packing", jobs.pack_remaining),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training sequences made of the documents in ``data_dir``, one row per piece."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
