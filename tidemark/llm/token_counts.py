"""Token counts of documents from a stored cache keyed by content digests.

A count depends only on the text and the tokenizer, so it is kept under the
digest of both.  A run joins its documents to the stored counts, encodes one
document for each digest that has none, appends those counts and joins again.
Only ids and digests are joined.  Texts never move: a table of bits tells where
they lie which of them are to be encoded.

One job at a time may append to a cache folder; readers need no care.  After
an interrupted append the missing digests are counted by the next run.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import Among, PieceCache, stored

CACHE_SCHEMA = "digest binary, n_tokens long"


@lru_cache(maxsize=2)
def _counter(path: str, by_word: bool):
    """Function from text to its number of tokens, by the library of the file's format."""
    if path.endswith(".model"):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda text: len(model.encode(text))
    import tokenizers

    model = tokenizers.Tokenizer.from_file(path)
    model.no_truncation()
    model.no_padding()
    count = lambda text: len(model.encode(text, add_special_tokens=False).ids)
    if not by_word:
        return count
    pieces = PieceCache(count)
    return lambda text: sum(map(pieces.__getitem__, text.split(" ")))


def _stored(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(CACHE_SCHEMA).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], CACHE_SCHEMA)


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    cache_dir: str,
    drops_white_space: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Rows of (id, n_bytes, n_tokens), one for each row of ``docs``.

    ``drops_white_space``: the tokenizer treats any run of white space as one
    word boundary.  Texts that differ only in such runs then share a count,
    and texts are encoded word by word.  Null texts count as empty; null ids
    and repeated rows are kept.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, "rb") as f:
        version = hashlib.sha256(f.read()).hexdigest()
    path = f"{cache_dir.rstrip('/')}/tokenizer-{version[:32]}-{'words' if drops_white_space else 'text'}"
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    content = F.regexp_replace(text, "[ \\t\\n\\r\\f]+", " ") if drops_white_space else text
    digest = F.unhex(F.sha2(content, 256))
    rows = docs.select(F.col(id_col).alias("id"), F.octet_length(text).cast("long").alias("n_bytes"), digest.alias("digest"))

    first = rows.groupBy("digest").agg(F.min("id").alias("first_id"))
    missing = first.join(_stored(spark, path), "digest", "left_anti").withColumnRenamed("digest", "missing")

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        number = _counter(tokenizer_path, drops_white_space)
        return pd.Series([number(t) for t in texts], dtype="int64")

    missing = stored(missing.select(F.xxhash64("first_id", "missing").alias("key")), "missing-counts")
    if missing.limit(1).count():
        wanted = Among(missing)
        test = F.pandas_udf(lambda places, check=wanted.test(): pd.Series(check(places.to_numpy())), "boolean")
        some = docs.filter(test(wanted.place(F.xxhash64(F.col(id_col), digest))))
        new = some.select(digest.alias("digest"), count(content).alias("n_tokens"))
        # rows may repeat, and a few texts that have a count are encoded without need
        new = new.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
        new.join(_stored(spark, path), "digest", "left_anti").write.mode("append").parquet(path)
    # jobs that ran at the same time may have stored a count twice
    counts = _stored(spark, path).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    return rows.join(counts, "digest").select(F.col("id").alias(id_col), "n_bytes", "n_tokens")
