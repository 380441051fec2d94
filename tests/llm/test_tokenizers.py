"""Encoding, token counts and packing against the tokenizers library."""

import zlib

import numpy as np
import pytest
import tokenizers
from pyspark.sql import functions as F

from tidemark.llm import bpe, common, packing, token_counts

# made up for the test: odd white space, special strings, marks, capitals and long words
TEXTS = [
    None, "", " ", "\n\n", "a", " a", "a ", "a  b", "a   b", "a\n b", "a\n  b", "a \nb", "a\n \nb", "a \t b", "tab\tx\r\ny",
    "Hello, the World's end -- it's 123 o'clock", "<|endoftext|>", "x<|endoftext|> y", " <|startoftext|>a\n <|endoftext|>  b",
    "<|ENDOFTEXT|> <| endoftext |>", "ΑΣ ΟΔΟΣ Σ", "İstanbul ǅ ŉ", "é e ́a", "中文字 かな 한국어 \U0001f600\U0001f469‍\U0001f4bb",
    "a b c\u0085d​e", "a \x1cb\x1f c", "x" * 3000, "th" * 700 + " the", "!?" * 300, "١٢٣ ½ ²", "don't we'll I'm 'sup 'S",
    "a   b", "a  b", "the quick brown fox " * 50,
]


def library(name):
    return tokenizers.Tokenizer.from_file(common.tokenizer_file(name))


def test_word_encoder_equals_library():
    model, own = library("word_bpe_49k.json"), bpe.WordBpe(common.tokenizer_file("word_bpe_49k.json"))
    for text in TEXTS:
        ids = model.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(own.encode(text), "<u4").tolist() == ids, repr(text)
        assert own.decode(own.encode(text)) == model.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("word", ["a", "th", "aaaaaaa", "international", "überraschung", "x" * 200])
def test_both_merge_ways_agree(word):
    own = bpe.WordBpe(common.tokenizer_file("word_bpe_49k.json"))
    parts = [own.symbols[b] for b in word.encode()]
    parts[-1] += own.suffix
    assert own._merge(list(parts)) == own._merge_long(list(parts))


def test_byte_encoder_equals_library():
    model, own = library("byte_bpe_50k.json"), packing.ByteBpe(common.tokenizer_file("byte_bpe_50k.json"))
    for text in TEXTS:
        ids = model.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(own.encode(text), "<u4").tolist() == ids, repr(text)


def frame(spark, texts):
    common.prepare(spark)
    return spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")


def test_encode_decode_in_spark(spark):
    model = library("word_bpe_49k.json")
    done = bpe.encode_decode(F.col("text"), common.tokenizer_file("word_bpe_49k.json"))
    for row in frame(spark, TEXTS).select("text", done.alias("c")).select("text", "c.*").collect():
        ids = model.encode(row["text"] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids


@pytest.mark.parametrize("name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False), ("piece_bpe_32k.model", False)])
def test_token_counts_come_from_the_cache_the_second_time(spark, scratch, name, by_word, monkeypatch):
    path = common.tokenizer_file(name)
    docs = frame(spark, TEXTS + TEXTS[5:9]).unionByName(spark.createDataFrame([(None, "odd id"), (3, "other text")], "doc_id long, text string"))
    docs = docs.withColumn("n_tokens", F.lit(-1)).withColumn("digest", F.lit("clash"))
    rows = docs.select("doc_id", "text").collect()
    count = token_counts._counter(path, False)
    want = sorted((str(r["doc_id"]), len((r["text"] or "").encode()), count(r["text"] or "")) for r in rows)
    for _ in range(2):
        got = token_counts.count_tokens(docs, path, scratch, drops_white_space=by_word).collect()
        assert sorted((str(r["doc_id"]), r["n_bytes"], r["n_tokens"]) for r in got) == want
    stored = spark.read.option("recursiveFileLookup", "true").parquet(scratch)
    assert stored.count() == stored.select("digest").distinct().count()


def test_token_counts_of_no_documents(spark, scratch):
    got = token_counts.count_tokens(frame(spark, []), common.tokenizer_file("word_bpe_49k.json"), scratch)
    assert got.count() == 0


def test_first_fit_takes_the_first_bin_with_room():
    rng = np.random.default_rng(1)
    for n in (1, 2, 3, 50, 400):
        lengths = rng.integers(1, 101, n)
        bins, offsets = packing.first_fit_decreasing(lengths, 100)
        used: list[int] = []
        for i in np.argsort(-lengths, kind="stable"):
            b = next((b for b, u in enumerate(used) if u + lengths[i] <= 100), len(used))
            used += [0] * (b == len(used))
            assert (bins[i], offsets[i]) == (b, used[b])
            used[b] += lengths[i]


def test_packing_keeps_every_token_once(spark):
    docs = frame(spark, TEXTS + ["word and more words " * k for k in (1, 40, 300, 900, 1500)] + ["same"] * 5)
    docs = docs.unionByName(spark.createDataFrame([(None, "odd id"), (1, "repeated id")], "doc_id long, text string"))
    docs = docs.withColumn("offset", F.lit("clash")).withColumn("length", F.lit(0))
    pieces = packing.pack(docs, common.tokenizer_file("byte_bpe_50k.json"), capacity=1024).toPandas()
    model = library("byte_bpe_50k.json")
    want = []
    for row in docs.select("doc_id", "text").collect():
        ids = np.array(model.encode(row["text"] or "", add_special_tokens=False).ids + [0], "<u4")
        want += [(str(row["doc_id"]), s, k, zlib.crc32(ids[s:s + k].tobytes()), len(ids)) for s, k in packing.cut(len(ids), 1024)]
        assert sum(k for _, k in packing.cut(len(ids), 1024)) == len(ids)
    ids = ["None" if i != i else str(int(i)) for i in pieces["doc_id"]]
    got = zip(ids, *(pieces[c].tolist() for c in ("start", "length", "ids_crc32", "doc_tokens")))
    assert sorted(got) == sorted(want)
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        ends = sequence["length"].cumsum()
        assert sequence["offset"].tolist() == [0, *ends.tolist()[:-1]] and ends.max() <= 1024
    assert pieces["length"].sum() > 0.9 * 1024 * (pieces["sequence_id"].nunique() - 1)


def test_packing_of_no_documents(spark):
    assert packing.pack(frame(spark, []), common.tokenizer_file("byte_bpe_50k.json")).count() == 0


def test_new_texts_beside_many_counted_ones(spark, scratch):
    """A full cache, some new texts: every row gets one count, and no digest is stored twice."""
    common.prepare(spark)
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.concat(F.lit("text number "), F.col("id").cast("string")).alias("text"))
    path = common.tokenizer_file("word_bpe_49k.json")
    for some in (docs.filter("doc_id < 3000"), docs, docs.unionByName(docs.limit(5))):
        counts = token_counts.count_tokens(some, path, scratch, drops_white_space=True)
        assert counts.count() == some.count()
    cached = spark.read.parquet(f"{scratch}/*")
    assert cached.count() == cached.select("digest").distinct().count() == 6000
