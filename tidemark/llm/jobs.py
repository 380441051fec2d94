"""Jobs that apply the corpus operators to whole tables.

Each takes ``(spark, data_dir)``, the folder that holds the tables as
``<name>.parquet``, and returns a DataFrame with one row per document, page,
piece or result.  Tokenizer files lie in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (
    bpe,
    chat_format,
    html_text,
    jaccard_join,
    language_id,
    packing,
    periodic_runs,
    quality_model,
    quality_rules,
    secret_scan,
    token_counts,
    topk_search,
    whitening,
)
from tidemark.llm.common import held_out, prepare, read, tokenizer_file
from tidemark.session import checkpoint_dir, scratch_path

#: Least quality score of a document that is worth training on.
QUALITY = 0.3
#: Longest document, in tokens, that fits the model's window.
TOKEN_LIMIT = 2048


def filter_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text counts of each document and whether the adaptive rules keep it."""
    return quality_rules.apply_rules(read(spark, data_dir, "documents"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of each document's token ids, and digest of the decoded text."""
    done = bpe.encode_decode(F.col("text").cast("string"), tokenizer_file("word_bpe_49k.json"))
    coded = read(spark, data_dir, "documents").select("doc_id", done.alias("c"))
    return coded.select(
        "doc_id",
        (F.octet_length("c.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("c.ids", 256).alias("ids_sha256"),
        F.sha2("c.decoded", 256).alias("decoded_sha256"),
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of each document, learned from those not held out."""
    docs = read(spark, data_dir, "documents")
    model = language_id.learn(docs.filter(~held_out(F.col("doc_id"))))
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), model.predict(F.col("text")).alias("p"))
    return found.select("doc_id", "held_out", "p.lang_pred", "p.score")


def count_document_tokens(spark: SparkSession, data_dir: str, cache: str | None = None) -> DataFrame:
    """Bytes and tokens of each document.

    Counts are kept in the folder ``cache`` for later sessions, by default
    below the one that spark.checkpoint.dir names.
    """
    docs = read(spark, data_dir, "documents")
    shared = spark.sparkContext.getConf().get("spark.checkpoint.dir") or checkpoint_dir(spark)
    cache = cache or f"{shared.rstrip('/')}/token-counts"
    counts = token_counts.count_tokens(docs, tokenizer_file("word_bpe_49k.json"), cache, drops_white_space=True)
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of each document, learned from labelled ones not held out."""
    docs = read(spark, data_dir, "documents")
    path = scratch_path(spark, "quality-features")
    docs.select("doc_id", quality_model.features(F.col("text")).alias("features")).write.parquet(path)
    rows = spark.read.parquet(path)
    labels = read(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    model = quality_model.learn(rows, labels.filter(~held_out(F.col("doc_id"))))
    scored = rows.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), model.scores(F.col("features")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= QUALITY).cast("int"))


def search_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 nearest vectors of every fiftieth one by inner product."""
    vectors = read(spark, data_dir, "embeddings").select("vec_id", topk_search.quantise(F.col("embedding")).alias("vector"))
    return topk_search.top_k(vectors, vectors.filter(F.col("vec_id") % 50 == 0), k=5)


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of each web page."""
    pages = read(spark, data_dir, "pages").select("page_id", "url", html_text.extract(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near-duplicates of each document."""
    return jaccard_join.near_duplicates(read(spark, data_dir, "documents"))


def format_chats(turns: DataFrame) -> DataFrame:
    """Checksums of formatted conversations, read back from the formatted text."""
    prepare(turns.sparkSession)
    chats = chat_format.format_conversations(turns)
    parsed, loss = chat_format.parse_turns(F.col("formatted")), chat_format.loss_text(F.col("segments"))
    chats = chats.select("conv_id", parsed.alias("turns"), loss.alias("loss"), F.length("formatted").alias("chars"))
    return chats.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(chat_format.turns_text(F.col("turns")), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.col("chars").cast("long").alias("formatted_chars"),
    )


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training sequences of 1024 tokens made of all documents."""
    return packing.pack(read(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in each document: how many each pattern finds, and where all findings lie."""
    base = secret_scan.pattern_spans(F.col("text").cast("string"))
    found = read(spark, data_dir, "documents").select("doc_id", "text", base.alias("base"))
    more = secret_scan.random_spans(F.col("text").cast("string"), F.col("base"))
    found = found.select("doc_id", "base", F.sort_array(F.concat("base", more)).alias("all"))
    number = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *(number(p.kind) for p in secret_scan.PATTERNS),
        F.sha2(secret_scan.spans_text(F.col("base")), 256).alias("base_sha256"),
        secret_scan.spans_text(F.col("all")).alias("spans"),
    )


def find_periodic_runs(docs: DataFrame) -> DataFrame:
    """Runs of repeated words in each document, and checksums of all runs and of the text without the repeats."""
    prepare(docs.sparkSession)
    found = docs.select("doc_id", periodic_runs.periodic_runs(F.col("text").cast("string")).alias("r")).select("doc_id", "r.*")
    line = lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "strongest.*",
        F.expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 16 strongest whitened components of each embedding in steps of 1/64."""
    steps = F.transform(topk_search.quantise(F.col("embedding"), 64), lambda x: F.try_add(x, F.lit(1_000_000)))
    return whitening.whiten(read(spark, data_dir, "embeddings").select("vec_id", steps.alias("vector")))


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose text is in a language of the corpus; all with letters if none has a language to learn from.

    Null texts and those without a letter go.  Null ids and repeated rows are
    judged by their texts like all others.
    """
    prepare(spark)
    model = language_id.learn(docs.filter(~held_out(F.col("doc_id"))), find_least=True)
    return docs.filter(model.knows(F.col("text")))


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose quality score is high enough.

    Null texts are scored as empty ones.  Without labels to learn from, all stay.
    """
    prepare(spark)
    labels = read(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    labels = quality_model.sample_labels(labels.filter(~held_out(F.col("doc_id"))))
    sample = docs.select("doc_id", "text").join(F.broadcast(labels.select("doc_id")), "doc_id", "left_semi")
    features = quality_model.features(F.col("text"))
    model = quality_model.learn(sample.select("doc_id", features.alias("features")), labels)
    return docs.filter(model.scores(features) >= QUALITY)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest doc_id.

    Null ids come last.  Null texts and those without words all stay.
    """
    prepare(spark)
    return jaccard_join.one_of_each(docs)


def pack_remaining(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences made of the documents that are left; null texts count as empty."""
    prepare(spark)
    return packing.pack(docs, tokenizer_file("byte_bpe_50k.json"))
