"""Rules, language identification and the quality model."""

import os

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.conftest import data_root
from tidemark.llm import common, jobs, language_id, quality_model, quality_rules


@given(st.text(alphabet="ab #|\n\t\x85", max_size=60))
def test_text_counts_equal_a_plain_count(text):
    import re

    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    again = sum(x in lines[:i] for i, x in enumerate(lines))
    want = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), again, len(repeated))
    assert quality_rules.text_counts(text) == want


def rule_rows(spark, n=240):
    common.prepare(spark)
    words = [" ".join(f"word{i * j % 997}" for j in range(1, 80)) for i in range(1, n + 1)]
    rows = [(i, t, "en", "a") for i, t in enumerate(words)]
    rows += [(1000, " ".join(f"{w}#$%" for w in words[3].split()), "en", "a"), (1001, None, None, None), (1002, "few words", "en", "b")]
    rows += [(1003, "same words here " * 40, "en", "a"), (1004, words[5], None, "x"), (1004, words[5], None, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumn("n", F.lit("clash"))


def test_rules_drop_outliers_only(spark):
    kept = {r["doc_id"]: (r["base_failed"], r["kept"]) for r in quality_rules.apply_rules(rule_rows(spark)).collect()}
    assert all(kept[i] == (False, True) for i in range(240))
    assert kept[1000] == (False, False) and kept[1004] == (False, True)
    assert all(kept[i] == (True, False) for i in (1001, 1002, 1003))
    assert quality_rules.apply_rules(rule_rows(spark).limit(0)).count() == 0


def test_rules_drop_outliers_in_rare_languages(spark):
    rows = rule_rows(spark)
    bad = rows.filter("doc_id = 1000").withColumn("doc_id", F.lit(2000).cast("long")).withColumn("lang", F.lit("fi"))
    good = rows.filter("doc_id = 7").withColumn("doc_id", F.lit(2001).cast("long")).withColumn("lang", F.lit("pl"))
    kept = {r["doc_id"]: r["kept"] for r in quality_rules.apply_rules(rows.unionByName(bad).unionByName(good)).collect()}
    assert not kept[2000] and kept[2001]


def test_rules_on_labelled_documents(spark):
    folder = os.path.join(data_root(), "sf0.1")
    rows = jobs.filter_by_rules(spark, folder).join(common.read(spark, folder, "labels"), "doc_id").filter("not base_failed")
    share = {r["quality"]: r["kept"] for r in rows.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert share[1] > 0.99 and share[0] < 0.1


def test_rules_follow_their_group(spark):
    """Symbols that are usual in one source are unusual in another; copies do not narrow a range to nothing."""
    common.prepare(spark)
    text = lambda i, marks: " ".join(f"word{i * j % 997}" + "#" * (j <= marks) for j in range(1, 60 + i % 90))
    rows = [(i, text(i, 20 + i % 20), "en", "code") for i in range(1, 301)] + [(1000 + i, text(i, i % 2), "en", "news") for i in range(1, 301)]
    rows += [(2000, text(7, 30), "en", "code"), (2001, text(7, 30), "en", "news")]
    rows += [(3000 + i, text(9, 0), "en", "copies") for i in range(300)] + [(4000, text(11, 1), "en", "copies")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    dropped = {r["doc_id"] for r in quality_rules.apply_rules(docs).filter("not kept").collect()}
    assert dropped == {2001}


def test_languages_of_held_out_documents(spark):
    folder = os.path.join(data_root(), "sf0.01")
    found = jobs.identify_languages(spark, folder).join(common.read(spark, folder, "documents").select("doc_id", "lang"), "doc_id")
    right = found.filter("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def test_language_of_odd_texts(spark):
    common.prepare(spark)
    rows = [("en", "the thing is that"), ("de", "der die das und"), (None, "unused"), ("xx", None)]
    model = language_id.learn(spark.createDataFrame(rows, "lang string, text string"))
    assert model.languages == ["de", "en"]
    texts = spark.createDataFrame([(None,), ("",), ("123 !?",), ("that thing",), ("日本語",), ("x" * 100_000,), ("😀 🎉🎉",), ("𐐀𐐁 😀",)], "text string")
    got = texts.select(model.predict(F.col("text")).alias("p")).select("p.*").collect()
    assert [r["lang_pred"] for r in got[:4]] == ["und", "und", "und", "en"]
    assert got[6]["lang_pred"] == "und" and got[7]["lang_pred"] != "und"
    assert all(0 <= r["score"] <= 1 for r in got)
    nothing = language_id.learn(texts.limit(0).withColumn("lang", F.lit("en")))
    assert texts.select(nothing.predict(F.col("text"))["lang_pred"]).first()[0] == "und"


def test_languages_of_one_script(spark):
    common.prepare(spark)
    russian = ["в начале было слово и мы пришли домой вечером", "что это было и почему они не пришли", "она читала книгу когда он вернулся"]
    ukrainian = ["на початку було слово і ми прийшли додому ввечері", "що це було і чому вони не прийшли", "вона читала книгу коли він повернувся"]
    rows = [("ru", t) for t in russian] + [("uk", t) for t in ukrainian]
    model = language_id.learn(spark.createDataFrame(rows, "lang string, text string"))
    new = spark.createDataFrame([("почему он не читал это вечером",), ("чому він не читав це ввечері",)], "text string")
    assert [r[0] for r in new.select(model.predict(F.col("text"))["lang_pred"]).collect()] == ["ru", "uk"]


def test_documents_in_unknown_languages_are_dropped(spark):
    folder = os.path.join(data_root(), "sf0.01")
    docs = common.read(spark, folder, "documents").select("doc_id", "text", "lang")
    russian = "В начале было слово, и мы пришли домой вечером и читали книги. " * 5
    odd = spark.createDataFrame([(-1, russian, None), (-2, "123 !?", None), (-3, None, "en")], docs.schema)
    kept = jobs.keep_known_languages(spark, docs.unionByName(odd), folder)
    assert kept.filter("doc_id < 0").count() == 0
    assert kept.count() >= 0.995 * docs.count()
    unlabelled = odd.withColumn("lang", F.lit(None).cast("string"))
    assert [r["doc_id"] for r in jobs.keep_known_languages(spark, unlabelled, folder).collect()] == [-1]


def test_additive_model_learns_an_interaction():
    rng = np.random.default_rng(5)
    x = rng.random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype("f8")
    model = quality_model.AdditiveModel().fit(x[:3000], y[:3000])
    assert ((model.score(x[3000:]) >= 0.5) == y[3000:]).mean() > 0.9
    assert (0, 1) in model.pairs


def test_quality_of_held_out_documents(spark):
    folder = os.path.join(data_root(), "sf0.01")
    found = jobs.score_quality(spark, folder).join(common.read(spark, folder, "labels"), "doc_id").filter("held_out")
    assert found.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.95


def test_quality_without_labels(spark):
    common.prepare(spark)
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "a text")], "doc_id long, text string")
    rows = docs.select("doc_id", quality_model.features(F.col("text")).alias("features"))
    model = quality_model.learn(rows, spark.createDataFrame([(1, None)], "doc_id long, label int"))
    assert [r[0] for r in rows.select(model.scores(F.col("features"))).collect()] == [0.5] * 3
