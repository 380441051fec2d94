"""The similarity join against comparing all pairs."""

import random

from pyspark.sql import functions as F

from tidemark.llm import common, jaccard_join, jobs
from tidemark.llm.components import connected_components


def all_pairs(rows):
    """Smallest id reachable by links, by comparing each pair."""
    sets = [set(jaccard_join.shingles(t).tolist()) for _, t in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    ids = lambda g: [r[0] for r, x in zip(rows, group) if x == g and r[0] is not None]
    return sorted((str(r[0]), len(s), str(min(ids(g), default=None))) for r, s, g in zip(rows, sets, group))


def made_up_texts():
    """Made up for the test: families of near copies around the threshold, shared passages and odd rows."""
    rng = random.Random(4)
    word = lambda: f"w{rng.randrange(4000)}"
    passage = [word() for _ in range(40)]
    texts = []
    for family in range(12):
        base = [word() for _ in range(rng.choice([6, 30, 120, 300]))]
        for copy in range(rng.choice([1, 3, 25])):
            changed = list(base)
            for _ in range(rng.randrange(1 + len(base) // 20)):
                changed[rng.randrange(len(base))] = word()
            texts.append(" ".join(changed))
    texts += [" ".join([*passage, *(word() for _ in range(60))]) for _ in range(40)]
    texts += [texts[0]] * 6 + [texts[0].upper(), None, "", " \n", "one two", "ONE  two", "one two three", "a b c d e", "é" * 9000]
    rows = [*enumerate(texts)]
    return rows + [rows[5], (None, texts[20]), (None, "no id at all here"), (3, "another text under a repeated id")]


def groups(spark, rows):
    common.prepare(spark)
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("digest", F.lit("clash")).withColumn("n", F.lit(1))
    found = jaccard_join.near_duplicates(docs).collect()
    return sorted((str(r["doc_id"]), r["n_shingles"], str(r["component_id"])) for r in found)


def test_groups_equal_comparing_all_pairs(spark):
    rows = made_up_texts()
    assert groups(spark, rows) == all_pairs(rows)


def test_large_cells_give_the_same_groups(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "CELL", 3)
    rows = made_up_texts()
    assert groups(spark, rows) == all_pairs(rows)


def test_one_document_of_each_group_stays(spark):
    # made up for the test
    text = lambda name, n=60: " ".join(f"{name}{i}" for i in range(n))
    rows = [(1, text("a")), (1, text("a")), (2, text("a") + " more"), (3, text("b")), (3, text("a")), (None, text("c")), (None, text("c"))]
    rows += [(None, text("b")), (4, text("d")), (4, text("e")), (5, text("e")), (6, None), (6, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("key", F.lit("clash"))
    kept = jobs.keep_one_of_each(spark, docs, "")
    assert kept.columns == docs.columns
    want = [(1, text("a")), (3, text("b")), (None, text("c")), (4, text("d")), (4, text("e")), (6, None), (6, None)]
    assert sorted(str((r["doc_id"], r["text"])) for r in kept.collect()) == sorted(map(str, want))


def test_no_documents(spark):
    assert groups(spark, []) == []


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 9)] + [(201, 200), (200, 201), (7, 7)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 109)}, 200: 200, 201: 200}
