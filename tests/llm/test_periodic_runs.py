"""Runs of repeated words, against a search for every period."""

import random
from fractions import Fraction

from pyspark.sql import functions as F

from tidemark.llm import periodic_runs
from tidemark.llm.common import prepare


def every_run(words, least=2):
    """(start, length, period) of the longest stretches with each smallest period."""
    found, n = [], len(words)
    for period in range(1, n // 2 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            run = words[start:end + period]
            shorter = any(run[d:] == run[:-d] for d in range(1, period))
            if len(run) >= least * period and end > start and not shorter:
                found.append((start, len(run), period))
            start = end + 1
    return sorted(found)


def made_up_text(rng):
    parts = []
    for _ in range(rng.randrange(6)):
        unit = rng.choices("abcdefgh", k=rng.randrange(1, 6))
        parts += (unit * rng.randrange(1, 8))[:-rng.randrange(1, 4)]
    return rng.choice([" ", "\n", " \t\x0b"]).join(parts)


def test_all_runs_of_short_texts():
    rng = random.Random(1)
    for _ in range(1500):
        words = rng.choices(range(rng.randrange(1, 5)), k=rng.randrange(30))
        assert periodic_runs.find_runs(words) == every_run(words)


def test_texts(spark):
    prepare(spark)
    rng = random.Random(2)
    texts = [None, "", " \n ", "one", "a a a a a", "a a a a a a", "x " + "a b " * 4 + "a y", "é é " * 9, "a " * 3000 + "b c " * 3000]
    texts += texts[4:8] + [made_up_text(rng) for _ in range(400)]
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, text string").withColumn("runs", F.lit("clash"))
    got = rows.select("n", periodic_runs.periodic_runs(F.col("text")).alias("r")).orderBy("n").collect()
    for text, (_, result) in zip(texts, got):
        words = (text or "").encode().split()
        # a text of thousands of repeats has the two runs it was made of
        runs = [(0, 3000, 1), (3000, 6000, 2)] if len(words) > 5000 else every_run(words, 4)
        runs = [r for r in runs if r[1] >= 6]
        assert [tuple(r) for r in result["runs"]] == runs, text
        best = sorted(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]))
        assert (tuple(result["strongest"]) if result["strongest"] else None) == (best[0] if best else None)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert result["collapsed"].encode() == b" ".join(w for i, w in enumerate(words) if i not in dropped)


def test_no_texts(spark):
    assert spark.createDataFrame([], "text string").select(periodic_runs.periodic_runs(F.col("text"))).collect() == []
