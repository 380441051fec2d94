"""Rule-based quality filter whose thresholds follow each language and source.

Counts of every text are taken once.  Their ratios are gathered in mergeable
quantile sketches per language and source; a group with few documents borrows
the merged sketch of its language, or that of all documents.  A document is
kept if none of its ratios lies far outside its group's usual range.
"""

from __future__ import annotations

from collections import Counter

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import scratch_path

WHITE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

#: Counts whose ratio to the words is judged.  A usual ratio lies within so many widths of the middle half of its group.
RULES = {"n_symbols": 3, "n_repeat_words": 3, "word_chars": 5}
#: Rules for which too low a ratio is unusual too.
BOTH_SIDES = {"word_chars"}
#: Groups whose range reaches less far, about a sixth, hold texts that are all alike.
ALIKE = 0.16

#: Groups with fewer documents take the thresholds of their language, languages with fewer those of all documents.
LEAST_DOCS = 200


def text_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """The numbers named in ``COUNTS``; words are separated by ASCII white space."""
    if not text:
        return 0, 0, 0, 0, 0
    words = text.encode("utf-8", "surrogatepass").split()
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        times, reach = Counter(windows), 0
        for i, window in enumerate(windows):
            if times[window] > 1:
                repeated += i + 3 - max(i, reach)
                reach = i + 3
    lines = [line for line in text.split("\n") if line.strip(WHITE)]
    chars = len(text) - sum(map(text.count, WHITE))
    return len(words), chars, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated


def counts(text: Column) -> Column:
    """Struct of the ``COUNTS`` of a text; all are 0 for null and empty texts."""

    @F.pandas_udf(", ".join(f"{c} long" for c in COUNTS))
    def run(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([text_counts(t) for t in texts], columns=COUNTS, dtype="int64")

    return run(text)


def ratio(count: str) -> Column:
    """Logarithm of a count to the words; one more is counted, so that texts without any have a ratio too."""
    return F.ln(F.try_divide(F.col(count) + 1, "n_words"))


def thresholds(stats: DataFrame) -> DataFrame:
    """Lowest and highest usual ratio of each rule per (lang, source) of ``stats``.

    A range reaches from the middle half of the group's values by a multiple of
    its width.  Groups of much the same texts, such as many copies of one, have
    next to no width and take half of that of all documents.
    """
    groups = stats.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *(F.kll_sketch_agg_double(ratio(c)).alias(c) for c in RULES)
    )
    languages = groups.groupBy(F.col("lang").alias("of_lang")).agg(
        F.sum("n").alias("lang_n"), *(F.kll_merge_agg_double(c).alias(f"lang_{c}") for c in RULES)
    )
    everything = stats.agg(*(F.kll_sketch_agg_double(ratio(c)).alias(f"all_{c}") for c in RULES))
    both = groups.join(languages, F.col("lang").eqNullSafe(F.col("of_lang"))).crossJoin(F.broadcast(everything))
    out = [F.col("lang").alias("of_lang"), F.col("source").alias("of_source")]
    for c, widths in RULES.items():
        sketch = F.when(F.col("n") >= LEAST_DOCS, F.col(c)).when(F.col("lang_n") >= LEAST_DOCS, F.col(f"lang_{c}"))
        sketch = sketch.otherwise(F.col(f"all_{c}"))
        low, high, all_low, all_high = (F.kll_sketch_get_quantile_double(s, F.lit(q)) for s in (sketch, F.col(f"all_{c}")) for q in (0.25, 0.75))
        own, common = widths * (high - low), widths * (all_high - all_low) / 2
        reach = F.when(own >= ALIKE, own).otherwise(F.greatest(common, F.lit(ALIKE)))
        out += [(low - reach).alias(f"low_{c}"), (high + reach).alias(f"high_{c}")]
    return both.select(*out)


def apply_rules(docs: DataFrame) -> DataFrame:
    """Rows of doc_id, the ``COUNTS``, base_failed and kept, one for each row of ``docs``.

    ``base_failed``: fewer than 50 words, or more than half of them in repeated
    three-word windows.  Such documents are dropped and do not shape the
    thresholds.  Null texts have no words; null languages and sources form
    groups of their own; repeated rows are kept.
    """
    path = scratch_path(docs.sparkSession, "quality-counts")
    text = F.col("text").cast("string")
    docs.select("doc_id", "lang", "source", counts(text).alias("c")).select(
        "doc_id", "lang", "source", "c.*"
    ).write.parquet(path)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    stats = docs.sparkSession.read.parquet(path).withColumn("base_failed", failed)
    limits = thresholds(stats.filter(~F.col("base_failed")))
    same = F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source"))
    usual = F.lit(True)
    for c in RULES:
        usual &= (F.col(c) == 0) | (ratio(c) <= F.col(f"high_{c}"))
        if c in BOTH_SIDES:
            usual &= ratio(c) >= F.col(f"low_{c}")
    kept = ~F.col("base_failed") & F.coalesce(usual, F.lit(False))
    return stats.join(limits, same, "left").select("doc_id", *COUNTS, "base_failed", kept.alias("kept"))
