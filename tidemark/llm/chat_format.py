"""Training texts from chat turns, built and read back with Spark expressions only.

A conversation becomes one text.  Neighbouring turns of one role share a
header::

    <|role|>user<|text|>first<|next|>second<|end|><|role|>assistant<|text|>reply<|end|>

Inside roles and texts every ``<|`` gets one more bar (``<||``), so that no
text can be mistaken for a marker; taking that bar away restores it exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLE, TEXT, NEXT, END = "<|role|>", "<|text|>", "<|next|>", "<|end|>"


def escape(text: Column) -> Column:
    return F.replace(text, F.lit("<|"), F.lit("<||"))


def unescape(text: Column) -> Column:
    return F.replace(text, F.lit("<||"), F.lit("<|"))


def _joined(texts: Column) -> Column:
    return F.array_join(texts, "")


def format_conversations(turns: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """One row per ``conv_id``: ``segments`` and their concatenation ``formatted``.

    ``turns`` has conv_id, turn, role and text.  Turns are taken in the order of
    ``turn`` (nulls first), ties by role and text; repeated rows are turns of
    their own.  Null roles and texts count as empty, and a null conv_id is a
    conversation of its own.  A segment is a stretch of the text and whether
    it counts in the training loss: the texts of ``loss_role`` do, markers and
    headers never.
    """
    empty = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
    talks = (
        turns.select("conv_id", F.struct("turn", empty("role"), empty("text")).alias("one"))
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list("one")).alias("turns"))
    )

    def parts(turn: Column, i: Column) -> Column:
        header = F.concat(F.lit(ROLE), escape(turn["role"]), F.lit(TEXT))
        same = F.get("turns", i - 1)["role"] == turn["role"]
        before = F.when(i == 0, header).when(same, F.lit(NEXT)).otherwise(F.concat(F.lit(END), header))
        segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        return F.array(segment(before, F.lit(False)), segment(escape(turn["text"]), turn["role"] == loss_role))

    last = F.array(F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")))
    talks = talks.select("conv_id", F.concat(F.flatten(F.transform("turns", parts)), last).alias("segments"))
    return talks.withColumn("formatted", _joined(F.col("segments.text")))


def parse_turns(formatted: Column) -> Column:
    """Array of (role, text) read back from a formatted text."""
    marker = lambda m: m.replace("|", "\\|")

    def turns(block: Column) -> Column:
        role = F.substring_index(block, TEXT, 1)
        start = F.length(role) + len(TEXT)
        texts = F.substring(block, start + 1, F.length(block) - start - len(END))
        return F.transform(
            F.split(texts, marker(NEXT)), lambda t: F.struct(unescape(role).alias("role"), unescape(t).alias("text"))
        )

    blocks = F.split(formatted, marker(ROLE))
    return F.flatten(F.transform(F.slice(blocks, 2, F.size(blocks)), turns))


def loss_text(segments: Column) -> Column:
    """All text under the loss mask as it was before escaping."""
    return _joined(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])))


def turns_text(turns: Column) -> Column:
    """Role and text of each turn, each closed by a line feed."""
    return _joined(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))))
