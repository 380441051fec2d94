"""Secrets in texts, found with Spark expressions only.

Two kinds of evidence are combined.  Fixed patterns find what looks like a
secret by its form: assignments to telling names, access keys and long
hexadecimal strings.  Beyond them, strings of the characters that keys are made
of are searched for stretches that look random: a window slides over the
string, the number of times each character occurs in it is kept up to date as
one character enters and one leaves, and with it the Shannon entropy.  Windows
above the least entropy of their character class make a finding, unless the
string is on the allow-list or lies in what a pattern has found already.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class Pattern(NamedTuple):
    """Matches of ``regex`` whose ``group`` has at least ``least`` characters.

    A length that the expression itself can state without letting in other
    matches belongs there, so that ordinary words make none.
    """

    kind: str
    regex: str
    group: int
    least: int


class Randomness(NamedTuple):
    """Stretches of ``characters`` with ``bits`` of entropy in each ``WINDOW``."""

    kind: str
    characters: str
    bits: float


PATTERNS = (
    Pattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    Pattern("access", "AKIA[A-Z0-9]{16,}", 0, 20),
    Pattern("hex", "[0-9a-f]{24,}", 0, 24),
)

#: Characters in a window.  Twenty random ones have about 3.5 bits if hexadecimal and 4.2 in base 64.
WINDOW = 20
CLASSES = (Randomness("random_hex", "0-9A-Fa-f", 3.25), Randomness("random_base64", r"A-Za-z0-9+/_=\-", 4.05))

#: Strings that are no secrets however random they look: numbers, words joined by signs, UUIDs,
#: alphabets and digits in order, and keys that say they are examples.
ALLOWED = (
    r"^[0-9+/_=\-]+$",
    r"^[A-Za-z]+([+/_=\-]+[A-Za-z]+)*[+/_=\-]*$",
    r"^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$",
    r"(?i)abcdefgh|01234567|example|placeholder",
)

SPAN = "array<struct<start: int, end: int>>"
MATCH = "struct<start: int, end: int, size: int, text: string>"
#: Matches are gathered in blocks, because adding to an array copies it.
BLOCK = 256


def _matches(text: Column, regex: str, group: int = 0) -> Column:
    """Array of (start, end, size of the group, text) of the matches, from left to right."""
    find = lambda g: F.regexp_extract_all(text, F.lit(regex), F.lit(g))
    # the text between the matches tells where they are
    parts = F.arrays_zip(F.transform(F.split(text, regex, -1), F.length), find(0), F.transform(find(group), F.length))
    def add(state: Column, part: Column) -> Column:
        start = state["at"] + part["0"]
        end = start + F.length(part["1"])
        one = F.array(F.struct(start.alias("start"), end.alias("end"), part["2"].alias("size"), part["1"].alias("text")))
        full = F.size(state["block"]) == BLOCK
        # the last part has no match behind it
        block = F.when(end.isNull(), state["block"]).when(full, one).otherwise(F.concat(state["block"], one))
        done = F.when(full & end.isNotNull(), F.concat(state["done"], F.array(state["block"]))).otherwise(state["done"])
        return F.struct(end.alias("at"), block.alias("block"), done.alias("done"))

    none = F.array().cast(f"array<{MATCH}>")
    start = F.struct(F.lit(0).alias("at"), none.alias("block"), F.array().cast(f"array<array<{MATCH}>>").alias("done"))
    found = F.aggregate(parts, start, add, lambda s: F.flatten(F.concat(s["done"], F.array(s["block"]))))
    return F.when(text.rlike(regex), found).otherwise(none)


def _random_stretches(string: Column, bits: float) -> Column:
    """Array of the stretches (start, end) of an ASCII string whose windows have ``bits`` of entropy.

    With c of the n characters of a window being equal, the entropy is
    log2(n) - sum(c * log2(c)) / n, and a step changes two terms of that sum.
    """
    codes = F.transform(F.split(string, ""), F.ascii)
    left = F.concat(F.array_repeat(F.lit(-1), WINDOW), codes)
    term = lambda c: F.when(c > 1, c * F.log2(c)).otherwise(0.0)
    most = (F.log2(F.lit(WINDOW)) - bits) * WINDOW

    def slide(state: Column, step: Column) -> Column:
        new, old = step["0"], step["1"]
        count = lambda code: F.coalesce(F.get(state["counts"], code), F.lit(0))
        without = count(new) - (new == old).cast("int")
        total = state["total"] + term(without + 1) - term(without)
        total += F.when(old >= 0, term(count(old) - 1) - term(count(old))).otherwise(0.0)
        counts = F.transform(state["counts"], lambda c, code: c + (code == new).cast("int") - (code == old).cast("int"))
        return F.struct(
            (state["end"] + 1).alias("end"), counts.alias("counts"), total.alias("total"), state["found"].alias("found")
        )

    def note(state: Column) -> Column:
        """Adds the window to the stretch before it if they touch."""
        start, found = state["end"] - WINDOW, state["found"]
        last = F.get(found, F.size(found) - 1)
        joins = F.coalesce(last["end"] >= start, F.lit(False))
        one = F.struct(F.when(joins, last["start"]).otherwise(start).alias("start"), state["end"].alias("end"))
        added = F.concat(F.slice(found, 1, F.size(found) - joins.cast("int")), F.array(one)).cast(SPAN)
        found = F.when((start >= 0) & (state["total"] <= most), added).otherwise(found)
        return F.struct(state["end"].alias("end"), state["counts"].alias("counts"), state["total"].alias("total"), found.alias("found"))

    # one-element arrays hold the state between the two steps, so that it is computed once
    step = lambda state, codes: F.transform(F.array(slide(state, codes)), note)[0]
    start = F.struct(
        F.lit(0).alias("end"), F.array_repeat(F.lit(0), 128).alias("counts"), F.lit(0.0).alias("total"),
        F.array().cast(SPAN).alias("found"),
    )
    return F.aggregate(F.arrays_zip(codes, F.slice(left, 1, F.size(codes))), start, step, lambda s: s["found"])


def _placed(spans: Column, place: int, kind: str, offset: Column | int = 0) -> Column:
    """The spans with their kind and its place in the order, ``offset`` further on."""
    named = lambda s: F.struct(
        (s["start"] + offset).alias("start"), F.lit(place).alias("place"), (s["end"] + offset).alias("end"), F.lit(kind).alias("kind")
    )
    return F.transform(spans, named)


def _long_enough(matches: Column, least: int) -> Column:
    return F.filter(matches, lambda m: m["size"] >= least)


def pattern_spans(text: Column) -> Column:
    """Array of (start, place, end, kind) of what the patterns find, in this order.

    Matches of one kind are taken from left to right and do not overlap; those
    that are too short are dropped afterwards.  Positions count code points.
    Null texts count as empty.
    """
    text = F.coalesce(text, F.lit(""))
    found = [_placed(_long_enough(_matches(text, p.regex, p.group), p.least), i, p.kind) for i, p in enumerate(PATTERNS)]
    return F.sort_array(F.concat(*found))


def random_spans(text: Column, known: Column) -> Column:
    """Array like that of :func:`pattern_spans` of random-looking stretches outside the ``known`` spans."""
    text = F.coalesce(text, F.lit(""))
    allowed = "|".join(f"(?:{a})" for a in ALLOWED)
    covers = lambda m: F.exists(known, lambda k: (k["start"] <= m["start"]) & (k["end"] >= m["end"]))

    def stretches(place: int, c: Randomness) -> Column:
        strings = _matches(text, f"(?<![{c.characters}])[{c.characters}]{{{WINDOW},}}")
        strings = F.filter(strings, lambda m: ~m["text"].rlike(allowed) & ~covers(m))
        return F.flatten(F.transform(strings, lambda m: _placed(_random_stretches(m["text"], c.bits), place, c.kind, m["start"])))

    return F.concat(*(stretches(i, c) for i, c in enumerate(CLASSES, len(PATTERNS))))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
