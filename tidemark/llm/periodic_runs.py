"""Stretches of text that repeat the same words with a fixed period.

A run is a longest stretch in which words one period apart are identical.  For
each word, in order, the suffix automaton of the text knows the states of all
strings that end there: a path in its tree of suffix links.  A link-cut tree
holds those paths, each coloured with the word at which its strings ended last.
Colouring the path of the next word crosses the segments of earlier ones; a
segment whose strings are at least as long as the distance to its colour shows
a square, two equal neighbours, and squares of one start and period grow into
a run.  All that takes about n log n steps for n words.

Before that, words that no run can hold are set aside: in a run of four periods
or more, each three neighbouring words occur at least three times.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: A run has at least so many words and so many periods.
LEAST_WORDS, LEAST_PERIODS = 6, 4

RUN = "struct<start: long, length: long, period: long>"
RESULT = f"runs array<{RUN}>, strongest {RUN}, collapsed string"


def suffix_links(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Suffix link and longest string of each state of the automaton, and the state of each prefix.

    State 0 is the empty string.
    """
    links, longest, steps, ends, last = [-1], [0], [{}], [], 0
    for i, word in enumerate(words):
        state, new = last, len(links)
        longest.append(i + 1)
        steps.append({})
        links.append(0)
        while state >= 0 and word not in steps[state]:
            steps[state][word] = new
            state = links[state]
        if state >= 0:
            target = steps[state][word]
            if longest[target] != longest[state] + 1:
                copy = len(links)
                longest.append(longest[state] + 1)
                steps.append(steps[target].copy())
                links.append(links[target])
                links[target] = copy
                while state >= 0 and steps[state].get(word) == target:
                    steps[state][word] = copy
                    state = links[state]
                target = copy
            links[new] = target
        ends.append(new)
        last = new
    return links, longest, ends


class ColouredPaths:
    """A rooted tree cut into paths, each with one colour.

    Every path is a splay tree ordered by depth; its root has the colour and,
    as parent, the tree node above the path.  Node 0 stands for none.
    """

    def __init__(self, parents: list[int]):
        self.up = parents
        self.above, self.below = [0] * len(parents), [0] * len(parents)
        self.colour = [-1] * len(parents)

    def _rotate(self, x: int, p: int) -> None:
        up, above, below = self.up, self.above, self.below
        g = up[p]
        if above[p] == x:
            above[p] = c = below[x]
            below[x] = p
        else:
            below[p] = c = above[x]
            above[x] = p
        if c:
            up[c] = p
        up[p], up[x] = x, g
        if above[g] == p:
            above[g] = x
        elif below[g] == p:
            below[g] = x

    def _splay(self, x: int) -> None:
        """Makes x the root of its path's splay tree."""
        up, above, below = self.up, self.above, self.below
        root, p = 0, up[x]
        while p and (above[p] == x or below[p] == x):
            root, g = p, up[p]
            if g and (above[g] == p or below[g] == p):
                root = g
                straight = (above[p] == x) == (above[g] == p)
                self._rotate(*(p, g) if straight else (x, p))
                p = up[x]
            self._rotate(x, p)
            p = up[x]
        if root:
            self.colour[x] = self.colour[root]

    def recolour(self, x: int, colour: int) -> Iterator[tuple[int, int]]:
        """Colours the path from x to the root; yields (lowest node, colour) of each segment it replaces."""
        up, below, colours, path = self.up, self.below, self.colour, 0
        while x:
            self._splay(x)
            old = colours[x]
            if old >= 0:
                yield x, old
            if below[x]:
                colours[below[x]] = old
            below[x], path = path, x
            x = up[x]
        colours[path] = colour


def find_runs(words: list[int]) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs of two periods or more, sorted by start and period."""
    links, longest, ends = suffix_links(words)
    links[0] = 0
    tree, last = ColouredPaths(links), {}
    for i, state in enumerate(ends):
        for low, before in tree.recolour(state, i):
            period = i - before
            if longest[low] >= period:
                last[i + 1 - longest[low] - period, period] = i
    return [(start, end + 1 - start, period) for (start, period), end in sorted(last.items())]


def _stretches(words: np.ndarray, text: np.ndarray) -> list[tuple[int, int]]:
    """(start, end) of the stretches that may hold a run; ``text`` is the number of each word's text."""
    if len(words) < LEAST_WORDS:
        return []
    pairs = pd.factorize(words[:-1] * (words.max() + 1) + words[1:])[0]
    triples = pd.factorize(pairs[:-1] * (words.max() + 1) + words[2:])[0]
    inside = text[:-2] == text[2:]
    own = pd.factorize(triples * (text.max() + 1) + text[:-2])[0]
    often = inside & (np.bincount(own, inside)[own] >= LEAST_PERIODS - 1)
    # one more at each end, and a gap between texts
    held = np.zeros(len(words) + 2, bool)
    for shift in range(3):
        held[1 + shift:1 + shift + len(often)] |= often
    edge = np.flatnonzero(held[1:] != held[:-1])
    cuts = np.flatnonzero(text[1:] != text[:-1]) + 1
    cuts = cuts[held[cuts] & held[cuts + 1]]
    edge = np.sort(np.concatenate([edge, cuts, cuts])).reshape(-1, 2)
    return [(a, b) for a, b in edge.tolist() if b - a >= LEAST_WORDS]


def scan(texts: list[str | None]) -> Iterator[tuple[list, tuple | None, str]]:
    """Runs, strongest run and collapsed text of each of the texts."""
    split = [(t or "").encode("utf-8", "surrogatepass").split() for t in texts]
    sizes = [len(words) for words in split]
    flat = np.array([w for words in split for w in words], object)
    number = pd.factorize(flat)[0]
    first = np.concatenate([[0], np.cumsum(sizes, dtype="i8")])
    found = [[] for _ in texts]
    owner = np.repeat(np.arange(len(texts)), sizes)
    for a, b in _stretches(number, owner):
        text = owner[a]
        for start, length, period in find_runs(number[a:b].tolist()):
            if length >= max(LEAST_WORDS, LEAST_PERIODS * period):
                found[text].append((int(start + a - first[text]), length, period))
    for words, runs in zip(split, found):
        strongest = None
        if runs:
            strongest = max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]))
            kept = np.ones(len(words), bool)
            for start, length, period in runs:
                kept[start + period:start + length] = False
            words = [words[i] for i in np.flatnonzero(kept)]
        yield runs, strongest, b" ".join(words).decode("utf-8", "surrogatepass")


def periodic_runs(text: Column) -> Column:
    """Struct of ``runs``, the ``strongest`` of them and the ``collapsed`` text.

    Words are separated by ASCII white space and numbered from 0.  A run has at
    least 6 words and 4 of its smallest period; runs are sorted by start and
    period.  The strongest has the most periods, ties go to the smaller start
    and then period; it is null if there is no run.  The collapsed text has one
    blank between words and only the first period of each run.  Null texts and
    texts without words have no run and collapse to the empty text.
    """

    @F.pandas_udf(RESULT)
    def run(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(list(scan(texts.tolist())), columns=["runs", "strongest", "collapsed"], dtype="object")

    return run(text)
