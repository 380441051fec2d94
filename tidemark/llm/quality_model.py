"""Quality classifier: a generalised additive model with pairwise interactions.

A document is described by a few ratios of its text.  For each feature the
model has a lookup table over value bins, and for the most useful pairs one
over coarser bins of both.  Shallow trees on one feature or pair at a time,
in turn, add small steps to the tables.  The score is the logistic function
of the sum of the entries that a document falls into.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.quality_rules import text_counts

FEATURES = [
    "log_words", "chars_per_word", "symbols_per_word", "repeated_words", "repeated_lines",
    "capitals", "digits", "marks", "sentence_ends", "line_words", "distinct_words",
]
BINS, PAIR_BINS = 32, 8
#: Most labelled documents that a model learns from.
MAX_ROWS = 20_000


def _byte_classes() -> np.ndarray:
    """For each byte: small letter, capital letter, digit, or other mark (columns)."""
    kinds = [bytes.islower, bytes.isupper, bytes.isdigit, lambda b: 32 < b[0] < 127 and not b.isalnum()]
    return np.array([[kind(bytes([b])) for kind in kinds] for b in range(256)], "f8")


BYTE_CLASSES = _byte_classes()
SENTENCE_END = re.compile(r"[.?!](?=\s|$)")


def text_features(text: str | None) -> list[float]:
    """Values of ``FEATURES``; all are 0 for texts without a word."""
    n, chars, symbols, dup_lines, repeated = text_counts(text)
    if not n:
        return [0.0] * len(FEATURES)
    data = text.encode("utf-8", "surrogatepass")
    small, capital, digit, mark = np.bincount(np.frombuffer(data, "u1"), minlength=256) @ BYTE_CLASSES
    lines = text.count("\n") + 1
    return [
        float(np.log(n)), chars / n, symbols / n, repeated / n, dup_lines / lines,
        capital / max(1.0, small + capital), digit / chars, mark / n, len(SENTENCE_END.findall(text)) / n,
        min(n / lines, 1000.0), len(set(data.split())) / n,
    ]


def features(text: Column) -> Column:
    """Array of the ``FEATURES`` of a text."""

    @F.pandas_udf("array<double>")
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series([text_features(t) for t in texts])

    return run(text.cast("string"))


def _best_cut(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, int]:
    """Gain and place of the best split of ordered bins in two."""
    g, w = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1] + 1.0
    rest_g, rest_w = gradient.sum() - g, weight.sum() + 2.0 - w
    gain = g * g / w + rest_g * rest_g / rest_w
    return (float(gain.max()), int(gain.argmax()) + 1) if len(gain) else (0.0, 0)


def _shallow_tree(gradient: np.ndarray, weight: np.ndarray, depth: int) -> np.ndarray:
    """Step for each bin from a tree of that depth, whose leaves take Newton steps."""
    if depth and len(gradient) > 1:
        cut = _best_cut(gradient, weight)[1]
        return np.concatenate([_shallow_tree(gradient[s], weight[s], depth - 1) for s in (slice(cut), slice(cut, None))])
    return np.full(len(gradient), gradient.sum() / (weight.sum() + 1.0))


def _pair_tree(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and steps of a tree that splits one feature, then both halves by the other."""
    best = (-1.0, gradient)
    for flip in (False, True):
        g, w = (gradient.T, weight.T) if flip else (gradient, weight)
        cut = _best_cut(g.sum(1), w.sum(1))[1]
        gain, steps = 0.0, np.empty_like(g)
        for half in (slice(cut), slice(cut, None)):
            gain += _best_cut(g[half].sum(0), w[half].sum(0))[0]
            steps[half] = _shallow_tree(g[half].sum(0), w[half].sum(0), 1)
        if gain > best[0]:
            best = (gain, steps.T if flip else steps)
    return best


@dataclass
class AdditiveModel:
    """Lookup tables over the bins of single features and of pairs."""

    intercept: float = 0.0
    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def _bins(self, x: np.ndarray) -> list[np.ndarray]:
        return [np.searchsorted(edges, column, "right") for edges, column in zip(self.edges, x.T)]

    def fit(self, x: np.ndarray, y: np.ndarray, rounds: int = 150, rate: float = 0.1, n_pairs: int = 5) -> AdditiveModel:
        """Learn from rows ``x`` with labels ``y`` of 0 and 1."""
        mean = (y.sum() + 1.0) / (len(y) + 2.0)
        self.intercept = float(np.log(mean / (1 - mean)))
        if len(set(y.tolist())) < 2:
            return self
        self.edges = [np.unique(np.quantile(c, np.arange(1, BINS) / BINS)) for c in x.T]
        self.tables = [np.zeros(len(e) + 1) for e in self.edges]
        bins, total = self._bins(x), np.full(len(y), self.intercept)

        def slopes(index: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
            p = 1 / (1 + np.exp(-total))
            return np.bincount(index, y - p, size), np.bincount(index, p * (1 - p), size)

        for _ in range(rounds):
            for table, index in zip(self.tables, bins):
                step = rate * _shallow_tree(*slopes(index, len(table)), depth=2)
                table += step
                total += step[index]
        coarse = [b * PAIR_BINS // len(t) for b, t in zip(bins, self.tables)]
        cells = {(i, j): coarse[i] * PAIR_BINS + coarse[j] for i, j in combinations(range(len(bins)), 2)}
        grid = lambda index: [s.reshape(PAIR_BINS, PAIR_BINS) for s in slopes(index, PAIR_BINS**2)]
        gains = {pair: _pair_tree(*grid(index))[0] for pair, index in cells.items()}
        self.pairs = {p: np.zeros(PAIR_BINS**2) for p in sorted(gains, key=gains.get, reverse=True)[:n_pairs]}
        for _ in range(rounds // 3):
            for pair, table in self.pairs.items():
                step = rate * _pair_tree(*grid(cells[pair]))[1].ravel()
                table += step
                total += step[cells[pair]]
        return self

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        total = np.full(len(x), self.intercept)
        if self.tables:
            bins = self._bins(x)
            coarse = [b * PAIR_BINS // len(t) for b, t in zip(bins, self.tables)]
            for table, index in zip(self.tables, bins):
                total += table[index]
            for (i, j), table in self.pairs.items():
                total += table[coarse[i] * PAIR_BINS + coarse[j]]
        return 1 / (1 + np.exp(-total))

    def scores(self, values: Column) -> Column:
        """Score of a column of feature arrays."""

        @F.pandas_udf("double")
        def run(rows: pd.Series) -> pd.Series:
            return pd.Series(self.score(np.array(rows.tolist(), "f8").reshape(len(rows), -1)))

        return run(values)


def sample_labels(labels: DataFrame) -> DataFrame:
    """At most ``MAX_ROWS`` of the rows (doc_id, label), those whose ids hash lowest."""
    return labels.select("doc_id", "label").dropna().orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(MAX_ROWS)


def learn(rows: DataFrame, labels: DataFrame) -> AdditiveModel:
    """Model from ``rows`` of (doc_id, features) and ``labels`` of (doc_id, label), 0 or 1.

    A sample of at most ``MAX_ROWS`` labels is joined, which is small enough to
    broadcast, and fitted on the driver.  Rows with a null are left out.
    Without any row every score is 0.5, with one label only it is near that label.
    """
    known = rows.join(F.broadcast(sample_labels(labels)), "doc_id").select("features", "label").dropna()
    found = known.orderBy(F.xxhash64("features"), "label").limit(MAX_ROWS).collect()
    x = np.array([r["features"] for r in found], "f8").reshape(len(found), len(FEATURES))
    return AdditiveModel().fit(x, np.array([r["label"] for r in found], "f8"))
