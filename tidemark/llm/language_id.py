"""Language identification with hyperdimensional letter vectors.

Every letter has a fixed random vector of +1 and -1.  The vector of a letter
triple is the product of its letters' vectors, each permuted by its place.
A document is the sum of the vectors of its triples, a language the sum of
its training documents at unit length, and the prediction the language with
the highest cosine.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import resident

DIMENSIONS = 1024
UNKNOWN = "und"
#: Share of the learned documents that may score less than the least score of a known language.
LOWEST = 0.001
#: Scores of texts that share no triple with a language scatter around 0; hardly any reaches this.
CHANCE = 3 / DIMENSIONS**0.5
#: Triples whose vectors a worker keeps, and how many it adds up at once.
KEPT_TRIPLES, BLOCK = 1 << 14, 1 << 11


def small_letters() -> np.ndarray:
    """The small letter of every code point; 0 for all that are no letters."""
    table = np.zeros(0x110000, "i4")
    for code in range(0x110000):
        if (letter := chr(code)).isalpha():
            table[code] = ord(letter.lower()[0])
    return table


@lru_cache(maxsize=1 << 16)
def letter_vector(code: int) -> np.ndarray:
    """The vector of +1 and -1 of a code point, the same on every worker; 0 is the blank between words."""
    return np.random.default_rng([7, code]).choice(np.array([-1, 1], "i1"), DIMENSIONS)


class TripleVectors:
    """Vectors of letter triples, each the product of its permuted letters, made on first use."""

    def __init__(self):
        self.letters = small_letters()
        self.rows: dict[int, int] = {}
        self.table = np.zeros((KEPT_TRIPLES, DIMENSIONS), "i1")

    def bundle(self, triples: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Sum of the vectors of the triples, each taken ``counts`` times."""
        total = np.zeros(DIMENSIONS, "f4")
        for start in range(0, len(triples), BLOCK):
            some = triples[start:start + BLOCK].tolist()
            if len(self.rows) + len(some) > KEPT_TRIPLES:
                self.rows.clear()
            total += counts[start:start + len(some)].astype("f4") @ self.table[[*map(self._row, some)]].astype("f4")
        return total

    def _row(self, triple: int) -> int:
        row = self.rows.get(triple)
        if row is None:
            row = self.rows[triple] = len(self.rows)
            first, second, third = (letter_vector(triple >> shift & 0x1FFFFF) for shift in (42, 21, 0))
            self.table[row] = np.roll(first, 2) * np.roll(second, 1) * third
        return row


def document_vector(text: str | None) -> np.ndarray | None:
    """Unit vector of a text, or None if it has no letter."""
    vectors = resident(TripleVectors)
    letters = vectors.letters[np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), "<u4")].astype("i8")
    if not letters.any():
        return None
    # one blank for each stretch of other characters
    letters = np.concatenate([[0], letters, [0]])
    letters = letters[(letters > 0) | np.append(True, letters[:-1] > 0)]
    triples, counts = np.unique(letters[:-2] << 42 | letters[1:-1] << 21 | letters[2:], return_counts=True)
    vector = vectors.bundle(triples, counts)
    return vector / max(float(np.linalg.norm(vector)), 1e-9)


@dataclass(frozen=True)
class Prototypes:
    """A unit vector for each language, and the least score of a text in one of them."""

    languages: list[str]
    vectors: np.ndarray
    least: float = 0.0

    def predict(self, text: Column) -> Column:
        """Struct of ``lang_pred`` and ``score``, the cosine, 0 if negative.

        Texts that are null or without a letter are ``und`` with score 0, as are
        all texts if nothing was learned.  Ties go to the first language in order.
        """
        languages, vectors = self.languages, self.vectors

        @F.pandas_udf("lang_pred string, score double")
        def run(texts: pd.Series) -> pd.DataFrame:
            out = []
            for text in texts:
                vector = document_vector(text) if languages else None
                if vector is None:
                    out.append((UNKNOWN, 0.0))
                    continue
                cosines = vectors @ vector
                best = int(cosines.argmax())
                out.append((languages[best], min(1.0, max(0.0, float(cosines[best])))))
            return pd.DataFrame(out, columns=["lang_pred", "score"])

        return run(text.cast("string"))

    def knows(self, text: Column) -> Column:
        """Whether a text has letters and scores at least ``least``; letters are enough if nothing was learned."""
        vectors, least = self.vectors, self.least

        @F.pandas_udf("boolean")
        def run(texts: pd.Series) -> pd.Series:
            found = (document_vector(text) for text in texts)
            return pd.Series([v is not None and (not len(vectors) or float((vectors @ v).max()) >= least) for v in found], dtype=bool)

        return run(text.cast("string"))


def _least_score(rows: DataFrame, sums: dict[str, np.ndarray]) -> float:
    """Score that all but a share of ``LOWEST`` of the learned documents reach.

    Each document is compared with the others of its language.  Too few
    documents to tell such a share lower the score in proportion, but not to
    where texts in other languages get by chance.
    """

    def score(batches):
        for batch in batches:
            out = []
            for lang, text in zip(batch["lang"], batch["text"]):
                if (vector := document_vector(text)) is not None:
                    others = sums[lang] - vector
                    out.append(float(others @ vector) / max(float(np.linalg.norm(others)), 1e-3))
            yield pd.DataFrame({"score": out}, dtype="float64")

    low = rows.mapInPandas(score, "score double").agg(F.count("*").alias("n"), F.percentile_approx("score", LOWEST, 100_000).alias("score"))
    found = low.first()
    return max(CHANCE, (found["score"] or 0.0) * min(1.0, found["n"] * LOWEST))


def learn(docs: DataFrame, docs_per_language: int = 2000, find_least: bool = False) -> Prototypes:
    """Prototypes from a sample of the rows of ``docs`` with a ``lang`` and a ``text``.

    The sample holds about ``docs_per_language`` rows of each language, or all
    if it has fewer, chosen by a hash of the text.
    Bundles are summed where the rows are; one vector per language and task
    reaches the driver, from at most 8 tasks.  ``find_least`` reads the sample
    once more for the least score of a text in a known language.
    """
    known = docs.select(F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text")).dropna()
    sizes = known.groupBy("lang").count().collect()
    if not sizes:
        return Prototypes([], np.zeros((0, DIMENSIONS), "f4"))
    share = F.create_map(*(F.lit(x) for r in sizes for x in (r["lang"], min(1.0, docs_per_language / r["count"]))))
    chosen = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < 1_000_000 * share[F.col("lang")]

    def bundle(batches):
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                if (vector := document_vector(text)) is not None:
                    sums[lang] = sums.get(lang, 0) + vector
        if sums:
            yield pd.DataFrame({"lang": list(sums), "vector": [v.astype("f8") for v in sums.values()]})

    rows = known.filter(chosen).repartition(8).mapInPandas(bundle, "lang string, vector array<double>").collect()
    sums: dict[str, np.ndarray] = {}
    for row in sorted(rows, key=lambda r: (r["lang"], r["vector"])):
        sums[row["lang"]] = sums.get(row["lang"], 0) + np.array(row["vector"])
    languages = sorted(sums)
    vectors = [sums[x] / max(float(np.linalg.norm(sums[x])), 1e-9) for x in languages]
    least = _least_score(known.filter(chosen), sums) if find_least and sums else 0.0
    return Prototypes(languages, np.array(vectors, "f4").reshape(-1, DIMENSIONS), least)
