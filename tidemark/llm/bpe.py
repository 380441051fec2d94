"""Byte-pair encoding of whole texts and decoding of token ids.

Reads a vocabulary in the JSON format of the ``tokenizers`` library for
tokenizers that lower-case, drop white space and mark word ends.  A word is
held as one array of part boundaries and one of the merge ranks between
neighbouring parts.  Each step finds the lowest rank, deletes that boundary
and looks up the two ranks beside it.  That is quadratic in the length of a
word, so words of more than ``LONG_WORD`` bytes keep their ranks in a heap.
"""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.llm.common import PieceCache

LONG_WORD = 128
NO_MERGE = 1 << 60


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on, in order.
    """
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    others = [b for b in range(256) if b not in set(shown)]
    table = {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(others)}
    return [table[b] for b in range(256)]


class WordBpe:
    """Encoder and decoder for one vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(model["merges"])}
        self.suffix: str = model["end_of_word_suffix"] or ""
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_re = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        splitter = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(splitter["pattern"]["Regex"])
        names = {i: t for t, i in self.ids.items()} | {i: t for t, i in self.special.items()}
        self.names = [names.get(i, "") for i in range(max(names) + 1)]
        self.symbols = byte_symbols()
        self.pieces, self.known_words = PieceCache(self._encode_piece), PieceCache(self.encode_word)

    def encode_word(self, word: str) -> list[int]:
        """Token ids of one word of the normalised text."""
        parts = [self.symbols[b] for b in word.encode()]
        parts[-1] += self.suffix
        return self._merge_long(parts) if len(parts) > LONG_WORD else self._merge(parts)

    def _merge(self, parts: list[str]) -> list[int]:
        text = "".join(parts)
        bounds = [*range(len(parts)), len(text)]
        rank = self.ranks.get
        ranks = [rank(pair, NO_MERGE) for pair in zip(parts, parts[1:])]
        while ranks:
            lowest = min(ranks)
            if lowest == NO_MERGE:
                break
            i = ranks.index(lowest)
            del bounds[i + 1], ranks[i]
            part = text[bounds[i]:bounds[i + 1]]
            if i:
                ranks[i - 1] = rank((text[bounds[i - 1]:bounds[i]], part), NO_MERGE)
            if i < len(ranks):
                ranks[i] = rank((part, text[bounds[i + 1]:bounds[i + 2]]), NO_MERGE)
        return [self.ids[text[a:b]] for a, b in zip(bounds, bounds[1:])]

    def _merge_long(self, parts: list[str]) -> list[int]:
        """The same merges with the ranks in a heap and the parts in a linked list."""
        n, rank = len(parts), self.ranks.get
        after, before = [*range(1, n + 1)], [*range(-1, n - 1)]
        heap = [(r, i, pair) for i, pair in enumerate(zip(parts, parts[1:])) if (r := rank(pair)) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, (left, right) = heapq.heappop(heap)
            j = after[i]
            if parts[i] != left or j >= n or parts[j] != right:
                continue  # one of the two has been merged since
            parts[i], parts[j], after[i] = left + right, "", after[j]
            if after[j] < n:
                before[after[j]] = i
            for a in (before[i], i):
                if a >= 0 and (b := after[a]) < n and (r := rank((parts[a], parts[b]))) is not None:
                    heapq.heappush(heap, (r, a, (parts[a], parts[b])))
        return [self.ids[p] for p in parts if p]

    def _encode_piece(self, piece: str) -> bytes:
        """Ids of a piece of text that starts and ends at white space."""
        ids: list[int] = []
        for part in self.special_re.split(piece) if self.special_re else [piece]:
            if part in self.special:
                ids.append(self.special[part])
                continue
            # a capital sigma becomes the same small letter anywhere in a word
            normal = part if part.isascii() else unicodedata.normalize("NFC", part).replace("Σ", "σ")
            for word in self.words.findall(normal.lower()):
                ids += self.known_words[word]
        return np.array(ids, "<u4").tobytes()

    def encode(self, text: str | None) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers; null counts as empty."""
        if not text:
            return b""
        # tokens never span white space, so each piece between blanks stands alone
        return b"".join(map(self.pieces.__getitem__, text.replace("\n", " ").split(" ")))

    def decode(self, ids: bytes) -> str:
        """The names of the tokens with a blank between them, special tokens included."""
        return " ".join(map(self.names.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def load(path: str) -> WordBpe:
    """The vocabulary at ``path``, read once per worker process."""
    return WordBpe(path)


def encode_decode(text: Column, tokenizer_path: str) -> Column:
    """Struct of ``ids`` (binary, see :meth:`WordBpe.encode`) and ``decoded`` text.

    Null and empty texts have no ids and decode to the empty text.
    """

    @F.pandas_udf("ids binary, decoded string")
    def run(texts: pd.Series) -> pd.DataFrame:
        bpe = load(tokenizer_path)
        ids = [bpe.encode(t) for t in texts]
        return pd.DataFrame({"ids": ids, "decoded": [bpe.decode(i) for i in ids]})

    return run(text)
