"""Packing of tokenized documents into training sequences of fixed length.

Documents are tokenized once; from then on only the lengths and checksums of
their pieces move.  A piece is at most half a sequence long, except that whole
sequences are cut from long documents first: first-fit decreasing leaves
almost no room when every item is small against the bin.  Pieces are dealt
into random groups of bounded size.  In each group, a tournament tree over
the free room of the bins finds the first bin that takes the next piece in
logarithmic time.
"""

from __future__ import annotations

import math
import re
import zlib
from array import array

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tokenizers
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.bpe import byte_symbols
from tidemark.llm.common import PieceCache, resident
from tidemark.session import scratch_path

#: Pieces per group: enough for full bins, little memory.
GROUP_PIECES = 8192

PIECE = "start long, length long, ids_crc32 long, doc_tokens long"


class ByteBpe:
    """Ids of whole texts by a byte-level vocabulary that keeps white space."""

    #: A single blank between two other characters always starts a new token.
    BLANK = re.compile(r"(?<=\S) (?=\S)")
    #: How the vocabulary splits text before merging, as published with it.
    WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

    def __init__(self, path: str):
        self.model = tokenizers.Tokenizer.from_file(path)
        self.model.no_truncation()
        self.model.no_padding()
        self.special = [t.content for t in self.model.get_added_tokens_decoder().values()]
        self.after_blank, self.words = PieceCache(self._after_blank), PieceCache(self._word)
        self.symbols, self.tokenize = dict(enumerate(byte_symbols())), self.model.model.tokenize

    def _ids(self, text: str) -> bytes:
        return np.array(self.model.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _word(self, word: str) -> bytes:
        """Ids of a word, whose bytes the model knows as printable characters."""
        return self._merged(word.encode().decode("latin-1").translate(self.symbols))

    def _merged(self, shown: str) -> bytes:
        return array("I", [token.id for token in self.tokenize(shown)]).tobytes()

    def _after_blank(self, piece: str) -> bytes | None:
        """None where the white space before the piece is more than one blank."""
        if not piece or piece[0].isspace():
            return None
        if piece.isalpha():  # one word with its blank
            return self._merged(self.symbols[32] + piece) if piece.isascii() else self._word(" " + piece)
        return b"".join(map(self.words.__getitem__, self.WORDS.findall(" " + piece)))

    def encode(self, text: str | None) -> bytes:
        """Ids as little-endian unsigned 32-bit integers; null counts as empty."""
        if not text:
            return b""
        if any(s in text for s in self.special):
            return self._ids(text)
        first, *rest = text.split(" ")
        ids = [*map(self.after_blank.__getitem__, rest)]
        if None in ids:
            first, *rest = self.BLANK.split(text)
            ids = [*map(self.after_blank.__getitem__, rest)]
        return self._ids(first) + b"".join(ids)


def cut(length: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of the pieces of a document of ``length`` tokens."""
    half = capacity // 2
    pieces = [(i, capacity) for i in range(0, length - capacity + 1, capacity)]
    start = len(pieces) * capacity
    if half and length - start > half:
        pieces.append((start, half))
        start += half
    return pieces + ([(start, length - start)] if length > start else [])


def document_pieces(text: Column, tokenizer_path: str, capacity: int, end_id: int = 0) -> Column:
    """Array of the pieces of a document, whose ids end with ``end_id``."""

    @F.pandas_udf(f"array<struct<{', '.join(f'{a}: {b}' for a, b in (x.split() for x in PIECE.split(', ')))}>>")
    def pieces(texts: pd.Series) -> pd.Series:
        bpe, end, out = resident(ByteBpe, tokenizer_path), end_id.to_bytes(4, "little"), []
        for t in texts:
            ids = memoryview(bpe.encode(t) + end)
            n = len(ids) // 4
            out.append([(s, k, zlib.crc32(ids[4 * s:4 * (s + k)]), n) for s, k in cut(n, capacity)])
        return pd.Series(out)

    return pieces(text)


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each item; the first bin with room takes it, longest first.

    The tree's leaves hold the free room of the bins, its inner nodes the most
    room below them.
    """
    leaves = 1 << max(0, len(lengths) - 1).bit_length()
    room = [capacity] * (2 * leaves)
    bins, offsets = np.zeros(len(lengths), "i8"), np.zeros(len(lengths), "i8")
    for item in np.argsort(-lengths, kind="stable").tolist():
        need, node = int(lengths[item]), 1
        while node < leaves:
            node *= 2
            if room[node] < need:
                node += 1
        bins[item], offsets[item] = node - leaves, capacity - room[node]
        room[node] -= need
        while node > 1:
            node //= 2
            most = max(room[2 * node], room[2 * node + 1])
            if room[node] == most:
                break
            room[node] = most
    return bins, offsets


def pack(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 1024,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per piece: its place in the document and in a sequence.

    Every token, the closing id 0 of each document included, lies in exactly
    one piece.  ``offset`` counts from 0 without gaps in each sequence.  Null
    texts count as empty and hold the closing id alone; null ids and repeated
    rows are packed like any other.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "packing-pieces")
    docs.select(
        F.col(id_col).alias("doc"), F.explode(document_pieces(F.col(text_col), tokenizer_path, capacity)).alias("piece")
    ).select("doc", "piece.*").write.parquet(path)
    pieces = spark.read.parquet(path)
    groups = max(1, math.ceil(pieces.count() / GROUP_PIECES))
    # the checksum tells apart rows that repeat an id
    group = F.pmod(F.xxhash64("doc", "start", "ids_crc32"), F.lit(groups)).alias("grp")

    def run(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("doc", "ascending"), ("start", "ascending"), ("ids_crc32", "ascending")])
        bins, offsets = first_fit_decreasing(rows["length"].to_numpy(), capacity)
        sequence = (rows["grp"].to_numpy() << 32) + bins
        rows = rows.drop_columns(["grp"]).append_column("sequence_id", pa.array(sequence))
        return rows.append_column("offset", pa.array(offsets))

    kind = dict(pieces.dtypes)["doc"]
    packed = pieces.select("*", group).groupBy("grp").applyInArrow(run, f"doc {kind}, {PIECE}, sequence_id long, offset long")
    return packed.withColumnRenamed("doc", id_col)
