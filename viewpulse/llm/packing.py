"""Pack documents into token sequences, with similar documents side by side.

A document's vector counts hashed pairs of bytes. It is projected to a few
dimensions, and its place on a Hilbert curve through them is the sort key:
neighbours on the curve are alike. Range partitions of that order are packed
one by one, cutting documents where a sequence is full. What is left at a
partition's end goes to sequences as long as powers of two, so nothing is
padded.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewpulse.llm.common import ship_package
from viewpulse.llm.tokens import encoder, shared_tokenizer

_DIMENSIONS, _LEVELS = 3, 12
_PIECE = 1 << 22


def projection(seed: int = 11) -> np.ndarray:
    """A random sign per pair of bytes and dimension."""
    return np.random.default_rng(seed).choice(np.array([-1, 1], np.int8), (1 << 16, _DIMENSIONS))


def document_vector(text: bytes, signs: np.ndarray) -> np.ndarray:
    """The text's byte pairs, projected; between -1 and 1 in each dimension."""
    raw = np.frombuffer(text, np.uint8)
    total = np.zeros(_DIMENSIONS)
    for at in range(0, len(raw) - 1, _PIECE):
        part = raw[at : at + _PIECE + 1].astype(np.uint16)
        total += np.bincount((part[:-1] << 8) | part[1:], minlength=1 << 16) @ signs if len(part) > 1 << 15 else signs[(part[:-1] << 8) | part[1:]].sum(axis=0, dtype=np.int64)
    return total / max(len(raw) - 1, 1)


def hilbert_key(cells: np.ndarray, levels: int = _LEVELS) -> np.ndarray:
    """Place on the Hilbert curve of grid cells, one per row.

    Works down from the coarsest level: each level's octant gives some bits
    of the key, and turns the frame in which finer levels are read.
    """
    axes = cells.astype(np.int64).T.copy()
    n = len(axes)
    for level in range(levels - 1, 0, -1):
        bit, finer = 1 << level, (1 << level) - 1
        for a in range(n):
            high = (axes[a] & bit) != 0
            swap = np.where(high, 0, (axes[0] ^ axes[a]) & finer)
            axes[0] ^= np.where(high, finer, swap)
            axes[a] ^= swap
    for a in range(1, n):
        axes[a] ^= axes[a - 1]
    flip = np.zeros_like(axes[0])
    for level in range(levels - 1, 0, -1):
        flip ^= np.where(axes[-1] & (1 << level), (1 << level) - 1, 0)
    axes ^= flip
    key = np.zeros_like(axes[0])
    for level in range(levels - 1, -1, -1):
        for a in range(n):
            key = (key << 1) | ((axes[a] >> level) & 1)
    return key


def curve_place(text: Column) -> Column:
    """Column with each text's place on the curve."""

    ship_package()

    @F.pandas_udf("long")
    def place(texts: pd.Series) -> pd.Series:
        signs = projection()
        vectors = np.stack([document_vector(t, signs) for t in texts])
        # Most projections are small: the root spreads them over the grid.
        spread = np.sign(vectors) * np.sqrt(np.abs(vectors))
        return pd.Series(hilbert_key(((spread + 1) / 2 * ((1 << _LEVELS) - 1)).astype(np.int64)))

    return place(F.coalesce(text, F.lit("")).cast("binary"))


class Packer:
    """Cuts a stream of documents into full sequences."""

    def __init__(self, length: int, first: int):
        self.length, self.sequence = length, first
        self.ids = np.empty(0, np.uint32)
        self.docs: list[tuple] = []  # id, tokens, tokens packed before; for what self.ids holds

    def add(self, doc_ids: list, ids: np.ndarray, sizes: np.ndarray) -> Iterator[tuple]:
        self.ids = np.concatenate([self.ids, ids])
        self.docs += [(d, int(n), 0) for d, n in zip(doc_ids, sizes)]
        full = len(self.ids) // self.length
        yield from self._cut([self.length] * full)

    def end(self) -> Iterator[tuple]:
        """Sequences for the rest, by its binary digits."""
        rest = len(self.ids)
        yield from self._cut([1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1])

    def _cut(self, lengths: list[int]) -> Iterator[tuple]:
        at, nr = 0, 0
        for length in lengths:
            offset = 0
            while offset < length:
                doc, size, start = self.docs[nr]
                take = min(length - offset, size - start)
                yield doc, start, take, crc32(self.ids[at : at + take].tobytes()), size, self.sequence, offset
                at, offset = at + take, offset + take
                self.docs[nr] = (doc, size, start + take)
                nr += start + take == size
            self.sequence += 1
        self.ids, self.docs = self.ids[at:], self.docs[nr:]


PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def pack(docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 1) -> DataFrame:
    """One row per piece of a document in a sequence, see ``PIECES``.

    ``start`` counts the document's ids before the piece, ``offset`` the
    sequence's. ``tokenizer`` is the path of a tokenizer file; each document
    ends with ``end_id``, so a NULL or empty text is one id. Repeated rows are
    packed as often as they occur. Other columns of ``docs`` are ignored.
    """
    spec = shared_tokenizer(docs.sparkSession, tokenizer)
    names = [c.split()[0] for c in PIECES.split(", ")]

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(spec.value, end_id).encode
        packer = Packer(length, TaskContext.get().partitionId() << 40)
        for batch in batches:
            ids, at = [None if pd.isna(d) else int(d) for d in batch["doc_id"]], 0
            for tokens, sizes in encode(batch["text"]):
                yield pd.DataFrame(packer.add(ids[at : at + len(sizes)], tokens, sizes), columns=names)
                at += len(sizes)
        yield pd.DataFrame(packer.end(), columns=names)

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("text"), curve_place(F.col("text")).alias("place"))
    return (
        rows.repartitionByRange("place", "doc_id")
        .sortWithinPartitions("place", "doc_id")
        .select("doc_id", "text")
        .mapInPandas(packed, PIECES)
    )
