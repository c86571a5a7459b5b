"""Which tokens of two tokenizers cover the same bytes of a text.

Both token sequences of a text end at certain byte offsets. Offsets where both
end cut the text into groups. Where each token of one has its exact partner in
the other, the two lists of ends agree at a constant shift of the index; such
stretches are followed token by token, and long ones skipped in growing jumps.
Where they disagree, the next common end is looked up step by step, and the
shift changes.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator, Sequence
from hashlib import sha256
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from viewpulse.llm.bytebpe import SPLIT
from viewpulse.llm.common import ship_package, stored

_BITS = 20  # of a token id in a pair; vocabularies are smaller


def common_ends(a: array, b: array, few: int = 32) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens of each sequence end up to each common end.

    ``a`` and ``b`` are rising byte offsets with the same last one. Most
    stretches are short; jumps begin after ``few`` tokens.
    """
    firsts_a, firsts_b, counts = array("q"), array("q"), array("q")
    i, j, size = 0, 0, len(a)
    while i < size:
        x, y = a[i], b[j]
        while x != y:
            if x < y:
                i += 1
                x = a[i]
            else:
                j += 1
                y = b[j]
        i += 1
        j += 1
        firsts_a.append(i)
        firsts_b.append(j)
        first, near = i, min(i + few, size)
        while i < near and a[i] == b[j]:
            i += 1
            j += 1
        jump = few if i == first + few else 0
        while jump:
            if i + jump <= size and a[i : i + jump] == b[j : j + jump]:
                i, j, jump = i + jump, j + jump, 2 * jump
            else:
                jump //= 2
        counts.append(i - first + 1)
    counts = np.frombuffer(counts, np.int64) if counts else np.zeros(0, np.int64)
    inside = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return tuple(np.repeat(np.frombuffer(f, np.int64) if f else counts, counts) + inside for f in (firsts_a, firsts_b))


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies:
    visible Latin-1 characters for themselves, the others from U+0100 on."""
    seen = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    unseen = [b for b in range(256) if b not in seen]
    return {chr(b): b for b in seen} | {chr(256 + n): b for n, b in enumerate(unseen)}


class ByteTokens(dict):
    """A byte-level tokenizer of the tokenizers library: piece of text -> ids,
    as the bytes of an array.

    Pieces repeat far more often than texts do, and each is encoded once. A
    piece whose tokens do not give back its bytes has none.
    """

    def __init__(self, spec: str, most_pieces: int = 500_000):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.encode_special_tokens = True  # Their names in a text are ordinary text.
        self.split, self.most_pieces = regex.compile(SPLIT).findall, most_pieces
        letters = _byte_letters()
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        self.bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, nr in vocabulary.items():
            if all(c in letters for c in token):
                self.bytes[nr] = bytes(letters[c] for c in token)

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        if len(self) > self.most_pieces:
            self.clear()
        split = [self.split(" " + text) for text in texts]
        new = [piece for piece in dict.fromkeys(chain.from_iterable(split)) if piece not in self]
        if new:
            self._add(new)
        return [np.frombuffer(b"".join(map(self.__getitem__, pieces)), np.int32) for pieces in split]

    def _add(self, pieces: list[str]) -> None:
        """Encode new pieces in one call, which takes less time than a call for each."""
        found = self.tokenizer.encode(pieces, is_pretokenized=True, add_special_tokens=False)
        ids, tokens = np.array(found.ids, np.int32).tobytes(), list(map(self.bytes.__getitem__, found.ids))
        counts = np.bincount(np.array(found.word_ids, np.int64), minlength=len(pieces))
        end = 0
        for piece, count in zip(pieces, counts.tolist()):
            start, end = end, end + count
            self[piece] = ids[4 * start : 4 * end] if b"".join(tokens[start:end]) == piece.encode() else b""


class PieceTokens:
    """A sentencepiece model, which puts a space before a text by itself."""

    _BYTE = re.compile("<0x([0-9A-F]{2})>")

    def __init__(self, model: bytes):
        self.model = SentencePieceProcessor(model_proto=model)
        self.bytes = [self._bytes(self.model.id_to_piece(nr)) for nr in range(self.model.get_piece_size())]

    def _bytes(self, piece: str) -> bytes:
        byte = self._BYTE.fullmatch(piece)
        return bytes.fromhex(byte[1]) if byte else piece.replace("▁", " ").encode()

    def encode(self, texts: Sequence[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


class Aligner:
    """Aligns the tokens of two tokenizers, many texts at a time."""

    def __init__(self, byte_spec: str, piece_model: bytes):
        self.a, self.b = ByteTokens(byte_spec), PieceTokens(piece_model)
        self.sizes = [np.fromiter(map(len, t.bytes), np.int64) for t in (self.a, self.b)]
        # How ids are written in the digest: with what follows them, filled up with zero bytes.
        self.names = np.array([b"%d%c" % (nr, mark) for t, marks in ((self.a, b",|"), (self.b, b",;")) for nr in range(len(t.bytes)) for mark in marks], "S8").view(np.int64)

    def align(self, texts: Sequence[str]) -> "Aligned":
        """Texts that are empty, or that a tokenizer changes, have no tokens."""
        found = [[np.array(ids, np.int32) for ids in side.encode(texts)] for side in (self.a, self.b)]
        none = np.zeros(0, np.int32)
        for nr, (text, a, b) in enumerate(zip(texts, *found)):
            whole = b" " + text.encode()
            # Pieces that the first tokenizer changes are missing from its tokens.
            if not text or self.sizes[0][a].sum() != len(whole) or b"".join(map(self.b.bytes.__getitem__, b.tolist())) != whole:
                found[0][nr] = found[1][nr] = none
        return Aligned(self, found)


class Aligned:
    """Tokens, groups and links of some texts, one text after the other.

    ``ids`` and ``counts``: token ids, and how many each text has, by
    tokenizer. ``cuts``: how many tokens end up to the end of each group.
    ``links``: positions of the tokens in each overlapping pair.
    """

    def __init__(self, aligner: Aligner, found: list[list[np.ndarray]]):
        self.aligner = aligner
        self.counts = [np.fromiter(map(len, ids), np.int64, len(ids)) for ids in found]
        self.ids = [np.concatenate([np.zeros(0, np.int64), *ids]) for ids in found]
        ends = [np.cumsum(size[ids]) for size, ids in zip(aligner.sizes, self.ids)]
        self.cuts = common_ends(*(array("q", e.tobytes()) for e in ends))
        # A link ends wherever a token of either side does.
        size = int(ends[0][-1]) + 1 if len(ends[0]) else 0
        marks = [np.zeros(size, bool) for _ in ends]
        for mark, end in zip(marks, ends):
            mark[end] = True
        at = np.flatnonzero(marks[0] | marks[1])
        self.links = [np.cumsum(mark, dtype=np.int32)[at] - mark[at] for mark in marks]

    def per_text(self, tokens_up_to: np.ndarray) -> np.ndarray:
        """How many groups or links each text has, given the first side's
        tokens up to each."""
        up_to = np.searchsorted(tokens_up_to, np.cumsum(self.counts[0]), side="right")
        return np.diff(up_to, prepend=0)

    def n_groups(self) -> np.ndarray:
        return self.per_text(self.cuts[0])

    def n_links(self) -> np.ndarray:
        return self.per_text(self.links[0] + 1)

    def digests(self) -> list[str]:
        """SHA-256 of each text's groups, written as ``a1,a2|b1;a3|b2,b3``;
        empty for a text without tokens."""
        order = np.zeros(sum(map(len, self.ids)), np.int64)
        befores = [np.concatenate([[0], cuts[:-1]]) if len(cuts) else cuts for cuts in self.cuts]
        others, first = (befores[1], self.cuts[0]), 0
        for ids, cuts, before, other, spec in zip(self.ids, self.cuts, befores, others, (self.aligner.a, self.aligner.b)):
            last = np.zeros(len(ids), np.int64)
            last[cuts - 1] = 1
            order[np.arange(len(ids)) + np.repeat(other, cuts - before)] = first + 2 * ids + last
            first += 2 * len(spec.bytes)
        ends = np.cumsum(self.counts[0] + self.counts[1])
        return [
            sha256(self.aligner.names[order[end - n : end]].tobytes().translate(None, b"\0")[:-1]).hexdigest() if n else ""
            for end, n in zip(ends, self.counts[0] + self.counts[1])
        ]

    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, pair of ids and number of links, for each pair in a text."""
        a, b = (ids[links] for ids, links in zip(self.ids, self.links))
        text = np.repeat(np.arange(len(self.counts[0])), self.n_links())
        keys, times = np.unique(text << 2 * _BITS | a << _BITS | b, return_counts=True)
        return keys >> 2 * _BITS, keys & (1 << 2 * _BITS) - 1, times


_aligners: dict[int, Aligner] = {}


def _aligner(shared) -> Aligner:
    """This process's aligner, kept between tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    key = hash(shared.value)
    if key not in _aligners:
        _aligners.clear()
        _aligners[key] = Aligner(*shared.value)
    return _aligners[key]


def _blocks(batches: Iterable[pd.DataFrame], size: int = 1 << 21) -> Iterator[tuple[list, list[str]]]:
    """Ids and texts in blocks of about ``size`` bytes, or of one longer text."""
    ids, texts, held = [], [], 0
    for batch in batches:
        for nr, text in zip(batch["doc_id"], batch["text"]):
            if texts and held + len(text) > size:
                yield ids, texts
                ids, texts, held = [], [], 0
            ids.append(None if pd.isna(nr) else int(nr))
            texts.append(text.decode("utf-8", "replace"))
            held += len(text)
    if texts:
        yield ids, texts


def _prepared(docs: DataFrame, byte_tokenizer: str, piece_model: str):
    ship_package()
    with open(byte_tokenizer, encoding="utf-8") as spec, open(piece_model, "rb") as model:
        shared = docs.sparkSession.sparkContext.broadcast((spec.read(), model.read()))
    return shared, docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))


def token_groups(docs: DataFrame, byte_tokenizer: str, piece_model: str) -> DataFrame:
    """Per document ``doc_id``, the token ids ``a_ids`` and ``b_ids``, and
    ``a_cuts`` and ``b_cuts``: how many of them end up to each common end.

    The arguments are the paths of a byte-level tokenizer file and of a
    sentencepiece model. The first encodes a text after a space, as the other
    does by itself. A text that is NULL or empty, or whose tokens do not give
    back its bytes, has empty arrays. Other columns of ``docs`` are ignored,
    and repeated rows are aligned as often as they occur.
    """
    shared, rows = _prepared(docs, byte_tokenizer, piece_model)

    def groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for ids, texts in _blocks(batches):
            found = _aligner(shared).align(texts)
            ends = np.cumsum(found.n_groups())[:-1]
            columns = {"doc_id": pd.Series(ids, dtype="Int64")}
            for side, name in enumerate("ab"):
                starts = np.cumsum(found.counts[side]) - found.counts[side]
                columns[f"{name}_ids"] = np.split(found.ids[side], starts[1:])
                columns[f"{name}_cuts"] = [c - s for c, s in zip(np.split(found.cuts[side], ends), starts)]
            yield pd.DataFrame(columns)

    return rows.mapInPandas(groups, "doc_id long, a_ids array<int>, a_cuts array<int>, b_ids array<int>, b_cuts array<int>")


_BLOCK = (
    "block long, doc_id array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, "
    "digest array<string>, held array<int>, place array<int>, times array<int>, pairs array<long>, documents array<int>"
)
_STATISTICS = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, digest string"
)


def linked_blocks(docs: DataFrame, byte_tokenizer: str, piece_model: str) -> DataFrame:
    """Aligned documents in blocks, written to shared storage.

    A block lists its distinct pairs of linked ids once, with the number of
    its documents that hold them. Its documents refer to that list, so what
    is joined later grows with the distinct pairs, not with the tokens.
    """
    shared, rows = _prepared(docs, byte_tokenizer, piece_model)

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = TaskContext.get().partitionId() << 32
        for nr, (ids, texts) in enumerate(_blocks(batches)):
            found = _aligner(shared).align(texts)
            text, pair, times = found.pairs()
            distinct, place, documents = np.unique(pair, return_inverse=True, return_counts=True)
            row = [
                first + nr, ids, found.counts[0], found.counts[1], found.n_groups(), found.n_links(),
                found.digests(), np.bincount(text, minlength=len(ids)), place, times, distinct, documents,
            ]
            yield pd.DataFrame({name.split()[0]: [value] for name, value in zip(_BLOCK.split(", "), row)})

    return stored(rows.mapInPandas(blocks, _BLOCK), "aligned")


def link_counts(blocks: DataFrame) -> DataFrame:
    """``pair``, ``documents`` and ``best`` for each pair of linked ids: in how
    many documents it occurs, and whether none of its first id's is in more."""
    each = blocks.select(F.inline(F.arrays_zip("pairs", "documents")))
    counts = each.groupBy(F.col("pairs").alias("pair")).agg(F.sum("documents").alias("documents"))
    # At most as many rows as the other vocabulary has tokens.
    of_first = Window.partitionBy(F.shiftright("pair", _BITS))
    return counts.withColumn("best", F.col("documents") == F.max("documents").over(of_first))


def translations(blocks: DataFrame) -> DataFrame:
    """:func:`link_counts` with the two ids as ``a_id`` and ``b_id``."""
    ids = F.shiftright("pair", _BITS).cast("int").alias("a_id"), F.col("pair").bitwiseAND((1 << _BITS) - 1).cast("int").alias("b_id")
    return link_counts(blocks).select(*ids, "documents", "best")


def link_statistics(docs: DataFrame, byte_tokenizer: str, piece_model: str) -> DataFrame:
    """How well the tokens of each document agree, one row per row of ``docs``.

    ``n_a``, ``n_b``: tokens; ``n_groups``: groups; ``n_links``: overlapping
    pairs of tokens; ``n_best``: links to the id that most documents link to
    that first id; ``count_sum``: documents with the same pair of ids, summed
    over the links; ``digest``: SHA-256 of the groups, to compare alignments.
    NULL, empty and changed texts are treated as in :func:`token_groups`.
    """
    blocks = linked_blocks(docs, byte_tokenizer, piece_model)
    asked = blocks.select(F.col("block").alias("asking"), F.posexplode("pairs").alias("nr", "pair"))
    counts = asked.join(link_counts(blocks), "pair").select("asking", "nr", "documents", "best")

    def summed(block: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
        row = block.iloc[0]
        documents, best = np.zeros((2, len(counts)), np.int64)
        documents[counts["nr"]], best[counts["nr"]] = counts["documents"], counts["best"]
        text = np.repeat(np.arange(len(row["doc_id"])), row["held"])
        sums = {}
        for name, value in (("n_best", best), ("count_sum", documents)):
            sums[name] = np.zeros(len(row["doc_id"]), np.int64)
            np.add.at(sums[name], text, value[row["place"]] * row["times"])
        own = {name: row[name] for name in ("n_a", "n_b", "n_groups", "n_links", "digest")}
        return pd.DataFrame({"doc_id": pd.Series(row["doc_id"], dtype="Int64"), **own, **sums})[[c.split()[0] for c in _STATISTICS.split(", ")]]

    own = blocks.drop("pairs", "documents").groupBy("block")
    return own.cogroup(counts.groupBy("asking")).applyInPandas(summed, _STATISTICS)
