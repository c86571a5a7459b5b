"""Token ids of whole texts, with the encodings of words kept per process.

White space always ends a token here, so a text's ids are those of its words
in a row. Words repeat far more often than texts do: each process encodes a
word once and then looks it up.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from viewpulse.llm.common import ship_package

#: A word ending in ASCII punctuation: the tokenizer always parts the two
#: here, except at an apostrophe.
_TAIL = re.compile(r"(.*[^\W\d_])([!-&(-/:-@\[-`{-~]+)", re.DOTALL)
_WHITE = re.compile(rb"[ \t-\r]")
_END = b"\n"


class WordEncoder(dict):
    """Word -> row of its ids. ``encode`` gives the ids of whole texts.

    For tokenizers that lower-case and drop white space. When the table holds
    ``most_words``, the half met last is forgotten: frequent words come early.
    """

    def __init__(self, tokenizer: str, end_id: int, most_words: int = 1 << 20):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.model = self.tokenizer.model
        self.end_id, self.most_words = end_id, most_words
        self.ids = np.array([end_id], np.uint32)
        self.starts, self.sizes = np.zeros(1, np.int64), np.ones(1, np.int64)
        self.pending: list[bytes] = []
        self[_END] = 0

    def __missing__(self, word: bytes) -> int:
        self[word] = row = len(self)
        self.pending.append(word)
        return row

    def _forget(self) -> None:
        if len(self) > self.most_words:
            kept = self.most_words // 2
            for word in list(self)[kept:]:
                del self[word]
            self.ids, self.sizes = self._ids_of(np.arange(kept)), self.sizes[:kept].copy()
            self.starts = np.cumsum(self.sizes) - self.sizes

    def _ids_of(self, rows: np.ndarray) -> np.ndarray:
        """The ids of the words in these rows, one after the other."""
        sizes = self.sizes[rows]
        ends = np.cumsum(sizes)
        return self.ids[np.repeat(self.starts[rows] - ends + sizes, sizes) + np.arange(sizes.sum())]

    def _encoded(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _add(self, rows: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> None:
        self.starts[rows], self.sizes[rows] = len(self.ids) + np.cumsum(sizes) - sizes, sizes
        self.ids = np.concatenate([self.ids, ids])

    def _learn(self) -> None:
        """Encode the words met for the first time."""
        rows, found, others, joined = [], [], [], []
        for word in self.pending:  # grows as stems and tails are looked up
            if word.isalpha():  # ASCII letters: one token run as it stands
                rows.append(self[word])
                found.append([t.id for t in self.model.tokenize(word.decode())])
            elif not word[-1:].isalnum() and (m := _TAIL.fullmatch(word.decode("utf-8", "replace"))):
                joined.append((self[word], self[m[1].encode()], self[m[2].encode()]))
            else:
                others.append(word)
        rows += [self[word] for word in others]
        found += self._encoded([word.decode("utf-8", "replace") for word in others])
        more = np.zeros(len(self) - len(self.sizes), np.int64)
        self.starts, self.sizes = np.concatenate([self.starts, more]), np.concatenate([self.sizes, more])
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        self._add(np.array(rows, np.int64), sizes, np.fromiter(chain.from_iterable(found), np.uint32, sizes.sum()))
        if joined:
            whole, *parts = np.array(joined).T
            parts = np.stack(parts, axis=1)
            self._add(whole, self.sizes[parts].sum(axis=1), self._ids_of(parts.ravel()))
        self.pending = []

    def _pieces(self, text: bytes, size: int = 1 << 22) -> Iterator[list[bytes]]:
        """The words of a text, in pieces that fit in memory."""
        at = 0
        while len(text) - at > size and (gap := _WHITE.search(text, at + size)):
            yield text[at : gap.start()].split()
            at = gap.start()
        yield (text[at:] if at else text).split()

    def _looked_up(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        rows = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        if self.pending:
            self._learn()
        return self._ids_of(rows), self.sizes[rows]

    def encode(self, texts: Iterable[bytes], size: int = 1 << 21) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids of the texts in a row, each with the end id, and ids per text;
        one result for about ``size`` bytes of texts, or for one longer text."""
        words: list[bytes] = []
        counts: list[int] = []
        held = 0

        def flush():
            ids, sizes = self._looked_up(words)
            per_text = np.add.reduceat(sizes, np.cumsum([0, *counts[:-1]])) if counts else sizes
            self._forget()
            return ids, per_text

        for text in texts:
            if len(text) > size or b"<|" in text:
                if counts:
                    yield flush()
                    words, counts, held = [], [], 0
                yield self._alone(text)
                continue
            own = text.lower().split()
            words += own
            words.append(_END)
            counts.append(len(own) + 1)
            held += len(text)
            if held > size:
                yield flush()
                words, counts, held = [], [], 0
        if counts:
            yield flush()

    def _alone(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """One long text, or one that may hold the name of a special token,
        whose case matters."""
        if b"<|" in text:
            ids = np.array(self._encoded([text.decode("utf-8", "replace")])[0], np.uint32)
        else:
            ids = np.concatenate([self._looked_up(words)[0] for words in self._pieces(text.lower())])
            self._forget()
        return np.append(ids, np.uint32(self.end_id)), np.array([len(ids) + 1])


_encoders: dict[tuple[int, int], WordEncoder] = {}


def encoder(tokenizer: str, end_id: int) -> WordEncoder:
    """This process's encoder, kept between tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    key = (hash(tokenizer), end_id)
    if key not in _encoders:
        _encoders[key] = WordEncoder(tokenizer, end_id)
    return _encoders[key]


def shared_tokenizer(spark: SparkSession, path: str):
    """The tokenizer file's content as a broadcast, so that only the driver
    needs the file. Such files hold a vocabulary of fixed size."""
    ship_package()
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())
