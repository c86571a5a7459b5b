"""Byte-level BPE over whole texts: token ids, and texts back from ids.

The merge ranks are compiled into a finite-state transducer that reads bytes
and writes token ids. A token is written as soon as no longer one could still
change where the text before it is cut, so a state holds few bytes. States are made when a
text first needs them and forgotten when there are too many.
"""

from __future__ import annotations

import base64
import codecs
import os
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.llm.common import ship_package, unused

#: How texts are split; each match is encoded by itself.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_NEVER = 1 << 62


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a file of lines ``base64 id``."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(nr) for token, nr in map(bytes.split, filter(bytes.strip, f))}


class Transducer:
    """Encodes pieces of text by merge ranks, in time linear in their length.

    A state holds the bytes read since the last token written and, for each
    length of these, the set of places where their tokens end, as bits. The
    last token written matters only to a token that starts right after it.
    """

    def __init__(self, ranks: Mapping[bytes, int], most_states: int = 600_000):
        self.ranks, self.most_states = ranks, most_states
        self.longest = max(map(len, ranks), default=1)
        self.starts = {t[:n] for t in ranks for n in range(1, len(t))}
        self.sides: dict[int, tuple | None] = {}
        self.tokens = {nr: token for token, nr in ranks.items()}
        self._forget()

    def _forget(self) -> None:
        self.apart: dict[tuple[int, int], bool] = {}
        self.states: list[tuple[bytes, tuple[int, ...]]] = [(b"", (1,))]
        self.numbers: dict[tuple[bytes, tuple[int, ...]], int] = {self.states[0]: 0}
        self.edges: dict[int, tuple[int | None, int, tuple[int, ...]]] = {}
        self.others: dict[int, tuple[int | None, int, tuple[int, ...]]] = {}

    def _merges(self, token: bytes) -> list[bytes] | None:
        """The two parts whose merge makes ``token``, or None where merging
        its bytes ends elsewhere."""
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            rank, i = min((self.ranks.get(a + b, _NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == _NEVER:
                return None
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _side(self, nr: int) -> tuple[list, list] | None:
        """What stands at the right and at the left end of a token while it is
        being merged, each with the rank of the merge that absorbs it. None
        for a token that merging never makes."""
        if nr not in self.sides:
            token = self.tokens[nr]
            right, left = [(token, _NEVER)], [(token, _NEVER)]
            made = len(token) == 1 or self._merges(token) is not None
            for end, side in ((-1, right), (0, left)):
                part = token
                while made and len(part) > 1:
                    inner = self._merges(part)[end]
                    side.append((inner, self.ranks[part]))
                    part = inner
            self.sides[nr] = (right, left) if made else None
        return self.sides[nr]

    def _stay_apart(self, key: tuple[int, int]) -> bool:
        """Whether merging the bytes of two tokens gives the same two again:
        no merge across the border comes before those that absorb its parts."""
        rank, left = self.ranks.get, self._side(key[1])[1]
        self.apart[key] = True
        for a, until_a in self._side(key[0])[0]:
            for b, until_b in left:
                r = rank(a + b)
                if r is not None and r < until_a and r <= until_b:
                    self.apart[key] = False
        return self.apart[key]

    def _ids(self, text: bytes, cuts: int) -> tuple[int, ...]:
        """The tokens of ``text`` that end at ``cuts``."""
        places = [i for i in range(cuts.bit_length()) if cuts >> i & 1]
        return tuple([self.ranks[text[a:b]] for a, b in zip(places, places[1:])])

    def _step(self, edge: int, first: int = 0) -> tuple[int | None, int, tuple[int, ...]]:
        """Make a transition: the token that starts where the held bytes do,
        if it relies on one, the next state and the ids to write. With
        ``first`` = 1, the one for when that token cannot follow."""
        held, cuts = self.states[edge >> 8]
        text = held + (edge & 255).to_bytes()
        size, own, common, whole = len(text), 0, -1, None
        for at in range(max(0, size - self.longest), size):
            rest = text[at:]
            if rest in self.starts:
                common &= cuts[at]  # A later token may start here.
            if own or at < first or (nr := self.ranks.get(rest)) is None or not self._side(nr):
                continue
            if at:
                key = self.ranks[text[(cuts[at] ^ 1 << at).bit_length() - 1 : at]], nr
                if not (self.apart[key] if key in self.apart else self._stay_apart(key)):
                    continue
            else:
                whole = nr
            own = cuts[at] | 1 << size
        if not own:
            raise ValueError(f"no token for the last of the bytes {text!r}")
        # What all ways to go on have in common is settled and can be written.
        settled = (common & own).bit_length() - 1
        done = self._ids(text, cuts[settled] if settled < size else own) if settled else ()
        state = text[settled:], tuple([c >> settled for c in (*cuts, own)[settled:]])
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append(state)
        found = whole, self.numbers[state] << 8, done
        (self.others if first else self.edges)[edge] = found
        return found

    def encode(self, piece: bytes) -> tuple[int, ...]:
        """The ids of one piece of text; of one that is a token, its id."""
        if piece in self.ranks:
            return (self.ranks[piece],)
        if len(self.edges) + len(self.apart) > self.most_states:
            self._forget()
        edges, apart, state, left, ids = self.edges.get, self.apart, 0, None, ()
        for byte in piece:
            edge = state | byte
            whole, state, done = edges(edge) or self._step(edge)
            if whole is not None and left is not None:
                key = left, whole
                if not (apart[key] if key in apart else self._stay_apart(key)):
                    _, state, done = self.others.get(edge) or self._step(edge, 1)
            if done:
                ids += done
                left = done[-1]
        held, cuts = self.states[state >> 8]
        return ids + self._ids(held, cuts[-1])


class TextEncoder(dict):
    """Piece of text -> its ids; each piece is encoded when first met."""

    _BORDER = regex.compile(r"(?<=\S)\s")

    def __init__(self, ranks: Mapping[bytes, int], split: str = SPLIT, most_pieces: int = 400_000):
        super().__init__()
        self.transducer, self.most_pieces = Transducer(ranks), most_pieces
        self.pieces = regex.compile(split).findall

    def __missing__(self, piece: str) -> tuple[int, ...]:
        ids = self.transducer.encode(piece.encode())
        if len(piece) <= 64:
            self[piece] = ids
        return ids

    def _blocks(self, text: str, size: int = 1 << 20) -> Iterator[str]:
        """The text in blocks; no piece goes from a word into white space."""
        at = 0
        while len(text) - at > size and (border := self._BORDER.search(text, at + size)):
            yield text[at : border.start()]
            at = border.start()
        yield text[at:] if at else text

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text."""
        if len(self) > self.most_pieces:
            self.clear()
        parts = [
            np.fromiter(chain.from_iterable(map(self.__getitem__, self.pieces(block))), np.int32)
            for block in self._blocks(text)
        ]
        return parts[0] if len(parts) == 1 else np.concatenate(parts)


def decode(tokens: Mapping[int, bytes], ids: Sequence[int], size: int = 1 << 16) -> str:
    """The text of ids, decoded block by block. The decoder is a state machine
    that waits for the rest of a character cut by a block or token; bytes that
    are no UTF-8 give U+FFFD."""
    text = codecs.getincrementaldecoder("utf-8")("replace")
    parts = [text.decode(b"".join(map(tokens.__getitem__, ids[at : at + size]))) for at in range(0, len(ids), size)]
    return "".join([*parts, text.decode(b"", final=True)])


_made: dict[Callable, tuple] = {}


def _kept(make: Callable, shared, *more):
    """What ``make`` gives for a broadcast value, kept by this process between
    tasks; the value of another broadcast replaces it."""
    key = hash(frozenset(shared.value.items())), *more
    if make not in _made or _made[make][0] != key:
        _made[make] = key, make(shared.value, *more)
    return _made[make][1]


def _tokens(ranks: Mapping[bytes, int]) -> dict[int, bytes]:
    return {nr: token for token, nr in ranks.items()}


class ByteBPE:
    """A vocabulary of merge ranks, ready for use in columns.

    ``path`` is a file of lines ``base64 id``, read where Spark's driver runs
    and sent to the tasks; it holds a vocabulary of fixed size.
    """

    def __init__(self, spark: SparkSession, path: str, split: str = SPLIT):
        ship_package()
        self.shared, self.split = spark.sparkContext.broadcast(read_ranks(path)), split

    def encoded(self, df: DataFrame, text: str = "text", into: str = "ids", back: str | None = None) -> DataFrame:
        """``df`` with the token ids of ``text`` as ``into``, which replaces a
        column of that name. A NULL or empty text has no ids. Names of special
        tokens inside a text are ordinary text. ``back`` names a column for
        the text decoded from the ids, to see that nothing was lost."""
        shared, split = self.shared, self.split

        @F.arrow_udf("ids array<int>, back string")
        def ids(column: pa.Array) -> pa.Array:
            encoder = _kept(TextEncoder, shared, split)
            found, texts = [], []
            for text in column:
                found.append(encoder.encode(text.as_buffer().to_pybytes().decode("utf-8", "replace")))
                texts.append(decode(encoder.transducer.tokens, found[-1].tolist()) if back else None)
            offsets = np.cumsum([0, *map(len, found)]).astype(np.int32)
            own = pa.ListArray.from_arrays(offsets, np.concatenate([np.empty(0, np.int32), *found]))
            return pa.StructArray.from_arrays([own, pa.array(texts, pa.string())], ["ids", "back"])

        name = unused(df, "encoded")
        # Spark repeats a deterministic function for each column that uses it.
        rows = df.withColumn(name, ids.asNondeterministic()(F.coalesce(F.col(text), F.lit("")).cast("binary")))
        parts = {into: F.col(f"{name}.ids")} | ({back: F.col(f"{name}.back")} if back else {})
        return rows.withColumns(parts).drop(name)

    def decoded(self, df: DataFrame, ids: str = "ids", into: str = "decoded") -> DataFrame:
        """``df`` with the text of the token ids as ``into``. NULL ids give an
        empty text."""
        shared = self.shared

        @F.arrow_udf("string")
        def texts(column: pa.Array) -> pa.Array:
            tokens = _kept(_tokens, shared)
            return pa.array([decode(tokens, own.values.to_numpy().tolist() if own.is_valid else []) for own in column], pa.string())

        return df.withColumn(into, texts(ids))
