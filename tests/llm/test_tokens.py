"""Token ids, files and packed sequences: exact round trips."""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from viewpulse.llm import packing, tokenfiles
from viewpulse.llm.common import shared_folder
from viewpulse.llm.queries import tokenizer_path
from viewpulse.llm.tokens import WordEncoder

TEXTS = [
    None, "", " ", "It's a—, b,'s 2²! ÉCOLE, İstanbul ΣΑΣ", "tok<|endoftext|>A <|ENDOFTEXT|>",
    "a a̸, ́x ≠", "'re're,'S don't!'t end.", "word " * 5000, "x" * 3000, "same", "same",
]


@pytest.fixture(scope="module")
def ids():
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return [np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1], "<u4") for t in TEXTS]


@pytest.fixture()
def docs(spark):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, place string")


def test_words_looked_up_give_the_tokenizer_s_ids(ids):
    with open(tokenizer_path(), encoding="utf-8") as f:
        encoder = WordEncoder(f.read(), 1, most_words=8)
    for _ in range(2):
        got = [own for flat, n in encoder.encode([(t or "").encode() for t in TEXTS], size=50) for own in np.split(flat, np.cumsum(n)[:-1])]
        assert all(np.array_equal(a, b) for a, b in zip(got, ids)) and len(got) == len(ids)


def test_files_round_trip(spark, docs, ids):
    path = tokenfiles.write_tokens(docs, shared_folder(docs, "test"), tokenizer_path())
    assert [r.tokens for r in tokenfiles.read_tokens(spark, path).orderBy("doc_id").collect()] == [i.tolist() for i in ids]
    starts = np.cumsum([0, *map(len, ids)])
    index = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in tokenfiles.token_index(spark, path).collect()}
    assert index == {i: (starts[i], len(t), crc32(t.tobytes())) for i, t in enumerate(ids)}
    empty = tokenfiles.write_tokens(docs.limit(0), shared_folder(docs, "test"), tokenizer_path())
    assert tokenfiles.token_index(spark, empty).count() == 0


def test_packed_pieces_cover_every_id_once(docs, ids):
    pieces = packing.pack(docs, tokenizer_path(), length=64).toPandas().sort_values(["sequence_id", "offset"])
    for doc, own in pieces.groupby("doc_id"):
        own = own.sort_values("start")
        assert own.start.tolist() == [0, *own.length.cumsum()[:-1]] and own.length.sum() == len(ids[doc])
        assert all(crc32(ids[doc][r.start : r.start + r.length].tobytes()) == r.ids_crc32 for r in own.itertuples())
    for _, own in pieces.groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]]
        assert own.length.sum() in {1 << b for b in range(7)}
    assert packing.pack(docs.limit(0), tokenizer_path()).count() == 0


def test_hilbert_curve_visits_neighbours():
    cells = np.array([(x, y, z) for x in range(8) for y in range(8) for z in range(8)])
    key = packing.hilbert_key(cells, 3)
    assert sorted(key) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(key)], axis=0)).sum(axis=1) == 1).all()
