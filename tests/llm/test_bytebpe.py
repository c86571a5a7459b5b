"""Byte-level BPE against the tiktoken library, and exact round trips."""

from __future__ import annotations

import random

import pytest
import tiktoken

from viewpulse.llm.bytebpe import SPLIT, ByteBPE, TextEncoder, Transducer, decode, read_ranks
from viewpulse.llm.queries import tokenizer_path

TEXTS = [
    None, "", " ", "It's a test, isn't it?  Two  spaces\n\n end ", "ÉCOLE İstanbul ΣΑΣ 你好 👩‍👩‍👧", "<|endoftext|> is text",
    "a" * 5000, " " * 700 + "x", "=-" * 999, "word " * 5000, "same", "same", "\x00\x01 ½²①",
]


@pytest.fixture(scope="module")
def path() -> str:
    return tokenizer_path("byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def library(path):
    return tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=read_ranks(path), special_tokens={})


def test_ids_equal_the_library_s(path, library):
    ranks, rng = read_ranks(path), random.Random(4)
    encoder = TextEncoder(ranks, most_pieces=100)
    encoder.transducer.most_states = 300  # Forgets many times on the way.
    tokens = list(ranks)
    texts = [t or "" for t in TEXTS]
    texts += ["".join(rng.choice("abeiou th-= \n0'") for _ in range(rng.randint(1, 40))) for _ in range(1500)]
    texts += [b"".join(rng.choices(tokens, k=rng.randint(1, 6))).decode("utf-8", "ignore") for _ in range(1500)]
    for text in texts:
        ids = encoder.encode(text).tolist()
        assert ids == library.encode_ordinary(text)
        assert decode(encoder.transducer.tokens, ids, size=3) == text


def test_tokens_that_merging_never_makes():
    # "abc" merges as a + bc, so "ab" + "c" is never met; "xyz" is no merge of its parts.
    ranks = {bytes([b]): b for b in range(256)} | {b"bc": 256, b"ab": 257, b"abc": 258, b"xyz": 259}
    library = tiktoken.Encoding("small", pat_str=r"\S+", mergeable_ranks=ranks, special_tokens={})
    transducer, rng = Transducer(ranks), random.Random(1)
    for _ in range(2000):
        piece = "".join(rng.choice("abcxyz") for _ in range(rng.randint(1, 9)))
        assert list(transducer.encode(piece.encode())) == library.encode_ordinary(piece)


def test_columns(spark, path, library):
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(TEXTS)], "doc_id long, text string, decoded string")
    vocabulary = ByteBPE(spark, path)
    rows = vocabulary.decoded(vocabulary.encoded(docs, into="own"), ids="own", into="back").orderBy("doc_id").collect()
    assert [r.own for r in rows] == [library.encode_ordinary(t or "") for t in TEXTS]
    assert [r.back for r in rows] == [t or "" for t in TEXTS]
    assert {r.decoded for r in rows} == {"kept"}
    assert vocabulary.encoded(docs, back="text").filter("text is null").count() == 0
    cut = spark.createDataFrame([(library.encode_ordinary("👩")[:1],), (None,)], "ids array<int>")
    assert {r.decoded for r in vocabulary.decoded(cut).collect()} == {"�", ""}
    assert vocabulary.encoded(docs.limit(0)).count() == 0
