"""Aligned tokens against a plain comparison of every pair of byte ranges."""

from __future__ import annotations

import random
from array import array
from collections import Counter
from hashlib import sha256
from itertools import accumulate

import pytest

from viewpulse.llm import alignment
from viewpulse.llm.queries import tokenizer_path

TEXTS = [
    None, "", " ", "The  view, isn't it?\n\nTwo lines", "ÉCOLE İstanbul ΣΑΣ 你好 👩‍👩‍👧", "<|endoftext|></s> is text", "▁ is changed",
    "a" * 400, "word " * 900, "same text", "same text", "\x00\x01 ½²①",
]


@pytest.fixture(scope="module")
def paths() -> tuple[str, str]:
    return tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(None, "no id", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, block string").repartition(3)


def test_common_ends():
    rng = random.Random(2)
    for _ in range(300):
        size = rng.randint(1, 60)
        ends = [sorted({*rng.sample(range(1, size + 1), rng.randint(0, size)), size}) for _ in "ab"]
        common = sorted(set(ends[0]) & set(ends[1]))
        found = alignment.common_ends(*(array("q", e) for e in ends))
        assert [f.tolist() for f in found] == [[e.index(c) + 1 for c in common] for e in ends]
    assert [len(f) for f in alignment.common_ends(array("q"), array("q"))] == [0, 0]


def test_common_ends_of_long_stretches():
    for stretch in (31, 32, 33, 64, 95, 500):
        a = [*range(1, stretch + 1), stretch + 2, stretch + 5, *range(stretch + 6, 2 * stretch + 6)]
        b = [*range(1, stretch + 1), stretch + 3, stretch + 4, stretch + 5, *range(stretch + 6, 2 * stretch + 6)]
        common = [e for e in a if e in set(b)]
        found = alignment.common_ends(array("q", a), array("q", b))
        assert [f.tolist() for f in found] == [[e.index(c) + 1 for c in common] for e in (a, b)]


def test_pieces_are_encoded_together_as_each_alone(paths):
    tokens = alignment.ByteTokens(open(paths[0], encoding="utf-8").read(), most_pieces=5)
    texts = [text or "" for text in TEXTS]
    for _ in range(2):
        each = [tokens.tokenizer.encode(f" {text}", add_special_tokens=False).ids for text in texts]
        assert [ids.tolist() for ids in tokens.encode(texts)] == each
    tokens.clear()
    tokens.bytes = [b"?"] * len(tokens.bytes)
    assert [len(ids) for ids in tokens.encode(["changed text"])] == [0]


def _plain(paths, text: str | None) -> tuple | None:
    """Token ids, groups as written, and every pair of overlapping tokens."""
    aligner = alignment.Aligner(open(paths[0], encoding="utf-8").read(), open(paths[1], "rb").read())
    a = aligner.a.tokenizer.encode(f" {text}", add_special_tokens=False).ids if text else []
    b = aligner.b.model.encode(text) if text else []
    tokens = [[side.bytes[i] for i in ids] for side, ids in ((aligner.a, a), (aligner.b, b))]
    if not text or any(b"".join(t) != f" {text}".encode() for t in tokens):
        return None
    ends = [list(accumulate(map(len, t))) for t in tokens]
    links = [
        (i, j) for i, end_a, own_a in zip(a, ends[0], tokens[0]) for j, end_b, own_b in zip(b, ends[1], tokens[1])
        if end_a - len(own_a) < end_b and end_b - len(own_b) < end_a
    ]
    groups, before = [], 0
    for end in sorted(set(ends[0]) & set(ends[1])):
        groups.append("|".join(",".join(str(i) for i, e in zip(ids, own) if before < e <= end) for ids, own in zip((a, b), ends)))
        before = end
    return len(a), len(b), groups, links


def test_statistics_of_every_document(docs, paths):
    plain = {i: _plain(paths, t) for i, t in [*enumerate(TEXTS), (None, "no id")]}
    counts = Counter(link for p in plain.values() if p for link in set(p[3]))
    best = {a: max(n for (other, _), n in counts.items() if other == a) for a, _ in counts}
    want = {
        i: (0, 0, 0, 0, 0, 0, "") if p is None else (
            p[0], p[1], len(p[2]), len(p[3]), sum(counts[k] == best[k[0]] for k in p[3]), sum(counts[k] for k in p[3]),
            sha256(";".join(p[2]).encode()).hexdigest())
        for i, p in plain.items()
    }
    assert want[0] == want[1] == want[6] == (0, 0, 0, 0, 0, 0, "") and want[3][3] > want[3][2] > 5
    found = alignment.link_statistics(docs, *paths).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == want and len(found) == len(want)
    assert alignment.link_statistics(docs.limit(0), *paths).count() == 0


def test_groups_and_translations(docs, paths):
    rows = {r.doc_id: r for r in alignment.token_groups(docs, *paths).collect()}
    for nr in (3, 4, 8):
        _, _, groups, _ = _plain(paths, TEXTS[nr])
        row = rows[nr]
        cuts = zip([0, *row.a_cuts], row.a_cuts, [0, *row.b_cuts], row.b_cuts)
        assert groups == [
            ",".join(map(str, row.a_ids[a:to_a])) + "|" + ",".join(map(str, row.b_ids[b:to_b])) for a, to_a, b, to_b in cuts]
    assert rows[0].a_ids == rows[1].b_cuts == []
    both = docs.filter("text = 'same text'")
    pairs = alignment.translations(alignment.linked_blocks(both, *paths)).collect()
    assert pairs and {(r.documents, r.best) for r in pairs} == {(2, True)}
