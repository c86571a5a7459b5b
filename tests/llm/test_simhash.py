"""SimHash fingerprints and links, against every pair compared."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from viewpulse.llm import simhash
from viewpulse.llm.components import components


def _groups(nodes, links):
    group = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return group


def test_fingerprint_is_the_majority_of_bits():
    text = "The quick brown fox, the quick brown dog"
    words = text.lower().split()
    hashes = [xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(len(words) - 2)]
    want = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))
    assert simhash.fingerprint(text.encode()) == want
    assert simhash.fingerprint(b" \n") == 0
    assert simhash.fingerprint(b"One two") == xxh64_intdigest(b"one two", 42)


@pytest.mark.parametrize("distance,parts", [(2, 3), (3, 3), (1, 2)])
def test_links_equal_all_pairs_compared(spark, distance, parts):
    """Random values, a crowd around one of them, and chains."""
    rng = random.Random(distance)
    values = {rng.getrandbits(64) for _ in range(300)}
    centre = rng.getrandbits(64)
    values |= {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))) for _ in range(600)}
    values = sorted(values)
    links = [(i, j) for i, j in combinations(range(len(values)), 2) if (values[i] ^ values[j]).bit_count() <= distance]
    rows = [(simhash.signed(v), i) for i, v in enumerate(values)]
    found = simhash.close_pairs(spark.createDataFrame(rows, "print long, node long"), distance, parts)
    pairs = {(r.a, r.b) for r in found.collect()}
    assert all((values[a] ^ values[b]).bit_count() <= distance for a, b in pairs)
    assert _groups(range(len(values)), pairs) == _groups(range(len(values)), links)


def test_cheapest_radii_against_every_choice():
    costs = np.random.default_rng(1).random((50, 3, 3))
    radii, cost = simhash.cheapest_radii(costs, 0)
    every = [(a, b, -a - b) for a in (-1, 0, 1) for b in (-1, 0, 1) if abs(a + b) <= 1]
    for row in range(50):
        assert cost[row] == pytest.approx(min(sum(costs[row, p, r + 1] for p, r in enumerate(c)) for c in every))
        assert sum(radii[row]) == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3), (160, 159)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 161)}


def test_near_copies_of_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(3000))
    rows = [(1, None, "p"), (2, "", "p"), (3, long, "p"), (4, long + " end", "p"), (5, "Other text here", "p"), (None, "x", "p")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, print string")
    got = {r.doc_id: r.component_id for r in simhash.near_copies(docs).collect()}
    assert got == {1: 1, 2: 1, 3: 3, 4: 3, 5: 5, None: None}
    kept = simhash.drop_near_copies(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {1, 3, 5, None}
    assert simhash.near_copies(docs.limit(0)).count() == 0
