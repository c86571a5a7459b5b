"""Line runs and secrets, against plain searches of every possible place."""

from __future__ import annotations

import random
import re

from viewpulse.llm import lines, secrets


def _later_copies(texts, least):
    """Lines of every run with enough words whose content occurs earlier."""
    seen, gone = set(), {i: set() for i in range(len(texts))}
    for doc, text in enumerate(texts):
        rows = [(nr, line) for nr, line in enumerate((text or "").split("\n")) if line.split()]
        for start in range(len(rows)):
            for end in range(start + 1, len(rows) + 1):
                run = tuple(line for _, line in rows[start:end])
                if sum(len(line.split()) for line in run) < least:
                    continue
                if run in seen:
                    gone[doc] |= {nr for nr, _ in rows[start:end]}
                seen.add(run)
    return {i: sorted(g) for i, g in gone.items()}


def test_deleted_lines_are_those_of_all_later_copies(spark):
    rng = random.Random(4)
    pool = ["", " ", "a", "b", "c d", "e f g", "h i j k l", "m " * 11]
    texts = ["\n".join(rng.choices(pool, k=rng.randint(0, 14))) for _ in range(60)] + [None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.deleted_lines for r in lines.drop_repeated_lines(docs, least_words=10).collect()}
    want = _later_copies(texts, 10)
    assert any(want.values()) and got == want


def test_pattern_spans_equal_a_search_of_each_text(spark):
    # The credentials are random strings, made up for the test.
    rng = random.Random(5)
    bits = ["password", "TOKEN", "api_key", "Api-Key", "secret", "=", ":", " ", '"', "'", "é😀", "AKIA", "\n", "x", ".", "-"]
    some = lambda: rng.choice(bits) if rng.random() < 0.7 else "".join(rng.choices("0123456789abcdefABCDEF", k=rng.randint(1, 30)))
    texts = ["".join(some() for _ in range(rng.randint(0, 60))) for _ in range(600)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = 0
    for row in secrets.secret_spans(docs).collect():
        want = []
        for nr, (kind, pattern, least) in enumerate(secrets.KINDS):
            for m in re.finditer(pattern, texts[row.doc_id]):
                if len(m[2] if kind == "assign" else m[0]) >= least:
                    want.append((m.start(), nr, f"{kind}:{m.start()}:{m.end()}"))
        assert row.by_pattern == ",".join(s for _, _, s in sorted(want))
        found += len(want)
    assert found > 100
