"""Exact copies: which row stays, odd rows, and clashing digests."""

from __future__ import annotations

from pyspark.sql import functions as F

from viewpulse.llm import exact

ROWS = [
    (1, "a b", "x"), (2, "a  b\n", "x"), (3, "ab", None), (4, None, "x"), (5, "", "y"), (6, " \t", "y"),
    (7, "a b", "x"), (8, "c", "x"), (9, "d" * 100_000, "x"), (10, "d" * 100_000, "x"), (None, "c", "x"),
]
WANT = {1: 2, 2: 2, 3: 2, 4: 6, 5: 6, 6: 6, 7: 7, 8: 8, 9: 9, 10: 9, None: 8}


def _docs(spark, rows=ROWS):
    # The last column has a name that the operator uses too.
    return spark.createDataFrame(rows, "doc_id long, text string, digest string")


def test_longest_then_smallest_id_stays(spark):
    got = exact.copy_groups(_docs(spark)).collect()
    assert {r.doc_id: r.keep_id for r in got} == WANT
    assert {r.doc_id: r.group_size for r in got} == {i: list(WANT.values()).count(k) for i, k in WANT.items()}
    assert all(r.kept == (r.doc_id == r.keep_id) for r in got)


def test_contents_are_compared_when_digests_clash(spark):
    short = lambda content: F.substring(F.sha2(content, 256), 1, 0)
    got = exact.copy_groups(_docs(spark), digest=short).collect()
    assert {r.doc_id: r.keep_id for r in got} == WANT and len(got) == len(ROWS)


def test_kept_documents_keep_their_columns(spark):
    got = exact.drop_copies(_docs(spark))
    assert got.columns == ["doc_id", "text", "digest"]
    assert sorted(r.doc_id for r in got.collect()) == sorted({k for k in WANT.values()})


def test_empty_table(spark):
    assert exact.copy_groups(_docs(spark, [])).count() == 0
    assert exact.drop_copies(_docs(spark, [])).count() == 0


def test_a_document_loaded_twice_stays_once(spark):
    rows = [(1, "a b", "x"), (1, "a b", "x"), (1, "a  b", "x"), (None, "c", "y"), (None, "c", "y"), (2, "ab", "z"), (1, "d", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = [tuple(r) for r in exact.drop_copies(docs).collect()]
    assert sorted(got, key=str) == [(1, "a  b", "x"), (1, "d", "x"), (None, "c", "y")]
