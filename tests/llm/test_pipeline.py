"""All stages in a row, from odd documents to packed sequences."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from viewpulse.llm.common import stored

SCHEMA = "doc_id long, text string, lang string, source string, block string"


def _documents(labelled: bool) -> list[tuple]:
    """Made-up documents: 40 different ones, copies, and odd rows."""
    rng = random.Random(6)
    words = {x: ["".join(rng.choices(of, k=rng.randint(3, 8))) for _ in range(300)] for x, of in {"aa": "abcdeilm", "bb": "nopqrstu"}.items()}
    rows = []
    for nr in range(40):
        lang = ("aa", "bb")[nr % 2]
        text = " ".join(rng.choices(words[lang], k=12000 if nr == 3 else 120))
        rows.append((nr, text, lang if labelled else None, ("web", "books", None)[nr % 3], "x"))
    copy = rows[5]
    rows += [copy, (50, copy[1], None, "web", None), (51, copy[1].replace(" ", "\n"), None, None, None)]
    return rows + [(60, None, None, None, None), (61, "", "aa", "web", None), (62, "12 ½", None, "web", None), (63, rows[3][1] + " x", None, "web", None)]


@pytest.mark.parametrize("labelled", [True, False])
def test_every_different_document_is_packed(spark, scratch, labelled):
    spark.createDataFrame(_documents(labelled), SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    docs, kept = spark.read.parquet(f"{scratch}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, scratch), "stage")
        kept[name] = sorted((r.doc_id for r in docs.collect()), key=str)
        assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")]
    assert set(range(40)) <= set(kept["language"]) and not {60, 61, 62} & set(kept["language"])
    # One row of each content stays, and the near copy joins its original.
    assert len(kept["exact copies"]) == 41 and len(kept["near copies"]) == 40
    pieces = corpus_pipeline.run(spark, scratch)
    assert {r.doc_id for r in pieces.select("doc_id").distinct().collect()} == set(kept["mix"]) and kept["mix"]


def test_no_documents(spark, scratch):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
