"""Exact deduplication: of documents with equal content, one stays.

Two texts are equal when they agree after all ASCII white space is deleted.
Copies are combined in three steps, each of which groups by the full content
and not only by its digest: within each task, across tasks per salt, and
across salts. A group that holds a large share of all rows therefore reaches
a reducer as one row per task.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewpulse.llm.common import SPACE, stored, text_of, unused

LAST_ID = 2**63 - 1
# A rank is the text's length times this, plus how far the id lies below LAST_ID.
_STEP = Decimal(2**64)


def sha256(content: Column) -> Column:
    return F.sha2(content, 256)


def _keyed(docs: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    content = F.regexp_replace(text_of("text"), SPACE, "")
    return docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)).alias("id"),
        F.length(text_of("text")).alias("n_chars"),
        content.alias("content"),
    ).withColumn("digest", digest(F.col("content")))


def _winners(rows: DataFrame, salts: int) -> DataFrame:
    """Per digest and content: rows and the highest rank."""
    below = F.lit(Decimal(LAST_ID)) - F.col("id").cast("decimal(20,0)")
    rank = F.col("n_chars").cast("decimal(12,0)") * F.lit(_STEP) + below
    return (
        rows.withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(salts)))
        .groupBy("salt", "digest", "content")
        .agg(F.count("*").alias("size"), F.max(rank).alias("rank"))
        .repartition("digest")
        .groupBy("digest", "content")
        .agg(F.sum("size").alias("size"), F.max("rank").alias("rank"))
    )


def _kept_id(rank: str) -> Column:
    return (F.lit(Decimal(LAST_ID)) - F.col(rank) % F.lit(_STEP)).cast("long")


def _id_or_null(name: str) -> Column:
    return F.nullif(F.col(name), F.lit(LAST_ID))


def _groups(
    docs: DataFrame, salts: int, digest: Callable[[Column], Column]
) -> tuple[DataFrame, DataFrame | None]:
    """Groups by digest, and by digest and content where a digest has several."""
    rows = _keyed(docs, digest)
    by_digest = stored(
        _winners(rows, salts)
        .groupBy("digest")
        .agg(F.count("*").alias("contents"), F.sum("size").alias("group_size"), F.max("rank").alias("rank"))
        .select("digest", "contents", "group_size", _kept_id("rank").alias("keep")),
        "copies",
    )
    clashing = by_digest.filter("contents > 1").select("digest")
    if clashing.isEmpty():
        return by_digest, None
    by_content = _winners(rows.join(clashing, "digest", "left_semi"), salts).select(
        "digest", "content", F.col("size").alias("group_size"), _kept_id("rank").alias("keep")
    )
    return by_digest.filter("contents = 1"), by_content


def copy_groups(
    docs: DataFrame, salts: int = 8, digest: Callable[[Column], Column] = sha256
) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest``.

    ``keep_id`` is the document that stays for this content: the one with the
    most characters, then the smallest id. A NULL text counts as empty, and
    empty texts are copies of each other. A NULL id comes after all others.
    Rows that share id and content cannot be told apart and share one
    decision. Other columns of ``docs`` are ignored. ``digest`` only speeds up
    the search; contents whose digests clash still form separate groups.
    """
    single, clashing = _groups(docs, salts, digest)
    rows = _keyed(docs, digest)
    out = rows.select("id", "digest").join(single, "digest")
    if clashing is not None:
        out = out.select("id", "digest", "keep", "group_size").unionByName(
            rows.join(clashing, ["digest", "content"]).select("id", "digest", "keep", "group_size")
        )
    return out.select(
        _id_or_null("id").alias("doc_id"),
        _id_or_null("keep").alias("keep_id"),
        "group_size",
        (F.col("id") == F.col("keep")).alias("kept"),
        "digest",
    )


def drop_copies(docs: DataFrame, salts: int = 8) -> DataFrame:
    """The documents that :func:`copy_groups` keeps, with all their columns.

    The rows to keep are found by content digest and id together, so no task
    gets a whole group of copies. Of rows that share both, the one with the
    most characters stays.
    """
    single, clashing = _groups(docs, salts, sha256)
    kept = single.select("digest", "keep")
    if clashing is not None:
        kept = kept.unionByName(clashing.select("digest", "keep"))
    name = unused(docs, "content_digest")
    marked = docs.withColumn(name, sha256(F.regexp_replace(text_of("text"), SPACE, "")))
    row_id = F.coalesce(marked["doc_id"].cast("long"), F.lit(LAST_ID))
    same = (marked[name] == kept["digest"]) & (row_id == kept["keep"])
    order = F.struct(F.length(text_of("text")), F.xxhash64("text"))
    one = F.max_by(F.struct(*[marked[c] for c in docs.columns]), order)
    return marked.join(kept, same, "left_semi").groupBy(name, "doc_id").agg(one.alias("row")).select("row.*")
