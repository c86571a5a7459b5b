"""The corpus operators, each applied to the ``documents`` of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.llm import (
    alignment, bytebpe, exact, language, lines, mixing, packing, quality, secrets, simhash, tokenfiles, whitening,
)
from viewpulse.llm.common import shared_folder, stored
from viewpulse.sources.tables import read_table


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _part(parts: int) -> Column:
    """One of ``parts`` fixed parts of all documents, by id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of each group with equal content."""
    return exact.copy_groups(read_table(spark, data_dir, "documents")).withColumnRenamed("digest", "text_sha256")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores, learned from four fifths of the labelled documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _part(5) == 0
    rows = stored(
        docs.select("doc_id", held_out.alias("held_out"), quality.statistics_column(F.col("text")).alias("stats")), "statistics"
    )
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    model = quality.fit_quality(rows.filter("not held_out").join(labels, "doc_id"))
    return rows.select("doc_id", "held_out", quality.quality_score(F.col("stats"), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.3).cast("int")
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token ids and list what the files hold."""
    docs = read_table(spark, data_dir, "documents")
    path = tokenfiles.write_tokens(docs, shared_folder(docs, "tokens"), tokenizer_path())
    return tokenfiles.token_index(spark, path)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language, learned from three quarters of them."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _part(4) == 2
    model = language.fit_languages(docs.filter(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.languages(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", "found.*")


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents without runs of lines that occur earlier."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return lines.drop_repeated_lines(docs)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as pieces of token sequences of one length."""
    return packing.pack(read_table(spark, data_dir, "documents"), tokenizer_path())


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much a mix of all sources takes of each document."""
    return mixing.mixed_sizes(read_table(spark, data_dir, "documents"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where documents hold credentials."""
    found = secrets.secret_spans(read_table(spark, data_dir, "documents"))
    return found.select(
        "doc_id", "n_assign", "n_access", "n_hex", F.sha2("by_pattern", 256).alias("base_sha256"), "spans"
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-copy group of each document."""
    groups = simhash.near_copies(read_table(spark, data_dir, "documents"), words=3, distance=2)
    return groups.select("doc_id", simhash.as_hex(F.col("print")).alias("fingerprint"), "component_id")


def byte_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as byte-level token ids and back, as digests."""
    vocabulary = bytebpe.ByteBPE(spark, tokenizer_path("byte_bpe_50k.tiktoken"))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    rows = vocabulary.encoded(docs, back="decoded")
    return rows.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def aligned_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies fit together in each document."""
    docs = read_table(spark, data_dir, "documents")
    found = alignment.link_statistics(docs, tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model"))
    return found.withColumnRenamed("digest", "groups_sha256")


def whitened_embeddings(spark: SparkSession, data_dir: str, components: int = 32) -> DataFrame:
    """The first whitened components of all embeddings, which are first put
    on a grid of whole numbers so that the fit can be checked exactly."""
    vectors = read_table(spark, data_dir, "embeddings").filter(whitening.usable(F.col("embedding")))
    grid = F.transform("embedding", lambda c: F.floor(c.cast("double") * 64) + 1000000)
    rows = vectors.select("vec_id", grid.alias("vector"))
    model = whitening.fit_whitening(rows, "vector", components)
    error = whitening.identity_error(rows, "vector", model)
    found = whitening.whitened_components(whitening.deviations(rows, "vector", model), "vector", model)
    return found.select(
        "vec_id", "component", F.lit(model.count).cast("long").alias("n"), "deviation", "whitened", "explained",
        F.lit(error).alias("identity_error"),
    )
