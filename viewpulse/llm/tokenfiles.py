"""Token ids of a corpus as Parquet files that can be read in part.

Files hold ascending ids of documents. Token ids are dictionary-encoded, as a
vocabulary is small; document ids and lengths are delta-encoded. Small row
groups and the page index let a reader fetch single documents, or lengths
without tokens.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewpulse.llm.tokens import encoder, shared_tokenizer

SCHEMA = "doc_id long, n_tokens long, tokens array<int>"


def token_rows(docs: DataFrame, tokenizer: str, end_id: int = 1) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``tokens`` of each document, by ascending id.

    ``tokenizer`` is the path of a tokenizer file. Each document ends with
    ``end_id``; a NULL or empty text is that id alone. A NULL id comes first.
    """
    spec = shared_tokenizer(docs.sparkSession, tokenizer)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(spec.value, end_id).encode
        for batch in batches:
            at = 0
            for ids, sizes in encode(t.as_buffer().to_pybytes() for t in batch.column("text")):
                offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
                tokens = pa.ListArray.from_arrays(offsets, pa.array(ids.view(np.int32)))
                own = batch.column("doc_id").slice(at, len(sizes))
                yield pa.RecordBatch.from_arrays([own, pa.array(sizes, pa.int64()), tokens], ["doc_id", "n_tokens", "tokens"])
                at += len(sizes)

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(encoded, SCHEMA)


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1, row_group_mb: int = 16) -> str:
    """Write :func:`token_rows` to a new folder ``path``; returns the path."""
    (
        token_rows(docs, tokenizer, end_id)
        .write.option("compression", "zstd")
        .option("parquet.writer.version", "v2")
        .option("parquet.block.size", row_group_mb << 20)
        .option("parquet.page.size", 1 << 18)
        .option("parquet.enable.dictionary", "true")
        .option("parquet.enable.dictionary#doc_id", "false")
        .option("parquet.enable.dictionary#n_tokens", "false")
        .parquet(path)
    )
    return path


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The written rows. Filters on ``doc_id`` reach the page index, and
    without ``tokens`` only the small columns are read."""
    return spark.read.schema(SCHEMA).parquet(path)


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` of each document.

    ``start`` counts the ids of all documents before it: running sums within
    each file, after the totals of the files before.
    """

    @F.pandas_udf("long")
    def checksum(tokens: pd.Series) -> pd.Series:
        return pd.Series([crc32(np.asarray(t, "<u4").tobytes()) for t in tokens], dtype="int64")

    files = (
        read_tokens(spark, path)
        .groupBy(F.input_file_name().alias("file"))
        .agg(F.min("doc_id").alias("first"), F.sum("n_tokens").alias("total"))
    )
    # One row per file.
    before = Window.orderBy(F.col("first").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("before"))
    inside = Window.partitionBy("file").orderBy(F.col("doc_id").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    rows = read_tokens(spark, path).select("doc_id", "n_tokens", checksum("tokens").alias("ids_crc32"), F.input_file_name().alias("file"))
    return rows.join(files, "file").select(
        "doc_id",
        (F.col("before") + F.sum("n_tokens").over(inside) - F.col("n_tokens")).alias("start"),
        "n_tokens",
        "ids_crc32",
    )
