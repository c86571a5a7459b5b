"""Language identification by the nearest of several centroids per language.

A text is a vector of hashed byte trigrams of its letters, weighted by TF-IDF
and normalised. Each language's training vectors are clustered, and a text
gets the language of the centroid with the highest cosine. A text that lies
much further from it than that language's training texts of its length is
rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewpulse.llm.common import ship_package

DIMENSIONS = 4096
UNKNOWN = "und"
_PIECE = 1 << 22
# Texts with fewer than 2 ** _SHORTEST trigrams say too little to reject them.
_SHORTEST = 5
_BANDS = 40
# A text is rejected below this part of the usual cosine, which takes so many
# texts to tell.
_FAR = 0.3
_ENOUGH = 20
_COSINE_STEPS = 100
# Texts are drawn in excess, as their number is an estimate.
_SPARE = 1.5
# ASCII characters that are no letters count as blanks.
_LETTERS_ONLY = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in range(256))


def trigram_counts(text: str | None) -> np.ndarray:
    """How often each hashed byte trigram occurs in the lower-cased letters."""
    raw = np.frombuffer((text or "").lower().encode("utf-8", "replace").translate(_LETTERS_ONLY), np.uint8)
    counts = np.zeros(DIMENSIONS, np.float32)
    for at in range(0, len(raw) - 2, _PIECE):
        part = raw[at : at + _PIECE + 2].astype(np.uint32)
        code = (part[:-2] << 16) | (part[1:-1] << 8) | part[2:]
        code = code[code != 0x202020]
        counts += np.bincount((code * np.uint32(2654435761)) >> np.uint32(20), minlength=DIMENSIONS)
    return counts


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-9)


def _band(counts: np.ndarray) -> np.ndarray:
    """Length band of a text: doublings of its number of trigrams."""
    return np.log2(1 + counts.sum(axis=-1)).astype(int)


@dataclass
class LanguageModel:
    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    # Per centroid and length band, the cosine below which a text is rejected.
    floors: np.ndarray

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        return _unit(np.log1p(counts) * self.idf)

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, cosine and whether the text is rejected, for each text."""
        none = np.array([not any(map(str.isalpha, t or "")) for t in texts], bool)
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts)), none
        counts = np.stack([trigram_counts(t) for t in texts])
        cosines = self.vectors(counts) @ self.centroids.T
        best = cosines.argmax(axis=1)
        score = np.clip(cosines.max(axis=1), 0, 1).astype(float)
        rejected = none | (score < self.floors[best, np.minimum(_band(counts), _BANDS - 1)])
        names = [UNKNOWN if n else self.languages[b] for n, b in zip(none, best)]
        return names, np.where(none, 0.0, score), rejected


def _document_frequencies(labelled: DataFrame) -> np.ndarray:
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(DIMENSIONS + 1, np.int64)
        for batch in batches:
            for text in batch["text"]:
                seen[:-1] += trigram_counts(text) > 0
            seen[-1] += len(batch)
        yield pd.DataFrame({"at": np.arange(DIMENSIONS + 1), "n": seen})

    seen = np.zeros(DIMENSIONS + 1)
    for at, n in labelled.select("text").mapInPandas(count, "at int, n long").groupBy("at").agg(F.sum("n")).collect():
        seen[at] = n
    return seen


def _clusters(vectors: np.ndarray, clusters: int, rounds: int = 10) -> np.ndarray:
    """Spherical k-means; starts from vectors far from those chosen before.

    Clusters of less than a hundredth of the vectors, such as texts with a
    wrong label, are left out, and the others are clustered anew.
    """
    least = len(vectors) / 100
    while True:
        centres = _k_means(vectors, clusters, rounds)
        own = (vectors @ centres.T).argmax(axis=1)
        sizes = np.bincount(own, minlength=len(centres))
        kept = sizes[own] >= least
        if kept.all() or not kept.any():
            return centres[sizes > 0]
        vectors = vectors[kept]


def _k_means(vectors: np.ndarray, clusters: int, rounds: int) -> np.ndarray:
    chosen = [vectors.mean(axis=0)]
    for _ in range(min(clusters, len(vectors)) - 1):
        chosen.append(vectors[(vectors @ _unit(np.stack(chosen)).T).max(axis=1).argmin()])
    centres = _unit(np.stack(chosen))
    for _ in range(rounds):
        own = (vectors @ centres.T).argmax(axis=1)
        centres = _unit(np.stack([vectors[own == c].mean(axis=0) if (own == c).any() else centres[c] for c in range(len(centres))]))
    return centres


def _floors(labelled: DataFrame, model: LanguageModel) -> np.ndarray:
    """The model's floors, from the median cosine of all labelled texts of the
    same language and length.

    Where those are few, the next shorter ones count too, and a language with
    few texts gets the lowest floor of the others. Lengths below those of all
    labelled texts have no floor.
    """

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.iloc[at : at + 256]
                counts = np.stack([trigram_counts(t) for t in part["text"]])
                cosine = np.clip((model.vectors(counts) @ model.centroids.T).max(axis=1), 0, 1)
                band = np.minimum(_band(counts), _BANDS - 1)
                yield pd.DataFrame({"lang": part["lang"].array, "band": band, "step": (cosine * _COSINE_STEPS).astype(int)})

    names = {lang: i for i, lang in enumerate(dict.fromkeys(model.languages))}
    seen = np.zeros((len(names), _BANDS, _COSINE_STEPS + 1))
    for lang, band, step, n in labelled.mapInPandas(measure, "lang string, band int, step int").groupBy("lang", "band", "step").count().collect():
        if lang in names and band >= _SHORTEST:
            seen[names[lang], band, step] = n
    floors = np.full(seen.shape[:2], np.inf)
    for lang, band in np.ndindex(floors.shape):
        for shortest in range(band, _SHORTEST - 1, -1):
            upto = seen[lang, shortest : band + 1].sum(axis=0).cumsum()
            if upto[-1] >= _ENOUGH:
                floors[lang, band] = _FAR * np.searchsorted(upto, upto[-1] / 2) / _COSINE_STEPS
                break
    floors = np.where(np.isinf(floors), floors.min(axis=0), floors)
    return np.where(np.isinf(floors), 0.0, floors)[[names[lang] for lang in model.languages]]


def fit_languages(labelled: DataFrame, sample: int = 2000, clusters: int = 4) -> LanguageModel:
    """Learn from ``text`` and ``lang``; rows without either are ignored.

    Document frequencies cover all rows. The centroids are fitted on a
    sample of distinct texts, chosen by hash: ``sample`` in all, or one a language, at most, and
    equal numbers of each language where it has so many. What is rejected depends on all rows again.
    Without rows, every text is ``UNKNOWN``, and only those without a letter
    are rejected.
    """
    ship_package()
    labelled = labelled.select("text", "lang").filter("text is not null and lang is not null")
    distinct = F.approx_count_distinct(F.xxhash64("text"))
    sizes = {r["lang"]: r["texts"] for r in labelled.groupBy("lang").agg(distinct.alias("texts")).collect()}
    if not sizes:
        return LanguageModel(np.zeros(0), np.zeros((0, DIMENSIONS)), [], np.zeros((0, _BANDS)))
    seen = _document_frequencies(labelled)
    idf = np.log((1 + seen[-1]) / (1 + seen[:-1])).astype(np.float32) + 1

    each = max(1, sample // len(sizes))
    share = F.element_at(F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, _SPARE * each / n))]), F.col("lang"))

    @F.pandas_udf("binary")
    def counted(texts: pd.Series) -> pd.Series:
        return pd.Series([np.minimum(trigram_counts(t), 60000).astype(np.uint16).tobytes() for t in texts])

    chosen = (
        labelled.withColumn("place", F.shiftrightunsigned(F.xxhash64("text"), 1))
        .filter(F.col("place") < share * 2.0**63)
        .groupBy("lang", "place").agg(F.first("text").alias("text"))
        .withColumn("nr", F.row_number().over(Window.partitionBy("lang").orderBy("place")))
        .filter(F.col("nr") <= each)
    )
    rows = chosen.select("lang", counted("text").alias("counts")).collect()
    model = LanguageModel(idf, np.zeros((0, DIMENSIONS), np.float32), [], np.zeros((0, _BANDS)))
    counts = np.stack([np.frombuffer(r["counts"], np.uint16) for r in rows]).astype(np.float32) if rows else np.zeros((0, DIMENSIONS), np.float32)
    langs = np.array([r["lang"] for r in rows], object)
    vectors, centroids = model.vectors(counts), []
    for lang in sorted(set(langs)):
        own = _clusters(vectors[langs == lang], clusters)
        centroids.append(own)
        model.languages += [lang] * len(own)
    if centroids:
        model.centroids = np.concatenate(centroids).astype(np.float32)
        model.floors = _floors(labelled, model)
    return model


def languages(text: Column, model: LanguageModel) -> Column:
    """Column with ``lang_pred``, ``score`` and ``rejected`` of each text.

    A text that is NULL or has no letter is ``UNKNOWN``, with score 0, and
    rejected. Any other text gets a learned language, also if rejected.
    """

    ship_package()

    @F.pandas_udf("struct<lang_pred: string, score: double, rejected: boolean>")
    def predict(texts: pd.Series) -> pd.DataFrame:
        parts = [model.predict(list(texts[at : at + 256])) for at in range(0, len(texts), 256)]
        columns = [np.concatenate([np.asarray(p[i]) for p in parts]) for i in range(3)] if parts else [[], [], []]
        return pd.DataFrame(dict(zip(("lang_pred", "score", "rejected"), columns)))

    return predict(text)
