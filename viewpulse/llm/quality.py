"""A quality score for documents, learned from labels.

Statistics of each text are mapped to random Fourier features, whose inner
products approximate a Gaussian kernel. Ridge regression on them is fitted
from normal equations that each task sums over its rows. Isotonic regression
on rows that the fit left out turns the result into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewpulse.llm.common import ship_package

STATISTICS = (
    "log_bytes", "lower", "upper", "digit", "blank", "line", "stop", "mark", "bar", "other",
    "word_bytes", "distinct", "repeated", "marked_ends", "stopped_lines",
)
_KINDS = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\n\r", b".,;:'\"-()?"]


def _kind(c: int) -> int:
    if c > 127:
        return 8
    return next((k for k, chars in enumerate(_KINDS) if c in chars), 7 if c == ord("|") else 6)


_KIND_OF = bytes(_kind(c) for c in range(256))
_MARKS = tuple(b"!#$%&*+<=>@^_`{|}~")


def statistics(text: bytes) -> list[float]:
    """The values that ``STATISTICS`` names; all 0 for an empty text."""
    size = len(text)
    if not size:
        return [0.0] * len(STATISTICS)
    kinds = np.bincount(np.frombuffer(text.translate(_KIND_OF), np.uint8), minlength=9) / size
    words = text.lower().split()
    n = max(len(words), 1)
    return [
        np.log(size) / 10, *kinds, min(sum(map(len, words)) / n, 50) / 10, len(set(words)) / n,
        sum(map(eq, words, words[1:])) / n, sum(w[-1] in _MARKS for w in words) / n,
        text.count(b".\n") / (1 + text.count(b"\n")),
    ]


def statistics_column(text: Column) -> Column:
    """Column of :func:`statistics`; a NULL text counts as empty."""

    ship_package()

    @F.pandas_udf("array<double>")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([statistics(t) for t in texts])

    return of(F.coalesce(text, F.lit("")).cast("binary"))


@dataclass
class QualityModel:
    centre: np.ndarray
    scale: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    calibrated: np.ndarray

    def features(self, stats: np.ndarray) -> np.ndarray:
        """Random Fourier features of standardised statistics, and a constant."""
        angles = ((stats - self.centre) / self.scale) @ self.frequencies + self.phases
        return np.hstack([np.cos(angles) * np.sqrt(2 / len(self.phases)), np.ones((len(stats), 1))])

    def ridge(self, stats: np.ndarray) -> np.ndarray:
        return self.features(stats) @ self.weights

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(self.ridge(stats), self.raw, self.calibrated)


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence closest to ``values`` in weighted squares."""
    blocks: list[list[float]] = []
    for value, weight in zip(values, weights):
        blocks.append([value, weight, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            v, w, n = blocks.pop()
            u = blocks[-1]
            blocks[-1] = [(u[0] * u[1] + v * w) / (u[1] + w), u[1] + w, u[2] + n]
    return np.concatenate([np.full(n, v) for v, _, n in blocks]) if blocks else np.empty(0)


def fit_quality(rows: DataFrame, features: int = 200, ridge: float = 1e-3, seed: int = 5) -> QualityModel:
    """Learn from ``stats`` and ``label``, 0 or 1; other rows are ignored.

    All labelled rows count: four in five for the fit, the rest, by a hash of
    the statistics, for calibration. Without labels every score is 0.5.
    """
    ship_package()
    rows = rows.filter("label in (0, 1)").select("stats", F.col("label").cast("double"))
    d = len(STATISTICS)
    moments = rows.agg(*[f(F.col("stats")[i]) for f in (F.avg, F.stddev_pop) for i in range(d)]).first()
    random = np.random.default_rng(seed)
    model = QualityModel(
        np.array([m or 0.0 for m in moments[:d]]),
        np.array([max(m or 0.0, 1e-3) for m in moments[d:]]),
        random.normal(size=(d, features)) / np.sqrt(d),
        random.uniform(0, 2 * np.pi, features),
        np.zeros(features + 1), np.array([0.0]), np.array([0.5]),
    )
    aside = F.pmod(F.xxhash64("stats"), F.lit(5)) == 0

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The task's part of the normal equations, a row of them per row."""
        total = np.zeros((features + 1, features + 2))
        for batch in batches:
            if len(batch):
                x = model.features(np.stack(batch["stats"].to_numpy()))
                total += x.T @ np.hstack([x, batch[["label"]].to_numpy()])
        yield pd.DataFrame({"row": np.arange(len(total)), "part": list(total)})

    def added(parts: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"row": parts["row"][:1], "part": [np.sum(np.stack(parts["part"].to_numpy()), axis=0)]})

    schema = "row int, part array<double>"
    equations = rows.filter(~aside).mapInPandas(sums, schema).groupBy("row").applyInPandas(added, schema).collect()
    total = np.zeros((features + 1, features + 2))
    for row, part in equations:
        total[row] = part
    if not total[-1, -2]:
        return model
    model.weights = np.linalg.solve(total[:, :-1] + ridge * total[-1, -2] / features * np.eye(features + 1), total[:, -1])

    @F.pandas_udf("double")
    def raw(stats: pd.Series) -> pd.Series:
        return pd.Series(model.ridge(np.stack(stats.to_numpy())))

    bins = (
        rows.filter(aside).select(F.round(F.least(F.greatest(raw("stats"), F.lit(-1.0)), F.lit(2.0)), 3).alias("raw"), "label")
        .groupBy("raw").agg(F.avg("label").alias("share"), F.count("*").alias("n")).orderBy("raw").collect()
    )
    if bins:
        at, share, n = (np.array([r[i] for r in bins], float) for i in range(3))
        model.raw, model.calibrated = at, isotonic(share, n)
    else:
        model.raw, model.calibrated = np.array([0.0, 1.0]), np.array([0.0, 1.0])
    return model


def quality_score(stats: Column, model: QualityModel) -> Column:
    """Column with the probability, from 0 to 1, that a document's label is 1."""

    @F.pandas_udf("double")
    def score(values: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack(values.to_numpy())))

    return score(stats)
