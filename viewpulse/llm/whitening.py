"""Whitening of embeddings: uncorrelated components of unit variance.

Each task sums the scatter of its centred vectors. The sum, as large as one
vector squared, is factored by Cholesky with pivots, and one-sided Jacobi
rotations make the factor's columns orthogonal: their squared lengths are the
eigenvalues, their directions the components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewpulse.llm.common import ship_package, unused


def pivoted_cholesky(scatter: np.ndarray, tolerance: float = 1e-13) -> np.ndarray:
    """``L`` with ``L @ L.T`` = ``scatter``, one column per step, largest
    remaining variance first. It ends where less than ``tolerance`` of the
    largest variance remains, so a dependent dimension adds no column."""
    rest = np.array(scatter, float)
    columns: list[np.ndarray] = []
    least = tolerance * max(rest.diagonal().max(initial=0.0), 0.0)
    while len(columns) < len(rest) and (pivot := rest.diagonal().argmax()) >= 0 and rest[pivot, pivot] > least:
        column = rest[:, pivot] / np.sqrt(rest[pivot, pivot])
        rest -= np.outer(column, column)
        rest[pivot] = rest[:, pivot] = 0
        columns.append(column)
    return np.array(columns).T.reshape(len(scatter), -1)


def rotated(factor: np.ndarray, tolerance: float = 1e-15, sweeps: int = 60) -> np.ndarray:
    """The columns of ``factor``, made orthogonal by rotating pairs of them.

    In each turn every column has one partner, as in a round-robin
    tournament, so the rotations of a turn run together.
    """
    columns = np.array(factor.T, float)
    n = len(columns) + len(columns) % 2
    columns = np.vstack([columns, np.zeros((n - len(columns), columns.shape[1]))])
    order = np.arange(n)
    for _ in range(sweeps):
        largest = 0.0
        for _ in range(n - 1):
            i, j = order[: n // 2], order[: n // 2 - 1 : -1]
            a, b = columns[i], columns[j]
            aa, bb, ab = (np.einsum("ij,ij->i", x, y) for x, y in ((a, a), (b, b), (a, b)))
            scale = np.sqrt(aa * bb)
            cosine = np.divide(np.abs(ab), scale, out=np.zeros_like(ab), where=scale > 0)
            largest = max(largest, cosine.max(initial=0.0))
            turn = cosine > tolerance
            zeta = np.divide(bb - aa, 2 * ab, out=np.zeros_like(ab), where=turn)
            t = np.where(turn, np.where(zeta < 0, -1.0, 1.0) / (np.abs(zeta) + np.hypot(1, zeta)), 0.0)
            c = 1 / np.hypot(1, t)
            c, s = c[:, None], (c * t)[:, None]
            columns[i], columns[j] = c * a - s * b, s * a + c * b
            order = np.concatenate([order[:1], order[-1:], order[1:-1]])
        if largest <= tolerance * 8:
            break
    return columns[: factor.shape[1]].T


@dataclass
class Whitening:
    """A fitted transformation, and what it was fitted on."""

    count: int
    sums: np.ndarray         # per dimension
    whole: np.ndarray        # the mean, rounded to integers
    fraction: np.ndarray     # the rest of the mean
    eigenvalues: np.ndarray  # falling
    components: np.ndarray   # one unit vector per row
    explained: np.ndarray    # share of the total variance

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """Deviations from the mean, without loss for integers far from 0."""
        return (vectors - self.whole) - self.fraction

    def whiten(self, vectors: np.ndarray) -> np.ndarray:
        return self.centred(vectors) @ self.components.T / np.sqrt(self.eigenvalues)


def _added(
    rows: DataFrame, column: str, size: int, part: Callable[[np.ndarray], np.ndarray], kind: str = "double"
) -> np.ndarray:
    """Sum over all rows of ``part`` of a block of vectors, a matrix with
    ``size`` rows. Each task sends one such matrix, and Spark adds them."""

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for batch in batches:
            if len(batch):
                more = part(_matrix(batch.iloc[:, 0]))
                total = more if total is None else total + more
        if total is not None:
            yield pd.DataFrame({"nr": np.arange(total.size), "value": total.ravel()})

    added = rows.select(column).mapInPandas(sums, f"nr int, value {kind}").groupBy("nr").agg(F.sum("value")).collect()
    total = np.zeros(max((nr for nr, _ in added), default=-1) + 1, np.int64 if kind == "long" else float)
    for nr, value in added:
        total[nr] = value
    return total.reshape(size, -1)


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy())


def usable(vector: Column, size: int | None = None) -> Column:
    """Whether a vector is not NULL, has ``size`` entries and only finite ones."""
    def is_finite(c: Column) -> Column:
        return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))

    right = vector.isNotNull() & F.forall(vector, lambda c: is_finite(c.cast("double")))
    return F.coalesce(right if size is None else right & (F.size(vector) == size), F.lit(False))


def fit_whitening(df: DataFrame, column: str, components: int | None = None) -> Whitening:
    """Fit on all vectors of ``column``, an array of longs or doubles.

    The vectors must be :func:`usable` and of one length. The covariance has
    divisor ``count``. There are at most as many components as dimensions that
    vary independently; an empty table, a single vector or copies of one give
    none. Each component's largest entry is positive.
    """
    ship_package()
    count, size = df.agg(F.count("*"), F.max(F.size(column))).first()
    if not count or not size:
        nothing = np.zeros(0)
        return Whitening(count, nothing, nothing, nothing, nothing, np.zeros((0, 0)), nothing)
    kind = df.schema[column].dataType.elementType.typeName()
    sums = _added(df, column, 1, lambda x: x.sum(axis=0)[None], "long" if kind == "long" else "double")[0]
    whole = np.rint(sums / count)
    # Exact for integers: a remainder of whole numbers, divided once.
    remainder = [s - count * int(w) if isinstance(s, int) else s - count * w for s, w in zip(sums.tolist(), whole)]
    model = Whitening(count, sums, whole, np.array(remainder, float) / count, np.zeros(0), np.zeros((0, size)), np.zeros(0))

    def scatter(x: np.ndarray) -> np.ndarray:
        x = model.centred(x)
        return x.T @ x

    covariance = _added(df, column, size, scatter) / count
    columns = rotated(pivoted_cholesky((covariance + covariance.T) / 2))
    values = np.einsum("ij,ij->j", columns, columns)
    order = np.argsort(-values, kind="stable")[:components]
    units = (columns[:, order] / np.sqrt(values[order])).T
    largest = np.take_along_axis(units, np.abs(units).argmax(axis=1)[:, None], axis=1) if len(units) else units
    model.eigenvalues, model.components = values[order], units * np.sign(largest)
    model.explained = values[order] / np.trace(covariance)
    return model


def whitened(df: DataFrame, column: str, model: Whitening, into: str = "whitened") -> DataFrame:
    """``df`` with the whitened vectors of ``column`` as ``into``, which
    replaces a column of that name."""
    ship_package()

    @F.pandas_udf("array<double>")
    def of(vectors: pd.Series) -> pd.Series:
        return pd.Series(list(model.whiten(_matrix(vectors))) if len(vectors) else [])

    return df.withColumn(into, of(column))


def identity_error(df: DataFrame, column: str, model: Whitening) -> float:
    """Largest entry, by size, of the whitened vectors' covariance minus the
    identity, measured on all rows. Without components it is 0."""
    size = len(model.components)
    if not size:
        return 0.0

    def products(x: np.ndarray) -> np.ndarray:
        z = model.whiten(x)
        return z.T @ z

    return float(np.abs(_added(df, column, size, products) / model.count - np.eye(size)).max())


def deviations(df: DataFrame, column: str, model: Whitening, into: str = "deviation") -> DataFrame:
    """``df`` with the squared distance from the mean, times ``count`` squared,
    for vectors of longs: a whole number, exact. NULL where no long holds it."""
    ship_package()

    def exact(vectors: np.ndarray) -> list[int | None]:
        away = vectors.astype(object) * model.count - model.sums.astype(object)
        found = (away * away).sum(axis=1)
        return [int(v) if v < 1 << 63 else None for v in found]

    @F.pandas_udf("long")
    def of(vectors: pd.Series) -> pd.Series:
        if not len(vectors):
            return pd.Series([], dtype="Int64")
        x = _matrix(vectors)
        # Where no sum can leave the range of a long, longs do.
        if np.abs(x - model.whole).max() + 1 < np.sqrt(2.0**62 / x.shape[1]) / model.count:
            away = (x - model.whole.astype(np.int64)) * model.count - (model.sums - model.count * model.whole.astype(np.int64))
            return pd.Series((away * away).sum(axis=1))
        return pd.Series(exact(x), dtype="Int64")

    return df.withColumn(into, of(column))


def whitened_components(df: DataFrame, column: str, model: Whitening) -> DataFrame:
    """One row per row of ``df`` and component: its other columns, ``component``
    from 1, ``whitened`` and ``explained``."""
    name = unused(df, "parts")
    entries = F.posexplode(name).alias("nr", "whitened")
    shares = F.array(*[F.lit(float(v)) for v in model.explained]).cast("array<double>")
    rows = whitened(df, column, model, name)
    kept = [c for c in df.columns if c not in (column, "component", "whitened", "explained")]
    return rows.select(*kept, entries).select(
        *kept, (F.col("nr") + 1).alias("component"), "whitened", F.get(shares, F.col("nr")).alias("explained")
    )
