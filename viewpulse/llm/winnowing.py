"""Document fingerprints by winnowing.

Every run of ``grams`` words is hashed. Of each window of neighbouring hashes
the smallest is kept, the rightmost of equal ones, with its position. Two
texts that share ``grams + window - 1`` words in a row therefore share at
least one hash, at matching positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewpulse.llm.common import SPACE, unused

# A hash's upper bits, above a position of up to 30 bits: one number orders both.
_POSITIONS = (1 << 30) - 1


def _starts(count: Column, length: int) -> Column:
    """0 up to the last place where ``length`` of ``count`` items fit, 0 at least."""
    return F.when(count > 0, F.sequence(F.lit(0), F.greatest(count - length, F.lit(0)))).otherwise(
        F.array().cast("array<int>")
    )


def fingerprinted(docs: DataFrame, text: str, name: str, grams: int = 5, window: int = 4) -> DataFrame:
    """``docs`` with a column ``name``: the fingerprint of the column ``text``.

    The fingerprint is an array of ``position`` (of the run's first word) and
    ``hash``. Words are split at ASCII white space. A text with fewer words
    than a run has one hash, and fewer hashes than a window make up one
    window; an empty or NULL text has an empty fingerprint. Equal texts have
    equal fingerprints. Each step is a column of its own, so that it is worked
    out once per row.
    """
    words, runs, ranked = (unused(docs, f"{name}_{step}") for step in ("words", "runs", "ranked"))
    spaced = F.split(F.coalesce(F.col(text), F.lit("")), SPACE)
    rank = lambda h, i: h.bitwiseAND(F.lit(~_POSITIONS)).bitwiseOR(F.lit(_POSITIONS) - i)
    at = lambda r: (F.lit(_POSITIONS) - r.bitwiseAND(F.lit(_POSITIONS))).cast("int")
    first = F.col(ranked)
    least = F.transform(
        _starts(F.size(ranked), window),
        lambda i: F.least(*[F.get(first, i + k) for k in range(window)]),
    )
    return (
        docs.withColumn(words, F.transform(F.filter(spaced, lambda w: w != ""), lambda w: F.xxhash64(w)))
        .withColumn(
            runs,
            F.transform(
                _starts(F.size(words), grams), lambda i: F.xxhash64(*[F.get(F.col(words), i + k) for k in range(grams)])
            ),
        )
        .withColumn(ranked, F.transform(runs, rank))
        .withColumn(name, F.transform(F.array_distinct(least), lambda r: F.struct(at(r).alias("position"), F.get(F.col(runs), at(r)).alias("hash"))))
        .drop(words, runs, ranked)
    )


def likeness(a: str, b: str) -> Column:
    """Share of hashes that two fingerprints have in common, from 0 to 1
    (twice the common ones over both numbers); 1 for two empty ones."""
    x, y = F.array_distinct(F.col(f"{a}.hash")), F.array_distinct(F.col(f"{b}.hash"))
    both = F.size(x) + F.size(y)
    return F.when(both == 0, F.lit(1.0)).otherwise(2.0 * F.size(F.array_intersect(x, y)) / both)


def digest(fingerprint: str) -> Column:
    """A fingerprint's positions and hashes as one short string."""
    return F.md5(F.to_json(F.col(fingerprint)))
