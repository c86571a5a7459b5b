"""SimHash fingerprints and the near-duplicate groups they link.

Fingerprints within a few bits of each other are found by the generalised
pigeonhole rule. The 64 bits are dealt into parts, correlated bits together.
Each fingerprint gets a radius per part: if the radii add up to
``distance - parts + 1``, every fingerprint within ``distance`` lies within
the radius in at least one part (-1: the part isn't searched). The cheapest
radii are chosen per fingerprint by dynamic programming over the estimated
number of candidates, and candidates are then verified on all 64 bits.

In a crowd of near copies every choice of radii finds too many candidates.
Fingerprints there are linked through meeting points instead: two of them lie
within ``distance`` exactly if flipping up to half as many bits in each gives
a common value. At most as many fingerprints meet at a value as there are
flips, so the work stays linear in the size of the crowd.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations, repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from viewpulse.llm.common import ship_package, stored
from viewpulse.llm.components import components

BITS = 64
SEED = 42
_BLOCK = 1 << 16


def fingerprint(text: bytes, words: int = 3) -> int:
    """The SimHash of a text, over hashes of its word shingles with repeats.

    A-Z are lower-cased and words are split at ASCII white space. A text of
    fewer words is one shingle; one without words has fingerprint 0.
    """
    parts = text.lower().split()
    if not parts:
        return 0
    shingles = map(b" ".join, zip(*(parts[i:] for i in range(words)))) if len(parts) >= words else [b" ".join(parts)]
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), _BLOCK):
        block = hashes[at : at + _BLOCK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(text: Column, words: int = 3) -> Column:
    """Column of :func:`fingerprint` as a signed 64-bit number; NULL text gives 0."""

    ship_package()

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        values = np.fromiter((fingerprint(t, words) for t in texts), np.uint64, len(texts))
        return pd.Series(values.view(np.int64))

    return of(F.coalesce(text, F.lit("")).cast("binary"))


def as_hex(value: Column) -> Column:
    return F.lower(F.lpad(F.hex(value), 16, "0"))


def signed(mask: int) -> int:
    """An unsigned 64-bit mask as the signed number Spark stores."""
    return mask - (1 << 64) if mask >> 63 else mask


def _bit_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How often each pair of bits is set together, over the rows of a task."""
    both = np.zeros((BITS, BITS))
    for batch in batches:
        raw = batch["print"].to_numpy(np.int64).view(np.uint8).reshape(-1, 8)
        bits = np.unpackbits(raw, axis=1, bitorder="little").astype(np.float32)
        both += bits.T @ bits
    i, j = np.indices(both.shape)
    yield pd.DataFrame({"i": i.ravel(), "j": j.ravel(), "n": both.ravel().astype(np.int64)})


def correlated_parts(both: np.ndarray, rows: int, parts: int) -> list[list[int]]:
    """Deal the bits into parts of about equal size, correlated bits together.

    ``both[i, j]`` counts the rows in which bits i and j are set. A part
    starts with the free bit that is most correlated with the other free
    ones, and takes in turn the bit closest to those it has.
    """
    share = np.diag(both) / max(rows, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    near = np.abs(both / max(rows, 1) - np.outer(share, share)) / np.outer(spread, spread)
    np.fill_diagonal(near, 0)
    free, out = list(range(BITS)), []
    for left in range(parts, 0, -1):
        part = [max(free, key=lambda b: near[b, free].sum())]
        free.remove(part[0])
        while len(part) < (len(free) + len(part)) // left:
            part.append(max(free, key=lambda b: near[b, part].sum()))
            free.remove(part[-1])
        out.append(sorted(part))
    return out


def cheapest_radii(costs: np.ndarray, total: int) -> tuple[np.ndarray, np.ndarray]:
    """Radii per row that add up to ``total`` at the least cost, and that cost.

    ``costs[row, part, r + 1]`` is the cost of radius ``r``, from -1 on.
    ``best[s]`` is the least cost of the parts so far whose radii, counted
    from -1, add up to ``s``.
    """
    rows, parts, options = costs.shape
    goal = total + parts
    best = np.full((rows, goal + 1), np.inf)
    best[:, 0] = 0
    chosen = np.zeros((parts, rows, goal + 1), np.int8)
    for p in range(parts):
        grown = np.full_like(best, np.inf)
        for r in range(min(options, goal + 1)):
            cost = best[:, : goal + 1 - r] + costs[:, p, r : r + 1]
            better = cost < grown[:, r:]
            grown[:, r:][better] = cost[better]
            chosen[p, :, r:][better] = r
        best = grown
    radii, at = np.zeros((rows, parts), np.int32), np.full(rows, goal)
    for p in reversed(range(parts)):
        radii[:, p] = chosen[p, np.arange(rows), at]
        at -= radii[:, p]
    return radii - 1, best[:, goal]


def _flips(up_to: int) -> list[tuple[int, int]]:
    """Every mask of at most so many bits, with its number of bits."""
    return [
        (signed(sum(1 << b for b in bits)), n) for n in range(up_to + 1) for bits in combinations(range(BITS), n)
    ]


def _masks(bits: Sequence[int]) -> Column:
    return F.array(*[F.lit(signed(1 << b)).cast("long") for b in bits])


def _loads(slices: DataFrame, groups: Sequence[Sequence[int]], crowd: int) -> DataFrame:
    """Per part and value: fingerprints that have it, and those one bit away
    that belong to a crowded value."""
    own = slices.groupBy("part", "value").agg(F.count("*").alias("n"))
    around = own.filter(F.col("n") > crowd).select(
        "part",
        F.explode(
            F.transform(F.element_at(F.array(*[_masks(g) for g in groups]), F.col("part") + 1), lambda m: m.bitwiseXOR(F.col("value")))
        ).alias("value"),
        F.lit(0).cast("long").alias("n"),
        F.col("n").alias("near"),
    )
    return (
        own.withColumn("near", F.lit(0).cast("long"))
        .unionByName(around)
        .groupBy("part", "value")
        .agg(F.sum("n").alias("n"), F.sum("near").alias("near"))
    )


def close_pairs(prints: DataFrame, distance: int = 2, parts: int = 3) -> DataFrame:
    """Links ``a``, ``b`` between nodes whose fingerprints differ in few bits.

    ``prints`` has one row per distinct fingerprint: ``print`` and ``node``.
    All pairs within ``distance`` bits end up connected, directly or through
    others within that distance.
    """
    if not 0 <= distance < 2 * parts:
        raise ValueError("the radii of the parts can't add up: use more parts")
    pairs = prints.select("print").mapInPandas(_bit_pairs, "i int, j int, n long")
    both = np.zeros((BITS, BITS))
    for i, j, n in pairs.groupBy("i", "j").agg(F.sum("n")).collect():
        both[i, j] = n
    rows = prints.count()
    groups = correlated_parts(both, rows, parts)
    flips = _flips((distance + 1) // 2)
    crowd = len(flips)

    value = lambda g: F.col("print").bitwiseAND(F.lit(signed(sum(1 << b for b in g))))
    slices = prints.select(
        "print", "node", F.posexplode(F.array(*[value(g) for g in groups])).alias("part", "value")
    )
    loaded = slices.join(_loads(slices, groups, crowd), ["part", "value"])

    # A part's other values within one bit hold what chance alone puts there.
    chance = np.array([len(g) * (1 + rows / 2.0 ** len(g)) for g in groups])
    total = distance - parts + 1

    @F.pandas_udf("struct<radii: array<int>, cost: double>")
    def plan(own: pd.Series, near: pd.Series) -> pd.DataFrame:
        n, m = np.stack(own.to_numpy()).astype(float), np.stack(near.to_numpy()).astype(float)
        costs = np.stack([np.zeros_like(n), n, n + m + chance], axis=2)
        radii, cost = cheapest_radii(costs, total)
        return pd.DataFrame({"radii": list(radii), "cost": cost})

    ordered = lambda c: F.transform(F.sort_array(F.collect_list(F.struct("part", c))), lambda x: x[c])
    planned = stored(
        loaded.groupBy("print", "node")
        .agg(ordered("n").alias("own"), ordered("near").alias("near"))
        .select("print", "node", "own", plan("own", "near").alias("plan"))
        .select("print", "node", "own", "plan.radii", (F.col("plan.cost") > crowd + chance.max()).alias("crowded")),
        "radii",
    )
    return _probed(planned, groups, value, crowd + float(chance.max()), distance).unionByName(
        _met(planned.filter("crowded"), flips, distance)
    )


def _probed(planned: DataFrame, groups, value, most: float, distance: int) -> DataFrame:
    """Look up each fingerprint's values within its radii, and verify."""
    found = []
    for p, group in enumerate(groups):
        radius = F.element_at("radii", p + 1)
        around = F.transform(_masks(group), lambda m: m.bitwiseXOR(value(group)))
        own = F.array(value(group))
        found.append(F.when(radius == 1, F.concat(own, around)).when(radius == 0, own).otherwise(F.array().cast("array<long>")))
    tag = lambda p, values: F.transform(values, lambda v: F.struct(F.lit(p).alias("part"), v.alias("value")))
    probes = planned.filter("not crowded").select(
        F.col("print").alias("left"), F.col("node").alias("a"), F.inline(F.concat(*[tag(p, v) for p, v in enumerate(found)]))
    )
    # No probe is planned into a value that more fingerprints share.
    listed = [F.when(F.element_at("own", p + 1) <= most, F.struct(F.lit(p).alias("part"), value(g).alias("value"))) for p, g in enumerate(groups)]
    index = planned.select("print", F.col("node").alias("b"), F.inline(F.array_compact(F.array(*listed))))
    return (
        probes.join(index, ["part", "value"])
        .filter((F.col("a") != F.col("b")) & (F.bit_count(F.col("left").bitwiseXOR(F.col("print"))) <= distance))
        .select("a", "b")
    )


def _met(crowded: DataFrame, flips: list[tuple[int, int]], distance: int) -> DataFrame:
    """Link fingerprints that meet when few bits of each are flipped."""
    inner = [m for m, n in flips if n <= distance // 2]
    outer = [m for m, n in flips if n > distance // 2]
    rows = lambda masks, is_inner: F.transform(
        F.array(*[F.lit(m).cast("long") for m in masks]) if masks else F.array().cast("array<long>"),
        lambda m: F.struct(m.bitwiseXOR(F.col("print")).alias("at"), F.lit(is_inner).alias("inner")),
    )
    meeting = Window.partitionBy("at")
    return (
        crowded.select("node", F.inline(F.concat(rows(inner, True), rows(outer, False))))
        .withColumn("hub", F.min(F.when(F.col("inner"), F.col("node"))).over(meeting))
        .filter("hub < node or hub > node")
        .select(F.col("node").alias("a"), F.col("hub").alias("b"))
        .distinct()
    )


def near_copies(docs: DataFrame, words: int = 3, distance: int = 2, parts: int = 3) -> DataFrame:
    """One row per document: ``doc_id``, ``print`` and ``component_id``.

    Documents are linked when their fingerprints differ in at most
    ``distance`` bits; ``component_id`` is the smallest id that can be reached
    over such links. NULL and empty texts have fingerprint 0 and are linked
    like any other. Rows with a NULL id are fingerprinted, but carry no id
    that could name a group. Other columns of ``docs`` are ignored.
    """
    rows = stored(docs.select(F.col("doc_id").cast("long"), fingerprints(F.col("text"), words).alias("print")), "prints")
    prints = stored(
        rows.groupBy("print").agg(F.min("doc_id").alias("node")).filter("node is not null"), "nodes"
    )
    groups = components(close_pairs(prints, distance, parts)).withColumnRenamed("component", "component_id")
    named = prints.join(groups, "node", "left").select(
        "print", F.coalesce("component_id", "node").alias("component_id")
    )
    return rows.join(named, "print", "left").select("doc_id", "print", "component_id")


def drop_near_copies(docs: DataFrame, words: int = 3, distance: int = 2, parts: int = 3) -> DataFrame:
    """The documents of ``docs`` that name their near-copy group, with all
    their columns: the smallest id of each group stays. Rows with a NULL id
    stay too, as no group can be named after them."""
    groups = near_copies(docs, words, distance, parts)
    dropped = groups.filter("doc_id != component_id").select("doc_id").distinct()
    return docs.join(dropped, docs["doc_id"] == dropped["doc_id"], "left_anti")
