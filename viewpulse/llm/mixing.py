"""Mix sources to target weights, in blocks dealt evenly to output shards.

A source that is short of its target repeats; one beyond it gives a part.
Every pass over a source is cut into blocks by a seeded hash of the id, so
block order is a random permutation that any task can work out from a row. A
last pass goes through the documents in that order and takes each that still
fits. It is kept as a few spans of hash values, whose ends are found by
narrowing down on sums of sizes. The blocks that each source gives are split
between shards in a tree: at each node a multivariate hypergeometric draw
decides how many blocks of each source go left. Only one row per source ever
reaches the driver at a time.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewpulse.llm.common import stored, unused

MOST_REPEATS = 3
_BLOCK_BITS = 6
_STEP_BITS = 10
_PLACE_BITS = 63


def word_count(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def targets(sizes: Mapping[str | None, int], weights: Mapping[str | None, float]) -> dict[str | None, float]:
    """Share the total size by weight, at most ``MOST_REPEATS`` times a
    source's own size; the excess goes to the others by weight."""
    out: dict[str | None, float] = {}
    free, left = set(sizes), float(sum(sizes.values()))
    while free:
        unit = left / sum(weights[s] for s in free)
        full = {s for s in free if unit * weights[s] > MOST_REPEATS * sizes[s]}
        for s in full or free:
            out[s] = float(MOST_REPEATS * sizes[s]) if full else unit * weights[s]
        left -= sum(out[s] for s in full)
        free = free - full if full else set()
    return out


def shard_quotas(blocks: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """Blocks per source and shard, by a tree of hypergeometric draws."""
    if shards == 1:
        return blocks[:, None]
    left = shards // 2
    draw = np.random.default_rng([seed, shards]).multivariate_hypergeometric(
        blocks, int(blocks.sum()) * left // shards, method="marginals"
    )
    return np.hstack([shard_quotas(draw, left, 2 * seed + 1), shard_quotas(blocks - draw, shards - left, 2 * seed + 2)])


def _table(df: DataFrame, rows: list[dict], schema: str) -> DataFrame:
    """Rows of the driver as a table, through a literal."""
    text = F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")
    return df.sparkSession.range(1).select(F.inline(text))


def _hash(seed: int, turn: Column) -> Column:
    """Where a row stands in a pass's order: 0 to 2**63 - 1."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed), turn), 1)


def _last_passes(sized: DataFrame, rest: dict[int, float], seed: int) -> dict[int, list[dict]]:
    """Per source, the spans of places from which a last pass takes ``rest``
    words at most, until no further document fits.

    A span has its first place ``low``, its end ``high``, the ``longest``
    document that it takes, and the ``words`` that it adds. It ends before the
    document that no longer fits; the next span starts behind that one. Each
    step splits the cell where that happens into finer ones.
    """
    end, first = 2**_PLACE_BITS - 1, _PLACE_BITS - _STEP_BITS
    spans: dict[int, list[dict]] = {nr: [] for nr in rest}
    fresh = {"low": 0, "cell": 0, "shift": first, "before": 0}
    open_ = {nr: {"nr": nr, "gap": words} | fresh for nr, words in rest.items() if words >= 1}
    in_order = Window.partitionBy("nr").orderBy("part")
    placed = sized.filter("size > 0").withColumn("place", _hash(seed, F.lit(-1)))
    while open_:
        state = _table(sized, list(open_.values()), "nr int, gap double, low long, cell long, shift int, before long")
        parts = (
            placed.join(F.broadcast(state), "nr")
            .filter(f"place >= low and size <= gap and shiftright(place, shift + {_STEP_BITS}) = cell")
            .groupBy("nr", "before", "gap", F.expr("shiftright(place, shift)").alias("part"))
            .agg(F.sum("size").alias("size"), F.min("place").alias("from"), F.max("place").alias("to"))
            .withColumn("upto", F.col("before") + F.sum("size").over(in_order))
            .withColumn("last", F.lead("part").over(in_order).isNull())
        )
        # Where the gap is crossed, or the end if everything fits.
        found = {r["nr"]: r for r in parts.filter("upto - size <= gap and (upto > gap or last)").collect()}
        for nr, at in list(open_.items()):
            span = {"low": at["low"], "high": end, "longest": at["gap"], "words": 0}
            r = found.get(nr)
            if r is None:
                del open_[nr]
            elif r["upto"] <= at["gap"]:
                spans[nr].append(span | {"words": r["upto"]})
                del open_[nr]
            elif r["from"] < r["to"] and at["shift"] >= _STEP_BITS:
                at |= {"cell": r["part"], "shift": at["shift"] - _STEP_BITS, "before": r["upto"] - r["size"]}
            else:
                words = r["upto"] - r["size"]
                if words:
                    spans[nr].append(span | {"high": r["from"], "words": words})
                at |= fresh | {"low": r["to"] + 1, "gap": at["gap"] - words}
                if at["gap"] < 1:
                    del open_[nr]
    return spans


def plan_mix(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    shards: int = 16,
    seed: int = 7,
    most_sources: int = 10_000,
) -> tuple[DataFrame, DataFrame]:
    """The documents' sizes, and what is taken of each source.

    First table: ``doc_id``, ``source``, ``size`` in words. Second, one row
    per source: ``source``, ``source_size``, ``target``, ``full`` passes,
    ``spans`` of the last pass, and the shard of every block. Without
    ``weights``, sources weigh 1, 2, 3 and so on in turn, by name, NULL last.
    A mix is set up by source, so there may be ``most_sources`` at most.
    """
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("size")).limit(most_sources + 1).collect()
    if len(totals) > most_sources:
        raise ValueError(f"more than {most_sources} sources to mix")
    sizes = {r["source"]: r["size"] for r in sorted(totals, key=lambda r: (r["source"] is None, r["source"] or ""))}
    if weights is None:
        weights = {s: 1 + i % 3 for i, s in enumerate(sizes)}
    goal = targets(sizes, weights)
    full = {s: int(goal[s] // n) if n else 0 for s, n in sizes.items()}
    numbers = {s: i for i, s in enumerate(sizes)}
    names = _table(docs, [{"nr": i, "source": s} for s, i in numbers.items()], "nr int, source string")
    numbered = sized.join(F.broadcast(names), sized["source"].eqNullSafe(names["source"])).select("nr", "doc_id", "size")
    rest = {numbers[s]: goal[s] - full[s] * n for s, n in sizes.items() if n}
    spans = _last_passes(numbered, rest, seed)

    blocks = 1 << _BLOCK_BITS

    def part(s: str | None) -> int:
        """Blocks of the last pass. The little that later spans add counts
        towards the last block, or is one."""
        own = spans.get(numbers[s], [])
        ends = [x["high"] for x in own if x["words"] * blocks >= sizes[s]]
        return max([-(-e // (1 << (_PLACE_BITS - _BLOCK_BITS))) for e in ends], default=int(bool(own)))

    given = np.array([full[s] * blocks + part(s) for s in sizes], np.int64)
    quotas = shard_quotas(given, shards, seed) if len(given) else given
    rows = [
        {
            "source": s, "source_size": n, "target": goal[s], "full": full[s], "spans": spans.get(i, []),
            "shards": np.repeat(np.arange(shards), quotas[i]).tolist(),
        }
        for i, (s, n) in enumerate(sizes.items())
    ]
    span = "struct<low: long, high: long, longest: double>"
    return sized, _table(
        docs, rows, f"source string, source_size long, target double, full int, spans array<{span}>, shards array<int>"
    )


def _in_last_pass(seed: int, size: Column, plan: str = "") -> Column:
    place = _hash(seed, F.lit(-1))
    span = F.get(F.filter(f"{plan}spans", lambda s: (s["low"] <= place) & (place < s["high"])), F.lit(0))
    return F.coalesce(span["longest"] >= size, F.lit(False))


def mixed(docs: DataFrame, weights: Mapping[str | None, float] | None = None, shards: int = 16, seed: int = 7) -> DataFrame:
    """The mix itself: the rows of ``docs``, repeated as often as they are
    taken, shard by shard and shuffled within each. Documents without words
    take up no room; they come along once for each full pass of their source."""
    return _mix(docs, plan_mix(docs, weights, shards, seed)[1], seed)


def _mix(docs: DataFrame, plan: DataFrame, seed: int) -> DataFrame:
    name, turn = unused(docs, "mix_plan"), unused(docs, "mix_turn")
    plan = plan.select(F.struct("source", "full", "spans", "shards").alias(name))
    rows = docs.join(F.broadcast(plan), docs["source"].eqNullSafe(F.col(f"{name}.source")))
    passes = F.concat(
        F.slice(F.array(*[F.lit(i) for i in range(MOST_REPEATS)]), 1, F.col(f"{name}.full")),
        F.when(_in_last_pass(seed, word_count(F.col("text")), f"{name}."), F.array(F.lit(-1))).otherwise(F.array().cast("array<int>")),
    )
    rows = rows.withColumn(turn, F.explode(passes))
    place = _hash(seed, F.col(turn))
    order = F.when(F.col(turn) < 0, F.col(f"{name}.full")).otherwise(F.col(turn))
    block = order * (1 << _BLOCK_BITS) + F.shiftright(place, _PLACE_BITS - _BLOCK_BITS).cast("int")
    shards = F.col(f"{name}.shards")
    shard = F.coalesce(F.get(shards, block), F.element_at(shards, -1))
    rows = rows.withColumn(turn, F.struct(shard.alias("shard"), F.xxhash64(place).alias("place"))).drop(name)
    return rows.repartitionByRange(turn).sortWithinPartitions(turn).drop(turn)


def mixed_sizes(docs: DataFrame, weights: Mapping[str | None, float] | None = None, seed: int = 7) -> DataFrame:
    """One row per document: ``doc_id``, ``size``, ``source_size``, ``target``
    and ``taken``, the words that the mix holds of it, repeats counted.

    The mix is written to shared storage and counted there. A NULL text has
    size 0, NULL is a source of its own, and rows that share id and size are
    taken together. Reruns take the same documents.
    """
    sized, plan = plan_mix(docs, weights, seed=seed)
    mix = stored(_mix(docs.select("doc_id", "source", "text"), plan, seed), "mix")
    row = ["doc_id", "source", "size"]
    drawn = mix.select("doc_id", "source", word_count(F.col("text")).alias("size")).withColumn("drawn", F.lit(1))
    # Rows that share all three are drawn equally often.
    counts = drawn.unionByName(sized.select(*row, F.lit(0).alias("drawn"))).groupBy(*row).agg(
        F.sum("drawn").alias("drawn"), F.sum(1 - F.col("drawn")).alias("rows")
    )
    each = counts.withColumn("row", F.explode(F.sequence(F.lit(1), F.col("rows"))))
    return each.join(F.broadcast(plan), each["source"].eqNullSafe(plan["source"])).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("drawn") / F.col("rows")).cast("long").alias("taken")
    )
