"""Find credentials in texts: by their form, and by how random they look.

Assignments to password-like names, access keys and long hexadecimal runs are
found by pattern. Further long tokens are put to a battery of tests: uniform
use of the alphabet of their likely encoding (chi-squared), the number of runs
above and below its middle, and serial correlation. A token that the tests
can tell from a random one is an ordinary name or path. As many tokens are
tested at once, the level at which they count as told apart is set by
false-discovery control within tokens of similar length, for long tokens give
the tests more to go by than short ones.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewpulse.llm.common import bound, stored, text_of

#: Kind, pattern, and the shortest match that counts (for an assignment, of its value).
KINDS = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6),
    ("access", r"AKIA[A-Z0-9]+", 20),
    ("hex", r"[0-9a-f]+", 24),
)
#: What a text must contain for a kind to be worth a search.
_HINTS = {
    "assign": r"""(?:[pP](?i:assword|asswd)|[sS](?i:ecret)|[tT](?i:oken)|[aA](?i:pi_?key))["']?\x20*[:=]""",
    "access": "AKIA",
    "hex": "[0-9a-f]{24}",
}
_TOKEN = r"[A-Za-z0-9+/_=-]{24,}"
_HARD = r"[0-9]"
_CHUNK = 256
_SPAN = "array<struct<start: int, end: int, kind: int, value: string>>"
#: Alphabets of encodings, from the most special one.
_ENCODINGS = (
    ("^[0-9a-f]+$|^[0-9A-F]+$", "0123456789abcdef"),
    ("^[0-9a-z]+$|^[0-9A-Z]+$", "0123456789abcdefghijklmnopqrstuvwxyz"),
    ("", "+/0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"),
)


def _found(text: Column, pattern: str, group: int, kind: int) -> Column:
    """Spans of all matches from left to right: what lies between matches and
    the matches themselves add up to each one's place.

    Places are added up in chunks, as an array that grows match by match would
    be copied each time.
    """
    gaps = F.split(text, pattern)
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else hits
    rows = F.arrays_zip(F.slice(gaps, F.lit(1), F.size(hits)).alias("gap"), hits.alias("hit"), values.alias("value"))

    def add(acc: Column, x: Column) -> Column:
        begin = acc["at"] + F.length(x["gap"])
        end = begin + F.length(x["hit"])
        span = F.struct(begin.alias("start"), end.alias("end"), F.lit(kind).alias("kind"), x["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(acc["spans"], F.array(span)).alias("spans"))

    def spans(rows: Column) -> Column:
        chunk = lambda i: F.slice(rows, i * _CHUNK + 1, F.lit(_CHUNK))
        length = lambda i: F.aggregate(chunk(i), F.lit(0), lambda n, x: n + F.length(x["gap"]) + F.length(x["hit"]))
        numbers = F.sequence(F.lit(0), F.floor(F.size(rows) / _CHUNK).cast("int"))
        starts = F.aggregate(numbers, F.array(F.lit(0)), lambda acc, i: F.concat(acc, F.array(F.element_at(acc, -1) + length(i))))
        none = F.array().cast(_SPAN).alias("spans")
        placed = lambda at, i: F.aggregate(chunk(i), F.struct(at.alias("at"), none), add, lambda acc: acc["spans"])
        return F.flatten(F.transform(F.slice(starts, F.lit(1), F.size(numbers)), placed))

    return bound(rows, spans)


def _touches(spans: Column, token: Column) -> Column:
    """Whether one of ``spans``, sorted and without overlaps, overlaps ``token``.

    Halving steps find how many end before the token; the next one decides.
    """
    steps = F.sequence(F.length(F.bin(F.size(spans))) - 1, F.lit(0), F.lit(-1))
    ends_before = lambda nr: F.get(spans, nr - 1)["end"] <= token["start"]

    def further(passed: Column, bit: Column) -> Column:
        more = passed + F.pow(F.lit(2), bit).cast("int")
        return F.when((more <= F.size(spans)) & ends_before(more), more).otherwise(passed)

    passed = F.aggregate(steps, F.lit(0), further)
    return F.coalesce(F.get(spans, passed)["start"] < token["end"], F.lit(False))


def _at_least(length: int) -> Callable[[Column], Column]:
    return lambda span: F.length(span["value"]) >= length


def pattern_spans(text: Column) -> Column:
    """The ``start``, ``end``, ``kind`` and ``value`` of matches of ``KINDS``.

    Matches of a kind don't overlap; those too short are dropped, with the
    text that they cover. Places count characters from 0, the end excluded.
    """
    found = []
    for nr, (kind, pattern, least) in enumerate(KINDS):
        spans = F.filter(_found(text, pattern, 2 if kind == "assign" else 0, nr), _at_least(least))
        found.append(F.when(text.rlike(_HINTS[kind]), spans).otherwise(F.array().cast(_SPAN)))
    return F.concat(*found)


def _tail(z: Column) -> Column:
    """Chance of a standard normal value above ``z``, to about 0.0002."""
    return 1 / (1 + F.exp(F.least(1.5976 * z + 0.07056 * z * z * z, F.lit(700.0))))


def randomness(tokens: DataFrame) -> DataFrame:
    """``tokens`` with ``p``: how likely a random ``value`` looks this ordered.

    The smallest of the three tests' values, times three.
    """
    alphabet = F.lit(_ENCODINGS[-1][1])
    for form, letters in reversed(_ENCODINGS[:-1]):
        alphabet = F.when(F.col("value").rlike(form), F.lit(letters)).otherwise(alphabet)
    case = F.when(F.length("alphabet") < 64, F.lower("plain")).otherwise(F.translate("plain", "-_", "+/"))
    n, k = F.size("codes").cast("double"), F.length("alphabet").cast("double")
    middle, spread = (k - 1) / 2, (k * k - 1) / 12
    same = F.aggregate(
        F.array_distinct("codes"), F.lit(0.0),
        lambda acc, c: acc + F.pow(F.size(F.filter("codes", lambda x: x == c)).cast("double"), F.lit(2.0)),
    )
    next_to = F.sequence(F.lit(1), F.size("codes") - 1)
    code = lambda i: F.get(F.col("codes"), i)
    turns = F.size(F.filter(next_to, lambda i: (code(i) > middle) != (code(i - 1) > middle)))
    product = F.aggregate(next_to, F.lit(0.0), lambda acc, i: acc + (code(i) - middle) * (code(i - 1) - middle))
    free = k - 1
    uniform = (F.cbrt(F.greatest(same * k / n - n, F.lit(0.0)) / free) - (1 - 2 / (9 * free))) / F.sqrt(2 / (9 * free))
    runs = F.abs(turns - (n - 1) / 2) / F.sqrt((n - 1) / 4)
    serial = F.abs(product / spread) / F.sqrt(n - 1)
    return (
        tokens.withColumn("alphabet", alphabet)
        .withColumn("plain", F.rtrim(F.col("value"), F.lit("=")))
        .withColumn("plain", case)
        .withColumn("codes", F.transform(F.split("plain", ""), lambda c: F.instr(F.col("alphabet"), c) - 1))
        .withColumn("p", F.least(F.lit(1.0), 3 * F.least(_tail(uniform), 2 * _tail(runs), 2 * _tail(serial))))
        .drop("alphabet", "plain", "codes")
    )


def _random_tokens(tokens: DataFrame, level: float) -> DataFrame:
    """The tokens that can't be told from random ones.

    Benjamini and Hochberg's step-up rule within each band of lengths, on
    counts by size of ``p``: tokens below the last step count as ordinary.
    """
    tested = stored(
        randomness(tokens)
        .withColumn("band", F.floor(2 * F.log2(F.length("value"))).cast("int"))
        .withColumn("step", F.least(F.lit(300), F.floor(-10 * F.log10(F.greatest("p", F.lit(1e-30))))).cast("int")),
        "tokens",
    )
    band = Window.partitionBy("band")
    steps = (
        tested.groupBy("band", "step").count()
        .withColumn("smaller", F.sum("count").over(band.orderBy(F.desc("step"))))
        .withColumn("all", F.sum("count").over(band))
        .filter(F.pow(F.lit(10.0), -F.col("step") / 10) <= level * F.col("smaller") / F.col("all"))
        .groupBy("band").agg(F.min("step").alias("last"))
    )
    return tested.join(steps, "band", "left").filter("last is null or step < last")


def _written(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k, _, _ in KINDS], F.lit("random"))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def secret_spans(docs: DataFrame, level: float = 0.01) -> DataFrame:
    """One row per document: ``doc_id``, ``by_pattern`` and ``spans``.

    Both list ``kind:start:end`` by start, joined by commas: the matches of
    ``KINDS`` alone, and with the tokens (kind ``random``) that only the
    randomness tests find. The number of matches per kind is in ``n_assign``,
    ``n_access`` and ``n_hex``. A NULL or empty text has none. Rows that share
    an id, or have none, are looked at one by one.
    """
    base = stored(
        docs.select(
            F.col("doc_id"),
            F.monotonically_increasing_id().alias("row"),
            F.array_sort(pattern_spans(text_of("text"))).alias("found"),
            F.when(text_of("text").rlike(_TOKEN), _found(text_of("text"), _TOKEN, 0, len(KINDS))).alias("tokens"),
        ),
        "spans",
    )
    mixed = lambda t: t["value"].rlike(_HARD) & t["value"].rlike("[A-Za-z]")
    of_kind = lambda nr: F.filter("found", lambda s: s["kind"] == nr)
    by_kind = F.array(*[of_kind(nr) for nr in range(len(KINDS))])
    apart = lambda kinds: F.filter("tokens", lambda t: mixed(t) & ~F.exists(kinds, lambda spans: _touches(spans, t)))
    tokens = base.filter("tokens is not null").select("row", F.inline(bound(by_kind, apart)))
    more = (
        _random_tokens(tokens, level)
        .groupBy("row")
        .agg(F.collect_list(F.struct("start", "end", "kind", "value")).alias("more"))
    )
    count = lambda k: F.size(of_kind(k)).cast("long")
    every = F.array_sort(F.concat("found", F.coalesce("more", F.array().cast(_SPAN))))
    order = lambda spans: F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["kind"], s["end"])))
    named = lambda spans: F.transform(order(spans), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    return base.join(more, "row", "left").select(
        "doc_id",
        *[count(nr).alias(f"n_{kind}") for nr, (kind, _, _) in enumerate(KINDS)],
        _written(named(F.col("found"))).alias("by_pattern"),
        _written(named(every)).alias("spans"),
    )
