"""Secrets in texts: known shapes, plus strings that are statistically random.

Known shapes are assignments of passwords and keys, cloud access ids and long hexadecimal
runs.  Beyond them every long run of letters and digits is a candidate:

1. Its encoding is inferred from the characters it uses, which fixes the alphabet.
2. A battery tests it for randomness: chi-squared uniformity over the alphabet, the number
   of runs above and below the alphabet's middle, and the correlation of neighbours.  A
   random string passes all three.
3. Short strings can look random by chance.  So each candidate also gets the probability
   that a written string of its length (a long word, an identifier, a counter) would be as
   uniform as it is.  Within each class of lengths, only as many of the lowest
   probabilities count as keep the expected share of false finds below ``FALSE_SHARE``
   (the Benjamini-Hochberg rule, on a histogram of fixed size).

All work is done with SQL functions on arrays within a row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refectory.llm.stored import stored

# The known shapes, in the order in which spans with the same start are listed.
ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
SHAPES = {"assign": ASSIGNMENT, "access": "AKIA[A-Z0-9]{16,}", "hex": "[0-9a-f]{24,}"}
MIN_ASSIGNED = 6
KINDS = [*SHAPES, "random"]

_RUN = "[A-Za-z0-9+/_-]"
CANDIDATE = f"{_RUN}{{20,}}"
# Long runs outside assignments: an assignment is matched as a whole, and a run that ends in
# the name of one doesn't count.
_APART = (
    rf"""{ASSIGNMENT}|(?<!{_RUN}){CANDIDATE}+(?!(?<=password|passwd|secret|token|apikey|api_key)"""
    rf"""["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]{{{MIN_ASSIGNED}}})"""
)
# Spans are put together in parts of so many.
PART = 256
FALSE_SHARE = 0.01
# 0.1% of random strings exceed this value (chi-squared, 3 degrees of freedom).
BATTERY_LIMIT = 16.27

# Encoding: the characters it uses, its alphabet, and how far written strings over that
# alphabet are from uniform (alphabet size times the chance that two characters agree,
# less 1: text letters agree in 7 of 100 cases, digits of counters and dates in 20).
ENCODINGS = [
    ("[0-9]+", "0123456789", 1.0),
    ("[0-9a-f]+", "0123456789abcdef", 1.4),
    ("[0-9A-F]+", "0123456789ABCDEF", 1.4),
    ("[a-z]+", "abcdefghijklmnopqrstuvwxyz", 0.8),
    ("[A-Z]+", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", 0.8),
    ("[0-9a-z]+", "0123456789abcdefghijklmnopqrstuvwxyz", 1.5),
    ("[0-9A-Z]+", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ", 1.5),
    ("[^_-]+", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", 3.5),
    (".+", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_+/", 3.6),
]

_SPANS = "array<struct<start:bigint,stop:bigint,match:string>>"


def spans_of(matches: Column, gaps: Column) -> Column:
    """(start, stop, match) of each match, in code points, from all matches of a pattern
    and the texts between them.

    Adding to an array copies it, so the spans are gathered in parts, and the parts in an
    array of their own.
    """

    def state(at: Column, found: Column) -> Column:
        return F.struct(at.alias("at"), found.alias("found"))

    def add(so_far: Column, pair: Column) -> Column:
        start = so_far["at"] + F.length(pair["gap"])
        stop = start + F.length(pair["match"])
        span = F.struct(start.alias("start"), stop.alias("stop"), pair["match"].alias("match"))
        return state(stop, F.concat(so_far["found"], F.array(span)))

    def add_part(so_far: Column, part: Column) -> Column:
        spans = F.aggregate(part, state(so_far["at"], F.array().cast(_SPANS)), add)
        return _let(spans, lambda own: state(own["at"], F.concat(so_far["found"], F.array(own["found"]))))

    pairs = F.zip_with(matches, F.slice(gaps, 1, F.size(matches)), lambda m, g: F.struct(m.alias("match"), g.alias("gap")))
    parts = _let(pairs, lambda p: F.transform(F.sequence(F.lit(1), F.size(p), F.lit(PART)), lambda i: F.slice(p, i, PART)))
    return F.flatten(F.aggregate(parts, state(F.lit(0).cast("long"), F.array().cast(f"array<{_SPANS}>")), add_part)["found"])


def find_all(rows: DataFrame, patterns: dict[str, str]) -> DataFrame:
    """``rows`` (with a non-NULL ``text``) plus, for each pattern, a column of the spans of
    its leftmost matches that don't overlap."""
    found = rows.withColumns({f"_{k}": F.regexp_extract_all("text", F.lit(p), F.lit(0)) for k, p in patterns.items()})
    spans = {
        k: F.when(F.size(f"_{k}") > 0, spans_of(F.col(f"_{k}"), F.split("text", p, -1))).otherwise(F.array().cast(_SPANS))
        for k, p in patterns.items()
    }
    return found.withColumns(spans).drop(*(f"_{k}" for k in patterns))


def _of_kind(spans: Column, kind: str) -> Column:
    number = F.lit(KINDS.index(kind)).alias("kind")
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), number, s["stop"].alias("stop")))


def _judged(candidate: Column) -> Column:
    """(start, stop, size class, written): ``written`` is ten times the negative decimal
    logarithm of the probability that a written string is as uniform; 0 for strings that
    fail the battery."""
    text = candidate["match"]
    alphabet = F.coalesce(*(F.when(text.rlike(rf"\A{uses}\z"), F.lit(letters)) for uses, letters, _ in ENCODINGS))
    excess = F.coalesce(*(F.when(text.rlike(rf"\A{uses}\z"), F.lit(x)) for uses, _, x in ENCODINGS))
    values = F.transform(F.filter(F.split(text, ""), lambda c: c != ""), lambda c: F.instr(alphabet, c) - 1)
    known = F.struct(F.length(alphabet).cast("double").alias("k"), F.length(text).cast("double").alias("n"), excess.alias("x"), values.alias("v"))
    return _let(known, lambda s: _scores(candidate, s["k"], s["n"], s["x"], s["v"]))


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), 0)


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, x: total + x)


def _scores(candidate: Column, k: Column, n: Column, excess: Column, values: Column) -> Column:
    pairs = F.zip_with(F.slice(values, 1, F.size(values) - 1), F.slice(values, 2, F.size(values)), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    middle = (k - 1) / 2
    squares = _sum(F.transform(F.sequence(F.lit(0), k.cast("int") - 1), lambda j: F.pow(F.size(F.filter(values, lambda v: v == j)).cast("double"), 2)))
    uniform = squares * k / n - n  # chi-squared statistic with k - 1 degrees of freedom
    changes = F.size(F.filter(pairs, lambda p: (p["a"] > middle) != (p["b"] > middle)))
    products = _sum(F.transform(pairs, lambda p: (p["a"] - middle) * (p["b"] - middle)))
    z_uniform = (uniform - (k - 1)) / F.sqrt(2 * (k - 1) * (1 - 1 / n))
    z_runs = (changes - (n - 1) / 2) / F.sqrt((n - 1) / 4)
    z_serial = products / ((k * k - 1) / 12) / F.sqrt(n - 1)
    battery = F.pow(F.greatest(z_uniform, F.lit(0.0)), 2) + F.pow(z_runs, 2) + F.pow(z_serial, 2)
    z_written = (uniform - (k - 1) - (n - 1) * excess) / F.sqrt(2 * (k - 1) + 4 * (n - 1) * excess)
    tail = F.when(z_written < 0, (F.pow(z_written, 2) / 2 + math.log(2)) * (10 / math.log(10))).otherwise(0.0)
    return F.struct(
        candidate["start"].alias("start"),
        candidate["stop"].alias("stop"),
        F.floor(F.log2(n) * 2).cast("int").alias("size"),
        F.when(battery <= BATTERY_LIMIT, F.least(F.floor(tail), F.lit(300))).otherwise(0).cast("int").alias("written"),
    )


def false_discovery_limits(rows: DataFrame, share: float = FALSE_SHARE) -> dict[int, int]:
    """For each size class, the lowest ``written`` at which the expected number of false
    finds stays within ``share`` of the finds.  Classes without such a value are left out.

    The histogram has at most 301 values for each of the few dozen size classes.
    """
    counts: dict[int, dict[int, int]] = {}
    for r in rows.select(F.explode("candidates").alias("c")).groupBy("c.size", "c.written").count().collect():
        counts.setdefault(r["size"], {})[r["written"]] = r["count"]
    limits = {}
    for size, by_value in counts.items():
        total, found = sum(by_value.values()), 0
        for value in sorted(by_value, reverse=True):
            found += by_value[value]
            if value and total * 10 ** (-value / 10) <= share * found:
                limits[size] = value
    return limits


def find_secrets(spark: SparkSession, docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """``key`` and ``spans`` of each row of ``docs`` (with a ``text``): an array of (start,
    kind, stop) in code points, by start; ``kind`` is an index into ``KINDS``.

    NULL and blank texts have no spans.  Random strings that touch a known shape are not
    listed again.
    """
    rows = docs.select(key, F.coalesce("text", F.lit("")).alias("text"))
    rows = find_all(rows, SHAPES | {"candidates": _APART})
    # The value's length is judged after matching: a short one still ends its match.
    assigned = F.filter("assign", lambda s: F.length(F.regexp_extract(s["match"], ASSIGNMENT, 2)) >= MIN_ASSIGNED)
    known = F.concat(_of_kind(assigned, "assign"), _of_kind(F.col("access"), "access"), _of_kind(F.col("hex"), "hex"))
    rows = rows.select(key, known.alias("known"), "candidates")
    # The other shapes use the characters of a run only, so they lie within one.
    apart = lambda c: c["match"].rlike(rf"\A{CANDIDATE}\z") & ~c["match"].rlike(f"{SHAPES['access']}|{SHAPES['hex']}")
    rows = rows.withColumn("candidates", F.transform(F.filter("candidates", apart), _judged))
    rows = stored(spark, rows, "secret-candidates")
    limits = false_discovery_limits(rows)
    meets = lambda c: F.coalesce(*(F.when(c["size"] == size, c["written"] >= value) for size, value in limits.items()), F.lit(False))
    random = _of_kind(F.filter("candidates", meets), "random")
    return rows.select(key, F.sort_array(F.concat("known", random)).alias("spans"))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    name = lambda s: F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1)
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", name(s), s["start"], s["stop"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by known shape, a digest of those spans, and all
    spans with the random strings."""
    found = find_secrets(spark, spark.read.parquet(f"{folder}/documents.parquet"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    known = F.filter("spans", lambda s: s["kind"] < len(SHAPES))
    return found.select(
        "doc_id", *map(count, SHAPES), F.sha2(span_list(known), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans")
    )
