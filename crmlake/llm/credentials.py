"""Secrets in texts: known forms, and strings that look random.

Three patterns find credentials by their form. Strings without such a form are
judged by two character models, one of random strings and one of ordinary
identifiers: each gives a string's probability from the frequency of its
adjacent characters, and the logarithm of their ratio says which one it fits.
Both are counted from labelled samples.

Everything is a column expression, so rows never leave their task.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crmlake.llm.common import numbered, read_documents, stored

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]{24,}"
# What the character models judge: long runs that aren't plain numbers.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?![0-9]+(?![A-Za-z0-9+/_=-]))[A-Za-z0-9+/_=-]{16,}"
ORDINARY = r"[A-Za-z0-9+/_=-]{8,}"
KINDS = ("assign", "access", "hex", "random")
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-."

# Documents that samples are drawn from, on average.
LEARN_FROM = 20_000
# Mean log-likelihood ratio per character pair from which a string is random.
THRESHOLD = 0.5
# Items of an array that are gathered before they join the others.
CHUNK = 300


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once."""
    return F.transform(F.array(value), use)[0]


def _along(items: Column, carry: Column, step: Callable[[Column, Column], tuple[Column, Column]], kind: str) -> Column:
    """Go along an array: ``step`` turns what is carried and an item into what to carry on and an output of type ``kind``.

    Outputs are gathered in chunks, so that the time grows in proportion to the array.
    """

    def chunk(carried: Column, part: Column) -> Column:
        def one(done: Column, item: Column) -> Column:
            following, output = step(done["carry"], item)
            return F.struct(following.alias("carry"), F.concat(done["out"], F.array(output)).alias("out"))

        return F.aggregate(part, F.struct(carried.alias("carry"), F.array().cast(f"array<{kind}>").alias("out")), one)

    numbers = lambda x: F.sequence(F.lit(0), F.floor(F.size(x) / CHUNK).cast("int"))
    return F.aggregate(
        _let(items, lambda x: F.transform(numbers(x), lambda i: F.slice(x, i * CHUNK + 1, F.lit(CHUNK)))),
        F.struct(carry.alias("carry"), F.array().cast(f"array<array<{kind}>>").alias("parts")),
        lambda done, part: _let(
            chunk(done["carry"], part),
            lambda new: F.struct(new["carry"].alias("carry"), F.concat(done["parts"], F.array(new["out"])).alias("parts")),
        ),
        lambda done: F.flatten(done["parts"]),
    )


def _matches(text: Column, pattern: str) -> Column:
    """All matches of a pattern, with their places: ``start, end`` in characters, and ``found``."""
    both = _let(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        # There is one more gap than there are matches.
        lambda found: F.slice(F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("found")), F.lit(1), F.size(found)),
    )

    def place(at: Column, m: Column) -> tuple[Column, Column]:
        start = at + F.length(m["gap"])
        end = start + F.length(m["found"])
        return end, F.struct(start.alias("start"), end.alias("end"), m["found"].alias("found"))

    kind = "struct<start:int,end:int,found:string>"
    return F.when(F.rlike(text, F.lit(pattern)), _along(both, F.lit(0), place, kind)).otherwise(F.array().cast(f"array<{kind}>"))


def _apart(spans: Column, known: Column) -> Column:
    """The ``spans`` that overlap none of the ``known`` ones."""
    mark = lambda of, is_known: F.transform(
        of, lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"), m["found"].alias("found"), F.lit(is_known).alias("known"))
    )
    kind = "struct<start:int,end:int,found:string,known:boolean>"
    drop = lambda m, hit: F.when(m["known"] | ~hit, m)

    def forwards(furthest: Column, m: Column) -> tuple[Column, Column]:
        return F.when(m["known"], F.greatest(furthest, m["end"])).otherwise(furthest), drop(m, m["start"] < furthest)

    def backwards(next_start: Column, m: Column) -> tuple[Column, Column]:
        return F.when(m["known"], m["start"]).otherwise(next_start), drop(m, next_start < m["end"])

    both = F.array_sort(F.concat(mark(spans, False), mark(known, True)))
    both = F.array_compact(_along(both, F.lit(0), forwards, kind))
    both = F.array_compact(_along(F.reverse(both), F.lit(2**31 - 1), backwards, kind))
    return F.when(F.size(spans) > 0, F.filter(F.reverse(both), lambda m: ~m["known"])).otherwise(F.array().cast(f"array<{kind}>"))


def known_secrets(text: Column) -> dict[str, Column]:
    """Spans of each known form, leftmost first and without overlap.

    A match whose value is too short is dropped, along with what it covers.
    """
    return {
        "assign": F.filter(_matches(text, ASSIGN), lambda m: F.length(F.regexp_extract(m["found"], ASSIGN, 2)) >= 6),
        "access": F.filter(_matches(text, ACCESS), lambda m: F.length(m["found"]) >= 20),
        "hex": _matches(text, HEX),
    }


def labelled_samples(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``value, random``: values of known secrets, and the other long strings of the same texts."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    spans = known_secrets(text)
    secret = F.concat(
        F.transform(spans["assign"], lambda m: F.regexp_extract(m["found"], ASSIGN, 2)),
        F.transform(spans["access"], lambda m: m["found"]),
        F.transform(spans["hex"], lambda m: m["found"]),
    )
    both = docs.select(
        secret.alias("secret"), F.filter(F.regexp_extract_all(text, F.lit(ORDINARY), F.lit(0)), lambda s: ~F.rlike(s, F.lit("[0-9]"))).alias("word")
    )
    return both.select(F.explode("secret").alias("value"), F.lit(True).alias("random")).union(
        both.select(F.explode(F.array_except("word", "secret")).alias("value"), F.lit(False).alias("random"))
    )


def _pairs(value: Column) -> Column:
    """All pairs of adjacent characters."""
    return _let(F.split(value, ""), lambda c: F.zip_with(F.slice(c, F.lit(1), F.size(c) - 1), F.slice(c, F.lit(2), F.size(c) - 1), lambda a, b: F.concat(a, b)))


def learn_characters(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of every pair of adjacent characters, row by row of ``ALPHABET``.

    ``samples`` holds ``value`` and ``random``; every distinct value counts once.
    Only the counts of pairs, at most the alphabet squared, reach the driver.
    """
    pairs = (
        samples.where(F.length("value") > 1)
        .distinct()
        .select("random", F.explode(_pairs(F.col("value"))).alias("pair"))
        .groupBy("random", "pair")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    size = len(ALPHABET)
    counts = {label: [[0.0] * size for _ in ALPHABET] for label in (True, False)}
    for row in pairs.collect():
        a, b = ALPHABET.find(row["pair"][0]), ALPHABET.find(row["pair"][1])
        if a >= 0 and b >= 0:
            counts[row["random"]][a][b] += row["n"]
    random, ordinary = _transitions(counts[True]), _transitions(counts[False])
    return [r - o for first, second in zip(random, ordinary) for r, o in zip(first, second)]


def _transitions(counts: list[list[float]], weight: float = 2.0) -> list[list[float]]:
    """Log probability of each next character; rare transitions lean on the character's own frequency."""
    total = sum(map(sum, counts)) + 0.5 * len(counts)
    own = [(sum(column) + 0.5) / total for column in zip(*counts)]
    return [[math.log((n + weight * p) / (sum(row) + weight)) for n, p in zip(row, own)] for row in counts]


def randomness(value: Column, ratios: Column) -> Column:
    """Mean log-likelihood ratio per pair of characters; above zero means random."""
    place = lambda pair, i: F.instr(F.lit(ALPHABET), F.substring(pair, i, 1)) - 1
    total = F.aggregate(
        _pairs(value),
        F.lit(0.0),
        lambda sum_, pair: sum_ + F.coalesce(F.get(ratios, place(pair, 1) * len(ALPHABET) + place(pair, 2)), F.lit(0.0)),
    )
    return total / (F.length(value) - 1)


def _of_kind(spans: Column, order: int) -> Column:
    return F.transform(
        spans, lambda m: F.struct(m["start"].alias("start"), F.lit(order).alias("kind_order"), m["end"].alias("end"), F.lit(KINDS[order]).alias("kind"))
    )


def find_secrets(docs: DataFrame, ratios: list[float], text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with ``secrets``: an array of ``start, kind_order, end, kind``, in order.

    A null text is empty. Random strings are reported where no known form
    overlaps them. The added column replaces another of this name.
    """
    kept = docs.drop("secrets")
    own = numbered(kept)
    text = F.coalesce(F.col(own.columns[kept.columns.index(text_col)]).cast("string"), F.lit(""))
    found = own.withColumns({**known_secrets(text), "random": _matches(text, CANDIDATE)})
    table = F.split(F.lit(",".join(map(repr, ratios))), ",").cast("array<double>")
    apart = _apart(F.col("random"), F.concat("assign", "access", "hex"))
    found = found.withColumn("random", F.filter(apart, lambda m: randomness(m["found"], table) >= threshold))
    spans = [_of_kind(F.col(kind), at) for at, kind in enumerate(KINDS)]
    return found.select(*own.columns, F.array_sort(F.concat(*spans)).alias("secrets")).toDF(*kept.columns, "secrets")


def document_secrets(spark: SparkSession, data_dir: str, learn_from: int = LEARN_FROM) -> DataFrame:
    """Secrets of every document: counts of the known forms, a checksum of their places, all spans."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    place = F.pmod(F.xxhash64("doc_id", F.lit("secrets")), F.lit(1 << 30)) / (1 << 30)
    sample = docs.where(place < learn_from / max(1, docs.count()))
    ratios = learn_characters(stored(labelled_samples(sample), "secret-samples"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return find_secrets(docs, ratios).select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in KINDS[:3]],
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )
