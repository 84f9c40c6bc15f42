"""Records that probably describe the same thing although none of their fields need be equal.

Fields are weighed as Fellegi and Sunter proposed (1969): agreeing on a value
counts the more, the fewer records hold it. How often fields agree within true
pairs, and how many true pairs there are, is learned by expectation maximisation.

Candidates come from a prefix filter, not from comparing all pairs. Every record
is described by a few pieces of its fields, ordered from rare to common. Records
that differ in at most ``SPARE`` pieces share some of their rarest ones.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crmlake.session import written

# Pieces in which a pair may differ and still surely be compared.
SPARE = 2
# Numbers of rarest pieces that a pair must share. A larger number serves the
# records that share fewer pieces with more than GROUP others.
SHARED = (3, 4, 5)
GROUP = 100
LEVELS = ("same", "close", "other")
# How often the fields of a true pair are the same, close or neither, before learning.
FIRST_GUESS = {"same": 0.8, "close": 0.15, "other": 0.05}
LEARNING_STEPS = 8


def _described(records: DataFrame, fields: Sequence[str], halved: Sequence[str]) -> DataFrame:
    """Records with ``held`` (how many hold each field's value) and ``pieces``, rarest first."""
    parts = [F.struct(F.lit(f).alias("kind"), F.col(f).alias("text"), F.lit(f not in halved).alias("piece")) for f in fields]
    for f in halved:
        middle = F.floor(F.length(f) / 2).cast("int")
        for side, text in (("<", F.substring(F.col(f), F.lit(1), middle)), (">", F.substring(F.col(f), middle + 1, F.length(f)))):
            parts.append(F.struct(F.lit(f + side).alias("kind"), text.alias("text"), F.lit(True).alias("piece")))
    items = records.select("id", F.inline(F.array(*parts))).where("text IS NOT NULL")
    counts = items.groupBy("kind", "text").agg(F.count("*").alias("n"))
    order = F.struct("n", F.xxhash64("kind", "text").alias("name"))
    known = (
        items.join(counts, ["kind", "text"])
        .groupBy("id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("kind", "n"))).alias("held"),
            F.array_sort(F.collect_list(F.when(F.col("piece"), order))).getField("name").alias("pieces"),
        )
    )
    return records.join(known, "id")


def _candidates(records: DataFrame) -> DataFrame:
    """Pairs ``a < b`` of ids that share enough of their rarest pieces."""
    pairs, left = [], records.select("id", "pieces")
    for shared in SHARED:
        width = shared + SPARE
        keys = [
            F.when(F.size("pieces") > chosen[-1], F.xxhash64(*[F.get("pieces", F.lit(i)) for i in chosen]))
            for chosen in combinations(range(width), shared)
        ]
        keyed = written(left.select("id", F.explode(F.array_compact(F.array(*keys))).alias("key")), "linkage_keys")
        sizes = keyed.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
        last = shared == SHARED[-1]
        near = keyed.join(sizes if last else sizes.where(F.col("size") <= GROUP), "key").select("key", "id")
        other = near.select("key", F.col("id").alias("b"))
        pairs.append(near.withColumnRenamed("id", "a").join(other, "key").where("a < b").select("a", "b"))
        if not last:
            crowded = keyed.join(sizes.where(F.col("size") > GROUP), "key").select("id").distinct()
            left = written(left.join(crowded, "id", "left_semi"), "linkage_crowded")
    return pairs[0].union(pairs[1]).union(pairs[2]).distinct()


def _compared(pairs: DataFrame, records: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Per pair and field the level of agreement (null: one says nothing), and the number of clashes."""
    one = records.select(F.col("id").alias("a"), F.struct("held", *fields).alias("x"))
    two = records.select(F.col("id").alias("b"), F.struct(*fields).alias("y"))
    edits = {f: F.levenshtein(F.col(f"x.{f}"), F.col(f"y.{f}")) for f in fields}
    longer = {f: F.greatest(F.length(f"x.{f}"), F.length(f"y.{f}")) for f in fields}
    level = lambda f: F.when(edits[f] == 0, "same").when(edits[f] * 4 <= longer[f], "close").when(edits[f] > 0, "other")
    clashes = sum((F.when(edits[f] * 2 > longer[f], 1).otherwise(0) for f in fields), F.lit(0))
    return pairs.join(one, "a").join(two, "b").select(
        "a", "b", clashes.alias("clashes"), *[level(f).alias(f) for f in fields],
        *[F.col("x.held")[f].alias(f"held_{f}") for f in fields],
    )


def _probability(fields: Sequence[str], within: dict, chance: dict, true_pairs: float, total: int) -> Column:
    """Probability that a compared pair is a true one."""
    weight = F.lit(true_pairs / (total * total / 2))
    for f in fields:
        same = within[f]["same"] / (F.col(f"held_{f}") / F.lit(float(total)))
        ratio = F.when(F.col(f) == "same", same)
        for level in LEVELS[1:]:
            ratio = ratio.when(F.col(f) == level, within[f][level] / chance[f][level])
        weight = weight * F.coalesce(ratio, F.lit(1.0))
    return weight / (1 + weight)


def probable_pairs(records: DataFrame, fields: Sequence[str], halved: Sequence[str], most_clashes: int = 2) -> DataFrame:
    """Pairs of ``records(id, *fields)`` that are more likely one thing than two.

    Ids are unique. A null field says nothing. Fields in ``halved`` are long
    enough that a half tells much, so that a typing error leaves one half to find
    the pair by. Fields clash when over half of the longer value would have to be
    changed; pairs with more than ``most_clashes`` are left out. Output: ``a < b``,
    ``probability``.
    """
    records = written(_described(records.select("id", *fields), fields, halved), "linkage_records")
    total = max(records.count(), 1)
    levels = [(f, level) for f in fields for level in LEVELS]

    # What agreement chance alone brings: about one random partner for every record.
    random = records.select("id", F.pmod(F.xxhash64("id"), F.lit(max(total // 2, 1))).alias("spot"))
    met = random.withColumnRenamed("id", "a").join(random.withColumnRenamed("id", "b"), "spot").where("a < b").select("a", "b")
    counted = _compared(met, records, fields).agg(*[F.count_if(F.col(f) == v).alias(f"{f}_{v}") for f, v in levels]).first()
    chance = {f: {v: (counted[f"{f}_{v}"] + 1) / (sum(counted[f"{f}_{w}"] for w in LEVELS) + 3) for v in LEVELS} for f in fields}

    pairs = written(_compared(_candidates(records), records, fields).where(F.col("clashes") <= most_clashes), "linkage_pairs")
    within, true_pairs = {f: FIRST_GUESS for f in fields}, max(total / 100, 1.0)
    for _ in range(LEARNING_STEPS):
        judged = pairs.withColumn("p", _probability(fields, within, chance, true_pairs, total))
        sums = judged.agg(F.sum("p").alias("all"), *[F.sum(F.when(F.col(f) == v, F.col("p"))).alias(f"{f}_{v}") for f, v in levels]).first()
        # The first guess counts as ten pairs, so that few true pairs don't rule anything out.
        seen = {f: {v: (sums[f"{f}_{v}"] or 0.0) + 10 * FIRST_GUESS[v] for v in LEVELS} for f in fields}
        within = {f: {v: n / sum(seen[f].values()) for v, n in seen[f].items()} for f in fields}
        true_pairs = max(sums["all"] or 0.0, 1.0)
    judged = pairs.select("a", "b", _probability(fields, within, chance, true_pairs, total).alias("probability"))
    return judged.where("probability > 0.5")
