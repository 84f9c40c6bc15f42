"""Scores that flow along the links between two kinds of nodes.

Every node passes a share of its score on, in equal parts to the nodes it is
linked to; the rest comes from a given start. This is PageRank with a start of
one's own choice (Page et al., 1999). Between owners and members, scores
need only be kept for members: one round goes to the owners and back. Rounds are
combined by Chebyshev acceleration, which needs about a third of the rounds that
plain repetition would.

Nodes are numbered within blocks, and links stay where their blocks are. A round
only sends plain lists of values between blocks, in an order that both sides know.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmlake.session import RoundTables, written

LINKS_PER_BLOCK = 100_000
# Numbers given by Spark hold the partition above this bit and the row below it.
_ROW_BITS = 33

_PACKED = "owners int, members int, owner array<int>, place array<int>, member array<int>, links array<double>, fresh array<double>"
_VALUES = "owners int, members int, parts array<double>"
_SCORES = "members int, score array<double>, before array<double>, moving boolean"


def _lists(table: pa.Table, column: str) -> list[np.ndarray]:
    return [x.values.to_numpy(zero_copy_only=False) for x in table.column(column)]


def _table(rows: list[tuple], names: str) -> pa.Table:
    """Rows of numbers and arrays under the names and types of a Spark schema."""
    types = {"int": pa.int32(), "boolean": pa.bool_(), "array<int>": pa.list_(pa.int32()), "array<double>": pa.list_(pa.float64())}
    fields = [pa.field(name, types[kind]) for name, kind in (x.split(" ") for x in names.split(", "))]
    return pa.table([pa.array([r[i] for r in rows], f.type) for i, f in enumerate(fields)], schema=pa.schema(fields))


def _added(places: list[np.ndarray], parts: list[np.ndarray], size: int) -> np.ndarray:
    total = np.zeros(size)
    for place, part in zip(places, parts):
        total += np.bincount(place, part, size)
    return total


def _pack(links: pa.Table) -> pa.Table:
    """All links of a block of owners, one row per block of members.

    ``member`` lists the members once each, with their number of ``links`` and what
    the owners' start gives them. Each link has its ``owner`` and its ``place`` in that list.
    """
    block, owner, other, member, start = (links.column(c).to_numpy() for c in ("owners", "owner", "members", "member", "start"))
    given = start / np.bincount(owner)[owner]
    order = np.lexsort((member, other))
    rows = []
    for at in np.split(order, np.flatnonzero(np.diff(other[order])) + 1):
        listed, place = np.unique(member[at], return_inverse=True)
        rows.append((block[0], other[at[0]], owner[at], place.astype(np.int32), listed, np.bincount(place).astype(float), np.bincount(place, given[at])))
    return _table(rows, _PACKED)


def _send(links: pa.Table, scores: pa.Table) -> pa.Table:
    """What a block of members gives to each block of owners."""
    members, score = _lists(links, "member"), _lists(scores, "score")[0]
    share = score / _added(members, _lists(links, "links"), len(score))
    return _table([*zip(links.column("owners").to_pylist(), links.column("members").to_pylist(), (share[m] for m in members))], _VALUES)


def _give_back(links: pa.Table, sent: pa.Table) -> pa.Table:
    """What a block of owners passes on, in the order in which it was sent."""
    owners, places = _lists(links, "owner"), _lists(links, "place")
    parts = dict(zip(sent.column("members").to_pylist(), _lists(sent, "parts")))
    blocks = links.column("members").to_pylist()
    size = 1 + max(o.max() for o in owners)
    count = _added(owners, [np.ones(len(o)) for o in owners], size)
    share = _added(owners, [parts[b][p] for b, p in zip(blocks, places)], size) / count
    back = (np.bincount(p, share[o]) for o, p in zip(owners, places))
    return _table([*zip(links.column("owners").to_pylist(), blocks, back)], _VALUES)


def member_influence(links: DataFrame, start: DataFrame, passed_on: float = 0.85, tolerance: float = 1e-9) -> DataFrame:
    """Scores of the members in ``links(owner, member)``, each link once.

    ``start(owner, start)`` holds the starting values, one row per owner with
    any. Rounds go on until none changes a score by more than ``tolerance`` of
    itself. Output: ``member``, ``score``; members that no start reaches have 0.
    """
    links = written(links.select("owner", "member").where("owner IS NOT NULL AND member IS NOT NULL"), "influence_links")
    blocks = 1 + links.count() // LINKS_PER_BLOCK

    def numbered(nodes: DataFrame, node: str) -> DataFrame:
        return written(nodes.repartition(blocks, node).withColumn("number", F.monotonically_increasing_id()), f"influence_{node}s")

    def placed(node: str) -> list:
        block, row = F.shiftright("number", _ROW_BITS), F.col("number").bitwiseAND((1 << _ROW_BITS) - 1)
        return [block.cast("int").alias(f"{node}s"), row.cast("int").alias(node)]

    members = numbered(links.select("member").distinct(), "member")
    owners = numbered(links.select("owner").distinct().join(start, "owner", "left"), "owner")
    by_member = links.join(members, "member").select("owner", *placed("member"))
    both = by_member.join(owners, "owner").select("members", "member", F.coalesce("start", F.lit(0.0)).alias("start"), *placed("owner"))
    packed = written(both.groupBy("owners").applyInArrow(_pack, _PACKED), "influence_packed")

    # A round there and back keeps between none and this share of any score pattern.
    kept = passed_on**2
    step, spread = 2 / (2 - kept), kept / (2 - kept)

    def first(links: pa.Table) -> pa.Table:
        places = _lists(links, "member")
        score = step * passed_on * (1 - passed_on) * _added(places, _lists(links, "fresh"), 1 + max(p.max() for p in places))
        return _table([(links.column("members")[0].as_py(), score, np.zeros(len(score)), True)], _SCORES)

    def next_scores(weight: float):
        def scores(links: pa.Table, found: pa.Table) -> pa.Table:
            own = found.filter(found.column("score").is_valid())
            back = found.filter(found.column("parts").is_valid())
            score, before = _lists(own, "score")[0], _lists(own, "before")[0]
            places = _lists(links, "member")
            parts = dict(zip(back.column("owners").to_pylist(), _lists(back, "parts")))
            fresh = passed_on * (1 - passed_on) * _added(places, _lists(links, "fresh"), len(score))
            total = kept * _added(places, [parts[b] for b in links.column("owners").to_pylist()], len(score)) + fresh
            new = weight * (step * (total - score) + score - before) + before
            moving = bool((np.abs(new - score) > tolerance * np.abs(new)).any())
            return _table([(links.column("members")[0].as_py(), new, score, moving)], _SCORES)

        return scores

    # Kept by block, so that rounds need not deal them out again.
    at_owners = packed.select("owners", "members", "owner", "place").repartition(blocks, "owners").persist()
    at_members = packed.select("owners", "members", "member", "links", "fresh").repartition(blocks, "members").persist()
    try:
        # Spark knows how rows are dealt out once they are kept.
        at_owners.count()
        rounds = RoundTables("influence_rounds")
        scores = rounds.write(at_members.groupBy("members").applyInArrow(first, _SCORES))
        weight = 1 / (1 - spread**2 / 2)
        while not scores.where("moving").isEmpty():
            sent = at_members.groupBy("members").cogroup(scores.select("members", "score").groupBy("members")).applyInArrow(_send, _VALUES)
            back = at_owners.groupBy("owners").cogroup(sent.groupBy("owners")).applyInArrow(_give_back, _VALUES)
            found = back.unionByName(scores.drop("moving"), allowMissingColumns=True)
            scores = rounds.write(at_members.groupBy("members").cogroup(found.groupBy("members")).applyInArrow(next_scores(weight), _SCORES))
            weight = 1 / (1 - spread**2 * weight / 4)
    finally:
        at_owners.unpersist()
        at_members.unpersist()
    number = F.shiftleft(F.col("members").cast("long"), _ROW_BITS) + F.col("row")
    found = scores.select("members", F.posexplode("score").alias("row", "score")).select(number.alias("number"), "score")
    return members.join(found, "number").select("member", "score")
