"""Operators against brute-force versions on small rows the tests build."""

import datetime as dt
import os
import random
from statistics import median

import pytest

from crmlake.operators.components import connected_components
from crmlake.operators.latest import latest_per_key
from crmlake.operators.neighbors import with_neighbors
from crmlake.operators.quantiles import exact_median
from crmlake.operators.shape import conform, flatten_properties, flatten_struct_columns
from crmlake.schemas import DEAL_STAGING
from crmlake.session import checkpoint_root

BASE = dt.datetime(2024, 1, 1)


def _versions(seed=7):
    rnd = random.Random(seed)
    rows = []
    # One hot key with many versions spread over many buckets, several
    # ordinary keys, and keys with a single version.
    for k, n in [("hot", 400), ("a", 5), ("b", 2), ("c", 1)]:
        seconds = sorted(rnd.sample(range(0, 5 * 86400), n))
        for s in seconds:
            rows.append((k, BASE + dt.timedelta(seconds=s), rnd.choice(["x", "y", None])))
    return rows


@pytest.mark.parametrize("bucket_seconds", [60, 3600, 10**9])
def test_with_neighbors_matches_sorted_scan(spark, bucket_seconds):
    rows = _versions()
    df = spark.createDataFrame(rows, "k string, t timestamp, v string")
    out = with_neighbors(df, "k", "t", ["v"], prev=True, next=True, bucket_seconds=bucket_seconds)
    got = {(r["k"], r["t"]): (r["prev_t"], r["prev_v"], r["next_t"], r["next_v"]) for r in out.collect()}
    want = {}
    by_key = {}
    for k, t, v in rows:
        by_key.setdefault(k, []).append((t, v))
    for k, items in by_key.items():
        items.sort()
        for i, (t, v) in enumerate(items):
            p = items[i - 1] if i > 0 else (None, None)
            n = items[i + 1] if i + 1 < len(items) else (None, None)
            want[(k, t)] = (p[0], p[1], n[0], n[1])
    assert got == want


def test_latest_per_key_ties_and_nulls(spark):
    rows = [
        ("a", None, 1, 0, 0, "null version"),
        ("a", BASE, 2, 0, 5, "later delivery"),
        ("a", BASE, 1, 3, 0, "first delivery"),
        ("b", None, 1, 0, 0, "only null"),
        ("b", None, 0, 9, 9, "earlier null"),
    ]
    df = spark.createDataFrame(rows, "id string, updated_at timestamp, run_id long, page_no int, pos int, tag string")
    got = {r["id"]: r["tag"] for r in latest_per_key(df, columns=["tag"]).collect()}
    assert got == {"a": "first delivery", "b": "earlier null"}


def test_exact_median_matches_python(spark):
    rnd = random.Random(3)
    rows = [("big", float(rnd.randint(0, 10**6))) for _ in range(3001)]
    rows += [("even", float(x)) for x in (1, 2, 3, 10)]
    rows += [(None, 5.0), (None, 7.0), ("one", 4.0), ("one", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(7)
    got = {r["g"]: r["median"] for r in exact_median(df, ["g"], "v").collect()}
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    assert got == {g: float(median(vs)) for g, vs in groups.items()}


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, v in edges:
        ru, rv = find(u), find(v)
        if ru != rv:
            parent[max(ru, rv)] = min(ru, rv)
    comps = {}
    for x in list(parent):
        comps.setdefault(find(x), []).append(x)
    return {x: min(members) for members in comps.values() for x in members}


def test_connected_components_matches_union_find(spark):
    rnd = random.Random(11)
    edges = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(60)]  # a long chain
    edges += [("hub", f"leaf{i:03d}") for i in range(50)]  # a star
    edges += [(f"r{rnd.randint(0, 80):02d}", f"r{rnd.randint(0, 80):02d}") for _ in range(70)]
    edges += [("self", "self")]
    df = spark.createDataFrame(edges, "u string, v string")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    want = _union_find(edges)
    assert got == want


def test_connected_components_keeps_one_round(spark):
    edges = spark.range(40).selectExpr("id AS u", "id + 1 AS v")
    rounds = os.path.join(checkpoint_root(spark).removeprefix("file:"), "crmlake", "component_rounds")
    before = set(os.listdir(rounds)) if os.path.isdir(rounds) else set()
    assert connected_components(edges).where("component = 0").count() == 41
    assert len(set(os.listdir(rounds)) - before) == 1
    assert connected_components(edges.where("u < 0")).count() == 0


def test_conform_layout_edge_cases(spark):
    names = DEAL_STAGING.names
    empty = spark.createDataFrame([], "id string")
    assert conform(empty, DEAL_STAGING).columns == names
    extra = spark.createDataFrame([("1", "x", True)], "id string, extra string, archived boolean")
    out = conform(extra, DEAL_STAGING)
    assert out.columns == names and out.schema == DEAL_STAGING
    shuffled = spark.createDataFrame([("9", "1.5")], "amount string, id string")
    row = conform(shuffled, DEAL_STAGING).first()
    assert row["id"] == "1.5" and row["amount"] is not None


def test_flatten_helpers(spark):
    df = spark.createDataFrame(
        [({"a": "1", "b": None}, (1, (2, "z")))],
        "m map<string,string>, s struct<x:int, y:struct<p:int, q:string>>",
    )
    flat = flatten_properties(df, ["a", "b", "c"], column="m", prefix="m.", keep_map=False)
    r = flat.first()
    assert (r["m.a"], r["m.b"], r["m.c"]) == ("1", None, None)
    nested = flatten_struct_columns(df.select("s"))
    assert nested.columns == ["s.x", "s.y.p", "s.y.q"]
    assert tuple(nested.first()) == (1, 2, "z")


def test_neighbors_handles_empty_input(spark):
    df = spark.createDataFrame([], "k string, t timestamp, v string")
    out = with_neighbors(df, "k", "t", ["v"], next=True)
    assert out.count() == 0 and "next_v" in out.columns
