"""Lifecycle jobs and the as-of join, against plain Python."""

import datetime as dt
import os
import random
from collections import Counter
from itertools import combinations

import pytest

from crmlake.operators.asof import asof_join
from crmlake.plans import catalog, deals
from crmlake.plans.lifecycles import common_stage_paths, deal_close_survival, frequent_paths
from crmlake.sources.tables import TABLE_SCHEMAS
from tests.oracle import run_sql

START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def test_asof_join_equals_a_lookup(spark):
    rng = random.Random(1)
    at = lambda: START + dt.timedelta(hours=rng.randrange(2000))
    right = {(rng.choice("abc"), at()): rng.choice(["x", "y", None]) for _ in range(60)}
    left = [(rng.choice(["a", "a", "a", "b", "d", None]), at(), i) for i in range(300)] + [("a", None, 300), ("a", None, 300)]
    left += [(k, t, 400) for k, t in right]
    r = spark.createDataFrame([(k, t, v) for (k, t), v in right.items()] + [(None, START, "x")], "k string, t timestamp, v string")
    got = asof_join(spark.createDataFrame(left, "k string, t timestamp, n int"), r, "k", "t", ["v"], bucket_seconds=86_400).collect()
    aware = lambda t: t and t.astimezone(dt.timezone.utc)
    want = []
    for k, t, n in left:
        found = max((x for kk, x in right if kk == k and t and x <= t), default=None)
        want.append((k, t, n, found, right[k, found] if found else None))
    assert Counter((x.k, aware(x.t), x.n, aware(x.asof_t), x.v) for x in got) == Counter(want)


def deal_rows(spark, folder, rows):
    """A deal_records table made up of (id, created, updated, archived, pipeline, stage), times in days."""
    day = lambda n: None if n is None else START + dt.timedelta(days=n)
    schema = TABLE_SCHEMAS["deal_records"]
    out = []
    for pos, (id_, created, updated, archived, pipeline, stage) in enumerate(rows):
        row = dict.fromkeys(schema.names) | {"id": id_, "created_at": day(created), "updated_at": day(updated), "archived": archived}
        out.append(row | {"properties": {"pipeline": pipeline, "dealstage": stage}, "run_id": 1, "page_no": 0, "pos": pos})
    spark.createDataFrame([tuple(r[c] for c in schema.names) for r in out], schema).write.parquet(os.path.join(folder, "deal_records.parquet"))


def test_survival_by_hand(spark, scratch):
    rows = [
        ("1", 0, 2, False, "p", "open"), ("1", 0, 3.5, False, "p", "closedwon"), ("1", 0, 9, False, "p", "open"),
        ("2", 0, 3, False, "p", "closedlost"),
        ("3", 4, 5, False, "p", None),  # open until day 10, so 6 days at risk
        ("4", 2, 10, False, "p", "closedwon"),
        ("5", 0, 1, False, "p", "closedwon"), ("5", 0, 2, True, "p", "closedwon"),
        ("6", 9, 8, False, None, "closedwon"),
        ("7", 0, None, False, "p", "closedwon"),
    ]
    deal_rows(spark, scratch, rows)
    got = sorted(map(tuple, deal_close_survival(spark, scratch).collect()), key=str)
    assert got == [("p", 3, 4, 2, 0.5), ("p", 8, 1, 1, 0.0), (None, 0, 1, 1, 0.0)]


def follow(sequences, enough):
    """All paths by counting every subsequence."""
    counts = {}
    for stages, *numbers in sequences:
        for n in range(1, len(stages) + 1):
            for path in combinations(stages, n):
                counts[path] = [a + b for a, b in zip(counts.get(path, [0] * len(numbers)), numbers)]
    return {p: tuple(c) for p, c in counts.items() if any(a >= b for a, b in zip(c, enough))}


def test_frequent_paths_equal_all_subsequences(spark):
    rng = random.Random(2)
    rows = [(rng.sample("abcdef", rng.randint(0, 6)), rng.randint(0, 3), rng.randint(0, 3)) for _ in range(60)]
    got = frequent_paths(spark.createDataFrame(rows, "stages array<string>, won int, lost int"), ["won", "lost"], {"won": 12, "lost": 15}).collect()
    assert {tuple(r.path): (r.won, r.lost) for r in got} == follow(rows, (12, 15)) and len(got) == len({tuple(r.path) for r in got})


@pytest.mark.parametrize("table", ["sf0001", "odd"])
def test_stage_paths_of_whole_tables(spark, request, table):
    folder = request.getfixturevalue(table)
    rows = run_sql("""
        WITH v AS (SELECT id, updated_at, properties['dealstage'] AS stage FROM deal_records WHERE updated_at IS NOT NULL
                   QUALIFY row_number() OVER (PARTITION BY id, updated_at ORDER BY run_id, page_no, pos) = 1),
        c AS (SELECT id, archived, properties['dealstage'] AS stage FROM deal_records
              QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, run_id, page_no, pos) = 1)
        SELECT c.id, c.stage AS ending, v.stage FROM c LEFT JOIN v ON c.id = v.id AND v.stage NOT IN ('closedwon', 'closedlost')
        WHERE NOT archived AND c.stage IN ('closedwon', 'closedlost') ORDER BY c.id, v.updated_at""", folder)
    deals_ = {}
    for id_, ending, stage in rows.itertuples(index=False):
        deals_.setdefault((id_, ending), {}).update({stage: None} if isinstance(stage, str) else {})
    won = sum(e == "closedwon" for _, e in deals_)
    want = follow([(list(s), int(e == "closedwon"), int(e == "closedlost")) for (_, e), s in deals_.items()], (won / 20, (len(deals_) - won) / 20))
    got = common_stage_paths(spark, folder).collect()
    assert want and {tuple(r.path): (r.won_deals, r.lost_deals) for r in got} == want
    assert all(r.win_rate == r.won_deals / (r.won_deals + r.lost_deals) for r in got)


def test_text_like_null_survives_the_export_by_type(spark, scratch, monkeypatch):
    row = dict.fromkeys(catalog.CATALOG_SCHEMA.names) | {"object_type": "deals", "label": "\\N", "description": "", "group_name": "\\\\N"}
    table = spark.createDataFrame([tuple(row[c] for c in catalog.CATALOG_SCHEMA.names)], catalog.CATALOG_SCHEMA)
    monkeypatch.setattr(catalog, "catalog", lambda *_: table)
    assert catalog.export_catalog_by_type(spark, "", scratch).collect() == table.collect()


def test_only_contacts_known_as_active_are_counted(spark, scratch):
    deal_rows(spark, scratch, [("1", 0, 1, False, "p", None), ("1", 0, 1, True, "p", None)])
    body = '{"results":[{"id":"1","archived":false,"properties":{}},{"id":"2","properties":{}},{"id":"3","archived":true,"properties":{}}]}'
    schema = TABLE_SCHEMAS["contact_pages"]
    page = dict.fromkeys(schema.names) | {"page_id": 1, "run_id": 1, "page_no": 0, "status": 200, "body": body}
    spark.createDataFrame([tuple(page[c] for c in schema.names)], schema).write.parquet(os.path.join(scratch, "contact_pages.parquet"))
    assert {tuple(r) for r in deals.count_records(spark, scratch).collect()} == {("deals", 1), ("contacts", 1)}
