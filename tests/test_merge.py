"""The version-guarded upsert: edge cases, idempotence and change sets."""

import datetime as dt
from decimal import Decimal

import pytest

from crmlake.operators.latest import latest_per_key
from crmlake.operators.merge import change_set, classify_merge, outcome_counts, upsert
from crmlake.schemas import DEALS_CURRENT

EARLY = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
MIDDLE = dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc)
LATE = dt.datetime(2024, 1, 3, tzinfo=dt.timezone.utc)

# (case, target row or None, staged rows, expected (amount, version) or None)
CASES = [
    ("new id", None, [(10, EARLY)], (10, EARLY)),
    ("new id, null version", None, [(10, None)], (10, None)),
    ("newer", (1, EARLY), [(10, MIDDLE)], (10, MIDDLE)),
    ("newer, null value", (1, EARLY), [(None, MIDDLE)], (None, MIDDLE)),
    ("same version", (1, EARLY), [(10, EARLY)], (1, EARLY)),
    ("older", (1, MIDDLE), [(10, EARLY)], (1, MIDDLE)),
    ("null source version", (1, EARLY), [(10, None)], (1, EARLY)),
    ("null target version", (1, None), [(10, MIDDLE)], (1, None)),
    ("not staged", (1, EARLY), [], (1, EARLY)),
    ("staged twice", (1, EARLY), [(20, LATE), (10, MIDDLE)], (20, LATE)),
    ("staged twice, tied", None, [(10, MIDDLE), (20, MIDDLE)], (10, MIDDLE)),
]


def _frames(spark, target, staged):
    def dec(a):
        return None if a is None else Decimal(a)

    t_rows = [] if target is None else [("d", "old", dec(target[0]), "p", target[1])]
    target_df = spark.createDataFrame(t_rows, DEALS_CURRENT)
    s_rows = [("d", "new", dec(a), "q", v, 0, 0, i) for i, (a, v) in enumerate(staged)]
    staged_df = spark.createDataFrame(
        s_rows,
        "id string, dealname string, amount decimal(38,6), pipeline string, "
        "updated_at timestamp, run_id long, page_no int, pos int",
    )
    source = latest_per_key(staged_df, columns=["dealname", "amount", "pipeline", "updated_at"])
    return target_df, source


@pytest.mark.parametrize("case,target,staged,expected", CASES, ids=[c[0] for c in CASES])
def test_merge_edge_cases(spark, case, target, staged, expected):
    target_df, source = _frames(spark, target, staged)
    rows = upsert(target_df, source).collect()
    assert len(rows) == 1
    got = (None if rows[0]["amount"] is None else int(rows[0]["amount"]), rows[0]["updated_at"])
    want_v = expected[1].replace(tzinfo=None) if expected[1] else None
    assert got == (expected[0], want_v)


def test_merge_is_idempotent_and_change_set_applies(spark, sf0001):
    from crmlake.plans.deals import clean_deals, merge_source
    from crmlake.plans.common import ARRIVAL
    from crmlake.sources.tables import read_deal_records, read_deals_current

    source = merge_source(clean_deals(read_deal_records(spark, sf0001), keep=tuple(ARRIVAL)))
    target = read_deals_current(spark, sf0001)
    once = upsert(target, source)
    twice = upsert(once, source)
    assert sorted(once.collect()) == sorted(twice.collect())
    assert change_set(once, source).count() == 0

    changes = change_set(target, source)
    applied = upsert(target, changes.drop("action"))
    assert sorted(applied.collect()) == sorted(once.collect())

    counts = {r["outcome"]: r["ids"] for r in outcome_counts(target, source).collect()}
    assert set(counts) == {"inserted", "updated", "kept", "target_only"}
    assert sum(counts.values()) == once.count()
    merged = classify_merge(target, source)
    assert merged.where("outcome = 'update'").count() == counts["updated"]


def test_target_versions_never_decrease(spark, sf0001):
    from crmlake.plans.deals import clean_deals, merge_source
    from crmlake.sources.tables import read_deal_records, read_deals_current

    source = merge_source(clean_deals(read_deal_records(spark, sf0001), keep=("run_id", "page_no", "pos")))
    target = read_deals_current(spark, sf0001)
    after = upsert(target, source).withColumnRenamed("updated_at", "after")
    joined = target.join(after, "id")
    bad = joined.where("updated_at IS NOT NULL AND (after IS NULL OR after < updated_at)")
    assert bad.count() == 0
