"""Streaming alerts and change points, against exact counts and exhaustive search."""

import os
from itertools import combinations

import numpy as np

from crmlake.plans.shifts import amount_change_points, cut_days
from crmlake.sources.tables import read_deal_records
from crmlake.streaming.alerts import STREAMING_STUCK_DEALS_SQL, streaming_hot_deals, streaming_stuck_deals
from tests.oracle import assert_same, run_sql


def arriving(spark, source, folder, parts):
    """Some of a table's rows as new files; the others follow with later calls."""
    rows = read_deal_records(spark, source)
    pick = rows.where(f"pmod(xxhash64(run_id, page_no, pos), 5) IN ({', '.join(map(str, parts))})")
    pick.repartition(3).write.mode("append").parquet(os.path.join(folder, "deal_records.parquet"))


def test_stuck_deals_stay_the_same_after_a_restart(spark, sf0001, scratch):
    run = lambda: streaming_stuck_deals(spark, scratch, os.path.join(scratch, "out"), max_files_per_trigger=2)
    arriving(spark, sf0001, scratch, [3, 1])
    early = run().count()
    arriving(spark, sf0001, scratch, [0, 2, 4])
    found = run()
    assert early and found.count()
    assert_same(found, STREAMING_STUCK_DEALS_SQL, sf0001)
    assert_same(run(), STREAMING_STUCK_DEALS_SQL, sf0001)


def hot_deals_are_within_bounds(found, folder):
    exact = dict(run_sql("SELECT id, count(*) AS n FROM deal_records GROUP BY id", folder).itertuples(index=False))
    n = sum(exact.values())
    got = {r.id: r.deliveries_approx for r in found.collect()}
    assert {i for i, c in exact.items() if c >= n / 1000} <= set(got)
    assert all(exact[i] >= 0.9 * n / 1000 and abs(c - exact[i]) <= n / 10_000 for i, c in got.items())


def test_hot_deals_count_every_row_once(spark, sf001, scratch):
    run = lambda: streaming_hot_deals(spark, scratch, os.path.join(scratch, "out"), max_files_per_trigger=2)
    arriving(spark, sf001, scratch, [3, 1])
    assert run().count()
    arriving(spark, sf001, scratch, [0, 2, 4])
    hot_deals_are_within_bounds(run(), sf001)
    hot_deals_are_within_bounds(run(), sf001)


def test_cuts_equal_an_exhaustive_search():
    rng = np.random.default_rng(4)
    for _ in range(40):
        x = rng.normal(size=rng.integers(4, 13))
        x[len(x) // 2 :] += rng.integers(0, 5)
        price = 3 * np.mean(np.diff(x) ** 2) / 2 * np.log(len(x))
        options = []
        for k in range(len(x) // 2):
            for cut in combinations(range(1, len(x)), k):
                edges = [0, *cut, len(x)]
                if min(np.diff(edges)) >= 2:
                    cost = sum(((x[a:b] - x[a:b].mean()) ** 2).sum() for a, b in zip(edges, edges[1:]))
                    options.append((round(cost + k * price, 9), k, cut))
        assert tuple(cut_days(x, least=2)) == min(options)[2]


def test_shifts_are_found_and_flat_series_have_none():
    rng = np.random.default_rng(5)
    noise = rng.normal(0, 0.3, 300)
    assert cut_days(np.full(300, 2.7)) == [] and cut_days(noise) == [] and cut_days(noise[:13]) == []
    shifted = noise + np.repeat([0, 3, 1], 100)
    assert all(abs(a - b) <= 1 for a, b in zip(cut_days(shifted), [100, 200], strict=True))


def test_change_points_of_a_whole_table(spark, sf001):
    rows = amount_change_points(spark, sf001).collect()
    assert len({(r.pipeline, r.day) for r in rows}) == len(rows)
    assert all(r.amount_before != r.amount_after and min(r.amount_before, r.amount_after) >= 0 for r in rows)
