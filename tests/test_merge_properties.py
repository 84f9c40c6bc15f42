"""Random small inputs: both merge formulations against plain Python."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from crmlake.operators.merge import upsert
from crmlake.schemas import DEAL_RECORDS, DEALS_CURRENT
from crmlake.streaming.upserts import merge_deal_runs

BASE = dt.datetime(2024, 1, 1)
IDS = ["a", "b", "c", "d"]
version = st.one_of(st.none(), st.integers(0, 4).map(lambda h: BASE + dt.timedelta(hours=h)))
amount = st.one_of(st.none(), st.integers(0, 99))

target_rows = st.dictionaries(st.sampled_from(IDS), st.tuples(amount, version), max_size=4)
record = st.tuples(st.sampled_from(IDS), amount, version, st.integers(1, 3), st.booleans())
records = st.lists(record, max_size=12)

SETTINGS = settings(
    max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture]
)


def _newer(new, old):
    return new is not None and old is not None and new > old


def _python_merge_runs(target, recs):
    """Merge each run in run order, one row per id per run (greatest version,
    nulls last, first delivery on ties)."""
    state = dict(target)
    by_run = {}
    for pos, (i, a, v, run, archived) in enumerate(recs):
        if not archived:
            by_run.setdefault(run, []).append((i, a, v, pos))
    for run in sorted(by_run):
        best = {}
        for i, a, v, pos in by_run[run]:
            cur = best.get(i)
            if cur is None or (v is not None and (cur[1] is None or v > cur[1])):
                best[i] = (a, v)
        for i, (a, v) in best.items():
            if i not in state or _newer(v, state[i][1]):
                state[i] = (a, v)
    return state


def _python_batch_merge(target, recs):
    """One row per id over all records, then one merge."""
    best = {}
    for key, (i, a, v, run, archived) in sorted(
        enumerate(recs), key=lambda kv: (kv[1][3], kv[0])
    ):
        if archived:
            continue
        cur = best.get(i)
        if cur is None or (v is not None and (cur[1] is None or v > cur[1])):
            best[i] = (a, v)
    state = dict(target)
    for i, (a, v) in best.items():
        if i not in state or _newer(v, state[i][1]):
            state[i] = (a, v)
    return state


def _frames(spark, target, recs):
    t = spark.createDataFrame(
        [(i, "n", None if a is None else Decimal(a), "p", v) for i, (a, v) in target.items()],
        DEALS_CURRENT,
    )
    rows = []
    for pos, (i, a, v, run, archived) in enumerate(recs):
        props = {"dealname": "n", "pipeline": "p"}
        if a is not None:
            props["amount"] = str(a)
        rows.append((archived, None, None, BASE, i, None, props, None, v, run, 0, pos))
    return t, spark.createDataFrame(rows, DEAL_RECORDS)


def _result(df):
    return {
        r["id"]: (None if r["amount"] is None else int(r["amount"]), r["updated_at"])
        for r in df.collect()
    }


@SETTINGS
@given(target=target_rows, recs=records)
def test_run_ordered_merge_matches_python(spark, target, recs):
    t, batch = _frames(spark, target, recs)
    assert _result(merge_deal_runs(t, batch)) == _python_merge_runs(target, recs)


@SETTINGS
@given(target=target_rows, recs=records)
def test_batch_upsert_matches_python_and_is_idempotent(spark, target, recs):
    from crmlake.plans.deals import clean_deals, merge_source

    t, batch = _frames(spark, target, recs)
    source = merge_source(clean_deals(batch, keep=("run_id", "page_no", "pos")))
    once = upsert(t, source)
    assert _result(once) == _python_batch_merge(target, recs)
    assert _result(upsert(once, source)) == _result(once)
