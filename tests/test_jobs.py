"""Jobs whose result is checked by brute force, round trip or accuracy bound."""

import math
import os
from collections import defaultdict

import duckdb
import pytest

from crmlake.plans import catalog, contacts, deals, reports
from crmlake.plans.common import current_deals
from crmlake.sources.tables import read_deal_records
from tests.oracle import run_sql
from tests.test_operators import _union_find


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_contact_identity_clusters_match_union_find(spark, which):
    sf001 = os.path.join(os.environ["TEST_DATA_DIR"], which)
    cur = run_sql(
        "WITH" + contacts.sql.CURRENT_CONTACTS + " SELECT id, email, phone FROM ccur "
        "WHERE archived IS DISTINCT FROM true",
        sf001,
    )
    edges = []
    for rec in cur.itertuples(index=False):
        cid = f"c:{rec.id}"
        edges.append((cid, cid))
        if isinstance(rec.email, str):
            k = rec.email.strip(" \t\n\r\f\v").lower()
            if k and "@" in k:
                edges.append((cid, f"e:{k}"))
        if isinstance(rec.phone, str):
            d = "".join(ch for ch in rec.phone if "0" <= ch <= "9")
            if len(d) >= 7:
                edges.append((cid, f"p:{d}"))
    comp = _union_find(edges)
    members = defaultdict(list)
    for n, c in comp.items():
        if n.startswith("c:"):
            members[c].append(n[2:])
    want = {}
    for ids in members.values():
        if len(ids) >= 2:
            for i in ids:
                want[i] = (min(ids), len(ids))
    got = contacts.contact_identity_clusters(spark, sf001).collect()
    assert {r["contact_id"]: (r["cluster_id"], r["cluster_size"]) for r in got} == want


def _sequential_merge(data_dir):
    """Merge each run in ascending run_id order, one at a time, in Python."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    from crmlake.plans import sqlparts as sql

    rows = con.execute(
        f"""SELECT id, run_id, page_no, pos, properties['dealname'], {sql.amount("properties['amount']")},
                   properties['pipeline'], updated_at
            FROM read_parquet('{data_dir}/deal_records.parquet')
            WHERE NOT archived AND id IS NOT NULL AND length({sql.strip('id')}) > 0"""
    ).fetchall()
    state = {
        r[0]: (r[1], r[2], r[3], r[4])
        for r in con.execute(
            f"SELECT id, dealname, amount, pipeline, updated_at FROM read_parquet('{data_dir}/deals_current.parquet')"
        ).fetchall()
    }
    by_run = defaultdict(list)
    for r in rows:
        by_run[r[1]].append(r)
    for run in sorted(by_run):
        best = {}
        for r in sorted(by_run[run], key=lambda r: (r[2], r[3])):
            cur = best.get(r[0])
            if cur is None or (r[7] is not None and (cur[7] is None or r[7] > cur[7])):
                best[r[0]] = r
        for i, r in best.items():
            new = (r[4], r[5], r[6], r[7])
            old = state.get(i)
            if old is None:
                state[i] = new
            elif old[3] is not None and new[3] is not None and new[3] > old[3]:
                state[i] = new
    return state


def _split_by_run(spark, data_dir, folder, runs_per_file=50, reverse=False):
    """Write deal_records as one file per group of runs, to stream as files arrive."""
    from pyspark.sql import functions as F

    records = read_deal_records(spark, data_dir)
    grouped = records.withColumn("_g", F.floor(F.col("run_id") / runs_per_file))
    groups = sorted(r[0] for r in grouped.select("_g").distinct().collect())
    if reverse:
        groups = groups[::-1]
    paths = []
    for i, g in enumerate(groups):
        path = os.path.join(folder, f"part-{i:05d}")
        grouped.where(F.col("_g") == g).drop("_g").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_incremental_upsert_equals_run_by_run_merge_with_restart(spark, which, scratch):
    sf0001 = os.path.join(os.environ["TEST_DATA_DIR"], which)
    from crmlake.schemas import DEAL_RECORDS
    from crmlake.sources.tables import read_deals_current
    from crmlake.streaming.sources import read_stream
    from crmlake.streaming.upserts import upsert_deal_stream

    parts = _split_by_run(spark, sf0001, os.path.join(scratch, "parts"))
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    out = os.path.join(scratch, "out")
    initial = read_deals_current(spark, sf0001)

    def run_stream():
        stream = read_stream(spark, landing, DEAL_RECORDS, max_files_per_trigger=2)
        return upsert_deal_stream(
            spark, stream, initial, os.path.join(out, "deals"), os.path.join(out, "checkpoint")
        )

    half = len(parts) // 2
    for p in parts[:half]:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), os.path.join(landing, os.path.basename(p) + ".parquet"))
    run_stream()  # stops when the landed files are done; restart picks up the rest
    for p in parts[half:]:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), os.path.join(landing, os.path.basename(p) + ".parquet"))
    final = run_stream().collect()
    want = _sequential_merge(sf0001)
    got = {r["id"]: (r["dealname"], r["amount"], r["pipeline"], r["updated_at"]) for r in final}
    assert set(got) == set(want)
    for i, w in want.items():
        g = got[i]
        assert g[0] == w[0] and g[2] == w[2], i
        assert (g[1] is None) == (w[1] is None) and (g[1] is None or float(g[1]) == float(w[1])), i
        wv = None if w[3] is None else w[3].astimezone(__import__("datetime").timezone.utc).replace(tzinfo=None)
        assert g[3] == wv, i


def test_streaming_dedup_keeps_earliest_delivery_when_late(spark, sf0001, scratch):
    from crmlake.streaming import monitors

    parts = _split_by_run(spark, sf0001, os.path.join(scratch, "parts"), reverse=True)
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    for i, p in enumerate(parts):
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), os.path.join(landing, f"{i:05d}.parquet"))
    data_dir = os.path.join(scratch, "tables")
    os.makedirs(data_dir)
    os.symlink(landing, os.path.join(data_dir, "deal_records.parquet"))
    got = monitors.streaming_dedup_deliveries(spark, data_dir, os.path.join(scratch, "out"), max_files_per_trigger=1)
    from tests.oracle import assert_same

    assert_same(got, monitors.STREAMING_DEDUP_DELIVERIES_SQL, sf0001)


def _exact_quantile(values, q):
    values = sorted(values)
    n = len(values)
    k = max(1, math.ceil(q * n))
    return values[k - 1]


def test_amount_quantiles_within_bound(spark, sf001):
    cur = current_deals(read_deal_records(spark, sf001), ["pipeline", "amount_value"]).where(
        "amount_value IS NOT NULL"
    )
    groups = defaultdict(list)
    for r in cur.collect():
        groups[r["pipeline"]].append(float(r["amount_value"]))
    got = {r["pipeline"]: r for r in reports.amount_quantiles(spark, sf001).collect()}
    assert set(got) == set(groups)
    for p, vals in groups.items():
        assert got[p]["deals"] == len(vals)
        for col, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            exact = _exact_quantile(vals, q)
            assert abs(got[p][col] - exact) <= 0.05 * abs(exact) + 1e-9, (p, col)


def test_approx_distinct_counts_within_bound(spark, sf001):
    days = run_sql(
        "SELECT CAST(timezone('UTC', updated_at) AS DATE) AS day, count(DISTINCT id) AS n "
        "FROM deal_records WHERE updated_at IS NOT NULL GROUP BY 1",
        sf001,
    )
    want = {r.day.date() if hasattr(r.day, "date") else r.day: r.n for r in days.itertuples()}
    got = {r["day"]: r["deals_approx"] for r in reports.approx_changed_deals_per_day(spark, sf001).collect()}
    assert set(got) == set(want)
    off = {d: (got[d], want[d]) for d in want if abs(got[d] - want[d]) > 0.05 * want[d]}
    assert not off, list(off.items())[:5]

    doms = run_sql(
        "WITH" + contacts.sql.CONTACT_RECORDS + """
        SELECT d AS domain, count(DISTINCT id) AS n FROM (
          SELECT id, split_part(lower(trim(email)), '@', -1) AS d, lower(trim(email)) AS e FROM crec)
        WHERE e LIKE '%@%' AND length(d) > 0 GROUP BY d""",
        sf001,
    )
    want = dict(zip(doms["domain"], doms["n"]))
    got = {r["domain"]: r["contacts_approx"] for r in contacts.approx_distinct_email_domains(spark, sf001).collect()}
    assert set(got) == set(want)
    off = {d: (got[d], want[d]) for d in want if abs(got[d] - want[d]) > 0.05 * want[d]}
    assert not off, list(off.items())[:5]


def test_reload_deals_json_round_trip(spark, sf001, scratch):
    from pyspark.sql import functions as F

    got = deals.reload_deals_json(spark, sf001, scratch)
    src = deals.deal_json_export(read_deal_records(spark, sf001))
    key = [F.to_json(F.col(c)).alias(c) if c in ("properties", "associations", "properties_with_history")
           else F.col(c) for c in src.columns]
    from tests.oracle import rows

    assert rows(got.select(*key).toPandas()) == rows(src.select(*key).toPandas())
    with pytest.raises(Exception):
        from crmlake.sources.json_export import read_deals_json

        read_deals_json(spark, os.path.join(scratch, "no-such-export")).count()


def test_deals_clean_layout_and_values(spark, sf001):
    from crmlake.schemas import DEAL_STAGING
    from crmlake.plans import sqlparts as sql
    from tests.oracle import assert_same

    cleaned = deals.deals_clean(spark, sf001)
    assert cleaned.schema == DEAL_STAGING
    scalar = [c for c in cleaned.columns if c not in ("associations", "properties", "properties_with_history")]
    props = ", ".join(
        f"{sql.amount(sql.prop('amount'))} AS amount" if c == "amount"
        else f"{sql.iso_ts(sql.prop('createdate'))} AS createdate" if c == "createdate"
        else f"{sql.prop(c)} AS {c}"
        for c in scalar[6:]
    )
    want = f"SELECT {', '.join(scalar[:6])}, {props} FROM deal_records WHERE NOT archived"
    assert_same(cleaned.select(*scalar), want, sf001)


def test_last_record_is_last_in_arrival_order(spark, sf001):
    got = deals.last_record(spark, sf001).collect()
    want = run_sql(
        "SELECT id FROM deal_records WHERE NOT archived ORDER BY run_id DESC, page_no DESC, pos DESC LIMIT 1",
        sf001,
    )
    assert len(got) == 1 and got[0]["id"] == want["id"][0]


def test_flatten_discovered_keys_has_a_column_per_key(spark, sf001):
    out = deals.flatten_discovered_keys(spark, sf001)
    keys = run_sql("SELECT DISTINCT unnest(map_keys(properties)) AS k FROM deal_records", sf001)["k"]
    assert {f"properties.{k}" for k in keys} <= set(out.columns)
    assert out.count() == read_deal_records(spark, sf001).count()


def test_catalog_always_has_custom_object_name(spark, sf001, scratch):
    empty_schemas = spark.createDataFrame([], catalog.read_object_schemas(spark, sf001).schema)
    cat = catalog.build_catalog(catalog.read_property_definitions(spark, sf001), empty_schemas)
    assert cat.columns[-1] == "custom_object_name" and len(cat.columns) == 25
    assert cat.where("object_type NOT IN ('contacts', 'deals')").count() == 0


def test_deals_extract_csv_round_trip(spark, sf001, scratch):
    from crmlake.operators.shape import to_json_columns
    from tests.oracle import rows

    got = deals.deals_extract(spark, sf001, scratch)
    want = to_json_columns(deals.deal_csv_export(read_deal_records(spark, sf001)))
    assert got.columns == want.columns
    assert rows(got.toPandas()) == rows(want.toPandas())
    assert os.path.isdir(os.path.join(scratch, "deals_json"))
