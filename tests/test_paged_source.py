"""The paged source follows cursor chains over saved responses."""

import json
import os

import pytest

from crmlake.sources import paged
from crmlake.sources.contact_pages import page_records, parse_pages
from crmlake.sources.tables import read_contact_pages


def _save_chains(spark, data_dir, root):
    """Save each scan's usable pages as files named by the cursor sent."""
    pages = parse_pages(read_contact_pages(spark, data_dir)).where("status = 200").collect()
    first = {}
    for p in sorted(pages, key=lambda r: r["page_id"]):
        first.setdefault((p["run_id"], p["page_no"]), p)
    for (run, _), p in first.items():
        folder = os.path.join(root, str(run))
        os.makedirs(folder, exist_ok=True)
        name = "first" if p["after"] is None else p["after"]
        with open(os.path.join(folder, f"{name}.json"), "w", encoding="utf-8") as fh:
            fh.write(p["body"])
    return sorted({run for run, _ in first})


def test_paged_source_reads_whole_chains(spark, sf001, scratch):
    paged.register(spark)
    runs = _save_chains(spark, sf001, scratch)
    df = (
        spark.read.format("crm_pages")
        .option("chains", ",".join(map(str, runs)))
        .option("fetcher", "crmlake.sources.paged:saved_page_fetcher")
        .option("pages_dir", scratch)
        .option("on_error", "stop")
        .load()
        .where("pos IS NOT NULL")
    )
    got = sorted((r["chain"], r["page_no"], r["id"], r["updatedAt"]) for r in df.collect())
    assert got, "no records read"
    # Expected: the live records of each scan's first usable copy of every
    # page before the scan's first bad page.
    from crmlake.plans.runs import incomplete_contact_scans

    bad = {r["run_id"]: r["bad_page"] for r in incomplete_contact_scans(spark, sf001).collect()}
    recs = page_records(read_contact_pages(spark, sf001)).collect()
    first_copy = {}
    for r in recs:
        key = (r["run_id"], r["page_no"])
        first_copy[key] = min(first_copy.get(key, r["page_id"]), r["page_id"])
    want = sorted(
        (str(r["run_id"]), r["page_no"], r["id"], r["updatedAt"])
        for r in recs
        if r["page_id"] == first_copy[(r["run_id"], r["page_no"])]
        and not r["archived"]
        and r["page_no"] < bad.get(r["run_id"], 1 << 30)
    )
    assert got == want


def test_paged_source_fails_on_a_broken_page_by_default(spark, scratch):
    paged.register(spark)
    os.makedirs(os.path.join(scratch, "c1"))
    # Made-up pages for the test: the second one is cut short.
    with open(os.path.join(scratch, "c1", "first.json"), "w") as fh:
        fh.write(json.dumps({"results": [{"id": "1", "properties": {"email": "a@x.io"}}],
                             "paging": {"next": {"after": "p2"}}}))
    with open(os.path.join(scratch, "c1", "p2.json"), "w") as fh:
        fh.write('{"results": [{"id": "2"')
    reader = (
        spark.read.format("crm_pages")
        .option("chains", "c1")
        .option("fetcher", "crmlake.sources.paged:saved_page_fetcher")
        .option("pages_dir", scratch)
    )
    with pytest.raises(Exception):
        reader.load().collect()
    kept = reader.option("on_error", "stop").load().collect()
    assert [(r["page_no"], r["id"], r["properties"]) for r in kept] == [(0, "1", {"email": "a@x.io"}), (1, None, None)]


_CALLS: dict = {}


def flaky_fetcher(options: dict):
    """A made-up service for the test: every page fails on its first request."""
    inner = paged.saved_page_fetcher(options)

    def fetch(chain, after, limit, properties, archived):
        key = (chain, after)
        _CALLS[key] = _CALLS.get(key, 0) + 1
        if _CALLS[key] == 1:
            return '{"status": "error", "category": "RATE_LIMITS"}'
        return inner(chain, after, limit, properties, archived)

    return fetch


def test_paged_source_retries_failed_requests(spark, scratch):
    paged.register(spark)
    # Made-up pages for the test, saved under two chain names so that each
    # read below starts with fresh failure counts.
    for chain in ("c1", "c2"):
        os.makedirs(os.path.join(scratch, chain))
        with open(os.path.join(scratch, chain, "first.json"), "w") as fh:
            fh.write(json.dumps({"results": [{"id": "1"}], "paging": {"next": {"after": "p2"}}}))
        with open(os.path.join(scratch, chain, "p2.json"), "w") as fh:
            fh.write(json.dumps({"results": [{"id": "2"}, {"id": "3", "archived": True}]}))

    def reader(chain):
        return (
            spark.read.format("crm_pages")
            .option("chains", chain)
            .option("fetcher", "tests.test_paged_source:flaky_fetcher")
            .option("pages_dir", scratch)
            .option("retry_wait", "0")
        )

    with pytest.raises(Exception):
        reader("c1").load().collect()
    got = reader("c2").option("retries", "2").load().collect()
    assert sorted((r["page_no"], r["id"]) for r in got) == [(0, "1"), (1, "2")]
