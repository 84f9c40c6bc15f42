"""Unusual but valid input keeps its data; hand-written rows and results."""

import json
from datetime import datetime

from crmlake.functions import parse_amount, parse_iso_timestamp
from crmlake.plans import catalog, contacts, deals, quality
from crmlake.sinks.files import read_csv, write_csv
from crmlake.sources.contact_pages import bad_pages, page_records
from crmlake.sources.tables import read_deal_records, read_deals_current


def test_only_incomplete_json_makes_a_page_bad(spark):
    # Page bodies made up for the test, some deliberately broken.
    good = json.dumps({"results": [{"id": "7", "properties": {"email": "a@b.c"}, "archived": "false"}]})
    bodies = [good, good + " garbage", good + "}", good + good, good + "] x", good[:-3], "", None, '{"paging":{}}', f" {good}\n"]
    rows = [(i, 1, 0, None, 200, None, b) for i, b in enumerate(bodies)]
    pages = spark.createDataFrame(rows, "page_id long, run_id long, page_no int, after string, status int, fetched_at timestamp, body string")
    assert sorted((r.page_id, r.id, r.archived) for r in page_records(pages).collect()) == [(0, "7", False), (9, "7", False)]
    reasons = {r.page_id: r.reason for r in bad_pages(pages).collect()}
    assert reasons == {**{i: "unparseable" for i in range(1, 8)}, 8: "no_results"}


def test_csv_keeps_text_that_looks_like_null(spark, scratch):
    texts = ["\\N", "\\\\N", None, "", "N", "x\\N", "\\N\n", ' "q", ']
    df = spark.createDataFrame(list(enumerate(texts)), "k int, v string")
    write_csv(df, scratch + "/csv")
    assert sorted(map(tuple, read_csv(spark, scratch + "/csv", df.schema).collect())) == list(enumerate(texts))


def test_a_trailing_newline_is_no_date(spark):
    df = spark.createDataFrame([("2024-01-01\n",), ("2024-01-01",)], "v string")
    got = [r[0] for r in df.select(parse_iso_timestamp("v")).collect()]
    assert got == [None, datetime(2024, 1, 1)]
    assert [str(r[0]) for r in df.select(parse_amount("v")).collect()] == ["None", "None"]


def test_late_versions_across_blocks_of_runs(spark, scratch):
    day = lambda n: datetime(2024, 1, 1 + n)
    runs = [(1, day(5)), (2, day(3)), (499, day(5)), (500, day(4)), (1200, day(9)), (1201, day(8)), (2600, day(1)), (2600, day(9))]
    rows = [("hot", run, 0, i, at) for i, (run, at) in enumerate(runs)] + [("other", 3, 0, 0, day(1))]
    table = spark.createDataFrame(rows, "id string, run_id long, page_no int, pos int, updated_at timestamp")
    table.write.parquet(scratch + "/deal_records.parquet")
    got = {(r.run_id, r.updated_at, r.newest_before) for r in quality.stale_deliveries(spark, scratch).collect()}
    assert got == {(2, day(3), day(5)), (500, day(4), day(5)), (1201, day(8), day(9)), (2600, day(1), day(9))}


def test_quarantine_and_changes_are_written(spark, sf0001, scratch):
    found = quality.rejected_records(spark, sf0001, scratch + "/rejected")
    assert spark.read.parquet(scratch + "/rejected").count() == found.count() > 0
    changes = deals.merge_change_set(spark, sf0001, scratch + "/merge")
    applied = spark.read.parquet(scratch + "/merge/final/v=1")
    synced = deals.deals_sync(spark, sf0001, scratch + "/sync")
    assert changes.count() > 0
    assert sorted(map(str, applied.collect())) == sorted(map(str, synced.select(*applied.columns).collect()))


def test_extracts_take_other_properties_and_types(spark, sf0001):
    deals_ = deals.deals_extract(spark, sf0001, keys=["dealname", "no_such_key"])
    assert [c for c in deals_.columns if c.startswith("properties.")] == ["properties.dealname", "properties.no_such_key"]
    assert contacts.contacts_extract(spark, sf0001, keys=["email"]).columns == ["id", "email", "created_at", "updated_at"]
    types = {r[0] for r in catalog.property_catalog(spark, sf0001, standard_types=["contacts"]).select("object_type").distinct().collect()}
    assert "contacts" in types and "deals" not in types


def test_a_second_load_starts_from_the_first(spark, sf0001, scratch):
    records, target = read_deal_records(spark, sf0001), read_deals_current(spark, sf0001)
    whole = deals.sync_deals(spark, records, target, scratch + "/whole", 1)
    deals.sync_deals(spark, records.where("run_id % 2 = 0"), target, scratch + "/parts", 1)
    parts = deals.sync_deals(spark, records.where("run_id % 2 = 1"), target, scratch + "/parts", 2)
    versions = lambda df: {(r.id, r.updated_at) for r in df.collect()}
    assert versions(parts) == versions(whole)
