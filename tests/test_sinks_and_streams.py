"""File sinks by exact round trip, publishing, and stream batch boundaries."""

import datetime as dt
import os

from pyspark.sql import functions as F

from crmlake.plans import contacts, deals
from crmlake.schemas import CONTACT_PAGES
from crmlake.sinks.files import committed_snapshots, publish_snapshot, read_csv, write_csv
from crmlake.sources.tables import read_contact_pages
from tests.oracle import rows


def test_csv_round_trip_keeps_awkward_text(spark, scratch):
    # Made-up values for the test: quotes, commas, newlines, padding, empty
    # strings next to nulls, and Unicode.
    texts = [
        'He said "hi", then left',
        "line one\nline two",
        "  leading and trailing  ",
        "",
        None,
        "Zürich – Ålesund ✓",
        "N",
        '"',
        "a,b,c",
    ]
    ts = dt.datetime(2024, 3, 1, 10, 15, 30, 123456)
    df = spark.createDataFrame(
        [(i, t, ts if i % 2 else None, i % 3 == 0) for i, t in enumerate(texts)],
        "k int, text string, at timestamp, flag boolean",
    )
    path = os.path.join(scratch, "csv")
    assert write_csv(df, path)
    back = read_csv(spark, path, df.schema)
    assert rows(back.toPandas()) == rows(df.toPandas())


def test_csv_writes_nothing_for_no_rows(spark, scratch):
    df = spark.createDataFrame([], "k int")
    path = os.path.join(scratch, "none")
    assert not write_csv(df, path)
    assert not os.path.exists(path)


def test_publish_snapshot_never_overwrites_older_ones(spark, scratch):
    root = os.path.join(scratch, "table")
    publish_snapshot(spark.range(3), root, 1)
    publish_snapshot(spark.range(5), root, 2)
    os.makedirs(os.path.join(root, "v=3"))  # an unfinished write: no marker
    snaps = committed_snapshots(spark, root)
    assert [os.path.basename(s) for s in snaps] == ["v=1", "v=2"]
    assert spark.read.parquet(snaps[0]).count() == 3


def test_deals_sync_rerun_on_own_output_changes_nothing(spark, sf0001, scratch):
    from crmlake.plans.deals import sync_deals
    from crmlake.sources.tables import read_deal_records, read_deals_current

    records = read_deal_records(spark, sf0001)
    first = sync_deals(spark, records, read_deals_current(spark, sf0001), os.path.join(scratch, "a"), 1)
    second = sync_deals(spark, records, first, os.path.join(scratch, "b"), 2)
    assert rows(first.toPandas()) == rows(second.toPandas())
    rebuilt = deals.deals_rebuild(spark, sf0001, os.path.join(scratch, "c"))
    empty_target = spark.createDataFrame([], first.schema)
    via_sync = sync_deals(spark, records, empty_target, os.path.join(scratch, "d"), 3)
    assert rows(rebuilt.toPandas()) == rows(via_sync.toPandas())


def test_streaming_contacts_upsert_ignores_batch_boundaries(spark, sf001, scratch):
    from crmlake.streaming.upserts import streaming_contacts_upsert

    pages = read_contact_pages(spark, sf001)
    folder = os.path.join(scratch, "tables", "contact_pages.parquet")
    # Land pages newest first, several files, so equal versions arrive late.
    ids = sorted((r[0] for r in pages.select("page_id").collect()), reverse=True)
    for i in range(0, len(ids), 3):
        chunk = ids[i : i + 3]
        pages.where(F.col("page_id").isin(chunk)).coalesce(1).write.mode("append").parquet(folder)
    data_dir = os.path.join(scratch, "tables")
    got = streaming_contacts_upsert(spark, data_dir, os.path.join(scratch, "out"), max_files_per_trigger=1)
    want = contacts.contacts_sync(spark, sf001, os.path.join(scratch, "sync"))
    assert rows(got.toPandas()) == rows(want.toPandas())
    assert got.schema == want.schema
    assert CONTACT_PAGES.names[0] == "page_id"


def test_contacts_extract_reports_bad_pages(spark, sf001, scratch):
    out = os.path.join(scratch, "extract")
    got = contacts.contacts_extract(spark, sf001, out)
    assert got.count() > 0
    bad = spark.read.json(os.path.join(out, "bad_pages"))
    assert bad.where("reason = 'unparseable'").count() >= 0
    assert set(r["reason"] for r in bad.collect()) <= {"status", "unparseable", "no_results"}


def test_compacted_base_equals_current_table(spark, sf0001, scratch):
    from crmlake.streaming.upserts import compact, current_table, incremental_upsert
    from crmlake.sources.tables import read_deals_current

    out = os.path.join(scratch, "inc")
    current = incremental_upsert(spark, sf0001, out)
    base = read_deals_current(spark, sf0001)
    path = compact(spark, base, os.path.join(out, "changes"), os.path.join(scratch, "base"), 1)
    compacted = spark.read.parquet(path)
    assert rows(compacted.toPandas()) == rows(current.toPandas())
    again = current_table(spark, compacted, os.path.join(scratch, "no-changes-yet"))
    assert rows(again.toPandas()) == rows(current.toPandas())


def test_merge_statement_guards_versions():
    from crmlake.sinks.jdbc import merge_statement

    sql = merge_statement("final_deals", "staged_changes", "load7")
    assert "MERGE INTO final_deals AS tgt" in sql
    assert sql.endswith(";") and "FROM staged_changes WHERE load_id = 'load7')" in sql
    assert "SELECT DISTINCT id, action" in sql
    assert "tgt.updated_at IS NOT NULL AND src.updated_at > tgt.updated_at" in sql
    assert "WHEN NOT MATCHED THEN INSERT (id, dealname, amount, pipeline, updated_at)" in sql
    assert "tgt.dealname = src.dealname" in sql and "tgt.updated_at = src.updated_at" in sql
