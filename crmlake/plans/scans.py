"""Contact scans read by following their page cursors.

A scan asks for its first page without a cursor and then with the cursor that
the last page returned. The pages it reads are those reachable from the first
one. They are found by doubling: each step joins the pages read so far with
links twice as long, so a scan of n pages takes about log2(n) steps.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmlake.plans import sqlparts as sql
from crmlake.schemas import CONTACT_PROPERTIES
from crmlake.session import work_dir, written
from crmlake.sinks.files import write_json
from crmlake.sources.contact_pages import page_records, parse_pages, with_contact_properties
from crmlake.sources.tables import read_contact_pages


def follow_cursors(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The pages that each scan reads, and the scans that break off.

    Returns ``run_id, page_id, next_cursor``, and ``run_id, cursor`` with the
    cursor that had no usable answer or had been asked before (null if the
    first request failed). Of several answers the smallest page_id counts.
    """
    usable = parse_pages(pages).select(
        "run_id", "after", F.when(F.col("body_ok"), F.struct("page_id", F.col("parsed.paging.next.after").alias("next_cursor"))).alias("answer")
    )
    answers = written(
        usable.where("answer IS NOT NULL").groupBy("run_id", "after").agg(F.min("answer").alias("a")).select("run_id", "after", "a.*"), "scan_answers"
    )
    target = answers.select("run_id", F.col("after").alias("next_cursor"), F.col("page_id").alias("to"))
    links = answers.join(target, ["run_id", "next_cursor"]).select("page_id", "to")
    read = answers.where("after IS NULL").select("page_id")
    count = read.count()
    while True:
        links = written(links, "scan_links")
        read = written(read.union(read.join(links, "page_id").select(F.col("to").alias("page_id"))).distinct(), "scan_read")
        before, count = count, read.count()
        if count == before:
            break
        further = links.select(F.col("page_id").alias("to"), F.col("to").alias("further"))
        links = links.join(further, "to").select("page_id", F.col("further").alias("to"))
    chain = written(answers.join(read, "page_id", "left_semi").select("run_id", "page_id", "next_cursor"), "scan_chain")
    # A cursor returned by two pages of a chain leads back into it.
    asked = chain.where("next_cursor IS NOT NULL").groupBy("run_id", "next_cursor").agg(F.count(F.lit(1)).alias("times"))
    stops = asked.join(target, ["run_id", "next_cursor"], "left").where("times > 1 OR to IS NULL")
    unread = pages.select("run_id").distinct().join(chain, "run_id", "left_anti")
    broken = stops.select("run_id", F.col("next_cursor").alias("cursor")).union(unread.select("run_id", F.lit(None).cast("string")))
    return chain, written(broken, "scan_breaks")


def scan_paged(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Contacts of every scan, read page by page along its cursors.

    Scans that break off are listed in ``incomplete_scans`` under
    ``output_dir`` with the cursor they stopped at; what they read is kept.
    """
    out = output_dir or work_dir(spark, "scan_paged")
    pages = read_contact_pages(spark, data_dir)
    chain, broken = follow_cursors(pages)
    write_json(broken, os.path.join(out, "incomplete_scans"), skip_empty=False)
    read = chain.join(broken.select("run_id", F.lit(False).alias("complete")), "run_id", "left").select(
        "page_id", F.coalesce("complete", F.lit(True)).alias("scan_complete")
    )
    records = with_contact_properties(page_records(pages)).where(~F.coalesce("archived", F.lit(False)))
    return records.join(read, "page_id").select("run_id", "page_id", "pos", "id", "updated_at", *CONTACT_PROPERTIES, "scan_complete")


# --- reference SQL ------------------------------------------------------------

# Contacts of every scan, each page found from the cursor of the one before.
SCAN_PAGED_SQL = "WITH RECURSIVE" + sql.CONTACT_RECORDS + f""",
ans AS (SELECT * FROM (SELECT run_id, after, page_id, json_extract_string(body, '$.paging.next.after') AS nxt,
                              row_number() OVER (PARTITION BY run_id, after ORDER BY page_id) AS rn FROM ok_pages) WHERE rn = 1),
walk AS (SELECT run_id, page_id, nxt FROM ans WHERE after IS NULL
         UNION SELECT a.run_id, a.page_id, a.nxt FROM walk w JOIN ans a ON a.run_id = w.run_id AND a.after = w.nxt),
done AS (SELECT DISTINCT run_id FROM walk WHERE nxt IS NULL)
SELECT c.run_id, c.page_id, CAST(c.pos AS INTEGER) AS pos, c.id, {sql.iso_ts('updated_text')} AS updated_at,
       firstname, lastname, email, phone, company, hs_marketable_status, c.run_id IN (SELECT run_id FROM done) AS scan_complete
FROM crec c JOIN walk w ON w.page_id = c.page_id WHERE archived IS DISTINCT FROM true"""
