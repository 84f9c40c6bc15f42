"""Extraction run jobs: reconciling the page request log with the records
that landed, checking cursor chains, and keeping what an interrupted scan
read before its first gap."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmlake.operators.latest import pick_per_key
from crmlake.session import materialize, written
from crmlake.sources.contact_pages import parse_pages
from crmlake.sources.tables import read_contact_pages, read_deal_records, read_page_fetches


def latest_ok_fetches(fetches: DataFrame) -> DataFrame:
    """Per (run_id, page_no), the latest status-200 request: greatest
    fetched_at, then greatest fetch_id."""
    ok = fetches.where(F.col("status") == 200)
    return pick_per_key(
        ok,
        ["run_id", "page_no"],
        [F.col("fetched_at"), F.col("fetch_id")],
        ["after", "next_after", "n_results", "fetched_at", "fetch_id"],
    )


def run_modes(fetches: DataFrame) -> DataFrame:
    """The run mode of each run of the request log."""
    return fetches.groupBy("run_id").agg(F.first("run_mode", ignorenulls=True).alias("run_mode"))


def landed_pages(records: DataFrame) -> DataFrame:
    """Per (run_id, page_no) of the delivered records: rows and distinct positions."""
    per_pos = records.groupBy("run_id", "page_no", "pos").agg(F.count(F.lit(1)).alias("n"))
    return per_pos.groupBy("run_id", "page_no").agg(
        F.sum("n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("positions")
    )


def run_gaps(records: DataFrame, fetches: DataFrame, landed: DataFrame | None = None) -> DataFrame:
    """The first gap of every run that has one: ``run_id``, ``first_gap_page``
    and ``pages`` (M + 1, M the run's largest page number in either table).

    A page is complete when its latest status-200 request reported a number
    of results equal to the distinct positions that landed for it. The gap
    is the smallest incomplete or missing page; when all pages are complete
    but the last one returned a next cursor, the gap is M + 1. Missing pages
    are found as successors of present pages that are not present, so no
    range of page numbers is ever generated. ``landed`` may pass in
    ``landed_pages(records)`` when the caller needs it too.
    """
    # Used more than once below; one row per (run, page), so writing it once
    # is cheap and keeps the records from being aggregated twice.
    landed = materialize(landed_pages(records)) if landed is None else landed
    fetched = latest_ok_fetches(fetches)
    present = (
        landed.select("run_id", "page_no")
        .unionByName(fetches.select("run_id", "page_no"))
        .distinct()
    )
    last = present.groupBy("run_id").agg(F.max("page_no").alias("m"))
    state = present.join(fetched, ["run_id", "page_no"], "left").join(
        landed, ["run_id", "page_no"], "left"
    )
    complete = F.col("n_results").isNotNull() & (
        F.col("n_results") == F.coalesce(F.col("positions"), F.lit(0))
    )
    incomplete = state.where(~complete).select("run_id", "page_no")
    successors = present.select("run_id", (F.col("page_no") + 1).alias("page_no"))
    missing_after = successors.join(present, ["run_id", "page_no"], "left_anti")
    first_missing = (
        present.groupBy("run_id")
        .agg(F.min("page_no").alias("lo"))
        .where(F.col("lo") > 0)
        .select("run_id", F.lit(0).alias("page_no"))
    )
    candidates = incomplete.unionByName(missing_after).unionByName(first_missing)
    inner = candidates.join(last, "run_id").where(F.col("page_no") <= F.col("m"))
    gap_inner = inner.groupBy("run_id").agg(F.min("page_no").alias("gap"))
    last_next = last.join(
        fetched.select("run_id", F.col("page_no").alias("m"), "next_after"), ["run_id", "m"], "left"
    )
    gaps = last_next.join(gap_inner, "run_id", "left").select(
        "run_id",
        F.coalesce(
            F.col("gap"),
            F.when(F.col("next_after").isNotNull(), F.col("m") + 1),
        ).cast("int").alias("first_gap_page"),
        (F.col("m") + 1).cast("int").alias("pages"),
    )
    return gaps.where(F.col("first_gap_page").isNotNull())


def partial_deal_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each run read before its first gap; whole runs without a gap."""
    records = read_deal_records(spark, data_dir)
    gaps = written(run_gaps(records, read_page_fetches(spark, data_dir)), "run_gaps")
    kept = records.join(gaps.select("run_id", "first_gap_page"), "run_id", "left").where(
        F.col("first_gap_page").isNull() | (F.col("page_no") < F.col("first_gap_page"))
    )
    return kept.select("id", "run_id", "page_no", "pos", "archived", "created_at", "updated_at")


def incomplete_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs whose page chain breaks, where, and how many rows lie on each side."""
    records = read_deal_records(spark, data_dir)
    fetches = read_page_fetches(spark, data_dir)
    # One row per (run, page): written once and used twice, so the records
    # are aggregated once.
    per_page = materialize(landed_pages(records))
    gaps = run_gaps(records, fetches, per_page)
    sides = per_page.join(gaps.select("run_id", "first_gap_page"), "run_id").groupBy("run_id").agg(
        F.sum(F.when(F.col("page_no") < F.col("first_gap_page"), F.col("rows")).otherwise(0))
        .cast("bigint").alias("rows_kept"),
        F.sum(F.when(F.col("page_no") >= F.col("first_gap_page"), F.col("rows")).otherwise(0))
        .cast("bigint").alias("rows_after"),
    )
    return (
        gaps.join(run_modes(fetches), "run_id", "left")
        .join(sides, "run_id", "left")
        .select(
            "run_id", "run_mode", "first_gap_page", "pages",
            F.coalesce("rows_kept", F.lit(0)).cast("bigint").alias("rows_kept"),
            F.coalesce("rows_after", F.lit(0)).cast("bigint").alias("rows_after"),
        )
    )


def cursor_chain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages requested with a cursor other than the one their predecessor returned."""
    fetched = latest_ok_fetches(read_page_fetches(spark, data_dir))
    prev = fetched.select(
        "run_id", (F.col("page_no") + 1).alias("page_no"), F.col("next_after").alias("expected_after")
    )
    pages = fetched.where(F.col("page_no") > 0).join(prev, ["run_id", "page_no"], "left")
    return pages.where(~F.col("after").eqNullSafe(F.col("expected_after"))).select(
        "run_id", "page_no", "after", "expected_after"
    )


def run_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: requests, failures, reported and landed records, shortfall."""
    fetches = read_page_fetches(spark, data_dir)
    records = read_deal_records(spark, data_dir)
    req = fetches.groupBy("run_id").agg(
        F.first("run_mode", ignorenulls=True).alias("run_mode"),
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status") != 200).alias("failed_requests"),
        F.count_distinct(F.when(F.col("status") == 200, F.col("page_no"))).alias("pages_ok"),
    )
    reported = latest_ok_fetches(fetches).groupBy("run_id").agg(
        F.sum(F.coalesce(F.col("n_results"), F.lit(0))).cast("bigint").alias("records_reported")
    )
    landed = landed_pages(records).groupBy("run_id").agg(
        F.sum("rows").cast("bigint").alias("records_landed"),
        F.sum("positions").cast("bigint").alias("distinct_landed"),
    )
    runs = req.join(reported, "run_id", "full_outer").join(landed, "run_id", "full_outer")
    zero = F.lit(0).cast("bigint")
    rep = F.coalesce("records_reported", zero)
    got = F.coalesce("records_landed", zero)
    distinct = F.coalesce("distinct_landed", zero)
    return runs.select(
        "run_id", "run_mode",
        F.coalesce("requests", zero).alias("requests"),
        F.coalesce("failed_requests", zero).alias("failed_requests"),
        F.coalesce("pages_ok", zero).alias("pages_ok"),
        rep.alias("records_reported"),
        got.alias("records_landed"),
        distinct.alias("distinct_landed"),
        (got - distinct).alias("duplicate_rows"),
        (rep - distinct).alias("missing_records"),
    )


def delivery_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds from a version's update to the start of the run that delivered it."""
    fetches = read_page_fetches(spark, data_dir)
    starts = fetches.groupBy("run_id").agg(
        F.min("fetched_at").alias("run_start"), F.first("run_mode", ignorenulls=True).alias("run_mode")
    )
    rows = read_deal_records(spark, data_dir).where(F.col("updated_at").isNotNull())
    per_run = rows.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.unix_micros("updated_at").cast("decimal(38,0)")).alias("sum_v"),
        F.min("updated_at").alias("min_v"),
        F.max("updated_at").alias("max_v"),
    )
    joined = per_run.join(starts, "run_id")
    start_us = F.unix_micros("run_start").cast("decimal(38,0)")
    latency_sum = F.col("n").cast("decimal(38,0)") * start_us - F.col("sum_v")
    per_mode = joined.groupBy("run_mode").agg(
        F.sum("n").cast("bigint").alias("deliveries"),
        F.sum(latency_sum).alias("lat_sum"),
        F.min((F.unix_micros("run_start") - F.unix_micros("max_v"))).alias("min_us"),
        F.max((F.unix_micros("run_start") - F.unix_micros("min_v"))).alias("max_us"),
    )
    return per_mode.select(
        "run_mode", "deliveries",
        (F.col("lat_sum").cast("double") / F.col("deliveries") / 1e6).alias("avg_latency_s"),
        (F.col("min_us") / 1e6).alias("min_latency_s"),
        (F.col("max_us") / 1e6).alias("max_latency_s"),
    )


def incomplete_contact_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contact scans whose page chain breaks at a rate-limited, unparseable
    or missing page, with the contacts read before and after the break."""
    pages = parse_pages(read_contact_pages(spark, data_dir))
    # The first usable copy of each page: min_by skips rows whose ordering is
    # null, so unusable copies drop out without a filter below the parse
    # (which would parse every body again).
    usable_id = F.when(F.col("body_ok"), F.col("page_id"))
    page = F.struct(
        F.size("parsed.results").alias("contacts"),
        F.col("parsed.paging.next.after").alias("next_after"),
    )
    # One row per page, used several times below: written once.
    good = materialize(
        pages.groupBy("run_id", "page_no")
        .agg(F.min_by(page, usable_id).alias("g"), F.min(usable_id).alias("page_id"))
        .where(F.col("page_id").isNotNull())
        .select("run_id", "page_no", "g.contacts", "g.next_after")
    )
    present = pages.select("run_id", "page_no").distinct()
    last = present.groupBy("run_id").agg(F.max("page_no").alias("m"))
    not_good = present.join(good, ["run_id", "page_no"], "left_anti")
    good_pages = good.select("run_id", "page_no")
    missing_after = good_pages.select("run_id", (F.col("page_no") + 1).alias("page_no")).join(
        present, ["run_id", "page_no"], "left_anti"
    )
    first_missing = (
        present.groupBy("run_id").agg(F.min("page_no").alias("lo")).where(F.col("lo") > 0)
        .select("run_id", F.lit(0).alias("page_no"))
    )
    cand = not_good.unionByName(missing_after).unionByName(first_missing)
    inner = cand.join(last, "run_id").where(F.col("page_no") <= F.col("m")).groupBy("run_id").agg(
        F.min("page_no").alias("gap")
    )
    last_next = last.join(
        good.select("run_id", F.col("page_no").alias("m"), "next_after"), ["run_id", "m"], "left"
    )
    bad = last_next.join(inner, "run_id", "left").select(
        "run_id", "m",
        F.coalesce(F.col("gap"), F.when(F.col("next_after").isNotNull(), F.col("m") + 1))
        .cast("int").alias("bad_page"),
    ).where(F.col("bad_page").isNotNull())
    counts = good.join(bad.select("run_id", "bad_page"), "run_id").groupBy("run_id").agg(
        F.sum(F.when(F.col("page_no") < F.col("bad_page"), F.col("contacts")).otherwise(0))
        .cast("bigint").alias("contacts_before"),
        F.sum(F.when(F.col("page_no") > F.col("bad_page"), F.col("contacts")).otherwise(0))
        .cast("bigint").alias("contacts_after"),
    )
    return bad.join(counts, "run_id", "left").select(
        "run_id", "bad_page", (F.col("m") + 1).cast("int").alias("pages"),
        F.coalesce("contacts_before", F.lit(0)).cast("bigint").alias("contacts_before"),
        F.coalesce("contacts_after", F.lit(0)).cast("bigint").alias("contacts_after"),
    )


# --- reference SQL ------------------------------------------------------------

_LATEST_OK = """
lok AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, page_no
          ORDER BY fetched_at DESC, fetch_id DESC) AS rn FROM page_fetches WHERE status = 200)
        WHERE rn = 1)"""

# Every run's pages 0..M enumerated, each checked for completeness.
_GAPS = "WITH" + _LATEST_OK + """,
pg AS (SELECT run_id, page_no FROM deal_records UNION SELECT run_id, page_no FROM page_fetches),
mx AS (SELECT run_id, max(page_no) AS m FROM pg GROUP BY run_id),
allp AS (SELECT run_id, m, unnest(range(0, m + 1)) AS page_no FROM mx),
landed AS (SELECT run_id, page_no, count(DISTINCT pos) AS npos FROM deal_records GROUP BY ALL),
chk AS (SELECT a.run_id, a.m, a.page_no,
               l.n_results IS NOT NULL AND l.n_results = coalesce(d.npos, 0) AS complete
        FROM allp a LEFT JOIN lok l USING (run_id, page_no) LEFT JOIN landed d USING (run_id, page_no)),
g AS (SELECT c.run_id, c.m,
             coalesce(min(c.page_no) FILTER (WHERE NOT c.complete),
                      CASE WHEN any_value(l.next_after) IS NOT NULL THEN c.m + 1 END) AS gap
      FROM chk c LEFT JOIN lok l ON l.run_id = c.run_id AND l.page_no = c.m
      GROUP BY c.run_id, c.m)"""

# What each run read before its first gap.
PARTIAL_DEAL_SCAN_SQL = _GAPS + """
SELECT r.id, r.run_id, r.page_no, r.pos, r.archived, r.created_at, r.updated_at
FROM deal_records r JOIN g USING (run_id)
WHERE g.gap IS NULL OR r.page_no < g.gap"""

# Runs whose chain breaks, with rows on each side of the break.
INCOMPLETE_CHAINS_SQL = _GAPS + """
SELECT g.run_id,
       (SELECT any_value(run_mode) FROM page_fetches f WHERE f.run_id = g.run_id) AS run_mode,
       CAST(g.gap AS INTEGER) AS first_gap_page, CAST(g.m + 1 AS INTEGER) AS pages,
       CAST((SELECT count(*) FROM deal_records r WHERE r.run_id = g.run_id AND r.page_no < g.gap) AS BIGINT) AS rows_kept,
       CAST((SELECT count(*) FROM deal_records r WHERE r.run_id = g.run_id AND r.page_no >= g.gap) AS BIGINT) AS rows_after
FROM g WHERE g.gap IS NOT NULL"""

# Pages requested with a cursor other than their predecessor's.
CURSOR_CHAIN_CHECK_SQL = "WITH" + _LATEST_OK + """
SELECT a.run_id, a.page_no, a.after, b.next_after AS expected_after
FROM lok a LEFT JOIN lok b ON b.run_id = a.run_id AND b.page_no = a.page_no - 1
WHERE a.page_no > 0 AND a.after IS DISTINCT FROM b.next_after"""

# Per-run reconciliation of requests and landed records.
RUN_RECONCILIATION_SQL = "WITH" + _LATEST_OK + """,
runs AS (SELECT run_id FROM page_fetches UNION SELECT run_id FROM deal_records),
f AS (SELECT run_id, any_value(run_mode) AS run_mode, count(*) AS requests,
             count(*) FILTER (WHERE status <> 200) AS failed_requests,
             count(DISTINCT page_no) FILTER (WHERE status = 200) AS pages_ok
      FROM page_fetches GROUP BY run_id),
rep AS (SELECT run_id, sum(coalesce(n_results, 0)) AS records_reported FROM lok GROUP BY run_id),
d AS (SELECT run_id, count(*) AS records_landed, count(DISTINCT (page_no, pos)) AS distinct_landed
      FROM deal_records GROUP BY run_id)
SELECT runs.run_id, f.run_mode,
  CAST(coalesce(f.requests, 0) AS BIGINT) AS requests,
  CAST(coalesce(f.failed_requests, 0) AS BIGINT) AS failed_requests,
  CAST(coalesce(f.pages_ok, 0) AS BIGINT) AS pages_ok,
  CAST(coalesce(rep.records_reported, 0) AS BIGINT) AS records_reported,
  CAST(coalesce(d.records_landed, 0) AS BIGINT) AS records_landed,
  CAST(coalesce(d.distinct_landed, 0) AS BIGINT) AS distinct_landed,
  CAST(coalesce(d.records_landed, 0) - coalesce(d.distinct_landed, 0) AS BIGINT) AS duplicate_rows,
  CAST(coalesce(rep.records_reported, 0) - coalesce(d.distinct_landed, 0) AS BIGINT) AS missing_records
FROM runs LEFT JOIN f USING (run_id) LEFT JOIN rep USING (run_id) LEFT JOIN d USING (run_id)"""

# Seconds from a version's update to the start of its delivering run.
DELIVERY_LATENCY_SQL = """
WITH s AS (SELECT run_id, min(fetched_at) AS st, any_value(run_mode) AS run_mode
           FROM page_fetches GROUP BY run_id),
l AS (SELECT s.run_mode, (epoch_us(s.st) - epoch_us(r.updated_at)) / 1000000.0 AS lat
      FROM deal_records r JOIN s USING (run_id) WHERE r.updated_at IS NOT NULL)
SELECT run_mode, CAST(count(*) AS BIGINT) AS deliveries, avg(lat) AS avg_latency_s,
       min(lat) AS min_latency_s, max(lat) AS max_latency_s
FROM l GROUP BY run_mode"""

# Contact scans whose chain breaks, with contacts on each side.
INCOMPLETE_CONTACT_SCANS_SQL = """
WITH okp AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, page_no ORDER BY page_id) AS rn
                 FROM contact_pages
                 WHERE status = 200 AND body IS NOT NULL AND json_valid(body)
                   AND json_type(body, '$.results') = 'ARRAY')
  WHERE rn = 1),
mx AS (SELECT run_id, max(page_no) AS m FROM contact_pages GROUP BY run_id),
allp AS (SELECT run_id, m, unnest(range(0, m + 1)) AS page_no FROM mx),
chk AS (SELECT a.run_id, a.m, a.page_no, o.page_id IS NOT NULL AS good,
               json_array_length(o.body, '$.results') AS n,
               json_extract_string(o.body, '$.paging.next.after') AS nxt
        FROM allp a LEFT JOIN okp o USING (run_id, page_no)),
b AS (SELECT run_id, m,
             coalesce(min(page_no) FILTER (WHERE NOT good),
                      CASE WHEN any_value(nxt) FILTER (WHERE page_no = m) IS NOT NULL THEN m + 1 END) AS bad
      FROM chk GROUP BY run_id, m)
SELECT b.run_id, CAST(b.bad AS INTEGER) AS bad_page, CAST(b.m + 1 AS INTEGER) AS pages,
       CAST(coalesce(sum(c.n) FILTER (WHERE c.good AND c.page_no < b.bad), 0) AS BIGINT) AS contacts_before,
       CAST(coalesce(sum(c.n) FILTER (WHERE c.good AND c.page_no > b.bad), 0) AS BIGINT) AS contacts_after
FROM b JOIN chk c USING (run_id) WHERE b.bad IS NOT NULL
GROUP BY b.run_id, b.bad, b.m"""
