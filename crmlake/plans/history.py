"""Version history jobs: the history table of every deal and the changes
between consecutive versions (amounts, close dates, stages).

A deal's versions are its distinct non-null ``updated_at`` values, each with
the values of its earliest delivery. Consecutive versions are paired with
``with_neighbors``, which stays balanced when one deal has a large share of
all versions.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crmlake.functions import utc_month
from crmlake.operators.latest import newest_version_order, pick_per_key
from crmlake.operators.neighbors import with_neighbors
from crmlake.plans import sqlparts as sql
from crmlake.plans.common import deal_versions, parse_deal_fields, with_raw_fields
from crmlake.session import work_dir
from crmlake.sinks.files import publish_snapshot
from crmlake.sources.tables import read_deal_records

HISTORY_FIELDS = ["dealname", "dealstage", "pipeline", "closedate", "amount_value"]


def build_history(records: DataFrame) -> DataFrame:
    """One row per deal version with the interval in which it was current."""
    versions = deal_versions(records, HISTORY_FIELDS)
    paired = with_neighbors(versions, "id", "updated_at", [], prev=False, next=True)
    return paired.select(
        "id",
        F.col("updated_at").alias("valid_from"),
        F.col("next_updated_at").alias("valid_to"),
        F.col("next_updated_at").isNull().alias("is_current"),
        "dealname",
        "dealstage",
        "pipeline",
        "closedate",
        F.col("amount_value").alias("amount"),
        "archived",
    )


def deal_history(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the deal history table and read it back."""
    out = output_dir or work_dir(spark, "deal_history")
    hist = build_history(read_deal_records(spark, data_dir))
    path = publish_snapshot(hist, os.path.join(out, "deal_history"), 0)
    return spark.read.parquet(path)


def amount_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change of a deal's amount between consecutive versions."""
    versions = deal_versions(read_deal_records(spark, data_dir), ["amount_value"])
    paired = with_neighbors(versions, "id", "updated_at", ["amount_value"])
    old, new = F.col("prev_amount_value"), F.col("amount_value")
    return paired.where(
        F.col("prev_updated_at").isNotNull() & ~old.eqNullSafe(new)
    ).select(
        "id",
        "updated_at",
        old.alias("old_amount"),
        new.alias("new_amount"),
        (new - old).cast("decimal(38,6)").alias("delta"),
    )


def closedate_slips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive versions in which the expected close date moved later."""
    versions = deal_versions(read_deal_records(spark, data_dir), ["closedate_ts"])
    paired = with_neighbors(versions, "id", "updated_at", ["closedate_ts"])
    old, new = F.col("prev_closedate_ts"), F.col("closedate_ts")
    micros = F.unix_micros(new) - F.unix_micros(old)
    return paired.where(old.isNotNull() & new.isNotNull() & (new > old)).select(
        "id",
        "updated_at",
        old.alias("old_closedate"),
        new.alias("new_closedate"),
        F.floor(micros / F.lit(86_400_000_000)).cast("int").alias("slip_days"),
    )


def owner_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Owner reassignments: consecutive versions of a deal whose raw
    ``owner_id`` differs (null against a value counts, null against null
    does not)."""
    versions = deal_versions(read_deal_records(spark, data_dir), ["owner_id"])
    paired = with_neighbors(versions, "id", "updated_at", ["owner_id"])
    old, new = F.col("prev_owner_id"), F.col("owner_id")
    return paired.where(F.col("prev_updated_at").isNotNull() & ~old.eqNullSafe(new)).select(
        "id", "updated_at", old.alias("old_owner"), new.alias("new_owner")
    )


def stage_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage-to-stage moves between consecutive versions, per pipeline."""
    versions = deal_versions(read_deal_records(spark, data_dir), ["dealstage", "pipeline"])
    paired = with_neighbors(versions, "id", "updated_at", ["dealstage"])
    moves = paired.where(
        F.col("prev_dealstage").isNotNull()
        & F.col("dealstage").isNotNull()
        & (F.col("prev_dealstage") != F.col("dealstage"))
    )
    return moves.groupBy(
        "pipeline",
        F.col("prev_dealstage").alias("from_stage"),
        F.col("dealstage").alias("to_stage"),
    ).agg(F.count(F.lit(1)).alias("transitions"), F.countDistinct("id").alias("deals"))


def time_in_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stay of a deal in a stage: a maximal run of consecutive versions
    with the same stage (null is a stage value too)."""
    versions = deal_versions(read_deal_records(spark, data_dir), ["dealstage"])
    paired = with_neighbors(versions, "id", "updated_at", ["dealstage"])
    starts = paired.where(
        F.col("prev_updated_at").isNull() | ~F.col("prev_dealstage").eqNullSafe(F.col("dealstage"))
    ).select("id", "dealstage", "updated_at")
    stays = with_neighbors(starts, "id", "updated_at", [], prev=False, next=True)
    left = F.col("next_updated_at")
    return stays.select(
        "id",
        "dealstage",
        F.col("updated_at").alias("entered_at"),
        left.alias("left_at"),
        F.floor((F.unix_micros(left) - F.unix_micros("updated_at")) / F.lit(1_000_000))
        .cast("bigint")
        .alias("seconds"),
    )


def stage_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deals that ever reached each (pipeline, stage), and those there now."""
    versions = deal_versions(read_deal_records(spark, data_dir), ["pipeline", "dealstage"])
    reached = versions.groupBy("pipeline", "dealstage").agg(F.countDistinct("id").alias("deals"))
    newest = pick_per_key(versions, ["id"], [F.col("updated_at")], ["pipeline", "dealstage"])
    now = newest.groupBy("pipeline", "dealstage").agg(F.count(F.lit(1)).alias("current_deals"))
    on = reached["pipeline"].eqNullSafe(now["pipeline"]) & reached["dealstage"].eqNullSafe(
        now["dealstage"]
    )
    return reached.join(now, on, "left").select(
        reached["pipeline"],
        reached["dealstage"],
        reached["deals"],
        F.coalesce(now["current_deals"], F.lit(0)).cast("bigint").alias("current_deals"),
    )


def month_end_pipeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deals and amount per pipeline and stage as they stood at the end of
    every month of the delivered history.

    A deal counts at the end of month m when its version current at that
    instant (the newest with updated_at before the next month begins) is not
    archived. Months run from the first to the last month holding a version.
    Each version is added in its first month and taken off in the month of the
    next one, so sums over these changes replace a row per deal and month.
    """
    versions = deal_versions(
        read_deal_records(spark, data_dir), ["pipeline", "dealstage", "amount_value"]
    )
    paired = with_neighbors(versions, "id", "updated_at", [], prev=False, next=True)
    begins, ends = utc_month("updated_at"), utc_month("next_updated_at")
    step = lambda month, sign: F.struct(month.alias("month"), F.when(F.col("archived"), 0).otherwise(sign).alias("sign"))
    changes = paired.select(
        "pipeline", "dealstage", "amount_value", F.explode(F.array(step(begins, 1), step(ends, -1))).alias("step")
    ).select("pipeline", "dealstage", "amount_value", "step.*")
    monthly = changes.where("month IS NOT NULL").groupBy("pipeline", "dealstage", "month").agg(
        F.sum("sign").alias("deals"),
        F.sum(F.when(F.col("amount_value").isNotNull(), F.col("sign"))).alias("priced"),
        F.sum(F.col("amount_value") * F.col("sign")).alias("amount"),
    )
    # One row per pipeline, stage and month with a change is left from here on.
    along = Window.partitionBy("pipeline", "dealstage").orderBy("month")
    upto = along.rowsBetween(Window.unboundedPreceding, 0)
    last = F.max("month").over(Window.partitionBy(F.lit(0)))
    standing = monthly.select(
        "pipeline",
        "dealstage",
        "month",
        F.coalesce(F.add_months(F.lead("month").over(along), -1), last).alias("until"),
        *[F.sum(c).over(upto).alias(c) for c in ("deals", "priced", "amount")],
    )
    return standing.where("deals > 0").select(
        F.explode(F.sequence("month", "until", F.expr("INTERVAL 1 MONTH"))).alias("month"),
        "pipeline",
        "dealstage",
        "deals",
        F.when(F.col("priced") > 0, F.col("amount")).cast("decimal(38,6)").alias("amount_total"),
    )


DEFAULT_AS_OF = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def deals_as_of(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Every deal's state as of an instant, from its delivered versions."""
    records = read_deal_records(spark, data_dir).where(
        F.col("updated_at") <= F.lit(as_of).cast("timestamp")
    )
    fields = ["dealname", "dealstage", "pipeline", "amount_value"]
    latest = pick_per_key(
        with_raw_fields(records, fields),
        ["id"],
        newest_version_order(),
        [*fields, "archived", "updated_at"],
    )
    return parse_deal_fields(latest, fields).select(
        "id", "dealname", "dealstage", "pipeline",
        F.col("amount_value").alias("amount"), "archived", "updated_at",
    )


# --- reference SQL ------------------------------------------------------------

_VER = "WITH" + sql.VERSIONS

# One row per deal version with its validity interval.
DEAL_HISTORY_SQL = _VER + f"""
SELECT id, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY id ORDER BY updated_at) AS valid_to,
       lead(updated_at) OVER (PARTITION BY id ORDER BY updated_at) IS NULL AS is_current,
       {sql.prop('dealname')} AS dealname, {sql.prop('dealstage')} AS dealstage,
       {sql.prop('pipeline')} AS pipeline, {sql.prop('closedate')} AS closedate,
       {sql.amount(sql.prop('amount'))} AS amount, archived
FROM ver"""

# Changes of amount between consecutive versions.
AMOUNT_CHANGES_SQL = _VER + f"""
, v AS (SELECT id, updated_at, {sql.amount(sql.prop('amount'))} AS amt,
               row_number() OVER (PARTITION BY id ORDER BY updated_at) AS k FROM ver),
p AS (SELECT *, lag(amt) OVER (PARTITION BY id ORDER BY updated_at) AS prev FROM v)
SELECT id, updated_at, prev AS old_amount, amt AS new_amount,
       CAST(amt - prev AS DECIMAL(38,6)) AS delta
FROM p WHERE k > 1 AND prev IS DISTINCT FROM amt"""

# Consecutive versions whose close date moved later.
CLOSEDATE_SLIPS_SQL = _VER + f"""
, v AS (SELECT id, updated_at, {sql.iso_ts(sql.prop('closedate'))} AS cd FROM ver),
p AS (SELECT *, lag(cd) OVER (PARTITION BY id ORDER BY updated_at) AS prev FROM v)
SELECT id, updated_at, prev AS old_closedate, cd AS new_closedate,
       CAST(floor((epoch_us(cd) - epoch_us(prev)) / 86400000000.0) AS INTEGER) AS slip_days
FROM p WHERE prev IS NOT NULL AND cd IS NOT NULL AND cd > prev"""

# Stage-to-stage moves per pipeline of the later version.
STAGE_TRANSITIONS_SQL = _VER + f"""
, v AS (SELECT id, updated_at, {sql.prop('dealstage')} AS stage,
               {sql.prop('pipeline')} AS pipeline FROM ver),
p AS (SELECT *, lag(stage) OVER (PARTITION BY id ORDER BY updated_at) AS prev FROM v)
SELECT pipeline, prev AS from_stage, stage AS to_stage,
       CAST(count(*) AS BIGINT) AS transitions, CAST(count(DISTINCT id) AS BIGINT) AS deals
FROM p WHERE prev IS NOT NULL AND stage IS NOT NULL AND prev <> stage
GROUP BY 1, 2, 3"""

# Every stay of a deal in a stage.
TIME_IN_STAGE_SQL = _VER + f"""
, v AS (SELECT id, updated_at, {sql.prop('dealstage')} AS stage,
               row_number() OVER (PARTITION BY id ORDER BY updated_at) AS k FROM ver),
p AS (SELECT *, lag(stage) OVER (PARTITION BY id ORDER BY updated_at) AS prev FROM v),
s AS (SELECT id, stage, updated_at FROM p WHERE k = 1 OR prev IS DISTINCT FROM stage),
l AS (SELECT *, lead(updated_at) OVER (PARTITION BY id ORDER BY updated_at) AS left_at FROM s)
SELECT id, stage AS dealstage, updated_at AS entered_at, left_at,
       CAST(floor((epoch_us(left_at) - epoch_us(updated_at)) / 1000000.0) AS BIGINT) AS seconds
FROM l"""

# Deals that ever reached, and now sit at, each pipeline and stage.
STAGE_FUNNEL_SQL = _VER + f"""
, v AS (SELECT id, updated_at, {sql.prop('pipeline')} AS pipeline,
               {sql.prop('dealstage')} AS dealstage,
               row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS newest FROM ver)
SELECT pipeline, dealstage, CAST(count(DISTINCT id) AS BIGINT) AS deals,
       CAST(count(*) FILTER (WHERE newest = 1) AS BIGINT) AS current_deals
FROM v GROUP BY pipeline, dealstage"""

# Every deal's state as of 2026-01-01T00:00:00Z.
DEALS_AS_OF_SQL = f"""
SELECT id, {sql.prop('dealname')} AS dealname, {sql.prop('dealstage')} AS dealstage,
       {sql.prop('pipeline')} AS pipeline, {sql.amount(sql.prop('amount'))} AS amount,
       archived, updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY id
                ORDER BY updated_at DESC, run_id, page_no, pos) AS rn
      FROM deal_records WHERE updated_at <= TIMESTAMPTZ '2026-01-01 00:00:00+00')
WHERE rn = 1"""

# Deals and amount per pipeline and stage at the end of every month.
MONTH_END_PIPELINE_SQL = _VER + f"""
, h AS (SELECT id, updated_at AS valid_from,
               lead(updated_at) OVER (PARTITION BY id ORDER BY updated_at) AS valid_to,
               {sql.prop('pipeline')} AS pipeline, {sql.prop('dealstage')} AS dealstage,
               {sql.amount(sql.prop('amount'))} AS amount, archived FROM ver),
months AS (
  SELECT unnest(generate_series(min(date_trunc('month', timezone('UTC', updated_at))),
                                max(date_trunc('month', timezone('UTC', updated_at))),
                                INTERVAL 1 MONTH)) AS m
  FROM ver),
ends AS (SELECT CAST(m AS DATE) AS month, timezone('UTC', m + INTERVAL 1 MONTH) AS end_at FROM months)
SELECT ends.month, h.pipeline, h.dealstage, CAST(count(*) AS BIGINT) AS deals,
       CAST(sum(h.amount) AS DECIMAL(38,6)) AS amount_total
FROM ends JOIN h ON h.valid_from < ends.end_at AND (h.valid_to IS NULL OR h.valid_to >= ends.end_at)
WHERE NOT h.archived
GROUP BY 1, 2, 3"""

# Owner reassignments between consecutive versions.
OWNER_CHANGES_SQL = _VER + f"""
, v AS (SELECT id, updated_at, {sql.prop('owner_id')} AS owner,
               row_number() OVER (PARTITION BY id ORDER BY updated_at) AS k FROM ver),
p AS (SELECT *, lag(owner) OVER (PARTITION BY id ORDER BY updated_at) AS prev FROM v)
SELECT id, updated_at, prev AS old_owner, owner AS new_owner
FROM p WHERE k > 1 AND prev IS DISTINCT FROM owner"""
