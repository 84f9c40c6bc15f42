"""Reporting jobs over the current deals and the delivered versions."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crmlake.functions import utc_date, utc_month
from crmlake.operators.latest import pick_per_key
from crmlake.operators.quantiles import exact_median
from crmlake.plans import sqlparts as sql
from crmlake.plans.common import current_deals
from crmlake.session import work_dir, written
from crmlake.sinks.files import publish_snapshot
from crmlake.sources.tables import read_deal_records, read_property_definitions

CLOSED_STAGES = ["closedwon", "closedlost"]


def _current(spark: SparkSession, data_dir: str, fields: list[str]) -> DataFrame:
    return current_deals(read_deal_records(spark, data_dir), fields)


def stage_amount_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current deals and their total amount per pipeline and stage."""
    cur = _current(spark, data_dir, ["pipeline", "dealstage", "amount_value"])
    return cur.groupBy("pipeline", "dealstage").agg(
        F.count(F.lit(1)).alias("deals"),
        F.sum("amount_value").cast("decimal(38,6)").alias("amount_total"),
        F.count_if(F.col("amount_value").isNull()).alias("amount_missing"),
    )


def monthly_closed_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Won and lost deals and amounts per UTC close month."""
    cur = _current(spark, data_dir, ["dealstage", "closedate_ts", "amount_value"])
    closed = cur.where(F.col("dealstage").isin(CLOSED_STAGES) & F.col("closedate_ts").isNotNull())
    return closed.groupBy(
        utc_month("closedate_ts").alias("close_month"), F.col("dealstage").alias("outcome")
    ).agg(
        F.count(F.lit(1)).alias("deals"),
        F.sum("amount_value").cast("decimal(38,6)").alias("amount_total"),
    )


def deal_cycle_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from creation to close of closed deals, per pipeline and outcome."""
    cur = _current(spark, data_dir, ["pipeline", "dealstage", "createdate_ts", "closedate_ts"])
    closed = cur.where(
        F.col("dealstage").isin(CLOSED_STAGES)
        & F.col("createdate_ts").isNotNull()
        & F.col("closedate_ts").isNotNull()
    )
    days = (F.unix_micros("closedate_ts") - F.unix_micros("createdate_ts")) / F.lit(86_400_000_000.0)
    return closed.withColumn("days", days).groupBy(
        "pipeline", F.col("dealstage").alias("outcome")
    ).agg(
        F.count(F.lit(1)).alias("deals"),
        F.avg("days").alias("avg_days"),
        F.min("days").alias("min_days"),
        F.max("days").alias("max_days"),
    )


def amount_outlier_flags(spark: SparkSession, data_dir: str, threshold: float = 5.0) -> DataFrame:
    """Current deals whose amount is more than ``threshold`` median absolute
    deviations from their pipeline's median amount."""
    cur = _current(spark, data_dir, ["pipeline", "amount_value"]).where(
        F.col("amount_value").isNotNull()
    ).select("id", "pipeline", F.col("amount_value").alias("amount"))
    # Written first, so that Spark knows how small the medians are.
    med = written(exact_median(cur, ["pipeline"], "amount", "median_amount"), "pipeline_medians")
    with_med = cur.join(med, cur["pipeline"].eqNullSafe(med["pipeline"])).select(
        cur["id"], cur["pipeline"], cur["amount"], med["median_amount"]
    )
    dev = with_med.withColumn(
        "abs_dev", F.abs(F.col("amount").cast("double") - F.col("median_amount"))
    )
    mad = written(exact_median(dev, ["pipeline"], "abs_dev", "mad"), "pipeline_deviations")
    scored = dev.join(mad, dev["pipeline"].eqNullSafe(mad["pipeline"])).select(
        dev["id"], dev["pipeline"], dev["amount"], dev["median_amount"], mad["mad"], dev["abs_dev"]
    )
    flagged = scored.where((F.col("mad") > 0) & (F.col("abs_dev") > F.lit(threshold) * F.col("mad")))
    return flagged.select(
        "id", "pipeline", "amount", "median_amount", "mad",
        (F.col("abs_dev") / F.col("mad")).alias("score"),
    )


def owner_deal_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current deals, open deals and total amount per owner and pipeline."""
    cur = _current(spark, data_dir, ["owner_id", "pipeline", "dealstage", "amount_value"])
    is_open = ~F.coalesce(F.col("dealstage").isin(CLOSED_STAGES), F.lit(False))
    return cur.groupBy(F.col("owner_id").alias("owner"), "pipeline").agg(
        F.count(F.lit(1)).alias("deals"),
        F.count_if(is_open).alias("open_deals"),
        F.sum("amount_value").cast("decimal(38,6)").alias("amount_total"),
    )


def amount_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 100_000) -> DataFrame:
    """Estimated median, 90th and 99th percentile amount per pipeline.

    ``percentile_approx`` keeps a bounded sketch per group, merged map-side,
    so no group is buffered whole; its rank error is 1/``accuracy``.
    """
    cur = _current(spark, data_dir, ["pipeline", "amount_value"]).where(
        F.col("amount_value").isNotNull()
    )
    q = F.percentile_approx(F.col("amount_value").cast("double"), [0.5, 0.9, 0.99], accuracy)
    agg = cur.groupBy("pipeline").agg(F.count(F.lit(1)).alias("deals"), q.alias("q"))
    return agg.select(
        "pipeline", "deals",
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"),
    )


def approx_changed_deals_per_day(spark: SparkSession, data_dir: str, lg_k: int = 14) -> DataFrame:
    """Estimated distinct deals changed per UTC day.

    Uses a DataSketches HLL sketch per day, merged map-side: small days are
    counted exactly (the sketch keeps individual hashes until it fills), and
    large days within about 1.04 / sqrt(2 ** lg_k) relative standard error.
    """
    records = read_deal_records(spark, data_dir).where(F.col("updated_at").isNotNull())
    return records.groupBy(utc_date("updated_at").alias("day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("id", lg_k)).cast("double").alias("deals_approx")
    )


def daily_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries, distinct versions and distinct deals changed per UTC day.

    Distinct counts are taken in two aggregation steps: first per
    (day, id, version), which combines repeated deliveries map-side, then
    per day.
    """
    records = read_deal_records(spark, data_dir).where(F.col("updated_at").isNotNull())
    per_version = records.groupBy(
        utc_date("updated_at").alias("day"), "id", "updated_at"
    ).agg(F.count(F.lit(1)).alias("n"))
    per_deal = per_version.groupBy("day", "id").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("v")
    )
    return per_deal.groupBy("day").agg(
        F.sum("n").cast("bigint").alias("deliveries"),
        F.sum("v").cast("bigint").alias("versions"),
        F.count(F.lit(1)).alias("deals"),
    )


def most_updated_deals(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` deals with the most distinct versions."""
    records = read_deal_records(spark, data_dir).where(F.col("updated_at").isNotNull())
    per_version = records.groupBy("id", "updated_at").agg(F.count(F.lit(1)).alias("n"))
    per_deal = per_version.groupBy("id").agg(
        F.count(F.lit(1)).alias("versions"), F.sum("n").cast("bigint").alias("deliveries")
    )
    top = per_deal.orderBy(F.col("versions").desc(), F.col("id").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("versions").desc(), F.col("id").asc()))
    return top.select("id", rank.alias("rank"), "versions", "deliveries")


LABELLED = {"pipeline": "pipeline_label", "dealstage": "stage_label", "dealtype": "dealtype_label"}


def option_labels(definitions: DataFrame, object_type: str, names: list[str]) -> DataFrame:
    """(name, value, label) of the options of the named properties; where
    several options share a value, the smallest display order wins, then the
    smallest label."""
    opts = definitions.where(
        (F.col("object_type") == object_type) & F.col("name").isin(names)
    ).select("name", F.explode("options").alias("o"))
    flat = opts.select(
        "name",
        F.col("o.value").alias("value"),
        F.col("o.label").alias("label"),
        F.col("o.display_order").alias("display_order"),
    )
    return pick_per_key(
        flat, ["name", "value"], [F.col("display_order"), F.col("label")], ["label"], largest=False
    )


def build_report_ready(records: DataFrame, definitions: DataFrame) -> DataFrame:
    """Current deals with parsed values and option labels."""
    cur = current_deals(
        records,
        ["dealname", "pipeline", "dealstage", "dealtype", "amount_value", "createdate_ts", "closedate_ts"],
    )
    labels = written(option_labels(definitions, "deals", list(LABELLED)), "option_labels")
    out = cur
    for prop, label_col in LABELLED.items():
        lk = labels.where(F.col("name") == prop).select(
            F.col("value").alias(prop), F.col("label").alias(label_col)
        )
        out = out.join(lk, prop, "left")
    return out.select(
        "id", "dealname", "pipeline", "pipeline_label", "dealstage", "stage_label",
        "dealtype", "dealtype_label",
        F.col("amount_value").alias("amount"),
        F.col("createdate_ts").alias("createdate"),
        F.col("closedate_ts").alias("closedate"),
        "updated_at",
    )


def deals_report_ready(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the reporting-ready current deals table and read it back."""
    out = output_dir or work_dir(spark, "deals_report_ready")
    table = build_report_ready(
        read_deal_records(spark, data_dir), read_property_definitions(spark, data_dir)
    )
    path = publish_snapshot(table, os.path.join(out, "deals_report"), 0)
    return spark.read.parquet(path)


# --- reference SQL ------------------------------------------------------------

_CUR = "WITH" + sql.CURRENT_DEALS

# Current deals and total amount per pipeline and stage.
STAGE_AMOUNT_SUMMARY_SQL = _CUR + f"""
SELECT pipeline, dealstage, CAST(count(*) AS BIGINT) AS deals,
       CAST(sum(amt) AS DECIMAL(38,6)) AS amount_total,
       CAST(count(*) FILTER (WHERE amt IS NULL) AS BIGINT) AS amount_missing
FROM (SELECT {sql.prop('pipeline')} AS pipeline, {sql.prop('dealstage')} AS dealstage,
             {sql.amount(sql.prop('amount'))} AS amt FROM cur)
GROUP BY pipeline, dealstage"""

# Won and lost amounts per UTC close month.
MONTHLY_CLOSED_AMOUNTS_SQL = _CUR + f"""
SELECT CAST(date_trunc('month', timezone('UTC', cd)) AS DATE) AS close_month,
       stage AS outcome, CAST(count(*) AS BIGINT) AS deals,
       CAST(sum(amt) AS DECIMAL(38,6)) AS amount_total
FROM (SELECT {sql.prop('dealstage')} AS stage, {sql.iso_ts(sql.prop('closedate'))} AS cd,
             {sql.amount(sql.prop('amount'))} AS amt FROM cur)
WHERE stage IN ('closedwon', 'closedlost') AND cd IS NOT NULL
GROUP BY 1, 2"""

# Sales cycle length of closed deals per pipeline and outcome.
DEAL_CYCLE_DAYS_SQL = _CUR + f"""
SELECT pipeline, stage AS outcome, CAST(count(*) AS BIGINT) AS deals,
       avg(d) AS avg_days, min(d) AS min_days, max(d) AS max_days
FROM (SELECT {sql.prop('pipeline')} AS pipeline, {sql.prop('dealstage')} AS stage,
             (epoch_us({sql.iso_ts(sql.prop('closedate'))})
              - epoch_us({sql.iso_ts(sql.prop('createdate'))})) / 86400000000.0 AS d
      FROM cur)
WHERE stage IN ('closedwon', 'closedlost') AND d IS NOT NULL
GROUP BY pipeline, stage"""

# Current deals far from their pipeline's median amount.
AMOUNT_OUTLIER_FLAGS_SQL = _CUR + f"""
, a AS (SELECT id, {sql.prop('pipeline')} AS pipeline, {sql.amount(sql.prop('amount'))} AS amount
        FROM cur),
priced AS (SELECT * FROM a WHERE amount IS NOT NULL),
med AS (SELECT pipeline, quantile_cont(CAST(amount AS DOUBLE), 0.5) AS median_amount
        FROM priced GROUP BY pipeline),
dev AS (SELECT priced.*, med.median_amount,
               abs(CAST(priced.amount AS DOUBLE) - med.median_amount) AS abs_dev
        FROM priced JOIN med ON priced.pipeline IS NOT DISTINCT FROM med.pipeline),
mad AS (SELECT pipeline, quantile_cont(abs_dev, 0.5) AS mad FROM dev GROUP BY pipeline)
SELECT dev.id, dev.pipeline, dev.amount, dev.median_amount, mad.mad,
       dev.abs_dev / mad.mad AS score
FROM dev JOIN mad ON dev.pipeline IS NOT DISTINCT FROM mad.pipeline
WHERE mad.mad > 0 AND dev.abs_dev > 5 * mad.mad"""

# Current, open and total amount per owner and pipeline.
OWNER_DEAL_TOTALS_SQL = _CUR + f"""
SELECT owner, pipeline, CAST(count(*) AS BIGINT) AS deals,
       CAST(count(*) FILTER (WHERE stage IS NULL OR stage NOT IN ('closedwon', 'closedlost'))
            AS BIGINT) AS open_deals,
       CAST(sum(amt) AS DECIMAL(38,6)) AS amount_total
FROM (SELECT {sql.prop('owner_id')} AS owner, {sql.prop('pipeline')} AS pipeline,
             {sql.prop('dealstage')} AS stage, {sql.amount(sql.prop('amount'))} AS amt FROM cur)
GROUP BY owner, pipeline"""

# Deliveries, distinct versions and distinct deals per UTC day.
DAILY_CHANGE_COUNTS_SQL = """
SELECT CAST(timezone('UTC', updated_at) AS DATE) AS day,
       CAST(count(*) AS BIGINT) AS deliveries,
       CAST(count(DISTINCT (id, updated_at)) AS BIGINT) AS versions,
       CAST(count(DISTINCT id) AS BIGINT) AS deals
FROM deal_records WHERE updated_at IS NOT NULL GROUP BY 1"""

# The ten deals with the most versions.
MOST_UPDATED_DEALS_SQL = """
SELECT id, CAST(rank AS INTEGER) AS rank, versions, deliveries FROM (
  SELECT id, versions, deliveries,
         row_number() OVER (ORDER BY versions DESC, id) AS rank
  FROM (SELECT id, CAST(count(DISTINCT updated_at) AS BIGINT) AS versions,
               CAST(count(*) AS BIGINT) AS deliveries
        FROM deal_records WHERE updated_at IS NOT NULL GROUP BY id))
WHERE rank <= 10"""

# Reporting-ready current deals with option labels.
DEALS_REPORT_READY_SQL = _CUR + f"""
, opts AS (
  SELECT name, o.value AS value, o.label AS label, o.display_order AS display_order
  FROM (SELECT name, unnest(options) AS o FROM property_definitions
        WHERE object_type = 'deals' AND name IN ('pipeline', 'dealstage', 'dealtype'))
),
lab AS (
  SELECT name, value, label FROM (
    SELECT *, row_number() OVER (PARTITION BY name, value ORDER BY display_order, label) AS rn
    FROM opts) WHERE rn = 1
),
c AS (
  SELECT id, {sql.prop('dealname')} AS dealname, {sql.prop('pipeline')} AS pipeline,
         {sql.prop('dealstage')} AS dealstage, {sql.prop('dealtype')} AS dealtype,
         {sql.amount(sql.prop('amount'))} AS amount,
         {sql.iso_ts(sql.prop('createdate'))} AS createdate,
         {sql.iso_ts(sql.prop('closedate'))} AS closedate, updated_at
  FROM cur
)
SELECT c.id, c.dealname, c.pipeline, lp.label AS pipeline_label, c.dealstage,
       ls.label AS stage_label, c.dealtype, lt.label AS dealtype_label, c.amount,
       c.createdate, c.closedate, c.updated_at
FROM c
LEFT JOIN lab lp ON lp.name = 'pipeline' AND lp.value = c.pipeline
LEFT JOIN lab ls ON ls.name = 'dealstage' AND ls.value = c.dealstage
LEFT JOIN lab lt ON lt.name = 'dealtype' AND lt.value = c.dealtype"""
