"""Streaming alerts over deal records: deals that nobody touches any more,
and deals that are delivered far too often."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crmlake.operators.neighbors import with_neighbors
from crmlake.session import work_dir
from crmlake.sinks.files import committed_snapshots, publish_snapshot
from crmlake.sources.tables import deal_property
from crmlake.streaming.sources import read_table_stream
from crmlake.streaming.upserts import read_changes

CLOSED_STAGES = ("closedwon", "closedlost")
STUCK_DAYS = 30
# Ids counted in the sketch of frequent ones. The counts are off by less than
# 3.5 in this number of all rows.
TRACKED = 50_000


def _run(stream: DataFrame, out: str, handle: Callable[[DataFrame, int], object], mode: str = "append") -> None:
    """Hand over all rows that have arrived since the last run, recording progress under ``out``."""
    query = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(lambda batch, batch_id: handle(batch, batch_id) and None)
        .option("checkpointLocation", os.path.join(out, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stuck_deals(versions: DataFrame, days: int = STUCK_DAYS) -> DataFrame:
    """Open deal versions that no other version followed within ``days`` days.

    ``versions`` has one row per ``id, updated_at`` with ``archived, dealstage``. The
    newest version of any deal says how far time has come.
    """
    end = versions.agg(F.max("updated_at").alias("_end"))
    open_ = ~F.col("archived") & ~F.coalesce(F.col("dealstage").isin(*CLOSED_STAGES), F.lit(False))
    due = F.timestamp_micros(F.unix_micros("updated_at") + days * 86_400_000_000)
    followed = with_neighbors(versions, "id", "updated_at", [], prev=False, next=True)
    return (
        followed.withColumn("alert_at", due)
        .crossJoin(F.broadcast(end))  # one row
        .where(open_ & (F.coalesce("next_updated_at", "_end") >= F.col("alert_at")) & (F.col("_end") >= F.col("alert_at")))
        .select("id", F.col("updated_at").alias("last_update"), "alert_at", "dealstage")
    )


def streaming_stuck_deals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Alerts on open deals that had no new version for 30 days, from the record stream.

    The state store keeps the first delivery of every version. Each batch writes
    the versions that it changed, into a folder of its own, so a repeated batch
    only replaces itself. Alerts follow from all versions known so far: a late row
    is never dropped, and withdraws an alert if it shows that the deal was touched.
    """
    out = output_dir or work_dir(spark, "streaming_stuck_deals")
    root = os.path.join(out, "versions")
    firsts = (
        read_table_stream(spark, data_dir, "deal_records", max_files_per_trigger)
        .where(F.col("updated_at").isNotNull())
        .groupBy("id", "updated_at")
        .agg(F.min(F.struct("run_id", "page_no", "pos", "archived", deal_property("dealstage").alias("dealstage"))).alias("first"))
    )
    _run(firsts, out, lambda batch, batch_id: publish_snapshot(batch, root, batch_id), "update")
    changes = read_changes(spark, root)
    if changes is None:
        changes = spark.createDataFrame([], firsts.schema)
    versions = changes.groupBy("id", "updated_at").agg(F.min("first").alias("first"))
    return stuck_deals(versions.select("id", "updated_at", "first.archived", "first.dealstage"))


def streaming_hot_deals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    one_in: int = 1_000,
) -> DataFrame:
    """Deals that make up at least one in ``one_in`` of all deliveries, from the record stream.

    A sketch of the most frequent ids takes the place of a counter for each deal,
    so the memory is the same however many deals there are. Each batch merges its
    own sketch into that of the batch before and writes the result; a repeated
    batch starts from the same one again.
    """
    out = output_dir or work_dir(spark, "streaming_hot_deals")
    root = os.path.join(out, "sketches")

    def merge(batch: DataFrame, batch_id: int) -> None:
        new = batch.agg(F.expr(f"approx_top_k_accumulate(id, {TRACKED})").alias("sketch"), F.count(F.lit(1)).alias("n"))
        before = [p for p in committed_snapshots(batch.sparkSession, root) if int(p.rpartition("=")[2]) < batch_id]
        if before:
            both = new.unionByName(batch.sparkSession.read.parquet(before[-1]))
            new = both.agg(F.expr(f"approx_top_k_combine(sketch, {TRACKED})").alias("sketch"), F.sum("n").alias("n"))
        publish_snapshot(new, root, batch_id)

    _run(read_table_stream(spark, data_dir, "deal_records", max_files_per_trigger).select("id"), out, merge)
    done = committed_snapshots(spark, root)
    if not done:
        schema = [T.StructField("id", T.StringType()), T.StructField("deliveries_approx", T.LongType())]
        return spark.createDataFrame([], T.StructType(schema))
    # Between the share asked for and a tenth below it, the sketch may decide either way.
    most = F.expr(f"approx_top_k_estimate(sketch, {one_in + one_in // 10})")
    found = spark.read.parquet(done[-1]).select("n", F.explode(most).alias("found"))
    return found.where(F.col("found.count") >= 0.95 * F.col("n") / one_in).select(
        F.col("found.item").alias("id"), F.col("found.count").alias("deliveries_approx")
    )


# --- reference SQL ------------------------------------------------------------

# Open deal versions without a successor for 30 days.
STREAMING_STUCK_DEALS_SQL = f"""
WITH ver AS (SELECT id, updated_at, archived, properties['dealstage'] AS dealstage FROM deal_records WHERE updated_at IS NOT NULL
             QUALIFY row_number() OVER (PARTITION BY id, updated_at ORDER BY run_id, page_no, pos) = 1),
nxt AS (SELECT *, lead(updated_at) OVER (PARTITION BY id ORDER BY updated_at) AS following, updated_at + INTERVAL {24 * STUCK_DAYS} HOUR AS alert_at FROM ver)
SELECT id, updated_at AS last_update, alert_at, dealstage FROM nxt
WHERE NOT archived AND coalesce(dealstage, '') NOT IN {CLOSED_STAGES}
  AND (following IS NULL OR following >= alert_at) AND (SELECT max(updated_at) FROM ver) >= alert_at"""
