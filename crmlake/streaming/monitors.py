"""Streaming monitors: first deliveries of each deal version, and hourly
request metrics of the page request log."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmlake.session import work_dir
from crmlake.sinks.files import committed_snapshots, publish_snapshot
from crmlake.streaming.sources import read_table_stream
from crmlake.streaming.upserts import read_changes

FIRST_DELIVERY_COLUMNS = ["id", "updated_at", "run_id", "page_no", "pos"]


def first_deliveries(changes: DataFrame) -> DataFrame:
    """Reduce emitted first-delivery updates to one row per version."""
    agg = changes.groupBy("id", "updated_at").agg(F.min("first").alias("first"))
    return agg.select("id", "updated_at", "first.run_id", "first.page_no", "first.pos")


def streaming_dedup_deliveries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """One row per deal version from the record stream: its earliest delivery.

    A streaming aggregation keeps the earliest (run_id, page_no, pos) per
    (id, updated_at) in the state store, so a late delivery that is earlier
    in that order still wins. Each batch appends only the versions it
    changed, under its own batch folder, committed by its marker; reading the
    committed folders and keeping the earliest row per version gives the
    result. A replayed batch rewrites its own folder only.
    """
    out = output_dir or work_dir(spark, "streaming_dedup_deliveries")
    changes_root = os.path.join(out, "changes")
    stream = read_table_stream(spark, data_dir, "deal_records", max_files_per_trigger)
    firsts = (
        stream.where(F.col("updated_at").isNotNull())
        .groupBy("id", "updated_at")
        .agg(F.min(F.struct("run_id", "page_no", "pos")).alias("first"))
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        publish_snapshot(batch, changes_root, batch_id)

    query = (
        firsts.writeStream.outputMode("update")
        .foreachBatch(handle)
        .option("checkpointLocation", os.path.join(out, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    changes = read_changes(spark, changes_root)
    if changes is None:
        changes = spark.createDataFrame([], firsts.schema)
    return first_deliveries(changes)


def hourly_request_metrics(fetches: DataFrame) -> DataFrame:
    """Requests, failures and reported records per UTC hour of fetched_at."""
    return (
        fetches.groupBy(F.window("fetched_at", "1 hour").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_if(F.col("status") != 200).alias("failed"),
            F.sum(F.coalesce(F.col("n_results"), F.lit(0))).cast("bigint").alias("records_reported"),
        )
        .select(F.col("w.start").alias("window_start"), "requests", "failed", "records_reported")
    )


def streaming_request_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Hourly request metrics of the page request log, read as a stream.

    No watermark is set, so no row is dropped as late; the state holds one
    row per hour. Each batch publishes the complete result as a snapshot.
    """
    out = output_dir or work_dir(spark, "streaming_request_metrics")
    root = os.path.join(out, "metrics")
    stream = read_table_stream(spark, data_dir, "page_fetches", max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        publish_snapshot(batch, root, batch_id)

    query = (
        hourly_request_metrics(stream)
        .writeStream.outputMode("complete")
        .foreachBatch(handle)
        .option("checkpointLocation", os.path.join(out, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    snaps = committed_snapshots(spark, root)
    if not snaps:
        return hourly_request_metrics(spark.createDataFrame([], stream.schema))
    return spark.read.parquet(snaps[-1])


# --- reference SQL ------------------------------------------------------------

# The earliest delivery of every deal version.
STREAMING_DEDUP_DELIVERIES_SQL = """
SELECT id, updated_at, run_id, page_no, pos FROM (
  SELECT *, row_number() OVER (PARTITION BY id, updated_at ORDER BY run_id, page_no, pos) AS rn
  FROM deal_records WHERE updated_at IS NOT NULL)
WHERE rn = 1"""

# Requests, failures and reported records per UTC hour.
STREAMING_REQUEST_METRICS_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, fetched_at) AS window_start,
       CAST(count(*) AS BIGINT) AS requests,
       CAST(count(*) FILTER (WHERE status <> 200) AS BIGINT) AS failed,
       CAST(sum(coalesce(n_results, 0)) AS BIGINT) AS records_reported
FROM page_fetches GROUP BY 1"""
