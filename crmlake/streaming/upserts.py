"""Incremental upserts of current-state tables from record streams.

The merge rules reduce to aggregates per key that do not depend on arrival
order, so Structured Streaming's state store keeps them: each micro-batch
updates the aggregates of the keys it touches, and the sink writes only
those keys' resulting rows, as a change folder named by the batch id. The
current table is the base table with each key's row from its latest change
folder laid over it. A batch costs work in proportion to what it touches,
not to the size of the table.

The stream's checkpoint records which files each batch read and the state
after it; a batch replayed after a failure rewrites its own change folder,
so its effect is applied exactly once. A change folder counts only once its
``_SUCCESS`` marker is written, so readers never see a half-written batch.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crmlake.functions import parse_amount
from crmlake.operators.latest import pick_per_key
from crmlake.plans import sqlparts as sql
from crmlake.plans.common import non_blank_id
from crmlake.schemas import CONTACTS_TABLE, DEALS_CURRENT
from crmlake.session import work_dir, written
from crmlake.sinks.files import committed_snapshots, publish_snapshot
from crmlake.sources.contact_pages import bad_pages, page_records, with_contact_properties
from crmlake.sources.tables import deal_property, read_deals_current
from crmlake.streaming.sources import read_table_stream

DEAL_FIELDS = ["dealname", "amount", "pipeline", "updated_at"]


# --- deals --------------------------------------------------------------------


def deal_candidates(records: DataFrame) -> DataFrame:
    """Per id, the two rows the run-ordered merge can end with.

    Applying runs in ascending run_id order, each reduced to one row per id
    (greatest version, nulls last, ties to the smallest page and position),
    with the rule "insert if unseen, else take a strictly newer non-null
    version", leaves per id: the starting row when its version is null,
    else the newest candidate if it is newer, ties going to the earliest
    run. The starting row is the stored one, or for an unseen id its
    earliest run's row. So two aggregates suffice: ``first`` (the earliest
    run's row) and ``best`` (the newest non-null version, earliest on ties).
    Both are associative, so they can be combined map-side and kept in a
    streaming state store.
    """
    rows = records.where(~F.col("archived") & non_blank_id()).select(
        "id",
        "run_id",
        "page_no",
        "pos",
        deal_property("dealname").alias("dealname"),
        parse_amount(deal_property("amount")).alias("amount"),
        deal_property("pipeline").alias("pipeline"),
        "updated_at",
    )
    v = F.col("updated_at")
    payload = F.struct(*[F.col(c) for c in DEAL_FIELDS])
    first_order = F.struct(
        F.col("run_id"), v.isNull(), -F.unix_micros(v), F.col("page_no"), F.col("pos")
    )
    best_order = F.when(
        v.isNotNull(), F.struct(v, -F.col("run_id"), -F.col("page_no"), -F.col("pos"))
    )
    return rows.groupBy("id").agg(
        F.min_by(payload, first_order).alias("first"), F.max_by(payload, best_order).alias("best")
    )


def _resolve(stored: Column, first: Column, best: Column) -> tuple[Column, Column]:
    """The merged row, and whether it differs from the stored one."""
    start = F.coalesce(stored, first)
    newer = (
        start.updated_at.isNotNull() & best.isNotNull() & (best.updated_at > start.updated_at)
    )
    changed = stored.isNull() | newer
    return F.when(newer, best).otherwise(start), changed


def _stored(table: DataFrame) -> DataFrame:
    return table.select("id", F.struct(*[F.col(c) for c in DEAL_FIELDS]).alias("stored"))


def merge_deal_runs(state: DataFrame, batch: DataFrame) -> DataFrame:
    """The whole table after merging a batch of deal records into ``state``,
    each extraction run applied in ascending run_id order."""
    m = deal_candidates(batch).join(_stored(state), "id", "full_outer")
    final, _ = _resolve(F.col("stored"), F.col("first"), F.col("best"))
    return m.select("id", final.alias("f")).select(
        "id", *[F.col(f"f.{c}").alias(c) for c in DEAL_FIELDS]
    )


def deal_changes(candidates: DataFrame, base: DataFrame) -> DataFrame:
    """The rows that differ from ``base`` for the ids in ``candidates``.

    Only the touched ids are looked up in the base table (a semi-join on the
    small candidate side), so the base is scanned but never shuffled whole.
    """
    touched = base.join(candidates.select("id"), "id", "left_semi")
    m = candidates.join(_stored(touched), "id", "left")
    final, changed = _resolve(F.col("stored"), F.col("first"), F.col("best"))
    return m.where(changed).select("id", final.alias("f")).select(
        "id", *[F.col(f"f.{c}").alias(c) for c in DEAL_FIELDS]
    )


def read_changes(spark: SparkSession, root: str, after: int = -1) -> DataFrame | None:
    """The committed change folders under ``root`` with their batch id ``v``,
    those later than batch ``after``."""
    paths = [p for p in committed_snapshots(spark, root) if int(p.rpartition("=")[2]) > after]
    if not paths:
        return None
    return spark.read.option("basePath", root).parquet(*paths)


def current_table(spark: SparkSession, base: DataFrame, root: str, key: str = "id", after: int = -1) -> DataFrame:
    """The base table with each key's row from its latest change laid over it.

    ``after`` is the last batch that the base already holds.
    """
    columns = base.columns
    changes = read_changes(spark, root, after)
    if changes is None:
        return base
    latest = pick_per_key(changes, [key], [F.col("v")], [c for c in columns if c != key])
    return base.join(latest.select(key), key, "left_anti").unionByName(latest.select(*columns))


def compact(
    spark: SparkSession, base: DataFrame, changes_root: str, output_root: str, version: str | int
) -> str:
    """Write the current table (base plus latest changes) as a new base
    snapshot under ``output_root`` and return its path.

    Readers of the new base pass the stream's latest batch as ``after`` to
    ``current_table`` and so skip the change folders that the base holds; the
    stream itself keeps its state and carries on.
    """
    return publish_snapshot(current_table(spark, base, changes_root), output_root, version)


def _run_available(stream: DataFrame, handler, checkpoint: str, mode: str = "update") -> None:
    query = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def upsert_deal_stream(
    spark: SparkSession,
    stream: DataFrame,
    base: DataFrame,
    changes_root: str,
    checkpoint: str,
) -> DataFrame:
    """Run the incremental deal upsert over everything available in
    ``stream`` and return the current table."""
    base = base.select(*DEALS_CURRENT.names)

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Used twice in the merge; written first, so that the stream's stages run once.
        publish_snapshot(deal_changes(written(batch, "upsert_batch"), base), changes_root, batch_id)

    _run_available(deal_candidates(stream), handle, checkpoint)
    return current_table(spark, base, changes_root)


def incremental_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep the current deals table up to date from the deal record stream,
    starting from the stored current deals table."""
    out = output_dir or work_dir(spark, "incremental_upsert")
    stream = read_table_stream(spark, data_dir, "deal_records", max_files_per_trigger)
    return upsert_deal_stream(
        spark,
        stream,
        read_deals_current(spark, data_dir),
        os.path.join(out, "changes"),
        os.path.join(out, "checkpoint"),
    )


# --- contacts -----------------------------------------------------------------

CONTACT_FIELDS = [c for c in CONTACTS_TABLE.names if c != "id"]


def contact_latest(pages: DataFrame) -> DataFrame:
    """Per contact id, the newest version (ties to the smallest page_id, then
    position), as an aggregate that does not depend on arrival order."""
    recs = with_contact_properties(page_records(pages)).where(F.col("updated_at").isNotNull())
    rank = F.struct(F.col("updated_at"), -F.col("page_id"), -F.col("pos"))
    latest = recs.groupBy("id").agg(
        F.max_by(F.struct(*[F.col(c) for c in CONTACT_FIELDS]), rank).alias("c")
    )
    return latest.select("id", *[F.col(f"c.{c}").alias(c) for c in CONTACT_FIELDS])


def merge_contacts(state: DataFrame, pages: DataFrame) -> DataFrame:
    """The contacts table after a batch of pages: a stored contact is replaced
    only by a newer version."""
    new = contact_latest(pages).select("id", F.struct(*CONTACT_FIELDS).alias("n"))
    old = state.select("id", F.struct(*CONTACT_FIELDS).alias("s"))
    m = new.join(old, "id", "full_outer")
    take_new = F.col("s").isNull() | (
        F.col("n").isNotNull() & (F.col("n.updated_at") > F.col("s.updated_at"))
    )
    final = F.when(take_new, F.col("n")).otherwise(F.col("s"))
    return m.select("id", final.alias("f")).select("id", *[F.col(f"f.{c}").alias(c) for c in CONTACT_FIELDS])


def streaming_contacts_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep the current contacts table up to date from the contact page stream.

    Two queries read the stream: one sets aside pages whose body cannot be
    used, the other keeps each contact's newest version in the state store
    and writes the contacts each batch changed.
    """
    out = output_dir or work_dir(spark, "streaming_contacts_upsert")
    changes_root = os.path.join(out, "changes")
    stream = read_table_stream(spark, data_dir, "contact_pages", max_files_per_trigger)

    set_aside = (
        bad_pages(stream)
        .writeStream.format("json")
        .option("path", os.path.join(out, "bad_pages"))
        .option("checkpointLocation", os.path.join(out, "checkpoint_bad_pages"))
        .trigger(availableNow=True)
        .start()
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        publish_snapshot(batch, changes_root, batch_id)

    _run_available(contact_latest(stream), handle, os.path.join(out, "checkpoint"))
    set_aside.awaitTermination()
    empty = spark.createDataFrame([], CONTACTS_TABLE)
    return current_table(spark, empty, changes_root).select(*CONTACTS_TABLE.names)


# --- reference SQL ------------------------------------------------------------

# The current deals table after merging every run, in run order, into the
# stored table: per id, the stored row (or the earliest run's row for a new
# id) unless a strictly newer non-null version arrived, the earliest such
# run winning ties.
INCREMENTAL_UPSERT_SQL = f"""
WITH r AS (
  SELECT id, run_id, page_no, pos, properties['dealname'] AS dealname,
         {sql.amount("properties['amount']")} AS amount, properties['pipeline'] AS pipeline, updated_at
  FROM deal_records WHERE NOT archived AND id IS NOT NULL AND length({sql.strip('id')}) > 0),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id
        ORDER BY run_id, updated_at DESC NULLS LAST, page_no, pos) AS rn FROM r) WHERE rn = 1),
b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id
        ORDER BY updated_at DESC, run_id, page_no, pos) AS rn FROM r WHERE updated_at IS NOT NULL)
      WHERE rn = 1),
s AS (
  SELECT coalesce(t.id, f.id) AS id,
    CASE WHEN t.id IS NOT NULL THEN t.dealname ELSE f.dealname END AS dealname,
    CASE WHEN t.id IS NOT NULL THEN t.amount ELSE f.amount END AS amount,
    CASE WHEN t.id IS NOT NULL THEN t.pipeline ELSE f.pipeline END AS pipeline,
    CASE WHEN t.id IS NOT NULL THEN t.updated_at ELSE f.updated_at END AS updated_at
  FROM deals_current t FULL OUTER JOIN f ON t.id = f.id)
SELECT s.id,
  CASE WHEN newer THEN b.dealname ELSE s.dealname END AS dealname,
  CASE WHEN newer THEN b.amount ELSE s.amount END AS amount,
  CASE WHEN newer THEN b.pipeline ELSE s.pipeline END AS pipeline,
  CASE WHEN newer THEN b.updated_at ELSE s.updated_at END AS updated_at
FROM (SELECT s.*, s.updated_at IS NOT NULL AND b.updated_at IS NOT NULL
             AND b.updated_at > s.updated_at AS newer, b.id AS bid FROM s LEFT JOIN b ON b.id = s.id) s
LEFT JOIN b ON b.id = s.id"""
