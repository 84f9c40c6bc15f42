"""Deal load jobs: cleaning to the staging layout, the full load with its
newer-wins merge, rebuilding the target, the merge's change set, exports
and the extract's preview and counts."""

from __future__ import annotations

import os
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmlake.functions import parse_amount, parse_iso_timestamp, utc_date
from crmlake.operators.latest import latest_per_key, pick_per_key
from crmlake.operators.merge import change_set, outcome_counts, upsert
from crmlake.operators.shape import conform, discover_keys, flatten_properties, to_json_columns
from crmlake.plans import sqlparts as sql
from crmlake.plans.common import ARRIVAL, contact_records, non_blank_id
from crmlake.schemas import (
    DEAL_DEFAULT_PROPERTIES,
    DEAL_PROPERTIES,
    DEAL_STAGING,
    DEALS_CURRENT,
    STAGING_PROPERTY_FIELDS,
)
from crmlake.session import work_dir
from crmlake.sinks.files import append_staging, committed_snapshots, publish_snapshot, read_csv, write_csv, write_json
from crmlake.sources.json_export import read_deals_json
from crmlake.sources.tables import (
    deal_property,
    read_contact_pages,
    read_deal_records,
    read_deals_current,
)

MERGE_COLUMNS = ("dealname", "amount", "pipeline")


# --- cleaning -------------------------------------------------------------


def clean_deals(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Conform non-archived deal records to the 20-column staging layout.

    The envelope is kept as delivered; each staging property becomes a
    column (absent key: null). ``amount`` is read by the decimal rule and
    ``createdate`` by the ISO-8601 rule; bad values become null. ``keep``
    names extra columns to carry after the 20 (such as arrival order).
    """
    active = records.where(~F.col("archived"))
    keys = [f.name for f in STAGING_PROPERTY_FIELDS]
    flat = flatten_properties(active, keys)
    typed = flat.withColumn("amount", parse_amount("amount")).withColumn(
        "createdate", parse_iso_timestamp("createdate")
    )
    return conform(typed, DEAL_STAGING, keep=keep)


def deals_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-archived deal records in the 20-column staging layout."""
    return clean_deals(read_deal_records(spark, data_dir))


# --- the full load ----------------------------------------------------------


def merge_source(staged: DataFrame) -> DataFrame:
    """Staged rows reduced to one per id for the merge.

    Rows with a null or blank id never reach the merge. Per id the greatest
    ``updated_at`` wins, null versions last, ties to the earliest load and
    delivery.
    """
    tiebreak = tuple(c for c in ("load_seq", *ARRIVAL) if c in staged.columns)
    valid = staged.where(non_blank_id())
    latest = latest_per_key(
        valid, "id", "updated_at", tiebreak, columns=[*MERGE_COLUMNS, "updated_at"]
    )
    return latest.select(*DEALS_CURRENT.names)


def rejected_ids(cleaned: DataFrame) -> DataFrame:
    """Cleaned rows the load refuses because their id is null or blank."""
    return cleaned.where(~non_blank_id())


def sync_deals(
    spark: SparkSession,
    records: DataFrame,
    target: DataFrame,
    output_dir: str,
    load_seq: int | None = None,
) -> DataFrame:
    """Run the full load and return the published final table.

    Steps: clean the records to the staging layout and append them to the
    staging table under ``output_dir/staging`` with a load sequence; list
    the staged rows with a null or blank id in a quarantine folder; reduce
    the other staged rows to one per id; merge them into ``target`` (newer
    version wins); publish the result as a new snapshot under
    ``output_dir/final``. The records are read once. A later load into the same
    folder starts from the last snapshot there instead of ``target``, and reads
    only its own staged rows.
    """
    load_seq = int(time.time() * 1000) if load_seq is None else load_seq
    staging_path = os.path.join(output_dir, "staging")
    append_staging(clean_deals(records, keep=tuple(ARRIVAL)), staging_path, load_seq)
    staged = spark.read.parquet(staging_path).where(F.col("load_seq") == load_seq)
    final_root = os.path.join(output_dir, "final")
    earlier = [p for p in committed_snapshots(spark, final_root) if not p.endswith(f"v={load_seq}")]
    if earlier:
        target = spark.read.schema(DEALS_CURRENT).parquet(earlier[-1])
    # The quarantine reads only the id and arrival columns of the staged rows.
    rejected = rejected_ids(staged).select(
        "load_seq", *ARRIVAL, "id"
    )
    write_json(rejected, os.path.join(output_dir, "rejected", f"load_seq={load_seq}"), skip_empty=False)
    final = upsert(target.select(*DEALS_CURRENT.names), merge_source(staged), columns=MERGE_COLUMNS)
    path = publish_snapshot(final, final_root, load_seq)
    return spark.read.schema(DEALS_CURRENT).parquet(path)


def deals_sync(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Full load of all delivered deal records into the current deals table."""
    out = output_dir or work_dir(spark, "deals_sync")
    return sync_deals(
        spark, read_deal_records(spark, data_dir), read_deals_current(spark, data_dir), out
    )


def deals_rebuild(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Rebuild the current deals table from the delivered records alone."""
    out = output_dir or work_dir(spark, "deals_rebuild")
    empty = spark.createDataFrame([], DEALS_CURRENT)
    return sync_deals(spark, read_deal_records(spark, data_dir), empty, out)


def _source_and_target(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    cleaned = clean_deals(read_deal_records(spark, data_dir), keep=tuple(ARRIVAL))
    return merge_source(cleaned), read_deals_current(spark, data_dir)


def merge_change_set(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The rows a full load writes: inserts and updates, applied to the target.

    The change set is written to ``output_dir/changes``. The target with these
    rows applied is published as one snapshot under ``output_dir/final``, which
    readers see whole or not at all.
    """
    out = output_dir or work_dir(spark, "merge_change_set")
    source, target = _source_and_target(spark, data_dir)
    found = change_set(target, source, columns=MERGE_COLUMNS)
    path = os.path.join(out, "changes")
    found.write.parquet(path)
    changes = spark.read.schema(found.schema).parquet(path)
    stays = target.select(*DEALS_CURRENT.names).join(changes.select("id"), "id", "left_anti")
    publish_snapshot(stays.unionByName(changes.select(*DEALS_CURRENT.names)), os.path.join(out, "final"), 1)
    return changes


def merge_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the full load treats each deal: inserted, updated, kept, target only."""
    source, target = _source_and_target(spark, data_dir)
    return outcome_counts(target, source)


# --- extract exports ----------------------------------------------------------

EXPORT_KEYS = DEAL_PROPERTIES + DEAL_DEFAULT_PROPERTIES


def select_properties(records: DataFrame, keys: list[str]) -> DataFrame:
    """Keep only the listed keys of the property bag."""
    return records.withColumn(
        "properties", F.map_filter("properties", lambda k, v: k.isin(keys))
    )


def deal_json_export(records: DataFrame, keys: list[str] = EXPORT_KEYS) -> DataFrame:
    """Non-archived deals as nested export documents: the envelope without
    its two timestamps, the property bag limited to the requested keys."""
    active = select_properties(records.where(~F.col("archived")), keys)
    return active.select(
        "archived",
        "archived_at",
        "associations",
        "id",
        "object_write_trace_id",
        "properties",
        "properties_with_history",
    )


def deal_csv_export(records: DataFrame, keys: list[str] = EXPORT_KEYS) -> DataFrame:
    """Non-archived deals flattened: envelope columns, then one
    ``properties.<key>`` column per requested key."""
    active = records.where(~F.col("archived"))
    flat = flatten_properties(active, keys, prefix="properties.", keep_map=False)
    return flat.drop(*ARRIVAL)


def deals_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, keys: list[str] = EXPORT_KEYS
) -> DataFrame:
    """Write the deal extract as a flattened CSV folder and a nested JSON
    folder, and return the CSV read back. ``keys`` are the properties wanted.

    Nothing is written when no deal qualifies; the result is then empty.
    Nested envelope fields are written to the CSV as JSON text.
    """
    out = output_dir or work_dir(spark, "deals_extract")
    records = read_deal_records(spark, data_dir)
    flat = to_json_columns(deal_csv_export(records, keys))
    write_json(deal_json_export(records, keys), os.path.join(out, "deals_json"))
    csv_path = os.path.join(out, "deals_csv")
    if not write_csv(flat, csv_path):
        return spark.createDataFrame([], flat.schema)
    return read_csv(spark, csv_path, flat.schema)


# Columns of the reloaded export: scalar envelope fields, then the nested ones.
RELOAD_COLUMNS = [
    "archived",
    "archived_at",
    "id",
    "object_write_trace_id",
    "properties",
    "associations",
    "properties_with_history",
]


def reload_deals_json(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Export the deals as JSON, then load the export back with its declared
    schema, as the loader does instead of calling the service again."""
    out = output_dir or work_dir(spark, "reload_deals_json")
    path = os.path.join(out, "deals_json")
    write_json(deal_json_export(read_deal_records(spark, data_dir)), path, skip_empty=False)
    return read_deals_json(spark, path).select(*RELOAD_COLUMNS)


# --- preview and counts ------------------------------------------------------


def preview_head(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` non-archived deal deliveries in arrival order."""
    records = read_deal_records(spark, data_dir).where(~F.col("archived"))
    return records.orderBy(*ARRIVAL).limit(n).select(
        *ARRIVAL,
        "id",
        "updated_at",
        deal_property("dealname").alias("dealname"),
        deal_property("amount").alias("amount"),
        deal_property("dealstage").alias("dealstage"),
    )


def last_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last non-archived deal delivered, as the single-record export held."""
    records = read_deal_records(spark, data_dir).where(~F.col("archived"))
    cols = ["id", "archived", "archived_at", "object_write_trace_id", "properties"]
    last = records.withColumn("_k", F.lit(0))
    picked = pick_per_key(last, ["_k"], [F.col(c) for c in ARRIVAL], cols)
    return picked.where(F.col("id").isNotNull()).select(*cols)


def count_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-archived records delivered per object type, repeats counted."""
    deals = read_deal_records(spark, data_dir).where(~F.col("archived"))
    contacts = contact_records(read_contact_pages(spark, data_dir)).where(~F.col("archived"))
    d = deals.agg(F.count(F.lit(1)).alias("records")).select(F.lit("deals").alias("object_type"), "records")
    c = contacts.agg(F.count(F.lit(1)).alias("records")).select(
        F.lit("contacts").alias("object_type"), "records"
    )
    return d.unionByName(c)


def deal_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered deal record with the UTC dates of creation and version."""
    records = read_deal_records(spark, data_dir)
    return records.select(
        *ARRIVAL,
        "id",
        utc_date("created_at").alias("created_date"),
        utc_date("updated_at").alias("updated_date"),
    )


def flatten_discovered_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal records with one text column ``properties.<key>`` per property key found in the data.

    The key list is discovered first (one aggregation; only the distinct
    keys reach the driver), then the records are flattened in one projection.
    """
    records = read_deal_records(spark, data_dir)
    keys = discover_keys(records)
    base = records.select(*ARRIVAL, "id", "archived", "created_at", "updated_at", "properties")
    return flatten_properties(base, keys, prefix="properties.", keep_map=False)


# --- reference SQL ------------------------------------------------------------

_MERGE_CTES = f"""
src AS (
  SELECT id, dealname, amount, pipeline, updated_at FROM (
    SELECT id, {sql.prop('dealname')} AS dealname, {sql.amount(sql.prop('amount'))} AS amount,
           {sql.prop('pipeline')} AS pipeline, updated_at,
           row_number() OVER (PARTITION BY id
             ORDER BY updated_at DESC NULLS LAST, run_id, page_no, pos) AS rn
    FROM deal_records
    WHERE NOT archived AND id IS NOT NULL AND length({sql.strip('id')}) > 0)
  WHERE rn = 1
),
m AS (
  SELECT coalesce(s.id, t.id) AS id,
    CASE WHEN t.id IS NULL THEN 'insert'
         WHEN s.id IS NULL THEN 'target_only'
         WHEN s.updated_at IS NOT NULL AND t.updated_at IS NOT NULL
              AND s.updated_at > t.updated_at THEN 'update'
         ELSE 'kept' END AS outcome,
    s.dealname AS s_dealname, s.amount AS s_amount, s.pipeline AS s_pipeline,
    s.updated_at AS s_updated_at,
    t.dealname AS t_dealname, t.amount AS t_amount, t.pipeline AS t_pipeline,
    t.updated_at AS t_updated_at
  FROM src s FULL OUTER JOIN {{target}} t ON s.id = t.id
)"""

_MERGED_COLUMNS = ",\n".join(
    f"  CASE WHEN outcome IN ('insert', 'update') THEN s_{c} ELSE t_{c} END AS {c}"
    for c in ("dealname", "amount", "pipeline", "updated_at")
)

# The current deals table after the full load.
DEALS_SYNC_SQL = (
    "WITH" + _MERGE_CTES.replace("{target}", "deals_current")
    + "\nSELECT id,\n" + _MERGED_COLUMNS + "\nFROM m"
)

# The current deals table rebuilt from the records alone.
DEALS_REBUILD_SQL = (
    "WITH" + _MERGE_CTES.replace("{target}", "(SELECT * FROM deals_current WHERE false)")
    + "\nSELECT id,\n" + _MERGED_COLUMNS + "\nFROM m"
)

# The rows the full load inserts or updates, with the values written.
MERGE_CHANGE_SET_SQL = (
    "WITH" + _MERGE_CTES.replace("{target}", "deals_current")
    + """
SELECT id, outcome AS action, s_dealname AS dealname, s_amount AS amount,
       s_pipeline AS pipeline, s_updated_at AS updated_at
FROM m WHERE outcome IN ('insert', 'update')"""
)

# Number of ids per merge outcome, all four outcomes present.
MERGE_OUTCOME_COUNTS_SQL = (
    "WITH" + _MERGE_CTES.replace("{target}", "deals_current")
    + """
SELECT o.label AS outcome, CAST(count(m.id) AS BIGINT) AS ids
FROM (VALUES ('insert', 'inserted'), ('update', 'updated'), ('kept', 'kept'),
             ('target_only', 'target_only')) o(code, label)
LEFT JOIN m ON m.outcome = o.code
GROUP BY o.label"""
)

# The first five non-archived deliveries in arrival order.
PREVIEW_HEAD_SQL = f"""
SELECT run_id, page_no, pos, id, updated_at, {sql.prop('dealname')} AS dealname,
       {sql.prop('amount')} AS amount, {sql.prop('dealstage')} AS dealstage
FROM deal_records WHERE NOT archived
ORDER BY run_id, page_no, pos LIMIT 5"""

# Non-archived records delivered per object type.
COUNT_RECORDS_SQL = (
    "WITH" + sql.CONTACT_RECORDS
    + """
SELECT 'deals' AS object_type, CAST(count(*) AS BIGINT) AS records
FROM deal_records WHERE NOT archived
UNION ALL
SELECT 'contacts', CAST(count(*) AS BIGINT) FROM crec WHERE NOT archived"""
)

# UTC dates of creation and version of every delivered record.
DEAL_DATES_SQL = """
SELECT run_id, page_no, pos, id,
       CAST(timezone('UTC', created_at) AS DATE) AS created_date,
       CAST(timezone('UTC', updated_at) AS DATE) AS updated_date
FROM deal_records"""
