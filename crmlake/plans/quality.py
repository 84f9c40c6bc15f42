"""Data quality jobs: late and repeated deliveries, rejected and
unparseable values, schema drift, property profiles and value typing."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crmlake.functions import parse_amount, parse_bool, parse_iso_timestamp, strip_ws
from crmlake.operators.dependencies import minimal_dependencies
from crmlake.operators.latest import earliest_delivery_order, newest_version_order, pick_per_key
from crmlake.operators.shape import property_key_counts
from crmlake.plans import sqlparts as sql
from crmlake.plans.common import ARRIVAL, contact_records, current_deals, non_blank_id, with_deal_fields
from crmlake.schemas import CONTACT_PROPERTIES, DEAL_PROPERTIES, STAGING_PROPERTY_FIELDS
from crmlake.session import work_dir, written
from crmlake.sources.tables import (
    deal_property,
    read_contact_pages,
    read_deal_records,
    read_deals_current,
    read_property_definitions,
)


# Runs whose versions of one deal are compared in one task.
RUNS_PER_BLOCK = 500


def set_apart(found: DataFrame, job: str, output_dir: str | None) -> DataFrame:
    """Write a quarantine to its own folder, apart from any load, and return it as written."""
    path = output_dir or work_dir(found.sparkSession, job)
    found.write.parquet(path)
    return found.sparkSession.read.schema(found.schema).parquet(path)


def stale_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries older than a version already delivered in an earlier run.

    A deal may be delivered in nearly every run, so no task reads all runs of
    one deal: the running maximum is taken inside blocks of runs, and the
    maxima of whole blocks are carried over to later ones.
    """
    rows = read_deal_records(spark, data_dir).where(F.col("updated_at").isNotNull())
    per_run = rows.groupBy("id", "run_id").agg(F.max("updated_at").alias("run_max"))
    per_run = per_run.withColumn("block", F.floor(F.col("run_id") / RUNS_PER_BLOCK))
    upto = Window.rowsBetween(Window.unboundedPreceding, -1)
    inside = F.max("run_max").over(upto.partitionBy("id", "block").orderBy("run_id"))
    blocks = per_run.groupBy("id", "block").agg(F.max("run_max").alias("block_max"))
    carried = blocks.select("id", "block", F.max("block_max").over(upto.partitionBy("id").orderBy("block")).alias("carried"))
    before = (
        per_run.withColumn("inside", inside)
        .join(carried, ["id", "block"])
        .select("id", "run_id", F.greatest("inside", "carried").alias("newest_before"))
    )
    joined = rows.join(before, ["id", "run_id"])
    return joined.where(F.col("updated_at") < F.col("newest_before")).select(
        "id", "run_id", "page_no", "pos", "updated_at", "newest_before"
    )


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal versions delivered more than once, with how often and in which runs."""
    rows = read_deal_records(spark, data_dir).where(F.col("updated_at").isNotNull())
    per_run = rows.groupBy("id", "updated_at", "run_id").agg(F.count(F.lit(1)).alias("n"))
    per_version = per_run.groupBy("id", "updated_at").agg(
        F.sum("n").cast("bigint").alias("deliveries"),
        F.count(F.lit(1)).alias("runs"),
        F.min("run_id").alias("first_run"),
        F.max("run_id").alias("last_run"),
    )
    return per_version.where(F.col("deliveries") > 1)


def archived_in_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deals whose latest delivered version is archived but which remain in
    the current deals table."""
    latest = pick_per_key(
        read_deal_records(spark, data_dir),
        ["id"],
        newest_version_order(),
        ["archived", "archived_at", "updated_at"],
    ).where(F.col("archived"))
    target = read_deals_current(spark, data_dir).select(
        "id", F.col("updated_at").alias("stored_updated_at")
    )
    return latest.join(target, "id").select("id", "archived_at", "updated_at", "stored_updated_at")


def target_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the current deals table whose deal was never delivered."""
    delivered = read_deal_records(spark, data_dir).select("id").distinct()
    target = read_deals_current(spark, data_dir)
    return target.join(delivered, "id", "left_anti").select("id", "dealname", "amount", "updated_at")


def rejected_records(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Deliveries the load refuses (null or blank id) or cannot version."""
    rows = read_deal_records(spark, data_dir)
    reasons = F.array_compact(
        F.array(
            F.when(~non_blank_id(), F.lit("null_id")),
            F.when(F.col("updated_at").isNull(), F.lit("no_version")),
        )
    )
    return set_apart(rows.select(*ARRIVAL, "id", F.explode(reasons).alias("reason")), "rejected_records", output_dir)


def deal_value_quarantine(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Amounts and create dates that are present but do not parse."""
    rows = read_deal_records(spark, data_dir).where(~F.col("archived"))
    amount, created = deal_property("amount"), deal_property("createdate")

    def present(c):
        return c.isNotNull() & (F.length(strip_ws(c)) > 0)

    failures = F.array_compact(
        F.array(
            F.when(present(amount) & parse_amount(amount).isNull(),
                   F.struct(F.lit("amount").alias("field"), amount.alias("raw_value"))),
            F.when(present(created) & parse_iso_timestamp(created).isNull(),
                   F.struct(F.lit("createdate").alias("field"), created.alias("raw_value"))),
        )
    )
    # Exploding the (usually empty) array of failures drops clean records
    # without a separate filter, which would parse the values a second time.
    exploded = rows.select(*ARRIVAL, "id", F.explode(failures).alias("x"))
    failed = exploded.select(*ARRIVAL, "id", F.col("x.field").alias("field"), F.col("x.raw_value").alias("raw_value"))
    return set_apart(failed, "deal_value_quarantine", output_dir)


def _entries(records: DataFrame) -> DataFrame:
    """One row per (record, property key) with the raw value."""
    return records.select(
        *ARRIVAL, "id", F.explode(F.col("properties")).alias("property_name", "value")
    )


def invalid_enum_values(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Deal property values that are not allowed options of their enumeration.

    Enumerations become one row per property name with its allowed values;
    record entries meet them in one join on the name. The catalog side is
    written first, so that Spark knows its size and broadcasts it if small.
    """
    defs = read_property_definitions(spark, data_dir).where(
        (F.col("object_type") == "deals")
        & (F.col("type") == "enumeration")
        & (F.size("options") > 0)
    )
    allowed = defs.select("name", F.explode("options.value").alias("v")).groupBy("name").agg(
        F.collect_set("v").alias("allowed")
    ).withColumnRenamed("name", "property_name")
    rows = read_deal_records(spark, data_dir).where(~F.col("archived"))
    entries = _entries(rows).where(F.col("value").isNotNull())
    checked = entries.join(written(allowed, "allowed_values"), "property_name")
    invalid = checked.where(~F.array_contains("allowed", F.col("value"))).select(
        *ARRIVAL, "id", "property_name", "value"
    )
    return set_apart(invalid, "invalid_enum_values", output_dir)


def _record_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    deals = property_key_counts(read_deal_records(spark, data_dir)).withColumn(
        "object_type", F.lit("deals")
    )
    contacts = property_key_counts(contact_records(read_contact_pages(spark, data_dir))).withColumn(
        "object_type", F.lit("contacts")
    )
    return deals.unionByName(contacts).select("object_type", "property_name", "records")


def discover_property_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every property key found in deal and contact records, with counts."""
    return _record_key_counts(spark, data_dir)


def unknown_property_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record property keys that the catalog does not define for the type."""
    defined = read_property_definitions(spark, data_dir).select(
        "object_type", F.col("name").alias("property_name")
    ).distinct()
    return _record_key_counts(spark, data_dir).join(
        defined, ["object_type", "property_name"], "left_anti"
    )


def _fill_profile(records: DataFrame, object_type: str, keys: list[str]) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("records")]
    for k in keys:
        v = F.try_element_at(F.col("properties"), F.lit(k))
        aggs.append(F.count_if(F.map_contains_key("properties", k)).alias(f"k_{k}"))
        aggs.append(F.count_if(v.isNotNull() & (F.length(strip_ws(v)) > 0)).alias(f"f_{k}"))
    wide = records.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(F.lit(k).alias("property_name"), F.col(f"k_{k}").alias("with_key"),
                         F.col(f"f_{k}").alias("filled"))
                for k in keys
            ]
        )
    )
    long = wide.select("records", rows.alias("r"))
    return long.select(
        F.lit(object_type).alias("object_type"),
        F.col("r.property_name").alias("property_name"),
        "records",
        F.col("r.with_key").alias("with_key"),
        F.col("r.filled").alias("filled"),
        F.when(F.col("records") > 0, F.col("r.filled") / F.col("records"))
        .otherwise(F.lit(0.0))
        .alias("fill_rate"),
    )


def property_fill_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each requested deal and contact property is present and filled."""
    deals = _fill_profile(read_deal_records(spark, data_dir), "deals", DEAL_PROPERTIES)
    contacts = _fill_profile(
        contact_records(read_contact_pages(spark, data_dir)), "contacts", CONTACT_PROPERTIES
    )
    return deals.unionByName(contacts)


CATEGORICAL = {"deals": ["dealstage", "pipeline", "dealtype"], "contacts": ["company", "hs_marketable_status"]}


def _value_counts(records: DataFrame, object_type: str, keys: list[str]) -> DataFrame:
    pairs = records.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(k).alias("property_name"),
                             F.try_element_at(F.col("properties"), F.lit(k)).alias("value"))
                    for k in keys
                ]
            )
        ).alias("p")
    ).select("p.*")
    return (
        pairs.where(F.col("value").isNotNull())
        .groupBy("property_name", "value")
        .agg(F.count(F.lit(1)).alias("records"))
        .withColumn("object_type", F.lit(object_type))
    )


def top_property_values(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most frequent values of each categorical property."""
    counts = _value_counts(read_deal_records(spark, data_dir), "deals", CATEGORICAL["deals"]).unionByName(
        _value_counts(contact_records(read_contact_pages(spark, data_dir)), "contacts", CATEGORICAL["contacts"])
    )
    w = Window.partitionBy("object_type", "property_name").orderBy(
        F.col("records").desc(), F.col("value").asc()
    )
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("object_type", "property_name", "rank", "value", "records")


def typed_property_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every defined deal property value typed by its catalog definition."""
    defs = (
        read_property_definitions(spark, data_dir)
        .where(F.col("object_type") == "deals")
        .groupBy(F.col("name").alias("property_name"))
        .agg(F.min("type").alias("type"))
    )
    rows = read_deal_records(spark, data_dir).where(~F.col("archived"))
    entries = _entries(rows).join(written(defs, "property_types"), "property_name")
    t, v = F.col("type"), F.col("value")
    number = F.when(t == "number", parse_amount(v))
    time = F.when(t.isin("date", "datetime"), parse_iso_timestamp(v))
    boolean = F.when(t == "bool", parse_bool(v))
    typed = entries.select(
        *ARRIVAL, "id", "property_name", "type", v.alias("value_text"),
        number.alias("value_number"), time.alias("value_time"), boolean.alias("value_bool"),
    )
    present = F.col("value_text").isNotNull() & (F.length(strip_ws("value_text")) > 0)
    failed = reduce(
        lambda a, b: a | b,
        [
            (t == "number") & F.col("value_number").isNull(),
            t.isin("date", "datetime") & F.col("value_time").isNull(),
            (t == "bool") & F.col("value_bool").isNull(),
        ],
    )
    return typed.withColumn("parse_ok", ~(present & F.coalesce(failed, F.lit(False))))


def target_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored deals that disagree with the delivered record of the same version.

    ``problem`` is ``no_version`` for a stored row without a version,
    ``unknown_version`` where that version was never delivered, and
    ``values_differ`` where a merged value is another one.
    """
    delivered = read_deal_records(spark, data_dir).where(~F.col("archived") & F.col("updated_at").isNotNull())
    fields = ["dealname", "amount", "pipeline"]
    source = pick_per_key(
        with_deal_fields(delivered, fields), ["id", "updated_at"], earliest_delivery_order(), ["archived", *fields], largest=False
    ).withColumn("amount", parse_amount("amount"))
    s, t = source.alias("s"), read_deals_current(spark, data_dir).alias("t")
    same = F.lit(True)
    for field in fields:
        same = same & F.col(f"s.{field}").eqNullSafe(F.col(f"t.{field}"))
    problem = (
        F.when(F.col("t.updated_at").isNull(), "no_version")
        .when(F.col("s.archived").isNull(), "unknown_version")
        .when(~same, "values_differ")
    )
    pairs = [F.col(f"{side}.{f}").alias(f"{name}_{f}") for f in fields for side, name in (("t", "stored"), ("s", "source"))]
    return (
        t.join(s, (F.col("s.id") == F.col("t.id")) & (F.col("s.updated_at") == F.col("t.updated_at")), "left")
        .select("t.id", "t.updated_at", problem.alias("problem"), *pairs)
        .where("problem IS NOT NULL")
    )


def property_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal properties that determine others among the current deals.

    One row per dependent property and smallest set of properties that decides
    it, to tell which columns belong in a table of their own. A dependency
    without evidence only says that the set is a key.
    """
    keys = [f.name for f in STAGING_PROPERTY_FIELDS]
    found = minimal_dependencies(current_deals(read_deal_records(spark, data_dir), keys), keys)
    rows = [(",".join(sorted(d.determinants)), d.dependent, d.combinations, d.evidence) for d in found]
    return spark.createDataFrame(rows, "determinants string, dependent string, combinations bigint, evidence bigint")


# --- reference SQL ------------------------------------------------------------

# Deliveries older than a version delivered in an earlier run.
STALE_DELIVERIES_SQL = """
WITH r AS (SELECT * FROM deal_records WHERE updated_at IS NOT NULL)
SELECT a.id, a.run_id, a.page_no, a.pos, a.updated_at, b.newest_before
FROM r a
JOIN (SELECT x.id, x.run_id, max(y.updated_at) AS newest_before
      FROM (SELECT DISTINCT id, run_id FROM r) x JOIN r y ON x.id = y.id AND y.run_id < x.run_id
      GROUP BY x.id, x.run_id) b
  ON a.id = b.id AND a.run_id = b.run_id
WHERE a.updated_at < b.newest_before"""

# Versions delivered more than once.
DUPLICATE_DELIVERIES_SQL = """
SELECT id, updated_at, CAST(count(*) AS BIGINT) AS deliveries,
       CAST(count(DISTINCT run_id) AS BIGINT) AS runs,
       min(run_id) AS first_run, max(run_id) AS last_run
FROM deal_records WHERE updated_at IS NOT NULL
GROUP BY id, updated_at HAVING count(*) > 1"""

# Deals whose latest version is archived but which stay in the target.
ARCHIVED_IN_TARGET_SQL = """
SELECT l.id, l.archived_at, l.updated_at, t.updated_at AS stored_updated_at
FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id
        ORDER BY updated_at DESC NULLS LAST, run_id, page_no, pos) AS rn FROM deal_records)
      WHERE rn = 1 AND archived) l
JOIN deals_current t ON t.id = l.id"""

# Target rows whose deal was never delivered.
TARGET_ORPHANS_SQL = """
SELECT id, dealname, amount, updated_at FROM deals_current t
WHERE NOT EXISTS (SELECT 1 FROM deal_records r WHERE r.id = t.id)"""

# Deliveries with a null or blank id, or without a version.
REJECTED_RECORDS_SQL = f"""
SELECT run_id, page_no, pos, id, 'null_id' AS reason FROM deal_records
WHERE id IS NULL OR length({sql.strip('id')}) = 0
UNION ALL
SELECT run_id, page_no, pos, id, 'no_version' FROM deal_records WHERE updated_at IS NULL"""

# Present but unparseable amounts and create dates.
DEAL_VALUE_QUARANTINE_SQL = f"""
WITH r AS (SELECT run_id, page_no, pos, id, {sql.prop('amount')} AS a,
                  {sql.prop('createdate')} AS c FROM deal_records WHERE NOT archived)
SELECT run_id, page_no, pos, id, 'amount' AS field, a AS raw_value FROM r
WHERE a IS NOT NULL AND length({sql.strip('a')}) > 0 AND {sql.amount('a')} IS NULL
UNION ALL
SELECT run_id, page_no, pos, id, 'createdate', c FROM r
WHERE c IS NOT NULL AND length({sql.strip('c')}) > 0 AND {sql.iso_ts('c')} IS NULL"""

_ENTRIES = """
e AS (SELECT run_id, page_no, pos, id, kv.key AS property_name, kv.value AS value
      FROM (SELECT *, unnest(map_entries(properties)) AS kv FROM deal_records WHERE NOT archived))"""

# Enumeration values outside the allowed options.
INVALID_ENUM_VALUES_SQL = "WITH" + _ENTRIES + """,
allowed AS (SELECT DISTINCT name, o.value AS v
            FROM (SELECT name, unnest(options) AS o FROM property_definitions
                  WHERE object_type = 'deals' AND type = 'enumeration' AND len(options) > 0)),
enums AS (SELECT DISTINCT name FROM allowed)
SELECT run_id, page_no, pos, id, property_name, value FROM e
WHERE value IS NOT NULL AND property_name IN (SELECT name FROM enums)
  AND NOT EXISTS (SELECT 1 FROM allowed a WHERE a.name = e.property_name AND a.v = e.value)"""

_KEY_COUNTS = (
    "WITH" + sql.CONTACT_RECORDS + """,
kc AS (
  SELECT 'deals' AS object_type, k AS property_name, CAST(count(*) AS BIGINT) AS records
  FROM (SELECT unnest(map_keys(properties)) AS k FROM deal_records) GROUP BY k
  UNION ALL
  SELECT 'contacts', k, CAST(count(*) AS BIGINT)
  FROM (SELECT unnest(prop_keys) AS k FROM crec) GROUP BY k
)"""
)

# Property keys found in deal and contact records.
DISCOVER_PROPERTY_KEYS_SQL = _KEY_COUNTS + "\nSELECT * FROM kc"

# Record keys the catalog does not define for the object type.
UNKNOWN_PROPERTY_KEYS_SQL = _KEY_COUNTS + """
SELECT * FROM kc WHERE NOT EXISTS (
  SELECT 1 FROM property_definitions d
  WHERE d.object_type = kc.object_type AND d.name = kc.property_name)"""


def _fill_sql(object_type: str, source: str, keys: list[str], has_key, value) -> str:
    parts = []
    for k in keys:
        v = value(k)
        parts.append(
            f"SELECT '{object_type}' AS object_type, '{k}' AS property_name, "
            f"CAST(count(*) AS BIGINT) AS records, "
            f"CAST(count(*) FILTER (WHERE {has_key(k)}) AS BIGINT) AS with_key, "
            f"CAST(count(*) FILTER (WHERE {v} IS NOT NULL AND length({sql.strip(v)}) > 0) AS BIGINT) AS filled "
            f"FROM {source}"
        )
    return "\nUNION ALL\n".join(parts)


# Presence and fill rates of the requested properties.
PROPERTY_FILL_RATES_SQL = (
    "WITH" + sql.CONTACT_RECORDS + ",\nf AS (\n"
    + _fill_sql("deals", "deal_records", DEAL_PROPERTIES,
                lambda k: f"list_contains(map_keys(properties), '{k}')", lambda k: sql.prop(k))
    + "\nUNION ALL\n"
    + _fill_sql("contacts", "crec", CONTACT_PROPERTIES,
                lambda k: f"list_contains(prop_keys, '{k}')",
                lambda k: f"json_extract_string(r, '$.properties.{k}')")
    + """)
SELECT object_type, property_name, records, with_key, filled,
       CASE WHEN records > 0 THEN filled / records ELSE 0.0 END AS fill_rate
FROM f"""
)

# The five most frequent values of each categorical property.
TOP_PROPERTY_VALUES_SQL = (
    "WITH" + sql.CONTACT_RECORDS + """,
v AS (
  SELECT 'deals' AS object_type, 'dealstage' AS property_name, properties['dealstage'] AS value FROM deal_records
  UNION ALL SELECT 'deals', 'pipeline', properties['pipeline'] FROM deal_records
  UNION ALL SELECT 'deals', 'dealtype', properties['dealtype'] FROM deal_records
  UNION ALL SELECT 'contacts', 'company', company FROM crec
  UNION ALL SELECT 'contacts', 'hs_marketable_status', hs_marketable_status FROM crec
),
c AS (SELECT object_type, property_name, value, CAST(count(*) AS BIGINT) AS records
      FROM v WHERE value IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY object_type, property_name
                                    ORDER BY records DESC, value) AS rank FROM c)
SELECT object_type, property_name, CAST(rank AS INTEGER) AS rank, value, records
FROM r WHERE rank <= 5"""
)

# Every defined deal property value typed by its definition.
TYPED_PROPERTY_VALUES_SQL = "WITH" + _ENTRIES + f""",
d AS (SELECT DISTINCT name, type FROM property_definitions WHERE object_type = 'deals'),
t AS (
  SELECT e.run_id, e.page_no, e.pos, e.id, e.property_name, d.type, e.value AS value_text,
    CASE WHEN d.type = 'number' THEN {sql.amount('e.value')} END AS value_number,
    CASE WHEN d.type IN ('date', 'datetime') THEN {sql.iso_ts('e.value')} END AS value_time,
    CASE WHEN d.type = 'bool' THEN
      CASE lower({sql.strip('e.value')}) WHEN 'true' THEN true WHEN 'false' THEN false END
    END AS value_bool
  FROM e JOIN d ON d.name = e.property_name
)
SELECT *, NOT (value_text IS NOT NULL AND length({sql.strip('value_text')}) > 0 AND (
    (type = 'number' AND value_number IS NULL)
    OR (type IN ('date', 'datetime') AND value_time IS NULL)
    OR (type = 'bool' AND value_bool IS NULL))) AS parse_ok
FROM t"""

# Stored deals that disagree with the delivered record of their version.
TARGET_AUDIT_SQL = f"""
WITH s AS (SELECT id, updated_at, {sql.prop('dealname')} AS dealname, {sql.amount(sql.prop('amount'))} AS amount,
                  {sql.prop('pipeline')} AS pipeline
           FROM (SELECT *, row_number() OVER (PARTITION BY id, updated_at ORDER BY run_id, page_no, pos) AS rn
                 FROM deal_records WHERE NOT archived) WHERE rn = 1),
a AS (SELECT t.*, s.dealname AS sd, s.amount AS sa, s.pipeline AS sp,
             CASE WHEN t.updated_at IS NULL THEN 'no_version' WHEN s.id IS NULL THEN 'unknown_version'
                  WHEN t.dealname IS DISTINCT FROM s.dealname OR t.amount IS DISTINCT FROM s.amount
                       OR t.pipeline IS DISTINCT FROM s.pipeline THEN 'values_differ' END AS problem
      FROM deals_current t LEFT JOIN s ON s.id = t.id AND s.updated_at = t.updated_at)
SELECT id, updated_at, problem, dealname AS stored_dealname, sd AS source_dealname, amount AS stored_amount,
       sa AS source_amount, pipeline AS stored_pipeline, sp AS source_pipeline
FROM a WHERE problem IS NOT NULL"""
