"""Property catalog jobs: the catalog of definitions for the standard and
custom object types, its CSV exports, summaries and option lookups."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crmlake.schemas import CATALOG_COLUMNS, CATALOG_STANDARD_TYPES, PROPERTY_DEFINITIONS
from crmlake.session import work_dir
from crmlake.sinks.files import read_csv, write_csv
from crmlake.sources.tables import read_object_schemas, read_property_definitions, read_table

_DEF_TYPES = {f.name: f.dataType for f in PROPERTY_DEFINITIONS.fields}
CATALOG_SCHEMA = T.StructType(
    [
        T.StructField(
            c,
            T.BooleanType()
            if c == "is_custom"
            else T.StringType()
            if c in ("property_name", "custom_object_name")
            else _DEF_TYPES[c],
        )
        for c in CATALOG_COLUMNS
    ]
)


def catalog_scope(definitions: DataFrame, schemas: DataFrame, standard_types: list[str]) -> DataFrame:
    """Definitions of the listed standard types and of every custom type
    with a schema, with ``custom_object_name`` set for custom types.

    The custom-type lookup joins on the type id. The schema list holds one
    row per custom object type of an account, which Spark broadcasts when
    its measured size is under the broadcast threshold.
    """
    named = schemas.select(
        F.col("object_type_id").alias("object_type"), F.col("name").alias("custom_object_name")
    )
    standard = definitions.where(F.col("object_type").isin(standard_types)).withColumn(
        "custom_object_name", F.lit(None).cast("string")
    )
    custom = definitions.where(~F.col("object_type").isin(standard_types)).join(
        named, "object_type", "inner"
    )
    return standard.unionByName(custom)


def build_catalog(
    definitions: DataFrame,
    schemas: DataFrame,
    standard_types: list[str] | None = None,
) -> DataFrame:
    """The catalog rows in the 25-column layout.

    A definition listed twice gives two rows. ``is_custom`` is true exactly
    when ``created_at`` is set.
    """
    types = CATALOG_STANDARD_TYPES if standard_types is None else standard_types
    scoped = catalog_scope(definitions, schemas, types)
    return scoped.select(
        *[
            F.col("name").alias(c)
            if c == "property_name"
            else F.col("created_at").isNotNull().alias(c)
            if c == "is_custom"
            else F.col(c)
            for c in CATALOG_COLUMNS
        ]
    )


def catalog(spark: SparkSession, data_dir: str, standard_types: list[str] | None = None) -> DataFrame:
    """The property catalog rows of the tables in ``data_dir``."""
    return build_catalog(read_property_definitions(spark, data_dir), read_object_schemas(spark, data_dir), standard_types)


def property_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, standard_types: list[str] | None = None
) -> DataFrame:
    """Write the property catalog as a CSV folder and read it back.

    ``standard_types`` are the object types listed beside the custom ones.
    """
    out = output_dir or work_dir(spark, "property_catalog")
    path = os.path.join(out, "catalog_csv")
    if not write_csv(catalog(spark, data_dir, standard_types), path):
        return spark.createDataFrame([], CATALOG_SCHEMA)
    return read_csv(spark, path, CATALOG_SCHEMA)


def export_catalog_by_type(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, standard_types: list[str] | None = None
) -> DataFrame:
    """Write one CSV folder per object type and read them back.

    The type is carried only by the folder name (``object_type=<type>``);
    reading the parent folder restores it as a column.
    """
    out = output_dir or work_dir(spark, "export_catalog_by_type")
    path = os.path.join(out, "catalog_by_type")
    if not write_csv(catalog(spark, data_dir, standard_types), path, partition_by=["object_type"]):
        return spark.createDataFrame([], CATALOG_SCHEMA)
    file_schema = T.StructType(
        [f for f in CATALOG_SCHEMA.fields if f.name != "object_type"]
        + [T.StructField("object_type", T.StringType())]
    )
    return read_csv(spark, path, file_schema).select(*CATALOG_COLUMNS)


def catalog_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column count of the property catalog."""
    cat = catalog(spark, data_dir)
    return cat.agg(F.count(F.lit(1)).alias("row_count")).select(
        "row_count", F.lit(len(cat.columns)).cast("int").alias("column_count")
    )


def catalog_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per object type: properties, custom, calculated, hidden, enumerations
    and archived, each distinct (type, property) counted once."""
    cat = catalog(spark, data_dir)
    one = cat.groupBy("object_type", "property_name").agg(
        F.first("custom_object_name", ignorenulls=True).alias("custom_object_name"),
        F.max(F.col("is_custom").cast("int")).alias("is_custom"),
        F.max(F.coalesce(F.col("calculated"), F.lit(False)).cast("int")).alias("calculated"),
        F.max(F.coalesce(F.col("hidden"), F.lit(False)).cast("int")).alias("hidden"),
        F.max((F.col("type") == "enumeration").cast("int")).alias("enumeration"),
        F.max(F.coalesce(F.col("archived"), F.lit(False)).cast("int")).alias("archived"),
    )
    return one.groupBy("object_type").agg(
        F.first("custom_object_name", ignorenulls=True).alias("custom_object_name"),
        F.count(F.lit(1)).alias("properties"),
        F.sum("is_custom").cast("bigint").alias("custom"),
        F.sum("calculated").cast("bigint").alias("calculated"),
        F.sum("hidden").cast("bigint").alias("hidden"),
        F.sum("enumeration").cast("bigint").alias("enumerations"),
        F.sum("archived").cast("bigint").alias("archived"),
    )


def catalog_options_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct allowed options of the catalog's properties, as a lookup."""
    defs = read_property_definitions(spark, data_dir)
    scoped = catalog_scope(defs, read_object_schemas(spark, data_dir), CATALOG_STANDARD_TYPES)
    opts = scoped.select(
        "object_type", F.col("name").alias("property_name"), F.explode("options").alias("o")
    )
    return opts.select(
        "object_type",
        "property_name",
        F.col("o.value").alias("option_value"),
        F.col("o.label").alias("option_label"),
        F.col("o.display_order").alias("display_order"),
        F.col("o.hidden").alias("hidden"),
    ).distinct()


def definition_changes(new: DataFrame, old: DataFrame) -> DataFrame:
    """Definitions added, removed or given another label, type or set of options.

    A definition is known by its object type and name; listed twice it counts
    once. The order of options and repeated options make no difference.
    """
    option = lambda o: F.struct(*[o[c].alias(c) for c in ("value", "label", "display_order", "hidden")])
    facts = F.struct("label", "type", F.array_sort(F.array_distinct(F.transform("options", option))).alias("options"))
    listed = lambda defs, is_new: defs.select("object_type", F.col("name").alias("property_name"), facts.alias("facts"), F.lit(is_new).alias("is_new"))
    both = listed(new, True).union(listed(old, False)).groupBy("object_type", "property_name").agg(
        F.min(F.when(F.col("is_new"), F.col("facts"))).alias("new"), F.min(F.when(~F.col("is_new"), F.col("facts"))).alias("old")
    )
    in_both = F.col("new").isNotNull() & F.col("old").isNotNull()
    differs = {c: in_both & ~F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in ("label", "type", "options")}
    change = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .when(differs["label"] | differs["type"] | differs["options"], "changed")
    )
    return both.select(
        "object_type",
        "property_name",
        change.alias("change"),
        *[c.alias(f"{name}_changed") for name, c in differs.items()],
        F.col("old.label").alias("old_label"),
        F.col("new.label").alias("new_label"),
        F.col("old.type").alias("old_type"),
        F.col("new.type").alias("new_type"),
    ).where("change IS NOT NULL")


def catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schema changes between the previous listing of property definitions and the present one."""
    return definition_changes(read_property_definitions(spark, data_dir), read_table(spark, data_dir, "property_definitions_prior"))


# --- reference SQL ------------------------------------------------------------

_SCOPE = """
scope AS (
  SELECT d.*, NULL AS custom_object_name FROM property_definitions d
  WHERE d.object_type IN ('contacts', 'deals')
  UNION ALL
  SELECT d.*, s.name AS custom_object_name FROM property_definitions d
  JOIN object_schemas s ON s.object_type_id = d.object_type
  WHERE d.object_type NOT IN ('contacts', 'deals')
)"""

# The property catalog rows in output order of columns.
PROPERTY_CATALOG_SQL = "WITH" + _SCOPE + """
SELECT object_type, referenced_object_type, name AS property_name, label, type, display_order,
       field_type, group_name, description, hidden, form_field, calculated, calculation_formula,
       has_unique_value, created_at, created_user_id, updated_at, updated_user_id,
       external_options, hubspot_defined, archived, archived_at, show_currency_symbol,
       created_at IS NOT NULL AS is_custom, CAST(custom_object_name AS VARCHAR) AS custom_object_name
FROM scope"""

# Row and column count of the catalog.
CATALOG_SHAPE_SQL = "WITH" + _SCOPE + """
SELECT CAST(count(*) AS BIGINT) AS row_count, CAST(25 AS INTEGER) AS column_count FROM scope"""

# Per object type counts of distinct catalog properties.
CATALOG_SUMMARY_SQL = "WITH" + _SCOPE + """,
one AS (SELECT object_type, name, any_value(custom_object_name) AS custom_object_name,
               bool_or(created_at IS NOT NULL) AS is_custom, bool_or(coalesce(calculated, false)) AS calculated,
               bool_or(coalesce(hidden, false)) AS hidden, bool_or(type = 'enumeration') AS enumeration,
               bool_or(coalesce(archived, false)) AS archived
        FROM scope GROUP BY object_type, name)
SELECT object_type, CAST(any_value(custom_object_name) AS VARCHAR) AS custom_object_name,
       CAST(count(*) AS BIGINT) AS properties,
       CAST(count(*) FILTER (WHERE is_custom) AS BIGINT) AS custom,
       CAST(count(*) FILTER (WHERE calculated) AS BIGINT) AS calculated,
       CAST(count(*) FILTER (WHERE hidden) AS BIGINT) AS hidden,
       CAST(count(*) FILTER (WHERE enumeration) AS BIGINT) AS enumerations,
       CAST(count(*) FILTER (WHERE archived) AS BIGINT) AS archived
FROM one GROUP BY object_type"""

# Distinct options of the catalog's properties.
CATALOG_OPTIONS_FLAT_SQL = "WITH" + _SCOPE + """
SELECT DISTINCT object_type, name AS property_name, o.value AS option_value,
       o.label AS option_label, o.display_order AS display_order, o.hidden AS hidden
FROM (SELECT object_type, name, unnest(options) AS o FROM scope)"""

# Definitions that differ between the two listings.
CATALOG_CHANGES_SQL = """
WITH d AS (SELECT object_type, name, label, type, options, true AS is_new FROM property_definitions
           UNION ALL SELECT object_type, name, label, type, options, false FROM property_definitions_prior),
o AS (SELECT DISTINCT is_new, object_type, name,
             concat_ws('|', coalesce(o.label, '~'), coalesce(o.value, '~'), coalesce(o.display_order, -1), coalesce(o.hidden::INT, 2)) AS k
      FROM (SELECT is_new, object_type, name, unnest(options) AS o FROM d)),
s AS (SELECT is_new, object_type, name, string_agg(k, chr(1) ORDER BY k) AS opts FROM o GROUP BY ALL),
f AS (SELECT d.is_new, d.object_type, d.name, min(label) AS label, min(type) AS type, min(opts) AS opts
      FROM d LEFT JOIN s USING (is_new, object_type, name) GROUP BY ALL),
b AS (SELECT coalesce(n.object_type, p.object_type) AS object_type, coalesce(n.name, p.name) AS property_name,
             CASE WHEN p.name IS NULL THEN 'added' WHEN n.name IS NULL THEN 'removed' ELSE 'changed' END AS change,
             n.label AS nl, p.label AS pl, n.type AS nt, p.type AS pt, n.opts AS no, p.opts AS po
      FROM (SELECT * FROM f WHERE is_new) n
      FULL JOIN (SELECT * FROM f WHERE NOT is_new) p ON n.object_type = p.object_type AND n.name = p.name)
SELECT object_type, property_name, change, change = 'changed' AND nl IS DISTINCT FROM pl AS label_changed,
       change = 'changed' AND nt IS DISTINCT FROM pt AS type_changed,
       change = 'changed' AND no IS DISTINCT FROM po AS options_changed,
       pl AS old_label, nl AS new_label, pt AS old_type, nt AS new_type
FROM b WHERE change <> 'changed' OR nl IS DISTINCT FROM pl OR nt IS DISTINCT FROM pt OR no IS DISTINCT FROM po"""
