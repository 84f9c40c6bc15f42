"""Readers of the saved extract tables, each with a declared schema.

A declared schema keeps a job from depending on what a file happens to
contain, and lets Parquet prune columns and push filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crmlake import schemas

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "deal_records": schemas.DEAL_RECORDS,
    "page_fetches": schemas.PAGE_FETCHES,
    "contact_pages": schemas.CONTACT_PAGES,
    "property_definitions": schemas.PROPERTY_DEFINITIONS,
    "property_definitions_prior": schemas.PROPERTY_DEFINITIONS,
    "object_schemas": schemas.OBJECT_SCHEMAS,
    "deals_current": schemas.DEALS_CURRENT,
}


def table_path(data_dir: str, name: str) -> str:
    """Path of a saved table: ``<data_dir>/<name>.parquet``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one saved extract table with its declared schema."""
    schema = TABLE_SCHEMAS[name]
    df = spark.read.schema(schema).parquet(table_path(data_dir, name))
    return df.select(*schema.names)


def read_deal_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered deal records, one row per record in a page, with arrival order."""
    return read_table(spark, data_dir, "deal_records")


def read_page_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log of page requests of deal extraction runs."""
    return read_table(spark, data_dir, "page_fetches")


def read_contact_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw contact page responses: one row per response, body as JSON text."""
    return read_table(spark, data_dir, "contact_pages")


def read_property_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Property definitions as listed per object type."""
    return read_table(spark, data_dir, "property_definitions")


def read_object_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Custom object types."""
    return read_table(spark, data_dir, "object_schemas")


def read_deals_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current deals table that a merge updates."""
    return read_table(spark, data_dir, "deals_current")


def deal_property(name: str) -> Column:
    """Raw text of one property of a deal record; null when absent."""
    return F.try_element_at(F.col("properties"), F.lit(name))
