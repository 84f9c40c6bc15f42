"""File stream sources over the extract tables.

A table is either a folder of Parquet files, to which new extraction runs
are added as files, or a single Parquet file. The file stream source reads
every file once, in arrival order, and records what it has read in the
query's checkpoint.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from crmlake.sources.tables import TABLE_SCHEMAS, table_path


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def read_stream(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A streaming DataFrame over a Parquet folder or a single Parquet file."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_file(spark, path):
        # The file source lists folders; a one-character glob selects just
        # this file while keeping its folder as the base path.
        parent, name = os.path.split(path)
        pattern = os.path.join(parent, f"{name[:-1]}[{name[-1]}]")
        return reader.option("basePath", parent).parquet(pattern)
    return reader.parquet(path)


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream one extract table of ``data_dir`` with its declared schema."""
    schema = TABLE_SCHEMAS[name]
    return read_stream(spark, table_path(data_dir, name), schema, max_files_per_trigger)
