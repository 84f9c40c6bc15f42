"""File sinks: CSV and JSON exports, staging appends and atomic publishing.

Spark writes a folder of part files, one per task, so an export is a
folder that reads back as one table. Text must survive a round trip: quotes
are doubled rather than backslash-escaped, surrounding white space is kept,
values may span lines, and an empty string is kept apart from null.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crmlake.operators.shape import to_json_columns
from crmlake.schemas import TIMESTAMP_FORMAT

# Text written for a null field; an empty string is written as "".
CSV_NULL = "\\N"

# A value that looks like the null text, after any number of backslashes, gets
# one more when written and loses it when read.
_LIKE_NULL = r"^(\\+N)\z"


def _for_texts(df: DataFrame, change) -> DataFrame:
    texts = [f.name for f in df.schema if isinstance(f.dataType, T.StringType)]
    return df.withColumns({c: F.when(F.rlike(F.col(f"`{c}`"), F.lit(_LIKE_NULL)), change(F.col(f"`{c}`"))).otherwise(F.col(f"`{c}`")) for c in texts})


CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": CSV_NULL,
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
}

CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": CSV_NULL,
    "emptyValue": "",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}


def write_csv(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    skip_empty: bool = True,
) -> bool:
    """Write a CSV folder with a header, overwriting ``path``.

    Nested columns are written as JSON text. With ``skip_empty`` nothing is
    written when ``df`` has no rows. Returns whether anything was written.
    """
    if skip_empty and df.isEmpty():
        return False
    escaped = _for_texts(to_json_columns(df), lambda c: F.concat(F.lit("\\"), c))
    w = escaped.write.mode("overwrite").options(**CSV_OPTIONS)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.csv(path)
    return True


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV folder written by ``write_csv`` with a declared schema.

    Columns that only folder names carry come last in ``schema``.
    """
    read = spark.read.schema(schema).options(**CSV_READ_OPTIONS).option("basePath", path).csv(path)
    return _for_texts(read, lambda c: F.substring(c, 2, 1_000_000_000))


def write_json(df: DataFrame, path: str, skip_empty: bool = True) -> bool:
    """Write one JSON document per row, null fields kept, overwriting ``path``."""
    if skip_empty and df.isEmpty():
        return False
    (
        df.write.mode("overwrite")
        .option("ignoreNullFields", "false")
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .json(path)
    )
    return True


def pretty_json(df: DataFrame) -> DataFrame:
    """Each row as indented JSON text with nulls kept, in column ``json``."""
    return df.select(
        F.to_json(F.struct(*df.columns), {"pretty": "true", "ignoreNullFields": "false"}).alias("json")
    )


def append_staging(df: DataFrame, path: str, load_seq: int) -> DataFrame:
    """Append rows to a Parquet staging table, stamped with ``load_seq``.

    The staging table is partitioned by ``load_seq``, so a load that is run
    again replaces only its own partition (dynamic partition overwrite)
    instead of appending its rows twice.
    """
    stamped = df.withColumn("load_seq", F.lit(load_seq).cast("bigint"))
    (
        stamped.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("load_seq")
        .parquet(path)
    )
    return stamped


def publish_snapshot(df: DataFrame, root: str, version: str | int) -> str:
    """Write a complete new snapshot of a table under ``root``.

    The snapshot goes to its own folder ``v=<version>``; Spark's commit
    protocol makes the folder's ``_SUCCESS`` marker appear only once every
    file is in place, so readers that pick the newest folder with a marker
    never see a half-written table. Input folders are never overwritten.
    """
    path = os.path.join(root, f"v={version}")
    df.write.mode("overwrite").parquet(path)
    return path


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return jvm, fs, hpath


def committed_snapshots(spark: SparkSession, root: str) -> list[str]:
    """Snapshot folders under ``root`` that hold a ``_SUCCESS`` marker, oldest first."""
    jvm, fs, hroot = _hadoop_path(spark, root)
    if not fs.exists(hroot):
        return []
    found = []
    for status in fs.listStatus(hroot):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v="):
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                found.append(name[2:])

    def key(v: str):
        return (0, int(v)) if v.isdigit() else (1, v)

    return [os.path.join(root, f"v={v}") for v in sorted(found, key=key)]


def latest_snapshot(spark: SparkSession, root: str) -> str | None:
    """The newest committed snapshot folder under ``root``, or None."""
    snaps = committed_snapshots(spark, root)
    return snaps[-1] if snaps else None
