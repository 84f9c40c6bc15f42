"""Reading the nested deal JSON export back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crmlake.schemas import DEAL_JSON_EXPORT, TIMESTAMP_FORMAT


def read_deals_json(spark: SparkSession, path: str) -> DataFrame:
    """Read a deal JSON export folder with its declared schema.

    One row per JSON document (one per line). A missing path raises an
    error rather than giving an empty result.
    """
    return spark.read.schema(DEAL_JSON_EXPORT).json(
        path, mode="FAILFAST", timestampFormat=TIMESTAMP_FORMAT
    )
