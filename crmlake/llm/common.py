"""Helpers shared by the corpus operators."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crmlake.session import written as stored

DOCUMENTS = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("n_chars", T.LongType()),
    ]
)

# Size of the bitmap of keys by which rows are chosen ahead of a join: 8 MB, however many keys there are.
KEY_BITS = 1 << 26

# A word: any run without the space and the ASCII control blanks.
WORD = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table of a data folder."""
    return spark.read.schema(DOCUMENTS).parquet(os.path.join(data_dir, "documents.parquet"))


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with its columns named ``column_0``, ``column_1``, ..., which can't clash with what an operator adds."""
    return docs.toDF(*[f"column_{i}" for i in range(len(docs.columns))])


def id_bucket(column: str, buckets: int):
    """Number from 0 to ``buckets`` - 1 derived from an id's text by CRC-32."""
    return F.pmod(F.crc32(F.col(column).cast("string").cast("binary")), F.lit(buckets))


def likely_matches(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """The ``rows`` whose ``column`` is among ``keys``, and by chance a few others.

    Ahead of a join with ``keys``, this saves shuffling long rows that find no match.
    """

    def bit(find):
        return find(F.pmod(F.xxhash64(column), F.lit(KEY_BITS)) + 1)

    bitmaps = keys.groupBy(bit(F.bitmap_bucket_number).alias("key_bucket")).agg(F.bitmap_construct_agg(bit(F.bitmap_bit_position)).alias("key_bits"))
    at = bit(F.bitmap_bit_position).cast("int")
    byte = F.conv(F.hex(F.substring("key_bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = F.call_function("getbit", byte, at % 8) == 1
    return rows.join(F.broadcast(bitmaps), bit(F.bitmap_bucket_number) == F.col("key_bucket")).where(found).select(*rows.columns)
