"""As-of join: each row gets the newest row of another table at or before its own time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    time: str,
    values: Sequence[str],
    bucket_seconds: int = 7 * 86_400,
) -> DataFrame:
    """Add the ``values`` of the newest ``right`` row of the same key at or before ``time``.

    Both tables have ``key`` and ``time``; ``(key, time)`` is unique in ``right``
    and its times aren't null. The right row's time is added as ``asof_<time>``.
    Rows without a match, a key or a time get nulls.

    Both tables are sorted together within time buckets of a key, so a key with
    very many rows is spread over tasks. The last right row before a bucket comes
    from a summary with one row per key and bucket.
    """
    fields = [time, *values]
    bucket = F.floor(F.unix_micros(F.col(time)) / F.lit(bucket_seconds * 1_000_000))
    own = left.select(F.col(key).alias("_key"), F.col(time).alias("_time"), bucket.alias("_bucket"), F.struct("*").alias("_row"))
    other = right.where(F.col(key).isNotNull()).select(
        F.col(key).alias("_key"), F.col(time).alias("_time"), bucket.alias("_bucket"), F.struct(*fields).alias("_found")
    )
    both = own.unionByName(other, allowMissingColumns=True)
    # At the same instant the right row comes first.
    order = Window.partitionBy("_key", "_bucket").orderBy("_time", F.col("_row").isNotNull())
    within = F.last("_found", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    placed = both.withColumn("_within", within).where("_row IS NOT NULL")

    newest = both.groupBy("_key", "_bucket").agg(F.max_by("_found", F.when(F.col("_found").isNotNull(), F.col("_time"))).alias("_newest"))
    earlier = Window.partitionBy("_key").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = newest.select(
        F.col("_key").alias("_k"), F.col("_bucket").alias("_b"), F.last("_newest", ignorenulls=True).over(earlier).alias("_before")
    ).where("_before IS NOT NULL AND _b IS NOT NULL")
    joined = placed.join(before, (F.col("_key") == F.col("_k")) & (F.col("_bucket") == F.col("_b")), "left")
    found = F.when(F.col("_time").isNotNull(), F.coalesce("_within", "_before"))
    return joined.select("_row.*", *[found[c].alias(f"asof_{c}" if c == time else c) for c in fields])
