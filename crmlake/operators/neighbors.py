"""Previous and next rows along a time ordering per key, safe under skew.

A plain ``Window.partitionBy(key)`` puts every row of a key into one task;
one deal touched by a sync loop in every run would then be processed by a
single task. Here the window is partitioned by (key, time bucket) instead,
and the rows at bucket edges take their neighbour from a small per-bucket
summary: the last row of the previous non-empty bucket and the first row of
the next one. The summary has one row per (key, bucket), so even a hot key
contributes only as many summary rows as it has buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_neighbors(
    df: DataFrame,
    key: str,
    order: str,
    values: Sequence[str],
    prev: bool = True,
    next: bool = False,
    bucket_seconds: int = 7 * 86_400,
) -> DataFrame:
    """Add the neighbouring rows' ``order`` and ``values`` columns.

    ``(key, order)`` must be unique and ``order`` a non-null timestamp.
    Adds ``prev_<c>`` for ``c`` in ``[order, *values]`` when ``prev`` and
    ``next_<c>`` when ``next``; they are null at the ends of a key's rows.
    """
    fields = [order, *values]
    bucket_micros = bucket_seconds * 1_000_000
    with_bucket = df.withColumn(
        "_bucket", F.floor(F.unix_micros(F.col(order)) / F.lit(bucket_micros))
    )
    row = F.struct(*[F.col(c) for c in fields])
    inner = Window.partitionBy(key, "_bucket").orderBy(F.col(order))
    local = with_bucket
    if prev:
        local = local.withColumn("_prev_in", F.lag(row).over(inner))
    if next:
        local = local.withColumn("_next_in", F.lead(row).over(inner))

    summary = with_bucket.groupBy(key, "_bucket").agg(
        F.min_by(row, F.col(order)).alias("_first"),
        F.max_by(row, F.col(order)).alias("_last"),
    )
    across = Window.partitionBy(key).orderBy("_bucket")
    edges = summary.select(
        key,
        "_bucket",
        *([F.lag("_last").over(across).alias("_prev_edge")] if prev else []),
        *([F.lead("_first").over(across).alias("_next_edge")] if next else []),
    )
    # Null-safe keys: a null key is a key like any other, and no null filter
    # is inferred on one side only, so both sides keep the same input plan
    # and Spark can compute that input once and reuse its shuffle.
    e = edges.withColumnRenamed(key, "_edge_key").withColumnRenamed("_bucket", "_edge_bucket")
    on = F.col(key).eqNullSafe(F.col("_edge_key")) & F.col("_bucket").eqNullSafe(
        F.col("_edge_bucket")
    )
    joined = local.join(e, on, "left")
    out_cols = [F.col(c) for c in df.columns]
    if prev:
        p = F.coalesce(F.col("_prev_in"), F.col("_prev_edge"))
        out_cols += [p[c].alias(f"prev_{c}") for c in fields]
    if next:
        n = F.coalesce(F.col("_next_in"), F.col("_next_edge"))
        out_cols += [n[c].alias(f"next_{c}") for c in fields]
    return joined.select(*out_cols)
