"""Exact order statistics per group without gathering a group in one task.

The values are sorted globally by (group, value) with a range shuffle, which
splits even one huge group over many tasks. Each row then learns its rank in
its group from its position in its sorted partition plus the sizes of the
group's pieces in earlier partitions; those sizes form a small table of one
row per (partition, group). Picking the rows of the wanted ranks is then a
filter. A percentile aggregate would instead buffer a whole group's values
in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crmlake.session import materialize

_LOCAL_BITS = 33


def _null_safe_on(left: DataFrame, right: DataFrame, cols: Sequence[str]):
    if not cols:
        return F.lit(True)
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])


def rank_values(df: DataFrame, groups: Sequence[str], value: str) -> DataFrame:
    """Non-null ``value``s with their 1-based rank ``_rank`` within the group
    in ascending order (ties ranked arbitrarily), and the group size ``_n``."""
    s = materialize(
        df.select(*groups, value)
        .where(F.col(value).isNotNull())
        .orderBy(*groups, value)
        .withColumn("_id", F.monotonically_increasing_id())
        .select(
            *groups,
            value,
            F.shiftrightunsigned("_id", _LOCAL_BITS).alias("_pid"),
            (F.col("_id").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))).alias("_local"),
        )
    )
    blocks = s.groupBy("_pid", *groups).agg(
        F.count(F.lit(1)).alias("_cnt"), F.min("_local").alias("_first")
    )
    earlier = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1
    )
    whole = Window.partitionBy(*groups)
    blocks = blocks.select(
        "_pid",
        *groups,
        "_first",
        F.coalesce(F.sum("_cnt").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_cnt").over(whole).alias("_n"),
    )
    b = blocks.alias("_b")
    joined = s.alias("_s").join(
        b, (F.col("_s._pid") == F.col("_b._pid")) & _null_safe_on(s, blocks, groups)
    )
    return joined.select(
        *[F.col(f"_s.{g}").alias(g) for g in groups],
        F.col(f"_s.{value}").alias(value),
        (F.col("_b._before") + F.col("_s._local") - F.col("_b._first") + 1).alias("_rank"),
        F.col("_b._n").alias("_n"),
    )


def exact_median(df: DataFrame, groups: Sequence[str], value: str, name: str = "median") -> DataFrame:
    """Per group, the middle non-null value, or the mean of the two middle
    values for an even count, as a double."""
    ranked = rank_values(df, groups, value)
    lo = F.floor((F.col("_n") + 1) / 2)
    hi = F.floor(F.col("_n") / 2) + 1
    middle = ranked.where((F.col("_rank") == lo) | (F.col("_rank") == hi))
    return middle.groupBy(*groups).agg(F.avg(F.col(value).cast("double")).alias(name))
