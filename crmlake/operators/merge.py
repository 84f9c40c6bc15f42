"""Version-guarded upsert of a current-state table.

Rule, per key:

* a key only in the source is inserted, whatever its version;
* a key in both takes the source's columns (nulls included) only when both
  versions are non-null and the source's is strictly greater;
* otherwise the target row stays, and nothing is ever deleted.

Both sides must hold one row per key (see ``latest_per_key``). The merge is
one full outer join on the key, which Spark plans as a sort-merge join; the
key is unique on both sides, so no key can skew it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INSERT = "insert"
UPDATE = "update"
KEEP = "kept"
TARGET_ONLY = "target_only"


def _outcome(version: str) -> Column:
    s_v, t_v = F.col(f"_s.{version}"), F.col(f"_t.{version}")
    in_s, in_t = F.col("_s._present").isNotNull(), F.col("_t._present").isNotNull()
    newer = s_v.isNotNull() & t_v.isNotNull() & (s_v > t_v)
    return (
        F.when(in_s & ~in_t, F.lit(INSERT))
        .when(in_s & in_t & newer, F.lit(UPDATE))
        .when(in_s & in_t, F.lit(KEEP))
        .otherwise(F.lit(TARGET_ONLY))
    )


def _merge_frame(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    s = source.withColumn("_present", F.lit(True)).alias("_s")
    t = target.withColumn("_present", F.lit(True)).alias("_t")
    return s.join(t, F.col(f"_s.{key}") == F.col(f"_t.{key}"), "full_outer")


def classify_merge(
    target: DataFrame,
    source: DataFrame,
    key: str = "id",
    version: str = "updated_at",
    columns: Sequence[str] = ("dealname", "amount", "pipeline"),
) -> DataFrame:
    """Every key of either side with its ``outcome`` and both rows' values.

    Output: ``key``, ``outcome`` (insert, update, kept, target_only), then
    ``columns`` and ``version`` as the merge leaves them.
    """
    fields = [*columns, version]
    m = _merge_frame(target, source, key)
    outcome = _outcome(version)
    take_source = outcome.isin(INSERT, UPDATE)
    return m.select(
        F.coalesce(F.col(f"_s.{key}"), F.col(f"_t.{key}")).alias(key),
        outcome.alias("outcome"),
        *[
            F.when(take_source, F.col(f"_s.{c}")).otherwise(F.col(f"_t.{c}")).alias(c)
            for c in fields
        ],
    )


def upsert(
    target: DataFrame,
    source: DataFrame,
    key: str = "id",
    version: str = "updated_at",
    columns: Sequence[str] = ("dealname", "amount", "pipeline"),
) -> DataFrame:
    """The target after merging the source: one row per key of either side."""
    merged = classify_merge(target, source, key, version, columns)
    return merged.select(key, *columns, version)


def change_set(
    target: DataFrame,
    source: DataFrame,
    key: str = "id",
    version: str = "updated_at",
    columns: Sequence[str] = ("dealname", "amount", "pipeline"),
) -> DataFrame:
    """Only the rows the merge writes: ``action`` insert or update, with the
    values written. Applying them to the target gives ``upsert``."""
    merged = classify_merge(target, source, key, version, columns)
    return merged.where(F.col("outcome").isin(INSERT, UPDATE)).select(
        key, F.col("outcome").alias("action"), *columns, version
    )


def outcome_counts(
    target: DataFrame,
    source: DataFrame,
    key: str = "id",
    version: str = "updated_at",
) -> DataFrame:
    """Number of keys per outcome; all four outcomes, zero counts included."""
    merged = _merge_frame(target, source, key).select(_outcome(version).alias("outcome"))
    counts = merged.groupBy("outcome").agg(F.count(F.lit(1)).alias("ids"))
    spark = target.sparkSession
    outcomes = spark.createDataFrame(
        [(INSERT, 0), (UPDATE, 1), (KEEP, 2), (TARGET_ONLY, 3)], "outcome string, _o int"
    )
    return (
        F.broadcast(outcomes)
        .join(counts, "outcome", "left")
        .select(
            F.when(F.col("outcome") == INSERT, F.lit("inserted"))
            .when(F.col("outcome") == UPDATE, F.lit("updated"))
            .otherwise(F.col("outcome"))
            .alias("outcome"),
            F.coalesce(F.col("ids"), F.lit(0)).cast("bigint").alias("ids"),
        )
    )
