"""Picking one row per key by an ordering, as an aggregate.

``max_by``/``min_by`` over a struct are aggregates, so Spark combines them
map-side before the shuffle: a key holding a large share of all rows is
reduced in every task to one row per task before it reaches a single
reducer. A window with ``row_number`` would instead send all of a hot key's
rows to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _cols(cs: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cs]


def pick_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    columns: Sequence[str],
    largest: bool = True,
) -> DataFrame:
    """One row per key: the row with the largest (or smallest) ``order``.

    ``order`` is compared lexicographically; rows where the whole ordering
    is null are skipped. Output: ``keys`` then ``columns``.
    """
    payload = F.struct(*[F.col(c) for c in columns])
    ordering = F.struct(*_cols(order))
    agg = F.max_by(payload, ordering) if largest else F.min_by(payload, ordering)
    picked = df.groupBy(*keys).agg(agg.alias("_picked"))
    return picked.select(*keys, *[F.col(f"_picked.{c}").alias(c) for c in columns])


def newest_version_order(
    version: str = "updated_at",
    tiebreak: Sequence[str] = ("run_id", "page_no", "pos"),
) -> list[Column]:
    """Ordering for ``pick_per_key(largest=True)``: the greatest version wins,
    null versions lose to any non-null one, and ties go to the row that is
    earliest in ``tiebreak`` order (the first delivery).
    """
    v = F.col(version)
    return [v.isNotNull(), v] + [-F.col(c) for c in tiebreak]


def earliest_delivery_order(
    tiebreak: Sequence[str] = ("run_id", "page_no", "pos"),
) -> list[Column]:
    """Ordering for ``pick_per_key(largest=False)``: the first delivery wins."""
    return [F.col(c) for c in tiebreak]


def latest_per_key(
    df: DataFrame,
    key: str = "id",
    version: str = "updated_at",
    tiebreak: Sequence[str] = ("run_id", "page_no", "pos"),
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per ``key``: greatest ``version``, nulls last, ties to the
    earliest row in ``tiebreak`` order. Keeps every other column."""
    if columns is None:
        columns = [c for c in df.columns if c != key]
    return pick_per_key(df, [key], newest_version_order(version, tiebreak), columns)
