"""Which columns of a table determine others.

A set of columns determines another column when adding that column leaves the
number of distinct combinations as it is. Sets are counted by size, smallest
first. A set that holds a column which the rest of the set determines has as
many combinations as it has without that column, so neither it nor any larger
set around it is counted.

Rows that agree on a set agree on each of its columns. So rows are dealt out once
by every column whose values spread them well, and tasks then count all sets with
that column by themselves. Only rows that share the column's value are kept for this.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmlake.session import written

# Sets counted in one pass: each row is copied once for every set of a pass.
SETS_PER_PASS = 64
# Rows that a column may bring together in one task, at most and as a part of all.
TOGETHER, TOGETHER_PART = 2_000_000, 1 / 8
ROWS_PER_TASK = 100_000


@dataclass(frozen=True)
class Dependency:
    """``determinants`` decide ``dependent``.

    ``combinations`` are the distinct combinations of the determinants' values,
    ``evidence`` the rows that share theirs with another row.
    """

    determinants: frozenset[str]
    dependent: str
    combinations: int
    evidence: int


def _count_sets(rows: DataFrame, names: Sequence[str], sets: list[frozenset[str]]) -> dict[frozenset[str], tuple[int, int]]:
    """Per set of columns, its distinct combinations and the rows that share theirs."""
    counts = {}
    for first in range(0, len(sets), SETS_PER_PASS):
        chosen = [sorted(s) for s in sets[first : first + SETS_PER_PASS]]
        groups = rows.groupingSets(chosen, *names).agg(F.sum("rows").alias("rows"), F.grouping_id().alias("left_out"))
        shared = F.sum(F.when(F.col("rows") > 1, F.col("rows")).otherwise(0)).alias("shared")
        for row in groups.groupBy("left_out").agg(F.count("*").alias("groups"), shared).collect():
            kept = [c for i, c in enumerate(reversed(names)) if not row.left_out >> i & 1]
            counts[frozenset(kept)] = (row.groups, row.shared)
    return counts


def _dealt(rows: DataFrame, column: str, others: Sequence[str], tasks: int) -> DataFrame:
    """Rows that share their value of ``column``, one output row per task, values numbered.

    Output: ``first`` (the column's name), ``names`` and ``codes``, a 32-bit number per row for each name.
    """
    names = [column, *others]

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = [[c.dictionary_encode() for c in batch.columns] for batch in batches if len(batch)]
        if not chunks:
            return
        codes = []
        for parts in zip(*chunks):
            whole = pa.chunked_array(parts).unify_dictionaries()
            codes.append(np.concatenate([c.indices.fill_null(-1).to_numpy() for c in whole.chunks]).astype(np.int32) + np.int32(1))
        shared = np.bincount(codes[0])[codes[0]] > 1
        if shared.any():
            found = [c[shared].tobytes() for c in codes]
            columns = [pa.array([column]), pa.array([names]), pa.array([found], pa.list_(pa.binary()))]
            yield pa.RecordBatch.from_arrays(columns, names=["first", "names", "codes"])

    dealt = rows.select(*names).repartition(tasks, column)
    return dealt.mapInArrow(coded, "first string, names array<string>, codes array<binary>")


def _shared_rows(codes: dict[str, np.ndarray], paths: list[tuple[str, ...]]) -> Iterator[tuple[int, int]]:
    """For each of the sorted ``paths`` of columns, the groups of rows that agree on all of them and these rows."""
    steps: list[tuple[str, np.ndarray, np.ndarray]] = []
    for path in paths:
        same = 0
        while same < min(len(steps), len(path)) and steps[same][0] == path[same]:
            same += 1
        del steps[same:]
        for column in path[same:]:
            values = codes[column]
            at, group = steps[-1][1:] if steps else (np.arange(len(values)), np.zeros(len(values), dtype=np.int64))
            if len(at):
                values = values[at].astype(np.int64)
                _, group, sizes = np.unique(group * (values.max() + 1) + values, return_inverse=True, return_counts=True)
                # A row alone in its group stays alone in larger sets.
                shared = sizes[group] > 1
                at, group = at[shared], (np.cumsum(sizes > 1) - 1)[group[shared]]
            steps.append((column, at, group))
        _, at, group = steps[-1]
        yield (int(group.max()) + 1 if len(at) else 0), len(at)


def _count_dealt(dealt: DataFrame, order: Sequence[str], sets: list[frozenset[str]], total: int) -> dict[frozenset[str], tuple[int, int]]:
    """Like ``_count_sets``, for sets whose first column by ``order`` the rows were dealt out by."""
    paths = sorted(tuple(sorted(s, key=order.index)) for s in sets)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, names, codes in zip(*batch.columns):
                arrays = {n.as_py(): np.frombuffer(c.as_buffer(), dtype=np.int32) for n, c in zip(names.values, codes.values)}
                own = [i for i, path in enumerate(paths) if path[0] == first.as_py()]
                groups, shared = np.array([*_shared_rows(arrays, [paths[i] for i in own])], dtype=np.int64).reshape(-1, 2).T
                yield pa.RecordBatch.from_arrays([pa.array(own, pa.int64()), pa.array(groups), pa.array(shared)], names=["at", "groups", "shared"])

    counts = dict.fromkeys(sets, (total, 0))
    parts = dealt.mapInArrow(counted, "at long, groups long, shared long")
    for row in parts.groupBy("at").agg(F.sum("groups").alias("groups"), F.sum("shared").alias("shared")).collect():
        counts[frozenset(paths[row["at"]])] = (total - row.shared + row.groups, row.shared)
    return counts


def minimal_dependencies(df: DataFrame, columns: Sequence[str]) -> list[Dependency]:
    """Every dependency between ``columns`` whose determinants can't spare a column.

    Null equals null. The empty set determines a column of a single value. A
    table without rows has no dependencies. At most a few dozen columns: the
    number of sets grows exponentially with those that determine nothing.
    """
    names = [f"c{i:02}" for i in range(len(columns))]
    picked = df.select(*[F.col(c).alias(n) for c, n in zip(columns, names)])
    rows = written(picked, "dependency_rows")
    total = rows.count()
    if not total:
        return []
    counts = {frozenset(): (1, total if total > 1 else 0)}
    largest = {}
    values = rows.groupingSets([[n] for n in names], *names).agg(F.count("*").alias("rows"), F.grouping_id().alias("left_out"))
    shared = F.sum(F.when(F.col("rows") > 1, F.col("rows")).otherwise(0)).alias("shared")
    for row in values.groupBy("left_out").agg(F.count("*").alias("groups"), shared, F.max("rows").alias("largest")).collect():
        name = next(c for i, c in enumerate(reversed(names)) if not row.left_out >> i & 1)
        counts[frozenset([name])] = (row.groups, row.shared)
        largest[name] = row.largest
    order = sorted(names, key=lambda n: (largest[n], n))
    spreading = [n for n in order if largest[n] <= min(TOGETHER, total * TOGETHER_PART)]
    crowded = order[len(spreading) :]
    # A column without repeats determines all others, so no larger set with it is counted.
    parts = [_dealt(rows, n, order[i + 1 :], total // ROWS_PER_TASK + 1) for i, n in enumerate(spreading) if largest[n] > 1]
    dealt = written(reduce(DataFrame.unionByName, parts), "dependency_codes") if parts else None
    if crowded:
        crowd = written(rows.groupBy(*crowded).agg(F.count("*").alias("rows")), "dependency_crowd")
    found: list[Dependency] = []

    def spare(columns: frozenset[str]) -> str | None:
        """A column that others of the set determine."""
        return next((d.dependent for d in found if d.dependent in columns and d.determinants <= columns), None)

    def size(columns: frozenset[str]) -> int:
        while (column := spare(columns)) is not None:
            columns = columns - {column}
        return counts[columns][0]

    bases = [frozenset()]
    while bases:
        width = len(bases[0]) + 1
        larger = [s for s in map(frozenset, combinations(names, width)) if spare(s) is None]
        if width > 1:
            inside = [s for s in larger if s.isdisjoint(spreading)]
            if inside:
                counts |= _count_sets(crowd, crowded, inside)
            if len(inside) < len(larger):
                counts |= _count_dealt(dealt, order, [s for s in larger if not s.isdisjoint(spreading)], total)
        for base in bases:
            known = {d.dependent for d in found if d.determinants <= base}
            for column in names:
                if column not in base and column not in known and size(base | {column}) == counts[base][0]:
                    found.append(Dependency(base, column, *counts[base]))
        bases = [s for s in larger if spare(s) is None]
    named = dict(zip(names, columns))
    return [
        Dependency(frozenset(named[c] for c in d.determinants), named[d.dependent], d.combinations, d.evidence)
        for d in found
    ]
