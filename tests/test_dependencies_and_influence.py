"""Dependencies between columns and scores along links, against plain Python."""

import random
from itertools import combinations

import numpy as np
import pytest

from crmlake.operators import dependencies, influence
from crmlake.operators.dependencies import minimal_dependencies
from crmlake.operators.influence import member_influence
from crmlake.plans.quality import property_dependencies
from crmlake.schemas import STAGING_PROPERTY_FIELDS


def every_dependency(rows, columns):
    """All minimal dependencies by comparing the groups of every set of columns."""
    found = set()
    for dependent in columns:
        smallest = []
        others = [c for c in columns if c != dependent]
        for size in range(len(columns)):
            for chosen in combinations(others, size):
                if any(set(s) <= set(chosen) for s in smallest):
                    continue
                groups = {}
                for row in rows:
                    groups.setdefault(tuple(row[c] for c in chosen), []).append(row[dependent])
                if all(len(set(g)) == 1 for g in groups.values()):
                    smallest.append(chosen)
                    evidence = sum(len(g) for g in groups.values() if len(g) > 1)
                    found.add((",".join(sorted(chosen)), dependent, len(groups), evidence))
    return found


def as_rows(found):
    return {(",".join(sorted(d.determinants)), d.dependent, d.combinations, d.evidence) for d in found}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_dependencies_equal_brute_force(spark, seed):
    rng = random.Random(seed)
    columns = ["rows", "b", "c", "d", "e", "one"]
    rows = []
    for _ in range(40):
        b, c = rng.choice(["x", "X", "", None]), rng.choice(["1", "2", None])
        rows.append({"rows": rng.choice("pqrstuv"), "b": b, "c": c, "d": f"{b}{c}", "e": str(b), "one": None})
    df = spark.createDataFrame([tuple(r.values()) for r in rows], ", ".join(f"{c} string" for c in columns))
    found = minimal_dependencies(df, columns)
    assert len(found) == len(as_rows(found))
    assert as_rows(found) == every_dependency(rows, columns)


def test_dependencies_count_larger_sets_without_copying_rows(spark, monkeypatch):
    """Sets with a column that spreads the rows are counted where its equal values lie."""
    rng = random.Random(9)
    columns = ["a", "b", "c", "d"]
    rows = [{c: rng.choice([None, *map(str, range(n))]) for c, n in zip(columns, (90, 60, 40, 30))} for _ in range(300)]
    copied = []
    monkeypatch.setattr(dependencies, "_count_sets", lambda *args: copied.append(args))
    monkeypatch.setattr(dependencies, "ROWS_PER_TASK", 100)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        df = spark.createDataFrame([tuple(r.values()) for r in rows], ", ".join(f"{c} string" for c in columns))
        assert as_rows(minimal_dependencies(df, columns)) == every_dependency(rows, columns)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert not copied


def test_dependencies_of_few_rows(spark):
    one = spark.createDataFrame([("a", None)], "a string, b string")
    assert as_rows(minimal_dependencies(one, ["a", "b"])) == {("", "a", 1, 0), ("", "b", 1, 0)}
    assert minimal_dependencies(one.where("a = 'b'"), ["a", "b"]) == []


def test_property_dependencies_of_current_deals(spark, sf0001):
    from crmlake.plans.common import current_deals
    from crmlake.sources.tables import read_deal_records

    keys = [f.name for f in STAGING_PROPERTY_FIELDS]
    rows = [r.asDict() for r in current_deals(read_deal_records(spark, sf0001), keys).collect()]
    got = [tuple(r) for r in property_dependencies(spark, sf0001).collect()]
    assert len(got) == len(set(got))
    assert set(got) == every_dependency(rows, keys)


def solved(links, start):
    """Scores of all nodes from the linear equations."""
    nodes = sorted({n for link in links for n in link}, key=str)
    at = {n: i for i, n in enumerate(nodes)}
    moves = np.zeros((len(nodes), len(nodes)))
    for a, b in links:
        moves[at[a], at[b]] = moves[at[b], at[a]] = 1
    first = np.array([start.get(n, 0.0) for n in nodes])
    scores = np.linalg.solve(np.eye(len(nodes)) - 0.85 * moves / moves.sum(axis=0), 0.15 * first)
    return dict(zip(nodes, scores))


def test_influence_solves_the_equations(spark):
    rng = random.Random(5)
    links = {(f"d{rng.randrange(60)}", f"m{int(rng.random() ** 3 * 50)}") for _ in range(150)}
    links |= {(f"e{i}", f"n{i + j}") for i in range(12) for j in (0, 1)}  # a long chain
    links |= {("f", "o")}  # out of reach
    start = {f"d{i}": float(10 ** rng.randrange(-6, 3)) for i in range(0, 60, 7)} | {"e0": 1e-9}
    start = {k: v for k, v in start.items() if any(k == d for d, _ in links)}
    got = member_influence(
        spark.createDataFrame(sorted(links), "owner string, member string"),
        spark.createDataFrame(list(start.items()), "owner string, start double"),
    ).collect()
    want = solved(links, start)
    assert {r.member for r in got} == {m for _, m in links}
    for row in got:
        assert row.score == pytest.approx(want[row.member], rel=1e-7, abs=0 if want[row.member] else 1e-300)


def test_influence_rounds_leave_links_in_their_blocks(spark, monkeypatch):
    """Rounds read only the last scores anew, and deal out values, never links."""
    rng = random.Random(6)
    links = {(f"d{rng.randrange(80)}", f"m{rng.randrange(50)}") for _ in range(200)}
    start = {"d1": 0.25, "d2": 0.75} | {next(iter(sorted(links)))[0]: 1.0}
    monkeypatch.setattr(influence, "LINKS_PER_BLOCK", 40, raising=False)
    plans, write = [], influence.RoundTables.write

    def watched(self, df):
        plans.append((df.inputFiles(), df._jdf.queryExecution().executedPlan().toString()))
        return write(self, df)

    monkeypatch.setattr(influence.RoundTables, "write", watched)
    got = member_influence(
        spark.createDataFrame(sorted(links), "owner string, member string"),
        spark.createDataFrame(list(start.items()), "owner string, start double"),
    ).collect()
    want = solved(links, {k: v for k, v in start.items() if any(k == d for d, _ in links)})
    assert {r.member: r.score for r in got} == pytest.approx({m: want[m] for _, m in links}, rel=1e-7)
    assert len(plans) > 5
    for files, plan in plans[1:]:
        assert files and all("influence_rounds" in f for f in files)
        # Scores to members, values to owners, values and scores back to members.
        assert plan.count("ENSURE_REQUIREMENTS") <= 3


def test_influence_without_links_or_start(spark):
    links = spark.createDataFrame([("a", "b"), ("a", "c")], "owner string, member string")
    none = spark.createDataFrame([], "owner string, start double")
    assert {tuple(r) for r in member_influence(links, none).collect()} == {("b", 0.0), ("c", 0.0)}
    assert member_influence(links.where("owner = 'x'"), none).collect() == []
