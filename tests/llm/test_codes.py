"""Vector codes, against the distances to all codebook entries."""

import numpy as np
import pytest

from crmlake.llm.codes import NearestEntry, encode_vectors, learn_codebooks


@pytest.mark.parametrize("entries", [1, 5, 64, 150])
def test_nearest_entry_equals_all_distances(entries):
    rng = np.random.default_rng(entries)
    book = rng.integers(-6, 6, (entries, 3))  # few values, so that distances tie
    points = rng.integers(-9, 9, (2000, 3))
    distances = ((points[:, None] - book) ** 2).sum(axis=2)
    number, least = NearestEntry(book).find(points)
    assert (number == distances.argmin(axis=1)).all() and (least == distances.min(axis=1)).all()


def by_hand(vectors, parts, entries, rounds):
    """The same rounds over plain integers."""
    whole = [[int(np.floor(4096 * x)) for x in v] for v in vectors]
    width = len(whole[0]) // parts
    cut = [[v[p * width : (p + 1) * width] for v in whole] for p in range(parts)]
    books = [c[:entries] for c in cut]

    def nearest(book, part):
        return min((sum((a - b) ** 2 for a, b in zip(e, part)), i) for i, e in enumerate(book))

    for _ in range(rounds):
        for book, column in zip(books, cut):
            chosen = [nearest(book, part)[1] for part in column]
            for i in set(chosen):
                of = [part for part, c in zip(column, chosen) if c == i]
                book[i] = [sum(x) // len(of) for x in zip(*of)]
    found = [[nearest(book, part) for part in column] for book, column in zip(books, cut)]
    return books, ["".join(f"{f[i][1]:02x}" for f in found) for i in range(len(whole))], [sum(f[i][0] for f in found) for i in range(len(whole))]


def test_codes_equal_plain_arithmetic(spark):
    rng = np.random.default_rng(9)
    data = (rng.normal(size=(300, 8)) * rng.choice([0.1, 1], (300, 1))).round(3)
    data[40:90] = data[3]
    odd = [(-1, None, "x"), (-2, [0.1] * 7 + [None], "x"), (-3, [float("nan")] * 8, "x"), (-4, [float("-inf")] + [0.0] * 7, "x"), (900, [0.5], "x"), (901, [], "x")]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(data)] + [(299, data[299].tolist(), "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, error string").repartition(4)
    books = learn_codebooks(table, parts=4, entries=7, rounds=3)
    want, codes, errors = by_hand([v for _, v, _ in rows], 4, 7, 3)
    assert books.entries.tolist() == want
    got = encode_vectors(table, books).collect()
    assert sorted((r.vec_id, r.code, r.error) for r in got) == sorted(zip([i for i, _, _ in rows], codes, errors))


def test_unusable_tables(spark):
    table = spark.createDataFrame([(1, [2.0, 3.0]), (2, None)], "vec_id long, embedding array<float>")
    assert learn_codebooks(table.where("vec_id = 2")) is None
    with pytest.raises(ValueError, match="equal parts"):
        learn_codebooks(table)
    few = encode_vectors(table, learn_codebooks(table, parts=2)).collect()
    assert [(r.vec_id, r.code, r.error) for r in few] == [(1, "0000", 0)]
