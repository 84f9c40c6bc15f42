"""Exact and near duplicates, and repeated lines, against brute-force versions."""

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from crmlake.llm.exact import exact_duplicates
from crmlake.llm.lines import drop_repeated_lines
from crmlake.llm.simhash import near_duplicates

SCHEMA = "doc_id long, text string, digest string"
ODD = [(1, None), (2, ""), (3, " \n"), (4, "a b"), (4, "a b"), (5, "A  b"), (None, "a b"), (None, "x"), (6, "wörter " * 9000)]


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "clash") for i, t in rows], SCHEMA)


def simhash(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("split_above", [16_384, 2])
def test_near_duplicates_match_all_pairs(spark, split_above):
    rng = np.random.default_rng(1)
    base = [" ".join(rng.choice(["tree", "stone", "water", "light", "road"], 60)) for _ in range(12)]
    rows = list(ODD)
    for at, text in enumerate(base):
        for copy in range(8):
            words = text.split()
            words[int(rng.integers(60))] = "changed"
            rows.append((100 + at * 10 + copy, " ".join(words)))
    got = near_duplicates(frame(spark, rows), split_above=split_above).collect()
    prints = [simhash(t) for _, t in rows]
    label = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 3:
                old, new = label[a], label[b]
                label = [new if x == old else x for x in label]
    least = {}
    for (i, _), x in zip(rows, label):
        if i is not None:
            least[x] = min(i, least.get(x, i))
    want = sorted(((i, p - (1 << 64) if p >> 63 else p, least.get(x)) for (i, _), p, x in zip(rows, prints, label)), key=str)
    assert sorted(map(tuple, got), key=str) == want


@pytest.mark.parametrize("hashed", [F.xxhash64, lambda block: F.octet_length(block).cast("long")])
def test_exact_duplicates_need_no_good_hash(spark, hashed):
    rows = [*ODD, (7, "abcdefgh"), (8, "abcdefgx"), (9, "abcdefgh"), (10, "abcdefg")]
    got = exact_duplicates(frame(spark, rows), block_bytes=512, hashed=lambda b: hashed(b)).collect()
    assert len(got) == len(rows)
    groups = {}
    for i, text in rows:
        groups.setdefault(text or "", []).append(i)
    want = [(i, max((x for x in groups[t or ""] if x is not None), default=None), len(groups[t or ""])) for i, t in rows]
    assert sorted(((r.doc_id, r.keep_id, r.group_size) for r in got), key=str) == sorted(want, key=str)
    assert sum(r.kept for r in got) == len(groups)


def test_repeated_lines_go_but_their_first_copy_stays(spark):
    passage = "one\n two\nthree\nfour"
    rows = [(1, f"start\n{passage}"), (2, f"{passage}\n\nend"), (3, "one\ntwo"), (4, None), (5, "same\n" * 5), (5, "same\n" * 5), (None, f"x\n{passage}")]
    got = {(r.doc_id, r.text) for r in drop_repeated_lines(frame(spark, rows)).collect()}
    assert got == {(1, "start"), (2, "\nend"), (3, "one\ntwo"), (4, None), (5, "same\nsame\nsame\n"), (None, f"x\n{passage}")}


def test_repeats_inside_lines_go(spark):
    passage = "The river runs down to the sea. Boats wait there until the tide! Mr. J. R. Smith counts all of them."
    rows = [(1, f"It starts with some words of its own. {passage}\nend"), (2, f"Another text has a beginning too. {passage} More follows here.\nlast"), (3, "By Mr. J. R. Smith"), (4, f"x\n{passage}")]
    got = {r.doc_id: (r.text, r.removed_lines) for r in drop_repeated_lines(frame(spark, rows)).collect()}
    assert got == {1: (rows[0][1], []), 2: ("Another text has a beginning too. More follows here.\nlast", []), 3: (rows[2][1], []), 4: ("x", [1])}


def test_copies_of_short_texts_go(spark):
    rows = [(1, "one line"), (2, " one line\n"), (3, "one line\nand two"), (4, "one line\n\nand two"), (5, "one line\nand two\nand three"), (6, " \n"), (7, " \n")]
    got = {r.doc_id: r.text for r in drop_repeated_lines(frame(spark, rows)).collect()}
    assert got == dict(rows) | {2: "", 4: ""}


def test_later_copies_protect_no_repeats(spark):
    passage = "one\ntwo\nthree\nfour"
    rows = [(1, passage), (2, f"a\nb\n{passage}\nc\nd"), (3, f"a\nb\n{passage}\nc\nd"), (4, f"{passage}\nx\n{passage}\ny"), (5, "p\nq\nr\ns\np\nq\nr\nt"), (6, "p\nq\nr\ns\np\nq\nr\nt")]
    got = {r.doc_id: r.text for r in drop_repeated_lines(frame(spark, rows)).collect()}
    assert got == {1: passage, 2: "a\nb\nc\nd", 3: "", 4: "x\ny", 5: "p\nq\nr\ns\nt", 6: ""}


def test_empty_table(spark):
    none = frame(spark, [])
    assert near_duplicates(none).count() == exact_duplicates(none).count() == drop_repeated_lines(none).count() == 0


def test_columns_of_any_name_survive_line_clean_up(spark):
    docs = spark.createDataFrame([(i, "one\ntwo\nthree", "t", 5, "k") for i in (1, 2)], "id long, text string, tag string, _id int, at string")
    got = drop_repeated_lines(docs, id_col="id").collect()
    assert sorted(tuple(r)[:5] for r in got) == [(1, "one\ntwo\nthree", "t", 5, "k"), (2, "", "t", 5, "k")]
