"""Benchmark passages in documents, against a word-by-word search."""

import random
import re

import pytest

from crmlake.llm.benchmarks import find_benchmark_text, remove_benchmark_text

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words_of(text):
    return WORD.findall((text or "").translate(LOWER))


def brute_force(text, items, size):
    words, hit, names = words_of(text), set(), set()
    for name, item in items:
        own = words_of(item)
        for at in range(max(1, len(own) - size + 1)) if own else []:
            window = own[at : at + size]
            for i in range(len(words) - len(window) + 1):
                if words[i : i + len(window)] == window:
                    hit.update(range(i, i + len(window)))
                    names.add(name)
    return len(words), len(hit), names


def made_up(rng, n):
    """Texts of few different words, so that windows often recur."""
    signs = [" ", ", ", "\n", "-", "  ", "\x00"]
    return "".join(rng.choice(["a", "B", "été", "İ", "7", "日本", "Bc"]) + rng.choice(signs) for _ in range(n))


@pytest.mark.parametrize("block_bytes", [1 << 20, 40])
def test_equals_a_word_by_word_search(spark, block_bytes):
    rng = random.Random(1)
    items = [(i, made_up(rng, rng.randint(0, 14))) for i in range(12)] + [(3, "one Id twice"), (20, None), (21, " ?! "), (22, "a" * 50)]
    docs = [(i, made_up(rng, rng.randint(0, 120)), "own") for i in range(40)]
    docs += [(50, None, "x"), (51, "", "x"), (52, "!", "x"), (53, "é one, ID\ttwice", "x"), (53, "é one, ID\ttwice", "x"), (54, "word " * 30_000 + items[0][1], "x")]
    table = spark.createDataFrame(docs, "doc_id long, body string, n_hit string").repartition(3)
    known = spark.createDataFrame(items, "item_id long, text string")
    options = {"window_words": 4, "block_bytes": block_bytes}
    got = find_benchmark_text(table, known, "body", **options).collect()
    assert len(got) == len(docs)
    text_of = dict((i, t) for i, t, _ in docs)
    for r in got:
        n, hit, names = brute_force(text_of[r.doc_id], items, 4)
        assert (r.n_words, r.n_hit, r.hit_items) == (n, hit, sorted(map(str, names)))
        assert sum(len(words_of(text_of[r.doc_id][s.start : s.end])) for s in r.hit_spans) == hit
    cleaned = remove_benchmark_text(table, known, "body", **options).collect()
    whole = remove_benchmark_text(table, known, "body", whole_documents=True, **options)
    assert {r.n_hit for r in cleaned} == {"own", "x"} and len(cleaned) == len(docs)
    assert next(r.body for r in cleaned if r.doc_id == 53) == "é "
    assert sum(len(words_of(r.body)) for r in cleaned) == sum(r.n_words - r.n_hit for r in got)
    assert sorted(r.doc_id for r in whole.collect()) == sorted(r.doc_id for r in got if not r.n_hit)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert [(r.n_words, r.n_hit, r.hit_items) for r in find_benchmark_text(docs, items).collect()] == [(2, 0, [])]
    assert find_benchmark_text(docs.where("false"), docs.selectExpr("doc_id AS item_id", "text")).count() == 0
