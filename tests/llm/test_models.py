"""Language, toxicity, credentials, mixing and vector search on small made-up rows."""

import random
import re

import numpy as np

from crmlake.llm import toxicity
from crmlake.llm.common import likely_matches
from crmlake.llm.credentials import ASSIGN, CANDIDATE, find_secrets, learn_characters
from crmlake.llm.language import LanguageModel, identify_languages, learn_languages, words_of
from crmlake.llm.mixing import mix
from crmlake.llm.toxicity import WIDTHS, ToxicityModel, _rows_of, learn_toxicity, score_toxicity
from crmlake.llm.vectors import build_index, nearest_neighbours, usable


def test_languages_by_words_then_letters(spark):
    model = LanguageModel.learn([("the cat and the house", "en"), ("der hund und das haus", "de")])
    docs = spark.createDataFrame([(1, "The house", "x"), (2, "Hunde", "x"), (3, None, "x"), (4, "12 !", "x"), (5, "", "x"), (6, "²", "x")], "doc_id long, text string, lang_pred string")
    got = {r.doc_id: r for r in identify_languages(docs, model).collect()}
    assert [got[i].lang_pred for i in range(1, 7)] == ["en", "de", "und", "und", "und", "und"]
    assert all(0 <= r.lang_score <= 1 for r in got.values())


def test_languages_are_learned_from_every_text(spark):
    rng = random.Random(3)
    rows = [(" ".join(rng.choices(["the", "cat", "é²x", "House"], k=5)), "en") for _ in range(1600)]
    rows += [("der hund " * 15_000 + "haus", "de"), ("das", "de"), (None, "de"), ("lost", None)]
    got = learn_languages(spark.createDataFrame(rows, "text string, lang string"))
    want = LanguageModel.learn([r for r in rows if None not in r])
    assert got.languages == want.languages and np.allclose(got.unknown, want.unknown)
    for found, wanted in ((got.words, want.words), (got.pieces, want.pieces)):
        assert found.keys() == wanted.keys()
        assert all(np.allclose(got.table[at], want.table[wanted[key]]) for key, at in found.items())


def test_toxicity_is_learned_from_every_text(spark, monkeypatch):
    # Insults made up for the test; each is so rare that a part of the texts would miss most.
    monkeypatch.setattr(toxicity, "START_FROM", 100)
    monkeypatch.setattr(toxicity, "TEXTS_EACH", 1_000)
    rng = random.Random(4)
    insults = ["".join(rng.choices("bcdfgklmnprst", k=9)) for _ in range(60)]
    neutral = ["".join(rng.choices("aeiou", k=7)) for _ in range(200)]
    rows = [(i, " ".join(rng.choices(neutral, k=12) + [insults[i // 2 % 60]] * (i % 2)), i % 2) for i in range(3000)]
    model = learn_toxicity(spark.createDataFrame(rows, "id long, text string, label int"))
    assert np.mean(model.score(insults) >= 0.7) >= 0.95
    assert np.mean(model.score(neutral) < 0.7) >= 0.95


def test_texts_without_a_label_stay_out_of_the_join(spark):
    rng = random.Random(7)
    ids = [rng.randrange(-(2**63), 2**63) for _ in range(5000)] + [0, 1, -1]
    labelled = set(ids[::10]) | {1}
    texts = spark.createDataFrame([(i, f"text {i}") for i in [*ids, ids[0], None]], "id long, text string")
    got = likely_matches(texts, spark.createDataFrame([(i,) for i in [*labelled, ids[0], 77]], "id long"), "id").collect()
    assert sorted(r.id for r in got if r.id in labelled) == sorted(i for i in [*ids, ids[0]] if i in labelled)
    assert all(r.text == f"text {r.id}" for r in got) and len(got) <= len(labelled) + 20


def test_toxicity_finds_unseen_texts(spark):
    # Insults made up for the test, hidden among neutral words.
    rng = random.Random(5)
    neutral = [f"w{rng.randrange(10**6)}x".translate(str.maketrans("0123456789", "abcdefghij")) for _ in range(300)]

    def text(toxic):
        words = rng.choices(neutral, k=30)
        if toxic:
            words[rng.randrange(30)] = rng.choice(["grumblor", "snarkovit"]) + rng.choice(["", "en", "us", "isch"])
        return " ".join(words)

    rows = [(i, text(i % 2), i % 2) for i in range(1200)]
    model = learn_toxicity(spark.createDataFrame(rows[:900] + [(-1, None, 1), (-2, "x", None)], "id long, text string, label int"))
    docs = spark.createDataFrame([r[:2] for r in rows[900:]] + [(-1, None), (-2, "")], "id long, text string")
    got = {r.id: r.toxicity for r in score_toxicity(docs, model).collect()}
    right = sum((got[i] >= 0.7) == bool(label) for i, _, label in rows[900:])
    assert right >= 0.95 * 300 and got[-1] < 0.7 and got[-1] == got[-2]
    assert all(0 <= x <= 1 for x in ToxicityModel().score(["anything", None]))


def test_texts_are_scored_word_by_word():
    """Batched scores equal those of one text and one window at a time."""
    rng = random.Random(8)
    samples = [("the cat and the house", "en"), ("der hund und das haus", "de")]
    model = ToxicityModel()
    model.languages = language = LanguageModel.learn(samples)
    model.bias = np.float32(0)
    texts = ["", "one", "two words", "² ²", "12 !"] + [" ".join(rng.choices(["the", "hund", "catz", "xq", "haus", "é²"], k=rng.randint(1, 40))) for _ in range(60)]
    texts.append("the house " * 150_000 + "hund")
    logits, langs = model.judge([words_of(t) for t in texts])
    shared, scores = language.predict([words_of(t) for t in texts])
    assert langs == shared
    for text, logit, lang, score in zip(texts, logits, langs, scores):
        words = words_of(text)
        # Repeats add no new windows.
        rows = model.embedding[np.array([_rows_of(w) for w in words[-50:]], dtype=int).reshape(-1, 3)].mean(axis=1)
        best = []
        for width, filters in zip(WIDTHS, model.filters):
            padded = np.concatenate([rows, np.zeros((max(0, width - len(rows)), rows.shape[1]))])
            windows = [sum(padded[i + k] @ filters[k] for k in range(width)) for i in range(len(padded) - width + 1)]
            best.append(np.maximum(np.max(windows, axis=0), 0))
        assert abs(np.concatenate(best) @ model.out - logit) < 1e-4
        counted = np.zeros(2)
        for word in words:
            if word in language.words:
                counted += language.table[language.words[word]]
                continue
            for length in range(min(5, len(word) + 2), 0, -1):
                pieces = list(word) if length == 1 else [f" {word} "[i : i + length] for i in range(len(word) + 3 - length)]
                if any(p in language.pieces for p in pieces):
                    break
            counted += np.mean([language.table[language.pieces[p]] if p in language.pieces else language.unknown[length] for p in pieces], axis=0)
        if not any(map(str.isalpha, text)):
            assert (lang, score) == ("und", 0)
        else:
            share = np.exp(counted / len(words))
            assert lang == language.languages[share.argmax()] and abs(share.max() / share.sum() - score) < 1e-4


def test_clean_texts_are_scored_by_their_own_language():
    model = ToxicityModel()
    model.languages = LanguageModel.learn([("the cat and the house", "en"), ("der hund und das haus", "de")])
    model.cuts = {"en": -1.0, "de": 4.0}
    judge, outputs = model.judge, {"house": -7.0, "haus": -5.0, "hund": -2.0}
    model.judge = lambda texts: (np.array([outputs[words[0]] for words in texts]), judge(texts)[1])
    english, german, same_distance = model.score(["house", "haus", "hund"])
    assert german < english and abs(english - same_distance) < 1e-12


def test_secrets_and_random_strings(spark):
    # All credentials here are made up for the test.
    rng = random.Random(6)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    noise = ["".join(rng.choices(letters, k=24)) for _ in range(200)]
    names = ["".join(rng.choices(["user", "account", "total", "index", "value", "name", "count"], k=4)) for _ in range(200)]
    ratios = learn_characters(spark.createDataFrame([(v, True) for v in noise[1:]] + [(v, False) for v in names[1:]], "value string, random boolean"))
    text = f"é Token: 'abcdef' secret=abc {noise[0]} {names[0]} AKIA{'B2' * 8} {'0a' * 12} password==x"
    rows = [(1, text), (2, None), (3, ""), (3, "")]
    got = find_secrets(spark.createDataFrame(rows, "doc_id long, text string"), ratios).collect()
    spans = next(r.secrets for r in got if r.doc_id == 1)
    assert [(s.kind, text[s.start : s.end]) for s in spans] == [
        ("assign", "Token: 'abcdef"),
        ("random", noise[0]),
        ("access", f"AKIA{'B2' * 8}"),
        ("hex", "0a" * 12),
    ]
    assert len(got) == 4 and all(not r.secrets for r in got if r.doc_id != 1)


def test_known_secrets_equal_those_of_the_re_module(spark):
    # All credentials here are made up for the test.
    rng = random.Random(10)
    parts = ["token", "Secret", "API_key", "apikey", '"', "'", ": ", "=", " = ", "AKIA", "ABCD1234", "deadbeef", "0123456789ab", "é", "\n", " ", ".", "-", "zz", "x" * 17, "Q7" * 9]
    texts = [None, ""] + ["".join(rng.choices(parts, k=rng.randint(1, 60))) for _ in range(400)]
    texts.append("".join(rng.choices(["ab12" * 6, "AKIA" + "Z9" * 8, "token=abcdef", "Q7w" * 8, "日本"], k=1)[0] + " " for _ in range(100_000)))
    docs = spark.createDataFrame([(i, t, "own", 7) for i, t in enumerate(texts)], "doc_id long, body string, _assign string, random int")
    # Every pair of characters speaks for a random string here, so all candidates are reported.
    got = find_secrets(docs, [1.0] * 69**2, "body").collect()
    assert len(got) == len(texts) and {(r._assign, r.random) for r in got} == {("own", 7)}
    for r in got:
        text = texts[r.doc_id] or ""
        want = [(m.start(), 0, m.end()) for m in re.finditer(ASSIGN, text) if len(m[2]) >= 6]
        want += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        want += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        covered = np.zeros(len(text) + 1, dtype=int)
        for start, _, end in want:
            covered[start:end] = 1
        want += [(m.start(), 3, m.end()) for m in re.finditer(CANDIDATE, text) if not covered[m.start() : m.end()].any()]
        assert [(s.start, s.kind_order, s.end) for s in r.secrets] == sorted(want)


def test_mix_meets_its_targets(spark):
    rng = random.Random(7)
    rows = [(i, "w " * min(900, int(rng.expovariate(0.02)) + 1), rng.choice(["a", "b", "b", "b", None])) for i in range(600)]
    rows += [(1000, None, "a"), (1001, "", "empty"), (1002, "same words", "b"), (1002, "same words", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mix(docs).collect()
    assert len(got) == len(rows) and all(0 <= r.copies <= 3 for r in got)
    for source in ("a", "b", None):
        of = [r for r in got if r.source == source]
        assert abs(sum(r.copies * r.size for r in of) - of[0].target) <= 20
        assert of[0].source_size == sum(len(re.findall(r"\S+", t or "")) for _, t, s in rows if s == source)
    assert abs(sum({r.source: r.target for r in got}.values()) - sum(r.size for r in got)) < 1e-3
    assert sorted(map(str, got)) == sorted(map(str, mix(docs.repartition(5)).collect()))
    assert mix(docs.where("false")).count() == 0


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(8)
    data = rng.normal(size=(400, 24)).round(2)
    data[50:120] = data[7]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    odd = [(900, None), (1000, [0.0] * 24), (1100, [float("nan")] * 24), (1200, [1.0, 2.0]), (None, [1.0] * 24), (1300, [None] * 24)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    asked = usable(table, "vec_id", "embedding").where("id % 57 = 0")
    got = nearest_neighbours(build_index(table), asked, at_once=3).collect()
    hits = 0
    for q in range(0, 400, 57):
        score = np.sqrt(((data - data[q]) ** 2).sum(axis=1))
        want = [i for i in np.lexsort((np.arange(400), score)) if i != q][:10]
        mine = [r.vec_id for r in sorted(got, key=lambda r: r.rank) if r.query_id == q]
        hits += len(set(want) & set(mine))
    assert len(got) == 80 and hits >= 72
    assert nearest_neighbours(build_index(table.where("false")), asked.where("false")).count() == 0
