"""Token alignment, against a comparison token by token."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from crmlake.llm.alignment import align_tokens, groups_of, rate_links
from crmlake.llm.common import stored

A = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
B = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_groups_end_where_both_sides_end():
    rng = np.random.default_rng(3)
    for _ in range(50):
        cuts = [np.unique(np.r_[0, rng.integers(1, 60, rng.integers(0, 30)), 60]) for _ in range(2)]
        common = np.intersect1d(*cuts)
        for cut, group in zip(cuts, groups_of(*map(np.diff, cuts))):
            assert (group == np.searchsorted(common, cut[1:], "left") - 1).all()


def by_token(text, a, b):
    """Groups of one text as lists of A ids and B ids."""
    if not text:
        return []
    wanted = f" {text}".encode()
    a_ids, b_ids = a.encode(" " + text, add_special_tokens=False), b.encode(text)
    # How the byte-level vocabulary writes unprintable bytes.
    letters = {0x100 + i: x for i, x in enumerate([*range(33), *range(127, 161), 173])}
    a_sizes = [len(t) for t in a_ids.tokens]
    b_sizes = [1 if b.is_byte(i) else len(b.id_to_piece(i).replace("▁", " ").encode()) for i in b_ids]
    spelled = b"".join(bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in b_ids)
    assert bytes(letters.get(ord(c), ord(c)) for c in "".join(a_ids.tokens)) == wanted
    if spelled != wanted:
        return []
    groups, i, j, x, y = [([], [])], 0, 0, 0, 0
    while i < len(a_sizes) or j < len(b_sizes):
        if x <= y and i < len(a_sizes):
            x, i = x + a_sizes[i], i + 1
            groups[-1][0].append(a_ids.ids[i - 1])
        else:
            y, j = y + b_sizes[j], j + 1
            groups[-1][1].append(b_ids[j - 1])
        if x == y:
            groups.append(([], []))
    return groups[:-1]


def test_equals_a_comparison_token_by_token(spark):
    rng = random.Random(4)
    parts = ["the", " Tokens", " ", "  ", "\n", "é", "日本語", "🙂", "<|endoftext|>", "<s>", "<0x41>", "ing", "1234", "\t", "\x00", "ß", "▁", "\xa0", "ﬁ", "é"]
    texts = [None, "", " ", "▁", "a" * 3000, "the end\n" * 5000] + ["".join(rng.choices(parts[: rng.choice([12, 20])], k=rng.randint(1, 25))) for _ in range(300)]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(6, texts[6], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, body string, portion string").repartition(3)
    got = rate_links(stored(align_tokens(docs, A, B, "body"), "test")).collect()
    assert len(got) == len(rows)

    a, b = Tokenizer.from_file(A), sentencepiece.SentencePieceProcessor(model_file=B)
    a.encode_special_tokens = True
    want = {i: by_token(t, a, b) for i, t in enumerate(texts)}
    links = {i: Counter((x, y) for g in groups for x in g[0] for y in g[1]) for i, groups in want.items()}
    held = Counter(pair for i, _, _ in rows for pair in links[i])
    best = defaultdict(int)
    for (x, _), n in held.items():
        best[x] = max(best[x], n)
    assert sum(not g for g in want.values()) > 3
    for r in got:
        groups, own = want[r.doc_id], links[r.doc_id]
        assert r.groups == ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        assert (r.n_a, r.n_b) == tuple(sum(len(g[side]) for g in groups) for side in (0, 1))
        assert (r.n_groups, r.n_links) == (len(groups), sum(own.values()))
        assert r.count_sum == sum(n * held[p] for p, n in own.items())
        assert r.n_best == sum(n for p, n in own.items() if held[p] == best[p[0]])


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert rate_links(stored(align_tokens(docs, A, B), "test")).count() == 0
