"""Packing and token shards: exact round trips against whole-text encoding."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from crmlake.llm.packing import in_sequences, numbered_pieces, pack_lengths
from crmlake.llm.tokens import Encoder
from crmlake.llm.wavelet import WaveletMatrix, read_token_shards, write_token_shards

TEXTS = [None, "", " ", "two  blanks \n\n here", "don't; İΣς ﬁ\x1c\x85x", "<|endoftext|> word " * 700, "word"]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_equals_the_tokenizer(name):
    parts = ["a", "The", "é", " ", "  ", "\n", "\x1c", "　", "'s", "42", "!", ".", "́", "İ", "Σ", "</w>", "日本", "\x01", "'", "²", "<|endoftext|>", "<|ENDOFTEXT|>", "<|startoftext|>"]
    rng = random.Random(2)
    texts = TEXTS[1:] + ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(5000)]
    texts += [t.replace("<|endoftext|>", "").replace("<|startoftext|>", "") for t in texts]
    plain = Tokenizer.from_file(path(name))
    want = [np.array(e.ids, dtype="<u4").tobytes() for e in plain.encode_batch(texts, add_special_tokens=False)]
    assert Encoder(path(name)).encode(texts) == want


def test_search_packs_at_least_as_well_as_best_fit():
    rng = random.Random(3)
    lengths = [rng.randint(300, 400) for _ in range(1500)]
    bins = pack_lengths(lengths, 1024)
    assert sorted(i for b in bins for i in b) == list(range(1500))
    assert all(sum(lengths[i] for i in b) <= 1024 for b in bins)
    assert len(bins) < 590  # longest-first best fit alone needs 593 or more
    assert pack_lengths([], 8) == [] and pack_lengths([7, 1, 8], 8) in ([[2], [0, 1]], [[0, 1], [2]])


def test_sequences_hold_every_token_once(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)) + [(1, "")], "doc_id long, text string")
    rows = in_sequences(numbered_pieces(docs, path("byte_bpe_50k.json"))).collect()
    plain = Tokenizer.from_file(path("byte_bpe_50k.json"))
    for i, text in enumerate(TEXTS):
        pieces = sorted((r.piece, r.start, bytes(r.ids)) for r in rows if r.doc_id == i)
        want = np.array(plain.encode(text or "", add_special_tokens=False).ids + [2], dtype="<u4").tobytes()
        assert b"".join(p[2] for p in pieces) == want * (2 if i == 1 else 1)
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 1024


def test_wavelet_matrix_answers():
    ids = np.random.default_rng(4).integers(0, 37, 3001)
    packed = WaveletMatrix.from_bytes(WaveletMatrix.build(ids).to_bytes())
    assert (packed.all_ids() == ids).all()
    for at in range(0, 3001, 50):
        token, before = int(ids[at]), int((ids[:at] == ids[at]).sum())
        assert (packed.access(at), packed.count(token, at), packed.find(token, before)) == (token, before, at)
    assert packed.count(99) == 0 and packed.find(5, 10_000) == -1
    assert len(WaveletMatrix.build(np.empty(0, np.uint32)).all_ids()) == 0


def test_shards_return_what_was_written(spark, scratch):
    docs = spark.createDataFrame([(9 - i, t) for i, t in enumerate(TEXTS)] + [(None, "x")], "doc_id long, text string")
    write_token_shards(docs, path("word_bpe_49k.json"), scratch + "/shards")
    rows = sorted(read_token_shards(spark, scratch + "/shards").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, 3, 4, 5, 6, 7, 8, 9]
    encode = Encoder(path("word_bpe_49k.json")).encode
    start = 0
    for r, text in zip(rows, ["x", *TEXTS[::-1]]):
        assert (r.start, bytes(r.ids)) == (start, encode([text])[0] + b"\x01\0\0\0")
        start += len(r.ids) // 4
