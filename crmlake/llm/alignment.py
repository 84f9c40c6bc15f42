"""Alignment of the tokens that two tokenizers make of the same texts.

Both tokenizers cut the same bytes, so each token is an interval. All intervals
are sorted by their start; where one starts at or after the furthest end so
far, a new group begins. A group is thus the shortest stretch of text that both
tokenizers cut out whole. Every token of one side is linked to every token of
the other side in its group.

Over a corpus, a pair of ids is rated by the number of documents that hold it
linked. These numbers are counted per portion of texts first, and each portion
gets back only those of its own pairs, so neither documents nor pairs pass
through one place.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crmlake.llm.common import read_documents, stored
from crmlake.llm.tokens import encoder, in_portions

# Characters aligned at once; one longer text is aligned alone.
_CHARS_AT_ONCE = 1_000_000


class TokenBytes:
    """The bytes that each id of a vocabulary stands for."""

    def __init__(self, pieces: list[bytes]):
        self.pieces = pieces
        self.sizes = np.array([len(p) for p in pieces], dtype=np.int64)

    def spelled(self, ids: np.ndarray, counts: np.ndarray) -> list[bytes]:
        """The joined bytes of each text's ids."""
        data = b"".join(map(self.pieces.__getitem__, ids.tolist()))
        upto = np.r_[0, np.cumsum(self.sizes[ids])][np.r_[0, np.cumsum(counts)]].tolist()
        return [data[s:e] for s, e in zip(upto, upto[1:])]


def _byte_of_letter() -> dict[str, int]:
    """How byte-level vocabularies write bytes: printable ones as themselves, others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


class TokenizerPair:
    """A byte-level tokenizer (A) and a sentence-piece model (B) that puts a blank before each text."""

    def __init__(self, a_path: str, b_path: str):
        import sentencepiece

        self.a = encoder(a_path, plain_specials=True)
        names = self.a.tokenizer.get_vocab(with_added_tokens=True)
        byte_of = _byte_of_letter()
        pieces = [b""] * (max(names.values()) + 1)
        for name, id_ in names.items():
            # Names of special tokens hold no letter outside the table either.
            pieces[id_] = bytes(byte_of.get(c, 0) for c in name)
        self.a_bytes = TokenBytes(pieces)
        self.b = sentencepiece.SentencePieceProcessor(model_file=b_path)
        size = range(self.b.get_piece_size())
        spelled = lambda i: bytes([int(self.b.id_to_piece(i)[1:-1], 16)]) if self.b.is_byte(i) else self.b.id_to_piece(i).replace("▁", " ").encode()
        self.b_bytes = TokenBytes([b"" if self.b.is_control(i) or self.b.is_unknown(i) else spelled(i) for i in size])

    def encode(self, texts: list[str | None]) -> tuple[tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
        """Ids and their number per text from A and from B.

        Texts that are null, empty, or not spelled exactly by both have none.
        """
        wanted = [f" {t}".encode() if t else b"" for t in texts]
        a = self.a.encode_all([f" {t}" if t else None for t in texts])
        lists = self.b.encode([t or "" for t in texts], num_threads=1)
        sizes = np.fromiter(map(len, lists), np.int64, len(lists))
        b = np.fromiter(chain.from_iterable(lists), np.int64, int(sizes.sum())), sizes
        exact = np.array([x == y == w for x, y, w in zip(self.a_bytes.spelled(*a), self.b_bytes.spelled(*b), wanted)], dtype=bool)
        return tuple((ids[np.repeat(exact, counts)].astype(np.int64), counts * exact) for ids, counts in (a, b))


@lru_cache(maxsize=1)
def tokenizer_pair(a_path: str, b_path: str) -> TokenizerPair:
    """This process's tokenizers."""
    return TokenizerPair(a_path, b_path)


def groups_of(a_sizes: np.ndarray, b_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of each A token and of each B token, given their sizes in bytes over the same text."""
    end = np.concatenate([np.cumsum(a_sizes), np.cumsum(b_sizes)])
    start = end - np.concatenate([a_sizes, b_sizes])
    order = np.lexsort((start,))
    furthest = np.maximum.accumulate(end[order])
    begins = np.r_[False, start[order][1:] >= furthest[:-1]] if len(order) else np.zeros(0, bool)
    group = np.empty(len(order), dtype=np.int64)
    group[order] = np.cumsum(begins)
    return group[: len(a_sizes)], group[len(a_sizes) :]


def _counted(keys: np.ndarray, times: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and how often each occurs (or the sum of its ``times``)."""
    if times is None:
        keys = np.sort(keys)
        first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: len(keys)])
        return keys[first], np.diff(np.r_[first, len(keys)])
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: len(keys)])
    return keys[first], np.add.reduceat(times[order], first) if len(keys) else times


class Alignment:
    """Aligned tokens of several texts."""

    def __init__(self, pair: TokenizerPair, texts: list[str | None]):
        (self.a, self.n_a), (self.b, self.n_b) = pair.encode(texts)
        self.a_group, self.b_group = groups_of(pair.a_bytes.sizes[self.a], pair.b_bytes.sizes[self.b])
        # Groups never cross texts. Those of text i run from edge[i] to edge[i + 1].
        ends = np.cumsum(self.n_a)
        self.edge = np.r_[0, np.r_[-1, self.a_group][ends] + 1]
        self.in_a = np.bincount(self.a_group)
        self.in_b = np.bincount(self.b_group)

    def n_links(self) -> np.ndarray:
        """Links per text."""
        return np.diff(np.r_[0, np.cumsum(self.in_a * self.in_b)][self.edge])

    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Number of distinct linked id pairs per text, these pairs as A id * 2^32 + B id, and their links."""
        # Ids that repeat within a group are joined first, so long groups stay small.
        a, a_times = _counted(self.a_group << 32 | self.a)
        b, b_times = _counted(self.b_group << 32 | self.b)
        group, low = a >> 32, (1 << 32) - 1
        b_in = np.bincount(b >> 32, minlength=len(self.in_a))
        partners = b_in[group]
        upto = np.cumsum(partners)
        left = np.repeat(np.arange(len(a)), partners)
        right = np.arange(len(left)) + np.repeat((np.cumsum(b_in) - b_in)[group] - upto + partners, partners)
        ids = (a[left] & low) << 32 | (b[right] & low)
        distinct, which = np.unique(ids, return_inverse=True)
        text = np.searchsorted(self.edge, group[left], "right") - 1
        found, times = _counted(text << 32 | which, a_times[left] * b_times[right])
        return np.bincount(found >> 32, minlength=len(self.n_a)), distinct[found & low], times

    def written(self, names: list[list[str]]) -> list[str]:
        """The groups of each text: ``a1,a2|b1;a3|b2,b3``."""
        place = np.concatenate([2 * self.a_group, 2 * self.b_group + 1])
        order = np.argsort(place, kind="stable")
        place = place[order]
        last = np.r_[place[1:] != place[:-1], True][: len(place)]
        a_size, b_size = len(names[0]) // 2, len(names[1]) // 2
        # Each list holds the ids with a comma behind them, then with the sign that ends their side.
        ids = np.concatenate([self.a, self.b + 2 * a_size])[order]
        ids += np.where(place % 2, b_size, a_size) * last
        parts = list(map((names[0] + names[1]).__getitem__, ids.tolist()))
        upto = np.r_[0, np.cumsum(self.n_a + self.n_b)].tolist()
        return ["".join(parts[s:e])[:-1] for s, e in zip(upto, upto[1:])]


_ADDED = {"n_a": "bigint", "n_b": "bigint", "n_groups": "bigint", "n_links": "bigint", "groups": "string"}
_LINKED = {"portion": "bigint", "linked": "array<bigint>", "linked_times": "array<bigint>"}
_RATED = {"n_best": "bigint", "count_sum": "bigint"}


def align_tokens(docs: DataFrame, a_path: str, b_path: str, text_col: str = "text") -> DataFrame:
    """``docs`` with the aligned tokens of two tokenizers, and the links between them.

    Added are ``n_a``, ``n_b``, ``n_groups``, ``n_links`` and ``groups``, written as
    ``a1,a2|b1;a3|b2,b3`` with the ids of A and B in order; and, for
    :func:`rate_links`, the number of the text's ``portion`` and its distinct
    ``linked`` pairs with their number of links. They replace columns of these
    names. Texts that are null, empty or not spelled exactly by both tokenizers
    have no tokens.
    """
    kept = docs.drop(*_ADDED, *_LINKED)
    place, width = kept.columns.index(text_col), len(kept.columns)
    found = kept.withColumns({name: F.lit(None).cast(kind) for name, kind in (_ADDED | _LINKED).items()})

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = tokenizer_pair(a_path, b_path)
        names = [
            [f"{i}{sign}" for sign in ("," + last) for i in range(len(side.pieces))]
            for side, last in ((pair.a_bytes, "|"), (pair.b_bytes, ";"))
        ]
        portion = TaskContext.get().partitionId() << 32
        for batch in batches:
            at = 0
            for texts in in_portions((t.as_py() for t in batch.column(place)), _CHARS_AT_ONCE):
                aligned = Alignment(pair, texts)
                sizes, linked, times = aligned.pairs()
                cuts = pa.array(np.r_[0, np.cumsum(sizes)], pa.int32())
                values = [
                    aligned.n_a,
                    aligned.n_b,
                    np.diff(aligned.edge),
                    aligned.n_links(),
                    aligned.written(names),
                    np.full(len(texts), portion),
                    pa.ListArray.from_arrays(cuts, linked),
                    pa.ListArray.from_arrays(cuts, times),
                ]
                own = batch.slice(at, len(texts)).columns[:width]
                added = [pa.array(v, batch.schema.field(i).type) for i, v in enumerate(values, width)]
                yield pa.RecordBatch.from_arrays([*own, *added], names=batch.schema.names)
                at += len(texts)
                portion += 1

    return found.mapInArrow(rows, T.StructType([T.StructField(f.name, f.dataType) for f in found.schema]))


def rate_links(aligned: DataFrame) -> DataFrame:
    """Rate the links of ``aligned``, a written table of :func:`align_tokens`, by the documents that hold their pair.

    ``count_sum`` adds up these numbers over a document's links. ``n_best`` is the
    number of links whose pair is held by the most documents of all pairs with
    the same A id. The columns that only serve this step are dropped.
    """

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            portions = batch.column(0).to_numpy()
            edges = np.r_[0, np.flatnonzero(np.diff(portions)) + 1, len(portions)] if len(portions) else [0]
            for start, end in zip(edges, edges[1:]):
                pairs, docs = _counted(batch.column(1).slice(start, end - start).flatten().to_numpy())
                columns = [np.full(len(pairs), portions[start]), pairs, docs]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["portion", "pair", "docs"])

    by_portion = stored(aligned.select("portion", "linked").mapInArrow(distinct, "portion bigint, pair bigint, docs bigint"), "linked-pairs")
    # An A id has at most as many pairs as B has ids.
    same_a = Window.partitionBy(F.shiftright("pair", 32))
    total = by_portion.groupBy("pair").agg(F.sum("docs").alias("n"))
    total = stored(total.withColumn("best", F.col("n") == F.max("n").over(same_a)), "pair-totals")
    rated = by_portion.select("portion", "pair").join(total, "pair")
    found = aligned.drop(*_RATED).withColumns({name: F.lit(None).cast(kind) for name, kind in _RATED.items()}).drop(*_LINKED)

    names = found.columns

    def rate(docs: pa.Table, pairs: pa.Table) -> pa.Table:
        known, n, best = (pairs[c].to_numpy() for c in ("pair", "n", "best"))
        order = np.argsort(known)
        linked, times = (docs[c].combine_chunks() for c in ("linked", "linked_times"))
        at = order[np.searchsorted(known, linked.flatten().to_numpy(), sorter=order)]
        times, ends = times.flatten().to_numpy(), np.cumsum(linked.value_lengths().to_numpy())
        for name, values in (("n_best", times * best[at]), ("count_sum", times * n[at])):
            docs = docs.append_column(name, pa.array(np.diff(np.r_[0, np.cumsum(values, dtype=np.int64)][np.r_[0, ends]])))
        return docs.select(names)

    return aligned.drop(*_RATED).groupBy("portion").cogroup(rated.groupBy("portion")).applyInArrow(rate, found.schema)


def token_alignment(spark: SparkSession, data_dir: str, a_path: str | None = None, b_path: str | None = None) -> DataFrame:
    """Aligned tokens of every document in numbers, with a checksum of its groups.

    The tokenizers default to ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in
    the folder TOKENIZER_DIR.
    """
    a_path = a_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    b_path = b_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    aligned = align_tokens(read_documents(spark, data_dir).select("doc_id", "text"), a_path, b_path)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = stored(aligned.withColumn("groups_sha256", digest).drop("text", "groups"), "aligned-tokens")
    return rate_links(aligned).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
