"""Near duplicates by SimHash fingerprints, compared through pivot distances.

Every document gets a 64-bit fingerprint: the bitwise majority over the hashes
of its word shingles. Two fingerprints link when they differ in at most
``max_bits`` bits, and linked documents form a component.

Pairs are found without comparing everything with everything:

1. Equal fingerprints are reduced to one row.
2. The 64 bits are cut into six blocks. Three differing bits spoil at most
   three blocks, so linked fingerprints agree in some three blocks; each
   fingerprint is filed under the 20 choices of three.
3. Within one file, a table of Hamming distances to reference fingerprints
   (pivots) is computed once per member. By the triangle inequality, a
   coordinate that differs by more than ``max_bits`` rules a pair out. Members
   are sorted by the first coordinate, which limits each one's partners to a
   window; the largest difference over all pivots removes most of the rest.
4. Survivors are verified by their real Hamming distance.

A task returns the spanning links of its members, never all pairs of a group.
A file with more than ``split_above`` members is filed again by its remaining
bits, which leaves at most 2^16 possible members for each new file, so no task
ever holds an unbounded group and no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmlake.llm.common import read_documents, stored
from crmlake.operators import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 3
SPLIT_ABOVE = 16_384
PIVOTS = 24

_HASHES_AT_ONCE = 1 << 16
_ALL = (1 << 64) - 1


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> bytes:
    """The SimHash of one UTF-8 text as 8 bytes, most significant first.

    Letters A-Z are lower-cased; words are separated by ASCII blanks. A text
    with fewer words than a shingle counts as one shingle, and one without
    words (or null) gives zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return bytes(8)
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = list(map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))))
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, len(shingles), _HASHES_AT_ONCE):
        part = shingles[start : start + _HASHES_AT_ONCE]
        digests = np.frombuffer(b"".join(map(xxhash.xxh64_digest, part, repeat(42))), dtype=np.uint8)
        ones += np.unpackbits(digests.reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int32)
    return np.packbits(ones * 2 > len(shingles)).tobytes()


def fingerprints(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """``id_col`` and ``fp`` (the fingerprint's 64 bits as a signed long) per row."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            found = b"".join(fingerprint(t.as_py(), shingle_words) for t in texts)
            fp = np.frombuffer(found, dtype=">i8").astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fp)], names=[id_col, "fp"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, F.col(text_col).cast("string")).mapInArrow(rows, f"`{id_col}` {kind}, fp bigint")


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _thirds(positions: list[int]) -> list[int]:
    """Masks of every choice of three out of six blocks of the given bit positions."""
    blocks = [sum(1 << p for p in part) for part in np.array_split(np.array(positions, dtype=object), 6)]
    return [a | b | c for a, b, c in combinations(blocks, 3)]


def _masks(max_bits: int) -> tuple[list[int], list[list[int]]]:
    """The 20 masks of the first filing, and for each the 20 that refine it."""
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must be from 0 to 3")
    first = _thirds(list(range(64)))
    rest = [[p for p in range(64) if not mask >> p & 1] for mask in first]
    return first, [[mask | m for m in _thirds(free)] for mask, free in zip(first, rest)]


def _spanning_links(fp: np.ndarray, group: np.ndarray, pivots: np.ndarray, max_bits: int) -> np.ndarray:
    """For each row, the smallest row it reaches over links inside its group.

    ``group`` is ascending, and within a group rows ascend by their distance to
    the first pivot.
    """
    table = np.bitwise_count(fp[:, None] ^ pivots[None, :]).astype(np.int8)
    label = np.arange(len(fp))
    left = label.copy()
    step = 0
    while len(left):
        step += 1
        left = left[left + step < len(fp)]
        right = left + step
        near = (group[left] == group[right]) & (table[right, 0] - table[left, 0] <= max_bits)
        left, right = left[near], right[near]
        open_ = label[left] != label[right]
        a, b = left[open_], right[open_]
        kept = np.abs(table[a] - table[b]).max(axis=1, initial=0) <= max_bits
        a, b = a[kept], b[kept]
        linked = np.bitwise_count(fp[a] ^ fp[b]) <= max_bits
        a, b = a[linked], b[linked]
        while len(a):
            low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
            np.minimum.at(label, high, low)
            while not np.array_equal(label, label[label]):
                label = label[label]
            split = label[a] != label[b]
            a, b = a[split], b[split]
    return label


def _linker(max_bits: int, n_pivots: int):
    pivots = np.random.default_rng(7).integers(0, 1 << 64, size=n_pivots, dtype=np.uint64)

    def links(fp: np.ndarray, file: np.ndarray, key: np.ndarray) -> pa.RecordBatch:
        first = np.bitwise_count(fp ^ pivots[0])
        order = np.lexsort((fp, first, key, file))
        fp, file, key = fp[order], file[order], key[order]
        group = np.cumsum(np.r_[False, (file[1:] != file[:-1]) | (key[1:] != key[:-1])])
        label = _spanning_links(fp, group, pivots, max_bits)
        moved = label != np.arange(len(fp))
        u, v = fp[moved].view(np.int64), fp[label[moved]].view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(u), pa.array(v)], names=["u", "v"])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows arrive sorted by file and key; the last group of a batch waits
        # for the next one.
        held = (np.empty(0, np.uint64), np.empty(0, np.int32), np.empty(0, np.int64))
        for batch in batches:
            new = (
                batch.column(0).to_numpy().view(np.uint64),
                batch.column(1).to_numpy(),
                batch.column(2).to_numpy(),
            )
            fp, file, key = (np.concatenate(x) for x in zip(held, new))
            if not len(fp):
                continue
            ends = np.flatnonzero((file != file[-1]) | (key != key[-1]))
            cut = int(ends[-1]) + 1 if len(ends) else 0
            held = (fp[cut:], file[cut:], key[cut:])
            if cut:
                yield links(fp[:cut], file[:cut], key[:cut])
        if len(held[0]):
            yield links(*held)

    return rows


def fingerprint_links(
    fps: DataFrame, max_bits: int = MAX_BITS, split_above: int = SPLIT_ABOVE, n_pivots: int = PIVOTS
) -> DataFrame:
    """Links ``u``, ``v`` that connect all fingerprints within ``max_bits`` bits.

    ``fps`` holds distinct values in ``fp``. Not every close pair is returned,
    but every one is joined by a path of returned links, each a close pair's
    component.
    """
    first, second = _masks(max_bits)
    filed = fps.select(
        "fp",
        F.posexplode(F.array(*[F.col("fp").bitwiseAND(F.lit(_signed(m)).cast("long")) for m in first])).alias("file", "key"),
    )
    shared = filed.groupBy("file", "key").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    members = stored(filed.join(shared, ["file", "key"]), "simhash-files")
    finer = F.array(*[F.array(*[F.lit(_signed(m)).cast("long") for m in masks]) for masks in second])
    large = (
        members.where(F.col("members") > split_above)
        .select("fp", "file", F.posexplode(F.element_at(finer, F.col("file") + 1)).alias("part", "mask"))
        .select(
            "fp",
            (F.lit(len(first)) * (F.col("file") + 1) + F.col("part")).cast("int").alias("file"),
            F.col("fp").bitwiseAND(F.col("mask")).alias("key"),
        )
    )
    small = members.where(F.col("members") <= split_above).select("fp", "file", "key")
    return (
        small.union(large)
        .repartition("file", "key")
        .sortWithinPartitions("file", "key")
        .mapInArrow(_linker(max_bits, n_pivots), "u bigint, v bigint")
    )


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
    split_above: int = SPLIT_ABOVE,
) -> DataFrame:
    """One row per document: ``id_col``, ``fp``, ``component_id``.

    ``component_id`` is the smallest id reachable over links of at most
    ``max_bits`` differing bits, the document's own included. Null and blank
    texts share the fingerprint zero. Repeated rows each return a row. Rows
    with a null id link documents but never name a component (null if a
    component has no other).
    """
    prints = stored(fingerprints(docs, id_col, text_col, shingle_words), "simhash-fingerprints")
    distinct = prints.groupBy("fp").agg(F.min(id_col).alias("first_id"))
    links = fingerprint_links(distinct.select("fp"), max_bits, split_above)
    labels = connected_components(links).select(F.col("node").alias("fp"), "component")
    labelled = stored(
        distinct.join(labels, "fp", "left").select("fp", "first_id", F.coalesce("component", "fp").alias("component")),
        "simhash-components",
    )
    names = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = stored(labelled.join(names, "component").select("fp", "component_id"), "simhash-names")
    return prints.join(named, "fp").select(id_col, "fp", "component_id")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate component of every document, with its fingerprint in hexadecimal."""
    found = near_duplicates(read_documents(spark, data_dir))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
