"""Packing of token pieces into training sequences of a fixed size.

Pieces are dealt out into groups of bounded size. In each group every piece
first goes where it fits best, longest first. A local search then works
on the underfull bins: it takes the emptiest one and moves a piece into another
bin, or exchanges one piece, or two pieces, for a smaller one there. Each step
makes the fuller bin fuller, so the sum of squared fills grows, and the emptiest
bins run empty and vanish. A group ends with about one underfull bin.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from heapq import heapify, heappop
from itertools import combinations

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmlake.llm.common import read_documents, stored
from crmlake.llm.tokens import encoder, in_portions

SEQUENCE_TOKENS = 1024
END_ID = 2
GROUP_PIECES = 20_000
# The search ends after so many bins in a row that could not be emptied.
PATIENCE = 200


def _at_least(levels: int, least: int) -> int:
    """The smallest set bit of ``levels`` from ``least`` on, or -1."""
    rest = levels >> least
    return least + (rest & -rest).bit_length() - 1 if rest else -1


class _Levels:
    """Entries by a level from 0 to ``size``, with quick search for the next level in use."""

    def __init__(self, size: int):
        self.entries: list[dict] = [{} for _ in range(size + 1)]
        self.used = 0

    def add(self, level: int, key, value) -> None:
        self.entries[level][key] = value
        self.used |= 1 << level

    def remove(self, level: int, key) -> None:
        del self.entries[level][key]
        if not self.entries[level]:
            self.used &= ~(1 << level)


def _best_fit(lengths: list[int], size: int) -> list[list[int]]:
    """Put each piece, longest first, into the bin that it fills most, or into a new one."""
    bins: list[list[int]] = []
    gaps = _Levels(size)
    for item in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        length = lengths[item]
        gap = _at_least(gaps.used, length)
        if gap < 0:
            gap, bin_ = size, len(bins)
            bins.append([])
        else:
            bin_ = next(iter(gaps.entries[gap]))
            gaps.remove(gap, bin_)
        bins[bin_].append(item)
        gaps.add(gap - length, bin_, None)
    return bins


def pack_lengths(lengths: list[int], size: int) -> list[list[int]]:
    """Distribute pieces, given by their lengths, over as few bins as the search finds."""
    bins = _best_fit(lengths, size)
    gap = [size - sum(lengths[i] for i in b) for b in bins]
    # An offer is what a bin could take if it gave one piece (or none) away.
    offers = _Levels(size)

    def offer(bin_: int, put) -> None:
        if gap[bin_]:
            put(gap[bin_], (bin_, None))
            for i in bins[bin_]:
                put(gap[bin_] + lengths[i], (bin_, i))

    def publish(bin_: int) -> None:
        offer(bin_, lambda level, key: offers.add(level, key, None))

    def withdraw(bin_: int) -> None:
        offer(bin_, offers.remove)

    def taker(amount: int):
        """The offer that ``amount`` fills most, in return for less than ``amount``."""
        level = _at_least(offers.used, amount)
        while level >= 0:
            for bin_, item in offers.entries[level]:
                if gap[bin_] > level - amount:
                    return level, bin_, item
            level = _at_least(offers.used, level + 1)
        return None

    def drain(donor: int) -> bool:
        """Give the donor's pieces away step by step; true if it changed."""
        changed = False
        while bins[donor]:
            best = None
            for given in [(i,) for i in bins[donor]] + list(combinations(bins[donor], 2)):
                amount = sum(lengths[i] for i in given)
                found = taker(amount) if amount <= size else None
                if found:
                    level, bin_, item = found
                    moved = amount - (lengths[item] if item is not None else 0)
                    rank = (amount - level, moved)
                    if gap[bin_] - moved < gap[donor] and (best is None or rank > best[0]):
                        best = rank, given, bin_, item
            if best is None:
                break
            _, given, bin_, item = best
            withdraw(bin_)
            for i in given:
                bins[donor].remove(i)
                bins[bin_].append(i)
            if item is not None:
                bins[bin_].remove(item)
                bins[donor].append(item)
            for b in (donor, bin_):
                gap[b] = size - sum(lengths[i] for i in bins[b])
            publish(bin_)
            changed = True
        return changed

    for b in range(len(bins)):
        publish(b)
    stuck = 0
    heap = [(-gap[b], b) for b in range(len(bins)) if gap[b]]
    heapify(heap)
    while heap and stuck < PATIENCE:
        level, donor = heappop(heap)
        if not bins[donor] or -level != gap[donor]:
            continue
        withdraw(donor)
        drain(donor)
        if bins[donor]:
            publish(donor)
            stuck += 1
        else:
            stuck = 0
    return [b for b in bins if b]


def pack(pieces: DataFrame, item_col: str = "item", length_col: str = "length", size: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Assign pieces of at most ``size`` tokens to sequences: ``item, sequence_id, offset``.

    ``item_col`` must be unique. Full pieces are sequences of their own.
    """
    items = pieces.select(F.col(item_col).alias("item"), F.col(length_col).cast("int").alias("length"))
    part = items.where(F.col("length") < size)
    groups = max(1, round(part.count() / group_pieces))

    def packed(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("item")
        lengths, items_, group = rows["length"].tolist(), rows["item"].tolist(), int(rows["grp"].iloc[0])
        out = []
        for number, members in enumerate(pack_lengths(lengths, size)):
            offset = 0
            for i in members:
                out.append((items_[i], (group << 32) + number, offset))
                offset += lengths[i]
        return pd.DataFrame(out, columns=["item", "sequence_id", "offset"])

    placed = (
        part.withColumn("grp", F.pmod(F.xxhash64("item"), F.lit(groups)).cast("int"))
        # One task for each group: small as they are, they take long to search.
        .repartitionById(groups, "grp")
        .groupBy("grp")
        .applyInPandas(packed, "item bigint, sequence_id bigint, offset bigint")
    )
    full = items.where(F.col("length") >= size).select("item", (-1 - F.col("item")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return placed.union(full)


def token_pieces(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", size: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Encode whole texts, append ``end_id`` and cut what is longer than ``size``.

    Returns ``id_col, piece, start, length, ids``: all pieces of a document but
    the first have ``size`` tokens; ``ids`` are little-endian unsigned 32-bit
    integers. A null text is empty.
    """
    end = end_id.to_bytes(4, "little")
    names = [id_col, "piece", "start", "length", "ids"]
    kinds = [pa.int32(), pa.int64(), pa.int64(), pa.binary()]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_path).encode
        for batch in batches:
            at = 0
            for texts in in_portions(t.as_py() for t in batch.column(1)):
                source, out = [], []
                for i, ids in enumerate(encode(texts), at):
                    ids += end
                    total = len(ids) // 4
                    start = 0
                    stop = (total - 1) % size + 1
                    piece = 0
                    while start < total:
                        source.append(i)
                        out.append((piece, start, stop - start, ids[start * 4 : stop * 4]))
                        start, stop, piece = stop, stop + size, piece + 1
                at += len(texts)
                arrays = [pa.array(x, k) for x, k in zip(zip(*out), kinds)]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(source)), *arrays], names=names)

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, F.col(text_col).cast("string")).mapInArrow(
        rows, f"`{id_col}` {kind}, piece int, start bigint, length bigint, ids binary"
    )


def numbered_pieces(docs: DataFrame, tokenizer_path: str, **options) -> DataFrame:
    """:func:`token_pieces`, written, with a unique number ``item`` for each piece."""
    return stored(token_pieces(docs, tokenizer_path, **options).withColumn("item", F.monotonically_increasing_id()), "token-pieces")


def in_sequences(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Numbered pieces with their ``sequence_id`` and ``offset``; ``item`` is dropped."""
    return pieces.join(stored(pack(pieces, size=size), "piece-places"), "item").drop("item")


def document_sequences(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Place of every document's tokens in packed sequences, with a checksum of the ids.

    The tokenizer defaults to ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = numbered_pieces(read_documents(spark, data_dir), path)
    # The checksum is taken before the join, which then needn't move the ids.
    return in_sequences(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )
