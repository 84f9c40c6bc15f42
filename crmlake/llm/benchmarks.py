"""Removes benchmark passages from training texts.

Items of a benchmark are cut into windows of consecutive words. The hashes of
all windows go to every task, which scans whole documents for them: a batch of
texts is normalised at once, and the hash of each window of words follows from
running sums over its bytes. Windows found by hash are compared byte for byte.

Words are runs of ASCII letters and digits and of characters outside ASCII; the
case of ASCII letters makes no difference.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crmlake.llm.common import numbered, read_documents
from crmlake.llm.tokens import in_portions
from crmlake.session import RoundTables

WINDOW_WORDS = 10
# Bytes of normalised items whose windows go to every task at once. A longer
# benchmark is looked for block by block.
BLOCK_BYTES = 16 << 20
# Bytes of text normalised at once, and of words hashed at once. One longer
# text is normalised alone.
_TEXT_AT_ONCE = 4 << 20
_HASHED_AT_ONCE = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_WORD = np.zeros(256, dtype=bool)
_IN_WORD[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True
_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2^64


class Words:
    """The words of several texts: lower-cased, one blank apart, with their places."""

    def __init__(self, data: np.ndarray, edges: np.ndarray):
        """Text i spans ``edges[i]`` to ``edges[i + 1]`` of the UTF-8 bytes in ``data``."""
        lower = _LOWER[data]
        inside = _IN_WORD[lower]
        filled = edges[:-1][edges[1:] > edges[:-1]]
        after = np.zeros(len(data), dtype=bool)
        after[1:] = inside[:-1]
        after[filled] = False
        # Of what follows a word, one byte stays and becomes a blank.
        kept = np.flatnonzero(inside | after)
        self.data = np.where(inside[kept], lower[kept], np.uint8(32))
        begins = inside & ~after
        ends = inside.copy()
        ends[:-1] &= begins[1:] | ~inside[1:]
        self.start, self.end = np.flatnonzero(begins[kept]), np.flatnonzero(ends[kept]) + 1
        self.source_start, self.source_end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        # Words of text i are those from edge[i] to edge[i + 1].
        self.edge = np.searchsorted(self.source_start, edges)

    def windows(self, size: int, whole: bool = False) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """First words of all windows of ``size`` words within one text, and the hashes of the windows.

        With ``whole`` only windows that are a whole text.
        """
        if whole:
            first = self.edge[:-1][np.diff(self.edge) == size]
        else:
            last = np.repeat(self.edge[1:], np.diff(self.edge)) - size
            first = np.arange(len(self.start))
            first = first[first <= last]
        stops = self.end[first + size - 1]
        at = 0
        while at < len(first):
            begin = self.start[first[at]]
            upto = max(at + 1, int(np.searchsorted(stops, begin + _HASHED_AT_ONCE, "right")))
            part, length = first[at:upto], int(stops[upto - 1] - begin)
            power, inverse = _powers(length)
            sums = np.zeros(length + 1, dtype=np.uint64)
            np.cumsum(self.data[begin : begin + length] * power, out=sums[1:])
            start = self.start[part] - begin
            code = (sums[stops[at:upto] - begin] - sums[start]) * inverse[start]
            yield part, code ^ (code >> np.uint64(29))
            at = upto


_TABLE: list[np.ndarray] = []


def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's base and of its inverse."""
    if not _TABLE or len(_TABLE[0]) < length:
        size = max(length, _HASHED_AT_ONCE)
        for at, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            power = np.full(size, base, dtype=np.uint64)
            power[0] = 1
            _TABLE[at : at + 1] = [np.multiply.accumulate(power)]
    return _TABLE[0][:length], _TABLE[1][:length]


class BenchmarkWindows:
    """All windows of some benchmark items, to be found by hash and compared by content."""

    def __init__(self, names: list[str], texts: list[bytes], window_words: int = WINDOW_WORDS):
        self.names, self.texts, self.window_words = names, texts, window_words

    def __reduce__(self):
        return BenchmarkWindows, (self.names, self.texts, self.window_words)

    @cached_property
    def tables(self) -> list[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Per window size: the sorted hashes, the items they belong to, and a filter by their last bits."""
        found = []
        for size in range(1, self.window_words + 1):
            parts = list(self.words.windows(size, whole=size < self.window_words))
            if parts:
                first, code = map(np.concatenate, zip(*parts))
                order = np.argsort(code, kind="stable")
                bits = 1 << max(16, min(24, len(code).bit_length() + 4))
                seen = np.zeros(bits, dtype=bool)
                seen[code & np.uint64(bits - 1)] = True
                found.append((size, code[order], first[order], seen))
        return found

    @cached_property
    def words(self) -> Words:
        return Words(*_joined(self.texts))

    def hits(self, words: Words) -> Iterator[tuple[int, int, list[int]]]:
        """First word, number of words and items of every window that occurs in ``words``."""
        own, data, text = self.words, self.words.data.tobytes(), words.data.tobytes()
        item_of = np.repeat(np.arange(len(self.names)), np.diff(own.edge))
        for size, codes, firsts, seen in self.tables:
            # The items of each window met, by its content.
            known: dict[bytes, list[int]] = {}
            for first, code in words.windows(size):
                maybe = np.flatnonzero(seen[code & np.uint64(len(seen) - 1)])
                low = np.searchsorted(codes, code[maybe])
                equal = codes[np.minimum(low, len(codes) - 1)] == code[maybe]
                for word, at in zip(first[maybe[equal]].tolist(), low[equal].tolist()):
                    content = text[words.start[word] : words.end[word + size - 1]]
                    if content not in known:
                        same = firsts[at : np.searchsorted(codes, codes[at], "right")].tolist()
                        same = [f for f in same if data[own.start[f] : own.end[f + size - 1]] == content]
                        known[content] = sorted(set(item_of[same].tolist())) if same else []
                    if known[content]:
                        yield word, size, known[content]


def _joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    edges = np.r_[0, np.cumsum([len(t) for t in texts], dtype=np.int64)]
    return np.frombuffer(b"".join(texts), dtype=np.uint8), edges


def _blocks(items: DataFrame, id_col: str, text_col: str, window_words: int, block_bytes: int) -> Iterator[BenchmarkWindows]:
    """Items in blocks of bounded size. A longer item is cut into stretches that share windows' words."""
    names: list[str] = []
    texts: list[bytes] = []
    room = block_bytes
    rows = items.select(F.col(id_col).cast("string"), F.col(text_col).cast("string")).where(F.col(text_col).isNotNull())
    for name, text in rows.toLocalIterator():
        data = text.encode()
        words = Words(*_joined([data]))
        at = 0
        while at < len(words.start):
            upto = max(at + window_words, int(np.searchsorted(words.source_end, words.source_start[at] + room, "right")))
            upto = min(upto, len(words.start))
            part = data[words.source_start[at] : words.source_end[upto - 1]]
            names.append(name)
            texts.append(part)
            room -= len(part)
            if room <= 0 or upto < len(words.start):
                yield BenchmarkWindows(names, texts, window_words)
                names, texts, room = [], [], block_bytes
            at = upto if upto == len(words.start) else upto - window_words + 1
    if names:
        yield BenchmarkWindows(names, texts, window_words)


def _spans(text: bytes, starts: np.ndarray, ends: np.ndarray) -> list[dict]:
    """Byte ranges of a text as ranges of characters."""
    upto = np.r_[0, np.cumsum((np.frombuffer(text, dtype=np.uint8) & 0xC0) != 0x80)]
    return [{"start": s, "end": e} for s, e in zip(upto[starts].tolist(), upto[ends].tolist())]


def _bytes(text: bytes, places: list[int]) -> np.ndarray:
    """Character positions of a text as byte positions."""
    first = np.flatnonzero((np.frombuffer(text, dtype=np.uint8) & 0xC0) != 0x80)
    return np.r_[first, len(text)][places]


def _found(block: BenchmarkWindows, texts: list[bytes | None], spans: list[list[dict]], items: list[list[str]]) -> tuple[list, ...]:
    """Words, hit words, spans and items per text, those already known included."""
    texts = [t or b"" for t in texts]
    data, edges = _joined(texts)
    words = Words(data, edges)
    change = np.zeros(len(words.start) + 1, dtype=np.int64)
    named: dict[int, set] = defaultdict(set)
    for word, size, of in block.hits(words):
        change[word] += 1
        change[word + size] -= 1
        named[int(np.searchsorted(words.edge, word, "right")) - 1].update(of)
    for i, known in enumerate(spans):
        if known:
            at = _bytes(texts[i], [x for s in known for x in (s["start"], s["end"])]) + edges[i]
            np.add.at(change, np.searchsorted(words.source_start, at), np.tile([1, -1], len(known)))
    hit = np.cumsum(change[:-1]) > 0
    total = np.r_[0, np.cumsum(hit)][words.edge]
    spans, items = list(spans), list(items)
    for i in np.flatnonzero(np.diff(total)).tolist():
        turn = np.diff(np.r_[False, hit[words.edge[i] : words.edge[i + 1]], False].astype(np.int8))
        first, last = np.flatnonzero(turn > 0) + words.edge[i], np.flatnonzero(turn < 0) + words.edge[i] - 1
        spans[i] = _spans(texts[i], words.source_start[first] - edges[i], words.source_end[last] - edges[i])
        items[i] = sorted({*items[i], *(block.names[n] for n in named[i])}, key=lambda n: (n is None, n))
    return np.diff(words.edge), np.diff(total), spans, items


_SPANS = "array<struct<start:int,end:int>>"
_ADDED = {"n_words": "bigint", "n_hit": "bigint", "hit_spans": _SPANS, "hit_items": "array<string>"}


def find_benchmark_text(
    docs: DataFrame,
    items: DataFrame,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    window_words: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """``docs`` with what they share with the benchmark ``items``.

    Added are ``n_words``, ``n_hit`` (words in any shared window), ``hit_spans``
    (their places in characters, runs of words joined) and ``hit_items`` (the
    sorted ids, as text, of the items whose windows occur). They replace columns
    of these names. An item shorter than a window is one window; null texts have
    no words, and items without words are ignored. Rows of items with one id
    count as one item.

    Documents are scanned once if the benchmark fits ``block_bytes``. Otherwise
    they are written and scanned once for each block of it.
    """
    kept = docs.drop(*_ADDED)
    found = kept.withColumns({name: F.lit(None).cast(kind) for name, kind in _ADDED.items()})
    place = kept.columns.index(text_col)
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in found.schema])
    rounds = RoundTables("benchmark-text")
    blocks = _blocks(items, item_id_col, item_text_col, window_words, block_bytes)
    block = next(blocks, BenchmarkWindows([], [], window_words))
    while block:
        found = found.mapInArrow(_scanner(docs.sparkSession, block, place), schema)
        block = next(blocks, None)
        if block:
            found = rounds.write(found)
    return found


def _scanner(spark: SparkSession, block: BenchmarkWindows, place: int):
    shared = spark.sparkContext.broadcast(block)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(place).cast(pa.binary()).to_pylist()
            spans, items = ([x or [] for x in batch.column(i).to_pylist()] for i in (-2, -1))
            parts: list[tuple] = []
            at = 0
            for portion in in_portions(texts, _TEXT_AT_ONCE):
                upto = at + len(portion)
                parts.append(_found(shared.value, portion, spans[at:upto], items[at:upto]))
                at = upto
            kinds = [f.type for f in batch.schema][-len(_ADDED) :]
            added = [pa.array([x for part in column for x in part], kind) for column, kind in zip(zip(*parts), kinds)]
            if parts:
                yield pa.RecordBatch.from_arrays([*batch.columns[: -len(_ADDED)], *added], names=batch.schema.names)

    return rows


@F.pandas_udf(T.StringType())
def _without(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
    """Texts without the given ranges of characters."""

    def rest(text: str | None, starts: Sequence[int], ends: Sequence[int]) -> str | None:
        return text if text is None else "".join(text[e:s] for e, s in zip([0, *ends], [*starts, len(text)]))

    return pd.Series([rest(*row) for row in zip(texts, starts, ends)], dtype=object)


def remove_benchmark_text(docs: DataFrame, items: DataFrame, text_col: str = "text", whole_documents: bool = False, **options) -> DataFrame:
    """``docs`` without passages of the benchmark, or without the documents that hold any."""
    own = numbered(docs)
    text = own.columns[docs.columns.index(text_col)]
    found = find_benchmark_text(own, items, text, **options)
    if whole_documents:
        found = found.where("n_hit = 0")
    else:
        found = found.withColumn(text, _without(text, "hit_spans.start", "hit_spans.end"))
    return found.select(*own.columns).toDF(*docs.columns)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: words shared with benchmark items, and which items, as a checksum."""
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet").select("item_id", "text")
    found = find_benchmark_text(read_documents(spark, data_dir).select("doc_id", "text"), items)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
