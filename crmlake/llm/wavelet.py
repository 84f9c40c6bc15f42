"""Token ids of a corpus in compressed shards, each a wavelet matrix.

A wavelet matrix keeps a sequence of integers as bit planes, most significant
bit first; after each plane the sequence is reordered by that bit. With a small
directory of bit counts it answers, without unpacking: which token stands at a
place, how often does a token occur before a place, where is its k-th occurrence.

Shards are written by Spark, one row per shard, ascending by document id, so
they can lie in any store that Spark reads.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crmlake.llm.common import read_documents, stored
from crmlake.llm.tokens import encoder, in_portions
from crmlake.session import work_dir

END_ID = 1
_BLOCK = 64  # bytes of a plane per entry of its count directory
_HEAD = struct.Struct("<QB")


class WaveletMatrix:
    """Random access, counting and search over one packed sequence of ids."""

    def __init__(self, length: int, planes: np.ndarray):
        self.length = length
        self.planes = planes  # one row of packed bits per level
        ones = np.bitwise_count(planes).astype(np.int64)
        edges = np.arange(0, planes.shape[1], _BLOCK)
        per_block = np.add.reduceat(ones, edges, axis=1) if planes.shape[1] else np.zeros((len(planes), 0), np.int64)
        self.before = np.concatenate([np.zeros((len(planes), 1), np.int64), per_block.cumsum(axis=1)], axis=1)
        self.zeros = length - self.before[:, -1]

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        levels = max(1, int(ids.max(initial=0)).bit_length())
        now = ids.astype(np.uint16 if levels <= 16 else np.uint32)
        planes = np.empty((levels, -(-len(ids) // 8)), dtype=np.uint8)
        for level in range(levels):
            bit = (now & now.dtype.type(1 << (levels - 1 - level))) != 0
            planes[level] = np.packbits(bit)
            now = np.concatenate([np.compress(~bit, now), np.compress(bit, now)])
        return cls(len(ids), planes)

    def to_bytes(self) -> bytes:
        return _HEAD.pack(self.length, len(self.planes)) + self.planes.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        length, levels = _HEAD.unpack_from(data)
        return cls(length, np.frombuffer(data, np.uint8, offset=_HEAD.size).reshape(levels, -(-length // 8)))

    def _ones(self, level: int, at: int) -> int:
        """Ones of a plane before position ``at``."""
        byte, bits = divmod(at, 8)
        block = byte // _BLOCK
        count = int(self.before[level, block]) + int(np.bitwise_count(self.planes[level, block * _BLOCK : byte]).sum())
        return count + ((int(self.planes[level, byte]) >> (8 - bits)).bit_count() if bits else 0)

    def access(self, at: int) -> int:
        """The id at a position."""
        value = 0
        for level in range(len(self.planes)):
            bit = int(self.planes[level, at // 8]) >> (7 - at % 8) & 1
            ones = self._ones(level, at)
            at = int(self.zeros[level]) + ones if bit else at - ones
            value = value << 1 | bit
        return value

    def _range(self, token: int, end: int) -> tuple[int, int]:
        start = 0
        for level in range(len(self.planes)):
            a, b = self._ones(level, start), self._ones(level, end)
            if token >> (len(self.planes) - 1 - level) & 1:
                start, end = int(self.zeros[level]) + a, int(self.zeros[level]) + b
            else:
                start, end = start - a, end - b
        return start, end

    def count(self, token: int, end: int | None = None) -> int:
        """How often a token occurs before position ``end`` (default: in all)."""
        if token >> len(self.planes):
            return 0
        start, end = self._range(token, self.length if end is None else end)
        return end - start

    def find(self, token: int, k: int) -> int:
        """Position of the k-th occurrence of a token, counted from 0, or -1."""
        if token < 0 or k < 0 or k >= self.count(token):
            return -1
        at = self._range(token, self.length)[0] + k
        for level in reversed(range(len(self.planes))):
            one = token >> (len(self.planes) - 1 - level) & 1
            wanted = at - int(self.zeros[level]) if one else at
            low, high = 0, self.length - 1
            while low < high:  # the position whose bit is the wanted one of its kind
                middle = (low + high) // 2
                ones = self._ones(level, middle + 1)
                if (ones if one else middle + 1 - ones) > wanted:
                    high = middle
                else:
                    low = middle + 1
            at = low
        return at

    def all_ids(self) -> np.ndarray:
        """The whole sequence, unpacked plane by plane."""
        now = np.zeros(self.length, dtype=np.uint16 if len(self.planes) <= 16 else np.uint32)
        for level in reversed(range(len(self.planes))):
            bit = np.unpackbits(self.planes[level], count=self.length).view(bool)
            now[int(self.zeros[level]) :] |= now.dtype.type(1 << (len(self.planes) - 1 - level))
            above = np.empty_like(now)
            np.place(above, ~bit, now[: int(self.zeros[level])])
            np.place(above, bit, now[int(self.zeros[level]) :])
            now = above
        return now


def write_token_shards(docs: DataFrame, tokenizer_path: str, path: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = END_ID) -> None:
    """Write the ids of all texts, each followed by ``end_id``, into shards under ``path``.

    Rows are ordered by id, null first. A null text is empty. A shard holds the
    documents of a few million characters; a longer document has its own.
    """
    names = ["part", "shard", "doc_ids", "lengths", "tokens"]
    kinds = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_path).encode_all
        part, shard = TaskContext.get().partitionId(), 0
        for batch in batches:
            at = 0
            for texts in in_portions(t.as_py() for t in batch.column(1)):
                tokens, counts = encode(texts)
                packed = WaveletMatrix.build(np.insert(tokens, np.cumsum(counts), end_id)).to_bytes()
                ids = batch.column(0).slice(at, len(texts)).to_pylist()
                row = (part, shard, ids, counts + 1, packed)
                yield pa.RecordBatch.from_arrays([pa.array([x], k) for x, k in zip(row, kinds)], names=names)
                at += len(texts)
                shard += 1

    (
        docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
        .repartitionByRange("id")
        .sortWithinPartitions("id")
        .mapInArrow(rows, "part int, shard int, doc_ids array<bigint>, lengths array<bigint>, tokens binary")
        .write.option("compression", "zstd")
        .parquet(path)
    )


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """All documents of a shard folder: ``doc_id, start, ids``.

    ``start`` is the number of ids before the document in the whole corpus;
    ``ids`` are little-endian unsigned 32-bit integers.
    """
    shards = spark.read.parquet(path)
    sizes = shards.select("part", "shard", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x).alias("n"))
    upto = Window.rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n"))
    # One row per written partition, then one per shard of a partition.
    parts = parts.select("part", F.coalesce(F.sum("n").over(upto.orderBy("part")), F.lit(0)).alias("first"))
    before = F.coalesce(F.sum("n").over(upto.partitionBy("part").orderBy("shard")), F.lit(0))
    # Written first, so that its size is known before it meets the shards.
    starts = stored(sizes.join(parts, "part").select("part", "shard", (F.col("first") + before).alias("start")), "shard-starts")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                data = WaveletMatrix.from_bytes(row["tokens"]).all_ids().astype("<u4").tobytes()
                lengths = np.array(row["lengths"], dtype=np.int64)
                ends = lengths.cumsum()
                ids = [data[(e - n) * 4 : e * 4] for e, n in zip(ends.tolist(), lengths.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + ends - lengths), pa.array(ids, pa.binary())],
                    names=["doc_id", "start", "ids"],
                )

    return (
        shards.join(starts, ["part", "shard"])
        .select("start", "doc_ids", "lengths", "tokens")
        .mapInArrow(rows, "doc_id bigint, start bigint, ids binary")
    )


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write all documents as token shards and report each document as read back.

    The tokenizer defaults to ``word_bpe_49k.json`` in the folder TOKENIZER_DIR.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = work_dir(spark, "token-shards")
    write_token_shards(read_documents(spark, data_dir), path, folder)
    return read_token_shards(spark, folder).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
