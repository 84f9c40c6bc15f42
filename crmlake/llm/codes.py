"""Compresses vectors to one short code per part.

Components become integers, vectors are cut into equal parts, and every part is
replaced by the number of the nearest entry in its position's codebook. All
arithmetic is exact, so the same table always gives the same codes.

The nearest entry is found by slices. Per dimension the entries are sorted, and
each place in that order carries a bit mask of the entries before it. The
distance to any one entry bounds the distance to the nearest. So in each
dimension only the entries within that radius remain: the difference of two
masks. What is left in all dimensions is compared exactly.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crmlake.llm.common import stored

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096
_MASK_BITS = 64
_AT_ONCE = 1 << 20


class NearestEntry:
    """Exact search for the nearest of some integer points."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        count, dimensions = entries.shape
        order = np.argsort(entries, axis=0, kind="stable")
        self.sorted = np.take_along_axis(entries, order, axis=0).T.copy()
        # before[d, i]: the first i entries in the order of dimension d, 64 to a mask.
        bit = np.zeros((count, -(-count // _MASK_BITS)), dtype=np.uint64)
        bit[np.arange(count), np.arange(count) // _MASK_BITS] = np.uint64(1) << (np.arange(count) % _MASK_BITS).astype(np.uint64)
        self.before = np.zeros((dimensions, count + 1, bit.shape[1]), dtype=np.uint64)
        for d in range(dimensions):
            self.before[d, 1:] = np.bitwise_or.accumulate(bit[order[:, d]], axis=0)
        # The dimension that tells entries apart best gives the first radius.
        self.widest = int(np.argmax(np.ptp(entries, axis=0)))
        self.by_widest = order[:, self.widest]

    def _candidates(self, points: np.ndarray) -> np.ndarray:
        """Masks of the entries that may be nearest to each point."""
        beside = np.searchsorted(self.sorted[self.widest], points[:, self.widest])
        first = self.entries[self.by_widest[np.minimum(beside, len(self.entries) - 1)]]
        # Rounded up, so that no entry at the same distance is lost.
        radius = np.sqrt(((points - first) ** 2).sum(axis=1)).astype(np.int64) + 1
        masks = np.full((len(points), self.before.shape[2]), ~np.uint64(0))
        for values, before, at in zip(self.sorted, self.before, points.T):
            masks &= before[np.searchsorted(values, at + radius, "right")] & ~before[np.searchsorted(values, at - radius, "left")]
        return masks

    def find(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of the nearest entry, the lowest of equally near ones, and its squared distance."""
        masks = self._candidates(points)
        best = np.zeros(len(points), dtype=np.int64)
        least = np.full(len(points), np.iinfo(np.int64).max)
        for number, entry in enumerate(self.entries):
            bit = np.uint64(1 << number % _MASK_BITS)
            rows = np.flatnonzero(masks[:, number // _MASK_BITS] & bit)
            distance = ((points[rows] - entry) ** 2).sum(axis=1)
            nearer = distance < least[rows]
            best[rows[nearer]], least[rows[nearer]] = number, distance[nearer]
        return best, least


class Codebooks:
    """One codebook per part position; ``entries`` has the shape positions, entries, components."""

    def __init__(self, entries: np.ndarray, scale: int):
        self.entries, self.scale = entries, scale
        self.search = [NearestEntry(e) for e in entries]

    def __reduce__(self):
        return Codebooks, (self.entries, self.scale)

    def assign(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Entry and squared distance of every part of every vector."""
        parts = np.split(vectors, len(self.search), axis=1)
        numbers, distances = zip(*(s.find(p) for s, p in zip(self.search, parts)))
        return np.stack(numbers, axis=1), np.stack(distances, axis=1)

    def digest(self) -> str:
        """SHA-256 of all components in order."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def _integers(column: pa.Array, dimensions: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows with a usable vector, and these vectors as integers."""
    sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    rows = np.flatnonzero(sizes == dimensions)
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    vectors = values[(np.cumsum(sizes) - sizes)[rows][:, None] + np.arange(dimensions)]
    usable = np.isfinite(vectors).all(axis=1)
    vectors = np.floor(vectors[usable] * scale)
    # Squared distances of such components fit 64 bits.
    limit = math.isqrt((1 << 62) // dimensions) // 2
    if (np.abs(vectors) > limit).any():
        raise ValueError(f"vector components beyond {limit / scale:g} are not supported")
    return rows[usable], vectors.astype(np.int64)


def _slices(batches: Iterator[pa.RecordBatch], dimensions: int) -> Iterator[pa.RecordBatch]:
    """Batches of about a million components."""
    rows = max(1, _AT_ONCE // dimensions)
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def learn_codebooks(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    parts: int = PARTS,
    entries: int = ENTRIES,
    rounds: int = ROUNDS,
    scale: int = SCALE,
) -> Codebooks | None:
    """Fit codebooks to all usable vectors, or return None if there are none.

    They start from the vectors with the smallest ids. Each round replaces an
    entry by the mean of its parts, rounded down; unused entries stay. Only sums
    per entry reach the driver. Vectors that are null, hold null or non-finite
    components, or differ in length from the first usable one take no part.
    """
    if entries > 256:
        raise ValueError("a code has two hex digits, so at most 256 entries")
    numbers = F.col(vector_col).cast("array<double>")
    usable = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(id_col).alias("id"), numbers.alias("v")).where(usable & (F.size("v") > 0))
    order = [F.col("id").asc_nulls_last(), "v"]
    start = rows.orderBy(*order).limit(entries).collect()
    if not start:
        return None
    dimensions = len(start[0].v)
    if dimensions % parts:
        raise ValueError(f"vectors of {dimensions} components can't be cut into {parts} equal parts")
    if any(len(r.v) != dimensions for r in start):
        start = rows.where(F.size("v") == dimensions).orderBy(*order).limit(entries).collect()
    books = np.floor(np.array([r.v for r in start]) * scale).astype(np.int64)
    books = books.reshape(len(start), parts, -1).transpose(1, 0, 2)
    for _ in range(rounds):
        books = _means(vectors.select(vector_col), Codebooks(books, scale))
    return Codebooks(books, scale)


def _means(vectors: DataFrame, books: Codebooks) -> np.ndarray:
    """Entries moved to the mean of the parts assigned to them."""
    shared = vectors.sparkSession.sparkContext.broadcast(books)
    parts, entries, width = books.entries.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts * entries, width), dtype=np.int64)
        count = np.zeros(parts * entries, dtype=np.int64)
        for batch in _slices(batches, parts * width):
            _, found = _integers(batch.column(0), parts * width, shared.value.scale)
            cell = (shared.value.assign(found)[0] + np.arange(parts) * entries).ravel()
            order = np.argsort(cell, kind="stable")
            here = np.bincount(cell, minlength=len(count))
            first = (np.cumsum(here) - here)[here > 0]
            if len(first):
                total[here > 0] += np.add.reduceat(found.reshape(-1, width)[order], first, axis=0)
            count += here
        used = np.flatnonzero(count)
        columns = [used, count[used], *total[used].T]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)

    names = ["cell", "n", *(f"s{d}" for d in range(width))]
    found = vectors.mapInArrow(sums, T.StructType([T.StructField(n, T.LongType()) for n in names]))
    moved = books.entries.reshape(-1, width).copy()
    for cell, n, *total in found.groupBy("cell").agg(*[F.sum(n).alias(n) for n in names[1:]]).collect():
        moved[cell] = [s // n for s in total]
    return moved.reshape(books.entries.shape)


def encode_vectors(vectors: DataFrame, books: Codebooks, vector_col: str = "embedding") -> DataFrame:
    """The usable rows of ``vectors`` with ``code`` and ``error``, which replace columns of these names.

    ``code`` has two hex digits per part; ``error`` is the squared distance of the
    vector, as integers, from what its code stands for.
    """
    kept = vectors.drop("code", "error")
    shared = vectors.sparkSession.sparkContext.broadcast(books)
    place, dimensions = kept.columns.index(vector_col), books.entries.shape[0] * books.entries.shape[2]
    names = [*kept.columns, "code", "error"]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches, dimensions):
            usable, found = _integers(batch.column(place), dimensions, shared.value.scale)
            numbers, distances = shared.value.assign(found)
            digits, width = numbers.astype(np.uint8).tobytes().hex(), 2 * numbers.shape[1]
            codes = [digits[i : i + width] for i in range(0, len(digits), width)]
            added = [pa.array(codes, pa.string()), pa.array(distances.sum(axis=1), pa.int64())]
            yield pa.RecordBatch.from_arrays([*batch.take(pa.array(usable)).columns, *added], names=names)

    return kept.mapInArrow(rows, T.StructType([*kept.schema, T.StructField("code", T.StringType()), T.StructField("error", T.LongType())]))


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all embeddings, their errors alone and summed by label, and a checksum of the codebooks."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "embedding", "label")
    books = learn_codebooks(vectors)
    if books is None:
        none = vectors.where("false").select("vec_id", "label", F.lit("").alias("code"), F.lit(0).cast("long").alias("error"))
    coded = none if books is None else stored(encode_vectors(vectors, books).drop("embedding"), "vector-codes")
    by_label = stored(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label-errors")
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(books.digest() if books else "").alias("codebooks_sha256")
    )
