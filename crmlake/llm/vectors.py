"""Nearest neighbours through randomly rotated one-bit codes.

Vectors are taken relative to their mean, rotated at random and reduced to the
signs of their components, with two numbers beside the packed bits: the length
and how well the signs fit the direction. From these an inner product with any
query is estimated, together with a bound on its error. Only vectors whose
bounds leave them a chance among the nearest are compared exactly.

Every vector is indexed and every code is read. Queries come in blocks of a
fixed size, each a pass over the codes; a task returns its best few per query.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crmlake.llm.common import stored

NEAREST = 10
QUERIES_AT_ONCE = 2_048
# Standard deviations that the error bound of an estimate covers.
CONFIDENCE = 3.0
_PAIRS_AT_ONCE = 100_000
_ROWS_AT_ONCE = 4_096


def _rotation(size: int, seed: int = 11) -> np.ndarray:
    q, r = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))
    return q * np.sign(np.diag(r))


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return np.asarray(column.flatten(), dtype=np.float64).reshape(-1, size)


class CodeIndex:
    """One-bit codes of all usable vectors, with what is needed to read them."""

    def __init__(self, codes: DataFrame, size: int, center: np.ndarray):
        self.codes, self.size, self.center = codes, size, center


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id, vector`` of rows that have an id and a finite vector other than zero."""
    v = F.col("vector")
    return vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).where(
        F.col("id").isNotNull()
        & F.coalesce(F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))
        & F.exists(v, lambda x: x != 0)
    )


def build_index(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> CodeIndex:
    """Encode all usable vectors. Those of another length than most take no part."""
    found = usable(vectors, id_col, vector_col)
    sizes = found.groupBy(F.size("vector").alias("size")).agg(F.count(F.lit(1)).alias("n"))
    common = sizes.orderBy(F.desc("n"), "size").first()
    size = common["size"] if common else 1
    found = found.where(F.size("vector") == size)
    means = found.select(F.posexplode("vector").alias("at", "x")).groupBy("at").agg(F.avg("x").alias("mean")).orderBy("at").collect()
    center = np.array([r["mean"] for r in means]) if means else np.zeros(size)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rotation = _rotation(size)
        for batch in batches:
            turned = (_matrix(batch.column(1), size) - center) @ rotation
            radius = np.linalg.norm(turned, axis=1)
            fit = np.abs(turned).sum(axis=1) / np.sqrt(size) / np.where(radius > 0, radius, 1)
            bits = np.packbits(turned > 0, axis=1)
            code = pa.array([row.tobytes() for row in bits], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, code, pa.array(radius), pa.array(np.where(radius > 0, fit, 1.0))], names=["id", "vector", "code", "radius", "fit"])

    codes = found.mapInArrow(encode, "id bigint, vector array<double>, code binary, radius double, fit double")
    return CodeIndex(stored(codes, "vector-codes"), size, center)


def _first_copies(vectors: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """Rows left when of equal vectors only the ``most`` with the smallest ids stay."""
    _, same = np.unique(vectors.view(f"V{vectors.shape[1] * 8}").ravel(), return_inverse=True)
    order = np.lexsort((ids, same))
    group = same[order]
    place = np.arange(len(group)) - np.flatnonzero(np.r_[True, group[1:] != group[:-1]])[group]
    return np.sort(order[place < most])


def _search(index: CodeIndex, ids: np.ndarray, queries: np.ndarray, nearest: int, confidence: float) -> DataFrame:
    """Each task's best neighbours of a block of queries: ``query_id, vec_id, score``."""
    size, center = index.size, index.center
    block = index.codes.sparkSession.sparkContext.broadcast((ids, queries))

    def best(query: np.ndarray, found: np.ndarray, score: np.ndarray) -> tuple[np.ndarray, ...]:
        order = np.lexsort((found, score, query))
        query, found, score = query[order], found[order], score[order]
        starts = np.flatnonzero(np.r_[True, query[1:] != query[:-1]])[: len(query)]
        place = np.arange(len(query)) - np.repeat(starts, np.diff(np.r_[starts, len(query)]))
        top = place < nearest
        return query[top], found[top], score[top]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, queries = block.value
        turned = ((queries - center) @ _rotation(size)).astype(np.float32)
        reach = np.linalg.norm(turned, axis=1)
        top = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
        limit = np.full(len(ids), np.inf)  # distance of the worst neighbour kept, once there are enough
        for whole in batches:
            for at in range(0, len(whole), _ROWS_AT_ONCE):
                batch = whole.slice(at, _ROWS_AT_ONCE)
                rows_, vectors = np.asarray(batch.column(0)), _matrix(batch.column(1), size)
                kept = _first_copies(vectors, rows_, nearest + 1)
                rows_, vectors = rows_[kept], vectors[kept]
                packed = np.frombuffer(b"".join(batch.column(2).take(pa.array(kept)).to_pylist()), np.uint8).reshape(len(kept), -1)
                signs = np.unpackbits(packed, axis=1, count=size).astype(np.float32) * 2 - 1
                radius, fit = np.asarray(batch.column(3))[kept, None], np.asarray(batch.column(4))[kept, None]
                product = (signs @ turned.T) / np.sqrt(size) / fit
                error = confidence * np.sqrt(np.maximum(1 - fit**2, 0) / max(size - 1, 1)) / fit * reach
                square = radius**2 + reach**2 - 2 * radius * product
                lower, upper = square - 2 * radius * error, square + 2 * radius * error
                if len(kept) > nearest:  # one more, since a query may meet itself
                    within = np.partition(upper, nearest, axis=0)[nearest]
                else:
                    within = np.full(len(ids), np.inf)
                row, query = np.nonzero(lower <= np.minimum(within, limit**2) * (1 + 1e-6) + 1e-9)
                for start in range(0, len(row), _PAIRS_AT_ONCE):
                    r, q = row[start : start + _PAIRS_AT_ONCE], query[start : start + _PAIRS_AT_ONCE]
                    other = rows_[r] != ids[q]
                    r, q = r[other], q[other]
                    score = np.sqrt(((vectors[r] - queries[q]) ** 2).sum(axis=1))
                    top = best(*(np.concatenate(x) for x in zip(top, (q, rows_[r], score))))
                if len(top[0]):
                    worst = np.zeros(len(ids))
                    np.maximum.at(worst, top[0], top[2])
                    limit = np.where(np.bincount(top[0], minlength=len(ids)) >= nearest, worst, np.inf)
        yield pa.RecordBatch.from_arrays([pa.array(ids[top[0]]), pa.array(top[1]), pa.array(top[2])], names=["query_id", "vec_id", "score"])

    return index.codes.mapInArrow(rows, "query_id bigint, vec_id bigint, score double")


def nearest_neighbours(index: CodeIndex, queries: DataFrame, nearest: int = NEAREST, confidence: float = CONFIDENCE, at_once: int = QUERIES_AT_ONCE) -> DataFrame:
    """The ``nearest`` vectors of each query by Euclidean distance: ``query_id, rank, vec_id, score``.

    ``queries`` holds ``id, vector``. A vector with the query's own id is left
    out; ties go to the smaller id. If ids repeat, one row each is a query, and
    each row can be a neighbour.
    """
    asked = stored(queries.where(F.size("vector") == index.size).dropDuplicates(["id"]), "vector-queries")
    found, last = [], None
    while True:
        rest = asked if last is None else asked.where(F.col("id") > last)
        block = rest.orderBy("id").limit(at_once).collect()
        if block or not found:
            ids = np.array([r["id"] for r in block], dtype=np.int64)
            vectors = np.array([r["vector"] for r in block], dtype=np.float64).reshape(-1, index.size)
            found.append(stored(_search(index, ids, vectors, nearest, confidence), "vector-neighbours"))
        if len(block) < at_once:
            break
        last = block[-1]["id"]
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    asked = usable(vectors, "vec_id", "embedding").where("id % 100 = 0")
    return nearest_neighbours(build_index(vectors), asked)
