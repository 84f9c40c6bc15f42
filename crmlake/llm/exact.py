"""Exact duplicates by deterministic block naming.

Texts are cut into blocks of a fixed number of bytes. The distinct blocks are
sorted and numbered, so that equal blocks, and only those, share an integer
name. Adjacent names are then paired, and the distinct pairs are sorted and
numbered in turn, which halves a text's names each time until one is left.
That last name, with the number of blocks, identifies the text: equal names
mean equal bytes, whatever any hash function does.

Block contents cross the network once, reduced to one copy per block before
the exchange. Afterwards blocks are looked up by a 64-bit hash; where different
blocks share a hash, those blocks are looked up by their bytes instead.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crmlake.llm.common import read_documents, stored

BLOCK_BYTES = 4096


def _blocks(text: Column, block_bytes: int) -> Column:
    """The text's bytes as an array of blocks; the last may be shorter."""
    data = text.cast("binary")
    last = F.greatest(F.octet_length(text) - 1, F.lit(0))
    return F.transform(
        F.sequence(F.lit(0), F.floor(last / block_bytes).cast("int")),
        lambda i: F.substring(data, i * block_bytes + 1, F.lit(block_bytes)),
    )


def _numbered(values: DataFrame, *order: str) -> DataFrame:
    """Number rows by their place in the sorted order of their partition.

    The numbers are unique over the table and must be written before use.
    """
    return values.sortWithinPartitions(*order).withColumn("name", F.monotonically_increasing_id())


def _name_blocks(cut: DataFrame, places: DataFrame, hashed: Callable[[Column], Column]) -> DataFrame:
    """Replace the hash of every block in ``places`` by the block's name."""
    contents = (
        cut.select(F.explode("blocks").alias("block"))
        .select(hashed(F.col("block")).alias("hash"), "block")
        .groupBy("hash")
        .agg(F.collect_set("block").alias("same_hash"))
        .select("hash", (F.size("same_hash") > 1).alias("shared"), F.explode("same_hash").alias("block"))
    )
    names = stored(
        _numbered(contents, "hash", "block").select("hash", F.when(F.col("shared"), F.col("block")).alias("block"), "name"),
        "exact-block-names",
    )
    keep = ["id", "digest", "length", "left", "place"]
    named = places.join(names.where("block IS NULL").select("hash", "name"), "hash").select(*keep, "name")
    shared = names.where("block IS NOT NULL")
    if shared.isEmpty():
        return named
    by_bytes = (
        cut.select("id", "digest", "length", F.col("length").alias("left"), F.posexplode("blocks").alias("place", "block"))
        .withColumn("hash", hashed(F.col("block")))
        .join(shared, ["hash", "block"])
        .select(*keep, "name")
    )
    return named.union(by_bytes)


def text_identities(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
    hashed: Callable[[Column], Column] = F.xxhash64,
) -> tuple[DataFrame, DataFrame]:
    """The identity of every distinct (id, text), and how often each occurs.

    Returns ``id, digest, length, name`` and ``id, digest, copies``. Texts are
    equal exactly when ``length`` (in blocks) and ``name`` are. ``digest`` (the
    text's SHA-256) only tells apart rows that share an id.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    cut = docs.select(
        F.col(id_col).alias("id"), F.unhex(F.sha2(text, 256)).alias("digest"), _blocks(text, block_bytes).alias("blocks")
    ).withColumn("length", F.size("blocks"))
    places = stored(
        cut.select(
            "id", "digest", "length", F.posexplode(F.transform("blocks", lambda b: hashed(b))).alias("place", "hash")
        ).withColumn("left", F.col("length")),
        "exact-places",
    )
    copies = places.where("place = 0").groupBy("id", "digest").agg(F.count(F.lit(1)).alias("copies"))
    level = stored(_name_blocks(cut, places, hashed), "exact-names")
    done = level.where("left = 1").select("id", "digest", "length", "name")
    while not (rest := level.where("left > 1")).isEmpty():
        pairs = stored(
            rest.groupBy("id", "digest", "length", "left", F.floor(F.col("place") / 2).cast("int").alias("place")).agg(
                F.max(F.when(F.col("place") % 2 == 0, F.col("name"))).alias("a"),
                F.coalesce(F.max(F.when(F.col("place") % 2 == 1, F.col("name"))), F.lit(-1)).alias("b"),
            ),
            "exact-pairs",
        )
        names = stored(_numbered(pairs.select("a", "b").distinct(), "a", "b"), "exact-pair-names")
        level = stored(
            pairs.join(names, ["a", "b"]).select(
                "id", "digest", "length", F.ceil(F.col("left") / 2).cast("int").alias("left"), "place", "name"
            ),
            "exact-names",
        )
        done = done.union(level.where("left = 1").select("id", "digest", "length", "name"))
    return done.distinct(), copies


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
    hashed: Callable[[Column], Column] = F.xxhash64,
) -> DataFrame:
    """One row per row of ``docs``: ``id_col, keep_id, group_size, kept, digest``.

    Among rows of equal text the one with the largest id is kept; null counts
    as the empty text. If that row occurs several times, one copy is kept. An
    id that is null loses to any other. ``digest`` is the text's SHA-256.
    """
    identities, copies = text_identities(docs, id_col, text_col, block_bytes, hashed)
    found = stored(
        identities.alias("i")
        .join(copies.alias("c"), F.col("i.id").eqNullSafe(F.col("c.id")) & (F.col("i.digest") == F.col("c.digest")))
        .select("i.*", "copies"),
        "exact-identities",
    )
    groups = stored(
        found.groupBy("length", "name").agg(F.max("id").alias("keep_id"), F.sum("copies").alias("group_size")),
        "exact-groups",
    )
    return (
        found.join(groups, ["length", "name"])
        .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))))
        .select(
            F.col("id").alias(id_col),
            "keep_id",
            "group_size",
            (F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"),
            "digest",
        )
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the row that stands for its text, with the text's SHA-256."""
    return exact_duplicates(read_documents(spark, data_dir)).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )


EXACT_DUPLICATE_GROUPS_SQL = """
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
