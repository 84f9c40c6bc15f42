"""From raw documents to packed training sequences.

Stages run in order. Each takes the session, the documents its predecessor
kept and the data folder, and returns the documents it keeps; the last one
returns token pieces placed in sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmlake.llm.common import read_documents, stored
from crmlake.llm.exact import exact_duplicates
from crmlake.llm.language import UNDETERMINED, identify_languages, learn_languages
from crmlake.llm.mixing import mix
from crmlake.llm.packing import in_sequences, numbered_pieces
from crmlake.llm.simhash import near_duplicates
from crmlake.session import RoundTables


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no language, being without letters; ``lang`` becomes the predicted one."""
    found = identify_languages(docs, learn_languages(docs))
    return found.where(F.col("lang_pred") != UNDETERMINED).withColumn("lang", F.col("lang_pred")).select(*docs.columns)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents with equal texts, keep the one with the largest id."""
    found = stored(exact_duplicates(docs).where("kept").select("doc_id", "digest"), "pipeline-exact")
    digest = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))
    same = F.col("d.doc_id").eqNullSafe(F.col("k.doc_id")) & (F.col("d._digest") == F.col("k.digest"))
    kept = docs.withColumn("_digest", digest).alias("d").join(found.alias("k"), same, "left_semi").select(*[F.col(f"d.{c}") for c in docs.columns])
    rows = docs.groupBy("doc_id").count().where("count > 1")
    # Only rows that repeat an id can leave more than one of a kind.
    return kept if rows.isEmpty() else kept.dropDuplicates(["doc_id", "text"])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates, keep the document with the smallest id; rows without an id stay."""
    first = F.max(F.col("doc_id") == F.col("component_id")).alias("first")
    dropped = near_duplicates(docs).groupBy("doc_id").agg(first).where("NOT first").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their share of the words.

    Rows without an id are taken once.
    """
    copies = stored(mix(docs).where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("copies").alias("copies")), "pipeline-copies")
    taken = docs.alias("d").join(copies.alias("m"), F.col("d.doc_id") == F.col("m.doc_id"), "left")
    return taken.select(F.explode(F.array_repeat(F.struct("d.*"), F.coalesce("m.copies", F.lit(1)))).alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the documents and pack them into training sequences."""
    return in_sequences(numbered_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))


STAGES = [
    ("language identification", keep_known_languages),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, each to the written result of the one before.

    What a stage has written is deleted once the next one is complete.
    """
    docs = read_documents(spark, sf_dir)
    rounds = RoundTables("pipeline")
    for _, stage in STAGES:
        docs = rounds.write(stage(spark, docs, sf_dir))
    return docs
