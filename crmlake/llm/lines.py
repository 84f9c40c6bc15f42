"""Removal of passages that repeat across documents, by windows of three parts.

A part is a line, or a sentence of a line that holds several, so a passage is
found wherever its lines break. Every run of three consecutive parts is a
window; windows overlap, so a longer repeated passage is a chain of repeated
windows. A text of one or two parts is a single window. A window that occurs more than once in the corpus is a repeat everywhere but
where it occurs first (by document id, then position). All parts covered by
repeats of earlier documents are removed. Of a window that repeats inside its
first document, the first occurrence stays whole. So every part survives at its
earliest place, and later documents never change what an earlier one keeps.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crmlake.llm.common import numbered, read_documents, stored
from crmlake.llm.tokens import in_portions

_KEY = ["id", "tag"]
WINDOW = 3
_BLANKS = " \t\r\x0b\x0c"
# A sentence ends at a mark with 20 characters free of marks before it, so
# abbreviations and initials end none. Only these characters decide, hence a
# passage has the same sentences in every document.
_MARKS = ".!?…。！？।"
_PART_END = re.compile(rf"\n|(?:[.!?…।](?<=[^{_MARKS}\n]{{20}}.)[.!?…\"'”’»)\]]*(?=[ \t])|[。！？](?<=[^{_MARKS}\n]{{20}}.)[」』”’）]*)[ \t]*")


def _parts(text: str) -> list[str]:
    """The text cut after every line and sentence; joined, the parts are the text."""
    ends = [0, *(m.end() for m in _PART_END.finditer(text)), len(text)]
    return [text[a:b] for a, b in zip(ends, ends[1:])]


def _filled(parts: list[str]) -> tuple[list[int], list[str]]:
    """Numbers and bare texts of the parts that aren't blank."""
    bare = [(i, b) for i, p in enumerate(parts) if (b := p.strip("\n" + _BLANKS))]
    return [i for i, _ in bare], [b for _, b in bare]


def _window_texts(text: str | None) -> list[str]:
    _, bare = _filled(_parts(text or ""))
    return ["\n".join(bare[i : i + WINDOW]) for i in range(max(1, len(bare) - WINDOW + 1))] if bare else []


def _windows(docs: DataFrame) -> DataFrame:
    """One row per window: the document's key, two hashes, and the window's number."""
    names = [*_KEY, "h1", "h2", "at"]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for texts in in_portions(t.as_py() for t in batch.column(2)):
                found = [[xxhash.xxh3_128_digest(w) for w in _window_texts(t)] for t in texts]
                counts = [len(f) for f in found]
                source = pa.array(np.repeat(np.arange(start, start + len(texts)), counts))
                hashes = np.frombuffer(b"".join(h for f in found for h in f), dtype="<i8").reshape(-1, 2)
                at = np.concatenate([np.arange(n, dtype=np.int32) for n in counts])
                start += len(texts)
                keys = [batch.column(k).take(source) for k in (0, 1)]
                yield pa.RecordBatch.from_arrays([*keys, pa.array(hashes[:, 0].copy()), pa.array(hashes[:, 1].copy()), pa.array(at)], names=names)

    kind = docs.schema["id"].dataType.simpleString()
    return docs.select(*_KEY, "text").mapInArrow(rows, f"id {kind}, tag bigint, h1 bigint, h2 bigint, at int")


def _covered(windows: Iterable[int]) -> set[int]:
    return {i for at in windows for i in range(at, at + WINDOW)}


def _without(text: str, known: list[int], again: list[int], first: list[int]) -> tuple[str, list[int]]:
    """The text without its repeats, and the numbers of the lines that are gone whole.

    ``known`` are windows of earlier documents, ``again`` those that this text
    repeats itself, and ``first`` where it has the latter first. A line that loses only some sentences keeps the others and its line end.
    """
    parts = _parts(text)
    places, _ = _filled(parts)
    gone = {places[i] for i in _covered(known) | (_covered(again) - _covered(first)) if i < len(places)}
    line_of, line = [], 0
    for p in parts:
        line_of.append(line)
        line += p.endswith("\n")
    kept, removed = [], []
    for line, group in groupby(range(len(parts)), line_of.__getitem__):
        of = list(group)
        left = [parts[i] for i in of if i not in gone]
        if len(left) == len(of) or "".join(left).strip("\n" + _BLANKS):
            rest = "".join(left).removesuffix("\n")
            kept.append(rest if of[-1] not in gone else rest.rstrip(_BLANKS))
        else:
            removed.append(line)
    return "\n".join(kept), removed


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``text_col`` cleaned, plus ``removed_lines``, the numbers of lines removed whole.

    Lines and sentences are compared without surrounding blanks, and blank
    lines are skipped when windows are formed. A text of one or two parts goes
    if an earlier text has just these parts. Null and blank texts stay as they
    are. Rows that repeat an id and its text are one document and are cleaned
    alike. The added column replaces one of the same name.
    """
    kept = docs.drop("removed_lines")
    own = numbered(kept)
    id_, text = (F.col(own.columns[kept.columns.index(c)]) for c in (id_col, text_col))
    keyed = own.select("*", id_.alias("id"), F.xxhash64(text).alias("tag"))
    windows = _windows(keyed.select(*_KEY, text.cast("string").alias("text")))
    repeated = stored(
        windows.groupBy("h1", "h2")
        .agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("id", "tag", "at")).alias("first"))
        .where("n > 1")
        .drop("n"),
        "repeated-windows",
    )
    here = F.struct(*_KEY).eqNullSafe(F.struct("first.id", "first.tag"))
    again = here & (F.col("at") != F.col("first.at"))
    covered = (
        windows.join(repeated, ["h1", "h2"])
        .where(~here | again)
        .groupBy(*_KEY)
        .agg(
            F.collect_list(F.when(~here, F.col("at"))).alias("_known"),
            F.collect_list(F.when(again, F.col("at"))).alias("_again"),
            F.collect_set(F.when(again, F.col("first.at"))).alias("_first"),
        )
    )
    gone = stored(covered, "repeated-parts").alias("g")
    same = F.col("k.id").eqNullSafe(F.col("g.id")) & F.col("k.tag").eqNullSafe(F.col("g.tag"))
    joined = keyed.alias("k").join(gone, same, "left").select(*own.columns, "_known", "_again", "_first")
    return _cleaned(joined, own.columns[kept.columns.index(text_col)]).toDF(*kept.columns, "removed_lines")


def _cleaned(docs: DataFrame, text_col: str) -> DataFrame:
    """Take the repeats that the last three columns name out of each text."""
    kept = docs.columns[:-3]
    place = kept.index(text_col)
    names = [*kept, "removed_lines"]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *columns, known, again, first = batch.columns
            texts, removed = columns[place].to_pylist(), [[]] * len(batch)
            for i in np.flatnonzero(known.is_valid()):
                texts[i], removed[i] = _without(texts[i], known[i].as_py(), again[i].as_py(), first[i].as_py())
            columns[place] = pa.array(texts, columns[place].type)
            yield pa.RecordBatch.from_arrays([*columns, pa.array(removed, pa.list_(pa.int32()))], names=names)

    fields = [docs.schema[c] for c in kept]
    return docs.mapInArrow(rows, T.StructType([*fields, T.StructField("removed_lines", T.ArrayType(T.IntegerType()))]))


def repeated_lines_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier document already holds."""
    return drop_repeated_lines(read_documents(spark, data_dir).select("doc_id", "text"))
