"""Language identification by words first, then ever shorter letter sequences.

A word that some language knows is scored by its log frequency in each one. A
word that none knows falls back to its letter sequences: the longest length at
which any language knows one of them is used, down to single letters. A text
belongs to the language with the best mean score over all its words.

Spark counts the words of all labelled texts; texts are scored whole.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crmlake.llm.common import id_bucket, read_documents, stored
from crmlake.llm.tokens import in_portions

UNDETERMINED = "und"
LONGEST_PIECE = 5
# Most frequent words and letter sequences kept per language.
KEPT = 60_000
_WORDS = re.compile(r"[^\W\d_]+")
_REMEMBERED = 500_000
_COUNTED_AT_ONCE = 200_000
_CHARS_AT_ONCE = 1_000_000


def words_of(text: str | None) -> list[str]:
    """Runs of letters, in lower case."""
    return _WORDS.findall((text or "").lower())


def _pieces(word: str, length: int) -> list[str]:
    """Letter sequences of a word, its ends marked by a blank; single letters without."""
    if length == 1:
        return list(word)
    word = f" {word} "
    return [word[i : i + length] for i in range(len(word) - length + 1)]


class KnownWords:
    """Rows of numbers, worked out once for each distinct word that a worker meets."""

    def __init__(self, features: Callable[[list[str]], np.ndarray]):
        self.features = features
        self._forget()

    def _forget(self) -> None:
        self.place: dict[str, int] = {}
        self.table = self.features([])

    def look_up(self, texts: list[list[str]]) -> np.ndarray:
        """The row in ``table`` of every word of all texts."""
        words = set().union(*texts)
        new = words.difference(self.place)
        if len(self.place) + len(new) > _REMEMBERED and self.place:
            self._forget()
            new = words
        if new:
            start, added = len(self.place), self.features(list(new))
            if start + len(new) > len(self.table):
                room = np.zeros((start + len(new), added.shape[1]), dtype=added.dtype)
                self.table = np.concatenate([self.table[:start], added, room])
            self.table[start : start + len(new)] = added
            self.place.update(zip(new, range(start, start + len(new))))
        return np.fromiter(map(self.place.__getitem__, chain.from_iterable(texts)), np.int64, sum(map(len, texts)))


class LanguageModel:
    """Log frequencies of words and letter sequences per language."""

    def __init__(self, languages: list[str], words: dict[str, int], pieces: dict[str, int], table: np.ndarray, unknown: np.ndarray):
        self.languages, self.words, self.pieces, self.table, self.unknown = languages, words, pieces, table, unknown
        self.known = KnownWords(self.features)

    def __reduce__(self):
        return LanguageModel, (self.languages, self.words, self.pieces, self.table, self.unknown)

    @classmethod
    def learn(cls, samples: list[tuple[str, str]], kept: int = KEPT) -> LanguageModel:
        """Fit on pairs of text and language."""
        counts = {lang: Counter() for _, lang in samples}
        for text, lang in samples:
            counts[lang].update(words_of(text))
        totals: dict[tuple[str, int], int] = {}
        frequent: dict[tuple[str, int], list[tuple[str, int]]] = {}
        for lang in counts:
            for length in range(LONGEST_PIECE + 1):  # 0 stands for whole words
                found = counts[lang]
                if length:
                    found = Counter()
                    for word, n in counts[lang].items():
                        for piece in _pieces(word, length):
                            found[piece] += n
                totals[lang, length] = sum(found.values())
                frequent[lang, length] = sorted(found.items(), key=lambda x: (-x[1], x[0]))[:kept]
        return cls.from_counts(totals, frequent)

    @classmethod
    def from_counts(cls, totals: dict[tuple[str, int], int], frequent: dict[tuple[str, int], list[tuple[str, int]]]) -> LanguageModel:
        """Fit on the counts of words (length 0) and letter sequences, by language and length.

        ``totals`` count all of them, ``frequent`` lists those to keep, most frequent first.
        """
        languages = sorted({lang for lang, _ in totals})
        index: list[dict[str, int]] = [{}, {}]
        unknown = np.zeros((LONGEST_PIECE + 1, len(languages)), dtype=np.float32)
        tables = []
        for length in range(LONGEST_PIECE + 1):
            into, first = index[min(length, 1)], sum(map(len, tables))
            size, found = first, []
            for at, lang in enumerate(languages):
                total = totals.get((lang, length), 0) + 1
                unknown[length, at] = np.log(0.1 / total)
                kept = frequent.get((lang, length), [])
                places = [into.setdefault(key, size + i) for i, (key, _) in enumerate(kept)]
                size = max([size, *(p + 1 for p in places)])
                found.append((np.array(places, dtype=np.int64) - first, np.log(np.array([n for _, n in kept]) / total)))
            # A language that lacks what another knows gets its own floor.
            tables.append(np.tile(unknown[length], (size - first, 1)))
            for at, (places, logs) in enumerate(found):
                tables[-1][places, at] = logs
        return cls(languages, index[0], index[1], np.concatenate(tables), unknown)

    def _parts(self, word: str) -> tuple[list[int], int, int]:
        """Table rows that speak for a word, its number of parts and their length; 0 is the whole word."""
        if (row := self.words.get(word)) is not None:
            return [row], 1, 0
        for length in range(min(LONGEST_PIECE, len(word) + 2), 0, -1):
            rows = [self.pieces.get(p) for p in _pieces(word, length)]
            known = [r for r in rows if r is not None]
            if known:
                return known, len(rows), length
        return [], 1, 1

    def features(self, words: list[str]) -> np.ndarray:
        """Per word its score in each language, and whether it has a letter."""
        found = np.zeros((len(words), len(self.languages) + 1), dtype=np.float32)
        if not words or not self.languages:
            return found
        rows, total, length = zip(*map(self._parts, words))
        sizes = np.fromiter(map(len, rows), np.int64, len(rows))
        total = np.array(total)
        parts = self.table[np.fromiter(chain.from_iterable(rows), np.int64, int(sizes.sum()))]
        scores = (total - sizes)[:, None] * self.unknown[list(length)]
        some = sizes > 0
        if some.any():
            scores[some] += np.add.reduceat(parts, (np.cumsum(sizes) - sizes)[some], axis=0)
        found[:, :-1] = scores / total[:, None]
        # Words may be made of signs such as a superscript two, which is no letter.
        found[:, -1] = [w.isalpha() or any(map(str.isalpha, w)) for w in words]
        return found

    def judge(self, rows: np.ndarray, sizes: np.ndarray) -> tuple[list[str], np.ndarray]:
        """Language of each text and its share of the evidence, from the features of all words in order."""
        langs, shares = np.full(len(sizes), UNDETERMINED, dtype=object), np.zeros(len(sizes))
        some = np.flatnonzero(sizes)
        if len(some) and self.languages:
            sums = np.add.reduceat(rows.astype(np.float64), (np.cumsum(sizes) - sizes)[some], axis=0)
            some, sums = some[sums[:, -1] > 0], sums[sums[:, -1] > 0]
            mean = sums[:, :-1] / sizes[some][:, None]
            share = np.exp(mean - mean.max(axis=1, keepdims=True))
            best = share.argmax(axis=1)
            langs[some] = np.array(self.languages, dtype=object)[best]
            shares[some] = 1 / share.sum(axis=1)
        return langs.tolist(), shares

    def predict(self, texts: list[list[str]]) -> tuple[list[str], np.ndarray]:
        """The language of each text, given by its words, and its share of the evidence per word."""
        places = self.known.look_up(texts)
        return self.judge(self.known.table[places], np.array([len(t) for t in texts], dtype=np.int64))


def _word_counts(texts: DataFrame) -> DataFrame:
    """``label, word, n``: how often each word occurs in all ``texts(label, text)`` of a label."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter] = {}

        def counted() -> pa.RecordBatch:
            found = [(label, word, n) for label, words in counts.items() for word, n in words.items()]
            counts.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], names=["label", "word", "n"])

        types = (pa.string(), pa.string(), pa.int64())
        for batch in batches:
            for label, text in zip(*batch.columns):
                counts.setdefault(label.as_py(), Counter()).update(words_of(text.as_py()))
            if sum(map(len, counts.values())) > _COUNTED_AT_ONCE:
                yield counted()
        if any(counts.values()):
            yield counted()

    parts = texts.select("label", "text").mapInArrow(rows, "label string, word string, n long")
    return parts.groupBy("label", "word").agg(F.sum("n").alias("n"))


def learn_languages(docs: DataFrame, label_col: str = "lang", text_col: str = "text", kept: int = KEPT) -> LanguageModel:
    """Fit a model on all rows with a label and a text.

    Only counts leave the texts' tasks; the ``kept`` most frequent words and letter
    sequences of each length and language reach the driver.
    """
    labelled = docs.select(F.col(label_col).cast("string").alias("label"), F.col(text_col).alias("text")).dropna()
    words = stored(_word_counts(labelled), "language-words")
    marked = F.when(F.col("length") == 1, F.col("word")).otherwise(F.concat(F.lit(" "), "word", F.lit(" ")))
    pieces = (
        words.select("label", "word", "n", F.explode(F.sequence(F.lit(1), F.lit(LONGEST_PIECE))).alias("length"))
        .withColumn("word", marked)
        .where(F.length("word") >= F.col("length"))
        .select("*", F.explode(F.sequence(F.lit(1), F.length("word") - F.col("length") + 1)).alias("at"))
        .groupBy("label", "length", F.substring("word", F.col("at"), F.col("length")).alias("key"))
        .agg(F.sum("n").alias("n"))
    )
    counts = stored(words.select("label", F.lit(0).alias("length"), F.col("word").alias("key"), "n").unionByName(pieces), "language-counts")
    totals = {(r.label, r.length): r.n for r in counts.groupBy("label", "length").agg(F.sum("n").alias("n")).collect()}
    place = F.row_number().over(Window.partitionBy("label", "length").orderBy(F.desc("n"), "key"))
    chosen = counts.withColumn("place", place).where(F.col("place") <= kept).select("label", "length", "key", "n").toArrow()
    frequent: dict[tuple[str, int], list[tuple[str, int]]] = {}
    for label, length, key, n in zip(*[column.to_pylist() for column in chosen.columns]):
        frequent.setdefault((label, length), []).append((key, n))
    for found in frequent.values():
        found.sort(key=lambda x: (-x[1], x[0]))
    return LanguageModel.from_counts(totals, frequent)


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``lang_score`` from 0 to 1.

    Texts that are null or have no letter are ``und`` with score 0. The added
    columns replace others of these names.
    """
    kept = docs.drop("lang_pred", "lang_score")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    place = kept.columns.index(text_col)
    names = [*kept.columns, "lang_pred", "lang_score"]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in in_portions((t.as_py() for t in batch.column(place)), _CHARS_AT_ONCE):
                langs, scores = shared.value.predict([words_of(t) for t in texts])
                added = [pa.array(langs, pa.string()), pa.array(scores, pa.float64())]
                yield pa.RecordBatch.from_arrays([*batch.slice(at, len(texts)).columns, *added], names=names)
                at += len(texts)

    schema = T.StructType([*kept.schema, T.StructField("lang_pred", T.StringType()), T.StructField("lang_score", T.DoubleType())])
    return kept.mapInArrow(rows, schema)


def learning_rows(buckets: int, held_out: int, id_col: str = "doc_id") -> Column:
    """True for rows that models may learn from: all whose id bucket isn't held out."""
    return id_bucket(id_col, buckets) != held_out


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out from learning."""
    docs = read_documents(spark, data_dir).select("doc_id", "text", "lang")
    learn = learning_rows(4, 2)
    model = learn_languages(docs.where(learn))
    texts = docs.select("doc_id", (~learn).alias("held_out"), "text")
    return identify_languages(texts, model).select("doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"))
