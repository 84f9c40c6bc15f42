"""Toxicity scores from a small convolutional text classifier.

Words are embedded by hashing: a word's vector is the mean of the rows of the
whole word, its first letters and its last letters, so unseen forms of a known
stem are recognised. Filters of several widths slide over the whole text, each
keeps its largest response, and a logistic layer turns these into a score.

The network is trained on all labelled texts but a fifth. One task finds a common
start on a first part, balanced by label. From there, tasks train on a share of
all texts each, and their changes are averaged.

Scores are calibrated by language, recognised from the text: on the fifth kept out
of the fit, each language gets the cut that separates the labels best, and
scores are shifted so that every cut falls on the same value.
"""

from __future__ import annotations

import pickle
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crmlake.llm.common import likely_matches, read_documents, stored
from crmlake.llm.language import KnownWords, LanguageModel, learn_languages, learning_rows, words_of
from crmlake.llm.tokens import in_portions

CUT = 0.7
# Most frequent words and letter sequences by which a language is recognised.
KEPT_WORDS = 10_000
# Texts of each label in the part that gives the common start, about.
START_FROM = 2_000
# Tasks that train at once, at most, and the texts that make another one worthwhile.
TRAINERS = 32
TEXTS_EACH = 2_000
# Cuts are set to this part of the network's output.
STEPS = 1_000
BUCKETS = 1 << 15
DIMENSIONS = 12
FILTERS = 8
WIDTHS = (1, 2, 3)
EPOCHS = 8
AFFIX = 4
_CHARS_AT_ONCE = 1_000_000
_WORDS_AT_ONCE = 200_000


def _rows_of(word: str) -> tuple[int, int, int]:
    keys = (word, f"<{word[:AFFIX]}", f"{word[-AFFIX:]}>")
    return tuple(zlib.crc32(k.encode()) % BUCKETS for k in keys)


class ToxicityModel:
    """The trained network with its cuts per language."""

    def __init__(self, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.embedding = rng.normal(0, 0.3, (BUCKETS, DIMENSIONS)).astype(np.float32)
        self.filters = [rng.normal(0, 0.3, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.out = np.full(len(WIDTHS) * FILTERS, 0.3, dtype=np.float32)
        self.bias = np.float32(-2.0)
        self.cuts: dict[str, float] = {}
        self.cut = 0.0
        self.languages = LanguageModel.learn([])
        self.known: KnownWords | None = None
        # Squared gradients so far, by which Adagrad slows down.
        self.seen = [np.full_like(p, 1e-3) for p in self.weights()]

    def __getstate__(self) -> dict:
        return self.__dict__ | {"known": None}

    # Training

    def weights(self) -> list[np.ndarray]:
        """All that training changes."""
        return [self.embedding, *self.filters, self.out, np.atleast_1d(self.bias)]

    def move(self, changes: list[np.ndarray]) -> None:
        """Add to all weights."""
        *rest, bias = changes
        for weight, change in zip(self.weights(), rest):
            weight += change
        self.bias = np.float32(self.bias + bias[0])

    def fit(self, texts: list[np.ndarray], labels: np.ndarray, epochs: int = EPOCHS, rate: float = 0.1, seed: int = 5) -> None:
        """Adagrad on the logistic loss; each text is an array of embedding rows, three per word."""
        rng = np.random.default_rng(seed)
        *seen, seen_bias = self.seen
        for _ in range(epochs):
            for at in rng.permutation(len(texts)):
                rows, label = texts[at], labels[at]
                words = self.embedding[rows].mean(axis=1)
                best, peaks = [], []
                for width, filters in zip(WIDTHS, self.filters):
                    padded = np.pad(words, ((0, max(0, width - len(words))), (0, 0)))
                    n = len(padded) - width + 1
                    response = sum(padded[k : k + n] @ filters[k] for k in range(width))
                    peak = response.argmax(axis=0)
                    best.append(response[peak, np.arange(FILTERS)])
                    peaks.append(peak)
                pooled = np.maximum(np.concatenate(best), 0)
                error = 1 / (1 + np.exp(-np.clip(pooled @ self.out + self.bias, -30, 30))) - label
                if abs(error) < 1e-3:
                    continue
                back = error * self.out * (pooled > 0)
                grad = error * pooled
                seen[-1][:] += grad**2
                self.out -= rate * grad / np.sqrt(seen[-1])
                seen_bias += error**2
                self.bias -= np.float32(rate * error / np.sqrt(seen_bias[0]))
                for level, (width, filters) in enumerate(zip(WIDTHS, self.filters)):
                    part = back[level * FILTERS : (level + 1) * FILTERS]
                    for k in range(width):
                        place = peaks[level] + k
                        inside = place < len(words)
                        place = place[inside]
                        if not len(place):
                            continue
                        to_filter = words[place].T * part[inside]
                        to_words = np.repeat((filters[k][:, inside] * part[inside]).T / 3, 3, axis=0)
                        full = np.zeros_like(filters[k])
                        full[:, inside] = to_filter
                        seen[level + 1][k] += full**2
                        filters[k] -= rate * full / np.sqrt(seen[level + 1][k])
                        hit = rows[place].ravel()
                        np.add.at(seen[0], hit, to_words**2)
                        np.add.at(self.embedding, hit, -rate * to_words / np.sqrt(seen[0][hit]))

    # Scoring

    def _features(self, words: list[str]) -> np.ndarray:
        """Per word what speaks for its language, then its response to every tap of the filters."""
        rows = np.array([_rows_of(w) for w in words], dtype=np.int64).reshape(-1, 3)
        taps = np.concatenate([f[k] for f in self.filters for k in range(len(f))], axis=1)
        return np.concatenate([self.languages.features(words), self.embedding[rows].mean(axis=1) @ taps], axis=1)

    def _pooled(self, rows: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Largest response of each filter over each stretch of words, at least 0; ``rows`` holds all taps."""
        # Blank words behind each stretch keep the windows of the next one out.
        behind = max(WIDTHS)
        starts = np.cumsum(sizes + behind) - sizes - behind
        own = np.arange(len(rows)) + behind * np.repeat(np.arange(len(sizes)), sizes)
        taps = np.zeros((len(rows) + behind * len(sizes), rows.shape[1]), dtype=np.float32)
        taps[own] = rows
        position = np.arange(len(taps)) - np.repeat(starts, sizes + behind)
        left = np.repeat(sizes, sizes + behind) - position
        best, at = [], 0
        for width in WIDTHS:
            response = taps[:, at : at + FILTERS].copy()
            for k in range(1, width):
                response[:-k] += taps[k:, at + k * FILTERS : at + (k + 1) * FILTERS]
            # A stretch shorter than the filter counts once.
            response[(left < width) & (position > 0)] = 0
            best.append(np.maximum.reduceat(response, starts, axis=0))
            at += width * FILTERS
        return np.maximum(np.concatenate(best, axis=1), 0)

    def judge(self, texts: list[list[str]]) -> tuple[np.ndarray, list[str]]:
        """The network's output and the language of whole texts, given by their words."""
        self.known = self.known or KnownWords(self._features)
        sizes = np.array([len(t) for t in texts], dtype=np.int64)
        places, width = self.known.look_up(texts), len(self.languages.languages) + 1
        langs = self.languages.judge(self.known.table[places, :width], sizes)[0]
        # Long texts are read in stretches that share the words of a window.
        overlap = max(WIDTHS) - 1
        stretches = [(i, at, min(at + _WORDS_AT_ONCE + overlap, n)) for i, n in enumerate(sizes.tolist()) for at in range(0, max(1, n - overlap), _WORDS_AT_ONCE)]
        first = np.cumsum(sizes) - sizes
        pooled = np.zeros((len(texts), len(self.out)), dtype=np.float32)
        for part in in_portions(stretches, _WORDS_AT_ONCE, lambda s: s[2] - s[1]):
            words = np.concatenate([places[first[i] + a : first[i] + b] for i, a, b in part])
            found = self._pooled(self.known.table[words, width:], np.array([b - a for _, a, b in part]))
            np.maximum.at(pooled, [i for i, _, _ in part], found)
        return (pooled @ self.out + self.bias).astype(np.float64), langs

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Scores from 0 to 1; ``CUT`` and above means toxic."""
        logits, langs = self.judge([words_of(t) for t in texts])
        shifted = logits - [self.cuts.get(lang, self.cut) for lang in langs] + np.log(CUT / (1 - CUT))
        return 1 / (1 + np.exp(-np.clip(shifted, -30, 30)))

    def calibrate(self, counts: dict[tuple[str, int], np.ndarray], least: int = 20) -> None:
        """Set the cut of each language, and one for languages with under ``least`` toxic or other texts.

        ``counts`` holds, by language and output in ``STEPS``, the texts of label 0 and 1.
        """
        self.cut = _best_cut([(step, n) for (_, step), n in counts.items()])
        for lang in {lang for lang, _ in counts}:
            of = [(step, n) for (other, step), n in counts.items() if other == lang]
            if min(sum(n for _, n in of)) >= least:
                self.cuts[lang] = _best_cut(of)


def _best_cut(counts: list[tuple[int, np.ndarray]]) -> float:
    """The middle of the gap that separates the labels with the fewest errors."""
    steps, at = np.unique([step for step, _ in counts], return_inverse=True)
    found = np.zeros((len(steps), 2), dtype=np.int64)
    np.add.at(found, at, [n for _, n in counts])
    if not found.sum(axis=0).all():
        return 0.0
    wrong = np.r_[0, found[:, 1].cumsum()] + found[:, 0].sum() - np.r_[0, found[:, 0].cumsum()]
    best = np.flatnonzero(wrong == wrong.min())
    edges = np.r_[steps[0] - 1, (steps[1:] + steps[:-1]) / 2, steps[-1] + 1]
    return float(edges[best[len(best) // 2]]) / STEPS


def _train(texts: DataFrame, model: ToxicityModel, epochs: int) -> Iterator[tuple[list[np.ndarray], list[np.ndarray]]]:
    """Per partition of ``texts(text, label)``, how training on all of them changes weights and ``seen``."""
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A copy, since workers are used again.
        own = pickle.loads(pickle.dumps(shared.value))
        before = [w.copy() for w in own.weights()], [s.copy() for s in own.seen]
        lessons = ((t.as_py(), y.as_py()) for batch in batches for t, y in zip(*batch.columns))
        for part in in_portions(lessons, _CHARS_AT_ONCE * 10, lambda x: len(x[0])):
            coded = [(np.array([_rows_of(w) for w in words]), y) for t, y in part if (words := words_of(t))]
            own.fit([x for x, _ in coded], np.array([y for _, y in coded], dtype=np.float32), epochs)
        changes = tuple([a - b for a, b in zip(*pair)] for pair in zip((own.weights(), own.seen), before))
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(changes)], pa.binary())], names=["changes"])

    for row in texts.select("text", "label").mapInArrow(rows, "changes binary").toLocalIterator():
        yield pickle.loads(row.changes)


def _outputs(texts: DataFrame, model: ToxicityModel) -> dict[tuple[str, int], np.ndarray]:
    """By language and output in ``STEPS``, the number of ``texts(text, label)`` of label 0 and 1."""
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in in_portions((t.as_py() for t in batch.column(0)), _CHARS_AT_ONCE):
                logits, langs = shared.value.judge([words_of(t) for t in part])
                steps = np.rint(np.clip(logits, -30, 30) * STEPS).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(steps)], names=["lang", "step"])

    counts: dict[tuple[str, int], np.ndarray] = {}
    for label in (0, 1):
        judged = texts.where(F.col("label") == label).select("text").mapInArrow(rows, "lang string, step long")
        for r in judged.groupBy("lang", "step").count().toLocalIterator():
            counts.setdefault((r.lang, r.step), np.zeros(2, dtype=np.int64))[label] = r["count"]
    return counts


def learn_toxicity(known: DataFrame, languages: LanguageModel | None = None) -> ToxicityModel:
    """Learn from every row of ``known`` with a ``text`` and a ``label`` (1: toxic, 0: not).

    Rows are dealt out by a hash of all columns, so the same table gives the same model.
    """
    model = ToxicityModel()
    model.languages = languages or model.languages
    place = F.xxhash64(*[F.col(c) for c in known.columns])
    lessons = known.where("text IS NOT NULL AND label IN (0, 1)").select("text", F.col("label").cast("int").alias("label"), place.alias("place"))
    lessons = stored(lessons, "toxicity-lessons")
    fit = lessons.where(F.pmod("place", F.lit(5)) != 0)
    sizes = {r.label: r["count"] for r in fit.groupBy("label").count().collect()}
    if not sizes:
        return model
    chance = F.pmod(F.xxhash64("place"), F.lit(1 << 30)) / (1 << 30)
    share = F.when(F.col("label") == 1, START_FROM / sizes.get(1, 1)).otherwise(START_FROM / sizes.get(0, 1))
    for weights, seen in _train(fit.where(chance < share).repartition(1).sortWithinPartitions("place", "text", "label"), model, EPOCHS):
        model.move(weights)
        model.seen = [a + b for a, b in zip(model.seen, seen)]
    if max(sizes.values()) > START_FROM:
        tasks = min(TRAINERS, -(-sum(sizes.values()) // TEXTS_EACH))
        total = [np.zeros_like(w) for w in model.weights()]
        movers = [np.zeros_like(w) for w in total]
        for weights, _ in _train(fit.repartition(tasks, "place").sortWithinPartitions("place", "text", "label"), model, 1):
            for sums, n, change in zip(total, movers, weights):
                sums += change
                n += change != 0
        # Words that few tasks met count in full.
        model.move([sums / np.maximum(n, 1) for sums, n in zip(total, movers)])
    model.seen = []
    model.calibrate(_outputs(lessons.where(F.pmod("place", F.lit(5)) == 0), model))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``toxicity`` from 0 to 1; null counts as the empty text.

    The added column replaces another of this name.
    """
    kept = docs.drop("toxicity")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    place = kept.columns.index(text_col)
    names = [*kept.columns, "toxicity"]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = in_portions((t.as_py() for t in batch.column(place)), _CHARS_AT_ONCE)
            scores = [shared.value.score(t) for t in texts]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate([[], *scores]), pa.float64())], names=names)

    return kept.mapInArrow(rows, T.StructType([*kept.schema, T.StructField("toxicity", T.DoubleType())]))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; labels of a third of them are held out from learning."""
    docs = read_documents(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select(F.col("doc_id").alias("id"), F.col("toxic").alias("label"))
    learn = learning_rows(3, 1)
    known = docs.where(learn)
    texts = likely_matches(known.select(F.col("doc_id").alias("id"), "text"), labels, "id")
    model = learn_toxicity(texts.join(labels, "id"), learn_languages(known, kept=KEPT_WORDS))
    scored = score_toxicity(docs.select("doc_id", (~learn).alias("held_out"), "text"), model)
    return scored.select("doc_id", "held_out", F.col("toxicity").alias("score"), (F.col("toxicity") >= CUT).cast("int").alias("predicted"))
