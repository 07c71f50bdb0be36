"""Graded text quality by ordinal cumulative-link regression.

One set of weights over text features (shapes of words, and the words that tell
one grade from the next) places a text on a scale, and ordered thresholds cut the scale into grades: P(grade > k) is the logistic of
the text's place less threshold k.  That gives an expected grade, and the tail
probability by which documents are selected.
"""

from __future__ import annotations

import re
import zlib
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.common import map_batches, read_table, texts_of, worker_copy
from ledgerlens.llm.toxicity import slot_counts, telling_slots, text_slots, word_slots

# Most rated documents that a fit reads: those with the smallest id hashes.
RATED_ROWS = 4_000
SLOTS = 2048
REMEMBERED = 500_000
# Words and beginnings of words kept for each two neighbouring grades, and how
# much they count beside the shapes.
TELLING = 1_000
WORD_SCALE = 3.0

_words = re.compile(r"[^\W\d_]+").findall


class _Shapes(dict):
    """Slot of a word's shape: runs of letters and digits shortened, marks kept."""

    def __missing__(self, word: str) -> int:
        if len(self) > REMEMBERED:
            self.clear()
        shape = re.sub(r"[^\W\d_]+", lambda m: "A" if len(m[0]) > 1 and m[0].isupper() else "a", word)
        self[word] = slot = 2 + zlib.crc32(re.sub(r"\d+", "0", shape).encode("utf-8", "replace")) % (SLOTS - 2)
        return slot


_shapes = _Shapes()


def features(text: str) -> np.ndarray:
    """Shares of repeated words, of words said twice running, and of word shapes."""
    words = text.split()
    if not words:
        return np.zeros(SLOTS, np.float32)
    shares = np.bincount(np.fromiter(map(_shapes.__getitem__, words), int, len(words)), minlength=SLOTS).astype(np.float32)
    shares[0] = len(words) - len(set(words))
    shares[1] = sum(map(str.__eq__, words, words[1:]))
    return shares / len(words)


class _TellingWords(dict):
    """Which of the telling slots a word has, worked out when it is first seen."""

    def __init__(self, slots: bytes):
        super().__init__()
        self.columns = {s: i for i, s in enumerate(np.frombuffer(slots, np.int64).tolist())}

    def __missing__(self, word: str) -> list[int]:
        if len(self) > REMEMBERED:
            self.clear()
        self[word] = found = [self.columns[s] for s in word_slots(word) if s in self.columns]
        return found


def _word_shares(counts: np.ndarray) -> np.ndarray:
    """Scaled shares of the telling slots, so that long texts weigh no more than short ones."""
    return (WORD_SCALE * counts / np.maximum(1, counts.sum(axis=1, keepdims=True))).astype(np.float32)


class GradeModel(NamedTuple):
    weights: np.ndarray
    thresholds: np.ndarray
    slots: np.ndarray = np.zeros(0, np.int64)

    def rows(self, texts: list[str]) -> np.ndarray:
        """Features of texts: shapes, then telling words."""
        telling = worker_copy(_TellingWords, self.slots.tobytes())
        counts = np.zeros((len(texts), len(self.slots)), np.float32)
        if len(self.slots):
            for row, text in zip(counts, texts):
                for word in set(_words(text.lower())):
                    for column in telling[word]:
                        row[column] += 1
        return np.hstack([np.stack([features(t) for t in texts]), _word_shares(counts)])

    def tails(self, rows: np.ndarray) -> np.ndarray:
        """P(grade > k) for every threshold k; never rising along a row."""
        return 1 / (1 + np.exp(-np.clip((rows @ self.weights)[:, None] - self.thresholds, -30, 30)))


def fit(rows: np.ndarray, grades: np.ndarray, steps: int = 500, rate: float = 0.1, decay: float = 1e-4) -> GradeModel:
    """Maximum likelihood of the cumulative-link model, by Adam.

    Thresholds are a first one and positive gaps, so they stay in order.
    """
    highest = int(grades.max()) if len(grades) else 0
    if highest == 0:
        return GradeModel(np.zeros(rows.shape[1]), np.zeros(0))
    size = rows.shape[1]
    theta = np.zeros(size + highest)
    mean, square, index = np.zeros_like(theta), np.zeros_like(theta), np.arange(len(grades))
    rows = rows.astype(np.float32)
    for step in range(1, steps + 1):
        weights, gaps = theta[:size], np.exp(theta[size + 1:])
        thresholds = theta[size] + np.append(0, np.cumsum(gaps))
        above = GradeModel(weights.astype(np.float32), thresholds).tails(rows)
        edges = np.hstack([np.ones((len(rows), 1)), above, np.zeros((len(rows), 1))])
        slopes = edges * (1 - edges)
        likely = np.maximum(edges[index, grades] - edges[index, grades + 1], 1e-9)
        lower, upper = slopes[index, grades] / likely, slopes[index, grades + 1] / likely
        by_threshold = np.zeros(highest + 2)
        np.add.at(by_threshold, grades, lower)
        np.add.at(by_threshold, grades + 1, -upper)
        by_threshold = by_threshold[1:-1] / len(rows)
        gradient = np.concatenate([
            (upper - lower).astype(np.float32) @ rows / len(rows) + decay * weights,
            [by_threshold.sum()], np.cumsum(by_threshold[::-1])[::-1][1:] * gaps])
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient**2
        theta -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return GradeModel(theta[:size], theta[size] + np.append(0, np.cumsum(np.exp(theta[size + 1:]))))


def train(docs: DataFrame, ratings: DataFrame) -> GradeModel:
    """Fit on ratings (doc_id, grade from 0); at most RATED_ROWS documents are read."""
    chosen = (ratings.select("doc_id", F.col("grade").cast("int").alias("_grade")).dropna().dropDuplicates(["doc_id"])
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(RATED_ROWS))

    def describe(batch):
        texts = texts_of(batch)
        return {"grade": batch.column("_grade"), "row": [features(t).tobytes() for t in texts],
                "slots": [text_slots(t).tobytes() for t in texts]}

    rated = map_batches(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "_grade"),
                        describe, "grade int, row binary, slots binary").collect()
    shapes = np.frombuffer(b"".join(r.row for r in rated), np.float32).reshape(-1, SLOTS)
    words, grades = [np.frombuffer(r.slots, np.int32) for r in rated], np.array([r.grade for r in rated], int)
    of_grade = [[w for w, g in zip(words, grades) if g == k] for k in range(int(grades.max(initial=0)) + 1)]
    slots = np.unique(np.concatenate([np.zeros(0, np.int64), *(
        telling_slots(lower, higher, TELLING) for lower, higher in zip(of_grade, of_grade[1:]))]))
    model = fit(np.hstack([shapes, _word_shares(slot_counts(words, slots))]), grades)
    return model._replace(slots=slots)


def grade(docs: DataFrame, model: GradeModel, selected: int = 1, least: float = 0.5) -> DataFrame:
    """Adds expected_grade, tail (probability of at least grade ``selected``) and
    kept (tail reaches ``least``).  Null and empty texts are graded like a text
    without any features; without ratings all are kept.  Columns of these names are replaced."""
    docs = docs.drop("expected_grade", "tail", "kept")
    columns, shared = docs.columns, docs.sparkSession.sparkContext.broadcast(model)

    def rate(batch):
        tails = shared.value.tails(shared.value.rows(texts_of(batch)))
        tail = tails[:, selected - 1] if tails.shape[1] >= selected else np.ones(len(tails))
        return {**{c: batch.column(c) for c in columns}, "expected_grade": tails.sum(axis=1), "tail": tail,
                "kept": tail >= least}

    return map_batches(docs, rate, T.StructType([
        *docs.schema, T.StructField("expected_grade", T.DoubleType()), T.StructField("tail", T.DoubleType()),
        T.StructField("kept", T.BooleanType())]))


def label_grade() -> Column:
    """Grade of a labelled document: 0 poor, 1 readable but toxic, 2 readable and civil."""
    return F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).otherwise(2)


def document_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade of every document, and whether it is likely readable."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    ratings = read_table(spark, data_dir, "labels").dropna().select("doc_id", label_grade().alias("grade"))
    return grade(docs, train(docs, ratings)).drop("text")
