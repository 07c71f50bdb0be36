"""Toxic texts, learnt from confirmed examples and unlabelled text.

Few texts are confirmed as toxic; of all others it is unknown.  Non-negative
positive-unlabelled learning needs no clean examples: with the share of toxic
texts (the class prior) it estimates the loss on clean texts as that on all
texts less that on the toxic ones, and never lets this estimate fall below
zero.  The model is linear in the words of a text and their beginnings, so
inflected forms of an insult count as well, and fits in a small numpy array.
"""

from __future__ import annotations

import re
import zlib
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.common import crc_fold, map_batches, read_table, set_aside, texts_of

# Bounds of the training sample, in documents, and of the features kept.
TOXIC_ROWS = 2_000
UNLABELLED_ROWS = 4_000
FEATURES = 1_000
SLOTS = 1 << 20
BEGINNINGS = (4, 5, 6, 7, 8)
REMEMBERED = 500_000

_words = re.compile(r"[^\W\d_]+").findall


def word_slots(word: str) -> set[int]:
    """Hashed features of a word: itself and its beginnings."""
    parts = {word[:n] for n in BEGINNINGS if n < len(word)} | {f"{word} "}
    return {zlib.crc32(p.encode("utf-8")) % SLOTS for p in parts}


def text_slots(text: str | None) -> np.ndarray:
    """Features of a text, each as often as different words have it."""
    words = set(_words((text or "").lower()))
    return np.array([s for w in words for s in word_slots(w)], np.int32)


class ToxicityModel(NamedTuple):
    slots: np.ndarray
    weights: np.ndarray
    bias: float

    def word_weights(self) -> "WordWeights":
        return WordWeights(dict(zip(self.slots.tolist(), self.weights.tolist())))


class WordWeights(dict):
    """Weight of each word, worked out when it is first seen."""

    def __init__(self, slots: dict[int, float]):
        super().__init__()
        self.slots = slots

    def __missing__(self, word: str) -> float:
        if len(self) > REMEMBERED:
            self.clear()
        self[word] = weight = sum(self.slots.get(s, 0.0) for s in word_slots(word))
        return weight


def slot_counts(texts: list[np.ndarray], slots: np.ndarray) -> np.ndarray:
    """Rows of feature counts for the chosen slots."""
    column = np.full(SLOTS, -1, np.int32)
    column[slots] = np.arange(len(slots))
    out = np.zeros((len(texts), len(slots)), np.float32)
    for row, found in zip(out, texts):
        at = column[found]
        np.add.at(row, at[at >= 0], 1)
    return out


def telling_slots(toxic: list[np.ndarray], unlabelled: list[np.ndarray], n: int) -> np.ndarray:
    """The features that toxic texts have most significantly more often."""
    share = lambda texts: np.bincount(
        np.concatenate([np.unique(t) for t in texts] or [[]]).astype(int), minlength=SLOTS) / max(1, len(texts))
    in_toxic, in_all = share(toxic), share(unlabelled)
    spread = np.sqrt((in_all + 1 / max(1, len(unlabelled))) / max(1, len(toxic)))
    lift = (in_toxic - in_all) / spread
    lift[in_toxic * len(toxic) < 2] = 0
    best = np.argsort(-lift, kind="stable")[:n]
    return best[lift[best] > 4]


def fit(toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float,
        steps: int = 400, rate: float = 0.1, decay: float = 0.25) -> ToxicityModel:
    """Minimise the non-negative positive-unlabelled risk with logistic loss.

    The more toxic examples there are, the less weights are held back by ``decay``.
    Without toxic examples every text scores the prior.
    """
    prior = min(max(prior, 1e-4), 0.5)
    start = float(np.log(prior / (1 - prior)))
    slots = telling_slots(toxic, unlabelled, FEATURES)
    if not len(slots):
        return ToxicityModel(slots, np.zeros(0), start)
    positive, mixed = slot_counts(toxic, slots), slot_counts(unlabelled, slots)
    theta = np.append(np.zeros(len(slots)), start).astype(np.float32)
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -30, 30)))
    slope = lambda x, g: np.append(g @ x, g.sum()) / len(x)
    for step in range(1, steps + 1):
        zp, zu = (x @ theta[:-1] + theta[-1] for x in (positive, mixed))
        clean_loss = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zp).mean()
        clean_slope = slope(mixed, sigmoid(zu)) - prior * slope(positive, sigmoid(zp))
        toxic_slope = -prior * slope(positive, sigmoid(-zp))
        gradient = toxic_slope + clean_slope if clean_loss >= 0 else -clean_slope
        gradient[:-1] += decay / len(toxic) * prior * theta[:-1]
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient**2
        theta -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        theta[:-1] = np.maximum(theta[:-1], 0)  # only signs of toxicity were chosen
    return ToxicityModel(slots, theta[:-1], float(theta[-1]))


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on a bounded sample: toxic-labelled documents and documents at large.

    ``labels`` has doc_id and toxic (0, 1; nulls are ignored).  The sample holds
    at most TOXIC_ROWS and UNLABELLED_ROWS documents, those with the smallest
    hashes of their ids.
    """
    labels = labels.select("doc_id", "toxic").where("doc_id is not null and toxic is not null").distinct()
    prior = labels.agg(F.avg("toxic")).first()[0] or 0.0
    pick = lambda ids, kind, n: (ids.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
                                 .withColumn("_toxic", F.lit(kind)))
    chosen = pick(labels.where("toxic = 1"), 1, TOXIC_ROWS).union(
        pick(docs.where("doc_id is not null"), 0, UNLABELLED_ROWS))
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "_toxic")

    def hashed(batch):
        return {"toxic": batch.column("_toxic"), "slots": [text_slots(t).tobytes() for t in texts_of(batch)]}

    rows = map_batches(sample, hashed, "toxic int, slots binary").collect()
    of = lambda kind: [np.frombuffer(r.slots, np.int32) for r in rows if r.toxic == kind]
    return fit(of(1), of(0), float(prior))


def score(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """Adds score (0 to 1) and predicted (1 from ``threshold`` on) to documents.

    Null and empty texts have no signs of toxicity and get the lowest score.
    Earlier columns of these two names are replaced.
    """
    from pyspark.sql import types as T
    docs = docs.drop("score", "predicted")
    columns = docs.columns
    shared = docs.sparkSession.sparkContext.broadcast(model)
    remembered: dict[str, WordWeights] = {}

    def rate(batch):
        if not remembered:
            remembered["words"] = shared.value.word_weights()
        weight = remembered["words"].__getitem__
        total = np.array([sum(map(weight, set(_words(t.lower())))) for t in texts_of(batch)])
        scores = 1 / (1 + np.exp(-np.clip(total + shared.value.bias, -30, 30)))
        return {**{c: batch.column(c) for c in columns}, "score": scores,
                "predicted": (scores >= threshold).astype(np.int32)}

    return map_batches(docs, rate, T.StructType([
        *docs.schema, T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())]))


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """The documents that the model does not find toxic, with all their own columns."""
    docs, own_names = set_aside(docs, "text")
    return score(docs, model, threshold).where("predicted = 0").select(*own_names)


def held_out_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents by a model that never saw a third of the labels."""
    docs = (read_table(spark, data_dir, "documents").select("doc_id", "text")
            .withColumn("held_out", F.coalesce(crc_fold("doc_id", 3) == 1, F.lit(False))))
    labels = read_table(spark, data_dir, "labels").where(crc_fold("doc_id", 3) != 1)
    model = train(docs.where(~F.col("held_out")), labels)
    return score(docs, model).drop("text")
