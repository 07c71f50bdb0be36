"""Short codes for vectors: one entry of a small codebook for each part.

Codebooks are fitted in a few rounds of assigning parts to entries and moving
entries to the mean of their parts, in whole numbers throughout, so that results
do not depend on the order of rows.  The nearest entry is found by Orchard's
search: every entry keeps the others sorted by distance from it.  A part walks
down the list of its current entry, jumps to the list of any nearer entry that
it meets, and marks what it has seen.  It stops at the first entry more than
twice as far from the current one as the part itself is, because by the triangle
inequality neither that entry nor a later one can be nearer.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.common import map_batches, read_table, usable_vector, vectors_of
from ledgerlens.session import materialize, ship_package

PARTS, ENTRIES, ROUNDS = 16, 64, 2
# Components times this, rounded down, are the whole numbers that are coded.
SCALE = 256
# Squared distances of larger components would not fit a long.
LARGEST = 1 << 28


class Codebooks:
    """Entries of each part position, with every entry's list of neighbours."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries  # part, entry, component
        gaps = ((entries[:, :, None] - entries[:, None]) ** 2).sum(axis=3)
        self.neighbours = np.argsort(gaps, axis=2, kind="stable")
        self.gaps = np.take_along_axis(gaps, self.neighbours, axis=2)

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index and squared distance of the nearest entry (ties: the lowest
        index) for parts given as rows, part positions, components."""
        rows, positions, width = parts.shape
        count = self.entries.shape[1]
        points = parts.reshape(rows * positions, width)
        book = np.tile(np.arange(positions), rows)
        best = np.zeros(len(points), np.int64)
        distance = ((points - self.entries[book, best]) ** 2).sum(axis=1)
        place = np.zeros(len(points), np.int64)
        seen = np.zeros((len(points), count), bool)
        seen[:, :1] = True
        walking = np.arange(len(points))
        while len(walking):
            b, current, at = book[walking], best[walking], place[walking]
            going = self.gaps[b, current, at] <= 4 * distance[walking]
            walking, b, current, at = walking[going], b[going], current[going], at[going]
            met = self.neighbours[b, current, at]
            place[walking] += 1
            new = ~seen[walking, met]
            asking, met, b, current = walking[new], met[new], b[new], current[new]
            seen[asking, met] = True
            found = ((points[asking] - self.entries[b, met]) ** 2).sum(axis=1)
            nearer = (found < distance[asking]) | (found == distance[asking]) & (met < current)
            jumping = asking[nearer]
            best[jumping], distance[jumping], place[jumping] = met[nearer], found[nearer], 0
            walking = walking[place[walking] < count]
        return best.reshape(rows, positions), distance.reshape(rows, positions)


def _parts_of(batch: pa.RecordBatch, positions: int) -> np.ndarray:
    data = vectors_of(batch.column("vector"))
    if data.shape[1] % positions:
        raise ValueError(f"vectors of {data.shape[1]} components cannot be cut into {positions} equal parts")
    if len(data) and np.abs(data).max() > LARGEST:
        raise ValueError(f"components beyond {LARGEST} are too large to code")
    return data.reshape(len(data), positions, -1)


def _moved(vectors: DataFrame, books: Codebooks) -> np.ndarray:
    """Entries after one round: the mean of their parts, rounded down."""
    positions, count, width = books.entries.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((positions * count, width + 1), np.int64)
        for batch in batches:
            parts = _parts_of(batch, positions)
            entry = (books.nearest(parts)[0] + np.arange(positions) * count).ravel()
            rows = np.column_stack([parts.reshape(-1, width), np.ones(len(entry), np.int64)])
            order = np.argsort(entry, kind="stable")
            used, starts = np.unique(entry[order], return_index=True)
            if len(used):
                totals[used] += np.add.reduceat(rows[order], starts)
        yield pa.record_batch({"place": np.arange(totals.size), "total": totals.ravel()})

    rows = vectors.mapInArrow(sums, "place long, total long").groupBy("place").agg(F.sum("total").alias("total")).collect()
    totals = np.zeros(positions * count * (width + 1), np.int64)  # one number for each component of the codebooks
    for row in rows:
        totals[row["place"]] = row["total"]
    totals = totals.reshape(positions, count, width + 1)
    used = totals[:, :, -1:] > 0
    return np.where(used, totals[:, :, :-1] // np.maximum(totals[:, :, -1:], 1), books.entries)


def fit_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (part, entry, component) for ``vectors``: vec_id and vector, an
    array of whole numbers.

    They start from the vectors with the smallest ids; fewer vectors give fewer
    entries, and none give an empty array.
    """
    ship_package(vectors.sparkSession)
    first = vectors.orderBy("vec_id", "vector").limit(entries).select("vector").collect()
    if not first:
        return np.zeros((parts, 0, 0), np.int64)
    start = _parts_of(pa.record_batch({"vector": [r["vector"] for r in first]}), parts)
    books = start.transpose(1, 0, 2)
    for _ in range(rounds):
        books = _moved(vectors, Codebooks(books))
    return books


def encode(vectors: DataFrame, books: np.ndarray, keep: str = "vec_id long") -> DataFrame:
    """``codes`` (index of the nearest entry for each part) and ``error`` (squared
    distance to those entries) of each vector, with the columns that ``keep``
    names and types.  Every row is coded on its own, repeated ones too."""
    ready = Codebooks(books)
    kept = [column.split()[0] for column in keep.split(",")]

    def code(batch):
        codes, distance = ready.nearest(_parts_of(batch, len(books)))
        return {**{name: batch.column(name) for name in kept},
                "codes": list(codes), "error": distance.sum(axis=1)}

    return map_batches(vectors.select("vector", *kept), code, f"{keep}, codes array<int>, error long")


def whole_numbers(embeddings: DataFrame, scale: int, *keep: str) -> DataFrame:
    """Usable embeddings as whole numbers: each component times ``scale``, rounded down."""
    return embeddings.where(usable_vector("embedding")).select(
        *keep, F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all embeddings, with their errors, each label's error and a digest of the codebooks."""
    vectors = materialize(whole_numbers(read_table(spark, data_dir, "embeddings"), SCALE, "vec_id", "label"), "vectors")
    books = fit_codebooks(vectors)
    coded = materialize(encode(vectors, books, "vec_id long, label int"), "codes")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    labels = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    two_digits = F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0")))
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.array_join(two_digits, "").alias("code"), "error", "label_error",
        F.lit(digest).alias("codebooks_sha256"))
