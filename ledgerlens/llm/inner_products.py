"""Exact search for the largest inner products with a pivot-distance index.

One more component makes all vectors equally long, after which the largest
inner product belongs to the nearest vector.  Each vector is keyed by its nearest
pivot and its distance from it; Spark orders the keys and cuts them into rings of
a few thousand vectors.  A group of queries visits the annuli of a ring from the
nearest bound outwards, raising its standard with each good find.  By the
triangle inequality a vector whose distance from the pivot differs from the
query's by more than the k-th best distance cannot be better, nor can one whose
pivot is more than twice that further from the query than the query's own, so
such annuli, and rings without any other, are never compared.

Queries first visit the ring nearest to them, which gives their standard for all
others.  Where vectors have no clusters the bounds exclude little, and the search
compares all queries with all vectors, in blocks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.common import map_batches, read_table, shuffle_partitions, vectors_of
from ledgerlens.llm.vector_codes import whole_numbers
from ledgerlens.operators.ranking import weight_before
from ledgerlens.session import materialize

PIVOTS = 64
# Vectors in a ring and queries in a group, which bounds a task's memory; vectors
# in an annulus, which are compared at once.
RING, GROUP, ANNULUS = 4096, 4096, 512
# Products up to here are exact in double precision.
LARGEST_SQUARE = 1 << 53


@dataclass
class Pivots:
    """Pivots, lifted by the extra component, and the common squared length."""

    vectors: np.ndarray
    square: float

    def distances(self, data: np.ndarray, lifted: bool) -> np.ndarray:
        """From each row to each pivot; queries are not lifted."""
        squares = (data ** 2).sum(axis=1)
        own = (self.vectors ** 2).sum(axis=1)
        rise = np.sqrt(self.square - squares) if lifted else np.zeros(len(data))
        flat = squares[:, None] + own - 2 * data @ self.vectors.T
        return np.sqrt(np.maximum(flat + (rise[:, None] - np.sqrt(self.square - own)) ** 2, 0))

    def reach(self, data: np.ndarray, standard: np.ndarray) -> np.ndarray:
        """How far a vector may lie from each query and still reach its standard."""
        slack = 1e-6 * np.sqrt(self.square) + 1e-9  # covers rounding
        return np.sqrt(np.maximum((data ** 2).sum(axis=1) + self.square - 2 * standard, 0)) + slack

    def bounds(self, distances: np.ndarray, pivot: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Least distance from each query to vectors between ``low`` and ``high`` from their nearest pivot."""
        near = distances[:, pivot]
        return np.maximum(np.maximum(low - near, near - high), (near - distances.min(axis=1, keepdims=True)) / 2)


def _best(query: np.ndarray, vec_id: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores of each query, ties to the smaller vec_id."""
    order = np.lexsort((vec_id, -score, query))
    sorted_query = query[order]
    first = np.searchsorted(sorted_query, sorted_query)
    return order[np.arange(len(order)) - first < k]


def search_ring(pivots: Pivots, ring: dict, queries: dict, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best vectors of one ring for a group of queries: query rows, vec_ids, scores.

    A query's ``standard`` is the score that a vector must reach.
    """
    order = np.lexsort((ring["radius"], ring["pivot"]))
    pivot, radius, ids, data = (ring[name][order] for name in ("pivot", "radius", "vec_id", "vector"))
    changes = np.flatnonzero(np.diff(pivot)) + 1
    starts = np.concatenate([np.arange(a, b, ANNULUS) for a, b in zip([0, *changes], [*changes, len(pivot)])])
    ends = np.append(starts[1:], len(pivot))
    distances = pivots.distances(queries["vector"], lifted=False)
    bounds = pivots.bounds(distances, pivot[starts], radius[starts], radius[ends - 1])
    standard = queries["standard"].astype(float)
    query, found, scores = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    for annulus in np.argsort(bounds.mean(axis=0), kind="stable"):
        active = np.flatnonzero(bounds[:, annulus] <= pivots.reach(queries["vector"], standard))
        if not len(active):
            continue
        here = slice(starts[annulus], ends[annulus])
        products = queries["vector"][active] @ data[here].T
        products[queries["vec_id"][active][:, None] == ids[here]] = -np.inf
        least = standard[active]
        if products.shape[1] > k:
            least = np.maximum(least, np.partition(products, -k, axis=1)[:, -k])
        row, column = np.nonzero((products >= least[:, None]) & (products > -np.inf))
        query = np.concatenate([query, active[row]])
        found = np.concatenate([found, ids[here][column]])
        scores = np.concatenate([scores, products[row, column]])
        kept = _best(query, found, scores, k)
        query, found, scores = query[kept], found[kept], scores[kept]
        full = np.flatnonzero(np.bincount(query, minlength=len(standard)) == k)
        last = np.searchsorted(query, full, side="right") - 1  # _best leaves each query's worst last
        standard[full] = np.maximum(standard[full], scores[last])
    return query, found, scores


def _columns(rows: pa.Array) -> dict:
    """The members of one ring or group, a matrix for the vectors."""
    columns = {}
    for field in rows.type:
        values = pc.struct_field(rows, field.name)
        columns[field.name] = (vectors_of(values).astype(float) if field.name == "vector"
                               else values.to_numpy(zero_copy_only=False))
    return columns


def _search(rings: DataFrame, groups: DataFrame, visits: DataFrame, pivots: Pivots, k: int, at_home: bool) -> DataFrame:
    """The best of each visited ring, for queries at home there or for all others."""

    def compare(batch):
        out = {"number": [], "query_id": [], "vec_id": [], "score": []}
        for ring_no, members, queries in zip(*(batch.column(c) for c in ("ring", "members", "queries"))):
            asked = _columns(queries.values)
            chosen = (asked["home"] == ring_no.as_py()) == at_home
            asked = {name: values[chosen] for name, values in asked.items()}
            query, found, scores = search_ring(pivots, _columns(members.values), asked, k)
            out["number"].append(asked["number"][query])
            out["query_id"].append(asked["vec_id"][query])
            out["vec_id"].append(found)
            out["score"].append(scores.astype(np.int64))
        return {name: np.concatenate([np.zeros(0, np.int64), *parts]) for name, parts in out.items()}

    pairs = visits.join(groups, "group").join(rings, "ring").select("ring", "members", "queries")
    return map_batches(pairs, compare, "number long, query_id long, vec_id long, score long")


def largest_products(vectors: DataFrame, is_query: F.Column, k: int = 20) -> DataFrame:
    """The ``k`` other vectors with the largest inner product for each query, exactly.

    ``vectors`` has vec_id and vector (whole numbers, arrays of one length; other
    columns are ignored).  Returns query_id, rank (from 1), vec_id and score, ties
    to the smaller vec_id, and fewer rows where there are fewer than ``k`` others.
    Rows without vec_id or vector take no part and repeated rows count once.
    Vectors with a squared length beyond 2**53 are an error.  An empty table, or
    no query, gives no rows.
    """
    spark = vectors.sparkSession
    rows = materialize(vectors.where("vec_id is not null and vector is not null").select(
        "vec_id", F.col("vector").cast("array<bigint>").alias("vector"), is_query.alias("query")).distinct(), "vectors")
    square = F.aggregate("vector", F.lit(0).cast("double"), lambda total, x: total + x.cast("double") * x)
    most, total = rows.agg(F.max(square), F.count("*")).first()
    rows_per_range = max(RING, total // shuffle_partitions(spark))
    if (most or 0) >= LARGEST_SQUARE:
        raise ValueError("vectors are too long for exact inner products")
    chosen = rows.orderBy(F.xxhash64("vec_id"), "vec_id", "vector").limit(PIVOTS).select("vector").collect()
    pivots = Pivots(np.array([r["vector"] for r in chosen], float, ndmin=2), float(most or 0))

    def keyed(lifted):
        def key(batch):
            data = vectors_of(batch.column("vector")).astype(float)
            distances = pivots.distances(data, lifted)
            return {"vec_id": batch.column("vec_id"), "vector": batch.column("vector"),
                    "pivot": distances.argmin(axis=1), "radius": distances.min(axis=1)}
        return key

    def numbered(df, lifted, name):
        keys = map_batches(df.select("vec_id", "vector"), keyed(lifted),
                           "vec_id long, vector array<int>, pivot int, radius double")
        return materialize(weight_before(materialize(keys, name), ["pivot", "radius", "vec_id", "vector"],
                                         out_col="number", rows_per_range=rows_per_range), name)

    ring = F.floor(F.col("number") / RING).alias("ring")
    indexed = numbered(rows, True, "index").select("*", ring)
    rings = materialize(indexed.groupBy("ring").agg(
        F.collect_list(F.struct("pivot", "radius", "vec_id", "vector")).alias("members")), "rings")
    # One row for each ring, and one more for each pivot: a few thousandths of the table's rows.
    outline = indexed.groupBy("ring", "pivot").agg(F.min("radius"), F.max("radius")).collect()
    ring_no, pivot, low, high = (np.array(column) for column in zip(*outline)) if outline else [np.zeros(0, int)] * 4

    def home(batch):
        data = vectors_of(batch.column("vector")).astype(float)
        distances = pivots.distances(data, lifted=False)
        nearest = [np.lexsort((np.abs((low + high) / 2 - d[pivot]), pivots.bounds(d[None], pivot, low, high)[0]))[0]
                   for d in distances]
        return {**{name: batch.column(name) for name in ("number", "vec_id", "vector")}, "home": ring_no[nearest]}

    placed = materialize(map_batches(numbered(rows.where("query"), False, "queries"), home,
                                     "number long, vec_id long, vector array<int>, home long"), "queries")

    def grouped(queries):
        members = F.collect_list(F.struct("number", "vec_id", "vector", "home", "standard")).alias("queries")
        return materialize(queries.groupBy(F.floor(F.col("number") / GROUP).alias("group")).agg(members), "groups")

    def visited(batch):
        group, rings_of = [], []
        for number, queries in zip(batch.column("group").to_pylist(), batch.column("queries")):
            asked = _columns(queries.values)
            distances, reach = pivots.distances(asked["vector"], lifted=False), pivots.reach(asked["vector"], asked["standard"])
            needed = [ring_no[i] for i in range(len(ring_no))
                      if (pivots.bounds(distances, pivot[i:i + 1], low[i], high[i])[:, 0] <= reach).any()]
            needed = np.unique(np.array(needed, np.int64))
            group.append(np.full(len(needed), number))
            rings_of.append(needed)
        return {"group": np.concatenate(group), "ring": np.concatenate(rings_of)}

    groups = grouped(placed.withColumn("standard", F.lit(float("-inf"))))
    homes = groups.select("group", F.explode(F.array_distinct("queries.home")).alias("ring"))
    first = materialize(_search(rings, groups, homes, pivots, k, at_home=True), "first-finds")
    standards = first.groupBy("number").agg(F.min("score").alias("least"), F.count("*").alias("n")).where(F.col("n") == k)
    groups = grouped(placed.join(standards, "number", "left").withColumn(
        "standard", F.coalesce(F.col("least").cast("double"), F.lit(float("-inf")))))
    visits = materialize(map_batches(groups, visited, "group long, ring long"), "visits")
    found = first.unionByName(_search(rings, groups, visits, pivots, k, at_home=False))
    rank = F.row_number().over(Window.partitionBy("number").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def largest_embedding_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty largest inner products of every twentieth embedding, in steps of 1/64."""
    vectors = whole_numbers(read_table(spark, data_dir, "embeddings"), 64, "vec_id")
    return largest_products(vectors, F.col("vec_id") % 20 == 0)
