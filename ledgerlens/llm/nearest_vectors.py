"""Approximate nearest neighbours along shifted Hilbert curves.

Vectors are projected to a few dimensions at random, shifted, and ordered along
a Hilbert curve, which keeps near points near each other; several such curves
make up for the places where one tears neighbours apart.  Spark sorts the
curves by range and cuts them into windows of equal size.  A vector is compared
exactly with all of its own and the neighbouring windows, and the best of all
curves are merged.  How far to look along the curves is measured on the table
itself: for a fixed number of queries the true neighbours are found, and windows
reach as far as most of these lie.  Where vectors have clusters that is a small
part of the table; without any it is the same share of it at every size.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.common import map_batches, read_table, shuffle_partitions, usable_vector, vectors_of
from ledgerlens.session import materialize

CURVES = 16
# Vectors in a window: at least and at most.
SMALLEST_WINDOW, LARGEST_WINDOW = 64, 8192
# Queries whose true neighbours are sought, and the share of these within reach.
PILOTS, WITHIN_REACH = 100, 0.95
DIMENSIONS, BITS = 6, 10


def hilbert_keys(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Places of grid cells (rows of unsigned coordinates) along the curve.

    Skilling's transform: undo the rotations from the highest bit down, Gray
    code the result, and interleave the bits.
    """
    x = cells.astype(np.int64).T.copy()
    top = 1 << (bits - 1)
    q = top
    while q > 1:
        for i in range(len(x)):
            high = (x[i] & q) != 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & (q - 1))
            x[0] ^= np.where(high, q - 1, swap)
            x[i] ^= swap if i else 0
        q >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip, q = np.zeros_like(x[0]), top
    while q > 1:
        flip ^= np.where(x[-1] & q, q - 1, 0)
        q >>= 1
    key = np.zeros_like(flip)
    for bit in range(bits - 1, -1, -1):
        for row in x ^ flip:
            key = key << 1 | row >> bit & 1
    return key


def _curve_keys(vectors: np.ndarray, centre: np.ndarray, spread: float) -> np.ndarray:
    """Keys of each vector on every curve."""
    rng = np.random.default_rng(8)
    keys = []
    for _ in range(CURVES):
        axes = np.linalg.qr(rng.normal(size=(vectors.shape[1], max(DIMENSIONS, 1))))[0][:, :DIMENSIONS]
        if axes.shape[1] < DIMENSIONS:
            axes = np.pad(axes, ((0, 0), (0, DIMENSIONS - axes.shape[1])))
        place = (vectors - centre) @ axes / (8 * spread) + 0.5 + rng.uniform(-0.15, 0.15, DIMENSIONS)
        keys.append(hilbert_keys(np.clip(place * (1 << BITS), 0, (1 << BITS) - 1).astype(np.int64)))
    return np.stack(keys, axis=1)


def window_size(reach: int) -> tuple[int, int]:
    """Vectors in a window, and neighbouring windows on either side to compare,
    for neighbours up to ``reach`` places away."""
    size = min(max(SMALLEST_WINDOW, math.ceil(reach / 2)), LARGEST_WINDOW)
    return size, max(1, math.ceil(reach / size))


def true_neighbours(members: DataFrame, pilots: list, k: int) -> list[tuple[int, int]]:
    """Pairs of a pilot's and a near vector's vec_id, from one scan of all members."""
    points = np.array([p["embedding"] for p in pilots], float, ndmin=2)
    squares = (points ** 2).sum(axis=1)

    def closest(batch):
        data = vectors_of(batch.column("embedding")).astype(float)
        distance = squares[:, None] + (data ** 2).sum(axis=1) - 2 * points @ data.T
        best = np.argsort(distance, axis=1)[:, :k + 1]
        return {"pilot": np.repeat(np.arange(len(pilots)), best.shape[1]), "vec_id": batch.column("vec_id").take(pa.array(best.ravel())),
                "score": np.take_along_axis(distance, best, axis=1).ravel()}

    found = map_batches(members.select("vec_id", "embedding"), closest, "pilot int, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("pilot").orderBy("score"))
    near = found.withColumn("rank", rank).where(F.col("rank") <= k + 1).collect()
    return [(pilots[r["pilot"]]["vec_id"], r["vec_id"]) for r in near if pilots[r["pilot"]]["vec_id"] != r["vec_id"]]


def needed_reach(pairs: list[tuple[int, int]], places: dict[int, list[int]]) -> int:
    """Places along the nearest curve within which most pairs lie.

    ``places`` has each vector's place on every curve, one curve after the other.
    """
    apart = [np.abs(np.subtract(sorted(places[a]), sorted(places[b]))).min() for a, b in pairs]
    return int(np.quantile(apart, WITHIN_REACH, method="higher")) if apart else 1


def nearest(vectors: DataFrame, is_query: F.Column, k: int = 10) -> DataFrame:
    """The ``k`` nearest other vectors found for each query.

    ``vectors`` has vec_id and embedding (arrays of one length); returns
    query_id, rank, vec_id, score (Euclidean distance in double precision),
    ties to the smaller vec_id.  Null, zero and non-finite vectors take no part.
    Repeated rows count once, and an empty table gives no rows.
    """
    spark = vectors.sparkSession
    usable = usable_vector("embedding") & F.exists("embedding", lambda x: x != 0)
    rows = materialize(vectors.where(F.col("vec_id").isNotNull() & usable).select(
        "vec_id", "embedding", is_query.alias("query")).distinct(), "vectors")
    values = F.posexplode("embedding").alias("axis", "value")
    shape = (rows.select(values).groupBy("axis").agg(F.avg("value").alias("mean"), F.var_pop("value").alias("var"))
             .orderBy("axis").collect())  # one row a dimension
    centre = np.array([r["mean"] for r in shape])
    spread = float(np.sqrt(np.mean([r["var"] for r in shape]))) if shape else 1.0
    spread = spread or 1.0

    # Of equal vectors the k + 1 smallest ids are enough, and one of them searches for all.
    copy = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    members = rows.withColumn("copy", copy).where(F.col("copy") <= k + 1)
    searching = rows.where("query").groupBy("embedding").agg(F.lit(True).alias("searching"))
    members = materialize(members.join(searching, "embedding", "left").select(
        "vec_id", "embedding", (F.coalesce("searching", F.lit(False)) & (F.col("copy") == 1)).alias("searching")),
        "members")

    def keys(batch):
        data = np.array(batch.column("embedding").to_pylist(), float).reshape(-1, len(centre))
        return {"vec_id": batch.column("vec_id"), "embedding": batch.column("embedding"),
                "searching": batch.column("searching"), "keys": _curve_keys(data, centre, spread).tolist()}

    kind = vectors.schema["embedding"].dataType.simpleString()
    fields = f"vec_id long, embedding {kind}, searching boolean"
    on_curves = map_batches(members, keys, f"{fields}, keys array<bigint>").select(
        "vec_id", "embedding", "searching", F.posexplode("keys").alias("curve", "key"))

    def number(batches):
        part, row = TaskContext.get().partitionId(), 0
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(np.full(batch.num_rows, part, np.int64)),
                 pa.array(np.arange(row, row + batch.num_rows))], names=["vec_id", "embedding", "searching", "part", "row"])
            row += batch.num_rows

    placed = materialize(
        on_curves.repartitionByRange(shuffle_partitions(spark), "curve", "key", "vec_id")
        .sortWithinPartitions("curve", "key", "vec_id").mapInArrow(number, f"{fields}, part long, row long"), "curves")
    sizes = placed.groupBy("part").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    placed = placed.join(sizes.select("part", before.alias("before")), "part").withColumn(
        "place", F.coalesce("before", F.lit(0)) + F.col("row"))
    pilots = members.where("searching").orderBy(F.xxhash64("vec_id"), "vec_id").limit(PILOTS).collect()
    pairs = true_neighbours(members, pilots, k) if pilots else []
    wanted = {vec_id for pair in pairs for vec_id in pair}  # a fixed number
    places: dict[int, list[int]] = {}
    for row in placed.where(F.col("vec_id").isin(wanted)).select("vec_id", "place").collect():
        places.setdefault(row["vec_id"], []).append(row["place"])
    size, reach = window_size(needed_reach(pairs, places))
    windows = placed.withColumn("window", F.floor(F.col("place") / size))
    seekers = windows.where("searching").withColumn("window", F.explode(
        F.sequence(F.col("window") - reach, F.col("window") + reach))).withColumn("seeks", F.lit(True))
    together = windows.withColumn("seeks", F.lit(False)).unionByName(seekers).select("window", "vec_id", "embedding", "seeks")

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates(["vec_id", "seeks"])  # a window can hold parts of several curves
        seeks = group["seeks"].to_numpy()
        found = []
        if seeks.any() and not seeks.all():
            ids, data = group["vec_id"].to_numpy(), np.stack(group["embedding"]).astype(float)
            others, points = ids[~seeks], data[~seeks]
            for query, vector in zip(ids[seeks], data[seeks]):
                distance = np.sqrt(((points - vector) ** 2).sum(axis=1))
                wanted = min((k + 1) * 2, len(distance))
                near = np.flatnonzero(distance <= np.partition(distance, wanted - 1)[wanted - 1])
                best = near[np.lexsort((others[near], distance[near]))[:wanted]]
                found.append(pd.DataFrame({"leader": query, "vec_id": others[best], "score": distance[best]}))
        return pd.concat(found) if found else pd.DataFrame({"leader": [], "vec_id": [], "score": []})

    merged = together.groupBy("window").applyInPandas(compare, "leader long, vec_id long, score double").distinct()
    # Ask for the query itself besides its k neighbours, then leave it out.
    ranked = lambda by: F.row_number().over(Window.partitionBy(by).orderBy("score", "vec_id"))
    best = merged.withColumn("place", ranked("leader")).where(F.col("place") <= k + 1).drop("place")
    leaders = members.where("searching").select(F.col("vec_id").alias("leader"), "embedding")
    queries = rows.where("query").select(F.col("vec_id").alias("query_id"), "embedding").join(leaders, "embedding")
    return (queries.select("query_id", "leader").join(best, "leader").where("query_id <> vec_id")
            .withColumn("rank", ranked("query_id")).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten nearest vectors of every hundredth embedding, against all others."""
    return nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
