"""Recall of the curve search against brute force, and odd vectors."""

import numpy as np
from pyspark.sql import functions as F

from ledgerlens.llm import nearest_vectors as near


def test_hilbert_neighbours_are_adjacent_cells():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = near.hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_recall_against_brute_force(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet").collect()
    ids, data = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], float)
    found = {}
    for r in near.nearest_embeddings(spark, f"{data_root}/sf0.1").collect():
        found.setdefault(r.query_id, {})[r.vec_id] = r.score
    hits = 0
    for query, got in found.items():
        distance = np.sqrt(((data - data[ids == query][0]) ** 2).sum(axis=1))
        distance[ids == query] = np.inf
        best = ids[np.lexsort((ids, distance))[:10]]
        hits += len(set(best) & got.keys())
        assert all(abs(distance[ids == i][0] - s) < 1e-12 for i, s in got.items())
    assert len(found) == (ids % 100 == 0).sum() and hits / (10 * len(found)) >= 0.9


def test_recall_stays_high_in_a_large_table(spark, tmp_path):
    import pyarrow as pa
    import pyarrow.parquet as pq
    data = np.random.default_rng(3).normal(size=(100_000, 64)).astype(np.float32)
    pq.write_table(pa.table({"vec_id": np.arange(len(data)), "embedding": list(data)}), tmp_path / "embeddings.parquet")
    vectors = spark.read.parquet(str(tmp_path / "embeddings.parquet"))
    found = {}
    for r in near.nearest(vectors, F.col("vec_id") % 1000 == 0).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    hits = 0
    for query, got in found.items():
        distance = ((data - data[query]) ** 2).sum(axis=1)
        distance[query] = np.inf
        hits += len(got & set(np.argpartition(distance, 10)[:10].tolist()))
    assert len(found) == 100 and hits / 1000 >= 0.9, hits


def test_clustered_vectors_are_compared_with_a_small_part(spark, tmp_path, monkeypatch):
    """100,000 vectors in 2,000 clusters: under a tenth of the table for each query."""
    import pyarrow as pa
    import pyarrow.parquet as pq
    rng = np.random.default_rng(4)
    data = (rng.normal(size=(2000, 64))[rng.integers(0, 2000, 100_000)] + 0.3 * rng.normal(size=(100_000, 64))).astype(np.float32)
    pq.write_table(pa.table({"vec_id": np.arange(len(data)), "embedding": list(data)}), tmp_path / "embeddings.parquet")
    chosen, window_size = [], near.window_size
    monkeypatch.setattr(near, "window_size", lambda reach: chosen.append(window_size(reach)) or chosen[-1])
    found = {}
    for r in near.nearest(spark.read.parquet(str(tmp_path / "embeddings.parquet")), F.col("vec_id") % 1000 == 0).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    (size, reach), = chosen
    assert near.CURVES * size * (2 * reach + 1) < len(data) / 10
    hits = 0
    for query, got in found.items():
        distance = ((data - data[query]) ** 2).sum(axis=1)
        distance[query] = np.inf
        hits += len(got & set(np.argpartition(distance, 10)[:10].tolist()))
    assert len(found) == 100 and hits / 1000 >= 0.9, hits


def test_windows_cover_the_reach():
    for needed in (1, 100, 5_000, 10**6):
        size, reach = near.window_size(needed)
        assert size * reach >= needed and near.SMALLEST_WINDOW <= size <= near.LARGEST_WINDOW


def test_a_repeated_query_has_different_neighbours(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(size=4).tolist()) for i in range(50)]
    vectors = spark.createDataFrame(rows + rows[:1], "vec_id long, embedding array<double>")
    got = near.nearest(vectors, F.col("vec_id") == 0).collect()
    assert len(got) == 10 and len({r.vec_id for r in got}) == 10


def test_copies_ties_and_unusable_vectors(spark):
    rows = [(i, [1.0, 2.0]) for i in range(300)] + [(300, [1.0, 3.0]), (400, None), (500, [0.0, 0.0]),
                                                   (600, [None, 1.0]), (700, [float("nan"), 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("score", F.lit("x"))
    got = near.nearest(vectors, F.col("vec_id") % 100 == 0).orderBy("query_id", "rank").collect()
    by_query = {q: [r.vec_id for r in got if r.query_id == q] for q in {r.query_id for r in got}}
    assert by_query == {0: list(range(1, 11)), 100: list(range(10)), 200: list(range(10)), 300: list(range(10))}
    assert near.nearest(vectors.limit(0), F.col("vec_id") % 100 == 0).count() == 0
