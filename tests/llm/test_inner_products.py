"""The pivot index against brute force, and odd vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import inner_products as search


def brute_force(ids, data, queries, k):
    expected = []
    for q in queries:
        scores = data @ data[ids == q][0]
        others = np.flatnonzero(ids != q)
        best = others[np.lexsort((ids[others], -scores[others]))[:k]]
        expected += [(q, n, ids[i], scores[i]) for n, i in enumerate(best, 1)]
    return expected


def test_embeddings_equal_brute_force(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet").collect()
    ids = np.array([r.vec_id for r in rows])
    data = np.floor(np.array([r.embedding for r in rows], float) * 64).astype(int)
    got = search.largest_embedding_products(spark, f"{data_root}/sf0.1").orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in got] == brute_force(ids, data, sorted(ids[ids % 20 == 0]), 20)


@pytest.mark.parametrize("ring", [16, 100])
def test_clusters_copies_and_ties_over_many_rings(spark, monkeypatch, ring):
    """Vectors in tight clusters, a third of them equal, in small rings and groups."""
    for name, value in {"RING": ring, "GROUP": 7, "ANNULUS": 5, "PIVOTS": 6}.items():
        monkeypatch.setattr(search, name, value)
    rng = np.random.default_rng(4)
    data = rng.integers(-50, 50, (5, 6))[rng.integers(0, 5, 300)] + rng.integers(-2, 3, (300, 6))
    data[100:200], data[250] = data[0], 0
    ids = rng.permutation(1000)[:300]
    frame = spark.createDataFrame([(int(i), v.tolist(), "x") for i, v in zip(ids, data)],
                                  "vec_id long, vector array<int>, score string")
    got = search.largest_products(frame, F.col("vec_id") % 9 == 0, 4).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in got] == brute_force(ids, data, sorted(ids[ids % 9 == 0]), 4)


def test_far_annuli_are_not_compared():
    """A ring far from the query holds nothing that can reach its standard."""
    near, far = np.array([[100., 1.], [100., 2.]]), np.array([[-100., 1.], [-100., 2.]])
    pivots = search.Pivots(np.array([near[0], far[0]]), 10004.)

    distances = pivots.distances(far, lifted=True)
    ring = {"pivot": distances.argmin(axis=1), "radius": distances.min(axis=1), "vec_id": np.array([1, 2]), "vector": far}
    asked = {"vec_id": np.array([9]), "vector": near[:1], "standard": np.array([9000.])}
    assert not len(search.search_ring(pivots, ring, asked, 1)[0])
    asked["standard"] = np.array([-np.inf])
    assert search.search_ring(pivots, ring, asked, 1)[1].tolist() == [2]


def test_few_vectors_repeats_nulls_and_empty_tables(spark):
    schema = "vec_id long, vector array<bigint>, rank string"
    rows = [(0, [1, 2], "a"), (0, [1, 2], "b"), (5, [0, 0], None), (7, [3, -1], None), (7, [3, -1], None),
            (8, None, None), (None, [1, 1], None)]
    frame = spark.createDataFrame(rows, schema)
    got = search.largest_products(frame, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [tuple(r) for r in got] == [(0, 1, 7, 1), (0, 2, 5, 0)]
    assert search.largest_products(frame, F.lit(False)).count() == 0
    assert search.largest_products(frame.limit(0), F.lit(True)).count() == 0
    with pytest.raises(ValueError):
        search.largest_products(spark.createDataFrame([(1, [1 << 40], "")], schema), F.lit(True))
