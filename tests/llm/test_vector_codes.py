"""Orchard's search and the codebooks against plain ones."""

import hashlib

import numpy as np
import pytest

from ledgerlens.llm import vector_codes as codes


def plain_nearest(parts, books):
    gaps = ((parts[:, :, None] - books[None]) ** 2).sum(axis=3)
    return gaps.argmin(axis=2), gaps.min(axis=2)


@pytest.mark.parametrize("spread", [2, 300])
def test_orchard_search_finds_the_nearest_entry(spread):
    """Small spreads give many ties and equal entries."""
    rng = np.random.default_rng(spread)
    books = rng.integers(-spread, spread, (3, 20, 4))
    parts = rng.integers(-spread, spread, (500, 3, 4))
    for got, expected in zip(codes.Codebooks(books).nearest(parts), plain_nearest(parts, books)):
        assert (got == expected).all()


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_embedding_codes(spark, data_root, folder):
    table = spark.read.parquet(f"{data_root}/{folder}/embeddings.parquet").collect()
    kept = sorted((r.vec_id, r.embedding, r.label) for r in table if r.embedding and None not in r.embedding
                  and np.isfinite(r.embedding).all())
    parts = np.floor(np.array([v for _, v, _ in kept], float) * 256).astype(int).reshape(len(kept), 16, 4)
    books = parts[:64].transpose(1, 0, 2).copy()
    for _ in range(2):
        near = plain_nearest(parts, books)[0]
        for part in range(16):
            for entry in set(near[:, part]):
                books[part, entry] = parts[near[:, part] == entry, part].sum(axis=0) // (near[:, part] == entry).sum()
    near, distance = plain_nearest(parts, books)
    errors, of_label = distance.sum(axis=1), {}
    for (_, _, label), error in zip(kept, errors):
        of_label[label] = of_label.get(label, 0) + error
    digest = hashlib.sha256(",".join(str(x) for x in books.ravel()).encode()).hexdigest()
    expected = sorted((i, "".join(f"{c:02x}" for c in n), e, of_label[label], digest)
                      for (i, _, label), n, e in zip(kept, near, errors))
    assert expected == sorted(tuple(r) for r in codes.embedding_codes(spark, f"{data_root}/{folder}").collect())


def test_few_vectors_and_empty_tables(spark):
    schema = "vec_id long, vector array<bigint>, codes string"
    vectors = spark.createDataFrame([(4, [5, 5], "x"), (4, [5, 5], "x"), (2, [-7, 0], None)], schema)
    books = codes.fit_codebooks(vectors, parts=2)
    assert books.tolist() == [[[-7], [5], [5]], [[0], [5], [5]]]
    got = codes.encode(vectors, books).orderBy("vec_id").collect()
    assert [tuple(r) for r in got] == [(2, [0, 0], 0), (4, [1, 1], 0), (4, [1, 1], 0)]
    assert codes.encode(vectors.limit(0), codes.fit_codebooks(vectors.limit(0))).count() == 0
    with pytest.raises(Exception, match="too large"):
        codes.fit_codebooks(spark.createDataFrame([(1, [1 << 40], "")], schema), parts=1)
