"""Held-out accuracy of the toxicity model, and odd rows."""

import zlib

from ledgerlens.llm import toxicity


def test_held_out_accuracy(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{data_dir}/labels.parquet").collect()}
    rows = toxicity.held_out_toxicity(spark, data_dir).collect()
    assert len(rows) == spark.read.parquet(f"{data_dir}/documents.parquet").count()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in rows)
    tested = [(r.predicted, labels[r.doc_id]) for r in rows if r.held_out and r.doc_id in labels]
    hits = sum(p and t for p, t in tested)
    assert hits / sum(p for p, _ in tested) > 0.85
    assert hits / sum(t for _, t in tested) > 0.85


def test_odd_rows(spark):
    # Made-up texts; "grobian" stands for an insult.
    rows = [(i, f"word{chr(97 + i % 26)} some text " + ("grobian" if i % 5 == 0 else "fine"), 0.5) for i in range(200)]
    docs = spark.createDataFrame(rows + [(None, None, None), (500, "", 1.0), (500, "", 1.0)],
                                 "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(0, 200, 3)] + [(1, None), (None, 1)],
                                   "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    rated = toxicity.score(docs, model)
    assert rated.columns == ["doc_id", "text", "score", "predicted"]
    assert all(r.predicted == ("grobian" in (r.text or "")) for r in rated.collect())
    unlearnt = toxicity.train(docs.limit(0), labels.limit(0))
    assert toxicity.score(docs, unlearnt).where("predicted = 1").count() == 0
