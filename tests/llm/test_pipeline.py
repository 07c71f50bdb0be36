"""The whole pipeline over a small corpus with columns named like the stages' own."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_other_columns_come_through_every_filter(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    extra = {"score": 42.0, "predicted": "mine", "_row": 7, "_at": None, "n_words": -1}
    docs = docs.select("*", *[F.lit(value).cast("string").alias(name) for name, value in extra.items()])
    columns, stages = docs.columns, dict(corpus_pipeline.STAGES)
    for name in list(stages)[:-1]:
        docs = stages[name](spark, docs, folder).cache()
        assert docs.columns == columns and docs.count(), name
        assert docs.where("score <> '42.0' or predicted <> 'mine' or _row <> '7' or _at is not null or n_words <> '-1'").isEmpty(), name
    whole = corpus_pipeline.run(spark, folder)
    packed = whole.select(F.explode("pieces.doc_id").alias("doc_id")).distinct()
    assert packed.exceptAll(docs.select("doc_id").distinct()).isEmpty() and packed.count() == docs.select("doc_id").distinct().count()
    assert whole.where("length > 4096 or length(ids) <> 4 * length").isEmpty()
