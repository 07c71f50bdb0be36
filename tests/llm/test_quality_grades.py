"""Grades on held-out documents, and odd rows."""

import numpy as np
from pyspark.sql import functions as F

from ledgerlens.llm import quality_grades as grades


def test_held_out_accuracy(spark, data_root):
    read = lambda name: spark.read.parquet(f"{data_root}/sf0.1/{name}.parquet")
    labels = read("labels").withColumn("grade", grades.label_grade())
    model = grades.train(read("documents"), labels.where("doc_id % 3 <> 0"))
    assert (np.diff(model.thresholds) > 0).all()
    rated = grades.grade(read("documents").select("doc_id", "text"), model).join(labels, "doc_id").where("doc_id % 3 = 0")
    share = {r.quality: r.share for r in rated.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert share[1] > 0.97 and share[0] < 0.15
    # P(grade > k) at 0.5 for every threshold k, by true grade.
    civil = {r.grade: r.share for r in grades.grade(rated.select("doc_id", "text", "grade"), model, selected=2)
             .groupBy("grade").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    readable = {r.grade: r.share for r in rated.groupBy("grade").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert readable[0] < 0.1 and readable[1] > 0.9 and readable[2] > 0.97
    assert civil[0] < 0.1 and civil[1] < 0.2 and civil[2] > 0.95


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "x"), (1, None, "x"), (None, "", "y")], "doc_id long, text string, tail string")
    model = grades.train(docs, spark.createDataFrame([], "doc_id long, grade int"))
    out = grades.grade(docs, model)
    assert out.columns == ["doc_id", "text", "expected_grade", "tail", "kept"] and out.where("kept").count() == 3
    assert grades.grade(docs.limit(0), model).count() == 0
