"""Model metrics and clustering statistics on small hand-made inputs."""

import math

import numpy as np
import pytest

from ledgerlens.operators.ml import metrics
from ledgerlens.operators.ml.prep import allocate_test_rows, split_train_test


def test_auc_and_roc(spark):
    df = spark.createDataFrame([(0, 0.2), (0, 0.6), (1, 0.5), (1, 0.9)], "actual int, score double")
    assert metrics.roc_auc(df).first()["auc"] == pytest.approx(0.75)
    roc = [tuple(r) for r in metrics.roc_curve(df).orderBy("position").collect()]
    assert roc[0] == (1, None, 0.0, 0.0) and roc[-1][2:] == (1.0, 1.0)
    assert [r[1] for r in roc[1:]] == [0.9, 0.6, 0.5, 0.2]


def test_auc_ties_count_half(spark):
    df = spark.createDataFrame([(0, 0.5), (1, 0.5)], "actual int, score double")
    assert metrics.roc_auc(df).first()["auc"] == pytest.approx(0.5)


def test_regression_metrics(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 4.0)], "actual double, predicted double")
    row = metrics.regression_metrics(df).first()
    assert row["r2"] == pytest.approx(0.5)
    assert row["mae"] == pytest.approx(1 / 3)
    assert row["rmse"] == pytest.approx(math.sqrt(1 / 3))


def test_confusion_and_report(spark):
    df = spark.createDataFrame([(0, 0), (0, 1), (1, 1), (1, 1)], "actual int, predicted int")
    cm = {(r["actual"], r["predicted"]): r["count"] for r in metrics.confusion_matrix(df).collect()}
    assert cm == {(0, 0): 1, (0, 1): 1, (1, 0): 0, (1, 1): 2}
    rep = {r["label"]: r for r in metrics.classification_report(df).collect()}
    assert rep["1"]["precision"] == pytest.approx(2 / 3) and rep["0"]["recall"] == pytest.approx(0.5)
    assert rep["accuracy"]["f1"] == pytest.approx(0.75) and rep["macro avg"]["support"] == 4


def test_split_sizes_and_stability(spark):
    df = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(1, 104)], "CustomerID bigint, Churned int")
    a = split_train_test(df, "CustomerID", stratify="Churned")
    b = split_train_test(df.repartition(7), "CustomerID", stratify="Churned", rows_per_range=10)
    assert a.filter("in_test").count() == math.ceil(0.2 * 103)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    alloc = allocate_test_rows({0: 68, 1: 35}, 0.2)
    assert sum(alloc.values()) == 21 and abs(alloc[1] - 21 * 35 / 103) <= 1
