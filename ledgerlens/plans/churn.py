"""The churn prediction job and its reports.

One run labels customers, splits them (stratified, seeded), fits the
logistic model on the training rows and scores everyone; the run is kept for
the session so every report reads the same split and model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerlens.operators.ml import churn, metrics
from ledgerlens.plans import stages


def churn_run(spark: SparkSession, data_dir: str) -> churn.ChurnRun:
    return stages._cached(spark, ("churn_run", stages._sig(spark, data_dir)),
                          lambda: churn.run_churn(stages.segments(spark, data_dir)))


def churn_prediction_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Replace the churn_predictions table in ``output_dir``, with the split
    (churn_split) and the reports on the test rows beside it, and return the
    predictions.  Without a folder nothing is written."""
    out = churn.churn_predictions(churn_run(spark, data_dir))
    if output_dir:
        stages.published(churn_train_test_split(spark, data_dir), output_dir, "churn_split")
        for name, report in churn_test_metrics(spark, data_dir).items():
            stages.published(report, output_dir, f"churn_{name}")
    return stages.published(out, output_dir, "churn_predictions")


def churn_test_metrics(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The test-row reports of a run: classification report, confusion matrix, AUC."""
    test = churn.test_rows(churn_run(spark, data_dir))
    return {"classification_report": metrics.classification_report(test),
            "confusion_matrix": metrics.confusion_matrix(test),
            "roc_auc": metrics.roc_auc(test)}


def churn_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn.churn_labels(stages.segments(spark, data_dir))


def churn_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn_run(spark, data_dir).labeled.select("CustomerID", "Churned", "in_test")


def churn_model_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn.model_coefficients(churn_run(spark, data_dir).fit)


def churn_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.confusion_matrix(churn.test_rows(churn_run(spark, data_dir)))


def churn_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.classification_report(churn.test_rows(churn_run(spark, data_dir)))


def churn_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.roc_auc(churn.test_rows(churn_run(spark, data_dir)))


def churn_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.roc_curve(churn.test_rows(churn_run(spark, data_dir)))


def churn_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    run = churn_run(spark, data_dir)
    test = churn.test_rows(run)
    return churn.churn_summary(run.labeled, test, metrics.roc_auc(test))


def churn_insight(spark: SparkSession, data_dir: str) -> DataFrame:
    seg = stages.segments(spark, data_dir)
    labels = churn.churn_labels(seg).select("CustomerID", "Churned")
    return churn.churn_insight(seg.join(labels, "CustomerID"))
