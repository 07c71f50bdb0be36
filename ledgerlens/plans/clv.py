"""The lifetime-value job and its reports.

One run builds the features, splits customers (seeded), fits the ridge model
on training rows, scores and tiers everyone; the run is kept for the session
so every report reads the same split and model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators.ml import clv, metrics
from ledgerlens.operators.ml.churn import model_coefficients
from ledgerlens.plans import stages


def clv_run(spark: SparkSession, data_dir: str) -> clv.ClvRun:
    return stages._cached(spark, ("clv_run", stages._sig(spark, data_dir)),
                          lambda: clv.run_clv(stages.stored_cleaned_lines(spark, data_dir),
                                              stages.segments(spark, data_dir)))


def clv_prediction_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Replace the clv_predictions table in ``output_dir``, and the metrics on
    the test rows beside it, and return the predictions.  Without a folder
    nothing is written."""
    out = clv.clv_predictions(clv_run(spark, data_dir))
    if output_dir:
        stages.published(clv_regression_metrics(spark, data_dir), output_dir, "clv_regression_metrics")
    return stages.published(out, output_dir, "clv_predictions")


def clv_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return clv.clv_features(stages.stored_cleaned_lines(spark, data_dir), stages.segments(spark, data_dir))


def clv_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return clv_run(spark, data_dir).split.select("CustomerID", "in_test")


def clv_model_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_coefficients(clv_run(spark, data_dir).fit)


def clv_regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.regression_metrics(clv.clv_test_rows(clv_run(spark, data_dir)))


def clv_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    return clv.clv_residuals(clv.clv_test_rows(clv_run(spark, data_dir)))


def clv_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return clv_run(spark, data_dir).predictions.select("CustomerID", "Predicted_CLV", "p25", "p75", "CLV_Tier")


def segment_tier_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    return clv.segment_tier_crosstab(clv.clv_predictions(clv_run(spark, data_dir)))


def clv_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return clv.clv_by_segment(clv.clv_predictions(clv_run(spark, data_dir)))
