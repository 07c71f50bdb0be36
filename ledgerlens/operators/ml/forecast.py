"""Forecast of what each customer spends in the next 90 days.

The model is a ridge regression that learns from a snapshot of the customers 90
days ago and what they have spent since, so it never sees the future it
predicts.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.ml.clv import clv_scores, fit_clv_model
from ledgerlens.operators.rfm import rfm_values
from ledgerlens.schemas import RFM_METRICS
from ledgerlens.session import materialize

HORIZON_DAYS = 90


def snapshot(tx: DataFrame, day: date) -> DataFrame:
    """RFM values from the lines dated before ``day``, which is the anchor."""
    values = rfm_values(tx.where(F.col("InvoiceDate") < F.lit(day)))
    return values.withColumn("Recency", F.datediff(F.lit(day), "LastPurchaseDate"))


def _with_spend(tx: DataFrame, day: date) -> DataFrame:
    """A snapshot with what its customers spent in the horizon after it."""
    until = day + timedelta(days=HORIZON_DAYS)
    spend = (tx.where((F.col("InvoiceDate") >= F.lit(day)) & (F.col("InvoiceDate") < F.lit(until)))
             .groupBy("CustomerID").agg(F.sum("TotalPrice").alias("spend")))
    return snapshot(tx, day).join(spend, "CustomerID", "left").withColumn(
        "spend", F.coalesce(F.col("spend").cast("double"), F.lit(0.0)))


def forecast_spend(tx: DataFrame, day: date) -> DataFrame:
    """Predicted_Spend in the horizon from ``day`` for each customer known then;
    null when there were no customers to learn from."""
    known = snapshot(tx, day).drop("LastPurchaseDate")
    training = materialize(_with_spend(tx, day - timedelta(days=HORIZON_DAYS)), "forecast-training")
    if training.isEmpty():
        return known.withColumn("Predicted_Spend", F.lit(None).cast("double"))
    fit = fit_clv_model(training, RFM_METRICS, "spend")
    return clv_scores(known, fit).withColumnRenamed("Predicted_CLV", "Predicted_Spend")


def next_day(tx: DataFrame) -> date | None:
    """The day after the latest dated line."""
    return tx.agg(F.date_add(F.max(F.to_date("InvoiceDate")), 1)).first()[0]


def earlier_forecast(tx: DataFrame, day: date) -> DataFrame:
    """The forecast made one horizon before ``day`` beside what was then spent."""
    before = day - timedelta(days=HORIZON_DAYS)
    return (forecast_spend(tx, before).join(_with_spend(tx, before).select("CustomerID", "spend"), "CustomerID")
            .select("CustomerID", F.col("spend").alias("actual"), F.col("Predicted_Spend").alias("predicted")))
