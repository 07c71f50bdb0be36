"""Samples, quantiles, segment moves and forecasts against direct versions."""

from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from ledgerlens.operators.ml.forecast import next_day, snapshot
from ledgerlens.operators.ranking import exact_quantiles
from ledgerlens.plans import sales, stages


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


def test_quantiles_over_several_ranges(spark):
    rows = spark.range(5000).select((F.col("id") % 3).cast("string").alias("g"), (F.xxhash64("id") % 700 / 7).alias("x"))
    got = exact_quantiles(rows, "x", {"low": 0.25, "high": 0.95}, by="g", rows_per_range=200).toPandas().set_index("g")
    for group, values in rows.toPandas().groupby("g")["x"]:
        assert np.allclose(got.loc[group], np.percentile(values, [25, 95]))


def test_forecast_learns_from_earlier_data(spark, small):
    tx = stages.stored_cleaned_lines(spark, small)
    day = next_day(tx)
    before = day - timedelta(days=90)
    metrics = ["Recency", "Frequency", "Monetary"]
    table = lambda df: df.toPandas().set_index("CustomerID")[metrics].astype(float)
    known, now = table(snapshot(tx, before)), table(snapshot(tx, day))
    lines = tx.toPandas()
    spend = lines[lines.InvoiceDate >= str(before)].groupby("CustomerID")["TotalPrice"].sum().astype(float)
    y = spend.reindex(known.index).fillna(0).to_numpy()
    mean, sd = known.mean(), known.std(ddof=0).replace(0, 1)
    z = ((known - mean) / sd).to_numpy()
    weights = np.linalg.solve(z.T @ z + np.eye(3), z.T @ (y - y.mean()))
    expected = ((now - mean) / sd).to_numpy() @ weights + y.mean()
    got = sales.next_quarter_spend_forecast(spark, small).toPandas().set_index("CustomerID")["Predicted_Spend"]
    assert np.allclose(got.reindex(now.index), expected)
