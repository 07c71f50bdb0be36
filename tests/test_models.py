"""Model fits compared with NumPy solutions of the same objectives."""

import os

import numpy as np
import pytest
from ledgerlens.plans import churn, clv
from ledgerlens.sources.tables import open_table


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def _z(x):
    sd = x.std(0)
    return (x - x.mean(0)) / np.where(sd > 0, sd, 1)


def test_churn_logistic_matches_newton(spark, small, tmp_path):
    run = churn.churn_run(spark, small)
    tr = run.labeled.filter("not in_test").toPandas()
    x = _z(tr[["F_Score", "M_Score", "Frequency", "Monetary"]].astype(float).to_numpy())
    y = tr["Churned"].to_numpy(dtype=float)
    a = np.hstack([np.ones((len(x), 1)), x])
    w = np.zeros(5)
    for _ in range(100):
        p = 1 / (1 + np.exp(-a @ w))
        g = a.T @ (p - y) + np.r_[0, w[1:]]
        h = (a.T * (p * (1 - p))) @ a + np.diag([0, 1, 1, 1, 1])
        w -= np.linalg.solve(h, g)
    got = np.r_[run.fit.model.intercept, run.fit.model.coefficients]
    assert np.allclose(got, w, rtol=1e-9, atol=1e-9)
    preds = churn.churn_prediction_job(spark, small, str(tmp_path)).collect()
    assert open_table(spark, str(tmp_path), "churn_split").exceptAll(churn.churn_train_test_split(spark, small)).isEmpty()
    assert open_table(spark, str(tmp_path), "churn_predictions").count() == len(preds)
    assert all(0 <= r["Churn_Probability"] <= 1 and r["Churned_Predicted"] == int(r["Churn_Probability"] >= 0.5)
               for r in preds)


def test_ridge_matches_closed_form(spark, small):
    run = clv.clv_run(spark, small)
    tr = run.split.filter("not in_test").toPandas()
    cols = ["Recency", "Frequency", "R_Score", "F_Score", "M_Score", "avg_order_value",
            "avg_days_between_orders", "unique_products"]
    x = _z(tr[cols].astype(float).to_numpy())
    y = tr["Monetary"].astype(float).to_numpy()
    a = np.hstack([np.ones((len(x), 1)), x])
    pen = np.eye(9)
    pen[0, 0] = 0
    w = np.linalg.solve(a.T @ a + pen, a.T @ y)
    got = np.r_[run.fit.model.intercept, run.fit.model.coefficients.toArray()]
    assert np.allclose(got, w, rtol=1e-6, atol=1e-6)
