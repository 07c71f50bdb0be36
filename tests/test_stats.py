"""Histogram and density tables compared with brute-force NumPy versions."""

import os
from decimal import Decimal

import numpy as np
import pytest

from ledgerlens.operators.approx import approx_quintile_edges
from ledgerlens.operators.stats import revenue_concentration, rfm_density_curves, rfm_histograms
from ledgerlens.plans import stages


@pytest.fixture(scope="module")
def customers(spark, data_root):
    return stages.customers(spark, os.path.join(data_root, "sf0.01"))


def _edges(x):
    """Bin edges by the smaller of Sturges' and Freedman-Diaconis' widths
    (Sturges when the IQR is 0), computed directly."""
    n, a, b = len(x), x.min(), x.max()
    if a == b:
        return np.array([a - 0.5, a + 0.5])
    q1, q3 = np.percentile(x, [25, 75])
    sturges = (b - a) / (np.log2(n) + 1)
    width = min(sturges, 2 * (q3 - q1) * n ** (-1 / 3)) if q3 > q1 else sturges
    return np.linspace(a, b, int(np.ceil((b - a) / width)) + 1)


def test_histograms_match_brute_force(customers):
    pdf = customers.toPandas()
    got = customers.transform(rfm_histograms).toPandas()
    for metric in ["Recency", "Frequency", "Monetary"]:
        x = pdf[metric].astype(float).to_numpy()
        counts, edges = np.histogram(x, bins=_edges(x))
        mine = got[got.metric == metric].sort_values("bin_index")
        assert list(mine["count"]) == list(counts)
        assert np.allclose(mine["bin_start"], edges[:-1]) and np.allclose(mine["bin_end"], edges[1:])


def test_density_matches_brute_force(customers):
    pdf = customers.toPandas()
    got = rfm_density_curves(customers).toPandas()
    for metric in ["Recency", "Frequency", "Monetary"]:
        x = pdf[metric].astype(float).to_numpy()
        h = x.std(ddof=1) * len(x) ** (-0.2)
        grid = np.linspace(x.min(), x.max(), 200)
        dens = np.exp(-0.5 * ((grid[:, None] - x[None, :]) / h) ** 2).sum(1) / (len(x) * h * np.sqrt(2 * np.pi))
        mine = got[got.metric == metric].sort_values("point_index")
        assert np.allclose(mine["x"], grid) and np.allclose(mine["density"], dens, rtol=1e-9)


def test_approx_edges_within_rank_error(customers):
    pdf = customers.toPandas()
    n = len(pdf)
    got = approx_quintile_edges(customers).toPandas()
    for metric in ["Recency", "Frequency", "Monetary"]:
        x = np.sort(pdf[metric].astype(float).to_numpy())
        for _, row in got[got.metric == metric].iterrows():
            lo = np.searchsorted(x, row["value"], "left")
            hi = np.searchsorted(x, row["value"], "right")
            target = row["q"] * n
            assert row["value"] in x
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


@pytest.mark.parametrize("spends", [[], [7], [5, 5, 1], [900, 3, 3, 3, 3] * 61])
def test_revenue_concentration_matches_sorted_customers(spark, spends):
    rows = [(Decimal(spend) / 4,) for spend in spends]
    customers = spark.createDataFrame(rows, "Monetary decimal(18,2)")
    ranked = sorted((row[0] for row in rows), reverse=True)
    expected = []
    for percent in range(1, 101 if ranked else 1):
        top = ranked[:-(-len(ranked) * percent // 100)]
        expected.append((percent, len(top), sum(top), pytest.approx(float(sum(top) / sum(ranked))), top[-1]))
    assert [tuple(row) for row in revenue_concentration(customers, rows_per_range=1).collect()] == expected
