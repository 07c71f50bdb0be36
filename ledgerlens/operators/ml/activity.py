"""How likely each customer still buys, judged by the customer's own rhythm.

While active, a customer buys at a rate of their own, and after each repeat
purchase stops for good with a chance of their own.  Rates follow a gamma
distribution (shape r, rate c) and chances a beta distribution (a, b) over
all customers (the BG/NBD model).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class ActivityModel:
    r: float
    c: float
    a: float
    b: float
    mean_log_likelihood: float


def buying_rhythm(tx: DataFrame) -> DataFrame:
    """Per customer: purchase days after the first, and days from the first
    purchase to the last one and to the day after the latest purchase of all."""
    day = F.to_date("InvoiceDate")
    after = tx.select(F.date_add(F.max(day), 1)).scalar()
    days = tx.where("InvoiceDate is not null").select("CustomerID", day.alias("_day")).distinct()
    return (days.groupBy("CustomerID")
            .agg(F.count("*").alias("_n"), F.min("_day").alias("_first"), F.max("_day").alias("_last"))
            .select("CustomerID", (F.col("_n") - 1).alias("Repeat_Days"),
                    F.datediff("_last", "_first").alias("Active_Span"),
                    F.datediff(after, "_first").alias("Observed_Span")))


def _log_odds_inactive(r: float, c: float, a: float, b: float) -> Column:
    """For customers with repeat purchases."""
    x, t, end = F.col("Repeat_Days"), F.col("Active_Span"), F.col("Observed_Span")
    return F.log(a / (b + x - 1)) + (r + x) * F.log((c + end) / (c + t))


def _derivatives(groups: DataFrame, more_than: np.ndarray, at: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Log-likelihood with its gradient and second derivatives by (r, c, a, b).

    One aggregate over the groups of equal customers; ``more_than[i]`` counts
    the customers with more than i repeat days.
    """
    r, c, a, b = map(float, at)
    x, t, end = F.col("Repeat_Days"), F.col("Active_Span"), F.col("Observed_Span")
    odds = F.when(x > 0, _log_odds_inactive(r, c, a, b))
    rows = groups.select(
        "n", (r + x).alias("k"), (1 / (c + end)).alias("e"), (1 / (c + t)).alias("s"), F.log(c + end).alias("log_end"),
        F.log((c + end) / (c + t)).alias("u"), F.when(x > 0, 1 / (b + x - 1)).otherwise(0.0).alias("w"),
        F.coalesce(1 / (1 + F.exp(-odds)), F.lit(0.0)).alias("p"),
        F.coalesce(F.greatest(odds, F.lit(0.0)) + F.log1p(F.exp(-F.abs(odds))), F.lit(0.0)).alias("extra"))
    k, e, s, p, u, w = (F.col(name) for name in ("k", "e", "s", "p", "u", "w"))
    slopes = [u, k * (e - s), F.lit(1 / a), -w]  # of the log-odds
    first = [np.log(c) - F.col("log_end") + p * u, r / c - k * e + p * slopes[1], p / a, -p * w]
    second = {(0, 1): 1 / c - e + p * (e - s), (1, 1): k * e * e - r / c**2 + p * k * (s * s - e * e),
              (2, 2): -p / a**2, (3, 3): p * w * w}
    upper = [(i, j) for i in range(4) for j in range(i, 4)]
    bends = [second.get(ij, F.lit(0.0)) + p * (1 - p) * slopes[ij[0]] * slopes[ij[1]] for ij in upper]
    value = r * np.log(c) - k * F.col("log_end") + F.col("extra")
    sums = rows.agg(*[F.sum(F.col("n") * term) for term in [value, *first, *bends]]).first()
    total, gradient, hessian = sums[0], np.array(sums[1:5]), np.zeros((4, 4))
    for (i, j), bend in zip(upper, sums[5:]):
        hessian[i, j] = hessian[j, i] = bend
    # Ratios of gamma and beta functions at whole distances are products.
    i = np.arange(len(more_than))
    total += (more_than * (np.log(r + i) + np.log(b + i) - np.log(a + b + i))).sum()
    both, both2 = (more_than / (a + b + i)).sum(), (more_than / (a + b + i) ** 2).sum()
    gradient += [(more_than / (r + i)).sum(), 0, -both, (more_than / (b + i)).sum() - both]
    hessian[0, 0] -= (more_than / (r + i) ** 2).sum()
    hessian[2:, 2:] += both2
    hessian[3, 3] -= (more_than / (b + i) ** 2).sum()
    return total, gradient, hessian


def fit_activity(rhythm: DataFrame, max_iter: int = 200) -> ActivityModel | None:
    """The parameters that make all customers' purchases likeliest, by Newton's
    method on their logarithms; None if no customer came back.

    ``rhythm`` should be a stored table, as each step reads it once.
    """
    groups = rhythm.groupBy("Repeat_Days", "Active_Span", "Observed_Span").agg(F.count("*").alias("n"))
    counts = groups.groupBy("Repeat_Days").agg(F.sum("n")).collect()  # at most one row for each calendar day
    customers = sum(n for _, n in counts)
    longest = max((x for x, _ in counts), default=0)
    if longest == 0:
        return None
    exactly = np.zeros(longest + 1)
    for x, n in counts:
        exactly[x] = n
    more_than = exactly[::-1].cumsum()[::-1][1:]
    at, step, best = np.log([1.0, 30.0, 1.0, 2.0]), np.zeros(4), -np.inf
    for _ in range(max_iter):
        values = np.exp(at)
        total, gradient, hessian = _derivatives(groups, more_than, values)
        if total < best - 1e-13 * abs(best) and np.abs(step).max() > 1e-12:
            step = step / 2
            at = at - step
            continue
        best = total
        gradient = gradient * values
        bend, directions = np.linalg.eigh(hessian * np.outer(values, values) + np.diag(gradient))
        # Uphill in every direction, also where the likelihood is not concave yet.
        step = directions @ (directions.T @ gradient / np.maximum(np.abs(bend), 1e-12 * customers))
        gain = gradient @ step
        if gain <= max(1e-14 * abs(best), 1e-12):
            break
        step = step / max(1.0, np.abs(step).max())
        at = at + step
    return ActivityModel(*map(float, np.exp(at)), float(best / customers))


def activity_probability(rhythm: DataFrame, model: ActivityModel | None) -> DataFrame:
    """Adds Active_Probability: 1 before the first repeat purchase; null without a model."""
    if model is None:
        return rhythm.withColumn("Active_Probability", F.lit(None).cast("double"))
    odds = _log_odds_inactive(model.r, model.c, model.a, model.b)
    return rhythm.withColumn("Active_Probability", F.when(F.col("Repeat_Days") == 0, 1.0).otherwise(1 / (1 + F.exp(odds))))
