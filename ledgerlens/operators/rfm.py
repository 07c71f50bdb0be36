"""Recency / frequency / monetary values, quintile scores and segments.

* :func:`rfm_values` -- one aggregation over cleaned lines.  The distinct
  invoice count makes Spark shuffle on (CustomerID, InvoiceNo) first and on
  CustomerID only with partial counts, so the wholesale account that holds a
  tenth of all lines never lands whole in one task.
* :func:`rfm_scores` -- per metric, exact quintile edges decide between the
  value path (ties share a score) and the position path (ties split by
  CustomerID).  Both use the distributed ordering in
  :mod:`ledgerlens.operators.ranking`; only the twelve order statistics that
  make up the edges and one count per range reach the driver.
* :func:`assign_segments` -- one CASE expression.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import DataFrame, functions as F

from ledgerlens.functions import quintile_bucket, segment_of
from ledgerlens.operators.ranking import ROWS_PER_RANGE, weight_before


QUANTILES = [Fraction(i, 5) for i in range(6)]


def customer_totals(tx: DataFrame) -> DataFrame:
    """Per customer: time of the last purchase, distinct non-null invoices and exact spend."""
    return (tx.groupBy("CustomerID")
            .agg(F.max("InvoiceDate").alias("LastPurchase"),
                 F.countDistinct("InvoiceNo").alias("Frequency"),
                 F.sum("TotalPrice").alias("Spend")))


def values_of_totals(totals: DataFrame) -> DataFrame:
    """Per customer: Recency (days from the last purchase date to the anchor),
    Frequency, Monetary (exact spend) and LastPurchaseDate.  The anchor is the
    latest purchase date of all customers plus one day, taken before customers
    with no spend are dropped."""
    anchor = totals.select(F.date_add(F.max(F.to_date("LastPurchase")), 1)).scalar()
    return (totals
            .filter((F.col("Spend") > 0) & F.col("CustomerID").isNotNull())
            .select(F.col("CustomerID").cast("bigint"),
                    F.datediff(anchor, F.to_date("LastPurchase")).cast("int").alias("Recency"),
                    F.col("Frequency").cast("bigint"),
                    F.col("Spend").cast("decimal(18,2)").alias("Monetary"),
                    F.to_date("LastPurchase").alias("LastPurchaseDate")))


def rfm_values(tx: DataFrame) -> DataFrame:
    """Recency, frequency and spend of each customer, from cleaned lines."""
    return values_of_totals(customer_totals(tx))


@dataclass
class MetricEdges:
    metric: str
    n: int
    edges: list
    distinct: bool


def _as_fraction(v) -> Fraction:
    if isinstance(v, Decimal):
        return Fraction(v)
    return Fraction(v)


def quintile_edges(values: DataFrame, metric: str, n: int | None = None,
                   rows_per_range: int = ROWS_PER_RANGE) -> tuple[MetricEdges, DataFrame]:
    """Exact linearly interpolated quantiles at 0, 0.2, ..., 1 of ``metric``.

    Returns the edges and the per-value table (``metric``, ``count``,
    ``before`` = customers with a strictly smaller value) they were read from.
    """
    vc = values.filter(F.col(metric).isNotNull()).groupBy(metric).agg(F.count(F.lit(1)).alias("count"))
    if n is None:
        n = values.filter(F.col(metric).isNotNull()).count()
    d = vc.count()
    vc = weight_before(vc, [metric], weight=F.col("count"), rows_per_range=rows_per_range, n_rows=d)
    if n == 0:
        return MetricEdges(metric, 0, [], False), vc
    positions = set()
    for q in QUANTILES:
        h = q * (n - 1)
        positions.add(math.floor(h))
        positions.add(math.ceil(h))
    cond = F.lit(False)
    for p in positions:
        cond = cond | ((F.col("before") <= p) & (F.col("before") + F.col("count") > p))
    hits = vc.filter(cond).select(metric, "before", "count").collect()
    value_at = {}
    for row in hits:
        for p in positions:
            if row["before"] <= p < row["before"] + row["count"]:
                value_at[p] = _as_fraction(row[metric])
    edges = []
    for q in QUANTILES:
        h = q * (n - 1)
        lo, hi = math.floor(h), math.ceil(h)
        edges.append(value_at[lo] + (h - lo) * (value_at[hi] - value_at[lo]))
    return MetricEdges(metric, n, edges, len(set(edges)) == len(edges)), vc


def _score_lookup(rfm: DataFrame, metric: str, reverse: bool, double_reversal: bool,
                  rows_per_range: int) -> tuple[DataFrame, str]:
    """(lookup frame, join key) giving ``score`` for ``metric``."""
    n = rfm.filter(F.col(metric).isNotNull()).count()
    info, vc = quintile_edges(rfm, metric, n, rows_per_range)
    if info.distinct:
        bucket = quintile_bucket(F.col("before") + 1, F.lit(n))
        score = (F.lit(6) - bucket) if reverse else bucket
        lookup = vc.select(metric, score.cast("int").alias("score"))
        return lookup, metric
    # Position path: order by value, then CustomerID.  With
    # double reversal Recency is ranked descending *and* its labels are reversed.
    key = F.col(metric).cast("decimal(38,2)")
    if reverse and double_reversal:
        key = -key
    keyed = (rfm.filter(F.col(metric).isNotNull())
             .select("CustomerID", key.alias("_key")))
    ranked = weight_before(keyed, ["_key", "CustomerID"], rows_per_range=rows_per_range, n_rows=n)
    bucket = quintile_bucket(F.col("before") + 1, F.lit(n))
    score = (F.lit(6) - bucket) if reverse else bucket
    return ranked.select("CustomerID", score.cast("int").alias("score")), "CustomerID"


def rfm_scores(rfm: DataFrame, double_reversal: bool = False,
               rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Add R_Score, F_Score, M_Score (1..5; most recent scores 5), the digit
    string RFM_Score and the sum RFM_Total.  ``rfm`` should be a stored table:
    it is scanned once per metric for counts and edges."""
    out = rfm
    for metric, name, reverse in [("Recency", "R_Score", True),
                                  ("Frequency", "F_Score", False),
                                  ("Monetary", "M_Score", False)]:
        lookup, key = _score_lookup(rfm, metric, reverse, double_reversal, rows_per_range)
        lookup = lookup.withColumnRenamed("score", name)
        out = out.join(lookup, on=key, how="left")
    cols = [c for c in rfm.columns]
    return out.select(
        *cols, "R_Score", "F_Score", "M_Score",
        F.concat(F.col("R_Score").cast("string"), F.col("F_Score").cast("string"),
                 F.col("M_Score").cast("string")).alias("RFM_Score"),
        (F.col("R_Score") + F.col("F_Score") + F.col("M_Score")).cast("int").alias("RFM_Total"))


def assign_segments(scores: DataFrame) -> DataFrame:
    """Add the rule-based Segment (one of twelve names) to scored customers."""
    return scores.withColumn(
        "Segment", segment_of(F.col("R_Score"), F.col("F_Score"), F.col("M_Score")))


def score_distribution(seg: DataFrame) -> DataFrame:
    """Customers per score 1..5 for each of R_Score, F_Score, M_Score (15 rows,
    zero-filled): the per-score counts are one aggregation, left-joined to the
    fixed 3 x 5 grid."""
    spark = seg.sparkSession
    long = seg.select(F.explode(F.array(
        *[F.struct(F.lit(m).alias("metric"), F.col(m).alias("score"))
          for m in ["R_Score", "F_Score", "M_Score"]])).alias("p")).select("p.*")
    counts = long.groupBy("metric", "score").agg(F.count(F.lit(1)).alias("Customer_Count"))
    grid = spark.createDataFrame(
        [(m, s) for m in ["R_Score", "F_Score", "M_Score"] for s in range(1, 6)],
        "metric string, score int")
    return (grid.join(F.broadcast(counts), ["metric", "score"], "left")
            .select("metric", "score",
                    F.coalesce("Customer_Count", F.lit(0)).cast("bigint").alias("Customer_Count")))
