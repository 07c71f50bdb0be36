"""Rule-based labels as single CASE expressions (first match wins)."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# The twelve customer segments, in rule order.
SEGMENT_NAMES = [
    "Lost", "Can't Lose Them", "Champions", "Recent Customers", "Loyal Customers",
    "Promising", "Potential Loyalists", "Need Attention", "About to Sleep",
    "At Risk", "Hibernating", "Other",
]


def segment_of(r: Column, f: Column, m: Column) -> Column:
    """Segment of a customer from its R, F and M scores (1..5).

    Rules, first match wins:
      R=1, F=1, M=1            Lost
      R<=2, F>=4, M>=4         Can't Lose Them
      R>=4, F>=4, M>=4         Champions
      R>=4, F=1, M=1           Recent Customers
      R>=3, F>=3, M>=3         Loyal Customers
      R>=3, F<=2, M<=2         Promising
      R>=3                     Potential Loyalists
      R, F, M all in 2..3      Need Attention
      R in 2..3, F<=2, M<=2    About to Sleep
      R<=2, F>=3, M>=3         At Risk
      R<=2, F<=2, M<=2         Hibernating
      anything else            Other
    """
    def between(c: Column, lo: int, hi: int) -> Column:
        return (c >= lo) & (c <= hi)

    return (F.when((r == 1) & (f == 1) & (m == 1), "Lost")
            .when((r <= 2) & (f >= 4) & (m >= 4), "Can't Lose Them")
            .when((r >= 4) & (f >= 4) & (m >= 4), "Champions")
            .when((r >= 4) & (f == 1) & (m == 1), "Recent Customers")
            .when((r >= 3) & (f >= 3) & (m >= 3), "Loyal Customers")
            .when((r >= 3) & (f <= 2) & (m <= 2), "Promising")
            .when(r >= 3, "Potential Loyalists")
            .when(between(r, 2, 3) & between(f, 2, 3) & between(m, 2, 3), "Need Attention")
            .when(between(r, 2, 3) & (f <= 2) & (m <= 2), "About to Sleep")
            .when((r <= 2) & (f >= 3) & (m >= 3), "At Risk")
            .when((r <= 2) & (f <= 2) & (m <= 2), "Hibernating")
            .otherwise("Other"))


def cluster_label_of(r: Column, f: Column, m: Column,
                     mean_r: Column, mean_f: Column, mean_m: Column,
                     double_reversal: bool = False) -> Column:
    """Name a cluster from its mean recency, frequency and spend (r, f, m)
    against the overall means.  Comparisons are strict; first match wins.

    ``double_reversal`` reproduces the original tool's slip of comparing the
    cluster's frequency with the overall mean *recency* in the
    'Loyal/Big Spenders' rule.
    """
    loyal_f = mean_r if double_reversal else mean_f
    return (F.when((r < mean_r) & (f > mean_f) & (m > mean_m), "Best Customers")
            .when((r > mean_r) & (f < mean_f) & (m < mean_m), "Lost Customers")
            .when((r < mean_r) & (f < mean_f), "Recent/New Customers")
            .when((f > loyal_f) & (m > mean_m), "Loyal/Big Spenders")
            .otherwise("Average Customers"))
