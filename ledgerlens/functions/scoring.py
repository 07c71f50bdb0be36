"""The quintile score formula.

Given a customer's 1-based position r among n customers, its quintile is
``max(1, ceil(5 (r - 1) / (n - 1)))`` (1 when n = 1).  With r the rank
(1 + number of strictly smaller values) this is exactly binning by the five
right-closed intervals between linearly interpolated quantile edges; with r a
row number it is equal-frequency binning of positions.  Integer arithmetic
avoids any comparison against floating-point edges.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def quintile_bucket(position: Column, n: Column, bins: int = 5) -> Column:
    """Bucket 1..bins of 1-based ``position`` among ``n`` rows."""
    num = F.lit(bins) * (position.cast("bigint") - F.lit(1))
    den = n.cast("bigint") - F.lit(1)
    ceil_div = F.floor((num + den - F.lit(1)) / den).cast("int")
    return (F.when(n.cast("bigint") <= 1, F.lit(1))
            .otherwise(F.greatest(F.lit(1), ceil_div)))
