"""Approximate statistics for very large customer bases.

Both use sketches that merge across partitions, so memory per task and on
the driver is fixed however many customers or lines there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ledgerlens.schemas import RFM_METRICS

QUANTILES = [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]


def approx_quintile_edges(rfm: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quintile edges of Recency, Frequency and Monetary (as double) with a
    rank error of at most 1/accuracy of the customers (Greenwald-Khanna
    sketch); 0 and 1 are the exact minimum and maximum."""
    aggs = []
    for m in RFM_METRICS:
        x = F.col(m).cast("double")
        aggs += [F.percentile_approx(x, QUANTILES[1:-1], accuracy).alias(f"{m}_q"),
                 F.min(x).alias(f"{m}_min"), F.max(x).alias(f"{m}_max")]
    wide = rfm.agg(*aggs)
    rows = []
    for m in RFM_METRICS:
        rows.append(F.struct(F.lit(m).alias("metric"), F.lit(0.0).alias("q"), F.col(f"{m}_min").alias("value")))
        for i, q in enumerate(QUANTILES[1:-1]):
            rows.append(F.struct(F.lit(m).alias("metric"), F.lit(q).alias("q"),
                                 F.col(f"{m}_q")[i].alias("value")))
        rows.append(F.struct(F.lit(m).alias("metric"), F.lit(1.0).alias("q"), F.col(f"{m}_max").alias("value")))
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def approx_monthly_active(tx: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct customers and invoices per month, estimated with HyperLogLog++
    (relative standard deviation ``rsd``), capped at the month's line count."""
    return (tx.filter(F.col("InvoiceDate").isNotNull())
            .groupBy(F.date_format("InvoiceDate", "yyyy-MM").alias("Year_Month"))
            .agg(F.approx_count_distinct("CustomerID", rsd).alias("_c"),
                 F.approx_count_distinct("InvoiceNo", rsd).alias("_o"),
                 F.count(F.lit(1)).alias("_lines"))
            .select("Year_Month", F.least("_c", "_lines").cast("bigint").alias("customers"),
                    F.least("_o", "_lines").cast("bigint").alias("orders")))
