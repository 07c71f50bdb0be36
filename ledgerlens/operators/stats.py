"""Exploratory statistics: the tables behind the EDA charts.

Quantiles are exact and linearly interpolated, read from running counts of
the different values.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window, functions as F

from ledgerlens.operators.ranking import ROWS_PER_RANGE, exact_quantiles, running_totals
from ledgerlens.schemas import RFM_METRICS
from ledgerlens.session import materialize

_DEC = "decimal(18,2)"
# Beyond this many bandwidths a Gaussian term is zero in double precision.
REACH = 39.0
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def top_export_countries(tx: DataFrame, home: str = "United Kingdom", n: int = 10) -> DataFrame:
    """Top ``n`` countries by revenue outside the home market (null Country
    left out)."""
    return (tx.filter(F.col("Country").isNotNull() & (F.col("Country") != home))
            .groupBy("Country").agg(F.sum("TotalPrice").cast(_DEC).alias("Revenue"))
            .orderBy(F.desc("Revenue"), F.asc("Country")).limit(n))


def weekday_revenue_filled(tx: DataFrame) -> DataFrame:
    """Revenue for all seven weekdays, Monday first, 0.00 for days without
    lines: one aggregation left-joined to the fixed seven-row calendar."""
    spark = tx.sparkSession
    per_day = (tx.filter(F.col("InvoiceDate").isNotNull())
               .groupBy(F.weekday("InvoiceDate").alias("_wd"))
               .agg(F.sum("TotalPrice").alias("_rev")))
    days = spark.createDataFrame([(i, name) for i, name in enumerate(WEEKDAYS)], "_wd int, Weekday string")
    return (days.join(F.broadcast(per_day), "_wd", "left")
            .select((F.col("_wd") + 1).cast("int").alias("day_order"), "Weekday",
                    F.coalesce(F.col("_rev"), F.lit(0)).cast(_DEC).alias("Revenue"))
            .orderBy("day_order"))


def _long_metrics(df: DataFrame, metrics=RFM_METRICS) -> DataFrame:
    """(metric, x) rows, x as double, one per customer and metric."""
    return df.select(F.explode(F.array(
        *[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("x")) for m in metrics]))
        .alias("p")).select("p.*")


def rfm_histograms(rfm: DataFrame) -> DataFrame:
    """Equal-width histograms of Recency, Frequency and Monetary.

    Width is the smaller of Sturges' and Freedman-Diaconis' widths (Sturges
    when the IQR is 0); bins run from the minimum to the maximum, closed on
    the left, the last also on the right.  Per-metric summary statistics are
    one three-row aggregate joined back; each value's bin is arithmetic on
    the row, then one count per (metric, bin), left-joined to the full bin
    list so empty bins appear.
    """
    long = _long_metrics(rfm).filter(F.col("x").isNotNull())
    stats = (long.groupBy("metric").agg(
        F.count(F.lit(1)).alias("n"), F.min("x").alias("a"), F.max("x").alias("b"))
        .join(F.broadcast(exact_quantiles(long, "x", {"q1": 0.25, "q3": 0.75}, by="metric")), "metric"))
    width = F.least(
        (F.col("b") - F.col("a")) / (F.log2("n") + F.lit(1.0)),
        F.when(F.col("q3") - F.col("q1") > 0,
               F.lit(2.0) * (F.col("q3") - F.col("q1")) * F.pow("n", F.lit(-1.0 / 3.0))))
    sturges = (F.col("b") - F.col("a")) / (F.log2("n") + F.lit(1.0))
    stats = stats.select(
        "metric", "n", "a", "b",
        F.when(F.col("q3") - F.col("q1") > 0, width).otherwise(sturges).alias("w"))
    stats = stats.select(
        "metric",
        F.when(F.col("a") == F.col("b"), F.lit(1))
        .otherwise(F.greatest(F.lit(1), F.ceil((F.col("b") - F.col("a")) / F.col("w")))).cast("int")
        .alias("k"),
        F.when(F.col("a") == F.col("b"), F.col("a") - 0.5).otherwise(F.col("a")).alias("lo"),
        F.when(F.col("a") == F.col("b"), F.col("a") + 0.5).otherwise(F.col("b")).alias("hi"))
    stats = stats.withColumn("step", (F.col("hi") - F.col("lo")) / F.col("k"))
    # Division can round a value on an edge into the wrong bin, so the edges decide.
    edge = lambda index: F.col("lo") + index * F.col("step")
    near = F.col("near")
    binned = (long.join(F.broadcast(stats), "metric")
              .withColumn("near", F.floor((F.col("x") - F.col("lo")) / F.col("step")).cast("int"))
              .withColumn("bin_index", F.least(F.col("k") - 1, F.greatest(F.lit(0), F.when(
                  F.col("x") < edge(near), near - 1).when(F.col("x") >= edge(near + 1), near + 1).otherwise(near))))
              .groupBy("metric", "bin_index").agg(F.count(F.lit(1)).alias("count")))
    bins = stats.select("metric", "lo", "step", "k",
                        F.explode(F.sequence(F.lit(0), F.col("k") - 1)).alias("bin_index"))
    return (bins.join(binned, ["metric", "bin_index"], "left")
            .select("metric", F.col("bin_index").cast("int"),
                    (F.col("lo") + F.col("bin_index") * F.col("step")).alias("bin_start"),
                    F.when(F.col("bin_index") == F.col("k") - 1, F.col("lo") + F.col("k") * F.col("step"))
                    .otherwise(F.col("lo") + (F.col("bin_index") + 1) * F.col("step")).alias("bin_end"),
                    F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))
            .orderBy("metric", "bin_index"))


def rfm_density_curves(rfm: DataFrame, points: int = 200) -> DataFrame:
    """Gaussian kernel density of each metric on ``points`` grid points from
    its minimum to its maximum, bandwidth h = sample sd x n^(-1/5).

    Equal values are counted first, and each different value only meets the grid
    points where its term is above zero in double precision.  A metric with h = 0
    has no rows.
    """
    counts = _long_metrics(rfm).where("x is not null").groupBy("metric", "x").agg(F.count("*").alias("copies"))
    counts = materialize(counts, "value-counts")
    mean = F.sum(F.col("x") * F.col("copies")) / F.sum("copies")
    spread = (counts.groupBy("metric").agg(F.sum("copies").alias("n"), F.min("x").alias("a"), F.max("x").alias("b"), mean.alias("mean")))
    squares = F.sum(F.col("copies") * F.pow(F.col("x") - F.col("mean"), F.lit(2)))
    stats = materialize(
        counts.join(F.broadcast(spread), "metric").groupBy("metric", "n", "a", "b").agg(squares.alias("squares"))
        .withColumn("h", F.sqrt(F.try_divide("squares", F.col("n") - 1)) * F.pow("n", F.lit(-0.2)))
        .where("h > 0").withColumn("step", (F.col("b") - F.col("a")) / (points - 1)), "density-scales")  # three rows
    reach = F.lit(REACH) * F.col("h")
    first = F.greatest(F.lit(0), F.ceil((F.col("x") - reach - F.col("a")) / F.col("step")).cast("int"))
    last = F.least(F.lit(points - 1), F.floor((F.col("x") + reach - F.col("a")) / F.col("step")).cast("int"))
    at = F.col("a") + (F.col("b") - F.col("a")) * F.col("point_index") / F.lit(points - 1)
    term = F.col("copies") * F.exp(-0.5 * F.pow((at - F.col("x")) / F.col("h"), F.lit(2)))
    sums = (counts.join(F.broadcast(stats), "metric").withColumn("point_index", F.explode(F.sequence(first, last)))
            .groupBy("metric", "point_index").agg(F.sum(term).alias("total")))
    grid = stats.withColumn("point_index", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
    return (grid.join(sums, ["metric", "point_index"], "left")
            .select("metric", "point_index", at.alias("x"),
                    (F.coalesce("total", F.lit(0.0)) / (F.col("n") * F.col("h") * math.sqrt(2 * math.pi))).alias("density"))
            .orderBy("metric", "point_index"))


def segment_proportions(seg: DataFrame) -> DataFrame:
    """Each segment's share of customers and its start on a stacked bar,
    largest first; the running sum runs over at most twelve rows."""
    counts = seg.groupBy("Segment").agg(F.count(F.lit(1)).alias("Customer_Count"))
    total = seg.agg(F.count(F.lit(1)).alias("_all"))
    order = Window.orderBy(F.desc("Customer_Count"), F.asc("Segment"))
    shares = (counts.crossJoin(F.broadcast(total))
              .withColumn("share", F.col("Customer_Count") / F.col("_all")))
    return shares.select(
        F.row_number().over(order).cast("int").alias("position"), "Segment", "Customer_Count", "share",
        F.coalesce(F.sum("share").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        .alias("start"),
        (F.col("share") > 0.05).alias("labelled"))


def rfm_scatter_points(seg: DataFrame) -> DataFrame:
    """Per-customer Recency, Frequency, Monetary and Segment."""
    return seg.select("CustomerID", "Recency", "Frequency", "Monetary", "Segment")


def monetary_box_stats(seg: DataFrame) -> DataFrame:
    """Box-plot statistics of spend per segment, ordered by median, with the
    overall 95th percentile as a cap."""
    x = F.col("Monetary").cast("double")
    spend = seg.select("Segment", x.alias("x"))
    quart = exact_quantiles(spend, "x", {"q1": 0.25, "median": 0.5, "q3": 0.75}, by="Segment")
    quart = quart.withColumn("iqr", F.col("q3") - F.col("q1"))
    cap = exact_quantiles(spend, "x", {"cap": 0.95})
    lo = F.col("q1") - 1.5 * F.col("iqr")
    hi = F.col("q3") + 1.5 * F.col("iqr")
    whiskers = (spend.join(F.broadcast(quart), "Segment")
                .groupBy("Segment")
                .agg(F.min(F.when(F.col("x") >= lo, F.col("x"))).alias("whisker_low"),
                     F.max(F.when(F.col("x") <= hi, F.col("x"))).alias("whisker_high"),
                     F.first("q1").alias("q1"), F.first("q3").alias("q3")))
    out_count = (spend.join(F.broadcast(whiskers), "Segment")
                 .groupBy("Segment")
                 .agg(F.count_if((F.col("x") < F.col("whisker_low")) | (F.col("x") > F.col("whisker_high")))
                      .alias("outliers")))
    order = Window.orderBy(F.asc("median"), F.asc("Segment"))
    return (quart.join(whiskers.select("Segment", "whisker_low", "whisker_high"), "Segment")
            .join(out_count, "Segment").crossJoin(F.broadcast(cap))
            .select("Segment", F.row_number().over(order).cast("int").alias("rank_by_median"),
                    "q1", "median", "q3", "iqr", "whisker_low", "whisker_high",
                    F.col("outliers").cast("bigint"), "cap"))


CORRELATION_COLUMNS = ["R_Score", "F_Score", "M_Score", "RFM_Total", "Recency", "Frequency", "Monetary"]


def correlation_matrix(seg: DataFrame, cols: list[str] = CORRELATION_COLUMNS) -> DataFrame:
    """Pearson correlation for every ordered pair of ``cols`` over rows where
    both are non-null; null for zero variance or fewer than two rows.  One
    aggregation computes all pairwise moments; the pairs are then unpivoted."""
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    aggs = []
    for i, (a, b) in enumerate(pairs):
        xa, xb = F.col(a).cast("double"), F.col(b).cast("double")
        both = xa.isNotNull() & xb.isNotNull()
        xa, xb = F.when(both, xa), F.when(both, xb)
        cov = F.covar_samp(xa, xb)
        den = F.stddev_samp(xa) * F.stddev_samp(xb)
        aggs.append(F.when(den > 0, cov / den).alias(f"c{i}"))
    wide = seg.agg(*aggs)
    stacked = F.explode(F.array(*[F.struct(F.lit(a).alias("row_col"), F.lit(b).alias("col_col"),
                                           F.least(F.greatest(F.col(f"c{i}"), F.lit(-1.0)), F.lit(1.0))
                                           .alias("corr"))
                                  for i, pair in enumerate(pairs) for a, b in sorted({pair, pair[::-1]})]))
    return wide.select(stacked.alias("p")).select("p.*")


def top_customers_by_monetary(seg: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` customers with the highest spend, ties by CustomerID."""
    return (seg.select("CustomerID", "Monetary", "Segment")
            .orderBy(F.desc("Monetary"), F.asc("CustomerID")).limit(n))


def revenue_concentration(customers: DataFrame, rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Customers, revenue, its share and the lowest spend among the top 1% to 100%
    of customers by spend; no rows without customers.

    Customers with equal spend are counted first.  From the customers and cents
    ahead of each value follows which percentages end within it.
    """
    values = materialize(customers.groupBy("Monetary").agg(F.count("*").alias("_n"))
                         .withColumn("_key", -F.col("Monetary"))
                         .withColumn("_cents", (F.col("Monetary") * 100).cast("bigint")), "spend-counts")
    placed = running_totals(values, ["_key"], {"_before": F.col("_n"), "_spent": F.col("_n") * F.col("_cents")},
                            rows_per_range)
    totals = values.agg(F.sum("_n").alias("_all"), F.sum(F.col("_n") * F.col("_cents")).alias("_total"))
    ends = (placed.crossJoin(F.broadcast(totals))  # one row
            .withColumn("_first", F.expr("100 * _before div _all + 1"))
            .withColumn("_last", F.expr("100 * (_before + _n) div _all"))
            .where("_first <= _last")
            .withColumn("Top_Percent", F.explode(F.sequence("_first", "_last")))
            .withColumn("Customer_Count", F.expr("(_all * Top_Percent + 99) div 100"))
            .withColumn("_cents", F.expr("_spent + (Customer_Count - _before) * _cents")))
    return ends.select(F.col("Top_Percent").cast("int"), "Customer_Count",
                       F.expr("cast(cast(_cents as decimal(20,0)) * 0.01 as decimal(18,2))").alias("Revenue"),
                       (F.col("_cents") / F.col("_total")).alias("Revenue_Share"),
                       F.col("Monetary").alias("Lowest_Spend")).orderBy("Top_Percent")
