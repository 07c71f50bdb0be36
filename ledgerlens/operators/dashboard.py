"""Queries behind the customer dashboard and the BI measures."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

_DEC = "decimal(18,2)"

SEARCH_SORT_COLUMNS = ["CustomerID", "Segment", "R_Score", "F_Score", "M_Score",
                       "Recency", "Frequency", "Monetary"]


def dashboard_kpis(seg: DataFrame) -> DataFrame:
    """Customers, revenue, revenue per order (0 without orders) and mean
    recency rounded half up to whole days (nulls count as 0)."""
    agg = seg.agg(
        F.count(F.lit(1)).alias("customers"),
        F.coalesce(F.sum(F.coalesce("Monetary", F.lit(0))), F.lit(0)).cast(_DEC).alias("revenue"),
        F.coalesce(F.sum(F.coalesce("Frequency", F.lit(0))), F.lit(0)).alias("_orders"),
        F.sum(F.coalesce("Recency", F.lit(0))).alias("_recency"))
    return agg.select(
        "customers", "revenue",
        F.when(F.col("_orders") == 0, F.lit(0.0))
        .otherwise(F.col("revenue").cast("double") / F.col("_orders").cast("double"))
        .alias("avg_order_value"),
        F.when(F.col("customers") == 0, F.lit(0).cast("bigint"))
        .otherwise(F.expr("(2 * _recency + customers) div (2 * customers)"))
        .cast("bigint").alias("avg_recency_days"))


def avg_monetary_by_segment(seg: DataFrame) -> DataFrame:
    """Mean spend per segment (null segment counted as 'Other'), with its
    position by mean descending.  The window runs over at most twelve rows."""
    grouped = (seg.groupBy(F.coalesce("Segment", F.lit("Other")).alias("Segment"))
               .agg(F.avg("Monetary").cast("double").alias("avg_monetary")))
    w = Window.orderBy(F.desc("avg_monetary"), F.asc("Segment"))
    return grouped.select(F.row_number().over(w).cast("int").alias("position"),
                          "Segment", "avg_monetary")


def segment_options(seg: DataFrame) -> DataFrame:
    """Sorted distinct non-null segment names for the filter list."""
    names = seg.filter(F.col("Segment").isNotNull()).select("Segment").distinct()
    return names.select(F.row_number().over(Window.orderBy("Segment")).cast("int").alias("position"),
                        "Segment")


def search_customers(seg: DataFrame, text: str = "", segment: str = "All",
                     sort: str = "Monetary", ascending: bool = False, n: int = 100) -> DataFrame:
    """The dashboard's customer table: id text match (case ignored), optional
    segment filter, sort on one of eight columns (Segment in lower case),
    ties by CustomerID, first ``n`` rows.  Evaluated as a top-n, so no task
    ever sorts more than n rows per partition."""
    if sort not in SEARCH_SORT_COLUMNS:
        raise ValueError(f"sort must be one of {SEARCH_SORT_COLUMNS}")
    rows = seg
    if text:
        rows = rows.filter(F.lower(F.col("CustomerID").cast("string")).contains(text.lower()))
    if segment != "All":
        rows = rows.filter(F.col("Segment") == segment)
    key = F.lower("Segment") if sort == "Segment" else F.col(sort)
    key = key.asc_nulls_first() if ascending else key.desc_nulls_last()
    top = rows.orderBy(key, F.asc("CustomerID")).limit(n)
    w = Window.orderBy(key, F.asc("CustomerID"))
    return top.select(F.row_number().over(w).cast("int").alias("position"),
                      "CustomerID", "Segment", "R_Score", "F_Score", "M_Score",
                      "Recency", "Frequency", "Monetary")


def bi_measures(seg: DataFrame, by: tuple = (), segments: list | None = None) -> DataFrame:
    """BI measures, overall (``by=()``) or per ``by`` columns; ``segments``
    filters first.  Ratios are fractions and null on a zero divisor."""
    rows = seg if segments is None else seg.filter(F.col("Segment").isin(list(segments)))
    grouped = rows.groupBy(*by) if by else rows.groupBy()
    agg = grouped.agg(
        F.sum("Monetary").cast(_DEC).alias("Total_Revenue"),
        F.count(F.lit(1)).alias("Total_Customers"),
        F.sum("Frequency").alias("_freq"),
        F.avg(F.col("Recency").cast("double")).alias("Avg_Recency"),
        F.avg(F.col("Frequency").cast("double")).alias("Avg_Frequency"),
        F.count_if(F.col("Segment") == "Champions").alias("Champions_Count"),
        F.count_if(F.col("Segment") == "At Risk").alias("At_Risk_Count"))
    return agg.select(
        *by, "Total_Revenue", "Total_Customers",
        F.try_divide(F.col("Total_Revenue").cast("double"), F.col("_freq").cast("double"))
        .alias("Avg_Order_Value"),
        "Avg_Recency", "Avg_Frequency",
        F.col("Champions_Count").cast("bigint").alias("Champions_Count"),
        F.try_divide(F.col("Champions_Count").cast("double"), F.col("Total_Customers").cast("double"))
        .alias("Champions_Pct"),
        F.col("At_Risk_Count").cast("bigint").alias("At_Risk_Count"),
        F.try_divide(F.col("At_Risk_Count").cast("double"), F.col("Total_Customers").cast("double"))
        .alias("At_Risk_Pct"),
        F.try_divide(F.col("Total_Revenue").cast("double"), F.col("Total_Customers").cast("double"))
        .alias("Revenue_per_Customer"))


def transactions_with_segments(tx: DataFrame, seg: DataFrame, segments: list | None = None) -> DataFrame:
    """Each cleaned line with its customer's Segment (null when the customer
    has none).  A many-to-one left join on CustomerID; adaptive execution
    splits the wholesale account's partition of lines if it is skewed."""
    out = tx.join(seg.select("CustomerID", "Segment"), "CustomerID", "left")
    out = out.select(*tx.columns, "Segment")
    if segments is not None:
        out = out.filter(F.col("Segment").isin(list(segments)))
    return out


def revenue_trend(tx: DataFrame, grain: str = "month", by: tuple = ()) -> DataFrame:
    """Revenue and line count per period ('day', 'week' from Monday, 'month'),
    optionally per ``by`` columns (``by=('CustomerID',)`` gives purchase
    histories)."""
    units = {"day": "DD", "week": "WEEK", "month": "MM"}
    if grain not in units:
        raise ValueError("grain must be day, week or month")
    period = F.to_date(F.date_trunc(units[grain], F.col("InvoiceDate").cast("timestamp_ntz")))
    return (tx.filter(F.col("InvoiceDate").isNotNull())
            .groupBy(*by, period.alias("period_start"))
            .agg(F.sum("TotalPrice").cast(_DEC).alias("Revenue"),
                 F.count(F.lit(1)).alias("Lines")))


def top_products_by_segment(tx_seg: DataFrame, n: int = 10) -> DataFrame:
    """Per segment, the ``n`` products with the most units (ties by StockCode):
    aggregate per (Segment, StockCode) first, then rank the product rows
    within each of the twelve segments."""
    per_product = (tx_seg.filter(F.col("Segment").isNotNull())
                   .groupBy("Segment", "StockCode")
                   .agg(F.sum("Quantity").cast("bigint").alias("Total_Quantity"),
                        F.sum("TotalPrice").cast(_DEC).alias("Total_Revenue"),
                        F.countDistinct("CustomerID").alias("Customers")))
    w = Window.partitionBy("Segment").orderBy(F.desc("Total_Quantity"), F.asc("StockCode"))
    return (per_product.withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= n)
            .select("Segment", "rank", "StockCode", "Total_Quantity", "Total_Revenue", "Customers"))
