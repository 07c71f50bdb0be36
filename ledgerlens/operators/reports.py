"""The analysis reports over cleaned lines and customer tables.

Every report is one or two aggregations; percentages and averages are
rounded half up exactly (see :func:`exact_ratio_half_up`).  Totals needed for
shares come from a one-row aggregate joined back (a broadcast of one row),
never from an unpartitioned window over the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ledgerlens.functions.money import exact_ratio_half_up

_DEC = "decimal(18,2)"


def customer_summary(rfm: DataFrame) -> DataFrame:
    """One row: Total_Customers and exact means of Recency, Frequency and
    Monetary rounded half up to 2 places."""
    return rfm.agg(
        F.count(F.lit(1)).alias("Total_Customers"),
        exact_ratio_half_up("sum(Recency)", "count(Recency)").alias("Avg_Recency"),
        exact_ratio_half_up("sum(Frequency)", "count(Frequency)").alias("Avg_Frequency"),
        exact_ratio_half_up("sum(Monetary)", "count(Monetary)").alias("Avg_Monetary"))


def revenue_by_country(tx: DataFrame, n: int = 15) -> DataFrame:
    """Top ``n`` countries by revenue (a null Country is its own group; ties
    by Country ascending, null last)."""
    return (tx.groupBy("Country").agg(F.sum("TotalPrice").cast(_DEC).alias("Total_Revenue"))
            .orderBy(F.desc("Total_Revenue"), F.asc_nulls_last("Country")).limit(n))


def monthly_revenue_trend(tx: DataFrame) -> DataFrame:
    """Revenue per calendar month ('yyyy-MM'), ascending; empty months absent."""
    return (tx.filter(F.col("InvoiceDate").isNotNull())
            .groupBy(F.date_format("InvoiceDate", "yyyy-MM").alias("Year_Month"))
            .agg(F.sum("TotalPrice").cast(_DEC).alias("Monthly_Revenue"))
            .orderBy("Year_Month"))


def top_customers_by_revenue(tx: DataFrame, n: int = 20) -> DataFrame:
    """Customers with the highest spend, with distinct invoice counts."""
    return (tx.groupBy("CustomerID")
            .agg(F.sum("TotalPrice").cast(_DEC).alias("Total_Spend"),
                 F.countDistinct("InvoiceNo").alias("Order_Count"))
            .orderBy(F.desc("Total_Spend"), F.asc("CustomerID")).limit(n))


def best_selling_products(tx: DataFrame, n: int = 20) -> DataFrame:
    """Products (StockCode, case-sensitive) with the most units sold, with the
    greatest Description and revenue."""
    return (tx.groupBy("StockCode")
            .agg(F.max("Description").alias("Description"),
                 F.sum("Quantity").cast("bigint").alias("Total_Quantity_Sold"),
                 F.sum("TotalPrice").cast(_DEC).alias("Total_Revenue"))
            .orderBy(F.desc("Total_Quantity_Sold"), F.asc("StockCode")).limit(n))


def _with_total(grouped: DataFrame, total: DataFrame) -> DataFrame:
    return grouped.crossJoin(F.broadcast(total))


def segment_distribution(seg: DataFrame) -> DataFrame:
    """Customers and their share (percent, 2 places) per segment, largest first."""
    counts = seg.groupBy("Segment").agg(F.count(F.lit(1)).alias("Customer_Count"))
    total = seg.agg(F.count(F.lit(1)).alias("_all"))
    return (_with_total(counts, total)
            .select("Segment", "Customer_Count",
                    exact_ratio_half_up("Customer_Count", "_all", mult=100, precision=5)
                    .alias("Percentage"))
            .orderBy(F.desc("Customer_Count"), F.asc("Segment")))


def segment_rfm_averages(seg: DataFrame) -> DataFrame:
    """Per segment: customers and exact means of R, F, M rounded half up."""
    return (seg.groupBy("Segment")
            .agg(F.count(F.lit(1)).alias("Customer_Count"),
                 exact_ratio_half_up("sum(Recency)", "count(Recency)").alias("Avg_Recency"),
                 exact_ratio_half_up("sum(Frequency)", "count(Frequency)").alias("Avg_Frequency"),
                 exact_ratio_half_up("sum(Monetary)", "count(Monetary)").alias("Avg_Monetary"))
            .orderBy(F.desc("Customer_Count"), F.asc("Segment")))


def segment_revenue_share(seg: DataFrame) -> DataFrame:
    """Per segment: total spend and its share (percent) of all spend."""
    sums = seg.groupBy("Segment").agg(F.sum("Monetary").cast(_DEC).alias("Total_Revenue"))
    total = seg.agg(F.sum("Monetary").alias("_all"))
    return (_with_total(sums, total)
            .select("Segment", "Total_Revenue",
                    exact_ratio_half_up("Total_Revenue", "_all", mult=100, precision=5)
                    .alias("Revenue_Percentage"))
            .orderBy(F.desc("Total_Revenue"), F.asc("Segment")))


def daily_order_volume(tx: DataFrame) -> DataFrame:
    """Distinct invoices per calendar day; days without lines are absent."""
    return (tx.filter(F.col("InvoiceDate").isNotNull())
            .groupBy(F.to_date("InvoiceDate").alias("Transaction_Date"))
            .agg(F.countDistinct("InvoiceNo").alias("Total_Orders"))
            .orderBy("Transaction_Date"))


def retention_cohorts(tx: DataFrame) -> DataFrame:
    """Distinct customers per (first-purchase month, order month).

    Lines are first reduced to distinct (customer, month) pairs (partial
    aggregation, so a hot customer shrinks to at most twelve rows a year);
    the cohort month is then a per-customer minimum joined back on
    CustomerID, both sides already hash-partitioned by CustomerID.
    """
    months = (tx.filter(F.col("InvoiceDate").isNotNull())
              .select("CustomerID", F.trunc(F.to_date("InvoiceDate"), "month").alias("m"))
              .distinct())
    first = months.groupBy("CustomerID").agg(F.min("m").alias("c"))
    return (months.join(first, "CustomerID")
            .groupBy("c", "m").agg(F.count(F.lit(1)).alias("Customer_Count"))
            .select(F.date_format("c", "yyyy-MM-01").alias("Cohort_Month"),
                    F.date_format("m", "yyyy-MM-01").alias("Order_Month"),
                    "Customer_Count")
            .orderBy("Cohort_Month", "Order_Month"))


def revenue_by_day_of_week(tx: DataFrame) -> DataFrame:
    """Revenue per weekday that has lines (Sunday = 1 ... Saturday = 7)."""
    return (tx.filter(F.col("InvoiceDate").isNotNull())
            .groupBy(F.dayofweek("InvoiceDate").alias("Day_Index"))
            .agg(F.sum("TotalPrice").cast(_DEC).alias("Total_Revenue"))
            .select(F.element_at(F.array(*[F.lit(d) for d in
                    ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]]),
                    F.col("Day_Index")).alias("Day_Of_Week"),
                    F.col("Day_Index").cast("int"), "Total_Revenue")
            .orderBy("Day_Index"))


def returning_vs_one_time(tx: DataFrame) -> DataFrame:
    """Customers with exactly one distinct invoice ('One-Time') against all
    others ('Returning'), with their share in percent."""
    per_customer = tx.groupBy("CustomerID").agg(F.countDistinct("InvoiceNo").alias("n"))
    typed = per_customer.select(
        F.when(F.col("n") == 1, "One-Time").otherwise("Returning").alias("Customer_Type"))
    counts = typed.groupBy("Customer_Type").agg(F.count(F.lit(1)).alias("Customer_Count"))
    total = counts.agg(F.sum("Customer_Count").alias("_all"))
    return (_with_total(counts, total)
            .select("Customer_Type", "Customer_Count",
                    exact_ratio_half_up("Customer_Count", "_all", mult=100, precision=5)
                    .alias("Percentage"))
            .orderBy("Customer_Type"))
