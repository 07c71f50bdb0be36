"""What reports said earlier: segments and monthly revenue as they stood at each month's end."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.cleaning import (drop_cancelled, drop_missing_customer, drop_non_positive,
                                           equal_lines_together, normalize_types, with_total_price)
from ledgerlens.operators.rfm import values_of_totals
from ledgerlens.schemas import SOURCE_COLUMNS

_DEC = "decimal(18,2)"


def _month(time: Column | str) -> Column:
    return F.trunc(F.to_date(time), "month")


# ---- revenue as reported ---------------------------------------------------

def lines_with_arrival(raw: DataFrame) -> DataFrame:
    """Cleaned lines, each with the time at which it first arrived (``Known_At``)."""
    usable = (raw.select(*SOURCE_COLUMNS, "loaded_at").transform(drop_missing_customer).transform(drop_cancelled)
              .transform(drop_non_positive).transform(normalize_types).transform(equal_lines_together))
    return (usable.groupBy(*SOURCE_COLUMNS).agg(F.min("loaded_at").alias("Known_At"))
            .transform(with_total_price))


def revenue_as_reported(lines: DataFrame) -> DataFrame:
    """Revenue and orders of each sales month, as known at the end of each month since.

    Lines are summed by sales month and month of arrival first; only those few
    sums are repeated for the later reports that they count in.
    """
    by_order = (lines.where("InvoiceDate is not null and Known_At is not null")
                .groupBy(_month("InvoiceDate").alias("sold"), "InvoiceNo", _month("Known_At").alias("known"))
                .agg(F.sum("TotalPrice").alias("revenue")))
    first_known = F.min("known").over(Window.partitionBy("sold", "InvoiceNo"))
    arrived = (by_order.withColumn("new", (F.col("InvoiceNo").isNotNull() & (F.col("known") == first_known)).cast("long"))
               .groupBy("sold", "known").agg(F.sum("revenue").alias("revenue"), F.sum("new").alias("orders")))
    last = arrived.agg(F.max("known").alias("last"))
    reports = (arrived.crossJoin(F.broadcast(last))  # one row
               .select("sold", "revenue", "orders", F.explode(F.expr("sequence(known, last, interval 1 month)")).alias("report"))
               .groupBy("sold", "report").agg(F.sum("revenue").cast(_DEC).alias("Revenue"), F.sum("orders").alias("OrderCount")))
    before = F.lag("Revenue").over(Window.partitionBy("sold").orderBy("report"))
    return reports.select(F.date_format("sold", "yyyy-MM").alias("Sales_Month"),
                          F.date_format("report", "yyyy-MM").alias("Report_Month"),
                          "Revenue", "OrderCount", (F.col("Revenue") - before).cast(_DEC).alias("Revenue_Change"))


# ---- segments over time ----------------------------------------------------

def monthly_customer_totals(tx: DataFrame) -> DataFrame:
    """What each month added to a customer's totals: last purchase, new invoices and spend."""
    by_order = (tx.where("InvoiceDate is not null")
                .groupBy("CustomerID", "InvoiceNo", _month("InvoiceDate").alias("month"))
                .agg(F.max("InvoiceDate").alias("last"), F.sum("TotalPrice").alias("spend")))
    first_month = F.min("month").over(Window.partitionBy("CustomerID", "InvoiceNo"))
    return (by_order.withColumn("new", (F.col("InvoiceNo").isNotNull() & (F.col("month") == first_month)).cast("long"))
            .groupBy("CustomerID", "month")
            .agg(F.max("last").alias("last"), F.sum("new").alias("invoices"), F.sum("spend").alias("spend")))


def values_at_month_end(monthly: DataFrame, month: date) -> DataFrame:
    """Recency, frequency and spend of each customer as of the end of ``month``."""
    return values_of_totals(monthly.where(F.col("month") <= F.lit(month)).groupBy("CustomerID").agg(
        F.max("last").alias("LastPurchase"), F.sum("invoices").alias("Frequency"), F.sum("spend").alias("Spend")))


def segment_stretches(runs: DataFrame) -> DataFrame:
    """Unbroken stretches of one segment per customer, from scoring runs (CustomerID, Segment, day).

    Other columns keep the value of the stretch's first run.
    """
    in_order = Window.partitionBy("CustomerID").orderBy("day")
    held = F.lag(F.struct("Segment")).over(in_order)
    starts = runs.withColumn("_held", held).where(F.col("_held").isNull() | ~F.col("_held.Segment").eqNullSafe(F.col("Segment")))
    return (starts.withColumn("Valid_To", F.date_sub(F.lead("day").over(in_order), 1))
            .withColumnRenamed("day", "Valid_From").drop("_held"))
