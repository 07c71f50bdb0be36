"""Cleaning of raw invoice lines into transactions.

The steps, in order: drop lines without a customer, drop cancellations
(invoice numbers starting with upper-case 'C'), drop non-positive quantities
and prices, parse types, de-duplicate, add the line total.  All filters are
simple predicates on raw columns, so Catalyst pushes them into the Parquet
scan; the only shuffle is the de-duplication, hashed on all eight columns
(a hot customer is spread by its other columns).  Repeats are few, so lines are
brought together before any are compared: looking for repeats in each input file
first would hold nearly all of its lines in memory for nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ledgerlens.functions import is_cancellation, line_total, parse_invoice_date
from ledgerlens.functions.parsing import require_customer_id
from ledgerlens.schemas import SOURCE_COLUMNS


def drop_missing_customer(df: DataFrame) -> DataFrame:
    """Keep lines with a customer number; other nulls stay."""
    return df.filter(F.col("CustomerID").isNotNull())


def drop_cancelled(df: DataFrame, prefix: str = "C") -> DataFrame:
    """Drop cancellations; a null invoice number or lower-case 'c' stays."""
    return df.filter(~is_cancellation(F.col("InvoiceNo"), prefix))


def drop_non_positive(df: DataFrame) -> DataFrame:
    """Keep Quantity > 0 and UnitPrice > 0 (null fails)."""
    return df.filter((F.col("Quantity") > 0) & (F.col("UnitPrice") > 0))


def normalize_types(df: DataFrame) -> DataFrame:
    """Parse InvoiceDate (either feed layout, failing on any other text) and
    CustomerID ('123' and '123.0' both give 123; other text fails too)."""
    out = df
    if dict(df.dtypes)["InvoiceDate"] == "string":
        out = out.withColumn("InvoiceDate", parse_invoice_date(F.col("InvoiceDate")))
    if dict(df.dtypes)["CustomerID"] == "string":
        out = out.withColumn("CustomerID", require_customer_id(F.col("CustomerID")))
    return out


def usable_lines(raw: DataFrame) -> DataFrame:
    """Raw lines that the cleaning rules keep, with parsed types; repeats are still there."""
    return (raw.transform(drop_missing_customer)
            .transform(drop_cancelled)
            .transform(drop_non_positive)
            .transform(normalize_types))


def equal_lines_together(df: DataFrame) -> DataFrame:
    """Deal lines out by their eight source columns.  A stream does that by itself."""
    return df if df.isStreaming else df.repartition(*SOURCE_COLUMNS)


def drop_duplicate_lines(df: DataFrame) -> DataFrame:
    """Exact de-duplication on the eight source columns (nulls equal)."""
    return df.select(*SOURCE_COLUMNS).transform(equal_lines_together).dropDuplicates(SOURCE_COLUMNS)


def with_total_price(df: DataFrame) -> DataFrame:
    """TotalPrice = Quantity x unrounded UnitPrice, rounded half up to cents."""
    return df.withColumn("TotalPrice", line_total(F.col("Quantity"), F.col("UnitPrice")))


def clean_transactions(raw: DataFrame) -> DataFrame:
    """Cleaned transactions from raw invoice lines; ``loaded_at`` is dropped.

    Idempotent: cleaning the output again returns the same rows.
    """
    cleaned = (raw.select(*SOURCE_COLUMNS)
               .transform(usable_lines)
               .transform(drop_duplicate_lines)
               .transform(with_total_price))
    return cleaned.select(*SOURCE_COLUMNS, "TotalPrice")


def data_quality_summary(raw: DataFrame, cleaned: DataFrame) -> DataFrame:
    """One row: raw rows, cleaned rows, removed rows and nulls per source column.

    Both counts are global aggregates (partial counts per task, one merge);
    the two one-row results are joined on nothing, a bounded 1 x 1 join.
    """
    raw_stats = raw.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in SOURCE_COLUMNS])
    clean_stats = cleaned.agg(F.count(F.lit(1)).alias("clean_rows"))
    joined = raw_stats.crossJoin(clean_stats)
    return joined.select(
        "raw_rows", "clean_rows",
        (F.col("raw_rows") - F.col("clean_rows")).alias("removed_rows"),
        *[F.col(f"null_{c}").cast("bigint").alias(f"null_{c}") for c in SOURCE_COLUMNS])
