"""Structured Streaming jobs over landing invoice lines.

* :func:`start_incremental_clean` -- raw lines stream in (a folder that
  deliveries are dropped into); they are cleaned exactly like the batch job
  and compared with *every* line stored before, so a copy that lands weeks later
  still adds nothing.  The cleaned table itself is what the stream remembers: it is
  split by month of sale, and equal lines lie in the same month, so a delivery is
  compared with the months that it has lines of.  New distinct lines are added to
  the table exactly once, also when a micro-batch is repeated after a stop.
* :func:`start_summaries` -- reads the cleaned table as a stream and keeps the
  tables ``rfm_values``, ``daily_revenue`` and ``monthly_revenue`` current.  Lines
  are added to stored sums per order, so no earlier line is read again, however
  late a line lands, and only touched customers, days and months are rewritten.

Checkpoint folders are given by the caller and must be on shared storage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ledgerlens import schemas
from ledgerlens.functions.parsing import parse_invoice_date_or_null
from ledgerlens.operators.cleaning import equal_lines_together, usable_lines, with_total_price
from ledgerlens.operators.marts import daily_revenue_mart, monthly_revenue_mart
from ledgerlens.operators.rfm import customer_totals, values_of_totals
from ledgerlens.sources.tables import (add_part, merge_table, open_table, path_exists, remove_replaced_versions,
                                       replace_table, rewrite_buckets, stored_beside, table_exists)

# All tables that the summaries keep: stored sums and what is derived from them.
SUMMARY_TABLES = ("new_orders", "customer_orders", "customer_totals", "rfm_values", "monthly_orders", "monthly_revenue",
                  "daily_revenue")


def read_cleaned_table(spark: SparkSession, path: str) -> DataFrame:
    """The cleaned table written by the incremental cleaner."""
    return spark.read.schema(schemas.TRANSACTIONS).option("recursiveFileLookup", True).parquet(path)


def _start(writer: DataStreamWriter, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _month(time: Column) -> Column:
    return F.coalesce(F.date_format(time, "yyyy-MM"), F.lit("none"))


def _stored_in_months_of(raw: DataFrame, cleaned_path: str) -> DataFrame | None:
    """Stored lines of the months that raw lines are dated in; None before any are stored."""
    spark = raw.sparkSession
    if not path_exists(spark, f"{cleaned_path}/batch=*/month=*"):
        return None
    times = raw.select("InvoiceDate").distinct().hint("rebalance")  # so that each different text is parsed once
    months = times.select(_month(parse_invoice_date_or_null(F.col("InvoiceDate"))).alias("month")).distinct().collect()
    stored = spark.read.schema(T.StructType([*schemas.TRANSACTIONS, T.StructField("month", T.StringType())])).parquet(cleaned_path)
    return stored.where(F.col("month").isin([row.month for row in months]))


def append_new_lines(raw: DataFrame, cleaned_path: str, batch_id: int) -> None:
    """Clean one micro-batch and add the lines that the cleaned table does not hold yet."""
    part = f"batch={batch_id}"
    if path_exists(raw.sparkSession, f"{cleaned_path}/{part}"):
        return  # stored before a stop
    lines = usable_lines(raw).select(*schemas.SOURCE_COLUMNS, F.lit(False).alias("stored"))
    stored = _stored_in_months_of(raw, cleaned_path)
    if stored is not None:
        lines = lines.unionByName(stored.select(*schemas.SOURCE_COLUMNS, F.lit(True).alias("stored")))
    new = (equal_lines_together(lines).groupBy(*schemas.SOURCE_COLUMNS).agg(F.max("stored").alias("stored"))
           .where(~F.col("stored")).drop("stored"))
    add_part(with_total_price(new).withColumn("month", _month(F.col("InvoiceDate"))), cleaned_path, part, "month")


def start_incremental_clean(spark: SparkSession, source_dir: str, cleaned_path: str, checkpoint: str,
                            max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the cleaning stream from ``source_dir`` into ``cleaned_path``.  The
    cleaned table belongs to the checkpoint: a new checkpoint needs a new one."""
    reader = spark.readStream.schema(schemas.INVOICE_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _start(reader.parquet(source_dir).writeStream.foreachBatch(
        lambda batch, at: append_new_lines(batch, cleaned_path, at)), checkpoint, available_now)


def order_sums(lines: DataFrame) -> DataFrame:
    """Spend, units and latest time per customer, invoice and day, under the names that
    lines have, so that what sums up lines can sum these up as well."""
    return (lines.groupBy("CustomerID", "InvoiceNo", F.to_date("InvoiceDate").alias("day"))
            .agg(F.max("InvoiceDate").alias("InvoiceDate"), F.sum("Quantity").alias("Quantity"),
                 F.sum("TotalPrice").cast("decimal(38,2)").alias("TotalPrice")))


def _add_orders(sums: DataFrame, destination: str, name: str, key: str, batch_id: int) -> DataFrame:
    """Add the order sums of a micro-batch to the stored ones, which lie in buckets
    by ``key``; returns all stored sums of the keys in the batch.

    Sums remember the latest micro-batch in them, so one that is replayed after a
    stop is not added twice.
    """
    stored = stored_beside(sums, destination, name, [key])
    if stored is None or stored.where(F.col("batch") == batch_id).isEmpty():
        new = sums.withColumn("batch", F.lit(batch_id).cast("bigint"))
        both = new if stored is None else stored.unionByName(new)
        merged = (both.groupBy("CustomerID", "InvoiceNo", "day", "month")
                  .agg(F.max("InvoiceDate").alias("InvoiceDate"), F.sum("Quantity").alias("Quantity"),
                       F.sum("TotalPrice").cast("decimal(38,2)").alias("TotalPrice"), F.max("batch").alias("batch")))
        rewrite_buckets(merged, destination, name, [key])
        stored = stored_beside(sums, destination, name, [key])
    return _with_keys_of(stored, sums, key)


def _with_keys_of(table: DataFrame, sums: DataFrame, key: str) -> DataFrame:
    return table.join(sums.select(key).distinct(), key, "left_semi")


def _update_rfm_values(changed: DataFrame, destination: str) -> None:
    """Bring rfm_values up to date with the totals of changed customers.

    A new latest day changes the recency of everybody, so the table is then
    derived anew from the stored totals, one row for each customer.
    """
    spark = changed.sparkSession
    values = values_of_totals(merge_table(changed, destination, "customer_totals", ["CustomerID"]))
    anchor = F.max(F.date_add("LastPurchaseDate", F.col("Recency")))
    if (table_exists(spark, destination, "rfm_values")
            and open_table(spark, destination, "rfm_values").agg(anchor).first() == values.agg(anchor).first()):
        merge_table(_with_keys_of(values, changed, "CustomerID"), destination, "rfm_values", ["CustomerID"])
    else:
        replace_table(values, destination, "rfm_values")


def update_summaries(lines: DataFrame, destination: str, batch_id: int) -> None:
    """Add one micro-batch of cleaned lines to the tables of the destination.

    Its order sums are stored first: they are read many times, from as few files as they need.
    """
    sums = replace_table(order_sums(lines).withColumn("month", F.trunc("day", "month")), destination, "new_orders")
    if not sums.isEmpty():
        orders = _add_orders(sums, destination, "customer_orders", "CustomerID", batch_id)
        _update_rfm_values(customer_totals(orders), destination)
        orders = _add_orders(sums, destination, "monthly_orders", "month", batch_id)
        merge_table(monthly_revenue_mart(orders), destination, "monthly_revenue", ["Year", "Month"])
        merge_table(daily_revenue_mart(_with_keys_of(orders, sums, "day")), destination, "daily_revenue", ["Date"])
        for name in SUMMARY_TABLES:
            remove_replaced_versions(lines.sparkSession, destination, name)


def start_summaries(spark: SparkSession, cleaned_path: str, destination: str, checkpoint: str,
                    available_now: bool = True) -> StreamingQuery:
    """Keep the tables of the destination current as cleaned lines arrive.  The
    destination belongs to the checkpoint: a new checkpoint needs a new one."""
    lines = spark.readStream.schema(schemas.TRANSACTIONS).option("recursiveFileLookup", True).parquet(cleaned_path)
    return _start(lines.writeStream.foreachBatch(lambda batch, at: update_summaries(batch, destination, at)),
                  checkpoint, available_now)
