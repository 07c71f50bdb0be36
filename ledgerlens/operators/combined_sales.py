"""One sales history from several sources that may hold the same invoices."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import materialize

_DEC = "decimal(18,2)"


def tagged(sources: dict[str, DataFrame]) -> DataFrame:
    """The lines of all sources with their ``Source`` and its ``rank``, the first source being 0."""
    return reduce(DataFrame.unionByName, [
        lines.withColumn("Source", F.lit(name)).withColumn("rank", F.lit(rank))
        for rank, (name, lines) in enumerate(sources.items())])


def one_source_per_invoice(lines: DataFrame) -> DataFrame:
    """Each invoice whole from the first source that has it.  Lines without an
    invoice number cannot be compared and are all kept.

    The first source is kept as it is.  Lines of the others are compared with the
    invoices that several sources have; these are stored first, so that Spark knows
    their size and moves no lines where they are few.
    """
    shared = materialize(lines.where("InvoiceNo is not null").groupBy(F.col("InvoiceNo").alias("_invoice"))
                         .agg(F.min("rank").alias("_first"), F.max("rank").alias("_last")).where("_first < _last"),
                         "shared-invoices")
    had_before = (F.col("InvoiceNo") == F.col("_invoice")) & (F.col("rank") > F.col("_first"))
    later = lines.where("rank > 0").join(shared, had_before, "left_anti")
    return lines.where("rank = 0").unionByName(later).drop("rank")


def source_report(lines: DataFrame, history: DataFrame, names: list[str]) -> DataFrame:
    """Per source: lines and invoices taken from it, and its invoices that another source has too."""
    taken = history.groupBy("Source").agg(F.count("*").alias("Lines_Taken"), F.countDistinct("InvoiceNo").alias("Invoices_Taken"))
    shared = (lines.where("InvoiceNo is not null").groupBy("InvoiceNo").agg(F.collect_set("Source").alias("found_in"))
              .where("size(found_in) > 1").select(F.explode("found_in").alias("Source"))
              .groupBy("Source").agg(F.count("*").alias("Invoices_Shared")))
    every = lines.sparkSession.createDataFrame([(name,) for name in names], "Source string")
    return (every.join(taken, "Source", "left").join(shared, "Source", "left")
            .na.fill(0, ["Lines_Taken", "Invoices_Taken", "Invoices_Shared"]))


def spend_by_source(history: DataFrame, names: list[str]) -> DataFrame:
    """Each customer's spend from every source, 0 where there is none."""
    spend = lambda name: F.sum(F.when(F.col("Source") == name, F.col("TotalPrice")).otherwise(0))
    return history.groupBy("CustomerID").agg(*[spend(name).cast(_DEC).alias(f"{name}_Spend") for name in names])
