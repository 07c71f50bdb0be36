"""Jobs that look back over several months or join several sources of sales."""

from __future__ import annotations

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import combined_sales, history
from ledgerlens.operators.cleaning import clean_transactions
from ledgerlens.operators.ml import activity
from ledgerlens.operators.rfm import assign_segments, rfm_scores, rfm_values
from ledgerlens.plans import loading, stages
from ledgerlens.session import materialize, new_work_path
from ledgerlens.sources import landing
from ledgerlens.sources.tables import merge_table, open_table, replace_table, table_exists


def monthly_revenue_as_reported(spark: SparkSession, data_dir: str, destination: str | None = None) -> DataFrame:
    """Adds the reports since the last run to the revenue_reports table of the
    destination (by default a new folder) and returns all.

    Earlier reports stay as they were stored; the latest one is replaced, as
    its month may have been running.
    """
    destination = destination or new_work_path(spark, "revenue-reports")
    reports = history.revenue_as_reported(history.lines_with_arrival(stages.raw_lines(spark, data_dir)))
    if not table_exists(spark, destination, "revenue_reports"):
        return replace_table(reports, destination, "revenue_reports")
    latest = open_table(spark, destination, "revenue_reports").agg(F.max("Report_Month")).first()[0]
    new = materialize(reports.where(F.col("Report_Month") >= (latest or "")), "new-reports")
    return merge_table(new, destination, "revenue_reports", ["Sales_Month", "Report_Month"])


def _months(first: date, last: date) -> list[date]:
    """First days of all months from ``first`` to ``last``."""
    return [date(at // 12, at % 12 + 1, 1) for at in range(first.year * 12 + first.month - 1, last.year * 12 + last.month)]


def _last_day(month: date) -> date:
    return (month + timedelta(days=31)).replace(day=1) - timedelta(days=1)


def customer_segment_history(spark: SparkSession, data_dir: str, destination: str | None = None) -> DataFrame:
    """Scores the customers at the end of every month that the table
    customer_segment_history of the destination (by default a new folder) lacks,
    and adds the result to it.

    Only rows of customers whose segment changed are closed.  A month counts as
    stored once a stretch starts in it, so run the job after a month has ended.
    """
    name, destination = "customer_segment_history", destination or new_work_path(spark, "segment-history")
    monthly = materialize(history.monthly_customer_totals(stages.stored_cleaned_lines(spark, data_dir)), "monthly-totals")
    first, last = monthly.agg(F.min("month"), F.max("month")).first()
    stored = open_table(spark, destination, name) if table_exists(spark, destination, name) else None
    done = stored.agg(F.max("Valid_From")).first()[0] if stored else None
    runs = [spark.createDataFrame([], "CustomerID bigint, Segment string, day date, stored boolean")]
    if stored:
        runs.append(stored.where("Valid_To is null").select("CustomerID", "Segment", F.col("Valid_From").alias("day"),
                                                            F.lit(True).alias("stored")))
    for month in _months(first, last) if first else []:
        if done is None or month > done:
            values = materialize(history.values_at_month_end(monthly, month), "month-end-values")
            scored = assign_segments(rfm_scores(values)).select("CustomerID", "Segment", F.lit(_last_day(month)).alias("day"),
                                                                F.lit(False).alias("stored"))
            runs.append(materialize(scored, "month-end-segments"))
    changes = (history.segment_stretches(reduce(DataFrame.unionByName, runs)).where("not stored or Valid_To is not null")
               .select("CustomerID", "Segment", "Valid_From", "Valid_To"))
    if stored is None:
        return replace_table(changes, destination, name)
    return merge_table(materialize(changes, "segment-changes"), destination, name, ["CustomerID", "Valid_From"])


def customer_activity_probability(spark: SparkSession, data_dir: str, destination: str | None = None) -> DataFrame:
    """Replaces the table customer_activity of the destination (by default a new
    folder), and beside it customer_activity_model with the fitted parameters."""
    destination = destination or new_work_path(spark, "activity")
    rhythm = materialize(activity.buying_rhythm(stages.stored_cleaned_lines(spark, data_dir)), "buying-rhythm")
    model = activity.fit_activity(rhythm)
    found = (model.r, model.c, model.a, model.b, model.mean_log_likelihood) if model else (None,) * 5
    replace_table(spark.createDataFrame([found], "r double, c double, a double, b double, Mean_Log_Likelihood double"),
                  destination, "customer_activity_model")
    return replace_table(activity.activity_probability(rhythm, model), destination, "customer_activity")


SOURCES = ["Feed", "Files", "Database"]


def segments_from_all_sources(spark: SparkSession, data_dir: str, destination: str | None = None) -> DataFrame:
    """Segments over the invoice feed, the landed files and the reporting database together.

    Replaces these tables of the destination (by default a new folder):
    sales_history, with the source of each line; sales_sources, with the lines and
    invoices taken from each source and the invoices it shares; customer_segments.
    """
    destination = destination or new_work_path(spark, "all-sales")
    database = (loading.dedupe_loaded_transactions(spark, data_dir).where("CustomerID is not null").drop("id")
                .withColumn("UnitPrice", F.col("UnitPrice").cast("decimal(18,4)"))
                .withColumn("TotalPrice", F.coalesce(F.col("TotalPrice").cast("decimal(18,2)"), F.lit(0).cast("decimal(18,2)"))))
    files = clean_transactions(landing.typed_lines(landing.parsed_records(stages.landing_files(spark, data_dir))))
    feed = stages.stored_cleaned_lines(spark, data_dir)
    lines = combined_sales.tagged(dict(zip(SOURCES, [feed, materialize(files, "lines-of-files"),
                                                     materialize(database, "lines-of-database")])))
    sales = replace_table(combined_sales.one_source_per_invoice(lines), destination, "sales_history")
    replace_table(combined_sales.source_report(lines, sales, SOURCES), destination, "sales_sources")
    values = materialize(rfm_values(sales).where("LastPurchaseDate is not null"), "all-sales-values")
    found = (assign_segments(rfm_scores(values))
             .join(combined_sales.spend_by_source(sales, SOURCES), "CustomerID"))
    return replace_table(found, destination, "customer_segments")
