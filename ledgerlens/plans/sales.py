"""Jobs on categories, returns, slicers, customer movement and spend forecasts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import cleaning, movement, sales
from ledgerlens.operators.ml import forecast, metrics
from ledgerlens.operators.rfm import assign_segments, rfm_scores, rfm_values
from ledgerlens.plans import reporting, stages
from ledgerlens.session import materialize, new_work_path
from ledgerlens.sources import landing
from ledgerlens.sources.invoice_lines import table_path
from ledgerlens.sources.tables import open_table, replace_table


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def category_sales_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.category_sales_by_month(stages.cleaned_lines(spark, data_dir),
                                         _table(spark, data_dir, "product_categories"))


def returns_by_category_and_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.returns_by_category_and_reason(
        stages.raw_lines(spark, data_dir), stages.cleaned_lines(spark, data_dir),
        _table(spark, data_dir, "product_categories"), _table(spark, data_dir, "return_notes"))


def sales_slicer_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.sales_slicer_cube(reporting.transactions_with_segments(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.products_bought_together(stages.stored_cleaned_lines(spark, data_dir))


def next_product_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """What to offer each customer next, by what others bought together."""
    tx = stages.stored_cleaned_lines(spark, data_dir)
    return sales.next_product_offers(tx, materialize(sales.products_bought_together(tx), "product-pairs"))


def customer_repeat_interval_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return movement.repeat_intervals(stages.stored_cleaned_lines(spark, data_dir), stages.segments(spark, data_dir))


def rfm_segment_migration(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Moves between the segments of ``days`` ago and today's."""
    tx = stages.stored_cleaned_lines(spark, data_dir)
    last = tx.agg(F.max(F.to_date("InvoiceDate")).alias("day"))
    before = tx.where(F.to_date("InvoiceDate") <= F.date_sub(last.scalar(), days))
    earlier = assign_segments(rfm_scores(materialize(rfm_values(before), "earlier-values")))
    return movement.segment_migration(earlier, stages.segments(spark, data_dir))


def next_quarter_spend_forecast(spark: SparkSession, data_dir: str, destination: str | None = None) -> DataFrame:
    """Replaces the spend_forecast table of the destination, if one is given, and
    beside it the accuracy of the same forecast made 90 days earlier."""
    tx = stages.stored_cleaned_lines(spark, data_dir)
    day = forecast.next_day(tx) or date.today()
    if destination:
        stages.published(metrics.regression_metrics(forecast.earlier_forecast(tx, day)), destination,
                         "spend_forecast_accuracy")
    found = forecast.forecast_spend(tx, day).select("CustomerID", "Recency", "Frequency", "Monetary", "Predicted_Spend")
    return stages.published(found, destination, "spend_forecast")


def check_stage_tables(spark: SparkSession, destination: str) -> DataFrame:
    """Rows and nulls per column of the stage tables, opened by name.

    A missing table or column, or one of another type, is an error.
    """
    out = None
    for name, schema in stages.STAGE_TABLES.items():
        table = open_table(spark, destination, name, schema)
        counts = table.agg(F.count("*").alias("row_count"), F.array(*[
            F.struct(F.lit(f.name).alias("column_name"), F.lit(at).alias("position"),
                     F.lit(f.dataType.simpleString()).alias("data_type"), F.count_if(F.col(f.name).isNull()).alias("null_count"))
            for at, f in enumerate(schema, 1)]).alias("columns"))
        rows = counts.select("row_count", F.inline("columns")).select(
            F.lit(name).alias("table_name"), "column_name", "position", "data_type", "row_count", "null_count")
        out = rows if out is None else out.union(rows)
    return out


def stage_table_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """The check over the stage tables of this session's run."""
    stages.segments(spark, data_dir)
    return check_stage_tables(spark, stages.stage_folder(spark, data_dir))


def segments_from_landed_files(spark: SparkSession, data_dir: str, destination: str | None = None) -> DataFrame:
    """From landed files to customer segments.

    Replaces the stage tables of the destination (by default a new folder in the
    shared one), with the lines and files that could not be read as landing_quarantine and
    the rows read, kept and removed as data_quality_summary.
    """
    destination = destination or new_work_path(spark, "landed-segments")
    records = materialize(landing.parsed_records(stages.landing_files(spark, data_dir)), "landing-records")
    replace_table(landing.quarantine(records), destination, "landing_quarantine")
    lines = landing.typed_lines(records)
    found = stages.store_segment_stages(lines, destination)
    cleaned = open_table(spark, destination, "cleaned_transactions")
    replace_table(cleaning.data_quality_summary(lines, cleaned), destination, "data_quality_summary")
    return found
