"""Loading jobs: landed-file ingestion, the reporting database tables, the
BI export bundle and the chart tables.

Jobs that write take their destination folders (or a JDBC URL) as
arguments; the ``*_report`` helpers used by the query registry write into a
fresh folder under the shared checkpoint folder and return what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerlens.operators import marts, rfm, stats
from ledgerlens.operators.cleaning import clean_transactions
from ledgerlens.operators.reports import monthly_revenue_trend
from ledgerlens.plans import stages
from ledgerlens.session import materialize, new_work_path
from ledgerlens.sources import landing as landing_src
from ledgerlens.sources import warehouse
from ledgerlens.sources.tables import replace_table


# ---- landed files -------------------------------------------------------

def ingest_landing_files(spark: SparkSession, data_dir: str, destination: str | None = None) -> DataFrame:
    """Add the landed files that the destination (by default a new folder) does
    not hold yet to its raw lines and its quarantine; returns all raw lines."""
    return landing_src.ingest(stages.landing_files(spark, data_dir), destination or new_work_path(spark, "landing"))


def landing_file_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    records = landing_src.parsed_records(stages.landing_files(spark, data_dir))
    return landing_src.quarantine(records)


def clean_csv_folder(spark: SparkSession, folder: str, destination: str | None = None) -> DataFrame:
    """From a folder of raw CSV files to cleaned lines.

    Replaces these tables of the destination (by default a new folder):
    cleaned_transactions; rejected_lines, with file, line number, reason and text
    of each line that cannot be used; and csv_cleaning_report, with the lines read,
    rejected, removed by the cleaning rules and kept.
    """
    destination = destination or new_work_path(spark, "csv-lines")
    checked = landing_src.csv_records(landing_src.read_csv_folder(spark, folder))
    records = materialize(checked.withColumn("reason", landing_src.line_fault(checked)), "csv-records")
    replace_table(records.where("reason is not null").select("file_name", "line_no", "reason", "raw_line"),
                  destination, "rejected_lines")
    cleaned = replace_table(clean_transactions(landing_src.typed_lines(records.where("reason is null"))),
                            destination, "cleaned_transactions")
    read = records.agg(F.count("*").alias("lines_read"), F.count("reason").alias("lines_rejected"))
    report = read.crossJoin(cleaned.agg(F.count("*").alias("lines_kept")))  # one row each
    replace_table(report.select("lines_read", "lines_rejected", F.expr("lines_read - lines_rejected - lines_kept").alias(
        "lines_removed"), "lines_kept"), destination, "csv_cleaning_report")
    return cleaned


# ---- reporting database -------------------------------------------------

def load_transactions_table(spark: SparkSession, data_dir: str, database: str = "retail",
                            location: str | None = None, mode: str = "overwrite") -> DataFrame:
    """Write cleaned lines into the database's transactions table and return it."""
    location = location or new_work_path(spark, "warehouse")
    return warehouse.load_transactions(stages.stored_cleaned_lines(spark, data_dir), database,
                                       location, mode=mode)


def dedupe_loaded_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.dedupe_db_transactions(stages.db_transactions(spark, data_dir))


def database_table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.db_table_row_counts(stages.db_transactions(spark, data_dir))


def rfm_values_from_database(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.rfm_values(stages.db_transactions(spark, data_dir))


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each table a load run writes (one count per stored stage)."""
    parts = [("transactions", stages.stored_cleaned_lines(spark, data_dir)),
             ("rfm_values", stages.customers(spark, data_dir)),
             ("rfm_scores", stages.scored_customers(spark, data_dir)),
             ("customer_segments", stages.segments(spark, data_dir))]
    out = None
    for name, df in parts:
        one = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        out = one if out is None else out.unionByName(one)
    return out


def write_segments_to_database(spark: SparkSession, data_dir: str, url: str | None = None,
                               table: str = "customer_segments") -> DataFrame:
    """Replace the segments table in a JDBC database and read it back.  The
    default URL is an in-memory embedded Derby database private to this
    process."""
    url = url or "jdbc:derby:memory:ledgerlens;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"} if url.startswith("jdbc:derby:") else {}
    return warehouse.write_segments_to_database(stages.segments(spark, data_dir), url, table, props)


# ---- bundles --------------------------------------------------------------

def export_tables(tx: DataFrame, seg: DataFrame) -> dict[str, DataFrame]:
    """The seven BI export tables, named in lower case."""
    return {
        "transactions": marts.sample_transactions(tx),
        "rfm_scores": seg,
        "customer_segments": marts.customer_segment_map(seg),
        "monthly_revenue": marts.monthly_revenue_mart(tx),
        "country_revenue": marts.country_revenue_mart(tx),
        "segment_summary": marts.segment_summary_mart(seg),
        "daily_revenue": marts.daily_revenue_mart(tx),
    }


def export_bundle(spark: SparkSession, data_dir: str, export_dir: str | None = None) -> DataFrame:
    """Write the non-empty BI tables as CSV with headers into their own folder
    (never over stage outputs) and return (table_name, rows)."""
    export_dir = export_dir or new_work_path(spark, "bi_export")
    tables = export_tables(stages.stored_cleaned_lines(spark, data_dir), stages.segments(spark, data_dir))
    return warehouse.write_named_tables(tables, export_dir, fmt="csv")


def chart_tables(tx: DataFrame, rfm_values: DataFrame, seg: DataFrame) -> dict[str, DataFrame]:
    """The tables behind the ten exploratory charts."""
    from ledgerlens.operators.reports import segment_distribution
    return {
        "monthly_revenue": monthly_revenue_trend(tx),
        "top_export_countries": stats.top_export_countries(tx),
        "rfm_histograms": stats.rfm_histograms(rfm_values),
        "segment_proportions": stats.segment_proportions(seg),
        "segment_distribution": segment_distribution(seg),
        "rfm_scatter_points": stats.rfm_scatter_points(seg),
        "monetary_box_stats": stats.monetary_box_stats(seg),
        "rfm_correlation_matrix": stats.correlation_matrix(seg),
        "top_customers_by_monetary": stats.top_customers_by_monetary(seg),
        "weekday_revenue_filled": stats.weekday_revenue_filled(tx),
    }


def eda_chart_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each chart table (Parquet) and return (table_name, rows)."""
    out_dir = out_dir or new_work_path(spark, "charts")
    tables = chart_tables(stages.stored_cleaned_lines(spark, data_dir), stages.customers(spark, data_dir),
                          stages.segments(spark, data_dir))
    return warehouse.write_named_tables(tables, out_dir, fmt="parquet")
