"""Report jobs: each takes a session and a folder of tables and returns the
report as a DataFrame.  Line reports run over cleaned lines; customer
reports over the stored customer and segment tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import cleaning, dashboard, marts, reports, rfm, stats
from ledgerlens.plans import stages


def clean_invoice_lines_report(spark: SparkSession, data_dir: str, destination: str | None = None) -> DataFrame:
    """Replaces the cleaned_transactions table and the data quality summary of the destination, if one is given."""
    if destination:
        stages.published(data_quality_summary(spark, data_dir), destination, "data_quality_summary")
    return stages.published(stages.stored_cleaned_lines(spark, data_dir), destination, "cleaned_transactions")


def data_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.data_quality_summary(stages.raw_lines(spark, data_dir),
                                         stages.cleaned_lines(spark, data_dir))


def compute_rfm_values(spark: SparkSession, data_dir: str, destination: str | None = None) -> DataFrame:
    """Replaces the rfm_values table of the destination, if one is given."""
    return stages.published(stages.customers(spark, data_dir), destination, "rfm_values")


def score_rfm(spark: SparkSession, data_dir: str, destination: str | None = None) -> DataFrame:
    """Replaces the rfm_scores table of the destination, if one is given."""
    return stages.published(stages.scored_customers(spark, data_dir), destination, "rfm_scores")


def score_rfm_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    return stages.scored_customers(spark, data_dir, double_reversal=True)


def assign_segments(spark: SparkSession, data_dir: str, destination: str | None = None) -> DataFrame:
    """Replaces the customer_segments table of the destination, if one is given."""
    return stages.published(stages.segments(spark, data_dir), destination, "customer_segments")


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.customer_summary(stages.customers(spark, data_dir))


def revenue_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.revenue_by_country(stages.cleaned_lines(spark, data_dir))


def monthly_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_revenue_trend(stages.cleaned_lines(spark, data_dir))


def top_customers_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_customers_by_revenue(stages.cleaned_lines(spark, data_dir))


def best_selling_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.best_selling_products(stages.cleaned_lines(spark, data_dir))


def segment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.segment_distribution(stages.segments(spark, data_dir))


def segment_rfm_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.segment_rfm_averages(stages.segments(spark, data_dir))


def segment_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.segment_revenue_share(stages.segments(spark, data_dir))


def daily_order_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_order_volume(stages.cleaned_lines(spark, data_dir))


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.retention_cohorts(stages.cleaned_lines(spark, data_dir))


def revenue_by_day_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.revenue_by_day_of_week(stages.cleaned_lines(spark, data_dir))


def returning_vs_one_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.returning_vs_one_time(stages.cleaned_lines(spark, data_dir))


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.score_distribution(stages.segments(spark, data_dir))


def sample_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.sample_transactions(stages.stored_cleaned_lines(spark, data_dir))


def customer_segment_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.customer_segment_map(stages.segments(spark, data_dir))


def monthly_revenue_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.monthly_revenue_mart(stages.cleaned_lines(spark, data_dir))


def country_revenue_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.country_revenue_mart(stages.cleaned_lines(spark, data_dir))


def segment_summary_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.segment_summary_mart(stages.segments(spark, data_dir))


def daily_revenue_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.daily_revenue_mart(stages.cleaned_lines(spark, data_dir))


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.dashboard_kpis(stages.segments(spark, data_dir))


def avg_monetary_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.avg_monetary_by_segment(stages.segments(spark, data_dir))


def segment_options(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.segment_options(stages.segments(spark, data_dir))


def search_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.search_customers(stages.segments(spark, data_dir))


def bi_measures_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.bi_measures(stages.segments(spark, data_dir), by=("Segment",))


def transactions_with_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.transactions_with_segments(stages.stored_cleaned_lines(spark, data_dir),
                                                stages.segments(spark, data_dir))


def weekly_customer_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.revenue_trend(stages.cleaned_lines(spark, data_dir), grain="week",
                                   by=("CustomerID",))


def top_products_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.top_products_by_segment(
        dashboard.transactions_with_segments(stages.stored_cleaned_lines(spark, data_dir),
                                             stages.segments(spark, data_dir)))


def top_export_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.top_export_countries(stages.cleaned_lines(spark, data_dir))


def rfm_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.rfm_histograms(stages.customers(spark, data_dir))


def rfm_density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.rfm_density_curves(stages.customers(spark, data_dir))


def segment_proportions(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.segment_proportions(stages.segments(spark, data_dir))


def rfm_scatter_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.rfm_scatter_points(stages.segments(spark, data_dir))


def monetary_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.monetary_box_stats(stages.segments(spark, data_dir))


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.revenue_concentration(stages.customers(spark, data_dir))


def rfm_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.correlation_matrix(stages.segments(spark, data_dir))


def top_customers_by_monetary(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.top_customers_by_monetary(stages.segments(spark, data_dir))


def weekday_revenue_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.weekday_revenue_filled(stages.cleaned_lines(spark, data_dir))


def approx_rfm_quintile_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    from ledgerlens.operators.approx import approx_quintile_edges
    return approx_quintile_edges(stages.customers(spark, data_dir))


def approx_monthly_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    from ledgerlens.operators.approx import approx_monthly_active
    return approx_monthly_active(stages.cleaned_lines(spark, data_dir))
