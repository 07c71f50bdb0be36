"""Segments over time, late lines, buying rhythms and joined sources.  All lines written here are made up."""

from datetime import date, datetime
from decimal import Decimal
from math import lgamma, log

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import combined_sales
from ledgerlens.operators.ml.activity import fit_activity
from ledgerlens.operators.rfm import assign_segments, rfm_scores, rfm_values
from ledgerlens.plans import history, stages
from ledgerlens.schemas import INVOICE_LINES
from ledgerlens.sources.tables import open_table


def folder_of(lines, path):
    lines.write.parquet(f"{path}/invoice_lines.parquet")
    return str(path)


def test_segment_history_grows_by_month_and_equals_single_runs(spark, data_root, tmp_path):
    tx = stages.stored_cleaned_lines(spark, f"{data_root}/sf0.001")
    day = F.to_date("InvoiceDate")
    ends = [date(2022, 12, 31), date(2023, 1, 31), date(2023, 2, 28), date(2023, 3, 31)]
    upto = lambda end: (tx.where(day <= end).withColumn("InvoiceDate", F.date_format("InvoiceDate", "yyyy-MM-dd HH:mm:ss"))
                        .withColumn("CustomerID", F.col("CustomerID").cast("string"))
                        .withColumn("loaded_at", F.lit(None).cast("timestamp_ntz")).select(INVOICE_LINES.fieldNames()))
    store = str(tmp_path / "out")
    history.customer_segment_history(spark, folder_of(upto(ends[1]), tmp_path / "early"), store)
    rows = history.customer_segment_history(spark, folder_of(upto(ends[3]), tmp_path / "all"), store).collect()
    for end in ends:
        expected = assign_segments(rfm_scores(rfm_values(tx.where(day <= end)))).select("CustomerID", "Segment").collect()
        then = [(r.CustomerID, r.Segment) for r in rows if r.Valid_From <= end and (r.Valid_To is None or r.Valid_To >= end)]
        assert sorted(then) == sorted(map(tuple, expected))
    by_customer = {}
    for r in sorted(rows, key=lambda r: (r.CustomerID, r.Valid_From)):
        by_customer.setdefault(r.CustomerID, []).append(r)
    for stretches in by_customer.values():
        assert [(b.Valid_From - a.Valid_To).days for a, b in zip(stretches, stretches[1:])] == [1] * (len(stretches) - 1)
        assert all(a.Segment != b.Segment for a, b in zip(stretches, stretches[1:]))


def invoice(number, sold, loaded, price):
    return (number, "10001", "MUG", 1, f"{sold} 10:00:00", Decimal(price), "7", "France", datetime.fromisoformat(loaded))


def test_late_lines_leave_stored_reports_unchanged(spark, tmp_path):
    table = lambda rows: spark.createDataFrame(rows, INVOICE_LINES)
    first = [invoice("1", "2023-01-05", "2023-01-06", 10), invoice("2", "2023-01-30", "2023-02-02", 5),
             invoice("1", "2023-01-05", "2023-03-01", 10)]
    late = [invoice("3", "2023-01-09", "2023-01-10", 100), invoice("4", "2023-01-09", "2023-03-10", 1)]
    store = str(tmp_path / "out")
    read = lambda df: {(r.Sales_Month, r.Report_Month): (float(r.Revenue), r.OrderCount) for r in df.collect()}
    reports = history.monthly_revenue_as_reported(spark, folder_of(table(first), tmp_path / "a"), store)
    assert read(reports) == {("2023-01", "2023-01"): (10, 1), ("2023-01", "2023-02"): (15, 2)}
    reports = history.monthly_revenue_as_reported(spark, folder_of(table(first + late), tmp_path / "b"), store)
    assert read(reports) == {("2023-01", "2023-01"): (10, 1), ("2023-01", "2023-02"): (115, 3), ("2023-01", "2023-03"): (116, 4)}


def log_likelihood(rows, r, c, a, b):
    beta = lambda p, q: lgamma(p) + lgamma(q) - lgamma(p + q)
    total = 0
    for x, t, end in rows:
        parts = [beta(a, b + x) - beta(a, b) - (r + x) * log(c + end)]
        if x:
            parts.append(beta(a + 1, b + x - 1) - beta(a, b) - (r + x) * log(c + t))
        total += lgamma(r + x) - lgamma(r) + r * log(c) + np.logaddexp.reduce(parts)
    return total


def test_activity_parameters_are_the_likeliest(spark, data_root, tmp_path):
    found = history.customer_activity_probability(spark, f"{data_root}/sf0.001", str(tmp_path)).toPandas()
    rows = list(found[["Repeat_Days", "Active_Span", "Observed_Span"]].itertuples(index=False, name=None))
    *best, mean = open_table(spark, str(tmp_path), "customer_activity_model").first()
    top = log_likelihood(rows, *best)
    assert top / len(rows) == pytest.approx(mean, abs=1e-9)
    for at in range(4):
        for factor in (0.5, 0.99, 1.01, 2):
            other = [value * (factor if i == at else 1) for i, value in enumerate(best)]
            assert log_likelihood(rows, *other) < top
    r, c, a, b = best
    x, t, end = (found[name] for name in ("Repeat_Days", "Active_Span", "Observed_Span"))
    with np.errstate(over="ignore", divide="ignore"):
        expected = np.where(x == 0, 1, 1 / (1 + a / (b + x - 1) * ((c + end) / (c + t)) ** (r + x)))
    assert np.allclose(found["Active_Probability"], expected)


def test_no_activity_model_without_repeat_purchases(spark):
    once = spark.createDataFrame([(1, 0, 0, 9)], "CustomerID bigint, Repeat_Days bigint, Active_Span int, Observed_Span int")
    assert fit_activity(once) is None
    assert fit_activity(once.limit(0)) is None


def test_each_invoice_comes_from_the_first_source_that_has_it(spark):
    lines = lambda *rows: spark.createDataFrame(rows, "InvoiceNo string, CustomerID bigint, TotalPrice decimal(18,2)").withColumn(
        "TotalPrice", F.lit(2).cast("decimal(18,2)"))
    sources = {"Feed": lines(("1", 1, None), (None, 1, None)), "Files": lines(("1", 1, None), ("1", 2, None), ("2", 2, None)),
               "Database": lines(("2", 2, None), ("3", 1, None), (None, 1, None))}
    every = combined_sales.tagged(sources)
    kept = combined_sales.one_source_per_invoice(every)
    assert sorted((r.InvoiceNo or "", r.Source) for r in kept.collect()) == [
        ("", "Database"), ("", "Feed"), ("1", "Feed"), ("2", "Files"), ("3", "Database")]
    names = list(sources)
    assert sorted(map(tuple, combined_sales.source_report(every, kept, names).collect())) == [
        ("Database", 2, 1, 1), ("Feed", 2, 1, 1), ("Files", 1, 1, 2)]
    assert sorted(map(tuple, combined_sales.spend_by_source(kept, names).collect())) == [(1, 4, 0, 4), (2, 0, 2, 0)]


def test_lines_of_the_first_source_are_not_moved(spark):
    lines = spark.range(20).select(F.col("id").cast("string").alias("InvoiceNo"), F.lit(1).alias("CustomerID"))
    kept = combined_sales.one_source_per_invoice(combined_sales.tagged({"Feed": lines, "Files": lines}))
    feed = kept.where("Source = 'Feed'")
    assert feed.count() == kept.count() == 20
    assert "Exchange" not in feed._jdf.queryExecution().executedPlan().toString()
