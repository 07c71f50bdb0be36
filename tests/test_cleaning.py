"""Cleaning and RFM values on a small dirty input (rows made up for the test)."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.cleaning import clean_transactions, data_quality_summary
from ledgerlens.operators.history import lines_with_arrival
from ledgerlens.operators.reports import retention_cohorts, returning_vs_one_time
from ledgerlens.operators.rfm import rfm_values
from ledgerlens.schemas import INVOICE_LINES

# Invented invoice lines covering each cleaning rule.
ROWS = [
    ("1001", "A1", "MUG", 2, "12/1/2010 8:26", "2.50", "1", "United Kingdom"),
    ("1001", "A1", "MUG", 2, "12/1/2010 8:26", "2.50", "1", "United Kingdom"),
    ("1001", "B2", "LAMP", 1, "12/1/2010 8:26", "10.00", "1", "United Kingdom"),
    ("1002", "A1", "MUG", 4, "12/2/2010 7:00", "2.50", "1", "United Kingdom"),
    ("1003", "a1", None, 3, "1/9/2011 10:00", "2.50", "1", "United Kingdom"),
    ("C1004", "B2", "LAMP", -1, "1/10/2011 9:00", "10.00", "2", "France"),
    ("1005", "B2", "LAMP", 5, "12/15/2010 12:00", "10.00", "2", "France"),
    ("1006", "A1", "MUG", 1, "1/20/2011 9:00", "2.50", None, "United Kingdom"),
    ("1007", "A1", "MUG", 0, "1/4/2011 9:00", "2.50", "3", "Germany"),
    ("1008", "C3", "CAFÉ SET, BLUE", 1, "1/5/2011 15:30", "0.00", "3", "Germany"),
    ("1009", "C3", "CAFÉ SET, BLUE", 2, "1/5/2011 15:45", "7.25", "3.0", "Germany"),
    ("1010", "D4", "PAD", 1, "2011-01-11 11:00:00", "0.001", "4", "Spain"),
]


@pytest.fixture(scope="module")
def raw(spark):
    df = spark.createDataFrame([r + (None,) for r in ROWS],
                               "InvoiceNo string, StockCode string, Description string, Quantity int, "
                               "InvoiceDate string, UnitPrice string, CustomerID string, Country string, "
                               "loaded_at timestamp_ntz")
    return df.withColumn("UnitPrice", F.col("UnitPrice").cast("decimal(18,4)")).select(*INVOICE_LINES.fieldNames())


def test_clean_counts_and_idempotence(raw):
    tx = clean_transactions(raw)
    assert tx.count() == 7
    again = clean_transactions(tx.withColumn("loaded_at", F.lit(None).cast("timestamp_ntz")))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, tx.collect()))


@pytest.mark.parametrize("clean", [clean_transactions, lines_with_arrival])
def test_no_repeats_are_looked_for_before_equal_lines_are_together(raw, clean, capsys):
    clean(raw).explain()
    plan = capsys.readouterr().out
    assert "Aggregate" in plan.split("Exchange")[0] and "Aggregate" not in plan.split("Exchange", 1)[1]


def test_rfm_values(raw):
    rows = {r["CustomerID"]: r for r in rfm_values(clean_transactions(raw)).collect()}
    assert set(rows) == {1, 2, 3}
    assert (rows[1]["Recency"], rows[1]["Frequency"], rows[1]["Monetary"]) == (3, 3, Decimal("32.50"))
    assert (rows[2]["Recency"], rows[2]["Frequency"], rows[2]["Monetary"]) == (28, 1, Decimal("50.00"))
    assert (rows[3]["Recency"], rows[3]["Frequency"], rows[3]["Monetary"]) == (7, 1, Decimal("14.50"))


def test_cohorts_and_returning(raw):
    tx = clean_transactions(raw)
    got = sorted(tuple(r) for r in retention_cohorts(tx).collect())
    assert got == [("2010-12-01", "2010-12-01", 2), ("2010-12-01", "2011-01-01", 1), ("2011-01-01", "2011-01-01", 2)]
    shares = {r["Customer_Type"]: (r["Customer_Count"], float(r["Percentage"])) for r in returning_vs_one_time(tx).collect()}
    assert shares == {"One-Time": (3, 75.0), "Returning": (1, 25.0)}


def test_quality_summary(raw):
    row = data_quality_summary(raw, clean_transactions(raw)).first()
    assert (row["raw_rows"], row["clean_rows"], row["removed_rows"]) == (12, 7, 5)
    assert row["null_CustomerID"] == 1 and row["null_Description"] == 1


def test_bad_date_fails(spark, raw):
    bad = raw.limit(1).withColumn("InvoiceDate", F.lit("31.12.2010"))
    with pytest.raises(Exception):
        clean_transactions(bad).collect()
