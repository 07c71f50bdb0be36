"""Streams keep the tables of the batch jobs current, also after a restart and late lines."""

from datetime import datetime

from pyspark.sql import functions as F
from ledgerlens.operators.rfm import rfm_values
from ledgerlens.schemas import INVOICE_LINES
from ledgerlens.streaming import jobs


def raw_lines(spark, *lines):
    """Raw lines made up for the tests, from (invoice, date) pairs."""
    return spark.createDataFrame([(invoice, "84348M", None, 2, date, None, "17850.0", "Norway", datetime(2024, 3, 1))
                                  for invoice, date in lines], INVOICE_LINES).withColumn("UnitPrice", F.lit("1.5").cast("decimal(18,4)"))


def test_repeats_are_looked_for_in_stored_months(spark, tmp_path):
    cleaned = f"{tmp_path}/cleaned"
    january, february, undated = ("1", "1/5/2024 8:03"), ("2", "2/6/2024 9:00"), ("3", None)
    jobs.append_new_lines(raw_lines(spark, january, january, february, undated), cleaned, 0)
    again = raw_lines(spark, ("1", "2024-01-05 08:03:00"), ("4", "1/5/2024 8:03"), undated, ("C5", "no date"))
    jobs.append_new_lines(again, cleaned, 1)
    jobs.append_new_lines(again, cleaned, 1)  # replayed after a stop
    assert sorted(row.InvoiceNo for row in jobs.read_cleaned_table(spark, cleaned).collect()) == ["1", "2", "3", "4"]
    assert {path.name for path in (tmp_path / "cleaned" / "batch=1").glob("month=*")} == {"month=2024-01"}
