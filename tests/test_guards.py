"""Input that must stop a job or be read in full, never be lost silently."""

import io
import zipfile

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.cleaning import clean_transactions
from ledgerlens.sources.invoice_lines import read_invoice_lines
from ledgerlens.sources.workbooks import sheet_rows


def test_unparseable_customer_id_stops_the_cleaning(spark, data_root):
    raw = read_invoice_lines(spark, f"{data_root}/sf0.001/invoice_lines.parquet")
    bad = raw.withColumn("CustomerID", F.when(F.col("CustomerID").isNotNull(), "made-up id"))
    with pytest.raises(Exception, match="unparseable CustomerID"):
        clean_transactions(bad).collect()


def test_missing_column_is_an_error(spark, data_root, tmp_path):
    path = str(tmp_path / "lines")
    (spark.read.parquet(f"{data_root}/sf0.001/invoice_lines.parquet")
     .withColumnRenamed("CustomerID", "Customer").write.parquet(path))
    with pytest.raises(ValueError, match="CustomerID"):
        read_invoice_lines(spark, path)


def test_workbook_cells_without_references_keep_their_place():
    cells = lambda values: "".join(f"<c><v>{v}</v></c>" for v in values)
    sheet = ('<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
             f"<row>{cells([5, 6])}<c r=\"D1\"><v>7</v></c>{cells([44900])}</row></sheetData></worksheet>")
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as z:
        z.writestr("xl/worksheets/sheet1.xml", sheet)
    (row,) = sheet_rows(content.getvalue())
    assert [text for text, _ in row] == ["5", "6", None, "7", "44900"]
