"""Invoice lines from landed raw files: CSV exports and XLSX workbooks.

A landed file is a row with its name and bytes.  CSV files are split into lines
and fields by Spark SQL functions; each line is taken apart on its own, so a bad
one never costs another.  Only workbooks need a small parser in Python.  Both end
as text fields in the order of the invoice lines' columns, which the same
expressions then type.

What cannot be used goes to quarantine with its reason.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.parsing import parse_customer_id, parse_invoice_date_or_null
from ledgerlens.schemas import SOURCE_COLUMNS
from ledgerlens.session import materialize, ship_package
from ledgerlens.sources.tables import path_exists
from ledgerlens.sources.workbooks import serial_to_text, sheet_rows

N_FIELDS = len(SOURCE_COLUMNS)

# A quote is special only where it opens a field; inside, a doubled one stands
# for itself.  Without a closing quote, the field goes on to the end of the line.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+'
_FIELD = rf',({_QUOTED}(?:"[^,]*+|\z)|[^",][^,]*+|(?=,|\z))'
_QUOTED_PARTS = r'(?s)^"([^"]*+(?:""[^"]*+)*+)"?(.*)\z'

RECORDS = ("file_name string, line_no int, status string, field_count int, raw_line string, unclosed boolean, "
           "fields array<string>")


def _fields(line: Column) -> Column:
    """The fields of a CSV line as written, quotes included."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), F.lit(1))


def _value(field: Column) -> Column:
    """A field's value without its quotes; null when empty."""
    inside = F.replace(F.regexp_extract(field, _QUOTED_PARTS, 1), F.lit('""'), F.lit('"'))
    value = F.when(field.startswith('"'), F.concat(inside, F.regexp_extract(field, _QUOTED_PARTS, 2))).otherwise(field)
    return F.when(value != "", value)


def csv_records(files: DataFrame) -> DataFrame:
    """One record for each data line of the CSV files (file_name, content).

    Text is ISO-8859-1 and lines end at CRLF only; empty lines are skipped.  The
    header names the columns in any order; a file whose header lacks one stops
    the job, because none of its lines could be trusted.
    """
    lines = F.filter(F.split(F.decode("content", "ISO-8859-1"), "\r\n", -1), lambda line: line != "")
    header = F.transform(_fields(F.element_at("lines", 1)), _value)
    missing = F.array_except(F.array(*map(F.lit, SOURCE_COLUMNS)), "header")
    checked = F.when(F.size(missing) == 0, True).otherwise(
        F.raise_error(F.concat("file_name", F.lit(" has no column "), F.array_join(missing, ", "))).cast("boolean"))
    places = F.array(*[F.array_position("header", name).cast("int") for name in SOURCE_COLUMNS])
    rows = (files.select("file_name", lines.alias("lines")).where(F.size("lines") > 0)
            .select("file_name", "lines", header.alias("header")).where(checked)
            .select("file_name", places.alias("places"), F.posexplode("lines").alias("line_no", "raw_line"))
            .where("line_no > 0").withColumn("parts", _fields(F.col("raw_line"))))
    right = F.size("parts") == N_FIELDS
    ends_open = ~F.element_at("parts", -1).rlike(f'^(?:[^"]|{_QUOTED}"|\\z)')
    return rows.select(
        "file_name", "line_no", F.when(right, "ok").otherwise("wrong_field_count").alias("status"),
        F.size("parts").alias("field_count"), "raw_line", ends_open.alias("unclosed"),
        F.when(right, F.transform("places", lambda at: _value(F.get("parts", at - 1)))).alias("fields"))


class MissingColumn(ValueError):
    """A workbook lacks a column, so its rows cannot be read at all."""


def _workbook_records(name: str, content: bytes) -> Iterator[dict]:
    places: list[int] | None = None
    for line_no, cells in enumerate(sheet_rows(content)):
        if places is None:
            header = [text for text, _ in cells]
            if missing := [c for c in SOURCE_COLUMNS if c not in header]:
                raise MissingColumn(f"{name} has no column {', '.join(missing)}")
            places = [header.index(c) for c in SOURCE_COLUMNS]
            continue
        fields = []
        for column, at in zip(SOURCE_COLUMNS, places):
            text, number = cells[at] if at < len(cells) else (None, False)
            fields.append((serial_to_text(text) if number and column == "InvoiceDate" else text) or None)
        yield {"file_name": name, "line_no": line_no, "status": "ok", "field_count": N_FIELDS, "unclosed": False,
               "fields": fields}


def workbook_records(files: DataFrame) -> DataFrame:
    """One record for each data row of the workbooks' first sheets, and one for
    each workbook that cannot be opened.  A header without an expected column
    stops the job."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType
    ship_package(files.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(RECORDS))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("file_name"), batch.column("content")):
                try:
                    rows = list(_workbook_records(name.as_py(), content.as_py()))
                except MissingColumn:
                    raise
                except Exception:  # whatever is wrong inside, the file cannot be read
                    rows = None
                if rows is None:
                    rows = [{"file_name": name.as_py(), "status": "unreadable_file"}]
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return files.select("file_name", "content").mapInArrow(parse, RECORDS)


def parsed_records(landing: DataFrame) -> DataFrame:
    """Text records of every landed file, rejects included; the extension tells the format."""
    kind = F.lower(F.regexp_extract("file_name", r"\.([^.]*)$", 1))
    other = landing.where(F.coalesce(kind, F.lit("")).isin("csv", "xlsx") == F.lit(False)).select(
        "file_name", F.lit("unreadable_file").alias("status"))
    return (csv_records(landing.where(kind == "csv"))
            .unionByName(workbook_records(landing.where(kind == "xlsx")))
            .unionByName(other, allowMissingColumns=True))


def _typed(field: Column, name: str) -> Column:
    """A text field as the type of its column; null where it does not parse."""
    text = F.trim(field)
    if name == "Quantity":
        return F.when(text.rlike(r"^[+-]?\d+(\.0*)?$"), text.try_cast("decimal(38,6)").try_cast("int"))
    if name == "InvoiceDate":
        return parse_invoice_date_or_null(text)
    if name == "UnitPrice":
        return text.try_cast("decimal(38,10)").try_cast("decimal(18,4)")
    if name == "CustomerID":
        return parse_customer_id(field)
    return field


def typed_lines(records: DataFrame) -> DataFrame:
    """Well-formed records typed to the invoice-line schema (values are not
    cleaned: cancellations, negative quantities and zero prices stay)."""
    return records.where("status = 'ok'").select(
        "file_name", "line_no", *[_typed(F.get("fields", F.lit(at)), name).alias(name) for at, name in enumerate(SOURCE_COLUMNS)])


def quarantine(records: DataFrame) -> DataFrame:
    """Rejected files and lines with the reason."""
    return records.where("status <> 'ok'").select("file_name", "line_no", F.col("status").alias("reason"), "field_count", "raw_line")


def line_fault(records: DataFrame) -> Column:
    """Why a CSV line cannot be used, or null: a wrong number of fields, a quoted
    field without end, or a value that does not parse.

    Numbers must be written plainly: quantities whole, prices with up to four
    decimals, customer numbers whole or with '.0'.
    """
    at = {name: F.trim(F.get("fields", F.lit(place))) for place, name in enumerate(SOURCE_COLUMNS)}
    plain = {"Quantity": r"^[+-]?\d+$", "UnitPrice": r"^[+-]?(\d+(\.\d{0,4})?|\.\d{1,4})$", "CustomerID": r"^\d+(\.0)?$",
             "InvoiceDate": ""}
    fault = F.when(F.col("status") != "ok", F.col("status")).when(F.col("unclosed"), "unclosed_quote")
    for name, pattern in plain.items():
        bad = at[name].isNotNull() & (~at[name].rlike(pattern) | _typed(at[name], name).isNull())
        fault = fault.when(bad, f"unreadable_{name}")
    return fault


def read_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The CSV files of a folder as landed files: file_name and content."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.[cC][sS][vV]").load(folder)
    return files.select(F.element_at(F.split("path", "/"), -1).alias("file_name"), "content")


def ingest(landing: DataFrame, destination: str) -> DataFrame:
    """Add the lines and rejects of landed files that the destination does not
    hold yet; returns all lines there.

    Each run writes its own batch and enters its files in a ledger at the end.
    Batches count only when they are in the ledger, so after a stop the next run
    takes the same files again and nothing is lost or doubled.
    """
    spark = landing.sparkSession
    ledger = f"{destination}/ledger"
    if path_exists(spark, f"{ledger}/_SUCCESS"):
        landing = landing.join(spark.read.parquet(ledger).select("file_name"), "file_name", "left_anti")
    names = materialize(landing.select("file_name", "received_at"), "landed-names")
    if not names.isEmpty():
        batch = uuid.uuid4().hex
        records = materialize(parsed_records(landing.join(names.select("file_name"), "file_name", "left_semi")), "landing-records")
        typed_lines(records).write.parquet(f"{destination}/raw_lines/{batch}")
        quarantine(records).write.parquet(f"{destination}/quarantine/{batch}")
        names.select(F.lit(batch).alias("batch"), "file_name", "received_at").write.mode("append").parquet(ledger)
    return ingested(spark, destination, "raw_lines")


def ingested(spark: SparkSession, destination: str, name: str) -> DataFrame:
    """``raw_lines`` or ``quarantine`` of all finished ingestion runs."""
    batches = [row["batch"] for row in spark.read.parquet(f"{destination}/ledger").select("batch").distinct().collect()]
    return spark.read.parquet(*[f"{destination}/{name}/{batch}" for batch in batches])
