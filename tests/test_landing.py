"""Parsing of landed CSV and XLSX files (file contents made up for the test)."""

import io
import zipfile
from datetime import datetime

import pytest

from ledgerlens.plans.loading import clean_csv_folder
from ledgerlens.schemas import SOURCE_COLUMNS
from ledgerlens.sources import landing
from ledgerlens.sources.tables import open_table

FILES = "file_name string, received_at timestamp_ntz, size_bytes bigint, content binary"

HEADER = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"
# Made-up CSV export: one good line, a quoted comma, one line too long, one too short.
CSV = "\r\n".join([HEADER,
                   '500001,85123A,WHITE MUG,6,12/1/2010 8:26,2.55,17850.0,United Kingdom',
                   '500001,71053,"LANTERN, WHITE",6,12/1/2010 8:26,3.3900,,France',
                   '500002,1,X,1,12/1/2010 8:26,1,1,UK,EXTRA',
                   '500003,1,X,1,12/1/2010 8:26']) + "\r\n"


def _xlsx(rows):
    strings, sheet_rows = [], []
    def s(v):
        strings.append(v)
        return len(strings) - 1
    for i, row in enumerate(rows, start=1):
        cells = []
        for j, v in enumerate(row):
            ref = f"{'ABCDEFGH'[j]}{i}"
            if v is None:
                continue
            if isinstance(v, str):
                cells.append(f'<c r="{ref}" t="s"><v>{s(v)}</v></c>')
            else:
                cells.append(f'<c r="{ref}"><v>{v}</v></c>')
        sheet_rows.append(f'<row r="{i}">{"".join(cells)}</row>')
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {ns} xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><sheets><sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships"><Relationship Id="rId1" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet {ns}><sheetData>{"".join(sheet_rows)}</sheetData></worksheet>')
        z.writestr("xl/sharedStrings.xml", f'<sst {ns}>' + "".join(f"<si><t>{x}</t></si>" for x in strings) + "</sst>")
    return buf.getvalue()


def test_csv_and_xlsx(spark):
    xlsx = _xlsx([HEADER.split(","), ["600001", "22423", "CAKESTAND", 2, 40513.5, 12.75, 13047, "Norway"],
                  ["600002", "22424", None, 1, 40513.25, 0.85, None, "Norway"]])
    files = [("a.csv", datetime(2024, 1, 1), len(CSV), CSV.encode("iso-8859-1")),
             ("b.XLSX", datetime(2024, 1, 1), len(xlsx), xlsx),
             ("c_partial.xlsx", datetime(2024, 1, 1), 10, xlsx[:40])]
    df = spark.createDataFrame(files, "file_name string, received_at timestamp_ntz, size_bytes bigint, content binary")
    records = landing.parsed_records(df)
    lines = {(r["file_name"], r["line_no"]): r for r in landing.typed_lines(records).collect()}
    assert set(lines) == {("a.csv", 1), ("a.csv", 2), ("b.XLSX", 1), ("b.XLSX", 2)}
    assert lines[("a.csv", 1)]["CustomerID"] == 17850 and lines[("a.csv", 2)]["Description"] == "LANTERN, WHITE"
    assert lines[("a.csv", 2)]["CustomerID"] is None
    assert lines[("b.XLSX", 1)]["InvoiceDate"] == datetime(2010, 12, 1, 12, 0)
    assert lines[("b.XLSX", 2)]["InvoiceDate"] == datetime(2010, 12, 1, 6, 0)
    assert str(lines[("b.XLSX", 1)]["UnitPrice"]) == "12.7500"
    rejects = {(r["file_name"], r["line_no"]): r for r in landing.quarantine(records).collect()}
    assert rejects[("a.csv", 3)]["field_count"] == 9 and rejects[("a.csv", 4)]["field_count"] == 5
    assert rejects[("a.csv", 3)]["raw_line"].endswith(",EXTRA")
    assert rejects[("c_partial.xlsx", None)]["reason"] == "unreadable_file"


def _landed(spark, **files):
    rows = [(name.replace("_", "."), datetime(2024, 1, 1), len(content), content) for name, content in files.items()]
    return spark.createDataFrame(rows, FILES)


def test_quotes_count_only_where_they_open_a_field(spark):
    """Made-up values with stray, doubled and unclosed quotes."""
    values = ['5" PLATE', 'A ""B""', '"A ""B"", C"', '""', '"A" B', "caf\xe9\x85\n"]
    content = "\r\n".join([HEADER, "", *[f"1,2,{v},6,12/1/2010 8:26,1,17850,France" for v in values],
                           '1,2,3,6,12/1/2010 8:26,1,17850,"France', '1,"2,3,6']).encode("iso-8859-1")
    records = landing.csv_records(_landed(spark, a_csv=content)).orderBy("line_no").collect()
    assert [r.fields[2] for r in records[:6]] == ['5" PLATE', 'A ""B""', 'A "B", C', None, "A B", "caf\xe9\x85\n"]
    assert [r.unclosed for r in records] == [False] * 6 + [True] * 2
    assert records[6].fields[7] == "France" and records[7].field_count == 2 and records[7].status == "wrong_field_count"


def test_headers_name_the_columns(spark):
    row = dict(zip(SOURCE_COLUMNS, "500001 1 MUG 6 12/1/2010 2.55 17850 France".split()))  # made-up line
    turned = [SOURCE_COLUMNS[::-1], [row[c] for c in SOURCE_COLUMNS[::-1]]]
    files = _landed(spark, a_csv="\r\n".join(",".join(r) for r in turned).encode(), b_xlsx=_xlsx(turned))
    assert [r.fields for r in landing.parsed_records(files).collect()] == [list(row.values())] * 2
    short = [SOURCE_COLUMNS[:-1], list("1234567")]
    for files in [_landed(spark, a_csv=",".join(short[0]).encode() + b"\r\n"), _landed(spark, a_xlsx=_xlsx(short))]:
        with pytest.raises(Exception, match="a[.](csv|xlsx) has no column Country"):
            landing.parsed_records(files).collect()


def test_bad_lines_of_a_csv_folder_are_set_aside(spark, tmp_path):
    """Made-up lines: only those that cannot be used are rejected."""
    good = ['500001,1,5" PLATE,6,12/1/2010 8:26,2.55,17850.0,France', "500001,2,,6,2010-12-01 08:26:00,2.5,17850,France"]
    removed = ["C500002,1,X,-6,12/1/2010 8:26,2.55,17850,France", "500003,1,X,6,12/1/2010 8:26,2.55,,France"]
    bad = {"wrong_field_count": "1,1,X,6,12/1/2010 8:26,2,17850,France,", "unclosed_quote": '1,1,X,6,12/1/2010 8:26,2,1,"France',
           "unreadable_CustomerID": "1,1,X,6,12/1/2010 8:26,2,B17850,France", "unreadable_Quantity": "1,1,X,6.5,12/1/2010 8:26,2,1,UK",
           "unreadable_UnitPrice": "1,1,X,6,12/1/2010 8:26,2.12345,1,UK", "unreadable_InvoiceDate": "1,1,X,6,13/13/2010 8:26,2,1,UK"}
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "first.csv").write_text("\r\n".join([HEADER, *good, *bad.values(), *removed, ""]), newline="")
    (tmp_path / "in" / "AGAIN.CSV").write_text("\r\n".join([HEADER, *good]), newline="")
    out = str(tmp_path / "out")
    kept = clean_csv_folder(spark, str(tmp_path / "in"), out).orderBy("StockCode").collect()
    assert [(r.StockCode, r.Description, r.CustomerID) for r in kept] == [("1", '5" PLATE', 17850), ("2", None, 17850)]
    rejected = open_table(spark, out, "rejected_lines").orderBy("line_no").collect()
    assert [tuple(r) for r in rejected] == [("first.csv", n, reason, text) for n, (reason, text) in enumerate(bad.items(), 3)]
    assert [tuple(r) for r in open_table(spark, out, "csv_cleaning_report").collect()] == [(12, 6, 4, 2)]


def test_files_are_ingested_once_also_after_a_stop(spark, tmp_path):
    line = "500001,1,X,6,12/1/2010 8:26,2.55,17850,France"
    first = _landed(spark, a_csv=f"{HEADER}\r\n{line}".encode())
    both = first.unionByName(_landed(spark, b_csv=f"{HEADER}\r\n{line}\r\nbad".encode()))
    out = str(tmp_path)
    assert landing.ingest(first, out).count() == 1
    (tmp_path / "raw_lines" / "stopped").mkdir()  # as a run leaves it that stops before its files are in the ledger
    for _ in range(2):
        assert landing.ingest(both, out).count() == 2
    assert landing.ingested(spark, out, "quarantine").count() == 1
