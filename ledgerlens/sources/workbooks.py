"""Rows of an XLSX worksheet as text, for one landed workbook at a time."""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from xml.etree import ElementTree as ET

_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_SHEET_EPOCH = datetime(1899, 12, 30)


def _column_number(reference: str) -> int:
    number = 0
    for letter in re.match("[A-Z]+", reference).group():
        number = number * 26 + ord(letter) - 64
    return number - 1


def serial_to_text(value: str) -> str:
    """A serial day number as 'yyyy-MM-dd HH:mm:ss', to the nearest second."""
    seconds = (Decimal(value) * 86400).quantize(Decimal(1), rounding=ROUND_HALF_UP)
    return (_SHEET_EPOCH + timedelta(seconds=int(seconds))).strftime("%Y-%m-%d %H:%M:%S")


def _first_sheet(book: zipfile.ZipFile) -> str:
    try:
        sheet = ET.fromstring(book.read("xl/workbook.xml")).find(f"{_NS}sheets/{_NS}sheet")
        links = {link.get("Id"): link.get("Target").lstrip("/") for link in ET.fromstring(book.read("xl/_rels/workbook.xml.rels"))}
        target = links.get(sheet.get(f"{_REL_NS}id")) if sheet is not None else None
    except KeyError:  # a part is missing: the usual name is left
        target = None
    target = target or "worksheets/sheet1.xml"
    return target if target.startswith("xl/") else f"xl/{target}"


def sheet_rows(content: bytes) -> Iterator[list[tuple[str | None, bool]]]:
    """Rows of the first worksheet: for each cell its text, and whether it is a number.

    Raises on a workbook that cannot be opened.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        texts = []
        if "xl/sharedStrings.xml" in book.namelist():
            texts = ["".join(t.text or "" for t in item.iter(f"{_NS}t"))
                     for item in ET.fromstring(book.read("xl/sharedStrings.xml")).iter(f"{_NS}si")]
        for row in ET.fromstring(book.read(_first_sheet(book))).iter(f"{_NS}row"):
            cells: list[tuple[str | None, bool]] = []
            for cell in row.iter(f"{_NS}c"):
                # A cell without a reference follows the one before it.
                at = _column_number(cell.get("r")) if cell.get("r") else len(cells)
                cells += [(None, False)] * (at + 1 - len(cells))
                kind, value = cell.get("t"), cell.find(f"{_NS}v")
                if kind == "inlineStr":
                    cells[at] = "".join(t.text or "" for t in cell.iter(f"{_NS}t")), False
                elif value is not None and value.text is not None:
                    cells[at] = (texts[int(value.text)], False) if kind == "s" else (value.text, kind in (None, "n"))
            yield cells
