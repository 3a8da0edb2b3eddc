"""Bulk ingest of uploaded ``.xlsx`` workbooks into raw workbook rows.

Spark reads the files as binary records (one per file); a pandas function
then reads the first sheet of each file: shared strings, inline strings,
numbers and booleans become text exactly as the cell holds them, and numbers
in the date column are read as spreadsheet serial dates. The first row is the
header; ``State``, ``Date``, ``Total`` (or ``Sales``) and ``Category`` are found
by their trimmed names. A file that cannot be read gives one row with
``error`` set, so one bad upload never stops the others. Files are the unit of
parallelism, so each one must fit in a task's memory.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
from collections.abc import Iterator
from functools import cache
from xml.etree import ElementTree as ET
from xml.parsers import expat

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

WORKBOOK_ROW_SCHEMA = ("path string, row_number int, state string, sale_date string, total string, "
                       "category string, error string")

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "rel": "http://schemas.openxmlformats.org/package/2006/relationships"}
# Spreadsheet serial day 0 in the 1900 date system (with its leap-year quirk folded in).
_SERIAL_EPOCH = dt.date(1899, 12, 30)
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")
_CELL, _VALUE, _TEXT = (f"{_NS['m']}}}{tag}" for tag in ("c", "v", "t"))


@cache
def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _first_sheet_path(zf: zipfile.ZipFile) -> str:
    book = ET.fromstring(zf.read("xl/workbook.xml"))
    first = book.find("m:sheets/m:sheet", _NS)
    rid = first.get(f"{{{_NS['r']}}}id")
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("rel:Relationship", _NS):
        if rel.get("Id") == rid:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else f"xl/{target}"
    raise ValueError("first sheet not found")


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in zf.namelist():
        return []
    root = ET.fromstring(zf.read("xl/sharedStrings.xml"))
    return ["".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")) for si in root.findall("m:si", _NS)]


def _read_cells(sheet: bytes, shared: list[str]) -> tuple[dict[int, dict[int, str | None]], set[tuple[int, int]]]:
    """The texts of a sheet's cells by row and column, and which of them hold numbers.

    The sheet is read event by event: a tree of its elements would take most of the time and memory.
    """
    rows: dict[int, dict[int, str | None]] = {}
    numbers: set[tuple[int, int]] = set()
    parser = expat.ParserCreate(namespace_separator="}")
    parser.buffer_text = True
    place, kind, holder, pieces = None, None, None, []

    def start(tag: str, attributes: dict[str, str]) -> None:
        nonlocal place, kind, holder, pieces
        if tag == _CELL:
            place, kind, pieces = _CELL_REF.fullmatch(attributes.get("r", "")), attributes.get("t"), []
            holder = _TEXT if kind == "inlineStr" else _VALUE
        elif tag == holder:
            parser.CharacterDataHandler = pieces.append

    def end(tag: str) -> None:
        nonlocal holder
        if tag == holder:
            parser.CharacterDataHandler = None
        elif tag == _CELL:
            holder = None
            if place:
                r, c = int(place[2]), _column_index(place[1])
                if r not in rows:
                    rows[r] = {}
                rows[r][c] = _cell_text(kind, "".join(pieces), shared)
                if kind is None or kind == "n":
                    numbers.add((r, c))

    parser.StartElementHandler, parser.EndElementHandler = start, end
    parser.Parse(sheet, True)
    return rows, numbers


def _cell_text(kind: str | None, text: str, shared: list[str]) -> str | None:
    if kind == "inlineStr":
        return text
    if not text:
        return None
    if kind == "s":
        return shared[int(text)]
    if kind == "b":
        return "TRUE" if text == "1" else "FALSE"
    return text


def _serial_date(text: str) -> str:
    try:
        return (_SERIAL_EPOCH + dt.timedelta(days=int(float(text)))).isoformat()
    except (ValueError, OverflowError):
        return text


def read_workbook(path: str, content: bytes) -> pd.DataFrame:
    """All data rows of one workbook's first sheet as text cells."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        shared = _shared_strings(zf)
        rows, numbers = _read_cells(zf.read(_first_sheet_path(zf)), shared)
    if not rows:
        return pd.DataFrame(columns=["path", "row_number", "state", "sale_date", "total", "category", "error"])
    header_row = min(rows)
    header = {c: (v or "").strip() for c, v in rows[header_row].items()}
    by_name = {name: c for c, name in header.items()}
    measure = "Total" if "Total" in by_name else "Sales"
    needed = ["State", "Date", measure]
    if any(n not in by_name for n in needed):
        raise ValueError(f"missing header: {[n for n in needed if n not in by_name]}")
    date, state, total, category = by_name["Date"], by_name["State"], by_name[measure], by_name.get("Category")
    out = []
    for r in sorted(k for k in rows if k > header_row):
        cells = rows[r]
        sale_date = cells.get(date)
        if sale_date is not None and (r, date) in numbers:
            sale_date = _serial_date(sale_date)
        out.append((path, r, cells.get(state), sale_date, cells.get(total), cells.get(category), None))
    return pd.DataFrame(out, columns=["path", "row_number", "state", "sale_date", "total", "category", "error"])


def _read_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            try:
                yield read_workbook(path, bytes(content))
            except Exception as exc:  # an unreadable file is reported as a row
                yield pd.DataFrame([(path, None, None, None, None, None, f"unreadable: {exc}")],
                                   columns=["path", "row_number", "state", "sale_date", "total", "category", "error"])


def workbook_rows(files: DataFrame) -> DataFrame:
    """Every data row of the workbooks in ``files`` (path, content), with an error row for each unreadable one."""
    import panelcast
    from panelcast.session import ship_to_workers
    ship_to_workers(files.sparkSession, panelcast)
    return files.select("path", "content").mapInPandas(_read_batches, schema=WORKBOOK_ROW_SCHEMA)


def read_workbooks(spark: SparkSession, folder: str, file_glob: str = "*.xlsx") -> DataFrame:
    """Every data row of every workbook under ``folder`` whose name matches ``file_glob``."""
    return workbook_rows(spark.read.format("binaryFile").option("pathGlobFilter", file_glob)
                         .option("recursiveFileLookup", "true").load(folder))
