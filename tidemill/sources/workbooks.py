"""Spreadsheet workbooks (.xlsx) as positioned, typed cells.

Workbooks come as rows with their bytes, from a table or a folder of files, so Spark spreads them
over tasks; inside a task the workbook's zip archive is opened with the standard library and every
sheet's non-empty cells become rows ``(doc_id, sheet, row_idx, col_idx, value, cell_type)``.
Header-row tables are then built from the cells with Spark expressions, never in Python.
"""

from __future__ import annotations

import io
import posixpath
import re
import sys
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from datetime import datetime, timedelta
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

try:
    from pyspark import cloudpickle

    # Python workers get this module's code with the task, so they need no installed copy.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, AttributeError):
    pass

CELL_SCHEMA = "doc_id string, sheet string, row_idx int, col_idx int, value string, cell_type string"
CELL_COLUMNS = ["doc_id", "sheet", "row_idx", "col_idx", "value", "cell_type"]
UNREADABLE = "unreadable"
_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
_REF = re.compile(r"^([A-Z]+)(\d+)$")
# Built-in number formats that show a date or a time.
_DATE_FORMATS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
# Parts of a number format that are shown as they are, and colours, conditions and locales in brackets.
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\\.|_.|\*.|\[(?!h+\]|m+\]|s+\])[^\]]*\]', re.IGNORECASE)


def _col_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(item: ET.Element) -> str:
    """Text of a string item: plain, or in several runs. Reading aids (phonetic runs) are left out."""
    runs = [item, *item.findall(f"{_MAIN}r")]
    return "".join(t.text or "" for run in runs for t in run.findall(f"{_MAIN}t"))


def shows_date(number_format: str) -> bool:
    """Whether a custom number format shows a date or a time."""
    first = _FORMAT_LITERALS.sub("", number_format).split(";")[0].lower()
    return "general" not in first and any(ch in first for ch in "dmyhs")


def date_text(serial: float, from_1904: bool = False) -> str:
    """A date serial as ``yyyy-mm-dd hh:mm:ss``, to the nearest millisecond, which is what serials can hold."""
    # Serials below 60 lie before the 29 February 1900 that the format counts but the calendar lacks.
    start = datetime(1904, 1, 1) if from_1904 else datetime(1899, 12, 31 if serial < 60 else 30)
    return str(start + timedelta(milliseconds=round(serial * 86_400_000)))


def _date_styles(archive: zipfile.ZipFile) -> set[int]:
    """Positions of the cell styles whose number format shows a date."""
    if "xl/styles.xml" not in archive.namelist():
        return set()
    root = ET.fromstring(archive.read("xl/styles.xml"))
    custom = {int(f.get("numFmtId")): shows_date(f.get("formatCode", "")) for f in root.iter(f"{_MAIN}numFmt")}
    styles = root.find(f"{_MAIN}cellXfs")
    ids = [int(xf.get("numFmtId", 0)) for xf in styles] if styles is not None else []
    return {i for i, fmt in enumerate(ids) if custom.get(fmt, fmt in _DATE_FORMATS)}


def _cell_value(cell: ET.Element, shared: list[str], date_styles: set[int], from_1904: bool) -> tuple[str, str] | None:
    """Text and type of a cell, or None if it is blank."""
    kind = cell.get("t", "n")
    if kind == "inlineStr":
        item = cell.find(f"{_MAIN}is")
        text = "" if item is None else _text(item)
        return (text, "str") if text else None
    raw = cell.findtext(f"{_MAIN}v")
    if not raw:
        return None
    if kind == "s":
        text = shared[int(raw)]
        return (text, "str") if text else None
    if kind == "b":
        return ("True" if raw == "1" else "False"), "bool"
    if kind == "d":
        return raw.replace("T", " "), "date"
    if kind != "n":
        return raw, "str"
    try:
        number = float(raw)
    except ValueError:
        return raw, "str"
    if int(cell.get("s", 0)) in date_styles:
        try:
            return date_text(number, from_1904), "date"
        except OverflowError:
            return raw, "float"
    if number.is_integer():
        return str(int(number)) if "." in raw or "E" in raw.upper() else raw, "int"
    return raw, "float"


def _sheet_cells(source, *context) -> Iterator[tuple[int, int, str, str]]:
    """Position, text and type of the non-empty cells of one sheet, read row by row.

    A row or cell without a position follows the one before it.
    """
    row_idx = -1
    for _, row in ET.iterparse(source):
        if row.tag != f"{_MAIN}row":
            continue
        row_idx = int(row.get("r", row_idx + 2)) - 1
        col_idx = -1
        for cell in row.findall(f"{_MAIN}c"):
            place = _REF.match(cell.get("r", ""))
            col_idx = _col_index(place.group(1)) if place else col_idx + 1
            found = _cell_value(cell, *context)
            if found:
                yield row_idx, col_idx, *found
        row.clear()


def workbook_cells(doc_id: str, data: bytes, sheets: Sequence[str] | None = None,
                   first_only: bool = False) -> Iterator[tuple]:
    """Non-empty cells of every (or every named, or only the first) sheet of one .xlsx workbook.

    Sheets come in the order of their tabs. Dates are text ``yyyy-mm-dd hh:mm:ss`` of type ``date``.
    """
    with zipfile.ZipFile(io.BytesIO(data)) as archive:
        names = set(archive.namelist())
        shared = []
        if "xl/sharedStrings.xml" in names:
            shared = [_text(si) for si in ET.fromstring(archive.read("xl/sharedStrings.xml")).findall(f"{_MAIN}si")]
        rels = {}
        if "xl/_rels/workbook.xml.rels" in names:
            for r in ET.fromstring(archive.read("xl/_rels/workbook.xml.rels")):
                rels[r.get("Id")] = posixpath.join("/xl", r.get("Target", "")).lstrip("/")
        book = ET.fromstring(archive.read("xl/workbook.xml"))
        settings = book.find(f"{_MAIN}workbookPr")
        from_1904 = settings is not None and settings.get("date1904") in ("1", "true")
        date_styles = _date_styles(archive)
        tabs = [(tab.get("name"), rels.get(tab.get(_REL))) for tab in book.iter(f"{_MAIN}sheet")]
        tabs = [(name, path) for name, path in tabs if path in names and (sheets is None or name in sheets)]
        for name, path in tabs[:1] if first_only else tabs:
            with archive.open(path) as source:
                for cell in _sheet_cells(source, shared, date_styles, from_1904):
                    yield doc_id, name, *cell


def scan_workbooks(books: DataFrame, name: str = "file_name", content: str = "content",
                   sheets: Sequence[str] | None = None, first_only: bool = False) -> DataFrame:
    """Cells of the workbooks held in column ``content``; ``doc_id`` is column ``name``.

    A workbook that cannot be read whole (cut short, not an .xlsx file, NULL) gives one row of type
    ``unreadable`` with the reason as its value and no sheet; see :func:`readable` and :func:`unreadable`.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for doc_id, data in zip(batch["name"], batch["content"]):
                try:
                    rows = list(workbook_cells(doc_id, bytes(data or b""), sheets, first_only))
                except (zipfile.BadZipFile, zlib.error, EOFError, ET.ParseError, KeyError, IndexError, ValueError) as err:
                    rows = [(doc_id, None, None, None, f"{type(err).__name__}: {err}", UNREADABLE)]
                out = pd.DataFrame(rows, columns=CELL_COLUMNS)
                yield out.astype({"row_idx": "Int32", "col_idx": "Int32"})

    return books.select(F.col(name).alias("name"), F.col(content).alias("content")).mapInPandas(scan, CELL_SCHEMA)


def readable(cells: DataFrame) -> DataFrame:
    """The cells, without the rows that stand for unreadable workbooks."""
    return cells.where(F.col("cell_type") != UNREADABLE)


def unreadable(cells: DataFrame) -> DataFrame:
    """Workbooks that could not be read, with the reason."""
    return cells.where(F.col("cell_type") == UNREADABLE).select("doc_id", F.col("value").alias("reason"))


def scan_workbook_files(spark: SparkSession, paths: str | Sequence[str], sheets: Sequence[str] | None = None,
                        first_only: bool = False) -> DataFrame:
    """Cells of the workbooks at ``paths``, folders or glob patterns, as ``scan_workbooks`` gives them; ``doc_id`` is the file name."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(
        paths if isinstance(paths, str) else list(paths)
    )
    named = files.select(F.element_at(F.split("path", "/"), -1).alias("file_name"), "content")
    return scan_workbooks(named, sheets=sheets, first_only=first_only)


def scan_sheet_cells(spark: SparkSession, paths: str | Sequence[str], sheets: Sequence[str] | None = None,
                     first_only: bool = False) -> DataFrame:
    """Typed, positioned cells of every sheet (the named ones, or the first) of the readable workbooks at ``paths``."""
    return readable(scan_workbook_files(spark, paths, sheets, first_only))


def scan_sheet_table(spark: SparkSession, paths: str | Sequence[str], schema: T.StructType,
                     sheet: str | None = None) -> DataFrame:
    """The first (or the named) sheet of each workbook as a typed table; its first row with cells is the header."""
    cells = scan_sheet_cells(spark, paths, [sheet] if sheet else None, first_only=sheet is None)
    return sheet_table(cells, schema)


def header_rows(cells: DataFrame) -> DataFrame:
    """The texts in the first row with cells of each workbook, as ``names``; meant for cells of one sheet of each."""
    rows = cells.groupBy("doc_id", "row_idx").agg(F.collect_set("value").alias("names"))
    return rows.groupBy("doc_id").agg(F.min_by("names", "row_idx").alias("names"))


def sheet_table(cells: DataFrame, schema: T.StructType, required: Sequence[str] = ()) -> DataFrame:
    """A header-row table from sheet cells: the first row with cells names the columns, later rows are records.

    Only the columns of ``schema`` are kept, cast to its types (NULL where a cell does not
    cast); a column missing from a workbook is NULL. A blank in a column name counts as an underscore.
    ``doc_id`` and the sheet row index are kept as ``source_doc`` and ``source_row``. With ``required`` column names, sheets
    that lack one of them give no rows, and neither do rows without a value in any of them.
    """
    rows = cells.groupBy("doc_id", "sheet", "row_idx").agg(F.collect_list(F.struct("col_idx", "value")).alias("_cells"))
    # The running first row of a sheet is its header, so a sheet is read once and passes through in order.
    in_order = Window.partitionBy("doc_id", "sheet").orderBy("row_idx").rowsBetween(Window.unboundedPreceding, 0)
    records = rows.select("*", F.first("_cells").over(in_order).alias("_header"), F.row_number().over(in_order).alias("_n"))

    def value(name: str) -> Column:
        named = F.filter("_header", lambda h: F.replace(h.value, F.lit(" "), F.lit("_")) == name)
        return F.array_min(F.filter("_cells", lambda c: c.col_idx == F.array_min(named).col_idx)).value

    kept = F.col("_n") > 1
    if required:
        wanted = F.filter("_header", lambda h: h.value.isin(*required))
        places = F.transform(wanted, lambda h: h.col_idx)
        kept &= F.size(F.array_distinct(F.transform(wanted, lambda h: h.value))) == len(required)
        kept &= F.exists("_cells", lambda c: F.array_contains(places, c.col_idx))
    return records.where(kept).select(
        *[_typed(value(f.name), f.dataType).alias(f.name) for f in schema.fields],
        F.col("doc_id").alias("source_doc"), F.col("row_idx").alias("source_row"),
    )


def _typed(text: Column, kind: T.DataType) -> Column:
    """A cell's text as a number or as a time to the nearest second, NULL if it is not written as one; other types by a plain cast."""
    if isinstance(kind, T.DoubleType):
        return F.when(text.rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"), text.try_cast(kind))
    if isinstance(kind, T.TimestampNTZType):
        time = F.when(text.rlike(r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d+)?$"), text.try_cast(kind))
        return F.substring((time + F.expr("interval '0.5' second")).cast("string"), 1, 19).cast(kind)
    return text.try_cast(kind)
