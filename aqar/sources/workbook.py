"""Spreadsheet workbooks (.xlsx) as rows of text cells.

A task reads a workbook's first sheet row by row, so its memory holds the file, its shared
texts and a batch of rows. Many workbooks spread over the cluster.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import xml.etree.ElementTree as ET
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
REL_ID = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
COLUMNS = ["source_file", "source_row", "cells", "error"]
OUTPUT_SCHEMA = "source_file string, source_row long, cells map<string,string>, error string"
BATCH_ROWS = 10_000
DATE_FORMATS = {*range(14, 23), *range(45, 48)}  # numbers of the built-in formats that show a date or time
DAY_ZERO = dt.datetime(1899, 12, 30)
UNREADABLE = (zipfile.BadZipFile, zlib.error, EOFError, ET.ParseError, LookupError, ValueError, AttributeError, TypeError)


def _text(item: ET.Element) -> str:
    """The text of an item, whether plain or in formatted runs; reading aids are no part of it."""
    return "".join(t.text or "" for t in item.findall(f"{MAIN}t") + item.findall(f"{MAIN}r/{MAIN}t"))


def _parts(book: zipfile.ZipFile, part: str, tag: str) -> Iterator[ET.Element]:
    """The elements of one kind in a part of the file, each dropped after use."""
    with book.open(part) as f:
        above = []
        for event, element in ET.iterparse(f, ("start", "end")):
            if event == "start":
                above.append(element)
                continue
            above.pop()
            if element.tag == MAIN + tag:
                yield element
                above[-1].clear()


def _first_sheet(book: zipfile.ZipFile) -> str:
    first = ET.fromstring(book.read("xl/workbook.xml")).find(f"{MAIN}sheets/{MAIN}sheet").get(REL_ID)
    target = {r.get("Id"): r.get("Target") for r in ET.fromstring(book.read("xl/_rels/workbook.xml.rels"))}[first]
    return target.lstrip("/") if target.startswith("/") else "xl/" + target


def _date_styles(book: zipfile.ZipFile) -> set[int]:
    """The cell styles that show a number as a date."""
    if "xl/styles.xml" not in book.namelist():
        return set()
    styles = ET.fromstring(book.read("xl/styles.xml"))
    dates = set(DATE_FORMATS)
    for f in styles.iter(f"{MAIN}numFmt"):
        signs = re.sub(r'"[^"]*"|\\.|\[[^\]]*\]', "", f.get("formatCode"))
        if re.search("[ymdhs]", signs, re.IGNORECASE):
            dates.add(int(f.get("numFmtId")))
    formats = [int(x.get("numFmtId", 0)) for x in styles.findall(f"{MAIN}cellXfs/{MAIN}xf")]
    return {i for i, f in enumerate(formats) if f in dates}


def number_text(value: str, is_date: bool = False) -> str:
    """A stored number as text: whole numbers without a fraction, dates as yyyy-MM-dd with the time if there is one."""
    if is_date:
        days = float(value)
        at = DAY_ZERO + dt.timedelta(days=days + (days < 60), microseconds=500_000)  # the calendar has a 29 February 1900
        return at.strftime("%Y-%m-%d" if (at.hour, at.minute, at.second) == (0, 0, 0) else "%Y-%m-%d %H:%M:%S")
    if re.fullmatch(r"-?\d+", value):
        return value
    number = float(value)
    return str(int(number)) if number.is_integer() and abs(number) < 1e15 else repr(number)


def _cell(c: ET.Element, shared: list[str], dates: set[int]) -> str | None:
    kind, value = c.get("t", "n"), c.findtext(f"{MAIN}v")
    if kind == "inlineStr":
        inline = c.find(f"{MAIN}is")
        return None if inline is None else _text(inline) or None
    if not value or kind == "e":
        return None
    if kind == "s":
        return shared[int(value)] or None
    if kind == "b":
        return "true" if value == "1" else "false"
    return number_text(value, int(c.get("s", 0)) in dates) if kind == "n" else value


def sheet_rows(content: bytes) -> Iterator[tuple[int, dict[str, str]]]:
    """Row number (from 1) and the filled cells by column letters, of each row of the first sheet that has any."""
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        texts = "xl/sharedStrings.xml"
        shared = [_text(item) for item in _parts(book, texts, "si")] if texts in book.namelist() else []
        dates = _date_styles(book)
        for row in _parts(book, _first_sheet(book), "row"):
            cells = {re.match("[A-Z]+", c.get("r")).group(): _cell(c, shared, dates) for c in row.iter(f"{MAIN}c")}
            cells = {at: text for at, text in cells.items() if text is not None}
            if cells:
                yield int(row.get("r")), cells


def _names(headings: dict[str, str]) -> dict[str, str]:
    """A name of its own for each column with a heading; one that stands there already gets its letters added."""
    names: dict[str, str] = {}
    for at, heading in headings.items():
        names[at] = f"{heading} ({at})" if heading in names.values() else heading
    return names


def _scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in batches:
        for path, content in zip(b["source_file"], b["content"]):
            out, names = [], None
            try:
                for at, cells in sheet_rows(content):
                    if names is None:
                        names, first = _names(cells), at + 1
                        continue
                    out.append((path, at - first, {names.get(c, f"({c})"): text for c, text in cells.items()}, None))
                    if len(out) == BATCH_ROWS:
                        yield pd.DataFrame(out, columns=COLUMNS)
                        out = []
            except UNREADABLE as e:
                out.append((path, None, None, f"{type(e).__name__}: {e}"))
            yield pd.DataFrame(out, columns=COLUMNS).astype({"source_row": "Int64"})


def workbook_files(spark: SparkSession, folder: str) -> DataFrame:
    """source_file and content of the workbooks below a folder."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").option("recursiveFileLookup", "true")
    return files.load(folder).selectExpr("path AS source_file", "content")


def scan_workbooks(files: DataFrame) -> DataFrame:
    """Every filled row below the headings of each workbook's first sheet.

    ``files`` has source_file and content. ``source_row`` counts from 0 below the headings, blank rows included.
    ``cells`` maps headings to texts and leaves out empty and error cells. A repeated heading has its column letters
    added, as in "area_id (R)"; a column without heading is called by them alone, as in "(S)". A file that can't be
    read gives one row with ``error`` and no cells, after the rows that precede the damage.
    """
    return files.select("source_file", "content").mapInPandas(_scan, OUTPUT_SCHEMA)
