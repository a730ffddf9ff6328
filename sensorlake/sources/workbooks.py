"""Station workbooks (.xlsx) to rows of text.

Spark has no Excel source, so the bytes are parsed inside pandas functions with
the standard library: the workbook's first sheet, shared and inline strings,
sparse cells, numbers as written and dates as text. Rows 1-2 are titles (row 2
names the stations above their blocks), row 3 is the header and every later row
is data. Repeated header names get ``.1``, ``.2`` suffixes in order, and the
header keeps its column order, so a status column can be paired with the value
column just before it.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import sys
import xml.etree.ElementTree as ET
import zipfile

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from sensorlake.presets import (
    BLOCK_MEASURES,
    BLOCK_STATUS,
    WORKBOOK_BLOCK2_RAD,
    WORKBOOK_HEADERS,
    WORKBOOK_TIME_HEADER,
)

# Functions travel to the workers by value; these need only PySpark and the standard library there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
RELATION = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
SHEET_ROWS = ArrayType(StructType([
    StructField("row_no", IntegerType()), StructField("station_1", StringType()), StructField("station_2", StringType()),
    StructField("header", ArrayType(StringType())), StructField("cells", ArrayType(StringType())),
]))
TITLE_ROW, HEADER_ROW = 2, 3
# Numbers of the built-in formats that show a date or a time.
DATE_FORMATS = {*range(14, 23), *range(45, 48)}
_REF = re.compile(r"^([A-Z]+)\d+$")


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _part(z: zipfile.ZipFile, name: str) -> ET.Element:
    """A part of the workbook, or an empty element when it has none of that name."""
    return ET.fromstring(z.read(name)) if name in z.namelist() else ET.Element("none")


def _text(element: ET.Element) -> str:
    return "".join(t.text or "" for t in element.iter(f"{MAIN}t"))


def _date_styles(styles: ET.Element) -> set[int]:
    """Positions of the cell styles whose number format shows a date."""
    own = {int(f.get("numFmtId")): re.sub(r'"[^"]*"|\\.|\[[^\]]*\]', "", f.get("formatCode", "")).lower()
           for f in styles.iter(f"{MAIN}numFmt")}
    formats = [int(x.get("numFmtId", 0)) for cells in styles.iter(f"{MAIN}cellXfs") for x in cells]
    return {i for i, f in enumerate(formats) if f in DATE_FORMATS or re.search("[ymdhs]", own.get(f, ""))}


def _cell_text(cell: ET.Element, shared: list[str], dates: set[int], epoch: dt.datetime) -> str | None:
    kind, value = cell.get("t", "n"), cell.findtext(f"{MAIN}v")
    if kind == "inlineStr":
        return _text(cell)
    if value is None:
        return None
    if kind == "s":
        return shared[int(value)]
    if kind == "n" and int(cell.get("s", 0)) in dates:
        return str(epoch + dt.timedelta(seconds=round(float(value) * 86400)))
    return value


def _first_sheet(z: zipfile.ZipFile, book: ET.Element) -> ET.Element:
    """The sheet that the workbook lists first, whatever its part is called."""
    wanted = next((s.get(RELATION) for s in book.iter(f"{MAIN}sheet")), None)
    for link in _part(z, "xl/_rels/workbook.xml.rels"):
        if link.get("Id") == wanted:
            target = link.get("Target")
            return _part(z, target[1:] if target.startswith("/") else f"xl/{target}")
    return _part(z, "xl/worksheets/sheet1.xml")


def dedupe_header(names: list[str | None]) -> list[str]:
    """Suffix repeated header names with .1, .2, ... in order of appearance."""
    seen: dict[str, int] = {}
    out = []
    for i, n in enumerate(names):
        n = n if n is not None else f"Unnamed: {i}"
        if n in seen:
            seen[n] += 1
            out.append(f"{n}.{seen[n]}")
        else:
            seen[n] = 0
            out.append(n)
    return out


def parse_workbook(content: bytes | None) -> list[tuple]:
    """Data rows of one workbook as (row_no, station_1, station_2, header, cells).

    Missing files, and files cut off on their way, have none.
    """
    if not content or not zipfile.is_zipfile(io.BytesIO(content)):
        return []
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        shared = [_text(item) for item in _part(z, "xl/sharedStrings.xml").iter(f"{MAIN}si")]
        dates, book = _date_styles(_part(z, "xl/styles.xml")), _part(z, "xl/workbook.xml")
        from_1904 = any(p.get("date1904") in ("1", "true") for p in book.iter(f"{MAIN}workbookPr"))
        epoch = dt.datetime(1904, 1, 1) if from_1904 else dt.datetime(1899, 12, 30)
        sheet = _first_sheet(z, book)
    rows: dict[int, dict[int, str | None]] = {}
    for row in sheet.iter(f"{MAIN}row"):
        cells = rows.setdefault(int(row.get("r")), {})
        for c in row.iter(f"{MAIN}c"):
            place = _REF.match(c.get("r", ""))
            if place:
                cells[_column_index(place.group(1))] = _cell_text(c, shared, dates, epoch)
    head = rows.get(HEADER_ROW, {})
    width = max(head, default=-1) + 1
    header = dedupe_header([head.get(i) for i in range(width)])
    stations = [t for _, t in sorted(rows.get(TITLE_ROW, {}).items()) if t] + [None, None]
    return [(r, *stations[:2], header, [rows[r].get(i) for i in range(width)]) for r in sorted(rows) if r > HEADER_ROW]


@F.pandas_udf(SHEET_ROWS)
def _sheet_rows(content: pd.Series) -> pd.Series:
    names = ("row_no", "station_1", "station_2", "header", "cells")
    return pd.Series([[dict(zip(names, row)) for row in parse_workbook(c)] for c in content], dtype=object)


def workbook_rows(files: DataFrame) -> DataFrame:
    """Every sheet row of the workbooks in column ``content``, after the other columns of ``files``."""
    return files.select(*[c for c in files.columns if c != "content"], F.inline(_sheet_rows("content")))


def read_workbooks(spark: SparkSession, path: str) -> DataFrame:
    """Every sheet row of the workbook files matching ``path`` as text."""
    files = spark.read.format("binaryFile").load(path)
    return workbook_rows(files.select(F.element_at(F.split("path", "/"), -1).alias("file_name"), "content"))


def _cell(header: Column, cells: Column, names: list[str], offset: int = 0) -> Column:
    """The cell under the first of ``names`` that the header has, or ``offset`` columns after it."""
    pos = F.coalesce(*[F.nullif(F.array_position(header, F.lit(name)), F.lit(0)) for name in names])
    return F.when(pos.isNotNull(), F.get(cells, (pos + F.lit(offset - 1)).cast("int")))


def to_station_sheet(rows: DataFrame) -> DataFrame:
    """Workbook rows in the station table layout: ``s1_``/``s2_`` columns, statuses paired.

    A status column is the one right after the value it qualifies.
    """
    h, c = F.col("header"), F.col("cells")
    cols = [*[c for c in rows.columns if c not in ("header", "cells")],
            _cell(h, c, [WORKBOOK_TIME_HEADER]).alias("data_hora")]
    for block, suffix in (("s1", ""), ("s2", ".1")):
        for m in BLOCK_MEASURES[block]:
            # Some networks write "SO2 (ug/m3)" where others write "SO2_ug/m3 (ug/m3)".
            head = WORKBOOK_HEADERS[m]
            names = [head + suffix, re.sub("_ug/m3 |_ppm ", " ", head) + suffix]
            if block == "s2" and m == "rad":
                names.append(WORKBOOK_BLOCK2_RAD)
            cols.append(_cell(h, c, names).alias(f"{block}_{m}"))
            if m in BLOCK_STATUS[block]:
                cols.append(_cell(h, c, names, 1).alias(f"{block}_{m}_status"))
    return rows.select(*cols)
