"""Spreadsheet workbooks (.xlsx) decoded on the executors into raw text rows.

Spark has no Office Open XML source, so each workbook is decoded inside
the job: a ``mapInArrow`` over a binary file table (``path, content``)
opens the zip archive and streams the first sheet's XML.  Parallelism is
per file; the driver never sees file contents.

Decoding follows ECMA-376 and mirrors a default spreadsheet read:

* The first sheet *listed* in the workbook is read, whatever its part
  name; other sheets are ignored.  Row 1 is the header; its cell count is
  the sheet's ``width``.
* Cells are placed by their reference (``L7`` is column 11 of row 7),
  never by order.  Columns A..L become ``c0..c11`` as text.
* Shared, inline and rich-text strings give their full text.  Numbers in
  date-styled cells give ``yyyy-MM-dd HH:mm:ss`` in the workbook's 1900
  or 1904 date system; other numbers give their shortest decimal text.
  Formulas give their cached value.
* Omitted cells, error cells, cells whose content cannot be converted, cells beyond the width and the usual null
  words give null.
* A file that is not a complete zip archive, lacks the workbook part, or
  whose first sheet cannot be found or parsed is unreadable: it yields
  one row carrying the error and no data rows.
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import sys
import zipfile
from collections.abc import Iterator
from typing import IO
from xml.etree import ElementTree as ET
from xml.parsers import expat

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CELLS = 12
DECODED_SCHEMA = (
    "file_id BIGINT, path STRING, sheet_row BIGINT, width INT, "
    + ", ".join(f"c{i} STRING" for i in range(CELLS))
    + ", error STRING"
)
ROW_COLUMNS = ["path", "sheet_row", "width"] + [f"c{i}" for i in range(CELLS)]

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG = "{http://schemas.openxmlformats.org/package/2006/relationships}"

# Cell texts a default spreadsheet read treats as missing.
NULL_WORDS = frozenset(["", "NA", "N/A", "n/a", "NULL", "null", "None", "nan", "NaN", "#N/A"])
# Built-in number formats that display dates or times (ECMA-376 18.8.30).
DATE_FORMAT_IDS = frozenset([14, 15, 16, 17, 18, 19, 20, 21, 22, 45, 46, 47])
# Day zero of each date system; 1900 serials from 61 on skip the fictitious 1900-02-29.
EPOCH_1900 = dt.datetime(1899, 12, 30)
EPOCH_1904 = dt.datetime(1904, 1, 1)

_REF = re.compile(r"^([A-Z]+)(\d+)$")
_QUOTED = re.compile(r'"[^"]*"|\[[^\]]*\]|\\.')


class UnreadableWorkbook(Exception):
    """The file cannot be decoded as a workbook."""


def column_index(letters: str) -> int:
    """Zero-based column of a reference's letters: A is 0, L is 11, AA is 26."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def is_date_format(code: str) -> bool:
    """True when a custom number-format code displays a date or time."""
    bare = _QUOTED.sub("", code.split(";")[0]).lower()
    return bool(re.search(r"[dmyhs]", bare)) and "general" not in bare


def serial_to_text(value: float, date1904: bool) -> str:
    """A date serial as ``yyyy-MM-dd HH:mm:ss`` in the workbook's date system."""
    if date1904:
        base = EPOCH_1904
    else:
        base = EPOCH_1900 if value >= 61 else EPOCH_1900 + dt.timedelta(days=1)
    stamp = base + dt.timedelta(seconds=round(value * 86400))
    return stamp.strftime("%Y-%m-%d %H:%M:%S")


def number_text(raw: str) -> str:
    """Shortest decimal text of a stored number: 12.0 gives 12, 2.5 stays 2.5."""
    x = float(raw)
    if x.is_integer() and abs(x) < 1e17:
        return str(int(x))
    return repr(x)


def _text_of(node: ET.Element) -> str:
    """Full text of a string item: plain ``t`` or rich-text runs, phonetic runs skipped."""
    direct = node.find(f"{_MAIN}t")
    if direct is not None:
        return direct.text or ""
    return "".join((t.text or "") for r in node.findall(f"{_MAIN}r") for t in r.findall(f"{_MAIN}t"))


def _part(z: zipfile.ZipFile, name: str) -> bytes | None:
    try:
        return z.read(name)
    except KeyError:
        return None


def _rel_entries(z: zipfile.ZipFile, part: str) -> list[tuple[str, str, str]]:
    """``(id, type, resolved part name)`` of each relationship of a part."""
    folder, base = posixpath.split(part)
    data = _part(z, posixpath.join(folder, "_rels", base + ".rels"))
    if data is None:
        return []
    out = []
    for rel in ET.fromstring(data).iter(f"{_PKG}Relationship"):
        target = rel.get("Target", "")
        if target.startswith("/"):
            resolved = target.lstrip("/")
        else:
            resolved = posixpath.normpath(posixpath.join(folder, target))
        out.append((rel.get("Id", ""), rel.get("Type", ""), resolved))
    return out


def _rels(z: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Relationship id to resolved part name for a part."""
    return {rid: target for rid, _, target in _rel_entries(z, part)}


def _workbook_part(z: zipfile.ZipFile) -> str:
    """The package's main document, as its root relationships name it."""
    for _, kind, target in _rel_entries(z, ""):
        if kind.endswith("/officeDocument"):
            return target
    return "xl/workbook.xml"


def _styles(z: zipfile.ZipFile, folder: str, rels: dict[str, str]) -> list[bool]:
    """Per cell-format index: does it display dates?"""
    name = next((p for p in rels.values() if p.endswith("styles.xml")), posixpath.join(folder, "styles.xml"))
    data = _part(z, name)
    if data is None:
        return []
    root = ET.fromstring(data)
    custom = {}
    fmts = root.find(f"{_MAIN}numFmts")
    if fmts is not None:
        for f in fmts.findall(f"{_MAIN}numFmt"):
            custom[int(f.get("numFmtId", "0"))] = is_date_format(f.get("formatCode", ""))
    xfs = root.find(f"{_MAIN}cellXfs")
    out = []
    if xfs is not None:
        for xf in xfs.findall(f"{_MAIN}xf"):
            fid = int(xf.get("numFmtId", "0"))
            out.append(custom.get(fid, fid in DATE_FORMAT_IDS))
    return out


def _shared_strings(z: zipfile.ZipFile, folder: str, rels: dict[str, str]) -> list[str]:
    name = next(
        (p for p in rels.values() if p.endswith("sharedStrings.xml")), posixpath.join(folder, "sharedStrings.xml")
    )
    data = _part(z, name)
    if data is None:
        return []
    return [_text_of(si) for si in ET.fromstring(data).iter(f"{_MAIN}si")]


def _cell_text(c: ET.Element, strings: list[str], date_styles: list[bool], date1904: bool) -> str | None:
    """A cell's text; a cell whose own content is faulty (a date out of range, say) is missing."""
    try:
        return _stored_text(c, strings, date_styles, date1904)
    except (ValueError, IndexError, OverflowError):
        return None


def _stored_text(c: ET.Element, strings: list[str], date_styles: list[bool], date1904: bool) -> str | None:
    kind = c.get("t", "n")
    if kind == "inlineStr":
        node = c.find(f"{_MAIN}is")
        text = _text_of(node) if node is not None else ""
        return None if text in NULL_WORDS else text
    v = c.find(f"{_MAIN}v")
    raw = v.text if v is not None else None
    if raw is None or kind == "e":
        return None
    if kind == "s":
        text = strings[int(raw)]
        return None if text in NULL_WORDS else text
    if kind in ("str", "d"):
        return None if raw in NULL_WORDS else raw
    if kind == "b":
        return "True" if raw.strip() == "1" else "False"
    style = int(c.get("s", "0"))
    if style < len(date_styles) and date_styles[style]:
        return serial_to_text(float(raw), date1904)
    return number_text(raw)


def _sheet_rows(fh: IO[bytes]) -> Iterator[tuple[int | None, list[ET.Element]]]:
    """Row number (null when missing or faulty) and cells of each row; rows read are let go."""
    parent = None
    for event, el in ET.iterparse(fh, events=("start", "end")):
        if event == "start":
            parent = el if el.tag == f"{_MAIN}sheetData" else parent
        elif el.tag == f"{_MAIN}row":
            number = el.get("r", "")
            yield int(number) if number.isdecimal() else None, el.findall(f"{_MAIN}c")
            (el if parent is None else parent).clear()


def decode_workbook(content: bytes) -> Iterator[tuple[int, int, list[str | None]]]:
    """Yield ``(sheet_row, width, cells)`` for each data row of the first sheet; see :func:`decode_sheet`."""
    return (item for item in decode_sheet(content) if item[0] is not None)


def decode_sheet(content: bytes) -> Iterator[tuple[int | None, int, list[str | None]]]:
    """The data rows of the first sheet, or one item without a row number when there are none, for its width.

    Raises :class:`UnreadableWorkbook` when the file cannot be
    decoded, and always before the first item: the sheet's XML is checked
    to its end first.  Rows are produced while it streams a second time,
    so a large sheet is never held in memory whole.
    """
    try:
        z = zipfile.ZipFile(io.BytesIO(content))
        wb_part = _workbook_part(z)
        wb_data = _part(z, wb_part)
        if wb_data is None:
            raise UnreadableWorkbook("no workbook part")
        wb = ET.fromstring(wb_data)
        pr = wb.find(f"{_MAIN}workbookPr")
        date1904 = pr is not None and pr.get("date1904", "0").lower() in ("1", "true")
        first = next(wb.iter(f"{_MAIN}sheet"), None)
        if first is None:
            raise UnreadableWorkbook("workbook lists no sheet")
        rels = _rels(z, wb_part)
        sheet_part = rels.get(first.get(f"{_REL}id", ""))
        if sheet_part is None or sheet_part not in z.namelist():
            raise UnreadableWorkbook("first sheet part not found")
        with z.open(sheet_part) as fh:
            expat.ParserCreate().ParseFile(fh)
        folder = posixpath.dirname(wb_part)
        strings = _shared_strings(z, folder, rels)
        date_styles = _styles(z, folder, rels)
        width = None
        next_row = 1
        empty = True
        with z.open(sheet_part) as fh:
            for r, cells in _sheet_rows(fh):
                r = next_row if r is None else r
                next_row = r + 1
                if width is None and r == 1:
                    width = len(cells)
                    continue
                if r == 1 or not cells:
                    continue
                w = width or 0
                values: list[str | None] = [None] * CELLS
                col = 0
                for c in cells:
                    m = _REF.match(c.get("r", ""))
                    col = column_index(m.group(1)) if m else col
                    if col < min(w, CELLS):
                        values[col] = _cell_text(c, strings, date_styles, date1904)
                    col += 1
                empty = False
                yield r, w, values
        if empty:
            yield None, width or 0, [None] * CELLS
    except UnreadableWorkbook:
        raise
    except (zipfile.BadZipFile, ET.ParseError, expat.ExpatError, EOFError, OSError, KeyError, ValueError, IndexError) as e:
        raise UnreadableWorkbook(f"{type(e).__name__}: {e}") from e
    except Exception as e:  # zlib and other codec errors surface with their own types
        raise UnreadableWorkbook(f"{type(e).__name__}: {e}") from e


def _rows_or_error(content: bytes) -> Iterator[tuple[int | None, int | None, list[str | None], str | None]]:
    """The rows of a workbook, or one item with the reason why it has none."""
    try:
        for r, w, values in decode_sheet(content):
            yield r, w, values, None
    except UnreadableWorkbook as e:
        yield None, None, [None] * CELLS, str(e) or "unreadable"


def _decode_batches(batches):
    import pyarrow as pa

    names = ["file_id", "path", "sheet_row", "width"] + [f"c{i}" for i in range(CELLS)] + ["error"]
    types = [pa.int64(), pa.string(), pa.int64(), pa.int32()] + [pa.string()] * CELLS + [pa.string()]
    schema = pa.schema(list(zip(names, types)))

    def flush(cols):
        return pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(cols, types)], schema=schema)

    cols = [[] for _ in names]
    for batch in batches:
        ids = batch.column("file_id").to_pylist()
        paths = batch.column("path").to_pylist()
        contents = batch.column("content")
        for i in range(batch.num_rows):
            content = contents[i].as_py()
            for r, w, values, error in _rows_or_error(content or b""):
                for j, v in enumerate([ids[i], paths[i], r, w] + values + [error]):
                    cols[j].append(v)
                if len(cols[0]) >= 8192:
                    yield flush(cols)
                    cols = [[] for _ in names]
    if cols[0]:
        yield flush(cols)


def read_workbook_folder(spark: SparkSession, path: str) -> DataFrame:
    """A folder of workbooks as a binary file table ``(file_id, path, modified_at, length, content)``."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(path)
    return files.select(
        F.xxhash64("path").alias("file_id"),
        "path",
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        "length",
        "content",
    )


def decode_workbooks(files: DataFrame, partitions: int | None = None) -> DataFrame:
    """Decode every workbook of a binary file table, one task per group of files.

    The result has one row per data row, one without ``sheet_row`` per file
    that has no data rows, and one per unreadable file (``error`` set, no
    cells).  ``partitions`` spreads
    the files over that many tasks first, for tables stored in a few
    large files.
    """
    # Ship this module's decoder by value, so executors need no install of the package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    src = files.select("file_id", "path", "content")
    if partitions:
        src = src.repartition(partitions, "file_id")
    return src.mapInArrow(_decode_batches, DECODED_SCHEMA)


def workbook_rows(decoded: DataFrame) -> DataFrame:
    """Data rows of readable workbooks: ``path, sheet_row, width, c0..c11``."""
    return decoded.where(F.col("sheet_row").isNotNull()).select(*ROW_COLUMNS)


def unreadable_files(decoded: DataFrame) -> DataFrame:
    """Files that could not be decoded: ``file_id, path``."""
    return decoded.where(F.col("error").isNotNull()).select("file_id", "path")
