"""Reading the first sheet of .xlsx workbooks as survey rows.

Workbooks are read with ``binaryFile`` and decoded inside ``mapInPandas``,
in parallel across files, with the standard library (zipfile + a streaming
XML parser). Shared strings, inline strings, rich-text runs, sparse cells,
booleans and date styles (1900 and 1904 epochs) are handled. Every cell
becomes text, as the raw layer stores it: dates as ``yyyy-mm-dd HH:MM:SS``,
numbers in their shortest form, errors as null. Headers are trimmed and
lower-cased, missing canonical columns are null, and the reader null tokens
become null. A workbook that cannot be read gives an audit row and no data.
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sondeo.sources import drops

_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL_NS = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_ESCAPED = re.compile(r"_x([0-9A-Fa-f]{4})_")
# Built-in number formats that show dates or times.
_DATE_FORMAT_IDS = set(range(14, 23)) | {45, 46, 47}
_DATE_CODE = re.compile(r"(?<![\\\"])[dmyhs]", re.IGNORECASE)


def _unescape(s: str) -> str:
    return _ESCAPED.sub(lambda m: chr(int(m.group(1), 16)), s)


def _text_of(el) -> str:
    return "".join(t.text or "" for t in el.iter(f"{_NS}t"))


def _col_index(ref: str) -> int:
    n = 0
    for ch in ref:
        if ch.isalpha():
            n = n * 26 + (ord(ch.upper()) - 64)
        else:
            break
    return n - 1


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    book = ET.fromstring(z.read("xl/workbook.xml"))
    sheet = next(book.iter(f"{_NS}sheet"))
    rid = sheet.get(f"{_REL_NS}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{_PKG_REL_NS}Relationship"):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
    raise ValueError("first sheet not found")


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    try:
        styles = ET.fromstring(z.read("xl/styles.xml"))
    except KeyError:
        return set()
    custom = {}
    for fmt in styles.iter(f"{_NS}numFmt"):
        custom[int(fmt.get("numFmtId"))] = fmt.get("formatCode") or ""
    dated = set()
    xfs = styles.find(f"{_NS}cellXfs")
    if xfs is None:
        return dated
    for i, xf in enumerate(xfs.findall(f"{_NS}xf")):
        fid = int(xf.get("numFmtId") or 0)
        code = re.sub(r"\[[^\]]*\]|\"[^\"]*\"", "", custom.get(fid, ""))
        if fid in _DATE_FORMAT_IDS or (fid in custom and _DATE_CODE.search(code)):
            dated.add(i)
    return dated


def _serial_to_text(value: float, epoch1904: bool) -> str:
    base = dt.datetime(1904, 1, 1) if epoch1904 else dt.datetime(1899, 12, 30)
    if not epoch1904 and value < 60:  # the 1900 calendar counts a 29 February that never was
        value += 1
    stamp = base + dt.timedelta(days=value, microseconds=500)
    return stamp.replace(microsecond=0).isoformat(" ")


def _number_text(v: str) -> str:
    x = float(v)
    return str(int(x)) if x.is_integer() and abs(x) < 1e16 else repr(x)


def read_first_sheet(data: bytes) -> list[list[str | None]]:
    """All rows of the first sheet as text, padded to the widest row."""
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        names = set(z.namelist())
        shared: list[str] = []
        if "xl/sharedStrings.xml" in names:
            for _, el in ET.iterparse(io.BytesIO(z.read("xl/sharedStrings.xml"))):
                if el.tag == f"{_NS}si":
                    shared.append(_unescape(_text_of(el)))
                    el.clear()
        book = ET.fromstring(z.read("xl/workbook.xml"))
        pr = book.find(f"{_NS}workbookPr")
        epoch1904 = pr is not None and pr.get("date1904") in ("1", "true")
        dated = _date_styles(z)
        rows: list[list[str | None]] = []
        with z.open(_first_sheet_path(z)) as sheet:
            for _, el in ET.iterparse(sheet):
                if el.tag != f"{_NS}row":
                    continue
                row_no = int(el.get("r") or len(rows) + 1)
                cells: dict[int, str | None] = {}
                for pos, c in enumerate(el.findall(f"{_NS}c")):
                    ref = c.get("r")
                    idx = _col_index(ref) if ref else pos
                    t = c.get("t", "n")
                    v = c.find(f"{_NS}v")
                    if t == "inlineStr":
                        is_el = c.find(f"{_NS}is")
                        cells[idx] = _unescape(_text_of(is_el)) if is_el is not None else None
                    elif v is None or v.text is None or t == "e":
                        cells[idx] = None
                    elif t == "s":
                        cells[idx] = shared[int(v.text)]
                    elif t == "b":
                        cells[idx] = "True" if v.text.strip() == "1" else "False"
                    elif t == "str":
                        cells[idx] = _unescape(v.text)
                    elif t == "d":
                        cells[idx] = dt.datetime.fromisoformat(v.text).replace(tzinfo=None, microsecond=0).isoformat(" ")
                    elif int(c.get("s") or 0) in dated:
                        cells[idx] = _serial_to_text(float(v.text), epoch1904)
                    else:
                        cells[idx] = _number_text(v.text)
                while len(rows) < row_no - 1:
                    rows.append([])
                width = max(cells) + 1 if cells else 0
                rows.append([cells.get(i) for i in range(width)])
                el.clear()
    width = max((len(r) for r in rows), default=0)
    return [r + [None] * (width - len(r)) for r in rows]


def parse_workbook(path: str, data: bytes | None) -> Iterator[pd.DataFrame]:
    """Audit row, then data rows in chunks, for one workbook. Row 1 is the header, blank rows are skipped, and
    a record's number is its sheet row minus 1."""
    try:
        header, *body = read_first_sheet(bytes(data or b"")) or [[]]
    except Exception:  # files damaged in any way must not stop the others
        return drops.file_frames(path, drops.STATUS_UNREADABLE, None, [], [])
    numbers = [i for i, row in enumerate(body, 1) if any(row)]
    names = [(h or "").strip().lower() for h in header]
    return drops.file_frames(path, drops.STATUS_OK, None, names, [body[i - 1] for i in numbers], numbers)


def parse_workbooks(files: DataFrame) -> DataFrame:
    """Audit and data rows of every workbook, in the form of :func:`sondeo.sources.drops.parse_drop_files`. Excel lock files are left out."""
    lock_file = drops.file_name(F.col("path")).startswith("~$")
    return drops.parse_each(files.where(F.col("path").endswith(".xlsx") & ~lock_file), parse_workbook)


def read_xlsx_drops(spark: SparkSession, root: str, ingest_ts) -> DataFrame:
    """First sheet of every workbook under ``root`` (Excel lock files
    ``~$*`` skipped) as raw survey rows with lineage. Raises when no
    workbook is found."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.xlsx")
        .load(root)
        .where(~F.regexp_extract("path", r"([^/]*)$", 1).startswith("~$"))
        .select("path", "content")
    )
    if files.isEmpty():
        raise FileNotFoundError(f"no workbooks under {root}")
    return read_workbooks(files, ingest_ts)


def read_workbooks(files: DataFrame, ingest_ts) -> DataFrame:
    """The same for workbooks given as rows of ``path`` and ``content``."""
    return drops.data_rows(parse_workbooks(files), ingest_ts)
