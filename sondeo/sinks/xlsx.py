"""Writing .xlsx workbooks with the standard library (zipfile + XML).

Used inside tasks (``applyInPandas``): one call writes one workbook from a
few pandas frames. Text goes in as inline strings, numbers as numbers,
timestamps as Excel serial numbers with a date-time style. Characters that
XML 1.0 cannot hold are written with the OOXML ``_xHHHH_`` escape, which
:mod:`sondeo.sources.xlsx` reads back.
"""

from __future__ import annotations

import datetime as dt
import math
import re
import zipfile
from xml.sax.saxutils import escape

import pandas as pd

_EPOCH = dt.datetime(1899, 12, 30)
_ILLEGAL_XML = re.compile("[\x00-\x08\x0b\x0c\x0e-\x1f\ufffe\uffff]|_x[0-9A-Fa-f]{4}_")
DATETIME_STYLE = 1  # index into cellXfs below: built-in number format 22


def column_letter(i: int) -> str:
    """0-based column index to 'A', 'B', ..., 'AA'."""
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def _escape_text(s: str) -> str:
    def repl(m: re.Match) -> str:
        t = m.group(0)
        if t.startswith("_x"):
            return "_x005F_" + t[1:]
        return f"_x{ord(t):04X}_"

    return escape(_ILLEGAL_XML.sub(repl, s))


def _cell(ref: str, v) -> str:
    if v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NaT:
        return ""
    if isinstance(v, bool):
        return f'<c r="{ref}" t="b"><v>{int(v)}</v></c>'
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        serial = (pd.Timestamp(v).to_pydatetime().replace(tzinfo=None) - _EPOCH).total_seconds() / 86400.0
        return f'<c r="{ref}" s="{DATETIME_STYLE}"><v>{serial!r}</v></c>'
    if isinstance(v, (int,)) or (hasattr(v, "dtype") and str(getattr(v, "dtype", "")).startswith("int")):
        return f'<c r="{ref}"><v>{int(v)}</v></c>'
    if isinstance(v, float):
        if math.isinf(v):
            return f'<c r="{ref}" t="inlineStr"><is><t>{"inf" if v > 0 else "-inf"}</t></is></c>'
        return f'<c r="{ref}"><v>{v!r}</v></c>'
    return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{_escape_text(str(v))}</t></is></c>'


def _sheet_xml(out, frame: pd.DataFrame, widths: dict[str, int] | None) -> None:
    out.write(b'<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n')
    out.write(b'<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">')
    cols = list(frame.columns)
    if widths:
        out.write(b"<cols>")
        for i, c in enumerate(cols):
            if c in widths:
                out.write(f'<col min="{i + 1}" max="{i + 1}" width="{widths[c]}" customWidth="1"/>'.encode())
        out.write(b"</cols>")
    out.write(b"<sheetData>")
    header = "".join(_cell(f"{column_letter(i)}1", str(c)) for i, c in enumerate(cols))
    out.write(f'<row r="1">{header}</row>'.encode())
    letters = [column_letter(i) for i in range(len(cols))]
    for r, values in enumerate(frame.itertuples(index=False, name=None), start=2):
        cells = "".join(_cell(f"{letters[i]}{r}", v) for i, v in enumerate(values))
        out.write(f'<row r="{r}">{cells}</row>'.encode("utf-8"))
    out.write(b"</sheetData></worksheet>")


_CONTENT_TYPES = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
    '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
    '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
    '<Default Extension="xml" ContentType="application/xml"/>'
    '<Override PartName="/xl/workbook.xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
    '<Override PartName="/xl/styles.xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.styles+xml"/>'
    "{sheets}</Types>"
)
_SHEET_TYPE = (
    '<Override PartName="/xl/worksheets/sheet{n}.xml" '
    'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
)
_ROOT_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
    '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument" Target="xl/workbook.xml"/>'
    "</Relationships>"
)
_STYLES = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
    '<styleSheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
    '<fonts count="1"><font><sz val="11"/><name val="Calibri"/></font></fonts>'
    '<fills count="1"><fill><patternFill patternType="none"/></fill></fills>'
    '<borders count="1"><border/></borders>'
    '<cellStyleXfs count="1"><xf numFmtId="0" fontId="0" fillId="0" borderId="0"/></cellStyleXfs>'
    '<cellXfs count="2"><xf numFmtId="0" fontId="0" fillId="0" borderId="0" xfId="0"/>'
    '<xf numFmtId="22" fontId="0" fillId="0" borderId="0" xfId="0" applyNumberFormat="1"/></cellXfs>'
    "</styleSheet>"
)


def write_workbook(path: str, sheets: list[tuple[str, pd.DataFrame, dict[str, int] | None]]) -> None:
    """Write sheets ``(name, frame, column widths)`` to ``path``."""
    with zipfile.ZipFile(path, "w", compression=zipfile.ZIP_DEFLATED) as z:
        z.writestr(
            "[Content_Types].xml",
            _CONTENT_TYPES.format(sheets="".join(_SHEET_TYPE.format(n=i + 1) for i in range(len(sheets)))),
        )
        z.writestr("_rels/.rels", _ROOT_RELS)
        z.writestr("xl/styles.xml", _STYLES)
        book = "".join(
            f'<sheet name="{escape(name)}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, (name, _, _) in enumerate(sheets)
        )
        z.writestr(
            "xl/workbook.xml",
            '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
            '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
            'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
            f"<sheets>{book}</sheets></workbook>",
        )
        rels = "".join(
            f'<Relationship Id="rId{i + 1}" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" '
            f'Target="worksheets/sheet{i + 1}.xml"/>'
            for i in range(len(sheets))
        )
        rels += (
            f'<Relationship Id="rId{len(sheets) + 1}" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/styles" '
            'Target="styles.xml"/>'
        )
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
            f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}</Relationships>',
        )
        for i, (_, frame, widths) in enumerate(sheets):
            with z.open(f"xl/worksheets/sheet{i + 1}.xml", "w", force_zip64=True) as out:
                _sheet_xml(out, frame, widths)
