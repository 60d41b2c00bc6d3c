"""Workbook writer and reader: exact round trip, and a hand-written
workbook (shared strings, sparse cells, a date style) read back."""

from __future__ import annotations

import datetime as dt
import io
import os
import zipfile

import pandas as pd

from sondeo.plans.ingest import run_survey_batch
from sondeo.sinks.xlsx import write_workbook
from sondeo.sources.xlsx import parse_workbook, read_first_sheet


def test_round_trip(scratch):
    # Made-up cell values, including XML-hostile characters.
    frame = pd.DataFrame({
        "Fecha ": ["03/11/2025", None, "2025-01-01"],
        "id_respuesta": ["007", "R2", "_x0041_ literal"],
        "comentario": ['a <b> & "c"\nline', "ctrl\x01char", ""],
        "n": [1, 2, 3],
        "when": [pd.Timestamp("2025-01-02 03:04:05"), pd.NaT, pd.Timestamp("2025-01-03")],
    })
    path = os.path.join(scratch, "t.xlsx")
    write_workbook(path, [("Encuestas", frame, {"id_respuesta": 12}), ("Otra", frame.head(1), None)])
    rows = read_first_sheet(open(path, "rb").read())
    assert rows[0] == ["Fecha ", "id_respuesta", "comentario", "n", "when"]
    assert rows[1] == ["03/11/2025", "007", 'a <b> & "c"\nline', "1", "2025-01-02 03:04:05"]
    assert rows[2] == [None, "R2", "ctrl\x01char", "2", None]
    assert rows[3] == ["2025-01-01", "_x0041_ literal", "", "3", "2025-01-03 00:00:00"]


def _hand_written_workbook() -> bytes:
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    parts = {
        "[Content_Types].xml": "<Types/>",
        "xl/workbook.xml": f'<workbook {ns} xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
        '<workbookPr date1904="0"/><sheets><sheet name="Hoja" sheetId="1" r:id="rId7"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
        '<Relationship Id="rId7" Type="worksheet" Target="worksheets/data.xml"/></Relationships>',
        "xl/sharedStrings.xml": f"<sst {ns}><si><t>Fecha</t></si><si><t>ID_Respuesta</t></si>"
        "<si><r><t>Te</t></r><r><t>léfono</t></r></si><si><t>N/A</t></si></sst>",
        "xl/styles.xml": f'<styleSheet {ns}><numFmts><numFmt numFmtId="164" formatCode="dd/mm/yyyy"/></numFmts>'
        '<cellXfs><xf numFmtId="0"/><xf numFmtId="164"/></cellXfs></styleSheet>',
        "xl/worksheets/data.xml": f"<worksheet {ns}><sheetData>"
        '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="D1" t="inlineStr"><is><t>canal</t></is></c></row>'
        '<row r="3"><c r="A3" s="1"><v>45964</v></c><c r="B3"><v>7</v></c><c r="D3" t="s"><v>2</v></c></row>'
        '<row r="4"><c r="B4" t="s"><v>3</v></c><c r="D4" t="b"><v>1</v></c></row>'
        "</sheetData></worksheet>",
    }
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, text in parts.items():
            z.writestr(name, text)
    return buf.getvalue()


def test_hand_written_workbook():
    rows = read_first_sheet(_hand_written_workbook())
    assert rows[0] == ["Fecha", "ID_Respuesta", None, "canal"]
    assert rows[1] == [None, None, None, None]
    assert rows[2] == [(dt.date(1899, 12, 30) + dt.timedelta(days=45964)).isoformat() + " 00:00:00", "7", None, "Teléfono"]
    assert rows[3] == [None, "N/A", None, "True"]
    audit, out = parse_workbook("x/lote.xlsx", _hand_written_workbook())
    assert audit.loc[0, ["path", "status", "n_records"]].tolist() == ["x/lote.xlsx", "ok", 2]
    assert list(out["id_respuesta"]) == ["7", None]
    assert list(out["canal"]) == ["Teléfono", "True"]
    assert list(out["agente"]) == [None, None]
    assert list(out["_row_no"]) == [2, 3]


def _sheet(cells: str, epoch1904: bool = False) -> bytes:
    """The hand-written workbook with other cells below its header."""
    buf = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(_hand_written_workbook())) as old, zipfile.ZipFile(buf, "w") as new:
        for name in old.namelist():
            text = old.read(name).decode()
            if name.endswith("data.xml"):
                text = text[: text.index('<row r="3">')] + f'<row r="2">{cells}</row></sheetData></worksheet>'
            new.writestr(name, text.replace('date1904="0"', 'date1904="1"') if epoch1904 else text)
    return buf.getvalue()


def test_cell_kinds():
    cells = '<c s="1"><v>1</v></c><c><v>7.50</v></c><c t="e"><v>#REF!</v></c><c s="1"><v>61.5</v></c><c><v>1234567890123456</v></c><c t="d"><v>2025-02-03T04:05:06</v></c>'
    texts = ["7.5", None, "1900-03-01 12:00:00", "1234567890123456", "2025-02-03 04:05:06"]
    assert read_first_sheet(_sheet(cells))[1] == ["1900-01-01 00:00:00", *texts]
    assert read_first_sheet(_sheet(cells, epoch1904=True))[1][0] == "1904-01-02 00:00:00"


def test_damaged_workbooks_give_an_audit_row():
    bad_number = _sheet("<c><v>x</v></c>")
    for data in (None, b"", b"not a workbook", _hand_written_workbook()[:400], bad_number):
        (audit,) = parse_workbook("a.xlsx", data)
        assert audit["status"].tolist() == ["ilegible"]


def test_workbooks_and_csv_files_in_one_run(spark, scratch):
    header = "fecha;id_respuesta;canal;producto;satisfaccion;comentario;tienda;agente"
    stamp = dt.datetime(2025, 1, 5)
    files = [("a.csv", f"{header}\n2025-01-01;7;csv;p;5;;t;a\n2025-01-01;8;csv;p;5;;t;a", stamp), ("bad.csv", "x", stamp)]
    row = '<c s="1"><v>45658</v></c><c><v>7</v></c><c/><c t="inlineStr"><is><t>Libro</t></is></c>'
    books = [("b.xlsx", _sheet(row), stamp), ("~$b.xlsx", b"lock", stamp), ("c.xlsx", b"damaged", stamp)]
    files = spark.createDataFrame(files, "path string, content string, modification_time timestamp_ntz")
    books = spark.createDataFrame(books, "path string, content binary, modification_time timestamp_ntz")
    paths = run_survey_batch(files, stamp, scratch, books)
    assert {(r.path, r.status) for r in spark.read.parquet(paths["audit"]).collect()} == {
        ("a.csv", "ok"), ("bad.csv", "sin_separador"), ("b.xlsx", "ok"), ("c.xlsx", "ilegible")
    }
    clean = {(r.id_respuesta, r.canal, r.fecha, r._row_no) for r in spark.read.parquet(paths["clean"]).collect()}
    assert clean == {("7", "libro", dt.datetime(2025, 1, 1), 1), ("8", "csv", dt.datetime(2025, 1, 1), 2)}
