"""CSV drop sniffing, parsing and auditing on files built by the test.

All file contents here are made up for the test; some are deliberately
malformed.
"""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from sondeo import spec
from sondeo.sources import drops

HEADER = ["fecha", "id_respuesta", "canal", "producto", "satisfaccion", "comentario", "tienda", "agente"]
ROWS = [
    ["03/11/2025", "R1", "web", "Fibra", "8", 'Dijo "hola"; y, luego|adiós\tfin', "Tienda Central", "Agente 1"],
    ["2025-11-13", "R2", "app", "Seguro", "NA", "", "Tienda Sur", ""],
]
RUN = dt.datetime(2026, 1, 5, 6, 0)


def _csv(delimiter: str, header=HEADER, rows=ROWS, newline="\n") -> str:
    def cell(v: str) -> str:
        needs = any(ch in v for ch in [delimiter, '"', "\n", ";", ",", "\t", "|"])
        return '"' + v.replace('"', '""') + '"' if needs else v

    lines = [delimiter.join(cell(h) for h in header)] + [delimiter.join(cell(v) for v in r) for r in rows]
    return newline.join(lines) + newline


@pytest.fixture(scope="module")
def files(spark):
    made = {
        "d/semi.csv": _csv(";"),
        "d/comma.csv": _csv(","),
        "d/tab.csv": _csv("\t"),
        "d/pipe.csv": _csv("|", newline="\r\n"),
        "d/bom.csv": "\ufeff" + _csv(";"),
        "d/upper.csv": _csv(";", header=[" FECHA ", *HEADER[1:]]),
        "d/reordered.csv": _csv(",", header=HEADER[::-1], rows=[r[::-1] for r in ROWS]),
        "d/extras.csv": _csv(";", header=HEADER + ["edad"], rows=[r + ["45 años"] for r in ROWS]),
        "d/short_row.csv": _csv(";", rows=[ROWS[0], ROWS[1][:3]]),
        "d/no_agent.csv": _csv(";", header=HEADER[:-1], rows=[r[:-1] for r in ROWS]),
        "d/header_only.csv": ";".join(HEADER) + "\n",
        "d/single_column.csv": "respuestas\n1\n2\n",
        "d/empty.csv": "",
        "d/too_long.csv": _csv(";", rows=[ROWS[0] + ["extra"]]),
        "d/blank_lines.csv": _csv(";").replace("\n", "\n\n   \n", 1),
        "d/notes.txt": "léeme",
        "d/book.xlsx": None,
        "d/~$book.xlsx": None,
    }
    rows = [(p, dt.datetime(2026, 1, 1), len(c or ""), c) for p, c in made.items()]
    return spark.createDataFrame(rows, "path string, modification_time timestamp_ntz, length bigint, content string")


def test_audit(files):
    audit = {r.path: r for r in drops.audit_drop_files(files).collect()}
    assert audit["d/semi.csv"].delimiter == ";" and audit["d/semi.csv"].status == "ok"
    assert audit["d/comma.csv"].delimiter == ","
    assert audit["d/tab.csv"].delimiter == "\t"
    assert audit["d/pipe.csv"].delimiter == "|"
    assert audit["d/bom.csv"].header[0] == "fecha"
    assert audit["d/upper.csv"].status == "ok"
    assert audit["d/no_agent.csv"].status == "faltan_columnas" and audit["d/no_agent.csv"].missing == ["agente"]
    assert audit["d/no_agent.csv"].n_records == 2
    for name in ("header_only", "single_column", "empty", "too_long"):
        r = audit[f"d/{name}.csv"]
        assert (r.status, r.delimiter, r.header, r.n_records) == ("sin_separador", None, [], 0), name
    assert audit["d/blank_lines.csv"].n_records == 2
    assert "d/notes.txt" not in audit and "d/book.xlsx" not in audit


def test_rows_are_identical_across_layouts(files):
    rows = drops.ingest_drop_files(files, RUN)
    ok = ["semi", "comma", "tab", "pipe", "bom", "upper", "reordered", "extras"]
    values = {}
    for name in ok:
        got = rows.where(F.col("_source_file") == f"{name}.csv").orderBy("_row_no").select(*spec.CANONICAL).collect()
        values[name] = [tuple(r) for r in got]
    first = values["semi"]
    assert all(v == first for v in values.values()), values
    assert first[0][5] == 'Dijo "hola"; y, luego|adiós\tfin'
    assert first[1][4] is None and first[1][5] is None and first[1][7] is None


def test_lineage_and_padding(files):
    rows = drops.ingest_drop_files(files, RUN)
    short = rows.where(F.col("_batch_id") == "short_row").orderBy("_row_no").collect()
    assert [r._row_no for r in short] == [1, 2]
    assert short[1].satisfaccion is None and short[1].canal == "app"
    assert {r._ingest_ts for r in rows.collect()} == {RUN}
    extras = rows.where(F.col("_batch_id") == "extras").first()
    assert extras.edad == "45 años" and extras.ticket is None
    bad = {"no_agent", "header_only", "single_column", "empty", "too_long"}
    assert not bad & {r._batch_id for r in rows.collect()}


def test_discover(files):
    found = {r.path: r for r in drops.discover_drop_files(files).collect()}
    assert "d/book.xlsx" in found and found["d/book.xlsx"].kind == "xlsx"
    assert "d/~$book.xlsx" not in found and "d/notes.txt" not in found
    assert found["d/semi.csv"].batch_id == "semi" and found["d/semi.csv"].file_name == "semi.csv"


def test_read_drop_folder_from_storage(spark, scratch):
    import os

    # Made-up drop folder with a CSV in a sub-folder and an Excel lock file.
    os.makedirs(os.path.join(scratch, "drops", "2025", "11"))
    with open(os.path.join(scratch, "drops", "2025", "11", "lote 1.csv"), "w", encoding="utf-8") as f:
        f.write(_csv(";"))
    with open(os.path.join(scratch, "drops", "~$lote.xlsx"), "wb") as f:
        f.write(b"lock")
    files = drops.read_drop_folder(spark, os.path.join(scratch, "drops"))
    found = {r.path: r for r in files.collect()}
    assert set(found) == {"2025/11/lote 1.csv", "~$lote.xlsx"}
    assert found["~$lote.xlsx"].content is None
    rows = drops.ingest_drop_files(files, RUN).collect()
    assert [r._source_file for r in rows] == ["lote 1.csv", "lote 1.csv"]
    assert [r.id_respuesta for r in rows] == ["R1", "R2"]
    assert [r.path for r in drops.discover_drop_files(files).collect()] == ["2025/11/lote 1.csv"]


@pytest.mark.parametrize(("text", "delimiter"), [('a;b\n1;"x\ny"\n', ";"), ('a;b\n1;"x\ny\n', None), ('a;b\n1;"x""', None), ('a,b\n1,x"', ",")])
def test_a_quote_must_be_closed(text, delimiter):
    assert drops.sniff(text)[0] == delimiter


def test_each_file_is_parsed_on_its_own(spark, files):
    drops.parse_drop_files(files).createOrReplaceTempView("parsed_drops")
    plan = "\n".join(r[0] for r in spark.sql("EXPLAIN SELECT * FROM parsed_drops").collect())
    assert re.search(r"FlatMapGroupsInPandas \[path#\d+\]", plan), plan
