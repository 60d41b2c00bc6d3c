"""Batch runs and exports on awkward folders and names."""

from __future__ import annotations

from datetime import datetime

import pandas as pd
from pyspark.sql import functions as F

from sondeo.corpus.site import natural_key
from sondeo.plans.ingest import run_survey_batch
from sondeo.sinks.workbooks import export_batch_workbooks
from sondeo.sources.xlsx import read_xlsx_drops

AT = datetime(2025, 1, 2)
HEADER = "fecha;id_respuesta;canal;producto;satisfaccion;comentario;tienda;agente\n"


def folder(spark, files: dict[str, str]):
    return spark.createDataFrame(
        [(f"drops/{name}", AT, len(text), text) for name, text in files.items()],
        "path string, modification_time timestamp_ntz, length long, content string",
    )


def test_batch_run_survives_a_folder_of_rejected_files(spark, scratch):
    paths = run_survey_batch(folder(spark, {"a.csv": "", "b.csv": "just words"}), AT, f"{scratch}/out")
    assert spark.read.parquet(paths["clean"]).count() == 0


def test_batch_names_stay_text(spark, scratch):
    row = "02/01/2025;R{0};web;p;7;;t;\n"
    files = {f"{n}.csv": HEADER + row.format(n) for n in ("007", "008")}
    paths = run_survey_batch(folder(spark, files), AT, f"{scratch}/out")
    assert sorted(r[0] for r in spark.read.parquet(paths["clean"]).select("_batch_id").collect()) == ["007", "008"]


def test_workbooks_of_similar_batches_are_apart(spark, scratch):
    from sondeo import spec

    names = ["x a", "x_a", "x/a"]
    rows = pd.DataFrame([{**dict.fromkeys(spec.SURVEY_COLUMNS, n), "_batch_id": n, "_row_no": 1} for n in names])
    spark.createDataFrame(rows).write.parquet(f"{scratch}/typed")
    manifest = export_batch_workbooks(spark.read.parquet(f"{scratch}/typed"), f"file://{scratch}/books").collect()
    assert len({r.archivo for r in manifest}) == 3
    found = read_xlsx_drops(spark, f"{scratch}/books", AT)
    assert sorted(r.canal for r in found.collect()) == sorted(names)


def test_numbers_of_any_length_are_ordered(spark):
    names = ["a2", "a10", "a" + "9" * 21, "a1" + "0" * 24, "b1"]
    frame = spark.createDataFrame([(n,) for n in reversed(names)], "n string")
    assert [r.n for r in frame.orderBy(natural_key(F.col("n"))).collect()] == names
