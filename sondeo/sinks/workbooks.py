"""Workbook exports: one workbook per batch part, and the quality report.

Batch export is a grouped job: rows of a typed drop are numbered within
their batch in ``_row_no`` order (a range-partitioned numbering that splits
a huge batch across tasks), cut into parts of at most 1,048,575 rows, and
each (batch, part) group is written by one task with ``applyInPandas``
together with the batch's column profile and widths (a ``cogroup``). The
job returns the manifest of written files. ``out_dir`` is an
address on storage that every executor can write (see ``sondeo.storage``).
"""

from __future__ import annotations

import io
from urllib.parse import quote

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sondeo import spec
from sondeo.operators.ordering import number_rows
from sondeo.operators.profile import column_profile, column_widths
from sondeo.sinks.xlsx import write_workbook
from sondeo.storage import create

ROWS_SHEET = "Encuestas"
PROFILE_SHEET = "ResumenCalidad"
MANIFEST_SCHEMA = "_batch_id string, parte int, filas bigint, archivo string"
PROFILE_COLUMNS = ["columna", "dtype", "n_filas", "n_nulos", "pct_nulos", "n_distintos", "muestra_valores"]


def save_workbook(address: str, sheets: list) -> None:
    """Write a workbook to shared storage in one go."""
    data = io.BytesIO()
    write_workbook(data, sheets)
    with create(address) as out:
        out.write(data.getvalue())


def _writer(out_dir: str, columns: list[str]):
    def write(key, rows: pd.DataFrame, meta: pd.DataFrame) -> pd.DataFrame:
        batch, part = key[0], int(key[1])
        rows = rows.sort_values("_rn")[columns]
        profile = meta[meta["_kind"] == "profile"].sort_values("_ord")[PROFILE_COLUMNS]
        widths_rows = meta[meta["_kind"] == "width"]
        widths = dict(zip(widths_rows["columna"], widths_rows["ancho"].astype(int)))
        path = f"{out_dir.rstrip('/')}/{quote(batch, safe='')}__{part:03d}.xlsx"
        save_workbook(path, [(ROWS_SHEET, rows, widths), (PROFILE_SHEET, profile, None)])
        return pd.DataFrame([{"_batch_id": batch, "parte": part, "filas": len(rows), "archivo": path}])

    return write


def export_batch_workbooks(typed: DataFrame, out_dir: str, max_rows: int = spec.XLSX_MAX_DATA_ROWS) -> DataFrame:
    """Write each batch of a typed drop (see ``normalize_export``) as
    workbooks with sheets Encuestas and ResumenCalidad; return the manifest
    ``(_batch_id, parte, filas, archivo)``."""
    columns = list(typed.columns)
    numbered = number_rows(typed, ["_batch_id"], ["_row_no"], out_col="_rn")
    rows = numbered.withColumn("parte", ((F.col("_rn") - 1) / max_rows).cast("int") + 1)
    parts = rows.select(F.col("_batch_id").alias("_pb"), F.col("parte").alias("_pp")).distinct()
    profile = column_profile(typed).withColumn("_ord", F.array_position(F.array(*[F.lit(c) for c in spec.SURVEY_COLUMNS]), F.col("columna")))
    widths = column_widths(typed, [c for c in columns if c in spec.SURVEY_COLUMNS + spec.LINEAGE])
    meta = profile.select(
        "_batch_id", F.lit("profile").alias("_kind"), "_ord", *PROFILE_COLUMNS, F.lit(None).cast("int").alias("ancho")
    ).unionByName(
        widths.select(
            "_batch_id", F.lit("width").alias("_kind"), F.lit(None).cast("int").alias("_ord"), "columna",
            *[F.lit(None).cast(t).alias(c) for c, t in zip(PROFILE_COLUMNS[1:], ["string", "bigint", "bigint", "double", "bigint", "string"])],
            "ancho",
        )
    )
    meta = meta.join(parts, F.col("_batch_id") == F.col("_pb"), "inner").drop("_pb").withColumnRenamed("_pp", "parte")
    written = rows.groupBy("_batch_id", "parte").cogroup(meta.groupBy("_batch_id", "parte")).applyInPandas(
        _writer(out_dir, columns), MANIFEST_SCHEMA
    )
    return written


def quality_report_rows(null_counts: DataFrame, quarantine_summary: DataFrame) -> DataFrame:
    """The two sheets as rows ``(hoja, clave, n)``, each sorted by n."""
    nulls = null_counts.select(F.lit("nulos_por_campo").alias("hoja"), F.col("campo").alias("clave"), F.col("n_nulos").alias("n"))
    reasons = quarantine_summary.select(F.lit("quarantine_resumen").alias("hoja"), F.col("causa").alias("clave"), "n")
    return nulls.unionByName(reasons).orderBy("hoja", F.desc("n"), "clave")


def write_quality_report(report_rows: DataFrame, path: str) -> str:
    """Write the quality workbook from its (few) aggregated rows. An empty
    sheet keeps its header only."""
    rows = report_rows.toPandas()
    nulls = rows[rows["hoja"] == "nulos_por_campo"].rename(columns={"clave": "campo", "n": "n_nulos"})[["campo", "n_nulos"]]
    reasons = rows[rows["hoja"] == "quarantine_resumen"].rename(columns={"clave": "causa"})[["causa", "n"]]
    save_workbook(path, [("nulos_por_campo", nulls, None), ("quarantine_resumen", reasons, None)])
    return path
