"""Drop-folder jobs: discovery, audit, CSV ingest, workbooks and the full
batch run.

The folder is given as the ``drop_files`` table (one row per file with its
text) under ``base``; the run time defaults to the newest file's time so a
re-run over an unchanged folder stamps the same ``_ingest_ts``.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from sondeo import spec
from sondeo.operators import metrics, profile, responses
from sondeo.session import read_table, stored, work_dir
from sondeo.sinks import report, workbooks
from sondeo.sources import drops, xlsx


def _files(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "drop_files")


def discover_drop_files(spark: SparkSession, base: str) -> DataFrame:
    return drops.discover_drop_files(_files(spark, base))


def audit_drop_files(spark: SparkSession, base: str) -> DataFrame:
    return drops.audit_drop_files(_files(spark, base))


def ingest_drop_folder(spark: SparkSession, base: str) -> DataFrame:
    files = _files(spark, base)
    return drops.ingest_drop_files(files, drops.run_clock(files))


def read_xlsx_drops(spark: SparkSession, base: str) -> DataFrame:
    """Raw rows of the workbooks in ``drop_workbooks``."""
    files = read_table(spark, base, "drop_workbooks")
    return xlsx.read_workbooks(files, drops.run_clock(files))


def run_survey_batch(files: DataFrame, ingest_ts, out_dir: str, books: DataFrame | None = None) -> dict[str, str]:
    """CSV drops, and workbooks if given, to every output under ``out_dir``:

    - ``audit``: one row per file with its delimiter, header and status;
    - ``raw``: parsed rows with lineage, partitioned by ``_batch_id``;
    - ``clean`` and ``quarantine``: the two layers (Parquet);
    - ``calidad.xlsx``: nulls per clean column and quarantine reasons;
    - ``informe``: the Markdown summary report.

    Each layer is replaced as a whole. Returns the paths written.
    """
    spark = files.sparkSession
    paths = {k: os.path.join(out_dir, k) for k in ("audit", "raw", "clean", "quarantine", "informe")}
    paths["calidad"] = os.path.join(out_dir, "calidad.xlsx")

    parsed = drops.parse_drop_files(files)
    if books is not None:
        parsed = parsed.unionByName(xlsx.parse_workbooks(books))
    parsed = parsed.persist(StorageLevel.MEMORY_AND_DISK)
    drops.audit_rows(parsed).write.mode("overwrite").parquet(paths["audit"])
    rows = drops.data_rows(parsed, ingest_ts)
    rows.write.mode("overwrite").partitionBy("_batch_id").parquet(paths["raw"])
    parsed.unpersist()

    # The schema is given, since a folder of rejected files leaves no raw file, and batch names such as 007 are text.
    raw = spark.read.schema(rows.schema).parquet(paths["raw"]).select(*drops.ROW_COLUMNS, "_source_file", "_ingest_ts", "_batch_id", "_row_no")
    validated = responses.validated_responses(raw).persist(StorageLevel.MEMORY_AND_DISK)
    responses.clean_layer(validated).write.mode("overwrite").parquet(paths["clean"])
    responses.quarantine_layer(validated).write.mode("overwrite").parquet(paths["quarantine"])
    validated.unpersist()

    clean = spark.read.parquet(paths["clean"])
    quarantine = spark.read.parquet(paths["quarantine"])
    reasons = metrics.quarantine_summary(quarantine)
    workbooks.write_quality_report(workbooks.quality_report_rows(metrics.null_counts(clean), reasons), paths["calidad"])
    kpi = metrics.kpi_from_layers(clean, quarantine)
    lines = report.summary_report_lines(kpi, metrics.score_distribution(clean), metrics.monthly_trend(clean), reasons)
    report.write_report(lines, paths["informe"])
    return paths


def convert_drops_to_workbooks(files: DataFrame, ingest_ts, out_dir: str) -> DataFrame:
    """Every accepted CSV drop, typed for export and written as workbooks
    (rows and column profile), in one job over all files; returns the
    manifest."""
    typed = responses.normalize_export(drops.ingest_drop_files(files, ingest_ts))
    return workbooks.export_batch_workbooks(typed, out_dir)


def convert_csv_drops(spark: SparkSession, base: str) -> DataFrame:
    """The CSV files of the drop folder converted to workbooks in a fresh
    folder under the checkpoint root; returns the manifest."""
    files = _files(spark, base)
    return convert_drops_to_workbooks(files, drops.run_clock(files), work_dir(spark, "converted"))


def survey_batch_run(spark: SparkSession, base: str) -> DataFrame:
    """Run the whole batch into a fresh folder under the checkpoint root and
    return the clean layer it wrote."""
    files = _files(spark, base)
    paths = run_survey_batch(files, drops.run_clock(files), work_dir(spark, "survey-run"))
    return spark.read.parquet(paths["clean"])


def full_survey_run(spark: SparkSession, base: str) -> DataFrame:
    """The batch run over CSV drops and survey workbooks together, so that a key's latest version wins wherever it came from."""
    files, books = _files(spark, base), read_table(spark, base, "drop_workbooks")
    clock = drops.run_clock(files.select("modification_time").unionByName(books.select("modification_time")))
    paths = run_survey_batch(files, clock, work_dir(spark, "full-run"), books)
    return spark.read.parquet(paths["clean"])


def _typed(spark: SparkSession, base: str) -> DataFrame:
    return responses.normalize_export(read_table(spark, base, "survey_raw"))


def column_profile(spark: SparkSession, base: str) -> DataFrame:
    return profile.column_profile(_typed(spark, base))


def column_profile_approx(spark: SparkSession, base: str) -> DataFrame:
    return profile.column_profile_approx(_typed(spark, base))


def column_widths(spark: SparkSession, base: str) -> DataFrame:
    return profile.column_widths(_typed(spark, base))


def export_batch_workbooks(spark: SparkSession, base: str) -> DataFrame:
    """Write every batch of the raw layer as workbooks into a fresh folder
    under the checkpoint root; return the manifest."""
    return workbooks.export_batch_workbooks(_typed(spark, base), work_dir(spark, "workbooks"))


def quality_report_workbook(spark: SparkSession, base: str) -> DataFrame:
    """Write the quality workbook into a fresh folder under the checkpoint
    root and return its rows."""
    raw = read_table(spark, base, "survey_raw")
    validated = responses.validated_responses(raw)
    rows = workbooks.quality_report_rows(
        metrics.null_counts(responses.clean_layer(validated)),
        metrics.quarantine_summary(responses.quarantine_layer(validated)),
    )
    workbooks.write_quality_report(rows, os.path.join(work_dir(spark, "quality"), "calidad.xlsx"))
    return rows


def summary_report_markdown(spark: SparkSession, base: str) -> DataFrame:
    """The Markdown report lines of the raw layer, also written as a text
    file into a fresh folder under the checkpoint root."""
    folder = work_dir(spark, "report")
    # Each section uses some of these figures, so they are worked out once, from responses that are checked once.
    validated = responses.validated_responses(read_table(spark, base, "survey_raw"))
    validated = stored(validated.drop("comentario", "edad", "ticket", *spec.CATEGORY_COLUMNS), f"{folder}/validated")
    clean = responses.clean_layer(validated)
    lines = report.summary_report_lines(
        stored(metrics.kpi_summary_from_validated(validated), f"{folder}/kpi"),
        stored(metrics.score_distribution(clean).coalesce(1), f"{folder}/distribution"),
        stored(metrics.monthly_trend(clean), f"{folder}/trend"),
        stored(metrics.quarantine_summary(responses.quarantine_layer(validated)), f"{folder}/reasons"),
    )
    report.write_report(lines, os.path.join(folder, "informe"))
    return lines
