"""Survey drop folders: discovery, CSV sniffing and parsing, audit.

A drop folder is given as a table of files ``(path, modification_time,
length, content)``, one row per file with its text (null for workbooks),
or read from storage with :func:`read_drop_folder`. Each CSV is parsed in
one task (a file is the unit of parallelism: quoted fields may span lines,
so a file cannot be split). Files are groups of their own, so that a task
holds one file's text at a time, however many it parses. The delimiter is
sniffed per file: the first of ``;`` ``,`` tab ``|`` under which the file
parses into at least two columns and one record, where a record longer than
the header is an error and a shorter one is padded with nulls. The same pass
emits one audit row per file and the data rows, so a bad file is reported
and skipped without stopping the others.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sondeo import spec

ROW_COLUMNS = spec.SURVEY_COLUMNS
PARSED_SCHEMA = (
    "path string, _kind string, delimiter string, header array<string>, missing array<string>, "
    "n_records bigint, status string, _row_no bigint, "
    + ", ".join(f"{c} string" for c in ROW_COLUMNS)
)
STATUS_OK = "ok"
STATUS_NO_DELIMITER = "sin_separador"
STATUS_MISSING_COLUMNS = "faltan_columnas"
STATUS_UNREADABLE = "ilegible"
_NULL_TOKENS = frozenset(spec.NULL_TOKENS)
_ROWS_PER_CHUNK = 50_000
# A last line of our own: a quote left open would swallow it.
_END = "\x00end"


def _records(text: str, delimiter: str) -> list[list[str]]:
    """Records of a CSV text under one delimiter. Blank and white-space-only
    lines are skipped; a quote that is never closed is an error."""
    csv.field_size_limit(sys.maxsize)
    reader = csv.reader(io.StringIO(f"{text}\n{_END}", newline=""), delimiter=delimiter, quotechar='"', doublequote=True, strict=False)
    out = []
    for rec in reader:
        if not rec:
            continue
        if len(rec) == 1 and rec[0].strip(" \t") == "":
            continue
        out.append(rec)
    if out.pop() != [_END]:
        raise csv.Error("quote not closed")
    return out


def sniff(text: str | None) -> tuple[str | None, list[str], list[list[str]]]:
    """(delimiter, normalised header, data records) for the first delimiter
    that qualifies, else (None, [], [])."""
    if not text:
        return None, [], []
    if text.startswith("\ufeff"):
        text = text[1:]
    for d in spec.CSV_DELIMITERS:
        try:
            recs = _records(text, d)
        except csv.Error:
            continue
        if len(recs) < 2:
            continue
        header = recs[0]
        if len(header) < 2:
            continue
        body = recs[1:]
        if any(len(r) > len(header) for r in body):
            continue
        return d, [h.strip().lower() for h in header], body
    return None, [], []


def _value(v: str | None) -> str | None:
    return None if v is None or v in _NULL_TOKENS else v


def file_frames(path: str, status: str, delimiter: str | None, header: list[str], body: list[list], numbers=None) -> Iterator[pd.DataFrame]:
    """Audit row of one file, then its data rows in chunks if the file is accepted. Records are numbered from 1 unless ``numbers`` are given."""
    audit = {c: None for c in ["_row_no", *ROW_COLUMNS]}
    missing = [c for c in spec.CANONICAL if c not in header]
    audit.update(path=path, _kind="audit", delimiter=delimiter, header=header, missing=missing, n_records=len(body), status=status)
    yield pd.DataFrame([audit])
    if status != STATUS_OK:
        return
    numbers = numbers or range(1, len(body) + 1)
    positions = {}
    for i, name in enumerate(header):
        positions.setdefault(name, i)
    idx = [positions.get(c) for c in ROW_COLUMNS]
    for start in range(0, len(body), _ROWS_PER_CHUNK):
        chunk = body[start:start + _ROWS_PER_CHUNK]
        data = {
            c: [_value(r[i]) if i is not None and i < len(r) else None for r in chunk]
            for c, i in zip(ROW_COLUMNS, idx)
        }
        frame = pd.DataFrame(data).assign(
            path=path, _kind="row", delimiter=None, header=None, missing=None, n_records=None, status=None,
            _row_no=numbers[start:start + _ROWS_PER_CHUNK],
        )
        yield frame


def parse_file(path: str, text: str | None) -> Iterator[pd.DataFrame]:
    """Audit row, then data rows in chunks, for one CSV file."""
    delimiter, header, body = sniff(text)
    complete = all(c in header for c in spec.CANONICAL)
    status = STATUS_NO_DELIMITER if delimiter is None else STATUS_OK if complete else STATUS_MISSING_COLUMNS
    return file_frames(path, status, delimiter, header, body)


def parse_each(files: DataFrame, parse: Callable[[str, object], Iterator[pd.DataFrame]]) -> DataFrame:
    """Audit and data rows of every file (``path``, ``content``), tagged by ``_kind``."""
    cols = [f.split(" ")[0] for f in PARSED_SCHEMA.split(", ")]

    def parse_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                for frame in parse(path, content):
                    yield frame[cols]

    return files.select("path", "content").groupBy("path").applyInPandas(parse_files, PARSED_SCHEMA)


def csv_files(files: DataFrame) -> DataFrame:
    return files.where(F.col("path").endswith(".csv"))


def parse_drop_files(files: DataFrame) -> DataFrame:
    """Audit and data rows of every CSV file, tagged by ``_kind``."""
    return parse_each(csv_files(files), parse_file)


def file_name(path) -> F.Column:
    return F.regexp_extract(path, r"([^/]*)$", 1)


def audit_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("_kind") == "audit").select(
        "path", "delimiter", "header", "missing", "n_records", "status"
    )


def data_rows(parsed: DataFrame, ingest_ts) -> DataFrame:
    """Raw survey rows with lineage; ``ingest_ts`` is the run time, one value
    for the whole run."""
    rows = parsed.where(F.col("_kind") == "row")
    name = file_name(F.col("path"))
    return rows.select(
        *ROW_COLUMNS,
        name.alias("_source_file"),
        F.lit(ingest_ts).cast("timestamp_ntz").alias("_ingest_ts"),
        F.regexp_replace(name, r"\.[^.]*$", "").alias("_batch_id"),
        F.col("_row_no").cast("bigint"),
    )


def audit_drop_files(files: DataFrame) -> DataFrame:
    return audit_rows(parse_drop_files(files))


def ingest_drop_files(files: DataFrame, ingest_ts) -> DataFrame:
    return data_rows(parse_drop_files(files), ingest_ts)


def discover_drop_files(files: DataFrame) -> DataFrame:
    """CSV files and workbooks a run picks up; Excel lock files (``~$``) and
    other files are left out."""
    name = file_name(F.col("path"))
    kind = F.when(name.endswith(".csv"), "csv").when(name.endswith(".xlsx"), "xlsx")
    picked = files.where(kind.isNotNull() & ~(name.startswith("~$") & name.endswith(".xlsx")))
    return picked.select(
        "path",
        name.alias("file_name"),
        kind.alias("kind"),
        F.regexp_replace(name, r"\.[^.]*$", "").alias("batch_id"),
        F.col("modification_time").cast("timestamp_ntz").alias("modification_time"),
        "length",
    )


def read_drop_folder(spark: SparkSession, root: str) -> DataFrame:
    """A drop folder on storage as a files table, ``path`` relative to
    ``root``. CSV text is decoded as UTF-8; workbooks keep no text (read them
    with :mod:`sondeo.sources.xlsx`)."""
    raw = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    # binaryFile gives qualified URIs (file:/..., hdfs://host/...): keep what
    # follows the root folder's own path, matched literally.
    root_path = root.rstrip("/").split("://", 1)[-1]
    root_path = root_path.split(":", 1)[-1] if root_path.startswith("file:") else root_path
    start = F.instr(F.col("path"), F.lit(root_path + "/"))
    rel = F.expr(f"substring(path, instr(path, '{(root_path + '/').replace(chr(39), chr(39) * 2)}') + {len(root_path) + 1})")
    text = F.when(F.col("path").endswith(".csv"), F.decode("content", "UTF-8"))
    return raw.where(start > 0).select(
        rel.alias("path"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modification_time"),
        "length",
        text.alias("content"),
    )


def run_clock(files: DataFrame):
    """Default run time: when the newest file landed (one scalar aggregate),
    so re-running over an unchanged folder stamps the same time."""
    return files.agg(F.max("modification_time")).first()[0]
