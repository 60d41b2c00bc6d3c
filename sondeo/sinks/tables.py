"""Writing layers as tables: replace a named table or a path, whole."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, target: str, partition_by: list[str] | None = None, fmt: str = "parquet", location: str | None = None) -> None:
    """Replace ``target`` with ``df``. A target containing '/' or ':' is a
    path; anything else is a catalog table name (``saveAsTable``), so the
    layers can live in any catalog the session is configured with, with its files at ``location`` if that is given."""
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if location:
        writer = writer.option("path", location)
    if "/" in target or ":" in target:
        writer.save(target)
    else:
        writer.saveAsTable(target)
