"""Tables kept as a log of changes per document, merged on read.

Each batch adds the new rows of the documents it changed, and the list of those documents. A reader takes
all rows but those of documents that a later batch lists again, so a batch writes in proportion to what it changes.
Every ``COMPACT_EVERY`` batches the current rows are written as one base, from which later reads start. A batch counts once its marker is
written, last; repeated after a failure, it replaces its own files. Older files are left for the storage's own retention rules.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMPACT_EVERY = 20
#: The batch of the state before any change.
START = -1


class ChangeLog:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._tables: dict[int, list[str]] = {}

    def markers(self, before: int | None = None) -> list:
        """Published batches in order, and whether each holds a base."""
        try:
            found = self.spark.read.schema("batch long, compacted boolean, tables array<string>").json(f"{self.root}/published")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        return [m for m in found.orderBy("batch").collect() if before is None or m.batch < before]

    def _folders(self, table: str, before: int | None, also: int | None) -> list[str]:
        folders = []
        for m in self.markers(before):
            if m.compacted:
                folders = [f"{self.root}/batch={m.batch}/base/{table}"] if table in m.tables else []
            elif table in m.tables:
                folders.append(f"{self.root}/batch={m.batch}/{table}")
        return folders + ([f"{self.root}/batch={also}/{table}"] if also is not None else [])

    def read(self, table: str, before: int | None = None, also: int | None = None) -> DataFrame | None:
        """Current rows of a table: as of the last published batch, or of the last one before ``before``.

        ``also`` adds a batch that is written but not published yet.
        """
        folders = self._folders(table, before, also)
        if not folders:
            return None
        rows = self.spark.read.parquet(*[f"{x}/rows" for x in folders])
        listed = self.spark.read.parquet(*[f"{x}/paths" for x in folders])
        again = listed.groupBy("path").agg(F.max("batch").alias("newest"), F.count(F.lit(1)).alias("n")).where("n > 1")
        stale = (rows["path"] == again["path"]) & (rows["batch"] < again["newest"])
        return rows.join(again, stale, "left_anti").drop("batch")

    def write(self, table: str, batch: int, rows: DataFrame, paths: DataFrame) -> DataFrame:
        """Replace all rows of the documents ``paths`` by ``rows``, which have a ``path`` too. Gives the written rows."""
        folder, at = f"{self.root}/batch={batch}/{table}", F.lit(batch).cast("long").alias("batch")
        rows.select("*", at).write.mode("overwrite").parquet(f"{folder}/rows")
        paths.select("path", at).distinct().write.mode("overwrite").parquet(f"{folder}/paths")
        self._tables.setdefault(batch, []).append(table)
        return self.written(table, batch)

    def written(self, table: str, batch: int) -> DataFrame:
        """The rows that a batch added."""
        return self.spark.read.parquet(f"{self.root}/batch={batch}/{table}/rows").drop("batch")

    def publish(self, batch: int) -> None:
        earlier, tables = self.markers(before=batch), sorted(set(self._tables.pop(batch, [])))
        since_base = [m.compacted for m in reversed(earlier)]
        compacted = (since_base.index(True) if True in since_base else len(since_base)) + 1 >= COMPACT_EVERY
        if compacted:
            at = F.lit(batch).cast("long").alias("batch")
            known = sorted({t for m in earlier for t in m.tables} | set(tables))
            for table in known:
                current = self.read(table, batch, batch if table in tables else None)
                folder = f"{self.root}/batch={batch}/base/{table}"
                current.select("*", at).write.mode("overwrite").parquet(f"{folder}/rows")
                current.select("path", at).distinct().write.mode("overwrite").parquet(f"{folder}/paths")
            tables = known
        marker = self.spark.createDataFrame([(batch, compacted, tables)], "batch long, compacted boolean, tables array<string>")
        marker.coalesce(1).write.mode("overwrite").json(f"{self.root}/published/batch={batch}")
