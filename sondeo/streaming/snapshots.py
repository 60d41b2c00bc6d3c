"""Versioned table snapshots for ``foreachBatch`` sinks.

Parquet has no MERGE, so each micro-batch writes a complete new version of
its tables under ``<root>/v=<batch_id>/<table>`` and then publishes it by
writing a one-row marker under ``<root>/_published``. Readers use the newest
published version only. A micro-batch that is replayed after a failure
(same ``batch_id``) rebuilds the same version from the previous published
one and overwrites it, so retries are idempotent, and a crash between the
table writes and the marker leaves the previous version in force.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class SnapshotStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def _markers(self) -> str:
        return f"{self.root}/_published"

    def path(self, version: int, table: str) -> str:
        return f"{self.root}/v={version}/{table}"

    def published(self, before: int | None = None) -> int | None:
        """Newest published version (strictly below ``before`` if given)."""
        try:
            markers = self.spark.read.schema("version long").json(self._markers)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        if before is not None:
            markers = markers.where(F.col("version") < before)
        return markers.agg(F.max("version")).first()[0]

    def read(self, table: str, version: int | None = None) -> DataFrame | None:
        version = self.published() if version is None else version
        if version is None:
            return None
        return self.spark.read.parquet(self.path(version, table))

    def write(self, df: DataFrame, version: int, table: str) -> DataFrame:
        """Write one table of a version and return it read back, so later
        steps start from the written files instead of recomputing."""
        df.write.mode("overwrite").parquet(self.path(version, table))
        return self.spark.read.parquet(self.path(version, table))

    def publish(self, version: int) -> None:
        marker = self.spark.range(1).select(F.lit(version).cast("long").alias("version"))
        marker.coalesce(1).write.mode("overwrite").json(f"{self._markers}/v={version}")
