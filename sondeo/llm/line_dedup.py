"""Drop lines that many documents share: boilerplate, licence lines, navigation.

A line's key is the line without white space at its ends and without case.
Keys found in at least ten documents lose all their lines, in every document.

``LineRuns`` keeps how many documents have each key, as runs of hashes sorted on
storage, for corpora that grow batch by batch. Keys known to be common form a
run of their own. A new batch is anti-joined with it, so settled keys cost
nothing more, and what is left becomes a run of level 0. When a level holds
``FAN`` runs, they are merged into one of the next level, and keys that have
become common move to the settled run. Each run is written once and never
changed.

Only DataFrame functions are used. Keys are compared by 128-bit hashes. Null and
empty texts have one empty line; empty lines always stay. Each row counts as a document.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sondeo.functions.binding import let
from sondeo.llm.repeats import keyed
from sondeo.llm.texts import materialize
from sondeo.session import read_table

SHARED_BY = 10
FAN = 2
BATCHES = 4
KEY = ["k1", "k2"]


def lines_of(text: Column | str) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_keys(text: Column | str) -> Column:
    """The hashes of each line's key; null for lines without one."""

    def hashed(line: Column) -> Column:
        key = F.translate(F.btrim(line, F.lit(" \t\n\x0b\f\r")), string.ascii_uppercase, string.ascii_lowercase)
        return let(key, lambda k: F.when(k != "", F.struct(F.xxhash64(k).alias("k1"), F.xxhash64(F.lit(1), k).alias("k2"))))

    return F.transform(lines_of(text), hashed)


def count_documents(docs: DataFrame, *by: Column) -> DataFrame:
    """How many documents have each line key: ``k1``, ``k2`` and ``n``."""
    keys = docs.select(*by, F.explode(F.array_distinct(line_keys("text"))).alias("key")).where("key is not null")
    return keys.select(*[c for c in keys.columns if c != "key"], "key.*").groupBy(*[c for c in keys.columns if c != "key"], *KEY).agg(
        F.count(F.lit(1)).alias("n")
    )


class LineRuns:
    """Levelled runs of line keys with the number of documents that have them."""

    def __init__(self, shared_by: int = SHARED_BY, fan: int = FAN):
        self.shared_by, self.fan = shared_by, fan
        self.levels: list[list[DataFrame]] = [[]]
        self.common: DataFrame | None = None

    def _write(self, keys: DataFrame) -> DataFrame:
        return materialize(keys.sortWithinPartitions(*KEY), "line-run")

    def add(self, counts: DataFrame) -> None:
        """Take in the counts of a new batch."""
        if self.common is not None:
            counts = counts.join(self.common.hint("merge"), KEY, "left_anti")
        self.levels[0].append(self._write(counts))
        level = 0
        while len(self.levels[level]) >= self.fan:
            self._merge(level)
            level += 1

    def _merge(self, level: int) -> None:
        runs, self.levels[level] = self.levels[level], []
        merged = runs[0]
        for run in runs[1:]:
            merged = merged.unionByName(run)
        merged = self._write(merged.groupBy(*KEY).agg(F.sum("n").alias("n")))
        found = merged.where(F.col("n") >= self.shared_by).select(*KEY)
        self.common = self._write(found if self.common is None else self.common.unionByName(found).distinct())
        if level + 1 == len(self.levels):
            self.levels.append([])
        self.levels[level + 1].append(merged.where(F.col("n") < self.shared_by))

    def shared_keys(self) -> DataFrame:
        """All keys that are common by now."""
        self.levels = [[run for level in self.levels for run in level]]
        if self.levels[0]:
            self._merge(0)
        return self.common


def shared_line_keys(docs: DataFrame, shared_by: int = SHARED_BY, batches: int = BATCHES) -> DataFrame:
    """The keys found in at least ``shared_by`` documents. The corpus is read once, and its counts are taken in batch by batch."""
    counts = materialize(count_documents(docs, F.pmod(F.xxhash64("doc_id"), F.lit(batches)).alias("batch")), "line-counts")
    runs = LineRuns(shared_by)
    for i in range(batches):
        runs.add(counts.where(F.col("batch") == i).drop("batch"))
    return runs.shared_keys()


def drop_lines(docs: DataFrame, shared: DataFrame) -> DataFrame:
    """``row`` (all columns), ``n_lines``, ``n_dropped`` and ``kept``: the text without lines whose keys are ``shared``."""
    texts = keyed(docs.select("doc_id", "text"))
    places = texts.select("rank", "print", F.posexplode(line_keys("text")).alias("at", "key")).where("key is not null")
    gone = (
        places.select("rank", "print", "at", "key.*")
        .join(shared, KEY)
        .groupBy("rank", "print")
        .agg(F.collect_set("at").alias("gone"))
    )
    rows = keyed(docs.select("doc_id", "text", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")))
    found = rows.join(gone.hint("shuffle_hash"), ["rank", "print"], "left")

    def rest(lines: Column) -> Column:
        stay = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("gone"))
        return F.struct(
            F.size(lines).cast("long").alias("n_lines"), F.concat_ws("\n", F.transform(stay, lambda i: lines[i])).alias("kept")
        )

    whole = F.struct(F.size(lines_of("text")).cast("long").alias("n_lines"), F.coalesce("text", F.lit("")).alias("kept"))
    found = found.select(
        "row",
        F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("gone").isNull(), whole).otherwise(let(lines_of("text"), rest)).alias("rest"),
    )
    return found.select("row", "rest.n_lines", F.greatest("n_dropped", F.lit(0).cast("long")).alias("n_dropped"), "rest.kept")


def line_report(spark: SparkSession, base: str) -> DataFrame:
    """Per document: its lines, those dropped, and a digest of the rest."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    return drop_lines(docs, shared_line_keys(docs)).select("row.doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def without_shared_lines(docs: DataFrame) -> DataFrame:
    """All documents with their columns; ``text`` without shared lines, and ``n_chars``, where there is one, counted anew."""
    left = drop_lines(docs, shared_line_keys(docs))
    new = {"text": F.col("kept"), "n_chars": F.char_length("kept").cast("long")}
    return left.select(*[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])
