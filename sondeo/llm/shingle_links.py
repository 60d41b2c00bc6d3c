"""Exact links between texts whose sets of word shingles are alike.

``verified`` compares given pairs. ``links_between`` finds all links between texts that aren't in one component yet,
without comparing each with each: if two sets are alike enough, they share one of the rarest shingles of both.
``link_counts`` compares all texts of a component with each other.
A similarity is a percentage: shared shingles of all shingles that either text has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sondeo.llm.texts import LOWER, NOT_SPACE, SLICE_BYTES, Rolling, over_texts, packed, slices, whole_groups, word_spans

SHINGLE_WORDS = 5
#: Texts compared with one hub in one task.
HUB_TEXTS = 2_000
#: Texts of a block. A task compares two blocks at a time, on so many shingles at once.
BLOCK = 100
SHINGLES_AT_ONCE = 4_096


def shingle_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of all texts, sorted within each text, and where each text's begin.

    A text of fewer words is one shingle. Case doesn't count, white space only separates words.
    """
    data, bounds = packed(column)
    data = LOWER[data]
    first, end = word_spans(data, NOT_SPACE)
    words = Rolling(Rolling.of_bytes(data).spans(first, end))
    at = np.searchsorted(first, bounds)
    n_words = np.diff(at)
    counts = np.where(n_words > 0, np.maximum(n_words - SHINGLE_WORDS + 1, 1), 0)
    starts = np.concatenate([[0], np.cumsum(counts)])
    begin = np.repeat(at[:-1] - starts[:-1], counts) + np.arange(starts[-1])
    hashes = words.spans(begin, np.minimum(begin + SHINGLE_WORDS, np.repeat(at[1:], counts)))
    text = np.repeat(np.arange(len(counts)), counts)
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[new], np.concatenate([[0], np.cumsum(np.bincount(text[new], minlength=len(counts)))])


def verified(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs ``node``, ``hub`` whose ``texts`` (``node``, ``text``) reach the similarity.

    A task keeps the set of one hub and reads the texts paired with it. A hub with many texts goes to several tasks.
    """
    parts = F.ceil(F.count(F.lit(1)) / HUB_TEXTS).cast("int").alias("parts")
    hubs = pairs.groupBy("hub").agg(parts)
    own = hubs.join(texts.withColumnRenamed("node", "hub"), "hub")
    own = own.select("hub", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.lit(None).cast("long").alias("node"), "text")
    others = pairs.join(hubs, "hub").select("hub", F.pmod(F.xxhash64("node"), "parts").cast("int").alias("part"), "node").join(texts, "node")
    met = own.unionByName(others).repartition("hub", "part").sortWithinPartitions("hub", "part", F.asc_nulls_first("node"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.zeros(0, np.uint64)
        for part in slices(batches, "text", SLICE_BYTES):
            hashes, starts = shingle_sets(part.column("text"))
            is_hub = part.column("node").is_null().to_numpy(zero_copy_only=False)
            linked = np.zeros(len(is_hub), bool)
            for i, hub in enumerate(is_hub):
                own = hashes[starts[i] : starts[i + 1]]
                if hub:
                    known = own
                elif min(len(own), len(known)) * 100 >= percent * max(len(own), len(known)):
                    shared = len(np.intersect1d(own, known, assume_unique=True))
                    linked[i] = shared * 100 >= percent * (len(own) + len(known) - shared)
            yield part.select(["node", "hub"]).filter(pa.array(linked))

    return met.mapInArrow(run, "node long, hub long")


def links_between(texts: DataFrame, percent: int) -> DataFrame:
    """Links between ``texts`` (``node``, ``component``, ``text``) of different components, as ``node`` and ``hub``.

    Shingles are ordered by how many texts have them. The shorter of two sets that are alike shares one of its
    first shingles with the longer one; how many need a look follows from the similarity. Within a shingle's texts, those of the
    component that has most are only compared with the others.
    """

    def work(column):
        hashes, starts = shingle_sets(column)
        sizes = np.diff(starts)
        return np.repeat(np.arange(len(sizes)), sizes), [hashes.view(np.int64), np.repeat(sizes, sizes)]

    rows = over_texts(texts, work, [("shingle", T.LongType()), ("size", T.LongType())], ["node", "component"])
    rows = rows.select("row.*", "shingle", "size")
    counts = rows.groupBy("shingle", "component").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.groupBy("shingle").agg(F.sum("n").alias("n"), F.max(F.struct("n", "component")).alias("most"), (F.count(F.lit(1)) > 1).alias("mixed"))
    size = F.col("size")
    as_longer = size - F.ceil(size * percent / 100) + 1
    as_shorter = size - F.ceil(size * 2 * percent / (100 + percent)) + 1
    ordered = rows.join(counts.hint("shuffle_hash"), "shingle").groupBy("node", "component", "size")
    first = F.slice(F.array_sort(F.collect_list(F.struct("n", "shingle", "mixed", F.col("most.component").alias("most")))), 1, as_longer.cast("int"))
    listed = ordered.agg(first.alias("first")).select("node", "component", "size", F.posexplode("first").alias("at", "s")).where("s.mixed")
    listed = listed.select("node", "component", "size", "s.shingle", "s.most", (F.col("at") < as_shorter).alias("early"))

    a, b = listed.where("component != most").alias("a"), listed.alias("b")
    once = (F.col("b.component") == F.col("b.most")) | (F.col("a.node") < F.col("b.node"))
    near = F.when(F.col("a.size") <= F.col("b.size"), F.col("a.early") & (F.col("a.size") * 100 >= F.col("b.size") * percent))
    near = near.otherwise(F.col("b.early") & (F.col("b.size") * 100 >= F.col("a.size") * percent))
    met = a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.component") != F.col("b.component")) & once & near)
    pairs = met.select(F.greatest("a.node", "b.node").alias("node"), F.least("a.node", "b.node").alias("hub")).distinct()
    return verified(pairs, texts.select("node", "text"), percent)


def shared_shingles(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """How many shingles every two texts share."""
    owner = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    order = np.argsort(hashes, kind="stable")
    hashes, owner = hashes[order], owner[order]
    column = np.cumsum(np.concatenate([[False], hashes[1:] != hashes[:-1]])) if len(hashes) else hashes
    shared = np.zeros((len(starts) - 1, len(starts) - 1))
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, SHINGLES_AT_ONCE):
        some = slice(*np.searchsorted(column, [first, first + SHINGLES_AT_ONCE]))
        has = np.zeros((len(shared), min(SHINGLES_AT_ONCE, int(column[-1]) + 1 - first)), np.float32)
        has[owner[some], column[some] - first] = 1
        shared += has @ has.T
    return shared


def link_counts(members: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """``node`` and ``degree``: how many other texts of its component each text is linked with.

    ``members``: ``node``, ``component``. Large components are divided into blocks; every two blocks meet in one task.
    """
    sizes = members.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    blocks = members.join(sizes, "component").withColumn("own", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    cells = blocks.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    cells = cells.select("node", "component", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    keys = ["component", "low", "high"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, keys):
            cell = np.column_stack([table.column(c).to_numpy() for c in keys])
            edges = [0, *(np.flatnonzero((cell[1:] != cell[:-1]).any(1)) + 1), len(cell)]
            own, degree = table.column("own").to_numpy(), np.zeros(len(cell), np.int64)
            for a, b in zip(edges[:-1], edges[1:], strict=True):
                hashes, starts = shingle_sets(table.column("text").slice(a, b - a).combine_chunks())
                size, shared = np.diff(starts), shared_shingles(hashes, starts)
                linked = (shared > 0) & (shared * 100 >= percent * (size[:, None] + size - shared))
                np.fill_diagonal(linked, False)
                if cell[a, 1] < cell[a, 2]:
                    linked &= own[a:b, None] != own[a:b]
                degree[a:b] = linked.sum(1)
            yield pa.RecordBatch.from_arrays([table.column("node").combine_chunks(), pa.array(degree)], ["node", "degree"])

    met = cells.join(texts, "node").repartition(*keys).sortWithinPartitions(*keys)
    return met.mapInArrow(run, "node long, degree long").groupBy("node").agg(F.sum("degree").alias("degree"))
