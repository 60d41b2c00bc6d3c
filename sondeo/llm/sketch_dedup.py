"""Near-duplicate documents, found with fast similarity sketches.

A sketch has ``BANDS * ROWS`` coordinates. In each round, every shingle of a text is hashed into one coordinate, which
keeps the least hash of the first round that reaches it. A text is done once all coordinates are filled, usually within few
rounds; later rounds go through the coordinates in turn, so none stays empty. Two texts agree on a coordinate with
the probability of their similarity, and the share of agreeing coordinates is concentrated around it as for independent ones.

Texts that agree on all coordinates of a band share a bucket, which misses one pair in two million at 85%. All texts of a bucket are compared,
on their exact sets, with its first document. Where this leaves texts of a bucket apart, all links
between them are searched exactly. So classes can be huge, and no pairs are made within them.

Texts of the same shingles are one text here. A text without words is linked with nothing. Of rows that repeat an id,
each keeps its own text and class. Further columns are ignored; an empty table gives no rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sondeo.llm.components import components
from sondeo.llm.repeats import LAST, keyed
from sondeo.llm.shingle_links import links_between, shingle_sets, verified
from sondeo.llm.texts import materialize, mix, over_texts
from sondeo.session import read_table

BANDS, ROWS = 25, 5
SIMILARITY = 85


def sketches(hashes: np.ndarray, starts: np.ndarray, size: int = BANDS * ROWS) -> np.ndarray:
    """A sketch of ``size`` coordinates for each set of hashes; no set may be empty."""
    salts = np.random.default_rng(13).integers(1, 1 << 63, 2 * size, dtype=np.uint64)
    result = np.full((len(starts) - 1) * size, np.iinfo(np.uint64).max)
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    for step in range(2 * size):
        draw = mix(hashes ^ salts[step])
        place = (draw >> np.uint64(40)) % np.uint64(size) if step < size else step - size
        value = (draw & np.uint64((1 << 40) - 1)) | np.uint64(step << 40)
        np.minimum.at(result, text * size + np.asarray(place, np.int64), value)
        filled = (result.reshape(-1, size) < np.iinfo(np.uint64).max).all(1)
        going_on = ~filled[text]
        text, hashes = text[going_on], hashes[going_on]
        if not len(text):
            break
    return result.reshape(-1, size)


def sketched(docs: DataFrame) -> DataFrame:
    """``rank`` and ``print`` of each document, with ``node`` (a hash of its set), ``size`` and the hashes of its ``bands``."""

    def work(column):
        hashes, starts = shingle_sets(column)
        sizes = np.diff(starts)
        some = np.flatnonzero(sizes)
        nodes = np.zeros(len(sizes), np.uint64)
        bands = np.zeros((len(some), BANDS), np.uint64)
        if len(some):
            nodes[some] = mix(np.add.reduceat(mix(hashes), starts[some]))
            values = sketches(hashes, np.append(starts[some], starts[-1]))
            for i in range(BANDS * ROWS):
                bands[:, i // ROWS] = mix(bands[:, i // ROWS] ^ values[:, i]) + np.uint64(i)
        offsets = np.concatenate([[0], np.cumsum(np.where(sizes > 0, BANDS, 0))]).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(bands.ravel().view(np.int64)))
        return None, [nodes.view(np.int64), sizes, lists]

    fields = [("node", T.LongType()), ("size", T.LongType()), ("bands", T.ArrayType(T.LongType()))]
    return over_texts(docs, work, fields, ["rank", "print"]).select("row.*", "node", "size", "bands")


def links(sets: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all sets which share a bucket and reach the similarity."""
    banded = sets.select("node", F.struct("first", "node").alias("place"), F.explode("bands").alias("bucket"))
    shared = banded.groupBy("bucket").agg(F.min("place").alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1")
    members = banded.join(shared.hint("shuffle_hash"), "bucket").where("node != hub.node").select("bucket", "node", F.col("hub.node").alias("hub"))
    members = materialize(members, "buckets")

    nodes = members.select(F.explode(F.array("node", "hub")).alias("node")).distinct()
    wanted = sets.join(nodes.hint("shuffle_hash"), "node").select("node", "first.*")
    texts = materialize(docs.select("rank", "print", "text").join(wanted.hint("shuffle_hash"), ["rank", "print"]).select("node", "text").dropDuplicates(["node"]), "texts")
    found = materialize(verified(members.select("node", "hub").distinct(), texts, percent), "links").select(F.col("node").alias("a"), F.col("hub").alias("b"))

    heads = components(found).withColumnRenamed("component", "head")
    placed = members.join(heads, "node", "left").withColumn("component", F.coalesce("head", "node"))
    apart = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    waiting = placed.join(apart.select("bucket").hint("shuffle_hash"), "bucket", "left_semi").select("node", "component").distinct()
    more = links_between(materialize(texts.join(waiting.hint("shuffle_hash"), "node"), "texts-apart"), percent)
    return found.unionByName(materialize(more, "links").select(F.col("node").alias("a"), F.col("hub").alias("b")))


def near_duplicates(documents: DataFrame, percent: int = SIMILARITY) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` (the smallest id of its class, null if it has none) and ``kept`` (the first of its class) of each document."""
    docs = keyed(documents.select("doc_id", "text"))
    rows = materialize(sketched(docs), "sketches")
    sets = rows.where("size > 0").groupBy("node").agg(F.min(F.struct("rank", "print")).alias("first"), F.first("bands").alias("bands"))
    labels = components(links(materialize(sets, "sets"), docs, percent))
    named = rows.where("size > 0").groupBy("node").agg(F.min("rank").alias("rank")).join(labels, "node", "left")
    named = named.withColumn("component", F.coalesce("component", "node"))
    first = named.groupBy("component").agg(F.min("rank").alias("component_rank"))
    classes = named.join(first, "component").select("node", "component_rank")
    found = rows.select("rank", "node", "size").join(classes, "node", "left").withColumn("component_rank", F.coalesce("component_rank", "rank"))
    names = [F.nullif(c, F.lit(LAST)).alias(n) for c, n in (("rank", "doc_id"), ("component_rank", "component_id"))]
    return found.select(names[0], F.col("size").alias("n_shingles"), names[1], (F.col("rank") == F.col("component_rank")).alias("kept"))


def near_duplicate_report(spark: SparkSession, base: str) -> DataFrame:
    """The near-duplicate class of each document."""
    return near_duplicates(read_table(spark, base, "documents"))
