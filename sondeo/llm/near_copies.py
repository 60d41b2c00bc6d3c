"""Find near copies: texts whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

Equal texts are combined first. Each distinct text gets 120 MinHash values. Texts that
agree on all six values of one of 20 bands meet in a bucket, which finds 99.8% of the pairs
at 0.8 and nearly all above. In a bucket, values are compared a few at
a time; a pair is dropped as soon as the posterior probability that it reaches
the threshold falls below ``TOLERANCE``. What is left is verified on the exact shingle sets.

At first, not all pairs of a bucket are compared or kept. Its texts are compared with some of them, the
hubs; texts like none of the hubs become hubs in turn, until none is left. Of
the pairs found, those are kept that connect texts not yet connected in the bucket, the
most alike first. So the pairs grow with the texts, not with their square. A bucket of
more than ``HOT`` texts is divided among tasks, with some texts sent to all of them as hubs.

Then the texts of buckets that verified links don't connect are searched again, on exact shingle sets: two texts that are
alike enough share one of their rarest shingles, so only texts that do are compared. So every two texts that
share a bucket and reach the similarity end up in one class, however large the bucket is.

These pairs settle the classes, but leave out most links within them. Where links are counted, all texts of
a class are compared with each other, on their exact shingle sets.

Case doesn't count, white space only separates words. A text of one to four words is one
shingle. Null and empty texts have none: copies of them are one class, linked to nothing else.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sondeo.llm.components import components
from sondeo.llm.repeats import LAST, keyed
from sondeo.llm.shingle_links import link_counts, links_between, shingle_sets, verified
from sondeo.llm.texts import (
    materialize,
    mix,
    over_texts,
    whole_groups,
)
from sondeo.session import read_table

SIMILARITY = 0.8
PERCENT = 80
BANDS, ROWS = 20, 6
TOLERANCE = 0.001
#: Values compared before each look at the posterior.
STEP = 24
HUBS = 64
HOT = 10_000


def signatures(docs: DataFrame) -> DataFrame:
    """``rank`` and ``print`` of each document with the hashes of its ``bands`` and its MinHash ``values``."""
    n = BANDS * ROWS
    salts = np.random.default_rng(11).integers(1, 1 << 63, (2, n), dtype=np.uint64) | np.uint64(1)

    def work(column):
        hashes, starts = shingle_sets(column)
        some = np.flatnonzero(np.diff(starts))
        least = np.empty((n, len(some)), np.uint64)
        for i in range(n if len(some) else 0):
            least[i] = np.minimum.reduceat((hashes ^ salts[0, i]) * salts[1, i], starts[some])
        bands = np.zeros((len(some), BANDS), np.uint64)
        for i in range(n):
            bands[:, i // ROWS] = mix(bands[:, i // ROWS] ^ least[i]) + np.uint64(i)
        offsets = pa.array(np.arange(0, bands.size + 1, BANDS, dtype=np.int32))
        values = np.ascontiguousarray((least >> np.uint64(48)).astype(np.uint16).T)
        return some, [pa.ListArray.from_arrays(offsets, pa.array(bands.ravel().astype(np.int64))), pa.array([x.tobytes() for x in values], pa.binary())]

    fields = [("bands", T.ArrayType(T.LongType())), ("values", T.BinaryType())]
    return over_texts(docs, work, fields, ["rank", "print"]).select("row.*", "bands", "values")


def least_agreement(seen: int, similarity: float = SIMILARITY, tolerance: float = TOLERANCE) -> int:
    """How many of ``seen`` values must agree for the similarity to be reached with a probability of ``tolerance`` at least.

    With a uniform prior, the posterior is a beta distribution, whose tail is a binomial sum.
    """
    total = 0.0
    for agree in range(seen + 1):
        total += math.comb(seen + 1, agree) * similarity**agree * (1 - similarity) ** (seen + 1 - agree)
        if total >= tolerance:
            return agree
    return seen


def alike(values: np.ndarray, hubs: np.ndarray, limits: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of texts and hubs that aren't ruled out, and on how many values they agree."""
    text, hub = np.divmod(np.arange(len(values) * len(hubs)), len(hubs))
    agree = np.zeros(len(text), np.int64)
    for seen, least in limits:
        agree += (values[text, seen - STEP : seen] == values[hubs[hub], seen - STEP : seen]).sum(1)
        stay = agree >= least
        text, hub, agree = text[stay], hub[stay], agree[stay]
    return text, hubs[hub], agree


def spanning_pairs(values: np.ndarray, limits: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Pairs that connect all texts of a bucket that are alike."""
    head = list(range(len(values)))

    def top(x: int) -> int:
        while head[x] != x:
            head[x] = head[head[x]]
            x = head[x]
        return x

    pairs, waiting = [], np.arange(len(values))
    while len(waiting):
        text, hub, agree = alike(values, waiting[:HUBS], limits)
        for i in np.argsort(-agree, kind="stable"):
            a, b = top(int(text[i])), top(int(hub[i]))
            if a != b:
                head[b] = a
                pairs.append((int(text[i]), int(hub[i])))
        waiting = np.setdiff1d(waiting[HUBS:], text)
    return pairs


def candidate_pairs(texts: DataFrame) -> DataFrame:
    """Pairs ``a`` < ``b`` of text prints that may be near copies."""
    banded = texts.select("print", F.explode("bands").alias("bucket"))
    sizes = banded.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / HOT).cast("int")
    to_all = F.pmod(F.xxhash64("print", F.lit("hub")), F.col("n")) < HUBS
    part = F.when(to_all, F.sequence(F.lit(0), parts - 1)).otherwise(F.array(F.pmod(F.xxhash64("print"), parts).cast("int")))
    met = banded.join(sizes.hint("shuffle_hash"), "bucket").select("print", "bucket", (~to_all).alias("own"), F.explode(part).alias("part"))
    limits = [(seen, least_agreement(seen)) for seen in range(STEP, BANDS * ROWS + 1, STEP)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["bucket", "part"]):
            bucket, place, names = (table.column(c).to_numpy() for c in ("bucket", "part", "print"))
            values = np.frombuffer(b"".join(table.column("values").to_pylist()), np.uint16).reshape(-1, BANDS * ROWS)
            edges = np.flatnonzero((bucket[1:] != bucket[:-1]) | (place[1:] != place[:-1])) + 1
            groups = zip([0, *edges], [*edges, len(names)], strict=True)
            found = [(names[a + x], names[a + y]) for a, b in groups if b - a > 1 for x, y in spanning_pairs(values[a:b], limits)]
            if found:
                pairs = np.sort(np.array(found, np.int64), 1)
                yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    gathered = met.join(texts.select("print", "values"), "print").repartition("bucket", "part").sortWithinPartitions("bucket", "part", "own", "print")
    return gathered.mapInArrow(run, "a long, b long").distinct()


def candidate_texts(pairs: DataFrame, texts: DataFrame, docs: DataFrame) -> DataFrame:
    """``node`` (the print) and ``text`` of all texts that may have a near copy: those in pairs, and those in divided
    buckets. Each comes from its first document alone."""
    banded = texts.select("print", F.explode("bands").alias("bucket"))
    divided = banded.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > HOT).select("bucket")
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("print")).unionByName(banded.join(divided, "bucket", "left_semi").select("print")).distinct()
    first = texts.select("rank", "print").join(nodes, "print")
    found = docs.select("rank", "print", "text").join(first.hint("shuffle_hash"), ["rank", "print"], "left_semi")
    return found.dropDuplicates(["print"]).select(F.col("print").alias("node"), "text")


def open_texts(texts: DataFrame, links: DataFrame, known: DataFrame) -> DataFrame:
    """``node``, ``component`` and ``text`` of the texts in buckets that ``links`` leave in pieces."""
    heads = components(links).select(F.col("node").alias("print"), "component")
    named = texts.select("print", "bands").join(known.select(F.col("node").alias("print")), "print").join(heads, "print", "left")
    banded = materialize(named.select("print", F.coalesce("component", "print").alias("component"), F.explode("bands").alias("bucket")), "bands")
    mixed = banded.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    waiting = banded.join(mixed.select("bucket").hint("shuffle_hash"), "bucket", "left_semi").select(F.col("print").alias("node"), "component").distinct()
    return materialize(known.join(waiting.hint("shuffle_hash"), "node"), "open-texts")


def near_copy_links(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Links that connect the different texts of each class, as hashes ``a`` and ``b``, and the texts (``node``, ``text``) that may have any."""
    texts = keyed(docs.select("doc_id", "text"))
    signed = signatures(texts).groupBy("print").agg(F.min("rank").alias("rank"), *[F.first(c).alias(c) for c in ("bands", "values")])
    signed = materialize(signed, "signatures")
    pairs = materialize(candidate_pairs(signed), "pairs")
    known = materialize(candidate_texts(pairs, signed, texts), "candidate-texts")
    ends = [F.col("node").alias("a"), F.col("hub").alias("b")]
    links = materialize(verified(pairs.select(F.col("a").alias("node"), F.col("b").alias("hub")), known, PERCENT), "near-copies").select(*ends)
    more = links_between(open_texts(signed, links, known), PERCENT)
    return links.unionByName(materialize(more, "near-copies").select(*ends)), known


def classes(docs: DataFrame, count_links: bool = False) -> DataFrame:
    """One row per document: ``rank``, ``print``, ``component`` (a text hash, unique to the class), ``class_id``,
    ``n_copies`` of its text, and, with ``count_links``, ``n_links``: other copies, and all other texts that are alike enough.

    A class is named by its smallest id. If it has none, or a larger class has the same, its text hash names it.
    """
    links, candidates = near_copy_links(docs)
    known = components(links)
    if count_links:
        known = known.join(link_counts(known, candidates, PERCENT), "node")
    known = known.withColumnRenamed("node", "print")
    rows = materialize(keyed(docs.select("doc_id", "text")).select("rank", "print"), "prints")
    texts = rows.groupBy("print").agg(F.min("rank").alias("first"), F.count(F.lit(1)).alias("n_copies")).join(known, "print", "left")
    texts = materialize(texts.withColumn("component", F.coalesce("component", "print")), "classes")
    sizes = texts.groupBy("component").agg(F.min("first").alias("class_id"), F.sum("n_copies").alias("n")).where(F.col("class_id") < LAST)
    owners = sizes.groupBy("class_id").agg(F.max(F.struct("n", "component")).alias("largest")).select("class_id", "largest.component")
    named = texts.join(owners, "component", "left").withColumn("class_id", F.coalesce("class_id", "component"))
    if count_links:
        named = named.withColumn("n_links", F.col("n_copies") - 1 + F.coalesce("degree", F.lit(0)))
    return rows.join(named.drop("first", "degree"), "print")


def near_copy_report(spark: SparkSession, base: str) -> DataFrame:
    """The class of each document, and its links."""
    found = classes(read_table(spark, base, "documents"), count_links=True)
    return found.select(F.nullif("rank", F.lit(LAST)).alias("doc_id"), "class_id", "n_copies", "n_links")


def one_of_each(docs: DataFrame) -> DataFrame:
    """The first document of each class, with all its columns."""
    first = classes(docs).groupBy("component").agg(F.min(F.struct("rank", "print")).alias("first")).select("first.*")
    rows = keyed(docs.select("doc_id", "text", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")))
    return rows.join(first.hint("shuffle_hash"), ["rank", "print"], "left_semi").dropDuplicates(["rank", "print"]).select("row.*")
