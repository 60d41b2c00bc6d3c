"""Find windows of words or bytes that occur in more than one place.

Windows aren't shuffled one by one. Each window has an anchor: of all short
spans in it, the one with the smallest hash. Neighbouring windows mostly share
their anchor, and equal windows always do, wherever they are. So a run of
windows with one anchor travels as one packed string to the bucket of that
anchor, where it meets every equal window.

1. Count runs per anchor, on hashes alone. Most anchors occur once; their
   windows can't repeat, and their text is never moved.
2. Pack the remaining runs. Equal strings are combined before the shuffle, so
   thousands of copies of a passage arrive as one row per task.
3. Compare the windows inside each bucket (the caller's part).
4. Join the outcome to the runs and gather it per document.

A bucket whose anchor occurs more than ``HOT_RUNS`` times (a common phrase in different
surroundings) would be large even so. Its windows travel singly as 128-bit
digests, once per document, and are compared by grouping.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sondeo.llm.texts import Rolling, mix, over_texts, whole_groups

HOT_RUNS = 10_000
#: Windows from ``begin`` to before ``stop`` of a string go from documents above ``rank``.
LIMITS = "array<struct<begin: long, stop: long, rank: long>>"
#: The rank of documents without an id: after all others.
LAST = (1 << 63) - 1


@dataclass
class Units:
    """The words or bytes of a slice of texts."""

    values: np.ndarray  # a number for each unit
    bounds: np.ndarray  # the first unit of each text, and the end
    data: np.ndarray  # the bytes to pack
    first: np.ndarray  # where each unit begins in data
    end: np.ndarray  # where it ends


def lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    have = 1
    while 2 * have <= width:
        values = np.minimum(values[:-have], values[have:])
        have *= 2
    rest = width - have
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def anchored_runs(units: Units, window: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Runs of windows that share an anchor: text, first unit in the text, number of
    windows, how often the anchor occurs in them, and its hash."""
    n = len(units.values) - window + 1
    if n <= 0:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    hashes = Rolling(units.values).windows(anchor)
    least = lowest(hashes, window - anchor + 1)
    sizes = np.diff(units.bounds)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    whole = owner[:n] == owner[window - 1 :]
    new = np.ones(n, bool)
    new[1:] = (least[1:] != least[:-1]) | ~whole[:-1]
    # Where the anchor drops out and the value stays the least, the anchor occurs again further on.
    again = np.concatenate([[0], np.cumsum((hashes[:n] == least) & ~np.append(new[1:], True) & whole)])
    starts = np.flatnonzero(new & whole)
    valid = np.concatenate([[0], np.cumsum(whole)])
    ends = np.append(np.flatnonzero(new), n)
    ends = ends[np.searchsorted(ends, starts, "right")]
    return owner[starts], starts - units.bounds[owner[starts]], valid[ends] - valid[starts], 1 + again[ends] - again[starts], least[starts].astype(np.int64)


def in_text(bucket: np.ndarray, text: np.ndarray) -> np.ndarray:
    """One number for a bucket in a text."""
    return mix(mix(bucket.astype(np.uint64)) ^ text.astype(np.uint64))


def keyed(docs: DataFrame) -> DataFrame:
    """Add what tells documents apart: ``rank`` (the id) and ``print`` (a hash of the text). Rows equal in both are treated alike."""
    return docs.withColumn("rank", F.coalesce("doc_id", F.lit(LAST))).withColumn("print", F.xxhash64("text"))


def digest(column: str) -> tuple[Column, Column]:
    return F.xxhash64(column).alias("d1"), F.xxhash64(F.lit(1), column).alias("d2")


def marked_windows(
    docs: DataFrame,
    units: Callable[[pa.Array], Units],
    window: int,
    anchor: int,
    may_repeat: Column,
    compare: Callable[..., list[np.ndarray]],
    alone: Column,
    hot_runs: int = HOT_RUNS,
) -> DataFrame:
    """The windows to remove, as ``spans`` of their first units, per ``rank`` and ``print``.

    ``may_repeat`` selects buckets by ``n`` (occurrences of the anchor), ``low`` and ``high`` (ranks
    in them). ``compare`` gets the bucket, lowest rank, number of occurrences, number of
    windows and packed bytes of each string in some whole buckets, and returns a number per window: documents
    above that rank lose it. ``alone`` is that number for strings that can be judged by themselves: windows
    that came singly, and a bucket's only string if its anchor occurs once.
    """
    texts = keyed(docs.select("doc_id", "text")).select("rank", "print", "text")

    def find(column):
        text, _, _, anchors, bucket = anchored_runs(units(column), window, anchor)
        return text, [bucket, anchors]

    places = [("bucket", T.LongType()), ("count", T.LongType()), ("anchors", T.LongType())]
    runs = over_texts(texts, find, [places[0], places[2]], ["rank", "print"]).select("row.*", "bucket", "anchors")
    buckets = runs.groupBy("bucket").agg(F.sum("anchors").alias("n"), F.min("rank").alias("low"), F.max("rank").alias("high"))
    shared = buckets.where(may_repeat).select("bucket", (F.col("n") > hot_runs).alias("hot"))
    wanted = (
        runs.select("rank", "print", "bucket")
        .join(shared.hint("shuffle_hash"), "bucket")
        .groupBy("rank", "print")
        .agg(F.collect_set(F.struct("bucket", "hot")).alias("buckets"))
    )

    def pack(column, chosen):
        found = units(column)
        text, first, count, anchors, bucket = anchored_runs(found, window, anchor)
        values = chosen.flatten()
        owner = np.repeat(np.arange(len(column)), np.diff(chosen.offsets.to_numpy()))
        known = in_text(values.field(0).to_numpy(), owner)
        order = np.argsort(known)
        keys = in_text(bucket, text)
        near = order[np.minimum(np.searchsorted(known, keys, sorter=order), len(known) - 1)]
        pick = known[near] == keys
        hot = values.field(1).to_numpy(zero_copy_only=False)[near][pick]
        text, first, count, anchors, bucket = (x[pick] for x in (text, first, count, anchors, bucket))
        at = found.bounds[text] + first
        cool = np.flatnonzero(~hot)
        strings = [found.data[found.first[a] : found.end[b]].tobytes() for a, b in zip(at[cool], at[cool] + count[cool] + window - 2, strict=True)]
        columns = [[text[cool]], [bucket[cool]], [count[cool]], [anchors[cool]], [np.ones(len(cool), np.int64)], [first[cool]]]
        if hot.any():
            text, first, at, count = text[hot], first[hot], at[hot], count[hot]
            step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            text, first, at = np.repeat(text, count), np.repeat(first, count) + step, np.repeat(at, count) + step
            pair = np.stack([Rolling(found.values, seed).spans(at, at + window) for seed in (1, 2)], 1)
            order = np.lexsort((pair[:, 1], pair[:, 0], text))
            text, first, pair = text[order], first[order], pair[order]
            new = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (pair[1:] != pair[:-1]).any(1)))
            strings += [x.tobytes() for x in pair[new]]
            one = np.ones(len(new), np.int64)
            places = np.diff(np.append(new, len(text)))
            for column, more in zip(columns, (text[new], pair[new, 0].astype(np.int64), one, 0 * one, places, first), strict=True):
                column.append(more)
        rows, into, counts, anchors, places, first = map(np.concatenate, columns)
        firsts = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(places)).astype(np.int32)), pa.array(first))
        return rows, [into, counts, anchors, firsts, pa.array(strings, pa.binary())]

    packed = over_texts(
        texts.join(wanted.hint("shuffle_hash"), ["rank", "print"]), pack, [*places, ("firsts", T.ArrayType(T.LongType())), ("packed", T.BinaryType())], ["rank", "print"], also=["buckets"]
    ).select("row.*", *[n for n, _ in places], "firsts", "packed")

    strings = packed.groupBy("bucket", "count", "anchors", "packed").agg(F.min("rank").alias("low"), F.sum(F.size("firsts")).alias("n"))
    strings = strings.withColumn("alone", alone)
    single = F.col("anchors") == 0
    verdicts = (
        strings.where(~single)
        .repartition("bucket")
        .sortWithinPartitions("bucket", "low")
        .mapInArrow(by_bucket(compare), f"packed binary, limits {LIMITS}")
        .select(*digest("packed"), "limits")
        .unionByName(strings.where(single).select(*digest("packed"), F.array(F.struct(F.lit(0).alias("begin"), F.lit(1).alias("stop"), F.col("alone").alias("rank"))).cast(LIMITS).alias("limits")))
    )
    found = packed.select("rank", "print", "firsts", *digest("packed")).join(verdicts, ["d1", "d2"])
    lost = F.filter("limits", lambda x: x["rank"] < F.col("rank"))
    moved = F.transform(lost, lambda x: F.transform("firsts", lambda f: F.struct((f + x["begin"]).alias("begin"), (f + x["stop"]).alias("stop"))))
    spans = F.flatten(moved)
    return (
        found.select("rank", "print", spans.alias("spans"))
        .where(F.size("spans") > 0)
        .groupBy("rank", "print")
        .agg(F.flatten(F.collect_list("spans")).alias("spans"))
    )


def by_bucket(compare: Callable) -> Callable:
    """Feed whole buckets to ``compare``, as many as a batch holds. Rows arrive sorted by bucket."""

    def judged(table: pa.Table) -> Iterator[pa.RecordBatch]:
        table = table.combine_chunks()
        columns = [table.column(c).to_numpy() for c in ("bucket", "low", "n", "count")]
        bucket, count = columns[0], columns[3]
        other = bucket[1:] != bucket[:-1]
        only = np.append(True, other) & np.append(other, True) & (table.column("anchors").to_numpy() == 1)
        limits = np.repeat(table.column("alone").to_numpy(), count)
        if not only.all():
            limits[np.repeat(~only, count)] = compare(*(c[~only] for c in columns), table.column("packed").filter(pa.array(~only)).to_pylist())
        # Neighbouring windows with the same limit make one entry.
        begin = np.cumsum(count) - count
        new = np.append(True, limits[1:] != limits[:-1])
        new[begin] = True
        at = np.flatnonzero(new)
        string = np.searchsorted(begin, at, "right") - 1
        fields = [at - begin[string], np.append(at[1:], len(limits)) - begin[string], limits[at]]
        offsets = np.append(np.searchsorted(at, begin), len(at)).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(map(pa.array, fields), ["begin", "stop", "rank"]))
        yield from pa.table([table.column("packed"), lists], ["packed", "limits"]).to_batches()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["bucket"]):
            yield from judged(table)

    return run


def with_marks(docs: DataFrame, marks: DataFrame) -> DataFrame:
    """The ``text`` of each document, its other columns in ``doc``, and the ``spans`` of its marked windows.

    The id is taken from ``rank``: where there are no further columns, Spark
    then shuffles the texts once for this join and the one that packs runs.
    """
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    more = [F.struct(*[F.col(f"`{c}`") for c in others]).alias("more")] if others else []
    rows = keyed(docs.select("doc_id", "text", *more)).select("rank", "print", "text", *(["more"] if others else []))
    own = {"doc_id": F.nullif("rank", F.lit(LAST)).alias("doc_id")}
    doc = F.struct(*[own.get(c, F.col(f"more.`{c}`").alias(c) if others else None) for c in docs.columns if c != "text"])
    return rows.join(marks.hint("shuffle_hash"), ["rank", "print"], "left").select(doc.alias("doc"), "text", "spans")


def removed(spans: pa.Array, bounds: np.ndarray, window: int) -> np.ndarray:
    """Which units lie in a marked window."""
    values = spans.flatten()
    text = np.repeat(bounds[:-1], np.diff(spans.offsets.to_numpy()))
    edges = np.zeros(int(bounds[-1]) + 1, np.int64)
    np.add.at(edges, text + values.field("begin").to_numpy(), 1)
    np.add.at(edges, text + values.field("stop").to_numpy() + window - 1, -1)
    return np.cumsum(edges)[:-1] > 0
