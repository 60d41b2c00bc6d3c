"""The prefix trie of conversations: which openings they share, and what encoding shared turns once saves.

A node is a distinct sequence of first turns, known by a 128-bit hash. Prefix hashes are weighted sums, so a
conversation that is cut between tasks is hashed in pieces, and only the sums at the cuts meet.

Totals of subtrees are rolled up in bands of ``BAND`` depths. Each node adds its values to its ancestors in its own
band. The first nodes of all bands form a trie of their own, which is totalled in the same way; their totals are then
added to the band above. So a node reaches at most ``BAND`` others at a time, and the number of steps grows with the logarithm of the depth.

Turns are ordered by number, null first, and by a hash of role and text where numbers repeat. A null role or text is
empty; repeated rows are turns of their own. Turns without a ``conv_id`` belong to no conversation. Further columns are ignored.
Without conversations there is no node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sondeo.llm.texts import materialize, powers

BAND = 16
#: Ids up to this far apart are joined before they are hashed.
ID_RANGE = 10_000
KEY = ["depth", "k1", "k2"]
MASK = (1 << 64) - 1


def shifted(sums: np.ndarray, seed: int, turns: int, total: int) -> np.ndarray:
    """Prefix sums after ``turns`` earlier turns that sum up to ``total``."""
    base = int(powers(1, seed)[0][1])
    return sums * np.uint64(pow(base, turns, 1 << 64)) + np.uint64(total & MASK)


def hashed_turns(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``depth``, hash of the turns so far (``k1``, ``k2``) and of those before (``p1``, ``p2``), and ``chars`` of each turn."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    hashes = [F.xxhash64(role, text).alias("h1"), F.xxhash64(F.lit(1), role, text).alias("h2")]
    order = ["conv_id", F.asc_nulls_first("turn"), "h1", "h2"]
    rows = turns.where("conv_id is not null").select("conv_id", "turn", *hashes, F.length(text).alias("chars"))
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        open_conv, turns_before, totals = None, 0, [0, 0]
        for batch in batches:
            if not batch.num_rows:
                continue
            conv = batch.column("conv_id").to_numpy()
            start = np.flatnonzero(np.append(True, conv[1:] != conv[:-1]))
            lengths = np.diff(np.append(start, len(conv)))
            depth = np.arange(len(conv)) - np.repeat(start, lengths) + 1
            goes_on = conv == open_conv if open_conv is not None else np.zeros(len(conv), bool)
            keys = []
            for seed, name in enumerate(("h1", "h2")):
                weighted = batch.column(name).to_numpy().view(np.uint64) * powers(int(depth.max()) + 1, seed)[0][depth]
                sums = np.cumsum(weighted)
                sums -= np.repeat(sums[start] - weighted[start], lengths)
                before = sums - weighted
                for x in (sums, before):
                    x[goes_on] = shifted(x[goes_on], seed, turns_before, totals[seed])
                keys += [sums.view(np.int64), before.view(np.int64)]
            depth[goes_on] += turns_before
            open_conv, turns_before, totals = conv[-1], int(depth[-1]), [int(keys[0][-1]), int(keys[2][-1])]
            columns = [np.full(len(conv), part), conv, depth, keys[0], keys[2], keys[1], keys[3]]
            names = ["part", "conv_id", *KEY, "p1", "p2", "chars"]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns), batch.column("chars")], names)

    schema = "part long, conv_id long, depth long, k1 long, k2 long, p1 long, p2 long, chars int"
    return joined_parts(materialize(ranged.mapInArrow(run, schema), "turns"))


def joined_parts(pieces: DataFrame) -> DataFrame:
    """Continue the hashes of conversations that are cut between parts. The driver gets one row per part."""
    last = F.max(F.struct("conv_id", *KEY)).alias("last")
    cuts, carried = {}, None
    for part in pieces.groupBy("part").agg(F.min("conv_id").alias("first"), last).orderBy("part").toLocalIterator():
        conv, turns, *totals = part.last
        if carried and carried[0] == part.first:
            cuts[part.part] = carried
            if conv == part.first:
                totals = [int(shifted(np.array([x]).view(np.uint64), seed, carried[1], carried[2][seed])[0]) for seed, x in enumerate(totals)]
                turns += carried[1]
        carried = (conv, turns, totals)
    if not cuts:
        return pieces.drop("part")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = {n: batch.column(n).to_numpy().copy() for n in batch.schema.names}
            for part in np.unique(columns["part"]):
                if part in cuts:
                    conv, turns, totals = cuts[part]
                    cut = (columns["part"] == part) & (columns["conv_id"] == conv)
                    columns["depth"][cut] += turns
                    for name, seed in (("k1", 0), ("p1", 0), ("k2", 1), ("p2", 1)):
                        columns[name][cut] = shifted(columns[name][cut].view(np.uint64), seed, turns, totals[seed]).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(x) for n, x in columns.items() if n != "part"], [n for n in columns if n != "part"])

    return pieces.mapInArrow(run, pieces.drop("part").schema)


def above(values: DataFrame, paths: DataFrame, unit: int, bands_up: int = 0) -> DataFrame:
    """Send ``leaves`` and ``saved`` of nodes to their ancestors in a band, whose depths are ``unit`` apart.

    A node finds its ancestors on the path of one of its conversations.
    """
    height = unit * BAND
    steps = paths.where((F.col("depth") - 1) % unit == 0).select("conv_id", *KEY, F.floor((F.col("depth") - 1) / height).alias("band"))
    own = values.select("conv_id", F.col("depth").alias("from"), "leaves", "saved", (F.floor((F.col("depth") - 1) / height) - bands_up).alias("band"))
    return own.join(steps, ["conv_id", "band"]).where(F.col("depth") <= F.col("from")).select("conv_id", *KEY, "leaves", "saved")


def subtree_totals(values: DataFrame, paths: DataFrame, deepest: int, unit: int = 1) -> DataFrame:
    """``leaves`` and ``saved`` of whole subtrees, for the nodes of every ``unit``-th depth."""

    def summed(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*KEY).agg(F.min("conv_id").alias("conv_id"), F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))

    height = unit * BAND
    in_band = above(values, paths, unit)
    if deepest <= height:
        return summed(in_band)
    own = materialize(summed(in_band), "bands")
    roots = materialize(subtree_totals(own.where((F.col("depth") - 1) % height == 0), paths, deepest, height), "band-roots")
    return summed(own.unionByName(above(roots.where("depth > 1"), paths, unit, 1)))


def ends_hashes(ends: DataFrame) -> DataFrame:
    """The SHA-256 of the sorted ids of the conversations that end at each node.

    Ids are joined range by range; one task then reads a node's ranges in order, without holding them, as the hash demands.
    """
    place = F.floor(F.col("conv_id") / ID_RANGE).alias("place")
    ids = F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    ranges = ends.groupBy(*KEY, place).agg(ids).repartition(*KEY).sortWithinPartitions(*KEY, "place")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for *key, ids in zip(*(batch.column(c).to_pylist() for c in [*KEY, "ids"]), strict=True):
                if key == node:
                    digest.update(b"," + ids.encode())
                else:
                    done += [(*node, digest.hexdigest())] if node else []
                    node, digest = key, hashlib.sha256(ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*done, strict=True)], [*KEY, "ends_sha256"])
        if node:
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*node, digest.hexdigest())], [*KEY, "ends_sha256"])

    return ranges.mapInArrow(run, "depth long, k1 long, k2 long, ends_sha256 string")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``conversations`` may name further ``conv_id``, which have no turns and end at the root. A node is named by its
    smallest conversation ``conv_id`` and its ``depth``. ``n_convs`` start with its turns, ``n_children`` nodes follow it, and
    ``n_leaves`` nodes of its subtree have none. ``saved_tokens`` are the characters of its subtree's turns that needn't be
    encoded again. ``ends_sha256`` is a hash of the conversations that have no further turns.
    """
    paths = hashed_turns(turns)
    ends = paths.groupBy("conv_id").agg(F.max(F.struct(*KEY)).alias("end")).select("conv_id", "end.*")
    if conversations is not None:
        named = conversations.where("conv_id is not null").select("conv_id", *[F.lit(0).cast("long").alias(k) for k in KEY])
        ends = ends.unionByName(named).groupBy("conv_id").agg(F.max(F.struct(*KEY)).alias("end")).select("conv_id", "end.*")
    ends = materialize(ends, "ends")

    zero = F.lit(0).cast("long")
    top = ends.select("conv_id", *[zero.alias(k) for k in KEY], zero.alias("p1"), zero.alias("p2"), F.lit(0).alias("chars"), F.lit(1).alias("member"), (F.col("depth") == 0).cast("int").alias("end"))
    last = ends.where("depth > 0").select("conv_id", *KEY, *[F.lit(None).alias(c) for c in ("p1", "p2", "chars")], F.lit(0).alias("member"), F.lit(1).alias("end"))
    members = paths.withColumns({"member": F.lit(1), "end": F.lit(0)}).unionByName(top).unionByName(last)
    counts = [F.min("conv_id").alias("conv_id"), F.sum("member").alias("n_convs"), F.sum("end").alias("n_ends")]
    nodes = members.groupBy(*KEY).agg(*counts, *[F.max(c).alias(c) for c in ("p1", "p2", "chars")])
    own = [(F.col("n_ends") == F.col("n_convs")).cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved")]
    nodes = materialize(nodes.select("*", *own), "nodes")

    deepest = nodes.agg(F.coalesce(F.max("depth"), zero)).first()[0]
    adding = nodes.where("leaves > 0 or saved > 0")
    totals = subtree_totals(adding.where("depth > 0"), paths, deepest).select(*KEY, "leaves", "saved")
    whole = adding.groupBy(*[zero.alias(k) for k in KEY]).agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    children = nodes.where("depth > 0").select((F.col("depth") - 1).alias("depth"), F.col("p1").alias("k1"), F.col("p2").alias("k2"), F.lit(1).alias("children"))
    facts = totals.unionByName(whole).unionByName(children, True).unionByName(ends_hashes(ends), True)
    sums = [F.coalesce(F.sum(c), zero).alias(n) for c, n in (("children", "n_children"), ("leaves", "n_leaves"), ("saved", "saved_tokens"))]
    none = F.sha2(F.lit(""), 256)
    facts = facts.groupBy(*KEY).agg(*sums, F.coalesce(F.max("ends_sha256"), none).alias("ends_sha256"))

    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("k1").alias("p1"), F.col("k2").alias("p2"), F.col("conv_id").alias("parent_conv_id"))
    named = nodes.select("conv_id", *KEY, "p1", "p2", "n_convs").join(parents, ["depth", "p1", "p2"], "left")
    return named.join(facts, KEY).select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
