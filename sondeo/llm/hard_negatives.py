"""Mine hard negatives: for an anchor and a similar row of its own label, the most similar rows of other labels.

Vectors are rounded down to integers, and scores are their exact inner products. The products are computed with
float32 matrix multiplication in a residue number system: components are taken modulo a few primes, so small that
no sum leaves the integers that float32 holds exactly; Chinese remaindering gives the signed score.

The rows are dealt into blocks. Every anchor meets every block, and of each meeting only the best rows stay, so
what is merged afterwards grows with anchors times blocks. A task holds one block and reads the anchors in slices.

Rows without an id, label or vector, or with a null or non-finite component, take no part. Of several rows with one
id, the least in label and vector counts. Shorter vectors are filled with zeros. Ties go to the smaller id. An empty
table gives no rows; further columns are ignored. Vectors so long that a score might not fit raise an error.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sondeo.llm.texts import materialize

SCALE = 256
N_POSITIVES = 5
N_NEGATIVES = 10
#: A negative's score lies between these percentages of the positive's.
WINDOW = (30, 90)
#: Components in a block of rows, and scores computed at once.
BLOCK_VALUES = 1 << 22
SCORES = 1 << 21
#: float32 holds all integers up to here.
EXACT = 1 << 24


def primes_for(size: int, bound: int) -> list[int]:
    """Odd primes whose product exceeds ``2 * bound``, each so small that an inner product of ``size`` centred
    residues stays exact in float32."""
    found, product = [], 1
    candidate = 2 * int((EXACT // max(size, 1)) ** 0.5) + 1
    while product <= 2 * bound:
        while candidate > 2 and any(candidate % d == 0 for d in range(3, int(candidate**0.5) + 1, 2)):
            candidate -= 2
        if candidate < 3:
            raise ValueError("vectors are too long for exact scores")
        found.append(candidate)
        product *= candidate
        candidate -= 2
    return found


def centred(values: np.ndarray, prime: int) -> np.ndarray:
    """Residues between ``-prime / 2`` and ``prime / 2``."""
    half = prime // 2
    return (values + half) % prime - half


def residues(vectors: np.ndarray, primes: list[int]) -> list[np.ndarray]:
    return [centred(vectors, p).astype(np.float32) for p in primes]


def inner_products(left: list[np.ndarray], right: list[np.ndarray], primes: list[int]) -> np.ndarray:
    """Exact inner products of all rows of ``left`` and ``right``, given as residues.

    The digits of a number in the mixed radix of the primes are centred too, so their sum has the right sign.
    """
    total, radix = 0, 1
    for a, b, prime in zip(left, right, primes, strict=True):
        rest = (a @ b.T).astype(np.int64) - total
        digit = centred(centred(rest, prime) * pow(radix, -1, prime), prime)
        total = total + digit * radix
        radix *= prime
    return total


def matrix(column: pa.Array, size: int) -> np.ndarray:
    """Lists of integers as rows, filled with zeros up to ``size``."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    result = np.zeros((len(column), size), np.int64)
    result[np.arange(size) < lengths[:, None]] = column.flatten().to_numpy()
    return result


def usable(embeddings: DataFrame, scale: int) -> DataFrame:
    """``vec_id``, ``label`` and the integer ``vector`` of the rows that take part."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("int"))
    rows = embeddings.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    least = F.min(F.struct("label", vector.alias("vector"))).alias("least")
    return rows.groupBy("vec_id").agg(least).select("vec_id", "least.*")


def meet(rows: DataFrame, anchors: DataFrame, n_blocks: int, size: int, primes: list[int], best: Callable, schema: str) -> DataFrame:
    """Run ``best`` on the scores of each slice of anchors with each block of rows.

    ``best`` gets the anchors as an Arrow table, the ids and labels of the block's rows, and one line of keys per
    anchor, which order the rows by score and then by smaller id; ``key // len(ids)`` is the score.
    """
    extra = [c for c in anchors.columns if c not in ("vec_id", "label", "vector")]
    types = {f.name: f.dataType for f in anchors.schema}
    own = F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).cast("int")
    dealt = rows.select(own.alias("block"), F.lit(0).alias("side"), "vec_id", "label", "vector", *[F.lit(None).cast(types[c]).alias(c) for c in extra])
    sent = anchors.select(F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("block"), F.lit(1).alias("side"), "vec_id", "label", "vector", *extra)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, parts, known = None, [], None
        for batch in batches:
            place = batch.column("block").to_numpy() * 2 + batch.column("side").to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(place)) + 1), batch.num_rows]
            for a, b in zip(edges[:-1], edges[1:], strict=True):
                if a == b:
                    continue
                part = batch.slice(a, b - a)
                current, side = divmod(int(place[a]), 2)
                if current != block:
                    block, parts, known = current, [], None
                if side == 0:
                    parts.append(part)
                    continue
                if known is None and parts:
                    table = pa.Table.from_batches(parts).combine_chunks()
                    ids = table.column("vec_id").to_numpy()
                    vectors = np.concatenate([matrix(c, size) for c in table.column("vector").chunks])
                    known = ids, table.column("label").to_numpy(), residues(vectors, primes)
                    parts = []
                if known is None:
                    continue
                ids, labels, right = known
                step = max(1, SCORES // len(ids))
                for at in range(0, part.num_rows, step):
                    some = part.slice(at, step)
                    scores = inner_products(residues(matrix(some.column("vector"), size), primes), right, primes)
                    yield from best(some, ids, labels, scores * len(ids) + np.arange(len(ids))[::-1])

    met = dealt.unionByName(sent).repartition("block").sortWithinPartitions("block", "side", "vec_id")
    return met.mapInArrow(run, schema)


def best_positives(n: int) -> Callable:
    """The ``n`` best other rows of each anchor's label."""

    def best(anchors, ids, labels, keys):
        own = anchors.column("vec_id").to_numpy()
        allowed = (labels == anchors.column("label").to_numpy()[:, None]) & (ids != own[:, None])
        keys = np.where(allowed, keys, np.iinfo(np.int64).min)
        if n < len(ids):
            keys = np.partition(keys, len(ids) - n, axis=1)[:, -n:]
        anchor, place = np.nonzero(keys > np.iinfo(np.int64).min)
        score, back = np.divmod(keys[anchor, place], len(ids))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (own[anchor], ids[len(ids) - 1 - back], score)], ["anchor_id", "positive_id", "positive_score"])

    return best


def best_negatives(n: int, window: tuple[int, int]) -> Callable:
    """For each positive of an anchor, the ``n`` best rows of other labels whose scores lie in the window."""
    low, high = window

    def best(anchors, ids, labels, keys):
        size = len(ids)
        own, label = anchors.column("vec_id").to_numpy(), anchors.column("label").to_numpy()
        found = []
        for i, positives in enumerate(anchors.column("positives").to_pylist()):
            ordered = np.sort(keys[i][labels != label[i]])
            for p in positives:
                least, most = -(-low * p["positive_score"] // 100), high * p["positive_score"] // 100
                a, b = np.searchsorted(ordered, [least * size, (most + 1) * size])
                score, back = np.divmod(ordered[max(a, b - n) : b], size)
                same = np.ones(len(score), np.int64)
                found.append((own[i] * same, p["positive_id"] * same, p["positive_score"] * same, ids[size - 1 - back], score))
        if found:
            names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found, strict=True)], names)

    return best


def first_rows(found: DataFrame, group: list[str], score: str, row_id: str, n: int) -> DataFrame:
    """The ``n`` best rows of each group, with their ``rank``."""
    order = Window.partitionBy(*group).orderBy(F.desc(score), row_id)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    scale: int = SCALE,
    n_positives: int = N_POSITIVES,
    n_negatives: int = N_NEGATIVES,
    window: tuple[int, int] = WINDOW,
) -> DataFrame:
    """Negatives for the rows ``vec_id``, ``label``, ``embedding`` that ``is_anchor`` selects.

    Gives ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``. An
    anchor's positives are the ``n_positives`` best rows of its label. A positive without a negative in the window gives no row.
    """
    rows = materialize(usable(embeddings, scale), "vectors")
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    n_rows, size, bound = rows.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("vector")), F.lit(0)), F.coalesce(F.max(square), F.lit(0.0))).first()
    n_blocks = max(rows.sparkSession.sparkContext.defaultParallelism, -(-n_rows * max(size, 1) // BLOCK_VALUES))
    # Keys hold a score times the rows of a block, and windows a score times 100.
    if bound * max(100, 4 * n_rows / n_blocks + 1000) >= 1 << 62:
        raise ValueError("vectors are too long for exact scores")
    primes = primes_for(size, int(bound))

    anchors = rows.where(is_anchor)
    near = meet(rows, anchors, n_blocks, size, primes, best_positives(n_positives), "anchor_id long, positive_id long, positive_score long")
    positives = first_rows(near, ["anchor_id"], "positive_score", "positive_id", n_positives)
    positives = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    asked = materialize(anchors.join(positives, "vec_id"), "anchors")
    schema = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    far = meet(rows, asked, n_blocks, size, primes, best_negatives(n_negatives, window), schema)
    best = first_rows(far, ["anchor_id", "positive_id"], "negative_score", "negative_id", n_negatives)
    return best.select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), "negative_id", "positive_score", "negative_score")
