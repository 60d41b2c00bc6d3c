"""Vectorised work on the texts of Arrow batches: words, spans and rolling hashes.

``over_texts`` runs a function over slices of a text column inside Spark tasks.
Within a slice, all texts lie in one byte array, each followed by a newline, so
words and windows of many documents are found with a few numpy calls. Memory
is bounded by the slice size or by the longest single text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from sondeo.session import work_dir

SLICE_BYTES = 1 << 20
#: Bytes from which on a span is hashed in whole.
LONG = 512

# Bytes that make up words. Bytes from 128 up belong to non-ASCII characters.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False
LETTERS_DIGITS = np.zeros(256, bool)
LETTERS_DIGITS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def slices(batches: Iterator[pa.RecordBatch], text: str, limit: int) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with at most ``limit`` bytes of text, one row at least."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        first = 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(ends, ends[first] - sizes[first] + limit, "right")))
            yield batch.slice(first, last - first)
            first = last


def over_texts(
    docs: DataFrame,
    work: Callable[..., tuple[np.ndarray | None, Sequence]],
    fields: Sequence[tuple[str, T.DataType]],
    carry: Sequence[str],
    also: Sequence[str] = (),
    text: str = "text",
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Run ``work`` over slices of the text column.

    ``work`` gets the texts, and the columns named in ``also``, and returns ``(rows, columns)``: the values of
    ``fields`` and, where it makes any number of rows per text, the index of
    the text each belongs to (None: one row per text, in order). The result
    holds the carried input columns in the struct ``row``, so that their names
    can't clash with ``fields``.
    """
    kept = [docs.schema[c] for c in carry]
    schema = T.StructType([T.StructField("row", T.StructType(kept)), *(T.StructField(n, t) for n, t in fields)])
    names = [f.name for f in kept]
    own = [n for n, _ in fields]
    wanted = [docs[f"`{c}`"] for c in dict.fromkeys([*carry, text, *also])]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text, limit):
            rows, columns = work(part.column(text), *(part.column(c) for c in also))
            carried = [part.column(n) for n in names]
            if rows is not None:
                index = pa.array(rows)
                carried = [c.take(index) for c in carried]
            row = pa.StructArray.from_arrays(carried, names)
            yield pa.RecordBatch.from_arrays([row, *(c if isinstance(c, pa.Array) else pa.array(c) for c in columns)], ["row", *own])

    return docs.select(*wanted).mapInArrow(run, schema)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: Sequence[str]) -> Iterator[pa.Table]:
    """Rows that arrive sorted by ``keys``, cut only between groups."""
    rest = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([rest, table]) if rest is not None else table
        last = np.ones(len(table), bool)
        for key in keys:
            column = table.column(key).to_numpy()
            last &= column == column[-1]
        cut = int(np.argmax(last))
        if cut:
            yield table.slice(0, cut)
        rest = table.slice(cut)
    if rest is not None:
        yield rest


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back: later uses
    don't repeat the work, and losing executors doesn't lose it."""
    path = work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def packed(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array, each followed by a newline, and where each begins."""
    kind = pa.large_string()
    lines = pc.binary_join_element_wise(pc.fill_null(column.cast(kind), ""), pa.scalar("", kind), pa.scalar("\n", kind))
    _, offsets, data = lines.buffers()
    bounds = np.frombuffer(offsets, np.int64)[lines.offset : lines.offset + len(lines) + 1]
    return np.frombuffer(data, np.uint8)[: bounds[-1]], bounds


def word_spans(data: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of each run of bytes that ``word`` accepts. The last byte is a newline."""
    inside = np.zeros(len(data) + 1, bool)
    inside[1:] = word[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[0::2], edges[1::2]


def per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``flags`` between successive bounds."""
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that sums and products of the results don't cancel out."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def powers(size: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64, ``size`` at least."""
    known = _POWERS.get(seed)
    if known is None or len(known[0]) < size:
        base = (0x9E3779B97F4A7C15 + 8 * seed) | 5
        both = []
        for b in (base, pow(base, -1, 1 << 64)):
            steps = np.full(1 << size.bit_length(), b, np.uint64)
            steps[0] = 1
            both.append(np.cumprod(steps))
        known = _POWERS[seed] = (both[0], both[1])
    return known


def byte_values(seed: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(1, 1 << 63, 256, dtype=np.uint64)


class Rolling:
    """Hashes of any span of a sequence, each in constant time, from prefix sums."""

    data: np.ndarray | None = None

    def __init__(self, values: np.ndarray, seed: int = 0):
        up, self.inverse = powers(len(values) + 1, seed)
        self.total = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * up[: len(values)], out=self.total[1:])

    @classmethod
    def of_bytes(cls, data: np.ndarray, seed: int = 0) -> Rolling:
        rolling = cls(byte_values(seed)[data], seed)
        rolling.data, rolling.seed = data, seed
        return rolling

    def spans(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The hash of each span. Sums modulo 2**64 can agree for long, patterned bytes, so long spans of bytes are hashed in whole;
        these may not overlap much."""
        result = mix((self.total[end] - self.total[first]) * self.inverse[first])
        if self.data is not None:
            for i in np.flatnonzero(end - first >= LONG):
                result[i] = xxhash.xxh3_64_intdigest(self.data[first[i] : end[i]].tobytes(), self.seed)
        return result

    def windows(self, length: int) -> np.ndarray:
        """The hash of each window of ``length`` values, by first position."""
        n = len(self.total) - length
        if n <= 0:
            return np.zeros(0, np.uint64)
        return mix((self.total[length:] - self.total[:n]) * self.inverse[:n])


def repeated(keys: np.ndarray) -> np.ndarray:
    """Whether each key occurs more than once."""
    if not len(keys):
        return np.zeros(0, bool)
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
    return twice[at] == keys


def covered(flags: np.ndarray, length: int) -> np.ndarray:
    """Positions that lie in a window of ``length`` beginning at a flagged position."""
    edges = np.zeros(len(flags) + length, np.int64)
    edges[: len(flags)] += flags
    edges[length:] -= flags
    return np.cumsum(edges)[: len(flags)] > 0
