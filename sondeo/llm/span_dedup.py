"""Remove all bytes that lie in a string of 200 bytes occurring more than once.

Texts are taken as UTF-8 bytes. Every copy goes, the first one too, wherever
the others are: in the same document, overlapping, or in another one. Strings
are judged on the texts as they came.

Suffixes are sorted by radix passes from the most significant digit, and only
through the first 200 bytes. Their first digit is the anchor of the 200-byte
window (see ``repeats``); it deals suffixes out to buckets. Further digits are 40 bytes each,
sorted by their hash, since only equality counts. In each pass, a suffix that is alone in its group drops out; the
groups left after the last pass are exactly the repeated strings.

Null and empty texts have no bytes. Repeated rows are copies of each other.
Cutting can split a character, so what is left is binary.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sondeo.llm.repeats import LAST, Units, marked_windows, removed, with_marks
from sondeo.llm.texts import Rolling, byte_values, mix, over_texts
from sondeo.session import read_table

WINDOW_BYTES = 200
ANCHOR_BYTES = 64
DIGIT_BYTES = 40
EVERYONE = -LAST


def byte_units(column: pa.Array) -> Units:
    kind = pa.large_binary()
    column = pa.concat_arrays([column.cast(pa.large_string()).cast(kind).fill_null(b"")])
    _, offsets, buffer = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(buffer or b"", np.uint8)[bounds[0] : bounds[-1]]
    at = np.arange(len(data))
    return Units(byte_values(0)[data], bounds - bounds[0], data, at, at + 1)


def repeated_suffixes(window: int):
    """Compares suffixes of whole buckets through ``window`` bytes: all documents lose those that repeat."""

    def compare(bucket, low, n, count, strings):
        rolling = Rolling.of_bytes(np.frombuffer(b"".join(strings), np.uint8), seed=2)
        begin = np.cumsum(count + window - 1) - (count + window - 1)
        owner = np.repeat(np.arange(len(count)), count)
        at = np.repeat(begin - (np.cumsum(count) - count), count) + np.arange(len(owner))
        left, group = np.arange(len(at)), bucket[owner].astype(np.uint64)
        for depth in range(0, window, DIGIT_BYTES):
            digit = rolling.spans(at[left] + depth, at[left] + min(depth + DIGIT_BYTES, window))
            group = mix(mix(group) ^ digit)
            order = np.argsort(group)
            left, group = left[order], group[order]
            first = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
            together = np.add.reduceat(n[owner[left]], first)
            stay = np.repeat(together > 1, np.diff(np.append(first, len(left))))
            left, group = left[stay], group[stay]
            if not len(left):
                break
        limits = np.full(len(at), LAST)
        limits[left] = EVERYONE
        return limits

    return compare


def remove_repeated_spans(docs: DataFrame, window: int = WINDOW_BYTES, anchor: int = ANCHOR_BYTES) -> DataFrame:
    """``row`` (all columns but the text), ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and ``kept`` (binary)."""
    alone = F.when(F.col("n") > 1, F.lit(EVERYONE)).otherwise(F.lit(LAST))
    marks = marked_windows(docs, byte_units, window, anchor, F.col("n") > 1, repeated_suffixes(window), alone)

    def cut(column, spans):
        units = byte_units(column)
        gone = removed(spans, units.bounds, window)
        total = np.concatenate([[0], np.cumsum(gone)])
        begins = gone.copy()
        begins[1:] &= ~gone[:-1]
        inner = units.bounds[:-1][np.diff(units.bounds) > 0]
        begins[inner] = gone[inner]
        runs = np.concatenate([[0], np.cumsum(begins)])
        left = [units.data[a:b][~gone[a:b]].tobytes() for a, b in zip(units.bounds[:-1], units.bounds[1:], strict=True)]
        return None, [np.diff(units.bounds), np.diff(total[units.bounds]), np.diff(runs[units.bounds]), pa.array(left, pa.binary())]

    fields = [("n_bytes", T.LongType()), ("n_removed", T.LongType()), ("n_spans", T.LongType()), ("kept", T.BinaryType())]
    found = over_texts(with_marks(docs, marks), cut, fields, ["doc"], also=["spans"])
    return found.select(F.col("row.doc").alias("row"), *[n for n, _ in fields])


def span_report(spark: SparkSession, base: str) -> DataFrame:
    """Per document: its bytes, those removed, in how many runs, and a digest of the rest."""
    left = remove_repeated_spans(read_table(spark, base, "documents").select("doc_id", "text"))
    return left.select("row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
