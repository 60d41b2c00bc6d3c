"""Remove passages of 50 words that an earlier document has too.

A window is 50 consecutive words of one document. Every word goes that lies in
a window whose words also start somewhere in a document with a smaller id, so
the first document with a passage keeps it. Windows are judged on the texts as
they came. Buckets of windows are formed as in ``repeats``; inside a bucket,
sorting brings equal windows together and shows the lowest id of each.

Null and empty texts have no words. Documents that share an id don't take
passages from each other; documents without an id come after all others and keep what only they share.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sondeo.llm.repeats import Units, marked_windows, removed, with_marks
from sondeo.llm.texts import NOT_SPACE, Rolling, mix, over_texts, packed, word_spans
from sondeo.session import read_table

WINDOW_WORDS = 50
ANCHOR_WORDS = 16


def word_units(column: pa.Array) -> Units:
    """The words of the texts, and the same words separated by single spaces."""
    data, bounds = packed(column)
    first, end = word_spans(data, NOT_SPACE)
    keep = NOT_SPACE[data]
    keep[end] = True
    spaced = data[keep]
    ends = np.cumsum(end - first + 1) - 1
    spaced[ends] = 32
    return Units(Rolling.of_bytes(data).spans(first, end), np.searchsorted(first, bounds), spaced, ends - (end - first), ends)


def lowest_rank(window: int):
    """Compares windows of whole buckets: the lowest rank that has each."""

    def compare(bucket, low, n, count, strings):
        data = np.frombuffer(b" ".join([*strings, b""]), np.uint8)
        first, end = word_spans(data, NOT_SPACE)
        words = Rolling(Rolling.of_bytes(data).spans(first, end))
        begin = np.cumsum(count + window - 1) - (count + window - 1)
        owner = np.repeat(np.arange(len(count)), count)
        at = np.repeat(begin - (np.cumsum(count) - count), count) + np.arange(len(owner))
        keys = mix(words.spans(at, at + window) ^ mix(bucket[owner].astype(np.uint64)))
        # Strings come by bucket and rank, so the first of equal windows has the lowest.
        _, earliest, which = np.unique(keys, return_index=True, return_inverse=True)
        return low[owner[earliest]][which]

    return compare


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS, anchor: int = ANCHOR_WORDS) -> DataFrame:
    """``row`` (all columns but the text), ``n_words``, ``n_removed`` and ``text``: the words that stay, joined by one space."""
    marks = marked_windows(docs, word_units, window, anchor, F.col("low") < F.col("high"), lowest_rank(window), F.col("low"))

    def cut(column, spans):
        words = word_units(column)
        gone = removed(spans, words.bounds, window)
        sizes = np.diff(words.bounds)
        owner = np.repeat(np.arange(len(sizes)), sizes)
        lengths = words.end - words.first + 1
        stay = np.repeat(~gone, lengths)
        bytes_left = np.bincount(owner[~gone], lengths[~gone], len(sizes)).astype(np.int64)
        # Each kept word brings the space after it; the last one's is left out.
        left = np.split(words.data[stay], np.cumsum(bytes_left)[:-1])
        return None, [sizes, np.bincount(owner[gone], minlength=len(sizes)), pa.array([x[:-1].tobytes() for x in left], pa.binary()).cast(pa.string())]

    fields = [("n_words", T.LongType()), ("n_removed", T.LongType()), ("text", T.StringType())]
    return over_texts(with_marks(docs, marks), cut, fields, ["doc"], also=["spans"]).select(F.col("row.doc").alias("row"), "n_words", "n_removed", "text")


def passage_report(spark: SparkSession, base: str) -> DataFrame:
    """Per document: its words, those removed, and a digest of the rest."""
    left = remove_repeated_passages(read_table(spark, base, "documents").select("doc_id", "text"))
    return left.select("row.doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
