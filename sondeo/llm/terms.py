"""Hashed terms of texts: whole words and word beginnings, without case.

Beginnings of five bytes also catch inflected and compound forms of a word.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sondeo.llm.texts import LETTERS_DIGITS, LOWER, Rolling, over_texts, packed, word_spans

STEM_BYTES = 5


def term_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text index of each word, the hash of the word and that of its beginning."""
    lowered = LOWER[data]
    first, end = word_spans(lowered, LETTERS_DIGITS)
    rolling = Rolling.of_bytes(lowered, seed=3)
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(np.searchsorted(first, bounds)))
    stems = rolling.spans(first, np.minimum(end, first + STEM_BYTES)) ^ np.uint64(0x5DEECE66D)
    return owner, rolling.spans(first, end), stems


def distinct_terms(docs: DataFrame, carry: list[str]) -> DataFrame:
    """One row per text and distinct term: ``row`` and ``term`` (a 64-bit hash)."""

    def work(column):
        owner, words, stems = term_hashes(*packed(column))
        both = np.stack([np.concatenate([owner, owner]).astype(np.uint64), np.concatenate([words, stems])], 1)
        both = both[np.lexsort((both[:, 1], both[:, 0]))]
        new = np.ones(len(both), bool)
        new[1:] = (both[1:] != both[:-1]).any(1)
        return both[new, 0].astype(np.int64), [both[new, 1].astype(np.int64)]

    return over_texts(docs, work, [("term", T.LongType())], carry)


def sampled_labels(labels: DataFrame, most: int) -> DataFrame:
    """At most ``most`` labelled ids, drawn by hash: ``doc_id``, ``quality``, ``toxic``, ``good``.

    An id labelled more than once counts as of low quality, or as toxic, if any of its rows says so.
    """
    return clean_labels(labels).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)


def clean_labels(labels: DataFrame) -> DataFrame:
    """One row per labelled id; rows without an id or a label are left out."""
    return (
        labels.where("doc_id is not null and quality is not null and toxic is not null")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"), F.max("toxic").alias("toxic"))
        .withColumn("good", (F.col("quality") == 1) & (F.col("toxic") == 0))
    )
