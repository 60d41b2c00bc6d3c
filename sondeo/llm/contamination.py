"""Find and remove passages of benchmark items in training documents.

A benchmark item's windows are its runs of 13 consecutive words (the whole
item where it is shorter), compared without case. The windows' hashes go to
all executors as one sorted table; tasks scan the rolling hashes of each
document's words for them and verify every hit on the words themselves.
A document is contaminated if at least a twentieth of its words lie in
occurrences of windows.

The broadcast table never exceeds about ``most_windows`` windows: a larger benchmark is
split into blocks by hash, and the documents are scanned once per block,
which gives the same result. Null and empty documents have no words and no
hits; null and empty items have no windows. Items that share an id count once; repeated documents are judged
alike. An item without an id marks words, but is not listed.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sondeo.llm.texts import LETTERS_DIGITS, LOWER, Rolling, materialize, over_texts, packed, word_spans
from sondeo.session import read_table

WINDOW_WORDS = 13
#: Windows that are broadcast at once; each takes a few hundred bytes.
MOST_WINDOWS = 200_000
#: A document is contaminated if this many times its hit words reach its words.
SHARE = 20


def words_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, Rolling]:
    """Lower-case bytes of the texts, where words begin and end, how many words precede each text, and the words' hashes."""
    data, bounds = packed(column)
    data = LOWER[data]
    first, end = word_spans(data, LETTERS_DIGITS)
    words = Rolling(Rolling.of_bytes(data).spans(first, end))
    return data, first, end, np.searchsorted(first, bounds), words


def joined_words(data: np.ndarray, first: np.ndarray, end: np.ndarray, at: int, size: int) -> str:
    return " ".join(bytes(data[first[k] : end[k]]).decode() for k in range(at, at + size))


def benchmark_windows(items: DataFrame, length: int = WINDOW_WORDS) -> DataFrame:
    """The distinct windows of each item: ``item_id``, ``size`` in words, ``hash`` and ``words`` joined by spaces."""

    def work(column):
        data, first, end, of_text, words = words_of(column)
        rows, sizes, hashes, found = [], [], [], []
        for i, (a, b) in enumerate(zip(of_text[:-1], of_text[1:], strict=True)):
            size = min(length, int(b - a))
            if size:
                at = np.arange(a, b - size + 1)
                rows += [i] * len(at)
                sizes += [size] * len(at)
                hashes.append(words.spans(at, at + size).astype(np.int64))
                found += [joined_words(data, first, end, x, size) for x in at]
        return np.array(rows, np.int64), [pa.array(sizes, pa.int32()), np.concatenate(hashes or [np.zeros(0, np.int64)]), pa.array(found, pa.string())]

    fields = [("size", T.IntegerType()), ("hash", T.LongType()), ("words", T.StringType())]
    return over_texts(items, work, fields, ["item_id"]).select("row.item_id", "size", "hash", "words").distinct()


def _scan(docs: DataFrame, windows: list, carry: list[str]) -> DataFrame:
    """Look for one block of windows and add what it hits to ``hits``."""
    shared = docs.sparkSession.sparkContext.broadcast([tuple(w) for w in windows])
    tables: dict = {}

    def by_size() -> dict:
        if not tables:
            for item, size, key, words in shared.value:
                tables.setdefault(size, {}).setdefault(key % (1 << 64), {}).setdefault(words, []).append(item)
            for size, known in tables.items():
                tables[size] = (np.sort(np.array(list(known), np.uint64)), known)
        return tables

    def work(column):
        data, first, end, of_text, words = words_of(column)
        hits: list[list] = [[] for _ in range(len(column))]
        for size, (keys, known) in by_size().items():
            hashes = words.windows(size)
            near = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
            for at in np.flatnonzero(keys[near] == hashes):
                text = int(np.searchsorted(of_text, at, "right")) - 1
                if at + size > of_text[text + 1]:
                    continue
                items = known[int(hashes[at])].get(joined_words(data, first, end, at, size))
                if items:
                    hits[text].append((int(at - of_text[text]), size, items))
        return None, [
            np.diff(of_text),
            pa.array([[h[0] for h in x] for x in hits], pa.list_(pa.int64())),
            pa.array([[h[0] + h[1] for h in x] for x in hits], pa.list_(pa.int64())),
            pa.array([sorted({i for h in x for i in h[2] if i is not None}) for x in hits], pa.list_(pa.int64())),
        ]

    spans = T.ArrayType(T.LongType())
    fields = [("n_words", T.LongType()), ("first", spans), ("end", spans), ("items", spans)]
    added = F.struct(
        F.concat("row.hits.first", "first").alias("first"),
        F.concat("row.hits.end", "end").alias("end"),
        F.array_union("row.hits.items", "items").alias("items"),
    )
    return over_texts(docs, work, fields, carry).select(*[f"row.{c}" for c in carry if c != "hits"], "n_words", added.alias("hits"))


def find_contamination(docs: DataFrame, items: DataFrame, carry: list[str], most_windows: int = MOST_WINDOWS) -> DataFrame:
    """``row`` (the carried columns), ``n_words``, ``hits`` (``first`` and ``end`` word of each hit, and the
    ``items`` they come from), ``n_hit`` (words in hits) and ``contaminated``."""
    windows = materialize(benchmark_windows(items), "windows")
    blocks = max(1, -(-windows.count() // most_windows))
    block = F.pmod(F.xxhash64("hash", "item_id"), F.lit(blocks))
    none = F.struct(*[F.array().cast("array<bigint>").alias(c) for c in ("first", "end", "items")])
    found = docs.select(F.struct(*[F.col(f"`{c}`") for c in carry]).alias("row"), "text", none.alias("hits"))
    for i in range(blocks):
        more = i + 1 < blocks
        found = _scan(found, windows.where(block == i).collect(), ["row", "hits", *(["text"] if more else [])])
        if more:
            found = materialize(found, "hits")
    n_hit = F.when(F.size("hits.first") > 0, words_in("hits.first", "hits.end")).otherwise(F.lit(0).cast("long"))
    found = found.withColumn("n_hit", n_hit)
    return found.withColumn("contaminated", (F.col("n_hit") > 0) & (SHARE * F.col("n_hit") >= F.col("n_words")))


def words_in(first: Column | str, end: Column | str) -> Column:
    """How many words lie in at least one of the spans."""
    spans = F.array_sort(F.arrays_zip(F.col(first).alias("a"), F.col(end).alias("b")))
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("reached"))

    def add(so_far: Column, span: Column) -> Column:
        new = F.greatest(span["b"] - F.greatest(span["a"], so_far["reached"]), F.lit(0).cast("long"))
        return F.struct((so_far["n"] + new).alias("n"), F.greatest(so_far["reached"], span["b"]).alias("reached"))

    return F.aggregate(spans, start, add, lambda x: x["n"])


def contamination_report(spark: SparkSession, base: str) -> DataFrame:
    """Per document: its words, those in benchmark passages, and a digest of the items found."""
    found = find_contamination(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"), ["doc_id"])
    ids = F.array_sort(F.transform("hits.items", lambda i: i.cast("string")))
    return found.select(
        F.col("row.doc_id").alias("doc_id"),
        "n_words",
        "n_hit",
        F.size("hits.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", ids), 256).alias("items_sha256"),
        "contaminated",
    )


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that aren't contaminated, with all their columns."""
    return find_contamination(docs, items, docs.columns).where("not contaminated").select("row.*")


def cut_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """All documents, each without the stretches of text from the first to the last word of every hit."""
    found = find_contamination(docs, items, docs.columns)

    @F.pandas_udf("string")
    def cut(text: pd.Series, first: pd.Series, end: pd.Series) -> pd.Series:
        def rest(value, starts, ends):
            if value is None or not len(starts):
                return value
            data = np.frombuffer(value.encode() + b"\n", np.uint8)
            begins, stops = word_spans(data, LETTERS_DIGITS)
            keep = np.ones(len(data) - 1, bool)
            for a, b in zip(starts, ends, strict=True):
                keep[begins[a] : stops[b - 1]] = False
            return bytes(data[:-1][keep]).decode()

        return pd.Series([rest(*x) for x in zip(text, first, end, strict=True)])

    columns = [F.col(f"row.`{c}`") if c != "text" else cut("row.text", "hits.first", "hits.end").alias("text") for c in docs.columns]
    return found.select(*columns)
