"""Score documents with two classifiers that teach each other (co-training).

One sees the words of a text, the other only what its page record says: source,
language, size and layout. Both learn from labelled documents whether a document
is acceptable (of good quality and not toxic). In each round, both views score the whole corpus in Spark, and each
learns from all documents that the other is sure of: how many good and bad ones have each feature. Only these counts reach
the driver, whose size is that of the models. In the end, a logistic model, fitted on labelled documents that
neither view has seen, turns both scores into one probability. All documents are scored in whole.

Labelled documents are bounded by ``LABELLED``; features are hashed indicators. Nothing else is limited. Null and empty
texts have no words and are scored by their record. Repeated rows count and are scored each; an id labelled more than once counts by its
worst label. Without labels of both kinds, every document gets the same score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sondeo.llm.quality_rules import measure
from sondeo.llm.terms import sampled_labels, term_hashes
from sondeo.llm.texts import SLICE_BYTES, over_texts, packed, slices
from sondeo.session import read_table

LABELLED = 12_000
ROUNDS = 2
SURE = 0.98
TERMS = 1 << 18
FACTS = 1 << 12


def text_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct features of each text, and how many it has."""
    owner, words, stems = term_hashes(*packed(column))
    both = np.concatenate([words, stems]) >> np.uint64(46)
    pairs = np.unique(np.concatenate([owner, owner]).astype(np.int64) * TERMS + both.astype(np.int64))
    return pairs % TERMS, np.bincount(pairs // TERMS, minlength=len(column))


def facts() -> Column:
    """What a page record says, as hashed indicators. Shares are in steps of a tenth, sizes in powers of two."""

    def tenth(part: str, whole: str) -> Column:
        return F.floor(10 * F.col(part) / F.greatest(F.col(whole), F.lit(1)))

    def power(count: str) -> Column:
        return F.floor(F.log2(F.col(count) + 1))

    said = {
        "source": F.col("row.source"),
        "lang": F.col("row.lang"),
        "words": power("n_words"),
        "lines": power("n_lines"),
        "word size": F.round(F.col("word_chars") / F.greatest("n_words", F.lit(1))),
        "symbols": tenth("n_symbols", "n_words"),
        "repeated lines": tenth("n_dup_lines", "n_lines"),
        "repeated words": tenth("n_repeat_words", "n_words"),
        "capitals": tenth("n_capitals", "word_chars"),
    }
    return F.array(*[F.pmod(F.xxhash64(F.lit(k), v.cast("string")), F.lit(FACTS)).cast("int") for k, v in said.items()])


def with_facts(docs: DataFrame, carry: list[str]) -> DataFrame:
    measured = measure(docs, np.zeros(0, np.uint64), list(dict.fromkeys([*carry, "source", "lang", "text"])))
    return measured.select(F.struct(*[F.col(f"row.`{c}`") for c in carry]).alias("doc"), "row.text", facts().alias("facts"))


def sums(weights: np.ndarray, features: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The sum of the weights of each document's features."""
    total = np.concatenate([[0.0], np.cumsum(weights[features])])
    ends = np.cumsum(counts)
    return total[ends] - total[ends - counts]


class Counts:
    """How many good and bad documents have each feature, and how many there are."""

    def __init__(self, size: int):
        self.having, self.all = np.zeros((2, size)), np.zeros(2)

    def add(self, features: np.ndarray, counts: np.ndarray, good: np.ndarray, chosen: np.ndarray | None = None) -> Counts:
        for kind in (0, 1):
            these = good == kind if chosen is None else chosen & (good == kind)
            self.having[kind] += np.bincount(features[np.repeat(these, counts)], minlength=self.having.shape[1])
            self.all[kind] += these.sum()
        return self

    def evidence(self) -> np.ndarray:
        """How far each feature's log odds surely differ from none: chance differences of rare features come out as 0."""
        bad, good = self.having + 1
        odds = np.log(good / (self.all[1] + 2)) - np.log(bad / (self.all[0] + 2))
        return np.sign(odds) * np.maximum(np.abs(odds) - 2 * np.sqrt(1 / good + 1 / bad), 0)


class Logistic:
    """Logistic regression on sets of indicators.

    It starts from the evidence for each feature, as far as this helps with the labelled documents, and is then fitted to these by
    scaled gradient steps. The counts ``told`` by the other view add to the evidence of the labels.
    """

    def __init__(self, size: int):
        self.weights, self.base = np.zeros(size), 0.0

    def scores(self, features: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return self.base + sums(self.weights, features, counts)

    def fit(self, features: np.ndarray, counts: np.ndarray, good: np.ndarray, told: Counts | None = None, steps: int = 60) -> Logistic:
        self.weights[:], self.base = 0.0, 0.0
        if len(np.unique(good)) < 2:
            return self
        known = Counts(len(self.weights)).add(features, counts, good)
        if told:
            known.having = known.having + told.having
            known.all = known.all + told.all
        evidence = known.evidence()
        scale = np.abs(evidence)
        share, self.base = newton(np.stack([sums(evidence, features, counts), np.ones(len(good))], 1), good)
        steepness = np.sign(evidence) * max(share, 0.0)
        self.weights = scale * steepness
        squares, base_square = np.full(len(scale), 1e-8), 1e-8
        for _ in range(steps):
            error = (good - chance(self.scores(features, counts))) / len(good)
            slope = scale * np.bincount(features, np.repeat(error, counts), len(scale)) - 1e-5 * steepness
            squares += slope**2
            base_square += error.sum() ** 2
            steepness += 0.3 * slope / np.sqrt(squares)
            self.weights = scale * steepness
            self.base += 0.3 * error.sum() / np.sqrt(base_square)
        return self


def newton(seen: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Factors of a small logistic model."""
    factors = np.zeros(seen.shape[1])
    for _ in range(25):
        p = chance(seen @ factors)
        slope = seen.T @ (good - p) - 1e-2 * factors
        factors += np.linalg.solve((seen * (p * (1 - p))[:, None]).T @ seen + 1e-2 * np.eye(len(factors)), slope)
    return factors


def chance(score: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


class View:
    """The labelled documents as one classifier sees them."""

    def __init__(self, size: int, features: list[np.ndarray]):
        self.model, self.features, self.size = Logistic(size), features, size

    def rows(self, index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        chosen = [self.features[i] for i in index]
        return np.concatenate([np.zeros(0, np.int64), *chosen]), np.array([len(x) for x in chosen], np.int64)

    def learn(self, index: np.ndarray, good: np.ndarray, told: Counts | None) -> None:
        self.model.fit(*self.rows(index), good, told)

    def scores(self, index: np.ndarray) -> np.ndarray:
        return self.model.scores(*self.rows(index))


def labelled_views(docs: DataFrame, labels: DataFrame, most: int = LABELLED) -> tuple[list[View], np.ndarray]:
    """Both views of at most ``most`` labelled documents, and their labels."""
    known = sampled_labels(labels, most).select("doc_id", F.col("good").cast("double").alias("good"))
    chosen = docs.select("doc_id", "text", "source", "lang").join(F.broadcast(known), "doc_id")

    def work(column):
        features, counts = text_features(column)
        return None, [pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)).astype(np.int32)), pa.array(features.astype(np.int32)))]

    found = over_texts(with_facts(chosen, ["doc_id", "good"]), work, [("terms", T.ArrayType(T.IntegerType()))], ["doc", "facts"])
    table = found.select("row.doc.doc_id", "row.doc.good", "row.facts", "terms").toArrow().sort_by("doc_id")
    views = [View(size, [x.values.to_numpy() for x in table.column(c)]) for c, size in (("terms", TERMS), ("facts", FACTS))]
    return views, table.column("good").to_numpy()


def seen_by_both(texts: pa.Array, said: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """The features of documents, and how many each has, for either view."""
    return [text_features(texts), (said.flatten().to_numpy(), np.diff(said.offsets.to_numpy()))]


def pseudo_labels(docs: DataFrame, views: list[View], sure: float = SURE) -> list[Counts]:
    """What each view is told by the other: counts over all documents that the other is sure of."""
    models = docs.sparkSession.sparkContext.broadcast([v.model for v in views])
    sizes = [v.size for v in views]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        told = [Counts(size) for size in sizes]
        for part in slices(batches, "text", SLICE_BYTES):
            seen = seen_by_both(part.column("text"), part.column("facts"))
            said = [chance(model.scores(*rows)) for model, rows in zip(models.value, seen, strict=True)]
            for own, rows, p in zip(told, seen, said[::-1], strict=True):
                own.add(*rows, p >= 0.5, (p >= sure) | (p <= 1 - sure))
        for view, own in enumerate(told):
            # The number of documents stands after the last feature.
            bad, good = np.append(own.having, own.all[:, None], 1)
            some = np.flatnonzero(good + bad)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(some), view)), pa.array(some), pa.array(bad[some]), pa.array(good[some])], ["view", "feature", "bad", "good"])

    counted = with_facts(docs, []).select("text", "facts").mapInArrow(count, "view long, feature long, bad double, good double")
    rows = counted.groupBy("view", "feature").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")).toPandas()
    result = []
    for view, size in enumerate(sizes):
        own, table = Counts(size), np.zeros((2, size + 1))
        mine = rows[rows["view"] == view]
        table[:, mine.feature] = mine[["bad", "good"]].to_numpy().T
        own.having, own.all = table[:, :-1], table[:, -1]
        result.append(own)
    return result


def co_train(docs: DataFrame, views: list[View], good: np.ndarray, rounds: int = ROUNDS) -> tuple[float, float, float]:
    """Fit both views; gives the factors of their scores in the common one, and its constant."""
    held = np.arange(len(good))[::4]
    train = np.setdiff1d(np.arange(len(good)), held)
    told: list[Counts | None] = [None, None]
    for step in range(rounds + 1):
        for view, own in zip(views, told, strict=True):
            view.learn(train, good[train], own)
        if step < rounds and len(np.unique(good[train])) == 2:
            told = pseudo_labels(docs, views)
    if len(np.unique(good[held])) < 2:
        return 0.0, 0.0, 0.0
    return tuple(newton(np.stack([np.clip(v.scores(held), -30, 30) for v in views] + [np.ones(len(held))], 1), good[held]))


def score(docs: DataFrame, views: list[View], factors: tuple[float, float, float], carry: list[str]) -> DataFrame:
    """``row`` (the carried columns), both views' scores and the ``probability`` that the document is acceptable."""
    models = docs.sparkSession.sparkContext.broadcast([v.model for v in views])

    def work(column, said):
        seen = seen_by_both(column, said)
        by_text, by_page = (np.clip(model.scores(*rows), -30, 30) for model, rows in zip(models.value, seen, strict=True))
        return None, [by_text, by_page, chance(factors[0] * by_text + factors[1] * by_page + factors[2])]

    fields = [(n, T.DoubleType()) for n in ("text_score", "page_score", "probability")]
    found = over_texts(with_facts(docs, carry), work, fields, ["doc"], also=["facts"])
    return found.select(F.col("row.doc").alias("row"), *[n for n, _ in fields])


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """The probability that each document is acceptable, and whether it is kept."""
    docs, labels = read_table(spark, base, "documents"), read_table(spark, base, "labels")
    views, good = labelled_views(docs, labels)
    found = score(docs, views, co_train(docs, views, good), ["doc_id"])
    return found.select("row.doc_id", "text_score", "page_score", "probability", (F.col("probability") >= 0.5).alias("kept"))
