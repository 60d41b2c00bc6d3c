"""Quality rules whose cutoffs have a proven limit on falsely rejected documents.

Several measures of a document give points: the more, the surer it is that documents with so much are bad.
The most that one of them gives, the score, is compared with one cutoff of the document's stratum (its language).
Labelled documents are split by a hash of their id. One half, with all strata together, sets the points, and
rates the cutoffs by how well they separate bad from good documents; the
other half must prove the one that is used: with the exact binomial tail, it rejects
at most ``max_rejected`` of the acceptable documents. The error level is divided among
the strata (Bonferroni), so all cutoffs hold together. With one score, a stratum needs few labels:
with four strata, 86 acceptable documents can prove a cutoff. One that can't be proven isn't applied.

A fixed base rule rejects texts of under 50 words, and those in which more than half of
the words repeat. Null and empty texts have no words, so the base rule
rejects them. Documents without a stratum form one of their own. Repeated rows are
judged alike; labels are looked up by ``doc_id``.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from sondeo.llm.texts import NOT_SPACE, Rolling, covered, materialize, mix, over_texts, packed, per_text, repeated, word_spans
from sondeo.llm.terms import clean_labels, distinct_terms, sampled_labels, term_hashes
from sondeo.session import read_table

BASE = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
COUNTS = [*BASE, "n_lines", "n_capitals", "n_listed"]

# What each rule gives points for, in whole steps: the higher, the worse.
RULES = {
    "symbols": "100 * n_symbols div greatest(n_words, 1)",
    "repeated_words": "100 * n_repeat_words div greatest(n_words, 1)",
    "repeated_lines": "100 * n_dup_lines div greatest(n_lines, 1)",
    "capitals": "100 * n_capitals div greatest(word_chars, 1)",
    "listed_words": "n_listed",
}

MAX_REJECTED = 0.05
ERROR_LEVEL = 0.05
#: Rejecting one good document must buy at least so many bad ones.
PRICE = 100
#: The most points of a rule. Each doubles the odds that a document is bad.
MOST_POINTS = 10
#: The points of a single listed word: 97% of the documents that have it are toxic, which are odds of 32 to 1.
LISTED_POINTS = 5
#: Labelled documents that the word list is learned from. They bound its length too, since each word is in four of them.
LIST_SAMPLE = 20_000
BROADCAST_ROWS = 10_000

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
CAPITALS = np.zeros(256, bool)
CAPITALS[65:91] = True


def learn_listed_terms(docs: DataFrame, labels: DataFrame, sample: int = LIST_SAMPLE) -> np.ndarray:
    """Hashes of terms that occur in toxic documents and hardly anywhere else.

    They come from a bounded sample of the labelled documents of the proposing half.
    """
    chosen = sampled_labels(labels.where(_proposes(F.col("doc_id"))), sample)
    known = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    found = distinct_terms(known, ["toxic"]).groupBy("term").agg(
        F.sum("row.toxic").alias("toxic"), F.count(F.lit(1)).alias("all")
    )
    rows = found.where("toxic >= 4 and toxic >= 0.97 * all").collect()
    return np.sort(np.array([r.term for r in rows], np.int64).astype(np.uint64))


def measure(docs: DataFrame, listed: np.ndarray, carry: list[str]) -> DataFrame:
    """Count what the rules look at, in every whole text: ``row`` with the carried columns, and ``COUNTS``."""

    def work(column):
        data, bounds = packed(column)
        first, end = word_spans(data, NOT_SPACE)
        of_text = np.searchsorted(first, bounds)
        n_words = np.diff(of_text)
        owner = np.repeat(np.arange(len(n_words)), n_words)
        inside = NOT_SPACE[data]
        rolling = Rolling.of_bytes(data)
        text_key = mix(np.arange(1, len(n_words) + 1, dtype=np.uint64))

        newline = np.flatnonzero(data == 10)
        starts = np.concatenate([[0], newline[:-1] + 1])
        line_owner = np.searchsorted(bounds, starts, "right") - 1
        line_keys = mix(rolling.spans(starts, newline) ^ text_key[line_owner])
        has_word = np.searchsorted(first, newline) > np.searchsorted(first, starts)
        owners, keys = line_owner[has_word], line_keys[has_word]
        _, seen = np.unique(keys, return_index=True)
        n_dup = np.bincount(owners, minlength=len(n_words)) - np.bincount(owners[seen], minlength=len(n_words))

        again = np.zeros(len(first), bool)
        threes = Rolling(rolling.spans(first, end)).windows(3)
        if len(threes):
            whole = owner[:-2] == owner[2:]
            again[: len(threes)][whole] = repeated(mix(threes[whole] ^ text_key[owner[:-2][whole]]))
            again = covered(again, 3)

        listed_owner, words, stems = term_hashes(data, bounds)
        hit = np.isin(words, listed) | np.isin(stems, listed)
        return None, [
            n_words,
            per_text(inside & ((data & 0xC0) != 0x80), bounds),
            per_text(SYMBOLS[data], bounds),
            n_dup,
            np.bincount(owner[again], minlength=len(n_words)),
            np.bincount(line_owner, minlength=len(n_words)),
            per_text(CAPITALS[data], bounds),
            np.bincount(listed_owner[hit], minlength=len(n_words)),
        ]

    return over_texts(docs, work, [(c, T.LongType()) for c in COUNTS], carry)


def _proposes(doc_id):
    return F.pmod(F.xxhash64(doc_id, F.lit("half")), F.lit(2)) == 0


@F.pandas_udf(T.DoubleType())
def binomial_tail(rejected: pd.Series, total: pd.Series, rate: pd.Series) -> pd.Series:
    """P(X <= rejected) for X of ``total`` draws at ``rate``: how likely so few rejections are if the true rate is that high."""
    import math

    def tail(k: int, n: int, p: float) -> float:
        if n == 0 or k >= n:
            return 1.0
        term, total = n * math.log1p(-p), 0.0
        logs = [term]
        for i in range(int(k)):
            term += math.log((n - i) / (i + 1) * p / (1 - p))
            logs.append(term)
        top = max(logs)
        total = sum(math.exp(x - top) for x in logs)
        return min(1.0, math.exp(top + math.log(total)))

    return pd.Series([tail(int(k), int(n), float(p)) for k, n, p in zip(rejected, total, rate, strict=True)])


def learn_points(measured: DataFrame, labels: DataFrame) -> dict[str, list[int]]:
    """For each rule, the steps from which on it gives one point, two points, and so on."""
    steps = F.explode(F.array(*[F.struct(F.lit(n).alias("rule"), F.expr(e).cast("long").alias("step")) for n, e in RULES.items()]))
    counted = (
        measured.select(F.col("row.doc_id").alias("doc_id"), steps.alias("r"))
        .join(clean_labels(labels).where(_proposes(F.col("doc_id"))), "doc_id")
        .groupBy("r.rule", F.least("r.step", F.lit(1000)).alias("step"))
        .agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
        .toPandas()
    )
    points = {}
    for rule in RULES:
        own = counted[(counted.rule == rule) & (counted.step > 0)].sort_values("step", ascending=False)
        odds = own.bad.cumsum() / (own.good.cumsum() + 1)
        reached = [own.step[odds >= 2**k] for k in range(1, MOST_POINTS + 1)]
        points[rule] = [int(x.min()) for x in reached if len(x)]
    # The list was learned from the same documents: one word counts for no more than the list asks for, each doubling for one more.
    points["listed_words"] = points["listed_words"][:LISTED_POINTS]
    points["listed_words"] += [points["listed_words"][-1] * 2**k for k in range(1, 6) if points["listed_words"]]
    return points


def given(points: dict[str, list[int]]) -> dict[str, Column]:
    """The points that each rule gives a measured document."""
    return {r: reduce(lambda a, b: a + b, [(F.expr(RULES[r]) >= x).cast("int") for x in steps], F.lit(0)) for r, steps in points.items()}


def score(points: dict[str, list[int]]) -> Column:
    """The points of the rule that gives most."""
    return F.greatest(*given(points).values())


def fit_cutoffs(
    measured: DataFrame,
    labels: DataFrame,
    points: dict[str, list[int]],
    stratum: str = "lang",
    max_rejected: float = MAX_REJECTED,
    error_level: float = ERROR_LEVEL,
) -> DataFrame:
    """Proven cutoffs: ``stratum``, ``cutoff`` (a document whose score reaches it goes), ``rejected`` and
    ``total`` acceptable documents of the proving half, and the tail probability ``p``.

    All labelled documents count. They are reduced to one row per stratum and score before any of them meet.
    """
    binned = (
        measured.select(F.col("row.doc_id").alias("doc_id"), F.col(f"row.{stratum}").alias("stratum"), score(points).alias("score"))
        .join(clean_labels(labels), "doc_id")
        .groupBy("stratum", "score")
        .agg(*[
            F.count(F.when(half & kind, 1)).alias(name)
            for name, half, kind in (
                ("good", _proposes(F.col("doc_id")), F.col("good")),
                ("bad", _proposes(F.col("doc_id")), ~F.col("good")),
                ("proof", ~_proposes(F.col("doc_id")), F.col("good")),
            )
        ])
    )
    group = Window.partitionBy("stratum")
    above = group.orderBy(F.desc("score"))
    tested = (
        binned.select(
            "stratum", "score",
            (F.sum("bad").over(above) - PRICE * F.sum("good").over(above)).alias("gain"),
            F.sum("proof").over(above).alias("rejected"),
            F.sum("proof").over(group).alias("total"),
        )
        .where("gain > 0 and score > 0")
    )
    strata = binned.agg(F.count_distinct(F.coalesce("stratum", F.lit(""))).alias("strata"))
    level = error_level / max(1, strata.first().strata)
    # Higher cutoffs reject fewer, so they are proven as well: tested from the highest down, they share one error level.
    proven = tested.withColumn("p", binomial_tail("rejected", "total", F.lit(max_rejected))).where(F.col("p") <= level)
    best = F.max_by(F.struct(F.col("score").alias("cutoff"), "rejected", "total", "p"), F.struct("gain", "score"))
    return proven.groupBy("stratum").agg(best.alias("best")).select("stratum", "best.*")


def judge(measured: DataFrame, points: dict[str, list[int]], cutoffs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Add ``base_failed``, ``failed_rules`` (those that gave points, if the score reaches the cutoff) and ``kept`` to measured documents."""
    limits = cutoffs.select(F.struct("stratum", "cutoff").alias("limit"))
    if limits.count() <= BROADCAST_ROWS:
        limits = F.broadcast(limits)
    gave = F.array_compact(F.array(*[F.when(n > 0, F.lit(r)) for r, n in given(points).items()]))
    broken = F.when(score(points) >= F.col("limit.cutoff"), gave).otherwise(F.array().cast("array<string>"))
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (
        measured.join(limits, F.col(f"row.{stratum}").eqNullSafe(F.col("limit.stratum")), "left")
        .withColumn("base_failed", base_failed)
        .withColumn("failed_rules", broken)
        .withColumn("kept", ~base_failed & (F.size("failed_rules") == 0))
        .drop("limit")
    )


def fit(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, DataFrame, dict[str, list[int]], DataFrame]:
    """The word list, the measured documents (``doc_id`` and ``lang`` carried), the points and the cutoffs."""
    listed = learn_listed_terms(docs, labels)
    measured = materialize(measure(docs, listed, ["doc_id", "lang"]), "measures")
    points = learn_points(measured, labels)
    return listed, measured, points, materialize(fit_cutoffs(measured, labels, points), "cutoffs")


def judge_documents(spark: SparkSession, base: str) -> DataFrame:
    """The verdict on every document, with its counts."""
    _, measured, points, cutoffs = fit(read_table(spark, base, "documents"), read_table(spark, base, "labels"))
    return judge(measured, points, cutoffs).select(F.col("row.doc_id").alias("doc_id"), *BASE, "base_failed", "kept", "failed_rules")


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass, with all their columns. The rules are learned from labelled documents alone."""
    labelled = docs.join(clean_labels(labels).select("doc_id"), "doc_id", "left_semi")
    listed, _, points, cutoffs = fit(labelled, labels)
    return judge(measure(docs, listed, docs.columns), points, cutoffs).where("kept").select("row.*")
