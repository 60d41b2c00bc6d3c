"""Hard negatives against a plain search."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sondeo.llm.hard_negatives import centred, hard_negatives, inner_products, primes_for, residues

SCHEMA = "vec_id long, embedding array<float>, label int, vector string, block int"


def plain(rows: list) -> set:
    """All scores of all rows; of rows with one id, the least counts."""
    known = {}
    for vec_id, embedding, label, *_ in rows:
        if None not in (vec_id, embedding, label) and all(x is not None and math.isfinite(x) for x in embedding):
            vector = [math.floor(256 * x) for x in np.array(embedding, np.float32).tolist()]
            known[vec_id] = min(known.get(vec_id, (label, vector)), (label, vector))
    found = set()
    for anchor, (label, vector) in known.items():
        if anchor % 10:
            continue
        scores = {i: sum(a * b for a, b in zip(vector, v, strict=False)) for i, (_, v) in known.items()}
        order = sorted(known, key=lambda i: (-scores[i], i))
        for p in [i for i in order if known[i][0] == label and i != anchor][:5]:
            fits = [i for i in order if known[i][0] != label and 30 * scores[p] <= 100 * scores[i] <= 90 * scores[p]]
            found |= {(anchor, p, k + 1, i, scores[p], scores[i]) for k, i in enumerate(fits[:10])}
    return found


def test_negatives_match_a_plain_search(spark):
    draw = np.random.default_rng(3)
    rows = [(i, (draw.normal(size=12) + (i % 3 == 0)).tolist(), int(i % 4), "extra", 1) for i in range(300)]
    rows += [(i, [1.0] * 12, i % 2, None, None) for i in range(300, 340)]  # ties
    rows += [(340, [0.5] * 5, 1, None, None), (350, [], 1, None, None), (350, [], 1, None, None), (20, [0.1], 0, None, None)]
    rows += [(None, [1.0] * 12, 1, None, None), (360, None, 1, None, None), (370, [1.0] * 12, None, None, None)]
    rows += [(380, [None, 1.0], 1, None, None), (390, [float("nan")], 1, None, None), (400, [float("inf")], 1, None, None)]
    got = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
    want = plain(rows)
    assert len(want) > 500
    assert {tuple(r) for r in got.collect()} == want
    assert got.count() == len(want)


def test_an_empty_table_has_no_negatives(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).isEmpty()


def test_vectors_beyond_exact_scores_are_refused(spark):
    with pytest.raises(ValueError, match="exact"):
        hard_negatives(spark.createDataFrame([(0, [8e6] * 4, 1)], "vec_id long, embedding array<double>, label int"), F.col("vec_id") == 0)


@pytest.mark.parametrize("size", [1, 64, 768, 4096])
def test_residues_give_exact_signed_products(size):
    draw = np.random.default_rng(size)
    left, right = draw.integers(-40_000, 40_000, (2, 7, size))
    primes = primes_for(size, 40_000**2 * size)
    assert all(size * (p // 2) ** 2 <= 1 << 24 for p in primes)
    assert (inner_products(residues(left, primes), residues(right, primes), primes) == left @ right.T).all()
    assert set(centred(np.arange(-20, 20), 5)) == {-2, -1, 0, 1, 2}
