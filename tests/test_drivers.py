"""Score effects against the normal equations solved with numpy."""

from __future__ import annotations

import numpy as np
import pytest

from sondeo import spec
from sondeo.operators import drivers
from sondeo.plans import survey

SCHEMA = "canal string, producto string, tienda string, agente string, satisfaccion bigint"


def solved(rows) -> dict:
    rows = [r for r in rows if r.satisfaccion is not None]
    held = [[(c, r[c]) for c in spec.CATEGORY_COLUMNS if r[c] is not None] for r in rows]
    names = sorted({v for values in held for v in values})
    x = np.zeros((len(rows), len(names) + 1))
    x[:, -1] = 1
    for i, values in enumerate(held):
        for v in values:
            x[i, names.index(v)] = 1
    penalty = np.eye(len(names) + 1)
    penalty[-1, -1] = 0
    effects = np.linalg.solve(x.T @ x + penalty, x.T @ [r.satisfaccion for r in rows])
    return {v: (e, n) for v, e, n in zip([*names, ("base", None)], effects, x.sum(axis=0))}


def check(clean):
    got = {(r.columna, r.valor): r for r in drivers.score_effects(clean).collect()}
    want = solved(clean.collect())
    assert got.keys() == want.keys()
    for k, (effect, n) in want.items():
        assert got[k].efecto == pytest.approx(effect, abs=5.2e-5) and got[k].encuestas == n


def test_effects_of_stored_responses(spark, sf001):
    check(survey.clean_responses(spark, sf001))


def test_nulls_blanks_and_rare_values(spark):
    rows = [("web", "a", "", None, 9), ("web", "b", None, None, 2), ("web", "a", "s", "x", 10), (None, None, None, None, 1), ("tel", "b", "s", "x", None)]
    check(spark.createDataFrame(rows, SCHEMA))


def test_equal_scores_and_no_scores(spark):
    same = spark.createDataFrame([("web", "a", "s", "x", 7), ("tel", "a", "s", "y", 7)], SCHEMA)
    assert {r.efecto for r in drivers.score_effects(same).where("columna != 'base'").collect()} == {0.0}
    assert drivers.score_effects(same.where("false")).collect() == []
