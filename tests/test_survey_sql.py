"""Survey queries against their reference SQL, run in DuckDB on the same
tables (sf0.01 and the small table set with nulls and repeated keys)."""

from __future__ import annotations

import glob
import math
import os
from collections import Counter

import duckdb
import pytest

from sondeo.operators.survey_sql import reference_sql
from sondeo.plans import survey


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    return v


def _bag(rows):
    return Counter(tuple(_norm(x) for x in r) for r in rows)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    base = os.path.join(data_dir, request.param)
    con = duckdb.connect()
    for p in glob.glob(os.path.join(base, "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(p)[:-8]} AS SELECT * FROM '{p}'")
    return base, con


@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_query_matches_reference_sql(spark, tables, name):
    base, con = tables
    got = _bag(getattr(survey, name)(spark, base).collect())
    expected = _bag(con.execute(reference_sql()[name]).fetchall())
    assert got == expected
