"""Vault queries against their reference SQL, run in DuckDB on the same
tables (sf0.01 and the small table set with odd rows)."""

from __future__ import annotations

import glob
import os
from collections import Counter

import duckdb
import pytest

from sondeo.corpus.vault_sql import reference_sql
from sondeo.plans import vault


def _norm(v):
    return tuple(v) if isinstance(v, list) else v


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
    got = Counter(tuple(_norm(x) for x in r) for r in getattr(vault, name)(spark, base).collect())
    expected = Counter(tuple(_norm(x) for x in r) for r in con.execute(reference_sql()[name]).fetchall())
    assert got == expected
