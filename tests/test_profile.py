"""Column profiles and widths against a brute-force pandas computation over
the collected typed rows (sf0.001)."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sondeo import spec
from sondeo.operators import responses
from sondeo.operators.ordering import number_rows
from sondeo.session import read_table


@pytest.fixture(scope="module")
def typed(spark, sf001):
    return responses.normalize_export(read_table(spark, sf001, "survey_raw"))


def _render(v, kind: str) -> str | None:
    if v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NaT:
        return None
    if kind == "timestamp_ntz":
        return pd.Timestamp(v).strftime("%Y-%m-%d %H:%M:%S")
    if kind == "double":
        return repr(float(v))
    return str(v)


@pytest.fixture(scope="module")
def frame(typed):
    types = {f.name: f.dataType.simpleString() for f in typed.schema.fields}
    rows = typed.collect()
    return pd.DataFrame([r.asDict() for r in rows]), types


def _expected_profile(frame):
    pdf, types = frame
    out = {}
    for batch, g in pdf.groupby("_batch_id"):
        g = g.sort_values("_row_no", kind="stable")
        first = g.drop_duplicates("_row_no").head(3)
        for c in spec.SURVEY_COLUMNS:
            rendered = [_render(v, types[c]) for v in g[c]]
            nulls = sum(v is None for v in rendered)
            distinct = len({v for v in rendered if v is not None})
            sample = "; ".join("<NA>" if _render(v, types[c]) is None else _render(v, types[c]) for v in first[c])
            pct = float(np.round(nulls / len(g) * 100, 2))
            out[(batch, c)] = (types[c], len(g), nulls, pct, distinct, sample)
    return out


def test_number_rows_splits_a_group_of_identical_rows(spark):
    # Made-up rows: one group of 4,000 identical rows and a few small groups.
    hot = spark.range(4000).select(F.lit("hot").alias("g"), F.lit(1).alias("o"))
    small = spark.range(50).select((F.col("id") % 5).cast("string").alias("g"), F.col("id").alias("o"))
    df = hot.unionByName(small)
    numbered = number_rows(df, ["g"], ["o"], out_col="rn")
    counts = {r.g: (r.n, r.lo, r.hi, r.d) for r in numbered.groupBy("g").agg(
        F.count(F.lit(1)).alias("n"), F.min("rn").alias("lo"), F.max("rn").alias("hi"), F.count_distinct("rn").alias("d")
    ).collect()}
    assert counts["hot"] == (4000, 1, 4000, 4000)
    assert all(v == (10, 1, 10, 10) for k, v in counts.items() if k != "hot")
