"""Invariants of the survey layers on the test tables."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sondeo.operators import metrics, responses
from sondeo.session import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def raw(request, spark, data_dir):
    return read_table(spark, os.path.join(data_dir, request.param), "survey_raw")


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_results_do_not_depend_on_partitioning(raw):
    one = raw.coalesce(1)
    many = raw.repartition(37, "comentario")
    assert _bag(responses.clean_responses(one)) == _bag(responses.clean_responses(many))
    assert _bag(responses.quarantine_responses(one)) == _bag(responses.quarantine_responses(many))


def test_layers_partition_the_distinct_keys(raw):
    keys = raw.select(responses.response_key().alias("k")).distinct()
    clean = responses.clean_responses(raw).select(responses.response_key().alias("k"))
    quarantine = responses.quarantine_responses(raw).select(responses.response_key().alias("k"))
    both = clean.unionByName(quarantine)
    assert both.count() == keys.count()
    assert both.distinct().count() == keys.count()
    assert clean.join(quarantine, clean["k"].eqNullSafe(quarantine["k"]), "inner").count() == 0


def test_reports_sum_to_the_clean_count(raw):
    clean = responses.clean_responses(raw)
    n = clean.count()
    assert metrics.score_distribution(clean).agg(F.sum("n")).first()[0] == n
    assert metrics.monthly_trend(clean).agg(F.sum("encuestas")).first()[0] == n
    assert metrics.channel_monthly_trend(clean).agg(F.sum("encuestas")).first()[0] == n
    quarantine = responses.quarantine_responses(raw)
    assert metrics.quarantine_summary(quarantine).agg(F.sum("n")).first()[0] == quarantine.count()
