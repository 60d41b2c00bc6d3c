"""Scalar column functions against plain-Python definitions."""

from __future__ import annotations

import datetime as dt
import unicodedata

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sondeo.functions.dates import parse_note_date, parse_survey_date
from sondeo.functions.numbers import parse_decimal, round_half_even
from sondeo.functions.text import UNICODE_WHITESPACE, normalize_text, strip_accents, trim_unicode


def _fold(s: str) -> str:
    return "".join(c for c in unicodedata.normalize("NFD", s) if unicodedata.category(c) != "Mn")


def _single_fold(ch: str) -> bool:
    """Characters whose folded form is at most one character (the ones the
    translate table covers) and whose case mapping has no context rule."""
    return len(_fold(ch)) <= 1 and ch not in "Σς"


def _column(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_whitespace_set_is_python_strip(spark):
    assert all(c.isspace() for c in UNICODE_WHITESPACE)
    assert sorted(UNICODE_WHITESPACE) == sorted(chr(i) for i in range(0x110000) if chr(i).isspace())
    values = ["  a b\t\n", "　x ", "", None, "\x1c\x1fz\x85"]
    assert _column(spark, values, trim_unicode) == [None if v is None else v.strip() for v in values]


def test_strip_accents_examples(spark):
    values = ["ñandú", "TELÉFONO", "ß", "ø", "Ångström", "é", "Mała"]
    assert _column(spark, values, strip_accents) == ["nandu", "TELEFONO", "ß", "ø", "Angstrom", "e", "Mała"]


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(
        st.text(
            alphabet=st.characters(max_codepoint=0x2FFF, blacklist_categories=("Cs",)).filter(_single_fold),
            max_size=12,
        ),
        min_size=1,
        max_size=40,
    )
)
def test_normalize_text_matches_unicodedata(spark, values):
    expected = [_fold(v.strip()).lower() for v in values]
    assert _column(spark, values, normalize_text) == expected


def test_survey_dates(spark):
    cases = {
        "03/11/2025": dt.datetime(2025, 11, 3),
        "2025-11-13": dt.datetime(2025, 11, 13),
        "2024-02-29": dt.datetime(2024, 2, 29),
        "1/2/2025 8:05": dt.datetime(2025, 2, 1, 8, 5),
        "2025-01-30T10:11:12": dt.datetime(2025, 1, 30, 10, 11, 12),
        "2025-1-5 23:59": dt.datetime(2025, 1, 5, 23, 59),
        "12.06.2024": dt.datetime(2024, 6, 12),
        "26-7-2025": dt.datetime(2025, 7, 26),
        "15/06/2025 08:34": dt.datetime(2025, 6, 15, 8, 34),
        "31/02/2025": None,
        "2025-02-29": None,
        "13/25/2025": None,
        "30/01/2025T10:11": None,
        "2024/05/06": None,
        "45602": None,
        "12.06-2024": None,
        "2025-01-01 24:00": None,
        "2025-01-01 10:60": None,
        "sin fecha": None,
        "": None,
        None: None,
    }
    assert dict(zip(cases, _column(spark, list(cases), parse_survey_date))) == cases


def test_note_dates(spark):
    cases = {
        "2025-01-05": dt.datetime(2025, 1, 5),
        "2025-01-05T10:20:30": dt.datetime(2025, 1, 5, 10, 20, 30),
        "1/31/2025": dt.datetime(2025, 1, 31),
        "31/1/2025": None,
        "pronto": None,
        "2025-1-5": None,
    }
    assert dict(zip(cases, _column(spark, list(cases), parse_note_date))) == cases


def test_decimal_scores(spark):
    cases = {
        "7,0": 7.0, "7.5": 7.5, "+7": 7.0, "-1": -1.0, "10": 10.0, "1 0": 10.0,
        "7d": None, "NaN": None, "inf": None, "1e3": None, "7 u 8": None, "diez": None, "": None, None: None,
    }
    assert dict(zip(cases, _column(spark, list(cases), parse_decimal))) == cases


def test_round_half_even(spark):
    df = spark.createDataFrame([(5.125,), (1.015,), (0.125,), (2.675,), (-0.5,)], "x double")
    got = [r[0] for r in df.select(round_half_even("x", 2)).collect()]
    # Scale, round half to even, unscale, as NumPy does (2.675 -> 2.68,
    # where Python's decimal-exact round() gives 2.67).
    assert got == [float(np.round(v, 2)) for v in (5.125, 1.015, 0.125, 2.675, -0.5)]
    assert df.select(round_half_even(F.lit(2.5), 0)).first()[0] == 2.0


def test_accents_fold_as_in_nfd(spark):
    """Every character, alone: NFD without non-spacing marks."""
    chars = [chr(c) for c in range(1, 0x110000) if not 0xD800 <= c <= 0xDFFF and unicodedata.category(chr(c)) != "Cn"]
    want = {c: "".join(x for x in unicodedata.normalize("NFD", c) if unicodedata.category(x) != "Mn") for c in chars}
    rows = spark.createDataFrame([(c,) for c in chars if ord(c) < 0x30000], "c string")
    got = {r.c: r.folded for r in rows.select("c", strip_accents("c").alias("folded")).collect()}
    assert [c for c, folded in got.items() if folded != want[c]] == []
    assert rows.sparkSession.range(1).select(strip_accents(F.lit("a한글é"))).first()[0] == "a" + unicodedata.normalize("NFD", "한글") + "e"
