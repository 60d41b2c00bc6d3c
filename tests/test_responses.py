"""Last-write-wins, validation and KPIs on a hand-made table.

The rows are made up for the test. Batch ``b`` is ingested after batch
``a``; each row exercises one rule (see the ``note`` column).
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from sondeo import spec
from sondeo.operators import metrics, responses
from sondeo.operators.ordering import number_rows

T_A = dt.datetime(2025, 12, 15, 6, 0)
T_B = dt.datetime(2026, 1, 15, 6, 0)

# (batch, fecha, id_respuesta, canal, satisfaccion, expected outcome, note)
EDGE_ROWS = [
    ("a", "03/11/2025", "R1", " Web ", "8", "evicted", "replaced by a later row of the same key"),
    ("a", "2025-11-13", "R2", "TELÉFONO", " 7,0 ", "clean", "ISO date, decimal comma"),
    ("a", "04/11/2025", "R3", "tienda", "No sé/No contesta", "clean", "no-answer spelling"),
    ("a", "05/12/2025", "R4", "web", "abc", "clean", "junk counts as no answer"),
    ("a", "31/02/2025", "R5", "web", "5", "fecha_invalida", "no such day"),
    ("a", "06/12/2025", "R6", "web", "11", "satisf_fuera_rango", "above the range"),
    ("a", None, "R7", "web", "0", "fecha_invalida;satisf_fuera_rango", "reason order"),
    ("a", "07/12/2025", None, "web", "4", "evicted", "null key, replaced by the blank key"),
    ("a", "08/12/2025", "  ", "web", "6", "id_respuesta_vacio", "blank key"),
    ("a", "09/12/2025", "R8", "web", "9", "evicted", "valid row replaced by an invalid one"),
    ("a", "10/12/2025", "R9", "web", "7,5", "satisf_no_entera", "fractional score"),
    ("a", "11/12/2025", "R10", "web", "1", "clean", "lower bound"),
    ("b", "03/11/2025", " R1", "Web", "10", "clean", "upper bound, padded key"),
    ("b", "sin fecha", "R8", "web", "9", "fecha_invalida", "evicts a valid row"),
]


@pytest.fixture(scope="module")
def edge_raw(spark):
    rows = []
    counters = {"a": 0, "b": 0}
    for batch, fecha, key, canal, score, _, _ in EDGE_ROWS:
        counters[batch] += 1
        rows.append((
            fecha, key, canal, None, score, None, None, None, None, None,
            f"{batch}.xlsx", T_A if batch == "a" else T_B, batch, counters[batch],
        ))
    schema = ", ".join(f"{c} string" for c in spec.SURVEY_COLUMNS) + ", _source_file string, _ingest_ts timestamp_ntz, _batch_id string, _row_no bigint"
    return spark.createDataFrame(rows, schema)


def test_layers_partition_kept_keys(edge_raw):
    clean = responses.clean_responses(edge_raw).collect()
    quarantine = responses.quarantine_responses(edge_raw).collect()
    assert sorted(r.id_respuesta for r in clean) == ["R1", "R10", "R2", "R3", "R4"]
    reasons = {r.id_respuesta: r._quarantine_reason for r in quarantine}
    assert reasons == {
        "R5": "fecha_invalida",
        "R6": "satisf_fuera_rango",
        "R7": "fecha_invalida;satisf_fuera_rango",
        "": "id_respuesta_vacio",
        "R8": "fecha_invalida",
        "R9": "satisf_no_entera",
    }
    by_key = {r.id_respuesta: r for r in clean}
    assert by_key["R2"].canal == "telefono" and by_key["R2"].satisfaccion == 7
    assert by_key["R1"].satisfaccion == 10 and by_key["R1"]._batch_id == "b"
    assert by_key["R3"].satisfaccion is None and by_key["R4"].satisfaccion is None
    q = {r.id_respuesta: r for r in quarantine}
    assert q["R9"].satisfaccion == "7,5" and q["R9"].satisfaccion_num is None
    assert q["R8"]._fecha_raw == "sin fecha" and q["R8"].fecha is None


def test_kpis(edge_raw):
    kpi = metrics.kpi_summary_from_validated(responses.validated_responses(edge_raw)).first().asDict()
    assert kpi == {
        "n_procesados": 11, "n_limpios": 5, "n_cuarentena": 6,
        "desde": dt.date(2025, 11, 3), "hasta": dt.date(2025, 12, 11),
        "n_nsnc": 2, "pct_nsnc": 40.0, "media_satisf": 6.0,
    }
    clean = responses.clean_responses(edge_raw)
    trend = [tuple(r) for r in metrics.monthly_trend(clean).collect()]
    assert trend == [(dt.date(2025, 11, 1), 3, 8.5), (dt.date(2025, 12, 1), 2, 1.0)]
    dist = dict((r.valor, r.n) for r in metrics.score_distribution(clean).collect())
    assert list(dist) == metrics.SCORE_LEVELS
    assert dist["1"] == 1 and dist["7"] == 1 and dist["10"] == 1 and dist["NS/NC"] == 2
    assert sum(dist.values()) == 5


def test_empty_input(edge_raw):
    empty = edge_raw.limit(0)
    kpi = metrics.kpi_summary_from_validated(responses.validated_responses(empty)).first().asDict()
    assert kpi == {
        "n_procesados": 0, "n_limpios": 0, "n_cuarentena": 0, "desde": None, "hasta": None,
        "n_nsnc": 0, "pct_nsnc": 0.0, "media_satisf": None,
    }
    clean = responses.clean_responses(empty)
    assert [r.n for r in metrics.score_distribution(clean).collect()] == [0] * 11
    assert metrics.monthly_trend(clean).count() == 0
    assert metrics.null_counts(clean).count() == 0


def test_evicted_and_versions(edge_raw):
    evicted = responses.evicted_rows(edge_raw).collect()
    assert sorted((r.clave, r._row_no, r.lote_ganador) for r in evicted if r.clave) == [("R1", 1, "b"), ("R8", 10, "b")]
    assert [(r.clave, r._row_no, r.lote_ganador) for r in evicted if r.clave is None] == [(None, 8, "a")]
    history = responses.version_history(edge_raw).collect()
    assert len(history) == 6
    latest = {r.clave: r._row_no for r in history if r.es_ultima}
    assert latest == {"R1": 1, "R8": 2, None: 9}


def test_exact_copies_are_evicted_once(spark, edge_raw):
    doubled = edge_raw.unionByName(edge_raw.where(F.col("_row_no") == 2))
    evicted = responses.evicted_rows(doubled)
    assert evicted.where(F.col("clave") == "R2").count() == 1
    assert evicted.count() == doubled.count() - responses.latest_per_key(doubled).count()


def test_number_rows_matches_window_on_skewed_groups(spark):
    # A made-up table where one group holds most rows, with ties.
    df = spark.range(0, 5000).select(
        F.when(F.col("id") % 10 < 7, F.lit(None)).otherwise((F.col("id") % 13).cast("string")).alias("g"),
        (F.col("id") % 977).alias("o"),
        F.col("id"),
    )
    got = number_rows(df, ["g"], ["o"], out_col="rn")
    # Ties in "o" may be numbered either way: compare the multiset of
    # (group, order value, position) ranges instead of row identities.
    w = Window.partitionBy("g").orderBy("o")
    expected = df.withColumn("rn", F.row_number().over(w))

    def summary(x):
        rows = x.groupBy("g", "o").agg(F.min("rn").alias("lo"), F.max("rn").alias("hi")).collect()
        return sorted(((r.g or ""), r.g is None, r.o, r.lo, r.hi) for r in rows)

    assert summary(got) == summary(expected)
    assert got.count() == df.count()


def test_summary_report_lines(edge_raw):
    from sondeo.sinks import report

    def lines(raw):
        v = responses.validated_responses(raw)
        clean = responses.clean_layer(v)
        out = report.summary_report_lines(
            metrics.kpi_summary_from_validated(v),
            metrics.score_distribution(clean),
            metrics.monthly_trend(clean),
            metrics.quarantine_summary(responses.quarantine_layer(v)),
        )
        return [r.line for r in out.collect()]

    text = lines(edge_raw)
    headings = [t for t in text if t.startswith("#")]
    assert headings == [report.TITLE, report.SECTION_SCOPE, report.SECTION_KPIS, report.SECTION_GLOSSARY,
                        report.SECTION_DISTRIBUTION, report.SECTION_TREND, report.SECTION_QUARANTINE]
    assert "- Fechas: 2025-11-03 — 2025-12-11" in text
    assert "| Nota media, de 1 a 10 | 6.00 |" in text and "| Sin nota, en % | 40.0 |" in text
    assert "| 2025-11-01 | 3 | 8.50 |" in text and "| NS/NC | 2 |" in text
    assert "| fecha_invalida;satisf_fuera_rango | 1 |" in text
    empty = lines(edge_raw.limit(0))
    assert "- Fechas: NA — NA" in empty and "| Nota media, de 1 a 10 | NA |" in empty
    assert report.NO_TREND in empty and report.NO_QUARANTINE in empty
    levels = [t for t in empty if any(t == f"| {lvl} | 0 |" for lvl in metrics.SCORE_LEVELS)]
    assert len(levels) == 11
