"""Survey reports against results worked out by hand or run by run."""

from pyspark.sql import functions as F

from sondeo.operators import metrics
from sondeo.plans import survey


def test_trend_revisions_follow_the_trend_after_each_run(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/survey_raw.parquet").select(*survey._KPI)
    runs = [r[0] for r in raw.select("_ingest_ts").distinct().orderBy("_ingest_ts").collect()]
    kept = {r[0] for r in spark.createDataFrame([(t,) for t in [*runs[:3], runs[-1]]], "t timestamp_ntz").collect()}
    raw = raw.where(F.col("_ingest_ts").isin(list(kept))).cache()
    before, want = {}, set()
    for run in sorted(kept):
        seen = raw.where(F.col("_ingest_ts") <= F.lit(run))
        after = {r.mes: (r.encuestas, r.media_satisf) for r in metrics.monthly_trend(survey.responses.clean_responses(seen)).collect()}
        for month in before.keys() | after.keys():
            a, b = before.get(month, (0, None)), after.get(month, (0, None))
            if a != b:
                want.add((run, month, a[0], b[0], a[1], b[1]))
        before = after
    found = metrics.monthly_trend_revisions(survey.responses.validate(survey.responses.latest_per_run(raw)))
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(want) and set(rows) == want


def test_comment_words_count_once_per_response(spark):
    clean = spark.createDataFrame(
        [("Año bueno, BUENO!", 9), ("bueno2malo", None), ("malo", 2), (None, 5)], "comentario string, satisfaccion long"
    )
    found = {tuple(r) for r in metrics.comment_word_scores(clean).collect()}
    assert found == {("año", 1, 9.0), ("bueno", 2, 9.0), ("malo", 2, 2.0)}


def test_layer_tables_are_replaced_whole(spark, sf001, scratch):
    raw = spark.read.parquet(f"{sf001}/survey_raw.parquet")
    for _ in range(2):
        counts = {r.tabla: r.filas for r in survey.replace_layer_tables(spark, sf001, scratch).collect()}
        assert counts["raw_encuestas"] == raw.count() == spark.table("raw_encuestas").count()
        keys = raw.select(survey.responses.response_key()).distinct().count()
        assert counts["clean_encuestas"] + counts["quarantine_encuestas"] == keys
