"""Physical plans: one shuffle for cleaning, no Python in it, pruned scans
for KPIs, per-task top-k for tag listings."""

from __future__ import annotations

import re
import uuid

from sondeo.corpus import graph, search
from sondeo.plans import ingest, survey, vault


def _plan(spark, df) -> str:
    name = f"plan_{uuid.uuid4().hex[:8]}"
    df.createOrReplaceTempView(name)
    return "\n".join(r[0] for r in spark.sql(f"EXPLAIN FORMATTED SELECT * FROM {name}").collect())


def test_cleaning_has_one_shuffle_and_no_python(spark, sf01):
    plan = _plan(spark, survey.clean_responses(spark, sf01))
    assert len(re.findall(r"^\(\d+\) Exchange", plan, flags=re.M)) == 1
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_kpi_scans_are_pruned(spark, sf01):
    plan = _plan(spark, survey.kpi_summary(spark, sf01))
    schemas = re.findall(r"ReadSchema: (struct<.*>)", plan)
    assert schemas and all("comentario" not in s and "tienda" not in s for s in schemas)


def test_tag_listing_limits_per_task(spark, sf01):
    plan = _plan(spark, vault.tag_index(spark, sf01))
    assert len(re.findall(r"WindowGroupLimit", plan)) >= 2


def test_importance_steps_broadcast_no_weights(spark, monkeypatch):
    plans, store = [], graph.stored
    monkeypatch.setattr(graph, "stored", lambda df, path: plans.append(_plan(spark, df)) or store(df, path))
    pages = spark.createDataFrame([("a",), ("b",), ("c",)], "slug string")
    found = graph.page_importance(pages, spark.createDataFrame([("a", "b"), ("b", "a"), ("a", "c")], "slug string, source_slug string"))
    assert found.count() == 3
    assert len(plans) > 2 and not any("Broadcast" in plan for plan in plans)


def test_report_lines_come_from_stored_figures(spark, sf001):
    lines = ingest.summary_report_markdown(spark, sf001)
    assert lines.count() > 50
    assert not any("survey_raw" in file for file in lines.inputFiles())


def test_search_moves_only_the_best_hits(spark):
    # Words made up for the test: every document matches every query.
    words = " ".join(f"w{i}" for i in range(20))
    docs = spark.range(400).selectExpr("concat('p', id) slug", "'t' title", f"'{words}' content", "array('x') all_tags")
    queries = spark.range(10).selectExpr("id query_id", f"substr('{words}', 3 * id + 1) query")
    hits = search.search(search.build_search_index(docs), search.parse_queries(queries), docs.select("slug", "all_tags"))
    assert hits.count() == 80
    keys = [re.sub(r"#\d+L?", "", k) for k in re.findall(r"Arguments: hashpartitioning\((.*?), \d+\)", _plan(spark, hits))]
    assert "slug" in keys and "query_id, field" in keys
    assert not any("token" in k or {"query_id", "field", "slug"} <= set(k.split(", ")) for k in keys), keys


def test_snippets_move_texts_as_they_are(spark):
    content = spark.range(5).selectExpr("concat('p', id) slug", "concat('some words ', id) content")
    queries = search.parse_queries(spark.range(2).selectExpr("id query_id", "'words' query"))
    hits = queries.where("field = 'content'").crossJoin(content.select("slug")).select("query_id", "slug")
    plan = _plan(spark, search.snippets(hits, queries, content))
    moved = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*?)\]", plan)
    assert any("content" in columns for columns in moved) and not any("words" in columns for columns in moved), moved
