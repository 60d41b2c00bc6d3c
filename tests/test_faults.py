"""Faults and importance of published pages, worked out by hand or with numpy."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from sondeo.corpus import graph
from sondeo.plans import vault

# A made-up vault.
NOTES = {
    "index.md": "# Start\n[[a]] [[a#One]] [[a#^b1]] [[a#Two]] [[a#^b2]] [[#Start]] [[#Finish]] ![[#Start]] [[pic.png]] [[lost]] [[x/lost#y]] [[lost|again]]",
    "a.md": "---\naliases: [first, b]\n---\n# One\ntext ^b1\n```\n# Two\n```\n[[draft]] [[draft#One]] [[hidden]] [[first]] [[first#none]] [[old name]] [md](gone.md) `[[code]]`",
    "b.md": "[[a# One ]] [[A]] [[index#]]",
    "draft.md": "---\ndraft: true\naliases: [old name]\n---\n[[nowhere]]",
    "templates/hidden.md": "x",
    "c d.md": "one address",
    "c-d.md": "the same address",
    "pic.png": None,
}


def write_vault(spark, folder: str) -> str:
    rows = [(p, x, dt.datetime(2026, 1, 1)) for p, x in NOTES.items()]
    spark.createDataFrame(rows, "path string, text string, modified_ts timestamp_ntz").write.parquet(f"{folder}/notes.parquet")
    spark.createDataFrame([], "commit_id string, path string, commit_ts timestamp_ntz").write.parquet(f"{folder}/note_history.parquet")
    return folder


def test_faults_of_each_kind(spark, scratch):
    rows = [tuple(r) for r in vault.publish_check(spark, write_vault(spark, scratch)).collect()]
    assert sorted(rows) == sorted([
        ("index.md", "sin_seccion", "a#Two"), ("index.md", "sin_seccion", "a#^b2"), ("index.md", "sin_seccion", "index#Finish"),
        ("index.md", "sin_pagina", "lost"), ("index.md", "sin_pagina", "x/lost"),
        ("a.md", "no_publicada", "draft"), ("a.md", "no_publicada", "templates/hidden"), ("a.md", "sin_pagina", "old-name"),
        ("b.md", "sin_pagina", "A"), ("a.md", "direccion_repetida", "b"), ("b.md", "direccion_repetida", "b"),
        ("c d.md", "direccion_repetida", "c-d"), ("c-d.md", "direccion_repetida", "c-d"),
    ])


def importance(pages: list[str], links: set[tuple[str, str]]) -> np.ndarray:
    at = {p: i for i, p in enumerate(pages)}
    moves = np.zeros((len(pages), len(pages)))
    for target, source in links:
        if target != source:
            moves[at[target], at[source]] = 1
    given = moves.sum(axis=0)
    moves = np.where(given > 0, moves / np.maximum(given, 1), 1 / len(pages))
    return np.linalg.solve(np.eye(len(pages)) - 0.85 * moves, np.full(len(pages), 0.15 / len(pages)))


@pytest.mark.parametrize("kind", ["random", "ring", "star", "no links"])
def test_importance_solves_its_equations(spark, kind):
    rng = np.random.default_rng(3)
    pages = [f"p{i}" for i in range(40)]
    links = {
        "random": {(pages[a], pages[b]) for a, b in rng.integers(0, 30, (90, 2))},
        "ring": {(pages[i], pages[i - 1]) for i in range(40)} | {("p0", "p7")},
        "star": {("p0", p) for p in pages} | {("p1", "p0")},
        "no links": set(),
    }[kind]
    back = spark.createDataFrame([*links, *links], "slug string, source_slug string")
    found = graph.page_importance(spark.createDataFrame([(p,) for p in [*pages, "p0"]], "slug string"), back)
    got = {r.slug: r.importancia for r in found.collect()}
    assert len(got) == 40 and sum(got.values()) == pytest.approx(1)
    np.testing.assert_allclose([got[p] for p in pages], importance(pages, links), rtol=1e-4)


def test_importance_without_pages(spark):
    none = spark.createDataFrame([], "slug string, source_slug string")
    assert graph.page_importance(none, none).collect() == []
