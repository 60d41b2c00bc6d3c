"""Vault operators on a small vault written for the test (all notes are
made up), plus slug vectors."""

from __future__ import annotations

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from sondeo.corpus import documents, links, site
from sondeo.functions.slugs import encode_uri, simple_slug, slugify_path
from sondeo.plans.vault import Vault, site_index_rows

NOW = dt.datetime(2026, 1, 1)

NOTES = {
    "index.md": """---
title: Inicio
tags: portada, Calidad de datos, portada
date: 2025-01-05
aliases: [home, "old home"]
---
# Inicio
Bienvenida. [[a]] [[b/c|la c]] [[missing]] [[Resumen]] [texto](docs/x.md#sec) <a href="https://example.org/p">web</a>
`[[in code]]` and #tag/sub and #2025 and ![[img.png]] %%oculto [[hidden]]%% ^blk1

## Repetido
```
[[fenced]] #fenced
```
## Repetido
### Más ## detalle
#### Hondo
""",
    "a.md": """+++
title = "Nota A"
tags = ["x/y"]
draft = false
+++
# A
texto de a [[index]] #x/y
""",
    "b/c.md": "---\ntitle: C\ndraft: yes\n---\nSolo texto. [[a#A]]",
    "b/d.md": "---\ndraft: true\n---\nBorrador [[a]]",
    "b/Resumen.md": "# R1\n[[c]]",
    "e/Resumen.md": "# R2\n",
    "private/x.md": "privado [[a]]",
    "img.png": None,
    "docs/x.md": "---\ntitle: X\ndraft: \"true\"\n---\n## sec\ncontenido",
    "e/Pregunta.md": "---\ntitle: ¿Por qué? 7\naliases: [¿por qué? 7, otra]\ntags: a, b\n---\ntexto",
}


@pytest.fixture(scope="module")
def notes(spark):
    rows = [(p, t, dt.datetime(2025, 6, 1)) for p, t in NOTES.items()]
    return spark.createDataFrame(rows, "path string, text string, modified_ts timestamp_ntz")


@pytest.fixture(scope="module")
def vault(spark, notes):
    history = spark.createDataFrame(
        [("c1", "a.md", dt.datetime(2025, 7, 1)), ("c1", "a.md", dt.datetime(2025, 7, 1))],
        "commit_id string, path string, commit_ts timestamp_ntz",
    )
    return Vault(notes, history)


def test_slug_vectors(spark):
    cases = {
        "content/index.md": "content/index",
        "content/_index.md": "content/index",
        "content/cool.png": "content/cool.png",
        "index.md": "index",
        "test.mp4": "test.mp4",
        "note with spaces.md": "note-with-spaces",
        "notes.with.dots.md": "notes.with.dots",
        "test/special chars?.md": "test/special-chars",
        "test/special chars #3.md": "test/special-chars-3",
        "cool/what about r&d?.md": "cool/what-about-r-and-d",
        "Objetivo 95% 7.md": "Objetivo-95-percent-7",
        "acentos/Reunión 1.md": "acentos/Reunión-1",
    }
    df = spark.createDataFrame([(k,) for k in cases], "p string")
    got = dict(df.select("p", slugify_path("p")).collect())
    assert got == cases
    simple = {"index": "/", "abc": "abc", "abc/index": "abc/", "abc/def": "abc/def"}
    df = spark.createDataFrame([(k,) for k in simple], "s string")
    assert dict(df.select("s", simple_slug("s")).collect()) == simple
    df = spark.createDataFrame([("a b/Reunión-1",)], "s string")
    assert df.select(encode_uri("s")).first()[0] == "a%20b/Reuni%C3%B3n-1"


def test_scan_and_front_matter(vault):
    docs = {r.path: r for r in vault.docs.collect()}
    assert set(docs) == {"index.md", "a.md", "b/c.md", "b/d.md", "b/Resumen.md", "e/Resumen.md", "docs/x.md", "e/Pregunta.md"}
    fm = {r.path: r for r in documents.extract_frontmatter(vault.docs).collect()}
    assert fm["index.md"].title == "Inicio"
    assert fm["index.md"].tags == ["portada", "Calidad-de-datos"]
    assert fm["index.md"].aliases == ["home", "old home"]
    assert fm["index.md"].created == "2025-01-05" and fm["index.md"].published == "2025-01-05"
    assert fm["a.md"].title == "Nota A" and fm["a.md"].tags == ["x/y"] and fm["a.md"].draft is False
    assert fm["b/c.md"].draft is False
    assert fm["b/d.md"].draft is True and fm["docs/x.md"].draft is True
    assert fm["b/Resumen.md"].title == "Resumen" and fm["b/Resumen.md"].tags == []
    # A plain scalar with '? ' inside a flow list is valid YAML 1.2.
    assert fm["e/Pregunta.md"].title == "¿Por qué? 7" and fm["e/Pregunta.md"].aliases == ["¿por qué? 7", "otra"]
    assert fm["e/Pregunta.md"].tags == ["a", "b"]


def test_comments_tags_and_words(vault):
    parsed = {r.path: r for r in vault.parsed.collect()}
    assert "oculto" not in parsed["index.md"].clean_text
    tags = {(r.path, r.tag): r.source for r in links.extract_tags(vault.parsed).collect()}
    assert tags[("index.md", "tag/sub")] == "inline"
    assert tags[("index.md", "portada")] == "frontmatter"
    assert ("index.md", "2025") not in tags and ("index.md", "fenced") not in tags
    assert tags[("a.md", "x/y")] == "frontmatter"
    words = {r.path: r.words for r in documents.reading_time(vault.docs).collect()}
    assert words["b/c.md"] == 3


def test_links(vault):
    rows = links.extract_links(links.parse_text(vault.docs)).where(F.col("path") == "index.md").orderBy("pos").collect()
    got = [(r.syntax, r.target, r.anchor, r.alias, r.kind, r.embed_type) for r in rows]
    assert got == [
        ("wiki", "a", None, None, "internal", None),
        ("wiki", "b/c", None, "la c", "internal", None),
        ("wiki", "missing", None, None, "internal", None),
        ("wiki", "Resumen", None, None, "internal", None),
        ("markdown", "docs/x.md", "sec", None, "internal", None),
        ("html", "https://example.org/p", None, None, "external", None),
        ("wiki", "img.png", None, None, "embed", "image"),
    ]
    resolved = {(r.path, r.target_slug): r.existe for r in links.resolve_links(vault.resolved_rows()).collect()}
    assert resolved[("index.md", "a")] is True
    assert resolved[("index.md", "docs/x")] is True
    assert resolved[("index.md", "img.png")] is True
    assert resolved[("index.md", "missing")] is False
    assert resolved[("index.md", "Resumen")] is False  # two pages are named Resumen
    assert resolved[("b/Resumen.md", "b/c")] is True  # the short name c is unique
    broken = {(r.path, r.target) for r in links.broken_links(vault.resolved_rows()).collect()}
    assert broken == {("index.md", "missing"), ("index.md", "Resumen")}
    back = {(r.slug, r.source_slug) for r in links.backlinks(vault.resolved_rows(), vault.published).collect()}
    assert ("a", "index") in back and ("index", "a") in back and ("b/c", "index") in back
    assert not any(s == "b/d" for _, s in back)


def test_outline(vault):
    out = site.heading_outline(links.parse_text(vault.docs)).where(F.col("path") == "index.md").orderBy("pos").collect()
    assert [(r.depth, r.text, r.anchor) for r in out] == [
        (0, "Inicio", "inicio"),
        (1, "Repetido", "repetido"),
        (1, "Repetido", "repetido-1"),
        (2, "Más ## detalle", "más--detalle"),
    ]


def test_site_views(vault):
    published = vault.published
    dated = site.dated_titles(published, vault.dates(now=NOW))
    tree = {r.folder: r for r in site.folder_tree(dated).collect()}
    assert set(tree) == {"", "b", "e"}
    assert tree["e"].n_hijos == 2
    assert tree[""].n_hijos == 3 and tree[""].has_index is True and tree[""].parent is None
    assert tree["b"].depth == 1 and tree["b"].n_hijos == 2 and tree["b"].has_index is False
    crumbs = site.breadcrumbs(published).where(F.col("path") == "b/c.md").orderBy("pos").collect()
    assert [(r.slug, r.nombre) for r in crumbs] == [("index", "Home"), ("b/index", "b"), ("b/c", "C")]
    index = {r.slug: r for r in site_index_rows(vault).collect()}
    assert index["index"].links == ["a", "b/c", "missing", "Resumen", "docs/x", "img.png"]
    assert index["index"].tags == ["portada", "Calidad-de-datos", "tag/sub"]
    aliases = {(r.alias_slug, r.slug) for r in links.alias_redirects(published).collect()}
    assert aliases == {("home", "index"), ("old-home", "index"), ("¿por-qué-7", "e/Pregunta"), ("otra", "e/Pregunta")}


def test_link_strategies(spark, vault):
    known = links.known_slugs(vault.notes, vault.aliases())
    rows = spark.createDataFrame(
        [("b/c.md", 0, "wiki", "../a", None, None, "internal", None),
         ("b/c.md", 1, "wiki", "Resumen", None, None, "internal", None),
         ("b/c.md", 2, "wiki", "./d", None, None, "internal", None)],
        "path string, pos int, syntax string, target string, anchor string, alias string, kind string, embed_type string",
    )
    rel = {r.pos: (r.target_slug, r.existe) for r in links.resolve_link_rows(rows, known, "relative").collect()}
    assert rel == {0: ("a", True), 1: ("b/Resumen", True), 2: ("b/d", True)}
    absolute = {r.pos: (r.target_slug, r.existe) for r in links.resolve_link_rows(rows, known, "absolute").collect()}
    assert absolute[1] == ("Resumen", False) and absolute[2] == ("d", False)


def test_publish_modes(vault):
    drafts_dropped = {r.path for r in documents.published_documents(vault.parsed).collect()}
    assert "b/d.md" not in drafts_dropped and "a.md" in drafts_dropped
    explicit = {r.path for r in documents.published_documents(vault.parsed, explicit=True).collect()}
    assert explicit == set()


def test_transclusions(spark):
    from sondeo.corpus import render

    # A made-up two-note vault.
    notes = spark.createDataFrame(
        [
            ("p.md", "# P\nIntro\n## A\ntexto a ^blk1\n### A1\nsub\n## B\nb text", dt.datetime(2025, 1, 1)),
            ("q.md", "![[p]] ![[p#A]] ![[p#^blk1]] ![[p#Nope]] ![[missing]]", dt.datetime(2025, 1, 1)),
        ],
        "path string, text string, modified_ts timestamp_ntz",
    )
    v = Vault(notes, spark.createDataFrame([], "commit_id string, path string, commit_ts timestamp_ntz"))
    rows = render.resolve_transclusions(v.resolved_rows(), links.parse_text(v.docs)).orderBy("pos").collect()
    got = [(r.target_slug, r.anchor, r.mode, r.content) for r in rows]
    body = "# P\nIntro\n## A\ntexto a ^blk1\n### A1\nsub\n## B\nb text"
    assert got == [
        ("p", None, "page", body),
        ("p", "A", "section", "## A\ntexto a ^blk1\n### A1\nsub"),
        ("p", "^blk1", "block", "texto a"),
        ("p", "Nope", "unresolved", None),
        ("missing", None, "unresolved", None),
    ]


def test_section_of_a_long_page(spark):
    """A page is searched for headings once, so the time grows with its lines, not with their square."""
    from sondeo.corpus import render

    # A made-up page of 20,000 lines, and a note that embeds one section of it.
    page = "\n".join(f"## S{i}\ntext {i}" for i in range(10_000))
    notes = spark.createDataFrame([("p.md", page, NOW), ("q.md", "![[p#S7000]]", NOW)], "path string, text string, modified_ts timestamp_ntz")
    v = Vault(notes, spark.createDataFrame([], "commit_id string, path string, commit_ts timestamp_ntz"))
    began = time.monotonic()
    rows = render.resolve_transclusions(v.resolved_rows(), links.parse_text(v.docs)).collect()
    assert [(r.mode, r.content) for r in rows] == [("section", "## S7000\ntext 7000")]
    assert time.monotonic() - began < 60


def test_descriptions(spark):
    from sondeo.corpus import render

    # Made-up notes: one with a front-matter description, one with short
    # sentences, one with a single very long sentence.
    short = " ".join(f"Frase {i} con <b> & texto." for i in range(20))
    long = "palabra " * 80
    notes = spark.createDataFrame(
        [
            ("a.md", "---\ndescription: Hecho a mano\n---\nCuerpo.", dt.datetime(2025, 1, 1)),
            ("b.md", "# T\n" + short, dt.datetime(2025, 1, 1)),
            ("c.md", long, dt.datetime(2025, 1, 1)),
        ],
        "path string, text string, modified_ts timestamp_ntz",
    )
    v = Vault(notes, spark.createDataFrame([], "commit_id string, path string, commit_ts timestamp_ntz"))
    got = {r.path: r.description for r in render.describe_documents(v.parsed).collect()}
    assert got["a.md"] == "Hecho a mano"
    # Seven sentences take 148 characters; the eighth would not fit in 150.
    assert got["b.md"] == "T " + " ".join(f"Frase {i} con &amp; texto." for i in range(7))
    assert got["c.md"].endswith("...") and len(got["c.md"]) == 303
