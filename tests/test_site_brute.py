"""Folder tree, tag index and explorer order against brute-force Python
over the collected published documents of the sf0.01 vault."""

from __future__ import annotations

import datetime as dt
import re
import unicodedata
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from sondeo.corpus import site
from sondeo.plans.vault import load_vault

NOW = dt.datetime(2026, 7, 1)


@pytest.fixture(scope="module")
def vault_parts(spark, sf01):
    v = load_vault(spark, sf01)
    published = v.published
    dated = site.dated_titles(published, v.dates(now=NOW))
    docs = {r.slug: (r.modified, r.title) for r in dated.collect()}
    tags = {r.slug: r.all_tags for r in published.select("slug", "all_tags").collect()}
    return published, dated, docs, tags


def _parent(slug: str) -> str:
    return slug.rsplit("/", 1)[0] if "/" in slug else ""


def _is_index(slug: str) -> bool:
    return slug == "index" or slug.endswith("/index")


def test_folder_tree(vault_parts):
    _, dated, docs, _ = vault_parts
    folders = {""}
    for slug in docs:
        parts = slug.split("/")
        for i in range(1, len(parts)):
            folders.add("/".join(parts[:i]))
    index_of = {f: ("index" if f == "" else f + "/index") for f in folders}
    child_docs = defaultdict(set)
    child_dirs = defaultdict(set)
    for slug in docs:
        if not _is_index(slug):
            child_docs[_parent(slug)].add(slug)
    for f in folders:
        if f:
            child_dirs[_parent(f)].add(f)

    def modified(f):
        if index_of[f] in docs:
            return docs[index_of[f]][0]
        values = [docs[d][0] for d in child_docs[f]] + [modified(g) for g in child_dirs[f]]
        values = [x for x in values if x is not None]
        return max(values) if values else None

    expected = {
        f: (
            None if f == "" else _parent(f),
            0 if f == "" else len(f.split("/")),
            len(child_docs[f]) + len(child_dirs[f]),
            index_of[f] in docs,
            modified(f),
        )
        for f in folders
    }
    got = {r.folder: (r.parent, r.depth, r.n_hijos, r.has_index, r.modified) for r in site.folder_tree(dated).collect()}
    assert got == expected


def test_tag_index(vault_parts):
    published, dated, docs, tags = vault_parts
    by_tag = defaultdict(set)
    for slug, ts in tags.items():
        for t in ts:
            parts = t.split("/")
            for i in range(1, len(parts) + 1):
                by_tag["/".join(parts[:i])].add(slug)

    def order(slug):
        modified, title = docs[slug]
        return (-modified.timestamp(), title.lower(), slug)

    expected = {t: (len(s), sorted(s, key=order)[:10]) for t, s in by_tag.items()}
    tagged = dated.join(published.select("path", "all_tags"), "path", "inner")
    got = {r.tag: (r.n_docs, r.primeros) for r in site.tag_index(tagged).collect()}
    assert got == expected


def _natural(name: str) -> str:
    folded = "".join(c for c in unicodedata.normalize("NFD", name) if unicodedata.category(c) != "Mn").lower()
    return re.sub(r"\d+", lambda m: m.group().zfill(20), folded)


def test_natural_order_listing(vault_parts):
    published, dated, docs, _ = vault_parts
    tree = site.folder_tree(dated)
    folders = {r.folder for r in tree.collect()}
    children = defaultdict(list)
    for slug, (_, title) in docs.items():
        if not _is_index(slug):
            children[_parent(slug)].append((1, _natural(title), slug, False))
    for f in folders:
        if f:
            children[_parent(f)].append((0, _natural(f.rsplit("/", 1)[-1]), f, True))
    expected = {}
    for folder, items in children.items():
        for i, (_, _, child, is_folder) in enumerate(sorted(items), start=1):
            expected[(folder, child)] = (is_folder, i)
    got = {(r.folder, r.child): (r.is_folder, r.orden) for r in site.natural_order_listing(published, tree).collect()}
    assert got == expected


def test_breadcrumbs(vault_parts):
    published, _, docs, _ = vault_parts
    paths = {r.slug: r.path for r in published.select("slug", "path").collect()}
    expected = {}
    for slug, (_, title) in docs.items():
        if slug == "index":
            continue
        path = paths[slug]
        expected[(path, 0)] = ("index", "Home")
        parts = slug.split("/")
        for i in range(1, len(parts)):
            folder = "/".join(parts[:i])
            crumb = folder + "/index"
            name = docs[crumb][1] if crumb in docs else parts[i - 1].replace("-", " ")
            expected[(path, i)] = (crumb, name)
        expected[(path, len(parts))] = (slug, title)
    got = {(r.path, r.pos): (r.slug, r.nombre) for r in site.breadcrumbs(published).collect()}
    assert got == expected


def test_inline_tags_with_a_second_regex_engine(spark, sf01):
    import regex

    from sondeo.corpus import links

    v = load_vault(spark, sf01)
    chars = r"[\p{L}\p{M}\p{Nd}\p{So}\p{Sk}_\-\u200d\ufe0f]"
    tag = regex.compile(r"(?m)(?:^|(?<= ))#(" + chars + r"+(?:/" + chars + r"+)*)")
    js_ws = regex.compile(r"[\t\n\x0b\f\r \xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000\ufeff]")

    def slug(t):
        t = js_ws.sub("-", t).replace("&", "-and-").replace("%", "-percent")
        return regex.sub(r"[?#]", "", t)

    expected = {}
    for r in v.parsed.select("path", "masked", F.col("fm.tags").alias("fm_tags")).collect():
        inline = []
        for t in tag.findall(r.masked):
            if regex.fullmatch(r"[0-9/]+", t):
                continue
            s = slug(t)
            if s not in inline:
                inline.append(s)
        for t in r.fm_tags:
            expected[(r.path, t)] = "frontmatter"
        for t in inline:
            expected.setdefault((r.path, t), "inline")
    got = {(r.path, r.tag): r.source for r in links.extract_tags(v.parsed).collect()}
    assert got == expected
