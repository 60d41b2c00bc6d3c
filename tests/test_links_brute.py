"""Link resolution and the link joins against brute-force Python over the
collected links and paths of the sf0.01 vault (slugs recomputed in Python)."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from sondeo.corpus import links
from sondeo.plans.vault import load_vault

JS_WS = "\t\n\x0b\f\r \xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B)) + "\u2028\u2029\u202f\u205f\u3000\ufeff"


def slugify(path: str) -> str:
    s = re.sub(r"\.md$", "", path)
    s = "".join("-" if ch in JS_WS else ch for ch in s)
    s = s.replace("&", "-and-").replace("%", "-percent")
    s = re.sub(r"[?#]", "", s)
    return re.sub(r"(^|/)_index$", r"\1index", s)


@pytest.fixture(scope="module")
def parts(spark, sf01):
    v = load_vault(spark, sf01)
    paths = [r.path for r in v.notes.select("path").collect()]
    published = {r.path: r.slug for r in v.published.select("path", "slug").collect()}
    fm = v.published.select("slug", F.col("fm.aliases").alias("aliases"), F.col("fm.permalink").alias("permalink")).collect()
    rows = links.extract_links(v.parsed).where(F.col("kind").isin("internal", "embed")).collect()
    return v, paths, published, fm, rows


def _expected_resolution(paths, fm, rows):
    known = {slugify(p) for p in paths}
    for r in fm:
        for a in r.aliases:
            known.add(slugify(a if a.endswith(".md") else a + ".md"))
        if r.permalink:
            known.add(r.permalink)
    holders = Counter(s.rsplit("/", 1)[-1] for s in known)
    unique = {s.rsplit("/", 1)[-1]: s for s in known if holders[s.rsplit("/", 1)[-1]] == 1}
    resolved = []
    for r in rows:
        t = slugify(re.sub(r"^(\./|/)", "", r.target))
        if "/" not in t and t in unique:
            t = unique[t]
        resolved.append((r.path, r.syntax, r.target, t, t in known))
    return resolved


def test_resolve_and_broken(parts):
    v, paths, _, fm, rows = parts
    resolved = _expected_resolution(paths, fm, rows)
    expected = Counter((p, t) for p, _, _, t, _ in resolved)
    exists = {(p, t): e for p, _, _, t, e in resolved}
    got = {(r.path, r.target_slug): (r.n, r.existe) for r in links.resolve_links(v.resolved_rows()).collect()}
    assert got == {k: (n, exists[k]) for k, n in expected.items()}
    broken = Counter((p, raw) for p, syntax, raw, _, e in resolved if syntax == "wiki" and not e)
    got_broken = {(r.path, r.target): r.n for r in links.broken_links(v.resolved_rows()).collect()}
    assert got_broken == dict(broken)


def test_backlinks_degree_orphans(parts):
    v, paths, published, fm, rows = parts
    resolved = _expected_resolution(paths, fm, rows)
    slugs = set(published.values())
    pairs = {(t, published[p]) for p, _, _, t, _ in resolved if p in published and t in slugs}
    got = {(r.slug, r.source_slug) for r in links.backlinks(v.resolved_rows(), v.published).collect()}
    assert got == pairs
    incoming, outgoing = defaultdict(set), defaultdict(set)
    for t, s in pairs:
        if t != s:
            incoming[t].add(s)
            outgoing[s].add(t)
    degree = {r.slug: (r.n_entrantes, r.n_salientes) for r in links.link_degree(links.backlinks(v.resolved_rows(), v.published), v.published).collect()}
    assert degree == {s: (len(incoming[s]), len(outgoing[s])) for s in slugs}
