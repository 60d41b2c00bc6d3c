"""Heading outlines and date resolution against plain-Python versions of
the same rules over the sf0.01 vault."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from sondeo.corpus import documents, links, site
from sondeo.plans.vault import load_vault

NOW = dt.datetime(2026, 7, 1)
FRONT_MATTER = re.compile(r"^(---|\+\+\+)\n(.*?\n)?\1[ \t]*(?:\n|\Z)", re.S)


@pytest.fixture(scope="module")
def vault(spark, sf01):
    return load_vault(spark, sf01)


def _body(text: str) -> str:
    clean = re.sub(r"%%.*?%%", "", text, flags=re.S)
    return FRONT_MATTER.sub("", clean, count=1)


def _outline(text: str):
    lines, inside, fence = [], False, None
    for line in _body(text).split("\n"):
        m = re.match(r"^[ \t]*(```|~~~)", line)
        if m and not inside:
            inside, fence = True, m.group(1)
            continue
        if inside:
            if re.match(r"^[ \t]*" + re.escape(fence), line):
                inside = False
            continue
        h = re.match(r"^(#{1,6}) +(.*)$", line)
        if h:
            lines.append((len(h.group(1)), h.group(2).strip()))
    seen, entries = {}, []
    for depth, text_ in lines:
        base = re.sub(r"[^\w\-_ ]", "", text_.lower()).replace(" ", "-")
        k = seen.get(base, 0)
        seen[base] = k + 1
        entries.append((depth, text_, base if k == 0 else f"{base}-{k}"))
    kept = [e for e in entries if e[0] <= 3]
    if len(kept) < 2:
        return []
    low = min(e[0] for e in kept)
    return [(i, d - low, t, a) for i, (d, t, a) in enumerate(kept)]


def test_heading_outline(vault):
    docs = vault.docs.collect()
    expected = {(r.path, i): (d, t, a) for r in docs for i, d, t, a in _outline(r.text)}
    got = {(r.path, r.pos): (r.depth, r.text, r.anchor) for r in site.heading_outline(links.parse_text(vault.docs)).collect()}
    assert got == expected


def _note_date(text: str | None):
    if text is None:
        return None
    for pattern, order in ((r"(\d{4})-(\d{2})-(\d{2})", "ymd"), (r"(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})", "ymd"),
                           (r"(\d{1,2})/(\d{1,2})/(\d{4})", "mdy")):
        m = re.fullmatch(pattern, text)
        if m:
            g = [int(x) for x in m.groups()]
            y, mo, d = (g[0], g[1], g[2]) if order == "ymd" else (g[2], g[0], g[1])
            try:
                value = dt.datetime(y, mo, d, *(g[3:6] if len(g) > 3 else []))
            except ValueError:
                return None
            return None if value == dt.datetime(1970, 1, 1) else value
    return None


def test_resolve_dates(vault):
    fm = {r.path: r for r in documents.extract_frontmatter(vault.docs).collect()}
    files = {r.path: r.modified_ts for r in vault.docs.collect()}
    commits = {r.path: r.last for r in vault.history.groupBy("path").agg(F.max("commit_ts").alias("last")).collect()}
    expected = {}
    for path, r in fm.items():
        created = (_note_date(r.created) or NOW) if r.created is not None else files[path]
        modified = (_note_date(r.modified) or NOW) if r.modified is not None else (commits.get(path) or files[path])
        published = (_note_date(r.published) or NOW) if r.published is not None else NOW
        expected[path] = (created, modified, published)
    got = {r.path: (r.created, r.modified, r.published) for r in vault.dates(now=NOW).collect()}
    assert got == expected
