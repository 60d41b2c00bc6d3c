"""Unlinked mentions against a search for every title in every text."""

from __future__ import annotations

import pytest
import regex
from pyspark.sql import functions as F

from sondeo.corpus import links, mentions
from sondeo.plans import vault

SKIPPED = [
    r"(?ms)^[ \t]*(```|~~~).*?(?:^[ \t]*\1[^\n]*$|\Z)",
    r"`[^`\n]+`",
    r"""(?s)<a\s[^>]*href\s*=\s*["'][^"']*["'][^>]*>.*?</a>""",
    r"!?\[\[[^\[\]\n]*\]\]",
    r"!?\[[^\[\]\n]*\]\([^()\n]*\)",
]


def plain(pages: list, linked: set) -> set:
    """``pages``: slug, title, body."""
    titles = [(t or "").strip().lower() for _, t, _ in pages]
    found = set()
    for slug, _, body in pages:
        text = body
        for pattern in SKIPPED:
            text = regex.sub(pattern, "\0", text)
        text = regex.sub(r"(?m)(?:^|(?<= ))#(?![0-9/]+(?![\w/-]))[\p{L}\p{M}\p{Nd}_-][\p{L}\p{M}\p{Nd}_/-]*", "\0", text).lower()
        for (other, _, _), title in zip(pages, titles, strict=True):
            if title and other != slug and titles.count(title) == 1 and (other, slug) not in linked:
                if regex.search(rf"(?<![\p{{L}}\p{{M}}\p{{Nd}}_]){regex.escape(title)}(?![\p{{L}}\p{{M}}\p{{Nd}}_])", text):
                    found.add((slug, other))
    return found


PAGES = [
    ("a", "Data Plan", "See the data plan, B2 and C++. #b2 `b2` [b2](x) ```"),
    ("b", "B2", "```\ndata plan\n```\nxB2 B2_ é-b2? <a href='u'>Data Plan</a> data [[a]] plan [[a|Data Plan]]"),
    ("c", "C++", "C++\n#Data Plan #2025 ¿? \\E."),
    ("d", " Shared ", "shared"), ("e", "SHARED", "data\nplan Data  Plan DATA PLAN"),
    ("f", "2025", ""), ("g", None, "b2 2025"), ("h", "", "shared"), ("i", "¿?", "c+++"), ("j", r"\E.", "año 2025é"), ("k", "ano", "2025"),
]


def test_mentions_of_made_up_pages(spark):
    pages = spark.createDataFrame(PAGES, "slug string, title string, body string")
    back = spark.createDataFrame([("f", "k"), ("a", "b")], "slug string, source_slug string")
    got = {tuple(r) for r in mentions.unlinked_mentions(pages, back).collect()}
    assert got == plain(PAGES, {("f", "k"), ("a", "b")})
    assert {("a", "b"), ("a", "c"), ("e", "a"), ("c", "f"), ("c", "i"), ("c", "j"), ("g", "b")} <= got


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_whole_vault(spark, data_dir, size):
    base = f"{data_dir}/{size}"
    v = vault.load_vault(spark, base)
    pages = [tuple(r) for r in v.published.select("slug", F.col("fm.title").alias("title"), "body").collect()]
    linked = {tuple(r) for r in links.backlinks(v.resolved_rows(), v.published).collect()}
    got = vault.unlinked_mentions(spark, base).collect()
    assert {tuple(r) for r in got} == plain(pages, linked)
    assert len(got) == len(set(got)) > 0
