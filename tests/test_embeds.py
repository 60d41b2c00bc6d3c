"""Filled-in embeds against a recursive plain version."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from sondeo.corpus import embeds, links
from sondeo.plans import vault

NOW = dt.datetime(2026, 1, 1)
# A made-up vault: nested, repeated and circular embeds, and parts that don't exist.
NOTES = {
    "index.md": "---\ntitle: Home\n---\nStart ![[a]] and ![[b#Second]] and ![[b#^one]]\n![[a|other]] ![[nowhere]] ![[b#Third]] ![[b#^none]] ![[pic.png]] !![[a]]",
    "a.md": "A: ![[b#First part]] `![[b]]`\n```\n![[b]]\n# no heading\n```\n![[#Own]]\n## Own\nown ![[a#own]] text ![[a]]",
    "b.md": "# First part\nx ![[c]]\n## Deeper\ny\n# Second\nz ^one\n\n- item\n- two lines\n  of it ^two\n# Second\nagain ![[#second-1]] ![[#^two]]",
    "c.md": "  circle ![[a]] %%![[b]]%% ![[b#^two]]  ",
    "draft.md": "---\ndraft: true\n---\nsecret",
    "d.md": "![[draft]]![[c]]",
    "empty.md": "",
    "e.md": "![[empty]]\n![[folder/x y]]",
    "folder/x y.md": "# T\n![[../a]] ![[e]]",
    "pic.png": None,
}


def parts_of(body: str):
    """Sections by anchor, and blocks by mark."""
    fenced = [m.span() for m in re.finditer(r"(?ms)^[ \t]*(```|~~~).*?(?:^[ \t]*\1[^\n]*$|\Z)", body)]
    heads, used = [], {}
    for m in re.finditer(r"(?m)^(#{1,6}) +(.*)$", body):
        if any(a <= m.start() < b for a, b in fenced):
            continue
        name = anchor = to_anchor(m[2])
        while anchor in used:
            used[name] += 1
            anchor = f"{name}-{used[name]}"
        used[anchor] = 0
        heads.append((m.start(), len(m[1]), anchor))
    sections = {}
    for i, (start, level, anchor) in enumerate(heads):
        ends = [s for s, other, _ in heads[i + 1 :] if other <= level]
        sections["#" + anchor] = body[start : ends[0] if ends else len(body)]
    blocks, current = {}, []
    for line in [*body.split("\n"), ""]:
        heading = re.match(r"#{1,6} |[ \t]*(```|~~~)", line)
        if not line.strip() or heading or re.match(r"[ \t]*([-*+]|\d+[.)])[ \t]", line):
            text = "\n".join(current).strip()
            mark = re.search(r"\^[\w-]+$", text)
            if mark:
                blocks.setdefault(mark[0], text[: mark.start()])
            current = []
        if not heading:
            current.append(line)
    return sections | blocks


def to_anchor(text: str) -> str:
    return re.sub(r"[^\w\- ]", "", text.strip().lower()).replace(" ", "-")


def filled(pages: dict, resolve, slug: str, text: str, chain: tuple = ()) -> str:
    def insert(m):
        if not m[0].startswith("![["):
            return m[0]
        target, anchor = re.match(r"!\[\[([^#|\]]*)(?:#([^|\]]*))?", m[0]).groups()
        page = resolve(target.strip()) if target.strip() else slug
        if page not in pages:
            return m[0]
        title, body = pages[page]
        part = "" if anchor is None else anchor if anchor.startswith("^") else "#" + to_anchor(anchor)
        content = f"# {title}\n\n{body}" if part == "" else parts_of(body).get(part)
        if content is None or (page, part) in chain:
            return m[0]
        return filled(pages, resolve, page, content.strip(), (*chain, (page, part)))

    return re.sub(r"(?ms)^[ \t]*(```|~~~).*?(?:^[ \t]*\1[^\n]*$|\Z)|`[^`\n]+`|(?<!!)!\[\[[^\[\]\n]*\]\]", insert, text)


def expected(v: vault.Vault) -> dict:
    rows = v.published.select("path", "slug", F.col("fm.title").alias("title"), "body").collect()
    pages = {r.slug: (r.title, r.body.strip()) for r in rows}
    found = links.resolve_link_rows(links.extract_links(v.parsed), links.known_slugs(v.notes, v.aliases()))
    slugs = {r.target: r.target_slug for r in found.where("syntax = 'wiki'").select("target", "target_slug").distinct().collect()}
    return {s: filled(pages, slugs.get, s, body) for s, (_, body) in pages.items()}


def write_vault(spark, folder: str, notes: dict) -> str:
    spark.createDataFrame([(p, x, NOW) for p, x in notes.items()], "path string, text string, modified_ts timestamp_ntz").write.parquet(f"{folder}/notes.parquet")
    spark.createDataFrame([], "commit_id string, path string, commit_ts timestamp_ntz").write.parquet(f"{folder}/note_history.parquet")
    return folder


def test_nested_repeated_and_circular_embeds(spark, scratch):
    base = write_vault(spark, scratch, NOTES)
    got = {r.slug: r.text for r in vault.pages_with_embeds(spark, base).collect()}
    assert got == expected(vault.load_vault(spark, base))
    assert got["d"] == "![[draft]]# c\n\ncircle " + got["d"].split("circle ", 1)[1]
    assert got["e"] == "# empty\n# x y\n\n# T\n![[../a]] # e\n\n# empty\n![[folder/x y]]"


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_whole_vault(spark, data_dir, size):
    base = f"{data_dir}/{size}"
    got = {r.slug: r.text for r in vault.pages_with_embeds(spark, base).collect()}
    assert got == expected(vault.load_vault(spark, base))


def test_parts_of_a_page(spark):
    body = "intro ^a\n```\n# code\n```\n# One\ntext\n## Two\n\n1. first\n2. second ^a\n# Three\nlast ^b"
    pages = spark.createDataFrame([("p", "p.md", "P", body)], "slug string, path string, title string, body string")
    wanted = spark.createDataFrame([("p", x) for x in ("", "^a", "^b", "^c", "#one", "#two", "#code")], "page string, part string")
    got = {r.part: r.content for r in embeds.part_texts(wanted, pages).collect()}
    assert got == {
        "": f"# P\n\n{body}", "^a": "intro", "^b": "last", "^c": None, "#code": None,
        "#one": "# One\ntext\n## Two\n\n1. first\n2. second ^a", "#two": "## Two\n\n1. first\n2. second ^a",
    }
