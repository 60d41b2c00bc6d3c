"""Plain-text rendering, descriptions and transclusions of documents.

Rendering is a chain of JVM regular expressions over the comment-free body:
links become their visible text, embeds and markup disappear, white space is
collapsed. It matches what a reader sees closely enough for search and
previews; it is not a Markdown compiler.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sondeo.corpus.site import anchor_base
from sondeo.functions.binding import let
from sondeo.functions.text import col_of

DESCRIPTION_TARGET = 150
DESCRIPTION_MAX = 300


def plain_text(body) -> Column:
    s = col_of(body)
    s = F.regexp_replace(s, r"(?m)^[ \t]*(```|~~~)[^\n]*$", "")
    s = F.regexp_replace(s, r"!\[\[[^\[\]\n]*\]\]", "")
    s = F.regexp_replace(s, r"\[\[[^\[\]\n|]*\|([^\[\]\n]*)\]\]", "$1")
    s = F.regexp_replace(s, r"\[\[([^\[\]\n#|]*)(#[^\[\]\n|]*)?\]\]", "$1")
    s = F.regexp_replace(s, r"!\[[^\[\]\n]*\]\([^()\n]*\)", "")
    s = F.regexp_replace(s, r"\[([^\[\]\n]*)\]\([^()\n]*\)", "$1")
    s = F.regexp_replace(s, r"<[^>\n]+>", "")
    s = F.regexp_replace(s, r"(?m)^[ \t]*#{1,6}[ \t]+", "")
    s = F.regexp_replace(s, r"(?m)[ \t]*\^[A-Za-z0-9-]+[ \t]*$", "")
    s = F.regexp_replace(s, r"(\*\*|__|~~|==|`)", "")
    s = F.regexp_replace(s, r"\s+", " ")
    return F.trim(s)


def escape_html(c) -> Column:
    s = F.replace(col_of(c), F.lit("&"), F.lit("&amp;"))
    for a, b in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#039;")):
        s = F.replace(s, F.lit(a), F.lit(b))
    return s


def description(text, fm_description) -> Column:
    """Front-matter description, else the leading whole sentences of the plain text
    that fit in 150 characters (at least one), cut at 300 with '...'."""
    sentences = F.filter(F.split(col_of(text), r"(?<=[.!?])\s+"), lambda x: x != "")

    def add(so_far: Column, sentence: Column) -> Column:
        longer = F.concat_ws(" ", so_far["text"], sentence)
        fits = so_far["open"] & (so_far["text"].isNull() | (F.length(longer) <= DESCRIPTION_TARGET))
        return F.struct(F.when(fits, longer).otherwise(so_far["text"]).alias("text"), fits.alias("open"))

    start = F.struct(F.lit(None).cast("string").alias("text"), F.lit(True).alias("open"))
    acc = F.aggregate(sentences, start, add, lambda x: F.coalesce(x["text"], F.lit("")))
    cut = F.when(F.length(acc) > DESCRIPTION_MAX, F.concat(F.substring(acc, 1, DESCRIPTION_MAX), F.lit("..."))).otherwise(acc)
    return escape_html(F.coalesce(col_of(fm_description), cut))


def describe_documents(parsed_fm: DataFrame) -> DataFrame:
    text = plain_text("body")
    return parsed_fm.select("path", "slug", description(text, F.col("fm.description")).alias("description"))


_HEADING_LINE = r"^(#{1,6}) +(.*)$"


def _section(lines: Column, anchor: Column) -> Column:
    """Lines of the section under the heading whose anchor is ``anchor``, up
    to the next heading of the same or a higher level (as one text)."""

    def heading(line: Column, i: Column) -> Column:
        title = F.when(line.rlike(_HEADING_LINE), anchor_base(F.regexp_extract(line, _HEADING_LINE, 2)))
        return F.struct(i.alias("at"), F.length(F.regexp_extract(line, _HEADING_LINE, 1)).alias("depth"), title.alias("anchor"))

    def cut(lines: Column, headings: Column, first: Column) -> Column:
        later = F.filter(headings, lambda h: (h["at"] > first["at"]) & (h["depth"] <= first["depth"]))
        end = F.coalesce(F.get(later, F.lit(0))["at"], F.size(lines))
        return F.when(first.isNotNull(), F.array_join(F.slice(lines, first["at"] + 1, end - first["at"]), "\n"))

    def find(lines: Column, headings: Column) -> Column:
        first = let(anchor_base(anchor), lambda wanted: F.get(F.filter(headings, lambda h: h["anchor"] == wanted), F.lit(0)))
        return let(first, lambda h: cut(lines, headings, h))

    # Each step is bound, so that a text is searched for headings once, not once for each of its lines.
    return let(lines, lambda ls: let(F.filter(F.transform(ls, heading), lambda h: h["depth"] > 0), lambda hs: find(ls, hs)))


def resolve_transclusions(resolved_rows: DataFrame, docs_by_slug: DataFrame) -> DataFrame:
    """Per embed of a note: what replaces it. ``mode`` is 'page', 'block',
    'section' or 'unresolved' (missing target, block or heading)."""
    embeds = resolved_rows.where((F.col("kind") == "embed") & (F.col("embed_type") == "note"))
    targets = docs_by_slug.select(F.col("slug").alias("_t_slug"), F.col("body").alias("_t_body"))
    # A part that many notes embed is cut out of its page once.
    wanted = embeds.select(F.col("target_slug").alias("_t_slug"), "anchor").distinct()
    parts = wanted.join(targets, "_t_slug").repartition("_t_slug", "anchor")
    anchor = F.col("anchor")
    is_block = anchor.startswith("^")
    block = F.expr(
        r"regexp_extract(_t_body, concat('(?m)^(.*?)[ \t]*\\^', regexp_replace(substring(anchor, 2), '([^A-Za-z0-9-])', ''), '[ \t]*$'), 1)"
    )
    lines = F.split(F.col("_t_body"), "\n")
    section = _section(lines, anchor)
    content = (
        F.when(F.col("_t_body").isNull(), F.lit(None))
        .when(anchor.isNull(), F.col("_t_body"))
        .when(is_block, F.when(block != "", block))
        .otherwise(section)
    )
    mode = (
        F.when(F.col("content").isNull(), "unresolved")
        .when(anchor.isNull(), "page")
        .when(is_block, "block")
        .otherwise("section")
    )
    parts = parts.select("_t_slug", F.col("anchor").alias("_t_anchor"), content.alias("content"))
    joined = embeds.join(parts, (F.col("target_slug") == F.col("_t_slug")) & F.col("anchor").eqNullSafe(F.col("_t_anchor")), "left")
    return joined.select("path", "pos", "target_slug", "anchor", mode.alias("mode"), "content")
