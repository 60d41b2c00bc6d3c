"""Titles that documents mention without a link, to suggest missing links.

Not every title is looked for in every text. A text that mentions a title has all of its words, so titles only meet the texts
that have the title's rarest word; those few are then searched for the title as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sondeo.corpus.links import FENCED_CODE, INLINE_CODE, LINK_TOKEN, TAG_CHARS
from sondeo.functions.text import col_of, trim_unicode

LETTER = r"[\p{L}\p{M}\p{Nd}_]"
#: Words, and other signs one by one, so that a title of signs alone has words too.
WORD = rf"{LETTER}+|[^\s\p{{L}}\p{{M}}\p{{Nd}}_]"
HTML_LINK = r"""<a\s[^>]*?href\s*=\s*["'][^"']*["'][^>]*>(?s:.*?)</a>"""
LINK = rf"(?<!!)(?:{HTML_LINK}|{LINK_TOKEN})"
#: Tags of digits alone are plain text.
TAG = rf"(?m)(?:^|(?<= ))#(?![0-9/]++(?!{TAG_CHARS})){TAG_CHARS}++(?:/{TAG_CHARS}++)*+"
# Stands for what is skipped, so that a title can't be put together from the text on both sides.
GAP = "\ufdd0"


def readable_text(body) -> Column:
    """Lower-cased text without code, links and inline tags."""
    text = col_of(body)
    for skipped in (FENCED_CODE, INLINE_CODE, LINK, TAG):
        text = F.regexp_replace(text, skipped, GAP)
    return F.lower(text)


def words(text) -> Column:
    return F.array_distinct(F.regexp_extract_all(col_of(text), F.lit(WORD), 0))


def unlinked_mentions(published: DataFrame, backlinks: DataFrame) -> DataFrame:
    """``slug`` and ``mentioned``: pages, and the pages whose title they hold as whole words but don't link to.

    ``published``: ``slug``, ``title``, ``body``; ``backlinks``: ``slug``, ``source_slug``. Titles that several pages share, ignoring case, are left out.
    """
    texts = published.select("slug", readable_text("body").alias("text"))
    title = F.lower(trim_unicode("title"))
    titles = published.select(title.alias("title"), "slug").where("title != ''").groupBy("title")
    titles = titles.agg(F.count(F.lit(1)).alias("n"), F.min("slug").alias("mentioned")).where("n = 1").drop("n")

    found = texts.select("slug", F.explode(words("text")).alias("word"))
    in_titles = titles.select("title", "mentioned", F.explode(words("title")).alias("word"))
    # A title with a word that no text has gets no frequency for it, and is dropped.
    counts = found.join(in_titles.select("word").distinct(), "word", "left_semi").groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    rarest = in_titles.join(counts, "word", "left").groupBy("title", "mentioned")
    rarest = rarest.agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word")).alias("rarest")).where("rarest.n > 0")
    pairs = found.join(rarest.select("title", "mentioned", F.col("rarest.word").alias("word")), "word").where("slug != mentioned")

    links = backlinks.select(F.col("slug").alias("mentioned"), F.col("source_slug").alias("slug"))
    pairs = pairs.select("slug", "title", "mentioned").join(links, ["slug", "mentioned"], "left_anti")
    quoted = F.concat(F.lit(rf"(?<!{LETTER})\Q"), F.replace("title", F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(rf"\E(?!{LETTER})"))
    hits = pairs.join(texts, "slug").where(F.contains("text", "title")).where(F.regexp_like("text", quoted))
    return hits.select("slug", "mentioned").distinct()
