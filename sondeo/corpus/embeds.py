"""Documents with their embeds filled in.

``![[page]]``, ``![[page#heading]]`` and ``![[page#^block]]`` stand for text of other documents, which may hold embeds
too. Texts are filled level by level for all documents at once: each level cuts texts at their embeds, keeps what lies
between, and looks up the texts of the next level. Every row carries the chain of parts it was inserted through, so a circle of embeds
ends where it would begin again. A part that many documents embed is cut out of its page once per level.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sondeo.corpus.links import FENCED_CODE, INLINE_CODE, WIKI_EMBED, embed_type, resolve_link_rows, wiki_target
from sondeo.corpus.site import HEADING, anchor_base, unique_anchors
from sondeo.functions.text import trim_unicode
from sondeo.session import work_dir

# Marks where a text is cut. Unicode reserves this code point for such internal use.
CUT = "\ufdd0"
CODE_OR_EMBED = f"{FENCED_CODE}|{INLINE_CODE}|{WIKI_EMBED}"
# Between paragraphs, and before list items, headings and fences.
BLOCK_BREAK = r"\n[ \t]*(?=\n)|\n(?=[ \t]*(?:[-*+]|\d+[.)])[ \t]|#{1,6} |[ \t]*(?:```|~~~))"
NO_PARAGRAPH = r"^\s*(?:#{1,6} |```|~~~)[^\n]*"


def interleaved(between: Column, found: Column) -> Column:
    """The pieces of a text in order: what a pattern splits, and what it finds."""
    return F.flatten(F.transform(between, lambda x, i: F.array_compact(F.array(x, F.get(found, i)))))


def sections(body: Column) -> Column:
    """A text cut before each heading outside fenced code; the first piece comes before all headings."""
    plain = F.transform(F.split(body, FENCED_CODE), lambda x: F.regexp_replace(x, HEADING, CUT + "$0"))
    return F.split(F.array_join(interleaved(plain, F.regexp_extract_all(body, F.lit(FENCED_CODE), 0)), ""), CUT)


def part_key(anchor: Column) -> Column:
    """What names a part of a page: '' for all of it, '^id' for a block, '#anchor' for a section."""
    return F.when(anchor.isNull(), "").when(anchor.startswith("^"), F.trim(anchor)).otherwise(F.concat(F.lit("#"), anchor_base(anchor)))


def part_texts(wanted: DataFrame, pages: DataFrame) -> DataFrame:
    """``path`` and ``content`` of the parts ``page``, ``part``; null where the page lacks the part.

    ``pages``: ``slug``, ``path``, ``title``, ``body``. A section lasts until the next heading of the same or a higher level. A
    block is the first paragraph or list item that ends in its mark.
    """
    rows = wanted.join(pages.withColumnRenamed("slug", "page"), "page")
    whole = rows.where("part = ''").select("page", "part", "path", F.concat(F.lit("# "), "title", F.lit("\n\n"), "body").alias("content"))

    blocks = F.transform(F.split(rows["body"], BLOCK_BREAK), lambda b: trim_unicode(F.regexp_replace(b, NO_PARAGRAPH, "")))
    found = F.get(F.filter(blocks, lambda b: b.endswith(F.col("part"))), F.lit(0))
    block = F.expr("left(found, length(found) - length(part))")
    blocks = rows.where("part like '^%'").select("page", "part", "path", found.alias("found")).select("page", "part", "path", block.alias("content"))

    cut = rows.where("part like '#%'").groupBy("page").agg(F.first("path").alias("path"), F.first("body").alias("body"), F.collect_set("part").alias("parts"))
    cut = cut.select("page", "path", "parts", sections(F.col("body")).alias("texts"))
    levels = F.transform(F.slice("texts", 2, F.size("texts")), lambda x: F.length(F.regexp_extract(x, HEADING, 1)))
    titles = F.transform(F.slice("texts", 2, F.size("texts")), lambda x: anchor_base(F.regexp_extract(x, HEADING, 2)))
    cut = cut.select("page", "path", "texts", levels.alias("levels"), unique_anchors(titles).alias("anchors"), F.explode("parts").alias("part"))
    at = F.array_position("anchors", F.substr("part", F.lit(2))).cast("int")
    cut = cut.withColumn("at", at)
    later = F.slice("levels", F.col("at") + 1, F.size("levels"))
    length = F.array_position(F.transform(later, lambda level: level <= F.get("levels", F.col("at") - 1)), F.lit(True)).cast("int")
    text = F.array_join(F.slice("texts", F.col("at") + 1, F.when(length > 0, length).otherwise(F.size("texts"))), "")
    cut = cut.select("page", "part", "path", F.when(F.col("at") > 0, text).alias("content"))
    return whole.unionByName(blocks).unionByName(cut).withColumn("content", trim_unicode("content"))


def one_per_slug(pages: DataFrame) -> DataFrame:
    """The page that an address leads to: the first by path, if several share it."""
    return pages.groupBy("slug").agg(F.min_by(F.struct("path", "title", "body"), "path").alias("page")).select("slug", "page.*")


def fill_embeds(pages: DataFrame, known: DataFrame) -> DataFrame:
    """``slug`` and ``text`` of each page, with embedded notes filled in.

    ``pages``: ``path``, ``slug``, ``title``, ``body``; ``known``: every slug that a link may name. An embed stays as written if it leads
    to none of the pages, if the page lacks the part, or if it is inside that same part.
    """
    spark = pages.sparkSession
    folder = work_dir(spark, "embeds")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    pages = stored(pages.select("path", "slug", "title", trim_unicode("body").alias("body")), "pages")
    sources = one_per_slug(pages)
    texts = pages.select(
        F.struct("path", "slug").alias("root"), F.array().cast("array<int>").alias("at"), F.array().cast("array<string>").alias("chain"),
        "path", F.col("slug").alias("inside"), F.col("body").alias("content"),
    )
    done, level = None, 0
    while True:
        pieces = interleaved(F.split("content", CODE_OR_EMBED), F.regexp_extract_all("content", F.lit(CODE_OR_EMBED), 0))
        pieces = texts.select("root", "at", "chain", "path", "inside", F.posexplode(pieces).alias("pos", "piece"))
        pieces = pieces.withColumn("at", F.concat("at", F.array("pos"))).drop("pos")
        is_embed = F.col("piece").rlike(f"^{WIKI_EMBED}$")
        target, anchor = wiki_target(F.col("piece"))
        embeds = pieces.where(is_embed).withColumns({"target": F.trim(target), "part": part_key(anchor), "kind": F.lit("embed")})
        is_note = (embed_type(F.col("target")) == "note") & ~F.col("target").rlike("^[A-Za-z]+:")
        embeds = resolve_link_rows(embeds, known).where(is_note)
        embeds = embeds.withColumn("page", F.when(F.col("target") == "", F.col("inside")).otherwise(F.col("target_slug")))
        embeds = embeds.withColumn("key", F.concat("page", "part")).where(~F.array_contains("chain", F.col("key")))
        wanted = stored(embeds.select("root", "at", "chain", "page", "part", "key"), f"embeds-{level}")
        parts = part_texts(wanted.select("page", "part").distinct(), sources).where("content is not null")
        filled = wanted.join(parts, ["page", "part"])
        chain = F.concat("chain", F.array("key"))
        texts = stored(filled.select("root", "at", chain.alias("chain"), "path", F.col("page").alias("inside"), "content"), f"texts-{level}")
        kept = pieces.select("root", "at", "piece").join(texts.select("root", "at"), ["root", "at"], "left_anti")
        kept = stored(kept, f"pieces-{level}")
        done = kept if done is None else done.unionByName(kept)
        if texts.isEmpty():
            break
        level += 1
    ordered = F.array_sort(F.collect_list(F.struct("at", "piece")))
    text = F.array_join(F.transform(ordered, lambda x: x["piece"]), "")
    return done.groupBy("root").agg(text.alias("text")).select("root.slug", "text")
