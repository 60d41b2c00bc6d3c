"""Links and tags of vault documents, and the link graph joins.

Extraction runs on the comment-free text with fenced and inline code masked,
as JVM regular expressions (``regexp_extract_all`` + ``posexplode``). Link
resolution is a pair of equi-joins: short names against the table of names
that exactly one known slug carries, and resolved slugs against the known
slugs. Hub pages receive a large share of all links, so these joins are left
to AQE, which broadcasts a side only when its measured size is under the
broadcast threshold and splits skewed partitions of the link side otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sondeo.corpus.documents import body_text, strip_comments
from sondeo.functions.slugs import last_segment, slugify_path, slugify_tag
from sondeo.functions.text import col_of

FENCED_CODE = r"(?ms)^[ \t]*(```|~~~).*?(?:^[ \t]*\1[^\n]*$|\z)"
INLINE_CODE = r"`[^`\n]+`"
# Possessive groups ("++", "*+") never back up, so an address may have any length, such as that of an embedded image.
_LINK_URL = r"\((?:[^()\n]++|\([^()\n]*+\))*+\)"
WIKI_EMBED = r"(?<!!)!\[\[[^\[\]\n]*+\]\]"
LINK_TOKEN = (
    r"!?\[\[[^\[\]\n]*+\]\]"
    r"|!?\[(?:[^\[\]\n!]++|!(?!\[)|!\[[^\[\]\n]*+\]" + _LINK_URL + r")*+\]" + _LINK_URL +
    r"""|<a\s[^>]*?href\s*=\s*["'][^"']*["'][^>]*>"""
)
# Looks ahead without consuming, so the image inside a linked image is found as well.
LINK_START = r"(?=[!\[<])(?<!!)(?=(" + LINK_TOKEN + r"))"
LINK_TITLE = r"""\s+(?:"[^"\n]*"|'[^'\n]*')\s*$"""
# Emoji below U+10000, by the Unicode emoji data.
EMOJI = (
    "a9 ae 203c 2049 2122 2139 2194-2199 21a9-21aa 231a-231b 2328 23cf 23e9-23f3 23f8-23fa 24c2 25aa-25ab 25b6 25c0 25fb-25fe "
    "2600-2604 260e 2611 2614-2615 2618 261d 2620 2622-2623 2626 262a 262e-262f 2638-263a 2640 2642 2648-2653 265f-2660 2663 "
    "2665-2666 2668 267b 267e-267f 2692-2697 2699 269b-269c 26a0-26a1 26a7 26aa-26ab 26b0-26b1 26bd-26be 26c4-26c5 26c8 "
    "26ce-26cf 26d1 26d3-26d4 26e9-26ea 26f0-26f5 26f7-26fa 26fd 2702 2705 2708-270d 270f 2712 2714 2716 271d 2721 2728 "
    "2733-2734 2744 2747 274c 274e 2753-2755 2757 2763-2764 2795-2797 27a1 27b0 27bf 2934-2935 2b05-2b07 2b1b-2b1c 2b50 2b55 "
    "3030 303d 3297 3299"
)
_EMOJI = "".join("-".join(rf"\x{{{end}}}" for end in run.split("-")) for run in EMOJI.split())
_EMOJI += r"[\p{So}&&[\x{1f000}-\x{1faff}]]\x{1f3fb}-\x{1f3ff}\x{200d}\x{fe0f}"
TAG_CHARS = r"[\p{L}\p{M}\p{Nd}_\-" + _EMOJI + "]"
INLINE_TAG = r"(?m)(?:^|(?<= ))#(" + TAG_CHARS + r"++(?:/" + TAG_CHARS + r"++)*+)"
DIGITS_ONLY = r"^[0-9/]+$"

IMAGE_EXT = ["png", "jpg", "jpeg", "gif", "bmp", "svg", "webp"]
VIDEO_EXT = ["mp4", "webm", "ogg", "avi", "mov", "flv", "wmv", "mkv", "mpg", "mpeg", "3gp", "m4v"]
AUDIO_EXT = ["mp3", "wav", "m4a", "flac"]


def mask_code(c) -> Column:
    """Remove fenced code blocks and inline code spans."""
    return F.regexp_replace(F.regexp_replace(col_of(c), FENCED_CODE, ""), INLINE_CODE, "")


def parse_text(docs: DataFrame) -> DataFrame:
    """Add ``clean_text`` (comments removed), ``body`` (after the front
    matter) and ``masked`` (body with code removed)."""
    out = docs.withColumn("clean_text", strip_comments("text"))
    out = out.withColumn("body", body_text("clean_text"))
    return out.withColumn("masked", mask_code("body"))


def inline_tags(masked) -> Column:
    """Inline tags in text order, slugged, digits-only tags dropped."""
    raw = F.regexp_extract_all(col_of(masked), F.lit(INLINE_TAG), 1)
    kept = F.filter(raw, lambda t: ~t.rlike(DIGITS_ONLY))
    return F.array_distinct(F.transform(kept, lambda t: slugify_tag(t)))


def with_tags(parsed_fm: DataFrame) -> DataFrame:
    """Add ``inline_tags`` and ``all_tags`` (front matter first)."""
    out = parsed_fm.withColumn("inline_tags", inline_tags("masked"))
    return out.withColumn("all_tags", F.array_distinct(F.concat(F.col("fm.tags"), F.col("inline_tags"))))


def extract_tags(tagged: DataFrame) -> DataFrame:
    rows = tagged.select("path", F.col("fm.tags").alias("_fm_tags"), F.explode("all_tags").alias("tag"))
    return rows.select(
        "path", "tag",
        F.when(F.array_contains("_fm_tags", F.col("tag")), "frontmatter").otherwise("inline").alias("source"),
    )


def _split_anchor(u: Column) -> tuple[Column, Column]:
    target = F.regexp_extract(u, r"^([^#]*)", 1)
    anchor = F.when(u.contains("#"), F.regexp_extract(u, r"^[^#]*#(.*)$", 1))
    return target, anchor


def wiki_target(tok: Column) -> tuple[Column, Column]:
    """Target and anchor (null if it has none) of a wiki link or embed."""
    inner = F.regexp_extract(tok, r"^!?\[\[(.*)\]\]$", 1)
    anchor = F.when(inner.rlike(r"^[^#|]*#"), F.regexp_extract(inner, r"^[^#|]*#([^|]*)", 1))
    return F.regexp_extract(inner, r"^([^#|]*)", 1), anchor


def embed_type(target: Column) -> Column:
    """What an embedded target is, by its extension."""
    ext = F.lower(F.regexp_extract(target, r"\.([^./]+)$", 1))
    return (
        F.when(ext.isin(IMAGE_EXT), "image")
        .when(ext.isin(VIDEO_EXT), "video")
        .when(ext.isin(AUDIO_EXT), "audio")
        .when(ext == "pdf", "pdf")
        .otherwise("note")
    )


def extract_links(parsed: DataFrame) -> DataFrame:
    """One row per link occurrence with target, anchor, alias and kind."""
    tokens = parsed.select(
        "path", F.posexplode(F.regexp_extract_all("masked", F.lit(LINK_START), 1)).alias("pos", "tok")
    )
    tok = F.col("tok")
    is_wiki = tok.rlike(r"^!?\[\[")
    is_html = tok.startswith("<")
    is_bang = tok.startswith("!")
    inner = F.regexp_extract(tok, r"^!?\[\[(.*)\]\]$", 1)
    target_text, anchor_text = wiki_target(tok)
    wiki_alias = F.when(inner.contains("|"), F.regexp_extract(inner, r"^[^|]*\|(.*)$", 1))
    md_url = F.regexp_extract(tok, r"\]\(((?:[^()\n]++|\([^()\n]*+\))*+)\)$", 1)
    md_url = F.regexp_replace(md_url, LINK_TITLE, "")
    html_url = F.regexp_extract(tok, r"""href\s*=\s*["']([^"']*)["']""", 1)
    url = F.when(is_html, html_url).otherwise(md_url)
    url_target, url_anchor = _split_anchor(url)
    target = F.trim(F.when(is_wiki, target_text).otherwise(url_target))
    out = tokens.select(
        "path",
        F.col("pos").cast("int").alias("pos"),
        F.when(is_wiki, "wiki").when(is_html, "html").otherwise("markdown").alias("syntax"),
        target.alias("target"),
        F.when(is_wiki, anchor_text).otherwise(url_anchor).alias("anchor"),
        F.when(is_wiki, wiki_alias).alias("alias"),
        is_bang.alias("_bang"),
    )
    t = F.col("target")
    kind = (
        F.when(t.rlike(r"^[A-Za-z]+:"), "external")
        .when(t == "", "same_page")
        .when(F.col("_bang"), "embed")
        .otherwise("internal")
    )
    out = out.withColumn("kind", kind)
    return out.select(
        "path", "pos", "syntax", "target", "anchor", "alias", "kind",
        F.when(F.col("kind") == "embed", embed_type(t)).alias("embed_type"),
    )


def alias_redirects(published_fm: DataFrame) -> DataFrame:
    """Each alias (slugged as a path) and non-empty permalink of a published
    document, mapped to the document's slug."""
    aliases = published_fm.select(F.explode("fm.aliases").alias("_a"), "slug")
    aliases = aliases.select(
        slugify_path(F.when(F.col("_a").endswith(".md"), F.col("_a")).otherwise(F.concat("_a", F.lit(".md")))).alias("alias_slug"),
        "slug",
    )
    permalinks = published_fm.where(F.col("fm.permalink").isNotNull() & (F.col("fm.permalink") != "")).select(
        F.col("fm.permalink").alias("alias_slug"), "slug"
    )
    return aliases.unionByName(permalinks).distinct()


def known_slugs(notes: DataFrame, aliases: DataFrame) -> DataFrame:
    """Every file's slug (drafts, ignored folders and assets included) plus
    alias slugs: the targets a link may name."""
    files = notes.select(slugify_path("path").alias("slug"))
    return files.unionByName(aliases.select(F.col("alias_slug").alias("slug"))).distinct()


def target_slug(target) -> Column:
    t = F.regexp_replace(col_of(target), r"^(\./|/)", "")
    return slugify_path(t)


def normalize_segments(path) -> Column:
    """Resolve '.', '..' and empty segments of a '/'-path ('..' at the top
    stays at the top)."""
    parts = F.split(col_of(path), "/")
    kept = F.aggregate(
        parts,
        F.array().cast("array<string>"),
        lambda acc, seg: F.when(seg == "..", F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0))))
        .when((seg == ".") | (seg == ""), acc)
        .otherwise(F.concat(acc, F.array(seg))),
    )
    return F.array_join(kept, "/")


STRATEGIES = ("shortest", "absolute", "relative")


def resolve_link_rows(links: DataFrame, known: DataFrame, strategy: str = "shortest") -> DataFrame:
    """Internal links and embeds with ``target_slug`` and ``existe``; keeps the
    occurrence columns.

    ``shortest``: a target without '/' that is the last segment of exactly
    one known slug resolves to that slug, anything else is read from the
    vault root. ``absolute``: every target is read from the root.
    ``relative``: targets are read from the linking document's folder, with
    '.' and '..' resolved.
    """
    if strategy not in STRATEGIES:
        raise ValueError(f"strategy must be one of {STRATEGIES}")
    internal = links.where(F.col("kind").isin("internal", "embed")).withColumn("_raw_slug", target_slug("target"))
    if strategy != "shortest":
        if strategy == "relative":
            folder = F.regexp_extract(slugify_path("path"), r"^(.*)/[^/]*$", 1)
            resolved = internal.withColumn("target_slug", normalize_segments(F.concat_ws("/", folder, slugify_path("target"))))
        else:
            resolved = internal.withColumn("target_slug", F.col("_raw_slug"))
        flags = known.select(F.col("slug").alias("_known"), F.lit(True).alias("_exists"))
        out = resolved.drop("_raw_slug").join(flags, F.col("target_slug") == flags["_known"], "left")
        return out.withColumn("existe", F.coalesce("_exists", F.lit(False))).drop("_known", "_exists")
    unique_names = (
        known.groupBy(last_segment("slug").alias("_name"))
        .agg(F.count(F.lit(1)).alias("_holders"), F.min("slug").alias("_unique_slug"))
        .where(F.col("_holders") == 1)
        .select("_name", "_unique_slug")
    )
    short = internal.join(unique_names, (internal["_raw_slug"] == unique_names["_name"]) & ~internal["_raw_slug"].contains("/"), "left")
    resolved = short.withColumn("target_slug", F.coalesce("_unique_slug", "_raw_slug")).drop("_name", "_unique_slug", "_raw_slug")
    flags = known.select(F.col("slug").alias("_known"), F.lit(True).alias("_exists"))
    out = resolved.join(flags, resolved["target_slug"] == flags["_known"], "left")
    return out.withColumn("existe", F.coalesce("_exists", F.lit(False))).drop("_known", "_exists")


def resolve_links(resolved_rows: DataFrame) -> DataFrame:
    return resolved_rows.groupBy("path", "target_slug").agg(
        F.max("existe").alias("existe"), F.count(F.lit(1)).alias("n")
    )


def broken_links(resolved_rows: DataFrame) -> DataFrame:
    wiki = resolved_rows.where((F.col("syntax") == "wiki") & ~F.col("existe"))
    return wiki.groupBy("path", "target").agg(F.first("target_slug").alias("target_slug"), F.count(F.lit(1)).alias("n"))


def backlinks(resolved_rows: DataFrame, published: DataFrame) -> DataFrame:
    """Distinct (slug, source_slug) with both ends published."""
    sources = published.select(F.col("path").alias("_src_path"), F.col("slug").alias("source_slug"))
    targets = published.select(F.col("slug").alias("slug"))
    edges = resolved_rows.select(F.col("path").alias("_src_path"), "target_slug").distinct()
    edges = edges.join(sources, "_src_path", "inner")
    edges = edges.join(targets, edges["target_slug"] == targets["slug"], "inner")
    return edges.select("slug", "source_slug").distinct()


def link_degree(back: DataFrame, published: DataFrame) -> DataFrame:
    others = back.where(F.col("slug") != F.col("source_slug"))
    incoming = others.groupBy("slug").agg(F.count(F.lit(1)).alias("n_entrantes"))
    outgoing = others.groupBy(F.col("source_slug").alias("slug")).agg(F.count(F.lit(1)).alias("n_salientes"))
    docs = published.select("slug").distinct()
    out = docs.join(incoming, "slug", "left").join(outgoing, "slug", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "slug", F.coalesce("n_entrantes", zero).alias("n_entrantes"), F.coalesce("n_salientes", zero).alias("n_salientes")
    )


def orphan_notes(degree: DataFrame, published_fm: DataFrame) -> DataFrame:
    orphans = degree.where(F.col("n_entrantes") == 0).select("slug")
    return orphans.join(published_fm.select("slug", "path", F.col("fm.title").alias("title")), "slug", "inner")


def ambiguous_short_names(slugs: DataFrame) -> DataFrame:
    return (
        slugs.groupBy("name")
        .agg(F.count(F.lit(1)).alias("n"), F.array_sort(F.collect_list("slug")).alias("slugs"))
        .where(F.col("n") >= 2)
    )


def external_references(links: DataFrame) -> DataFrame:
    """External pages by address without scheme, query and fragment: in how many
    documents they are linked, and how often."""
    web = links.where(F.col("target").rlike(r"(?i)^https?://"))
    address = F.regexp_replace(F.regexp_replace("target", r"(?i)^https?://", ""), r"(?s)[?#].*$", "")
    domain = F.regexp_extract(address, r"^[^/]*", 0)
    url = F.concat(F.lower(domain), F.regexp_extract(address, r"(?s)^[^/]*(.*)$", 1))
    per_document = web.groupBy(url.alias("url"), "path").agg(F.count(F.lit(1)).alias("n"))
    return per_document.groupBy("url").agg(F.count(F.lit(1)).alias("n_docs"), F.sum("n").alias("n"))


def tag_cooccurrence(published: DataFrame) -> DataFrame:
    """Pairs of tags that documents carry together, and in how many documents."""
    tags = F.array_sort("all_tags")
    pairs = F.flatten(
        F.transform(tags, lambda a: F.transform(F.filter(tags, lambda b: b > a), lambda b: F.struct(a.alias("tag_a"), b.alias("tag_b"))))
    )
    return published.select(F.explode(pairs).alias("_p")).groupBy("_p.tag_a", "_p.tag_b").agg(F.count(F.lit(1)).alias("n_docs"))


def invalid_slugs(pages: DataFrame, aliases: DataFrame) -> DataFrame:
    """Addresses of pages (``slug``) and aliases (``alias_slug``) that cannot be
    published as they are, one row per broken rule."""
    slugs = pages.select(F.lit("page").alias("kind"), "slug").unionByName(
        aliases.select(F.lit("alias").alias("kind"), F.col("alias_slug").alias("slug"))
    )
    broken = F.array_compact(F.array(
        F.when(F.col("slug").rlike(r"^[./]"), "start"),
        F.when(F.col("slug").endswith("/"), "end"),
        F.when(F.col("slug").rlike(r"[ #?&]"), "character"),
    ))
    return slugs.select("kind", "slug", F.explode(broken).alias("rule")).distinct()
