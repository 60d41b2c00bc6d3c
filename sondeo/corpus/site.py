"""Site views of the published vault: listings, trees, feeds and outlines."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sondeo.corpus.links import FENCED_CODE
from sondeo.functions.slugs import encode_uri, is_index_slug, last_segment, parent_folder, simple_slug
from sondeo.functions.text import col_of, strip_accents
from sondeo.operators.ordering import number_rows


def filter_published(published_fm: DataFrame) -> DataFrame:
    return published_fm.select("path", "slug", F.col("fm.title").alias("title"))


def _newest_first(dated: DataFrame, k: int) -> DataFrame:
    """Top ``k`` by newest modified, then lower-cased title, then slug."""
    order = [F.desc_nulls_last("modified"), F.lower(F.col("title")), F.col("slug")]
    top = dated.orderBy(*order).limit(k)
    # At most k rows reach this window, so one partition is fine.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def dated_titles(published_fm: DataFrame, dates: DataFrame) -> DataFrame:
    return published_fm.select("path", "slug", F.col("fm.title").alias("title")).join(
        dates.select("path", "modified"), "path", "left"
    )


def recent_notes(dated: DataFrame, k: int = 3) -> DataFrame:
    return _newest_first(dated, k).select("rank", "slug", "title", "modified").orderBy("rank")


def rss_feed(dated: DataFrame, k: int = 10) -> DataFrame:
    return _newest_first(dated, k).select("rank", "slug", "title", F.col("modified").alias("fecha")).orderBy("rank")


def sitemap_rows(dated: DataFrame, base: str) -> DataFrame:
    loc = F.concat(F.lit(base.rstrip("/") + "/"), encode_uri(simple_slug("slug")))
    return dated.select(loc.alias("loc"), F.to_date("modified").alias("lastmod"))


def tag_prefixes(tag) -> Column:
    """'a/b/c' -> ['a', 'a/b', 'a/b/c']."""
    parts = F.split(col_of(tag), "/")
    return F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, 1, i), "/"))


def tag_index(tagged_dated: DataFrame, k: int = 10) -> DataFrame:
    """Per tag (parents included): distinct documents and the first ``k`` in
    listing order. The top-k is a ``row_number() <= k`` filter, which Spark
    also applies per task before the shuffle (WindowGroupLimit), so a tag
    on a third of all pages sends only k rows per task."""
    rows = tagged_dated.select(
        "slug", "title", "modified", F.explode("all_tags").alias("_t")
    ).select("slug", "title", "modified", F.explode(tag_prefixes("_t")).alias("tag")).distinct()
    counts = rows.groupBy("tag").agg(F.count(F.lit(1)).alias("n_docs"))
    w = Window.partitionBy("tag").orderBy(F.desc_nulls_last("modified"), F.lower(F.col("title")), F.col("slug"))
    top = rows.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k)
    firsts = top.groupBy("tag").agg(F.array_sort(F.collect_list(F.struct("_r", "slug"))).alias("_p"))
    firsts = firsts.select("tag", F.transform("_p", lambda x: x["slug"]).alias("primeros"))
    return counts.join(firsts, "tag", "inner").select("tag", "n_docs", "primeros")


def folder_prefixes(slug) -> Column:
    """Proper '/'-prefixes of a slug, root '' first."""
    parts = F.split(col_of(slug), "/")
    return F.transform(
        F.sequence(F.lit(0), F.size(parts) - 1), lambda i: F.array_join(F.slice(parts, 1, i), "/")
    )


def _folder_index_slug(folder: Column) -> Column:
    return F.when(folder == "", F.lit("index")).otherwise(F.concat(folder, F.lit("/index")))


def folder_tree(dated: DataFrame) -> DataFrame:
    """All folders implied by published slugs with parent, depth, direct
    children, index presence and the folder's date (its index page's, else
    the newest of its children, computed bottom-up in closed form: a page
    counts for every ancestor up to the nearest one that has an index)."""
    docs = dated.select("slug", "modified")
    folders = docs.select(F.explode(folder_prefixes("slug")).alias("folder")).distinct()
    index_pages = docs.where(is_index_slug("slug")).select(
        F.col("slug").alias("_idx_slug"), F.col("modified").alias("_idx_modified")
    )
    folders = folders.join(index_pages, _folder_index_slug(F.col("folder")) == F.col("_idx_slug"), "left")
    folders = folders.select("folder", F.col("_idx_slug").isNotNull().alias("has_index"), "_idx_modified")

    # Dates that pass upwards: of pages from their folder, of index pages from the folder above. The newest
    # one per folder is enough, so folders meet their ancestors, and pages don't.
    own = F.when(is_index_slug("slug"), parent_folder(parent_folder("slug"))).otherwise(parent_folder("slug"))
    items = docs.where(F.col("slug") != "index").groupBy(own.alias("from")).agg(F.max("modified").alias("modified"))
    inside = F.when(F.col("from") == "", "x").otherwise(F.concat("from", F.lit("/x")))
    pairs = items.select("from", "modified", F.posexplode(folder_prefixes(inside)).alias("_pos", "folder"))
    pairs = pairs.join(folders.select("folder", "has_index"), "folder", "inner")
    deepest_index = F.max(F.when(F.col("has_index"), F.col("_pos"))).over(Window.partitionBy("from"))
    pairs = pairs.withColumn("_block", F.coalesce(deepest_index, F.lit(-1)))
    rolled = pairs.where(F.col("_pos") >= F.col("_block")).groupBy("folder").agg(F.max("modified").alias("_roll"))

    children_docs = docs.where(~is_index_slug("slug")).select(parent_folder("slug").alias("folder"), F.col("slug").alias("_child"))
    children_dirs = folders.where(F.col("folder") != "").select(parent_folder("folder").alias("folder"), F.col("folder").alias("_child"))
    n_children = children_docs.unionByName(children_dirs).distinct().groupBy("folder").agg(F.count(F.lit(1)).alias("n_hijos"))

    out = folders.join(rolled, "folder", "left").join(n_children, "folder", "left")
    depth = F.when(F.col("folder") == "", 0).otherwise(F.size(F.split("folder", "/")))
    parent = F.when(F.col("folder") == "", F.lit(None).cast("string")).otherwise(parent_folder("folder"))
    return out.select(
        "folder",
        parent.alias("parent"),
        depth.cast("int").alias("depth"),
        F.coalesce("n_hijos", F.lit(0).cast("bigint")).alias("n_hijos"),
        "has_index",
        F.when(F.col("has_index"), F.col("_idx_modified")).otherwise(F.col("_roll")).alias("modified"),
    )


def breadcrumbs(published_fm: DataFrame) -> DataFrame:
    docs = published_fm.select("path", "slug", F.col("fm.title").alias("title")).where(F.col("slug") != "index")
    index_titles = published_fm.where(is_index_slug("slug")).select(
        F.col("slug").alias("_crumb"), F.col("fm.title").alias("_index_title")
    )
    folders = docs.select(
        "path", F.posexplode(F.filter(folder_prefixes("slug"), lambda _, i: i > 0)).alias("_i", "_folder")
    )
    folders = folders.select(
        "path", (F.col("_i") + 1).alias("pos"), F.concat("_folder", F.lit("/index")).alias("slug"),
        F.regexp_replace(last_segment("_folder"), "-", " ").alias("_default"),
    )
    folders = folders.join(index_titles, folders["slug"] == index_titles["_crumb"], "left").select(
        "path", "pos", "slug", F.coalesce("_index_title", "_default").alias("nombre")
    )
    home = docs.select("path", F.lit(0).alias("pos"), F.lit("index").alias("slug"), F.lit("Home").alias("nombre"))
    n_parts = F.size(F.split("slug", "/"))
    own = docs.select("path", n_parts.alias("pos"), "slug", F.col("title").alias("nombre"))
    out = home.unionByName(folders).unionByName(own)
    return out.select("path", F.col("pos").cast("int").alias("pos"), "slug", "nombre")


def natural_key(name) -> Column:
    """Case- and accent-blind key where digit runs of any length compare as numbers:
    each is preceded by how many digits it has."""
    s = F.lower(strip_accents(col_of(name)))

    def ordered(run: Column) -> Column:
        digits = F.regexp_replace(run, r"^0+(?=\d)", "")
        return F.when(run.rlike(r"^\d"), F.concat(F.lpad(F.length(digits).cast("string"), 10, "0"), digits)).otherwise(run)

    return F.array_join(F.transform(F.regexp_extract_all(s, F.lit(r"\d+|\D+"), F.lit(0)), ordered), "")


def natural_order_listing(published_fm: DataFrame, tree: DataFrame) -> DataFrame:
    docs = published_fm.where(~is_index_slug("slug")).select(
        parent_folder("slug").alias("folder"), F.col("slug").alias("child"), F.lit(False).alias("is_folder"),
        F.col("fm.title").alias("_name"),
    )
    dirs = tree.where(F.col("folder") != "").select(
        F.col("parent").alias("folder"), F.col("folder").alias("child"), F.lit(True).alias("is_folder"),
        last_segment("folder").alias("_name"),
    )
    children = docs.unionByName(dirs)
    children = children.withColumn("_key", natural_key("_name"))
    numbered = number_rows(children, ["folder"], [F.desc("is_folder"), F.col("_key"), F.col("child")], out_col="_orden")
    return numbered.select("folder", "child", "is_folder", F.col("_orden").cast("int").alias("orden"))


def folder_page_listing(dated: DataFrame, tree: DataFrame) -> DataFrame:
    """What each folder's page lists: subfolders, then pages, newest first, then by title."""
    pages = dated.where(~is_index_slug("slug")).select(
        parent_folder("slug").alias("folder"), F.col("slug").alias("child"), F.lit(False).alias("is_folder"), "title", "modified"
    )
    index_titles = dated.where(is_index_slug("slug")).select(F.col("slug").alias("_index"), F.col("title").alias("_title"))
    folders = tree.where(F.col("folder") != "").join(index_titles, _folder_index_slug(F.col("folder")) == F.col("_index"), "left")
    folders = folders.select(
        F.col("parent").alias("folder"), F.col("folder").alias("child"), F.lit(True).alias("is_folder"),
        F.coalesce("_title", last_segment("folder")).alias("title"), "modified",
    )
    order = [F.desc("is_folder"), F.desc_nulls_last("modified"), F.lower("title"), "child"]
    numbered = number_rows(pages.unionByName(folders), ["folder"], order, out_col="_orden")
    return numbered.select("folder", "child", "is_folder", "title", F.col("_orden").cast("int").alias("orden"))


# --- outline ---------------------------------------------------------------

HEADING = r"(?m)^(#{1,6}) +(.*)$"


def anchor_base(text) -> Column:
    """Lower-case, keep letters, marks, digits, '-', '_' and spaces, then
    turn spaces into '-'."""
    kept = F.regexp_replace(F.lower(F.trim(col_of(text))), r"[^\p{L}\p{M}\p{N}\-_ ]", "")
    return F.regexp_replace(kept, " ", "-")


@F.pandas_udf(T.ArrayType(T.StringType()))
def unique_anchors(bases: pd.Series) -> pd.Series:
    """Number repeated anchors of a document in order, passing over those that another heading already has."""

    def numbered(names):
        used: dict[str, int] = {}
        result = []
        for name in names:
            anchor = name
            while anchor in used:
                used[name] += 1
                anchor = f"{name}-{used[name]}"
            used[anchor] = 0
            result.append(anchor)
        return result

    return bases.map(numbered, na_action="ignore")


def heading_outline(parsed: DataFrame, max_depth: int = 3, min_entries: int = 2) -> DataFrame:
    """Headings to ``max_depth`` with unique anchors, rebased depths; only
    documents with at least ``min_entries`` entries. All per document (no shuffle)."""
    text = F.regexp_replace("body", FENCED_CODE, "")
    marks = F.transform(F.regexp_extract_all(text, F.lit(HEADING), 1), lambda m: F.length(m))
    titles = F.transform(F.regexp_extract_all(text, F.lit(HEADING), 2), lambda t: F.trim(t))
    base = parsed.select("path", marks.alias("depth"), titles.alias("text")).where(F.size("depth") >= min_entries)
    base = base.withColumn("anchor", unique_anchors(F.transform("text", lambda t: anchor_base(t))))
    kept = F.filter(F.arrays_zip("depth", "text", "anchor"), lambda h: h["depth"] <= max_depth)
    out = base.select("path", kept.alias("_k")).where(F.size("_k") >= min_entries)
    out = out.withColumn("_min", F.array_min(F.transform("_k", lambda h: h["depth"])))
    out = out.select("path", "_min", F.posexplode("_k").alias("pos", "_e"))
    return out.select(
        "path", F.col("pos").cast("int").alias("pos"), (F.col("_e.depth") - F.col("_min")).cast("int").alias("depth"),
        F.col("_e.text").alias("text"), F.col("_e.anchor").alias("anchor"),
    )
