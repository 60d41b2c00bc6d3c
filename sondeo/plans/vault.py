"""Notes-vault jobs over a folder of landed tables.

Each job takes ``(spark, base)`` where ``base`` holds ``notes.parquet``
(path, text, modified_ts), ``note_history.parquet`` (commit log),
``note_events.parquet`` (change stream) and ``search_queries.parquet``.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark import StorageLevel

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sondeo.corpus import documents, embeds, faults, graph, links, mentions, render, search, site
from sondeo.functions.slugs import simple_slug
from sondeo.session import read_table, spread, work_dir
from sondeo.sinks.site import publish_site

SITE_URL = "https://example.com"
SITE_INDEX_SCHEMA = "slug string, file_path string, title string, links array<string>, tags array<string>, content string"
END_OF_TIME = dt.datetime(9999, 12, 31)
GRAPH_SEED = "index"
GRAPH_DEPTH = 1


@dataclass
class Vault:
    """The frames most vault jobs share, built lazily from one notes table.

    Parsing (front matter, comments, code masking, tags) is the expensive
    per-document step and most jobs use its result in several branches
    (links, tags, titles, dates), so the parsed frame is persisted once per
    vault: every branch of a plan then reads the same cached partitions,
    which Spark recomputes from the notes table if an executor is lost.
    """

    notes: DataFrame
    history: DataFrame
    _parsed: DataFrame | None = field(default=None, repr=False)
    _headers: DataFrame | None = field(default=None, repr=False)

    @property
    def docs(self) -> DataFrame:
        return documents.scan_corpus(self.notes)

    @property
    def parsed(self) -> DataFrame:
        """Documents with front matter, comment-free body, masked text and tags."""
        if self._parsed is None:
            docs = documents.scan_corpus(spread(self.notes))
            parsed = links.with_tags(links.parse_text(documents.with_front_matter(docs)))
            parsed = parsed.persist(StorageLevel.MEMORY_AND_DISK)
            # Fill the cache once, before several query stages ask for it at
            # the same time and each parse the vault on their own.
            parsed.count()
            self._parsed = parsed
        return self._parsed

    @property
    def headers(self) -> DataFrame:
        """Headers of all documents, without their texts. These short rows are kept, since jobs read them several times."""
        if self._headers is None:
            self._headers = documents.document_headers(self.notes).persist(StorageLevel.MEMORY_AND_DISK)
        return self._headers

    @property
    def published_headers(self) -> DataFrame:
        return documents.published_documents(self.headers)

    @property
    def published(self) -> DataFrame:
        return documents.published_documents(self.parsed)

    def aliases(self, published: DataFrame | None = None) -> DataFrame:
        return links.alias_redirects(published if published is not None else self.published_headers)

    def resolved_rows(self, parsed: DataFrame | None = None) -> DataFrame:
        parsed = parsed if parsed is not None else self.parsed
        known = links.known_slugs(self.notes, self.aliases(documents.published_documents(parsed)))
        return links.resolve_link_rows(links.extract_links(parsed), known)

    def dates(self, now=None, parsed: DataFrame | None = None) -> DataFrame:
        parsed = parsed if parsed is not None else self.headers
        if now is None:
            now = documents.vault_clock(self.notes, self.history)
        return documents.resolve_dates(parsed, self.history, now)

    def dated(self, published: DataFrame) -> DataFrame:
        return site.dated_titles(published, self.dates())


def load_vault(spark: SparkSession, base: str) -> Vault:
    return Vault(read_table(spark, base, "notes"), read_table(spark, base, "note_history"))


def scan_corpus(spark: SparkSession, base: str) -> DataFrame:
    return load_vault(spark, base).docs.select("path", "slug", "text")


def slugify_paths(spark: SparkSession, base: str) -> DataFrame:
    return documents.slugify_paths(read_table(spark, base, "notes"))


def extract_frontmatter(spark: SparkSession, base: str) -> DataFrame:
    return documents.extract_frontmatter(load_vault(spark, base).docs)


def resolve_dates(spark: SparkSession, base: str) -> DataFrame:
    return load_vault(spark, base).dates()


def filter_published(spark: SparkSession, base: str) -> DataFrame:
    return site.filter_published(load_vault(spark, base).published_headers)


def strip_comments(spark: SparkSession, base: str) -> DataFrame:
    return load_vault(spark, base).docs.select("path", documents.strip_comments("text").alias("text"))


def describe_documents(spark: SparkSession, base: str) -> DataFrame:
    return render.describe_documents(load_vault(spark, base).parsed)


def reading_time(spark: SparkSession, base: str) -> DataFrame:
    return documents.reading_time(load_vault(spark, base).docs)


def heading_outline(spark: SparkSession, base: str) -> DataFrame:
    return site.heading_outline(links.parse_text(load_vault(spark, base).docs))


def extract_tags(spark: SparkSession, base: str) -> DataFrame:
    return links.extract_tags(load_vault(spark, base).parsed)


def extract_links(spark: SparkSession, base: str) -> DataFrame:
    return links.extract_links(links.parse_text(load_vault(spark, base).docs))


def resolve_links(spark: SparkSession, base: str) -> DataFrame:
    return links.resolve_links(load_vault(spark, base).resolved_rows())


def broken_links(spark: SparkSession, base: str) -> DataFrame:
    return links.broken_links(load_vault(spark, base).resolved_rows())


def backlinks(spark: SparkSession, base: str) -> DataFrame:
    v = load_vault(spark, base)
    return links.backlinks(v.resolved_rows(), v.published)


def link_degree(spark: SparkSession, base: str) -> DataFrame:
    v = load_vault(spark, base)
    published = v.published
    return links.link_degree(links.backlinks(v.resolved_rows(), published), published)


def orphan_notes(spark: SparkSession, base: str) -> DataFrame:
    v = load_vault(spark, base)
    published = v.published
    degree = links.link_degree(links.backlinks(v.resolved_rows(), published), published)
    return links.orphan_notes(degree, published)


def ambiguous_short_names(spark: SparkSession, base: str) -> DataFrame:
    slugs = documents.slugify_paths(read_table(spark, base, "notes")).select("name", "slug").distinct()
    return links.ambiguous_short_names(slugs)


def alias_redirects(spark: SparkSession, base: str) -> DataFrame:
    return load_vault(spark, base).aliases()


def resolve_transclusions(spark: SparkSession, base: str) -> DataFrame:
    v = load_vault(spark, base)
    return render.resolve_transclusions(v.resolved_rows(), links.parse_text(v.docs))


def pages_with_embeds(spark: SparkSession, base: str) -> DataFrame:
    """Published documents as readers see them: one text each, with embedded text filled in."""
    v = load_vault(spark, base)
    published = v.published
    known = links.known_slugs(v.notes, v.aliases(published))
    return embeds.fill_embeds(published.select("path", "slug", F.col("fm.title").alias("title"), "body"), known)


def unlinked_mentions(spark: SparkSession, base: str) -> DataFrame:
    """Links that could be added: titles that published documents mention without linking to the page."""
    v = load_vault(spark, base)
    published = v.published
    pages = published.select("slug", F.col("fm.title").alias("title"), "body")
    return mentions.unlinked_mentions(pages, links.backlinks(v.resolved_rows(), published))


def publish_check(spark: SparkSession, base: str) -> DataFrame:
    """What to mend before the site goes out: faults of published documents that readers would meet."""
    v = load_vault(spark, base)
    return faults.publish_faults(v.published, v.notes)


def note_importance(spark: SparkSession, base: str) -> DataFrame:
    """How central each published page is, links from central pages counting more."""
    v = load_vault(spark, base)
    published = v.published
    return graph.page_importance(published, links.backlinks(v.resolved_rows(), published))


def _graph(v: Vault, seed: str, depth: int) -> tuple[DataFrame, DataFrame]:
    published = v.published
    edges = graph.graph_edges(links.backlinks(v.resolved_rows(), published), published)
    nodes = graph.graph_nodes(published, published)
    return graph.neighbourhood(nodes, edges, seed, depth), edges


def link_neighbourhood(spark: SparkSession, base: str, seed: str = GRAPH_SEED, depth: int = GRAPH_DEPTH) -> DataFrame:
    found, edges = _graph(load_vault(spark, base), seed, depth)
    return graph.induced_degree(found, edges)


def reachable_notes(spark: SparkSession, base: str) -> DataFrame:
    found, _ = _graph(load_vault(spark, base), GRAPH_SEED, -1)
    return found.select("node", F.col("dist").cast("int").alias("dist"))


def tag_index(spark: SparkSession, base: str) -> DataFrame:
    v = load_vault(spark, base)
    published = v.published
    dated = v.dated(published).join(published.select("path", "all_tags"), "path", "inner")
    return site.tag_index(dated)


def folder_tree(spark: SparkSession, base: str) -> DataFrame:
    v = load_vault(spark, base)
    return site.folder_tree(v.dated(v.published_headers))


def breadcrumbs(spark: SparkSession, base: str) -> DataFrame:
    return site.breadcrumbs(load_vault(spark, base).published_headers)


def recent_notes(spark: SparkSession, base: str) -> DataFrame:
    v = load_vault(spark, base)
    return site.recent_notes(v.dated(v.published_headers))


def rss_feed(spark: SparkSession, base: str) -> DataFrame:
    v = load_vault(spark, base)
    return site.rss_feed(v.dated(v.published_headers))


def sitemap_rows(spark: SparkSession, base: str, site_url: str = SITE_URL) -> DataFrame:
    v = load_vault(spark, base)
    return site.sitemap_rows(v.dated(v.published_headers), site_url)


def natural_order_listing(spark: SparkSession, base: str) -> DataFrame:
    v = load_vault(spark, base)
    published = v.published_headers
    tree = site.folder_tree(v.dated(published))
    return site.natural_order_listing(published, tree)


def folder_page_listing(spark: SparkSession, base: str) -> DataFrame:
    """Children of every folder page. Documents dated by the build itself count as newest."""
    v = load_vault(spark, base)
    dated = site.dated_titles(v.published_headers, v.dates(now=END_OF_TIME))
    return site.folder_page_listing(dated, site.folder_tree(dated))


def external_references(spark: SparkSession, base: str) -> DataFrame:
    return links.external_references(links.extract_links(load_vault(spark, base).published))


def tag_cooccurrence(spark: SparkSession, base: str) -> DataFrame:
    return links.tag_cooccurrence(load_vault(spark, base).published)


def invalid_slugs(spark: SparkSession, base: str) -> DataFrame:
    v = load_vault(spark, base)
    return links.invalid_slugs(documents.slugify_paths(v.notes), v.aliases())


def site_index_rows(v: Vault, parsed: DataFrame | None = None) -> DataFrame:
    """Content-index rows for the published documents of ``parsed``."""
    parsed = parsed if parsed is not None else v.parsed
    published = documents.published_documents(parsed)
    rows = v.resolved_rows(parsed)
    firsts = rows.groupBy("path").agg(F.array_sort(F.collect_list(F.struct("pos", simple_slug("target_slug").alias("s")))).alias("_l"))
    firsts = firsts.select("path", F.array_distinct(F.transform("_l", lambda x: x["s"])).alias("links"))
    out = published.join(firsts, "path", "left")
    return out.select(
        "slug",
        F.col("path").alias("file_path"),
        F.col("fm.title").alias("title"),
        F.coalesce("links", F.array().cast("array<string>")).alias("links"),
        F.col("all_tags").alias("tags"),
        render.plain_text("body").alias("content"),
    )


def build_site(v: Vault, out_dir: str, site_url: str = SITE_URL) -> dict[str, str]:
    """Whole site build into ``out_dir``: content index, sitemap, feed, tag
    and folder listings of the published documents."""
    published = v.published
    dated = v.dated(published)
    tagged = dated.join(published.select("path", "all_tags"), "path", "inner")
    return publish_site(
        out_dir,
        index=site_index_rows(v),
        sitemap=site.sitemap_rows(dated, site_url),
        feed=site.rss_feed(dated),
        tags=site.tag_index(tagged),
        folders=site.folder_tree(dated),
    )


def build_site_index(spark: SparkSession, base: str) -> DataFrame:
    """Build the site into a fresh folder under the checkpoint root and return
    the content index it wrote."""
    paths = build_site(load_vault(spark, base), work_dir(spark, "site"))
    return spark.read.schema(SITE_INDEX_SCHEMA).json(paths["content_index"])


def search_fields(v: Vault) -> DataFrame:
    return v.published.select("slug", F.col("fm.title").alias("title"), F.col("body").alias("content"), "all_tags")


def build_search_index(spark: SparkSession, base: str) -> DataFrame:
    return search.build_search_index(search_fields(load_vault(spark, base)))


def search_documents(spark: SparkSession, base: str) -> DataFrame:
    v = load_vault(spark, base)
    docs = search_fields(v)
    parsed = search.parse_queries(read_table(spark, base, "search_queries"))
    return search.search(search.build_search_index(docs), parsed, docs.select("slug", "all_tags"))


def search_snippets(spark: SparkSession, base: str) -> DataFrame:
    v = load_vault(spark, base)
    docs = search_fields(v)
    parsed = search.parse_queries(read_table(spark, base, "search_queries"))
    hits = search.search(search.build_search_index(docs), parsed, docs.select("slug", "all_tags"))
    return search.snippets(hits, parsed, docs.select("slug", "content"))
