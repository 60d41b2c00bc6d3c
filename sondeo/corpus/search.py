"""Full-text search over the published vault, as joins.

The index is a postings table ``(slug, field, token, first_pos, n)``. A batch
of queries is answered at once. The distinct query terms are matched to the
postings by an equi-join on a short prefix plus a ``startswith`` check; then
each document knows which terms it holds, and is checked against the queries
whose first term is among them. Terms and queries are small tables that Spark
broadcasts when their size allows. Postings then stay where their document is,
and only each task's best hits of a query are moved.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sondeo.functions.binding import let
from sondeo.functions.text import NON_SPACE_RUN, WHITESPACE_RUN, col_of, trim_unicode

FIELD_ORDER = {"title": 0, "content": 1, "tags": 2}
HITS_PER_FIELD = 8
PREFIX_KEY = 4


def tokens(text) -> Column:
    """Lower-cased text split on white-space runs, empty pieces dropped."""
    return F.regexp_extract_all(F.lower(col_of(text)), F.lit("(" + NON_SPACE_RUN + ")"), 1)


def build_search_index(docs: DataFrame, page: Sequence[str] = ("slug",)) -> DataFrame:
    """Postings of ``docs`` (title, content, all_tags), each with the columns ``page`` that name its document."""
    # Texts are shorter than their postings, so they are moved instead: all postings of a document are made in one place.
    fields = docs.select(*page, "title", "content", "all_tags").repartition(*page).select(
        *page,
        F.explode(
            F.array(
                F.struct(F.lit("title").alias("field"), tokens("title").alias("toks")),
                F.struct(F.lit("content").alias("field"), tokens("content").alias("toks")),
                F.struct(F.lit("tags").alias("field"), tokens(F.array_join("all_tags", " ")).alias("toks")),
            )
        ).alias("_f"),
    )
    postings = fields.select(*page, "_f.field", F.posexplode("_f.toks").alias("pos", "token"))
    return postings.groupBy(*page, "field", "token").agg(
        F.min("pos").cast("int").alias("first_pos"), F.count(F.lit(1)).alias("n")
    )


def parse_queries(queries: DataFrame) -> DataFrame:
    """(query_id, field, terms, tag_filter) per searched field; blank queries
    give nothing. '#x' searches tags; '#tag words' filters by the tag and
    searches title and content; other text searches title and content."""
    q = trim_unicode("query")
    hashed = q.startswith("#")
    rest = trim_unicode(F.substr(q, F.lit(2)))
    has_space = rest.rlike(WHITESPACE_RUN)
    parts = F.split(rest, WHITESPACE_RUN, 2)
    tag_part, words_part = F.get(parts, F.lit(0)), F.get(parts, F.lit(1))
    tag_only = hashed & ~has_space
    tag_and_words = hashed & has_space
    text = F.when(tag_only, rest).when(tag_and_words, words_part).otherwise(q)
    fields = F.when(tag_only, F.array(F.lit("tags"))).otherwise(F.array(F.lit("title"), F.lit("content")))
    parsed = queries.select(
        "query_id",
        tokens(text).alias("terms"),
        fields.alias("_fields"),
        F.when(tag_and_words, tag_part).alias("tag_filter"),
    ).where(F.size("terms") > 0)
    return parsed.select("query_id", F.explode("_fields").alias("field"), "terms", "tag_filter")


def _key(c: Column) -> Column:
    return F.substring(c, 1, PREFIX_KEY)


def search(index: DataFrame, parsed: DataFrame, doc_tags: DataFrame) -> DataFrame:
    """Ranked hits ``(query_id, rank, slug, field)``.

    ``doc_tags``: (slug, all_tags) for the tag filter.
    """
    queries = parsed.distinct()
    terms = queries.select("field", F.explode("terms").alias("term")).distinct()
    # Each token under its prefixes of 1..PREFIX_KEY characters, so a term
    # of any length finds its bucket by equality, and a term of PREFIX_KEY or
    # more characters only meets tokens that share that many characters.
    prefixes = F.array_distinct(F.array(*[F.substring("token", 1, i) for i in range(1, PREFIX_KEY + 1)]))
    postings = index.select("slug", "field", "token", "first_pos", F.explode(prefixes).alias("_k"))
    matched = postings.join(terms.withColumn("_k", _key(F.col("term"))), ["field", "_k"]).where(F.col("token").startswith(F.col("term")))
    found = matched.groupBy("slug", "field", "term").agg(F.min("first_pos").alias("pos"))
    found = found.groupBy("slug", "field").agg(F.collect_list(F.struct("term", "pos")).alias("_found"))
    tags = doc_tags.groupBy("slug").agg(F.flatten(F.collect_list("all_tags")).alias("_tags"))
    found = found.join(tags, "slug", "left").withColumn("_held", F.col("_found.term"))
    # A document is a candidate for the queries whose first term it holds; it must hold the others too, and carry
    # the tag that a '#tag words' query asks for.
    firsts = found.select("slug", "field", "_tags", "_held", F.inline("_found").alias("_first", "_pos"))
    candidates = firsts.join(queries.withColumn("_first", F.element_at("terms", 1)), ["field", "_first"])
    per_doc = candidates.where(
        F.forall("terms", lambda t: F.array_contains("_held", t))
        & (F.col("tag_filter").isNull() | F.array_contains("_tags", F.col("tag_filter")))
    ).select("query_id", "field", "slug", "_pos")
    w = Window.partitionBy("query_id", "field").orderBy("_pos", "slug")
    top = per_doc.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= HITS_PER_FIELD)
    order = F.create_map(*[x for k, v in FIELD_ORDER.items() for x in (F.lit(k), F.lit(v))])
    top = top.withColumn("_field_ord", order[F.col("field")])
    first = Window.partitionBy("query_id", "slug").orderBy("_field_ord", "_pos")
    top = top.withColumn("_first", F.row_number().over(first)).where(F.col("_first") == 1)
    ranked = Window.partitionBy("query_id").orderBy("_field_ord", "_pos", "slug")
    return top.select(
        "query_id", F.row_number().over(ranked).cast("int").alias("rank"), "slug", "field"
    )


SNIPPET_WINDOW = 30
SNIPPET_WORDS = 60
HIGHLIGHT = '<span class="highlight">$1</span>'


def _best_window_start(words: Column, terms: Column) -> Column:
    """Start of the 30-word window with the most matching words, the last
    one on ties. Only two kinds of start can be that window: a matching
    word's position (the count drops right after it) and the last possible
    start. Positions are sorted, so a window's matches are among the next 30."""
    n = F.size(words)
    last_start = F.greatest(n - SNIPPET_WINDOW, F.lit(0))
    positions = F.filter(
        F.sequence(F.lit(0), F.greatest(n - 1, F.lit(0))),
        lambda i: (i < n) & F.exists(terms, lambda t: F.lower(F.element_at(words, i + 1)).startswith(t)),
    )

    def window(matches: Column, start: Column) -> Column:
        return F.struct(F.size(matches).alias("matches"), start.alias("start"))

    def score(pos: Column) -> Column:
        at_match = F.transform(
            pos, lambda p, k: window(F.filter(F.slice(pos, k + 1, F.lit(SNIPPET_WINDOW)), lambda q: q < p + SNIPPET_WINDOW), p)
        )
        at_end = window(F.filter(pos, lambda p: p >= last_start), last_start)
        return F.array_max(F.concat(F.filter(at_match, lambda x: x["start"] <= last_start), F.array(at_end)))["start"]

    return let(positions, score)


def snippets(hits: DataFrame, parsed: DataFrame, content: DataFrame) -> DataFrame:
    """Excerpt around the densest 30-word run of term matches per hit of a
    query that searches content. ``content``: (slug, content).

    Each hit is one row carrying its document's words and its query's terms;
    the excerpt is computed within that row with higher-order functions, so
    there is no explode, window or shuffle beyond the two joins that bring
    the words and terms to the hit."""
    content_queries = parsed.where(F.col("field") == "content").select("query_id", "terms")
    base = hits.select("query_id", "slug").join(content_queries, "query_id", "inner")
    base = base.join(content.select("slug", "content"), "slug", "inner")
    # Few rows, much CPU each: spread the hits before the per-row work.
    words = F.filter(F.split(trim_unicode("content"), WHITESPACE_RUN), lambda w: w != "")
    base = base.repartition("query_id", "slug").select("query_id", "slug", "terms", words.alias("words"))
    best = _best_window_start(F.col("words"), F.col("terms"))
    start = F.greatest(best - SNIPPET_WINDOW, F.lit(0))
    out = base.withColumn("_start", start).withColumn("_n", F.size("words"))
    excerpt = F.slice("words", F.col("_start") + 1, SNIPPET_WORDS)

    def highlight(word: Column) -> Column:
        found = F.filter("terms", lambda t: F.instr(F.lower(word), t) > 0)
        pattern = F.concat(F.lit("(?iu)(\\Q"), F.element_at(found, 1), F.lit("\\E)"))
        return F.when(F.size(found) > 0, F.regexp_replace(word, pattern, F.lit(HIGHLIGHT))).otherwise(word)

    text = F.array_join(F.transform(excerpt, highlight), " ")
    snippet = F.concat(
        F.when(F.col("_start") > 0, F.lit("...")).otherwise(F.lit("")),
        text,
        F.when(F.col("_start") + SNIPPET_WORDS < F.col("_n"), F.lit("...")).otherwise(F.lit("")),
    )
    return out.select("query_id", "slug", snippet.alias("snippet"))
