"""Faults of published documents that readers of the site would meet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sondeo.corpus.embeds import one_per_slug, part_key, part_texts
from sondeo.corpus.links import alias_redirects, extract_links, known_slugs, resolve_link_rows
from sondeo.functions.slugs import slugify_path
from sondeo.functions.text import trim_unicode


def addresses(published: DataFrame) -> DataFrame:
    """Every address (``slug``, its own or an alias) under which a document (``path``) can be read."""
    aliases = alias_redirects(published.withColumn("slug", F.col("path")))
    return published.select("path", "slug").unionByName(aliases.select(F.col("slug").alias("path"), F.col("alias_slug").alias("slug"))).distinct()


def publish_faults(published: DataFrame, notes: DataFrame) -> DataFrame:
    """One row per document (``path``), kind of fault (``problema``) and ``detalle``:

    - ``sin_pagina``: a link leads to no page or file;
    - ``no_publicada``: it leads to a note that isn't published;
    - ``sin_seccion``: it leads to a published page without the section or block it names;
    - ``direccion_repetida``: another document has the same address.
    """
    places = addresses(published)
    links = extract_links(published).where("syntax = 'wiki'").withColumn("anchor", F.trim("anchor"))
    resolved = resolve_link_rows(links, known_slugs(notes, places.select(F.col("slug").alias("alias_slug"))))
    resolved = resolved.select("path", F.col("target_slug").alias("page"), "anchor", "existe")

    dead = resolved.where("not existe").select("path", F.lit("sin_pagina").alias("problema"), F.col("page").alias("detalle"))

    hidden = notes.where(F.col("path").endswith(".md")).select(slugify_path("path").alias("page")).distinct()
    hidden = hidden.join(places.select(F.col("slug").alias("page")), "page", "left_anti")
    unpublished = resolved.join(hidden, "page", "left_semi").select("path", F.lit("no_publicada").alias("problema"), F.col("page").alias("detalle"))

    own = links.where("kind = 'same_page'").join(published.select("path", F.col("slug").alias("page")), "path")
    named = resolved.select("path", "page", "anchor").unionByName(own.select("path", "page", "anchor")).where("anchor != ''").distinct()
    pages = one_per_slug(published.select("slug", "path", F.col("fm.title").alias("title"), trim_unicode("body").alias("body")))
    named = named.join(pages.select(F.col("slug").alias("page")), "page", "left_semi").withColumn("part", part_key(F.col("anchor")))
    present = part_texts(named.select("page", "part").distinct(), pages).where("content is not null").select("page", "part")
    missing = named.join(present, ["page", "part"], "left_anti")
    missing = missing.select("path", F.lit("sin_seccion").alias("problema"), F.concat("page", F.lit("#"), "anchor").alias("detalle"))

    shared = places.groupBy("slug").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1").select("slug")
    repeated = places.join(shared, "slug", "left_semi").select("path", F.lit("direccion_repetida").alias("problema"), F.col("slug").alias("detalle"))
    return dead.unionByName(unpublished).unionByName(missing).unionByName(repeated).distinct()
