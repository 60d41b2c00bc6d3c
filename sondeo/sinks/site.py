"""Publishing the site outputs of a vault build.

All inputs are DataFrames; everything is written by executors: the content
index as JSON lines, the sitemap and the feed as XML, tag and folder listings
as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def publish_site(
    out_dir: str,
    index: DataFrame,
    sitemap: DataFrame,
    feed: DataFrame,
    tags: DataFrame | None = None,
    folders: DataFrame | None = None,
) -> dict[str, str]:
    paths = {
        "content_index": os.path.join(out_dir, "contentIndex"),
        "sitemap": os.path.join(out_dir, "sitemap"),
        "feed": os.path.join(out_dir, "feed"),
    }
    index.write.mode("overwrite").json(paths["content_index"])
    (
        sitemap.select("loc", F.date_format("lastmod", "yyyy-MM-dd").alias("lastmod"))
        .write.mode("overwrite").format("xml")
        .option("rootTag", "urlset").option("rowTag", "url")
        .save(paths["sitemap"])
    )
    # The feed has at most ten rows; one file keeps them in rank order.
    (
        feed.orderBy("rank").coalesce(1)
        .select("rank", "slug", "title", F.date_format("fecha", "yyyy-MM-dd'T'HH:mm:ss").alias("pubDate"))
        .write.mode("overwrite").format("xml")
        .option("rootTag", "channel").option("rowTag", "item")
        .save(paths["feed"])
    )
    if tags is not None:
        paths["tags"] = os.path.join(out_dir, "tags")
        tags.write.mode("overwrite").parquet(paths["tags"])
    if folders is not None:
        paths["folders"] = os.path.join(out_dir, "folders")
        folders.write.mode("overwrite").parquet(paths["folders"])
    return paths
