"""Page/tag graph of the published vault and breadth-first neighbourhoods.

Nodes are published slugs and ``tags/<tag>``; edges join a page to each
published page it links to and to its tag nodes, undirected and distinct.
The search is a loop of frontier joins: each hop joins the current frontier
to the adjacency table, removes visited nodes with an anti-join and
checkpoints the new frontier to the shared checkpoint folder, so lineage
stays short and a lost executor never forces a replay of earlier hops. The
loop runs on the driver but touches only a row count per hop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sondeo.session import checkpoint_root, stored, work_dir

# The share of a page's importance that it hands on over its links.
DAMPING = 0.85
# Relative error of an importance, and steps between two looks at it.
IMPORTANCE_ERROR = 1e-5
IMPORTANCE_STEPS = 4


def graph_edges(back: DataFrame, tagged: DataFrame) -> DataFrame:
    """Undirected, distinct edges (a < b), self loops removed."""
    links = back.select(F.col("source_slug").alias("a"), F.col("slug").alias("b"))
    tags = tagged.select(F.col("slug").alias("a"), F.explode("all_tags").alias("_t")).select(
        "a", F.concat(F.lit("tags/"), F.col("_t")).alias("b")
    )
    both = links.unionByName(tags).where(F.col("a") != F.col("b"))
    return both.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def graph_nodes(published: DataFrame, tagged: DataFrame) -> DataFrame:
    pages = published.select(F.col("slug").alias("node"))
    tags = tagged.select(F.explode("all_tags").alias("_t")).select(F.concat(F.lit("tags/"), F.col("_t")).alias("node"))
    return pages.unionByName(tags).distinct()


def neighbourhood(nodes: DataFrame, edges: DataFrame, seed: str, depth: int) -> DataFrame:
    """Nodes within ``depth`` hops of ``seed`` (all reachable when negative),
    with their shortest distance ``dist``."""
    checkpoint_root(nodes.sparkSession)
    adjacency = edges.select(F.col("a").alias("src"), F.col("b").alias("dst")).unionByName(
        edges.select(F.col("b").alias("src"), F.col("a").alias("dst"))
    ).checkpoint()
    frontier = nodes.where(F.col("node") == seed).select("node", F.lit(0).alias("dist")).checkpoint()
    # ``visited`` is a union of checkpointed hops, so its lineage stays short
    # without checkpointing it again.
    visited = frontier
    hop = 0
    while depth < 0 or hop < depth:
        step = frontier.join(adjacency, frontier["node"] == adjacency["src"], "inner").select(F.col("dst").alias("node"))
        step = step.distinct().join(visited.select("node"), "node", "left_anti")
        hop += 1
        step = step.select("node", F.lit(hop).alias("dist")).checkpoint()
        if step.isEmpty():
            break
        visited = visited.unionByName(step)
        frontier = step
    return visited


def induced_degree(found: DataFrame, edges: DataFrame) -> DataFrame:
    """Edges with both ends in ``found``, counted per node."""
    inside = edges.join(found.select(F.col("node").alias("a")), "a", "left_semi").join(
        found.select(F.col("node").alias("b")), "b", "left_semi"
    )
    ends = inside.select(F.explode(F.array("a", "b")).alias("node"))
    degree = ends.groupBy("node").agg(F.count(F.lit(1)).alias("grado"))
    return found.join(degree, "node", "left").select(
        "node", F.col("dist").cast("int").alias("dist"), F.coalesce("grado", F.lit(0).cast("bigint")).alias("grado")
    )


def page_importance(pages: DataFrame, back: DataFrame) -> DataFrame:
    """``slug`` and ``importancia`` of each page: the share of readers on it if they follow a random link with probability ``DAMPING``
    and otherwise, or where a page has no links, go to any page. ``back``: ``slug``, ``source_slug``.

    Readers who go anywhere reach all pages alike. So it is enough to let each page start with weight 1, hand weights on over links until they settle,
    and divide by their sum. Every page keeps a weight of at least 1; therefore, once no weight changes by more than e, none is off by more than
    the share e of itself.
    """
    folder = work_dir(pages.sparkSession, "importance")
    pages = stored(pages.select("slug").distinct(), f"{folder}/pages")
    links = back.where(F.col("slug") != F.col("source_slug")).select("slug", "source_slug").distinct()
    given = links.groupBy("source_slug").agg((DAMPING / F.count(F.lit(1))).alias("share"))
    links = stored(links.join(given.hint("shuffle_hash"), "source_slug"), f"{folder}/links")
    weights, change, turn = pages.withColumn("weight", F.lit(1 / (1 - DAMPING))), 1.0, 0
    while change > IMPORTANCE_ERROR:
        new = weights
        for _ in range(IMPORTANCE_STEPS):
            # A broadcast would send all weights through the driver, step after step.
            handed = links.join(new.select(F.col("slug").alias("source_slug"), "weight").hint("shuffle_hash"), "source_slug")
            handed = handed.select("slug", (F.col("share") * F.col("weight")).alias("weight"))
            new = pages.withColumn("weight", F.lit(1.0)).unionByName(handed).groupBy("slug").agg(F.sum("weight").alias("weight"))
        new = stored(new, f"{folder}/weights-{turn}")
        both = new.join(weights.withColumnRenamed("weight", "before").hint("shuffle_hash"), "slug")
        change = both.agg(F.max(F.abs(F.col("weight") - F.col("before")))).first()[0] or 0.0
        weights, turn = new, turn + 1
    total = weights.agg(F.sum("weight")).first()[0]
    return weights.select("slug", (F.col("weight") / F.lit(total)).alias("importancia"))
