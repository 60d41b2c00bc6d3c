"""Applying the vault's change stream, and keeping the site and the search index current.

Events ``(event_id, path, kind, event_ts, text)`` arrive as files. Per path the event with the greatest (event_ts,
event_id) wins whatever the arrival order; a redelivered event repeats the whole row and counts once. Each micro-batch adds the
paths it changed to a :class:`ChangeLog`; the vault is the starting notes with those changes.

Steps that depend on the vault get only the changed documents. What concerns one document alone (header, links as written, tags,
plain text, tokens) is worked out once per version of it. Links by short name also depend on which other documents
exist, so a page is resolved again if it uses a name that a change gave to, or took from, some page.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sondeo.corpus import documents, links, render, search
from sondeo.corpus.site import folder_prefixes, tag_prefixes
from sondeo.functions.slugs import last_segment, simple_slug, slugify_path
from sondeo.streaming.changelog import START, ChangeLog

EVENT_COLUMNS = ["event_id", "path", "kind", "event_ts", "text"]
INDEX_COLUMNS = ["slug", "file_path", "title", "links", "tags", "content"]
#: Runs after the changes of a batch are known: the log, the batch, the changed notes (null text: gone), and the vault.
Step = Callable[[ChangeLog, int, DataFrame, DataFrame], None]


def winning_events(events: DataFrame) -> DataFrame:
    """One row per path: its event with the greatest (event_ts, event_id)."""
    best = events.groupBy("path").agg(F.max(F.struct("event_ts", "event_id", "kind", "text")).alias("_e"))
    return best.select(
        F.col("_e.event_id").alias("event_id"), "path", F.col("_e.kind").alias("kind"),
        F.col("_e.event_ts").alias("event_ts"), F.col("_e.text").alias("text"),
    )


def changed_notes(winners: DataFrame) -> DataFrame:
    """Changed notes with ``modified_ts`` = event time; ``gone`` marks deleted ones."""
    gone = F.col("kind") == "delete"
    return winners.select("path", "text", F.col("event_ts").cast("timestamp_ntz").alias("modified_ts"), gone.alias("gone"))


def vault_after(notes: DataFrame, winners: DataFrame | None) -> DataFrame:
    """The notes after the winning events."""
    if winners is None:
        return notes.select("path", "text", "modified_ts")
    kept = notes.join(winners.select("path"), "path", "left_anti").select("path", "text", "modified_ts")
    return kept.unionByName(changed_notes(winners).where("not gone").drop("gone"))


def new_winners(known: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Events of a batch that win over all events of their path so far."""
    best = winning_events(batch.select(*EVENT_COLUMNS))
    if known is None:
        return best
    before = known.select("path", F.struct("event_ts", "event_id").alias("known"))
    newer = F.col("known").isNull() | (F.struct("event_ts", "event_id") > F.col("known"))
    return best.join(before, "path", "left").where(newer).select(*EVENT_COLUMNS)


def run_note_stream(
    spark: SparkSession,
    notes: DataFrame,
    source: str,
    state_root: str,
    max_files_per_trigger: int | None = None,
    steps: Sequence[Step] = (),
) -> ChangeLog:
    """Apply every event file available under ``source``. ``steps`` first run on all ``notes``, once, and then on what each micro-batch changes."""
    reader = spark.readStream.schema(spark.read.parquet(source).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    log = ChangeLog(spark, f"{state_root.rstrip('/')}/vault")
    if not log.markers():
        for step in steps:
            step(log, START, notes.select("path", "text", "modified_ts", F.lit(False).alias("gone")), notes)
        log.publish(START)

    def apply(batch: DataFrame, number: int) -> None:
        winners = new_winners(log.read("events", before=number), batch)
        winners = log.write("events", number, winners, winners)
        for step in steps:
            step(log, number, changed_notes(winners), vault_after(notes, log.read("events", number, number)))
        log.publish(number)

    query = (
        reader.parquet(source)
        .writeStream.foreachBatch(apply)
        .option("checkpointLocation", f"{state_root.rstrip('/')}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return log


def parse_documents(vault: DataFrame) -> DataFrame:
    """Parsed documents (front matter, comment-free body, masked text,
    tags) of a vault table."""
    return links.with_tags(links.parse_text(documents.with_front_matter(documents.scan_corpus(vault))))


def page_records(parsed: DataFrame) -> DataFrame:
    """What the site needs of each document, links as written: all that doesn't depend on other documents."""
    found = links.extract_links(parsed).where(F.col("kind").isin("internal", "embed"))
    found = found.groupBy("path").agg(F.collect_list(F.struct("pos", "target", "kind")).alias("targets"))
    rows = parsed.select("path", "slug", "fm", "modified_ts", "all_tags", render.plain_text("body").alias("content"))
    return rows.join(found, "path", "left")


def index_pages(records: DataFrame, known: DataFrame) -> DataFrame:
    """Rows of the content index, with ``path``, for the published ones of ``records``."""
    published = documents.published_documents(records)
    targets = published.select("path", F.explode("targets").alias("t")).select("path", "t.*")
    rows = links.resolve_link_rows(targets, known)
    ordered = F.array_sort(F.collect_list(F.struct("pos", simple_slug("target_slug").alias("s"))))
    firsts = rows.groupBy("path").agg(F.array_distinct(F.transform(ordered, lambda x: x["s"])).alias("links"))
    return published.join(firsts, "path", "left").select(
        "path", "slug", F.col("path").alias("file_path"), F.col("fm.title").alias("title"),
        F.coalesce("links", F.array().cast("array<string>")).alias("links"), F.col("all_tags").alias("tags"), "content",
    )


def names_of(records: DataFrame) -> DataFrame:
    """Short names under which documents can be linked through aliases and permalinks."""
    return links.alias_redirects(records).select(last_segment("alias_slug").alias("name"))


def site_step(log: ChangeLog, batch: int, changed: DataFrame, vault: DataFrame) -> None:
    """Keep ``pages`` current: the content index, of which each batch writes only the rows that it changes."""
    fresh = log.write("records", batch, page_records(parse_documents(changed.where("not gone"))), changed)
    records = log.read("records", batch, batch)
    known = links.known_slugs(vault, links.alias_redirects(documents.published_documents(records)))
    old_pages = log.read("pages", before=batch)
    if old_pages is None:
        log.write("pages", batch, index_pages(records, known), records)
        return
    old = log.read("records", before=batch).join(changed.select("path"), "path", "left_semi")
    names = changed.select(last_segment(slugify_path("path")).alias("name")).unionByName(names_of(fresh)).unionByName(names_of(old)).distinct()
    used = records.select("path", F.explode("targets").alias("t")).select("path", last_segment(links.target_slug("t.target")).alias("name"))
    touched = used.join(names, "name", "left_semi").select("path").unionByName(changed.select("path")).distinct()
    before = old_pages.join(touched, "path", "left_semi")
    now = index_pages(records.join(touched, "path", "left_semi"), known)
    emitted = now.exceptAll(before.select(*now.columns))
    removed = before.select("path").join(now.select("path"), "path", "left_anti")
    log.write("pages", batch, emitted, emitted.select("path").unionByName(removed))


def search_step(log: ChangeLog, batch: int, changed: DataFrame, vault: DataFrame) -> None:
    """Keep ``postings`` (the search index) and ``page_tags`` current."""
    published = documents.published_documents(parse_documents(changed.where("not gone")))
    fields = published.select("path", "slug", F.col("fm.title").alias("title"), F.col("body").alias("content"), "all_tags")
    postings = search.build_search_index(fields, ["path", "slug"])
    log.write("postings", batch, postings.sort("field", "token"), changed)
    log.write("page_tags", batch, fields.select("path", "slug", "all_tags"), changed)


def affected_tags_and_folders(notes: DataFrame, events: DataFrame) -> DataFrame:
    """Tag pages and folder pages that the winning changes force to be
    rebuilt: tags (with parents) of the old and new version of every changed
    document, and the folders above every changed path."""
    winners = winning_events(events.dropDuplicates(["event_id"]))
    old = documents.scan_corpus(notes.join(winners.select("path"), "path", "left_semi"))
    new = documents.scan_corpus(changed_notes(winners).where("not gone"))
    versions = old.unionByName(new)
    tagged = links.with_tags(links.parse_text(documents.with_front_matter(versions)))
    tags = tagged.select(F.explode("all_tags").alias("_t")).select(F.explode(tag_prefixes("_t")).alias("name"))
    folders = winners.select(F.explode(F.filter(folder_prefixes(slugify_path("path")), lambda _, i: i > 0)).alias("name"))
    return (
        tags.select(F.lit("tag").alias("kind"), "name")
        .unionByName(folders.select(F.lit("folder").alias("kind"), "name"))
        .distinct()
    )
