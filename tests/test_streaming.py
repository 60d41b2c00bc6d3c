"""Incremental jobs equal their batch counterparts, across a restart.

Inputs are staged from the test tables into scratch folders: one Parquet
file per ingest run (or per slice of change events), half of them before a
first run and the rest before a restart with the same state folder.
"""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
import shutil
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sondeo import spec
from sondeo.operators import responses
from sondeo.corpus import search
from sondeo.plans.vault import Vault
from sondeo.session import read_table
from sondeo.streaming.vault import run_note_stream, site_step, vault_after


def _stage(df, folder: str, name: str) -> None:
    tmp = folder + "_tmp_" + name
    df.coalesce(1).write.parquet(tmp)
    part = glob.glob(os.path.join(tmp, "part-*.parquet"))[0]
    shutil.copy(part, os.path.join(folder, f"{name}.parquet"))


def _bag(df):
    def norm(v):
        return round(v, 6) if isinstance(v, float) and not math.isnan(v) else v

    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def _wide(df) -> dict:
    return {r.id_respuesta: tuple(r)[:10] for r in df.select(*spec.SURVEY_COLUMNS).collect()}


def _apply_events_by_hand(notes, events):
    state = {r.path: (r.text, r.modified_ts) for r in notes}
    best = {}
    for e in events:
        key = (e.event_ts, e.event_id)
        if e.path not in best or key > best[e.path][0]:
            best[e.path] = (key, e)
    for path, (_, e) in best.items():
        if e.kind == "delete":
            state.pop(path, None)
        else:
            state[path] = (e.text, e.event_ts)
    return {p: v for p, v in state.items()}


def test_note_stream_equals_hand_application(spark, sf001, scratch):
    notes = read_table(spark, sf001, "notes")
    events = read_table(spark, sf001, "note_events")
    landing = os.path.join(scratch, "events")
    os.makedirs(landing)
    ids = sorted(r[0] for r in events.select("event_id").distinct().collect())
    cut = ids[len(ids) // 2]
    _stage(events.where(F.col("event_id") < cut), landing, "slice_0")
    state = os.path.join(scratch, "state")
    run_note_stream(spark, notes, landing, state)
    # The second slice repeats one event of the first: redelivery.
    _stage(events.where(F.col("event_id") >= cut).unionByName(events.where(F.col("event_id") == ids[0])), landing, "slice_1")
    store = run_note_stream(spark, notes, landing, state)
    got = {r.path: (r.text, r.modified_ts) for r in vault_after(notes, store.read("events")).collect()}
    assert got == _apply_events_by_hand(notes.collect(), events.collect())


def test_pages_that_use_a_changed_name_are_resolved_again(spark, scratch):
    """Made-up notes: a second note named 'x' makes the short name ambiguous, and its deletion makes it clear again."""
    at = dt.datetime(2026, 1, 1)
    schema = "path string, text string, modified_ts timestamp_ntz"
    notes = spark.createDataFrame([("a/x.md", "x", at), ("b.md", "[[x]] [[y]]", at), ("c.md", "[[a/x]]", at), ("d.md", "[[b]]", at)], schema)
    os.makedirs(f"{scratch}/events")
    event = "event_id long, path string, kind string, event_ts timestamp, text string"
    changes = [("add", "---\naliases: [y]\n---\nnew"), ("delete", None)]
    for i, (kind, text) in enumerate(changes):
        _stage(spark.createDataFrame([(i, "z/x.md", kind, at + dt.timedelta(days=i), text)], event), f"{scratch}/events", f"slice_{i}")
    log = run_note_stream(spark, notes, f"{scratch}/events", f"{scratch}/state", max_files_per_trigger=1, steps=[site_step])
    written = [{r.path: r.links for r in log.written("pages", i).collect()} for i in range(2)]
    assert written == [{"b.md": ["x", "y"], "z/x.md": []}, {"b.md": ["a/x", "y"]}]
    assert {r.path for r in log.read("pages").collect()} == {"a/x.md", "b.md", "c.md", "d.md"}


def test_affected_tags_and_folders_by_hand(spark, sf001):
    import re

    from sondeo.streaming.vault import affected_tags_and_folders

    notes = read_table(spark, sf001, "notes")
    events = read_table(spark, sf001, "note_events")
    got = {(r.kind, r.name) for r in affected_tags_and_folders(notes, events).collect()}
    best = {}
    for e in events.collect():
        if e.path not in best or (e.event_ts, e.event_id) > (best[e.path].event_ts, best[e.path].event_id):
            best[e.path] = e
    changed = set(best)
    old = Vault(notes.where(F.col("path").isin(list(changed))), notes.limit(0)).parsed
    new_rows = [(p, e.text, e.event_ts) for p, e in best.items() if e.kind != "delete"]
    new_notes = spark.createDataFrame(new_rows, "path string, text string, modified_ts timestamp_ntz")
    new = Vault(new_notes, notes.limit(0)).parsed
    expected = set()
    for r in old.select("all_tags").collect() + new.select("all_tags").collect():
        for t in r.all_tags:
            parts = t.split("/")
            expected |= {("tag", "/".join(parts[:i])) for i in range(1, len(parts) + 1)}
    for p in changed:
        slug = re.sub(r"\.md$", "", p)
        slug = re.sub(r"[\t\n\x0b\f\r \xa0]", "-", slug).replace("&", "-and-").replace("%", "-percent")
        slug = re.sub(r"[?#]", "", slug)
        parts = slug.split("/")
        expected |= {("folder", "/".join(parts[:i])) for i in range(1, len(parts))}
    assert got == expected
