"""Near-duplicate classes against a comparison of all pairs, and the sketches behind them."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from sondeo.llm import shingle_links, sketch_dedup

LAST = 1 << 63


def shingle_set(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))) if words else frozenset()


def plain(documents: list, percent: int) -> list:
    sets = [shingle_set(x) for _, x in documents]
    head = list(range(len(documents)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and head[i] != head[j]:
                old, new = head[i], head[j]
                head = [new if h == old else h for h in head]
    ranks = [LAST if d is None else d for d, _ in documents]
    least = {h: min(r for r, x in zip(ranks, head, strict=True) if x == h) for h in head}
    return sorted((r, len(s), least[h], r == least[h]) for r, s, h in zip(ranks, sets, head, strict=True))


def edited_copies(seed: int, n: int) -> list:
    """Made-up texts around a few templates, many of them close to the limit of similarity."""
    draw = random.Random(seed)
    words = [f"w{i}" for i in range(500)]
    templates = [draw.choices(words, k=120) for _ in range(4)]
    texts = []
    for _ in range(n):
        text = list(draw.choice(templates))
        for _ in range(draw.randrange(5)):
            text[draw.randrange(len(text))] = draw.choice(words)
        texts.append(" ".join(text))
    return texts


def test_classes_match_a_comparison_of_all_pairs(spark, tables, odd_texts):
    texts = [*odd_texts, *edited_copies(1, 150)]
    documents = [*((i + 5, x) for i, x in enumerate(texts)), (None, texts[-1]), (None, None), (5, "a text with an id of another"), (5, None)]
    base = tables(documents=documents)
    got = sketch_dedup.near_duplicate_report(spark, base).na.fill(LAST - 1, ["doc_id", "component_id"]).collect()
    want = [(min(a, LAST - 1), n, min(b, LAST - 1), k) for a, n, b, k in plain(documents, 85)]
    assert sorted(map(tuple, got)) == want
    assert sum(not r.kept for r in got) > 20


def test_an_empty_table_has_no_classes(spark, tables):
    assert sketch_dedup.near_duplicate_report(spark, tables(documents=[])).isEmpty()


@pytest.mark.parametrize("percent", [60, 85])
def test_links_between_components_are_complete(spark, percent):
    texts = edited_copies(percent, 120)
    sets = [shingle_set(x) for x in texts]
    rows = spark.createDataFrame([(i, i % 7, x) for i, x in enumerate(texts)], "node long, component long, text string")
    want = {(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if i % 7 != j % 7 and 100 * len(a & b) >= percent * len(a | b)}
    got = shingle_links.links_between(rows, percent).select("node", "hub").collect()
    assert sorted(map(tuple, got)) == sorted(want)


def test_sketches_are_full_and_agree_as_often_as_sets_overlap():
    draw = np.random.default_rng(1)
    hashes = draw.integers(0, 1 << 63, 3000, dtype=np.uint64)
    sets = [hashes[:1000], hashes[150:1150], hashes[:1], hashes[:3], hashes]
    values = sketch_dedup.sketches(np.concatenate(sets), np.cumsum([0, *map(len, sets)]), 2000)
    assert (values < np.iinfo(np.uint64).max).all()
    assert abs((values[0] == values[1]).mean() - 850 / 1150) < 0.05
    assert abs((values[0] == values[4]).mean() - 1 / 3) < 0.05
