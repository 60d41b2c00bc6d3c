"""The conversation trie against a plain one, built from whole openings."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from sondeo.llm import conversation_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, k1 int"


def plain(conversations: dict) -> Counter:
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    children = Counter(k[:-1] for k in members if k)
    leaves, saved = Counter(), Counter()
    for node, inside in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += node not in children
            saved[node[:d]] += (len(inside) - 1) * len(node[-1][1]) if node else 0
    found = Counter()
    for node, inside in members.items():
        ends = ",".join(str(c) for c in sorted(inside) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        found[(min(inside), len(node), parent, len(inside), children[node], leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest())] += 1
    return found


@pytest.mark.parametrize("band", [2, 16])
def test_nodes_match_a_plain_trie(spark, monkeypatch, band):
    """Shared openings, copies, one conversation that holds most rows, repeated and null turns."""
    monkeypatch.setattr(trie, "BAND", band)
    monkeypatch.setattr(trie, "ID_RANGE", 7)
    draw = random.Random(band)
    # Made-up chat turns.
    turns = {c: [(draw.choice("ab"), draw.choice(["", "é", "hello", "𝄞x"])) for _ in range(draw.randrange(1, 7))] for c in range(-3, 80)}
    turns[90] = [("a", f"step {i}") for i in range(700)]
    turns[91] = turns[90][:450] + [("a", "other")] * 9
    turns |= {c: turns[5] for c in range(100, 160)}
    rows = [(c, i, r, x, "extra", 1) for c, v in turns.items() for i, (r, x) in enumerate(v)]
    rows += [(200, None, None, None, None, None), (200, 1, "a", None, None, None), (200, 1, "a", None, None, None), (None, 1, "a", "b", None, None)]
    turns[200] = [("", ""), ("a", ""), ("a", "")]
    draw.shuffle(rows)
    table = spark.createDataFrame(rows, SCHEMA)
    assert Counter(map(tuple, trie.conversation_trie(table).collect())) == plain(turns)
    named = spark.createDataFrame([(5,), (300,), (300,), (None,)], "conv_id long")
    assert Counter(map(tuple, trie.conversation_trie(table, named).collect())) == plain(turns | {300: []})


def test_only_empty_conversations_share_the_root(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert trie.conversation_trie(none).isEmpty()
    only = trie.conversation_trie(none, spark.createDataFrame([(4,), (3,)], "conv_id long")).collect()
    assert Counter(map(tuple, only)) == plain({3: [], 4: []})
