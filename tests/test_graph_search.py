"""Graph neighbourhoods and search, checked against brute-force Python over
the collected inputs of the sf0.01 vault."""

from __future__ import annotations

import re
from collections import defaultdict, deque

import pytest

from sondeo.corpus import graph, links, search
from sondeo.plans.vault import search_fields, load_vault
from sondeo.session import read_table


@pytest.fixture(scope="module")
def vault(spark, sf01):
    return load_vault(spark, sf01)


@pytest.fixture(scope="module")
def graph_parts(vault):
    published = vault.published
    back = links.backlinks(vault.resolved_rows(), published)
    edges = graph.graph_edges(back, published)
    nodes = graph.graph_nodes(published, published)
    return nodes, edges, back, published


def _bfs(adj, seed, depth):
    dist = {seed: 0}
    queue = deque([seed])
    while queue:
        n = queue.popleft()
        if 0 <= depth <= dist[n]:
            continue
        for m in adj[n]:
            if m not in dist:
                dist[m] = dist[n] + 1
                queue.append(m)
    return dist


def test_edges_from_links_and_tags(graph_parts):
    nodes, edges, back, published = graph_parts
    expected = set()
    for r in back.collect():
        if r.slug != r.source_slug:
            expected.add(tuple(sorted((r.slug, r.source_slug))))
    for r in published.select("slug", "all_tags").collect():
        for t in r.all_tags:
            expected.add(tuple(sorted((r.slug, "tags/" + t))))
    assert {(r.a, r.b) for r in edges.collect()} == expected


@pytest.mark.parametrize("depth", [1, 2, -1])
def test_neighbourhood_matches_bfs(graph_parts, depth):
    nodes, edges, _, _ = graph_parts
    pairs = [(r.a, r.b) for r in edges.collect()]
    adj = defaultdict(set)
    for a, b in pairs:
        adj[a].add(b)
        adj[b].add(a)
    expected = _bfs(adj, "index", depth)
    found = graph.neighbourhood(nodes, edges, "index", depth)
    got = {r.node: r.dist for r in found.collect()}
    assert got == expected
    degree = {r.node: r.grado for r in graph.induced_degree(found, edges).collect()}
    inside = set(expected)
    brute = {n: sum(1 for a, b in pairs if (a == n or b == n) and a in inside and b in inside) for n in inside}
    assert degree == brute


def test_unknown_seed_gives_nothing(graph_parts):
    nodes, edges, _, _ = graph_parts
    assert graph.neighbourhood(nodes, edges, "no/such/page", 2).count() == 0


def _brute_search(queries, postings, doc_tags):
    """Direct transcription of the search rules over Python dicts."""
    by_field = defaultdict(lambda: defaultdict(dict))
    for slug, field, token, first_pos in postings:
        by_field[field][slug][token] = first_pos
    order = {"title": 0, "content": 1, "tags": 2}
    out = {}
    for qid, raw in queries:
        q = raw.strip()
        if not q:
            continue
        tag_filter = None
        if q.startswith("#"):
            rest = q[1:].strip()
            parts = rest.split(None, 1)
            if len(parts) <= 1:
                fields, text = ["tags"], rest
            else:
                fields, text, tag_filter = ["title", "content"], parts[1], parts[0]
        else:
            fields, text = ["title", "content"], q
        terms = text.lower().split()
        if not terms:
            continue
        hits = []
        for field in fields:
            matches = []
            for slug, toks in by_field[field].items():
                if tag_filter is not None and tag_filter not in doc_tags.get(slug, []):
                    continue
                if all(any(t.startswith(term) for t in toks) for term in terms):
                    pos = min(p for t, p in toks.items() if t.startswith(terms[0]))
                    matches.append((pos, slug))
            for pos, slug in sorted(matches)[:8]:
                hits.append((order[field], pos, slug, field))
        seen, ranked = set(), []
        for _, _, slug, field in sorted(hits):
            if slug not in seen:
                seen.add(slug)
                ranked.append((slug, field))
        for i, (slug, field) in enumerate(ranked, start=1):
            out[(qid, i)] = (slug, field)
    return out


def test_search_matches_brute_force(spark, sf01, vault):
    docs = search_fields(vault)
    index = search.build_search_index(docs)
    queries = read_table(spark, sf01, "search_queries")
    parsed = search.parse_queries(queries)
    got = {(r.query_id, r.rank): (r.slug, r.field) for r in search.search(index, parsed, docs.select("slug", "all_tags")).collect()}
    expected = _brute_search(
        [(r.query_id, r.query) for r in queries.collect()],
        [(r.slug, r.field, r.token, r.first_pos) for r in index.collect()],
        {r.slug: r.all_tags for r in docs.select("slug", "all_tags").collect()},
    )
    assert got == expected


def test_index_positions(vault):
    docs = search_fields(vault).limit(5)
    index = search.build_search_index(docs).collect()
    text = {r.slug: r for r in docs.collect()}
    for r in index:
        field = {"title": text[r.slug].title, "content": text[r.slug].content, "tags": " ".join(text[r.slug].all_tags)}[r.field]
        toks = field.lower().split()
        assert toks.index(r.token) == r.first_pos and toks.count(r.token) == r.n


def _brute_snippet(content: str, terms: list[str]) -> str:
    words = content.split()
    n = len(words)
    hit = [1 if any(w.lower().startswith(t) for t in terms) else 0 for w in words]
    best_start, best_count = 0, -1
    for s in range(0, max(n - 30, 0) + 1):
        c = sum(hit[s:s + 30])
        if c >= best_count:
            best_start, best_count = s, c
    start = max(best_start - 30, 0)
    out = []
    for w in words[start:start + 60]:
        found = [t for t in terms if t in w.lower()]
        if found:
            w = re.sub("(?i)(" + re.escape(found[0]) + ")", r'<span class="highlight">\1</span>', w)
        out.append(w)
    return ("..." if start > 0 else "") + " ".join(out) + ("..." if start + 60 < n else "")


def test_snippets_match_brute_force(spark, sf01, vault):
    docs = search_fields(vault)
    queries = read_table(spark, sf01, "search_queries")
    parsed = search.parse_queries(queries)
    hits = search.search(search.build_search_index(docs), parsed, docs.select("slug", "all_tags"))
    got = {(r.query_id, r.slug): r.snippet for r in search.snippets(hits, parsed, docs.select("slug", "content")).collect()}
    content = {r.slug: r.content for r in docs.select("slug", "content").collect()}
    terms = {r.query_id: r.terms for r in parsed.where("field = 'content'").collect()}
    expected = {
        (r.query_id, r.slug): _brute_snippet(content[r.slug], terms[r.query_id])
        for r in hits.collect() if r.query_id in terms
    }
    assert got == expected
