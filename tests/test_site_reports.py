"""Small made-up vaults with results worked out by hand."""

import datetime as dt

import pytest

from sondeo.corpus import links, search
from sondeo.plans import vault


@pytest.fixture()
def small_vault(spark, scratch):
    """Writes notes, given as path and text, and returns their folder."""

    def write(notes):
        rows = [(path, text, dt.datetime(2024, 1, 1 + i)) for i, (path, text) in enumerate(notes.items())]
        spark.createDataFrame(rows, "path string, text string, modified_ts timestamp_ntz").write.parquet(f"{scratch}/notes.parquet")
        spark.createDataFrame([], "path string, commit_id string, commit_ts timestamp_ntz").write.parquet(f"{scratch}/note_history.parquet")
        return scratch

    return write


def found(df):
    return sorted(tuple(r) for r in df.collect())


def test_links_with_parentheses_titles_and_images(spark, small_vault):
    text = 'a [x](https://a.example/b_(c)) [![i](i.png)](page.md) [y](c.md "t") ![[e.png]] [[w#h|v]]'
    rows = vault.extract_links(spark, small_vault({"a.md": text})).orderBy("pos").collect()
    assert [(r.target, r.kind) for r in rows] == [
        ("https://a.example/b_(c)", "external"), ("page.md", "internal"), ("i.png", "embed"), ("c.md", "internal"), ("e.png", "embed"), ("w", "internal"),
    ]


def test_external_references_are_counted_by_short_address(spark, small_vault):
    base = small_vault({
        "a.md": "[x](HTTPS://A.example/X?id=1#y) [x](http://a.example/X) [m](mailto:b@a.example)",
        "b.md": "[x](https://a.example/X#z) [x](https://a.example/)",
        "c.md": "---\ndraft: true\n---\n[x](https://a.example/X)",
    })
    assert found(vault.external_references(spark, base)) == [("a.example/", 1, 1), ("a.example/X", 2, 3)]


def test_tags_that_share_documents(spark, small_vault):
    base = small_vault({"a.md": "---\ntags: [b, a]\n---\n#c #a", "b.md": "#a #b", "c.md": "#25° #a"})
    assert found(vault.tag_cooccurrence(spark, base)) == [("a", "b", 2), ("a", "c", 1), ("b", "c", 1)]


def test_invalid_slugs(spark):
    pages = spark.createDataFrame([("abc/def",), ("html.energy",), ("./abc",), ("abc?q=1",), ("abc?q=1",)], "slug string")
    aliases = spark.createDataFrame([("/a b/", "x")], "alias_slug string, slug string")
    assert found(links.invalid_slugs(pages, aliases)) == [
        ("alias", "/a b/", "character"), ("alias", "/a b/", "end"), ("alias", "/a b/", "start"),
        ("page", "./abc", "start"), ("page", "abc?q=1", "character"),
    ]


def test_folder_pages_list_folders_first_then_newest(spark, small_vault):
    base = small_vault({
        "old.md": "x", "f/index.md": "---\ntitle: Folder\n---\n", "f/p.md": "x", "g/q.md": "x", "new.md": "x", "undated.md": "---\nmodified: never\n---\n",
    })
    rows = vault.folder_page_listing(spark, base).orderBy("folder", "orden").collect()
    assert [(r.folder, r.child, r.title, r.orden) for r in rows] == [
        ("", "g", "g", 1), ("", "f", "Folder", 2), ("", "undated", "undated", 3), ("", "new", "new", 4), ("", "old", "old", 5),
        ("f", "f/p", "p", 1), ("g", "g/q", "q", 1),
    ]


def test_headers_keep_what_is_written(spark, small_vault):
    base = small_vault({
        "a.md": "---\ntitle:\ndescription: null\ncreated: ~\n---\n",
        "b.md": '---\ntitle: "null"\n---\n',
        "c.md": "+++\ncreated = 2024-01-02T03:04:05Z # day\n+++\n",
    })
    rows = vault.extract_frontmatter(spark, base).orderBy("path").collect()
    assert [(r.title, r.description, r.created) for r in rows] == [("a", None, None), ("null", None, None), ("c", None, "2024-01-02T03:04:05Z")]


def test_any_space_ends_the_tag_of_a_query(spark):
    queries = spark.createDataFrame([(1, "#tag some words"), (2, "#tag")], "query_id long, query string")
    rows = found(search.parse_queries(queries).select("query_id", "field", "terms", "tag_filter").where("field != 'title'"))
    assert rows == [(1, "content", ["some", "words"], "tag"), (2, "tags", ["tag"], None)]
