"""Links, tags and anchors that once were read wrongly."""

from __future__ import annotations

import pytest

from sondeo.corpus import links, site


def masked(spark, *texts: str):
    return spark.createDataFrame([(str(i), x, x) for i, x in enumerate(texts)], "path string, masked string, body string")


def test_addresses_may_have_any_length(spark):
    image = "data:image/png;base64," + "iVBORw0KGgo=" * 20_000
    text = f"![shot]({image}) [a (b)]({'x' * 9_000}(y)z) [[{'w' * 9_000}]] [{'t' * 9_000}](u) [![i](p.png)](q) [no! way](r)"
    found = links.extract_links(masked(spark, text)).orderBy("pos").collect()
    targets = [image, "x" * 9_000 + "(y)z", "w" * 9_000, "u", "q", "p.png", "r"]
    assert [r.target for r in found] == targets


@pytest.mark.parametrize(
    ("text", "tags"),
    [
        ("#box─x #sq■ #㈱x", {"box", "sq"}),
        ("#arrow↔x #bang‼", {"arrow↔x", "bang‼"}),
        ("#a/b/c #día_1 #🎉x #2025 x#no", {"a/b/c", "día_1", "🎉x"}),
        ("#" + "/".join(["deep"] * 9_000), {"/".join(["deep"] * 9_000)}),
    ],
)
def test_inline_tags(spark, text, tags):
    row = masked(spark, text).select(links.inline_tags("masked").alias("tags")).first()
    assert set(row.tags) == tags


def test_anchors_are_unique(spark):
    body = "\n".join(["# A", "# A", "# A-1", "# A", "# B"])
    found = site.heading_outline(masked(spark, body)).orderBy("pos").collect()
    assert [r.anchor for r in found] == ["a", "a-1", "a-1-1", "a-2", "b"]


def test_many_equal_headings(spark):
    found = site.heading_outline(masked(spark, "# Same\n" * 20_000)).select("anchor").distinct()
    assert found.count() == 20_000
