"""Tables for the corpus operators, made from rows that a test gives."""

from __future__ import annotations

import re

import pytest

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "labels": "doc_id long, quality int, toxic int",
}


@pytest.fixture()
def tables(spark, scratch):
    """Write tables from lists of rows; missing last columns are null. Gives their folder."""

    def write(**rows):
        for name, values in rows.items():
            width = len(SCHEMAS[name].split(", "))
            padded = [(*v, *[None] * (width - len(v))) for v in values]
            spark.createDataFrame(padded, SCHEMAS[name]).write.parquet(f"{scratch}/{name}.parquet")
        return scratch

    return write


@pytest.fixture(scope="session")
def odd_texts() -> list:
    """Made-up texts: nulls, empty and repeated ones, odd white space, ties, and a long one."""
    import random

    draw = random.Random(5)
    words = [f"w{i}" for i in range(400)] + ["É", "ß.", "naïve"]
    story = " ".join(draw.choices(words, k=300))
    texts = [None, "", " ", "\n", "a  b", " x\n \ny ", "▁x ▁▁ y", "<|endoftext|> a <|endoftext|>b", "\x1c \x85 b", "1234 567"]
    texts += [story, story, story.upper(), story + " end", "start " + story, re.sub("w7 ", "w8 ", story)]
    texts += ["same " * 500, "same " * 300, "\n".join(["Menu ", "menu", "x"] * 20), " ".join(draw.choices(words, k=20_000))]
    texts += [f"Licence line\n{' '.join(draw.choices(words, k=60))}" for _ in range(12)]
    return texts
