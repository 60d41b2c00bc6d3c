"""Clean a document table for language-model training, and encode it.

Each stage takes the documents that the one before kept, and its result is
written before the next begins. ``run`` needs the tables ``documents``, ``labels``
and ``benchmark`` in one folder; ``TOKENIZER_DIR`` names the folder of tokenizer models.

Documents without a text fail the quality rules. Repeated rows are near copies, so one stays; rows with one id but
different texts are different documents. Further columns are kept. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sondeo.llm.contamination import drop_contaminated
from sondeo.llm.line_dedup import without_shared_lines
from sondeo.llm.near_copies import one_of_each
from sondeo.llm.pieces import with_ids
from sondeo.llm.quality_rules import keep_good_documents
from sondeo.llm.texts import materialize
from sondeo.session import read_table


def quality(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_good_documents(docs, read_table(spark, base, "labels"))


def lines(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """All documents, without lines that many of them share."""
    return without_shared_lines(docs)


def near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group of near copies."""
    return one_of_each(docs)


def contamination(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents without benchmark passages to speak of."""
    return drop_contaminated(docs, read_table(spark, base, "benchmark"))


def encoding(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The documents with their token ids. Columns of these names that they had before are replaced."""
    kept = [c for c in docs.columns if c.lower() not in ("ids", "n_tokens")]
    return with_ids(docs).select(*[f"row.`{c}`" for c in kept], "ids", "n_tokens")


STAGES = [
    ("quality rules", quality),
    ("line dedup", lines),
    ("near copies", near_copies),
    ("contamination", contamination),
    ("encoding", encoding),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, base), name.replace(" ", "-"))
    return docs
