"""Encode texts with a SentencePiece model, and decode them.

SentencePiece marks spaces with a character of its own. If no piece of the model has
that marker behind another character, and texts aren't rewritten first, pieces
can't cross the border before a marked word. Then each distinct marked word is
segmented once (see ``chunks``), with the ids that whole texts would get. Other
models get whole texts.

Null texts count as empty, and empty ones have no ids. Repeated rows are encoded alike.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sondeo.llm.chunks import ChunkTable
from sondeo.llm.texts import over_texts
from sondeo.session import read_table

MARKER = "▁"
MODEL = "piece_bpe_32k.model"


def splits_at_markers(processor) -> bool:
    """Whether marked words can be encoded on their own."""
    pieces = (processor.id_to_piece(i) for i in range(processor.get_piece_size()))
    sample = f" AéＡﬁ \t{MARKER}  b "
    return not any(MARKER in p.lstrip(MARKER) for p in pieces) and processor.normalize(sample) == MARKER + sample.replace(" ", MARKER)


def encode(docs: DataFrame, model: bytes, carry: list[str]) -> DataFrame:
    """``row`` (the carried columns), ``ids`` and ``decoded``, the text that the ids give."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    state: dict = {}

    def work(column):
        if not state:
            import sentencepiece

            processor = sentencepiece.SentencePieceProcessor(model_proto=shared.value)
            state["processor"], state["split"] = processor, splits_at_markers(processor)
            lone = [processor.piece_to_id(MARKER)] if state["split"] else []

            def ids_of(chunks: list[str]) -> list[list[int]]:
                # An empty chunk is the marker of a last single space, which the encoder alone would leave out.
                return [ids if chunk else lone for chunk, ids in zip(chunks, processor.encode(chunks, num_threads=1), strict=True)]

            state["table"] = ChunkTable(ids_of)
        texts = [x or "" for x in column.to_pylist()]
        if state["split"]:
            # The encoder puts a space before what it gets, so each chunk leaves out its first.
            texts = [[c[1:] for c in re.findall(" +[^ ]*", " " + x.replace(MARKER, " "))] if x else [] for x in texts]
        else:
            texts = [[x] for x in texts]
        ids, sizes = state["table"].look_up(texts)
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        decode = state["processor"].decode
        decoded = [decode(ids[a:b].tolist()) if b > a else "" for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        return None, [pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids)), pa.array(decoded, pa.string())]

    return over_texts(docs, work, [("ids", T.ArrayType(T.IntegerType())), ("decoded", T.StringType())], carry)


def read_model(path: str | None = None) -> bytes:
    """The model file; by default the one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL), "rb") as file:
        return file.read()


def piece_report(spark: SparkSession, base: str) -> DataFrame:
    """Per document: the number of ids, and digests of the ids and of the decoded text."""
    found = encode(read_table(spark, base, "documents"), read_model(), ["doc_id"])
    return found.select(
        "row.doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def with_ids(docs: DataFrame) -> DataFrame:
    """The documents with all their columns in ``row``, their ``ids`` and ``n_tokens``."""
    return encode(docs, read_model(), docs.columns).select("row", "ids", F.size("ids").cast("long").alias("n_tokens"))
