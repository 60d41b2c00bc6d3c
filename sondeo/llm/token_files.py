"""Write documents as token ids to compressed binary files, and read them back.

The files hold all documents in ascending order of their ids. Token ids are
Huffman-coded with one code for the whole corpus, made from the counts of all ids
(see ``huffman``). A file is a row of blocks, each with whole documents and readable by
itself: a header, the documents' ids and sizes, the checkpoints, and the bits.

Documents are sorted by range and encoded once; then all ids are counted, and
each task codes and writes blocks, to files that each hold one stretch of documents in order. File names are unique to an attempt, and the index
(a Parquet table) lists only files of tasks that succeeded, so that a task can be repeated.

Null texts count as empty; each document ends with the end id. Documents with the same id
follow each other by a hash of their text; those without an id come last.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sondeo.llm.huffman import code_lengths, codes, decoding_table, pack, unpack
from sondeo.llm.repeats import LAST, keyed
from sondeo.llm.texts import materialize, slices
from sondeo.session import read_table, work_dir
from sondeo.storage import create, read_range

VOCABULARY = "byte_bpe_50k.tiktoken"
SPECIAL = {"<|endoftext|>": 50256}
END_ID = 0
BLOCK_BYTES = 1 << 20  # of text; a longer text has a block of its own
HEADER = "<4sIQIQ"  # name, documents, ids, checkpoints, bytes of bits
NAME = b"TOK1"
# How byte-level BPE vocabularies of this family cut text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Encoder:
    """Byte-level BPE of whole texts. Each task builds its own model from the vocabulary."""

    def __init__(self, ranks: bytes, special: dict[str, int]):
        self.ranks, self.special, self.model = ranks, special, None

    def __getstate__(self):
        return {"ranks": self.ranks, "special": self.special, "model": None}

    def _load(self) -> None:
        import base64

        import tiktoken

        ranks = {base64.b64decode(a): int(b) for a, b in (line.split() for line in self.ranks.splitlines() if line)}
        self.model = tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=self.special)

    def __call__(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, each text's followed by the end id, and how many each text has."""
        if self.model is None:
            self._load()
        end = np.array([END_ID], np.uint32)
        found = [self.model.encode_to_numpy(x.as_py() or "", allowed_special="all") for x in column]
        ids = np.concatenate([part for x in found for part in (x, end)] or [end[:0]])
        return ids.view(np.int32), np.fromiter(map(len, found), np.int64, len(found)) + 1


def read_encoder(folder: str | None = None) -> Encoder:
    """The vocabulary in a folder, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        return Encoder(file.read(), SPECIAL)


def count_ids(encoded: DataFrame) -> np.ndarray:
    """How often each id occurs in ``ids``. At most one row per id of the vocabulary reaches the driver."""

    def count(batches):
        total = np.zeros(0, np.int64)
        for batch in batches:
            for ids in batch.column("ids"):
                counts = np.bincount(np.frombuffer(ids.as_buffer(), np.int32), minlength=len(total))
                counts[: len(total)] += total
                total = counts
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    counted = encoded.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    result = np.zeros(int(counted["id"].max()) + 1 if len(counted) else 1, np.int64)
    result[counted["id"]] = counted["n"]
    return result


def block(doc_ids: np.ndarray, sizes: np.ndarray, ids: np.ndarray, lengths: np.ndarray, code: np.ndarray) -> bytes:
    bits, checkpoints = pack(ids, lengths, code)
    head = struct.pack(HEADER, NAME, len(doc_ids), len(ids), len(checkpoints), len(bits))
    return b"".join([head, doc_ids.astype("<i8").tobytes(), sizes.astype("<i8").tobytes(), checkpoints.astype("<i8").tobytes(), bits])


def read_block(data: bytes, table: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The documents' ids and sizes, and all token ids."""
    name, n_docs, n_ids, n_checkpoints, n_bytes = struct.unpack_from(HEADER, data)
    if name != NAME:
        raise ValueError("not a block of token ids")
    numbers = np.frombuffer(data, "<i8", 2 * n_docs + n_checkpoints, struct.calcsize(HEADER))
    bits = data[struct.calcsize(HEADER) + 8 * len(numbers) :][:n_bytes]
    return numbers[:n_docs], numbers[n_docs : 2 * n_docs], unpack(bits, n_ids, numbers[2 * n_docs :], table)


def write_token_files(docs: DataFrame, encoder: Encoder, folder: str) -> tuple[DataFrame, np.ndarray]:
    """Write all documents. Gives the index of blocks (``file``, ``part`` and ``place``
    in the order of documents, ``offset``, ``size``, ``n_ids``) and the code lengths."""
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = keyed(docs.select("doc_id", "text")).select("rank", "print", "text").repartitionByRange(parts, "rank", "print")

    def encode(batches):
        part, place = TaskContext.get().partitionId(), 0
        for piece in slices(batches, "text", BLOCK_BYTES):
            ids, sizes = encoder(piece.column("text"))
            arrays = [pa.array([part]), pa.array([place]), pa.array([piece.column("rank").to_pylist()]), pa.array([sizes.tolist()])]
            yield pa.RecordBatch.from_arrays([*arrays, pa.array([ids.astype("<i4").tobytes()])], ["part", "place", "docs", "sizes", "ids"])
            place += 1

    # A row holds the ids of one block. They are written once, since encoding costs most.
    schema = "part long, place long, docs array<long>, sizes array<long>, ids binary"
    path = work_dir(spark, "token-ids")
    ordered.sortWithinPartitions("rank", "print").mapInArrow(encode, schema).write.option("compression", "zstd").parquet(path)
    encoded = spark.read.schema(schema).parquet(path)
    lengths = code_lengths(count_ids(encoded))
    code = codes(lengths)

    def write(batches):
        rows, part, out = [], None, None
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                if row["part"] != part:
                    if out:
                        out.close()
                    part, offset, address = row["part"], 0, f"{folder}/part-{row['part']:06d}-{row['place']:06d}-{uuid.uuid4().hex}.tok"
                    out = create(address)
                data = block(np.array(row["docs"]), np.array(row["sizes"]), np.frombuffer(row["ids"], "<i4"), lengths, code)
                out.write(data)
                rows.append((address, part, row["place"], offset, len(data), len(row["ids"]) // 4))
                offset += len(data)
        if out:
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows, strict=True)], ["file", "part", "place", "offset", "size", "n_ids"])

    index = encoded.mapInArrow(write, "file string, part long, place long, offset long, size long, n_ids long")
    return materialize(index, "token-index"), lengths


def read_token_files(index: DataFrame, lengths: np.ndarray) -> DataFrame:
    """Every document: ``doc_id``, ``start`` (ids of all before it) and its ``ids``. Blocks are read independently."""
    # Parts are as many as shuffle partitions; only their sums meet in one task.
    parts = index.groupBy("part").agg(F.sum("n_ids").alias("n")).withColumn("before", F.sum("n").over(Window.orderBy("part")) - F.col("n"))
    earlier = F.sum("n_ids").over(Window.partitionBy("part").orderBy("place")) - F.col("n_ids")
    placed = index.withColumn("earlier", earlier).join(F.broadcast(parts.select("part", "before")), "part")
    placed = placed.withColumn("start", F.col("before") + F.col("earlier"))

    def read(batches):
        table = decoding_table(lengths)
        for batch in batches:
            for row in batch.to_pylist():
                doc_ids, sizes, ids = read_block(read_range(row["file"], row["offset"], row["size"]), table)
                ends = np.cumsum(sizes)
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), pa.array(ids))
                names = pa.array(doc_ids, mask=doc_ids == LAST)
                yield pa.RecordBatch.from_arrays([names, pa.array(row["start"] + ends - sizes), lists], ["doc_id", "start", "ids"])

    parts = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return placed.repartition(parts, "part", "place").mapInArrow(read, "doc_id long, start long, ids array<int>")


def token_report(spark: SparkSession, base: str) -> DataFrame:
    """Per document, from the files: where its ids start, how many there are, and their checksum."""
    index, lengths = write_token_files(read_table(spark, base, "documents"), read_encoder(), work_dir(spark, "token-files"))

    @F.pandas_udf("long")
    def checksum(ids: pd.Series) -> pd.Series:
        return ids.map(lambda x: zlib.crc32(np.asarray(x, "<u4").tobytes()))

    found = read_token_files(index, lengths)
    return found.select("doc_id", "start", F.size("ids").cast("long").alias("n_tokens"), checksum("ids").alias("ids_crc32"))
