"""Token ids in binary record files, with an offset index for shuffled reads.

A file holds records one after the other, each of these parts (numbers are
little-endian):

    8 bytes  length of the body
    4 bytes  masked checksum of those 8 bytes
    body     1 byte: bytes for each id (2 or 4), plus 128 if there is no document id
             8 bytes: document id
             the token ids
    4 bytes  masked checksum of the body
    1 byte   line feed

A masked checksum is the CRC-32 turned right by 15 bits, plus 0xa282ead8, so
that checksums of data that hold checksums stay sound.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.llm.encoding import encoder, in_text_blocks
from gridcast.llm.tables import column

LENGTH, CHECK, DOCUMENT = struct.Struct("<Q"), struct.Struct("<I"), struct.Struct("<Bq")
NO_ID = 128
BLOCK_BYTES = 8 << 20
BLOCKS_PER_FILE = 64


def masked(data) -> int:
    """The masked checksum of some bytes."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(doc_id: int | None, ids: np.ndarray) -> bytes:
    """One record, without the line feed."""
    body = DOCUMENT.pack(ids.itemsize | (NO_ID if doc_id is None else 0), doc_id or 0) + ids.tobytes()
    length = LENGTH.pack(len(body))
    return b"".join((length, CHECK.pack(masked(length)), body, CHECK.pack(masked(body))))


def records(data: memoryview):
    """Offset, document id and ids of every record of a file; raises ValueError on damage."""
    at = 0
    while at < len(data):
        if at + 12 > len(data) or CHECK.unpack_from(data, at + 8)[0] != masked(data[at: at + 8]):
            raise ValueError(f"damaged record length at byte {at}")
        end = at + 12 + LENGTH.unpack_from(data, at)[0]
        if end + 4 > len(data) or CHECK.unpack_from(data, end)[0] != masked(data[at + 12: end]):
            raise ValueError(f"damaged record at byte {at}")
        width, doc_id = DOCUMENT.unpack_from(data, at + 12)
        ids = np.frombuffer(data[at + 12 + DOCUMENT.size: end], "<u4" if width & 4 else "<u2")
        yield at, None if width & NO_ID else doc_id, ids
        at = end + 5


def _frames(tokenizer: str, end_id: int):
    """Rows of many records each, so that files grow by blocks."""
    def run(batches):
        held, size = [], 0
        for table in in_text_blocks(batches):
            texts = encoder(tokenizer)
            ids, counts = texts.encode(column(table, "text"))
            ids = ids.astype("<u2" if len(texts.ids) <= 65536 else "<u4")
            end, at = np.array([end_id], ids.dtype), 0
            for doc_id, count in zip(column(table, "id").to_pylist(), counts.tolist()):
                held.append(frame(doc_id, np.append(ids[at: at + count], end)))
                at, size = at + count, size + len(held[-1])
                if size >= BLOCK_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array([b"\n".join(held)])], ["block"])
                    held, size = [], 0
        if held:
            yield pa.RecordBatch.from_arrays([pa.array([b"\n".join(held)])], ["block"])
    return run


def write_records(documents: DataFrame, path: str, tokenizer: str, end_id: int = 0,
                  id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode every whole text and write the records in ascending order of the ids.

    `tokenizer` is the path of a tokenizer file. Every text ends with
    `end_id`; null and empty texts have only that. A missing id comes first.
    Files are written by Spark's text writer, which replaces what a lost or
    repeated task left, in any file system; their names give the order.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    (texts.repartitionByRange("id").sortWithinPartitions("id", "text")
     .mapInArrow(_frames(tokenizer, end_id), "block binary").select(F.col("block").cast("string"))
     .write.option("lineSep", "\n").option("maxRecordsPerFile", BLOCKS_PER_FILE).text(f"{path}/records"))


def _index(batches):
    for batch in batches:
        for file, content in zip(batch["path"].to_pylist(), batch["content"]):
            found = [(at, doc_id, len(ids), zlib.crc32(ids.astype("<u4"))) for at, doc_id, ids in
                     records(memoryview(content.as_buffer()))]
            names, kinds = ["offset", "id", "n_tokens", "ids_crc32"], [pa.int64()] * 4
            rows = [pa.array(x, k) for x, k in zip(zip(*found), kinds)] if found else [pa.array([], k) for k in kinds]
            yield pa.RecordBatch.from_arrays([pa.array([file] * len(found), pa.string()), *rows], ["file", *names])


def write_index(spark: SparkSession, path: str) -> DataFrame:
    """Read all record files back, check them, and write and return their index.

    One row a record: file, offset, id, start (ids in all records before it),
    n_tokens and ids_crc32 (of the ids as little-endian 32-bit numbers).
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(f"{path}/records")
    found = files.select("path", "content").mapInArrow(
        _index, "file string, offset long, id long, n_tokens long, ids_crc32 long")
    found.write.parquet(f"{path}/offsets")
    found = spark.read.schema(found.schema).parquet(f"{path}/offsets")
    # Running sums within each file, then over the files' totals: one row a file.
    totals = found.groupBy("file").agg(F.sum("n_tokens").alias("tokens"))
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("file", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("base"))
    within = Window.partitionBy("file").orderBy("offset").rowsBetween(Window.unboundedPreceding, 0)
    (found.join(bases, "file")
     .select("file", "offset", "id", (F.col("base") + F.sum("n_tokens").over(within) - F.col("n_tokens")).alias("start"),
             "n_tokens", "ids_crc32")
     .write.parquet(f"{path}/index"))
    return spark.read.parquet(f"{path}/index")


def _picked(batches):
    for batch in batches:
        for content, offsets in zip(batch["content"], batch["offsets"].to_pylist()):
            data = memoryview(content.as_buffer())
            found = [next(records(data[at:])) for at in offsets]
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[1] for x in found], pa.int64()),
                 pa.array([x[2].astype(np.int32) for x in found], pa.list_(pa.int32()))], ["id", "ids"])


def read_records(spark: SparkSession, path: str, chosen: DataFrame) -> DataFrame:
    """The ids of chosen index rows (file, offset), for instance one shuffled share of all records."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(f"{path}/records")
    places = chosen.groupBy("file").agg(F.collect_list("offset").alias("offsets"))
    return (files.select(F.col("path").alias("file"), "content").join(places, "file")
            .select("content", "offsets").mapInArrow(_picked, "id long, ids array<int>"))
