"""Document lengths in flat token files that have no index.

The files hold nothing but token ids, each document closed by a separator id.
Files are cut into blocks that are searched on their own; a prefix scan over
the blocks then tells where the document at each block's start began.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.llm.tables import column, stored

BLOCK_IDS = 1 << 20


def _search(separator: int, dtype: str, block_ids: int):
    """Separator positions of each block, as places in the file."""
    def run(batches):
        for batch in batches:
            numbers = column(batch, "block").to_numpy()
            for file, number, content in zip(batch["file"].to_pylist(), numbers.tolist(), batch["content"]):
                ids = np.frombuffer(content.as_buffer(), dtype)
                at = np.flatnonzero(ids == separator) + number * block_ids
                yield pa.RecordBatch.from_arrays(
                    [pa.array([file]), pa.array([number], pa.int64()), pa.array([len(ids)], pa.int64()),
                     pa.array([at], pa.list_(pa.int64()))], ["file", "block", "ids", "ends"])
    return run


def count_tokens(spark: SparkSession, path: str, separator: int, id_bytes: int = 2,
                 block_ids: int = BLOCK_IDS) -> DataFrame:
    """Tokens of every document in the files of a folder, taken together in order of their names.

    `id_bytes` is 2 or 4, for little-endian unsigned ids. Returns one row per
    document: file (where it ends), document (its number in that file, from
    0), start (ids in all files before it) and n_tokens (with its separator).
    A document may run over any number of blocks and files. Ids after the
    last separator belong to an unfinished document and are left out. Single
    files must be under 2 GB.
    """
    block = block_ids * id_bytes
    blocks = (
        spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
        .select(F.col("path").alias("file"), "content",
                F.explode(F.expr(f"sequence(0L, greatest(0L, (length - 1) div {block}))")).alias("block"))
        .withColumn("content", F.expr(f"substring(content, cast(block * {block} + 1 as int), {block})"))
    )
    found = stored(blocks.select("file", "block", "content").mapInArrow(
        _search(separator, f"<u{id_bytes}", block_ids), "file string, block long, ids long, ends array<long>"), "separators")

    # The scan runs over one row per block within a file, and one row per file over all files.
    summary = found.select("file", "block", "ids", F.size("ends").cast("long").alias("n"), F.array_max("ends").alias("last"))
    files = summary.groupBy("file").agg(F.sum("ids").alias("ids"), F.max("last").alias("last"))
    earlier_files = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = (files.withColumn("base", F.coalesce(F.sum("ids").over(earlier_files), F.lit(0)))
             .withColumn("carried", F.coalesce(F.max(F.col("base") + F.col("last")).over(earlier_files), F.lit(-1)))
             .select("file", "base", "carried"))
    earlier_blocks = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    scan = (summary.join(files, "file")
            .select("file", "block", "base", F.coalesce(F.sum("n").over(earlier_blocks), F.lit(0)).alias("before"),
                    F.coalesce(F.col("base") + F.max("last").over(earlier_blocks), "carried").alias("carried")))
    ends = F.transform("ends", lambda e: e + F.col("base"))
    starts = F.concat(F.array("carried"), F.slice(ends, F.lit(1), F.greatest(F.size("ends") - 1, F.lit(0))))
    return (
        found.where(F.size("ends") > 0).join(scan, ["file", "block"])
        .select("file", "before", F.posexplode(F.arrays_zip(starts.alias("after"), ends.alias("end"))).alias("i", "d"))
        .select("file", (F.col("before") + F.col("i")).alias("document"), (F.col("d.after") + 1).alias("start"),
                (F.col("d.end") - F.col("d.after")).alias("n_tokens"))
    )
