"""Best-fit packing of tokenized documents into sequences of fixed length.

Documents longer than a sequence are cut, all others stay whole. Pieces are
placed from the longest to the shortest, each into the open sequence that it
fills best, which a segment tree over the remaining room finds.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.encoding import encoder, in_text_blocks
from gridcast.llm.tables import column, stored

PIECES_PER_TASK = 400_000


class RoomTree:
    """Which amounts of remaining room have an open sequence, as a segment tree over 0..capacity."""

    def __init__(self, capacity: int):
        self.width = 1 << capacity.bit_length()
        self.open = bytearray(2 * self.width)

    def mark(self, room: int, there: bool) -> None:
        """Note whether any open sequence has exactly this room."""
        node = room + self.width
        self.open[node] = there
        while node > 1:
            node >>= 1
            value = self.open[2 * node] | self.open[2 * node + 1]
            if self.open[node] == value:
                break
            self.open[node] = value

    def tightest(self, length: int) -> int:
        """The smallest room of at least this length, or -1."""
        node = length + self.width
        if self.open[node]:
            return length
        while node > 1:
            if not node & 1 and self.open[node + 1]:
                node += 1
                while node < self.width:
                    node = 2 * node if self.open[2 * node] else 2 * node + 1
                return node - self.width
            node >>= 1
        return -1


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece; lengths must come in descending order."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    tree, waiting, count = RoomTree(capacity), [[] for _ in range(capacity + 1)], 0
    for i, length in enumerate(lengths.tolist()):
        room = tree.tightest(length)
        if room < 0:
            number, room = count, capacity
            count += 1
        else:
            number = waiting[room].pop()
            if not waiting[room]:
                tree.mark(room, False)
        sequence[i], offset[i] = number, capacity - room
        left = room - length
        if left:
            waiting[left].append(number)
            if len(waiting[left]) == 1:
                tree.mark(left, True)
    return sequence, offset


def _cut(tokenizer: str, capacity: int, end_id: int):
    """Pieces of every document, with a checksum of their ids."""
    def run(batches):
        for table in in_text_blocks(batches):
            ids, counts = encoder(tokenizer).encode(column(table, "text"))
            owner, piece, start, length, crc = [], [], [], [], []
            end = np.array([end_id], "<u4").tobytes()
            raw, at = memoryview(ids.astype("<u4", copy=False)).cast("B"), 0
            for row, count in enumerate(counts.tolist()):
                for number, begin in enumerate(range(0, count + 1, capacity)):
                    stop = min(begin + capacity, count + 1)
                    check = zlib.crc32(raw[4 * (at + begin): 4 * (at + min(stop, count))])
                    owner.append(row)
                    piece.append(number)
                    start.append(begin)
                    length.append(stop - begin)
                    crc.append(zlib.crc32(end, check) if stop > count else check)
                at += count
            yield pa.RecordBatch.from_arrays(
                [column(table, "id").take(pa.array(owner, pa.int64())), pa.array(piece, pa.int32()),
                 *(pa.array(x, pa.int64()) for x in (start, length, crc))],
                ["id", "piece", "start", "length", "ids_crc32"])
    return run


def _pack(capacity: int):
    def run(batches):
        parts = list(batches)  # at most about PIECES_PER_TASK rows of a few numbers
        if parts:
            table = pa.Table.from_batches(parts)
            sequence, offset = best_fit(column(table, "length").to_numpy(), capacity)
            # Numbers of different tasks can't meet: each task owns a range.
            from pyspark import TaskContext

            sequence += TaskContext.get().partitionId() << 40
            yield from (table.append_column("sequence_id", pa.array(sequence))
                        .append_column("offset", pa.array(offset)).to_batches())
    return run


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Pack whole documents into as few sequences of at most `capacity` ids as best fit finds.

    `tokenizer` is the path of a tokenizer file. Every document ends with
    `end_id`, so an empty or null text is one id long. Returns one row per
    piece: the document's id, piece (from 0), start (ids of the document
    before it), length, ids_crc32 (of its ids as little-endian 32-bit
    numbers), sequence_id and offset (its place there). Other columns of the
    input are ignored, repeated rows are packed each for itself, and an empty
    table gives an empty result.

    Pieces are dealt to tasks of some 400,000 at random, so each task sees
    all lengths; only the last sequences of a task can stay partly empty.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    schema = "id long, piece int, start long, length long, ids_crc32 long"
    pieces = stored(texts.mapInArrow(_cut(tokenizer, capacity, end_id), schema), "pieces")
    tasks = max(1, math.ceil(pieces.count() / PIECES_PER_TASK))
    packed = (
        pieces.repartition(tasks, F.xxhash64("id", "piece", "ids_crc32"))
        .sortWithinPartitions(F.desc("length"), "id", "piece")
        .mapInArrow(_pack(capacity), f"{schema}, sequence_id long, offset long")
    )
    return packed.withColumnRenamed("id", id_column)
