"""Links inside groups of rows: dealing large groups out, pairing rows, joining links into components."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.tables import stored


def deal_blocks(rows: DataFrame, keys: list[str], member: str, most: int) -> DataFrame:
    """Split groups of more than `most` rows into blocks that meet pair by pair.

    Adds `own_block` (the row's block) and `low_block`, `high_block` (the two
    blocks that meet). A group of n rows becomes many meetings of at most
    about 2 x most rows each, so no task ever holds a whole large group, and
    every pair of rows meets once: where {own, own} equals {low, high}.
    """
    large = (rows.groupBy(*keys).agg(F.count("*").alias("_rows")).where(F.col("_rows") > most)
             .select(*keys, F.ceil(F.col("_rows") / most).cast("int").alias("_blocks")))
    own = F.pmod(F.xxhash64(F.lit("block"), member), F.coalesce("_blocks", F.lit(1))).cast("int")
    return (
        rows.join(large, keys, "left").withColumn("own_block", own)
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.coalesce("_blocks", F.lit(1)) - 1)))
        .withColumn("low_block", F.least("own_block", "_other"))
        .withColumn("high_block", F.greatest("own_block", "_other"))
        .drop("_blocks", "_other")
    )


def neighbours(group: np.ndarray, own: np.ndarray, low: np.ndarray, high: np.ndarray):
    """Index arrays of all pairs of rows that meet, a bounded number of pairs at a time.

    Rows of a group stand together. `own`, `low` and `high` are the block
    columns of `deal_blocks`.
    """
    first = np.arange(len(group))
    for step in range(1, len(group)):
        first = first[first + step < len(group)]
        first = first[group[first] == group[first + step]]
        if not len(first):
            return
        second = first + step
        meet = np.minimum(own[first], own[second]) == low[first]
        meet &= np.maximum(own[first], own[second]) == high[first]
        if meet.any():
            yield first[meet], second[meet]


class Forest:
    """Joins links between rows 0..n-1 into trees, keeping one number per row."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            x, y = self.root[a], self.root[b]
            apart = x != y
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(self.root, np.maximum(x, y), np.minimum(x, y))
            while (shorter := self.root[self.root]).tobytes() != self.root.tobytes():
                self.root = shorter

    def edges(self) -> tuple[np.ndarray, np.ndarray]:
        """Every row that is not a root, and its root."""
        rows = np.flatnonzero(self.root != np.arange(len(self.root)))
        return rows, self.root[rows]


def components(links: DataFrame) -> DataFrame:
    """Connected components of links (a, b): returns (node, component), the smallest node of each.

    Alternates two steps until nothing changes: every node passes its smallest
    neighbour to its larger neighbours, then to its smaller ones. The number
    of rounds grows with the logarithm of the longest chain, each round is two
    joins, and the links are never gathered in one place.
    """
    def smallest(edges: DataFrame) -> DataFrame:
        return edges.groupBy("a").agg(F.min("b").alias("m"))

    def state(edges: DataFrame):
        return edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = stored(links.distinct(), "links")
    before = state(links)
    while before[0]:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        outward = (both.join(smallest(both), "a").where("b > a")
                   .select(F.col("b").alias("a"), F.least("m", "a").alias("b")).distinct())
        inward = (outward.join(smallest(outward), "a")
                  .select(F.explode(F.array(F.struct("a", F.col("m").alias("b")),
                                            F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
                  .select("e.a", "e.b").where("a <> b").distinct())
        links = stored(inward, "links")
        after = state(links)
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
