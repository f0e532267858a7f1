"""Near-duplicate embeddings: cross-polytope hashing with verified links.

Each vector is turned by random sign flips and fast Hadamard transforms; the
axis it then points at most, with its sign, is a hash that similar vectors
share. Two such hashes name a bucket, and each vector also enters the buckets
of its next-best axes. Vectors that meet in a bucket are compared exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.groups import Forest, components, deal_blocks, neighbours
from gridcast.llm.tables import column, stored, whole_groups

TABLES = 6
PROBES = 3
MOST_MEETING = 1024
PAIRS_AT_ONCE = 200_000


def _turned(vectors: np.ndarray, seed: int) -> np.ndarray:
    """Vectors after three rounds of random signs and a fast Hadamard transform."""
    width = 1 << max(1, vectors.shape[1] - 1).bit_length()
    out = np.zeros((len(vectors), width))
    out[:, : vectors.shape[1]] = vectors
    signs = np.random.default_rng(seed).choice((-1.0, 1.0), (3, width))
    for row in signs:
        out *= row
        half = 1
        while half < width:
            pair = out.reshape(len(out), -1, 2, half)
            out = np.stack((pair[:, :, 0] + pair[:, :, 1], pair[:, :, 0] - pair[:, :, 1]), 2).reshape(len(out), width)
            half *= 2
    return out


def bucket_keys(vectors: np.ndarray, tables: int = TABLES, probes: int = PROBES) -> np.ndarray:
    """The buckets of each unit vector, best first within a table: tables x probes numbers a row.

    A bucket joins the hashes of two independent turns. The probes are the
    pairs of axes with the largest sum of coordinates.
    """
    keys = []
    for table in range(tables):
        best, size = [], []
        for half in (0, 1):
            turned = _turned(vectors, 2 * table + half)
            axes = np.argsort(-np.abs(turned), axis=1, kind="stable")[:, :probes]
            picked = np.take_along_axis(turned, axes, 1)
            best.append(2 * axes + (picked < 0))
            size.append(np.abs(picked))
        total = (size[0][:, :, None] + size[1][:, None, :]).reshape(len(vectors), -1)
        both = (best[0][:, :, None] * 65_536 + best[1][:, None, :]).reshape(len(vectors), -1)
        order = np.argsort(-total, axis=1, kind="stable")[:, :probes]
        keys.append(np.take_along_axis(both, order, 1) + (table << 32))
    return np.concatenate(keys, 1)


def _unit(values: pa.Array) -> np.ndarray:
    """Rows of equal length as unit vectors in double precision."""
    flat = values.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = flat.reshape(len(values), -1)
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(1, keepdims=True))


def _add_buckets(batches):
    for batch in batches:
        sizes = column(batch, "size").to_numpy()
        for size in np.unique(sizes):
            part = batch.filter(pa.array(sizes == size))
            keys = bucket_keys(_unit(column(part, "vector")))
            lists = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, keys.shape[1], dtype=np.int32), keys.ravel())
            yield pa.RecordBatch.from_arrays([*part.columns, lists], [*part.schema.names, "buckets"])


def _link_within_buckets(least: float):
    """For every vector: how many rows it links with here, and a link to its tree's root."""
    def run(batches):
        keys = ["label", "size", "bucket", "low_block", "high_block"]
        for table in whole_groups(batches, keys, 20_000):
            sizes = column(table, "size").to_numpy()
            for size in np.unique(sizes):
                part = table.filter(pa.array(sizes == size))
                codes = np.stack([column(part, k).to_numpy() for k in keys], 1)
                group = np.append(0, np.cumsum((codes[1:] != codes[:-1]).any(1)))
                vectors, copies = _unit(column(part, "vector")), column(part, "copies").to_numpy()
                buckets = column(part, "buckets").flatten().to_numpy().reshape(len(part), -1)
                here, found, forest = codes[:, 2], np.zeros(len(part), np.int64), Forest(len(part))
                own = column(part, "own_block").to_numpy()
                for first, second in neighbours(group, own, codes[:, 3], codes[:, 4]):
                    for at in range(0, len(first), PAIRS_AT_ONCE):
                        a, b = first[at: at + PAIRS_AT_ONCE], second[at: at + PAIRS_AT_ONCE]
                        near = np.einsum("ij,ij->i", vectors[a], vectors[b]) >= least
                        a, b = a[near], b[near]
                        # A pair that shares several buckets counts in the smallest of them only.
                        shared = (buckets[a][:, :, None] == buckets[b][:, None, :]).any(2)
                        once = np.where(shared, buckets[a], np.iinfo(np.int64).max).min(1) == here[a]
                        a, b = a[once], b[once]
                        np.add.at(found, a, copies[b])
                        np.add.at(found, b, copies[a])
                        forest.join(a, b)
                linked = np.flatnonzero(found)
                ids = column(part, "first_id").to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[linked]), pa.array(found[linked]), pa.array(ids[forest.root[linked]])],
                    ["first_id", "n_links", "root"])
    return run


def link_embeddings(embeddings: DataFrame, least: float = 0.93, id_column: str = "vec_id",
                    vector_column: str = "embedding", label_column: str = "label") -> DataFrame:
    """Link vectors of equal label with a cosine of at least `least`, and join links into components.

    Returns one row per input row: the id, n_links (other rows linked
    directly), component_id (smallest id reachable, its own included) and
    kept (whether the row is that one). Rows with a null label, or a vector
    that is null, empty, all zero or holds null or non-finite numbers, link
    with nothing; so do vectors of different length. Equal vectors are
    compared once and counted as often as they occur. Other columns of the
    input are ignored, and an empty table gives an empty result.
    """
    v = F.col("vector")
    rows = embeddings.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("long").alias("label"),
                             F.col(vector_column).cast("array<double>").alias("vector"))
    usable = (F.col("label").isNotNull() & F.exists(v, lambda x: x != 0)
              & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    rows = stored(rows.withColumn("vector", F.when(usable, v)), "vectors")
    distinct = (rows.where("vector is not null").groupBy("label", "vector")
                .agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))
                .withColumn("size", F.size("vector")))
    schema = "label long, vector array<double>, first_id long, copies long, size int, buckets array<long>"
    hashed = distinct.mapInArrow(_add_buckets, schema).withColumn("bucket", F.explode("buckets"))
    keys = ["label", "size", "bucket"]
    met = deal_blocks(hashed, keys, "first_id", MOST_MEETING)
    order = [*keys, "low_block", "high_block"]
    found = stored(met.repartition(*order).sortWithinPartitions(*order)
                   .mapInArrow(_link_within_buckets(least), "first_id long, n_links long, root long"), "vector-links")
    joined = components(found.select(F.col("first_id").alias("a"), F.col("root").alias("b")))
    direct = found.groupBy("first_id").agg(F.sum("n_links").alias("others"))
    known = (distinct.join(direct, "first_id", "left")
             .join(joined, F.col("first_id") == F.col("node"), "left")
             .select("label", "vector", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "first_id").alias("component_id")))
    return rows.join(known, ["label", "vector"], "left").select(
        F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        (F.coalesce("component_id", "id") == F.col("id")).alias("kept"))
