"""Hard negatives: rows of other labels that come close to an anchor, but not as close as its positives.

Anchors that point the same way form a cluster, which shares one list of
candidates: a candidate's angle to the cluster's middle, less the cluster's
own width, bounds its score with every member. Each task sorts its candidates
by that bound once for each cluster. Every member walks the list until no
later candidate can enter its result, so nothing is missed.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.llm.tables import column, stored
from gridcast.session import new_work_dir

ANCHORS_AT_ONCE = 4096
MEMBERS_PER_CLUSTER = 32
ROWS_AT_ONCE = 32_768
STEP = 1024
ROUNDING = 1e-9


def _vectors(table, name: str = "vector") -> np.ndarray:
    """Vectors of equal length as rows in double precision, which holds their integers exactly."""
    return column(table, name).flatten().to_numpy().astype(np.float64).reshape(len(table), -1)


def _directions(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.sqrt((vectors * vectors).sum(1))
    return vectors / np.maximum(lengths, 1e-300)[:, None], lengths


def _angles(directions: np.ndarray, middle: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(directions @ middle, -1, 1))


def cluster(vectors: np.ndarray, size: int = MEMBERS_PER_CLUSTER, rounds: int = 5) -> np.ndarray:
    """A cluster number for each vector, by direction; about `size` vectors share one."""
    directions, _ = _directions(vectors)
    count = math.ceil(len(vectors) / size)
    middles = directions[np.linspace(0, len(vectors) - 1, count).astype(int)]
    for _ in range(rounds):
        own = (directions @ middles.T).argmax(1)
        total = np.zeros_like(middles)
        np.add.at(total, own, directions)
        middles = _directions(total)[0]
    return own


class Walk:
    """The best `most` candidates so far for each window of scores of a cluster's members.

    Windows are given as (member, lowest, highest); the limits are included.
    """

    def __init__(self, members: np.ndarray, ids: np.ndarray, windows: np.ndarray, most: int):
        self.members, self.ids, self.windows, self.most = members, ids, windows, most
        directions, self.lengths = _directions(members)
        self.middle = _directions(directions.sum(0)[None])[0][0]
        self.width = _angles(directions[self.lengths > 0], self.middle).max(initial=0)
        self.least = windows[:, 1].astype(np.float64)  # no lower score can enter
        self.found = np.zeros((3, 0), np.int64)  # window, score, id

    def bounds(self, candidates: np.ndarray) -> np.ndarray:
        """For each candidate, what its score with a member of length 1 can't exceed."""
        directions, lengths = _directions(candidates)
        nearest = np.maximum(0, _angles(directions, self.middle) - self.width)
        return lengths * (np.cos(nearest) + ROUNDING)

    def over(self, candidates: np.ndarray, ids: np.ndarray) -> int:
        """Walk one more list of candidates; returns how many scores it took."""
        bounds = self.bounds(candidates)
        order = np.argsort(-bounds, kind="stable")
        owner, scores = self.windows[:, 0].astype(np.int64), 0
        for at in range(0, len(order), STEP):
            # Equal scores may still enter by a smaller id.
            open_windows = np.flatnonzero(self.lengths[owner] * bounds[order[at]] + ROUNDING >= self.least)
            if not len(open_windows):
                break
            step = order[at: at + STEP]
            members, place = np.unique(owner[open_windows], return_inverse=True)
            products = self.members[members] @ candidates[step].T
            scores += products.size
            for part in range(0, len(open_windows), 256):
                at_once = open_windows[part: part + 256]
                mine = products[place[part: part + 256]]
                fits = (mine >= self.least[at_once, None]) & (mine <= self.windows[at_once, 2:3])
                fits &= ids[step][None] != self.ids[owner[at_once], None]
                window, candidate = np.nonzero(fits)
                self._add(at_once[window], mine[window, candidate].astype(np.int64), ids[step[candidate]])
        return scores

    def _add(self, window: np.ndarray, score: np.ndarray, candidate_id: np.ndarray) -> None:
        if not len(window):
            return
        found = np.concatenate((self.found, np.stack((window, score, candidate_id))), 1)
        found = found[:, np.lexsort((found[2], -found[1], found[0]))]
        first = np.searchsorted(found[0], found[0])
        rank = np.arange(found.shape[1]) - first
        last = rank == self.most - 1
        self.least[found[0, last]] = found[1, last]
        self.found = found[:, rank < self.most]


def _search(shared, most: int, same_label: bool):
    """Best candidates of a task's rows for every window: its number, the candidate's id and score."""
    def run(batches):
        walks = []
        for size, label, vectors, ids, numbers, windows in shared.value:
            clusters = cluster(vectors)
            owners = clusters[windows[:, 0]]
            for one in np.unique(owners):
                members, own = np.flatnonzero(clusters == one), np.flatnonzero(owners == one)
                part = windows[own].copy()
                part[:, 0] = np.searchsorted(members, part[:, 0])
                walks.append((size, label, numbers[own], Walk(vectors[members], ids[members], part, most)))
        held, rows = [], 0

        def walk_all():
            table = pa.Table.from_batches(held)
            sizes, labels, ids = (column(table, name).to_numpy() for name in ("size", "label", "id"))
            for size in np.unique(sizes):
                of_size = np.flatnonzero(sizes == size)
                vectors = _vectors(table.take(pa.array(of_size)))
                for label in {label for s, label, *_ in walks if s == size}:
                    chosen = (labels[of_size] == label) == same_label
                    candidates, own = vectors[chosen], ids[of_size][chosen]
                    for s, wanted, _, walk in walks:
                        if (s, wanted) == (size, label):
                            walk.over(candidates, own)

        for batch in batches:
            held.append(batch)
            rows += len(batch)
            if rows >= ROWS_AT_ONCE:
                walk_all()
                held, rows = [], 0
        if rows:
            walk_all()
        for *_, numbers, walk in walks:
            window, score, candidate = walk.found
            yield pa.RecordBatch.from_arrays([pa.array(numbers[window]), pa.array(candidate), pa.array(score)], ["window", "id", "score"])
    return run


def _best(rows: DataFrame, anchors: pa.Table, windows: np.ndarray, most: int, same_label: bool) -> DataFrame:
    """The first `most` rows for every window (anchor's row, lowest and highest score), with their rank from 1."""
    sizes, labels, ids = (column(anchors, name).to_numpy() for name in ("size", "label", "id"))
    groups = []
    for size, label in sorted(set(zip(sizes.tolist(), labels.tolist()))):
        own = np.flatnonzero((sizes == size) & (labels == label))
        numbers = np.flatnonzero(np.isin(windows[:, 0], own))
        part = windows[numbers].copy()
        part[:, 0] = np.searchsorted(own, part[:, 0])
        if len(numbers):
            groups.append((size, label, _vectors(anchors.take(pa.array(own))), ids[own], numbers, part))
    shared = rows.sparkSession.sparkContext.broadcast(groups)  # at most ANCHORS_AT_ONCE vectors
    order = Window.partitionBy("window").orderBy(F.desc("score"), "id")
    return (rows.mapInArrow(_search(shared, most, same_label), "window long, id long, score long")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most))


def mine_hard_negatives(rows: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 10,
                        least_percent: int = 30, most_percent: int = 90) -> DataFrame:
    """For every anchor and each of its positives, the closest rows of other labels within a range of scores.

    `rows` has the columns id, label and vector (whole numbers); `is_anchor`
    is a condition on them. A score is the inner product with the anchor;
    equal scores come in order of the ids. An anchor's positives are its best
    other rows of the same label. Their negatives score at least
    `least_percent` and at most `most_percent` of the positive, so a positive
    below zero has none. Returns anchor_id, positive_id, rank (from 1),
    negative_id, positive_score and negative_score.

    Rows with a null in id, label or vector take no part, and vectors of
    different length don't meet. Rows that repeat an anchor's id are never
    its positives or negatives; as anchors, each counts for itself. Other
    columns are ignored. Scores are exact below 2^53.
    """
    usable = "id is not null and label is not null and vector is not null and forall(vector, x -> x is not null)"
    rows = stored(rows.where(usable).select(F.col("id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<long>"),
                                            F.size("vector").alias("size")), "vectors")
    anchors = rows.where(is_anchor)
    blocks = math.ceil(anchors.count() / ANCHORS_AT_ONCE)
    block = F.pmod(F.xxhash64("id"), F.lit(max(1, blocks)))
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    path = new_work_dir(rows.sparkSession, "hard-negatives")
    rows.sparkSession.createDataFrame([], schema).write.parquet(path)
    for number in range(blocks):
        table = anchors.where(block == number).toArrow()
        if not len(table):
            continue
        whole = np.stack((np.arange(len(table)), np.full(len(table), -2 ** 53), np.full(len(table), 2 ** 53)), 1)
        best = _best(rows, table, whole, positives, True).toArrow()
        owner, score = column(best, "window").to_numpy(), column(best, "score").to_numpy()
        windows = np.stack((owner, -(-least_percent * score // 100), most_percent * score // 100), 1)
        # A few numbers for each positive of these anchors.
        pairs = pa.table({"window": np.arange(len(best)), "anchor_id": column(table, "id").to_numpy()[owner],
                          "positive_id": column(best, "id"), "positive_score": score})
        found = _best(rows, table, windows, negatives, False)
        (found.join(F.broadcast(rows.sparkSession.createDataFrame(pairs)), "window")
         .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                 F.col("score").alias("negative_score")).write.mode("append").parquet(path))
    return rows.sparkSession.read.schema(schema).parquet(path)
