"""Text quality: logistic regression on hashed word n-grams.

The weights are learned with follow-the-regularised-leader updates from a
bounded sample of labelled documents. Each document is then scored where it
lies, as a sparse dot product of its n-gram shares and the weights.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.encoding import in_text_blocks
from gridcast.llm.tables import column
from gridcast.llm.words import BYTES_AT_ONCE, hashed_words, mix, sums

SLOT_BITS = 20
MOST_SAMPLES = 5_000
PASSES = 4
RATE, SMOOTHING, L1, L2 = 0.5, 1.0, 1e-4, 1e-5
SCALE = 20.0  # n-gram shares are small numbers; this brings their sums near one


def ngram_slots(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Weight slots of all words and word pairs, text by text, and where each text's slots start.

    A pair is hashed by what its words differ in, so every directly repeated
    word falls into the same slot.
    """
    words = hashed_words(texts, fold=False, marks=True)
    pairs = mix((words.hashes - np.roll(words.hashes, 1)) ^ np.uint64(0x5851F42D4C957F2D))
    firsts = words.starts[:-1][np.diff(words.starts) > 0]
    pairs[firsts] = words.hashes[firsts]  # no word before: the word counts once more
    both = np.stack((words.hashes, pairs), 1).ravel() >> np.uint64(64 - SLOT_BITS)
    return both.astype(np.int64), 2 * words.starts


def _training_rows(batches):
    for table in in_text_blocks(batches, most=BYTES_AT_ONCE):
        slots, starts = ngram_slots(column(table, "text"))
        found, counts = [], []
        for a, b in zip(starts[:-1], starts[1:]):
            each, n = np.unique(slots[a:b], return_counts=True)
            found.append(each.astype(np.int32))
            counts.append((n * (SCALE / max(1, b - a))).astype(np.float32))
        yield pa.RecordBatch.from_arrays(
            [column(table, "id"), column(table, "label"), pa.array(found, pa.list_(pa.int32())),
             pa.array(counts, pa.list_(pa.float32()))], ["id", "label", "slots", "shares"])


def fit(slots: list[np.ndarray], shares: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Weights by slot, the bias last, after a few passes of per-coordinate updates."""
    size = 1 << SLOT_BITS
    z, n = np.zeros(size + 1), np.zeros(size + 1)

    def weights(at):
        held = z[at]
        return -np.sign(held) * np.maximum(np.abs(held) - L1, 0) / ((SMOOTHING + np.sqrt(n[at])) / RATE + L2)

    rows = [(np.append(s, np.int32(size)), np.append(v, np.float32(1))) for s, v in zip(slots, shares)]
    order = np.random.default_rng(0)
    for _ in range(PASSES):
        for i in order.permutation(len(rows)):
            at, value = rows[i]
            w = weights(at)
            slope = (1 / (1 + np.exp(-np.clip(w @ value, -30, 30))) - labels[i]) * value
            squared = slope * slope
            z[at] += slope - (np.sqrt(n[at] + squared) - np.sqrt(n[at])) * RATE ** -1 * w
            n[at] += squared
    return weights(np.arange(size + 1)).astype(np.float32)


def train_quality(documents: DataFrame, labels: DataFrame, most_samples: int = MOST_SAMPLES) -> np.ndarray:
    """Fit the weights on at most `most_samples` labelled documents, picked by a hash of their id.

    `labels` has the columns doc_id and label (0 or 1); null labels are left
    out. Without any labelled document all weights are zero.
    """
    picked = (labels.where("doc_id is not null and label is not null")
              .select(F.col("doc_id").alias("id"), F.col("label").cast("int"))
              .orderBy(F.xxhash64("id"), "label").limit(most_samples))
    texts = documents.select(F.col("doc_id").alias("id"), F.col("text").cast("string").alias("text"))
    # The sample has a fixed largest size, a few hundred kilobytes.
    rows = texts.join(F.broadcast(picked), "id").select("id", "label", "text").mapInArrow(
        _training_rows, "id long, label int, slots array<int>, shares array<float>").toArrow()
    rows = rows.take(pa.array(np.argsort(column(rows, "id").to_numpy(), kind="stable"))) if len(rows) else rows
    lists = [[x.values.to_numpy() for x in column(rows, name)] if len(rows) else [] for name in ("slots", "shares")]
    return fit(*lists, column(rows, "label").to_numpy() if len(rows) else np.zeros(0))


def _scores(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    slots, starts = ngram_slots(texts)
    dot = sums(weights[slots].astype(np.float64), starts) * SCALE / np.maximum(1, np.diff(starts)) + weights[-1]
    return 1 / (1 + np.exp(-dot))


def score_quality(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """Score every whole text: returns doc_id and score, one row per input row.

    The score, from 0 to 1, tells how likely the text is good; null and empty
    texts get the score of the bias alone. Other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(weights)  # 4 MB, whatever the input

    def run(batches):
        for table in in_text_blocks(batches, most=BYTES_AT_ONCE):
            found = _scores(column(table, "text"), shared.value)
            yield pa.RecordBatch.from_arrays([column(table, "doc_id"), pa.array(found)], ["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string").alias("text")).mapInArrow(
        run, "doc_id long, score double")


def keep_good(documents: DataFrame, weights: np.ndarray, least: float) -> DataFrame:
    """The rows whose text scores at least `least`, with all their columns, judged where they lie."""
    shared = documents.sparkSession.sparkContext.broadcast(weights)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["text"])
        parts = [_scores(column(t, "text"), shared.value) for t in in_text_blocks([batch], most=BYTES_AT_ONCE)]
        return pd.Series(np.concatenate([np.zeros(0), *parts]))

    return documents.where(score(F.col("text").cast("string")) >= least)
