"""Test items that leaked into training documents: BM25 retrieval, then a check of the wording.

The test items are the indexed collection, and every passage of every training
document is a query. A term weighs by its rarity among all documents and its
frequency in the item; an item's weights add up to one, so a passage that
holds the whole item scores 1. Retrieval skips as block-max WAND does: items lie
in blocks, and a passage looks at a block only if it holds one of the terms
without which no item there can reach the threshold, then only if the block's
greatest weights for its terms add up to the threshold. Nothing above the
threshold is missed.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.encoding import in_text_blocks
from gridcast.llm.tables import column
from gridcast.llm.words import BYTES_AT_ONCE, Words, hashed_words, mix

SATURATION, LENGTH_SHARE = 1.2, 0.75  # the usual k1 and b
ITEMS_PER_INDEX = 4096
ITEMS_PER_BLOCK = 8
SHINGLE_WORDS = 5
ENTRIES_AT_ONCE = 2_000_000


class Lists(NamedTuple):
    """Lists of numbers (and weights) one after the other; list i is starts[i]:starts[i + 1]."""

    starts: np.ndarray
    values: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, owners: np.ndarray, values: np.ndarray, weights: np.ndarray, n: int) -> Lists:
        order = np.lexsort((values, owners))
        return cls(np.searchsorted(owners[order], np.arange(n + 1)), values[order], weights[order])

    def expand(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For lists `rows`: which of the rows, the value and the weight of every entry."""
        size = self.starts[rows + 1] - self.starts[rows]
        at = np.arange(size.sum()) + np.repeat(self.starts[rows] - np.cumsum(size) + size, size)
        return np.repeat(np.arange(len(rows)), size), self.values[at], self.weights[at]


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of `size` words in a row."""
    found = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for i in range(size):
        found = mix(found ^ words[i: i + len(found)])
    return found


def contained(part: np.ndarray, passage: np.ndarray) -> float:
    """Share of a part's five-word shingles that the passage holds; a shorter part is one shingle."""
    size = min(SHINGLE_WORDS, len(part))
    return float(np.isin(shingles(part, size), shingles(passage, size)).mean()) if size else 1.0


class Terms:
    """The sorted vocabulary of the test items, with a quick test for words outside."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.unique(hashes)
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.hashes >> np.uint64(44)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of known words, and their term numbers."""
        at = np.flatnonzero(self.maybe[hashes >> np.uint64(44)])
        term = np.minimum(np.searchsorted(self.hashes, hashes[at]), len(self.hashes) - 1)
        known = self.hashes[term] == hashes[at]
        return at[known], term[known]


def _document_frequencies(terms):
    def run(batches):
        total = np.zeros(len(terms.value.hashes), np.int64)
        for table in in_text_blocks(batches, most=BYTES_AT_ONCE):
            words = hashed_words(column(table, "text"), fold=True, marks=False)
            at, term = terms.value.find(words.hashes)
            once = np.unique(words.owners()[at] * len(total) + term)
            total += np.bincount(once % len(total), minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["term", "n"])
    return run


class Index:
    """Inverted index of test items in blocks, and their shingles for the last check."""

    def __init__(self, ids: list[int], questions: Words, answers: Words, terms: Terms,
                 frequencies: np.ndarray, documents: int, threshold: float):
        n, self.ids, self.terms, self.threshold = len(ids), ids, terms, threshold
        self.questions, self.answers = questions, answers
        texts = [np.concatenate((questions.of(i), answers.of(i))) for i in range(n)]
        lengths = np.array([len(t) for t in texts])
        self.window = int(lengths.max())
        owners = np.repeat(np.arange(n), lengths)
        _, term = terms.find(np.concatenate(texts))
        entry, counts = np.unique(owners * len(terms.hashes) + term, return_counts=True)
        item, term = np.divmod(entry, len(terms.hashes))
        rarity = np.log(1 + (documents - frequencies + 0.5) / (frequencies + 0.5))
        weight = rarity[term] * counts * (SATURATION + 1) / (
            counts + SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * lengths[item] / lengths.mean()))
        weight = weight / np.bincount(item, weight, n)[item]
        self.items = Lists.of(item, term, weight, n)

        # A block's maxima, and its terms from common to rare: while no item reaches the
        # threshold with the common ones alone, a passage needs one of the others.
        block, blocks = item // ITEMS_PER_BLOCK, math.ceil(n / ITEMS_PER_BLOCK)
        entry, where = np.unique(block * len(terms.hashes) + term, return_inverse=True)
        highest = np.zeros(len(entry))
        np.maximum.at(highest, where, weight)
        self.blocks = Lists.of(entry // len(terms.hashes), entry % len(terms.hashes), highest, blocks)
        order = np.lexsort((term, -frequencies[term], item))
        sums = np.cumsum(weight[order])
        first = np.searchsorted(item[order], np.arange(n))
        reached = sums - (sums[first] - weight[order][first])[item[order]] >= threshold - 1e-9
        rare = np.full(blocks, -1)  # the most common term frequency at which some item gets there
        np.maximum.at(rare, block[order][reached], frequencies[term[order][reached]])
        needed = frequencies[entry % len(terms.hashes)] <= rare[entry // len(terms.hashes)]
        self.needed_by = Lists.of((entry % len(terms.hashes))[needed], (entry // len(terms.hashes))[needed],
                                  np.ones(needed.sum()), len(terms.hashes))

    def _reaching(self, lists: Lists, passages: np.ndarray, rows: np.ndarray, held: np.ndarray):
        """Pairs of passage and list whose common terms weigh at least the threshold, and the weight."""
        kept, scores, size = [np.zeros(0, np.int64)], [np.zeros(0)], lists.starts[rows + 1] - lists.starts[rows]
        for part in np.array_split(np.arange(len(rows)), max(1, math.ceil(size.sum() / ENTRIES_AT_ONCE))):
            pair, term, weight = lists.expand(rows[part])
            key = passages[part][pair] * len(self.terms.hashes) + term
            there = held[np.minimum(np.searchsorted(held, key), len(held) - 1)] == key
            score = np.bincount(pair, weight * there, len(part))
            good = score >= self.threshold - 1e-9
            kept.append(part[good])
            scores.append(score[good])
        at = np.concatenate(kept)
        return passages[at], rows[at], np.concatenate(scores)

    def search(self, words: Words):
        """All pairs of passage and item above the threshold: text, first word, item and score.

        Passages are two windows long and start a window apart, so every run as
        long as the longest item lies in one of them.
        """
        at, term = self.terms.find(words.hashes)
        if not len(at):
            return
        windows = np.diff(words.starts) // self.window + 1
        firsts = np.append(0, np.cumsum(windows))
        owner = words.owners()[at]
        window = firsts[owner] + (at - words.starts[owner]) // self.window
        again = window > firsts[owner]
        passage, term = np.append(window, window[again] - 1), np.append(term, term[again])
        pair, block, _ = self.needed_by.expand(term)
        visit = np.unique(passage[pair] * len(self.blocks.starts) + block)
        passages, blocks = np.divmod(visit, len(self.blocks.starts))
        wanted = np.zeros(firsts[-1], bool)
        wanted[passages] = True
        held = np.unique((passage * len(self.terms.hashes) + term)[wanted[passage]])
        passages, blocks, _ = self._reaching(self.blocks, passages, blocks, held)
        items = (blocks[:, None] * ITEMS_PER_BLOCK + np.arange(ITEMS_PER_BLOCK)).ravel()
        passages = np.repeat(passages, ITEMS_PER_BLOCK)[items < len(self.ids)]
        passages, items, scores = self._reaching(self.items, passages, items[items < len(self.ids)], held)
        texts = np.searchsorted(firsts, passages, "right") - 1
        yield from zip(texts.tolist(), ((passages - firsts[texts]) * self.window).tolist(), items.tolist(), scores.tolist())


def _leaks(shared, least_overlap: float):
    def run(batches):
        index: Index = shared.value
        for table in in_text_blocks(batches, most=BYTES_AT_ONCE):
            words = hashed_words(column(table, "text"), fold=True, marks=False)
            best: dict[tuple[int, int], tuple] = {}
            for text, first, item, score in index.search(words):
                passage = words.of(text)[first: first + 2 * index.window]
                question, answer = (contained(p.of(item), passage) for p in (index.questions, index.answers))
                if min(question, answer) >= least_overlap:
                    best[text, item] = max(best.get((text, item), ()), (score, question, answer))
            rows = [(*key, *value) for key, value in best.items()]
            yield pa.RecordBatch.from_arrays(
                [column(table, "id").take(pa.array([r[0] for r in rows], pa.int64())),
                 pa.array([index.ids[r[1]] for r in rows], pa.int64()),
                 *(pa.array([r[k] for r in rows], pa.float64()) for k in (2, 3, 4))],
                ["id", "item_id", "score", "question_overlap", "answer_overlap"])
    return run


def split_items(benchmark: DataFrame) -> DataFrame:
    """Test items that are one text each as question and answer: the last sentence is the answer.

    An item of one sentence is all question.
    """
    parts = r"(?s)^(.*[.?!])\s+(\S.*)$"
    return benchmark.select(
        "item_id", F.when(F.col("text").rlike(parts), F.regexp_extract("text", parts, 1)).otherwise(F.col("text")).alias("question"),
        F.regexp_extract("text", parts, 2).alias("answer"))


def find_leaks(documents: DataFrame, items: DataFrame, threshold: float = 0.7, least_overlap: float = 0.8) -> DataFrame:
    """Find test items in training documents.

    `items` has the columns item_id, question and answer. Returns one row per
    document (doc_id) and item found in it, with the best passage's score and
    the shares of the question's and the answer's five-word shingles that the
    passage holds; both reach `least_overlap`. Words are compared without
    case and punctuation. Items and documents that are null or without words
    match nothing; an item without an answer is judged by its question.
    Other columns are ignored, and repeated rows give repeated results.

    Items are indexed in parts of about 4,096, so that an index has a bounded
    size, and every part searches all documents.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    count, parts = documents.count(), max(1, math.ceil(items.count() / ITEMS_PER_INDEX))
    schema = "id long, item_id long, score double, question_overlap double, answer_overlap double"
    found = spark.createDataFrame([], schema)
    for part in range(parts):
        rows = (items.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part)
                .select(F.col("item_id").cast("long"), "question", "answer").distinct().toArrow())
        questions, answers = (hashed_words(column(rows, c), fold=True, marks=False) for c in ("question", "answer"))
        some = np.flatnonzero(np.diff(questions.starts) + np.diff(answers.starts))
        if not len(some):
            continue
        questions, answers = questions.take(some), answers.take(some)
        terms = Terms(np.concatenate((questions.hashes, answers.hashes)))
        counted = texts.mapInArrow(_document_frequencies(spark.sparkContext.broadcast(terms)), "term long, n long").groupBy(
            "term").agg(F.sum("n").alias("n")).toArrow()  # at most one row for each term of the items
        frequencies = np.zeros(len(terms.hashes), np.int64)
        if len(counted):
            frequencies[column(counted, "term").to_numpy()] = column(counted, "n").to_numpy()
        index = Index(column(rows, "item_id").take(pa.array(some)).to_pylist(), questions, answers, terms,
                      frequencies, count, threshold)
        found = found.union(texts.mapInArrow(_leaks(spark.sparkContext.broadcast(index), least_overlap), schema))
    return found.withColumnRenamed("id", "doc_id")
