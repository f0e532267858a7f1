"""How text filters interact: what each one removes, whatever the order they are applied in.

Five filters judge every whole text:

    A  fewer than 50 words
    B  fewer than 65 different words in 100
    C  more than 5 capital letters (A-Z) in 100 characters
    D  any of the marks # $ % & * |
    E  the same text as a document with a smaller id

Repeated texts are found with radix tries. Texts are dealt out by ranges of
their beginnings; where many texts begin alike, the hash of the whole text
decides. Each task puts its texts into a trie that keeps the smallest id at
the end of every text, and reads the first copies off it.
"""

from __future__ import annotations

import itertools
import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.encoding import in_text_blocks
from gridcast.llm.tables import column

FILTERS = "ABCDE"
LEAST_WORDS, LEAST_DIFFERENT, MOST_CAPITALS = 50, 65, 5
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
MARKS = b"#$%&*|"
WITHIN_CHARACTER = bytes(range(0x80, 0xC0))  # all but the first byte of a UTF-8 character
BLOCK_BYTES = 16 << 20
RANGE_BYTES = 32 << 20
MOST_RANGES = 20_000
PREFIX_BYTES = 16


def failed(text: bytes) -> str:
    """The letters of the filters A to D that a text fails."""
    words = text.split()  # bytes split at ASCII white space only
    characters = len(text.translate(None, WITHIN_CHARACTER))
    return "".join(letter for letter, fails in (
        ("A", len(words) < LEAST_WORDS),
        ("B", 100 * len(set(words)) < LEAST_DIFFERENT * len(words)),
        ("C", 100 * (len(text) - len(text.translate(None, CAPITALS))) > MOST_CAPITALS * characters),
        ("D", len(text.translate(None, MARKS)) < len(text))) if fails)


def _shared(label: bytes, text: bytes, at: int) -> int:
    """How many bytes of a label the text repeats from `at` on."""
    low, high = 0, len(label)
    while low < high:
        middle = (low + high + 1) // 2
        if text.startswith(label[low:middle], at + low):
            low = middle
        else:
            high = middle - 1
    return low


class TextTrie:
    """A compressed trie of whole texts; the end of each text holds its smallest entry."""

    def __init__(self):
        self.root = [b"", None, {}]  # label, entry, branches by their first byte

    def insert(self, text: bytes, entry: tuple) -> None:
        """Add a text, or lower the entry of one that is there already."""
        node, at = self.root, 0
        while at < len(text):
            branch = node[2].get(text[at])
            if branch is None:
                branch = node[2][text[at]] = [text[at:], None, {}]
            elif not text.startswith(branch[0], at):
                cut = _shared(branch[0], text, at)
                upper = [branch[0][:cut], None, {branch[0][cut]: branch}]
                branch[0] = branch[0][cut:]
                branch = node[2][text[at]] = upper
            node, at = branch, at + len(branch[0])
        if node[1] is None or entry < node[1]:
            node[1] = entry

    def entries(self):
        """The entry of every text."""
        waiting = [self.root]
        while waiting:
            _, entry, branches = waiting.pop()
            if entry is not None:
                yield entry
            waiting.extend(branches.values())


def _insert(trie: TextTrie, rows, places=itertools.repeat(None)) -> None:
    for text, doc_id, version, place in zip(column(rows, "text"), column(rows, "doc_id").to_pylist(),
                                            column(rows, "version").to_pylist(), places):
        trie.insert(text.as_py(), (doc_id, version, place))


def _first_in_blocks(batches):
    """One row for each different text of a block, so that a text with many copies is dealt out once for each."""
    for table in in_text_blocks(batches, most=BLOCK_BYTES):
        trie = TextTrie()
        _insert(trie, table, itertools.count())
        yield from table.take(pa.array([place for *_, place in trie.entries()], pa.int64())).to_batches()


def _first_in_range(batches):
    trie = TextTrie()
    for batch in batches:
        _insert(trie, batch)
    found = [entry[:2] for entry in trie.entries()]
    yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], ["doc_id", "version"])


def crowded_prefixes(texts: DataFrame, most_bytes: int, longest: float = math.inf) -> list[tuple[int, list[int]]]:
    """Beginnings that more than `most_bytes` of different texts share: (length, hashes), lengths ascending.

    Beginnings get longer until no group is too large, or up to `longest`. Each length has at
    most (all bytes / `most_bytes`) such groups.
    """
    found, length = [], PREFIX_BYTES
    waiting = texts
    while length <= longest:
        beginning = F.xxhash64(F.substring("text", 1, length)).alias("beginning")
        groups = (waiting.where(F.length("text") > length).groupBy(beginning, "version").agg(F.max(F.length("text").cast("long")).alias("bytes"))
                  .groupBy("beginning").agg(F.sum("bytes").alias("bytes")).where(F.col("bytes") > most_bytes))
        hashes = [row.beginning for row in groups.collect()]
        if not hashes:
            break
        found.append((length, hashes))
        waiting = texts.where(F.xxhash64(F.substring("text", 1, length)).isin(hashes))
        length *= 4
    return found


def _dealt_out(texts: DataFrame, range_bytes: int) -> DataFrame:
    """One row for each different text of a block, equal texts in one partition of at most about `range_bytes`.

    `texts` has doc_id, text (binary) and version (hash of the text).
    """
    total = texts.agg(F.sum(F.length("text").cast("long"))).first()[0] or 0
    range_bytes = max(range_bytes, total // MOST_RANGES)
    ranges = max(int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(total / range_bytes))
    crowded = [x for _, hashes in crowded_prefixes(texts, total // min(ranges, MOST_RANGES), PREFIX_BYTES) for x in hashes]
    beginning = F.substring("text", 1, PREFIX_BYTES)
    # However long a crowded beginning is, the hashes of different texts lie apart.
    return (texts.mapInArrow(_first_in_blocks, texts.schema).withColumn("beginning", beginning)
            .withColumn("place", F.when(F.xxhash64(beginning).isin(crowded), F.col("version")))
            .repartitionByRange(ranges, "beginning", "place"))


def first_copies(documents: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """The document with the smallest id for each different text: returns doc_id and version (hash of the text).

    Null texts count as empty. Documents without an id are left out.
    """
    texts = documents.where("doc_id is not null").select(
        F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text")
    ).withColumn("version", F.xxhash64("text"))
    return _dealt_out(texts, range_bytes).select("doc_id", "version", "text").mapInArrow(_first_in_range, "doc_id long, version long")


def _judge(batches):
    for batch in batches:
        fails = [failed(text.as_py()) for text in column(batch, "text")]
        yield pa.RecordBatch.from_arrays(
            [*(column(batch, name) for name in ("doc_id", "version", "part")), pa.array(fails, pa.string())],
            ["doc_id", "version", "part", "fails"])


def failed_filters(documents: DataFrame, part_column: str = "source") -> DataFrame:
    """The filters that each document fails: returns doc_id, part and fails (such as "ACE"), one row for each input row.

    Null texts count as empty, null parts as the empty string. A document
    without an id never fails E; rows that repeat id and text don't make each
    other fail.
    """
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    judged = documents.select(
        F.col("doc_id").cast("long"), F.xxhash64(text).alias("version"),
        F.coalesce(F.col(part_column).cast("string"), F.lit("")).alias("part"), text.alias("text")
    ).mapInArrow(_judge, "doc_id long, version long, part string, fails string")
    firsts = first_copies(documents).withColumn("first", F.lit(True))
    repeated = F.col("first").isNull() & F.col("doc_id").isNotNull()
    return judged.join(firsts, ["doc_id", "version"], "left").select(
        "doc_id", "part", F.when(repeated, F.concat("fails", F.lit("E"))).otherwise(F.col("fails")).alias("fails"))


def audit_filters(documents: DataFrame, labels: DataFrame, part_column: str = "source") -> DataFrame:
    """What every filter does at every step of every order, for each part of the documents.

    `labels` has the columns doc_id, quality and toxic (1 or 0; null and
    missing count as neither). Returns for each part, filter_order (such as
    "BACED") and step (from 1): kept (documents left after the step), removed
    (by this filter, here), redundant (fail it, but an earlier filter took
    them), unique_fails (fail no other filter), good_lost and toxic_lost
    (removed here, with that label) and shapley (removed by this filter,
    summed over all orders). Columns beyond those named are ignored; an empty
    table gives an empty result.
    """
    known = labels.where("doc_id is not null").groupBy(F.col("doc_id").cast("long")).agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).cast("long").alias("good"),
        F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).cast("long").alias("toxic"))
    counts = failed_filters(documents, part_column).join(known, "doc_id", "left").groupBy("part", "fails").agg(
        F.count("*").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"))

    orders = ["".join(order) for order in itertools.permutations(FILTERS)]
    steps = (counts.withColumn("filter_order", F.explode(F.split(F.lit(" ".join(orders)), " ")))
             .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS))))))
    own = F.substring(F.col("filter_order"), F.col("step"), F.lit(1))
    taken = F.expr("translate(fails, substring(filter_order, 1, step - 1), '') <> fails")  # by an earlier filter
    fails = F.instr("fails", own) > 0

    def total(condition, value="n"):
        return F.sum(F.when(condition, F.col(value)).otherwise(0))

    # A document that fails k filters is removed by each of them in one order of k.
    share = F.expr(f"n * {len(orders)} div greatest(1, length(fails))")
    return steps.groupBy("part", "filter_order", "step").agg(
        total(~fails & ~taken).alias("kept"), total(fails & ~taken).alias("removed"), total(fails & taken).alias("redundant"),
        total(F.col("fails") == own).alias("unique_fails"), total(fails & ~taken, "good").alias("good_lost"),
        total(fails & ~taken, "toxic").alias("toxic_lost"), F.sum(F.when(fails, share).otherwise(0)).alias("shapley"))
