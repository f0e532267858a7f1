"""Near-duplicate documents by 64-bit similarity fingerprints.

A fingerprint bit is the majority vote of the hashes of a text's word
shingles. Fingerprints that differ in few bits are found through an inverted
index of their bytes by position: two fingerprints within four bits agree in
at least four of eight bytes, so they share at least one entry of an index
over chosen triples of byte positions. Those that meet there are counted:
pairs with fewer equal bytes than guaranteed are dropped, the rest compared.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.groups import Forest, components, deal_blocks, neighbours
from gridcast.llm.tables import column, stored, whole_groups

SEED = 42
BYTES = 8
MOST_MEETING = 4096
SHINGLES_AT_ONCE = 100_000


def position_triples() -> list[tuple[int, int, int]]:
    """Triples of the eight byte positions such that any four positions contain one.

    Positions form three circles of neighbours; a triple lies within one
    circle, or takes two positions of a circle and one of the next.
    """
    def chosen(triple) -> bool:
        count = [sum(p % 3 == circle for p in triple) for circle in range(3)]
        return 3 in count or any(count[c] == 2 and count[(c + 1) % 3] == 1 for c in range(3))
    return [t for t in itertools.combinations(range(BYTES), 3) if chosen(t)]


def fingerprint(text: str | None, shingle: int) -> int:
    """The fingerprint of one text: 0 without words, else the majority bits of its shingle hashes."""
    words = (text or "").encode().lower().split()  # bytes: only A-Z change, only ASCII white space splits
    if not words:
        return 0
    line = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    ends = np.cumsum(lengths) - 1
    starts = (ends - lengths + 1)[: max(1, len(words) - shingle + 1)].tolist()
    ends = ends[min(shingle, len(words)) - 1:].tolist()
    votes, digest = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for at in range(0, len(starts), SHINGLES_AT_ONCE):
        part = slice(at, at + SHINGLES_AT_ONCE)
        hashes = np.array([digest(line[a:b], SEED) for a, b in zip(starts[part], ends[part])], np.uint64)
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, BYTES), axis=1, bitorder="little").sum(0, dtype=np.int64)
    bits = np.packbits(2 * votes > len(starts), bitorder="little")
    return int(bits.view(np.uint64)[0])


def _fingerprints(shingle: int):
    def run(batches):
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle) for t in batch["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(found.view(np.int64))], ["id", "bits"])
    return run


def _link_within_postings(most_bits: int):
    equal_bytes = BYTES - most_bits

    def run(batches):
        keys = ["triple", "value", "low_block", "high_block"]
        for table in whole_groups(batches, keys):
            codes = [column(table, k).to_numpy() for k in keys]
            group = np.append(0, np.cumsum(np.any([c[1:] != c[:-1] for c in codes], 0)))
            bits = column(table, "bits").to_numpy()
            forest = Forest(len(bits))
            for a, b in neighbours(group, column(table, "own_block").to_numpy(), codes[2], codes[3]):
                differ = bits[a] ^ bits[b]
                tally = (differ.view(np.uint8).reshape(-1, BYTES) == 0).sum(1)
                a, b, differ = (x[tally >= equal_bytes] for x in (a, b, differ))
                near = np.bitwise_count(differ.view(np.uint64)) <= most_bits
                forest.join(a[near], b[near])
            rows, roots = forest.edges()
            yield pa.RecordBatch.from_arrays([pa.array(bits[rows]), pa.array(bits[roots])], ["a", "b"])
    return run


def group_by_fingerprint(documents: DataFrame, shingle: int = 4, most_bits: int = 4,
                         id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents whose fingerprints are chained by differences of at most `most_bits` bits.

    Returns one row per input row: the id, fingerprint (16 hex digits) and
    component_id, the smallest id in its group. Words are runs of anything
    but ASCII white space, with A-Z lower-cased; shingles count as often as
    they occur; a text with fewer words than a shingle is one shingle. Null,
    empty and blank texts have fingerprint zero and link like any other.
    most_bits may be at most 4. Other columns of the input are ignored, rows
    that repeat an id are grouped like others, and an empty table gives an
    empty result.
    """
    if not 0 <= most_bits <= BYTES // 2:
        raise ValueError("most_bits must lie between 0 and 4")
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    marked = stored(texts.mapInArrow(_fingerprints(shingle), "id long, bits long"), "fingerprints")
    distinct = marked.groupBy("bits").agg(F.min("id").alias("first_id"))
    triples = position_triples()

    def byte(position: int):
        return F.shiftrightunsigned("bits", 8 * position).bitwiseAND(F.lit(255))

    postings = distinct.select("bits", F.posexplode(F.array(*[
        byte(p) * 65536 + byte(q) * 256 + byte(r) for p, q, r in triples])).alias("triple", "value"))
    met = deal_blocks(postings, ["triple", "value"], "bits", MOST_MEETING)
    order = ["triple", "value", "low_block", "high_block"]
    links = (met.repartition(*order).sortWithinPartitions(*order)
             .mapInArrow(_link_within_postings(most_bits), "a long, b long"))
    joined = distinct.join(components(links), F.col("bits") == F.col("node"), "left").select(
        "bits", "first_id", F.coalesce("component", "bits").alias("component"))
    smallest = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    known = joined.join(smallest, "component").select("bits", "component_id")
    return marked.join(known, "bits", "left").select(
        F.col("id").alias(id_column), F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_per_group(documents: DataFrame, shingle: int = 4, most_bits: int = 4) -> DataFrame:
    """The documents whose id is the smallest of their group; columns stay as they are."""
    groups = group_by_fingerprint(documents, shingle, most_bits)
    kept = groups.where(F.col("doc_id") == F.col("component_id")).select("doc_id").distinct()
    return documents.join(kept, "doc_id", "left_semi")
