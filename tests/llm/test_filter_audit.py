"""The filter audit against a plain count over all orders, and its tries against dictionaries."""

import itertools
import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from gridcast.llm import filter_audit
from gridcast.llm.filter_audit import TextTrie, audit_filters, crowded_prefixes, first_copies

COLUMNS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def plain_audit(rows, labels):
    """rows: (doc_id, text, source); labels: {doc_id: (quality, toxic)}."""
    fails = []
    for doc_id, text, source in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        found = {"A"} if len(words) < 50 else set()
        found |= {"B"} if 100 * len(set(words)) < 65 * len(words) else set()
        found |= {"C"} if 100 * len(re.findall("[A-Z]", text)) > 5 * len(text) else set()
        found |= {"D"} if re.search(r"[#$%&*|]", text) else set()
        if doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, t, _ in rows):
            found.add("E")
        fails.append((doc_id, source or "", found))
    out = defaultdict(lambda: dict.fromkeys(COLUMNS, 0))
    shapley = defaultdict(int)
    for order in itertools.permutations("ABCDE"):
        for doc_id, part, found in fails:
            quality, toxic = labels.get(doc_id, (None, None))
            gone = False
            for step, letter in enumerate(order, 1):
                row = out[part, "".join(order), step]
                here = letter in found and not gone
                row["removed"] += here
                row["redundant"] += letter in found and gone
                row["unique_fails"] += found == {letter}
                row["good_lost"] += here and quality == 1
                row["toxic_lost"] += here and toxic == 1
                shapley[part, letter] += here
                gone |= letter in found
                row["kept"] += not gone
    for (part, order, step), row in out.items():
        row["shapley"] = shapley[part, order[step - 1]]
    return {key: tuple(row[c] for c in COLUMNS) for key, row in out.items()}


def some_documents():
    draw = random.Random(4)
    texts = [" ".join(draw.choice(["The", "aß", "b", "#", "É", "cd"] + [f"w{i}" for i in range(90)])
                      for _ in range(draw.choice((3, 49, 50, 80)))) for _ in range(40)]
    texts += [None, "", " ", "A" * 50_000, " ".join(f"x{i}" for i in range(20_000)), "a\tb c\x0bd"]
    rows = [(i, draw.choice(texts), draw.choice(["web", "books", None])) for i in range(150)]
    return rows + [(7, rows[7][1], "web"), (None, rows[9][1], "web"), (None, None, None)]


def test_audit_equals_a_plain_count(spark):
    rows = some_documents()
    labels = {i: (i % 2, int(i % 5 == 0)) for i in range(0, 150, 3)} | {1: (None, 1)}
    documents = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, source string, part int, fails string")
    known = spark.createDataFrame([(i, *v) for i, v in labels.items()] + [(None, 1, 1)], "doc_id long, quality int, toxic int")
    found = audit_filters(documents, known).collect()
    assert {(r.part, r.filter_order, r.step): tuple(r[c] for c in COLUMNS) for r in found} == plain_audit(rows, labels)
    assert audit_filters(documents.limit(0), known).count() == 0
    assert audit_filters(documents, known.limit(0)).count() == len(found)


def test_texts_with_long_common_beginnings_are_dealt_out(spark):
    start = "the same beginning for all " * 40
    rows = [(i, start + ("" if i % 50 == 0 else f"{i % 50} " * (i % 7))) for i in range(300)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    lengths = [length for length, _ in crowded_prefixes(
        texts.selectExpr("doc_id", "cast(text as binary) text", "xxhash64(text) version"), 5_000)]
    assert lengths == [16, 64, 256, 1024]
    expected = {}
    for i, text in rows:
        expected.setdefault(text, i)
    assert sorted(r.doc_id for r in first_copies(texts, 5_000).collect()) == sorted(expected.values())


def test_no_task_gets_all_texts_of_a_common_beginning(spark):
    # The texts differ after 100 bytes, between two of the lengths at which beginnings are compared.
    rows = [(i, "x" * 100 + f" {i} " + "y" * 50) for i in range(400)]
    texts = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("doc_id", "cast(text as binary) text", "xxhash64(text) version")
    sizes = [r["count"] for r in filter_audit._dealt_out(texts, 5_000).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == len(rows) and max(sizes) < len(rows) / 4


def test_trie_keeps_the_smallest_entry_of_each_text(monkeypatch):
    draw = random.Random(5)
    trie, plain = TextTrie(), {}
    for _ in range(5_000):
        text = bytes(draw.choices(b"ab", k=draw.randint(0, 12))) * draw.randint(1, 3)
        entry = (draw.randint(0, 10 ** 6), 0)
        trie.insert(text, entry)
        plain[text] = min(entry, plain.get(text, entry))
    assert sorted(trie.entries()) == sorted(plain.values())
    assert filter_audit._shared(b"abcd", b"xxabce", 2) == 3
