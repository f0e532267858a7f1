"""Fingerprints and their groups against plain Python."""

import itertools
import random

import xxhash

from gridcast.llm.fingerprints import group_by_fingerprint, keep_one_per_group, position_triples


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    group = {i: i for i in prints}
    for _ in prints:
        for i, j in itertools.combinations(prints, 2):
            if (prints[i] ^ prints[j]).bit_count() <= 4:
                group[i] = group[j] = min(group[i], group[j])
    return group


def test_any_four_equal_bytes_share_a_triple():
    triples = [set(t) for t in position_triples()]
    assert all(any(t <= set(four) for t in triples) for four in itertools.combinations(range(8), 4))
    assert len(triples) == 20


def test_groups_equal_a_comparison_of_all_pairs(spark):
    draw = random.Random(3)
    words = ["Alpha", "beta", "Gämma", "delta", "eta", "theta", "iota", "kappa"]
    texts = {i: " ".join(draw.choices(words, k=draw.randint(1, 9))) for i in range(60)}
    long = draw.choices([f"w{i}" for i in range(900)], k=2500)
    for i in range(60, 75):
        long[draw.randrange(2500)] = "changed"
        texts[i] = "\n".join(" ".join(long[k:k + 20]) for k in range(0, 2500, 20))
    texts |= {80: None, 81: "", 82: " \t\n", 83: texts[5], 84: texts[5].upper().replace("Ä", "ä"), 85: "a b"}
    table = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, component long")
    found = {r.doc_id: r for r in group_by_fingerprint(table).collect()}
    prints = {i: plain_fingerprint(t) for i, t in texts.items()}
    assert {i: r.fingerprint for i, r in found.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {i: r.component_id for i, r in found.items()} == plain_groups(prints)
    kept = keep_one_per_group(table)
    assert kept.columns == table.columns
    assert {r.doc_id for r in kept.collect()} == set(plain_groups(prints).values())


def test_empty_table(spark):
    assert group_by_fingerprint(spark.createDataFrame([], "doc_id long, text string")).count() == 0
