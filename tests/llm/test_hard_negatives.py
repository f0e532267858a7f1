"""Hard negatives against a search through all rows."""

import numpy as np

from gridcast.llm import hard_negatives
from gridcast.llm.hard_negatives import Walk, mine_hard_negatives

SCHEMA = "id long, label int, vector array<long>, score int, rank string"


def plain_search(rows, is_anchor):
    usable = [r for r in rows if None not in r[:3] and None not in r[2]]
    found = []
    for anchor, label, vector in (r[:3] for r in usable if is_anchor(r[0])):
        scored = sorted((-sum(x * y for x, y in zip(vector, r[2])), r[0], r[1]) for r in usable
                        if r[0] != anchor and len(r[2]) == len(vector))
        for least, positive, _ in [s for s in scored if s[2] == label][:5]:
            fits = [s for s in scored if s[2] != label and -30 * least <= -100 * s[0] <= -90 * least][:10]
            found += [(anchor, positive, i, s[1], -least, -s[0]) for i, s in enumerate(fits, 1)]
    return sorted(found)


def some_rows():
    draw = np.random.default_rng(3)
    middles = draw.normal(size=(6, 12)) * 200
    rows = [(i, int(draw.integers(0, 3)), np.floor(middles[i % 6] + 90 * draw.normal(size=12)).astype(int).tolist()) for i in range(700)]
    copy = rows[10][2]
    rows += [(1000 + i, i % 2, copy) for i in range(60)]  # many equal scores
    rows += [(2000, None, copy), (2001, 1, None), (2002, 1, [None] + copy[1:]), (2003, 1, [0] * 12), (2004, 2, copy[:5]),
             (2005, 1, copy[:5]), (2006, 1, []), (2007, 2, []), (None, 1, copy)]
    return rows


def test_negatives_equal_a_search_through_all_rows(spark, monkeypatch):
    rows = some_rows()
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA)
    expected = plain_search(rows, lambda i: i % 10 == 0 or i > 2000)
    assert len(expected) > 2000
    assert sorted(map(tuple, mine_hard_negatives(table, "id % 10 = 0 or id > 2000").collect())) == expected
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", 20)
    assert sorted(map(tuple, mine_hard_negatives(table, "id % 10 = 0 or id > 2000").collect())) == expected
    assert mine_hard_negatives(table.limit(0), "id = 1").count() == 0
    assert mine_hard_negatives(table, "id = -1").count() == 0


def test_a_walk_ends_early_and_misses_nothing():
    draw = np.random.default_rng(4)
    members = np.floor(300 + 10 * draw.normal(size=(8, 16)))
    candidates = np.floor(300 * draw.normal(size=(50_000, 16)) + 200)
    walk = Walk(members, np.arange(8), np.stack((np.arange(8), np.full(8, -2 ** 53), np.full(8, 2 ** 53)), 1), 10)
    taken = walk.over(candidates, np.arange(100, 50_100))
    assert taken < 0.2 * 8 * 50_000
    for member in range(8):
        scores = candidates @ members[member]
        best = np.lexsort((np.arange(50_000), -scores))[:10] + 100
        assert walk.found[2, walk.found[0] == member].tolist() == best.tolist()
