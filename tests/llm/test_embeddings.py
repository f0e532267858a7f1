"""Near-duplicate vectors against a comparison of all pairs."""

import numpy as np

from gridcast.llm.embeddings import link_embeddings

SCHEMA = "vec_id long, embedding array<float>, label int, size string, bucket int"


def brute_force(rows, least=0.93):
    n = len(rows)
    near = np.zeros((n, n), bool)
    for i, (_, a, la, *_r) in enumerate(rows):
        for j, (_, b, lb, *_r) in enumerate(rows):
            if i != j and la is not None and la == lb and a and b and len(a) == len(b) and None not in a and None not in b:
                x, y = np.array(a, np.float32).astype(float), np.array(b, np.float32).astype(float)
                if np.isfinite(x).all() and np.isfinite(y).all() and x.any() and y.any():
                    near[i, j] = x @ y / np.sqrt((x @ x) * (y @ y)) >= least
    reach = near | np.eye(n, dtype=bool)
    for _ in range(8):
        reach = (reach.astype(int) @ reach.astype(int)) > 0
    ids = np.array([r[0] for r in rows])
    return sorted((int(ids[i]), int(near[i].sum()), int(ids[reach[i]].min())) for i in range(n))


def test_links_equal_a_comparison_of_all_pairs(spark):
    draw = np.random.default_rng(5)
    rows = []
    for group in range(12):
        centre = draw.normal(size=24)
        for _ in range(int(draw.integers(1, 9))):
            rows.append((len(rows), (centre + 0.1 * draw.normal(size=24)).tolist(), group % 3))
    copy = rows[3][1]
    rows += [(100 + i, copy, rows[3][2]) for i in range(4)] + [(110, (2 * np.array(copy)).tolist(), rows[3][2])]
    rows += [(120, None, 1), (121, [], 1), (122, [0.0] * 24, 1), (123, [float("nan")] * 24, 1), (124, copy, None),
             (125, [None] + copy[1:], rows[3][2]), (126, copy[:7], rows[3][2]), (127, copy[:7], rows[3][2]),
             (128, [float("inf")] + copy[1:], rows[3][2])]
    table = spark.createDataFrame([(*r, "x", 7) for r in rows], SCHEMA)
    found = link_embeddings(table).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in found) == brute_force(rows)
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)


def test_large_group_is_dealt_out_and_counted_once(spark, monkeypatch):
    monkeypatch.setattr("gridcast.llm.embeddings.MOST_MEETING", 20)
    draw = np.random.default_rng(6)
    centre = draw.normal(size=16)
    rows = [(i, (centre + 0.02 * draw.normal(size=16)).tolist(), 0) for i in range(150)]
    found = link_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()
    assert {(r.n_links, r.component_id) for r in found} == {(149, 0)}


def test_empty_table(spark):
    assert link_embeddings(spark.createDataFrame([], SCHEMA)).count() == 0
