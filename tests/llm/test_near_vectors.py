"""Vector links against all pairs."""

import numpy as np

from lumicat.llm.near_vectors import audit, near_duplicate_vectors
from tests.llm.test_duplicates import reachable

SCHEMA = "vec_id long, embedding array<float>, label int, node int, root string, vector string"


def test_links_match_all_pairs(spark):
    rng = np.random.default_rng(1)
    base = rng.standard_normal((300, 16))
    copies = np.repeat(base[:30], rng.integers(1, 40, 30), axis=0)
    near = copies + rng.standard_normal(copies.shape) * 0.06
    vectors = np.concatenate([base, near, base[40:50]]).astype(np.float32)
    rows = [(i, v.tolist(), i % 3 if i < 300 else int(rng.integers(2))) for i, v in enumerate(vectors)]
    n = len(rows)
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [1.0, 2.0]]
    rows += [(n + i, v, 1) for i, v in enumerate(odd)] + [(n + 10, rows[0][1], None), (n + 11, rows[0][1], None)]
    unit = vectors.astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows[:n]])
    linked = (unit @ unit.T >= 0.98) & (label[:, None] == label) & ~np.eye(n, dtype=bool)
    root = reachable([r[0] for r in rows], np.argwhere(linked).tolist())
    table = spark.createDataFrame([(*r, 1, "x", "y") for r in rows], SCHEMA)
    got = {r.vec_id: r for r in near_duplicate_vectors(table, part_rows=50).collect()}
    assert len(got) == len(rows)
    for i, _, _ in rows:
        links = int(linked[i].sum()) if i < n else 0
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (links, root[i], root[i] == i)


def test_tight_groups_linked_with_each_other_are_one(spark):
    rng = np.random.default_rng(4)
    left, right = np.eye(16)[0], np.eye(16)[0] + 0.17 * np.eye(16)[1]
    vectors = np.repeat([left, right], 20, axis=0) + rng.standard_normal((40, 16)) * 1e-4
    table = spark.createDataFrame([(i, v.tolist(), 0, 1, "x", "y") for i, v in enumerate(vectors)], SCHEMA)
    assert {(r.n_links, r.component_id) for r in near_duplicate_vectors(table).collect()} == {(39, 0)}


def test_audit_sees_small_groups_beside_a_large_one(spark):
    rows = [(2 * i + j, 1, np.eye(8)[i].tobytes(), 10**6 if i == 0 else 1) for i in range(8) for j in range(2)]
    nodes = spark.createDataFrame(rows, "node long, space long, vector binary, copies long")
    links = spark.createDataFrame([(0, 10**6), (1, 10**6)], "node long, links long")
    assert audit(nodes, links, 0.98) == 1 / 8


def test_empty_table(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
