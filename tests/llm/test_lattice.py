import numpy as np
import pytest
from llm.samples import smallest_reachable

from marquee.llm.lattice import lattice_components, nearest_e8

SCHEMA = "vec_id long, embedding array<float>, label int, n_links string"


def test_nearest_e8_beats_neighbouring_points():
    points = np.random.default_rng(0).normal(0, 2, (500, 8))
    found = nearest_e8(points) / 2
    assert np.all((2 * found) % 2 == (2 * found[:, :1]) % 2) and np.all(found.sum(1) % 2 == 0)
    # The shortest vectors of the lattice lead to all neighbours that could be nearer.
    pairs = [(i, j, a, b) for i in range(8) for j in range(i) for a in (1, -1) for b in (1, -1)]
    steps = np.zeros((len(pairs), 8))
    for row, (i, j, a, b) in zip(steps, pairs):
        row[i], row[j] = a, b
    halves = np.array([[0.5 - (n >> b & 1) for b in range(8)] for n in range(256) if n.bit_count() % 2 == 0])
    away = np.linalg.norm(points - found, axis=1)
    for step in np.concatenate([steps, halves]):
        assert np.all(away <= np.linalg.norm(points - found - step, axis=1) + 1e-9)


@pytest.mark.parametrize("block_rows", [3, 4096])
def test_matches_brute_force(spark, block_rows):
    rng = np.random.default_rng(2)
    centres = rng.normal(0, 1, (12, 64))
    vectors = [centres[rng.integers(12)] + rng.normal(0, rng.uniform(0, 0.14), 64) for _ in range(220)]
    rows = [(i * 7 % 1009, [float(np.float32(x)) for x in v], int(i % 2)) for i, v in enumerate(vectors)]
    rows += [(2000 + i, rows[0][1], rows[0][2]) for i in range(9)] + [(2100, [2 * x for x in rows[0][1]], rows[0][2])]
    odd = [(3000, None, 1), (3001, [0.0] * 64, 1), (3002, [float("nan")] * 64, 1), (3003, rows[0][1], None), (3004, [], 1), (3005, [None] + rows[0][1][1:], 0)]
    found = lattice_components(spark.createDataFrame([(*r, "x") for r in rows + odd], SCHEMA), block_rows=block_rows).collect()
    units = np.array([np.float64(r[1]) / np.linalg.norm(np.float64(r[1])) for r in rows])
    cosines = units @ units.T
    near = [(a, b) for a in range(len(rows)) for b in range(a) if rows[a][2] == rows[b][2] and cosines[a, b] >= 0.98]
    assert len(near) > 300
    ids = [r[0] for r in rows + odd]
    links = [(rows[a][0], rows[b][0]) for a, b in near]
    smallest = smallest_reachable(ids, links)
    number = {i: 0 for i in ids}
    for a, b in links:
        number[a] += 1
        number[b] += 1
    assert {tuple(r) for r in found} == {(i, number[i], smallest[i], smallest[i] == i) for i in ids}
    assert len(found) == len(ids)


def test_empty_table(spark):
    assert lattice_components(spark.createDataFrame([], SCHEMA)).collect() == []
