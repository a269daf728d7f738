"""Hard negatives against a loop over all pairs. The vectors are made up."""

import math

import numpy as np
import pytest

from tessera.llm import negatives


def by_loops(rows, every, positives=5, wanted=3):
    rows = [(i, label, np.array([math.floor(256 * float(np.float32(x))) for x in vector])) for i, label, vector in rows]
    out = []
    for anchor, label, vector in rows:
        if anchor % every:
            continue
        scored = sorted((-int(vector @ other), i, kind) for i, kind, other in rows if i != anchor)
        for negated, positive, _ in [row for row in scored if row[2] == label][:positives]:
            p = -negated
            hard = [(i, -n) for n, i, kind in scored if kind != label and 50 * p <= -100 * n <= 95 * p][:wanted]
            out += [(anchor, positive, rank, i, p, score) for rank, (i, score) in enumerate(hard, 1)]
    return sorted(out)


@pytest.mark.parametrize("scale, dim", [(1.0, 5), (900.0, 8)])
def test_equals_all_pairs(spark, monkeypatch, scale, dim):
    for name, value in {"BLOCK": 16, "PART": 2, "PACK": 4, "CELLS": 100}.items():
        monkeypatch.setattr(negatives, name, value)
    chance = np.random.default_rng(3)
    vectors = chance.normal(size=(400, dim)).round(1) * scale  # coarse, so that scores tie
    vectors[50:90] = vectors[50]
    rows = [(int(i) * 5, int(chance.integers(3)), vector.tolist()) for i, vector in enumerate(vectors)]
    df = spark.createDataFrame(rows, "vec_id int, label int, embedding array<float>").repartition(3)
    found = negatives.mine(df, every=50).collect()
    assert sorted(map(tuple, found)) == by_loops(rows, 50) and len(found) > 100


def test_odd_rows(spark):
    """Rows without an id, a label or a whole vector take no part; a repeated id counts once."""
    nan, inf = math.nan, math.inf
    rows = [
        (0, 1, [1.0, 0.0]), (0, 1, [1.0, 0.0]), (1, 1, [1.0]), (2, 2, [0.7, 9.0]), (3, None, [0.8, 0.0]), (None, 2, [0.8, 0.0]),
        (4, 2, None), (5, 2, [0.8, None]), (6, 2, [0.8, nan]), (7, 2, [0.8, inf]), (8, 3, [0.99, 0.0]), (9, 3, []),
    ]
    schema = "vec_id long, label int, embedding array<float>, score string"
    rows = [(*row, "x") for row in rows]
    found = negatives.mine(spark.createDataFrame(rows, schema)).collect()
    assert [tuple(row) for row in found] == [(0, 1, 1, 2, 65536, 256 * 179)]
    assert negatives.mine(spark.createDataFrame([], schema)).count() == 0
    assert negatives.mine(spark.createDataFrame([(0, 1, [1.0], "x")], schema)).count() == 0


def test_bounds_hold_and_the_curve_keeps_neighbours():
    chance = np.random.default_rng(4)
    vectors, anchors = chance.integers(-50, 50, (30, 6)), chance.integers(-50, 50, (10, 6))
    least, most = negatives.score_bounds(anchors, vectors.min(axis=0)[None], vectors.max(axis=0)[None])
    scores = anchors @ vectors.T
    assert (least <= scores).all() and (scores <= most).all()
    cells = np.array([(x, y, z) for x in range(8) for y in range(8) for z in range(8)])
    keys = negatives.hilbert_keys(cells, 3)
    path = cells[sorted(range(len(cells)), key=keys.__getitem__)]
    assert len(set(keys)) == 512 and (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()
