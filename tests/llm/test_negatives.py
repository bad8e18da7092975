"""Hard negatives against a search through all rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from touchcredit.llm import negatives

SCHEMA = "vec_id long, embedding array<double>, label int, anchor_key int"


@pytest.mark.parametrize("width, reach", [(1, 1 << 27), (64, 300), (700, 1 << 20), (3000, 90000)])
def test_scores_are_exact(width, reach):
    rng = np.random.default_rng(width)
    left, right = (rng.integers(-reach, reach + 1, (n, width)) for n in (5, 9))
    left[0], right[0], right[1] = reach, reach, -reach
    scores = np.concatenate([s for _, s in negatives.exact_scores(left, right)])
    assert (scores == left @ right.T).all()


def search(rows, least, most):
    """Expected rows for anchors whose id ends in 0, three positives and four negatives each."""
    rows = [(i, label, np.floor(8 * np.array(v))) for i, v, label, _ in rows
            if None not in (i, v, label) and None not in v and np.isfinite(v).all()]
    for anchor, own, v in rows:
        if anchor % 10 == 0:
            ranked = sorted((-int(v @ w), i, label) for i, label, w in rows)
            for score, positive, _ in [r for r in ranked if r[2] == own and r[1] != anchor][:3]:
                hard = [r for r in ranked if r[2] != own and -least * score <= -100 * r[0] <= -most * score][:4]
                yield from ((anchor, positive, n + 1, r[1], -score, -r[0]) for n, r in enumerate(hard))


def test_negatives_equal_a_full_search(spark, monkeypatch):
    rng = np.random.default_rng(5)
    rows = [(i, rng.normal(0.3, 1, 6).round(1).tolist(), int(rng.integers(0, 3)), 1) for i in range(300)]
    same = rows[0][1]
    rows += [(300 + i, same, i % 2, 1) for i in range(80)]
    rows += [(501, None, 1, None), (510, same, None, None), (None, same, 1, None), (520, [1.0, None, 2.0, 0.0, 0.0, 0.0], 1, None),
             (530, [float("nan")] * 6, 1, None), (540, [float("inf")] * 6, 2, None)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    expected = sorted(search(rows, 30, 90))
    for tile_rows, tile_anchors in ((32768, 16384), (50, 20)):
        monkeypatch.setattr(negatives, "TILE_ROWS", tile_rows)
        monkeypatch.setattr(negatives, "TILE_ANCHORS", tile_anchors)
        found = negatives.mine_hard_negatives(df, F.col("vec_id") % 10 == 0, positives=3, negatives=4, scale=8.0)
        assert sorted(tuple(r) for r in found.collect()) == expected != []


def test_odd_vectors(spark):
    rows = [(0, [1.0, 1.0], 1, 0), (0, [1.0, 1.0], 1, 0), (1, [2.0], 1, 0), (2, [1.0], 2, 0), (3, [], 2, 0), (4, [1e30], 2, 0)]
    df = spark.createDataFrame(rows, SCHEMA)
    found = negatives.mine_hard_negatives(df, F.col("vec_id") == 0, scale=10.0)
    assert [tuple(r) for r in found.collect()] == [(0, 1, 1, 2, 200, 100)]
    assert negatives.mine_hard_negatives(df.limit(0), F.col("vec_id") == 0).count() == 0
