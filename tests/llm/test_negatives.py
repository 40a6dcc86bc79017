"""Hard negatives against a comparison of everything with everything."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from emberlog.llm import negatives


@pytest.mark.parametrize("bits", [0, 3, 9, 20, 27, 40])
def test_packed_products_are_exact(bits):
    random = np.random.default_rng(bits)
    a, c = random.integers(-(1 << bits), 1 << bits, (7, 5)), random.integers(-(1 << bits), 1 << bits, (23, 5))
    expected = np.clip(a.astype(object) @ c.astype(object).T, -(1 << 56), 1 << 56)
    assert (negatives.packed_products(a, c) == expected).all()
    assert (negatives.packed_products(np.abs(a) + 3, c[:1]) == np.clip((np.abs(a) + 3).astype(object) @ c[:1].astype(object).T, -(1 << 56), 1 << 56)).all()


def plain(rows, is_anchor, k, least, most):
    rows = list({(i, label, tuple(v)) for i, label, v in rows if i is not None and label is not None and v and all(x is not None and np.isfinite(x) for x in v)})
    whole = [np.floor(256 * np.array(v)).astype(int) for _, _, v in rows]
    found = []
    for a, (i, label, v) in enumerate(rows):
        if is_anchor(i):
            scores = [(-int(whole[a] @ w), r[0], r[1]) for b, (r, w) in enumerate(zip(rows, whole)) if a != b and len(w) == len(whole[a])]
            for p, j, _ in sorted(s for s in scores if s[2] == label)[:k]:
                hard = sorted(s for s in scores if s[2] != label and least * -p <= 100 * -s[0] <= most * -p)[:k]
                found += [(i, j, n + 1, h[1], -p, -h[0]) for n, h in enumerate(hard)]
    return sorted(found)


@pytest.mark.parametrize("block, anchors", [(16_384, 4096), (50, 7)])
def test_negatives_equal_a_full_comparison(spark, monkeypatch, block, anchors):
    """Made up for the test: a common label, ties, repeated rows and ids, and vectors that can't take part."""
    monkeypatch.setattr(negatives, "BLOCK", block)
    monkeypatch.setattr(negatives, "ANCHORS", anchors)
    random = np.random.default_rng(3)
    x = random.normal(size=(300, 6)).round(1)
    x[40:60] = x[39]
    rows = [(i, int(random.integers(0, 9)) if i % 3 else 1, v) for i, v in enumerate(x.tolist())]
    rows += [rows[10], rows[20], (30, 2, rows[40][2]), (30, 1, rows[41][2]), (None, 1, rows[0][2]), (400, None, rows[0][2])]
    rows += [(410 + i, 1, v) for i, v in enumerate([None, [], [0.0] * 6, [float("nan")] * 6, [1.0] * 5 + [None], [float("inf")] * 6, [1.0, 2.0], [2.0, 2.0]])]
    rows += [(430, 5, [2.0, 1.0])]
    table = spark.createDataFrame([(*r, "mine") for r in rows], "vec_id long, label int, embedding array<double>, copy string")
    got = negatives.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    expected = plain(rows, lambda i: i % 10 == 0, 5, 80, 100)
    assert len(expected) > 200 and sorted(map(tuple, got)) == expected


def test_edges(spark):
    none = spark.createDataFrame([], "vec_id long, label string, embedding array<float>")
    assert negatives.hard_negatives(none, F.lit(True)).count() == 0
    # Scores that are too large count alike.
    huge = spark.createDataFrame([(1, "a", [1e30]), (2, "a", [1e30]), (3, "b", [1e30]), (4, "b", [1.0])], "vec_id long, label string, embedding array<float>")
    assert [tuple(r)[:4] for r in negatives.hard_negatives(huge, F.col("vec_id") == 1).collect()] == [(1, 2, 1, 3), (1, 2, 2, 4)]
