"""Hard negatives against a plain search over all pairs, on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from aqtraffic.llm import negatives

SCHEMA = "vec_id long, embedding array<float>, label int, own string"


def plain(rows, anchors, k, percent):
    rows = sorted({(i, label, tuple(np.floor(np.array(v + [0.0] * (4 - len(v))) * 256).astype(int).tolist())) for i, v, label, _ in rows
                   if label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)})
    found = []
    for a in rows:
        if a[0] in anchors:
            scored = sorted((-sum(x * y for x, y in zip(a[2], r[2])), r[0], r[1], r[2]) for r in rows if r[0] != a[0])
            for p in [r for r in scored if r[2] == a[1]][:k]:
                fits = [r for r in scored if r[2] != a[1] and -percent * p[0] <= -100 * r[0] <= -100 * p[0]][:k]
                found += [(a[0], p[1], n + 1, r[1], -p[0], -r[0]) for n, r in enumerate(fits)]
    return sorted(found)


@pytest.mark.parametrize("leaf, crowd", [(10_000, 8192), (20, 7)])
def test_hard_negatives(spark, monkeypatch, leaf, crowd):
    monkeypatch.setattr(negatives, "CROWD", crowd)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(6, 4))
    rows = [(i, (centres[i % 6] + rng.normal(size=4) * 0.4).tolist(), int(rng.integers(3)), "x") for i in range(300)]
    rows += [(1000 + i, [1.0, 0.5, 0.0, 0.25], i % 2, "copy") for i in range(60)]  # many equal vectors
    rows += [(0, *rows[0][1:]), (10, [0.5, 0.5, 0.5, 0.5], 1, "same id"), (2000, None, 1, ""), (2001, [1.0, None], 1, ""), (2002, [float("nan")], 1, ""), (2003, [1.0], None, ""), (2004, [1.0], 2, "short"), (2005, [1.0] * 4, 9, "alone")]
    frame = spark.createDataFrame(rows, SCHEMA).repartition(3)
    anchors = {0, 10, 20, 30, 1000, 2004, 2005}
    found = negatives.hard_negatives(frame, F.col("id").isin(*anchors), positives=4, negatives=4, least_percent=70, leaf=leaf)
    assert sorted(map(tuple, found.collect())) == plain(rows, anchors, 4, 70)
    assert negatives.hard_negatives(frame.limit(0), F.col("id") == 0).count() == 0


def test_subtrees_are_left_out():
    rng = np.random.default_rng(2)
    points = np.repeat(rng.normal(size=(40, 5)) * 50, 50, axis=0) + rng.normal(size=(2000, 5))
    tree = negatives.Tree(points[rng.permutation(2000)[:500]], 2000, leaf=60)
    leaves = tree.place(points, learn=True)
    asked, inner, outer = points[::100], np.full(20, 1.0), np.full(20, 6.0)
    point, leaf = tree.meeting(asked, inner, outer)
    met = set(zip(point.tolist(), leaf.tolist()))
    far = np.sqrt(((asked[:, None] - points) ** 2).sum(2))
    needed = {(q, leaves[x]) for q, x in zip(*np.nonzero((far >= 1) & (far <= 6)))}
    assert needed <= met and len(met) < 20 * tree.leaves / 3
