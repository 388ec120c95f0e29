"""Hard negatives against a full comparison; all vectors are made up."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from thermaudit.llm import hard_negatives

SCHEMA = "vec_id bigint, embedding array<float>, label int, part string, score double"


def brute(rows, every, positives=5, negatives=3):
    usable = []
    for i, v, label in rows:
        if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            usable.append((i, [max(min(math.floor(256 * float(np.float32(x))), 1 << 27), -(1 << 27)) for x in v], label))
    out = []
    for i, v, label in {(i, tuple(v), label) for i, v, label in usable if i % every == 0}:
        scored = [(-sum(a * b for a, b in zip(v, w)), k, other) for k, w, other in usable if k != i]
        for p, k, _ in sorted(x for x in scored if x[2] == label)[:positives]:
            hard = sorted(x for x in scored if x[2] != label and 50 * -p <= 100 * -x[0] <= 95 * -p)[:negatives]
            out += [(i, k, rank, n, -p, -s) for rank, (s, n, _) in enumerate(hard, 1)]
    return sorted(out)


def made_up_vectors(n=600, width=6, seed=4):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        label = rng.randrange(3)
        rows.append((i, [rng.gauss(0.4 * (k == label), 0.2) for k in range(width)], label))
    rows += [(rows[k][0] + 10_000, rows[k][1], rng.randrange(3)) for k in range(0, 200, 3)]  # equal scores
    odd = [(10, None, 1), (None, [0.1] * width, 1), (20, [0.1] * width, None), (30, [math.nan] * width, 1), (40, [math.inf] + [0.0] * 5, 1)]
    odd += [(50, [None] * width, 0), (70_000, [0.5, 0.5], 0), (80_000, [], 1), (90_000, [0.0] * width, 2), rows[3], rows[3], rows[20]]
    return rows + odd


@pytest.mark.parametrize("task_rows", [hard_negatives.TASK_ROWS, 25])
def test_negatives_equal_those_of_a_full_comparison(spark, task_rows):
    rows = made_up_vectors()
    frame = spark.createDataFrame([(*r, "x", 0.5) for r in rows], SCHEMA).repartition(3)
    got = hard_negatives.hard_negatives(frame, F.col("vec_id") % 10 == 0, task_rows=task_rows)
    expected = brute(rows, 10)
    assert len(expected) > 300
    assert sorted(map(tuple, got.collect())) == expected


def test_odd_tables(spark):
    def mined(rows):
        return hard_negatives.hard_negatives(spark.createDataFrame([(*r, "x", 0.5) for r in rows], SCHEMA), F.col("vec_id") % 10 == 0)

    assert mined([]).count() == 0
    assert mined([(1, [0.5], 1), (2, [0.4], 2)]).count() == 0  # no anchor
    huge = [(0, [3e38, 1.0], 1), (1, [3e38, 2.0], 1), (2, [2e5, 0.5], 2)]
    assert sorted(map(tuple, mined(huge).collect())) == brute(huge, 10)


def test_search_skips_boxes_that_cannot_matter():
    rng = np.random.default_rng(3)
    centres = rng.normal(0, 80, (40, 8))
    points = np.floor(np.repeat(centres, 200, axis=0) + rng.normal(0, 5, (8000, 8)))
    labels = np.repeat(np.arange(40) % 4, 200)
    tree = hard_negatives.pack(points, np.arange(8000), labels)
    opened = []

    class Counted(np.ndarray):
        def __getitem__(self, key):
            opened.append(key)
            return np.asarray(self)[key]

    counted = tree._replace(points=tree.points.view(Counted))
    for i in range(0, 8000, 1000):
        scores = (points @ points[i]).astype(int)
        near = hard_negatives.best_in_ranges(counted, points[i], i, labels[i], True, [(-(1 << 62), 1 << 62)], 5)
        assert near == [sorted((-s, k) for k, s in enumerate(scores.tolist()) if k != i and labels[k] == labels[i])[:5]]
    assert len(opened) < 8 * len(tree.boxes[0]) / 4


def test_anchors_meet_a_leaf_together():
    rng = np.random.default_rng(5)
    points = np.floor(rng.normal(0, 80, (1000, 16)))
    labels = rng.integers(0, 3, 1000)
    tree = hard_negatives.pack(points, np.arange(1000), labels)
    opened = []

    class Counted(np.ndarray):
        def __getitem__(self, key):
            opened.append(key)
            return np.asarray(self)[key]

    asks = np.arange(0, 1000, 5)
    least, greatest = np.full((200, 1), -1e9), np.full((200, 1), 1e9)
    found = hard_negatives.search(tree._replace(points=tree.points.view(Counted)), points[asks], asks, labels[asks], False, least, greatest, 3)
    assert len(opened) <= len(tree.boxes[0])
    scores = points[asks] @ points.T
    for row, i in enumerate(asks.tolist()):
        expected = sorted((-s, k) for k, s in enumerate(scores[row].tolist()) if labels[k] != labels[i])[:3]
        assert list(zip((-found.score[found.anchor == row]).tolist(), found.id[found.anchor == row].tolist())) == expected
