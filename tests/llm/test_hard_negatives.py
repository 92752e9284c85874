"""Hard negatives against direct comparison of all rows."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from catprism.llm import hard_negatives


def direct(rows, is_anchor, positives=5, negatives=3, window=(50, 95)):
    known = {}
    for i, label, vector in rows:
        if None not in (i, label, vector) and all(x is not None and math.isfinite(x) for x in vector):
            scaled = [math.floor(256 * x) for x in vector]
            if math.hypot(*scaled) < 2**28:
                known[i] = min(known.get(i, (label, vector, scaled)), (label, vector, scaled))
    score = lambda a, b: sum(x * y for x, y in zip(known[a][2], known[b][2]))
    out = []
    for a in filter(is_anchor, known):
        near = sorted((-score(a, i), i) for i in known if i != a and known[i][0] == known[a][0])[:positives]
        others = sorted((-score(a, i), i) for i in known if known[i][0] != known[a][0])
        for s, p in near:
            hard = [(-t, i) for t, i in others if window[0] * -s <= 100 * -t <= window[1] * -s][:negatives]
            out += [(a, p, r + 1, i, -s, t) for r, (t, i) in enumerate(hard)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors: clusters, copies, long and short ones, and rows that can't take part."""
    rng = random.Random(4)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(8)]
    near = lambda c, size: [size * (x + rng.gauss(0, 0.3)) for x in c]
    rows = [(i, rng.randrange(4), near(rng.choice(centres), rng.choice([0.2, 1, 1, 5]))) for i in range(400)]
    rows += [(i, i % 3, list(centres[0])) for i in range(400, 470)]
    rows += [(480, 1, [0.0] * 6), (481, 1, []), (482, 2, [1.0]), (483, None, centres[0]), (484, 1, None), (485, 1, [None, 1.0]), (486, 1, [math.nan]), (487, 1, [math.inf])]
    rows += [(None, 1, centres[0]), (3, 3, centres[1]), (490, 1, [1e30]), (491, 2, [9e5, 1.0]), (492, 3, [8.5e5, -3e5]), (493, 2, [8e5]), rows[5], (500, 77, centres[2])]
    return rows


def test_hard_negatives_equal_direct_comparison(spark, rows, monkeypatch):
    table = spark.createDataFrame([(*row, 0) for row in rows], "id long, label int, vector array<double>, rank int")
    expected = direct(rows, lambda i: i % 9 == 0 or i >= 480)
    got = hard_negatives.hard_negatives(table, (F.col("id") % 9 == 0) | (F.col("id") >= 480))
    assert sorted(map(tuple, got.collect())) == expected and len(expected) > 200
    monkeypatch.setattr(hard_negatives, "ANCHOR_BYTES", 500)
    few = hard_negatives.hard_negatives(table, F.col("id") % 9 == 0, 2, 1, (0, 100))
    assert sorted(map(tuple, few.collect())) == direct(rows, lambda i: i % 9 == 0, 2, 1, (0, 100))
    assert hard_negatives.hard_negatives(table.limit(0), F.lit(True)).count() == 0


def test_no_score_lies_outside_its_interval():
    rng = np.random.default_rng(1)
    vectors = np.floor(rng.normal(0, 60, (300, 5)) * rng.choice([0, 1, 9], (300, 1)))
    references = hard_negatives.choose_references(vectors)
    own = hard_negatives.Anchors.__new__(hard_negatives.Anchors)
    own.vectors, own.lengths, own.angles = vectors, hard_negatives._lengths(vectors), hard_negatives.angles(vectors, references)
    pruned = 0
    for start in range(0, 300, 5):
        part = slice(start, start + 5)
        low, high = own.interval(own.angles[part].min(0), own.angles[part].max(0), own.lengths[part].min(), own.lengths[part].max())
        scores = vectors @ vectors[part].T
        assert (scores >= low[:, None]).all() and (scores <= high[:, None]).all()
        pruned += int((high < own.lengths * own.lengths[part].max() * 0.9).sum())
    assert pruned
