"""Statistical operators against brute-force Python and numpy over built tables.

The tables are random but seeded, and carry nulls, a dominant label and a
constant column, so the three denominators (all rows, non-null rows, complete
pairs) differ.
"""

import math
import random
from collections import Counter

import numpy as np
import pytest

from catprism.operators import association

N = 600


def make_rows(seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(N):
        a = rnd.choice(["x", "x", "x", "y", "z", None])
        b = a if a is not None and rnd.random() < 0.6 else rnd.choice(["p", "q", None])
        c = rnd.choice(["u", "v"])
        age = None if rnd.random() < 0.1 else rnd.randint(0, 90)
        w = None if rnd.random() < 0.2 else rnd.gauss(0, 1) + (age or 0) * 0.01
        rows.append((i, a, b, c, "k", age, w))
    return rows


SCHEMA = "id int, a string, b string, c string, k string, age int, w double"


@pytest.fixture(scope="module")
def table(spark):
    rows = make_rows()
    return rows, spark.createDataFrame(rows, SCHEMA).repartition(5)


def contingency(rows, i, j):
    cells = Counter((r[i], r[j]) for r in rows if r[i] is not None and r[j] is not None)
    ra = sorted({k[0] for k in cells})
    cb = sorted({k[1] for k in cells})
    return np.array([[cells.get((x, y), 0) for y in cb] for x in ra], dtype=float)


def chi2_of(obs, correction=True):
    n = obs.sum()
    exp = np.outer(obs.sum(1), obs.sum(0)) / n
    dof = (obs.shape[0] - 1) * (obs.shape[1] - 1)
    d = np.abs(obs - exp)
    if correction and dof == 1:
        d = np.maximum(d - 0.5, 0.0)
    return float((d * d / exp).sum()), dof, n


def sf(x, dof):
    """Chi-square survival function in closed form for whole degrees of freedom."""
    if dof % 2 == 0:
        term, total = 1.0, 1.0
        for k in range(1, dof // 2):
            term *= (x / 2) / k
            total += term
        return math.exp(-x / 2) * total
    total, term = 0.0, math.sqrt(2 * x / math.pi) * math.exp(-x / 2)
    for k in range(1, (dof - 1) // 2 + 1):
        total += term
        term *= x / (2 * k + 1)
    return math.erfc(math.sqrt(x / 2)) + total


def test_chi_square_test_with_and_without_yates(table):
    rows, df = table
    for (i, j, a, b) in [(1, 3, "a", "c"), (2, 3, "b", "c"), (1, 2, "a", "b")]:
        for corr in (True, False):
            got = association.chi_square_test(df, a, b, corr).first()
            chi2, dof, n = chi2_of(contingency(rows, i, j), corr)
            assert got["n"] == n and got["dof"] == dof
            assert got["chi2"] == pytest.approx(chi2, rel=1e-9)
            assert got["p_value"] == pytest.approx(sf(chi2, dof), rel=1e-6, abs=1e-12)


def test_cramers_v_matrix_is_symmetric_bounded_and_exact(table):
    rows, df = table
    v = {(r["col_a"], r["col_b"]): r["v"]
         for r in association.cramers_v_matrix(df, ["a", "b", "c", "k"]).collect()}
    assert {k for k in v} == {(x, y) for x in "abc" for y in "abc"}
    for (x, y), val in v.items():
        assert 0.0 <= val <= 1.0 + 1e-12
        assert val == pytest.approx(v[(y, x)], abs=1e-12)
    idx = {"a": 1, "b": 2, "c": 3}
    for x, y in [("a", "b"), ("a", "c"), ("b", "c")]:
        obs = contingency(rows, idx[x], idx[y])
        chi2, _, _ = chi2_of(obs)
        want = math.sqrt(chi2 / (N * (min(obs.shape) - 1)))
        assert v[(x, y)] == pytest.approx(want, rel=1e-9)
