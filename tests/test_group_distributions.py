"""Per-group histogram and within-group entropy against direct computations on
the collected case table, including the odd tables with null groups and values."""

import math
from collections import Counter

import pytest
from catprism.plans import reports


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def cases(spark, root, request):
    base = f"{root}/{request.param}"
    df = spark.read.parquet(f"{base}/homicide_cases.parquet")
    return base, [r.asDict() for r in df.select("sex", "natural_age", "department", "municipality").collect()]


def test_natural_age_histogram_matches_direct_binning(spark, cases):
    base, rows = cases
    vals = [(r["sex"], r["natural_age"]) for r in rows if r["natural_age"] is not None]
    lo, hi = float(min(v for _, v in vals)), float(max(v for _, v in vals))
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / 10
    want = Counter()
    for g, v in vals:
        want[(g, min(int(math.floor((v - lo) / width)) + 1, 10))] += 1
    groups = {g for g, _ in vals}
    got = reports.natural_age_histogram(spark, base).collect()
    assert len(got) == 10 * len(groups)
    for r in got:
        assert r["n"] == want.get((r["sex"], r["bin"]), 0)
        assert r["lower"] == pytest.approx(lo + (r["bin"] - 1) * width)
    totals = Counter(g for g, _ in vals)
    for r in got:
        assert r["share"] == pytest.approx(r["n"] / totals[r["sex"]])
    assert sum(r["n"] for r in got) == len(vals)


def test_department_entropy_matches_direct_computation(spark, cases):
    base, rows = cases
    by_dept = {}
    for r in rows:
        if r["department"] is not None and r["municipality"] is not None:
            by_dept.setdefault(r["department"], Counter())[r["municipality"]] += 1
    got = reports.department_hierarchy_entropy(spark, base).collect()
    assert {r["department"] for r in got} == set(by_dept)
    for r in got:
        c = by_dept[r["department"]]
        n = sum(c.values())
        h = -sum(k / n * math.log(k / n) for k in c.values())
        assert r["cases"] == n and r["labels"] == len(c)
        assert r["entropy"] == pytest.approx(h, abs=1e-9)
        if len(c) >= 2:
            assert r["entropy_norm"] == pytest.approx(h / math.log(len(c)), abs=1e-9)
    assert sorted(r["rank"] for r in got) == list(range(1, len(got) + 1))
    ordered = sorted(got, key=lambda r: r["rank"])
    assert all(a["entropy"] >= b["entropy"] - 1e-9 for a, b in zip(ordered, ordered[1:]))
