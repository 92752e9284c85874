"""Association and ranking reports over the prepared case table, against direct
computations on the collected table."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import types as T

from catprism.plans import cases as C
from catprism.plans import pipeline


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def prepared(spark, root, request):
    base = f"{root}/{request.param}"
    df = pipeline.prepared_cases(spark, base)
    return base, df, [r.asDict() for r in df.collect()]


def cramers_v(rows, a, b):
    cells = Counter((r[a], r[b]) for r in rows if r[a] is not None and r[b] is not None)
    ra = sorted({k[0] for k in cells})
    cb = sorted({k[1] for k in cells})
    obs = np.array([[cells.get((x, y), 0) for y in cb] for x in ra], dtype=float)
    if min(obs.shape) < 2:
        return 0.0
    exp = np.outer(obs.sum(1), obs.sum(0)) / obs.sum()
    d = np.abs(obs - exp)
    if (obs.shape[0] - 1) * (obs.shape[1] - 1) == 1:
        d = np.maximum(d - 0.5, 0.0)
    chi2 = float((d * d / exp).sum())
    return math.sqrt(chi2 / (len(rows) * (min(obs.shape) - 1)))


def test_prepared_v_matrix_matches_direct_computation(spark, prepared):
    base, df, rows = prepared
    got = {(r["col_a"], r["col_b"]): r["v"]
           for r in pipeline.prepared_cramers_v_matrix(spark, base).collect()}
    text = [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.StringType) and f.name not in C.FREE_TEXT]
    kept = [c for c in text if len({r[c] for r in rows if r[c] is not None}) >= 2]
    assert set(got) == {(a, b) for a in kept for b in kept}
    for a in kept[:6]:
        for b in kept[:6]:
            assert got[(a, b)] == pytest.approx(cramers_v(rows, a, b), rel=1e-9, abs=1e-12)


def test_prepared_ranking_scores_every_column_once(spark, prepared):
    base, df, rows = prepared
    out = pipeline.prepared_feature_ranking(spark, base).collect()
    names = [r["feature"] for r in out]
    assert sorted(names) == sorted(c for c in df.columns if c not in (C.KEY, C.PUBLISHED))
    assert sorted(r["rank"] for r in out) == list(range(1, len(out) + 1))
    by_name = {r["feature"]: r for r in out}
    for f in df.schema.fields:
        if isinstance(f.dataType, T.BooleanType):
            counts = Counter(r[f.name] for r in rows if r[f.name] is not None)
            n = sum(counts.values())
            h = -sum(k / n * math.log(k / n) for k in counts.values()) if len(counts) > 1 else 0.0
            assert by_name[f.name]["metric"] == "entropy"
            assert by_name[f.name]["score"] == pytest.approx(h, abs=1e-12)
