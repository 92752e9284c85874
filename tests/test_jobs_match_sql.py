"""Each job with a SQL statement of its result must return the same rows."""

import pytest

from catprism.plans import association, cleaning, ingest, model, patterns, pipeline, profiling, projection, reports
from catprism.plans.sql import reference_sql

from compare import close, duck, first_difference, spark_rows, sql_rows

MODULES = (association, cleaning, ingest, model, patterns, pipeline, profiling, projection, reports)
SQL = reference_sql()


def job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_sql(spark, root, name, scale):
    base = f"{root}/{scale}"
    df = job(name)(spark, base)
    cols = df.columns
    got = spark_rows(df, cols)
    want = sql_rows(duck(base), SQL[name], cols)
    assert len(got) == len(want), f"{name}: {len(got)} rows, SQL gives {len(want)}"
    i, x, y = first_difference(got, want)
    assert close(x, y), f"{name}: row {i} differs: {x} vs {y}"
