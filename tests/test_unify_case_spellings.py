"""Unifying spellings over the case tables: each cell takes its canonical spelling, and the
change counts equal the cells that actually differ."""

import pytest

from catprism.operators import cleaning
from catprism.plans import cleaning as jobs
from catprism.plans.profiling import case_table, categorical_columns


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_unified_cases_agree_and_counts_match(spark, root, scale):
    base = f"{root}/{scale}"
    df = case_table(spark, base)
    cols = categorical_columns(df)
    assert jobs.unify_case_spellings(spark, base).columns == df.columns
    # A numbered local copy lets each row be compared with itself after the rewrite.
    rows = [(i, *r) for i, r in enumerate(df.collect())]
    numbered = spark.createDataFrame(rows, f"_rid int, {df.schema.simpleString()[7:-1]}")
    before = {r["_rid"]: r for r in numbered.collect()}
    after = {r["_rid"]: r for r in cleaning.unify_spellings(numbered, cols).collect()}
    best = {(r["column_name"], r["value"]): r["canonical"] for r in cleaning.spelling_variants(numbered, cols).collect()}
    assert all(after[i][c] == best.get((c, before[i][c]), before[i][c]) for i in before for c in cols)
    assert set(after) == set(before)
    counts = {r["column_name"]: r["cells_changed"] for r in jobs.spelling_change_counts(spark, base).collect()}
    assert set(counts) == set(cols)
    for c in df.columns:
        changed = sum(1 for i in before if before[i][c] != after[i][c])
        assert changed == counts.get(c, 0), c
    # After the rewrite no column has spelling variants left.
    assert cleaning.spelling_variants(cleaning.unify_spellings(numbered, cols), cols).count() == 0
