"""Jobs whose results no SQL statement gives, against direct computation over the collected rows."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from catprism.functions.columns import string_columns
from catprism.plans import association, cleaning, pipeline, profiling, projection
from catprism.plans import cases as C
from catprism.sources.tables import table_path


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request, root):
    return f"{root}/{request.param}"


@pytest.fixture(scope="module")
def cases(spark, base):
    df = spark.read.parquet(table_path(base, C.CASES))
    return df, [r.asDict() for r in df.collect()]


def categorical(df):
    return string_columns(df, exclude=C.FREE_TEXT)


def codes(rows, c):
    """Codes in code-point order, null last."""
    labels = sorted({r[c] for r in rows if r[c] is not None}, key=str.encode)
    return {label: i for i, label in enumerate([*labels, None])}


def test_label_codes(spark, base, cases):
    df, rows = cases
    table = {c: codes(rows, c) for c in categorical(df)}
    got = cleaning.label_encode_cases(spark, base)
    assert got.columns == [C.KEY, *table]
    assert Counter(map(tuple, got.collect())) == Counter((r[C.KEY], *(table[c][r[c]] for c in table)) for r in rows)


def test_one_hot_of_small_columns(spark, base, cases):
    df, rows = cases
    got = cleaning.one_hot_low_cardinality(spark, base)
    labels = {c: {r[c] for r in rows} - {None} for c in categorical(df)}
    small = [c for c in labels if len(labels[c]) < 10]
    assert small and not set(small) & set(got.columns)
    flags = {f"{c}_{label}": (c, label) for c in small for label in labels[c]}
    assert set(got.columns) == {*flags, *(c for c in df.columns if c not in small)}
    sums = got.agg(*[F.count_if(F.col(f"`{f}`")).alias(str(i)) for i, f in enumerate(flags)]).first()
    assert [*sums] == [sum(r[c] == label for r in rows) for c, label in flags.values()]


def test_constant_columns_go(spark, base, cases):
    df, rows = cases
    got = cleaning.drop_constant_columns(spark, base)
    assert got.columns == [c for c in df.columns if len({r[c] for r in rows} - {None}) > 1] and len(got.columns) < len(df.columns)
    assert Counter(map(tuple, got.collect())) == Counter(tuple(r[c] for c in got.columns) for r in rows)


def test_description_of_all_columns(spark, base, cases):
    df, rows = cases
    got = {r["column_name"]: r for r in profiling.describe_all_columns(spark, base).collect()}
    assert set(got) == set(df.columns) - {C.PUBLISHED}
    for c, row in got.items():
        values = [r[c] for r in rows if r[c] is not None]
        assert row["count"] == len(values)
        if c in C.INTEGER_COLUMNS:
            x = np.array(values, float)
            expected = [x.mean(), x.std(ddof=1), x.min(), *np.quantile(x, [0.25, 0.5, 0.75]), x.max()]
            assert [row[n] for n in ("mean", "std", "min", "p25", "p50", "p75", "max")] == pytest.approx(expected)
            assert row["unique"] is row["top"] is row["freq"] is None
        else:
            counts = Counter(values)
            top = min(counts, key=lambda v: (-counts[v], v.encode()), default=None)
            assert (row["unique"], row["top"], row["freq"]) == (len(counts), top, counts[top] if values else None)
            assert row["mean"] is None


def test_approximate_labels_and_ages(spark, base, cases):
    df, rows = cases
    found = defaultdict(dict)
    for r in profiling.approx_top_labels(spark, base).collect():
        found[r["column_name"]][r["value"]] = r["n"]
    for c in categorical(df):
        counts = Counter(r[c] for r in rows if r[c] is not None)
        assert len(found[c]) == min(10, len(counts))
        assert all(abs(n - counts[v]) <= 0.001 * len(rows) for v, n in found[c].items())
        tenth = sorted(counts.values(), reverse=True)[:10][-1]
        assert all(v in found[c] for v, n in counts.items() if n > tenth + 0.002 * len(rows))
    ages = defaultdict(list)
    for r in rows:
        if r["sex"] is not None and r["legal_age"] is not None:
            ages[r["sex"]].append(r["legal_age"])
    got = profiling.approx_age_quantiles(spark, base).collect()
    assert len(got) == 5 * len(ages)
    for r in got:
        x = sorted(ages[r["sex"]])
        low, high = np.searchsorted(x, r["value"], "left"), np.searchsorted(x, r["value"], "right")
        assert low < high and low - 0.01 * len(x) - 1 <= r["q"] * len(x) <= high + 0.01 * len(x) + 1


def class_sums(rows, target, feature):
    code, groups = codes(rows, feature), defaultdict(list)
    for r in rows:
        groups[r[target]].append(code[r[feature]])
    total = sum(map(sum, groups.values()))
    return sum((sum(g) - len(g) / len(rows) * total) ** 2 / (len(g) / len(rows) * total) for g in groups.values()) if total else None


def test_class_sum_scores(spark, base, cases):
    df, rows = cases
    got = defaultdict(list)
    for r in sorted(association.chi2_feature_scores(spark, base).collect(), key=lambda r: r["rank"]):
        got[r["target"]].append((r["feature"], r["score"]))
    assert set(got) == {"sex", "area", "circumstance"}
    for target, found in got.items():
        scores = {c: class_sums(rows, target, c) for c in string_columns(df) if c != target}
        best = sorted(scores, key=lambda c: (scores[c] is None, -(scores[c] or 0), c))[:10]
        assert [c for c, _ in found] == best
        assert [s for _, s in found] == pytest.approx([scores[c] for c in best], rel=1e-9)


def cramers_v(a, b, n):
    cells = Counter((x, y) for x, y in zip(a, b) if x is not None and y is not None)
    left, right = sorted({x for x, _ in cells}), sorted({y for _, y in cells})
    seen = np.array([[cells[x, y] for y in right] for x in left], float)
    if min(len(left), len(right)) < 2:
        return 0.0
    expected = np.outer(seen.sum(1), seen.sum(0)) / seen.sum()
    away = np.abs(seen - expected)
    if len(left) == len(right) == 2:
        away = np.maximum(away - 0.5, 0)
    return math.sqrt((away**2 / expected).sum() / (n * (min(len(left), len(right)) - 1)))


def test_association_with_the_circumstance_group(spark, base, cases):
    _, rows = cases
    rules = {r["raw_label"]: r["group_label"] for r in cleaning.recode_rules(spark, base).where("column_name = 'circumstance'").collect()}
    group = [rules.get(r["circumstance"], "Otros") for r in rows]
    names = [c for c in C.ASSOCIATION_COLUMNS if c != C.CIRCUMSTANCE and len({r[c] for r in rows} - {None}) > 1]
    expected = {c: cramers_v([r[c] for r in rows], group, len(rows)) for c in names}
    got = association.cramers_v_with_target(spark, base).orderBy("rank").collect()
    assert {r["column_name"]: r["v"] for r in got} == pytest.approx(expected)
    assert [r["rank"] for r in got] == list(range(1, len(names) + 1)) and all(a["v"] >= b["v"] - 1e-12 for a, b in zip(got, got[1:]))


def test_correspondence_analysis_equals_the_dense_decomposition(spark, base, cases):
    _, rows = cases
    labels = [[(c, "nan" if r[c] is None else r[c]) for c in C.KEY_COLUMNS] for r in rows]
    levels = {level: i for i, level in enumerate(sorted({x for row in labels for x in row}))}
    seen = np.zeros((len(rows), len(levels)))
    for i, row in enumerate(labels):
        seen[i, [levels[x] for x in row]] = 1
    mass = seen.sum(0) / seen.sum()
    values, vectors = np.linalg.eigh((seen.T @ seen / (len(rows) * 36) - np.outer(mass, mass)) / np.sqrt(np.outer(mass, mass)))
    values, vectors = values[::-1][:2], vectors[:, ::-1][:, :2]
    vectors = vectors * np.sign(vectors[np.abs(vectors).argmax(0), [0, 1]])
    table = projection.mca_eigenvalues(spark, base).orderBy("dim").collect()
    assert [r["eigenvalue"] for r in table] == pytest.approx([*values])
    assert table[0]["total_inertia"] == pytest.approx(len(levels) / 6 - 1)
    found = {(r["column_name"], r["label"]): r for r in projection.mca_level_coordinates(spark, base).collect()}
    at = vectors * np.sqrt(values) / np.sqrt(mass)[:, None]
    assert set(found) == set(levels)
    assert all([found[x]["dim1"], found[x]["dim2"]] == pytest.approx([*at[i]], abs=1e-7) for x, i in levels.items())
    row_at = seen @ (vectors / np.sqrt(mass)[:, None]) / 6
    expected = Counter((r[C.KEY], *(round(float(x), 5) + 0.0 for x in p)) for r, p in zip(rows, row_at))
    got = Counter((r[C.KEY], round(r["dim1"], 5) + 0.0, round(r["dim2"], 5) + 0.0) for r in projection.mca_row_coordinates(spark, base).collect())
    assert sum((got - expected).values()) <= 0.002 * len(rows)  # values at the edge of rounding


def test_cases_survive_a_csv_folder(spark, base, cases):
    df, rows = cases
    got = pipeline.read_cases_csv(spark, base)
    assert got.schema == df.schema or got.dtypes == df.dtypes
    assert got.count() == len(rows) == pipeline.write_cases_csv(spark, base).first()[0]
    missing = {"NA", "N/A", "null", "NaN", "None", "nan", "", "NULL", "n/a"}
    expected = Counter((r[C.KEY], r[C.PUBLISHED], None if r["scene"] in missing else r["scene"], r["legal_age"]) for r in rows)
    assert Counter((r[C.KEY], r[C.PUBLISHED], r["scene"], r["legal_age"]) for r in got.collect()) == expected
