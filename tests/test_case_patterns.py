"""Typical profiles, and the account of the cleaning chain, against direct computation."""

import re
from collections import Counter

import pytest

from catprism.operators.grouping import typical_profiles
from catprism.plans import cases as C
from catprism.plans import cleaning, ingest, patterns, pipeline
from catprism.sources.exports import parse_lines
from catprism.sources.tables import table_path

SPACE = "".join(map(chr, [*range(9, 14), *range(28, 33), 133, 160, 5760, *range(8192, 8203), 8232, 8233, 8239, 8287, 12288]))


def check_profiles(rows, cols, count):
    """Centres are modes, no other centre is nearer, and every profile is used. Returns all mismatches."""
    centres = {r["profile"]: tuple(r["centre"]) for r in rows}
    assert sorted(centres) == list(range(1, count + 1))
    differ = lambda labels, centre: sum(a != b for a, b in zip(labels, centre))
    for r in rows:
        labels = [r[c] for c in cols]
        assert r["mismatches"] == differ(labels, r["centre"]) == min(differ(labels, c) for c in centres.values())
    for profile, centre in centres.items():
        for c, label in zip(cols, centre):
            seen = Counter(r[c] for r in rows if r["profile"] == profile)
            assert seen[label] == max(seen.values())
    return sum(r["mismatches"] for r in rows)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_case_profiles(spark, root, scale):
    rows = patterns.case_profiles(spark, f"{root}/{scale}").collect()
    apart = check_profiles(rows, C.KEY_COLUMNS, 8)
    single = sum(len(rows) - Counter(r[c] for r in rows).most_common(1)[0][1] for c in C.KEY_COLUMNS)
    assert apart <= 0.8 * single
    assert len(rows) == spark.read.parquet(table_path(f"{root}/{scale}", C.CASES)).count()


def test_profiles_of_few_rows(spark):
    rows = [("a", None), ("a", None), ("b", "x"), ("b", "y")]
    df = spark.createDataFrame(rows, "k string, v string")
    assert check_profiles(typical_profiles(df, ["k", "v"], 8).collect(), ["k", "v"], 3) == 0
    assert check_profiles(typical_profiles(df, ["k", "v"], 2).collect(), ["k", "v"], 2) == 1
    assert typical_profiles(df.limit(0), ["k", "v"], 8).count() == 0


def tidy(text):
    return None if text is None else text.strip(SPACE).lower()


def chain(rows, rules):
    """The cleaning chain over dictionaries: name and rows after each step, each row with its place before the step."""
    recode = lambda column, default: lambda r: {**r, column: rules.get((column, r[column]), default)}
    rows = [{c: v for c, v in r.items() if c not in C.REDUNDANT_COLUMNS} for r in rows]
    yield "drop_redundant_columns", list(enumerate(rows))
    rows = [{**r, "scene": rules.get(("scene", tidy(r["scene"])), tidy(r["scene"]))} for r in rows]
    yield "normalize_scene", list(enumerate(rows))
    places = {tuple(r.values()): i for i, r in enumerate(rows)}
    yield "dedupe_cases", [(i, rows[i]) for i in places.values()]
    rows = [rows[i] for i in places.values()]
    mark = lambda text: tidy(str(text)) == "sin información"
    seen = Counter(r["group_membership"] for r in rows if r["group_membership"] is not None and not mark(r["group_membership"]))
    mode = min(seen, key=lambda x: (-seen[x], x))
    rows = [{**r, "group_membership": mode} if r["group_membership"] is not None and mark(r["group_membership"]) else r for r in rows]
    yield "impute_group_membership", list(enumerate(rows))
    for name, keep in (("drop_missing_dates", lambda x: x is not None), ("drop_sentinel_dates", lambda x: not mark(x))):
        kept = [(i, r) for i, r in enumerate(rows) if all(keep(r[c]) for c in C.DATE_COLUMNS)]
        yield name, kept
        rows = [r for _, r in kept]
    countries = None
    for name in ("recode_marital_status", "lump_rare_countries", "recode_circumstance", "missing_as_category"):
        countries = countries or Counter(r["birth_country"] for r in rows)
        change = {
            "recode_marital_status": recode("marital_status", None),
            "lump_rare_countries": lambda r: {**r, "birth_country": "Otros"} if r["birth_country"] is not None and countries[r["birth_country"]] < 50 else r,
            "recode_circumstance": recode("circumstance", "Otros"),
            "missing_as_category": lambda r: {c: "nan" if v is None and c in C.KEY_COLUMNS else v for c, v in r.items()},
        }[name]
        rows = [change(r) for r in rows]
        yield name, list(enumerate(rows))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_cleaning_audit_equals_a_comparison_cell_by_cell(spark, root, scale):
    base = f"{root}/{scale}"
    before = [r.asDict() for r in spark.read.parquet(table_path(base, C.CASES)).collect()]
    rules = {(r["column_name"], r["raw_label"]): r["group_label"] for r in cleaning.recode_rules(spark, base).collect()}
    expected = []
    for position, (name, after) in enumerate(chain(before, rules), 1):
        changed = sum(before[i][c] != v for i, r in after for c, v in r.items())
        expected.append((position, name, len(before), len(after), changed))
        before = [r for _, r in after]
    assert sorted(map(tuple, cleaning.cleaning_audit(spark, base).collect())) == expected


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_export_types_equal_direct_reading(spark, root, scale):
    base = f"{root}/{scale}"
    lines = spark.read.parquet(table_path(base, C.EXPORT_LINES))
    fields = parse_lines(lines, C.EXPORT_COLUMNS, ())[0].collect()
    expected = []
    for position, c in enumerate(C.EXPORT_COLUMNS, 1):
        values = [r[c] for r in fields]
        text = [v for v in values if v is not None]
        whole = [v for v in text if re.fullmatch("-?[0-9]+", v.strip(SPACE)) and -(2**63) <= int(v) < 2**63]
        decimal = [v for v in text if re.fullmatch(r"-?[0-9]+\.[0-9]+", v.strip(SPACE))]
        other = sorted(set(text) - set(whole) - set(decimal), key=str.encode)
        n = len(text) - len(whole) - len(decimal)
        kind = "string" if n or not text else "double" if decimal else "bigint"
        expected.append((c, position, len(values) - len(text), len(whole), len(decimal), n, kind, other[0] if other else None))
    types = ingest.export_column_types(spark, base)
    assert sorted(map(tuple, types.collect()), key=lambda r: r[1]) == expected
    loaded = ingest.load_inferred_exports(spark, base)
    assert loaded.count() == len(fields)
    assert {c: t for c, t in loaded.dtypes if c in C.EXPORT_COLUMNS} == {r[0]: r[6] for r in expected}


def test_types_at_the_limits(spark):
    from catprism.sources.exports import field_types

    rows = [("9223372036854775807", "1.5", None, " 7 "), ("-9223372036854775808", "2", None, "9223372036854775808")]
    found = {r["column_name"]: r for r in field_types(spark.createDataFrame(rows, "a string, b string, c string, d string"), "abcd").collect()}
    assert [found[c]["inferred_type"] for c in "abcd"] == ["bigint", "double", "string", "string"]
    assert found["d"]["smallest_other"] == "9223372036854775808" and found["c"]["nulls"] == 2


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_prepared_table_takes_the_steps_in_order(spark, root, scale):
    base = f"{root}/{scale}"
    before = [r.asDict() for r in spark.read.parquet(table_path(base, C.CASES)).collect()]
    rules = {(r["column_name"], r["raw_label"]): r["group_label"] for r in cleaning.recode_rules(spark, base).collect()}
    rows = [r for _, r in list(chain(before, rules))[-1][1]]
    prepared = pipeline.preprocess_cases(spark, base)
    flags = {f"{prefix}_{r[c]}": (c, r[c]) for c, prefix in C.ONE_HOT_PREFIXES.items() for r in rows if r[c] is not None}
    plain = [c for c in rows[0] if c not in C.ONE_HOT_PREFIXES]
    assert set(prepared.columns) == {*plain, *flags}
    expected = Counter(tuple(r[c] for c in plain) + tuple(r[flags[f][0]] == flags[f][1] for f in sorted(flags)) for r in rows)
    assert Counter(tuple(r[c] for c in [*plain, *sorted(flags)]) for r in prepared.collect()) == expected
