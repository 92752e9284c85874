"""Cleaning and encoding operators against plain Python over small built tables."""

from collections import Counter

from catprism.operators import cleaning
from catprism.functions.text import UNICODE_WHITESPACE


def col(df, c):
    return [r[c] for r in df.orderBy("id").collect()]


def test_normalize_text_strips_unicode_whitespace_and_lowercases(spark):
    raw = ["  Vía Pública\t", " CASA ", None, "a  b", "", "\n\x1c\x1dX\x1e\x1f\x85"]
    df = spark.createDataFrame(list(enumerate(raw)), "id int, s string")
    got = col(cleaning.normalize_text(df, ["s"]), "s")
    assert got == [None if s is None else s.strip().lower() for s in raw]
    assert set(UNICODE_WHITESPACE) == {chr(i) for i in range(0x110000) if chr(i).isspace()}


def test_drop_sentinel_rows_keeps_nulls(spark):
    raw = ["Sin información", " sin INFORMACIÓN ", None, "Casa", "sin informacion"]
    df = spark.createDataFrame(list(enumerate(raw)), "id int, s string")
    got = col(cleaning.drop_sentinel_rows(df, ["s"]), "s")
    assert got == [None, "Casa", "sin informacion"]


def test_replace_values_keeps_unmapped_and_recode_defaults_them(spark):
    raw = ["a", "b", None, "c", "A"]
    df = spark.createDataFrame(list(enumerate(raw)), "id int, s string")
    assert col(cleaning.replace_values(df, "s", {"a": "x"}), "s") == ["x", "b", None, "c", "A"]
    assert col(cleaning.recode(df, "s", {"a": "x", "b": "y"}, "other"), "s") == \
        ["x", "y", "other", "other", "other"]
    assert col(cleaning.recode(df, "s", {"a": "x"}), "s") == ["x", None, None, None, None]


def test_impute_mode_fills_markers_only_with_smallest_most_frequent(spark):
    raw = ["Sin información", "b", "a", "b", "a", None, " sin información", "c"]
    df = spark.createDataFrame(list(enumerate(raw)), "id int, s string")
    got = col(cleaning.impute_mode(df, "s"), "s")
    assert got == ["a", "b", "a", "b", "a", None, "a", "c"]
    only_markers = spark.createDataFrame([(0, "Sin información"), (1, None)], "id int, s string")
    assert col(cleaning.impute_mode(only_markers, "s"), "s") == ["Sin información", None]


def test_lump_rare_is_strict_and_keeps_nulls(spark):
    raw = ["a"] * 3 + ["b"] * 2 + ["c"] + [None] * 4
    df = spark.createDataFrame(list(enumerate(raw)), "id int, s string")
    got = col(cleaning.lump_rare(df, "s", min_count=2), "s")
    assert got == ["a"] * 3 + ["b"] * 2 + ["Otros"] + [None] * 4
    share = col(cleaning.lump_rare(df, "s", min_count=None, min_share=0.3), "s")
    counts = Counter(x for x in raw if x is not None)
    total = sum(counts.values())
    assert share == [None if x is None else (x if counts[x] / total >= 0.3 else "Otros") for x in raw]


def test_as_category_and_standardize_missing(spark):
    df = spark.createDataFrame([(0, None, 1), (1, "x", None), (2, " ", 3), (3, "N/A", 4)],
                               "id int, s string, n int")
    assert col(cleaning.as_category(df, ["s", "n"]), "n") == ["1", "nan", "3", "4"]
    assert col(cleaning.as_category(df, ["s"]), "s") == ["nan", "x", " ", "N/A"]
    std = col(cleaning.standardize_missing(df, ["s"], markers=["n/a"], to="?"), "s")
    assert std == ["?", "x", "?", "?"]


def test_drop_duplicate_rows_can_ignore_columns(spark):
    rows = [(2, "a", None, 5), (1, "a", None, 9), (3, "b", 1, 0), (4, "b", 2, 0)]
    df = spark.createDataFrame(rows, "id int, s string, `n.o` int, k int")
    got = lambda rows, *ignore: sorted(map(tuple, cleaning.drop_duplicate_rows(rows, ignore).collect()))
    assert got(df, "id", "k", "absent") == [(1, "a", None, 9), (3, "b", 1, 0), (4, "b", 2, 0)]
    assert got(df, "k", "id", "n.o") == [(2, "a", None, 5), (3, "b", 1, 0)]
    assert got(df, *df.columns) == [(1, "a", None, 9)] and got(df.limit(0), *df.columns) == []


def test_drop_duplicate_rows_treats_nulls_as_equal(spark):
    rows = [(1, None, "a"), (1, None, "a"), (1, "x", "a"), (2, None, "a "), (2, None, "a")]
    df = spark.createDataFrame(rows, "id int, s string, t string")
    got = sorted(cleaning.drop_duplicate_rows(df).collect(), key=repr)
    assert sorted(set(rows), key=repr) == sorted((tuple(r) for r in got), key=repr)


def test_spelling_variants_groups_case_space_and_accents(spark):
    raw = ["Vía", "via", "VIA ", "vía", "vía", "Casa"]
    df = spark.createDataFrame(list(enumerate(raw)), "id int, s string")
    v = spelling_variants_rows(cleaning.spelling_variants(df, ["s"]))
    assert {r["value"] for r in v} == {"Vía", "via", "VIA ", "vía"}
    assert {r["canonical"] for r in v} == {"vía"}
    unified = col(cleaning.unify_spellings(df, ["s"]), "s")
    assert unified == ["vía"] * 5 + ["Casa"]


def spelling_variants_rows(df):
    return [r.asDict() for r in df.collect()]


def test_unify_spellings_of_several_columns(spark):
    rows = [(0, "Vía", "x"), (1, "via", None), (2, "VIA ", "X"), (3, "vía", "x"),
            (4, "vía", "y"), (5, None, "Y "), (6, "Casa", "y")]
    df = spark.createDataFrame(rows, "id int, s string, t string")
    unified = cleaning.unify_spellings(df, ["s", "t"])
    assert unified.columns == ["id", "s", "t"]
    got = unified.orderBy("id").collect()
    assert [r["s"] for r in got] == ["vía"] * 5 + [None, "Casa"]
    assert [r["t"] for r in got] == ["x", None, "x", "x", "y", "y", "y"]
    counts = {r["column_name"]: (r["labels_rewritten"], r["cells_changed"])
              for r in cleaning.spelling_change_counts(df, ["s", "t", "id"]).collect()}
    assert counts == {"s": (3, 3), "t": (2, 2), "id": (0, 0)}


def test_spellings_meet_across_scripts(spark):
    df = spark.createDataFrame([(0, "Йод"), (1, "иод"), (2, "Ώρα"), (3, "ωρα"), (4, "ώρα"), (5, "e\u0301"), (6, "É")], "id int, s string")
    groups = {r["value"]: r["canonical"] for r in cleaning.spelling_variants(df, ["s"]).collect()}
    assert len(groups) == 7 and len(set(groups.values())) == 3
