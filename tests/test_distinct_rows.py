"""Exact repeats are dropped without bringing together the rows that have none."""

from pyspark.sql import functions as F

from catprism.operators import cleaning
from catprism.operators.versions import first_rows

ROWS = [(1, "a", None), (1, "a", None), (1, None, "a"), (2, "b", "c"), (2, "b", "c"), (2, "b", "d"), (None, None, None), (None, None, None)]


def test_copies_are_dropped_whatever_slots_they_share(spark, monkeypatch):
    rows = spark.createDataFrame(ROWS + [(i, "x", "y") for i in range(100, 400)], "id int, first string, second string")
    for slots in (64, cleaning.REPEAT_SLOTS):  # with 64 slots, most single rows share one with a copy
        monkeypatch.setattr(cleaning, "REPEAT_SLOTS", slots)
        found = [tuple(r) for r in cleaning.drop_duplicate_rows(rows).collect()]
        assert len(found) == len(set(found)) and set(found) == {tuple(r) for r in rows.collect()}


def test_only_repeated_hashes_take_a_slot(spark):
    hashes = spark.range(1000).union(spark.range(3)).select(F.col("id").alias("_hash"))
    assert [tuple(r) for r in cleaning._repeated_slots(hashes).collect()] == [(0, 0b111)]


def test_only_keys_with_several_rows_are_brought_together(spark, monkeypatch):
    rows = spark.createDataFrame([(i % 300, i) for i in range(310)] + [(None, 1), (None, 2)], "key int, version int")
    single, repeated = cleaning.split_repeats(rows, ["key"])
    assert single.count() == 290 and repeated.count() == 22
    for slots in (64, cleaning.REPEAT_SLOTS):
        monkeypatch.setattr(cleaning, "REPEAT_SLOTS", slots)
        found = {tuple(r) for r in first_rows(rows, "key", [-F.col("version")]).collect()}
        assert found == {(i, i + 300 if i < 10 else i) for i in range(300)} | {(None, 2)}
