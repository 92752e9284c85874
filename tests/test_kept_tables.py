"""Intermediate tables in the shared folder."""

import pytest

from catprism.sources.tables import SHUFFLE_CLEANUP, kept, release


def test_released_tables_give_their_space_back(spark):
    table = kept(spark.range(1000).repartition(4, "id"), "numbers")
    counts = kept(table.groupBy((table["id"] % 7).alias("rest")).count(), "rests")
    held = table.inputFiles()
    release(table)
    assert spark.read.parquet(held[0].rsplit("/", 1)[0]).count() == 0
    assert sum(r["count"] for r in counts.collect()) == 1000
    assert spark.conf.get(SHUFFLE_CLEANUP) == "false"


def test_only_own_tables_can_be_released(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/given")
    given = spark.read.parquet(f"{tmp_path}/given")
    with pytest.raises(KeyError):
        release(given)
    assert given.count() == 3
