"""Streams that stop half-way and start again end with the table of one run over everything."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from catprism.operators.cleaning import drop_duplicate_rows
from catprism.plans import cases as C
from catprism.plans import ingest
from catprism.plans.profiling import categorical_columns
from catprism.sources.tables import job_dir, table_path
from catprism.streaming import jobs

ONCE = {"availableNow": True}


def stopped_and_restarted(spark, table, halves, start):
    """Lands one half of a table, runs the job twice, lands the rest and runs it again."""
    work = job_dir(spark, "restart")
    for condition in halves:
        table.where(condition).coalesce(1).write.mode("append").parquet(f"{work}/landing")
        for _ in range(2):
            stream = jobs.read_landing(spark, f"{work}/landing", table.schema, files_per_batch=1)
            jobs.finish(start(stream, f"{work}/table", f"{work}/checkpoint"))
    return f"{work}/table"


def rows(df, columns):
    return sorted((tuple(r[c] for c in columns) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def cases(spark, root):
    return spark.read.parquet(table_path(f"{root}/odd", C.CASES)).where("case_id % 10 = 0")


HALVES = ["year(published_at) < 2020", "year(published_at) >= 2020"]


def test_distinct_rows(spark, cases):
    at = stopped_and_restarted(spark, cases, HALVES, lambda s, table, checkpoint: jobs.start_dedupe(s, C.KEY, table, checkpoint, ONCE))
    assert rows(spark.read.parquet(at), cases.columns) == rows(drop_duplicate_rows(cases), cases.columns)


def test_counts_by_month(spark, cases):
    keys = ["event_year", "event_month"]
    at = stopped_and_restarted(spark, cases, HALVES, lambda s, table, checkpoint: jobs.start_counts_by(s, keys, table, checkpoint, ONCE, "by_month"))
    want = cases.na.drop("any", subset=keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    assert rows(jobs.read_latest(spark, at, keys), [*keys, "n"]) == rows(want, [*keys, "n"])


def test_publication_months(spark, cases):
    at = stopped_and_restarted(spark, cases, HALVES, lambda s, table, checkpoint: jobs.start_monthly_windows(s, C.PUBLISHED, table, checkpoint, ONCE))
    want = cases.groupBy(F.date_trunc("month", C.PUBLISHED).alias("window_start")).agg(F.count(F.lit(1)).alias("n"))
    assert rows(jobs.read_latest(spark, at, ["window_start"]), want.columns) == rows(want, want.columns)


def test_missing_report(spark, cases):
    columns = categorical_columns(cases)
    at = stopped_and_restarted(spark, cases, HALVES, lambda s, table, checkpoint: jobs.start_missing_report(s, columns, table, checkpoint, ONCE))
    got = {r["column_name"]: r["nulls"] for r in jobs.missing_report_table(spark, at).collect()}
    assert got == cases.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns]).first().asDict()


def test_ingested_lines(spark, root):
    lines = spark.read.parquet(table_path(f"{root}/odd", C.EXPORT_LINES))
    start = lambda s, table, checkpoint: jobs.start_ingest(s, C.EXPORT_COLUMNS, C.INTEGER_COLUMNS, table, f"{table}_bad", checkpoint, ONCE)
    at = stopped_and_restarted(spark, lines, ["line_id % 2 = 0", "line_id % 2 = 1"], start)
    typed, bad = ingest.parse_exports(lines)
    assert rows(jobs.read_batches(spark, at), typed.columns) == rows(typed, typed.columns)
    assert jobs.read_batches(spark, f"{at}_bad").count() == bad.count()


def test_seen_rows_take_one_state_partition_for_each_core(spark):
    work, cores = job_dir(spark, "seen_rows"), spark.sparkContext.defaultParallelism
    before = spark.conf.get(jobs.STATE_PARTITIONS)
    spark.createDataFrame([(i % 7, "x") for i in range(20)], "id long, text string").write.parquet(f"{work}/landing")
    stream = jobs.read_landing(spark, f"{work}/landing", spark.read.parquet(f"{work}/landing").schema)
    spark.conf.set(jobs.STATE_PARTITIONS, 3 * cores)
    try:
        jobs.finish(jobs.start_dedupe(stream, "id", f"{work}/table", f"{work}/checkpoint", ONCE))
        assert spark.conf.get(jobs.STATE_PARTITIONS) == str(3 * cores)
    finally:
        spark.conf.set(jobs.STATE_PARTITIONS, before)
    kept = [p for p in Path(f"{work}/checkpoint/state/0").iterdir() if p.name.isdigit()]
    assert len(kept) == cores and spark.read.parquet(f"{work}/table").count() == 7
