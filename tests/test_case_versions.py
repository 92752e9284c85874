"""Current rows of cases: merged from exports, and kept up to date as a stream."""

import pytest
from pyspark.sql import functions as F

from catprism.plans import cases as C
from catprism.plans import ingest
from catprism.sources.tables import job_dir, table_path
from catprism.streaming import jobs, sinks

ONCE = {"availableNow": True}


def first_key(value):
    return (value is not None, value.encode() if isinstance(value, str) else value if value is not None else 0)


def current(rows):
    """Latest publication first, then the smallest row, nulls first and text by code point."""
    best = {}
    for row in rows:
        rank = (-row[C.PUBLISHED].timestamp(), [first_key(x) for x in row])
        if row[C.KEY] not in best or rank < best[row[C.KEY]][0]:
            best[row[C.KEY]] = rank, tuple(row)
    return {key: row for key, (_, row) in best.items()}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_merged_table_has_one_whole_row_a_case(spark, root, scale):
    base = f"{root}/{scale}"
    cases = spark.read.parquet(table_path(base, C.CASES))
    lines = spark.read.parquet(table_path(base, C.EXPORT_LINES))
    expected = {key: (*row, "published") for key, row in current(cases.collect()).items()}
    typed = ingest.parse_exports(lines)[0].collect()
    for row in sorted(typed, key=lambda r: (r["source_file"].encode(), r["line_no"])):
        if row[C.KEY] is not None and expected.get(row[C.KEY], (None,))[-1] != "published":
            expected[row[C.KEY]] = (*[row[c] for c in C.EXPORT_COLUMNS], None, "export")
    paths = ingest.merge_exports(cases, lines.unionByName(lines), job_dir(spark, "merge_twice"))
    for merged in (ingest.merge_case_exports(spark, base), spark.read.parquet(paths["cases"])):
        rows = merged.collect()
        assert merged.columns == [*cases.columns, "origin"] and len(rows) == len(expected)
        assert {r[C.KEY]: tuple(r) for r in rows} == expected
    unnamed = sum(r[C.KEY] is None for r in typed)
    bad = spark.read.parquet(paths["quarantine"])
    assert bad.columns == ["source_file", "line_no", "line", "reason"]
    assert bad.where("reason = 'no_case_id'").count() == 2 * unnamed and bad.where("line IS NULL").count() == 0
    assert bad.count() == 2 * (unnamed + ingest.parse_exports(lines)[1].count())


@pytest.mark.parametrize("backwards", [False, True])
def test_stream_keeps_current_rows_in_any_order_and_across_restarts(spark, root, backwards, monkeypatch):
    cases = spark.read.parquet(table_path(f"{root}/odd", C.CASES)).where("case_id % 5 = 0")
    work = job_dir(spark, "current_rows")
    years = sorted((r[0] for r in cases.select(F.year(C.PUBLISHED)).distinct().collect()), reverse=backwards)
    monkeypatch.setattr(jobs, "write_current", lambda *args: sinks.write_current(*args, fold_every=3))

    def run(some):
        for year in some:
            cases.where(F.year(C.PUBLISHED) == year).coalesce(1).write.mode("append").parquet(f"{work}/landing")
        stream = jobs.read_landing(spark, f"{work}/landing", cases.schema, files_per_batch=1)
        jobs.finish(jobs.start_current_rows(stream, C.KEY, C.PUBLISHED, f"{work}/table", f"{work}/checkpoint", ONCE))

    run(years[:4])
    run([])
    run([*years[4:], years[0]])  # the last one repeats rows that have long been replaced
    got = sinks.read_current(spark, f"{work}/table", C.KEY, C.PUBLISHED, fold_every=3).collect()
    assert {r[C.KEY]: tuple(r) for r in got} == current(cases.collect()) and len(got) == cases.select(C.KEY).distinct().count()
