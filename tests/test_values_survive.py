"""Values that are easy to lose: empty fields, long numbers, microseconds and labels that differ by case."""

import datetime

from pyspark.sql import functions as F
from catprism.operators.reports import repeated_keys
from catprism.plans.profiling import approx_distinct_labels
from catprism.sources.exports import parse_lines


def test_export_lines_keep_their_fields(spark):
    # Made-up lines for the columns a, b and c.
    lines = {
        ",ana,3": (None, "ana", "3"), "1,,": ("1", None, None), '1,"a,""b""",3\r': ("1", 'a,"b"', "3\r"), '1,x,"y"\r': ("1", "x", "y\r"), '1,"a"b c,3': ("1", "ab c", "3"),
        ",ana,3,4": None, "ana,3": None,
    }
    table = spark.createDataFrame([("f", i, x) for i, x in enumerate(lines)] * 20, "source_file string, line_no long, line string").repartition(7)
    typed, bad = parse_lines(table, ["a", "b", "c"], [])
    assert {tuple(r)[1:] for r in typed.collect()} == {(i, *x) for i, x in enumerate(lines.values()) if x}
    assert {r.line for r in bad.collect()} == {k for k, v in lines.items() if v is None} and bad.count() == 40


def test_microseconds_make_a_version(spark):
    at = datetime.datetime(2020, 1, 1, 0, 0, 0, 100)
    rows = [(1, at), (1, at + datetime.timedelta(microseconds=543)), (1, at)]
    report = repeated_keys(spark.createDataFrame(rows, "k long, t timestamp"), "k", "t").first()
    assert (report["rows"], report["versions"]) == (3, 2)


def test_empty_string_counts_as_a_label(spark, root):
    found = {r.column_name: r.approx_distinct for r in approx_distinct_labels(spark, f"{root}/odd").collect()}
    table = spark.read.parquet(f"{root}/odd/homicide_cases.parquet")
    exact = table.select([F.countDistinct(F.col(c)).alias(c) for c in found]).first().asDict()
    assert all(found[c] == n for c, n in exact.items() if n <= 100)
