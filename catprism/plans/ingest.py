"""Turning raw export lines into a typed case table plus a quarantine table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catprism.functions.columns import q
from catprism.operators.versions import current_rows
from catprism.plans import cases as C
from catprism.plans.profiling import case_table
from catprism.sources.exports import as_inferred, field_types, header_report, parse_lines
from catprism.sources.tables import job_dir, read_table


def parse_exports(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(typed, quarantine)`` rows of case export lines."""
    return parse_lines(lines, C.EXPORT_COLUMNS, C.INTEGER_COLUMNS)


def ingest_exports(lines: DataFrame, out_dir: str) -> dict[str, str]:
    """Parse export lines and write three Parquet tables under ``out_dir``:
    ``cases`` (typed rows), ``quarantine`` (lines with the wrong field count, with
    their file, line number, text and reason) and ``headers`` (whether each file
    starts with the expected header)."""
    typed, bad = parse_exports(lines)
    paths = {"cases": f"{out_dir}/cases", "quarantine": f"{out_dir}/quarantine",
             "headers": f"{out_dir}/headers"}
    typed.write.mode("overwrite").parquet(paths["cases"])
    bad.write.mode("overwrite").parquet(paths["quarantine"])
    header_report(lines, C.EXPORT_COLUMNS).write.mode("overwrite").parquet(paths["headers"])
    return paths


def ingest_case_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest the export lines into tables in the shared folder; return the typed rows."""
    lines = read_table(spark, base_dir, C.EXPORT_LINES)
    paths = ingest_exports(lines, job_dir(spark, "ingest_case_exports"))
    return spark.read.parquet(paths["cases"])


def merge_exports(cases: DataFrame, lines: DataFrame, out_dir: str) -> dict[str, str]:
    """Write the table of current cases and the quarantined export lines under ``out_dir``.

    A case of the case table takes its latest published row. Cases that only the exports have
    take their last line, by file name and line number, and have no time of publication.
    ``origin`` tells the two apart. Lines with a wrong field count or without a case
    identifier are quarantined with their file, line number, text and reason.
    """
    typed, bad = parse_lines(lines.withColumn("_text", F.col("line")), C.EXPORT_COLUMNS, C.INTEGER_COLUMNS, keys=("source_file", "line_no", "_text"))
    unnamed = typed.where(q(C.KEY).isNull()).select("source_file", "line_no", F.col("_text").alias("line"), F.lit("no_case_id").alias("reason"))
    paths = {"cases": f"{out_dir}/cases", "quarantine": f"{out_dir}/quarantine"}
    bad.drop("_text").unionByName(unnamed).write.parquet(paths["quarantine"])

    published = current_rows(cases, C.KEY, C.PUBLISHED)
    named = typed.where(q(C.KEY).isNotNull()).drop("_text").join(cases.select(C.KEY).distinct(), C.KEY, "left_anti")
    last = named.groupBy(q(C.KEY).alias("_key")).agg(F.max(F.struct("source_file", "line_no", *[q(c) for c in C.EXPORT_COLUMNS])).alias("_row"))
    exported = last.select(*[F.col("_row")[c].alias(c) for c in C.EXPORT_COLUMNS], F.lit(None).cast("timestamp").alias(C.PUBLISHED))
    merged = published.withColumn("origin", F.lit("published")).unionByName(exported.withColumn("origin", F.lit("export")))
    merged.write.parquet(paths["cases"])
    return paths


def merge_case_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    """One current row for every case of the case table and the delivered exports."""
    paths = merge_exports(case_table(spark, base_dir), read_table(spark, base_dir, C.EXPORT_LINES), job_dir(spark, "merge_case_exports"))
    return spark.read.parquet(paths["cases"])


def export_column_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """The type that each column of the exports can load as, and the first field that stands in the way."""
    return field_types(parse_lines(read_table(spark, base_dir, C.EXPORT_LINES), C.EXPORT_COLUMNS, ())[0], C.EXPORT_COLUMNS)


def load_inferred_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rows of the exports with their file and line, each column in the type that all its fields fit."""
    fields = parse_lines(read_table(spark, base_dir, C.EXPORT_LINES), C.EXPORT_COLUMNS, ())[0]
    return as_inferred(fields, field_types(fields, C.EXPORT_COLUMNS))
