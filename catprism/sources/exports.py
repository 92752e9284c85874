"""Parsing raw lines of comma-separated exports into typed rows.

Each line is split by one Java regular expression inside the JVM (no Python
per row).  A field is either

* quoted: ``"..."`` with ``""`` standing for one quote, optionally followed by
  stray text up to the next comma, which is kept as written;
* an unterminated quote, which runs to the end of the line; or
* unquoted: anything up to the next comma, quotes included.

This is how Python's ``csv`` reader treats well-formed and malformed lines.
Every line is parsed on its own, so the work splits across tasks however the
lines are distributed among files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catprism.functions.columns import q
from catprism.functions.text import strip_ws

# Runs of non-quote characters are taken possessively (``[^"]++``): the loop then
# repeats once per run or doubled quote instead of once per character, so long
# fields do not exhaust the stack of Java's backtracking matcher.  Giving back
# part of a run could never help a match, so the fields found are unchanged.
# Every field starts at a comma (one is put before the line), so no match is empty
# and an empty first field does not swallow the second.
FIELD = r'(?s),("(?:[^"]++|"")*"[^,]*|"(?:[^"]++|"")*\z|[^,]*)'
QUOTED = r'(?s)^"((?:[^"]++|"")*)"(.*)\z'
UNTERMINATED = r'(?s)^"((?:[^"]++|"")*)\z'
BOM = "﻿"

# Field texts that exports use for "no value" (exact, case-sensitive).
EXPORT_NULL_TOKENS = ("", "NA", "N/A", "null", "NaN", "#N/A", "None")

INTEGER_TEXT = r"^-?[0-9]+$"
DECIMAL_TEXT = r"^-?[0-9]+\.[0-9]+$"


def split_fields(line: Column) -> Column:
    """The raw (still quoted) fields of a line, as an array."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD), 1)


def unquote(tok: Column) -> Column:
    """Decode one raw field: strip quotes and undouble inner quotes."""
    closed = F.concat(F.replace(F.regexp_extract(tok, QUOTED, 1), F.lit('""'), F.lit('"')),
                      F.regexp_extract(tok, QUOTED, 2))
    open_ = F.replace(F.regexp_extract(tok, UNTERMINATED, 1), F.lit('""'), F.lit('"'))
    return (F.when(~tok.startswith('"'), tok)
            .when(tok.rlike(QUOTED), closed)
            .otherwise(open_))


def parse_lines(lines: DataFrame, columns: Sequence[str], integer_columns: Sequence[str],
                line_col: str = "line", keys: Sequence[str] = ("source_file", "line_no"),
                null_tokens: Sequence[str] = EXPORT_NULL_TOKENS) -> tuple[DataFrame, DataFrame]:
    """Split export lines into ``(typed, quarantine)``.

    Blank lines and header lines (equal to the column names joined by commas,
    after dropping a leading byte-order mark) are skipped.  Lines with a field
    count other than ``len(columns)`` go to quarantine with their text and a
    reason.  In typed rows, null tokens become null and integer columns take a
    field whose edge-stripped text is an optional minus and digits, else null.
    """
    header = ",".join(columns)
    line = F.col(line_col)
    text = F.regexp_replace(line, "^" + BOM, "")
    marked = (lines.withColumn("_blank", strip_ws(text) == "")
              .withColumn("_header", text == F.lit(header))
              .where(~F.col("_blank") & ~F.col("_header"))
              .withColumn("_raw", split_fields(line))
              .withColumn("_n", F.size("_raw")))
    good = marked.where(F.col("_n") == len(columns))
    bad = marked.where(F.col("_n") != len(columns)).select(
        *keys, line.alias("line"),
        F.concat(F.lit("field_count:"), F.col("_n").cast("string")).alias("reason"))
    fields = F.transform(F.col("_raw"), unquote)
    typed = good.withColumn("_f", fields)
    toks = list(null_tokens)
    out = []
    ints = set(integer_columns)
    for i, c in enumerate(columns):
        v = F.element_at(F.col("_f"), i + 1)
        v = F.when(v.isin(toks), F.lit(None)).otherwise(v)
        if c in ints:
            s = strip_ws(v)
            v = F.when(s.rlike(INTEGER_TEXT), s.try_cast("bigint"))
        out.append(v.alias(c))
    return typed.select(*keys, *out), bad


def header_report(lines: DataFrame, columns: Sequence[str], line_col: str = "line",
                  file_col: str = "source_file", line_no_col: str = "line_no") -> DataFrame:
    """Per file: its first line number and whether that line is the expected header."""
    header = ",".join(columns)
    first = lines.groupBy(file_col).agg(
        F.min_by(F.struct(F.col(line_no_col).alias("no"), F.col(line_col).alias("text")),
                 F.col(line_no_col)).alias("_first"))
    text = F.regexp_replace(F.col("_first.text"), "^" + BOM, "")
    return first.select(file_col, F.col("_first.no").alias("first_line_no"),
                        (text == F.lit(header)).alias("header_ok"))


def field_types(fields: DataFrame, columns: Sequence[str]) -> DataFrame:
    """What the text fields of each column can load as.

    Returns column_name, position (from 1), nulls, whole, decimal, other, inferred_type
    (``bigint``, ``double`` or ``string``) and smallest_other, the first field that is no
    number. Whole numbers fit into 64 bits; edge white space doesn't count. The counts of any
    parts of a table add up, so one aggregate serves all columns.
    """
    names = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(i).cast("bigint").alias("position"), q(c).alias("field")) for i, c in enumerate(columns, 1)]))
    cells = fields.select(names.alias("_cell")).select("_cell.*")
    text = strip_ws(F.col("field"))
    is_whole = F.coalesce(text.rlike(INTEGER_TEXT) & text.try_cast("bigint").isNotNull(), F.lit(False))
    is_decimal = F.coalesce(text.rlike(DECIMAL_TEXT), F.lit(False))
    other = F.col("field").isNotNull() & ~is_whole & ~is_decimal
    counts = cells.groupBy("column_name", "position").agg(
        F.count_if(F.col("field").isNull()).alias("nulls"), F.count_if(is_whole).alias("whole"),
        F.count_if(is_decimal).alias("decimal"), F.count_if(other).alias("other"),
        F.min(F.when(other, F.col("field"))).alias("smallest_other"))
    kind = (F.when((F.col("other") > 0) | (F.col("whole") + F.col("decimal") == 0), "string")
            .when(F.col("decimal") > 0, "double").otherwise("bigint"))
    return counts.select("column_name", "position", "nulls", "whole", "decimal", "other", kind.alias("inferred_type"), "smallest_other")


def as_inferred(fields: DataFrame, types: DataFrame) -> DataFrame:
    """Casts text fields to what ``field_types`` found for them; other columns stay."""
    found = {r["column_name"]: r["inferred_type"] for r in types.select("column_name", "inferred_type").collect()}
    return fields.select(*[strip_ws(q(c)).cast(found[c]).alias(c) if found.get(c, "string") != "string" else q(c) for c in fields.columns])
