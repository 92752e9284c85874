"""Row filters, deduplication and value recoding for categorical tables.

Every operator returns a new DataFrame with the input's column order.  Values
derived from the whole column (a mode, a frequency threshold) are computed by
an aggregate and joined back to the rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catprism.functions.columns import q, string_columns
from catprism.functions.text import MISSING_MARKERS, SIN_INFORMACION, norm, spelling_key
from catprism.operators.lookup import looked_up, mapping_table
from catprism.sources.tables import kept

#: Slots of the bit map that tells which rows may have a copy (2 MB).
REPEAT_SLOTS = 1 << 24


def _replace(df: DataFrame, col: str, expr: Column) -> DataFrame:
    return df.select(*[expr.alias(c) if c == col else q(c) for c in df.columns])


def _replace_many(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    return df.select(*[exprs[c].alias(c) if c in exprs else q(c) for c in df.columns])


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop the listed columns; absent names are ignored."""
    present = set(df.columns)
    return df.drop(*[c for c in cols if c in present])


def _repeated_slots(hashes: DataFrame) -> DataFrame:
    """A bit map of the slots of all hashes that occur more than once, as ``_word`` and ``_bits``; its size is fixed."""
    slot = F.pmod("_hash", F.lit(REPEAT_SLOTS))
    repeated = hashes.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(slot.alias("_slot"))
    return repeated.groupBy(F.expr("_slot div 64").alias("_word")).agg(F.expr("bit_or(shiftleft(1L, cast(_slot % 64 as int)))").alias("_bits"))


def split_repeats(df: DataFrame, cols: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """``(single, repeated)`` rows of ``df``: no other row has the values of a single row in ``cols``.

    A row whose hash occurs once has no equal. Only hashes are shuffled to find these, so
    later steps need to bring together the repeated rows alone.
    """
    rows = df.withColumn("_hash", F.xxhash64(*[q(c) for c in cols]))
    slot = F.pmod("_hash", F.lit(REPEAT_SLOTS))
    found = (rows.withColumn("_slot", slot).withColumn("_word", F.expr("_slot div 64"))
             .join(F.broadcast(_repeated_slots(rows.select("_hash"))), "_word", "left"))
    may_repeat = F.expr("coalesce(shiftrightunsigned(_bits, cast(_slot % 64 as int)) & 1L, 0L) = 1L")
    own = [q(c) for c in df.columns]
    return found.where(~may_repeat).select(*own), found.where(may_repeat).select(*own)


def _distinct_rows(df: DataFrame) -> DataFrame:
    single, repeated = split_repeats(df, df.columns)
    return single.unionAll(repeated.dropDuplicates())


def drop_duplicate_rows(df: DataFrame, ignore: Sequence[str] = ()) -> DataFrame:
    """Each distinct row once, comparing every column exactly; nulls are equal.

    Columns in ``ignore`` aren't compared: of rows that differ only there, the one
    with the smallest values in them stays, in the order given and nulls first.
    Absent names are ignored.
    """
    own = [c for c in dict.fromkeys(ignore) if c in df.columns]
    if not own:
        return _distinct_rows(df)
    rest = [q(c) for c in df.columns if c not in own] or [F.lit("")]
    least = df.groupBy(*rest).agg(F.min(F.struct(*[q(c) for c in own])).alias("_least"))
    return least.select(*[F.col("_least").getField(c).alias(c) if c in own else q(c) for c in df.columns])


def drop_null_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows where any listed column is null."""
    return df.na.drop("any", subset=list(cols))


def drop_sentinel_rows(df: DataFrame, cols: Sequence[str],
                       sentinels: Sequence[str] = (SIN_INFORMACION,)) -> DataFrame:
    """Drop rows where a listed column, stripped and lower-cased, is a sentinel.

    A null cell never matches, so rows with nulls survive unless another listed
    column matches.
    """
    hit = F.lit(False)
    for c in cols:
        hit = hit | F.coalesce(norm(q(c).cast("string")).isin(list(sentinels)), F.lit(False))
    return df.where(~hit)


def normalize_text(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Strip edge Unicode white space and lower-case; accents and inner spaces stay."""
    return _replace_many(df, {c: norm(q(c)) for c in cols})


def _replace_found(df: DataFrame, col: str, rules: Mapping[str, str] | DataFrame, expr: Column) -> DataFrame:
    # ``expr`` sees what the rules hold for the cell as ``_found``.
    table = rules if isinstance(rules, DataFrame) else mapping_table(df.sparkSession, rules)
    return looked_up(df, col, table, "_found").select(*[expr.alias(c) if c == col else q(c) for c in df.columns])


def replace_values(df: DataFrame, col: str, rules: Mapping[str, str] | DataFrame) -> DataFrame:
    """Whole-value replacement by a dictionary or a table of (old, new); values without an entry are kept."""
    return _replace_found(df, col, rules, F.coalesce("_found", q(col)))


def recode(df: DataFrame, col: str, rules: Mapping[str, str] | DataFrame,
           default: str | None = None) -> DataFrame:
    """Exact, case-sensitive lookup; unmapped values and nulls become ``default``."""
    return _replace_found(df, col, rules, F.coalesce("_found", F.lit(default).cast("string")))


def impute_mode(df: DataFrame, col: str,
                sentinels: Sequence[str] = (SIN_INFORMACION,)) -> DataFrame:
    """Replace sentinel cells with the most frequent other raw value.

    Sentinels are matched after stripping and lower-casing.  The mode counts
    every non-null, non-sentinel value, ties going to the smallest in code-point
    order; real nulls are not filled.  With no candidate nothing changes.
    """
    hit = F.coalesce(norm(q(col)).isin(list(sentinels)), F.lit(False))
    counts = (df.where(q(col).isNotNull() & ~hit).groupBy(q(col).alias("v"))
              .agg(F.count(F.lit(1)).alias("n")))
    best = counts.orderBy(F.desc("n"), F.asc("v")).first()
    if best is None:
        return df
    return _replace(df, col, F.when(hit, F.lit(best["v"])).otherwise(q(col)))


def lump_rare(df: DataFrame, col: str, min_count: int | None = 50,
              min_share: float | None = None, other: str = "Otros") -> DataFrame:
    """Labels seen strictly fewer than ``min_count`` times (or below ``min_share`` of
    non-null rows) become ``other``; nulls stay null."""
    present = df.where(q(col).isNotNull())
    threshold = min_count if min_share is None else min_share * present.count()
    rare = (present.groupBy(q(col).alias("label")).agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") < F.lit(threshold)).select("label", F.lit(other).alias("value")))
    return replace_values(df, col, kept(rare, "rare_labels"))


def as_category(df: DataFrame, cols: Sequence[str], null_label: str = "nan") -> DataFrame:
    """Cast to text; null becomes ``null_label`` (missing kept as its own category)."""
    return _replace_many(df, {c: F.coalesce(q(c).cast("string"), F.lit(null_label))
                              for c in cols})


def standardize_missing(df: DataFrame, cols: Sequence[str] | None = None,
                        markers: Sequence[str] = MISSING_MARKERS,
                        to: str | None = None) -> DataFrame:
    """Rewrite nulls, blanks and every spelling of a missing-data marker to ``to``
    (null by default)."""
    cols = list(cols) if cols is not None else string_columns(df)
    keys = [""] + list(markers)
    marker = F.lit(to).cast("string")
    return _replace_many(df, {c: F.when(F.coalesce(norm(q(c)).isin(keys), F.lit(True)), marker)
                              .otherwise(q(c)) for c in cols})


def spelling_variants(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Labels that differ only in case, edge white space or accents, with the set's
    most frequent spelling (ties to the smallest) as ``canonical``."""
    from catprism.operators.counts import label_counts
    from pyspark.sql import Window

    cols = list(cols) if cols is not None else string_columns(df)
    counts = (label_counts(df, cols).where(F.col("value").isNotNull())
              .withColumn("_key", spelling_key(F.col("value"))))
    w = Window.partitionBy("column_name", "_key")
    best = F.min_by(F.col("value"), F.struct(-F.col("n"), F.col("value"))).over(w)
    return (counts.withColumn("_size", F.count(F.lit(1)).over(w))
            .withColumn("canonical", best)
            .where(F.col("_size") >= 2)
            .select("column_name", "value", "n", "canonical"))


def spelling_rewrites(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(column_name, value, canonical, n)`` for every label that is not the
    canonical spelling of its variant set."""
    return spelling_variants(df, cols).where(F.col("value") != F.col("canonical"))


def unify_spellings(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rewrite each label to the most frequent spelling of its variant set."""
    rewrites = kept(spelling_rewrites(df, cols), "spelling_rewrites")
    affected = {r["column_name"] for r in rewrites.select("column_name").distinct().collect()}
    for c in cols:
        if c in affected:
            df = replace_values(df, c, rewrites.where(F.col("column_name") == c).select("value", "canonical"))
    return df


def spelling_change_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(column_name, labels_rewritten, cells_changed)``: how much unifying the
    spellings changes each listed column, zero rows included."""
    changed = spelling_rewrites(df, cols).groupBy("column_name").agg(
        F.count(F.lit(1)).alias("_labels"), F.sum("n").alias("_cells"))
    names = df.sparkSession.createDataFrame([(i, c) for i, c in enumerate(cols)],
                                            "_pos int, column_name string")
    return (names.join(changed, "column_name", "left").orderBy("_pos")
            .select("column_name", F.coalesce("_labels", F.lit(0)).cast("bigint").alias("labels_rewritten"),
                    F.coalesce("_cells", F.lit(0)).cast("bigint").alias("cells_changed")))
