"""The exploratory report, the ordered cleaning chain and the end-to-end job.

``preprocess`` keeps the order of the cleaning steps, because it changes the
answer: the group-membership mode is taken before the date filters, one-hot
levels and country counts after them.  The deduplicated table is written
to the shared folder once, so the later steps, which each aggregate their own
input, do not repeat the deduplication shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from catprism.functions.columns import integer_columns, numeric_columns, string_columns
from catprism.operators import association, cleaning, counts, distributions, encoding, profile, scoring
from catprism.operators.mca import fit as fit_mca
from catprism.plans import cases as C
from catprism.plans.cleaning import normalize_scene_of, recode_circumstance_of, recode_marital_status_of, recode_rules
from catprism.plans.profiling import case_table
from catprism.sources.csv import read_typed_csv, write_csv
from catprism.sources.tables import job_dir, kept


def case_labels(df: DataFrame) -> DataFrame:
    """Label counts of all text columns but free text, counted once for every report that needs them."""
    return kept(counts.label_counts(df, string_columns(df, exclude=C.FREE_TEXT)), "label_counts")


def explore(df: DataFrame, labels: DataFrame | None = None) -> dict[str, DataFrame]:
    """The exploratory report of a raw case table, as lazy DataFrames; ``labels`` are its ``case_labels``."""
    cats = string_columns(df, exclude=C.FREE_TEXT)
    labels = case_labels(df) if labels is None else labels
    distinct = kept(profile.distinct_counts(df), "distinct_counts")
    return {
        "column_kinds": profile.column_kinds(df, distinct),
        "null_counts": profile.null_counts(df).orderBy(F.desc("nulls"), "column_name"),
        "value_counts": counts.value_counts(df, cats, labels),
        "column_profile": profile.column_profile(df, distinct),
        "category_domains": counts.category_domains(df, cats, labels),
        "group_shares": counts.group_shares(df, [C.SEX, C.CIRCUMSTANCE], labels),
        "numeric_describe": profile.numeric_describe(df, numeric_columns(df)),
        "top_categories": counts.top_categories(df, list(C.KEY_COLUMNS), 10, labels),
        "year_histogram": distributions.histogram(df, "event_year", 9),
        "legal_age_box": distributions.box_stats(df, "legal_age", C.SEX),
        "top8_circumstances": counts.top_labels(df, C.CIRCUMSTANCE, 8, "circumstance"),
        "numeric_correlations": distributions.correlation_matrix(df, integer_columns(df)),
        "sex_circumstance_crosstab": association.crosstab(df, C.SEX, C.CIRCUMSTANCE),
        "sex_circumstance_test": association.chi_square_test(df, C.SEX, C.CIRCUMSTANCE),
        "sex_circumstance_expected": association.expected_counts(df, C.SEX, C.CIRCUMSTANCE),
    }


def preprocess(df: DataFrame, rules: DataFrame, labels: DataFrame | None = None) -> tuple[DataFrame, dict[str, DataFrame]]:
    """The ordered cleaning chain; returns the prepared table and its diagnostics. ``labels`` are the ``case_labels`` of ``df``."""
    diagnostics = {"rare_labels": counts.rare_labels(df, string_columns(df, exclude=C.FREE_TEXT), labels=labels)}
    out = cleaning.drop_columns(df, C.REDUNDANT_COLUMNS)
    diagnostics["value_counts_after_drop"] = counts.value_counts(
        out, string_columns(out, exclude=C.FREE_TEXT), labels)
    out = normalize_scene_of(out, rules)
    out = kept(cleaning.drop_duplicate_rows(out), "distinct_cases")
    out = cleaning.impute_mode(out, C.GROUP_MEMBERSHIP)
    out = cleaning.drop_null_rows(out, C.DATE_COLUMNS)
    out = cleaning.drop_sentinel_rows(out, C.DATE_COLUMNS)
    out = encoding.one_hot(out, C.ADULT_GROUP, C.ONE_HOT_PREFIXES[C.ADULT_GROUP])
    out = recode_marital_status_of(out, rules)
    out = encoding.one_hot(out, C.MARITAL_STATUS, C.ONE_HOT_PREFIXES[C.MARITAL_STATUS])
    out = cleaning.lump_rare(out, C.BIRTH_COUNTRY, C.RARE_COUNTRY_MIN_ROWS, other=C.OTHER_GROUP)
    out = recode_circumstance_of(out, rules)
    # Missing values of the projected columns are a category of their own from here on.
    return cleaning.as_category(out, list(C.KEY_COLUMNS), "nan"), diagnostics


def prepared_diagnostics(prepared: DataFrame) -> dict[str, DataFrame]:
    """What the prepared table says about its columns: associations, rankings and the projection."""
    texts = string_columns(prepared, exclude=C.FREE_TEXT)
    return {
        "cramers_v_matrix": association.cramers_v_matrix(prepared, texts),
        "feature_ranking": scoring.rank_features(prepared, exclude=[C.KEY, C.PUBLISHED]),
        "one_hot_target_scores": one_hot_target_scores(prepared),
        "case_projection": fit_mca(prepared, list(C.KEY_COLUMNS), 2).transform(prepared, keep=[C.KEY]),
    }


def prepared_cases(spark: SparkSession, base_dir: str) -> DataFrame:
    return preprocess(case_table(spark, base_dir), recode_rules(spark, base_dir))[0]


def _summary(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, "output string, rows bigint")


def explore_cases(spark: SparkSession, base_dir: str) -> DataFrame:
    """The exploratory report as one table: the section, and each of its lines as a JSON object.

    Sections and their columns are those of ``explore``; a line names its columns, nulls included.
    """
    lines = [frame.select(F.lit(name).alias("section"), F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("line"))
             for name, frame in explore(case_table(spark, base_dir)).items()]
    return reduce(DataFrame.unionByName, lines)


def preprocess_cases(spark: SparkSession, base_dir: str) -> DataFrame:
    """The prepared case table."""
    return prepared_cases(spark, base_dir)


def write_table_csv(df: DataFrame, path: str) -> int:
    """Write ``df`` as a header CSV folder and return the number of rows written."""
    write_csv(df, path)
    return df.count()


def write_cases_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Save the case table as a header CSV folder in the shared folder."""
    path = f"{job_dir(spark, 'write_cases_csv')}/cases_csv"
    n = write_table_csv(case_table(spark, base_dir), path)
    return spark.createDataFrame([(n,)], "rows_written bigint")


def read_cases_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Save the case table as header CSV files and load it from there, missing-value tokens as null."""
    cases = case_table(spark, base_dir)
    path = f"{job_dir(spark, 'read_cases_csv')}/cases_csv"
    write_csv(cases, path)
    return read_typed_csv(spark, path, cases.schema)


def run_pipeline(spark: SparkSession, cases: DataFrame, rules: DataFrame, out_dir: str) -> DataFrame:
    """Explore, clean and save: report sections as Parquet tables and the prepared
    table as a header CSV folder under ``out_dir``; returns one row per output."""
    rows, labels = [], case_labels(cases)
    for name, frame in explore(cases, labels).items():
        frame.write.mode("overwrite").parquet(f"{out_dir}/report/{name}")
        rows.append((f"report/{name}", spark.read.parquet(f"{out_dir}/report/{name}").count()))
    prepared, diagnostics = preprocess(cases, rules, labels)
    prepared = kept(prepared, "prepared_cases")
    for name, frame in (diagnostics | prepared_diagnostics(prepared)).items():
        frame.write.mode("overwrite").parquet(f"{out_dir}/diagnostics/{name}")
    rows.append(("prepared_csv", write_table_csv(prepared, f"{out_dir}/prepared_csv")))
    return _summary(spark, rows)


def prepare_cases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load, explore, clean and save the case extract into the shared folder."""
    return run_pipeline(spark, case_table(spark, base_dir), recode_rules(spark, base_dir),
                        job_dir(spark, "prepare_cases"))


def mca_fit_and_score_prepared(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit the two-dimensional MCA on the prepared table and score its rows."""
    prepared = cleaning.as_category(prepared_cases(spark, base_dir), list(C.KEY_COLUMNS), "nan")
    model = fit_mca(prepared, list(C.KEY_COLUMNS), 2)
    return model.transform(prepared, keep=[C.KEY])


def one_hot_targets(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.BooleanType)]


def one_hot_target_scores(prepared: DataFrame, k: int = 10) -> DataFrame:
    """Score the prepared table's columns against each of its one-hot indicators.

    Text columns are label-encoded, indicators count as 0/1 and numeric columns
    are used when they hold no negative or null value (the statistic needs
    non-negative magnitudes).  The key and the timestamp are left out.
    """
    from pyspark.sql import Window

    targets = one_hot_targets(prepared)
    texts = string_columns(prepared)
    nums = integer_columns(prepared, exclude=[C.KEY])
    if nums:
        row = prepared.agg(*[F.min(F.coalesce(F.col(c), F.lit(-1))).alias(c) for c in nums]).first()
        nums = [c for c in nums if row[c] is not None and row[c] >= 0]
    vocab = encoding.label_vocabulary(prepared, texts)
    parts = [scoring.label_chi2_scores(prepared, targets, texts, vocab, k=None)]
    flags = nums + targets
    if flags:
        parts.append(scoring.class_sum_chi2(prepared, targets, flags, k=None))
    scores = parts[0]
    for p in parts[1:]:
        scores = scores.unionByName(p)
    w = Window.partitionBy("target").orderBy(F.desc_nulls_last("score"), F.asc("feature"))
    return (scores.drop("rank").withColumn("rank", F.row_number().over(w).cast("bigint"))
            .where(F.col("rank") <= k))


def chi2_scores_one_hot_targets(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten columns that say most about each one-hot indicator of the prepared table."""
    return one_hot_target_scores(prepared_cases(spark, base_dir))


def prepared_cramers_v_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cramér's V for every ordered pair of the prepared table's informative text
    columns (free text aside): the associations that remain once scenes are
    normalized, statuses and circumstances recoded and rare countries lumped."""
    prepared = prepared_cases(spark, base_dir)
    cols = string_columns(prepared, exclude=C.FREE_TEXT)
    return association.cramers_v_matrix(prepared, cols, drop_constant=True)


def prepared_feature_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """The prepared table's columns but the key and timestamp, ranked in one list:
    entropy for text and one-hot indicator columns, normalized variance for
    numeric ones."""
    prepared = prepared_cases(spark, base_dir)
    return scoring.rank_features(prepared, exclude=[C.KEY, C.PUBLISHED])
