"""Association and feature-scoring jobs over the case extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catprism.functions.columns import integer_columns, string_columns
from catprism.operators import association, encoding, scoring
from catprism.operators.distributions import correlation_matrix
from catprism.plans import cases as C
from catprism.plans.cleaning import recode_circumstance_of, recode_rules
from catprism.plans.profiling import case_table, categorical_columns


def sex_circumstance_crosstab(spark: SparkSession, base_dir: str) -> DataFrame:
    """Joint counts of sex and circumstance with each cell's share of its sex."""
    return association.crosstab(case_table(spark, base_dir), C.SEX, C.CIRCUMSTANCE)


def sex_circumstance_chi_square(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson independence test of sex and circumstance (Yates-corrected for 2x2)."""
    return association.chi_square_test(case_table(spark, base_dir), C.SEX, C.CIRCUMSTANCE)


def sex_circumstance_expected(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observed and expected counts of every sex x circumstance cell."""
    return association.expected_counts(case_table(spark, base_dir), C.SEX, C.CIRCUMSTANCE)


def association_columns(df: DataFrame) -> list[str]:
    """The association columns that hold at least two distinct labels."""
    return association.informative_columns(df, list(C.ASSOCIATION_COLUMNS))


def pairwise_chi_square(spark: SparkSession, base_dir: str) -> DataFrame:
    """Independence test of every unordered pair of association columns."""
    df = case_table(spark, base_dir)
    return association.pairwise_chi_square(df, association_columns(df))


def cramers_v_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cramér's V for every ordered pair of informative association columns."""
    df = case_table(spark, base_dir)
    return association.cramers_v_matrix(df, list(C.ASSOCIATION_COLUMNS), drop_constant=True)


def strong_associations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Column pairs with V of at least 0.3, flagged redundant from 0.9."""
    return association.strong_associations(cramers_v_matrix(spark, base_dir), 0.3, 0.9)


def cramers_v_with_target(spark: SparkSession, base_dir: str) -> DataFrame:
    """V of each association column against the recoded circumstance group."""
    df = case_table(spark, base_dir)
    cols = [c for c in association_columns(df) if c != C.CIRCUMSTANCE]
    recoded = recode_circumstance_of(df, recode_rules(spark, base_dir))
    return association.cramers_v_with_target(recoded, cols, C.CIRCUMSTANCE)


def column_entropy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entropy in nats and label count of each categorical column."""
    df = case_table(spark, base_dir)
    return scoring.entropy(df, categorical_columns(df))


def normalized_variance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sample variance over squared range of each integer column but the key."""
    df = case_table(spark, base_dir)
    return scoring.normalized_variance(df, integer_columns(df, exclude=[C.KEY]))


def rank_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every column but the key and timestamp scored by entropy or normalized variance."""
    df = case_table(spark, base_dir)
    return scoring.rank_features(df, exclude=[C.KEY, C.PUBLISHED])


def chi2_feature_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """For sex, area and circumstance, the ten label-encoded columns scoring highest."""
    df = case_table(spark, base_dir)
    cols = string_columns(df)
    vocab = encoding.label_vocabulary(df, cols)
    return scoring.label_chi2_scores(df, [C.SEX, "area", C.CIRCUMSTANCE], cols, vocab, k=10)


def select_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Columns with entropy >= 1.5 whose strongest partner has V >= 0.3."""
    df = case_table(spark, base_dir)
    v = cramers_v_matrix(spark, base_dir)
    ent = scoring.entropy(df, list(C.ASSOCIATION_COLUMNS))
    return scoring.select_features(v, ent, 1.5, 0.3)


def numeric_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson r of every ordered pair of integer columns."""
    df = case_table(spark, base_dir)
    return correlation_matrix(df, integer_columns(df))
