"""Distribution, time, geography and data-quality reports over the case extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catprism.functions.stats import dbl
from catprism.functions.text import norm
from catprism.operators import distributions, reports, scoring
from catprism.plans import cases as C
from catprism.plans.cleaning import recode_circumstance_of, recode_rules
from catprism.plans.profiling import case_table, categorical_columns
from catprism.sources.tables import read_table


def year_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Case counts in nine equal-width bins of event year."""
    return distributions.histogram(case_table(spark, base_dir), "event_year", 9)


def legal_age_box_by_sex(spark: SparkSession, base_dir: str) -> DataFrame:
    """Box-plot statistics of legal age per sex."""
    return distributions.box_stats(case_table(spark, base_dir), "legal_age", C.SEX, 1.5)


def temporal_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cases by year (with the yearly change), by month and by weekday label."""
    return reports.temporal_distribution(case_table(spark, base_dir),
                                         "event_year", "event_month", "event_weekday")


def geographic_hierarchy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts, shares and leaders per department and per municipality."""
    return reports.hierarchy_distribution(case_table(spark, base_dir), "department", "municipality", 3)


def cases_by_department_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cases per department and year, the year's share and the yearly change."""
    return reports.counts_by_group_year(case_table(spark, base_dir), "department", "event_year")


def circumstance_class_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size, share of all rows and rank of each recoded circumstance group."""
    df = recode_circumstance_of(case_table(spark, base_dir), recode_rules(spark, base_dir))
    counts = df.groupBy(F.col(C.CIRCUMSTANCE).alias("circumstance_group")).agg(
        F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    rank = F.row_number().over(Window.orderBy(F.desc("n"), F.asc("circumstance_group")))
    return counts.select("circumstance_group", "n", (dbl("n") / dbl(total)).alias("share"),
                         rank.cast("bigint").alias("rank"))


def department_top_circumstances(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three most frequent known circumstance groups of each department."""
    df = recode_circumstance_of(case_table(spark, base_dir), recode_rules(spark, base_dir))
    known = df.where(F.col(C.CIRCUMSTANCE) != C.UNKNOWN_GROUP).select(
        "department", F.col(C.CIRCUMSTANCE).alias("circumstance_group"))
    return reports.top_groups_within(known, "department", "circumstance_group", 3)


def age_group_by_sex(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distribution of victims over age bands within each sex."""
    return reports.share_within(case_table(spark, base_dir), C.SEX, "age_group")


def missing_rate_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Percent of missing cells per categorical column and event year."""
    df = case_table(spark, base_dir)
    return reports.missing_rate_by(df, "event_year", categorical_columns(df))


def publication_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many cases of each event year were published two or more years late."""
    return reports.publication_lag(case_table(spark, base_dir), "event_year", C.PUBLISHED, 2)


def repeated_case_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Case ids found in several rows, with their number of distinct versions."""
    return reports.repeated_keys(case_table(spark, base_dir), C.KEY, C.PUBLISHED)


def geo_code_consistency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Case rows whose codes or place names disagree with the municipality table."""
    cases = case_table(spark, base_dir)
    towns = read_table(spark, base_dir, C.MUNICIPALITIES).select(
        "municipality_code", F.lit(True).alias("_known"), F.col("department_code").alias("_dept"),
        F.col("municipality").alias("_town"), F.col("department").alias("_dname"))
    joined = cases.join(towns, "municipality_code", "left")
    reason = (F.when(F.col("municipality_code").isNull(), F.lit("missing_code"))
              .when(F.col("_known").isNull(), F.lit("unknown_code"))
              .when(~F.col("department_code").eqNullSafe(F.col("_dept")), F.lit("department_mismatch"))
              .when(~F.col("municipality").eqNullSafe(F.col("_town"))
                    | ~F.col("department").eqNullSafe(F.col("_dname")), F.lit("name_mismatch")))
    return (joined.select(C.KEY, "municipality_code", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def age_consistency(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many cases have impossible ages or disagree with their age band or adult flag."""
    df = case_table(spark, base_dir)
    age = F.col("legal_age")
    band = F.col("age_group")
    lo = F.regexp_extract(band, r"^\((\d+) a (\d+)\)$", 1)
    hi = F.regexp_extract(band, r"^\((\d+) a (\d+)\)$", 2)
    open_lo = F.regexp_extract(band, r"^\((\d+) y más\)$", 1)
    valid = age.between(0, 120)
    lo_v = F.when(lo != "", lo.cast("bigint")).when(open_lo != "", open_lo.cast("bigint"))
    hi_v = F.when(hi != "", hi.cast("bigint"))
    outside = (age < lo_v) | (hi_v.isNotNull() & (age > hi_v))
    flags = {
        "impossible_age": age.isNotNull() & ~valid,
        "band_mismatch": age.isNotNull() & band.isNotNull() & valid & F.coalesce(outside, F.lit(False)),
        "adult_mismatch": ((F.col(C.ADULT_GROUP) == C.MINOR) & (age >= 18))
        | ((F.col(C.ADULT_GROUP) == C.ADULT) & (age < 18)),
        "age_disagreement": age.isNotNull() & F.col("natural_age").isNotNull()
        & (age != F.col("natural_age")),
    }
    one = df.agg(*[F.sum(F.coalesce(v, F.lit(False)).cast("long")).alias(k) for k, v in flags.items()])
    pairs = F.array(*[F.struct(F.lit(k).alias("issue"),
                               F.coalesce(F.col(k), F.lit(0)).cast("bigint").alias("n"))
                      for k in flags])
    return one.select(F.inline(pairs))


def natural_age_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Natural age in ten equal-width bins shared by all sexes, counted per victim
    sex with empty bins kept, to compare the age profiles of the sexes."""
    return distributions.histogram_by(case_table(spark, base_dir), "natural_age", C.SEX, 10)


def department_hierarchy_entropy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entropy of municipality within each department: how spread each
    department's cases are over its municipalities, ranked from most spread."""
    return scoring.entropy_within(case_table(spark, base_dir), "department", "municipality")


def homicide_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Homicides per 100,000 residents for every municipality and year, ranked within the year.

    Municipalities without a case in a year have a rate of 0. The population is the
    same for all years; the rate is null where it is null or 0.
    """
    cases = case_table(spark, base_dir).where("event_year is not null")
    found = cases.groupBy("municipality_code", "event_year").agg(F.count_distinct(C.KEY).alias("_found"))
    towns = read_table(spark, base_dir, C.MUNICIPALITIES).select("municipality_code", "municipality", "department", "population")
    grid = towns.crossJoin(cases.select("event_year").distinct())  # every town has a row for every year
    rate = F.when(F.col("population") != 0, F.lit(100000.0) * F.col("cases") / F.col("population"))
    order = Window.partitionBy("event_year").orderBy(F.desc_nulls_last("rate"), "municipality_code")
    return (grid.join(found, ["municipality_code", "event_year"], "left")
            .withColumn("cases", F.coalesce("_found", F.lit(0)).cast("bigint"))
            .withColumn("rate", rate).withColumn("rank", F.row_number().over(order).cast("bigint"))
            .select("municipality_code", "event_year", "municipality", "department", "cases", "population", "rate", "rank"))


def monthly_deviations(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each department's monthly cases are from its twelve months before, in standard deviations.

    Every department has a row for every month between the first and the last of the
    table. The first twelve months have nothing to compare with.
    """
    number = F.array_position(F.array(*map(F.lit, C.MONTHS)), norm(F.col("event_month")))
    cases = (case_table(spark, base_dir).where(F.col("department").isNotNull() & F.col("event_year").isNotNull() & (number > 0))
             .select("department", F.make_date(F.col("event_year").cast("int"), number.cast("int"), F.lit(1)).alias("month_start"), C.KEY))
    found = cases.groupBy("department", "month_start").agg(F.count_distinct(C.KEY).alias("_found"))
    months = cases.agg(F.min("month_start").alias("a"), F.max("month_start").alias("b")).select(
        F.explode(F.expr("sequence(a, b, interval 1 month)")).alias("month_start"))
    year = Window.partitionBy("department").orderBy("month_start").rowsBetween(-12, -1)
    full, varied = F.count("cases").over(year) == 12, F.min("cases").over(year) != F.max("cases").over(year)
    return (cases.select("department").distinct().crossJoin(months)  # months without a case count, too
            .join(found, ["department", "month_start"], "left")
            .select("department", "month_start", F.coalesce("_found", F.lit(0)).cast("bigint").alias("cases"))
            .withColumn("expected", F.when(full, F.avg("cases").over(year)))
            .withColumn("deviation", F.when(full & varied, (F.col("cases") - F.col("expected")) / F.stddev_samp("cases").over(year))))
