"""Quality rules for texts, and robust outliers among what passes them.

Counts of words, symbols and repetitions feed a few plain rules. The texts that pass are
then compared with their like, the texts of the same language and source: a handful of
statistics per text is described by a minimum covariance determinant estimate, that is,
the mean and covariance of the three quarters of the group that lie closest together.
Texts far from that core by Mahalanobis distance are rejected, however many they are, up to
a quarter of the group.

Everything runs as built-in Spark expressions. The search for the core takes steps over a
narrow table of statistics: each step bins the distances to the last estimates, so a group of any
size is summed up in a few hundred rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catprism.sources.tables import kept

BLANK = r"[\x20\x09-\x0D]"
WINDOW = 5  # words of a repeated passage
#: Share of a group that makes up its core, and how likely a normal text is to be rejected.
CORE, ERROR = 0.75, 1e-5
#: Differences below this in a statistic mean nothing, even if the core has smaller ones.
LEAST_SPREAD = 0.02
#: Texts that a group needs for estimates of its own.
LEAST_TEXTS = 100
STEPS, BINS_PER_OCTAVE = 20, 8
#: What is compared. The constants keep the values of short texts close to those of long ones.
STATISTICS = {
    "word_length": "ln((word_chars + 100) / (n_words + 20))",
    "symbols": "sqrt(n_symbols / (word_chars + 100))",
    "vocabulary": "ln(n_distinct + 20) / ln(n_words + 20)",
    "capitals": "sqrt((n_capitals + 2) / (word_chars + 100))",
    "marks": "sqrt((n_marks + 3) / (word_chars + 100))",
}
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def text_counts(docs: DataFrame) -> DataFrame:
    """Adds what the rules and statistics count in the column ``text``; a null text has no words."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = docs.withColumns(
        {
            "words": F.array_remove(F.split(text, BLANK + "+"), ""),
            "lines": lines,
            "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long"),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_marks": F.regexp_count(text, F.lit("[.,;:!?]")),
        }
    ).drop("text")
    passages = F.transform(F.sequence(F.lit(1), F.size("words") - WINDOW + 1), lambda i: F.xxhash64(F.slice("words", i, WINDOW)))
    counted = counted.withColumns(
        {
            "n_words": F.size("words").cast("long"),
            "n_distinct": F.size(F.array_distinct("words")),
            "word_chars": F.length(F.array_join("words", "")).cast("long"),
            "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
            "passages": F.when(F.size("words") >= WINDOW, passages),
        }
    ).drop("words", "lines")
    # Equal passages stand side by side once they are in order.
    ordered = F.array_sort(F.transform("passages", lambda x, i: F.struct(x.alias("passage"), i.alias("at"))))
    counted = counted.withColumn("ordered", F.when(F.size("passages") > F.size(F.array_distinct("passages")), ordered)).drop("passages")
    beside = lambda x, i: (F.get("ordered", i - 1)["passage"] == x["passage"]) | (F.get("ordered", i + 1)["passage"] == x["passage"])
    places = F.array_sort(F.array_compact(F.transform("ordered", lambda x, i: F.when(beside(x, i), x["at"]))))
    start = F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last"))
    covered = F.aggregate(places, start, lambda seen, at: F.struct((seen["n"] + F.least(at - seen["last"], F.lit(WINDOW))).alias("n"), at.alias("last")), lambda seen: seen["n"])
    return counted.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("ordered")


def _chi_square(freedom: int, x: float) -> float:
    """The chance that a chi-square variable is at most x."""
    term = total = 1 / math.gamma(freedom / 2 + 1)
    for k in range(1, 400):
        total += (term := term * x / 2 / (freedom / 2 + k))
    return total * math.exp(-x / 2) * (x / 2) ** (freedom / 2)


def chi_square_quantile(freedom: int, chance: float) -> float:
    low, high = 0.0, 200.0
    while high - low > 1e-9:
        low, high = (low, (low + high) / 2) if _chi_square(freedom, (low + high) / 2) >= chance else ((low + high) / 2, high)
    return high


def comparison_groups(rows: DataFrame, fits: Column, least: int = LEAST_TEXTS) -> DataFrame:
    """Adds ``group``: language and source, the language for sources with few fitting rows, and one group for languages with few of those.

    A null source counts with the small ones of its language, and a null language with the small languages.
    """
    sources = kept(rows.where(fits & F.col("lang").isNotNull()).groupBy("lang", "source").agg(F.count("*").alias("n")), "source_sizes")
    small = F.col("source").isNull() | (F.col("n") < least)
    langs = sources.where(small).groupBy("lang").agg(F.sum("n").alias("rest"))
    placed = sources.where(~small).select(F.to_json(F.struct("lang", "source")).alias("own"), F.lit(True).alias("large"))
    placed = placed.unionByName(langs.where(F.col("rest") >= least).select(F.to_json(F.struct("lang")).alias("own"), F.lit(True).alias("large")))
    placed = kept(placed, "large_groups")
    for name, columns in (("_source", ("lang", "source")), ("_lang", ("lang",))):
        rows = rows.withColumn(name, F.to_json(F.struct(*columns))).join(placed.select(F.col("own").alias(name), F.col("large").alias(f"{name}_large")), name, "left")
    group = F.when(F.col("source").isNotNull() & F.col("_source_large") & F.col("lang").isNotNull(), F.col("_source")).when(F.col("lang").isNotNull() & F.col("_lang_large"), F.col("_lang")).otherwise("{}")
    return rows.withColumn("group", group).drop("_source", "_lang", "_source_large", "_lang_large")


def _products(features: list[str]) -> list[tuple[int, int]]:
    return [(i, j) for i in range(len(features)) for j in range(i + 1)]


def _sums(features: list[str]) -> list[Column]:
    return [F.sum(name).alias(f"s{i}") for i, name in enumerate(features)] + [F.sum(F.col(features[i]) * F.col(features[j])).alias(f"p{i}_{j}") for i, j in _products(features)]


def _estimates(sums: DataFrame, features: list[str], scale: float) -> DataFrame:
    """Means (m), the inverse of the triangular root of the covariance (k), and the logarithm of its determinant (size)."""
    size, pairs = len(features), _products(features)
    df = sums.withColumns({f"m{i}": F.col(f"s{i}") / F.col("n") for i in range(size)})
    df = df.withColumns({f"c{i}_{j}": (F.col(f"p{i}_{j}") / F.col("n") - F.col(f"m{i}") * F.col(f"m{j}")) * scale + (LEAST_SPREAD**2 if i == j else 0) for i, j in pairs})
    for j in range(size):
        known = lambda i: sum((F.col(f"l{i}_{k}") * F.col(f"l{j}_{k}") for k in range(j)), F.lit(0.0))
        df = df.withColumn(f"l{j}_{j}", F.sqrt(F.greatest(F.col(f"c{j}_{j}") - known(j), F.lit(LEAST_SPREAD**2))))
        df = df.withColumns({f"l{i}_{j}": (F.col(f"c{i}_{j}") - known(i)) / F.col(f"l{j}_{j}") for i in range(j + 1, size)})
    for i in range(size):
        row = {f"k{i}_{j}": -sum((F.col(f"l{i}_{k}") * F.col(f"k{k}_{j}") for k in range(j, i)), F.lit(0.0)) / F.col(f"l{i}_{i}") for j in range(i)}
        df = df.withColumns(row | {f"k{i}_{i}": 1 / F.col(f"l{i}_{i}")})
    volume = sum((F.log(f"l{i}_{i}") for i in range(size)), F.lit(0.0)).alias("size")
    return df.select("group", "start", *(f"m{i}" for i in range(size)), *(f"k{i}_{j}" for i, j in pairs), volume)


def squared_distance(features: list[str]) -> Column:
    """The squared Mahalanobis distance of a row that has its group's estimates beside it."""
    apart = [F.col(name) - F.col(f"m{i}") for i, name in enumerate(features)]
    return sum((F.pow(sum((F.col(f"k{i}_{j}") * apart[j] for j in range(i + 1)), F.lit(0.0)), F.lit(2)) for i in range(len(features))), F.lit(0.0))


def core_estimates(rows: DataFrame, features: list[str]) -> DataFrame:
    """The minimum covariance determinant estimates of each ``group``.

    The search starts from all rows and from quartiles. Each step keeps the rows nearest to
    the last estimates and estimates again, which never enlarges the determinant by more
    than the width of a bin allows. The start with the smaller determinant wins.
    """
    size = len(features)
    scale = CORE / _chi_square(size + 2, chi_square_quantile(size, CORE))
    quartiles = [F.percentile_approx(name, [0.25, 0.5, 0.75], 1000).alias(f"q{i}") for i, name in enumerate(features)]
    first = kept(rows.groupBy("group").agg(F.count("*").alias("n"), *_sums(features), *quartiles), "first_sums")
    spread = {f"s{i}": F.col(f"q{i}")[1] * F.col("n") for i in range(size)}
    width = lambda i: (F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349
    spread |= {f"p{i}_{j}": (F.col(f"q{i}")[1] * F.col(f"q{j}")[1] + (F.pow(width(i), F.lit(2)) if i == j else 0)) * F.col("n") for i, j in _products(features)}
    starts = [first.withColumn("start", F.lit(0)), first.withColumns(spread | {"start": F.lit(1)})]
    estimates = kept(_estimates(starts[0].unionByName(starts[1]), features, scale), "estimates")
    last = None
    for _ in range(STEPS):
        bin_ = F.floor(F.log2(squared_distance(features) + 1e-9) * BINS_PER_OCTAVE).alias("bin")
        binned = rows.join(estimates, "group").groupBy("group", "start", bin_).agg(F.count("*").alias("n"), *_sums(features))
        whole = Window.partitionBy("group", "start")
        nearer = F.sum("n").over(whole.orderBy("bin")) - F.col("n")
        core = binned.withColumn("inside", nearer < CORE * F.sum("n").over(whole)).where("inside")
        names = ["n", *(f"s{i}" for i in range(size)), *(f"p{i}_{j}" for i, j in _products(features))]
        estimates = kept(_estimates(core.groupBy("group", "start").agg(*(F.sum(x).alias(x) for x in names)), features, scale), "estimates")
        volume = estimates.agg(F.sum("size")).first()[0]
        if volume is None or last is not None and abs(last - volume) < 1e-9 * max(1, abs(volume)):
            break
        last = volume
    return estimates.groupBy("group").agg(F.min_by(F.struct(*[x for x in estimates.columns if x != "group"]), F.struct("size", "start")).alias("own")).select("group", "own.*")


def judge_texts(docs: DataFrame) -> DataFrame:
    """Counts, the verdict of the plain rules, and whether each text is kept.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines (lines equal to an earlier
    one), n_repeat_words (words in passages of five that occur again), base_failed, kept and
    distance (squared, null for texts that fail the rules or have too few to compare with).
    The rules fail texts of fewer than ten words or with more than a fifth of repeated
    words, so null and empty texts fail. Repeated rows are judged one by one.
    """
    counts = text_counts(docs.select("doc_id", F.col("lang").cast("string").alias("lang"), F.col("source").cast("string").alias("source"), "text"))
    failed = ((F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))).alias("base_failed")
    rows = kept(counts.select("doc_id", "lang", "source", *COUNTS, failed, *(F.expr(x).alias(name) for name, x in STATISTICS.items())), "text_statistics")
    rows = kept(comparison_groups(rows, ~F.col("base_failed")), "grouped_statistics")
    features = [*STATISTICS]
    fitting = rows.where("not base_failed")
    sizes = fitting.groupBy("group").agg(F.count("*").alias("texts")).where(F.col("texts") >= LEAST_TEXTS)
    estimates = kept(core_estimates(fitting, features).join(sizes, "group"), "core_estimates")
    judged = rows.join(estimates, "group", "left").withColumn("distance", F.when(~F.col("base_failed"), squared_distance(features)))
    near = F.coalesce(F.col("distance") <= chi_square_quantile(len(features), 1 - ERROR), F.lit(True))
    return judged.select("doc_id", *COUNTS, "base_failed", (~F.col("base_failed") & near).alias("kept"), "distance")
