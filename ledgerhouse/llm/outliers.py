"""Quality rules: fixed limits, then robust outliers among a language's and source's documents.

Each text becomes a short vector of statistics. For every language and source the minimum
covariance determinant gives a center and a shape that a minority of odd documents can't
pull: starting from the rows nearest to the median, it re-estimates both from the
``CORE`` share of rows that are nearest under the last estimate, until they settle. Documents far
from their group's center by Mahalanobis distance are rejected. Everything is built from
column expressions.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhouse.llm.common import WORD, read_documents, saved

CORE = 0.75
#: Estimates have settled once no group's spread (the logarithm of its volume) falls by more than this.
SETTLED = 0.001
#: Rows that a language and source need for an estimate of their own; others take their language's, or that of all.
LEAST = 50
#: The covariance of the nearest ``CORE`` of normal rows in 4 dimensions, times this, is that of all.
SPREAD = 1.487
#: Squared distance beyond which a document is rejected: chi-square, 4 degrees of freedom, one in 10**8.
LIMIT = 43.0
#: Words of ordinary text mixed into each mean, so that short texts aren't judged on chance.
PRIOR_WORDS = 30
PRIOR_LINES = 5
#: Least standard deviation of each statistic: smaller differences are never odd.
FLOORS = {"letters": 0.25, "symbols": 0.05, "lines": 0.06, "repeats": 0.04}
STATS = tuple(FLOORS)


def bound(value: Column, body) -> Column:
    """``body`` of ``value``, which is computed once for the row however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column) -> Column:
    """How many words lie in a five-word window that occurs twice or more in ``words``."""
    windows = F.when(F.size(words) >= 5, F.transform(
        F.sequence(F.lit(0), F.size(words) - 5),
        lambda i: F.xxhash64(*[words[i + k] for k in range(5)]))).otherwise(F.array().cast("array<bigint>"))

    def covered(hashes: Column) -> Column:
        order = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def marked(s: Column) -> Column:
            near = lambda x, j: F.coalesce(F.get(s, j)["h"] == x["h"], F.lit(False))
            return F.array_sort(F.transform(F.filter(s, lambda x, j: near(x, j - 1) | near(x, j + 1)), lambda x: x["i"]))

        def total(at: Column) -> Column:
            gaps = F.transform(at, lambda p, j: F.least(F.coalesce(F.get(at, j + 1) - p, F.lit(5)), F.lit(5)))
            return F.aggregate(gaps, F.lit(0).cast("int"), lambda a, g: a + g)

        return bound(bound(order, marked), total)

    return bound(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h)))


def repeated_lines(text: Column) -> Column:
    """How many lines with a word equal an earlier line."""
    lines = F.filter(F.split(text, "\n", -1), lambda x: x.rlike(WORD))
    return bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def count_of(text: Column, characters: str) -> Column:
    """How many of ``characters`` (ASCII) ``text`` holds."""
    return F.octet_length(text) - F.octet_length(reduce(lambda left, c: F.replace(left, F.lit(c)), characters, text))


def base_columns(text: Column) -> list[Column]:
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and n_lines of ``text``."""
    words = F.regexp_extract_all(text, F.lit(f"({WORD})"))
    counted = bound(words, lambda w: F.struct(F.size(w).cast("long").alias("n_words"),
                                              repeated_words(w).cast("long").alias("n_repeat_words")))
    return [counted.alias("counted"), (F.length(text) - count_of(text, " \t\n\x0b\f\r")).cast("long").alias("word_chars"),
            count_of(text, "#*$%&|<>").cast("long").alias("n_symbols"),
            repeated_lines(text).cast("long").alias("n_dup_lines"), (count_of(text, "\n") + 1).alias("n_lines")]


def measured(docs: DataFrame, *more: str) -> DataFrame:
    """doc_id, lang, source, the base counts, base_failed and the statistics, with ``more`` columns."""
    text = F.coalesce("text", F.lit(""))
    counts = docs.select("doc_id", "lang", "source", *more, *base_columns(text)).select("*", "counted.*").drop("counted")
    words = F.col("n_words")
    failed = (words < 10) | (100 * F.col("n_repeat_words") > 20 * words)
    return counts.withColumns({
        "base_failed": failed,
        "letters": (F.col("word_chars") + 5 * PRIOR_WORDS) / (words + PRIOR_WORDS),
        "symbols": F.log1p(F.col("n_symbols") / (words + PRIOR_WORDS)),
        "lines": F.sqrt(F.col("n_dup_lines") / (F.col("n_lines") + PRIOR_LINES)) / 2,
        "repeats": F.sqrt(F.col("n_repeat_words") / (words + PRIOR_WORDS)) / 2,
    })


def distance(n: int = len(STATS)) -> Column:
    """Squared Mahalanobis distance of the statistics, by forward substitution through the Cholesky factor."""
    z: list[Column] = []
    for i in range(n):
        rest = reduce(add, (F.col(f"c{i}{j}") * z[j] for j in range(i)), F.lit(0.0))
        z.append((F.col(STATS[i]) - F.col(f"m{i}") - rest) / F.col(f"c{i}{i}"))
    return reduce(add, (x * x for x in z))


def factored(moments: DataFrame) -> DataFrame:
    """Replace covariances ``v_ij`` by their Cholesky factor ``c_ij``."""
    for i in range(len(STATS)):
        for j in range(i + 1):
            rest = F.col(f"v{i}{j}") - reduce(add, (F.col(f"c{i}{k}") * F.col(f"c{j}{k}") for k in range(j)), F.lit(0.0))
            moments = moments.withColumn(f"c{i}{j}", F.sqrt(rest) if i == j else rest / F.col(f"c{j}{j}"))
    return moments.select("g", *(c for c in moments.columns if c[0] in "mc"))


def estimate(rows: DataFrame) -> DataFrame:
    """Center and shape of each group ``g``, widened for the rows left out and by the least deviations."""
    means = [F.avg(s).alias(f"m{i}") for i, s in enumerate(STATS)]
    shapes = [(F.covar_pop(STATS[i], STATS[j]) * SPREAD + (FLOORS[STATS[i]] ** 2 if i == j else 0.0)).alias(f"v{i}{j}")
              for i in range(len(STATS)) for j in range(i + 1)]
    return factored(rows.groupBy("g").agg(*means, *shapes))


def first_guess(rows: DataFrame) -> DataFrame:
    """Median and quartile distance of each statistic in each group."""
    quartiles = [F.percentile_approx(s, [0.25, 0.5, 0.75], 1000).alias(s) for s in STATS]
    middle = rows.groupBy("g").agg(*quartiles)
    wide = [F.sqrt(((F.col(s)[2] - F.col(s)[0]) / 1.349) ** 2 + FLOORS[s] ** 2).alias(f"c{i}{i}") for i, s in enumerate(STATS)]
    none = [F.lit(0.0).alias(f"c{i}{j}") for i in range(len(STATS)) for j in range(i)]
    return middle.select("g", *(F.col(s)[1].alias(f"m{i}") for i, s in enumerate(STATS)), *wide, *none)


def levels() -> Column:
    """A document's groups: its language and source, its language, everything."""
    return F.array(F.to_json(F.struct("lang", "source", F.lit(2).alias("by"))), F.to_json(F.struct("lang", F.lit(1).alias("by"))),
                   F.lit("all"))


def fit(stats: DataFrame) -> DataFrame:
    """Minimum covariance determinant estimates for every group of at least ``LEAST`` sound rows, and for all rows."""
    rows = stats.filter(~F.col("base_failed")).select(F.explode(levels()).alias("g"), *STATS)
    # What is known of each group is written before it meets the rows: Spark then knows its size and sends it to every
    # task as long as it is small, or can split a large group's rows, so that no task has to take all of them.
    large = saved(rows.groupBy("g").count().filter((F.col("count") >= LEAST) | (F.col("g") == "all")).select("g"), "outlier-groups")
    rows = rows.join(large, "g", "left_semi")
    model, before = saved(first_guess(rows), "outlier-model"), None
    while True:
        far = rows.join(model, "g").withColumn("far", distance())
        core = saved(far.groupBy("g").agg(F.percentile_approx("far", CORE, 1000).alias("most")), "outlier-core")
        near = far.join(core, "g").filter(F.col("far") <= F.col("most"))
        model = saved(estimate(near.select("g", *STATS)).withColumn("spread", reduce(add, (F.log(f"c{i}{i}") for i in range(len(STATS))))), "outlier-model")
        # Each estimate is as narrow as the last one or narrower, so this ends.
        if before is not None and not model.join(before, "g").filter(F.col("spread") < F.col("last") - SETTLED).take(1):
            return model.drop("spread")
        before, model = model.select("g", F.col("spread").alias("last")), model.drop("spread")


def judge(stats: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``kept``: the row passes the base rules and lies near its most special group with an estimate."""
    own = levels()
    known = model.select("g")
    named = (stats.withColumns({"g0": own[0], "g1": own[1]})
             .join(known.withColumnRenamed("g", "k0"), F.col("g0") == F.col("k0"), "left")
             .join(known.withColumnRenamed("g", "k1"), F.col("g1") == F.col("k1"), "left")
             .withColumn("g", F.coalesce("k0", "k1", F.lit("all"))))
    near = F.coalesce(distance() <= LIMIT, F.lit(True))
    return named.join(model, "g", "left").withColumn("kept", ~F.col("base_failed") & near)


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """The counts and the verdict of every document.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed and
    kept. A null text has no words and fails; a null language or source is a group of its own;
    repeated rows count each time; a table without sound rows rejects by the base rules alone.
    """
    stats = saved(measured(docs), "quality-counts")
    return judge(stats, fit(stats)).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                                           "n_repeat_words", "base_failed", "kept")


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that ``quality_verdicts`` keeps, with all of their columns."""
    rows = docs.select("doc_id", "lang", "source", "text", F.struct("*").alias("row"))
    model = fit(saved(measured(rows), "quality-counts"))
    return judge(measured(rows, "row"), model).filter("kept").select("row.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document of the folder."""
    return quality_verdicts(read_documents(spark, folder))
