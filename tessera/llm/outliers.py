"""Quality rules that learn what is usual: robust multivariate outliers per language and source.

Each text is summed up in a few statistics. For every group the minimum covariance
determinant estimate finds the mean and covariance of its most regular documents, and texts
far from them, by Mahalanobis distance, are rejected."""

from __future__ import annotations

from math import sqrt
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.expressions import SPACES, gram_hashes, let, once, words_of
from tessera.tables import stored

SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Transformed statistics: logarithm of the mean word length, and square roots, which even
#: out the spread of shares, of the shares named here.
FEATURES = {
    "word_length": lambda: F.log(F.col("word_chars") / F.col("n_words")),
    "symbols": lambda: F.sqrt(F.col("n_symbols") / F.col("word_chars")),
    "capitals": lambda: F.sqrt(F.col("n_capitals") / F.col("word_chars")),
    "repeated_lines": lambda: F.sqrt(F.col("n_dup_lines") / F.col("n_lines")),
    "repeated_words": lambda: F.sqrt(F.col("n_repeat_words") / F.col("n_words")),
}
#: Spread that a statistic has at least: differences well below it never count as odd.
LEAST_SPREAD = {"word_length": 0.05, "symbols": 0.05, "capitals": 0.05, "repeated_lines": 0.1, "repeated_words": 0.1}
#: Documents that a group needs for an estimate of its own; smaller ones use their language's, or all.
LEAST_ROWS = 200
#: Share of a group that counts as its regular part, and the steps towards that part.
REGULAR, STEPS = 0.75, 3
#: Share of regular documents whose distance may exceed the limit, were they normally distributed.
TAIL = 1e-3


def repeated_words(words: Column, length: int = 3) -> Column:
    """Words that lie in a window of ``length`` words found twice or more in the text."""

    def covered(hashes: Column) -> Column:
        def count(ordered: Column) -> Column:
            def same(entry: Column, i: Column) -> Column:
                near = (F.get(ordered, i + n)["hash"] for n in (-1, 1))
                before, after = (F.coalesce(other == entry["hash"], F.lit(False)) for other in near)
                return before | after

            starts = F.array_sort(F.transform(F.filter(ordered, same), lambda entry: entry["at"]))
            steps = let(starts, lambda s: F.transform(s, lambda at, i: F.least(F.coalesce(at - F.get(s, i - 1), F.lit(length)), F.lit(length))))
            return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

        entries = F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
        repeats = F.size(F.array_distinct(hashes)) < F.size(hashes)
        return F.when(repeats, let(F.array_sort(entries), count)).otherwise(0)

    return let(gram_hashes(words, length), covered)


def text_statistics(documents: DataFrame) -> DataFrame:
    """Counts over each whole text, next to ``doc_id, lang, source``; null texts count as empty.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``, ``n_capitals``,
    ``n_lines`` (lines with a word), ``n_dup_lines`` (those equal to an earlier line) and
    ``n_repeat_words`` (words in three-word windows that occur again)."""
    rows = documents.select(
        "doc_id", "lang", "source", F.coalesce("text", F.lit("")).alias("text"), once(words_of(F.col("text"))).alias("words")
    )

    def among(characters: str) -> Column:
        return F.char_length("text") - F.char_length(F.translate("text", characters, ""))

    lines = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    rows = rows.withColumn("line_hashes", once(F.transform(lines, lambda line: F.xxhash64(line))))
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.char_length("text") - among(SPACES),
        "n_symbols": among(SYMBOLS),
        "n_dup_lines": F.size("line_hashes") - F.size(F.array_distinct("line_hashes")),
        "n_repeat_words": repeated_words(F.col("words")),
        "n_capitals": among(CAPITALS),
        "n_lines": F.size("line_hashes"),
    }
    return rows.select("doc_id", "lang", "source", *(count.cast("long").alias(name) for name, count in counts.items()))


def _pairs() -> list[tuple[int, int]]:
    return [(i, j) for i in range(len(FEATURES)) for j in range(i, len(FEATURES))]


def _scatter(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per key the mean, the inverted covariance matrix (row by row) and its log-determinant.

    A variance is raised to its least spread where what the statistics before it leave
    unexplained is smaller; this also keeps the matrix invertible."""
    size, floors = len(FEATURES), list(LEAST_SPREAD.values())
    x = [F.col("x")[i] for i in range(size)]
    moments = rows.groupBy(*keys).agg(
        F.array(*(F.avg(value) for value in x)).alias("mean"),
        *(F.covar_pop(x[i], x[j]).alias(f"c{i}_{j}") for i, j in _pairs()),
    )
    cells = [
        F.coalesce(f"c{min(i, j)}_{max(i, j)}", F.lit(0.0))
        for i in range(size)
        for j in range(size)
    ]
    found = moments.select(*keys, "mean", once(F.array(*cells)).alias("m"), F.lit(0.0).alias("log_det"))
    for k in range(size):  # Gauss-Jordan elimination in place, one pivot at a time
        m = [[F.col("m")[i * size + j] for j in range(size)] for i in range(size)]
        pivot = F.greatest(m[k][k], F.lit(floors[k] ** 2))
        cells = [
            1 / pivot if i == j == k else m[k][j] / pivot if i == k else -m[i][k] / pivot if j == k else m[i][j] - m[i][k] * m[k][j] / pivot
            for i in range(size)
            for j in range(size)
        ]
        found = found.select(*keys, "mean", once(F.array(*cells)).alias("next"), (F.col("log_det") + F.log(pivot)).alias("log_det"))
        found = found.withColumnRenamed("next", "m")
    return found.withColumnRenamed("m", "inverse")


def _distance() -> Column:
    """Squared Mahalanobis distance of ``x`` from ``mean``."""
    size = len(FEATURES)
    apart = [F.col("x")[i] - F.col("mean")[i] for i in range(size)]
    terms = [apart[i] * apart[j] * F.col("inverse")[i * size + j] * (1 if i == j else 2) for i, j in _pairs()]
    return sum(terms[1:], terms[0])


def chi_square(share: float, size: int) -> float:
    """Quantile of the chi-square distribution (Wilson and Hilferty's approximation)."""
    return size * (1 - 2 / (9 * size) + NormalDist().inv_cdf(share) * sqrt(2 / (9 * size))) ** 3


def robust_estimates(rows: DataFrame) -> DataFrame:
    """Minimum covariance determinant estimates of ``x`` per ``group``.

    Two starts, from the medians and from the plain mean, each move towards a regular part
    with a smaller determinant: distances from the last estimate pick the nearest documents,
    which give the next one. The start that ends with the smaller determinant wins. Also
    ``scale``, which brings the median distance to what it is for normal data."""
    size = len(FEATURES)
    middle = F.array(*(F.percentile_approx(F.col("x")[i], 0.5, 1000) for i in range(size))).alias("mean")
    spread = [1 / floor**2 for floor in LEAST_SPREAD.values()]
    inverse = F.array(*(F.lit(spread[i] if i == j else 0.0) for i in range(size) for j in range(size)))
    medians = rows.groupBy("group").agg(middle).withColumns({"inverse": inverse, "log_det": F.lit(0.0), "start": F.lit(0)})
    estimates = medians.unionByName(_scatter(rows, ["group"]).withColumn("start", F.lit(1)))
    for _ in range(STEPS):
        apart = rows.join(stored(estimates, "outliers"), "group").select("group", "start", "x", _distance().alias("distance"))
        limits = apart.groupBy("group", "start").agg(F.percentile_approx("distance", REGULAR, 1000).alias("limit"))
        estimates = _scatter(apart.join(limits, ["group", "start"]).where("distance <= limit"), ["group", "start"])
    best = stored(estimates, "outliers").groupBy("group").agg(F.min_by(F.struct("mean", "inverse"), F.struct("log_det", "start")).alias("e"))
    best = stored(best.select("group", "e.*"), "outliers")
    apart = rows.join(best, "group").groupBy("group").agg(F.percentile_approx(_distance(), 0.5, 1000).alias("median"))
    scale = F.greatest(F.col("median") / chi_square(0.5, size), F.lit(1.0))
    return best.join(apart.select("group", scale.alias("scale")), "group")


def reject_outliers(documents: DataFrame, least_words: int = 50, most_repeated: int = 50) -> DataFrame:
    """Counts of each text, ``base_failed``, ``kept`` and the ``distance`` behind it.

    A text fails the base rules with fewer than ``least_words`` words or with more than
    ``most_repeated`` per cent of them in repeated windows. Estimates are made from the
    other documents, per ``lang`` and ``source`` (null is a value like others) where there
    are enough of them. Rows with a null or empty text fail; repeated rows stay and count
    each; an empty table gives an empty table; other columns are ignored."""
    counts = stored(text_statistics(documents), "outliers")
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    as_text = {"ignoreNullFields": "false"}
    keys = {"own": F.to_json(F.struct("lang", "source"), as_text), "language": F.to_json(F.struct("lang"), as_text)}
    counts = counts.withColumns(keys | {"base_failed": failed})
    vector = F.array(*(feature() for feature in FEATURES.values()))
    passed = counts.where(~F.col("base_failed"))
    sizes = passed.groupBy("own", "language").agg(F.count("*").alias("own_rows"))
    sizes = sizes.withColumn("language_rows", F.sum("own_rows").over(Window.partitionBy("language")))
    group = F.when(F.col("own_rows") >= LEAST_ROWS, F.col("own"))
    group = group.when(F.col("language_rows") >= LEAST_ROWS, F.col("language")).otherwise("all")
    groups = stored(sizes.select("own", group.alias("group")), "outliers")
    # a document helps to estimate each of its groups that some document is judged by
    every = passed.select(F.explode(F.array("own", "language", F.lit("all"))).alias("group"), vector.alias("x"))
    rows = stored(every.join(groups.select("group").distinct(), "group"), "outliers")
    estimates = robust_estimates(rows).join(groups, "group")
    judged = counts.withColumn("x", F.when(~F.col("base_failed"), vector)).join(estimates, "own", "left")
    limit = chi_square(1 - TAIL, len(FEATURES))
    distance = _distance() / F.col("scale")
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        F.coalesce(distance <= limit, F.lit(False)).alias("kept"),
        distance.alias("distance"),
    )


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are regular enough to train on."""
    return reject_outliers(spark.read.parquet(f"{root}/documents.parquet"))
