"""Quality rules with robust multivariate outlier rejection, in DataFrame functions only.

Simple counts of a text (words, symbols, repeated lines and phrases) first fail the texts that
are plainly too short or repetitive. The rest are compared with their peers: per language and
source, the minimum covariance determinant finds centre and spread of the most concentrated
half of the distinct texts, and a document whose Mahalanobis distance from them is too large is
rejected. Copies count once, so junk cannot shift the estimate by being copied often, nor by
variety as long as it makes up less than half of the distinct texts.

The estimate is found by concentration steps: take the documents closest to the current centre,
estimate again, repeat; several starts run side by side and the smallest determinant wins. All
texts within a usual distance of that core then give the final estimate. Small
groups borrow strength from their language, and languages from a wide prior, by one weighted
formula at every size.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.session import stored

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
CORE = 0.51
USUAL = 0.975
STEPS = 6
RIDGE = 0.1
PRIOR_ROWS = 10.0
SHARED_ROWS = 50.0
FEATURES = ("length", "word_size", "symbols", "lines", "phrases", "capitals")
PAIRS = [(i, j) for i in range(len(FEATURES)) for j in range(i + 1)]


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and n_capitals.

    Words are runs of anything but ASCII white space. ``n_dup_lines`` counts lines with a word
    that equal an earlier line, ``n_repeat_words`` the words inside three-word windows that the
    text has more than once. NULL and empty texts have 0 of everything.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda s: F.length(F.translate(s, SPACES, "")) > 0)
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    one = docs.withColumns({
        "_words": F.transform(words, lambda w: F.xxhash64(w)), "_lines": lines,
        "word_chars": F.length(F.translate(text, SPACES, "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"),
        "n_capitals": F.length(F.regexp_replace(text, r"\P{Lu}+", "")).cast("long")})
    window = F.transform("_words", lambda w, i: F.struct(
        F.xxhash64(w, F.get("_words", i + 1), F.get("_words", i + 2)).alias("h"), i.alias("i")))
    two = one.withColumns({
        "n_words": F.size("_words").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_windows": F.sort_array(F.slice(window, F.lit(1), F.greatest(F.size("_words") - 2, F.lit(0))))})
    again = F.filter("_windows", lambda w, i: (
        F.coalesce(w["h"] == F.get("_windows", i + 1)["h"], F.lit(False))
        | F.coalesce(w["h"] == F.get("_windows", i - 1)["h"], F.lit(False))))
    starts = F.sort_array(F.transform(again, lambda w: w["i"]))
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
    covered = F.aggregate(starts, start, lambda s, i: F.struct(
        F.coalesce(i + 3, F.lit(0)).alias("end"),
        F.coalesce(s["n"] + i + 3 - F.greatest(s["end"], i), F.lit(0)).alias("n")))
    return two.withColumn("n_repeat_words", covered["n"].cast("long")).drop(
        "_words", "_lines", "_windows")


def _features() -> list[Column]:
    """The statistics as shares on a log scale, in the order of FEATURES."""
    per_word = {c: F.col(c) / F.greatest("n_words", F.lit(1)) for c in
                ("word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")}
    return [F.log1p("n_words"), F.log1p(per_word["word_chars"]), F.log1p(20 * per_word["n_symbols"]),
            F.log1p(10 * per_word["n_dup_lines"]), F.log1p(2 * per_word["n_repeat_words"]),
            F.log1p(10 * F.col("n_capitals") / F.greatest("word_chars", F.lit(1)))]


def _chi2_below(x: float, freedom: int) -> float:
    """Chi-squared distribution function for an even number of degrees of freedom."""
    return 1 - math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(freedom // 2))


def chi2_quantile(share: float, freedom: int) -> float:
    low, high = 0.0, 1000.0
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if _chi2_below(middle, freedom) < share else (low, middle)
    return high


def _whitened(estimates: DataFrame) -> DataFrame:
    """Add w_i_j, the inverse Cholesky factor of the covariances c_i_j, and log_det."""
    p = len(FEATURES)
    for i in range(p):
        for j in range(i + 1):
            rest = F.col(f"c_{i}_{j}")
            for k in range(j):
                rest = rest - F.col(f"_l_{i}_{k}") * F.col(f"_l_{j}_{k}")
            estimates = estimates.withColumn(
                f"_l_{i}_{j}", F.sqrt(F.greatest(rest, F.lit(1e-12))) if i == j
                else rest / F.col(f"_l_{j}_{j}"))
    for i in range(p):
        for j in range(i + 1):
            rest = F.lit(1.0 if i == j else 0.0)
            for k in range(j, i):
                rest = rest - F.col(f"_l_{i}_{k}") * F.col(f"w_{k}_{j}")
            estimates = estimates.withColumn(f"w_{i}_{j}", rest / F.col(f"_l_{i}_{i}"))
    log_det = sum((F.log(F.col(f"_l_{i}_{i}")) for i in range(p)), F.lit(0.0))
    return estimates.withColumn("log_det", log_det).drop(*[f"_l_{i}_{j}" for i, j in PAIRS])


def _distance() -> Column:
    """Squared Mahalanobis distance of features x_i from an estimate on the same row."""
    total = F.lit(0.0)
    for i in range(len(FEATURES)):
        part = F.lit(0.0)
        for j in range(i + 1):
            part = part + F.col(f"w_{i}_{j}") * (F.col(f"x_{j}") - F.col(f"m_{j}"))
        total = total + F.pow(part, 2)
    return total


def core_estimates(points: DataFrame) -> DataFrame:
    """Minimum covariance determinant of ``points(scope, place, x_0, ...)`` for each scope.

    ``place`` is a uniform number in 0..1 that picks the random start; the other start takes the
    points closest to the medians. Returns (scope, n, m_i, c_i_j).
    """
    p = range(len(FEATURES))
    medians = points.groupBy("scope").agg(
        *[F.percentile_approx(f"x_{i}", [0.25, 0.5, 0.75], 2000).alias(f"q_{i}") for i in p])
    spread = sum((F.pow((F.col(f"x_{i}") - F.col(f"q_{i}")[1])
                        / (F.col(f"q_{i}")[2] - F.col(f"q_{i}")[0] + RIDGE), 2) for i in p), F.lit(0.0))
    ranked = (points.join(medians, "scope").withColumn("start", F.explode(F.array(F.lit(0), F.lit(1))))
                    .select("scope", "start", *[f"x_{i}" for i in p],
                            F.when(F.col("start") == 0, spread).otherwise(F.col("place")).alias("d")))

    def fit(chosen: DataFrame, share: float) -> DataFrame:
        """Estimates from the ``share`` of points closest to the centre. Their covariance is too
        small by a known factor if the points are normal."""
        widen = share / _chi2_below(chi2_quantile(share, len(FEATURES)), len(FEATURES) + 2)
        sums = chosen.groupBy("scope", "start").agg(
            F.max("n").alias("n"), *[F.avg(f"x_{i}").alias(f"m_{i}") for i in p],
            *[F.avg(F.col(f"x_{i}") * F.col(f"x_{j}")).alias(f"s_{i}_{j}") for i, j in PAIRS])
        weight = F.col("n") / (F.col("n") + PRIOR_ROWS)
        covariances = [
            (weight * widen * (F.col(f"s_{i}_{j}") - F.col(f"m_{i}") * F.col(f"m_{j}"))
             + ((1 - weight) + RIDGE ** 2 if i == j else 0.0)).alias(f"c_{i}_{j}") for i, j in PAIRS]
        return stored(_whitened(sums.select("scope", "start", "n", *[f"m_{i}" for i in p],
                                            *covariances)), "outliers")

    for step in range(STEPS):
        cut = ranked.groupBy("scope", "start").agg(
            F.percentile_approx("d", CORE, 2000).alias("cut"), F.count("*").alias("n"))
        fitted = fit(ranked.join(cut, ["scope", "start"]).where("d <= cut"), CORE)
        if step < STEPS - 1:
            known = fitted.drop("n", "log_det", *[f"c_{i}_{j}" for i, j in PAIRS])
            ranked = ranked.drop("d").join(known, ["scope", "start"]).select(
                "scope", "start", *[f"x_{i}" for i in p], _distance().alias("d"))
            ranked = stored(ranked, "outliers")
    best = fitted.groupBy("scope").agg(F.min_by("start", F.struct("log_det", "start")).alias("start"))
    known = fitted.join(best, ["scope", "start"]).drop("log_det", *[f"c_{i}_{j}" for i, j in PAIRS])
    usual = (ranked.drop("d").join(known, ["scope", "start"])
                   .where(_distance() <= chi2_quantile(USUAL, len(FEATURES))))
    return fit(usual, USUAL).drop("start", "log_det", *[f"w_{i}_{j}" for i, j in PAIRS])


def judge(docs: DataFrame, cutoff: float = 0.99999) -> DataFrame:
    """Statistics and verdict for each row of ``docs(doc_id, text, lang, source)``.

    Returns (doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    kept, distance). A text fails the base rules with fewer than 50 words or with more than half
    of its words in repeated windows. Others are kept if their squared distance is within the
    chi-squared quantile ``cutoff``. NULL languages and sources are groups like any other; other
    columns are ignored.
    """
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    scope = {name: F.to_json(F.struct(*parts), {"ignoreNullFields": "false"})
             for name, parts in (("own", ("lang", "source")), ("wide", ("lang",)))}
    counted = text_statistics(docs.select("doc_id", "text", "lang", "source"))
    measured = stored(
        counted.withColumn("base_failed", failed)
               .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                       "n_repeat_words", "base_failed", scope["own"].alias("own"),
                       scope["wide"].alias("wide"),
                       F.xxhash64("text").alias("text_key"),
                       *[x.alias(f"x_{i}") for i, x in enumerate(_features())]), "outliers")
    p = range(len(FEATURES))
    place = F.pmod("text_key", F.lit(1 << 20)) / (1 << 20)
    texts = measured.where("not base_failed").select("own", "wide", "text_key", *[f"x_{i}" for i in p]).distinct()
    points = (texts.select(F.explode(F.array("own", "wide")).alias("scope"), "text_key", *[f"x_{i}" for i in p])
                   .distinct().select("scope", place.alias("place"), *[f"x_{i}" for i in p]))
    fitted = core_estimates(points)
    wide = fitted.select(F.col("scope").alias("wide"),
                         *[F.col(c).alias(f"_{c}") for c in fitted.columns if c != "scope"])
    pairs = measured.where("not base_failed").select("own", "wide").distinct()
    weight = F.col("n") / (F.col("n") + SHARED_ROWS)
    joined = pairs.join(fitted.withColumnRenamed("scope", "own"), "own").join(wide, "wide")
    blended = stored(_whitened(joined.select(
        "own", *[(weight * F.col(c) + (1 - weight) * F.col(f"_{c}")).alias(c)
                 for c in fitted.columns if c not in ("scope", "n")])), "outliers")
    known = blended.drop("log_det", *[f"c_{i}_{j}" for i, j in PAIRS])
    limit = chi2_quantile(cutoff, len(FEATURES))
    return (measured.join(known, "own", "left").withColumn("distance", _distance())
                    .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                            "n_repeat_words", "base_failed",
                            (~F.col("base_failed") & (F.col("distance") <= limit)).alias("kept"),
                            F.when(~F.col("base_failed"), F.col("distance")).alias("distance")))
