"""Text quality: plain rules, then robust multivariate outliers within language and source."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecraft.llm.tables import read_documents
from scorecraft.session import work_dir

_SPACES = "[\\x20\\x09-\\x0D]+"


def text_statistics(documents: DataFrame) -> DataFrame:
    """``documents`` with counts over each whole text, all zero for a null one.

    Words are runs of anything but ASCII white space.  ``word_chars`` counts the
    characters in words, ``n_symbols`` those of ``#*$%&|<>``, ``n_dup_lines`` the
    lines with a word that equal an earlier line, and ``n_repeat_words`` the words
    inside three-word windows that the text has more than once.  Windows are
    compared by 64-bit hash.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.rlike(line, F.lit(r"[^\x20\x09-\x0D]")))
    windows = F.when(F.size("_words") < 3, F.array().cast("array<struct<h:bigint,at:int>>")).otherwise(
        F.transform(
            F.sequence(F.lit(0), F.greatest(F.size("_words") - 3, F.lit(0))),
            lambda i: F.struct(
                F.xxhash64(F.get("_words", i), F.get("_words", i + 1), F.get("_words", i + 2)).alias("h"), i.alias("at")
            ),
        )
    )

    def same(a: Column, other: Column) -> Column:
        return F.coalesce(a["h"] == F.get("_windows", other)["h"], F.lit(False))

    # Sorted by hash, a repeated window stands beside its like; sorted again by place, each adds the words that the
    # next one does not cover.
    repeated = F.sort_array(
        F.transform(F.filter("_windows", lambda w, i: same(w, i - 1) | same(w, i + 1)), lambda w: w["at"])
    )
    covered = F.aggregate(
        "_repeated", F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n")),
        lambda seen, at: F.struct(at.alias("last"), (seen["n"] + F.least(F.lit(3), at - seen["last"])).alias("n")),
    )["n"]
    return (
        documents.withColumn("_words", F.filter(F.split(text, _SPACES), lambda w: w != ""))
        .withColumn("_lines", lines)
        .withColumn("_windows", F.sort_array(windows))
        .withColumn("_repeated", repeated)
        .withColumns({
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "n_lines": F.size("_lines").cast("long"),
            "n_repeat_words": covered.cast("long"),
        })
        .drop("_words", "_lines", "_windows", "_repeated")
    )


# For each statistic compared, the difference that is ordinary in any corpus.  It is added to the measured spread, so a
# statistic that nearly all texts share doesn't turn every small difference into an outlier.
ORDINARY = {"word_length": 0.05, "symbols": 0.04, "dup_lines": 0.03, "repeat_words": 0.03}
# Lines and words without a repeat that are added to each text: one repeated line is a large share of a short text, but
# says little about it.
ADDED_LINES, ADDED_WORDS = 10, 200
_NAMES = list(ORDINARY)
_PAIRS = [(i, j) for i in range(len(_NAMES)) for j in range(i + 1)]


def _features() -> dict[str, Column]:
    """The statistics as logarithm, root or share, so that ordinary texts spread evenly about their centre."""
    return {
        "word_length": F.log(F.col("word_chars") / F.col("n_words")),
        "symbols": F.sqrt(F.col("n_symbols") / F.col("word_chars")),
        "dup_lines": F.col("n_dup_lines") / (F.col("n_lines") + ADDED_LINES),
        "repeat_words": F.col("n_repeat_words") / (F.col("n_words") + ADDED_WORDS),
    }


def _chi2_share(x: float, df: int) -> float:
    """Share of a chi-squared law with an even ``df`` below ``x``."""
    terms = reduce(lambda seen, k: [*seen, seen[-1] * x / 2 / k], range(1, df // 2), [1.0])
    return 1 - math.exp(-x / 2) * sum(terms)


def _chi2_quantile(share: float, df: int) -> float:
    low, high = 0.0, 1000.0
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (middle, high) if _chi2_share(middle, df) < share else (low, middle)
    return low


def _whitened(moments: DataFrame, scale: float) -> DataFrame:
    """From each pool's means and covariances, the inverse of the covariance's Cholesky factor and its log determinant."""
    p = len(_NAMES)
    out = moments.withColumns({
        f"s{i}{j}": F.col(f"c{i}{j}") * scale + (ORDINARY[_NAMES[i]] ** 2 if i == j else 0.0) for i, j in _PAIRS
    })
    for i in range(p):
        for j in range(i + 1):
            rest = reduce(lambda x, k: x - F.col(f"l{i}{k}") * F.col(f"l{j}{k}"), range(j), F.col(f"s{i}{j}"))
            out = out.withColumn(f"l{i}{j}", F.sqrt(rest) if i == j else rest / F.col(f"l{j}{j}"))
    for i in range(p):
        out = out.withColumn(f"w{i}{i}", 1 / F.col(f"l{i}{i}"))
        for j in range(i):
            crossed = reduce(lambda x, k: x + F.col(f"l{i}{k}") * F.col(f"w{k}{j}"), range(j, i), F.lit(0.0))
            out = out.withColumn(f"w{i}{j}", -crossed / F.col(f"l{i}{i}"))
    spread = reduce(lambda x, i: x + 2 * F.log(F.col(f"l{i}{i}")), range(p), F.lit(0.0))
    return out.select("pool", *(f"m{i}" for i in range(p)), *(f"w{i}{j}" for i, j in _PAIRS), spread.alias("log_det"))


def _moments(rows: DataFrame) -> DataFrame:
    return rows.groupBy("pool").agg(
        *(F.avg(name).alias(f"m{i}") for i, name in enumerate(_NAMES)),
        *(F.covar_pop(_NAMES[i], _NAMES[j]).alias(f"c{i}{j}") for i, j in _PAIRS),
    )


def _distance() -> Column:
    """Squared Mahalanobis distance of a row from its pool's centre."""
    def part(i: int) -> Column:
        steps = (F.col(f"w{i}{j}") * (F.col(_NAMES[j]) - F.col(f"m{j}")) for j in range(i + 1))
        return reduce(lambda a, b: a + b, steps)

    return reduce(lambda a, b: a + b, (part(i) * part(i) for i in range(len(_NAMES))))


def robust_models(rows: DataFrame, subset: float = 0.75, tolerance: float = 1e-3) -> DataFrame:
    """Minimum-covariance-determinant estimate of each pool's centre and spread.

    From a start at the medians and quartiles, each step fits the ``subset`` of
    rows that lie closest under the last fit.  That never enlarges the
    determinant; the steps end when no pool's log determinant falls by more than
    ``tolerance``.  A last fit takes all rows within the 97.5 % ellipse.
    """
    p = len(_NAMES)
    quartiles = rows.groupBy("pool").agg(
        *(F.percentile_approx(name, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias(f"q{i}") for i, name in enumerate(_NAMES))
    )
    start = quartiles.select(
        "pool", *(F.col(f"q{i}")[1].alias(f"m{i}") for i in range(p)),
        *((((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349) ** 2 if i == j else F.lit(0.0)).alias(f"c{i}{j}") for i, j in _PAIRS),
    )
    reach = _chi2_quantile(subset, p)
    scale = subset / _chi2_share(reach, p + 2)
    model = _whitened(start, 1.0).checkpoint()
    while True:
        near = rows.join(model, "pool").withColumn("d", _distance())
        cuts = near.groupBy("pool").agg(F.percentile_approx("d", F.lit(subset)).alias("cut"))
        closest = near.select("pool", "d", *_NAMES).join(cuts, "pool").where(F.col("d") <= F.col("cut"))
        step = _whitened(_moments(closest), scale).checkpoint()
        fallen = step.join(model.select("pool", F.col("log_det").alias("before")), "pool").agg(
            F.max(F.col("before") - F.col("log_det"))
        ).first()[0]
        model = step
        if fallen is None or fallen <= tolerance:
            break
    inside = rows.join(model, "pool").where(_distance() <= _chi2_quantile(0.975, p)).select("pool", *_NAMES)
    return _whitened(_moments(inside), 1.0)


def judge_quality(documents: DataFrame, min_rows: int = 200, confidence: float = 0.9999) -> DataFrame:
    """Each document's statistics, whether it fails the plain rules, its distance from its like, and the verdict.

    A text fails the plain rules with fewer than 50 words, or with over half of
    its words in repeated windows.  The others are compared with those of the same
    language and source: a text is rejected whose squared distance exceeds the
    ``confidence`` quantile of a chi-squared law.  Groups under ``min_rows`` texts
    are pooled by language, then all together; a null language or source is a
    value of its own.

    Returns one row for each row of ``documents``, without its text.  A null text
    has no words and so fails; an empty table gives no rows.
    """
    work_dir(documents.sparkSession)
    counted = text_statistics(
        documents.select("doc_id", "text", F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("source", F.lit("")).alias("source"))
    )
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    counted = (  # a few numbers for each text, so that no later step reads the texts again
        counted.drop("text").withColumn("base_failed", failed)
        .withColumns({name: F.when(~F.col("base_failed"), value) for name, value in _features().items()})
        .checkpoint()
    )
    sizes = counted.where(~F.col("base_failed")).groupBy("lang", "source").agg(F.count(F.lit(1)).alias("n"))
    of_lang = sizes.groupBy("lang").agg(F.sum(F.when(F.col("n") < min_rows, F.col("n"))).alias("rest"))
    pools = sizes.join(of_lang, "lang").select(
        "lang", "source",
        F.when(F.col("n") >= min_rows, F.to_json(F.array("lang", "source")))
        .when(F.col("rest") >= min_rows, F.to_json(F.array("lang"))).otherwise("[]").alias("pool"),
    )
    pooled = counted.join(pools, ["lang", "source"], "left")
    models = robust_models(pooled.where(~F.col("base_failed")).select("pool", *_NAMES))
    outlier = F.col("distance") > _chi2_quantile(confidence, len(_NAMES))
    return (
        pooled.join(models, "pool", "left")
        .withColumn("distance", _distance())
        .withColumn("kept", ~F.col("base_failed") & ~F.coalesce(outlier, F.lit(False)))
        .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality statistics and verdict of every document."""
    return judge_quality(read_documents(spark, folder))
