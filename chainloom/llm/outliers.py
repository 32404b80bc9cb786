"""Quality rules: simple limits, then robust multivariate outliers.

Every text gets a few counts, from which a vector of statistics is made.
For each language and source, the minimum covariance determinant tells what
is usual there: the mean and covariance of that majority of documents whose
covariance has the smallest determinant, so that the odd ones have no say in
it.  Where a language and source have few documents, those of the language
tell it, or else all documents.  Documents too far from it in Mahalanobis distance are rejected.  All of
it is DataFrame functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainloom.session import materialize

#: The statistics, and how far apart documents may lie in each without being odd (a standard deviation).
#: It keeps the covariance regular where most documents have the same value.
STATISTICS = {
    "log_word_length": 0.12,
    "symbol_rate": 0.06,
    "repeated_line_rate": 0.1,
    "repeated_word_rate": 0.1,
}
#: Share of each group's documents that its estimates rest on.
MAJORITY = 0.75
#: Chance that an ordinary document is rejected, were the statistics normal.
REJECTED_BY_CHANCE = 1e-5
#: Groups with fewer documents give no estimate; a wider group's estimate judges them.
SMALLEST_GROUP = 20
#: Concentration steps converge in a few rounds; no more than these are made.
_MOST_STEPS = 12
#: Parts into which each group's documents are dealt, as one source may hold a third of all.
_SALTS = 32

_GAP = r"[\x20\x09-\x0D]+"


def _with(value: Column, then) -> Column:
    """``then(value)``, with ``value`` worked out once however often it is used."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def _repeated_words(words: Column, n: int = 3) -> Column:
    """Words inside windows of ``n`` words that occur again in the same array of words."""

    def covered(hashes: Column) -> Column:
        placed = F.array_sort(F.transform(hashes, lambda h, k: F.struct(h.alias("h"), k.alias("k"))))
        again = _with(
            placed,
            lambda p: F.filter(p, lambda x, k: (F.get(p, k - 1)["h"] == x["h"]) | (F.get(p, k + 1)["h"] == x["h"])),
        )
        start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-n).alias("k"))
        places = F.array_sort(F.transform(again, lambda x: x["k"]))
        return F.aggregate(
            places,
            start,
            lambda seen, k: F.struct((seen["n"] + F.least(F.lit(n), k - seen["k"])).alias("n"), k.alias("k")),
        )["n"]

    windows = F.greatest(F.size(words) - (n - 1), F.lit(0))
    hashes = F.transform(
        F.slice(words, 1, windows), lambda w, k: F.xxhash64(w, *[F.get(words, k + step) for step in range(1, n)])
    )
    none = F.lit(0).cast("long")
    return _with(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), none).otherwise(covered(h)))


def text_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with counts over the whole text; a null text counts as empty.

    ``n_words`` are runs of characters other than ASCII white space,
    ``word_chars`` their characters, ``n_symbols`` the characters of
    ``#*$%&|<>``, ``n_lines`` the lines with a word, ``n_dup_lines`` those
    equal to an earlier one, and ``n_repeat_words`` the words inside windows of
    three words found again in the text.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    counts = _with(
        F.array_remove(F.split(text, _GAP), ""),
        lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
            _repeated_words(words).alias("n_repeat_words"),
        ),
    )
    lines = _with(
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
        lambda own: F.struct(
            F.size(own).cast("long").alias("n_lines"),
            (F.size(own) - F.size(F.array_distinct(own))).cast("long").alias("n_dup_lines"),
        ),
    )
    symbols = F.char_length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long")
    return (
        docs.withColumns({"_words": counts, "_lines": lines, "n_symbols": symbols})
        .select("*", "_words.*", "_lines.*")
        .drop("_words", "_lines")
    )


def statistics(counts: DataFrame) -> DataFrame:
    """``counts`` with the columns of :data:`STATISTICS`; rates grow slowly, so that large ones don't drown the rest."""
    words = F.greatest("n_words", F.lit(1))
    return counts.withColumns(
        {
            "log_word_length": F.log((F.col("word_chars") + 1) / words),
            "symbol_rate": F.log1p(F.col("n_symbols") / words),
            "repeated_line_rate": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(10)),
            "repeated_word_rate": F.col("n_repeat_words") / words,
        }
    )


# ------------------------------------------------------------------ chi-squared


def chi2_share(x: float, k: int) -> float:
    """Share of a chi-squared distribution with ``k`` degrees of freedom, ``k`` even, below ``x``."""
    return 1 - math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(k // 2))


def chi2_quantile(share: float, k: int) -> float:
    low, high = 0.0, 1000.0
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if chi2_share(middle, k) < share else (low, middle)
    return high


# ------------------------------------------------------------------ minimum covariance determinant


def _distance(names: list[str]) -> Column:
    """Squared Mahalanobis distance from the Cholesky factor in the columns ``l_i_j`` and the means ``m_i``."""
    solved: list[Column] = []
    for i, name in enumerate(names):
        rest = F.col(name) - F.col(f"m_{i}")
        for j, y in enumerate(solved):
            rest = rest - F.col(f"l_{i}_{j}") * y
        solved.append(rest / F.col(f"l_{i}_{i}"))
    return sum((y * y for y in solved), F.lit(0.0))


def _factored(fits: DataFrame, p: int) -> DataFrame:
    """Add the Cholesky factor ``l_i_j`` of the covariances ``c_i_j`` and the logarithm of their determinant."""
    for i in range(p):
        for j in range(i + 1):
            rest = F.col(f"c_{i}_{j}")
            for k in range(j):
                rest = rest - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}")
            fits = fits.withColumn(f"l_{i}_{j}", F.sqrt(rest) if i == j else rest / F.col(f"l_{j}_{j}"))
    log_det = 2 * sum((F.log(f"l_{i}_{i}") for i in range(p)), F.lit(0.0))
    return materialize(fits.withColumn("log_det", log_det).drop(*[f"c_{i}_{j}" for i in range(p) for j in range(i + 1)]))


def _moments(names: list[str], floors: list[float], scale: float) -> list[Column]:
    """Means and scaled covariances, no variance below its floor."""
    out = [F.count("*").alias("n"), *(F.avg(x).alias(f"m_{i}") for i, x in enumerate(names))]
    for i, x in enumerate(names):
        for j, y in enumerate(names[: i + 1]):
            out.append((F.covar_pop(x, y) * scale + (floors[i] ** 2 if i == j else 0)).alias(f"c_{i}_{j}"))
    return out


def _with_fits(rows: DataFrame, fits: DataFrame) -> DataFrame:
    """Rows beside the fits of their group; each group is dealt over several parts of the join."""
    salts = F.explode(F.array(*map(F.lit, range(_SALTS))))
    return rows.join(fits.withColumn("_salt", salts), ["_group", "_salt"], "left")


def fit_majorities(rows: DataFrame, floors: dict[str, float], majority: float = MAJORITY) -> DataFrame:
    """The minimum covariance determinant fit of each ``_group``: means ``m_i`` and Cholesky factor ``l_i_j``.

    ``rows`` has ``_group``, ``_salt`` and the columns named in ``floors``.
    Two starts, one from quartiles and one from all rows, each take
    concentration steps: keep the ``majority`` of rows nearest to the fit and
    fit those again, which never enlarges the determinant.  The smaller one
    of both stands.
    """
    names, floor = list(floors), list(floors.values())
    p = len(names)
    scale = majority / chi2_share(chi2_quantile(majority, p), p + 2)
    quartiles = [F.percentile_approx(x, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias(f"q_{i}") for i, x in enumerate(names)]
    from_all = rows.groupBy("_group").agg(*_moments(names, floor, 1.0), *quartiles).filter(F.col("n") >= SMALLEST_GROUP)

    def spread(i: int) -> Column:
        return F.pow((F.get(f"q_{i}", F.lit(2)) - F.get(f"q_{i}", F.lit(0))) / 1.349, F.lit(2)) + floor[i] ** 2

    from_quartiles = from_all.withColumns(
        {f"m_{i}": F.get(f"q_{i}", F.lit(1)) for i in range(p)}
        | {f"c_{i}_{j}": spread(i) if i == j else F.lit(0.0) for i in range(p) for j in range(i + 1)}
    )
    starts = from_all.withColumn("start", F.lit(0)).unionByName(from_quartiles.withColumn("start", F.lit(1)))
    fits = _factored(starts.drop(*[f"q_{i}" for i in range(p)]), p)
    for _ in range(_MOST_STEPS):
        measured = _with_fits(rows, fits).withColumn("_d", _distance(names))
        reach = measured.groupBy("_group", "start").agg(F.percentile_approx("_d", majority, 10_000).alias("reach"))
        reaching = materialize(fits.join(reach, ["_group", "start"]))
        near = _with_fits(rows, reaching).withColumn("_d", _distance(names)).filter(F.col("_d") <= F.col("reach"))
        after = _factored(near.groupBy("_group", "start").agg(*_moments(names, floor, scale)), p)
        before = fits.select("_group", "start", F.col("log_det").alias("before"))
        moved = after.join(before, ["_group", "start"]).filter(F.abs(F.col("log_det") - F.col("before")) > 1e-3)
        fits = after
        if moved.isEmpty():
            break
    columns = [c for c in fits.columns if c != "_group"]
    return materialize(
        fits.groupBy("_group").agg(F.min_by(F.struct(*columns), F.struct("log_det", "start")).alias("fit")).select("_group", "fit.*")
    )


def _judges(rows: DataFrame, n_cols: int) -> DataFrame:
    """For each ``_group`` the narrowest group with enough documents as ``judge``, and those it belongs to as ``feeds``.

    A group is a JSON array of values; without its last ones it is a wider
    group, and the empty array stands for all documents.  Only groups that
    judge any are in ``feeds``.
    """
    values = F.from_json("_group", "array<string>")
    wider = F.array(*[F.to_json(F.slice(values, 1, k)) for k in range(n_cols + 1)])
    sizes = materialize(rows.groupBy("_group").agg(F.count_if(~F.col("base_failed")).alias("n")))
    levels = sizes.select("_group", "n", F.posexplode(wider).alias("depth", "level"))
    large = levels.groupBy("level").agg(F.sum("n").alias("n")).filter(F.col("n") >= SMALLEST_GROUP).select("level")
    judges = materialize(levels.join(large, "level").groupBy("_group").agg(F.max_by("level", "depth").alias("judge")))
    judging = judges.select(F.col("judge").alias("level")).distinct()
    feeds = levels.join(judging, "level").groupBy("_group").agg(F.collect_list("level").alias("feeds"))
    return materialize(judges.join(feeds, "_group"))


def reject_outliers(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    group_cols: tuple[str, ...] = ("lang", "source"),
) -> DataFrame:
    """Judge every document by limits and by its distance from what is usual in its language and source.

    Groups of under :data:`SMALLEST_GROUP` documents within the limits are
    judged by what is usual without the last of ``group_cols``, and so on up
    to all documents.

    Returns ``id_col``, the counts of :func:`text_counts`, ``base_failed``
    (fewer than 50 words, or over half of the words in repeated windows),
    ``distance`` (Mahalanobis; null where the whole table has too few
    documents for an estimate) and ``kept``.  A null language or source is a group value like any other.
    Documents that fail the limits do not enter the estimates.  Rows stay one
    to one, repeated ones too; an empty table gives an empty result.
    """
    named = docs.select(
        F.col(id_col).alias("_id"),
        F.col(text_col).alias("_text"),
        F.to_json(F.array(*[F.col(c).cast("string") for c in group_cols]).cast("array<string>")).alias("_group"),
    )
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rows = materialize(
        statistics(text_counts(named, "_text").drop("_text"))
        .withColumn("base_failed", failed)
        .withColumn("_salt", F.pmod(F.xxhash64("_id"), F.lit(_SALTS)).cast("int"))
    )
    judges = _judges(rows, len(group_cols))
    fed = _with_fits(rows.filter(~F.col("base_failed")), judges).select(
        F.explode("feeds").alias("_group"), "_salt", *STATISTICS
    )
    found = fit_majorities(materialize(fed), STATISTICS).withColumnRenamed("_group", "judge")
    fits = materialize(judges.drop("feeds").join(found, "judge").drop("judge"))
    usual = math.sqrt(chi2_quantile(1 - REJECTED_BY_CHANCE, len(STATISTICS)))
    return (
        _with_fits(rows, fits.drop("n"))
        .withColumn("distance", F.sqrt(_distance(list(STATISTICS))))
        .select(
            F.col("_id").alias(id_col),
            "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
            (~F.col("base_failed") & F.coalesce(F.col("distance") <= usual, F.lit(True))).alias("kept"),
            "distance",
        )
    )
