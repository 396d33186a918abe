"""Document quality rules with a robust test for multivariate outliers.

Plain limits reject texts that are very short or repeat themselves. The rest are
compared with their peers: per language and source, a minimum-covariance-
determinant estimate gives the centre and spread of the best-behaved share of
documents, and a document whose statistics lie too far out by Mahalanobis
distance is rejected. Estimates are sums per group, which combine before they
are shuffled, so a source that holds a third of all documents is no burden.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from shelfwise.llm.storage import stash


SPACE = r"[\x20\x09-\x0D]+"
WINDOW = 5

FEATURES = {
    "x_length": ("ln(word_chars / n_words)", 0.1),
    "x_symbols": ("ln(1 + n_symbols / n_words)", 0.05),
    "x_lines": ("ln(1 + n_dup_lines / n_words)", 0.02),
    "x_repeats": ("sqrt(n_repeat_words / n_words)", 0.1),
}
"""Transformed statistics and the least standard deviation each is given. Most
documents have no symbols and no repeats; without a floor, the first one that
has any would be infinitely far from them."""


def words_of(text: Column) -> Column:
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACE), lambda w: w != "")


def text_statistics(docs: DataFrame) -> DataFrame:
    """Add the counts of a document's words, symbols, equal lines and repeats.

    ``base_failed`` marks texts of under ten words or with over a fifth repeated.
    ``n_repeat_words`` counts the words that lie in a five-word window found
    twice or more in the text. Windows are compared by 64-bit hash within one
    document. A null text has no words, and every count is 0.
    """
    last = F.size("_words") - WINDOW
    windows = F.when(last >= 0, F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get("_words", i + k) for k in range(WINDOW)])))
    lines = F.filter(F.split(F.coalesce("text", F.lit("")), "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    added = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    short_or_repeated = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    counted = (
        docs.drop(*added)
        .withColumn("_words", words_of(F.col("text")))
        .withColumn("_windows", windows)
        .withColumn("_lines", lines)
        .withColumn("n_words", F.size("_words").cast("long"))
        .withColumn("word_chars", F.length(F.array_join("_words", "")).cast("long"))
        .withColumn("n_symbols", F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[#*$%&|<>]")).cast("long"))
        .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
        .withColumn("n_repeat_words", _repeated_words(F.col("_windows")))
    )
    return counted.withColumn("base_failed", short_or_repeated).drop("_words", "_windows", "_lines")


def _repeated_words(windows: Column) -> Column:
    """Words covered by windows that occur more than once, from the window hashes."""
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    start = F.struct(F.lit(None).cast("long").alias("h"), F.lit(-1).alias("i"))
    before = F.concat(F.array(start), placed)
    after = F.concat(F.slice(placed, F.lit(2), F.size(placed)), F.array(start))
    # each window beside its neighbours in hash order: it repeats if either is equal
    near = F.arrays_zip(placed.alias("w"), before.alias("b"), after.alias("a"))
    repeats = F.filter(near, lambda x: x["w"].isNotNull() & (F.coalesce(x["w"]["h"] == x["b"]["h"], F.lit(False)) | F.coalesce(x["w"]["h"] == x["a"]["h"], F.lit(False))))
    places = F.sort_array(F.transform(repeats, lambda x: x["w"]["i"]))
    zero = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
    covered = F.aggregate(
        places, zero,
        lambda acc, i: F.struct((i + WINDOW).alias("end"), (acc["n"] + i + WINDOW - F.greatest(i, acc["end"])).alias("n")),
        lambda acc: acc["n"],
    )
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), covered).otherwise(0).cast("long")


def _moments(names: list[str]) -> list[Column]:
    pairs = [(a, b) for i, a in enumerate(names) for b in names[: i + 1]]
    return [*[F.avg(a).alias(f"m_{a}") for a in names], *[F.covar_pop(a, b).alias(f"c_{a}_{b}") for a, b in pairs]]


def _estimate(rows: DataFrame, features: dict[str, float], scale: float) -> DataFrame:
    """Centre and Cholesky factor of each group's covariance, with floors on the diagonal."""
    names, floors = list(features), list(features.values())
    out = rows.groupBy("peers").agg(*_moments(names))
    for i, a in enumerate(names):
        for j, b in enumerate(names[: i + 1]):
            rest = F.col(f"c_{a}_{b}") * scale
            for k in range(j):
                rest = rest - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}")
            rest = F.sqrt(F.greatest(rest, F.lit(0.0)) + floors[i] ** 2) if i == j else rest / F.col(f"l_{j}_{j}")
            out = out.withColumn(f"l_{i}_{j}", rest)
    factor = [f"l_{i}_{j}" for i in range(len(names)) for j in range(i + 1)]
    return stash(out.select("peers", *[f"m_{a}" for a in names], *factor), "peer-estimates")


def _median_estimate(rows: DataFrame, features: dict[str, float]) -> DataFrame:
    """Medians, and median deviations as a diagonal factor: a start that far rows hardly move."""
    names = list(features)
    middle = rows.groupBy("peers").agg(*[F.percentile_approx(a, 0.5, 1000).alias(f"m_{a}") for a in names])
    middle = stash(middle, "peer-medians")
    apart = rows.join(middle, "peers").groupBy("peers").agg(*[F.percentile_approx(F.abs(F.col(a) - F.col(f"m_{a}")), 0.5, 1000).alias(f"d_{a}") for a in names])
    # a normal distribution's standard deviation is 1.4826 median deviations
    spread = {i: F.sqrt((1.4826 * F.col(f"d_{a}")) ** 2 + floor**2) for i, (a, floor) in enumerate(features.items())}
    factor = [(spread[i] if i == j else F.lit(0.0)).alias(f"l_{i}_{j}") for i in range(len(names)) for j in range(i + 1)]
    return stash(middle.join(apart, "peers").select("peers", *[f"m_{a}" for a in names], *factor), "peer-estimates")


def _distance(names: list[str]) -> Column:
    """Squared Mahalanobis distance, by forward substitution in the factor."""
    solved: list[Column] = []
    for i, a in enumerate(names):
        rest = F.col(a) - F.col(f"m_{a}")
        for k, z in enumerate(solved):
            rest = rest - F.col(f"l_{i}_{k}") * z
        solved.append(rest / F.col(f"l_{i}_{i}"))
    return sum((z * z for z in solved), F.lit(0.0))


def _central(dims: int, share: float) -> tuple[float, float]:
    """Squared radius that holds the central ``share`` of a standard normal, and the variance left on each axis inside it."""
    radii = np.linspace(0, 12, 100_001)
    density = radii ** (dims - 1) * np.exp(-(radii**2) / 2)
    inside = np.cumsum(density) <= share * density.sum()
    return float(radii[inside][-1] ** 2), float((radii**2 * density)[inside].sum() / density[inside].sum() / dims)


def minimum_covariance(vectors: DataFrame, features: dict[str, float], share: float = 0.5, steps: int = 3) -> DataFrame:
    """Robust centre and spread of every group of ``peers``.

    ``features`` maps column names to least standard deviations. Concentration
    starts from the medians of a group; each step keeps the ``share`` of rows nearest
    to the last estimate and estimates anew, which never enlarges the covariance
    determinant. With half of the rows, up to nearly half of a group may lie far out
    without drawing the estimate towards them. The kept share is narrower than the whole, so the covariance is
    scaled up by what a normal distribution would have lost. A few steps suffice;
    more change little. A last estimate takes in all rows that lie within the
    central 97.5 % of the one before, since half of the rows alone describe the
    shape of a group poorly. Quantiles are approximate to a thousandth.
    """
    names = list(features)
    estimate = _median_estimate(vectors, features)
    for _ in range(steps):
        placed = vectors.join(estimate, "peers").select(*vectors.columns, _distance(names).alias("distance"))
        limits = placed.groupBy("peers").agg(F.percentile_approx("distance", share, 1000).alias("limit"))
        nearest = placed.join(limits, "peers").filter(F.col("distance") <= F.col("limit"))
        estimate = _estimate(nearest, features, 1.0 / _central(len(names), share)[1])
    radius, variance = _central(len(names), 0.975)
    placed = vectors.join(estimate, "peers").select(*vectors.columns, _distance(names).alias("distance"))
    return _estimate(placed.filter(F.col("distance") <= radius), features, 1.0 / variance)


def _group(*names: str) -> Column:
    """One text key for several nullable columns."""
    return F.concat_ws("\n", *[F.coalesce(F.concat(F.lit("="), F.col(n)), F.lit("-")) for n in names])


def fit_quality_model(statistics: DataFrame, min_peers: int = 50) -> DataFrame:
    """Robust estimates for every language and source in a table of statistics.

    Documents that fail the plain limits are left out. Sources of fewer than
    ``min_peers`` documents share one estimate per language; if even the shared
    group is smaller, they are compared with all documents of the language. Languages
    of fewer documents get no estimate: others differ in word length by nature.
    """
    good = statistics.filter(~F.col("base_failed")).select(
        _group("lang", "source").alias("origin"), _group("lang").alias("pool"), *[F.expr(x).alias(n) for n, (x, _) in FEATURES.items()]
    )
    sizes = good.groupBy("origin", "pool").count()
    small = F.when(F.col("count") < min_peers, F.col("count"))
    pools = sizes.groupBy("pool").agg(F.sum(small).alias("in_small"), F.sum("count").alias("in_all"))
    own = F.when(F.col("count") >= min_peers, F.col("origin")).when(F.col("in_small") >= min_peers, F.col("pool"))
    whole = F.when(F.col("in_all") >= min_peers, F.concat(F.lit("all"), "pool"))
    groups = stash(sizes.join(pools, "pool").select("origin", "pool", own.isNull().alias("whole"), F.coalesce(own, whole).alias("peers")), "peers")
    # where a whole language serves as peers, all its sources take part in that estimate too
    languages = groups.filter("whole and peers is not null").select("pool", "peers").distinct()
    members = groups.filter("not whole").select("origin", "peers").union(groups.select("origin", "pool").join(languages, "pool").select("origin", "peers"))
    vectors = good.join(members, "origin").select("peers", *FEATURES)
    return groups.join(minimum_covariance(vectors, {n: floor for n, (_, floor) in FEATURES.items()}), "peers").drop("peers", "pool", "whole")


def judge(statistics: DataFrame, model: DataFrame, cutoff: float = 36.0) -> DataFrame:
    """Add ``distance`` and ``kept`` to rows that carry statistics.

    A document is kept if it passes the plain limits and its squared distance from
    its peers is at most ``cutoff`` (36: six standard deviations). Where there is
    no estimate, ``distance`` is null and the plain limits alone decide.
    """
    columns = [c for c in statistics.columns if c not in ("distance", "kept")]
    vector = statistics.select(*columns, _group("lang", "source").alias("origin"), *[F.when(~F.col("base_failed"), F.expr(x)).alias(n) for n, (x, _) in FEATURES.items()])
    placed = vector.join(model, "origin", "left").withColumn("distance", _distance(list(FEATURES)))
    far = F.coalesce(F.col("distance") > cutoff, F.lit(False))
    return placed.select(*columns, "distance", (~F.col("base_failed") & ~far).alias("kept"))


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """Only the documents that pass, with their columns unchanged.

    Statistics are computed from the text again when the model is applied, so
    texts are never shuffled and repeated rows stay as they are.
    """
    model = fit_quality_model(stash(text_statistics(docs.select("lang", "source", "text")).drop("text"), "text-statistics"))
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    judged = judge(text_statistics(docs.select(row.alias("row"), "lang", "source", "text")), model)
    # a filter would be pushed below the statistics and compute them once for every mention
    return judged.select(F.inline(F.when(F.col("kept"), F.array("row"))))
