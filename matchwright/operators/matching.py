"""Selecting, grading and filtering matches from scored candidates.

Candidates are ``left_id, right_id, similarity`` rows: either all pairs, or
the per-product top-k that :mod:`matchwright.operators.similarity` keeps.
Ranking is per left product only, with ties broken by the smallest right id,
so several left products may choose one right product.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchwright.operators.similarity import rank_window

MATCH_STRATEGY = "EMBEDDING_BASED"


def check_threshold(threshold) -> float:
    """A threshold must be a finite number; NULL or NaN fails the job."""
    if threshold is None:
        raise ValueError("similarity threshold is null")
    value = float(threshold)
    if math.isnan(value) or math.isinf(value):
        raise ValueError(f"similarity threshold must be finite, got {threshold!r}")
    return value


def clamp_k(k) -> int:
    """Candidate count: NULL, NaN or below 1 means 1."""
    if k is None:
        return 1
    try:
        if math.isnan(float(k)):
            return 1
    except (TypeError, ValueError):
        raise ValueError(f"k must be a whole number, got {k!r}") from None
    return max(1, int(k))


def settings_threshold(settings: DataFrame) -> float:
    """The largest ``similarity_threshold`` of a settings table, read once."""
    value = settings.agg(F.max("similarity_threshold")).first()[0]
    return check_threshold(value)


def settings_top_k(settings: DataFrame) -> int:
    """The largest ``default_top_k`` of a settings table, clamped to at least 1."""
    return clamp_k(settings.agg(F.max("default_top_k")).first()[0])


def rank_candidates(candidates: DataFrame) -> DataFrame:
    """Add ``rank`` (1, 2, ...) per left product: similarity desc, then right id."""
    usable = candidates.where(F.col("similarity").isNotNull() & ~F.isnan("similarity"))
    return usable.withColumn("rank", F.row_number().over(rank_window()).cast("bigint"))


def top_k_from_candidates(candidates: DataFrame, k) -> DataFrame:
    """The k best candidates per left product, from stored scores; no threshold."""
    k = clamp_k(k)
    ranked = rank_candidates(candidates)
    return ranked.where(F.col("rank") <= F.lit(k)).select("left_id", "right_id", "similarity", "rank")


def best_from_candidates(candidates: DataFrame, threshold) -> DataFrame:
    """Each left product's best candidate, kept when ``similarity >= threshold``.

    NULL and NaN scores are dropped before ranking: NaN would sort first and
    pass any threshold.
    """
    t = check_threshold(threshold)
    best = top_k_from_candidates(candidates, 1)
    return best.where(F.col("similarity") >= F.lit(t)).select("left_id", "right_id", "similarity")


def filter_matches(matches: DataFrame, threshold) -> DataFrame:
    """Stored matches with ``similarity >= threshold``; nothing is rescored or added."""
    t = check_threshold(threshold)
    return matches.where(F.col("similarity") >= F.lit(t))


def grade_matches(matches: DataFrame, threshold) -> DataFrame:
    """Filter at the threshold and grade: HIGH, MEDIUM or LOW confidence.

    HIGH when ``similarity >= t + 0.6*(1-t)``, MEDIUM when ``>= t + 0.4*(1-t)``,
    else LOW; the bounds are computed in double in this operation order.
    """
    t = check_threshold(threshold)
    tl = F.lit(t).cast("double")
    high = tl + F.lit(0.6) * (F.lit(1.0) - tl)
    medium = tl + F.lit(0.4) * (F.lit(1.0) - tl)
    s = F.col("similarity")
    bucket = F.when(s >= high, F.lit("HIGH")).when(s >= medium, F.lit("MEDIUM")).otherwise(F.lit("LOW"))
    return filter_matches(matches, t).select(
        "left_id",
        "right_id",
        "similarity",
        F.lit(MATCH_STRATEGY).alias("match_strategy"),
        bucket.alias("confidence_bucket"),
        F.col("similarity").alias("final_confidence"),
    )


def apply_settings(matches: DataFrame, settings: DataFrame) -> DataFrame:
    """Filter matches by the threshold held in a settings table, shown on each row.

    The settings are reduced to their largest threshold first, so however many
    settings rows there are, the join meets exactly one row.
    """
    reduced = settings.agg(F.max("similarity_threshold").alias("similarity_threshold"))
    # One row after the global aggregate: a proven broadcast size.
    joined = matches.join(
        F.broadcast(reduced), F.col("similarity") >= F.col("similarity_threshold"), "inner"
    )
    return joined.select("left_id", "right_id", "similarity", "similarity_threshold")


def top_k_bound(matches: DataFrame, k) -> DataFrame:
    """Check a proposed k against the distinct right products among the matches.

    One row: ``k`` as given, ``max_k`` and ``is_valid`` (k not NULL and
    ``1 <= k <= max_k``; with no matches every k is invalid).
    """
    bound = matches.agg(F.count_distinct("right_id").cast("bigint").alias("max_k"))
    k_col = F.lit(None).cast("bigint") if k is None else F.lit(int(k)).cast("bigint")
    valid = F.coalesce(k_col.between(F.lit(1), F.col("max_k")), F.lit(False))
    return bound.select(k_col.alias("k"), "max_k", valid.alias("is_valid"))


def mutual_best(pairs: DataFrame, threshold: float) -> DataFrame:
    """Pairs at the threshold in which each product is the other's best partner, ties to the smallest id.

    ``pairs`` must hold the best pair of every product on either side. No
    product occurs twice in the result.
    """
    place = lambda own, other: F.row_number().over(rank_window(own, other))
    best = pairs.withColumns({"_left": place("left_id", "right_id"), "_right": place("right_id", "left_id")})
    return best.where((F.col("_left") == 1) & (F.col("_right") == 1) & (F.col("similarity") >= threshold)).select(
        "left_id", "right_id", "similarity")


def contested_right_products(matches: DataFrame) -> DataFrame:
    """Right products chosen by two or more left products."""
    return (
        matches.groupBy("right_id")
        .agg(F.count(F.lit(1)).cast("bigint").alias("left_products"), F.max("similarity").alias("max_similarity"))
        .where(F.col("left_products") >= 2)
    )


def tied_best(best: DataFrame) -> DataFrame:
    """Left products whose best score is reached by two or more right products.

    ``best`` has each left product's best right product, the smallest id among equals, and how many are ``tied``.
    """
    return best.where(F.col("tied") >= 2).select(
        "left_id", F.col("similarity").alias("best_similarity"), F.col("tied").alias("tied_right"),
        F.col("right_id").alias("chosen_right_id"))
