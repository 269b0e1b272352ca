"""Measuring matches against labelled pairs.

``pred`` and ``truth`` are sets of ``(left_id, right_id)`` pairs. Every count
comes from a pair-level grouping followed by a left-product grouping, both
partially aggregated map-side, and then a single global aggregate; so a left
product holding a third of all pairs is spread over the first shuffle by the
pair hash and collapsed per partition before the second. The report is one
global aggregate row: no cross join of one-row tables is needed.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchwright.functions.vectors import half_up_ratio

KEYS = ["left_id", "right_id"]

METRIC_COLUMNS = [
    "similarity_threshold",
    "total_ground_truth_pairs",
    "total_predicted_pairs",
    "true_positives",
    "false_positives",
    "false_negatives",
    "precision",
    "recall",
    "f1",
    "left_coverage",
]


def pair_set(pairs: DataFrame) -> DataFrame:
    return pairs.select(*KEYS).distinct()


def true_positives(pred: DataFrame, truth: DataFrame) -> DataFrame:
    return pair_set(pred).join(pair_set(truth), KEYS, "left_semi")


def false_positives(pred: DataFrame, truth: DataFrame) -> DataFrame:
    return pair_set(pred).join(pair_set(truth), KEYS, "left_anti")


def false_negatives(pred: DataFrame, truth: DataFrame) -> DataFrame:
    return pair_set(truth).join(pair_set(pred), KEYS, "left_anti")


def covered_left_products(pred: DataFrame, truth: DataFrame) -> DataFrame:
    """Truth's left ids that have any prediction, right or wrong."""
    truth_left = truth.select("left_id").distinct()
    return truth_left.join(pred.select("left_id"), "left_id", "left_semi")


def per_left_counts(pred: DataFrame, truth: DataFrame) -> DataFrame:
    """Per left id: truth pairs, predicted pairs and true positives."""
    tagged = pair_set(pred).select(*KEYS, F.lit(1).alias("p"), F.lit(0).alias("t")).unionByName(
        pair_set(truth).select(*KEYS, F.lit(0).alias("p"), F.lit(1).alias("t"))
    )
    pairs = tagged.groupBy(*KEYS).agg(F.max("p").alias("p"), F.max("t").alias("t"))
    return pairs.groupBy("left_id").agg(
        F.sum("t").alias("n_truth"),
        F.sum("p").alias("n_pred"),
        F.sum(F.col("p") * F.col("t")).alias("n_tp"),
    )


def confusion_counts(pred: DataFrame, truth: DataFrame) -> DataFrame:
    """One row: truth, predicted, TP, FP, FN, plus the two coverage counts."""
    per_left = per_left_counts(pred, truth)
    agg = per_left.agg(
        F.coalesce(F.sum("n_truth"), F.lit(0)).cast("bigint").alias("total_ground_truth_pairs"),
        F.coalesce(F.sum("n_pred"), F.lit(0)).cast("bigint").alias("total_predicted_pairs"),
        F.coalesce(F.sum("n_tp"), F.lit(0)).cast("bigint").alias("true_positives"),
        F.count_if(F.col("n_truth") > 0).cast("bigint").alias("truth_left_products"),
        F.count_if((F.col("n_truth") > 0) & (F.col("n_pred") > 0)).cast("bigint").alias("covered_left_products"),
    )
    return agg.select(
        "total_ground_truth_pairs",
        "total_predicted_pairs",
        "true_positives",
        (F.col("total_predicted_pairs") - F.col("true_positives")).alias("false_positives"),
        (F.col("total_ground_truth_pairs") - F.col("true_positives")).alias("false_negatives"),
        "truth_left_products",
        "covered_left_products",
    )


def metrics_from_counts(counts: DataFrame, threshold_col=None) -> DataFrame:
    """The ten-column quality report from confusion counts (one row per input row).

    Precision is TP/(TP+FP), recall TP/(TP+FN), F1 ``2TP/((TP+FP)+(TP+FN))``
    from counts, NULL when either side is empty; coverage is covered left ids
    over truth's left ids. Each ratio is rounded half up to 4 places.
    """
    tp, fp, fn = F.col("true_positives"), F.col("false_positives"), F.col("false_negatives")
    f1 = F.when((tp + fp > 0) & (tp + fn > 0), half_up_ratio(F.lit(2) * tp, (tp + fp) + (tp + fn)))
    threshold = threshold_col if threshold_col is not None else F.col("similarity_threshold")
    return counts.select(
        threshold.cast("double").alias("similarity_threshold"),
        "total_ground_truth_pairs",
        "total_predicted_pairs",
        "true_positives",
        "false_positives",
        "false_negatives",
        half_up_ratio(tp, tp + fp).alias("precision"),
        half_up_ratio(tp, tp + fn).alias("recall"),
        f1.alias("f1"),
        half_up_ratio("covered_left_products", "truth_left_products").alias("left_coverage"),
    )


def matching_metrics(pred: DataFrame, truth: DataFrame, threshold: float) -> DataFrame:
    """The one-row quality report of ``pred`` at ``threshold``, even on empty input."""
    return metrics_from_counts(confusion_counts(pred, truth), F.lit(float(threshold)))


def sweep_levels(start: int = 50, stop: int = 99, scale: int = 100) -> list[float]:
    return [n / scale for n in range(start, stop + 1)]


def threshold_sweep(best: DataFrame, truth: DataFrame, start: int = 50, stop: int = 99,
                    scale: int = 100) -> DataFrame:
    """The quality report at every threshold n/scale, n = start..stop, in one job.

    ``best`` is each left product's best candidate **without** a threshold
    (one row per left id). Every best row gets the highest level it passes,
    the rows are aggregated per level (at most ``stop - start + 2`` groups),
    and a running sum from the top level down gives each threshold's counts.
    Only that small per-level table is ever combined with the levels.
    """
    truth_pairs = pair_set(truth)
    truth_left = truth_pairs.select("left_id").distinct()
    flagged = (
        best.select(*KEYS, "similarity")
        .join(truth_pairs.withColumn("is_tp", F.lit(1)), KEYS, "left")
        .join(truth_left.withColumn("in_truth", F.lit(1)), "left_id", "left")
    )
    s = F.col("similarity")
    base = F.floor(s * F.lit(scale)).cast("int")
    level = (
        F.when((base + 1).cast("double") / F.lit(float(scale)) <= s, base + 1)
        .when(base.cast("double") / F.lit(float(scale)) <= s, base)
        .otherwise(base - 1)
    )
    level = F.least(F.greatest(level, F.lit(start - 1)), F.lit(stop))
    per_level = flagged.groupBy(level.alias("level")).agg(
        F.count(F.lit(1)).alias("pred"),
        F.sum(F.coalesce("is_tp", F.lit(0))).alias("tp"),
        F.sum(F.coalesce("in_truth", F.lit(0))).alias("covered"),
    )
    spark = best.sparkSession
    levels = spark.range(start, stop + 1).select(F.col("id").cast("int").alias("level"))
    # At most (stop - start + 2) rows on each side: both inputs of this join are bounded.
    filled = levels.join(per_level, "level", "left").na.fill(0, ["pred", "tp", "covered"])
    running = Window.orderBy(F.desc("level")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cumulative = filled.select(
        "level",
        F.sum("pred").over(running).alias("total_predicted_pairs"),
        F.sum("tp").over(running).alias("true_positives"),
        F.sum("covered").over(running).alias("covered_left_products"),
    )
    totals = truth_pairs.agg(F.count(F.lit(1)), F.count_distinct("left_id")).first()
    counts = cumulative.select(
        F.lit(totals[0]).alias("total_ground_truth_pairs"),
        F.lit(totals[1]).alias("truth_left_products"),
        "*",
    ).select(
        (F.col("level").cast("double") / F.lit(float(scale))).alias("similarity_threshold"),
        F.col("total_ground_truth_pairs").cast("bigint").alias("total_ground_truth_pairs"),
        F.col("total_predicted_pairs").cast("bigint").alias("total_predicted_pairs"),
        F.col("true_positives").cast("bigint").alias("true_positives"),
        (F.col("total_predicted_pairs") - F.col("true_positives")).cast("bigint").alias("false_positives"),
        (F.col("total_ground_truth_pairs") - F.col("true_positives")).cast("bigint").alias("false_negatives"),
        F.col("truth_left_products").cast("bigint").alias("truth_left_products"),
        F.col("covered_left_products").cast("bigint").alias("covered_left_products"),
    )
    return metrics_from_counts(counts)


def best_threshold(sweep: DataFrame) -> DataFrame:
    """The sweep row with the highest F1, ties to the lowest threshold; all NULL if none."""
    winner = sweep.where(F.col("f1").isNotNull()).agg(
        F.max(F.struct("f1", (-F.col("similarity_threshold")).alias("neg_t"), "precision", "recall")).alias("w")
    )
    return winner.select(
        (-F.col("w.neg_t")).alias("similarity_threshold"),
        F.col("w.f1").alias("f1"),
        F.col("w.precision").alias("precision"),
        F.col("w.recall").alias("recall"),
    )


def top_k_hit_rate(ranked: DataFrame, truth: DataFrame, max_k: int = 10) -> DataFrame:
    """Truth pairs found among each left product's k best candidates, k = 1..max_k.

    ``ranked`` has ``left_id, right_id, rank`` with ranks up to ``max_k``.
    """
    truth_pairs = pair_set(truth)
    hits_by_rank = truth_pairs.join(ranked.select(*KEYS, "rank"), KEYS, "inner").groupBy("rank").agg(
        F.count(F.lit(1)).alias("n")
    )
    spark = ranked.sparkSession
    ks = spark.range(1, max_k + 1).select(F.col("id").alias("k"))
    running = Window.orderBy("k").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Both sides of this join hold at most max_k rows.
    per_k = ks.join(hits_by_rank, ks.k == hits_by_rank.rank, "left").select(
        "k", F.coalesce("n", F.lit(0)).alias("n")
    )
    total = truth_pairs.count()
    cumulative = per_k.select("k", F.sum("n").over(running).alias("hits"), F.lit(total).alias("truth_pairs"))
    return cumulative.select(
        F.col("k").cast("bigint").alias("k"),
        F.col("hits").cast("bigint").alias("hits"),
        half_up_ratio("hits", "truth_pairs").alias("recall_at_k"),
    )


def bucket_precision(graded: DataFrame, truth: DataFrame) -> DataFrame:
    """Matches and confirmed matches per confidence grade."""
    flagged = graded.join(pair_set(truth).withColumn("is_tp", F.lit(1)), KEYS, "left")
    per_bucket = flagged.groupBy("confidence_bucket").agg(
        F.count(F.lit(1)).cast("bigint").alias("matches"),
        F.sum(F.coalesce("is_tp", F.lit(0))).cast("bigint").alias("true_positives"),
    )
    return per_bucket.select(
        "confidence_bucket", "matches", "true_positives",
        half_up_ratio("true_positives", "matches").alias("precision"),
    )


def recall_by_band(exact: DataFrame, found: DataFrame, search: str, by_pair: bool, scale: int = 10) -> DataFrame:
    """Recall of an approximate search against the exact one, per band of exact similarity.

    ``exact`` and ``found`` have ``left_id, right_id, similarity``. With
    ``by_pair`` false each exact row is a left product's best, and it counts
    as found when the search found a candidate with the same score (a tied
    right product is as good a best); with ``by_pair`` true each exact row is
    a pair and it counts as found when the search returned that pair. Bands
    are ``[n/scale, (n+1)/scale)`` of the exact similarity.
    """
    e = exact.select(*KEYS, F.col("similarity").alias("exact_similarity"))
    if by_pair:
        hits = found.select(*KEYS, F.lit(1).alias("_hit"))
        joined = e.join(hits, KEYS, "left")
    else:
        hits = found.groupBy("left_id").agg(F.max("similarity").alias("_found"))
        joined = e.join(hits, "left_id", "left").withColumn(
            "_hit", F.when(F.col("_found") >= F.col("exact_similarity"), F.lit(1))
        )
    band = F.floor(F.col("exact_similarity") * F.lit(scale)).cast("int")
    per_band = joined.groupBy(band.alias("_band")).agg(
        F.count(F.lit(1)).cast("bigint").alias("exact_rows"),
        F.count("_hit").cast("bigint").alias("found_rows"),
    )
    return per_band.select(
        F.lit(search).alias("search"),
        (F.col("_band") / F.lit(float(scale))).alias("band_from"),
        ((F.col("_band") + 1) / F.lit(float(scale))).alias("band_to"),
        "exact_rows",
        "found_rows",
        half_up_ratio(F.col("found_rows"), F.col("exact_rows")).alias("recall"),
    )



def metric_intervals(pred: DataFrame, truth: DataFrame, seed: int = 0, draws: int = 20_000) -> DataFrame:
    """``metric, value, lower, upper``: the report's ratios with the bounds of 95% of their bootstrap draws.

    A draw takes as many left products as there are, with replacement. Products
    with the same three counts are alike, so only the number of products of each
    kind is drawn: one grouping of the pairs is all that the bootstrap needs, and the
    same tables and seed give the same bounds.
    """
    counts = ["n_truth", "n_pred", "n_tp"]
    kinds = sorted(map(tuple, per_left_counts(pred, truth).groupBy(*counts).count().collect()))
    labelled, matched, true, products = np.array(kinds, np.int64).reshape(-1, 4).T
    total = int(products.sum())
    taken = np.random.default_rng(seed).multinomial(total, products / total, size=draws) if total else np.zeros((1, 0), np.int64)
    of_truth, of_pred, of_true = taken @ labelled, taken @ matched, taken @ true
    either_empty = (of_truth == 0) | (of_pred == 0)
    ratios = {"precision": (of_true, of_pred), "recall": (of_true, of_truth),
              "f1": (2 * of_true, np.where(either_empty, 0, of_truth + of_pred)),
              "left_coverage": (taken @ ((labelled > 0) & (matched > 0)), taken @ (labelled > 0))}
    report, bounds = matching_metrics(pred, truth, 0.0).first(), {}
    for name, (part, whole) in ratios.items():
        defined = whole > 0  # a draw without the ratio's divisor doesn't count
        known = report[name] is not None and defined.any()
        bounds[name] = np.quantile(part[defined] / whole[defined], [0.025, 0.975]).tolist() if known else [None, None]
    return pred.sparkSession.createDataFrame(
        [(name, report[name], *bounds[name]) for name in ratios], "metric string, value double, lower double, upper double")
