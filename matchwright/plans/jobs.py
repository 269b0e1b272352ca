"""The matching jobs, one function per report, each ``(spark, root) -> DataFrame``.

``root`` is the folder holding the input tables. Each job builds a
:class:`MatchContext`, which stores shared stages in a workspace under the
session's checkpoint directory, and returns a lazy DataFrame of its report.
Parameters take the documented defaults and can be passed by keyword.

Jobs with a ``store`` parameter can share a lasting folder: with one, they reuse
each other's stages and settings and replace their tables in place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchwright.functions.text import normalized_key
from matchwright.operators import evaluation, matching, pricing, quality, similarity, updates, vectors
from matchwright.plans.context import MatchContext
from matchwright.sources.tables import LEFT_MAX_LENGTHS, RIGHT_MAX_LENGTHS

DEFAULT_MODEL = 7


def _ctx(spark: SparkSession, root: str, store: str | None = None) -> MatchContext:
    return MatchContext(spark, root, store=store)


# ---------------------------------------------------------------- loading ---

def load_left_catalog(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Typed left catalog, one row per id; conflicting ids set aside. With a store, its snapshot table is replaced."""
    return _ctx(spark, root, store).load_catalog("L")


def load_right_catalog(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Typed right catalog, one row per id; conflicting ids set aside. With a store, its snapshot table is replaced."""
    return _ctx(spark, root, store).load_catalog("R")


def conflicting_catalog_ids(spark: SparkSession, root: str) -> DataFrame:
    """The ids both loads set aside because their rows disagree."""
    ctx = _ctx(spark, root)
    return quality.conflicting_ids(ctx.conflicts("L"), "L").unionByName(
        quality.conflicting_ids(ctx.conflicts("R"), "R")
    )


def distinct_truth_pairs(spark: SparkSession, root: str) -> DataFrame:
    """The labelled pairs with repeats removed."""
    return _ctx(spark, root).truth()


def orphan_truth_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Labelled pairs naming a product missing from a raw catalog."""
    i = _ctx(spark, root).inputs
    return quality.orphan_truth_pairs(i.product_mapping(), i.left_products(), i.right_products())


def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Violations of the declared key, not-null and length rules; reports only."""
    i = _ctx(spark, root).inputs
    return (
        quality.constraint_rules("left_products", i.left_products(), ["id"], ["id"], LEFT_MAX_LENGTHS)
        .unionByName(quality.constraint_rules("right_products", i.right_products(), ["id"], ["id"],
                                              RIGHT_MAX_LENGTHS))
        .unionByName(quality.constraint_rules("product_mapping", i.product_mapping(), ["left_id", "right_id"],
                                              ["left_id", "right_id"], {}))
    )


# ------------------------------------------------------------------- text ---

def canonical_text_left(spark: SparkSession, root: str) -> DataFrame:
    """Left batch text: name and description, lower-cased, spaces trimmed."""
    return _ctx(spark, root).canonical_left()


def canonical_text_right(spark: SparkSession, root: str) -> DataFrame:
    """Right batch text: name, description and manufacturer, lower-cased, trimmed."""
    return _ctx(spark, root).canonical_right()


def canonical_text_raw(spark: SparkSession, root: str) -> DataFrame:
    """Refresh text of both catalogs: present fields joined by one space."""
    ctx = _ctx(spark, root)
    return ctx.raw_text("L").unionByName(ctx.raw_text("R"))


def parse_prices(spark: SparkSession, root: str) -> DataFrame:
    """Every price text of both clean catalogs with its parsed value."""
    ctx = _ctx(spark, root)
    return pricing.parse_catalog_prices(ctx.clean_left(), "L").unionByName(
        pricing.parse_catalog_prices(ctx.clean_right(), "R")
    )


def price_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Missing, blank, unreadable and readable price texts per catalog."""
    return pricing.price_quality_report(parse_prices(spark, root))


def hashed_embeddings(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Default-encoder embeddings of both catalogs' batch text (stored tables)."""
    ctx = _ctx(spark, root, store)
    return ctx.text_embeddings("L").select(F.lit("L").alias("side"), "*").unionByName(
        ctx.text_embeddings("R").select(F.lit("R").alias("side"), "*")
    )


# ---------------------------------------------------------------- vectors ---

def current_vectors(spark: SparkSession, root: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """The latest usable vector of each product per side for one model."""
    return _ctx(spark, root).current(model_id)


def vector_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Stored vectors per side, model and defect."""
    return vectors.vector_quality_report(_ctx(spark, root).inputs.vectors())


def orphan_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Stored vectors whose product is not in its clean catalog."""
    ctx = _ctx(spark, root)
    return quality.orphan_vectors(ctx.inputs.left_vectors(), ctx.clean_left(), "L").unionByName(
        quality.orphan_vectors(ctx.inputs.right_vectors(), ctx.clean_right(), "R")
    )


def reembedding_drift(spark: SparkSession, root: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """Cosine between each product's current and previous embedding."""
    ctx = _ctx(spark, root)
    return vectors.reembedding_drift(ctx.inputs.vectors(), ctx.current(model_id), model_id)


# ---------------------------------------------------------------- scoring ---

def pair_scores(spark: SparkSession, root: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """Cosine of every left and right pair of current vectors."""
    ctx = _ctx(spark, root)
    return similarity.all_pair_scores(ctx.side(model_id, "L"), ctx.side(model_id, "R"), ctx.rows_per_block)


def rescore_pairs(spark: SparkSession, root: str, model_id: int = DEFAULT_MODEL, store: str | None = None) -> DataFrame:
    """The stored score table of all pairs, replaced whole, in similarity order."""
    return _ctx(spark, root, store).rescore(model_id).orderBy(F.desc("similarity"), "left_id", "right_id")


def pairs_above_threshold(spark: SparkSession, root: str, model_id: int = DEFAULT_MODEL,
                          threshold: float | None = None) -> DataFrame:
    """Every pair reaching the threshold, not only each left product's best."""
    ctx = _ctx(spark, root)
    t = ctx.threshold() if threshold is None else matching.check_threshold(threshold)
    return similarity.pairs_at_or_above(ctx.side(model_id, "L"), ctx.side(model_id, "R"), t, ctx.rows_per_block)


def candidate_changes_after_reembedding(spark: SparkSession, root: str, since: dt.datetime = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc),
                                        model_id: int = DEFAULT_MODEL, k=None, store: str | None = None) -> DataFrame:
    """What the right vectors computed since a moment change in the stored candidate lists, which are brought up to date.

    Lists that the new vectors cannot change are not scored again.
    """
    from matchwright.operators import candidate_lists

    if since is None:
        raise ValueError("a moment is needed to tell new vectors from old ones")
    ctx = _ctx(spark, root, store)
    k = ctx.top_k() if k is None else matching.clamp_k(k)
    earlier = ctx.inputs.vectors().where((F.col("side") == "L") | (F.col("embedded_at") < F.lit(since)))
    left = ctx.side(model_id, "L")
    before = ctx.workspace.write(vectors.side_vectors(vectors.current_vectors(earlier, model_id)[0], "R"), "earlier_right_vectors")
    lists = ctx.workspace.write(similarity.top_k_candidates(left, before, k, rows_per_block=ctx.rows_per_block), "earlier_top_k")
    refreshed, _ = candidate_lists.refreshed_lists(lists, left, before, ctx.side(model_id, "R"), k, ctx.workspace, ctx.rows_per_block)
    return candidate_lists.list_changes(lists, ctx.workspace.write(refreshed, "product_matches_top_k"))


# --------------------------------------------------------------- matching ---

def best_matches(spark: SparkSession, root: str, model_id: int = DEFAULT_MODEL,
                 threshold: float | None = None, store: str | None = None) -> DataFrame:
    """Each left product's best right candidate, kept at the threshold."""
    return _ctx(spark, root, store).best(model_id, threshold)


def top_k_matches(spark: SparkSession, root: str, model_id: int = DEFAULT_MODEL, k=None, store: str | None = None) -> DataFrame:
    """The k best right candidates of each left product, regardless of threshold."""
    ctx = _ctx(spark, root, store)
    k = ctx.top_k() if k is None else matching.clamp_k(k)
    return ctx.candidates(model_id, k).select("left_id", "right_id", "similarity", "rank")


def sorted_top_k(spark: SparkSession, root: str, model_id: int = DEFAULT_MODEL, k=None) -> DataFrame:
    """Top-k candidates in left id, rank order."""
    return top_k_matches(spark, root, model_id, k).orderBy("left_id", "rank")


def rebuild_top_k(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The stored top-k table rebuilt with the configured k, in left id, rank order."""
    ctx = _ctx(spark, root, store)
    k = ctx.top_k()
    table = ctx.candidates(DEFAULT_MODEL, k).select("left_id", "right_id", "similarity", "rank")
    stored = ctx.workspace.write(table.orderBy("left_id", "rank"), "product_matches_top_k")
    return stored.orderBy("left_id", "rank")


def graded_matches(spark: SparkSession, root: str, model_id: int = DEFAULT_MODEL,
                   threshold: float | None = None, store: str | None = None) -> DataFrame:
    """The matches with a confidence grade."""
    return _ctx(spark, root, store).graded(model_id, threshold)


def filter_matches(spark: SparkSession, root: str, threshold: float = 0.9, store: str | None = None) -> DataFrame:
    """Stored matches at or above a new threshold, without rescoring."""
    ctx = _ctx(spark, root, store)
    stored = ctx.stored_matches()
    return matching.filter_matches(stored, threshold)


def apply_settings(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Stored matches filtered by the settings' threshold, shown on each row."""
    ctx = _ctx(spark, root, store)
    stored = ctx.stored_matches()
    return matching.apply_settings(stored, ctx.settings())


def set_threshold(spark: SparkSession, root: str, threshold: float = 0.9, store: str | None = None) -> DataFrame:
    """Store a new threshold and regrade the stored matches; nothing is rebuilt."""
    ctx = _ctx(spark, root, store)
    t = matching.check_threshold(threshold)
    stored = ctx.stored_matches()
    ctx.change_settings(similarity_threshold=float(t))
    return matching.grade_matches(stored, t)


def rebuild_matches(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Replace the stored matches from the stored candidates at the current threshold."""
    ctx = _ctx(spark, root, store)
    return ctx.stored_matches(rebuild=True)


def set_top_k(spark: SparkSession, root: str, k=5, store: str | None = None) -> DataFrame:
    """Check a proposed k against the matched right products; store it when valid."""
    ctx = _ctx(spark, root, store)
    bound = ctx.workspace.write(matching.top_k_bound(ctx.best(DEFAULT_MODEL), k), "top_k_check")
    if bound.where("is_valid").count() > 0:
        ctx.change_settings(default_top_k=int(k))
    return bound


def mutual_best_matches(spark: SparkSession, root: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """Matches whose left product is also its right product's best left candidate."""
    ctx = _ctx(spark, root)
    return matching.mutual_best(ctx.best_pairs(model_id), ctx.threshold())


def right_self_matches(spark: SparkSession, root: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """Each right product's most similar other right product, at the threshold."""
    return _right_self_matches(_ctx(spark, root), model_id)


def _right_self_matches(ctx: MatchContext, model_id: int) -> DataFrame:
    right = ctx.side(model_id, "R")
    t = ctx.threshold()
    best = similarity.top_k_candidates(right, right, 1, exclude_same_id=True, rows_per_block=ctx.rows_per_block)
    return best.where(F.col("similarity") >= F.lit(t)).select(
        F.col("left_id").alias("right_id"), F.col("right_id").alias("other_right_id"), "similarity"
    )


def contested_right_products(spark: SparkSession, root: str) -> DataFrame:
    """Right products chosen as best match by two or more left products."""
    return matching.contested_right_products(_ctx(spark, root).best(DEFAULT_MODEL))


def unmatched_left_products(spark: SparkSession, root: str) -> DataFrame:
    """Clean left products without a match, with the reason."""
    ctx = _ctx(spark, root)
    t = ctx.threshold()
    has_vector = ctx.side(DEFAULT_MODEL, "L").select(F.col("product_id").alias("id"), F.lit(True).alias("_v"))
    top1 = ctx.candidates(DEFAULT_MODEL, 1).select(F.col("left_id").alias("id"), F.col("similarity").alias("_s"))
    flagged = ctx.clean_left().select("id").join(has_vector, "id", "left").join(top1, "id", "left")
    reason = (
        F.when(F.col("_v").isNull(), F.lit("no_vector"))
        .when(F.col("_s").isNull(), F.lit("no_candidate"))
        .otherwise(F.lit("below_threshold"))
    )
    unmatched = flagged.where(F.col("_s").isNull() | (F.col("_s") < F.lit(t)))
    return unmatched.select(
        "id", reason.alias("reason"),
        F.when(F.col("_v").isNotNull(), F.col("_s")).alias("best_similarity"),
    )


def best_score_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Left products per hundredth of best similarity."""
    top1 = _ctx(spark, root).candidates(DEFAULT_MODEL, 1)
    return top1.groupBy(F.floor(F.col("similarity") * 100).cast("int").alias("bucket")).agg(
        F.count(F.lit(1)).cast("bigint").alias("left_products")
    )


def best_score_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quantiles of each left product's best similarity."""
    top1 = _ctx(spark, root).candidates(DEFAULT_MODEL, 1)
    qs = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
    values = top1.agg(F.percentile_approx("similarity", qs, 10000).alias("v"))
    return values.select("v", F.posexplode(F.array(*[F.lit(q) for q in qs])).alias("i", "q")).select(
        "q", F.element_at("v", F.col("i") + 1).alias("value")
    )


def match_rate_by_manufacturer(spark: SparkSession, root: str) -> DataFrame:
    """Per right-catalog brand: listings, listings chosen, and matches pointing at it."""
    ctx = _ctx(spark, root)
    best = ctx.best(DEFAULT_MODEL)
    per_right = best.groupBy("right_id").agg(F.count(F.lit(1)).alias("n"))
    right = ctx.clean_right().select(F.col("id").alias("right_id"), normalized_key("manufacturer").alias("manufacturer_key"))
    return right.join(per_right, "right_id", "left").groupBy("manufacturer_key").agg(
        F.count(F.lit(1)).cast("bigint").alias("right_products"),
        F.count("n").cast("bigint").alias("matched_right"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("left_matches"),
    )


# ------------------------------------------------------------- evaluation ---

def _pred_truth(spark, root, model_id=DEFAULT_MODEL, threshold=None):
    ctx = _ctx(spark, root)
    return ctx, ctx.best(model_id, threshold), ctx.truth()


def true_positive_pairs(spark: SparkSession, root: str, model_id: int = DEFAULT_MODEL, threshold=None) -> DataFrame:
    """Predicted matches the labelled pairs confirm."""
    _, pred, truth = _pred_truth(spark, root, model_id, threshold)
    return evaluation.true_positives(pred, truth)


def false_positive_pairs(spark: SparkSession, root: str, model_id: int = DEFAULT_MODEL, threshold=None) -> DataFrame:
    """Predicted matches that are not labelled pairs."""
    _, pred, truth = _pred_truth(spark, root, model_id, threshold)
    return evaluation.false_positives(pred, truth)


def false_negative_pairs(spark: SparkSession, root: str, model_id: int = DEFAULT_MODEL, threshold=None) -> DataFrame:
    """Labelled pairs the matching did not predict."""
    _, pred, truth = _pred_truth(spark, root, model_id, threshold)
    return evaluation.false_negatives(pred, truth)


def covered_left_products(spark: SparkSession, root: str, model_id: int = DEFAULT_MODEL, threshold=None) -> DataFrame:
    """Labelled left products with any prediction."""
    _, pred, truth = _pred_truth(spark, root, model_id, threshold)
    return evaluation.covered_left_products(pred, truth)


def confusion_counts(spark: SparkSession, root: str, model_id: int = DEFAULT_MODEL, threshold=None) -> DataFrame:
    """Labelled, predicted, TP, FP and FN counts in one row."""
    _, pred, truth = _pred_truth(spark, root, model_id, threshold)
    counts = evaluation.confusion_counts(pred, truth)
    return counts.select("total_ground_truth_pairs", "total_predicted_pairs", "true_positives",
                         "false_positives", "false_negatives")


def matching_metrics(spark: SparkSession, root: str, model_id: int = DEFAULT_MODEL, threshold=None) -> DataFrame:
    """The one-row quality report at a threshold."""
    ctx, pred, truth = _pred_truth(spark, root, model_id, threshold)
    t = ctx.threshold() if threshold is None else threshold
    return evaluation.matching_metrics(pred, truth, t)


def match_precision(spark: SparkSession, root: str, **kw) -> DataFrame:
    """Share of predicted matches that are labelled pairs."""
    return matching_metrics(spark, root, **kw).select("precision")


def match_recall(spark: SparkSession, root: str, **kw) -> DataFrame:
    """Share of labelled pairs that were predicted."""
    return matching_metrics(spark, root, **kw).select("recall")


def match_f1(spark: SparkSession, root: str, **kw) -> DataFrame:
    """F1 computed once from the counts."""
    return matching_metrics(spark, root, **kw).select("f1")


def left_coverage(spark: SparkSession, root: str, **kw) -> DataFrame:
    """Share of labelled left products with any prediction."""
    return matching_metrics(spark, root, **kw).select("left_coverage")


def threshold_sweep(spark: SparkSession, root: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """The quality report at thresholds 0.50 .. 0.99 from one scoring pass."""
    ctx = _ctx(spark, root)
    return evaluation.threshold_sweep(ctx.candidates(model_id, 1), ctx.truth())


def best_threshold(spark: SparkSession, root: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """The sweep threshold with the best F1."""
    return evaluation.best_threshold(threshold_sweep(spark, root, model_id))


def top_k_hit_rate(spark: SparkSession, root: str, model_id: int = DEFAULT_MODEL, max_k: int = 10) -> DataFrame:
    """Labelled pairs among each left product's k best candidates, k = 1..max_k."""
    ctx = _ctx(spark, root)
    return evaluation.top_k_hit_rate(ctx.candidates(model_id, max_k), ctx.truth(), max_k)


def bucket_precision(spark: SparkSession, root: str) -> DataFrame:
    """Matches and confirmed matches per confidence grade."""
    ctx = _ctx(spark, root)
    return evaluation.bucket_precision(ctx.graded(DEFAULT_MODEL), ctx.truth())


def model_comparison(spark: SparkSession, root: str) -> DataFrame:
    """The quality report for every model with stored vectors on both sides."""
    ctx = _ctx(spark, root)
    t = ctx.threshold()
    both = (
        ctx.inputs.left_vectors().select("model_id").distinct()
        .join(ctx.inputs.right_vectors().select("model_id").distinct(), "model_id")
    )
    model_ids = sorted(r[0] for r in both.collect())
    registry = ctx.inputs.model_registry()
    reports = None
    truth = ctx.truth()
    for m in model_ids:
        report = evaluation.matching_metrics(ctx.best(m, t), truth, t).select(F.lit(m).cast("bigint").alias("model_id"), "*")
        reports = report if reports is None else reports.unionByName(report)
    if reports is None:
        schema = "model_id bigint, " + ", ".join(f"{c} {'double' if c in ('similarity_threshold', 'precision', 'recall', 'f1', 'left_coverage') else 'bigint'}" for c in evaluation.METRIC_COLUMNS)
        reports = spark.createDataFrame([], schema)
    names = registry.groupBy("model_id").agg(F.min("model_name").alias("model_name"))
    return reports.join(names, "model_id", "left").select("model_id", "model_name", *evaluation.METRIC_COLUMNS)


def truth_pair_scores(spark: SparkSession, root: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """Similarity and candidate rank of every labelled pair."""
    from matchwright.operators.ranking import truth_pair_ranks

    ctx = _ctx(spark, root)
    return truth_pair_ranks(ctx.truth(), ctx.side(model_id, "L"), ctx.side(model_id, "R"), ctx.rows_per_block, ctx.workspace)


# ---------------------------------------------------------------- pricing ---

def price_comparison(spark: SparkSession, root: str, model_id: int = DEFAULT_MODEL, threshold=None,
                     store: str | None = None) -> DataFrame:
    """Both raw prices of every graded match and which shop charges more."""
    ctx = _ctx(spark, root, store)
    return pricing.price_comparison(ctx.graded(model_id, threshold), ctx.clean_left(), ctx.clean_right())


def pricing_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Matches per pricing status, with equal prices counted in the NULL group."""
    return pricing.pricing_status_counts(price_comparison(spark, root))


def price_differences(spark: SparkSession, root: str) -> DataFrame:
    """Absolute and relative price gap of matches with two readable prices."""
    return pricing.price_differences(price_comparison(spark, root))


def price_comparison_by_manufacturer(spark: SparkSession, root: str) -> DataFrame:
    """Per right-catalog brand, which shop prices the matched products higher."""
    ctx = _ctx(spark, root)
    comparison = pricing.price_comparison(ctx.graded(DEFAULT_MODEL), ctx.clean_left(), ctx.clean_right())
    return pricing.price_comparison_by_manufacturer(comparison, ctx.clean_right())


# ------------------------------------------------------------ change feed ---

def apply_left_updates(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The clean left catalog with the change feed merged, stored whole."""
    ctx = _ctx(spark, root, store)
    merged = updates.apply_left_updates(ctx.clean_left(), ctx.inputs.left_updates())
    return ctx.workspace.write(merged, "left_catalog_merged")


def invalid_left_updates(spark: SparkSession, root: str) -> DataFrame:
    """Change-feed rows the merge ignores, with the reason (stored quarantine)."""
    ctx = _ctx(spark, root)
    bad = updates.invalid_left_updates(ctx.inputs.left_updates(), ctx.clean_left())
    return ctx.workspace.write(bad, "left_updates_quarantine")


def overtaken_left_changes(spark: SparkSession, root: str) -> DataFrame:
    """Valid changes that arrived after a newer change of the same product."""
    return updates.overtaken_changes(_ctx(spark, root).inputs.left_updates())


def left_catalog_as_of(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The left catalog with only the changes made up to ``as_of`` applied.

    Without an explicit moment, the midpoint between the feed's first and last
    change times is used.
    """
    ctx = _ctx(spark, root)
    feed = ctx.inputs.left_updates()
    if as_of is None:
        bounds = feed.agg(F.min(F.unix_micros("changed_at")), F.max(F.unix_micros("changed_at"))).first()
        if bounds[0] is None:
            raise ValueError("the change feed is empty; pass an explicit as-of time")
        as_of = spark.range(1).select(
            F.timestamp_micros(F.lit((bounds[0] + bounds[1]) // 2)).alias("t")
        ).first()[0]
    return updates.left_catalog_as_of(ctx.clean_left(), feed, as_of)


def change_feed_latency(spark: SparkSession, root: str) -> DataFrame:
    """Changes, late changes and the largest delay per day of change."""
    return updates.change_feed_latency(_ctx(spark, root).inputs.left_updates())


def stale_left_vectors(spark: SparkSession, root: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """Merged left products changed after their current vector was computed."""
    ctx = _ctx(spark, root)
    merged = updates.apply_left_updates(ctx.clean_left(), ctx.inputs.left_updates())
    return updates.stale_vectors(merged, ctx.inputs.left_updates(), ctx.current_side(model_id, "L"))


# ------------------------------------------------------------ text matching ---

def text_pair_scores(spark: SparkSession, root: str) -> DataFrame:
    """Cosine of every pair of default-encoder text embeddings."""
    ctx = _ctx(spark, root)
    return similarity.all_pair_scores(ctx.text_side("L"), ctx.text_side("R"), ctx.rows_per_block)


def text_best_matches(spark: SparkSession, root: str, threshold=None) -> DataFrame:
    """Each left product's best text candidate at the threshold."""
    return _ctx(spark, root).text_best(threshold)


def tied_best_matches(spark: SparkSession, root: str) -> DataFrame:
    """Left products whose best text similarity is shared by several right products."""
    ctx = _ctx(spark, root)
    return matching.tied_best(similarity.best_with_ties(ctx.text_side("L"), ctx.text_side("R"), ctx.rows_per_block))


def match_catalogs(spark: SparkSession, root: str, threshold=None, k: int = 1, store: str | None = None) -> DataFrame:
    """The whole text-based batch run; side outputs are stored in the workspace.

    The k closest texts of each left product are stored as well. With a store, a later run at
    another threshold or a lower k neither embeds nor scores again.
    """
    from matchwright.plans.pipeline import run_text_pipeline

    return run_text_pipeline(_ctx(spark, root, store), threshold, k=k)["graded_matches"]


def text_price_comparison(spark: SparkSession, root: str) -> DataFrame:
    """The price comparison of the text-based batch run."""
    from matchwright.plans.pipeline import run_text_pipeline

    return run_text_pipeline(_ctx(spark, root))["price_comparison"]


def text_matching_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The quality report of the text-based batch run."""
    from matchwright.plans.pipeline import run_text_pipeline

    return run_text_pipeline(_ctx(spark, root))["matching_metrics"]


def match_catalogs_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The batch run over stored vectors: graded matches, with stored side outputs."""
    from matchwright.plans.pipeline import run_vector_pipeline

    return run_vector_pipeline(_ctx(spark, root), DEFAULT_MODEL)["graded_matches"]


def layered_matches(spark: SparkSession, root: str, threshold=None, store: str | None = None) -> DataFrame:
    """Matches by shared model codes first and by stored vectors for the rest.

    The matches, their price comparison and their quality report are stored; a store's own tables are replaced.
    """
    from matchwright.plans.pipeline import run_layered_pipeline

    return run_layered_pipeline(_ctx(spark, root, store), DEFAULT_MODEL, threshold)["product_matches"]


def refresh_embeddings(spark: SparkSession, root: str, model_id=None, store: str | None = None) -> DataFrame:
    """Re-embed both catalogs' refresh text with a registry model; scores untouched. A store's known texts keep their vectors."""
    from matchwright.plans.pipeline import refresh_embeddings as refresh

    return refresh(_ctx(spark, root, store), model_id)


def refresh_and_rematch(spark: SparkSession, root: str, model_id=None, store: str | None = None) -> DataFrame:
    """Re-embed, rescore and rebuild the matches as one job."""
    from matchwright.plans.pipeline import refresh_and_rematch as chain

    return chain(_ctx(spark, root, store), model_id)


def embed_changed_texts(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Both catalogs' text embeddings after the change feed, embedding only texts that the store did not hold."""
    from matchwright.plans.pipeline import embed_changed_texts as embed

    return embed(_ctx(spark, root, store))


def embed_with_registry_model(spark: SparkSession, root: str, model_id=None) -> DataFrame:
    """Both catalogs' refresh text embedded with the registry's chosen encoder."""
    return refresh_embeddings(spark, root, model_id)


def embed_with_user_model(spark: SparkSession, root: str, factory=None) -> DataFrame:
    """Embed both catalogs with a user encoder (built once per worker), then match as usual.

    ``factory`` returns the encoder callable; the default is a small
    character n-gram model standing in for a user's own.
    """
    from matchwright.operators.embedding import UserEncoder, char_ngram_model, nonzero

    ctx = _ctx(spark, root)
    encoder = UserEncoder(factory or char_ngram_model())
    sides = {}
    for side, text in (("L", ctx.canonical_left()), ("R", ctx.canonical_right())):
        emb = encoder.embed(text.select("product_id", "clean_text"), "clean_text", ["product_id"]).select("product_id", "embedding")
        sides[side] = nonzero(ctx.workspace.write(emb, f"user_embeddings_{side}"))
    t = ctx.threshold()
    top = similarity.top_k_candidates(sides["L"], sides["R"], 1, rows_per_block=ctx.rows_per_block)
    return top.where(F.col("similarity") >= F.lit(t)).select("left_id", "right_id", "similarity")


def match_changes_after_updates(spark: SparkSession, root: str) -> DataFrame:
    """Text matches the change feed adds, removes or redirects."""
    from matchwright.plans.pipeline import match_changes

    return match_changes(_ctx(spark, root))


# -------------------------------------------------------------- streaming ---

def left_updates_stream(spark: SparkSession, root: str, files_per_batch: int = 1, store: str | None = None) -> DataFrame:
    """The change-feed merge run as a stream; returns the final stored catalog."""
    from matchwright.streaming.catalog_stream import CatalogMerge, read_feed, run_stream

    ctx = _ctx(spark, root, store)
    merge = CatalogMerge(ctx.workspace, ctx.clean_left())
    run_stream(read_feed(spark, f"{root.rstrip('/')}/left_updates.parquet", files_per_batch), merge)
    return merge.catalog()


def incremental_match_stream(spark: SparkSession, root: str, files_per_batch: int = 1, store: str | None = None) -> DataFrame:
    """Text matches kept current from the change feed; returns the final stored matches."""
    from matchwright.streaming.catalog_stream import CatalogMerge, read_feed, run_stream, text_matcher

    ctx = _ctx(spark, root, store)
    match = text_matcher(ctx.workspace, ctx.text_side("R"), ctx.threshold(), rows_per_block=ctx.rows_per_block)
    merge = CatalogMerge(ctx.workspace, ctx.clean_left(), name="match_stream", match=match)
    run_stream(read_feed(spark, f"{root.rstrip('/')}/left_updates.parquet", files_per_batch), merge)
    return merge.matches()


# -------------------------------------------------------------- clusters ---

def match_clusters(spark: SparkSession, root: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """Groups of products linked by best matches in either direction."""
    from matchwright.operators import clusters, components

    ctx = _ctx(spark, root)
    pairs = ctx.best_pairs(model_id)
    best = pairs.withColumns({"of_left": F.row_number().over(similarity.rank_window()),
                              "of_right": F.row_number().over(similarity.rank_window("right_id", "left_id"))})
    linked = best.where(((F.col("of_left") == 1) | (F.col("of_right") == 1)) & (F.col("similarity") >= ctx.threshold()))
    labels = components.connected_components(clusters.pair_edges(linked.select("left_id", "right_id")), ctx.workspace,
                                             "match_clusters")
    return clusters.cluster_rows(labels).select("side", "product_id", "cluster_id", "cluster_size")


def truth_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Groups of products tied together by the labelled pairs."""
    from matchwright.operators import clusters, components

    ctx = _ctx(spark, root)
    labels = components.connected_components(clusters.pair_edges(ctx.truth()), ctx.workspace, "truth_clusters")
    return clusters.cluster_rows(labels).select("side", "product_id", "cluster_id", "left_size", "right_size")


# ----------------------------------------------------------- approximate ---

def indexed_best_matches(spark: SparkSession, root: str, model_id: int = DEFAULT_MODEL, threshold=None) -> DataFrame:
    """The best matches from a pivot index, which passes over groups of right products that cannot match."""
    from matchwright.operators import pivots

    ctx = _ctx(spark, root)
    t = ctx.threshold() if threshold is None else matching.check_threshold(threshold)
    index = pivots.build_index(ctx.side(model_id, "R"), ctx.workspace)
    return pivots.indexed_top_k(ctx.side(model_id, "L"), index, 1, t, ctx.rows_per_block).select("left_id", "right_id", "similarity")


def approximate_best_matches(spark: SparkSession, root: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """Best matches from the nearest groups of an index, with exact scores."""
    from matchwright.operators import approximate

    ctx = _ctx(spark, root)
    return approximate.approximate_best(ctx.side(model_id, "L"), ctx.side(model_id, "R"), ctx.threshold(),
                                        rows_per_block=ctx.rows_per_block, workspace=ctx.workspace)


def approximate_top_k_candidates(spark: SparkSession, root: str, model_id: int = DEFAULT_MODEL, k=None) -> DataFrame:
    """Up to k likely candidates per left product from the nearest groups of an index."""
    from matchwright.operators import approximate

    ctx = _ctx(spark, root)
    k = ctx.top_k() if k is None else matching.clamp_k(k)
    return approximate.approximate_top_k(ctx.side(model_id, "L"), ctx.side(model_id, "R"), k,
                                         rows_per_block=ctx.rows_per_block, workspace=ctx.workspace)


def approximate_max_k(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct count of matched right products, the bound on k."""
    from matchwright.operators import approximate

    return approximate.approximate_distinct_count(_ctx(spark, root).best(DEFAULT_MODEL), "right_id")


def duplicate_right_listings(spark: SparkSession, root: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """Right products listed more than once under different ids, with each group's price spread.

    Self-matches at the threshold link right products; linked products form
    one group, found as connected components, so a product listed three
    times is one group even when not every pair reaches the threshold.
    """
    from matchwright.operators import clusters, components

    ctx = _ctx(spark, root)
    pairs = ctx.workspace.write(_right_self_matches(ctx, model_id), "right_self_matches")
    edges = clusters.same_side_edges(pairs, "R", "right_id", "other_right_id")
    labels = components.connected_components(edges, ctx.workspace, "duplicate_right")
    return clusters.duplicate_groups(labels, ctx.clean_right())


def text_threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    """The quality report of the text-hashing encoder at thresholds 0.50 .. 0.99.

    Text-hashing scores run lower than those of a trained encoder, so its
    threshold needs its own tuning; one scoring pass serves every level.
    """
    ctx = _ctx(spark, root)
    return evaluation.threshold_sweep(ctx.text_candidates(1), ctx.truth())


def approximate_recall_report(spark: SparkSession, root: str, model_id: int = DEFAULT_MODEL, k=None) -> DataFrame:
    """Measured recall of the approximate searches against exact scoring, per similarity band.

    ``best``: left products whose best score the approximate best search also
    found; ``top_k``: exact top-k pairs that the approximate top-k search returned.
    """
    from matchwright.operators import approximate

    ctx = _ctx(spark, root)
    k = ctx.top_k() if k is None else matching.clamp_k(k)
    left, right = ctx.side(model_id, "L"), ctx.side(model_id, "R")
    found = {n: ctx.workspace.write(approximate.approximate_top_k(left, right, n, rows_per_block=ctx.rows_per_block, workspace=ctx.workspace),
                                    f"approximate_candidates_k{n}") for n in {1, k}}
    exact = ctx.candidates(model_id, k)
    best = evaluation.recall_by_band(exact.where("rank = 1"), found[1], "best", by_pair=False)
    top_k = evaluation.recall_by_band(exact, found[k], "top_k", by_pair=True)
    return best.unionByName(top_k)

