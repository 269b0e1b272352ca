"""Selecting and validating stored embeddings.

Vector tables hold every embedding ever computed, per product and model. The
jobs here pick the current one per product, report defects, and measure how
far re-embedding moved a product. All of them aggregate with map-side
partial aggregation, so a product embedded very many times collapses to one
row per partition before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchwright.functions.vectors import cosine_similarity, vector_status

STATUSES = ["null", "non_finite", "zero", "wrong_length", "ok"]


def model_dimensions(vectors: DataFrame) -> DataFrame:
    """Per side and model, the vector length most rows have (``dimension``).

    Null embeddings do not vote; a tie goes to the shorter length.
    """
    lengths = (
        vectors.where(F.col("embedding").isNotNull())
        .groupBy("side", "model_id", F.size("embedding").alias("length"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    best = lengths.groupBy("side", "model_id").agg(
        F.max(F.struct("n", (-F.col("length")).alias("neg_length"))).alias("m")
    )
    return best.select("side", "model_id", (-F.col("m.neg_length")).cast("int").alias("dimension"))


def _with_dimension(vectors: DataFrame) -> DataFrame:
    dims = model_dimensions(vectors)
    # One row per side and model: a size bound that never grows with the data.
    return vectors.join(F.broadcast(dims), ["side", "model_id"], "left")


def latest_vectors(vectors: DataFrame, model_id: int) -> DataFrame:
    """Per side and product, its latest rows of one model and their status.

    Returns ``side, product_id, model_id, embedding, embedded_at, status``
    where status is ``ok`` or the defect (``null``, ``non_finite``, ``zero``,
    ``wrong_length``, or ``conflicting`` when the latest rows disagree).
    The latest rows are reduced with struct maxima, not a window, so a
    product's rows never have to meet in one task.
    """
    v = _with_dimension(vectors.where(F.col("model_id") == F.lit(model_id)))
    h = F.xxhash64("embedding")
    per_product = v.groupBy("side", "product_id", "model_id").agg(
        F.max(F.struct("embedded_at", h.alias("h"), "embedding", "dimension")).alias("hi"),
        F.max(F.struct("embedded_at", F.bitwise_not(h).alias("h"))).alias("lo"),
    )
    status = F.when(F.col("hi.h") != F.bitwise_not(F.col("lo.h")), F.lit("conflicting")).otherwise(
        vector_status(F.col("hi.embedding"), F.col("hi.dimension"))
    )
    return per_product.select(
        "side",
        "product_id",
        "model_id",
        F.col("hi.embedding").alias("embedding"),
        F.col("hi.embedded_at").alias("embedded_at"),
        status.alias("status"),
    )


def current_vectors(vectors: DataFrame, model_id: int = 7) -> tuple[DataFrame, DataFrame]:
    """The latest usable embedding of each product per side, and the quarantine.

    A product whose latest rows are unusable has no current vector: an older
    usable vector is not used instead. Values are returned unchanged.
    Returns ``(current, quarantine)``; the quarantine keeps the reason.
    """
    return split_latest(latest_vectors(vectors, model_id))


def split_latest(latest: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(current, quarantine)`` from :func:`latest_vectors`; a stored input serves both from one pass."""
    cols = ["side", "product_id", "model_id", "embedding", "embedded_at"]
    current = latest.where(F.col("status") == "ok").select(*cols)
    quarantine = latest.where(F.col("status") != "ok").select(
        *cols, F.col("status").alias("reason")
    )
    return current, quarantine


def side_vectors(current: DataFrame, side: str) -> DataFrame:
    """One side's current vectors as the ``product_id, embedding`` input of scoring."""
    return current.where(F.col("side") == F.lit(side)).select("product_id", "embedding")


def vector_quality_report(vectors: DataFrame) -> DataFrame:
    """Stored vectors per side, model and first defect; every status always present."""
    v = _with_dimension(vectors)
    counts = v.groupBy("side", "model_id", vector_status("embedding", "dimension").alias("status")).agg(
        F.count(F.lit(1)).alias("vectors")
    )
    grid = (
        vectors.select("side", "model_id").distinct()
        .withColumn("status", F.explode(F.array(*[F.lit(s) for s in STATUSES])))
    )
    return grid.join(counts, ["side", "model_id", "status"], "left").select(
        "side", "model_id", "status", F.coalesce("vectors", F.lit(0)).cast("bigint").alias("vectors")
    )


def reembedding_drift(vectors: DataFrame, current: DataFrame, model_id: int = 7) -> DataFrame:
    """Cosine between each product's current vector and its previous embedding.

    The previous embedding is the rows with the greatest ``embedded_at``
    before the current one; it is used only if those rows carry one distinct
    usable embedding, and an older one is never tried.
    """
    v = _with_dimension(vectors.where(F.col("model_id") == F.lit(model_id)))
    cur = current.select(
        "side", "product_id", F.col("embedded_at").alias("current_at"),
        F.col("embedding").alias("current_embedding"),
    )
    earlier = v.join(cur, ["side", "product_id"], "inner").where(
        F.col("embedded_at") < F.col("current_at")
    )
    h = F.xxhash64("embedding")
    prev = earlier.groupBy("side", "product_id").agg(
        F.max(F.struct("embedded_at", h.alias("h"), "embedding", "dimension")).alias("hi"),
        F.max(F.struct("embedded_at", F.bitwise_not(h).alias("h"))).alias("lo"),
        F.any_value("current_at").alias("current_at"),
        F.any_value("current_embedding").alias("current_embedding"),
    )
    usable = (F.col("hi.h") == F.bitwise_not(F.col("lo.h"))) & (
        vector_status(F.col("hi.embedding"), F.col("hi.dimension")) == "ok"
    )
    return prev.where(usable).select(
        "side",
        "product_id",
        "current_at",
        F.col("hi.embedded_at").alias("previous_at"),
        cosine_similarity("current_embedding", F.col("hi.embedding")).alias("drift_cosine"),
    )
