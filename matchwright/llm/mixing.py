"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of its documents in a fixed shuffled order, served up to
``max_repeats`` times over. A document's virtual finish time is the number of
words its source has handed out by then, divided by the source's weight. Sorting
all documents by that time interleaves the sources in proportion to their weights;
the mix is what comes before the budget, the size of the whole input, is used up.
Half of the document's own words count towards its time, so that the cut takes a
document exactly if that brings its source nearer to its share.
A source that runs out leaves its share to the others by weight.

Only ids and sizes are shuffled. Running sums, of a source and of the global
order, are made of sums over ranges and running sums within each range, so no
source and no sort order meets in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchwright.llm.texts import words_of
from matchwright.sources.store import Workspace


def source_targets(sources: DataFrame, weights: tuple[int, ...], max_repeats: int) -> DataFrame:
    """``source, source_size`` with each source's ``weight`` and ``target``.

    Weights go round the sources in code point order, a null source last. All
    targets add up to all sizes; a target never exceeds ``max_repeats`` times its
    source, and what that leaves over is shared out by weight again. One row per
    source meets in one task here.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = sources.withColumn("weight", F.get(F.array(*map(F.lit, weights)), rank % len(weights)).cast("double"))
    full_at = F.col("source_size") * max_repeats / F.col("weight")
    by_time = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    earlier = by_time.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(whole) - F.coalesce(F.sum("source_size").over(earlier), F.lit(0)) * max_repeats) / (
        F.sum("weight").over(by_time.rowsBetween(0, Window.unboundedFollowing)))
    holds = F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "level"))  # true from the right level on
    return weighted.withColumn("full_at", full_at).withColumn("level", level).withColumn(
        "level", F.min(holds).over(whole)["level"]
    ).select("source", "source_size", "weight", F.coalesce(
        F.least(F.col("level") * F.col("weight"), (F.col("source_size") * max_repeats).cast("double")), F.lit(0.0)).alias("target"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = 3, seed: int = 17, range_rows: int = 20_000,
                workspace: Workspace | None = None) -> DataFrame:
    """One row per row of ``docs``: ``id_col, source, size, source_size, target, copies, taken``.

    ``size`` is the number of words, zero for a null text. ``copies`` says how
    often the mix holds the document and ``taken`` is that times its size. The
    order within a source depends on ids and sizes alone, so reruns agree.
    """
    spark = docs.sparkSession
    workspace = workspace or Workspace(spark)
    sizes = workspace.write(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(source_col).alias("source"),
        F.size(words_of(text_col)).cast("bigint").alias("size")), "sizes")
    sources = workspace.write(source_targets(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_repeats), "sources")
    rows, budget = sizes.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    ranges = max(1, math.ceil(rows / range_rows))

    shuffled = F.xxhash64(F.lit(seed), F.col("id"), F.col("size"))
    queued = sizes.withColumn("place", shuffled).withColumn(
        "range", F.floor((F.col("place") / 2.0**64 + 0.5) * ranges).cast("int"))
    before = queued.groupBy("source", "range").agg(F.sum("size").alias("_size")).withColumn(
        "before", F.sum("_size").over(Window.partitionBy("source").orderBy("range")) - F.col("_size")).drop("_size")
    same = lambda a, b, *more: [a["source"].eqNullSafe(b["source"]), *(a[c] == b[c] for c in more)]
    in_range = Window.partitionBy("source", "range").orderBy("place", "id", "size", "row").rowsBetween(
        Window.unboundedPreceding, 0)
    served = queued.withColumn("within", F.sum("size").over(in_range))
    served = served.join(before, same(served, before, "range")).select(served["*"], "before")
    served = served.join(sources, same(served, sources)).select(
        "row", "size", "place", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))).alias("lap"),
        "source_size", "before", "within", "weight"
    ).select("row", "size", "place", "lap", (
        (F.col("lap") * F.col("source_size") + F.col("before") + F.col("within") - F.col("size") / 2) / F.col("weight")
    ).alias("finish"))

    order = ["finish", "place", "row", "lap"]
    line = workspace.write(served.repartitionByRange(*order).select(
        *order, "size", F.spark_partition_id().alias("stretch")), "line")
    ahead = line.groupBy("stretch").agg(F.sum("size").alias("_size")).withColumn(
        "ahead", F.sum("_size").over(Window.orderBy("stretch")) - F.col("_size")).drop("_size")
    in_stretch = Window.partitionBy("stretch").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    copies = line.withColumn("reached", F.sum("size").over(in_stretch)).join(ahead, "stretch").where(
        F.col("ahead") + F.col("reached") - F.col("size") / 2 <= budget).groupBy("row").agg(F.count(F.lit(1)).alias("copies"))
    out = sizes.join(copies, "row", "left")
    taken = F.coalesce("copies", F.lit(0))
    return out.join(sources, same(out, sources)).select(
        F.col("id").alias(id_col), sources["source"], "size", "source_size", "target",
        taken.alias("copies"), (taken * F.col("size")).alias("taken"))
