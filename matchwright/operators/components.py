"""Connected components of any undirected graph, by alternating star steps.

Every round rewires the edges twice. The large-star step links each node's
larger neighbours to the smallest node among the node and its neighbours; the
small-star step does the same for its smaller neighbours and the node itself.
Chains fold up in a number of rounds that grows with the logarithm of their
length, in whatever order their ids come. The rounds end when the edges no
longer change: then every edge links a node to the smallest of its component.

Minima are partially aggregated before their shuffle, and a node with very
many neighbours only means many rows on one side of an equi-join, which
adaptive execution splits. Each round is stored in the workspace, so the
lineage stays one round deep.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchwright.sources.store import Workspace


def _signature(edges: DataFrame) -> tuple:
    row = edges.agg(
        F.count(F.lit(1)), F.sum(F.xxhash64("node", "label").cast("decimal(20,0)"))
    ).first()
    return tuple(row)


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("label", "node")).toDF("node", "other")
    least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("label"))
    return both.where(F.col("other") > F.col("node")).join(least, "node").select(
        F.col("other").alias("node"), "label").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("node").agg(F.min("label").alias("least"))
    moved = edges.join(least, "node").where(F.col("label") != F.col("least")).select(
        F.col("label").alias("node"), F.col("least").alias("label"))
    return moved.union(least.select("node", F.col("least").alias("label"))).distinct()


def connected_components(edges: DataFrame, workspace: Workspace, name: str = "components") -> DataFrame:
    """``node, label`` for every node of ``edges``; label is the smallest node of its component.

    ``edges`` has two columns of one orderable type (numbers, text or structs)
    and may repeat edges, give them in either direction, or link a node to
    itself. Rows with a null end are ignored.
    """
    a, b = edges.columns
    pairs = edges.toDF("a", "b").where(F.col("a").isNotNull() & F.col("b").isNotNull())
    stars = workspace.write(
        pairs.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("label")).distinct(), f"{name}_round0")
    alone = stars.where(F.col("node") == F.col("label"))
    linked = stars.where(F.col("node") != F.col("label"))
    before, round_no = None, 0
    while (now := _signature(linked)) != before:
        before, round_no = now, round_no + 1
        linked = workspace.write(_small_star(_large_star(linked)), f"{name}_round{round_no}")
    roots = linked.select(F.col("label").alias("node"), "label").union(alone.select("node", "label")).distinct()
    return linked.union(roots.join(linked.select("node"), "node", "left_anti"))
