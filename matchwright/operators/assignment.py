"""One-to-one assignment: the strongest pairs first, no product twice.

Taking pairs in order of strength is a sequential rule, but a pair that is the
first choice of both its products is taken whatever happens elsewhere. So each
round takes all such pairs at once and drops the pairs they rule out, which
usually leaves a small share after a few rounds. Where many products tie, one
product at a time would be settled that way; a round that achieves little is
therefore followed by one that works through the ``batch`` strongest pairs in
order, in one task. No pair outside such a prefix can change what it decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchwright.sources.store import Workspace


def strength() -> list[Column]:
    """The order in which pairs are considered, strongest first."""
    return [-F.round("similarity", 9), F.col("left_id"), F.col("right_id")]


def _take_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of pairs in order, those whose products are both still free."""
    left_taken, right_taken = set(), set()
    for batch in batches:
        keep = []
        for left, right in zip(batch.column("left_id").to_pylist(), batch.column("right_id").to_pylist()):
            free = left not in left_taken and right not in right_taken
            if free:
                left_taken.add(left)
                right_taken.add(right)
            keep.append(free)
        yield batch.filter(pa.array(keep, pa.bool_()))


def one_to_one(pairs: DataFrame, workspace: Workspace, name: str = "one_to_one", batch: int = 1_000_000) -> DataFrame:
    """The pairs taken from distinct ``left_id, right_id, similarity`` rows; rounds are stored in the workspace."""
    remaining = workspace.write(pairs.select("left_id", "right_id", "similarity"), f"{name}/pairs_0")
    open_pairs, number, in_order, taken = remaining.count(), 0, False, []
    while open_pairs > 0 or not taken:
        if in_order or open_pairs <= batch:
            first = remaining.orderBy(*strength()).limit(batch)  # one partition, in order
            chosen = first.mapInArrow(_take_in_order, first.schema)
        else:
            order = F.struct(*[c.alias(f"o{i}") for i, c in enumerate(strength())], "similarity")
            of_left = remaining.groupBy("left_id").agg(F.min(order).alias("best"))
            of_right = remaining.groupBy("right_id").agg(F.min(order).alias("best"))
            # A pair that leads both lists has the same order value in each.
            chosen = of_left.select("best").join(of_right.select("best"), "best").select(
                F.col("best.o1").alias("left_id"), F.col("best.o2").alias("right_id"), "best.similarity")
        taken.append(f"{name}/taken_{number}")
        chosen = workspace.write(chosen, taken[-1])
        number += 1
        rest = remaining.join(chosen.select("left_id"), "left_id", "left_anti").join(
            chosen.select("right_id"), "right_id", "left_anti").select("left_id", "right_id", "similarity")
        remaining = workspace.write(rest, f"{name}/pairs_{number}")
        before, open_pairs = open_pairs, remaining.count()
        in_order = not in_order and open_pairs > 0.9 * before
    return workspace.spark.read.parquet(*[workspace.path(t) for t in taken])
