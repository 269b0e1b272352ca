"""Approximate candidates at scale: the nearest groups of a pivot index, exact scores inside.

Each left vector is scored against the members of its nearest pivots' groups by the
exact kernel, so every similarity is an exact cosine and only the recall is
approximate. Blocks meet as in an exact search, so each vector is shuffled once,
however many groups it needs, but inside a cell only near groups are scored. How many groups that takes depends on the data. It is
measured: a bounded sample of left vectors is searched exactly, and the least number
of groups is taken that holds the wanted share of what was found. Pivots grow with the
square root of the catalog, so the share of all pairs that is scored falls as it grows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchwright.operators.pivots import SLACK, PivotIndex, angles, build_index, by_slices
from matchwright.operators.similarity import (DEFAULT_ROWS_PER_BLOCK, _matrix, best_of_each, grid_cells, rank_window, scores_to_reach,
                                              select_pairs, top_k_candidates)
from matchwright.sources.store import Workspace

#: Left vectors that are searched exactly to measure recall, at most.
MEASURED = 1024


def groups_needed(left: DataFrame, index: PivotIndex, k: int, threshold: float | None, recall: float,
                  rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> int:
    """How many nearest groups hold ``recall`` of the exact results of a sample of left vectors; all if it has none."""
    sample = left.orderBy(F.xxhash64("product_id"), "product_id").limit(MEASURED).select("product_id", "embedding").toArrow()
    if not sample.num_rows or not len(index.pivots):
        return 1
    asked = left.sparkSession.createDataFrame(sample)
    exact = top_k_candidates(asked, index.vectors.select("product_id", "embedding"), k, threshold, rows_per_block=rows_per_block)
    found = exact.join(index.vectors.select(F.col("product_id").alias("right_id"), "pivot"), "right_id").select("left_id", "pivot").toArrow()
    if not found.num_rows:
        return len(index.pivots)
    place = np.argsort(np.argsort(angles(_matrix(sample), index.pivots), axis=1), axis=1)
    row = {product: i for i, product in enumerate(sample["product_id"].to_pylist())}
    taken = np.sort(place[[row[i] for i in found["left_id"].to_pylist()], found["pivot"].to_numpy()])
    return int(taken[math.ceil(recall * len(taken)) - 1]) + 1


def approximate_top_k(left: DataFrame, right: DataFrame, k: int, min_similarity: float | None = None, recall: float = 0.97,
                      rows_per_block: int = DEFAULT_ROWS_PER_BLOCK, workspace: Workspace | None = None) -> DataFrame:
    """Up to k candidates per left product, exact cosine, rank 1..k among those found.

    ``recall`` is the share of the exact result, at ``min_similarity`` if given, that is to be found.
    """
    workspace = workspace or Workspace(left.sparkSession)
    index = build_index(right, workspace, "approximate_index", pivots_per_root=1.0, together=True)
    groups, pivots = groups_needed(left, index, k, min_similarity, recall, rows_per_block), index.pivots

    def reach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows and len(pivots):
                farthest = by_slices(_matrix(pa.Table.from_batches([batch])), pivots,
                                     lambda vectors: np.partition(angles(vectors, pivots), groups - 1, axis=1)[:, groups - 1])
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(farthest)], ["product_id", "embedding", "reach"])

    def cell(ours: pa.Table, theirs: pa.Table, best: pa.Table | None = None) -> Iterator[pa.Table]:
        theirs = theirs.sort_by([("pivot", "ascending"), ("product_id", "ascending")])
        left_ids, right_ids, vectors, others = ours["product_id"].to_numpy(), theirs["product_id"].to_numpy(), _matrix(ours), _matrix(theirs)
        least = scores_to_reach(left_ids, best, k, min_similarity)
        own, starts = np.unique(theirs["pivot"].to_numpy(), return_index=True)
        farthest = ours["reach"].to_numpy()[:, None] + SLACK
        near = by_slices(np.arange(len(vectors)), own, lambda rows: angles(vectors[rows], pivots[own]) <= farthest[rows])
        for group, (start, stop) in enumerate(zip(starts, [*starts[1:], len(right_ids)])):
            asked = np.flatnonzero(near[:, group])
            rows, cols, scores = select_pairs(vectors[asked], others[start:stop], k, least[asked])
            yield pa.table({"left_id": left_ids[asked[rows]], "right_id": right_ids[start + cols], "similarity": scores})

    kind = left.schema["embedding"].dataType.simpleString()
    asked = workspace.write(left.select("product_id", "embedding").mapInArrow(
        reach, f"product_id bigint, embedding {kind}, reach double"), "approximate_queries")
    found = grid_cells(asked, index.vectors.select("product_id", "embedding", "pivot"), cell, rows_per_block, keep=best_of_each(k))
    ranked = found.withColumn("rank", F.row_number().over(rank_window()).cast("bigint"))
    return ranked.where(F.col("rank") <= F.lit(k))


def approximate_best(left: DataFrame, right: DataFrame, threshold: float, recall: float = 0.98,
                     rows_per_block: int = DEFAULT_ROWS_PER_BLOCK, workspace: Workspace | None = None) -> DataFrame:
    """Best found candidate per left product, kept when its exact cosine reaches the threshold."""
    top = approximate_top_k(left, right, 1, threshold, recall, rows_per_block, workspace)
    return top.select("left_id", "right_id", "similarity")


def approximate_distinct_count(df: DataFrame, column: str, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of the distinct values of one column; exact 0 on no rows."""
    return df.agg(
        F.when(F.count(column) == 0, F.lit(0)).otherwise(F.approx_count_distinct(column, rsd)).cast("bigint")
        .alias("max_k_estimate")
    )
