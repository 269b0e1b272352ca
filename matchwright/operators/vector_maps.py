"""Carrying vectors of one encoder over to the space of another.

The map is the linear one of least squared error, fitted on products that have a
vector of both. Its normal equations are sums of small matrices, one per task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchwright.operators.similarity import _lengths, _matrix, _units


def _unit_rows(batch: pa.RecordBatch, column: str) -> np.ndarray:
    vectors = _matrix(pa.Table.from_batches([batch]), column)
    return _units(vectors, _lengths(vectors))


def fit_map(pairs: DataFrame) -> np.ndarray | None:
    """The matrix that takes unit vectors in ``source`` closest to those in ``target``; none without rows."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                source, target = _unit_rows(batch, "source"), _unit_rows(batch, "target")
                part = source.T @ np.hstack([source, target])
                total = part if total is None else total + part
        if total is not None:
            yield pa.record_batch({"row": pa.array(range(len(total)), pa.int32()), "entries": list(total)})

    sums = pairs.select("source", "target").mapInArrow(multiply, "row int, entries array<double>").select(
        "row", F.posexplode("entries").alias("column", "entry")).groupBy("row", "column").agg(F.sum("entry").alias("entry")).collect()
    if not sums:
        return None
    size = 1 + max(r.row for r in sums)
    products = np.zeros((size, 1 + max(r.column for r in sums)))
    for r in sums:
        products[r.row, r.column] = r.entry
    return np.linalg.lstsq(products[:, :size], products[:, size:], rcond=None)[0]


def apply_map(vectors: DataFrame, matrix: np.ndarray) -> DataFrame:
    """``product_id, embedding`` rows in the other space."""

    def carry(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.record_batch({"product_id": batch["product_id"], "embedding": list(_unit_rows(batch, "embedding") @ matrix)})

    return vectors.select("product_id", "embedding").mapInArrow(carry, "product_id bigint, embedding array<double>")
