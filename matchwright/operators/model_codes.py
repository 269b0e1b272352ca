"""Matching by model codes: two listings that name the same code are most likely the same product.

Most codes belong to a handful of listings, and a plain join on the code finds
their pairs. Some "codes" are features that much of a catalog names, such as
``1080p``. Their products meet block by block instead, and each block keeps one
pair per left product, so the rows grow with the catalogs and not with the
square of a code's listings.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchwright.functions.vectors import cosine_similarity
from matchwright.operators.similarity import DEFAULT_ROWS_PER_BLOCK, cosine_matrix, grouped_cells

#: Right products that a code may have for its pairs to be joined directly.
FEW = 100

PAIRS = pa.schema([("left_id", pa.int64()), ("right_id", pa.int64()), ("shared", pa.int32()), ("similarity", pa.float64())])


def model_codes(text: str | Column) -> Column:
    """Distinct model codes of a lower-case text, without their hyphens: 5 or more letters and digits, with some of each."""
    runs = F.regexp_extract_all(text, F.lit("[a-z0-9-]+"), F.lit(0))
    return F.array_distinct(F.filter(F.transform(runs, lambda run: F.replace(run, F.lit("-"), F.lit(""))),
                                     lambda code: (F.length(code) >= 5) & code.rlike("[a-z]") & code.rlike("[0-9]")))


def _vectors(table: pa.Table, width: int) -> np.ndarray:
    """The table's vectors as rows, zeros where there is none."""
    column = table.column("embedding").combine_chunks()
    vectors = np.zeros((len(column), width))
    known = column.drop_null()
    if len(known):
        vectors[column.is_valid().to_numpy(zero_copy_only=False)] = known.flatten().to_numpy().reshape(len(known), width)
    return vectors


def _best_in_block(left: pa.Table, right: pa.Table) -> pa.Table:
    """For each left product of two blocks, the right product that shares most codes, then the most similar, then the first id."""
    if not left.num_rows or not right.num_rows:
        return PAIRS.empty_table()
    right = right.sort_by("product_id")
    width = max(pc.max(pc.list_value_length(side.column("embedding"))).as_py() or 1 for side in (left, right))
    left_vectors, right_vectors = _vectors(left, width), _vectors(right, width)
    right_ids, holders = right.column("product_id").to_numpy(), {}
    for row, codes in enumerate(right.column("codes").to_pylist()):
        for code in codes:
            holders.setdefault(code, []).append(row)
    holders = {code: np.array(rows) for code, rows in holders.items()}
    found = []
    for row, (left_id, codes) in enumerate(zip(left.column("product_id").to_pylist(), left.column("codes").to_pylist())):
        shared = np.bincount(np.concatenate([holders[code] for code in codes if code in holders]))
        most = np.flatnonzero(shared == shared.max())
        scores = cosine_matrix(left_vectors[row:row + 1], right_vectors[most])[0]
        first = np.where(np.isnan(scores), -2.0, np.round(scores, 9)).argmax()
        found.append((left_id, right_ids[most[first]], shared.max(), None if np.isnan(scores[first]) else scores[first]))
    return pa.table([pa.array(values, field.type) for values, field in zip(zip(*found), PAIRS)], schema=PAIRS)


def closest_by_codes(left: DataFrame, right: DataFrame, few: int = FEW, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """For each left product that shares a code with right products, the one it shares most with: ``left_id, right_id, similarity``.

    Both inputs are stored tables of ``product_id, codes, embedding``. Ties go to the higher cosine, rounded to 9
    places, then to the smaller right id. A product without an embedding (null) has no cosine, which counts as the lowest.
    """
    left, right = (side.select(F.explode("codes").alias("code"), "product_id", "codes", "embedding") for side in (left, right))
    frequent = right.groupBy("code").count().where(F.col("count") > few).select("code")
    rare = right.join(frequent, "code", "left_anti").toDF("code", "right_id", "_codes", "_embedding")
    pairs = left.join(rare, "code").select(
        F.col("product_id").alias("left_id"), "right_id", F.size(F.array_intersect("codes", "_codes")).alias("shared"),
        cosine_similarity("embedding", "_embedding").alias("similarity"))
    blocks = grouped_cells(left.join(frequent, "code", "left_semi"), right.join(frequent, "code", "left_semi"), ["code"],
                           _best_in_block, "left_id bigint, right_id bigint, shared int, similarity double", rows_per_block)
    order = F.struct("shared", F.coalesce(F.round("similarity", 9), F.lit(-2.0)), (-F.col("right_id")).alias("first"), "right_id", "similarity")
    best = pairs.unionByName(blocks).groupBy("left_id").agg(F.max(order).alias("best"))
    return best.select("left_id", "best.right_id", "best.similarity")
