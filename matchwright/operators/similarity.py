"""Exact all-pairs cosine scoring on a grid of vector blocks.

Scoring every left product against every right product is quadratic. A plain
cross join would ship N x M rows through the shuffle and evaluate the cosine
row by row outside whole-stage codegen. Instead each side is cut into
blocks of at most ``rows_per_block`` vectors, each packed into one row. The cross
join of these rows pairs each left block with each right block exactly once, and
such a cell multiplies the two matrices with NumPy, some rows of the left block at
a time. The shuffled data thus grow with N + M, though the work grows with N x M.
A cell emits only what the caller needs, such as the pairs above a threshold, and
hands it over piece by piece, so N x M rows are never held or stored unless all pairs
are asked for. One task takes a left block past all right blocks, so where the k best
of each left row are wanted, it keeps them as it goes and hands over no others.

Memory per task is bounded by the block size, not by the data: a hot product
or brand cannot make a cell larger, because blocks are cut by their number of rows.

Arithmetic matches the row-wise definition
``dot(a, b) / (sqrt(dot(a, a)) * sqrt(dot(b, b)))`` in double, with each dot
product summed in position order, so scores are bit-equal to the Spark
expression :func:`matchwright.functions.vectors.cosine_similarity`. Where only
the best pairs or those above a threshold are wanted, a BLAS matrix product in
single precision finds all that come near the cut, and these are then scored in
position order.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

PAIR_SCHEMA = T.StructType(
    [
        T.StructField("left_id", T.LongType()),
        T.StructField("right_id", T.LongType()),
        T.StructField("similarity", T.DoubleType()),
    ]
)

TIES_SCHEMA = T.StructType([*PAIR_SCHEMA.fields, T.StructField("tied", T.LongType())])

DEFAULT_ROWS_PER_BLOCK = 16384
#: Scores that a cell holds at a time.
SCORES_AT_ONCE = 1 << 22
#: Left blocks that one task holds, at most, and rows that it hands over at a time.
BLOCKS_HELD, ROWS_OUT = 16, 1 << 18


def _matrix(table: pa.Table, column: str = "embedding") -> np.ndarray:
    values = table.column(column).combine_chunks()
    n = len(values)
    if n == 0:
        return np.zeros((0, 0))
    lengths = pc.list_value_length(values).to_numpy(zero_copy_only=False)
    if lengths.min() != lengths.max():
        raise ValueError("vectors of unequal length cannot be scored together")
    flat = values.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(n, int(lengths[0]))


def _sequential_rowdots(a: np.ndarray) -> np.ndarray:
    total = a[:, 0] * a[:, 0]
    for j in range(1, a.shape[1]):
        total = total + a[:, j] * a[:, j]
    return total


_ROW_CHUNK = 32


def _sequential_dots(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """All dot products, each summed in position order, in cache-sized row chunks."""
    n, d = left.shape
    right_t = np.ascontiguousarray(right.T)
    out = np.empty((n, right.shape[0]))
    scratch = np.empty((min(_ROW_CHUNK, n), right.shape[0]))
    for start in range(0, n, _ROW_CHUNK):
        stop = min(start + _ROW_CHUNK, n)
        acc, tmp = out[start:stop], scratch[: stop - start]
        np.multiply(left[start:stop, 0:1], right_t[0:1], out=acc)
        for j in range(1, d):
            np.multiply(left[start:stop, j:j + 1], right_t[j:j + 1], out=tmp)
            acc += tmp
    return out


def cosine_matrix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Cosine of every row of ``left`` with every row of ``right``; NaN for zero vectors."""
    if left.shape[1] != right.shape[1]:
        raise ValueError("vectors of unequal length cannot be scored together")
    integral = np.array_equal(left, np.round(left)) and np.array_equal(right, np.round(right))
    small = max(np.abs(left).max(initial=0), np.abs(right).max(initial=0)) < 2**20
    if integral and small and left.shape[1] < 8192:
        dots = left @ right.T
        left_sq = np.einsum("ij,ij->i", left, left)
        right_sq = np.einsum("ij,ij->i", right, right)
    else:
        dots = _sequential_dots(left, right)
        left_sq = _sequential_rowdots(left)
        right_sq = _sequential_rowdots(right)
    left_norm, right_norm = np.sqrt(left_sq), np.sqrt(right_sq)
    denom = np.multiply.outer(left_norm, right_norm)
    with np.errstate(divide="ignore", invalid="ignore"):
        sims = np.divide(dots, denom, out=dots)
    sims[~(left_norm > 0), :] = np.nan
    sims[:, ~(right_norm > 0)] = np.nan
    return sims


#: Left and right vectors whose scores are held at a time while the best are sought; their scores fit a core's cache.
ROWS, TILE = 256, 512


def _rounding(width: int) -> float:
    """Above the error of a single-precision product of two unit vectors."""
    return 2.5e-7 * (width + 4)


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(_sequential_rowdots(vectors)) if vectors.shape[1] else np.zeros(len(vectors))


def _units(vectors: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Vectors of length one; zero vectors stay as they are."""
    return vectors / np.where(lengths > 0, lengths, 1.0)[:, None]


def _exact_pairs(left: np.ndarray, right: np.ndarray, rows: np.ndarray, cols: np.ndarray,
                 left_lengths: np.ndarray, right_lengths: np.ndarray) -> np.ndarray:
    """Cosines of single pairs, summed in position order."""
    total = left[rows, 0] * right[cols, 0]
    for j in range(1, left.shape[1]):
        total += left[rows, j] * right[cols, j]
    return total / (left_lengths[rows] * right_lengths[cols])


def _best_columns(sims: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows with a finite score, and for each the first column that holds its highest."""
    filled = np.where(np.isfinite(sims), sims, -np.inf)
    cols = filled.argmax(axis=1)
    rows = np.flatnonzero(filled[np.arange(len(filled)), cols] > -np.inf)
    return rows, cols[rows]


def _select(sims: np.ndarray, mode: str) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the scores that ``mode`` asks for, out of all."""
    if mode == "ties":
        return _best_columns(sims)
    if mode == "both":
        rows, cols = _best_columns(sims)
        other_cols, other_rows = _best_columns(sims.T)
        chosen = np.unique(np.r_[rows, other_rows] * sims.shape[1] + np.r_[cols, other_cols])
        return np.divmod(chosen, sims.shape[1])
    return np.nonzero(np.isfinite(sims))


def _near_tiles(ours: np.ndarray, theirs: np.ndarray, k: int | None, least: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of all scores that may be among the k best of their row and reach the row's ``least``.

    Both are unit vectors in single precision. ``own`` is the column that a row leaves out, or -1. The best score of each
    tile tells which tiles must be looked at in full: the k-th highest of these is no higher than the row's k-th best score.
    """
    across, rows = np.ascontiguousarray(ours.T), np.arange(len(ours))
    starts = range(0, len(theirs), TILE)
    highest = np.empty((len(starts), len(ours)), np.float32)
    buffer = np.empty((TILE, len(ours)), np.float32)
    for best, start in zip(highest, starts):
        tile = theirs[start:start + TILE]
        scores = np.matmul(tile, across, out=buffer[:len(tile)])
        left_out = np.flatnonzero((own >= start) & (own < start + len(tile)))
        scores[own[left_out] - start, left_out] = -np.inf
        scores.max(axis=0, out=best)
    slack = _rounding(ours.shape[1])
    least = least - slack
    if k is not None and k <= len(highest):
        least = np.maximum(least, np.partition(highest, len(highest) - k, axis=0)[-k] - 2 * slack)
    found = [(np.zeros(0, int), np.zeros(0, int))]
    for best, start in zip(highest, starts):
        near = rows[best >= least]
        if len(near):
            row, column = np.nonzero(ours[near] @ theirs[start:start + TILE].T >= least[near, None])
            found.append((near[row], column + start))
    row, column = (np.concatenate(x) for x in zip(*found))
    kept = column != own[row]
    return row[kept], column[kept]


def _near_all(ours: np.ndarray, theirs: np.ndarray, k: int, least: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As :func:`_near_tiles`, for right sides with few tiles: all scores are held and the k-th best of each row is taken."""
    scores, slack = ours @ theirs.T, _rounding(ours.shape[1])
    left_out = np.flatnonzero(own >= 0)
    scores[left_out, own[left_out]] = -np.inf
    least = least - slack
    if 0 < k < scores.shape[1]:
        kth = scores.max(axis=1) if k == 1 else np.partition(scores, scores.shape[1] - k, axis=1)[:, -k]
        least = np.maximum(least, kth - 2 * slack)
    return np.nonzero(scores >= least[:, None])


def selected_pairs(left: np.ndarray, right: np.ndarray, k: int | None, threshold: float | np.ndarray | None,
                   left_ids: np.ndarray | None = None, right_ids: np.ndarray | None = None,
                   ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The pairs of :func:`select_pairs` for some left vectors at a time."""
    if left.shape[1] != right.shape[1]:
        raise ValueError("vectors of unequal length cannot be scored together")
    left_lengths, right_lengths = _lengths(left), _lengths(right)
    ours, theirs = np.flatnonzero(left_lengths > 0), np.flatnonzero(right_lengths > 0)
    if not len(theirs):
        return
    own = np.full(len(left), -1)
    if left_ids is not None:
        at = np.minimum(np.searchsorted(right_ids[theirs], left_ids), len(theirs) - 1)
        own = np.where(right_ids[theirs][at] == left_ids, at, -1)
    least = np.maximum(np.finfo(np.float32).min, np.broadcast_to(-np.inf if threshold is None else threshold, len(left)))
    units = _units(right[theirs], right_lengths[theirs]).astype(np.float32)
    search = _near_all if k is not None and len(theirs) <= 2 * k * TILE else _near_tiles
    for start in range(0, len(ours), ROWS):
        part = ours[start:start + ROWS]
        rows, cols = search(_units(left[part], left_lengths[part]).astype(np.float32), units, k, least[part], own[part])
        rows, cols = part[rows], theirs[cols]
        exact = _exact_pairs(left, right, rows, cols, left_lengths, right_lengths)
        reached = exact >= least[rows]
        order = np.lexsort((cols, rows) if k is None else (cols, -exact, rows))
        order = order[reached[order]]
        rows, cols, exact = rows[order], cols[order], exact[order]
        if k is not None:
            keep = np.arange(len(rows)) - np.searchsorted(rows, rows, side="left") < k
            rows, cols, exact = rows[keep], cols[keep], exact[keep]
        yield rows, cols, exact


def select_pairs(left: np.ndarray, right: np.ndarray, k: int | None, threshold: float | np.ndarray | None,
                 left_ids: np.ndarray | None = None, right_ids: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows, columns and cosines of each left vector's k best right vectors (all if null) that reach the threshold.

    The first column of equals comes first. The threshold may be one for each left vector. With ids on both sides,
    pairs of equal ids are left out; the right ids are in order.
    """
    none = (np.zeros(0, int), np.zeros(0, int), np.zeros(0))
    return tuple(np.concatenate(x) for x in zip(none, *selected_pairs(left, right, k, threshold, left_ids, right_ids)))


def _cell_function(mode: str, k: int, threshold: float | None, exclude_same_id: bool):
    schema = pa.schema([("left_id", pa.int64()), ("right_id", pa.int64()), ("similarity", pa.float64())])
    if mode == "ties":
        schema = schema.append(pa.field("tied", pa.int64()))

    def cell(left: pa.Table, right: pa.Table, best: pa.Table | None = None) -> Iterator[pa.Table]:
        yield schema.empty_table()
        if left.num_rows == 0 or right.num_rows == 0:
            return
        left, right = left.sort_by("product_id"), right.sort_by("product_id")
        lid, rid = left.column("product_id").to_numpy(), right.column("product_id").to_numpy()
        left_vectors, right_vectors = _matrix(left), _matrix(right)
        if mode in ("top", "above"):
            least = scores_to_reach(lid, best, k, threshold) if mode == "top" else threshold
            for rows, cols, scores in selected_pairs(left_vectors, right_vectors, k if mode == "top" else None, least,
                                                     *((lid, rid) if exclude_same_id else ())):
                yield pa.table([lid[rows], rid[cols], scores], schema=schema)
            return
        step = max(1, SCORES_AT_ONCE // len(rid))
        for start in range(0, len(lid), step):
            ids = lid[start:start + step]
            sims = cosine_matrix(left_vectors[start:start + step], right_vectors)
            rows, cols = _select(sims, mode)
            found = [ids[rows], rid[cols], sims[rows, cols]]
            if mode == "ties":
                found.append((sims[rows] == found[2][:, None]).sum(axis=1))
            yield pa.table(found, schema=schema)

    return cell


def _grid_partitions(spark, n_left: int, rows_per_block: int) -> int:
    """Partitions of the left rows: three per slot, as each reads the whole right side; fewer for few rows, more if one would hold over ``BLOCKS_HELD`` blocks."""
    wanted = 3 * max(spark.sparkContext.defaultParallelism, 1)
    return max(math.ceil(n_left / (rows_per_block * BLOCKS_HELD)), min(wanted, math.ceil(n_left / 256)))


def _group_partitions(spark, cells: int) -> int:
    """Partitions for the cells of many groups: enough for all slots, and no more than some 16 cells in each of a large grid."""
    slots = max(spark.sparkContext.defaultParallelism, 1)
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(1, min(cells, max(slots * 4, shuffle, cells // 16)))


def best_of_each(k: int) -> Callable[[pa.Table], pa.Table]:
    """A function that keeps each left product's k best rows, by similarity and then smallest right id."""

    def keep(found: pa.Table) -> pa.Table:
        left, right, scores = (found[c].to_numpy() for c in ("left_id", "right_id", "similarity"))
        order = np.lexsort((right, -scores, left))
        left = left[order]
        return found.take(order[np.arange(len(left)) - np.searchsorted(left, left, side="left") < k])

    return keep


def scores_to_reach(ids: np.ndarray, best: pa.Table | None, k: int, threshold: float | np.ndarray | None = None) -> np.ndarray:
    """The least similarity at which a further right product may be among the k best of each left product.

    ``best`` is what :func:`best_of_each` has kept so far. Products with fewer than k rows there only have the threshold to reach.
    """
    least = np.full(len(ids), -np.inf) if threshold is None else np.array(np.broadcast_to(threshold, len(ids)), float)
    if best is not None and best.num_rows:
        found, scores = best["left_id"].to_numpy(), best["similarity"].to_numpy()
        last = np.searchsorted(found, ids, side="left") + k - 1
        full = np.flatnonzero(last < len(found))
        full = full[found[last[full]] == ids[full]]
        least[full] = np.maximum(least[full], scores[last[full]])
    return least


def score_grid(left: DataFrame, right: DataFrame, mode: str = "top", k: int = 1,
               threshold: float | None = None, exclude_same_id: bool = False,
               rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Score ``left`` x ``right`` vectors block by block.

    Both inputs have ``product_id bigint, embedding array<float|double>`` with
    one row per product. ``mode`` is ``"top"`` (the k best right
    products per left product, by similarity then smallest right id, and
    only those ``>= threshold`` when given), ``"above"`` (every pair with
    similarity ``>= threshold``), ``"ties"`` (each cell's best right product
    per left product, with the number of those that reach its score as
    ``tied``), ``"both"`` (each cell's best pair of every left and of every
    right product) or ``"all"`` (every pair). Zero vectors give no pairs. The
    result is ``left_id, right_id, similarity``; modes ``"ties"`` and ``"both"``
    hold the choice of each cell, to be merged by the caller.

    The two row counts are computed once to size the grid, so callers pass
    stored or persisted inputs.
    """
    if mode not in ("top", "above", "all", "ties", "both"):
        raise ValueError(f"unknown scoring mode {mode!r}")
    if mode == "above" and threshold is None:
        raise ValueError("mode 'above' needs a threshold")
    left, right = left.select("product_id", "embedding"), right.select("product_id", "embedding")
    return grid_cells(left, right, _cell_function(mode, k, threshold, exclude_same_id), rows_per_block,
                      TIES_SCHEMA if mode == "ties" else PAIR_SCHEMA, best_of_each(k) if mode == "top" else None)


def _packed_blocks(df: DataFrame, rows_per_block: int, name: str) -> DataFrame:
    """The rows of each partition as they lie, in blocks of at most ``rows_per_block``: ``_block``, their number there, and Arrow data in column ``name``."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, table in enumerate(_blocks(batches, rows_per_block)):
            packed = pa.BufferOutputStream()
            with pa.ipc.new_stream(packed, table.schema) as out:
                out.write_table(table)
            yield pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), pa.array([packed.getvalue().to_pybytes()], pa.binary())], ["_block", name])

    return df.mapInArrow(pack, f"_block int, {name} binary")


def _blocks(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """The rows of all batches in tables of ``rows`` rows; the last may have fewer."""
    held: list[pa.RecordBatch] = []
    room = rows
    for batch in batches:
        while batch.num_rows >= room:
            yield pa.Table.from_batches([*held, batch.slice(0, room)])
            held, batch, room = [], batch.slice(room), rows
        if batch.num_rows:
            held.append(batch)
            room -= batch.num_rows
    if held:
        yield pa.Table.from_batches(held)


def grid_cells(left: DataFrame, right: DataFrame, cell, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
               schema: T.StructType = PAIR_SCHEMA, keep: Callable[[pa.Table], pa.Table] | None = None) -> DataFrame:
    """Apply ``cell(left block, right block)``, which yields tables of ``schema``, to every pair of blocks of two keyed tables.

    Each row is written to the shuffle once, however many blocks it meets: right rows are packed where they lie, left rows
    once they are dealt out. A task holds some left blocks while all right blocks pass by. With ``keep``, which picks some rows of a
    table, only what it leaves of all that a left block has found is handed over. The cell then takes what is left so far, or
    null, as a third argument, and need not yield rows that cannot be kept.
    """
    spark = left.sparkSession
    n_left, n_right = left.count(), right.count()
    if n_left == 0 or n_right == 0:
        return spark.createDataFrame([], schema)
    dealt = left.repartition(_grid_partitions(spark, n_left, rows_per_block), "product_id")

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = lambda packed: pa.ipc.open_stream(packed.as_buffer()).read_all()
        best: dict[int, pa.Table] = {}
        for batch in batches:
            for theirs, block, ours in zip(batch["theirs"], batch["_block"].to_pylist(), batch["ours"]):
                found = cell(unpack(ours), unpack(theirs), *([best.get(block)] if keep else []))
                if keep:
                    best[block] = keep(pa.concat_tables([*([best[block]] if block in best else []), *found]))
                    continue
                for table in found:
                    yield from table.to_batches(max_chunksize=ROWS_OUT)
        for table in best.values():
            yield from table.to_batches(max_chunksize=ROWS_OUT)

    # The first side of the product streams past the second, which each task holds.
    pairs = _packed_blocks(right, rows_per_block, "theirs").select("theirs").repartition(1).crossJoin(
        _packed_blocks(dealt, rows_per_block, "ours").hint("shuffle_replicate_nl"))
    return pairs.mapInArrow(meet, schema)


def rank_window(partition: str = "left_id", order_id: str = "right_id") -> Window:
    """Candidate order of one product: similarity descending, then smallest id."""
    return Window.partitionBy(partition).orderBy(F.desc("similarity"), F.asc(order_id))


def top_k_candidates(left: DataFrame, right: DataFrame, k: int, min_similarity: float | None = None,
                     exclude_same_id: bool = False,
                     rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Each left product's k best right products, with ``rank`` 1..k.

    Ties are broken by the smallest right id, so ranks are unique. The window
    below only numbers the k rows that the grid hands over for each product.
    """
    local = score_grid(left, right, "top", k=k, threshold=min_similarity,
                       exclude_same_id=exclude_same_id, rows_per_block=rows_per_block)
    ranked = local.withColumn("rank", F.row_number().over(rank_window()))
    return ranked.where(F.col("rank") <= F.lit(k)).withColumn("rank", F.col("rank").cast("bigint"))


def all_pair_scores(left: DataFrame, right: DataFrame,
                    rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Cosine of every left and right pair: N x M rows, emitted cell by cell."""
    return score_grid(left, right, "all", rows_per_block=rows_per_block)


def pairs_at_or_above(left: DataFrame, right: DataFrame, threshold: float,
                      rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Every pair whose cosine reaches ``threshold`` (inclusive), not only the best."""
    return score_grid(left, right, "above", threshold=threshold, rows_per_block=rows_per_block)


def best_with_ties(left: DataFrame, right: DataFrame,
                   rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Each left product's best right product (``left_id, right_id, similarity``), with the number that tie for it as ``tied``."""
    cells = score_grid(left, right, "ties", rows_per_block=rows_per_block).repartition("left_id")
    scores = cells.groupBy("left_id", "similarity").agg(F.sum("tied").alias("tied"), F.min("right_id").alias("right_id"))
    best = scores.groupBy("left_id").agg(F.max(F.struct("similarity", "right_id", "tied")).alias("best"))
    return best.select("left_id", "best.right_id", "best.similarity", "best.tied")


def best_of_both_sides(left: DataFrame, right: DataFrame, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Pairs among which every left and every right product finds its best partner, from one scoring pass."""
    return score_grid(left, right, "both", rows_per_block=rows_per_block)


def grouped_cells(left: DataFrame, right: DataFrame, group_cols: list[str], cell, schema: T.StructType,
                  rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Apply ``cell(left block, right block)``, which returns a table of ``schema``, inside each group.

    Only rows of the same group meet. Each group
    gets its own block grid sized from its own row counts, so a group holding
    a third of all rows is still split into bounded cells instead of landing
    in one task. The counts are taken first, so callers pass stored inputs.
    """
    spark = left.sparkSession
    right = right.toDF(*right.columns)  # both sides may be parts of one table
    b = F.lit(rows_per_block)
    left_counts = left.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_nl"))
    right_counts = right.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_nr"))
    sizes = left_counts.join(right_counts, group_cols).select(
        *group_cols,
        F.ceil(F.col("_nl") / b).cast("int").alias("_lbn"),
        F.ceil(F.col("_nr") / b).cast("int").alias("_rbn"),
    )
    cells = sizes.agg(F.sum(F.col("_lbn").cast("bigint") * F.col("_rbn"))).first()[0] or 0
    parts = _group_partitions(spark, cells)

    def replicate(df: DataFrame, own: str, other: str, own_name: str, other_name: str) -> DataFrame:
        return df.join(sizes, group_cols).select(
            F.pmod(F.xxhash64("product_id"), F.col(own)).cast("int").alias(own_name),
            F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other_name),
            *df.columns,
        ).repartition(parts, *group_cols, "lb", "rb")

    left_rep = replicate(left, "_lbn", "_rbn", "lb", "rb")
    right_rep = replicate(right, "_rbn", "_lbn", "rb", "lb")
    keys = [*group_cols, "lb", "rb"]
    return left_rep.groupBy(*keys).cogroup(right_rep.groupBy(*keys)).applyInArrow(
        lambda lt, rt: cell(lt.drop_columns(keys), rt.drop_columns(keys)), schema
    )
