"""Exact ranked search for words, with sparse ball trees.

A document's score for an item is an inner product of whole numbers: how often
the item holds each term, times the term's rarity and its saturated count in the
document. Each task builds ball trees over its documents, whose vectors hold
nothing but the terms that the items ask for. A ball has a centroid and a radius,
so by Cauchy's inequality no document in it scores more than the centroid does
plus the item's length times the radius. The search opens the most promising ball
first and stops where no ball left can reach the best scores found so far. Bounds
are floating-point numbers with a margin above any rounding error; scores at the
leaves are exact.

Items are taken in blocks of bounded size, and every document meets every block.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchwright.llm.texts import as_bytes
from matchwright.sources.store import Workspace

#: ASCII letters in lower case, digits and all that isn't ASCII as they are, anything else as a space.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: Documents in a leaf, and entries of document vectors in one tree.
LEAF, TREE_ENTRIES = 64, 1 << 21
#: Share of a bound that is added to it, far above the rounding error of its sums.
MARGIN = 1e-9


def terms(text: bytes) -> list[bytes]:
    return text.translate(TERM_BYTES).split()


class BallTree:
    """Balls around sparse vectors of whole numbers; ``starts`` has the first entry of each vector, none is empty."""

    def __init__(self, starts: np.ndarray, places: np.ndarray, values: np.ndarray, size: int):
        self.rows = np.arange(len(starts))
        lengths = np.diff(np.append(starts, len(places)))
        weights = values.astype(float)
        squares = np.add.reduceat(weights * weights, starts)
        self.balls: list[tuple[int, int, int]] = []  # first and last row, and the first of two children or 0
        centroids, radii = [], []
        waiting = [(0, len(starts))]

        def entries(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """Positions of the rows' entries, and where each row starts among them."""
            first = np.cumsum(lengths[rows]) - lengths[rows]
            return np.repeat(starts[rows] - first, lengths[rows]) + np.arange(lengths[rows].sum()), first

        for low, high in waiting:  # grows as balls are split
            rows = self.rows[low:high]
            at, first = entries(rows)
            own, weight = places[at], weights[at]
            centroid = np.bincount(own, weight, size) / len(rows)
            towards = np.add.reduceat(weight * centroid[own], first)
            away = squares[rows] - 2 * towards + centroid @ centroid
            centroids.append(centroid)
            radii.append(math.sqrt(max(away.max(), 0.0) + MARGIN * squares[rows].max()))
            if len(rows) <= LEAF or away.max() <= MARGIN * squares[rows].max():
                self.balls.append((low, high, 0))
                continue
            # Split half way between the vector farthest from the centroid and the one farthest from that.
            ends = []
            for _ in range(2):
                far = int(away.argmax())
                end = np.zeros(size)
                part = slice(first[far], first[far] + lengths[rows[far]])
                end[own[part]] = weight[part]
                ends.append(end)
                away = squares[rows] - 2 * np.add.reduceat(weight * end[own], first)
            side = np.add.reduceat(weight * (ends[0] - ends[1])[own], first)
            order, half = np.argsort(side, kind="stable"), len(rows) // 2
            self.rows[low:high] = rows[order]
            self.balls.append((low, high, len(waiting)))
            waiting += [(low, low + half), (low + half, high)]
        self.centroids, self.radii = np.array(centroids), np.array(radii)
        # Vectors in the order of the tree, so that a ball's entries lie together.
        at, first = entries(self.rows)
        self.places, self.values, self.first = places[at], values[at], np.append(first, len(at))

    def bounds(self, items: np.ndarray) -> np.ndarray:
        """Upper bound of the inner products of every item (row) with the vectors of every ball (column)."""
        bound = items @ self.centroids.T + np.outer(np.linalg.norm(items, axis=1), self.radii)
        return bound * (1 + MARGIN) + 1

    def best(self, item: np.ndarray, bounds: list[float], k: int, least: int) -> list[tuple[int, int]]:
        """Up to k vectors as (product, -row), the highest products of ``least`` and more; the lower row of equals."""
        found: list[tuple[int, int]] = []
        open_balls = [(-bounds[0], 0)]
        while open_balls:
            bound, ball = heapq.heappop(open_balls)
            if -bound < least:
                break
            low, high, child = self.balls[ball]
            if child:
                for c in (child, child + 1):
                    heapq.heappush(open_balls, (-bounds[c], c))
                continue
            start, stop = self.first[low], self.first[high]
            products = np.add.reduceat(self.values[start:stop] * item[self.places[start:stop]], self.first[low:high] - start)
            reached = np.flatnonzero(products >= least)
            if len(reached):
                found += zip(products[reached].tolist(), (-self.rows[low:high][reached]).tolist())
                found = heapq.nlargest(k, found)
                if len(found) == k:
                    least = max(least, found[-1][0])
        return found


def term_counts(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``id, length, places, counts`` of every document with a term: how often it holds each term of the vocabulary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, counts = [], []
            for text in as_bytes(batch.column(1)):
                own = terms(text)
                lengths.append(len(own))
                found = Counter(map(vocabulary.get, own))
                found.pop(None, None)
                counts.append(found)
            rows = pa.record_batch({
                "id": batch.column(0), "length": pa.array(lengths, pa.int64()),
                "places": pa.array([list(c) for c in counts], pa.list_(pa.int32())),
                "counts": pa.array([list(c.values()) for c in counts], pa.list_(pa.int32()))})
            yield rows.filter(pc.greater(rows.column("length"), 0))

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(count, f"id {kind}, length bigint, places array<int>, counts array<int>")


def _search_block(docs: DataFrame, items: list[tuple[object, str]], id_type: str, k: int) -> DataFrame:
    """``item, id, score``: the best documents that each task found for each item of a block."""
    vocabulary: dict[bytes, int] = {}
    asked = [Counter(terms((text or "").encode())) for _, text in items]
    for own in asked:
        for term in own:
            vocabulary.setdefault(term, len(vocabulary))
    size = len(vocabulary)
    index = Workspace(docs.sparkSession).write(term_counts(docs, vocabulary), "term_counts")
    documents, length = index.agg(F.count(F.lit(1)), F.coalesce(F.sum("length"), F.lit(0))).first()
    holding = np.zeros(size, np.int64)
    for r in index.select(F.explode("places").alias("place")).groupBy("place").count().collect():  # at most one row per asked term
        holding[r["place"]] = r["count"]
    rarity = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(n) + 1))) for n in holding], np.int64)
    queries = [(np.array([vocabulary[t] for t in own], int), np.array(list(own.values()), np.int64)) for own in asked]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.zeros((len(queries), size), np.int64)
        for row, (places, counts) in enumerate(queries):
            wanted[row, places] = counts
        least = [1] * len(queries)  # what a document must score to count among the best so far

        def best_of(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
            table = pa.Table.from_batches(rows).sort_by("id").combine_chunks()  # of equal scores the lower id comes first
            places, counts = (table[c].combine_chunks() for c in ("places", "counts"))
            entries = pc.list_value_length(places).to_numpy(zero_copy_only=False).astype(np.int64)
            place, count = places.flatten().to_numpy(), counts.flatten().to_numpy().astype(np.int64)
            soft = 25 + 75 * table["length"].to_numpy() * documents // length
            value = rarity[place] * (1_000_000_000 * count // (1000 * count + 8 * np.repeat(soft, entries)))
            tree = BallTree(np.cumsum(entries) - entries, place, value, size)
            found = []
            for item, bounds in enumerate(tree.bounds(wanted.astype(float)).tolist()):
                own = tree.best(wanted[item], bounds, k, least[item])
                found += [(item, -row, score) for score, row in own]
                if len(own) == k:
                    least[item] = max(least[item], own[-1][0])
            item, row, score = np.array(found, np.int64).reshape(-1, 3).T
            return pa.record_batch({"item": item, "id": table["id"].combine_chunks().take(pa.array(row)), "score": score})

        held, entries = [], 0
        for batch in batches:
            batch = batch.filter(pc.greater(pc.list_value_length(batch.column("places")), 0))
            if batch.num_rows:
                held.append(batch)
                entries += len(batch.column("places").flatten())
            if entries >= TREE_ENTRIES:
                yield best_of(held)
                held, entries = [], 0
        if held:
            yield best_of(held)

    names = docs.sparkSession.createDataFrame([(i, name) for i, (name, _) in enumerate(items)], f"item bigint, item_id {id_type}")
    found = index.mapInArrow(search, f"item bigint, id {docs.schema['id'].dataType.simpleString()}, score bigint")
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.join(F.broadcast(names), "item").select("item_id", "rank", "id", "score")  # one row per item of a block


def search_documents(docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
                     item_col: str = "item_id", item_text_col: str = "text", block_chars: int = 100_000) -> DataFrame:
    """``item_col, rank, id_col, score``: each item's k highest-scoring documents with a score above 0.

    Of equal scores the lowest id comes first, a null id last. Null texts hold no
    term. Every row of ``items`` is ranked by itself and every row of ``docs`` is
    searched, repeated ones too. A block of items ends with the item that brings
    it to ``block_chars`` characters.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = items.schema[item_col].dataType.simpleString()
    blocks, held = [], 0
    block: list[tuple[object, str]] = []
    for name, text in items.select(item_col, item_text_col).toLocalIterator():
        block.append((name, text))
        held += len(text or "")
        if held >= block_chars:
            blocks.append(_search_block(docs, block, id_type, k))
            block, held = [], 0
    if block:
        blocks.append(_search_block(docs, block, id_type, k))
    if not blocks:
        return spark.createDataFrame([], f"`{item_col}` {id_type}, rank int, `{id_col}` {docs.schema['id'].dataType.simpleString()}, score bigint")
    return reduce(DataFrame.unionByName, blocks).withColumnsRenamed({"item_id": item_col, "id": id_col})
