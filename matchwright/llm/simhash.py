"""Near-duplicate groups of documents by SimHash fingerprints.

A text's fingerprint has a bit set where over half of its word shingles' 64-bit
hashes have it. Documents whose fingerprints differ in few bits are linked, and
linked documents form groups.

Links are found in the space of segment popcounts. A fingerprint is cut into 32
segments of two bits; its point has each segment's number of set bits as a
coordinate. The Manhattan distance of two points never exceeds the bit distance
of their fingerprints, so links only join points within that range. The grid for
this range join cuts the coordinates into bands, three more than the bits that
may differ: each differing unit changes one band at most, so linked points share
three whole bands. Every choice of three bands is one grid, whose cells hold the
points that agree there. Within a cell the Manhattan distance filters, and the
exact bit distance decides.

Equal fingerprints are one point from the start. A cell passes on only links that
join two parts not yet joined, so a crowded cell yields fewer links than points;
cells above ``cell_size`` are cut into blocks that meet pairwise in separate
tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from matchwright.llm.texts import as_bytes
from matchwright.operators.components import connected_components
from matchwright.sources.store import Workspace

SEGMENTS = 32
SHARED_BANDS = 3


def fingerprint(text: bytes, shingle: int, seed: int) -> int:
    """SimHash of a text's lower-cased words as an unsigned number; zero without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    if len(words) <= shingle:
        hashes = [xxhash.xxh64_intdigest(joined, seed)]
    else:
        starts = [0, *(ends[:len(words) - shingle] + 1).tolist()]
        hashes = [xxhash.xxh64_intdigest(joined[a:b], seed) for a, b in zip(starts, ends[shingle - 1:].tolist())]
    total = np.zeros(64, np.int64)
    packed = np.array(hashes, np.uint64).astype("<u8")
    for start in range(0, len(packed), 1 << 16):
        part = packed[start:start + (1 << 16)]
        total += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return sum(1 << int(bit) for bit in np.flatnonzero(2 * total > len(hashes)))


def fingerprints(docs: DataFrame, text_col: str = "text", shingle: int = 3, seed: int = 42) -> DataFrame:
    """``docs`` without its text and with ``fingerprint``, a signed 64-bit number. A null text counts as empty."""
    others = [c for c in docs.columns if c != text_col]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t, shingle, seed) for t in as_bytes(batch.column(len(others)))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(np.array(found, np.uint64).view(np.int64))], [*others, "fingerprint"])

    schema = docs.select(others).schema.add("fingerprint", LongType())
    return docs.select(*others, text_col).mapInArrow(add, schema)


def segment_counts(points: np.ndarray) -> np.ndarray:
    """Set bits in each two-bit segment, one row per fingerprint."""
    bits = np.unpackbits(points.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return bits[:, ::2] + bits[:, 1::2]


def spanning_links(points: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links within ``max_bits`` that join all that any such links join, fewer than there are points."""
    coordinates = segment_counts(points).astype(np.int8)
    waiting = np.arange(1, len(points))
    reached, links = [0], []
    while len(waiting):
        if not reached:
            reached, waiting = [int(waiting[0])], waiting[1:]
            continue
        here = reached.pop()
        near = np.abs(coordinates[waiting] - coordinates[here]).sum(1) <= max_bits
        near[near] = np.bitwise_count(points[waiting[near]] ^ points[here]) <= max_bits
        links += [(here, int(other)) for other in waiting[near]]
        reached += waiting[near].tolist()
        waiting = waiting[~near]
    return links


def link_fingerprints(points: DataFrame, max_bits: int = 3, cell_size: int = 4096) -> DataFrame:
    """Links ``a, b`` between the distinct values of ``points.fingerprint`` that connect all within ``max_bits``."""
    bands = max_bits + SHARED_BANDS
    cuts = np.linspace(0, SEGMENTS, bands + 1).astype(int)
    grids = list(combinations(range(bands), SHARED_BANDS))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = np.uint64(3) ** np.arange(SEGMENTS, dtype=np.uint64)
        for batch in batches:
            own = batch.column(0).to_numpy().view(np.uint64)
            counts = segment_counts(own)
            band = [(counts[:, a:b] * powers[:b - a]).sum(1, dtype=np.uint64) for a, b in zip(cuts, cuts[1:])]
            widest = np.uint64(3) ** np.uint64(max(np.diff(cuts)))
            for number, grid in enumerate(grids):
                cell = np.full(len(own), number, np.uint64)
                for k in grid:
                    cell = cell * widest + band[k]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(cell.view(np.int64)), pa.array(own.view(np.int64))], ["cell", "point"])

    placed = points.select("fingerprint").distinct().mapInArrow(place, "cell bigint, point bigint")
    sizes = placed.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / cell_size).cast("int")
    own = F.pmod(F.xxhash64("point"), F.col("blocks")).cast("int")
    met = placed.join(sizes, "cell").withColumn("blocks", blocks).withColumn("own", own).select(
        "cell", "point", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    ).select("cell", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "point")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by cell and blocks; the last, maybe unfinished, meeting waits for the next batch."""
        rest = np.zeros((0, 4), np.int64)

        def links(rows: np.ndarray) -> pa.RecordBatch:
            cuts = np.append(np.flatnonzero(np.r_[True, (rows[1:, :3] != rows[:-1, :3]).any(1)]), len(rows))
            found = []
            for start, stop in zip(cuts, cuts[1:]):
                own = rows[start:stop, 3].view(np.uint64)
                found += [(rows[start + a, 3], rows[start + b, 3]) for a, b in spanning_links(own, max_bits)]
            a, b = np.array(found, np.int64).reshape(-1, 2).T
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

        for batch in batches:
            rows = np.concatenate([rest, np.stack([c.to_numpy() for c in batch.columns], axis=1).astype(np.int64)])
            last = int(np.argmax((rows[:, :3] == rows[-1, :3]).all(1))) if len(rows) else 0
            if last:
                yield links(np.ascontiguousarray(rows[:last]))
            rest = rows[last:]
        if len(rest):
            yield links(np.ascontiguousarray(rest))

    return met.repartition("cell", "low", "high").sortWithinPartitions("cell", "low", "high").mapInArrow(
        link, "a bigint, b bigint").distinct()


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                          max_bits: int = 3, seed: int = 42, workspace: Workspace | None = None) -> DataFrame:
    """``docs`` without its text, with ``fingerprint`` and ``component_id``, for every row.

    ``component_id`` is the smallest id among the documents that a chain of links
    reaches, the document itself included. Texts without words share fingerprint
    zero and are linked like any others. Null ids are passed over in choosing it.
    """
    workspace = workspace or Workspace(docs.sparkSession)
    marked = workspace.write(fingerprints(docs, text_col, shingle, seed), "fingerprints")
    stars = connected_components(link_fingerprints(marked, max_bits), workspace, "fingerprint_links")
    label = F.coalesce("label", "fingerprint")
    smallest = marked.groupBy("fingerprint").agg(F.min(id_col).alias("_least")).join(
        stars.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn("label", label)
    groups = smallest.groupBy("label").agg(F.min("_least").alias("component_id"))
    return marked.join(smallest.select("fingerprint", "label").join(groups, "label").drop("label"), "fingerprint")
