"""Exact duplicates of documents by deterministic block naming.

A text is cut into blocks of fixed size. All blocks are sorted and each distinct
one gets an integer name. Pairs of neighbouring names are then named in the same
way, again and again, until a single name stands for each document. Names are
equal exactly if the blocks are, so together with the number of blocks the last
name identifies the text; no hash decides anything.

A block that very many documents share is first narrowed to one copy per salt, a
share of the documents, and only those copies meet to be named. Text is shuffled
in these two steps alone; all later rounds move integers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchwright.llm.texts import SPACE
from matchwright.sources.store import Workspace


def name_values(rows: DataFrame, values: list[str], salts: int) -> DataFrame:
    """``rows`` with ``name`` in place of ``values``: an integer that two rows share exactly if their values are equal.

    ``row`` and ``at`` identify a row; there are no other columns, so both uses
    of the first shuffle below read the same one. Null values equal each other.
    """
    here = F.struct("row", "at")
    narrowed = rows.withColumn("salt", F.pmod(F.xxhash64("row"), F.lit(salts))).withColumn(
        "first", F.min(here).over(Window.partitionBy(*values, "salt")))
    ordered = narrowed.where(F.col("first") == here).select(*values, "row", "at").repartition(*values).sortWithinPartitions(
        *values, "row", "at").withColumn("place", F.monotonically_increasing_id())
    names = ordered.select(here.alias("first"), F.min("place").over(Window.partitionBy(*values)).alias("name"))
    return narrowed.drop(*values, "salt").join(names, "first").drop("first")


def normalized(text_col: str) -> Column:
    """The text with every run of white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), SPACE, " ")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = 4096,
                     workspace: Workspace | None = None) -> DataFrame:
    """One row per row of ``docs``: ``id_col, keep_id, group_size, kept, text_sha256``.

    Texts are compared after making every run of white space one space. In each
    group of equal texts the row with the smallest id is kept, null ids last, and
    exactly one row if that id repeats. ``text_sha256`` is the hash of the
    normalised text, for reference only.
    """
    spark = docs.sparkSession
    workspace = workspace or Workspace(spark)
    salts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    count = F.greatest(F.ceil(F.octet_length("text") / block_bytes), F.lit(1)).cast("int")
    blocks = docs.select(F.monotonically_increasing_id().alias("n"), F.col(id_col).alias("id"),
                         normalized(text_col).cast("binary").alias("text")).select(
        F.struct("n", "id", count.alias("blocks"), F.unhex(F.sha2("text", 256)).alias("sha")).alias("row"), "text"
    ).select("row", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.col("row.blocks") - 1),
        lambda i: F.substring("text", i * block_bytes + 1, F.lit(block_bytes)))).alias("at", "block"))
    names = workspace.write(name_values(blocks, ["block"], salts), "names_0")
    most = names.agg(F.max("row.blocks")).first()[0] or 1
    whole, width, level = names.where("row.blocks = 1"), 1, 0
    while width < most:
        width, level = 2 * width, level + 1
        side = lambda k: F.max(F.when(F.col("at") % 2 == k, F.col("name")))
        pairs = names.where(F.col("row.blocks") > width // 2).groupBy(
            "row", F.floor(F.col("at") / 2).cast("int").alias("at")).agg(side(0).alias("left"), side(1).alias("right"))
        names = workspace.write(name_values(pairs, ["left", "right"], salts), f"names_{level}")
        whole = whole.unionByName(names.where(F.col("row.blocks").between(width // 2 + 1, width)))
    whole = whole.select(F.col("row.n").alias("row"), "row.id", "row.blocks", "row.sha", "name")
    groups = whole.groupBy("blocks", "name").agg(
        F.count(F.lit(1)).alias("group_size"),
        F.min(F.struct(F.col("id").isNull().alias("missing"), "id", "row")).alias("keep"))
    return whole.join(groups, ["blocks", "name"]).select(
        F.col("id").alias(id_col), F.col("keep.id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"), F.lower(F.hex("sha")).alias("text_sha256"))
