"""One spelling for every way a brand is typed.

A slip of the keyboard leaves a rare spelling one character away from a common one.
Two such spellings have a text in common if both are written out with each single
character left out in turn, so an equi-join on these finds all of them without
comparing every two brands. Each rare spelling then points to a common one, and
pointers are followed to their end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchwright.functions.text import normalized_key
from matchwright.sources.store import Workspace

#: Characters that a spelling needs to count as a slip, and how many times heavier the other must be.
SHORTEST, HEAVIER = 4, 10


def brand_key(text: str | Column) -> Column:
    """A brand in lower case without outer spaces or a final "inc"."""
    return F.regexp_replace(normalized_key(text), r" +inc\.?\z", "")


def one_left_out(text: str) -> Column:
    """A text, and the texts that it becomes when one character is left out."""
    t = F.col(text)
    shorter = F.transform(F.sequence(F.lit(1), F.char_length(t)), lambda i: F.concat(t.substr(F.lit(1), i - 1), t.substr(i + 1, F.char_length(t))))
    return F.array_distinct(F.array_append(shorter, t))


def slips(keys: DataFrame) -> DataFrame:
    """``key, brand`` for each ``key, weight`` row that is one character away from a much heavier one: the heaviest, of equals the first."""
    parts = keys.where(F.char_length("key") >= SHORTEST).withColumn("part", F.explode(one_left_out("key")))
    heavy = parts.select("part", F.col("key").alias("other"), F.col("weight").alias("other_weight"))
    near = parts.join(heavy, "part").where((F.col("other_weight") >= HEAVIER * F.col("weight")) & (F.levenshtein("key", "other", 1) == 1))
    return near.groupBy("key").agg(F.min(F.struct((-F.col("other_weight")).alias("w"), "other"))["other"].alias("brand"))


def standard_spellings(keys: DataFrame, workspace: Workspace) -> DataFrame:
    """``key, brand`` for every ``key, weight`` row, the brand being where slips lead in the end."""
    keys = workspace.write(keys, "brand_keys")
    links = workspace.write(slips(keys), "brand_slips_0")
    step = 0
    while True:  # each link leads to a tenfold weight and each round doubles its reach, so a few rounds do
        further = links.select(F.col("key").alias("brand"), F.col("brand").alias("_next"))
        longer = links.join(further, "brand", "left")
        if longer.where("_next IS NOT NULL").isEmpty():
            break
        step += 1
        links = workspace.write(longer.select("key", F.coalesce("_next", "brand").alias("brand")), f"brand_slips_{step}")
    return keys.join(links, "key", "left").select("key", F.coalesce("brand", "key").alias("brand"))
