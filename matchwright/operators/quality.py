"""Data-quality jobs over the inputs: declared rules, conflicts and orphans.

These report and never reject: the loads decide what to set aside, and the
reports say how much and why.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchwright.functions.text import parse_price

RULE_SCHEMA = "table_name string, rule string, column_name string, violations bigint"


def constraint_rules(table_name: str, df: DataFrame, keys: list[str], not_null: list[str],
                     max_lengths: dict[str, int]) -> DataFrame:
    """Violations of one table's declared rules, one row per rule and column.

    ``primary_key`` counts distinct key values occurring in more than one row;
    ``not_null`` counts NULL rows; ``max_length`` counts values longer than
    allowed, in Unicode code points. All row-level rules are one global
    aggregate; the key rule is a grouping on the key, partially aggregated.
    """
    row_counts = df.agg(
        *[F.count_if(F.col(c).isNull()).alias(f"nn_{c}") for c in not_null],
        *[F.count_if(F.char_length(F.col(c)) > F.lit(n)).alias(f"len_{c}") for c, n in max_lengths.items()],
    )
    dup_keys = (
        df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
        .agg(F.count(F.lit(1)).alias("pk"))
    )
    key_name = ",".join(keys)
    stacked_rows = [
        F.struct(F.lit("not_null").alias("rule"), F.lit(c).alias("column_name"), F.col(f"nn_{c}").alias("violations"))
        for c in not_null
    ] + [
        F.struct(F.lit("max_length").alias("rule"), F.lit(c).alias("column_name"), F.col(f"len_{c}").alias("violations"))
        for c in max_lengths
    ]
    rows = row_counts.select(F.explode(F.array(*stacked_rows)).alias("r")).select("r.*")
    pk = dup_keys.select(F.lit("primary_key").alias("rule"), F.lit(key_name).alias("column_name"),
                         F.col("pk").alias("violations"))
    return pk.unionByName(rows).select(
        F.lit(table_name).alias("table_name"), "rule", "column_name",
        F.col("violations").cast("bigint").alias("violations"),
    )


def conflicting_ids(conflicts: DataFrame, side: str) -> DataFrame:
    """Ids set aside by a typed load, tagged with the side."""
    return conflicts.select(F.lit(side).alias("side"), "id", "rows", "distinct_rows")


def orphan_vectors(vectors: DataFrame, catalog: DataFrame, side: str) -> DataFrame:
    """Stored vector rows whose product is not in the clean catalog, per product and model."""
    return (
        vectors.join(catalog.select(F.col("id").alias("product_id")), "product_id", "left_anti")
        .groupBy("product_id", "model_id")
        .agg(F.count(F.lit(1)).cast("bigint").alias("vectors"))
        .select(F.lit(side).alias("side"), "product_id", "model_id", "vectors")
    )


def orphan_truth_pairs(truth: DataFrame, left_raw: DataFrame, right_raw: DataFrame) -> DataFrame:
    """Labelled pairs naming a product absent from either raw catalog."""
    pairs = truth.select("left_id", "right_id").distinct()
    left_ids = left_raw.select(F.col("id").alias("left_id")).distinct().withColumn("_l", F.lit(True))
    right_ids = right_raw.select(F.col("id").alias("right_id")).distinct().withColumn("_r", F.lit(True))
    flagged = pairs.join(left_ids, "left_id", "left").join(right_ids, "right_id", "left")
    return flagged.select(
        "left_id", "right_id",
        F.col("_l").isNull().alias("left_missing"),
        F.col("_r").isNull().alias("right_missing"),
    ).where(F.col("left_missing") | F.col("right_missing"))


#: Size of the quantile sketches; ranks are then right to within half a hundredth of the values.
SKETCH_SIZE = 800


def value_summaries(catalog: DataFrame) -> DataFrame:
    """``measure, values, sketch``: how many prices, name lengths and description lengths a catalog has, and their quantile sketches."""
    measures = {"price": parse_price("price"), "name_length": F.char_length("name"), "description_length": F.char_length("description")}
    values = catalog.select([value.cast("double").alias(name) for name, value in measures.items()])
    row = values.agg(*[F.struct(F.lit(name).alias("measure"), F.count(name).alias("values"),
                                F.kll_sketch_agg_double(name, SKETCH_SIZE).alias("sketch")).alias(name) for name in measures])
    return row.select(F.inline(F.array(*measures)))


def summary_drift(before: DataFrame, after: DataFrame, quantiles: tuple[float, ...] = (0.05, 0.25, 0.5, 0.75, 0.95)) -> DataFrame:
    """Counts and approximate quantiles of two loads side by side, read from their summaries."""
    sides = []
    for name, summary in (("before", before), ("after", after)):
        read = lambda q: F.when(F.col("values") > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(q)))
        rows = F.array(*[F.struct(F.lit(q).alias("q"), F.col("values").alias(f"{name}_count"), read(q).alias(f"{name}_value")) for q in quantiles])
        sides.append(summary.select("measure", F.inline(rows)))
    return sides[0].join(sides[1], ["measure", "q"]).select(
        "measure", "q", "before_count", "after_count", "before_value", "after_value")
