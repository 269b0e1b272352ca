"""Typed scans of the matching inputs.

Every input is read with its declared schema, never an inferred one, so a
file whose types drift fails at the scan instead of deep inside a job. The
readers return lazy DataFrames: projections and filters applied later are
pushed into the Parquet scan by Catalyst.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LEFT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("price", T.StringType()),
    ]
)

RIGHT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("manufacturer", T.StringType()),
        T.StructField("price", T.StringType()),
    ]
)

TRUTH_SCHEMA = T.StructType(
    [
        T.StructField("left_id", T.LongType()),
        T.StructField("right_id", T.LongType()),
    ]
)

VECTOR_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("model_id", T.LongType()),
        T.StructField("embedding", T.ArrayType(T.FloatType())),
        T.StructField("embedded_at", T.TimestampType()),
    ]
)

TYPED_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("manufacturer", T.StringType()),
    ]
)

UPDATES_SCHEMA = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("id", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("price", T.StringType()),
        T.StructField("changed_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

SETTINGS_SCHEMA = T.StructType(
    [
        T.StructField("similarity_threshold", T.DoubleType()),
        T.StructField("default_model", T.StringType()),
        T.StructField("default_top_k", T.LongType()),
    ]
)

REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("model_name", T.StringType()),
        T.StructField("model_id", T.LongType()),
    ]
)

# Declared column limits of both catalogs, in characters.
LEFT_MAX_LENGTHS = {"name": 500, "description": 2000, "price": 50}
RIGHT_MAX_LENGTHS = {"name": 500, "description": 2000, "manufacturer": 200, "price": 50}


def read_table(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
               options: dict | None = None) -> DataFrame:
    """Scan one table with a declared schema (Parquet, CSV, JSON or ORC)."""
    reader = spark.read.schema(schema).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true")
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load(path)


@dataclass(frozen=True)
class MatchInputs:
    """The input tables of one matching deployment, found under one folder.

    Each table is ``<root>/<name>.<fmt>``. Names default to the table names
    the matching jobs are written against and can be overridden per table.
    """

    spark: SparkSession
    root: str
    fmt: str = "parquet"

    def _path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.{self.fmt}"

    def left_products(self) -> DataFrame:
        return read_table(self.spark, self._path("left_products"), LEFT_SCHEMA, self.fmt)

    def right_products(self) -> DataFrame:
        return read_table(self.spark, self._path("right_products"), RIGHT_SCHEMA, self.fmt)

    def product_mapping(self) -> DataFrame:
        return read_table(self.spark, self._path("product_mapping"), TRUTH_SCHEMA, self.fmt)

    def left_vectors(self) -> DataFrame:
        return read_table(self.spark, self._path("left_vectors"), VECTOR_SCHEMA, self.fmt)

    def right_vectors(self) -> DataFrame:
        return read_table(self.spark, self._path("right_vectors"), VECTOR_SCHEMA, self.fmt)

    def left_old_vectors(self) -> DataFrame:
        return read_table(self.spark, self._path("left_old_vectors"), VECTOR_SCHEMA, self.fmt)

    def typed_manufacturers(self) -> DataFrame:
        return read_table(self.spark, self._path("typed_manufacturers"), TYPED_SCHEMA, self.fmt)

    def left_updates(self) -> DataFrame:
        return read_table(self.spark, self._path("left_updates"), UPDATES_SCHEMA, self.fmt)

    def match_settings(self) -> DataFrame:
        return read_table(self.spark, self._path("match_settings"), SETTINGS_SCHEMA, self.fmt)

    def model_registry(self) -> DataFrame:
        return read_table(self.spark, self._path("model_registry"), REGISTRY_SCHEMA, self.fmt)

    def vectors(self) -> DataFrame:
        """Both vector tables with a ``side`` column, 'L' or 'R'."""
        return self.left_vectors().withColumn("side", F.lit("L")).unionByName(
            self.right_vectors().withColumn("side", F.lit("R"))
        )


def repeated_keys(raw: DataFrame, key: str = "id") -> DataFrame:
    """The keys, null among them, that more than one row has."""
    return raw.groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > 1).select(key)


def rows_by_key(raw: DataFrame, keys: DataFrame, key: str, among: bool) -> DataFrame:
    """The rows of ``raw`` whose key is among ``keys``, or is not; a null key equals a null key."""
    return raw.join(keys.select(F.col(key).alias("_key")), F.col(key).eqNullSafe(F.col("_key")), "left_semi" if among else "left_anti")


def key_summary(raw: DataFrame, key: str = "id") -> DataFrame:
    """Per key: its row count, its distinct row count and one of its rows.

    Exact repeated rows count once (nulls compare equal to nulls). Exact
    copies are first collapsed map-side by a grouping on all columns, so a
    key repeated millions of times costs one row per partition before the
    key-level shuffle.
    """
    others = [c for c in raw.columns if c != key]
    copies = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return copies.groupBy(key).agg(
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum("_copies").alias("rows"),
        F.any_value(F.struct(*others)).alias("_row"),
    )


def split_summary(per_key: DataFrame, key: str = "id") -> tuple[DataFrame, DataFrame]:
    """``(clean, conflicts)`` from a :func:`key_summary`: one pass of the summary feeds both."""
    clean = per_key.where(F.col("distinct_rows") == 1).select(key, "_row.*")
    conflicts = per_key.where(F.col("distinct_rows") > 1).select(
        key, F.col("rows").cast("bigint").alias("rows"),
        F.col("distinct_rows").cast("bigint").alias("distinct_rows"),
    )
    return clean, conflicts


def split_conflicts(raw: DataFrame, key: str = "id") -> tuple[DataFrame, DataFrame]:
    """Split a catalog into its clean snapshot and its conflicting keys.

    A key whose rows differ in any column is a conflict and none of its rows
    is kept. Returns ``(clean, conflicts)``: ``clean`` has one row per
    non-conflicting key with the values as stored; ``conflicts`` has ``key,
    rows, distinct_rows``.
    """
    return split_summary(key_summary(raw, key), key)


def quarantine_rows(raw: DataFrame, conflicts: DataFrame, key: str = "id") -> DataFrame:
    """Every raw row of a conflicting key, tagged with the reason it was set aside."""
    return raw.join(conflicts.select(key), key, "left_semi").withColumn(
        "reason", F.lit("key_conflict")
    )
