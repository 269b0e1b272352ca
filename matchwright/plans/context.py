"""Shared, stored stages of one matching deployment.

A :class:`MatchContext` wires the input tables to the operators and keeps
each expensive stage once: the clean catalogs, the current vectors and the
scored candidates are written to the workspace the first time a job needs
them, and every later job of the same context reads the stored table. So a
new threshold or k re-ranks stored candidates and never re-embeds or
rescores, and a lost executor re-reads a stored stage instead of replaying
its lineage.

With a ``store`` folder the stages outlive the context. Later contexts on the
same folder read them for as long as the input tables stay as they are, and
find the settings and matches that earlier jobs stored there. Without one, a
context answers from the input tables alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchwright.functions.text import canonical_text, canonical_text_raw
from matchwright.operators import matching, similarity, vectors
from matchwright.operators.embedding import HashingEncoder, nonzero
from matchwright.sources.store import Workspace, folder_version
from matchwright.sources.tables import MatchInputs, key_summary, quarantine_rows, repeated_keys, rows_by_key, split_summary

LEFT_TEXT_FIELDS = ("name", "description")
RIGHT_TEXT_FIELDS = ("name", "description", "manufacturer")
RIGHT_RAW_FIELDS = ("name", "manufacturer", "description")


class MatchContext:
    """Inputs under ``root`` plus a workspace of stored stages."""

    def __init__(self, spark: SparkSession, root: str, workspace: Workspace | None = None,
                 fmt: str = "parquet", rows_per_block: int = similarity.DEFAULT_ROWS_PER_BLOCK,
                 store: str | None = None):
        self.spark = spark
        self.inputs = MatchInputs(spark, root, fmt)
        self.workspace = workspace or Workspace(spark, store)
        self.lasting = store is not None
        self._prefix = f"stages_{folder_version(spark, root)}/" if self.lasting else ""
        self.rows_per_block = rows_per_block
        self._stages: dict[str, DataFrame] = {}

    def _stage(self, name: str, build) -> DataFrame:
        if name not in self._stages:
            path = self._prefix + name
            kept = self.lasting and self.workspace.exists(path)
            self._stages[name] = self.workspace.read(path) if kept else self.workspace.write(build(), path)
        return self._stages[name]

    # settings ---------------------------------------------------------------
    def settings(self) -> DataFrame:
        """The settings row: the stored one if an earlier job changed it, else the input's."""
        if self.lasting and self.workspace.exists("match_settings"):
            return self.workspace.read("match_settings")
        return self.inputs.match_settings()

    def change_settings(self, **values) -> None:
        """Store the settings row with new values in some columns; of several rows the largest values count."""
        settings = self.settings()
        largest = settings.agg(*[F.max(c).alias(c) for c in settings.columns])
        row = largest.first().asDict() | values  # one row, read before its table is replaced
        self.workspace.write(self.spark.createDataFrame([tuple(row[c] for c in settings.columns)], settings.schema),
                             "match_settings")

    def threshold(self) -> float:
        return matching.settings_threshold(self.settings())

    def top_k(self) -> int:
        return matching.settings_top_k(self.settings())

    def stored_matches(self, rebuild: bool = False, model_id: int = 7) -> DataFrame:
        """The match table; built from the stored candidates if there is none yet, or on request."""
        if not rebuild and self.lasting and self.workspace.exists("product_matches"):
            return self.workspace.read("product_matches")
        return self.workspace.write(self.best(model_id), "product_matches")

    # catalogs ---------------------------------------------------------------
    def _raw_catalog(self, side: str) -> DataFrame:
        return self.inputs.left_products() if side == "L" else self.inputs.right_products()

    def _summary(self, side: str) -> DataFrame:
        """Stored summary of the ids with several rows in one raw catalog; clean rows and conflicts both read it."""
        name = "left_catalog_keys" if side == "L" else "right_catalog_keys"

        def build():
            raw = self._raw_catalog(side)
            repeated = self.workspace.write(repeated_keys(raw, "id"), f"{name}_repeated")
            return key_summary(rows_by_key(raw, repeated, "id", among=True), "id")

        return self._stage(name, build)

    def clean_catalog(self, side: str) -> DataFrame:
        """The typed snapshot with one row per id; conflicting ids quarantined.

        Only ids with several rows are grouped. All others are taken as they
        are, so as long as repeats are few, no text is shuffled.
        """
        name = "left_catalog" if side == "L" else "right_catalog"

        def build():
            raw, summary = self._raw_catalog(side), self._summary(side)
            copies, conflicts = split_summary(summary, "id")
            self.workspace.write(quarantine_rows(raw, conflicts, "id"), f"{name}_quarantine")
            return rows_by_key(raw, summary, "id", among=False).unionByName(copies)

        return self._stage(name, build)

    def load_catalog(self, side: str) -> DataFrame:
        """The clean snapshot; a lasting store's own table of it is replaced."""
        clean = self.clean_catalog(side)
        return self.workspace.write(clean, "left_snapshot" if side == "L" else "right_snapshot") if self.lasting else clean

    def conflicts(self, side: str) -> DataFrame:
        return split_summary(self._summary(side), "id")[1]

    def clean_left(self) -> DataFrame:
        return self.clean_catalog("L")

    def clean_right(self) -> DataFrame:
        return self.clean_catalog("R")

    def truth(self) -> DataFrame:
        return self.inputs.product_mapping().select("left_id", "right_id").distinct()

    # text -------------------------------------------------------------------
    def canonical_left(self, catalog: DataFrame | None = None) -> DataFrame:
        c = catalog if catalog is not None else self.clean_left()
        return c.select(F.col("id").alias("product_id"), canonical_text(*LEFT_TEXT_FIELDS).alias("clean_text"), "price")

    def canonical_right(self) -> DataFrame:
        c = self.clean_right()
        return c.select(F.col("id").alias("product_id"), canonical_text(*RIGHT_TEXT_FIELDS).alias("clean_text"), "price")

    def raw_text(self, side: str) -> DataFrame:
        fields = LEFT_TEXT_FIELDS if side == "L" else RIGHT_RAW_FIELDS
        c = self.clean_catalog(side)
        return c.select(
            F.lit(side).alias("side"), F.col("id").alias("product_id"),
            canonical_text_raw(*fields).alias("clean_text"), "price",
        )

    def text_embeddings(self, side: str, encoder=None) -> DataFrame:
        """Stored default-encoder embeddings of one catalog's batch text."""
        encoder = encoder or HashingEncoder()
        name = "left_embeddings" if side == "L" else "right_embeddings"

        def build():
            text = self.canonical_left() if side == "L" else self.canonical_right()
            return encoder.embed(text.select("product_id", "clean_text"), "clean_text", ["product_id"])

        return self._stage(name, build)

    # vectors ----------------------------------------------------------------
    def _latest(self, model_id: int) -> DataFrame:
        """Stored latest vectors of both sides for one model with their status, read afresh so that both sides can meet in one plan."""
        name = f"latest_vectors_m{model_id}"
        self._stage(name, lambda: vectors.latest_vectors(self.inputs.vectors(), model_id))
        return self.workspace.read(f"{self._prefix}{name}")

    def current(self, model_id: int = 7) -> DataFrame:
        """Current vectors of both sides for one model; unusable latest ones are stored apart with the reason."""
        usable, unusable = vectors.split_latest(self._latest(model_id))
        self._stage(f"current_vectors_m{model_id}_quarantine", lambda: unusable)
        return usable

    def side(self, model_id: int, side: str) -> DataFrame:
        """One side's current vectors."""
        return vectors.side_vectors(self.current(model_id), side)

    def current_side(self, model_id: int, side: str) -> DataFrame:
        """One side's current vectors with all their columns."""
        return self.current(model_id).where(F.col("side") == F.lit(side))

    # scoring ----------------------------------------------------------------
    def candidates(self, model_id: int = 7, k: int = 1) -> DataFrame:
        """Stored per-left top-k candidates (no threshold) for one model, from the stored scores if there are any."""

        def build():
            if self.lasting and self.workspace.exists(self._scores(model_id)):
                return matching.top_k_from_candidates(self.workspace.read(self._scores(model_id)), k)
            return similarity.top_k_candidates(self.side(model_id, "L"), self.side(model_id, "R"), k,
                                               rows_per_block=self.rows_per_block)

        return self._stage(f"candidates_m{model_id}_k{k}", build)

    def _scores(self, model_id: int) -> str:
        return f"{self._prefix}similarity_scores_m{model_id}"

    def rescore(self, model_id: int = 7) -> DataFrame:
        """Replace the stored score table of all pairs."""
        scores = similarity.all_pair_scores(self.side(model_id, "L"), self.side(model_id, "R"), self.rows_per_block)
        return self.workspace.write(scores, self._scores(model_id))

    def best(self, model_id: int = 7, threshold: float | None = None) -> DataFrame:
        """The matches: each left product's best candidate at the threshold."""
        t = self.threshold() if threshold is None else matching.check_threshold(threshold)
        top1 = self.candidates(model_id, 1)
        return top1.where(F.col("similarity") >= F.lit(t)).select("left_id", "right_id", "similarity")

    def graded(self, model_id: int = 7, threshold: float | None = None) -> DataFrame:
        t = self.threshold() if threshold is None else threshold
        return matching.grade_matches(self.best(model_id, t), t)

    def best_pairs(self, model_id: int = 7) -> DataFrame:
        """Stored pairs that include the best one of every left and every right product."""
        return self._stage(
            f"best_pairs_m{model_id}",
            lambda: similarity.best_of_both_sides(self.side(model_id, "L"), self.side(model_id, "R"), self.rows_per_block),
        )

    # text scoring -----------------------------------------------------------
    def text_side(self, side: str, catalog: DataFrame | None = None, encoder=None) -> DataFrame:
        if catalog is None:
            emb = self.text_embeddings(side, encoder)
        else:
            encoder = encoder or HashingEncoder()
            emb = encoder.embed(self.canonical_left(catalog).select("product_id", "clean_text"),
                                "clean_text", ["product_id"])
        return nonzero(emb).select("product_id", "embedding")

    def text_candidates(self, k: int = 1) -> DataFrame:
        """Stored k closest texts of each left product, taken from a longer stored list if there is one."""
        for longer in range(k + 1, 101) if self.lasting else ():
            if self.workspace.exists(f"{self._prefix}text_candidates_k{longer}"):
                return self.workspace.read(f"{self._prefix}text_candidates_k{longer}").where(F.col("rank") <= k)
        return self._stage(
            f"text_candidates_k{k}",
            lambda: similarity.top_k_candidates(self.text_side("L"), self.text_side("R"), k,
                                                rows_per_block=self.rows_per_block),
        )

    def text_best(self, threshold: float | None = None) -> DataFrame:
        t = self.threshold() if threshold is None else matching.check_threshold(threshold)
        return self.text_candidates(1).where(F.col("similarity") >= F.lit(t)).select(
            "left_id", "right_id", "similarity"
        )
