"""From raw documents to packed training sequences, in five stages.

Toxic documents go, then exact copies, then near-copies; sources are mixed to
target weights; the rest is packed. Every stage reads the table that the one
before wrote. All but the last return the columns of ``documents``.

A stage whose decisions come as a separate table finds a document by its id and
the hash of its text together, as ids may repeat.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchwright.llm import exact_dedup, jobs, mixing, packing, simhash, toxicity
from matchwright.sources.store import Workspace


def document_key() -> Column:
    """Id and text hash of a document; of equal keys the smallest belongs to the smallest id, null ids last."""
    return F.struct(F.col("doc_id").isNull().alias("missing"), F.coalesce("doc_id", F.lit(0)).cast("bigint").alias("id"),
                    F.sha2(F.coalesce("text", F.lit("")), 256).alias("sha"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier, trained on the labelled ones, does not reject."""
    model = toxicity.train_toxicity_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    scored = toxicity.score_toxicity(docs, model, score_col="_toxicity")
    return scored.where("_toxicity < 0.5").drop("_toxicity")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of the documents with equal text, the one with the smallest id."""
    sha = F.sha2(exact_dedup.normalized("text").cast("binary"), 256)
    stay = exact_dedup.exact_duplicates(docs).where("kept").select(F.col("doc_id").alias("_id"), "text_sha256")
    marked = docs.withColumn("_sha", sha)
    found = marked.join(stay, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_sha") == F.col("text_sha256")), "left_semi")
    return found.dropDuplicates(["doc_id", "_sha"]).drop("_sha")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicates, the document with the smallest id."""
    keyed = docs.withColumn("_key", document_key())
    groups = simhash.near_duplicate_groups(keyed.select("_key", "text"), "_key")
    return keyed.join(groups.select(F.col("component_id").alias("_key")).distinct(), "_key", "left_semi").drop("_key")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources holds them."""
    keyed = docs.withColumn("_key", document_key())
    copies = mixing.mix_sources(keyed.select("_key", "text", "source"), "_key").where("copies > 0").select("_key", "copies")
    return keyed.join(copies, "_key").withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies"))).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each tokenized document lies in sequences of 4096 tokens."""
    return jobs.piece_digests(packing.pack_documents(docs, jobs.tokenizer_file("word_bpe_49k.json")))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of ``documents``, each stage's result stored for the next."""
    workspace, docs = Workspace(spark), spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = workspace.write(stage(spark, docs, sf_dir), f"stage_{number}")
    return docs
