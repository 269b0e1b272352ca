"""The text jobs, one function per table they return, each ``(spark, root) -> DataFrame``.

``root`` is the folder that holds ``documents``, ``labels``, ``pages``, ``benchmark`` and ``embeddings``. The
operators do the work and have further outputs and parameters; a job names the
training folds and derives digests of texts and ids. Tokenizer files are taken
from the folder that TOKENIZER_DIR names unless one is given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchwright.llm import (byte_pairs, exact_dedup, html_extraction, language_id, lexical_search, lm_scoring, mixing, packing,
                             quality, simhash, texts, token_counts, toxicity, whitening)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer's file, which then travels to the executors with the tasks."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from the languages given for three quarters of them."""
    docs = _table(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = texts.in_fold("doc_id", 4, 2)
    model = language_id.train_language_model(docs.where(~held_out))
    return language_id.identify_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages")


def document_log_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Language-model score of every document, learned from four fifths of them, beside a single-word baseline."""
    held_out = texts.in_fold("doc_id", 5, 1)
    docs = _table(spark, root, "documents").select("doc_id", "text", (~held_out).alias("trained"))
    return lm_scoring.score_texts(docs, "trained").select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def packed_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each tokenized document lies in training sequences of 4096 tokens."""
    return piece_digests(packing.pack_documents(
        _table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json", tokenizer_dir)))


def piece_digests(pieces: DataFrame) -> DataFrame:
    """Packed pieces with a checksum in place of their token ids."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Fixed quality rules and the likelihood-ratio verdict for every document; texts labelled good are the trusted ones."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    good = _table(spark, root, "labels").groupBy("doc_id").agg((F.min("quality") == 1).alias("trusted"))
    marked = docs.join(good.hint("merge"), "doc_id", "left")  # labels grow with the documents, so they are not broadcast
    return quality.judge_quality(docs, quality.ratio_weights(marked, "trusted"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest id in its group of near-duplicates."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return simhash.near_duplicate_groups(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    pages = _table(spark, root, "pages").select("page_id", "url", "html")
    return html_extraction.extract_main_text(pages).withColumn("n_chars", F.char_length("text").cast("bigint"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels of four fifths of them."""
    docs, held_out = _table(spark, root, "documents").select("doc_id", "text"), texts.in_fold("doc_id", 5, 0)
    model = toxicity.train_toxicity_model(docs.where(~held_out), _table(spark, root, "labels"))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def exact_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """For every document the one that stays of those with equal text."""
    return exact_dedup.exact_duplicates(_table(spark, root, "documents"))


def document_token_counts(spark: SparkSession, root: str, limit: int = 1024, tokenizer_dir: str | None = None) -> DataFrame:
    """Byte-pair tokens of every document and whether they exceed ``limit``."""
    counts = token_counts.count_tokens(
        _table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json", tokenizer_dir))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document go into a mix of all sources at weights 1, 2 and 3 in turn."""
    return mixing.mix_sources(_table(spark, root, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies")


def encoded_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    return byte_pairs.encode_documents(
        _table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json", tokenizer_dir), digests=True)


def benchmark_search(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k documents that best match the words of each benchmark item."""
    return lexical_search.search_documents(_table(spark, root, "documents"), _table(spark, root, "benchmark"), k)


def whitened_embeddings(spark: SparkSession, root: str, components: int = 16) -> DataFrame:
    """Every embedding on the main components of all, each scaled to unit variance."""
    return whitening.whiten_vectors(_table(spark, root, "embeddings"), components=components)
