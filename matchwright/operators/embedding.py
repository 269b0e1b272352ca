"""Turning catalog text into vectors.

Two encoders share one interface, ``encoder.embed(df, text_col)``, which adds
an ``embedding array<float>`` column:

* :class:`HashingEncoder` is the default. It is signed feature hashing
  (Weinberger et al., ICML 2009): tokens are the maximal runs of
  ``[a-z0-9]`` in the lower-cased text; for each token ``h`` is the first 8
  hex digits of its MD5 as an unsigned integer; position ``h mod dim`` gains
  +1 when ``floor(h / dim)`` is even and -1 otherwise. Vectors are not
  normalized. Spark finds the tokens, and NumPy adds them up for a batch of
  products at a time.
* :class:`UserEncoder` wraps any model given as a factory returning a
  ``list[str] -> array`` callable. The factory runs once per Python worker
  and then embeds Arrow batches through an iterator ``pandas_udf``.
"""

from __future__ import annotations

import hashlib
from typing import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchwright.functions.text import text_tokens

EMBEDDING_TYPE = T.ArrayType(T.FloatType())


class HashingEncoder:
    """Signed feature hashing of ``[a-z0-9]+`` tokens into ``dim`` positions."""

    def __init__(self, dim: int = 128):
        if dim < 1:
            raise ValueError("dimension must be positive")
        self.dim = dim
        self.name = f"hashing-{dim}"

    def embed(self, df: DataFrame, text_col: str = "clean_text", key_cols: list[str] | None = None) -> DataFrame:
        """The keys and text of ``df`` with ``embedding``; rows with a null key are left out.

        Each batch of rows is encoded where it lies, so nothing is shuffled.
        A distinct token is hashed once per batch.
        """
        keys = key_cols or [c for c in df.columns if c != text_col]
        dim = self.dim
        rows = df.select(*keys, text_col).dropna(subset=keys)

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                tokens = batch.column("_tokens")
                words = tokens.flatten().dictionary_encode()
                hashes = np.array([int(hashlib.md5(word.encode()).hexdigest()[:8], 16) for word in words.dictionary.to_pylist()], np.int64)
                word = words.indices.to_numpy()
                row = np.repeat(np.arange(len(tokens)), pc.fill_null(pc.list_value_length(tokens), 0).to_numpy())
                sums = np.bincount(row * dim + (hashes % dim)[word], (1 - 2 * (hashes // dim % 2))[word], len(tokens) * dim)
                embeddings = pa.ListArray.from_arrays(np.arange(len(tokens) + 1, dtype=np.int32) * dim, sums.astype(np.float32))
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], embeddings], [*batch.schema.names[:-1], "embedding"])

        return rows.withColumn("_tokens", text_tokens(text_col)).mapInArrow(encode, T.StructType(rows.schema.fields).add("embedding", EMBEDDING_TYPE))


class UserEncoder:
    """A user's model, built once per worker by ``factory`` and applied per Arrow batch.

    ``factory()`` returns a callable mapping a list of texts to a 2-D array of
    shape ``(len(texts), dim)``. Nothing is collected to the driver: each
    worker embeds the batches of its own partitions.
    """

    def __init__(self, factory: Callable[[], Callable[[list[str]], np.ndarray]], name: str = "user"):
        self.factory = factory
        self.name = name

    def embed(self, df: DataFrame, text_col: str = "clean_text", key_cols: list[str] | None = None) -> DataFrame:
        factory = self.factory

        @F.pandas_udf(EMBEDDING_TYPE)
        def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            model = factory()
            for texts in batches:
                values = np.asarray(model(texts.fillna("").tolist()), dtype=np.float32)
                yield pd.Series(list(values))

        return df.withColumn("embedding", encode(F.col(text_col)))


def char_ngram_model(dim: int = 64, n: int = 3) -> Callable[[], Callable[[list[str]], np.ndarray]]:
    """Factory of a small stand-in text model: hashed character n-grams, unit length.

    It plays the part of a user's encoder (a real one would load weights
    here, once per worker) and shows the calling convention.
    """

    def build() -> Callable[[list[str]], np.ndarray]:
        import zlib

        def encode(texts: list[str]) -> np.ndarray:
            out = np.zeros((len(texts), dim), dtype=np.float64)
            for row, text in enumerate(texts):
                padded = f" {text.lower()} "
                for start in range(max(len(padded) - n + 1, 0)):
                    out[row, zlib.crc32(padded[start:start + n].encode()) % dim] += 1.0
            norms = np.linalg.norm(out, axis=1, keepdims=True)
            return np.divide(out, norms, out=np.zeros_like(out), where=norms > 0)

        return encode

    return build


def select_model(registry: DataFrame, model_id: int) -> str:
    """The registry name of ``model_id``; an unknown id fails before anything is written."""
    rows = registry.where(F.col("model_id") == F.lit(int(model_id))).select("model_name").limit(2).collect()
    if not rows:
        raise ValueError(f"model id {model_id} is not in the model registry")
    return rows[0][0]


def default_model_id(registry: DataFrame, settings: DataFrame) -> int:
    """The registry id whose name is the settings' ``default_model``."""
    name = settings.agg(F.max("default_model")).first()[0]
    row = registry.where(F.col("model_name") == F.lit(name)).agg(F.min("model_id")).first()
    if row is None or row[0] is None:
        raise ValueError(f"default model {name!r} is not in the model registry")
    return int(row[0])


def nonzero(df: DataFrame) -> DataFrame:
    """Rows whose embedding has some non-zero value (zero vectors score nothing)."""
    return df.where(F.exists("embedding", lambda x: x != 0))
