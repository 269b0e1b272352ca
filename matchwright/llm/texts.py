"""Small helpers that the text operators share: folds, row ids, texts as bytes, word splitting."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Java and Python pattern of the white space that separates words.
SPACE = r"[\x20\x09-\x0D]+"


def in_fold(id_col: str, folds: int, fold: int) -> Column:
    """Whether crc32 of the id, written as text, leaves ``fold`` when divided by ``folds``; false for a null id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % F.lit(folds) == F.lit(fold), F.lit(False))


def words_of(text: str | Column) -> Column:
    """The words of a text as an array; null and blank texts give an empty one."""
    column = F.col(text) if isinstance(text, str) else text
    return F.array_remove(F.split(F.coalesce(column, F.lit("")), SPACE), "")


def as_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of a text column, null as empty. ``bytes.split()`` then cuts at ASCII white space alone."""
    return pc.fill_null(column.cast(pa.large_binary()), b"").to_pylist()


def slices(texts: list[str], size: int = 2_000_000) -> Iterator[tuple[list[int], list[str]]]:
    """The texts in groups of about ``size`` characters with their positions; longer texts are cut over several groups."""
    rows: list[int] = []
    parts: list[str] = []
    held = 0
    for row, text in enumerate(texts):
        for start in range(0, len(text), size) or (0,):
            part = text[start:start + size]
            if held + len(part) > size and parts:
                yield rows, parts
                rows, parts, held = [], [], 0
            rows.append(row)
            parts.append(part)
            held += len(part)
    if parts:
        yield rows, parts
