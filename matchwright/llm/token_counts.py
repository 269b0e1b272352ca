"""Token counts of byte-level byte-pair encoding, without producing the tokens.

A piece of text starts as one symbol per byte in a linked list. A heap gives the
adjacent pair of lowest rank, again and again; merging it unlinks one symbol and
queues the new neighbours' pairs. The count is the initial number of symbols
less the merges. The merge ranks, the special strings and nothing else are read
from the tokenizer's JSON file.

Texts are cut before white space that follows anything else, where no token can
reach across, and each distinct cut is counted once per task.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

#: How byte-level byte-pair encoding splits a text before merging: contractions, words, numbers, other signs, white space.
PIECE = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Distinct cuts that a task remembers before it starts anew.
REMEMBERED = 400_000


def byte_alphabet() -> dict[str, int]:
    """The sign that stands for each byte in the vocabulary: itself if printable Latin-1, else the next from code point 256."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}


def merge_ranks(tokenizer: dict) -> dict[tuple[bytes, bytes], int]:
    """Rank of every mergeable pair of byte strings."""
    alphabet = byte_alphabet()
    ranks = {}
    for rank, pair in enumerate(tokenizer["model"]["merges"]):
        left, right = pair.split(" ") if isinstance(pair, str) else pair
        ranks[bytes(alphabet[c] for c in left), bytes(alphabet[c] for c in right)] = rank
    return ranks


def count_after_merges(piece: bytes, ranks: dict[tuple[bytes, bytes], int]) -> int:
    """Symbols left of one piece once no adjacent pair can be merged."""
    symbols = [piece[i:i + 1] for i in range(len(piece))]
    after = list(range(1, len(piece) + 1))
    before = list(range(-1, len(piece) - 1))
    heap = [(rank, i, pair) for i, pair in enumerate(zip(symbols, symbols[1:])) if (rank := ranks.get(pair)) is not None]
    heapq.heapify(heap)
    merges = 0
    while heap:
        _, i, pair = heapq.heappop(heap)
        j = after[i]
        if j >= len(piece) or symbols[i] != pair[0] or symbols[j] != pair[1]:
            continue  # one of the two has been merged since
        symbols[i], symbols[j] = pair[0] + pair[1], b""
        merges += 1
        after[i] = k = after[j]
        if k < len(piece):
            before[k] = i
            if (rank := ranks.get((symbols[i], symbols[k]))) is not None:
                heapq.heappush(heap, (rank, i, (symbols[i], symbols[k])))
        h = before[i]
        if h >= 0 and (rank := ranks.get((symbols[h], symbols[i]))) is not None:
            heapq.heappush(heap, (rank, h, (symbols[h], symbols[i])))
    return len(piece) - merges


class TokenCounter:
    """Counts the tokens of whole texts under one tokenizer file."""

    def __init__(self, tokenizer_json: str):
        tokenizer = json.loads(tokenizer_json)
        self.ranks = merge_ranks(tokenizer)
        special = sorted((t["content"] for t in tokenizer.get("added_tokens", [])), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special)) or r"(?!)")
        self.piece = regex.compile(PIECE)
        self.cut = regex.compile(r"\s*\S+|\s+")
        self.of_piece: dict[str, int] = {}
        self.of_cut: dict[str, int] = {}

    def _count_cut(self, cut: str) -> int:
        total = len(self.special.findall(cut))
        for part in self.special.split(cut) if total else (cut,):
            for piece in self.piece.findall(part):
                if (n := self.of_piece.get(piece)) is None:
                    n = self.of_piece[piece] = count_after_merges(piece.encode(), self.ranks)
                total += n
        return total

    def count(self, text: str) -> int:
        """Tokens of a text; a special string in it counts as its one token."""
        cuts = self.cut.findall(text)
        known = self.of_cut
        try:
            return sum(map(known.__getitem__, cuts))
        except KeyError:
            if len(known) + len(self.of_piece) > 2 * REMEMBERED:
                known.clear()
                self.of_piece.clear()
            for cut in set(cuts).difference(known):
                known[cut] = self._count_cut(cut)
            return sum(map(known.__getitem__, cuts))


def count_tokens(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, n_bytes, n_tokens`` for every row; ``tokenizer_json`` is the content of the tokenizer's file.

    A null or empty text has no bytes and no tokens.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(tokenizer_json)
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([len(t.encode()) for t in texts], pa.int64()),
                pa.array([counter.count(t) for t in texts], pa.int64())], [id_col, "n_bytes", "n_tokens"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(count, f"`{id_col}` {kind}, n_bytes bigint, n_tokens bigint")
