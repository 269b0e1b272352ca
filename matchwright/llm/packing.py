"""Packing of tokenized documents into training sequences by multiway differencing.

Each task packs its own documents, a batch of ``batch_windows`` windows' worth
of tokens at a time, so memory is bounded and nothing is shuffled. A document
longer than a window first fills whole windows. The rest of each document is an
item for Karmarkar-Karp differencing: every item begins as a partial partition
of one filled window; the two partial partitions of largest spread are merged
again and again, the fullest window of one with the emptiest of the other, until
one partition of near-equal windows is left. The number of windows starts at the
least that can hold the batch and rises whenever one of them exceeds its capacity.
The few windows more than the least number are then cut up to fill the others.
"""

from __future__ import annotations

import heapq
import json
import math
import os
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from matchwright.llm.texts import as_bytes

#: Distinct words that a task remembers before it starts anew.
REMEMBERED = 500_000
#: Signs that may follow a word; an apostrophe can belong to it.
SIGNS = b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"


class WordTokenizer:
    """Token ids of texts under a tokenizer that treats white space as a mere separator, as little-endian 32-bit ids.

    No token of such a tokenizer reaches across white space, so each distinct
    word is tokenized once and the ids of a text are those of its words in turn.
    If the tokenizer also ignores case and marks the ends of words, the signs after
    a word of letters are looked up apart from it, and words of letters
    are tokenized many in one line, those of ASCII letters by a copy without the steps
    that cannot change them. What counts is that a word has nothing but letters in lower
    case, as some capitals turn into a letter and a mark. Special strings do count by
    case, so a word that holds one in any case stays as it is.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import WhitespaceSplit

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        settings = json.loads(tokenizer_json)
        suffix, vocabulary = settings["model"].get("end_of_word_suffix"), settings["model"]["vocab"]
        self.ignores_case = bool(suffix) and '"Lowercase"' in json.dumps(settings.get("normalizer"))
        self.special = [token["content"].encode().lower() for token in settings.get("added_tokens") or []]
        if self.ignores_case:
            self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
            self.ends_word[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
            self.plain_tokenizer = Tokenizer(self.tokenizer.model)
            self.plain_tokenizer.pre_tokenizer = WhitespaceSplit()
        self.known: dict[bytes, bytes] = {}

    def words(self, text: bytes) -> list[bytes]:
        if not self.ignores_case:
            return text.split()
        lower = text.lower()
        special = [s for s in self.special if s in lower]
        if not special:
            return lower.split()
        return [own if any(s in word for s in special) else word for own, word in zip(text.split(), lower.split())]

    def learn(self, texts: list[list[bytes]]) -> None:
        """Tokenize the words of ``texts`` that are not known yet."""
        known = self.known
        if len(known) > REMEMBERED:
            known.clear()
        new = set().union(*texts).difference(known)
        closed = []
        if self.ignores_case:
            closed = [(w, core) for w in new if w[-1] in SIGNS and (core := w.rstrip(SIGNS)).decode().lower().isalpha()]
            new.difference_update([w for w, _ in closed])
            new.update({core for _, core in closed}.difference(known), {w[len(core):] for w, core in closed}.difference(known))
            plain = [w for w in new if w.isalpha()]
            new.difference_update(plain)
            letters = [w for w in new if w.decode().lower().isalpha()]
            new.difference_update(letters)
            self.learn_lines(plain, self.plain_tokenizer)
            self.learn_lines(letters, self.tokenizer)
        found = self.tokenizer.encode_batch_fast([w.decode() for w in new], add_special_tokens=False)
        known.update(zip(new, [np.array(e.ids, "<u4").tobytes() for e in found]))
        known.update([(w, known[core] + known[w[len(core):]]) for w, core in closed])

    def learn_lines(self, words: list[bytes], tokenizer) -> None:
        """Tokenize words of one piece each, a thousand to a line."""
        for first in range(0, len(words), 1000):
            line = words[first:first + 1000]
            ids = np.array(tokenizer.encode_batch_fast([b" ".join(line).decode()], add_special_tokens=False)[0].ids, "<u4")
            stops, packed = (4 * np.flatnonzero(self.ends_word[ids]) + 4).tolist(), ids.tobytes()
            self.known.update(zip(line, map(packed.__getitem__, map(slice, [0, *stops], stops))))

    def ids(self, words: list[bytes]) -> bytes:
        return b"".join(map(self.known.__getitem__, words))


def difference(lengths: list[int], windows: int) -> list[list[int]]:
    """Items by window, near-equal in length, by Karmarkar-Karp differencing."""
    if not lengths:
        return [[] for _ in range(windows)]
    number = count()
    # A partial partition lists its filled windows, fullest first, as (length, items); the others are empty.
    heap = [(-n, next(number), [(n, (i,))]) for i, n in enumerate(lengths)]
    if windows == 1:
        return [list(range(len(lengths)))]
    heapq.heapify(heap)
    while len(heap) > 1:
        a, b = heapq.heappop(heap)[2], heapq.heappop(heap)[2]
        apart = windows - len(b)  # so many windows of a meet an empty window of b
        merged = a[:apart] + b[:windows - len(a)]
        merged += [(x + y, (s, t)) for (x, s), (y, t) in zip(a[apart:], reversed(b[windows - len(a):]))]
        merged.sort(key=lambda w: -w[0])
        least = merged[-1][0] if len(merged) == windows else 0
        heapq.heappush(heap, (least - merged[0][0], next(number), merged))
    result = []
    for _, tree in heap[0][2]:
        items, stack = [], [tree]
        while stack:
            for node in stack.pop():
                stack.append(node) if isinstance(node, tuple) else items.append(node)
        result.append(items)
    return result + [[] for _ in range(windows - len(result))]


def pack_lengths(lengths: list[int], capacity: int) -> list[list[tuple[int, int, int]]]:
    """Sequences of pieces ``(document, start, length)`` that hold every token once and no more than ``capacity``."""
    full = [[(doc, start, capacity)] for doc, n in enumerate(lengths) for start in range(0, n - capacity + 1, capacity)]
    rest = [(doc, n - n % capacity, n % capacity) for doc, n in enumerate(lengths) if n % capacity]
    if not rest:
        return full
    lengths = [r[2] for r in rest]
    least = windows = math.ceil(sum(lengths) / capacity)
    while True:
        packed = [(sum(lengths[i] for i in items), [rest[i] for i in items]) for items in difference(lengths, windows)]
        fullest = max(n for n, _ in packed)
        if fullest <= capacity:
            break
        windows = max(windows + 1, math.ceil(windows * fullest / capacity))
    # The emptiest windows above the least number are cut up to fill the room of the others.
    packed.sort(key=lambda w: -w[0])
    room = [[capacity - n, pieces] for n, pieces in packed[:least]]
    kept = [pieces for _, pieces in packed[:least]]
    for doc, start, n in [piece for _, pieces in packed[least:] for piece in pieces]:
        while n:
            moved = min(n, room[-1][0])
            if moved:
                room[-1][1].append((doc, start, moved))
                room[-1][0] -= moved
                start, n = start + moved, n - moved
            if not room[-1][0]:
                room.pop()
    return full + kept


def pack_documents(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = 4096, end_id: int = 2, batch_windows: int = 512) -> DataFrame:
    """One row per piece: ``id_col, start, length, doc_tokens, sequence_id, offset, ids``.

    A document's tokens are the tokenizer's ids of its text followed by
    ``end_id``; a null or empty text has that one. ``start`` counts the
    document's tokens before the piece, ``offset`` those before it in its
    sequence, and ``ids`` holds the piece's ids as little-endian 32-bit numbers.
    Every row of ``docs`` is packed, repeated rows too. Sequence ids are unique,
    not consecutive.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(tokenizer_json)
        end = end_id.to_bytes(4, "little")
        sequence = count(TaskContext.get().partitionId() << 32)
        names: list = []
        tokens: list[bytes] = []

        def flush() -> pa.RecordBatch:
            rows = []
            for pieces in pack_lengths([len(t) // 4 for t in tokens], capacity):
                number, offset = next(sequence), 0
                for doc, start, n in pieces:
                    rows.append((names[doc], start, n, len(tokens[doc]) // 4, number, offset,
                                 tokens[doc][4 * start:4 * (start + n)]))
                    offset += n
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (id_type, *[pa.int64()] * 5, pa.binary()))]
            return pa.RecordBatch.from_arrays(
                columns, [id_col, "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

        held, id_type = 0, None
        for batch in batches:
            id_type = batch.column(0).type
            ids, texts = batch.column(0).to_pylist(), as_bytes(batch.column(1))
            for first in range(0, len(ids), 1000):
                words = [tokenizer.words(t) for t in texts[first:first + 1000]]
                tokenizer.learn(words)
                for name, own in zip(ids[first:first + 1000], words):
                    names.append(name)
                    tokens.append(tokenizer.ids(own) + end)
                    held += len(tokens[-1]) // 4
                    if held >= batch_windows * capacity:
                        yield flush()
                        names.clear()
                        tokens.clear()
                        held = 0
        if names:
            yield flush()

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        pack, f"`{id_col}` {kind}, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary")
