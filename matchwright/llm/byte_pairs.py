"""Byte-pair encoding and decoding of whole texts, with long unsplit pieces encoded as a tree.

Merging adjacent symbols takes a piece of text that the tokenizer does not split,
and one very long piece would be one very long job. Such a piece is cut in halves
again and again until the parts are short. All parts are encoded side by side. Two
neighbours are then joined by encoding anew a window around the cut, which doubles
until its first and last token are those that the two sides had there. What lies
outside the window then stands: a sequence of tokens is the encoding of its text
exactly if each two neighbours are that of theirs.

A tokenizer of this kind treats white space as a mere separator, so texts are
encoded word by word, each distinct word once per task.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from matchwright.llm.texts import as_bytes

#: Distinct words that a task remembers before it starts anew.
REMEMBERED = 400_000


def only_letters(word: bytes) -> bool:
    """Whether a word has nothing but letters in lower case; some capitals turn into a letter and a mark."""
    return word.isalpha() or word.decode().lower().isalpha()


class TreeEncoder:
    """Ids and decoded text of words, under a tokenizer that drops white space and marks the ends of words.

    ``tokenizer_json`` is the content of the tokenizer's file. Pieces of more than
    ``leaf`` symbols are encoded as a tree.
    """

    def __init__(self, tokenizer_json: str, leaf: int = 16):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer

        settings = json.loads(tokenizer_json)
        self.tokenizer, self.leaf = Tokenizer.from_str(tokenizer_json), leaf
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        suffix, vocabulary = settings["model"]["end_of_word_suffix"], settings["model"]["vocab"]
        self.tokens = {i: token for token, i in vocabulary.items()}
        self.ends = {i for token, i in vocabulary.items() if token.endswith(suffix)}
        # The same merges on a piece as it is: with its end marked, and for a part from the middle without.
        bare = settings | {"added_tokens": [], "normalizer": None, "pre_tokenizer": None, "post_processor": None,
                           "truncation": None, "padding": None}
        self.ending = Tokenizer.from_str(json.dumps(bare))
        self.middle = Tokenizer.from_str(json.dumps(bare | {"model": settings["model"] | {"end_of_word_suffix": None}}))
        self.symbols = {i: token.removesuffix(suffix) for token, i in vocabulary.items()}
        special = {t["content"]: t["id"] for t in settings.get("added_tokens") or []}
        self.special = special
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")" if special else "(?!)")
        # Ids and decoded text of known words, each token after a space, so that those of a text are simply strung together.
        self.known: dict[bytes, str] = {}
        self.texts: dict[bytes, str] = {}

    def join(self, left: list[int], right: list[int], ends: bool) -> list[int]:
        """The ids of two neighbouring parts' whole text; ``ends`` tells whether the second ends its piece."""
        reach = 1
        while True:
            a, b = max(len(left) - reach, 0), min(reach, len(right))
            model = self.ending if ends and b == len(right) else self.middle
            window = model.encode("".join(map(self.symbols.__getitem__, left[a:] + right[:b])), add_special_tokens=False).ids
            if (a == 0 or window[0] == left[a]) and (b == len(right) or window[-1] == right[b - 1]):
                return left[:a] + window + right[b:]
            reach *= 2

    def unsplit(self, piece: str) -> list[int]:
        """Ids of a piece that the tokenizer does not split, given in its alphabet of bytes."""
        parts = [piece]
        while len(parts[0]) > self.leaf:
            parts = [half for p in parts for half in (p[:len(p) // 2], p[len(p) // 2:])]
        encoded = [e.ids for e in self.middle.encode_batch_fast(parts[:-1], add_special_tokens=False)]
        encoded.append(self.ending.encode(parts[-1], add_special_tokens=False).ids)
        while len(encoded) > 1:
            encoded = [self.join(a, b, i + 2 == len(encoded)) for i, (a, b) in
                       zip(range(0, len(encoded), 2), zip(encoded[::2], encoded[1::2]))]
        return encoded[0]

    def long_word(self, word: str) -> list[int]:
        """Ids of a word without white space, whose pieces may be of any length."""
        ids = []
        for part in self.split_special.split(word):
            if part in self.special:
                ids.append(self.special[part])
            elif part:
                normalizer, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
                text = normalizer.normalize_str(part) if normalizer else part
                ids += chain.from_iterable(self.unsplit(piece) for piece, _ in splitter.pre_tokenize_str(text))
        return ids

    def learn(self, words: set[bytes]) -> None:
        """Remember the ids and the decoded text of words."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
            self.texts.clear()
        new = words.difference(self.known)
        long = [w for w in new if len(w) > self.leaf]
        new.difference_update(long)
        # A word of letters is one piece, with full stops or commas after it two, so these are looked up apart.
        closed = [(w, core) for w in new if w[-1] in b".," and only_letters(core := w.rstrip(b".,"))]
        new.difference_update([w for w, _ in closed])
        new.update({part for w, core in closed for part in (core, w[len(core):])}.difference(self.known))
        plain = [w for w in new if only_letters(w)]  # many can share a line
        new.difference_update(plain)
        for first in range(0, len(plain), 1000):
            line = plain[first:first + 1000]
            ids = self.tokenizer.encode(b" ".join(line).decode(), add_special_tokens=False).ids
            stops = [at for at, i in enumerate(ids, 1) if i in self.ends]
            parts = list(map(slice, [0, *stops], stops))
            for known, names in ((self.known, [f" {i}" for i in ids]), (self.texts, [f" {self.tokens[i]}" for i in ids])):
                known.update(zip(line, map("".join, map(names.__getitem__, parts))))
        signs = list(new)
        ids = [e.ids for e in self.tokenizer.encode_batch_fast([w.decode() for w in signs], add_special_tokens=False)]
        ids += [self.long_word(w.decode()) for w in long]
        decoded = self.tokenizer.decode_batch(ids, skip_special_tokens=False)
        self.known.update(zip(signs + long, ["".join([f" {i}" for i in own]) for own in ids]))
        self.texts.update(zip(signs + long, [f" {text}" if own else "" for own, text in zip(ids, decoded)]))
        for known in (self.known, self.texts):
            known.update([(word, known[core] + known[word[len(core):]]) for word, core in closed])

    def encode(self, texts: list[bytes]) -> Iterator[tuple[str, str]]:
        """Decimal ids joined by one space, and the text they decode to."""
        split = [t.split() for t in texts]
        self.learn(set(chain.from_iterable(split)))
        for words in split:
            yield tuple("".join(map(known.__getitem__, words))[1:] for known in (self.known, self.texts))


def encode_documents(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text",
                     digests: bool = False) -> DataFrame:
    """``id_col, n_tokens, ids, decoded`` for every row: ids in decimal, joined by one space, and what they decode to.

    With ``digests`` both are SHA-256 sums in hexadecimal, named ``ids_sha256`` and
    ``decoded_sha256``. A null, empty or blank text has no ids and decodes to an
    empty one. The tokenizer must have no decoder of its own, so that decoding
    joins tokens by a space.
    """
    if json.loads(tokenizer_json).get("decoder"):
        raise ValueError("texts can be decoded word by word only without a decoder")
    names = ["ids_sha256", "decoded_sha256"] if digests else ["ids", "decoded"]
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest() if digests else text

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TreeEncoder(tokenizer_json)
        for batch in batches:
            texts = as_bytes(batch.column(1))
            for first in range(0, len(texts), 1000):
                counts, ids, decoded = [], [], []
                for own, text in encoder.encode(texts[first:first + 1000]):
                    counts.append(own.count(" ") + 1 if own else 0)
                    ids.append(digest(own))
                    decoded.append(digest(text))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, 1000), pa.array(counts, pa.int64()), pa.array(ids), pa.array(decoded)],
                    [id_col, "n_tokens", *names])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        encode, f"`{id_col}` {kind}, n_tokens bigint, {names[0]} string, {names[1]} string")
