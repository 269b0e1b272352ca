"""Language-model scores of texts from a weighted backoff automaton.

The model is a smoothed word bigram model over the whole training corpus. As an
automaton it has a root and a state for each word just read. A state's arcs are
the bigrams that the corpus holds; any other word takes the failure arc, which
costs the state's backoff weight and leads to the root, where each known word
and "unknown" has an arc. One left-to-right traversal of a text carries the
state and adds up log-probabilities.

No task ever holds the corpus-wide model. The texts are dealt into groups of
bounded size. Each group sends its distinct n-grams with their training counts
to shards of the n-gram space; a shard adds the counts of all groups and returns
to each group the totals of the n-grams that the group asked for. From these the
group builds its own part of the automaton: all states and arcs that its texts
can reach, with corpus-wide weights. A very common n-gram costs one entry per
group, however often it occurs.

N-grams travel as 64-bit hashes in packed arrays.
"""

from __future__ import annotations

import math
from array import array
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchwright.llm.texts import as_bytes

#: Groups for each shard of the n-gram space. Every group sends one packet to every shard, so fewer shards make fewer, larger packets.
GROUPS_PER_SHARD = 4
#: Ends every text; no word can equal it.
END = b"\n"


@dataclass
class TokenizedGroup:
    """Tokens of a group's texts as numbers, its distinct words and word pairs, and their keys in order."""

    tokens: np.ndarray
    starts: np.ndarray
    pairs: np.ndarray
    pair_of_token: np.ndarray
    keys: np.ndarray
    order: np.ndarray

    @property
    def words(self) -> int:
        return len(self.keys) - len(self.pairs)


def tokenize_group(texts: list[bytes]) -> TokenizedGroup:
    """Lower-cased words and an end sign for each text. The keys of single words are even, those of pairs odd."""
    ids: defaultdict[bytes, int] = defaultdict()
    ids.default_factory = ids.__len__
    end = ids[END]
    tokens, starts = array("i"), []
    for text in texts:
        starts.append(len(tokens))
        tokens.extend(map(ids.__getitem__, text.lower().split()))
        tokens.append(end)
    token = np.frombuffer(tokens, np.int32).astype(np.int64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, ids), np.uint64, len(ids))
    before = np.concatenate([[end], token[:-1]])
    pairs, pair_of_token = np.unique(before << 32 | token, return_inverse=True)
    mixed = (hashes[pairs >> 32] * np.uint64(0x9E3779B97F4A7C15) ^ hashes[pairs & 0xFFFFFFFF]) * np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(32)
    keys = np.concatenate([hashes & ~np.uint64(1), mixed * np.uint64(0xD6E8FEB86659FD93) | np.uint64(1)])
    return TokenizedGroup(token, np.asarray(starts), pairs, pair_of_token, keys, np.argsort(keys, kind="stable"))


def pack_counts(counts: np.ndarray) -> tuple[bytes, bytes]:
    """One byte for each count, and eight more for those of 255 and above."""
    return np.minimum(counts, 255).astype(np.uint8).tobytes(), counts[counts >= 255].astype(np.int64).tobytes()


def unpack_counts(small: bytes, large: bytes) -> np.ndarray:
    counts = np.frombuffer(small, np.uint8).astype(np.int64)
    counts[counts == 255] = np.frombuffer(large, np.int64)
    return counts


def automaton_scores(group: TokenizedGroup, totals: np.ndarray, types: int, tokens: int,
                     bigram_weight: float) -> list[float]:
    """The log10 probability of each text of the group.

    A word pair has probability ``w * pair / first + (1 - w) * P(word)`` for a
    first word that the corpus holds, and ``P(word)`` otherwise. ``P`` is the
    word's count plus a half over the sum of these for all known words and one
    unknown, so no unknown word is as likely as a known one.
    """
    single, double = totals[:group.words], totals[group.words:]
    root = (single + 0.5) / (tokens + 0.5 * (types + 1))
    held = double > 0
    first, second = group.pairs[held] >> 32, group.pairs[held] & 0xFFFFFFFF
    weight = np.log10(bigram_weight * double[held] / single[first] + (1 - bigram_weight) * root[second])
    arcs = dict(zip(group.pairs[held].tolist(), weight.tolist()))
    fail = np.where(single > 0, math.log10(1 - bigram_weight), 0.0).tolist()
    root = np.log10(root).tolist()
    scores = []
    for start, stop in zip(group.starts, [*group.starts[1:], len(group.tokens)]):
        state, total = 0, 0.0  # a text starts after an end sign, word 0
        for word in group.tokens[start:stop].tolist():
            arc = arcs.get(state << 32 | word)
            total += fail[state] + root[word] if arc is None else arc
            state = word
        scores.append(total)
    return scores


def score_texts(docs: DataFrame, trained_col: str, id_col: str = "doc_id", text_col: str = "text",
                bigram_weight: float = 0.3, group_bytes: int = 8 << 20) -> DataFrame:
    """``id_col, n_tokens, n_known, train_tokens, base_score, score`` for every row of ``docs``.

    The model learns from the rows whose ``trained_col`` is true. ``base_score``
    is that of single words with half a count added; ``score`` is the
    automaton's. A null text counts as empty and scores its end sign alone.
    Without training texts every word is unknown and costs nothing.
    """
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    groups = max(1, math.ceil(size / group_bytes))
    shards = math.ceil(groups / GROUPS_PER_SHARD)
    dealt = docs.select(
        F.pmod(F.xxhash64(id_col, text_col), F.lit(groups)).cast("int").alias("group"),
        F.col(id_col).alias("id"), F.col(text_col).alias("text"),
        F.coalesce(F.col(trained_col), F.lit(False)).alias("trained")
    ).repartition(groups, "group")  # as many tasks as groups, so that a task's share doesn't grow with the corpus

    def count(table: pa.Table) -> pa.Table:
        group = tokenize_group(as_bytes(table["text"].combine_chunks()))
        lengths = np.diff(np.append(group.starts, len(group.tokens)))
        trained = np.repeat(table["trained"].to_numpy(zero_copy_only=False), lengths)
        counts = np.concatenate([np.bincount(group.tokens[trained], minlength=group.words),
                                 np.bincount(group.pair_of_token[trained], minlength=len(group.pairs))])[group.order]
        keys = group.keys[group.order]
        shard = ((keys >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)
        cuts = np.append(np.flatnonzero(np.diff(shard, prepend=-1)), len(keys))
        small, large = zip(*(pack_counts(counts[a:b]) for a, b in zip(cuts, cuts[1:])))
        return pa.table({
            "shard": pa.array(shard[cuts[:-1]], pa.int32()),
            "group": pa.array([table["group"][0].as_py()] * len(small), pa.int32()),
            "keys": pa.array([keys[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()),
            "small": pa.array(small, pa.binary()), "large": pa.array(large, pa.binary())})

    def add_up(table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(k, np.uint64) for k in table["keys"].to_pylist()]
        counts = np.concatenate([unpack_counts(*x) for x in zip(table["small"].to_pylist(), table["large"].to_pylist())])
        keys, at = np.unique(np.concatenate(parts), return_inverse=True)
        totals = np.zeros(len(keys), np.int64)
        np.add.at(totals, at, counts)
        word = keys & np.uint64(1) == 0
        cuts = np.cumsum([0, *map(len, parts)])
        small, large = zip(*(pack_counts(totals[at[a:b]]) for a, b in zip(cuts, cuts[1:])))
        once = np.zeros((2, len(parts)), np.int64)
        once[:, 0] = (totals[word] > 0).sum(), totals[word].sum()
        return pa.table({"shard": table["shard"], "group": table["group"], "small": pa.array(small, pa.binary()),
                         "large": pa.array(large, pa.binary()), "types": once[0], "tokens": once[1]})

    totals = dealt.groupBy("group").applyInArrow(
        count, "shard int, group int, keys binary, small binary, large binary"
    ).repartition(shards, "shard").groupBy("shard").applyInArrow(
        add_up, "shard int, group int, small binary, large binary, types bigint, tokens bigint")
    corpus = totals.agg(F.sum("types").alias("types"), F.sum("tokens").alias("tokens"))
    answers = totals.select("group", "shard", "small", "large", corpus.select("types").scalar().alias("types"),
                            corpus.select("tokens").scalar().alias("tokens")).repartition(groups, "group")

    def score(texts: pa.Table, found: pa.Table) -> pa.Table:
        group = tokenize_group(as_bytes(texts["text"].combine_chunks()))
        found = found.sort_by("shard")
        totals = np.empty(len(group.keys), np.int64)
        totals[group.order] = np.concatenate(
            [unpack_counts(*x) for x in zip(found["small"].to_pylist(), found["large"].to_pylist())])
        types, tokens = found["types"][0].as_py(), found["tokens"][0].as_py()
        count = totals[:group.words][group.tokens]
        length = np.diff(np.append(group.starts, len(group.tokens)))
        base = np.add.reduceat(np.log10(count + 0.5), group.starts) - length * math.log10(tokens + 0.5 * (types + 1))
        return pa.table({
            "id": texts["id"], "n_tokens": length, "n_known": np.add.reduceat((count > 0).astype(np.int64), group.starts),
            "train_tokens": np.full(len(length), tokens), "base_score": base,
            "score": automaton_scores(group, totals, types, tokens, bigram_weight)})

    kind = docs.schema[id_col].dataType.simpleString()
    return dealt.groupBy("group").cogroup(answers.groupBy("group")).applyInArrow(
        score, f"id {kind}, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    ).withColumnRenamed("id", id_col)
