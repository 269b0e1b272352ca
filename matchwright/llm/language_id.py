"""Language identification by multilingual mixture inference.

Every language is a multinomial over hashed character trigrams, counted over
all training texts. A text is taken as a mixture of languages: each run of
letters was drawn from one of them, with unknown proportions. Expectation
maximisation estimates the proportions from the runs' trigram likelihoods. The
set of languages starts with the single best one and grows by the next largest
share for as long as the penalised likelihood (half the logarithm of the number
of runs for each further share) improves.

The model has ``buckets`` numbers for each language, whatever the size of the
corpus; counting sends one row per language, bucket and task to the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchwright.llm.texts import slices

UNDETERMINED = "und"
#: A run of letters counts as several words beyond this length, for scripts that write without spaces.
LONGEST_RUN = 24
ROUNDS = 12


@dataclass
class LanguageModel:
    """Log-probabilities of trigram buckets, one column per language in code point order."""

    languages: list[str]
    log_prob: np.ndarray


def letter_table() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def letter_grams(parts: list[str], letters: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of every letter its trigram's bucket; where the runs start among the letters; the part that each run is from.

    The trigram of a letter is the letter with its neighbours; anything but a letter counts as one boundary sign.
    """
    lowered = [p.lower() for p in parts]
    codes = np.frombuffer(("\n" + "\n".join(lowered) + "\n").encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = letters[codes]
    symbols = np.where(letter, codes, 0).astype(np.uint32)
    at = np.flatnonzero(letter)
    if not len(at):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    mixed = symbols[at - 1] * np.uint32(2654435761) ^ symbols[at] * np.uint32(2246822519) ^ symbols[at + 1] * np.uint32(3266489917)
    mixed ^= mixed >> np.uint32(15)
    first = np.ones(len(at), bool)
    first[1:] = at[1:] != at[:-1] + 1
    place = np.arange(len(at))
    since = place - np.maximum.accumulate(np.where(first, place, 0))
    starts = np.flatnonzero(since % LONGEST_RUN == 0)
    ends = np.cumsum([len(p) + 1 for p in lowered])
    return (mixed % np.uint32(buckets)).astype(np.int64), starts, np.searchsorted(ends, at[starts], "left")


def train_language_model(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                         buckets: int = 1 << 16) -> LanguageModel:
    """Count the trigrams of every text whose language is given; null texts and languages are left out."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = letter_table()
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            texts, langs = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for lang in set(langs):
                total = counts.setdefault(lang, np.zeros(buckets, np.int64))
                for _, parts in slices([t for t, code in zip(texts, langs) if code == lang]):
                    total += np.bincount(letter_grams(parts, letters, buckets)[0], minlength=buckets)
        for lang, total in counts.items():
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(seen), pa.string()), pa.array(seen), pa.array(total[seen])],
                ["lang", "bucket", "n"])

    given = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    table = given.mapInArrow(count, "lang string, bucket bigint, n bigint").groupBy("lang", "bucket").agg(
        F.sum("n").alias("n")).toArrow()
    names = table["lang"].to_pylist()
    languages = sorted(set(names))
    column = {lang: i for i, lang in enumerate(languages)}
    counts = np.full((buckets, len(languages)), 0.5)
    counts[table["bucket"].to_numpy(), [column[n] for n in names]] += table["n"].to_numpy()
    return LanguageModel(languages, np.log(counts / counts.sum(0)).astype(np.float32))


def _proportions(likelihood: np.ndarray, starts: np.ndarray, doc: np.ndarray, allowed: np.ndarray):
    """Mixture proportions of each text over its allowed languages, and the log-likelihood less the runs' scale."""
    share = allowed / allowed.sum(1, keepdims=True)
    length = np.diff(np.append(starts, len(doc)))[:, None]
    for _ in range(ROUNDS):
        joint = likelihood * share[doc]
        joint /= joint.sum(1, keepdims=True)
        share = np.add.reduceat(joint, starts, axis=0) / length
    return share, np.add.reduceat(np.log((likelihood * share[doc]).sum(1)), starts)


def infer_mixtures(runs: np.ndarray, doc: np.ndarray, texts: int) -> np.ndarray:
    """Language proportions of each text, zero outside the chosen set; all zero for a text without runs.

    ``runs`` holds the log-likelihood of every run under every language, ``doc`` the text of each, ascending.
    """
    out = np.zeros((texts, runs.shape[1]))
    if not len(runs):
        return out
    present, starts, doc = np.unique(doc, return_index=True, return_inverse=True)
    likelihood = np.exp(np.maximum(runs - runs.max(1, keepdims=True), -60)).astype(np.float64)
    penalty = 0.5 * np.log(np.diff(np.append(starts, len(doc))) + 1.0)
    full, best_possible = _proportions(likelihood, starts, doc, np.ones((len(present), runs.shape[1])))
    alone = np.add.reduceat(np.log(likelihood), starts, axis=0)
    order = np.argsort(-full, axis=1, kind="stable")
    order[:, 0], first = alone.argmax(1), order[:, 0].copy()
    rows = np.arange(len(present))
    for i in np.flatnonzero(order[:, 0] != first):
        order[i, 1:] = [k for k in np.argsort(-full[i], kind="stable") if k != order[i, 0]]
    chosen = np.zeros_like(full)
    chosen[rows, order[:, 0]] = 1
    reached = alone[rows, order[:, 0]]
    growing = best_possible - penalty > reached
    for size in range(2, runs.shape[1] + 1):
        if not growing.any():
            break
        live = np.flatnonzero(growing)
        own = growing[doc]
        renamed = np.cumsum(growing)[doc[own]] - 1
        allowed = np.zeros((len(live), runs.shape[1]))
        np.put_along_axis(allowed, order[live, :size], 1, axis=1)
        share, value = _proportions(likelihood[own], np.searchsorted(renamed, np.arange(len(live))), renamed, allowed)
        better = value - penalty[live] > reached[live]
        reached[live[better]] = value[better] - penalty[live[better]]
        chosen[live[better]] = share[better]
        growing[live[~better]] = False
    out[present] = chosen
    return out


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """``id_col, lang_pred, score, languages`` for every row of ``docs``.

    ``languages`` maps each language of the chosen set to its share of the
    text; ``lang_pred`` has the largest share (the first in code point order if
    equal) and ``score`` is that share. A null text, one without letters, or an
    untrained model gives ``und``, a score of 0 and an empty map.
    """
    languages, log_prob = model.languages, model.log_prob

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = letter_table()
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            shares = np.zeros((len(texts), max(1, len(languages))))
            held: list[tuple[np.ndarray, np.ndarray]] = []

            def settle():
                if held:
                    runs, doc = (np.concatenate(x) for x in zip(*held))
                    low = doc[0] if len(doc) else 0
                    found = infer_mixtures(runs, doc - low, (doc[-1] - low + 1) if len(doc) else 0)
                    shares[low:low + len(found)] += found
                    held.clear()

            last = -1
            for rows, parts in slices(texts) if languages else ():
                if rows[0] != last:  # else the last text goes on here
                    settle()
                grams, starts, part = letter_grams(parts, letters, len(log_prob))
                if len(starts):
                    held.append((np.add.reduceat(log_prob[grams], starts, axis=0), np.asarray(rows)[part]))
                last = rows[-1]
            settle()
            best, score = shares.argmax(1), shares.max(1)
            yield pa.RecordBatch.from_arrays([
                batch.column(0),
                pa.array([languages[b] if s > 0 else UNDETERMINED for b, s in zip(best, score)], pa.string()),
                pa.array(np.minimum(score, 1.0)),
                pa.array([[(languages[k], float(row[k])) for k in np.flatnonzero(row)] for row in shares],
                         pa.map_(pa.string(), pa.float64())),
            ], [id_col, "lang_pred", "score", "languages"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        predict, f"`{id_col}` {kind}, lang_pred string, score double, languages map<string,double>")
