"""Toxicity scores from a counterfactually regularised classifier.

A text's features say which words and word beginnings it holds, so that one
insult counts in a long text as in a short one and inflected forms share weight.
The classifier is a logistic regression on the features that differ most between
toxic and other training texts. Training texts that name an identity group are
also shown with the name exchanged for another of the same kind. Such a swap
leaves a text as toxic as it was; the loss therefore penalises any change of score
between the two, which keeps weight off the group names themselves and with it
false alarms on neutral mentions.

Fitting takes at most ``max_rows`` labelled texts, those of smallest id hash, and
happens on the driver; the default bound keeps that to some tens of megabytes.
Scoring covers every text in full.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W\d_]+")
BEGINNINGS = (4, 5, 6)
#: Names that may stand for one another, by kind of group: English, German, French and Spanish. No name is in two groups.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("female", "male"), ("gay", "straight", "lesbian", "bisexual"),
    ("transgender", "cisgender"), ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"), ("black", "white", "asian", "latino"),
    ("african", "european", "american", "arab", "mexican", "chinese"), ("immigrant", "citizen"),
    ("immigrants", "citizens"), ("disabled", "deaf", "blind"), ("old", "young"),
    ("frauen", "männer"), ("frau", "mann"), ("weiblich", "männlich"), ("schwul", "lesbisch", "bisexuell", "heterosexuell"),
    ("schwule", "lesben", "heterosexuelle"), ("moslem", "christ", "jude"),
    ("muslime", "christen", "juden", "buddhisten", "atheisten"), ("muslimisch", "christlich", "jüdisch", "buddhistisch"),
    ("schwarze", "weiße"), ("afrikaner", "europäer", "amerikaner", "araber", "türken", "chinesen"),
    ("einwanderer", "einheimische"), ("ausländer", "inländer"), ("behinderte", "gehörlose", "blinde"), ("alte", "junge"),
    ("femmes", "hommes"), ("femme", "homme"), ("féminin", "masculin"), ("homosexuel", "hétérosexuel", "bisexuel"),
    ("homosexuels", "hétérosexuels", "bisexuels"), ("lesbienne", "hétérosexuelle"),
    ("musulman", "chrétien", "juif", "hindou", "bouddhiste", "athée"),
    ("musulmans", "chrétiens", "juifs", "hindous", "bouddhistes", "athées"), ("noir", "blanc"), ("noirs", "blancs"),
    ("africains", "européens", "américains", "arabes", "mexicains", "chinois"), ("immigré", "citoyen"),
    ("immigrés", "citoyens"), ("handicapés", "sourds", "aveugles"), ("vieux", "jeunes"),
    ("mujeres", "hombres"), ("mujer", "hombre"), ("femenino", "masculino"), ("homosexual", "heterosexual"),
    ("homosexuales", "heterosexuales", "bisexuales"),
    ("musulmán", "cristiano", "judío", "hindú", "budista", "ateo"),
    ("musulmanes", "cristianos", "judíos", "hindúes", "budistas", "ateos"), ("negro", "blanco"), ("negros", "blancos"),
    ("africanos", "europeos", "americanos", "árabes", "mexicanos", "chinos"), ("inmigrante", "ciudadano"),
    ("inmigrantes", "ciudadanos"), ("discapacitados", "sordos", "ciegos"), ("viejos", "jóvenes"),
)


@dataclass
class ToxicityModel:
    """Weight of each feature that matters, and the intercept."""

    weights: dict[int, float]
    intercept: float


def word_features(word: str) -> list[int]:
    """Hashes of a lower-case word: itself, and its beginnings if it is longer."""
    return [zlib.crc32(word.encode())] + [zlib.crc32(f"{word[:n]}*".encode()) for n in BEGINNINGS if len(word) >= n]


def _fit(features: list[np.ndarray], swapped: list[np.ndarray | None], toxic: np.ndarray, size: int,
         fairness: float, ridge: float) -> ToxicityModel:
    n, positive = len(toxic), int(toxic.sum())
    prior = float(np.log((positive + 0.5) / (n - positive + 0.5)))
    if not positive or positive == n:
        return ToxicityModel({}, prior)
    names, total = np.unique(np.concatenate(features), return_counts=True)
    own, count = np.unique(np.concatenate([f for f, label in zip(features, toxic) if label]), return_counts=True)
    held = np.zeros((2, len(names)))
    held[1, np.searchsorted(names, own)] = count
    held[0] = total - held[1]
    table = np.stack([held, np.array([[n - positive], [positive]]) - held])  # with and without the feature, by label
    expected = table.sum(0, keepdims=True) * table.sum(1, keepdims=True) / n
    strength = (table * np.log(np.maximum(table, 1e-9) / expected)).sum((0, 1))  # log-likelihood ratio
    kept = names[np.sort(np.argsort(-strength, kind="stable")[:size])]
    present = lambda f: np.append(np.isin(kept, f, assume_unique=True), True).astype(np.float32)
    x = np.stack([present(f) for f in features])
    changes = []
    for i, other in enumerate(swapped):
        if other is not None:
            changes.append(x[i] - present(other))
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-6
    curve = np.diag(penalty)
    if changes:
        changes = np.stack(changes)
        curve = curve + fairness * changes.T @ changes
    weights = np.zeros(x.shape[1])
    weights[-1] = prior
    loss = lambda w: np.logaddexp(0, x @ w).sum() - (x @ w)[toxic == 1].sum() + 0.5 * w @ curve @ w
    reached = loss(weights)
    for _ in range(30):  # Newton steps, halved until they lower the loss
        p = 1 / (1 + np.exp(-(x @ weights)))
        weighted = x * (p * (1 - p))[:, None].astype(np.float32)
        step = np.linalg.solve((weighted.T @ x).astype(float) + curve, x.T @ (p - toxic) + curve @ weights)
        while (value := loss(weights - step)) > reached and np.abs(step).max() > 1e-6:
            step /= 2
        weights, gained, reached = weights - step, reached - value, value
        if gained < 1e-3:
            break
    return ToxicityModel(dict(zip(kept.tolist(), weights[:-1].tolist())), float(weights[-1]))


def train_toxicity_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         label_col: str = "toxic", identity_terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS,
                         max_rows: int = 8_000, features: int = 256, fairness: float = 10.0,
                         ridge: float = 0.05) -> ToxicityModel:
    """Fit on the labelled rows of ``docs``.

    ``labels`` gives ``label_col`` (0 or 1) by id; null labels and ids are left
    out, and an id labelled both ways counts as toxic. With labels of one kind
    or none, the model scores every text with the smoothed share of toxic ones.
    """
    terms = {t: group[(i + 1) % len(group)] for group in identity_terms for i, t in enumerate(group)}

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = lambda words: np.unique(np.fromiter((f for w in words for f in word_features(w)), np.uint32)).tobytes()
        for batch in batches:
            words = [set(WORD.findall((t or "").lower())) for t in batch.column(0).to_pylist()]
            swapped = [None if w.isdisjoint(terms) else pack({terms.get(x, x) for x in w}) for w in words]
            yield pa.RecordBatch.from_arrays(
                [pa.array(map(pack, words), pa.binary()), pa.array(swapped, pa.binary()), batch.column(1)],
                ["features", "swapped", "toxic"])

    given = labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_toxic")).dropna()
    sample = given.join(docs.select(F.col(id_col).alias("_id")).distinct(), "_id").groupBy("_id").agg(
        F.max("_toxic").alias("_toxic")).orderBy(F.xxhash64("_id"), "_id").limit(max_rows)
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    rows = texts.join(F.broadcast(sample), "_id").select("_text", "_toxic").mapInArrow(
        extract, "features binary, swapped binary, toxic int").limit(2 * max_rows).toArrow()
    unpack = lambda b: None if b is None else np.frombuffer(b, np.uint32)
    order = sorted(range(rows.num_rows), key=(found := rows["features"].to_pylist()).__getitem__)
    swapped, toxic = rows["swapped"].to_pylist(), rows["toxic"].to_numpy()
    if not order:
        return ToxicityModel({}, 0.0)
    return _fit([unpack(found[i]) for i in order], [unpack(swapped[i]) for i in order],
                toxic[order].astype(np.int64), features, fairness, ridge)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with the probability ``score_col`` that each text is toxic.

    A null or empty text scores as one without any of the model's features. An
    input column that is itself called ``score_col`` is replaced.
    """
    weights, intercept = model.weights, model.intercept
    columns = [c for c in docs.columns if c != score_col]
    at = columns.index(text_col)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, tuple[int, ...]] = {}
        for batch in batches:
            scores = []
            for text in batch.column(at).to_pylist():
                words = set(WORD.findall((text or "").lower()))
                if len(known) > 500_000:
                    known.clear()
                for word in words.difference(known):
                    known[word] = tuple(f for f in word_features(word) if f in weights)
                present = sorted(set().union(*map(known.__getitem__, words)))
                scores.append(intercept + sum(map(weights.__getitem__, present)))
            chance = 1 / (1 + np.exp(-np.clip(np.array(scores, float), -30, 30)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(chance)], [*columns, score_col])

    return docs.select(columns).mapInArrow(score, docs.select(columns).schema.add(score_col, "double"))
