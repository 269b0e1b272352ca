"""Lexical search, byte-pair encoding and whitening on small made-up rows, against brute force or the tokenizer itself."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from matchwright.llm import byte_pairs, lexical_search, whitening
from matchwright.llm.jobs import tokenizer_file

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def ranked_by_formula(docs, items, k=10):
    lower = lambda t: re.sub("[A-Z]+", lambda m: m[0].lower(), t or "")
    held = [(i, Counter(TERM.findall(lower(t)))) for i, t in docs]
    held = [(i, c) for i, c in held if c]
    number, length = len(held), sum(sum(c.values()) for _, c in held)
    having = Counter(t for _, c in held for t in c)
    result = []
    for item, text in items:
        scores = []
        for doc_id, counts in held:
            m = 100 - 75 + 75 * sum(counts.values()) * number // length
            score = sum(math.floor(1000 * math.log((2 * number + 2) / (2 * having[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 8 * m))
                        for t in TERM.findall(lower(text)))
            if score > 0:
                scores.append((-score, doc_id is None, doc_id))
        result += [(item, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return Counter(result)


@pytest.mark.parametrize("leaf, entries", [(64, 1 << 21), (3, 400)])
def test_search_equals_brute_force(spark, monkeypatch, leaf, entries):
    monkeypatch.setattr(lexical_search, "LEAF", leaf)
    monkeypatch.setattr(lexical_search, "TREE_ENTRIES", entries)
    rnd = random.Random(3)
    words = [f"w{int(30 * rnd.random() ** 3)}" for _ in range(200)] + ["Éa", "éa", "X1", "x1", "日本"]
    text = lambda n: "".join(w + rnd.choice([" ", "_", "-\t", "\n"]) for w in rnd.choices(words, k=n))
    # Made-up documents: copies, whose scores tie, nulls, blanks and a very long text.
    docs = [(i, text(rnd.randrange(1, 30))) for i in range(400)]
    docs += [(1000 + i, t) for i, (_, t) in enumerate(docs[:60])] + [(2000, None), (2001, "-- "), (2002, text(20_000)), (None, docs[0][1])]
    items = [(i, text(rnd.randrange(1, 12))) for i in range(25)] + [(25, None), (26, "absent"), (27, docs[5][1])]
    got = lexical_search.search_documents(
        spark.createDataFrame([(*d, 7) for d in docs], "doc_id bigint, text string, score int").repartition(3),
        spark.createDataFrame(items, "item_id bigint, text string"), block_chars=300)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert Counter(map(tuple, got.collect())) == ranked_by_formula(docs, items)


def test_search_of_nothing(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "a")], "item_id bigint, text string")
    assert lexical_search.search_documents(none, items).count() == 0
    assert lexical_search.search_documents(none, items.where("item_id > 1")).count() == 0


def test_balls_bound_their_vectors_and_are_skipped():
    rnd = np.random.default_rng(5)
    dense = np.zeros((600, 40), np.int64)
    for group in range(6):  # six groups that share no term
        dense[group * 100:(group + 1) * 100, group * 6:group * 6 + 6] = rnd.integers(1, 100, (100, 6))
    rows, places = np.nonzero(dense)
    tree = lexical_search.BallTree(np.searchsorted(rows, np.arange(600)), places, dense[rows, places], 40)
    item = np.zeros(40, np.int64)
    item[:4] = 1, 2, 1, 3
    bounds = tree.bounds(item[None].astype(float))[0]
    products = dense @ item
    opened = []
    for (low, high, child), bound in zip(tree.balls, bounds):
        assert products[tree.rows[low:high]].max() <= bound
        opened.append(not child and bound >= np.sort(products)[-10])
    assert sum(opened) < sum(not child for *_, child in tree.balls) / 2
    expected = sorted(((int(p), -i) for i, p in enumerate(products)), reverse=True)[:10]
    assert tree.best(item, bounds.tolist(), 10, 1) == expected


def test_encoding_equals_the_tokenizer(spark):
    from tokenizers import Tokenizer

    file, rnd = tokenizer_file("word_bpe_49k.json"), random.Random(1)
    tokenizer = Tokenizer.from_str(file)
    signs = [*"aabcdehinorst", "the", "ing", "É", "İ", "ß", "1", "'s", "'LL", "!", "=", "<|endoftext|>", "<|EndOfText|>", "日本", "́", "ᄀ", "ᅡ", "😀", "_", "\x1c", "\u0085"]
    text = lambda: "".join(rnd.choices(rnd.sample(signs, rnd.randrange(1, 8)) + [" "] * rnd.randrange(3), k=rnd.choice([3, 40, 300])))
    texts = [text() for _ in range(1500)] + [None, "", " \n", "thequickbrownfox" * 5000, "word " * 30_000]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, ids string")
    got = {r.doc_id: (r.n_tokens, r.ids, r.decoded) for r in byte_pairs.encode_documents(table, file).collect()}
    for i, t, _ in rows:
        ids = tokenizer.encode(t or "", add_special_tokens=False).ids
        assert got[i] == (len(ids), " ".join(map(str, ids)), tokenizer.decode(ids, skip_special_tokens=False))
    assert byte_pairs.encode_documents(table.limit(0), file).count() == 0


def test_joined_halves_equal_one_piece():
    encoder, rnd = byte_pairs.TreeEncoder(tokenizer_file("word_bpe_49k.json"), leaf=2), random.Random(2)
    for _ in range(2000):
        piece = "".join(rnd.choices(rnd.choice(["ab", "=-", "aeinrst", "thing"]), k=rnd.randrange(1, 90)))
        assert encoder.unsplit(piece) == encoder.ending.encode(piece, add_special_tokens=False).ids


def test_whitening(spark):
    rnd = np.random.default_rng(7)
    plain = rnd.standard_normal((300, 6)) @ rnd.standard_normal((6, 6)) / 4
    odd = [None, [], [1.0, None, 0.0, 0.0, 0.0, 0.0], [math.nan] + [0.0] * 5, [math.inf] + [0.0] * 5, [1e30] + [0.0] * 5, [1.0, 2.0]]
    rows = [(i, v) for i, v in enumerate([*plain.tolist(), plain[0].tolist(), *odd])] + [(None, plain[1].tolist())]
    table = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id bigint, embedding array<double>, n int")
    got = whitening.whiten_vectors(table, components=4).collect()
    x = np.floor(64 * plain).astype(np.int64) + 1_000_000
    distinct = np.unique(x, axis=0)
    n, mean = len(distinct), distinct.mean(0)
    values, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    assert len(got) == 4 * 302 and {r.n for r in got} == {n} and max(r.identity_error for r in got) < 1e-9
    for r in got:
        row = x[{None: 1, 300: 0}.get(r.vec_id, r.vec_id)]
        own = (row - mean) @ axes[:, -r.component] / math.sqrt(values[-r.component])
        assert abs(r.whitened) == pytest.approx(abs(own), abs=1e-8)
        assert r.explained == pytest.approx(values[-r.component] / values.sum())
        assert r.deviation == int(((n * row - distinct.sum(0)) ** 2).sum())
    for same in (table.where("vec_id = 0"), table.limit(0)):
        assert whitening.whiten_vectors(same).count() == 0


@pytest.mark.parametrize("spectrum", [[5, 4, 3, 2, 1], [3.0] * 30, [9, 9, 9, *[1.0] * 20], list(np.linspace(57, 67, 64)) + [105, 106], [0, 0, 0, 2]])
def test_contours_find_the_largest_eigenvalues(spectrum):
    turn, _ = np.linalg.qr(np.random.default_rng(2).standard_normal((len(spectrum),) * 2))
    matrix = turn * spectrum @ turn.T
    values, vectors = whitening.largest_eigenpairs((matrix + matrix.T) / 2, 16)
    assert np.allclose(values, [v for v in sorted(spectrum, reverse=True)[:16] if v])
    assert np.allclose(matrix @ vectors, vectors * values) and np.allclose(vectors.T @ vectors, np.eye(len(values)))
