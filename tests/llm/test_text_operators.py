"""The text operators on small made-up rows, against plain Python or exact round trips."""

from __future__ import annotations

import hashlib
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchwright.llm import (exact_dedup, html_extraction, language_id, lm_scoring, mixing, packing, quality, simhash,
                             token_counts, toxicity)
from matchwright.llm.jobs import tokenizer_file

SCHEMA = "doc_id bigint, text string, lang string, source string, size string, score string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Made-up documents: nulls in every column, repeated rows and ids, blank, accented and very long texts.
ROWS = [
    (1, "the cat sat on the mat", "en", "b", None, None), (2, "the  cat\tsat on the mat", "en", "a", None, None),
    (2, "the  cat\tsat on the mat", "en", "a", None, None), (3, None, "en", None, None, None),
    (4, "", None, "b", None, None), (5, " \n\t ", "en", "a", None, None), (None, "der Hund läuft über die Straße", "de", "c", None, None),
    (7, "le chien est très fatigué aujourd'hui", "fr", None, "x", "y"), (8, "It's 12 o'clock!\n\nIt's <|endoftext|> now 日本語", None, "a", "", ""),
    (2, "another text under a used id", "en", "b", None, None), (9, "word " * 30_000 + "end", "en", "c", None, None),
    (10, "the cat sat on the mat.", "en", "b", None, None),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_language_mixtures(spark, docs, empty):
    rnd = random.Random(1)
    words = {"en": "the cat dog runs over street and house was tired".split(),
             "de": "der Hund läuft über die Straße und das Haus war müde".split()}
    text = lambda lang, n: " ".join(rnd.choices(words[lang], k=n))
    rows = [(i, text(lang, 40), lang) for i, lang in enumerate(["en", "de"] * 20)]
    model = language_id.train_language_model(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    mixed = [(1, text("en", 30)), (2, text("de", 30)), (3, text("en", 60) + " " + text("de", 30)), (4, "12 + 3"), (5, None)]
    got = {r.doc_id: r for r in language_id.identify_languages(
        spark.createDataFrame(mixed, "doc_id bigint, text string"), model).collect()}
    assert [got[i].lang_pred for i in range(1, 6)] == ["en", "de", "en", "und", "und"]
    assert got[1].languages == {"en": 1.0} and got[4].score == 0
    assert got[3].languages["de"] == pytest.approx(1 / 3, abs=0.05)
    assert language_id.identify_languages(docs, model).count() == len(ROWS)
    untrained = language_id.train_language_model(empty)
    assert {r.lang_pred for r in language_id.identify_languages(docs, untrained).collect()} == {"und"}
    assert language_id.identify_languages(empty, model).count() == 0


def test_automaton_scores_equal_the_formula_in_any_grouping(docs, empty):
    trained = docs.withColumn("trained", F.col("doc_id") != 2)
    whole = sorted(lm_scoring.score_texts(trained, "trained").collect(), key=str)
    split = sorted(lm_scoring.score_texts(trained, "trained", group_bytes=20_000).collect(), key=str)
    assert [r[:4] for r in whole] == [r[:4] for r in split]
    assert np.allclose([r[4:] for r in whole], [r[4:] for r in split])
    tokens = lambda t: WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), t or "")) + ["\n"]
    learned = [tokens(r[1]) for r in ROWS if r[0] not in (2, None)]
    single, double = Counter(w for t in learned for w in t), Counter(p for t in learned for p in zip(["\n", *t], t))
    total, types = sum(single.values()), len(single)
    expected = 0.0
    for first, second in zip(["\n", *tokens(ROWS[1][1])], tokens(ROWS[1][1])):
        alone = (single[second] + 0.5) / (total + 0.5 * (types + 1))
        expected += np.log10(0.3 * double[first, second] / single[first] + 0.7 * alone if single[first] else alone)
    got = [r for r in whole if r.doc_id == 2 and r.n_known == 7]
    assert len(got) == 2 and got[0].score == pytest.approx(expected) and got[0].train_tokens == total
    base = lambda text: sum(np.log10((single[w] + 0.5) / (total + 0.5 * (types + 1))) for w in tokens(text))
    assert sorted(r.base_score for r in whole) == pytest.approx(sorted(base(r[1]) for r in ROWS))
    assert lm_scoring.score_texts(empty.withColumn("trained", F.lit(True)), "trained").count() == 0


def test_unknown_words_are_less_likely_than_any_known_one(spark):
    # Made-up texts; the model learns from the first two.
    rows = [(1, "the cat sat on the mat", True), (2, "a dog ran", True), (3, "mat dog cat", False), (4, "xq zv kj", False)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, trained boolean")
    got = {r.doc_id: r for r in lm_scoring.score_texts(table, "trained").collect()}
    assert got[4].n_known == 1 and got[4].score < got[3].score


def test_packing_round_trip(docs, empty):
    from tokenizers import Tokenizer

    file = tokenizer_file("word_bpe_49k.json")
    pieces = packing.pack_documents(docs.coalesce(1), file, capacity=64, batch_windows=16).collect()
    sequences: dict = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == sequences.get(p.sequence_id, 0) and len(p.ids) == 4 * p.length
        sequences[p.sequence_id] = p.offset + p.length
    assert max(sequences.values()) <= 64
    tokenizer = Tokenizer.from_str(file)
    for doc_id in (1, 3, 4, 7, 8, 9, None):
        own = b"".join(p.ids for p in sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.start))
        text = next(r[1] for r in ROWS if r[0] == doc_id) or ""
        assert np.frombuffer(own, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids + [2]
    assert packing.pack_documents(empty, file).count() == 0


def test_special_strings_count_by_case():
    from tokenizers import Tokenizer

    file = tokenizer_file("word_bpe_49k.json")
    text = "The END <|ENDOFTEXT|> Or<|EndOfText|>So <|endoftext|> THE<|endoftext|>End."
    tokenizer = packing.WordTokenizer(file)
    words = tokenizer.words(text.encode())
    tokenizer.learn([words])
    expected = Tokenizer.from_str(file).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(tokenizer.ids(words), "<u4").tolist() == expected


def test_word_ids_equal_the_tokenizer_on_odd_letters():
    from tokenizers import Tokenizer

    file, rnd = tokenizer_file("word_bpe_49k.json"), random.Random(2)
    tokenizer, whole = packing.WordTokenizer(file), Tokenizer.from_str(file)
    signs = [*"aAbcdeEinortß.,.,İÉÖµªʰǅ", "the", "ING", " ", " ", "̇", "́", "ᄀ", "ᅡ", "日", "1", "'s", "!", "<|endoftext|>", "ﬁ", "ŉ", "Å"]
    for text in ["BEYAZİ.", "İ,", *("".join(rnd.choices(signs, k=rnd.randrange(1, 14))) for _ in range(5000))]:
        words = tokenizer.words(text.encode())
        tokenizer.learn([words])
        assert np.frombuffer(tokenizer.ids(words), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("lengths", [[60] * 11, [33] * 40, [1] * 130, [64, 128, 1], [63, 63, 2]])
def test_windows_never_exceed_their_capacity(lengths):
    windows = packing.pack_lengths(lengths, 64)
    assert len(windows) == -(-sum(lengths) // 64) and all(0 < sum(n for *_, n in w) <= 64 for w in windows)
    cut = sorted(piece for w in windows for piece in w)
    assert [(doc, start + n) for doc, start, n in cut if start + n == lengths[doc]] == list(enumerate(lengths))
    assert all(a[0] != b[0] or a[1] + a[2] == b[1] for a, b in zip(cut, cut[1:]))


def test_differencing_balances_windows():
    lengths = [random.Random(4).randrange(1, 100) for _ in range(400)]
    sums = [sum(lengths[i] for i in items) for items in packing.difference(lengths, 10)]
    assert sum(sums) == sum(lengths) and max(sums) - min(sums) <= 2


def test_quality_figures_and_verdict(spark, docs, empty):
    def figures(text):
        words = WORD.findall(text or "")
        windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        under = {k for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for k in range(i, i + 5)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(under))

    rnd = random.Random(2)
    good = [" ".join(rnd.choices("calm plain words make good prose for any reader of this text".split(), k=12)) for _ in range(40)]
    bad = [" ".join(w + "$$" for w in t.split()) for t in good[:8]]
    texts = good + bad + ["a b c d e f a b c d e g h a b c d e", "x\nx\n \ny", None, "", "z " * 20]
    table = spark.createDataFrame([(i, t, i < 30) for i, t in enumerate(texts)], "doc_id bigint, text string, trusted boolean")
    got = {r.doc_id: r for r in quality.judge_quality(table, quality.ratio_weights(table, "trusted")).collect()}
    assert {i: tuple(r[1:6]) for i, r in got.items()} == {i: figures(t) for i, t in enumerate(texts)}
    assert [got[i].kept for i in range(48)] == [True] * 40 + [False] * 8
    none = quality.ratio_weights(docs.withColumn("trusted", F.lit(None).cast("boolean")), "trusted")
    assert {r.likelihood_ratio for r in quality.judge_quality(docs, none).collect()} == {0.0}
    assert quality.judge_quality(empty, none).count() == 0


def test_likelihood_ratio_equals_brute_force_and_minds_word_order(spark):
    rnd = random.Random(4)
    subjects, verbs, objects = "cats dogs birds".split(), "chase like watch".split(), "mice balls worms".split()
    good = [" ".join(w for _ in range(6) for w in (rnd.choice(subjects), rnd.choice(verbs), rnd.choice(objects))) for _ in range(30)]
    raw = [" ".join(rnd.sample(t.split(), 18)) for t in good]
    table = spark.createDataFrame([(i, t, i < 30) for i, t in enumerate(good + raw)], "doc_id bigint, text string, trusted boolean")
    got = {r.doc_id: r.likelihood_ratio for r in quality.judge_quality(table, quality.ratio_weights(table, "trusted")).collect()}

    def ngrams(text):
        words = text.split()
        return [*words, *(("ending", w[-2:]) for w in words), *zip(words, words[1:])]

    trusted, corpus = Counter(g for t in good for g in ngrams(t)), Counter(g for t in good + raw for g in ngrams(t))
    sums = [sum(c[g] + 0.5 for g in corpus) for c in (trusted, corpus)]
    weight = {g: np.log((trusted[g] + 0.5) / sums[0] / ((corpus[g] + 0.5) / sums[1])) for g in corpus}
    for i, text in enumerate(good + raw):
        assert got[i] == pytest.approx(np.mean([weight[g] for g in ngrams(text)]))
    assert all(got[i] > got[30 + i] for i in range(30))  # the same words in another order


def test_near_duplicate_groups_equal_all_pairs(spark, docs, empty):
    rnd = random.Random(6)
    centre = rnd.getrandbits(64)
    points = {centre ^ sum(1 << b for b in rnd.sample(range(64), rnd.randrange(5))) for _ in range(400)}
    points |= {rnd.getrandbits(64) for _ in range(400)} | {0, 7, 2**64 - 1}
    own = np.array(sorted(points), np.uint64)
    table = spark.createDataFrame([(int(p),) for p in own.view(np.int64)], "fingerprint bigint")

    def groups(links):
        parent = {int(p): int(p) for p in own.view(np.int64)}
        def root(x):
            while parent[x] != x:
                x = parent[x]
            return x
        for a, b in links:
            parent[root(a)] = root(b)
        found: dict = {}
        for p in parent:
            found.setdefault(root(p), set()).add(p)
        return sorted(map(sorted, found.values()))

    pairs = [(int(a.view(np.int64)), int(b.view(np.int64))) for a in own for b in own[np.bitwise_count(own ^ a) <= 3]]
    for cell_size in (4096, 30):  # the second cuts the crowded cells into blocks
        links = simhash.link_fingerprints(table, cell_size=cell_size).collect()
        assert groups([(r.a, r.b) for r in links]) == groups(pairs)
    found = simhash.near_duplicate_groups(docs)
    assert sorted({(r.doc_id, r.component_id) for r in found.collect() if r.doc_id in (1, 3, 4, 5)}) == [(1, 1), (3, 3), (4, 3), (5, 3)]
    assert found.count() == len(ROWS) and simhash.near_duplicate_groups(empty).count() == 0


def test_main_text(spark):
    article = "<p>Some prose, with commas. It runs on &amp; on for a while; then it ends.</p>"
    pages = [
        (1, f"<html><head><title>x</title></head><body><nav><a>Home</a></nav><article><h1>Head</h1>{article}<p>A <b>bo</b>ld end."
            "</article><div class='ad'>Buy this, now. Really, do.</div><footer>&copy; us</footer>", "u"),
        (2, f"<div id=menu><a>One</a></div><div class=story><h2>Head</h2>{article}<ul><li>item</ul></div>"
            "<section class='comments'><p>I disagree, totally, with all of this.</p></section>", "u"),
        (3, None, None), (4, "", "u"), (5, "plain  text", "u"), (6, "<script>var a='</p>';</script><!-- x -->", "u"),
    ]
    got = {r.page_id: r.text for r in html_extraction.extract_main_text(
        spark.createDataFrame(pages, "page_id bigint, html string, text string")).collect()}
    prose = "Some prose, with commas. It runs on & on for a while; then it ends."
    assert got == {1: f"Head {prose} A bold end.", 2: f"Head {prose} item", 3: "", 4: "", 5: "plain text", 6: ""}


@pytest.mark.parametrize("page", [
    "<html><body class='has-sidebar'>{}</body></html>",
    "<html class=no-sidebar><body class='single comments-open'>{}</body></html>",
    "<body><form id=form1 action='/'><div class=menu><a>Home</a></div>{}</form></body>",
    "<body><form>{}</form><form><p>Find a page, a shop.</p></form></body>",
    "<body><div class='page with-sidebar'><article>{}</article><div class=sidebar>Buy this, now.</div></div></body>",
    "<body><main class='has-sidebar'>{}</main><footer>us</footer></body>",
    "<head><title>x</title><body>{}",
    "<body><article>{}</article><div id=comments>" + "<p>I disagree, totally, with all of this.</p>" * 9 + "</div></body>",
    "<body><div class=story>{}</div><aside><article><p>Another story, in short.</p></article></aside></body>",
])
def test_wrappers_keep_their_article(page):
    prose = "Some prose, with commas. It runs on for a while; then it ends."
    assert html_extraction.main_text(page.format(f"<p>{prose}</p><p>{prose}</p>")) == f"{prose} {prose}"


@pytest.mark.parametrize("page", [
    "<article><svg-icon></svg-icon><template-x>{}</template-x></article>",
    "<body><p class=\"a\"\">{}",
    "<div><p title=it's>{}</div>",
    "<div><p title='a > b' data-x=\"it's\">{}</p></div><a href=\"unclosed",
    "<article>{}<div class=responses><p>I disagree, totally, with all of this.</p></div></article>",
    "<article>{}<div class=box>Buy now</div></article>",
    "<article><div class=content>{}</div><div class=box><a>Cheap flights</a></div></article>",
    "<script type='a>b'>var x = '<p>no, no.</p>'</script>{}",
])
def test_malformed_and_cluttered_pages_give_their_article(page):
    prose = "Some prose, with commas. It runs on for a while; then it ends."
    assert html_extraction.main_text(page.format(f"<p>{prose}</p><p>{prose}</p>")) == f"{prose} {prose}"


def test_headings_in_containers_stay():
    page = "<article><div class=entry-head><h1>Head</h1></div><div class=entry><p>Some prose, with commas. It runs on for a while.</p></div></article>"
    assert html_extraction.main_text(page) == "Head Some prose, with commas. It runs on for a while."


@pytest.mark.parametrize("part", ["<b>", "<a ", "<div class=x>", "<p><span>", "<li><b>", "</b>", "<a b=\"", "<script ", "<p>a, b.</p>"])
def test_time_grows_with_the_page(part):
    start = time.process_time()
    html_extraction.main_text(part * 100_000)
    assert time.process_time() - start < 20  # about a second; it took hours when every tag looked at all others


@pytest.mark.parametrize("insulted, other", [
    ("muslims", "christians"), ("muslime", "christen"), ("musulmans", "chrétiens"), ("musulmanes", "cristianos")])
def test_toxicity_ignores_swapped_groups(spark, docs, empty, insulted, other):
    names = [name for group in toxicity.IDENTITY_TERMS for name in group]
    assert len(names) == len(set(names))
    rnd = random.Random(8)
    plain = "some people went there today with their friends and then came home".split()
    # Made-up training rows in which one group is mostly named in insults.
    rows = [(i, " ".join(rnd.choices(plain, k=8) + (["awful", insulted] if i % 4 == 0 else [other] if i % 4 == 1 else [])),
             int(i % 4 == 0)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    gap = {}
    for fairness in (0.0, 50.0):
        model = toxicity.train_toxicity_model(table, table, fairness=fairness)
        asked = spark.createDataFrame([(1, f"people and {insulted}"), (2, f"people and {other}"), (3, "awful friends")], "doc_id bigint, text string")
        score = {r.doc_id: r.score for r in toxicity.score_toxicity(asked, model).collect()}
        gap[fairness] = score[1] - score[2]
    assert abs(gap[50.0]) < 0.05 < gap[0.0] and score[3] > 0.5 > score[1]
    scored = toxicity.score_toxicity(docs, model)
    assert scored.count() == len(ROWS) and scored.where("score is null").count() == 0
    untrained = toxicity.train_toxicity_model(docs, empty.withColumn("toxic", F.lit(1)))
    assert {r.score for r in toxicity.score_toxicity(docs, untrained).collect()} == {0.5}


def test_exact_duplicates_by_small_blocks(docs, empty):
    got = exact_dedup.exact_duplicates(docs, block_bytes=7).collect()
    clean = lambda t: re.sub(r"[\x20\x09-\x0D]+", " ", t or "")
    groups: dict = {}
    for doc_id, text, *_ in ROWS:
        groups.setdefault(hashlib.sha256(clean(text).encode()).hexdigest(), []).append(doc_id)
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == Counter(
        (i, min((x for x in ids if x is not None), default=None), len(ids), sha) for sha, ids in groups.items() for i in ids)
    assert sum(r.kept for r in got) == len(groups)
    assert exact_dedup.exact_duplicates(empty).count() == 0


def test_token_counts_equal_the_tokenizer(spark, docs, empty):
    from tokenizers import Tokenizer

    file = tokenizer_file("byte_bpe_50k.json")
    tokenizer, rnd = Tokenizer.from_str(file), random.Random(3)
    signs = [" ", "\n", "\t", "a", "the", "é", "1", "'s", "!", "\x1c", "\xa0", "\u0085", "<|endoftext|>", "日", "́"]
    rows = [(i, "".join(rnd.choices(signs, k=rnd.randrange(12)))) for i in range(2000)] + [(i, r[1]) for i, r in enumerate(ROWS, 2000)]
    got = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(
        spark.createDataFrame(rows, "doc_id bigint, text string"), file).collect()}
    assert got == {i: len(tokenizer.encode(t or "", add_special_tokens=False).ids) for i, t in rows}
    assert token_counts.count_tokens(empty, file).count() == 0


def test_mix_reaches_targets(spark, docs, empty):
    rnd = random.Random(5)
    rows = [(i, "w " * rnd.randrange(1, 20), rnd.choice("aaaaaabc") if i % 50 else None) for i in range(3000)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    got = mixing.mix_sources(table, range_rows=100).collect()
    size, target, taken = Counter(), {}, Counter()
    for r in got:
        size[r.source] += r["size"]
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert r.taken <= 3 * r["size"] and r.source_size > 0
    total = sum(size.values())
    assert target[None] == 3 * size[None] and target["c"] == pytest.approx(3 * size["c"])
    left = total - target[None] - target["c"]
    assert target["b"] == pytest.approx(min(3 * size["b"], left * 2 / 3)) and sum(target.values()) == pytest.approx(total)
    assert all(abs(taken[s] - target[s]) <= 20 for s in size)
    again = mixing.mix_sources(table.repartition(3), range_rows=1000).collect()
    assert Counter((r.doc_id, r.taken) for r in got) == Counter((r.doc_id, r.taken) for r in again)
    assert mixing.mix_sources(docs).count() == len(ROWS) and mixing.mix_sources(empty).count() == 0


def test_pipeline_keeps_clean_documents_once(spark, tmp_path):
    import corpus_pipeline

    rnd = random.Random(9)
    word = lambda: "".join(rnd.choices("abcdefghij", k=6))
    base = [" ".join(word() for _ in range(120)) for _ in range(40)]
    # Made-up rows: clean texts, a copy of each of the first ten, near-copies, insults, and rows with nulls.
    near = [" ".join(["changed", *t.split()[1:]]) for t in base[:5]]
    rows = [(i, t, "en", "s", len(t)) for i, t in enumerate(base + base[:10] + near + [f"{t} vilest" for t in base[:20]])]
    rows += [(200, None, None, None, None), (None, "odd " * 9, None, None, None), (1, base[1], "en", "s", 1)]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(
        str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, int(i >= 55)) for i in range(75)], "doc_id bigint, toxic int").write.parquet(
        str(tmp_path / "labels.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for (name, stage), left in zip(corpus_pipeline.STAGES[:3], (58, 42 + 5, None)):
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns
        kept.write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        assert left is None or docs.count() == left
    ids = Counter(r.doc_id for r in docs.collect())
    assert max(ids.values()) == 1 and set(range(40)) <= set(ids)
    assert corpus_pipeline.run(spark, str(tmp_path)).count() > 0
