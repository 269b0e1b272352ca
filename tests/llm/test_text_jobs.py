"""Every text job over one folder of small made-up tables: its columns, folds and digests."""

from __future__ import annotations

import hashlib
import random
import zlib

import numpy as np
import pytest

from matchwright.llm import jobs

COLUMNS = {
    "document_languages": ["doc_id", "held_out", "lang_pred", "score", "languages"],
    "document_log_probabilities": ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
    "packed_documents": ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"],
    "document_quality": ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "likelihood_ratio", "kept"],
    "near_duplicate_documents": ["doc_id", "fingerprint", "component_id"],
    "page_texts": ["page_id", "url", "text", "n_chars"],
    "document_toxicity": ["doc_id", "held_out", "score", "predicted"],
    "exact_duplicate_documents": ["doc_id", "keep_id", "group_size", "kept", "text_sha256"],
    "document_token_counts": ["doc_id", "n_bytes", "n_tokens", "over_limit"],
    "mixed_documents": ["doc_id", "size", "source_size", "target", "taken", "source", "copies"],
    "encoded_documents": ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
    "benchmark_search": ["item_id", "rank", "doc_id", "score"],
    "whitened_embeddings": ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    root, rnd = str(tmp_path_factory.mktemp("texts")), random.Random(1)
    words = {"en": "the cat sat on a mat and ran".split(), "de": "der Hund läuft über die Straße und ist müde".split()}
    texts = [(i, " ".join(rnd.choices(words[lang], k=rnd.randrange(12, 60))), lang, "ab"[i % 2]) for i, lang in enumerate(["en", "de"] * 40)]
    texts += [(80, None, None, None), (81, "", "en", "a"), (82, "word " * 2000, "en", "b"), (83, texts[0][1], "en", "b")]
    save = lambda name, rows, schema: spark.createDataFrame(rows, schema).repartition(2).write.parquet(f"{root}/{name}.parquet")
    save("documents", [(*t, len(t[1] or "")) for t in texts], "doc_id bigint, text string, lang string, source string, n_chars bigint")
    save("labels", [(i, int(i % 3 > 0), int(i % 5 == 0)) for i in range(60)], "doc_id bigint, quality int, toxic int")
    save("pages", [(1, "u", "<p>Text, é.</p>"), (2, None, None)], "page_id bigint, url string, html string")
    save("benchmark", [(1, "a cat"), (2, None)], "item_id bigint, text string")
    save("embeddings", [(i, v.tolist()) for i, v in enumerate(np.random.default_rng(1).standard_normal((50, 3)))], "vec_id bigint, embedding array<double>")
    return root, {t[0]: t[1] or "" for t in texts}


@pytest.mark.parametrize("name", COLUMNS)
def test_job(spark, tables, name):
    root, texts = tables
    got = getattr(jobs, name)(spark, root)
    assert got.columns == COLUMNS[name]
    rows = got.collect()
    if got.columns[0] == "doc_id":
        assert {r.doc_id for r in rows} == texts.keys()
    folds = {"document_languages": (4, 2), "document_log_probabilities": (5, 1), "document_toxicity": (5, 0)}
    if name in folds:
        parts, fold = folds[name]
        assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % parts == fold) for r in rows)
    if name == "document_toxicity":
        assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    elif name == "document_token_counts":
        assert all(r.n_bytes == len(texts[r.doc_id].encode()) and r.over_limit == (r.n_tokens > 1024) for r in rows)
        assert [r.doc_id for r in rows if r.over_limit] == [82]
    elif name == "near_duplicate_documents":
        assert {r.fingerprint for r in rows if r.doc_id in (80, 81)} == {"0" * 16} and all(len(r.fingerprint) == 16 for r in rows)
        assert {r.component_id for r in rows if r.doc_id in (0, 83)} == {0}
    elif name == "page_texts":
        assert sorted((r.page_id, r.text, r.n_chars) for r in rows) == [(1, "Text, é.", 8), (2, "", 0)]
    elif name in ("packed_documents", "encoded_documents"):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(jobs.tokenizer_file("word_bpe_49k.json"))
        for r in rows:
            ids = tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids
            if name == "packed_documents":
                piece = np.array([*ids, 2], "<u4")[r.start:r.start + r.length]
                assert r.ids_crc32 == zlib.crc32(piece.tobytes()) and r.doc_tokens == len(ids) + 1
            else:
                digests = [hashlib.sha256(t.encode()).hexdigest() for t in (" ".join(map(str, ids)), tokenizer.decode(ids, skip_special_tokens=False))]
                assert [r.ids_sha256, r.decoded_sha256] == digests
