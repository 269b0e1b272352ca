"""Jobs without reference SQL on the given tables, against brute force, held-out labels or their own laws."""

from __future__ import annotations

import bisect
import datetime as dt
import hashlib
import math
import re
from collections import Counter

import numpy as np
import pytest
from matchwright.operators import evaluation, quality
from matchwright.operators.brands import standard_spellings
from matchwright.plans import jobs
from matchwright.sources.store import Workspace
from tests.conftest import data_dir


def keyed(df, *names):
    return {tuple(r[n] for n in names) if len(names) > 1 else r[names[0]]: r for r in df.collect()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_indexed_and_approximate_matches_against_the_exact_ones(spark, scale):
    root = data_dir(scale)
    exact = keyed(jobs.best_matches(spark, root), "left_id")
    assert keyed(jobs.indexed_best_matches(spark, root), "left_id") == exact
    found = keyed(jobs.approximate_best_matches(spark, root), "left_id")
    assert found.keys() <= exact.keys()
    assert sum(exact[i].similarity == r.similarity for i, r in found.items()) >= 0.95 * len(exact)
    pairs = keyed(jobs.top_k_matches(spark, root, k=5), "left_id", "right_id")
    likely = keyed(jobs.approximate_top_k_candidates(spark, root, k=5), "left_id", "right_id")
    assert len(pairs.keys() & likely.keys()) >= 0.9 * len(pairs)
    assert max(Counter(left for left, _ in likely).values()) <= 5


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_candidate_changes_equal_two_full_searches(spark, tmp_path, scale):
    root, store = data_dir(scale), str(tmp_path / "store")
    since = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
    got = keyed(jobs.candidate_changes_after_reembedding(spark, root, since, k=3, store=store), "left_id", "right_id")
    earlier = str(tmp_path / "earlier")
    for name in ("left_vectors", "right_vectors", "match_settings"):
        table = spark.read.parquet(f"{root}/{name}.parquet")
        (table.where(table.embedded_at < since) if name == "right_vectors" else table).write.parquet(f"{earlier}/{name}.parquet")
    before, after = (keyed(jobs.top_k_matches(spark, folder, k=3), "left_id", "right_id") for folder in (earlier, root))
    ranks = lambda lists, pair: lists[pair]["rank"] if pair in lists else None
    assert {pair: (r.old_rank, r.new_rank) for pair, r in got.items()} == {
        pair: (ranks(before, pair), ranks(after, pair)) for pair in before.keys() | after.keys() if ranks(before, pair) != ranks(after, pair)}
    assert keyed(Workspace(spark, store).read("product_matches_top_k"), "left_id", "right_id").keys() == after.keys()
    assert jobs.candidate_changes_after_reembedding(spark, root, dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)).count() == 0
    with pytest.raises(ValueError):
        jobs.candidate_changes_after_reembedding(spark, root, None)


def test_changed_texts_are_embedded_and_others_looked_up(spark, tmp_path):
    root, store = data_dir("sf0.001"), str(tmp_path / "store")
    known = {r.clean_text for r in jobs.hashed_embeddings(spark, root).collect()}
    got = jobs.embed_changed_texts(spark, root, store).collect()
    assert all(r.embedded_now == (r.clean_text not in known) for r in got) and any(r.embedded_now for r in got)
    assert {r.product_id for r in got if r.side == "L"} == {r.id for r in jobs.apply_left_updates(spark, root).collect()}
    again = jobs.embed_changed_texts(spark, root, store).collect()
    assert sorted(r[:4] for r in again) == sorted(r[:4] for r in got) and not any(r.embedded_now for r in again)


def test_metric_intervals_equal_a_plain_bootstrap(spark):
    rng = np.random.default_rng(1)
    truth = {(int(a), int(b)) for a, b in rng.integers([0, 0], [150, 40], (200, 2))}
    pred = {(a, b if rng.random() < 0.6 else 99) for a, b in sorted(truth) if rng.random() < 0.7} | {(500 + i, 1) for i in range(20)}
    frame = lambda pairs: spark.createDataFrame(sorted(pairs), "left_id bigint, right_id bigint")
    got = keyed(evaluation.metric_intervals(frame(pred), frame(truth), seed=3), "metric")
    units = sorted({a for a, _ in truth | pred})
    table = np.array([[sum(p[0] == u for p in s) for s in (truth, pred, truth & pred)] for u in units])
    drawn = table[rng.integers(len(units), size=(4000, len(units)))]
    t, p, tp = drawn.sum(axis=1).T
    covered = ((drawn[:, :, 0] > 0) & (drawn[:, :, 1] > 0)).sum(1) / (drawn[:, :, 0] > 0).sum(1)
    for name, values in {"precision": tp / p, "recall": tp / t, "f1": 2 * tp / (t + p), "left_coverage": covered}.items():
        low, high = np.quantile(values, [0.025, 0.975])
        assert got[name].lower == pytest.approx(low, abs=0.1 * (high - low)) and got[name].upper == pytest.approx(high, abs=0.1 * (high - low))
        assert got[name].lower < got[name].value < got[name].upper
    assert keyed(evaluation.metric_intervals(frame(pred).repartition(5), frame(truth), seed=3), "metric") == got
    none = frame(pred).where("false")
    assert all(r[1:] == (None, None, None) for r in evaluation.metric_intervals(none, none).collect())
    assert [r[0] for r in evaluation.metric_intervals(none, frame(truth)).where("value IS NULL").collect()] == ["precision", "f1"]


def within_one(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced character turns one text into the other."""
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) <= 1 and a[i + (len(a) == len(b)):] == b[i + 1:]


def spelled(weights: dict[str, int]) -> dict[str, str]:
    better = {}
    for a, w in weights.items():
        others = [(-v, b) for b, v in weights.items() if v >= 10 * w and min(len(a), len(b)) >= 4 and within_one(a, b)]
        if others:
            better[a] = min(others)[1]
    follow = lambda a: follow(better[a]) if a in better else a
    return {a: follow(a) for a in weights}


def test_spellings_follow_slips_to_their_end(spark, tmp_path):
    made_up = {"norvell": 20_000, "norvel": 1500, "norve": 100, "norvi": 10, "nrvi": 1, "abc": 900, "abd": 1, "kazo": 50, "kaza": 50, "kazi": 5, "日本電気": 400, "日本電器": 3}
    keys = spark.createDataFrame(list(made_up.items()), "key string, weight bigint")
    got = {r.key: r.brand for r in standard_spellings(keys, Workspace(spark, str(tmp_path))).collect()}
    assert got == spelled(made_up) and got["nrvi"] == "norvell" and got["kazi"] == "kaza" and got["abd"] == "abd"


def test_drift_of_nothing(spark):
    empty = quality.value_summaries(spark.createDataFrame([], "name string, description string, price string"))
    assert all(r[2:] == (0, 0, None, None) for r in quality.summary_drift(empty, empty).collect())
