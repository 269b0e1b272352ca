"""Matching by model codes, against brute force on made-up listings."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from matchwright.operators.model_codes import closest_by_codes, model_codes
from matchwright.plans import jobs
from tests.conftest import data_dir


def test_codes_need_letters_digits_and_five_characters(spark):
    texts = ["norvell qx-4821 tv, qx4821 1080p", "--- a-1 12345 abcdef", "", "é-77x--9é", "é-77x--9a"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(model_codes("text")).collect()
    assert [r[0] for r in rows] == [["qx4821", "1080p"], [], [], [], ["77x9a"]]


@pytest.mark.parametrize("few, block", [(100, 16384), (0, 16384), (3, 7)])
def test_closest_by_codes_equals_brute_force(spark, few, block):
    rng = random.Random(5)

    def listings(n):
        rows = []
        for i in range(n):
            codes = rng.sample([f"abc{c}" for c in range(30)], rng.randrange(4)) + ["1080p"] * (rng.random() < 0.4)
            vector = None if rng.random() < 0.2 else rng.choice([[1.0, 0.0], [0.6, 0.8], [0.0, 2.0], [1.0, 1.0]])
            rows.append((i - 5, codes, vector))
        return rows

    left, right = listings(60), listings(50)

    def cosine(a, b):
        return None if a is None or b is None else round(sum(x * y for x, y in zip(a, b)) / (math.hypot(*a) * math.hypot(*b)), 9)

    expected = {}
    for i, codes, a in left:
        ranked = [(-len({*codes} & {*others}), -s if (s := cosine(a, b)) is not None else 2, j, s)
                  for j, others, b in right if {*codes} & {*others}]
        if ranked:
            expected[i] = min(ranked, key=lambda r: r[:3])[2:]
    frames = [spark.createDataFrame(rows, "product_id bigint, codes array<string>, embedding array<float>") for rows in (left, right)]
    got = closest_by_codes(*frames, few=few, rows_per_block=block).withColumn("similarity", F.round("similarity", 6)).collect()
    assert {r.left_id: (r.right_id, r.similarity) for r in got} == {
        i: (j, None if s is None else round(s, 6)) for i, (j, s) in expected.items()}
    assert len(got) == len(expected)
    assert closest_by_codes(frames[0].where("false"), frames[1], few).count() == 0


def test_layered_reports_cover_both_strategies(spark, tmp_path):
    root, store = data_dir("sf0.001"), str(tmp_path / "store")
    matches = jobs.layered_matches(spark, root, store=store).collect()
    again = jobs.layered_matches(spark, root, threshold=0.99, store=store).collect()
    assert {r.match_strategy for r in matches} == {"CODE_BASED", "EMBEDDING_BASED"}
    coded = [{r for r in rows if r.match_strategy == "CODE_BASED"} for rows in (matches, again)]
    assert coded[0] == coded[1] and len(again) < len(matches)
    truth = {tuple(r) for r in jobs.distinct_truth_pairs(spark, root).collect()}
    hits = len({(r.left_id, r.right_id) for r in matches} & truth)
    assert 2 * hits / (len(matches) + len(truth)) > jobs.match_f1(spark, root).first()[0]
