"""Operator tests on small rows built here, with awkward cases included."""

from __future__ import annotations

import datetime as dt
import hashlib
import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from matchwright.functions.text import canonical_text, canonical_text_raw, parse_price
from matchwright.functions.vectors import half_up_ratio
from matchwright.operators import approximate, evaluation, matching, quality, similarity
from matchwright.operators.embedding import HashingEncoder
from matchwright.plans import jobs
from matchwright.plans.context import MatchContext
from matchwright.sources.store import Workspace
from matchwright.sources.tables import split_conflicts

VEC = "product_id bigint, embedding array<float>"

RIGHT = [
    (101, [1.0, 0.0, 0.0, 0.0], "$1,199.00"),
    (102, [2.0, 0.0, 0.0, 0.0], "$5.00"),
    (103, [0.0, 1.0, 0.0, 0.0], "$50.00"),
    (104, [0.0, 0.0, 1.0, 0.0], "call"),
    (105, [0.0, 0.0, 0.0, 0.0], None),
]
LEFT = [
    (1, [1.0, 0.0, 0.0, 0.0], "$1,299.00"),
    (2, [0.0, 15.0, 0.0, 8.0], "$49.99"),
    (3, [0.0, 4.0, 0.0, 3.0], "50"),
    (4, [0.0, 0.0, 12.0, 5.0], "$10.00"),
    (5, [0.0, 0.0, 35.0, 12.0], None),
    (6, [3.0, 0.0, 0.0, 4.0], "$7.00"),
    (7, [0.0, 0.0, 0.0, 0.0], ""),
]
TRUTH = [(1, 101), (1, 102), (2, 103), (4, 104), (5, 105), (6, 101), (7, 105), (1, 101)]


@pytest.fixture(scope="module")
def hand(spark):
    left = spark.createDataFrame([(i, e) for i, e, _ in LEFT], VEC)
    right = spark.createDataFrame([(i, e) for i, e, _ in RIGHT], VEC)
    left_cat = spark.createDataFrame([(i, p) for i, _, p in LEFT], "id bigint, price string")
    right_cat = spark.createDataFrame([(i, p) for i, _, p in RIGHT], "id bigint, price string")
    truth = spark.createDataFrame(TRUTH, "left_id bigint, right_id bigint")
    top1 = similarity.top_k_candidates(left, right, 1, rows_per_block=2)
    return dict(left=left, right=right, left_cat=left_cat, right_cat=right_cat, truth=truth, top1=top1)


def test_best_matches_break_ties_and_respect_threshold(hand):
    best = {r.left_id: (r.right_id, r.similarity) for r in matching.best_from_candidates(hand["top1"], 0.8).collect()}
    assert best[1] == (101, 1.0)
    assert best[2][0] == 103 and math.isclose(best[2][1], 15 / 17)
    assert best[3][0] == 103 and math.isclose(best[3][1], 0.8)
    assert 6 not in best and 7 not in best
    assert sorted(best) == [1, 2, 3, 4, 5]


@pytest.mark.parametrize(
    "t, counts, ratios, max_k",
    [
        (0.5, (7, 6, 4, 2, 3), (0.6667, 0.5714, 0.6154, 0.8333), 3),
        (0.8, (7, 5, 3, 2, 4), (0.6, 0.4286, 0.5, 0.6667), 3),
        (0.9, (7, 3, 2, 1, 5), (0.6667, 0.2857, 0.4, 0.5), 2),
        (1.1, (7, 0, 0, 0, 7), (None, 0.0, None, 0.0), 0),
    ],
)
def test_metrics_at_thresholds(hand, t, counts, ratios, max_k):
    pred = hand["top1"].where(F.col("similarity") >= t)
    row = evaluation.matching_metrics(pred, hand["truth"], t).first()
    assert (row.total_ground_truth_pairs, row.total_predicted_pairs, row.true_positives,
            row.false_positives, row.false_negatives) == counts
    assert (row.precision, row.recall, row.f1, row.left_coverage) == ratios
    assert matching.top_k_bound(pred, 2).first().max_k == max_k


def test_metrics_with_no_truth(spark, hand):
    empty = spark.createDataFrame([], "left_id bigint, right_id bigint")
    row = evaluation.matching_metrics(hand["top1"].where("similarity >= 0.8"), empty, 0.8).first()
    assert (row.precision, row.recall, row.f1, row.left_coverage) == (0.0, None, None, None)


def test_top_k_sizes_and_clamp(hand):
    assert similarity.top_k_candidates(hand["left"], hand["right"], 2, rows_per_block=3).count() == 12
    assert similarity.top_k_candidates(hand["left"], hand["right"], 10, rows_per_block=3).count() == 24
    assert matching.clamp_k(None) == 1 and matching.clamp_k(0) == 1 and matching.clamp_k(float("nan")) == 1


def test_stored_matches_narrow_but_never_widen(hand):
    stored = matching.best_from_candidates(hand["top1"], 0.8)
    assert matching.grade_matches(stored, 0.9).count() == 3
    widened = matching.grade_matches(stored, 0.5).collect()
    assert len(widened) == 5 and {r.confidence_bucket for r in widened} == {"HIGH"}
    assert matching.best_from_candidates(hand["top1"], 0.5).count() == 6
    with pytest.raises(ValueError):
        matching.filter_matches(stored, float("nan"))
    with pytest.raises(ValueError):
        matching.grade_matches(stored, None)


def test_kernel_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    left = rng.integers(-2, 3, size=(40, 6)).astype(float)
    right = rng.integers(-2, 3, size=(37, 6)).astype(float)
    right[5] = right[9]  # a repeated listing: exact ties
    lf = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(left)], VEC)
    rf = spark.createDataFrame([(100 + j, v.tolist()) for j, v in enumerate(right)], VEC)
    expected = {}
    for i, a in enumerate(left):
        scored = []
        for j, b in enumerate(right):
            na, nb = math.sqrt(float(a @ a)), math.sqrt(float(b @ b))
            if na > 0 and nb > 0:
                scored.append((-(float(a @ b) / (na * nb)), 100 + j))
        for rank, (neg, rid) in enumerate(sorted(scored)[:3], start=1):
            expected[(i, rank)] = (rid, -neg)
    for block in (4, 16, 1000):
        got = {(r.left_id, r.rank): (r.right_id, r.similarity)
               for r in similarity.top_k_candidates(lf, rf, 3, rows_per_block=block).collect()}
        assert got.keys() == expected.keys()
        for key, (rid, sim) in expected.items():
            assert got[key][0] == rid and math.isclose(got[key][1], sim, rel_tol=1e-12)


def test_the_hashing_encoder_shuffles_nothing(spark):
    texts = spark.createDataFrame([(1, "Red red LAMP"), (2, None), (None, "lamp")], "product_id bigint, clean_text string")
    embedded = HashingEncoder(8).embed(texts, "clean_text", ["product_id"])
    assert "Exchange" not in embedded._jdf.queryExecution().executedPlan().toString()
    expected = [0.0] * 8
    for word in ("red", "red", "lamp"):
        value = int(hashlib.md5(word.encode()).hexdigest()[:8], 16)
        expected[value % 8] += 1 if value // 8 % 2 == 0 else -1
    assert {r.product_id: r.embedding for r in embedded.collect()} == {1: expected, 2: [0.0] * 8}


def test_a_cell_hands_over_all_pairs_piece_by_piece():
    vectors = np.random.default_rng(7).normal(size=(2500, 2))
    side = pa.table({"product_id": np.arange(2500), "embedding": pa.array(vectors.tolist(), pa.list_(pa.float64()))})
    sizes = [piece.num_rows for piece in similarity._cell_function("all", 1, None, False)(side, side)]
    assert sum(sizes) == 2500 ** 2 and max(sizes) <= similarity.SCORES_AT_ONCE


def test_rows_are_shuffled_once_however_many_blocks_they_meet(spark):
    sides = [spark.range(60).select(F.col("id").alias("product_id"), F.array(F.lit(1.0), F.col("id") * 1.0).alias("embedding"))] * 2
    few, many = (similarity.all_pair_scores(*sides, rows_per_block=rows) for rows in (60, 4))
    assert few.count() == many.count() == 3600
    plan = many._jdf.queryExecution().optimizedPlan().toString()
    assert "Join Cross" in plan and "Generate" not in plan  # blocks meet in a cross join, not as copies of rows


def test_the_grid_hands_over_only_the_best_of_all_blocks(spark):
    side = spark.range(60).select(F.col("id").alias("product_id"), F.array(F.lit(1.0), F.col("id") * 1.0).alias("embedding"))
    found = similarity.score_grid(side, side, "top", k=2, rows_per_block=4).collect()
    assert len(found) == 120
    assert {r.left_id for r in found if r.left_id == r.right_id} == set(range(60))


def test_the_grid_shuffles_each_row_once(spark):
    left, right = (spark.range(n, numPartitions=3).select(F.col("id").alias("product_id"), F.array(F.lit(1.0), F.col("id") * 1.0).alias("embedding"))
                   for n in (50, 40))
    scored = similarity.score_grid(left, right, "all", rows_per_block=7)
    assert scored._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 2
    assert sorted((r.left_id, r.right_id) for r in scored.collect()) == [(a, b) for a in range(50) for b in range(40)]


@pytest.fixture
def stored(spark, tmp_path, monkeypatch):
    """Two catalogs with the same two products under ``tmp_path``; the tables that jobs store, by name."""
    names = {1: "red lamp", 2: "blue chair"}
    spark.createDataFrame([(i, n, None, None) for i, n in names.items()], "id bigint, name string, description string, price string").write.parquet(f"{tmp_path}/left_products.parquet")
    spark.createDataFrame([(i + 10, n, None, None, None) for i, n in names.items()],
                          "id bigint, name string, description string, manufacturer string, price string").write.parquet(f"{tmp_path}/right_products.parquet")
    spark.createDataFrame([(0.9, "m", 1)], "similarity_threshold double, default_model string, default_top_k bigint").write.parquet(f"{tmp_path}/match_settings.parquet")
    spark.createDataFrame([(1, 11)], "left_id bigint, right_id bigint").write.parquet(f"{tmp_path}/product_mapping.parquet")
    tables, write = {}, Workspace.write
    monkeypatch.setattr(Workspace, "write", lambda self, df, name: write(self, tables.setdefault(name, df), name))
    return tables


def test_embeddings_of_a_user_model_are_stored_without_their_texts(spark, tmp_path, stored):
    found = jobs.embed_with_user_model(spark, str(tmp_path)).collect()
    assert sorted((r.left_id, r.right_id) for r in found) == [(1, 11), (2, 12)]
    assert stored["user_embeddings_L"].columns == stored["user_embeddings_R"].columns == ["product_id", "embedding"]


def test_only_repeated_ids_are_grouped_when_a_catalog_is_cleaned(spark, tmp_path):
    rows = [(1, "a", None, "1"), (2, "b", None, "2"), (2, "b", None, "2"), (3, "c", None, "3"), (3, "c", None, "4"), (None, "d", None, "5"), (None, "d", None, "5")]
    for name, extra in (("left_products", ""), ("right_products", ", manufacturer string")):
        table = [(*r[:3], "m", r[3]) if extra else r for r in rows]
        spark.createDataFrame(table, f"id bigint, name string, description string{extra}, price string").write.parquet(f"{tmp_path}/{name}.parquet")
    ctx = MatchContext(spark, str(tmp_path))
    for side in "LR":
        assert sorted(r.name for r in ctx.clean_catalog(side).collect()) == ["a", "b", "d"]
        assert [(r.id, r.rows, r.distinct_rows) for r in ctx.conflicts(side).collect()] == [(3, 2, 2)]
        assert {r.id for r in ctx._summary(side).collect()} == {2, 3, None}


@pytest.mark.parametrize("block", [7, 1000])
def test_ties_and_mutual_best_equal_brute_force(spark, block):
    rng = np.random.default_rng(5)
    left, right = rng.integers(-1, 2, size=(30, 4)), rng.integers(-1, 2, size=(25, 4))  # small integers: many exact ties
    scores = {(i, 100 + j): float(a @ b) / (math.sqrt(a @ a) * math.sqrt(b @ b))
              for i, a in enumerate(left) for j, b in enumerate(right) if a.any() and b.any()}
    lf = spark.createDataFrame([(i, v.astype(float).tolist()) for i, v in enumerate(left)], VEC)
    rf = spark.createDataFrame([(100 + j, v.astype(float).tolist()) for j, v in enumerate(right)], VEC)
    best_right, best_left, tied = {}, {}, {}
    for (i, j), s in sorted(scores.items()):
        best_right[i] = max(best_right.get(i, (-2, 0)), (s, -j))
        best_left[j] = max(best_left.get(j, (-2, 0)), (s, -i))
    for (i, _), s in scores.items():
        tied[i] = tied.get(i, 0) + (s == best_right[i][0])
    ties = similarity.best_with_ties(lf, rf, rows_per_block=block).collect()
    assert {r.left_id: (r.right_id, r.tied) for r in ties} == {i: (-j, tied[i]) for i, (_, j) in best_right.items()}
    mutual = matching.mutual_best(similarity.best_of_both_sides(lf, rf, rows_per_block=block), 0.5).collect()
    assert {(r.left_id, r.right_id) for r in mutual} == {
        (i, -j) for i, (s, j) in best_right.items() if s >= 0.5 and best_left[-j][1] == -i}


def test_canonical_text_cases(spark):
    rows = [("Desk Lamp", "LED", "Acme"), ("Desk Lamp", None, "Acme"), (" Fan ", None, None), (None, None, None)]
    df = spark.createDataFrame(rows, "name string, description string, manufacturer string")
    out = df.select(canonical_text("name", "description", "manufacturer").alias("p1"),
                    canonical_text_raw("name", "manufacturer", "description").alias("p2")).collect()
    assert [r.p1 for r in out] == ["desk lamp led acme", "desk lamp  acme", "fan", ""]
    assert [r.p2 for r in out] == ["Desk Lamp Acme LED", "Desk Lamp Acme", " Fan ", ""]


def test_price_parsing(spark):
    cases = {"$1,299.00": 1299.0, " 12.5 ": 12.5, ".5": 0.5, "-5": -5.0, "1e3": 1000.0, "1,50": 150.0,
             None: None, "": None, "call": None, "€5": None, "12d": None, "1_000": None, "NaN": None,
             "inf": None, "USD 12.50": None}
    df = spark.createDataFrame([(k,) for k in cases], "price string")
    got = {r.price: r.v for r in df.select("price", parse_price("price").alias("v")).collect()}
    assert got == cases


def test_half_up_ratio(spark):
    df = spark.createDataFrame([(57, 800), (1, 3), (0, 0), (2, 3), (723, 800)], "n bigint, d bigint")
    got = [r[0] for r in df.select(half_up_ratio("n", "d")).collect()]
    assert got == [0.0713, 0.3333, None, 0.6667, 0.9038]


def test_constraints_and_conflicts(spark):
    rows = [(1, "a", None, "$1"), (1, "b", None, "$1"), (None, "c", None, None), (2, "x" * 501, None, None),
            (3, "d", None, "$2"), (3, "d", None, "$2")]
    df = spark.createDataFrame(rows, "id bigint, name string, description string, price string")
    got = {(r.rule, r.column_name): r.violations
           for r in quality.constraint_rules("t", df, ["id"], ["id"], {"name": 500, "price": 50}).collect()}
    assert got == {("primary_key", "id"): 2, ("not_null", "id"): 1, ("max_length", "name"): 1,
                   ("max_length", "price"): 0}
    clean, conflicts = split_conflicts(df, "id")
    assert sorted(r.id for r in clean.collect() if r.id is not None) == [2, 3]
    assert [(r.id, r.rows, r.distinct_rows) for r in conflicts.collect()] == [(1, 2, 2)]


def _ts(minutes):
    return dt.datetime(2026, 3, 1, 12, 0) + dt.timedelta(minutes=minutes)


# Made-up change feed: a late newer change, an overtaken older one, a redelivery,
# a changed_at tie, a bad op and a delete of an unknown id.
FEED = [
    (1, 10, "upsert", "n1", None, "$1", _ts(0), _ts(1)),
    (2, 10, " UPSERT ", "n2", "d", "$2", _ts(5), _ts(3000)),
    (3, 10, "upsert", "n3", None, None, _ts(2), _ts(4)),
    (3, 10, "upsert", "n3", None, None, _ts(2), _ts(4)),
    (4, 11, "delete", None, None, None, _ts(1), _ts(2)),
    (5, 12, "upsert", "a", None, None, _ts(1), _ts(2)),
    (6, 12, "upsert", "b", None, None, _ts(1), _ts(2)),
    (7, 13, "update", "z", None, None, _ts(1), _ts(2)),
    (8, 99, "delete", None, None, None, _ts(1), _ts(2)),
    (9, 10, "upsert", "late", None, None, _ts(3), _ts(4000)),
]
FEED_SCHEMA = ("change_id bigint, id bigint, op string, name string, description string, price string, "
               "changed_at timestamp, received_at timestamp")
SNAPSHOT = [(10, "old", None, "$9"), (11, "gone", None, None), (13, "keep", None, None)]
SNAP_SCHEMA = "id bigint, name string, description string, price string"
MERGED = {(10, "n2", "d", "$2"), (12, "b", None, None), (13, "keep", None, None)}


def test_hashing_encoder_runs_in_the_jvm(spark):
    df = spark.createDataFrame([(1, "bolt"), (2, ""), (3, "Bolt bolt NUT")], "product_id bigint, clean_text string")
    out = HashingEncoder().embed(df, "clean_text", ["product_id"])
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    vecs = {r.product_id: r.embedding for r in out.collect()}
    h = 2801698844
    assert vecs[1][h % 128] == (1.0 if (h // 128) % 2 == 0 else -1.0) and sum(map(abs, vecs[1])) == 1
    assert vecs[2] == [0.0] * 128
    assert vecs[3][h % 128] == 2 * vecs[1][h % 128]


def test_recall_by_band_counts_ties_and_pairs(spark):
    schema = "left_id bigint, right_id bigint, similarity double"
    exact = spark.createDataFrame([(1, 10, 0.95), (2, 20, 0.91), (3, 30, 0.55), (4, 40, 0.52)], schema)
    # Left 2's search found a different right product with the same score (a tie),
    # left 3's found a worse one, left 4's found nothing.
    found = spark.createDataFrame([(1, 10, 0.95), (2, 21, 0.91), (3, 31, 0.40)], schema)
    best = {(r.band_from, r.exact_rows, r.found_rows, r.recall)
            for r in evaluation.recall_by_band(exact, found, "best", by_pair=False).collect()}
    assert best == {(0.9, 2, 2, 1.0), (0.5, 2, 0, 0.0)}
    pairs = {(r.search, r.band_from, r.found_rows)
             for r in evaluation.recall_by_band(exact, found, "top_k", by_pair=True).collect()}
    assert pairs == {("top_k", 0.9, 1), ("top_k", 0.5, 0)}


def test_approximate_best_scores_every_pair_at_very_low_thresholds(spark):
    left = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0])], VEC)
    right = spark.createDataFrame([(7, [0.2, -1.0]), (8, [-1.0, 0.2])], VEC)
    assert {(r.left_id, r.right_id) for r in approximate.approximate_best(left, right, 0.1).collect()} == {(1, 7), (2, 8)}
