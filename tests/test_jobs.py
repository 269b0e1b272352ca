"""Jobs without reference SQL, checked on the sf0.01 tables against brute force or totals."""

from __future__ import annotations

import datetime as dt

import pytest

from matchwright.operators import similarity
from matchwright.operators.embedding import nonzero
from matchwright.plans import jobs
from tests.conftest import data_dir


def test_duplicate_right_listings_match_union_find(spark):
    folder = data_dir("sf0.01")
    pairs = [(r.right_id, r.other_right_id) for r in jobs.right_self_matches(spark, folder).collect()]
    parent: dict[int, int] = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members: dict[int, list[int]] = {}
    for node in parent:
        members.setdefault(find(node), []).append(node)
    expected = {node: (min(group), len(group)) for group in members.values() for node in group}
    rows = jobs.duplicate_right_listings(spark, folder).collect()
    assert {r.right_id: (r.group_id, r.group_size) for r in rows} == expected
    assert all(r.min_price is None or r.min_price <= r.max_price for r in rows)


def test_approximate_recall_report_totals(spark):
    folder = data_dir("sf0.01")
    report = jobs.approximate_recall_report(spark, folder).collect()
    totals = {}
    for r in report:
        assert 0 <= r.found_rows <= r.exact_rows
        totals[r.search] = totals.get(r.search, 0) + r.exact_rows
    assert totals["best"] == jobs.top_k_matches(spark, folder).where("rank = 1").count()
    assert totals["top_k"] == jobs.top_k_matches(spark, folder).count()


def test_a_stored_threshold_takes_effect_without_rescoring(spark, tmp_path, monkeypatch):
    root, store = data_dir("sf0.001"), str(tmp_path / "store")
    before = jobs.best_matches(spark, root, store=store).count()
    monkeypatch.setattr(similarity, "top_k_candidates", lambda *a, **k: pytest.fail("scored again"))
    jobs.set_threshold(spark, root, threshold=0.95, store=store)
    rebuilt = jobs.rebuild_matches(spark, root, store=store)
    assert 0 < rebuilt.count() < before and rebuilt.where("similarity < 0.95").count() == 0
    jobs.set_top_k(spark, root, k=2, store=store)
    assert jobs.best_matches(spark, root, store=store).count() == rebuilt.count()  # the new k left the threshold alone
    monkeypatch.undo()
    assert jobs.best_matches(spark, root).count() == before  # without the store, the input's settings hold


def test_streamed_feed_in_a_folder_equals_the_batch_merge(spark, tmp_path):
    root = str(tmp_path / "tables")
    for name in ("left_products", "right_products", "left_updates"):
        table = spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet")
        table.repartition(3 if name == "left_updates" else 1).write.parquet(f"{root}/{name}.parquet")
    batch = jobs.apply_left_updates(spark, root).select("id", "name", "description", "price")
    streamed = jobs.left_updates_stream(spark, root, store=str(tmp_path / "store"))
    assert sorted(batch.collect(), key=str) == sorted(streamed.select(batch.columns).collect(), key=str)
    again = jobs.left_updates_stream(spark, root, store=str(tmp_path / "store"))
    assert again.count() == batch.count()
