"""Pivot index, approximate search, candidate lists, stored embeddings and tables, on made-up rows against full searches."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from matchwright.operators import approximate, similarity
from matchwright.operators.embedding import HashingEncoder
from matchwright.sources.store import Workspace

VEC = "product_id bigint, embedding array<float>"


def clustered(seed: int, rows: int, centres: int = 12, dim: int = 8) -> np.ndarray:
    rng, spots = np.random.default_rng(seed), np.random.default_rng(0).standard_normal((centres, dim))
    return (spots[rng.integers(centres, size=rows)] + rng.standard_normal((rows, dim)) / 8).astype(np.float32)


def table(spark, vectors: np.ndarray, first: int = 0):
    return spark.createDataFrame([(first + i, v) for i, v in enumerate(vectors.tolist())], VEC)


def rows(df):
    return sorted(tuple(r) for r in df.select("left_id", "right_id", "similarity").collect())


@pytest.fixture(scope="module")
def sides(spark, tmp_path_factory):
    workspace = Workspace(spark, str(tmp_path_factory.mktemp("index")))
    right = clustered(2, 900)
    right[100:120] = right[5]  # copies, whose scores tie
    left = np.vstack([clustered(1, 500), right[:20] * 3])
    return workspace.write(table(spark, left), "left"), workspace.write(table(spark, right, 5000), "right"), workspace


def test_approximate_search_sends_each_vector_once(sides, capsys):
    left, right, workspace = sides
    found = approximate.approximate_top_k(left, right, 2, workspace=workspace)
    assert found.count() == 2 * left.count() and workspace.read("approximate_queries").count() == left.count()
    capsys.readouterr()
    found.explain()
    assert "Generate" not in capsys.readouterr().out  # a row for each group that a vector needs


def test_a_cell_leaves_out_what_cannot_be_among_the_best():
    ids, spots = np.arange(3), np.eye(3)
    side = lambda vectors: pa.table({"product_id": pa.array(range(len(vectors)), pa.int64()), "embedding": pa.array(vectors.tolist())})
    best = pa.table({"left_id": [0, 0, 1], "right_id": [7, 8, 7], "similarity": [0.9, 0.5, 0.4]})
    assert similarity.scores_to_reach(ids, best, 2).tolist() == [0.5, -np.inf, -np.inf]
    assert similarity.scores_to_reach(ids, best, 1, 0.45).tolist() == [0.9, 0.45, 0.45]
    cell = similarity._cell_function("top", 2, None, False)
    found = pa.concat_tables(cell(side(spots), side(spots), best))
    assert list(zip(found["left_id"].to_pylist(), found["right_id"].to_pylist())) == [(0, 0), (1, 1), (1, 0), (2, 2), (2, 0)]


class CountingEncoder(HashingEncoder):
    """Keeps the texts that it is asked to embed."""

    def __init__(self, name: str = "counting"):
        super().__init__(16)
        self.name, self.asked = name, []

    def embed(self, df, text_col="clean_text", key_cols=None):
        self.asked.append(sorted(r[0] for r in df.select(text_col).collect()))
        return super().embed(df, text_col, key_cols)


def test_a_stopped_write_leaves_the_stored_table_whole(spark, tmp_path, monkeypatch):
    store = str(tmp_path)
    Workspace(spark, store).write(spark.range(3), "t")
    workspace = Workspace(spark, store)
    with monkeypatch.context() as m:  # the write ends, but the driver is lost before the new version takes its place
        m.setattr(workspace, "versions", lambda name: (_ for _ in ()).throw(KeyboardInterrupt()))
        with pytest.raises(KeyboardInterrupt):
            workspace.write(spark.range(5), "t")
    failing = spark.range(5).selectExpr("if(id = 4, raise_error('stopped'), id) AS id")
    with pytest.raises(Exception, match="stopped"):
        workspace.write(failing, "t")
    assert Workspace(spark, store).read("t").count() == 3
    assert workspace.write(spark.range(5), "t").count() == 5 and workspace.write(spark.range(6), "t").count() == 6
    assert Workspace(spark, store).read("t").count() == 6 and spark.sql(f"SELECT id FROM {workspace.current_sql('t')}").count() == 6
    assert len(workspace.versions("t")) == 2  # the first is another workspace's, the second was this one's own
    assert not workspace.exists("absent")
