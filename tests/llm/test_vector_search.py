import numpy as np

from strata.llm import vector_search
from strata.llm.vector_search import nearest, usable_vectors

VECTORS = "vec_id long, embedding array<float>, score string"


def plain_nearest(rows, queries, k):
    out = []
    for q, v in queries:
        scored = sorted((-float(np.dot(np.array(v, "f4").astype("f8"), np.array(w, "f4").astype("f8"))), i) for i, w in rows if i != q)
        out += [(q, n + 1, i) for n, (_, i) in enumerate(scored[:k])]
    return out


def test_neighbours_are_found(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 700)
    monkeypatch.setattr(vector_search, "QUERY_ROWS", 40)
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(30, 32))
    rows = [(i, (centres[i % 30] + 0.4 * draw.normal(size=32)).astype("f4").tolist()) for i in range(2000)]
    vectors = usable_vectors(spark.createDataFrame([(*r, "own") for r in rows], VECTORS), "vec_id", "embedding")
    got = {(r["query_id"], r["vec_id"]) for r in nearest(vectors, vectors.where("vec_id % 20 = 0"), 20).collect()}
    expected = {(q, i) for q, _, i in plain_nearest(rows, rows[::20], 20)}
    assert len(got) == 2000 and len(got & expected) / len(expected) >= 0.9


def test_odd_vectors_and_ties(spark):
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [0.5, 0.5]), (4, [-1.0, 2.0])]
    odd = [(5, None), (6, [0.0, 0.0]), (7, [None, 1.0]), (8, [float("nan"), 1.0]), (9, [float("inf"), 1.0]), (10, []), (11, [1.0])]
    vectors = usable_vectors(spark.createDataFrame([(*r, "own") for r in rows + odd], VECTORS), "vec_id", "embedding")
    got = sorted((r["query_id"], r["rank"], r["vec_id"]) for r in nearest(vectors, vectors.where("vec_id in (0, 4)"), 3).collect())
    assert got == plain_nearest(rows, [rows[0], rows[4]], 3)
    none = usable_vectors(spark.createDataFrame([], VECTORS), "vec_id", "embedding")
    assert nearest(none, none, 3).count() == 0 == nearest(vectors, none, 3).count()


def test_rows_that_repeat_an_id(spark):
    rows = [(0, [1.0, 0.0]), (1, [3.0, 0.0]), (1, [2.0, 0.0]), (2, [1.0, 1.0])]
    vectors = usable_vectors(spark.createDataFrame([(*r, "own") for r in rows], VECTORS), "vec_id", "embedding")
    got = nearest(vectors, vectors.where("vec_id = 0"), 3).orderBy("rank").collect()
    assert [(r["vec_id"], r["score"]) for r in got] == [(1, 3.0), (1, 2.0), (2, 1.0)]
