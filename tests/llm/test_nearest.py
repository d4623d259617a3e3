import numpy as np
from pyspark.sql import functions as F

from logloom.llm import nearest
from logloom.llm.nearest import balanced_parts, nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute_force(rows, queries, k):
    usable = {i: np.array(v, np.float32).astype(float) for i, v in rows if v and None not in v and np.isfinite(v).all() and np.any(v)}
    found = {}
    for q in queries:
        if q in usable:
            scores = sorted((-(usable[q] * v).sum(), i) for i, v in usable.items() if i != q)
            found[q] = [i for _, i in scores[:k]]
    return found


def search(spark, rows, step, k=20):
    table = spark.createDataFrame([(i, v, 0) for i, v in rows], SCHEMA)
    found = {}
    for r in nearest_neighbours(table, F.col("vec_id") % step == 0, k).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
        assert r.rank == len(found[r.query_id])
    return found


def test_small_tables_are_searched_exactly(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(size=8).tolist()) for i in range(200)]
    rows += [(200 + i, rows[7][1]) for i in range(30)]  # ties
    rows += [(300, None), (310, [0.0] * 8), (320, [float("nan")] * 8), (330, [None] * 8), (340, []), (None, rows[3][1]), (350, [1.0, 2.0])]
    assert search(spark, rows, 10) == brute_force([r for r in rows[:-1] if r[0] is not None], range(0, 400, 10), 20)


def test_fewer_candidates_than_asked_for(spark):
    rows = [(0, [1.0, 0.0]), (1, [0.5, 1.0]), (2, [2.0, 0.0])]
    assert search(spark, rows, 1) == {0: [2, 1], 1: [2, 0], 2: [0, 1]}
    assert search(spark, rows[:1], 1) == {}
    assert search(spark, [], 1) == {}


def test_recall_with_many_parts_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK", 300)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(40, 16))
    rows = [(i, (centres[rng.integers(40)] + 0.4 * rng.normal(size=16)).tolist()) for i in range(6000)]
    found, wanted = search(spark, rows, 50), brute_force(rows, range(0, 6000, 50), 20)
    assert np.mean([len(set(found[q]) & set(wanted[q])) / 20 for q in wanted]) > 0.9
    assert all(len(f) == 20 for f in found.values())


def test_clustered_vectors_need_few_parts():
    """The search is learned from some vectors and measured on others."""
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(200, 32))
    vectors = centres[rng.integers(200, size=12_000)] + 0.3 * rng.normal(size=(12_000, 32))
    router = nearest.learn_parts(vectors[:4000], 40, 20)
    assert router.searched <= 10
    home = router.ranked_parts(vectors)[:, 0]
    asked = np.arange(4000, 12_000, 40)
    near = nearest._true_neighbours(vectors[asked], vectors, 21)[:, 1:]
    searched = router.ranked_parts(vectors[asked])[:, : router.searched]
    assert (home[near][:, :, None] == searched[:, None]).any(axis=2).mean() > 0.9


def test_more_parts_need_a_larger_sample():
    assert [nearest.count_parts(n, 8000) for n in (0, 100_000, 10**12)] == [1, 19, 500]
    assert nearest.count_parts(10**12, 160_000) == 10_000


def test_parts_are_balanced():
    x = np.random.default_rng(3).normal(size=(1000, 8))
    sizes = np.bincount(balanced_parts(x, nearest._true_neighbours(x, x, 6)[:, 1:], 7))
    assert sizes.max() - sizes.min() <= 7
