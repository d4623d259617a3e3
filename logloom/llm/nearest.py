"""Approximate nearest neighbours with learned partitions.

A bounded sample of the vectors is linked to its neighbours, and that graph is cut
into parts of equal size that separate few neighbours. A small classifier learns
which part a vector belongs to. It files every vector of the table, and sends each
query to the parts where its neighbours most probably are; within them all
candidates are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logloom.session import new_work_dir

#: Fewest sampled vectors for each part, so that its border can be learned.
LEARNED_FROM = 16
GRAPH_NEIGHBOURS = 10
#: Share of true neighbours in the parts searched, measured on the sample.
TARGET_RECALL = 0.94
#: Most vectors and queries that one task compares at a time.
BLOCK = 16_384
SEED = 11


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, sample_size: int = 8_000) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score``: each query's k nearest other rows.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` chooses its queries. The
    score is the inner product in double precision; ties go to the smaller id. Null,
    zero and non-finite vectors, those whose length is not the most common one, and rows
    without ``vec_id`` take no part. Ids should be unique: queries that share one get a
    ranking in common, and no row is a neighbour of its own id. Small tables have a single
    part, which makes the search exact; tables without usable vectors give no rows.

    ``sample_size`` bounds the sample that the parts are learned from, on the driver, and
    with it their number, a sixteenth of it. Every vector is filed and searched all the
    same. Beyond 60 million vectors, parts only get larger unless the sample grows as the
    root of their number does.
    """
    spark = vectors.sparkSession
    known = vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding"), is_query.alias("is_query")
    )
    sizes = known.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    length, total = sizes[0] if sizes else (0, 0)
    known = known.where(F.size("embedding") == length)
    place = F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) / 1_000_000
    sample = known.where(place < sample_size / max(total, 1)).select("embedding").toArrow().column("embedding")
    router = learn_parts(sample.combine_chunks().flatten().to_numpy().reshape(-1, max(length, 1)), count_parts(total, sample_size), k)

    def file_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                parts = router.ranked_parts(_matrix(batch.column("embedding")))
                searched = pa.FixedSizeListArray.from_arrays(pa.array(parts[:, : router.searched].ravel()), router.searched)
                columns = [*batch.columns, pa.array(parts[:, 0]), searched.cast(pa.list_(pa.int64()))]
                yield pa.record_batch(columns, ["vec_id", "embedding", "is_query", "part", "searched"])

    path = new_work_dir(spark, "parts")
    known.mapInArrow(file_vectors, "vec_id long, embedding array<double>, is_query boolean, part long, searched array<long>").write.parquet(path)
    filed = spark.read.parquet(path)
    queries = spark.read.parquet(path).where("is_query").select("vec_id", "embedding", F.explode("searched").alias("part"))
    pairs = _blocks(filed.select("vec_id", "embedding", "part"), queries)
    found = pairs[0].cogroup(pairs[1]).applyInArrow(
        lambda some, asking: _compare(some, asking, k), "query_id long, vec_id long, score double"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _blocks(filed: DataFrame, queries: DataFrame):
    """Group vectors and queries so that every pair within a part meets in one bounded group.

    A part with many vectors or queries is split; each block of one side is sent to all
    blocks of the other.
    """
    blocks = lambda rows, name: rows.groupBy("part").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))
    counts = F.broadcast(blocks(filed, "own").join(blocks(queries, "asking"), "part"))  # a row for each part
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.col(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    left = filed.join(counts, "part").select("vec_id", "embedding", "part", block("own").alias("a"), each("asking").alias("b"))
    right = queries.join(counts, "part").select("vec_id", "embedding", "part", each("own").alias("a"), block("asking").alias("b"))
    return left.groupBy("part", "a", "b"), right.groupBy("part", "a", "b")


def _compare(some: pa.Table, asking: pa.Table, k: int) -> pa.Table:
    """Each query's k best vectors of one block."""
    ids, vectors = some.column("vec_id").to_numpy(), _matrix(some.column("embedding").combine_chunks())
    found = []
    if len(ids):
        query_ids, queries = asking.column("vec_id").to_numpy(), _matrix(asking.column("embedding").combine_chunks())
        for start in range(0, len(queries), 128):
            scores = queries[start : start + 128] @ vectors.T
            scores[query_ids[start : start + 128, None] == ids] = -np.inf
            least = np.partition(scores, -min(k, len(ids)), axis=1)[:, -min(k, len(ids))]
            for row, query in enumerate(range(start, start + len(scores))):
                near = np.flatnonzero((scores[row] >= least[row] - 1e-9 * (1 + abs(least[row]))) & (scores[row] > -np.inf))
                exact = (vectors[near] * queries[query]).sum(axis=1)  # equal vectors get equal scores
                best = near[order := np.lexsort((ids[near], -exact))[:k]]
                found.append((np.full(len(best), query_ids[query]), ids[best], exact[order]))
    columns = [np.concatenate(c) for c in zip(*found)] if found else [np.array([], t) for t in (np.int64, np.int64, np.float64)]
    return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def count_parts(total: int, sample_size: int) -> int:
    """Parts for a table of this size: their number grows as the root of the rows, as far as they can be learned."""
    return max(1, min(sample_size // LEARNED_FROM, int(np.sqrt(total) / 16)))


@dataclass
class Router:
    """Ranks the parts for a vector, most probable first."""

    weights: np.ndarray
    searched: int

    def ranked_parts(self, vectors: np.ndarray) -> np.ndarray:
        return np.argsort(-_with_one(vectors) @ self.weights, axis=1, kind="stable")


def _with_one(vectors: np.ndarray) -> np.ndarray:
    return np.column_stack([vectors, np.ones(len(vectors))])


def learn_parts(sample: np.ndarray, n_parts: int, k: int) -> Router:
    """Cut the sample's neighbour graph, learn the cut, and see how many parts a search needs."""
    if n_parts == 1 or len(sample) <= n_parts:
        return Router(np.zeros((sample.shape[1] + 1, 1)), 1)
    near = _true_neighbours(sample, sample, GRAPH_NEIGHBOURS + 1)[:, 1:]
    router = Router(_classifier(sample, balanced_parts(sample, near, n_parts), n_parts), n_parts)
    probes = np.random.default_rng(SEED).permutation(len(sample))[:1000]
    ranked = router.ranked_parts(sample)
    home = ranked[_true_neighbours(sample[probes], sample, k + 1)[:, 1:], 0]
    rank = np.argsort(ranked[probes], axis=1)  # how early each part is searched
    needed = np.take_along_axis(rank, home, axis=1)
    recall = [(needed < searched).mean() for searched in range(1, n_parts + 1)]
    router.searched = 1 + int(np.argmax(np.array(recall) >= TARGET_RECALL))
    return router


def _true_neighbours(queries: np.ndarray, vectors: np.ndarray, k: int) -> np.ndarray:
    k = min(k, len(vectors))
    found = []
    for start in range(0, len(queries), 250):
        scores = queries[start : start + 250] @ vectors.T
        best = np.argpartition(-scores, k - 1, axis=1)[:, :k]
        order = np.argsort(-np.take_along_axis(scores, best, 1), axis=1)
        found.append(np.take_along_axis(best, order, 1))
    return np.concatenate(found)


def balanced_parts(sample: np.ndarray, near: np.ndarray, n_parts: int, rounds: int = 15) -> np.ndarray:
    """Parts of nearly equal size that hold most vectors together with their neighbours.

    Starting from the nearest of some random vectors, every vector moves to the part
    of most of its neighbours, those with the clearest majority first, as far as there
    is room.
    """
    rng = np.random.default_rng(SEED)
    centres = sample[rng.choice(len(sample), n_parts, replace=False)]
    parts = _fill(sample @ centres.T)
    sources = np.repeat(np.arange(len(sample)), near.shape[1])
    for _ in range(rounds):
        votes = np.zeros((len(sample), n_parts))
        np.add.at(votes, (sources, parts[near.ravel()]), 1)
        np.add.at(votes, (near.ravel(), parts[sources]), 1)
        centres = np.stack([sample[parts == p].mean(axis=0) for p in range(n_parts)])
        moved = _fill(votes + 1e-3 * sample @ centres.T)
        if (moved == parts).all():
            break
        parts = moved
    return parts


def _fill(affinity: np.ndarray) -> np.ndarray:
    """Give each row the column it likes best that still has room, the most decided rows first."""
    n, n_parts = affinity.shape
    room = np.full(n_parts, -(-n // n_parts))
    liked = np.argsort(-affinity, axis=1)
    top = np.take_along_axis(affinity, liked[:, :2], axis=1)
    parts = np.empty(n, np.int64)
    for row in np.argsort(top[:, 1] - top[:, 0]):
        parts[row] = next(p for p in liked[row] if room[p])
        room[parts[row]] -= 1
    return parts


def _classifier(sample: np.ndarray, parts: np.ndarray, n_parts: int, steps: int = 200) -> np.ndarray:
    """Multinomial logistic regression from a vector to its part."""
    x, wanted = _with_one(sample), np.eye(n_parts)[parts]
    weights, speed, size = (np.zeros((x.shape[1], n_parts)) for _ in range(3))
    for step in range(1, steps + 1):
        scores = x @ weights
        odds = np.exp(scores - scores.max(axis=1, keepdims=True))
        slope = x.T @ (odds / odds.sum(axis=1, keepdims=True) - wanted) / len(x) + 1e-5 * weights
        speed, size = 0.9 * speed + 0.1 * slope, 0.99 * size + 0.01 * slope**2
        weights = weights - 0.3 * (speed / (1 - 0.9**step)) / (np.sqrt(size / (1 - 0.99**step)) + 1e-8)
    return weights
