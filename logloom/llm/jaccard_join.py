"""Link documents whose sets of word n-grams are nearly equal.

Each document's n-grams are hashed into groups. Two sets that are similar enough
differ in fewer n-grams than there are groups, so at least one group holds the same
n-grams in both: documents meet in blocks that share a group. Within a block, the
counts per cell are points in a tree of rectangles. The sum of coordinate-wise minima
bounds how many n-grams two points, or everything below two nodes, can share; pairs
that stay are compared exactly.
"""

from __future__ import annotations

from functools import partial
from math import floor, log

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.llm.counts import cell_counts, enough, read_counts
from logloom.llm.linking import Method, linked_groups, mixed, text_key
from logloom.session import new_work_dir

FAN_OUT = 8
FEWEST_GROUPS = 16
MOST_KEYS = 64
SMALL_SET = 24


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, one row per document.

    Two documents are linked when their sets of distinct ``words``-word shingles share
    at least ``percent`` percent of their union; ``component_id`` is the smallest id
    reachable by links. A text with fewer words is one shingle. Null texts and texts
    without words have none and stay alone, as do rows without links; letters A to Z
    count as lower case. Repeated rows are copies of each other; rows without an id are linked
    with nothing.
    """
    component_id = F.coalesce("first.doc_id", "doc_id").alias("component_id")
    return linked_groups(docs, words, percent, jaccard_method(percent)).select("doc_id", F.col("n").alias("n_shingles"), component_id)


def drop_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The rows, with all their columns, but of each group of near copies only one.

    It has the group's smallest id. An id may stand at several rows: each text is judged
    by itself, and of rows with equal ids and texts any one is kept. Rows that
    :func:`similar_documents` links with nothing all stay.
    """
    spark = docs.sparkSession
    path = new_work_dir(spark, "copies")
    is_first = (F.col("doc_id") == F.col("first.doc_id")) & (F.col("text_key") == F.col("first.text_key"))
    rows = linked_groups(docs, words, percent, jaccard_method(percent)).where("first IS NOT NULL").select("doc_id", "text_key", is_first.alias("is_first"))
    counted = rows.groupBy("doc_id", "text_key", "is_first").agg(F.count("*").alias("n_rows"))
    counted.where("NOT is_first OR n_rows > 1").write.parquet(path)
    copies = spark.read.parquet(path)
    same = (docs["doc_id"].cast("long") == copies["doc_id"]) & (text_key(docs["text"]) == copies["text_key"])
    kept = docs.join(copies, same, "left_anti")
    if copies.where("is_first").isEmpty():  # saves a second look at all texts
        return kept
    return kept.union(docs.join(copies.where("is_first"), same, "left_semi").dropDuplicates(["doc_id", "text"]))


def jaccard_method(percent: int) -> Method:
    return Method(partial(_describe, percent=percent), partial(_compare, percent=percent), partial(_tree_leaves, percent=percent))


def group_keys(hashes: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which any two similar sets have one in common.

    Sizes fall into classes, each wider than the largest step between similar sets, so
    such sets lie in the same class or in neighbouring ones and meet under the higher.
    There, sets of ``size`` or less differ in at most ``(1 - similarity) / similarity *
    size`` shingles. With more groups than that, each group is the same in both sets with
    a probability above a third. So 64 groups are enough for large sets: that all of them
    differ has a probability below 1e-11. Empty groups say nothing and give no key; in
    small sets nearly every shingle has a group of its own, so that no link hangs on one.
    """
    if not len(hashes):
        return np.array([], np.int64)
    step = 100 / percent
    own = floor(log(len(hashes)) / log(step) + 1e-9)
    keys = []
    for size_class in (own, own + 1):
        largest = step ** (size_class + 1)
        differing = floor((100 - percent) / percent * largest + 1e-9)
        n_groups = 1 << 20 if largest < SMALL_SET else max(differing + 2, FEWEST_GROUPS)
        group = hashes % np.uint64(n_groups)
        chosen = slice(None) if largest < SMALL_SET else group < MOST_KEYS
        places, member = np.unique(group[chosen], return_inverse=True)
        sums = np.zeros(len(places), np.uint64)
        np.add.at(sums, member, mixed(hashes[chosen]))
        keys.append(mixed(sums + mixed(places + np.uint64(size_class << 32))))
    return np.concatenate(keys).view(np.int64)


def _describe(hashes: np.ndarray, percent: int) -> tuple[np.ndarray, bytes]:
    return group_keys(hashes, percent), cell_counts(hashes)


def _compare(points: np.ndarray, others: np.ndarray, n: np.ndarray, other_n: np.ndarray, percent: int) -> np.ndarray:
    counts, other_counts, sizes = read_counts(points), read_counts(others), n[:, None] + other_n
    shared = np.stack([np.minimum(row, other_counts).sum(axis=1, dtype=np.int64) for row in counts])
    return np.where(enough(shared, sizes, percent), shared / sizes, 0)


def _tree_leaves(points: np.ndarray, n: np.ndarray, starts: np.ndarray, percent: int) -> np.ndarray:
    """Pairs of leaves whose rectangles may hold similar sets, found from the root of the tree.

    A node keeps the largest count of each cell and the smallest set size below it.
    """
    if len(starts) == 1:
        return np.zeros((1, 2), np.int64)
    levels = [(np.maximum.reduceat(read_counts(points), starts), np.minimum.reduceat(n, starts))]
    while len(levels[-1][1]) > 1:
        heads = np.arange(0, len(levels[-1][1]), FAN_OUT)
        levels.append((np.maximum.reduceat(levels[-1][0], heads), np.minimum.reduceat(levels[-1][1], heads)))
    pairs, below = np.zeros((1, 2), np.int64), np.stack(np.indices((FAN_OUT, FAN_OUT)), axis=-1).reshape(-1, 2)
    for top, fewest in levels[-2::-1]:
        pairs = (pairs[:, None] * FAN_OUT + below).reshape(-1, 2)
        pairs = pairs[(pairs[:, 1] <= pairs[:, 0]) & (pairs[:, 0] < len(fewest))]
        shared = np.array([np.minimum(top[a], top[b]).sum(dtype=np.int64) for a, b in pairs])
        pairs = pairs[enough(shared, fewest[pairs].sum(axis=1), percent)]
    return pairs
