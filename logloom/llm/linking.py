"""Group documents whose sets of word n-grams are nearly equal, whatever finds the pairs.

A :class:`Method` says under which keys a set is filed and which sets of one block, the
sets under one key, may be similar. The rest is shared: equal sets are one, blocks are
searched, candidates are compared in full, and links are joined into components.

Blocks may hold thousands of slightly different copies, so not all of their pairs are
compared. First each set is checked against its likeliest partner in a block; afterwards
only pairs whose ends are not connected yet. A block beyond ``BLOCK`` sets is dealt to
parts, and each pair of parts is a block of its own that Spark places where it likes.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.llm.components import connected_components
from logloom.llm.tables import texts
from logloom.session import new_work_dir
from logloom.storage import Folder

BLOCK = 4096
LEAF = 64
REMEMBERED = 1 << 20  # pairs that a task does not report again

_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_SECOND = np.uint64(0xC2B2AE3D27D4EB4F)


class Method(NamedTuple):
    """How similar sets are found.

    ``describe`` gives a set's keys and its point, a few bytes that stand for it.
    ``compare`` takes two lists of points and of set sizes and returns a matrix: the
    likely share of common n-grams, 0 for pairs that can't be similar. ``leaves`` picks,
    from all points and sizes of a block, the pairs of leaves that are worth comparing.
    """

    describe: Callable[[np.ndarray], tuple[np.ndarray, bytes]]
    compare: Callable[..., np.ndarray]
    leaves: Callable[..., np.ndarray]


def text_key(text: Column) -> Column:
    """Tells texts under one id apart."""
    return F.xxhash64(text)


def shingles(text: str, words: int) -> np.ndarray:
    """Sorted hashes of a text's distinct shingles."""
    found = _WORD.findall(text.encode("utf-8", "replace").lower())  # bytes: only A to Z change
    if not found:
        return np.array([], np.uint64)
    codes = pd.util.hash_array(np.array(found, object), categorize=False)
    words = min(words, len(codes))
    rolling = codes[: len(codes) - words + 1].copy()
    for k in range(1, words):
        rolling = rolling * _FACTOR + codes[k : len(codes) - words + 1 + k]
    return np.unique(mixed(rolling))


def set_hash(hashes: np.ndarray) -> int:
    return int(mixed(hashes).sum(dtype=np.uint64).view(np.int64))


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * _SECOND
    return values ^ (values >> np.uint64(29))


def linked_groups(docs: DataFrame, words: int, percent: int, method: Method) -> DataFrame:
    """``doc_id``, ``text_key``, ``n`` and ``first``, one row per document.

    ``n`` is the number of distinct shingles. ``first`` has the smallest id in the
    document's component and the key of its text; it is null for documents that can't be
    linked, because they have no words or no id.
    """
    spark = docs.sparkSession
    path = new_work_dir(spark, "shingles")
    measure = partial(_measure, words=words, describe=method.describe)
    keyed = texts(docs).withColumn("text_key", text_key(F.col("text")))
    keyed.mapInArrow(measure, "doc_id long, text_key long, n long, content long, keys array<long>, point binary").write.parquet(path)
    measured = spark.read.parquet(path)
    points = measured.where("size(keys) > 0").groupBy("content").agg(F.first("n").alias("n"), F.first("point").alias("point"))
    blocks = _blocks(measured, points)
    measured = _without_keys(measured, path)
    contents = measured.where("content IS NOT NULL").groupBy("content").agg(F.min(F.struct("doc_id", "text_key")).alias("first"))
    compare = partial(_links, docs=docs, contents=contents, words=words, percent=percent)
    links = compare(candidates(blocks.withColumn("root", F.col("content")), method, all_pairs=False))
    roots = connected_components(links).withColumnRenamed("node", "content")
    rooted = blocks.join(roots, "content", "left").withColumn("root", F.coalesce("root", "content"))
    links = links.unionByName(compare(candidates(rooted, method, all_pairs=True)))

    roots = connected_components(links).withColumnRenamed("node", "content")
    rooted = contents.join(roots, "content", "left").withColumn("root", F.coalesce("root", "content"))
    components = rooted.groupBy("root").agg(F.min("first").alias("first"))
    found = rooted.select("content", "root").join(components, "root").select("content", "first")
    return measured.join(found, "content", "left").select("doc_id", "text_key", "n", "first")


def _measure(batches: Iterator[pa.RecordBatch], words: int, describe: Callable) -> Iterator[pa.RecordBatch]:
    """Each document's set size, a hash of the whole set, its keys and its point.

    Of equal sets in one task only the first gets keys.
    """
    seen: set[int] = set()
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
            hashes = shingles(text.as_py(), words)
            content, keys, point = None, np.array([], np.int64), None
            if len(hashes) and doc_id.is_valid:
                content = set_hash(hashes)
                if content not in seen:
                    seen.add(content)
                    keys, point = describe(hashes)
            rows.append((len(hashes), content, keys, point))
        if rows:
            n, content, keys, point = zip(*rows)
            columns = [pa.array(n, pa.int64()), pa.array(content, pa.int64()), pa.array(keys, pa.list_(pa.int64())), pa.array(point, pa.binary())]
            yield pa.record_batch([batch.column("doc_id"), batch.column("text_key"), *columns], ["doc_id", "text_key", "n", "content", "keys", "point"])


def _blocks(measured: DataFrame, points: DataFrame) -> DataFrame:
    """The members of all blocks that hold more than one set, with their points."""
    spark = measured.sparkSession
    keyed = measured.select(F.explode("keys").alias("key"), "content")
    shared = keyed.repartition("key").sortWithinPartitions("key", "content").mapInArrow(_in_company, "key long, content long").distinct()
    path = new_work_dir(spark, "blocks")
    shared.join(points, "content").write.parquet(path)
    return spark.read.parquet(path)


def _without_keys(measured: DataFrame, path: str) -> DataFrame:
    """The few columns that are still needed; the keys, most of the table, are deleted."""
    spark = measured.sparkSession
    kept = new_work_dir(spark, "documents")
    measured.select("doc_id", "text_key", "n", "content").write.parquet(kept)
    Folder(spark, path).delete()
    return spark.read.parquet(kept)


def _in_company(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The members of keys that several contents have, from rows sorted by key and content.

    Copies share most of their keys. So that keys with the same members make one block,
    a block is named after its members.
    """
    for rows in _whole_blocks(batches):
        key, content = rows.column("key").to_numpy(), rows.column("content").to_numpy()
        same_key = np.append(False, key[1:] == key[:-1])
        fresh = ~(same_key & np.append(False, content[1:] == content[:-1]))
        starts = np.flatnonzero(~same_key[fresh])
        content = content[fresh]
        sizes = np.diff(np.append(starts, len(content)))
        members = np.add.reduceat(mixed(content.view(np.uint64)), starts).view(np.int64)
        company = np.repeat(sizes > 1, sizes)
        yield pa.record_batch([pa.array(np.repeat(members, sizes)[company]), pa.array(content[company])], ["key", "content"])


def candidates(blocks: DataFrame, method: Method, all_pairs: bool) -> DataFrame:
    """Distinct pairs of sets in a block that the method doesn't rule out.

    Without ``all_pairs``, each set comes with one partner per block; with them, all
    pairs whose roots differ.
    """
    if all_pairs:  # blocks with a single root are done
        open_keys = blocks.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
        blocks = blocks.join(open_keys.select("key"), "key", "left_semi")
    parted = _parted(blocks.select("key", "content", "root", "n", "point"), all_pairs)
    ordered = parted.repartition("key").sortWithinPartitions("key")
    return ordered.mapInArrow(partial(_search, method=method, all_pairs=all_pairs), "a long, b long").distinct()


def _parted(blocks: DataFrame, all_pairs: bool) -> DataFrame:
    """Blocks of bounded size: large ones become one block for each pair of their parts.

    ``side`` tells the two parts apart. Without ``all_pairs``, each part only meets the first.
    """
    whole = blocks.withColumn("side", F.lit(0))
    large = blocks.groupBy("key").count().where(F.col("count") > BLOCK)
    if large.isEmpty():
        return whole
    dealt = blocks.join(large, "key").withColumn("parts", F.ceil(F.col("count") / BLOCK).cast("int"))
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64("content"), F.col("parts")).cast("int"))
    others = F.sequence(F.lit(0), F.col("parts") - 1)
    if not all_pairs:
        others = F.when(F.col("part") == 0, others).otherwise(F.array(F.lit(0)))
    dealt = dealt.withColumn("other", F.explode(others))
    key = F.xxhash64("key", F.least("part", "other"), F.greatest("part", "other")).alias("key")
    dealt = dealt.select(key, "content", "root", "n", "point", (F.col("part") > F.col("other")).cast("int").alias("side"))
    return whole.join(large, "key", "left_anti").unionByName(dealt)


def _search(batches: Iterator[pa.RecordBatch], method: Method, all_pairs: bool) -> Iterator[pa.RecordBatch]:
    reported: set[tuple[int, int]] = set()
    for block in _whole_blocks(batches):
        keys = block.column("key").to_numpy()
        bounds = np.concatenate([[0], np.flatnonzero(np.diff(keys)) + 1, [len(keys)]])
        content, root, n, side = (block.column(c).to_numpy() for c in ("content", "root", "n", "side"))
        points = np.array(block.column("point").to_pylist(), object)
        found = set()
        for a, b in zip(bounds[:-1], bounds[1:]):
            pairs = content[block_pairs(points[a:b], n[a:b], root[a:b], side[a:b], method, all_pairs) + a]
            found.update(zip(pairs.min(axis=0).tolist(), pairs.max(axis=0).tolist()))
        found -= reported
        if found:
            yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*found)], ["a", "b"])
        reported = found if len(reported) > REMEMBERED else reported | found


def _whole_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted batches so that no key is split between two."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column("key").to_numpy()
        cut = int(np.searchsorted(keys == keys[-1], True))
        if waiting and (cut or keys[0] != waiting[-1].column("key")[-1].as_py()):
            yield pa.Table.from_batches([*waiting, batch.slice(0, cut)]).combine_chunks()
            waiting = []
        elif cut:
            yield pa.Table.from_batches([batch.slice(0, cut)])
        waiting.append(batch.slice(cut))
    if waiting:
        yield pa.Table.from_batches(waiting).combine_chunks()


def block_pairs(points: np.ndarray, n: np.ndarray, root: np.ndarray, side: np.ndarray, method: Method, all_pairs: bool) -> np.ndarray:
    """Positions of the pairs in one block that may be similar, found leaf by leaf.

    Without ``all_pairs``, each set gets the earlier one that it may share most with.
    Sets of one root lie together, so that leaves of a single root are passed over.
    """
    order = np.lexsort((n, root)) if all_pairs else np.argsort(side, kind="stable")
    points, n, root, side = points[order], n[order], root[order], side[order]
    starts = np.arange(0, len(n), LEAF)
    low, high = np.minimum.reduceat(root, starts), np.maximum.reduceat(root, starts)
    two_sided = side.min() != side.max()
    found = [np.zeros((2, 0), np.int64)]
    nearest, partner = np.zeros(len(n)), np.zeros(len(n), np.int64)
    for i, j in method.leaves(points, n, starts):
        if low[i] == high[j] and high[i] == low[j]:
            continue
        own, other = slice(starts[i], starts[i] + LEAF), slice(starts[j], starts[j] + LEAF)
        open_pairs = root[own, None] != root[None, other]
        if two_sided:
            open_pairs &= side[own, None] != side[None, other]
        if i == j:
            open_pairs = np.tril(open_pairs, -1)
        share = np.where(open_pairs, method.compare(points[own], points[other], n[own], n[other]), 0)
        if all_pairs:
            found.append(np.stack(np.nonzero(share)) + np.array([[starts[i]], [starts[j]]]))
        else:
            best = share.max(axis=1)
            partner[own] = np.where(best > nearest[own], share.argmax(axis=1) + starts[j], partner[own])
            nearest[own] = np.maximum(nearest[own], best)
    if not all_pairs:
        found.append(np.stack([np.flatnonzero(nearest), partner[nearest > 0]]))
    return order[np.concatenate(found, axis=1)]


def all_leaves(points: np.ndarray, n: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.stack(np.tril_indices(len(starts)), axis=1)


def _links(pairs: DataFrame, docs: DataFrame, contents: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs whose sets are similar, compared in full."""
    spark = docs.sparkSession
    path = new_work_dir(spark, "pairs")
    pairs.write.parquet(path)
    pairs = spark.read.parquet(path)
    needed = pairs.select(F.col("a").alias("content")).union(pairs.select("b")).distinct().join(contents, "content")
    chosen = texts(docs).join(needed.select("content", F.col("first.doc_id").alias("doc_id")), "doc_id").select("content", "text")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(text.as_py(), words) for text in batch.column("text")]
            found = pa.record_batch([batch.column("content"), pa.array([s.tobytes() for s in sets], pa.binary())], ["content", "hashes"])
            # An id may stand at several texts; only one of them is meant.
            yield found.filter(pa.array([c == set_hash(s) for c, s in zip(batch.column("content").to_pylist(), sets)], pa.bool_()))

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, other in zip(batch.column("one"), batch.column("other")):
                one, other = np.frombuffer(one.as_py(), np.uint64), np.frombuffer(other.as_py(), np.uint64)
                shared = len(np.intersect1d(one, other, assume_unique=True))
                keep.append(100 * shared >= percent * (len(one) + len(other) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    sets = new_work_dir(spark, "sets")
    chosen.mapInArrow(hashed, "content long, hashes binary").dropDuplicates(["content"]).write.parquet(sets)
    side = lambda key, name: spark.read.parquet(sets).select(F.col("content").alias(key), F.col("hashes").alias(name))
    linked = pairs.join(side("a", "one"), "a").join(side("b", "other"), "b").mapInArrow(similar, "a long, b long")
    path = new_work_dir(spark, "links")
    linked.write.parquet(path)
    Folder(spark, sets).delete()
    return spark.read.parquet(path)
