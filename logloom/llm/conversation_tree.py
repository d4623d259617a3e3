"""Count what conversations have in common, from their first turn on.

Conversations that begin with the same turns share a node of a tree. They are sorted by
their turns and cut into ranges, and each task packs its range into a double-array trie:
the child of node ``s`` under turn ``t`` is ``BASE[s] + t``, and is real if ``CHECK``
names ``s`` there. Only the paths to a range's first and last conversation can go on in
a neighbouring range. Each task finishes all its other nodes, and those paths, two for
each range, are merged at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.llm.linking import mixed
from logloom.session import new_work_dir

ENDS_PER_ROW = 4096
TRIES = 32  # places tried for a node with several children before it goes to the end

_NODE = "key long, parent long, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, chars long, ends_sha256 string"


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns, from the empty one at depth 0.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns are ordered by
    number, null first, equal numbers by role and text; null roles and texts are empty.
    Rows without ``conv_id`` are left out; repeated rows are turns of their own.
    ``conversations`` may name, by ``conv_id``, conversations that have no turns.

    ``n_convs`` conversations begin with a node's turns; ``conv_id`` is the smallest of
    them, and ``parent_conv_id`` the parent's (the root has none). ``n_children``,
    ``n_leaves`` (nodes without children in the subtree, the top included) and
    ``saved_tokens`` (characters of last turns that need not be read again, summed over
    the subtree) describe what lies below. ``ends_sha256`` is the digest of the sorted,
    comma-separated ids of the conversations that end there. No conversations, no rows.
    A task holds the turns of whole conversations, at 12 bytes each, and no texts.
    """
    spark = turns.sparkSession
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turn = F.struct("turn", role.alias("role"), F.xxhash64(role, text).alias("code"), F.length(text).alias("chars"))
    known = turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), turn.alias("turn"))
    if conversations is not None:
        bare = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), F.lit(None).alias("turn"))
        known = known.unionByName(bare)
    listed = known.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))  # nulls aren't collected
    path = new_work_dir(spark, "sequences")
    listed.select("conv_id", F.col("turns.code").alias("codes"), F.col("turns.chars").alias("chars")).write.parquet(path)
    ranges = spark.read.parquet(path).repartitionByRange("codes", "conv_id").sortWithinPartitions("codes", "conv_id")
    path = new_work_dir(spark, "nodes")
    ranges.mapInArrow(_nodes, f"{_NODE}, shared boolean, ends string").write.parquet(path)
    nodes = spark.read.parquet(path)

    in_order = nodes.where("ends IS NOT NULL").select("key", "conv_id", "ends").repartition("key").sortWithinPartitions("key", "conv_id")
    ends = in_order.mapInArrow(_digests, "key long, ends_sha256 string")
    # At most two paths of each range: few rows, however many conversations there are.
    shared = nodes.where("shared AND ends IS NULL").drop("shared", "ends", "ends_sha256").repartition(1).mapInArrow(_merged, _NODE)
    path = new_work_dir(spark, "shared-nodes")
    shared.drop("ends_sha256").join(ends, "key", "left").write.parquet(path)
    shared = spark.read.parquet(path)
    parents = F.broadcast(shared.select(F.col("key").alias("parent"), F.col("conv_id").alias("above")))
    own = nodes.where("NOT shared").join(parents, "parent", "left").withColumn("parent_conv_id", F.coalesce("above", "parent_conv_id"))
    none = F.sha2(F.lit(""), 256)
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    return own.select(*columns, "ends_sha256").unionByName(shared.select(*columns, F.coalesce("ends_sha256", none).alias("ends_sha256")))


def pack(parent: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``BASE``, ``CHECK`` and each node's slot, for nodes numbered parents first.

    ``label`` is the dense turn id that leads to a node; siblings follow each other in
    its order. The root is node 0 in slot 0.
    """
    n = len(parent)
    top, first, count = np.unique(parent[1:], return_index=True, return_counts=True)
    first += 1
    size = 2 * n + int(label.max(initial=0)) + 2
    owner, slot, base = np.full(size, -1), np.zeros(n, np.int64), np.zeros(n, np.int64)
    owner[0], start, end = 0, 1, 1
    several = np.flatnonzero(count > 1)
    for k in several[np.argsort(-count[several], kind="stable")]:
        children = np.arange(first[k], first[k] + count[k])
        steps = label[children] - label[children[0]]
        while start < end and owner[start] >= 0:
            start += 1
        free = start + np.flatnonzero(owner[start:end] < 0)[:TRIES]
        place = next((f for f in free if f + steps[-1] < len(owner) and (owner[f + steps] < 0).all()), end)
        if place + steps[-1] >= len(owner):
            owner = np.append(owner, np.full(place + steps[-1] + n, -1))
        owner[place + steps], slot[children] = top[k], place + steps
        base[top[k]] = place - label[children[0]]
        end = max(end, place + int(steps[-1]) + 1)
    single = np.flatnonzero(count == 1)
    owner = np.append(owner, np.full(len(single), -1))
    free = np.flatnonzero(owner < 0)[: len(single)]
    owner[free], slot[first[single]] = top[single], free
    base[top[single]] = free - label[first[single]]
    bases = np.zeros(len(owner), np.int64)
    bases[slot] = base
    return bases, np.where(owner < 0, -1, slot[owner]), slot


def walk(base: np.ndarray, check: np.ndarray, ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each depth, the sequences that get there and their slots."""
    at, slot, depth = np.arange(len(starts)), np.zeros(len(starts), np.int64), 0
    while len(at):
        yield at, slot
        longer = lengths[at] > depth
        at, slot = at[longer], slot[longer]
        after = base[slot] + ids[starts[at] + depth]
        inside = (after >= 0) & (after < len(check))
        real = inside & (check[np.where(inside, after, 0)] == slot) & (after != 0)
        at, slot, depth = at[real], after[real], depth + 1


def _numbered(ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Parent and label of every distinct prefix, depth by depth."""
    parents, labels, total, depth = [np.array([-1])], [np.array([0])], 1, 0
    at, node = np.flatnonzero(lengths), np.zeros(np.count_nonzero(lengths), np.int64)
    while len(at):
        pairs, place = np.unique(np.stack([node, ids[starts[at] + depth]], axis=1), axis=0, return_inverse=True)
        parents.append(pairs[:, 0])
        labels.append(pairs[:, 1])
        node, depth = total + place.ravel(), depth + 1
        total += len(pairs)
        longer = lengths[at] > depth
        at, node = at[longer], node[longer]
    return np.concatenate(parents), np.concatenate(labels)


def _nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All nodes of one range of sorted conversations, and who ends at the shared ones."""
    table = pa.Table.from_batches([b for b in batches if b.num_rows] or [pa.record_batch([[]], ["conv_id"])]).combine_chunks()
    if not table.num_rows:
        return
    conv = table.column("conv_id").to_numpy()
    lengths = np.nan_to_num(table.column("codes").combine_chunks().value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
    codes, chars = (table.column(c).combine_chunks().flatten().to_numpy().astype(np.int64) for c in ("codes", "chars"))
    starts = np.cumsum(lengths) - lengths
    turn_codes, ids = np.unique(codes, return_inverse=True)
    parent, label = _numbered(ids, starts, lengths)
    base, check, slot = pack(parent, label)
    node_at = np.full(len(check), -1)
    node_at[slot] = np.arange(len(slot))

    n = len(parent)
    n_convs, least, last_chars, depths = np.zeros(n, np.int64), np.full(n, np.iinfo(np.int64).max), np.zeros(n, np.int64), np.zeros(n, np.int64)
    last, shared, key = np.zeros(len(conv), np.int64), np.zeros(n, bool), np.zeros(n, np.uint64)
    for depth, (at, reached) in enumerate(walk(base, check, ids, starts, lengths)):
        node = node_at[reached]
        np.add.at(n_convs, node, 1)
        np.minimum.at(least, node, conv[at])
        last[at], depths[node] = node, depth
        shared[node[(at == 0) | (at == len(conv) - 1)]] = True
        if depth:
            last_chars[node] = chars[starts[at] + depth - 1]
            key[node] = mixed(mixed(key[parent[node]] + np.uint64(depth)) + codes[starts[at] + depth - 1].view(np.uint64))

    children = np.bincount(parent[1:][~shared[1:]], minlength=n)
    own_leaf = ~shared & (np.bincount(parent[1:], minlength=n) == 0)
    leaves, saved = own_leaf.astype(np.int64), np.where(shared, 0, (n_convs - 1) * last_chars)
    borders = np.flatnonzero(np.diff(depths)) + 1
    for low, high in reversed(list(zip(borders, [*borders[1:], n]))):  # deepest first
        np.add.at(leaves, parent[low:high], np.where(shared[low:high], 0, leaves[low:high]))
        np.add.at(saved, parent[low:high], np.where(shared[low:high], 0, saved[low:high]))

    by_end = np.argsort(last, kind="stable")
    by_end = by_end[np.lexsort((conv[by_end], last[by_end]))]
    bounds = np.searchsorted(last[by_end], np.arange(n + 1))
    digests, pieces = [], []
    for node, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
        if not shared[node]:
            digests.append(hashlib.sha256(",".join(map(str, conv[by_end[a:b]].tolist())).encode()).hexdigest())
            continue
        digests.append(None)
        for start in range(a, b, ENDS_PER_ROW):
            some = conv[by_end[start : min(b, start + ENDS_PER_ROW)]].tolist()
            pieces.append((key[node].astype(np.int64), some[0], ",".join(map(str, some))))
    above = np.maximum(parent, 0)
    made = pd.DataFrame({
        "key": key.view(np.int64), "parent": key[above].view(np.int64), "depth": depths, "conv_id": least, "parent_conv_id": least[above],
        "n_convs": n_convs, "n_children": children, "n_leaves": leaves, "saved_tokens": saved, "chars": last_chars,
        "ends_sha256": digests, "shared": shared,
    })
    fields = [(c, pa.int64()) for c in made.columns[:10]]
    schema = pa.schema([*fields, ("ends_sha256", pa.string()), ("shared", pa.bool_()), ("ends", pa.string())])
    yield from pa.Table.from_pandas(made.assign(ends=None), schema, preserve_index=False).to_batches()
    if pieces:
        known = dict(zip(("key", "conv_id", "ends"), zip(*pieces))) | {"shared": [True] * len(pieces)}
        yield pa.record_batch([pa.array(known.get(f.name, [None] * len(pieces)), f.type) for f in schema], schema=schema)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest each node's ids, read piece by piece in their order."""
    key, digest = None, None
    for batch in batches:
        done = []
        for k, ends in zip(batch.column("key").to_pylist(), batch.column("ends")):
            if k == key:
                digest.update(b",")
            else:
                if key is not None:
                    done.append((key, digest.hexdigest()))
                key, digest = k, hashlib.sha256()
            digest.update(ends.as_py().encode())
        if done:
            yield pa.record_batch([pa.array(c) for c in zip(*done)], ["key", "ends_sha256"])
    if key is not None:
        yield pa.record_batch([[key], [digest.hexdigest()]], ["key", "ends_sha256"])


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes that several ranges may share, with what lies below them added up."""
    rows = pa.Table.from_batches(b for b in batches) if (batches := list(batches)) else None
    if not rows:
        return
    sums = {c: "sum" for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")}
    nodes = rows.to_pandas().groupby("key").agg({"parent": "first", "depth": "first", "conv_id": "min", **sums, "chars": "first"})
    nodes = nodes.sort_values("depth")
    top = nodes["depth"] == 0
    nodes["n_children"] += nodes.loc[~top, "parent"].value_counts().reindex(nodes.index, fill_value=0)
    nodes["n_leaves"] += nodes["n_children"] == 0
    nodes["saved_tokens"] += (nodes["n_convs"] - 1) * nodes["chars"]
    for _, level in reversed(list(nodes[~top].groupby("depth").groups.items())):
        below = nodes.loc[level].groupby("parent")[["n_leaves", "saved_tokens"]].sum()
        nodes.loc[below.index, ["n_leaves", "saved_tokens"]] += below
    nodes["parent_conv_id"] = nodes["parent"].map(nodes["conv_id"]).where(~top).astype("Int64")
    nodes["ends_sha256"] = None
    fields = [(part.split()[0], pa.string() if part.endswith("string") else pa.int64()) for part in _NODE.split(", ")]
    yield from pa.Table.from_pandas(nodes.reset_index()[[name for name, _ in fields]], pa.schema(fields), preserve_index=False).to_batches()
