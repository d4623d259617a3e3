"""Near copies by a multi-index Hamming join of MinHash signatures.

A signature has 64 values, the lowest 16 bits of as many minima over a document's
shingles. Two similar sets differ in few of them; :func:`allowed_differences` is the
number that is exceeded for less than one pair in a million at the limit.

Signatures are cut into chunks. Among one chunk more than half of the allowed
differences, at least one has a single difference or none (the pigeonhole principle). So
every chunk is filed once for each value that may be wrong, with that value left out:
all pairs within the distance meet in a block. There the whole signatures are compared,
then upper bounds of what the sets share, and what remains is compared in full.
"""

from __future__ import annotations

from functools import cache, partial
from math import comb

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.llm.counts import cell_counts, enough, read_counts
from logloom.llm.linking import Method, all_leaves, linked_groups, mixed

VALUES = 64
RISK = 1e-6
_SLICE = 4096
_SEEDS = mixed(np.arange(1, VALUES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept``, one row per document.

    Documents are linked when their sets of distinct ``words``-word shingles share at
    least ``percent`` percent of their union. ``component_id`` is the smallest id
    reachable by links, and that document is the one to keep. A text with fewer words is
    one shingle; letters A to Z count as lower case. Null texts and texts without words
    have no shingles and are kept, as are rows without an id, whose component is null.
    Repeated rows are copies of each other and each marked by its id.
    """
    method = Method(partial(_describe, percent=percent), partial(_compare, percent=percent), all_leaves)
    component_id = F.coalesce("first.doc_id", "doc_id")
    kept = F.coalesce(component_id == F.col("doc_id"), F.lit(True)).alias("kept")
    return linked_groups(docs, words, percent, method).select(
        "doc_id", F.col("n").alias("n_shingles"), component_id.alias("component_id"), kept
    )


@cache
def allowed_differences(percent: int) -> int:
    """How many values of two signatures may differ when the sets are just similar enough."""
    differ, more = 1 - percent / 100, 1.0
    for count in range(VALUES + 1):
        more -= comb(VALUES, count) * differ**count * (1 - differ) ** (VALUES - count)
        if more < RISK:
            return count
    return VALUES


def signature(hashes: np.ndarray) -> np.ndarray:
    """The low bits of the smallest value under each of the hash functions."""
    lowest = np.full(VALUES, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(hashes), _SLICE):
        lowest = np.minimum(lowest, mixed(hashes[start : start + _SLICE] ^ _SEEDS[:, None]).min(axis=1))
    return lowest.astype("<u2")


def chunk_keys(values: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which two signatures within the allowed distance have one in common."""
    chunks = allowed_differences(percent) // 2 + 1
    width = VALUES // chunks
    placed = np.arange(chunks * width, dtype=np.uint64) << np.uint64(16) | values[: chunks * width]
    parts = mixed(mixed(placed + np.uint64(1))).reshape(chunks, width)
    left_out = np.arange(chunks * width, dtype=np.uint64).reshape(chunks, width)
    return mixed(parts.sum(axis=1, keepdims=True) - parts + left_out).ravel().view(np.int64)


def _describe(hashes: np.ndarray, percent: int) -> tuple[np.ndarray, bytes]:
    values = signature(hashes)
    return chunk_keys(values, percent), values.tobytes() + cell_counts(hashes)


def _compare(points: np.ndarray, others: np.ndarray, n: np.ndarray, other_n: np.ndarray, percent: int) -> np.ndarray:
    size = 2 * VALUES
    read = lambda some: np.frombuffer(b"".join(p[:size] for p in some), "<u2").reshape(-1, VALUES)
    equal = (read(points)[:, None] == read(others)).sum(axis=2)
    share = np.zeros(equal.shape)
    one, other = np.nonzero(equal >= VALUES - allowed_differences(percent))
    if len(one):
        counts, other_counts = (read_counts([p[size:] for p in some]) for some in (points, others))
        sizes = n[one] + other_n[other]
        shared = np.minimum(counts[one], other_counts[other]).sum(axis=1, dtype=np.int64)
        share[one, other] = np.where(enough(shared, sizes, percent), equal[one, other], 0)
    return share
