"""Find every stretch of a text that repeats with a period, and collapse it.

A run is a stretch of words that equals itself shifted by its period and can't be made
longer. Any run of two periods or more covers a point of the grid 0, p, 2p, ... for its
period p, and the word there equals the one p further on. From such points the run is
measured in both directions by longest common extensions.

An extension compares a few words one by one. Within seven steps, both positions reach a
sampled one: samples lie where the position modulo 7 is 1, 2 or 4, whose differences
cover all residues. Only sampled suffixes are sorted, and the rest of the extension is
the smallest common prefix between their two ranks, read from a table of minima.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cached_property, partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from logloom.llm.tables import texts

CYCLE = 7
COVER = (1, 2, 4)
SHORTEST = 12
GRID = 1 << 22  # points looked at together

_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_STEPS = np.array([[next(s for s in range(CYCLE) if (i + s) % CYCLE in COVER and (j + s) % CYCLE in COVER) for j in range(CYCLE)] for i in range(CYCLE)])


def collapse_runs(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed``, one row per document.

    ``runs`` lists the start, length and smallest period, in words, of every run of at
    least ``shortest`` words and two periods, by start and period. ``collapsed`` has the
    words that no run repeats: of each run the first period stays. Null and empty texts
    have no runs and collapse to an empty text; repeated rows give equal rows.
    """
    schema = "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    return texts(docs).mapInArrow(partial(_collapse, shortest=shortest), schema)


def _collapse(batches: Iterator[pa.RecordBatch], shortest: int) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
    for batch in batches:
        bounds, runs, collapsed = [0], [np.zeros((0, 3), np.int64)], []
        for text in batch.column("text"):
            words = _WORD.findall(text.as_py())
            found = find_runs(pd.factorize(np.array(words, object))[0], shortest)
            if len(found):
                edges = np.zeros(len(words) + 1, np.int64)
                np.add.at(edges, found[:, 0] + found[:, 2], 1)
                np.add.at(edges, found[:, 0] + found[:, 1], -1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
            runs.append(found)
            bounds.append(bounds[-1] + len(found))
            collapsed.append(" ".join(words))
        parts = pa.StructArray.from_arrays([pa.array(c) for c in np.concatenate(runs).T], fields=list(kind.value_type))
        listed = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), parts).cast(kind)
        yield pa.record_batch([batch.column("doc_id"), listed, pa.array(collapsed, pa.string())], ["doc_id", "runs", "collapsed"])


def find_runs(codes: np.ndarray, shortest: int = SHORTEST) -> np.ndarray:
    """Start, length and smallest period of every run, by start and period."""
    n = len(codes)
    if n < shortest:
        return np.zeros((0, 3), np.int64)
    ahead, behind = Extensions(codes), Extensions(codes[::-1])
    found = [np.zeros((0, 3), np.int64)]
    for i, p in _equal_grid_points(codes):
        forward = ahead.common(i, i + p)
        backward = behind.common(n - i, n - i - p)
        length = forward + backward + p
        enough = length >= np.maximum(shortest, 2 * p)
        found.append(np.unique(np.stack([i - backward, length, p], axis=1)[enough], axis=0))
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # A run is also found under the multiples of its period.
    first = np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1))[: len(runs)]
    runs = runs[first]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _equal_grid_points(codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Grid points of all periods whose word is repeated one period later."""
    n, low = len(codes), 1
    while low <= n // 2:
        high = min(n // 2, low + max(1, GRID * low // n))
        periods = np.arange(low, high + 1)
        counts = (n - 1) // periods
        p = np.repeat(periods, counts)
        i = (np.arange(len(p)) - np.repeat(np.cumsum(counts) - counts, counts)) * p
        same = codes[i] == codes[i + p]
        yield i[same], p[same]
        low = high + 1


class Extensions:
    """How far a text goes on equally from two positions."""

    def __init__(self, codes: np.ndarray):
        self.n = len(codes)
        self.codes = np.concatenate([codes.astype(np.int64), np.full(2 * CYCLE, -1)])

    def common(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Lengths of the longest common extensions of different positions."""
        length, steps = np.zeros(len(i), np.int64), _STEPS[i % CYCLE, j % CYCLE]
        active = np.arange(len(i))
        for step in range(CYCLE):
            arrived = steps[active] == step
            if arrived.any():
                at = active[arrived]
                inside = np.maximum(i[at], j[at]) + step < self.n
                # Most end at the next word; only the others need the sorted suffixes.
                inside &= self.codes[np.minimum(i[at] + step, self.n)] == self.codes[np.minimum(j[at] + step, self.n)]
                at = at[inside]
                if len(at):
                    length[at] += self._sampled(i[at] + step, j[at] + step)
                active = active[~arrived]
            if not len(active):
                break
            one, other = i[active] + step, j[active] + step
            active = active[(np.maximum(one, other) < self.n) & (self.codes[np.minimum(one, self.n)] == self.codes[np.minimum(other, self.n)])]
            length[active] += 1
        return length

    def _sampled(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        rank, minima = self._suffixes
        low, high = np.minimum(rank[i], rank[j]), np.maximum(rank[i], rank[j])
        level = np.frexp((high - low).astype(float))[1] - 1
        return np.minimum(minima[level, low], minima[level, high - (1 << level)])

    @cached_property
    def _suffixes(self) -> tuple[np.ndarray, np.ndarray]:
        """Ranks of the sampled suffixes, and minima of neighbours' common prefixes.

        Sampled positions stay sampled after a cycle, so ranks by one cycle of words give
        ranks by two, four and so on. Each round's ranks are kept: together they also tell
        how long two neighbours agree.
        """
        places = np.flatnonzero(np.isin(np.arange(self.n) % CYCLE, COVER))
        cycles = self.codes[places[:, None] + np.arange(CYCLE)]
        order = np.lexsort(cycles.T[::-1])
        rounds, width = [self._ranks(places, order, cycles[order])], CYCLE
        while rounds[-1].max() < len(places) - 1:
            ranks = rounds[-1]
            pairs = np.stack([ranks[places], ranks[np.minimum(places + width, self.n)]], axis=1)
            order = np.lexsort((pairs[:, 1], pairs[:, 0]))
            rounds.append(self._ranks(places, order, pairs[order]))
            width *= 2
        one, other = places[order[:-1]], places[order[1:]]
        agree = np.zeros(len(one), np.int64)
        for k in range(len(rounds) - 2, -1, -1):
            a, b = np.minimum(one + agree, self.n), np.minimum(other + agree, self.n)
            agree += np.where((rounds[k][a] == rounds[k][b]) & (rounds[k][a] >= 0), CYCLE << k, 0)
        for _ in range(CYCLE):
            a, b = np.minimum(one + agree, self.n), np.minimum(other + agree, self.n)
            agree += (self.codes[a] == self.codes[b]) & (self.codes[a] >= 0)
        minima = [agree]
        while (1 << len(minima)) <= len(agree):
            half, last = 1 << (len(minima) - 1), minima[-1]
            minima.append(np.minimum(last, np.append(last[half:], last[-half:])))
        return rounds[-1], np.stack(minima)

    def _ranks(self, places: np.ndarray, order: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Ranks by position, from sorted keys; -1 where there is no sample, and beyond the end."""
        ranks = np.full(self.n + 1, -1)
        ranks[places[order]] = np.append(0, np.cumsum((keys[1:] != keys[:-1]).any(axis=1)))
        return ranks
