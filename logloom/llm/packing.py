"""Pack documents into training windows of a fixed number of tokens.

Windows are filled online. Each document goes into the fill level that keeps the
sum of squares of the counts of partly filled windows smallest, which leaves few
windows open; documents are cut only where they exceed a window and to fill the
gaps that are left at the end of a task or when too many windows are open.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from logloom.llm.pieces import encode, share_tokenizer
from logloom.llm.tables import texts

SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("ids", pa.binary()),
        ("doc_tokens", pa.int64()),
        ("sequence_id", pa.int64()),
        ("offset", pa.int64()),
    ]
)


def pack_documents(
    docs: DataFrame, window: int = 1024, end_id: int = 0, tokenizer: str | None = None, max_open: int = 2048
) -> DataFrame:
    """One row per piece of a document, placed in a window.

    A document's tokens are its text's ids and ``end_id``; an empty or null text
    has the end id alone. ``ids`` holds the piece as little-endian unsigned 32-bit
    integers, ``start`` its place in the document and ``offset`` its place in the
    window ``sequence_id``. Windows are full, but for the last few of a task, whose
    lengths are powers of two. Each task packs the documents it reads: nothing is
    shuffled, and a repeated task gives the same windows. Repeated rows are packed
    as often as they occur; an empty table gives no rows.

    ``max_open`` bounds a task's memory: beyond that many partly filled windows, which
    texts of a little over half a window leave, the emptier half is cut up to fill the
    other. No token is lost, and a larger value means fewer cuts.
    """
    shared = share_tokenizer(docs.sparkSession, tokenizer)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = WindowPacker(window, TaskContext.get().partitionId() << 32, max_open)
        for batch in batches:
            doc_ids = batch.column("doc_id").to_pylist()
            for rows, ids, bounds in encode(batch.column("text"), shared.value):
                for k, row in enumerate(rows):
                    packer.add(doc_ids[row], np.append(ids[bounds[k] : bounds[k + 1]], np.uint32(end_id)))
                yield packer.take_finished()
        packer.close()
        yield packer.take_finished()

    return texts(docs).mapInArrow(pack, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


class WindowPacker:
    """Open windows of one task, by fill level."""

    def __init__(self, size: int, first_id: int, max_open: int = 2048):
        self.size = size
        self.max_open = max_open
        self.next_id = first_id
        self.counts = np.zeros(size + 1, np.int64)  # open windows at each level
        self.levels: list[list[list[tuple]]] = [[] for _ in range(size)]
        self.finished: list[tuple] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        whole = len(ids) // self.size * self.size
        for start in range(0, whole, self.size):
            self._finish([(doc_id, start, ids[start : start + self.size], len(ids))])
        if whole < len(ids):
            self._place((doc_id, whole, ids[whole:], len(ids)))

    def _place(self, piece: tuple) -> None:
        length = len(piece[2])
        level = self._best_level(length)
        pieces = []
        if level:
            pieces = self.levels[level].pop()
            self.counts[level] -= 1
        pieces.append(piece)
        if level + length == self.size:
            self._finish(pieces)
            return
        self.levels[level + length].append(pieces)
        self.counts[level + length] += 1
        if self.counts.sum() > self.max_open:
            self._fill_gaps(keep=self.max_open // 2)

    def _best_level(self, length: int) -> int:
        """The level, 0 for a new window, from which adding this length grows the sum of squares least."""
        growth = 2 * (self.counts[length:] - self.counts[: self.size + 1 - length]) + 2
        growth[self.counts[: len(growth)] == 0] = np.iinfo(np.int64).max
        growth[0] = 2 * self.counts[length] + 1
        if growth[-1] != np.iinfo(np.int64).max:
            growth[-1] -= 1  # a full window is no longer counted
        return int(growth.argmin())

    def _fill_gaps(self, keep: int) -> None:
        """Cut the emptiest windows' pieces to fill the fullest, until ``keep`` stay open."""
        windows = [pieces for level in self.levels for pieces in level]  # emptiest first
        self.levels = [[] for _ in range(self.size)]
        while len(windows) > keep:
            target = windows.pop()
            gap = self.size - sum(len(p[2]) for p in target)
            while gap and windows:
                doc_id, start, ids, total = windows[0].pop()
                target.append((doc_id, start, ids[:gap], total))
                if len(ids) > gap:
                    windows[0].append((doc_id, start + gap, ids[gap:], total))
                if not windows[0]:
                    windows.pop(0)
                gap = max(0, gap - len(ids))
            if gap:
                self._finish_in_powers(target)
            else:
                self._finish(target)
        for pieces in windows:
            self.levels[sum(len(p[2]) for p in pieces)].append(pieces)
        self.counts[:-1] = [len(level) for level in self.levels]

    def _finish_in_powers(self, pieces: list[tuple]) -> None:
        """Cut the last, partly filled window into sequences that need no padding."""
        left = sum(len(p[2]) for p in pieces)
        pieces = pieces[::-1]
        while left:
            room = 1 << (left.bit_length() - 1)
            left -= room
            part = []
            while room:
                doc_id, start, ids, total = pieces.pop()
                part.append((doc_id, start, ids[:room], total))
                if len(ids) > room:
                    pieces.append((doc_id, start + room, ids[room:], total))
                room = max(0, room - len(ids))
            self._finish(part)

    def _finish(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, total in pieces:
            self.finished.append((doc_id, start, len(ids), ids.astype("<u4").tobytes(), total, self.next_id, offset))
            offset += len(ids)
        self.next_id += 1

    def close(self) -> None:
        self._fill_gaps(keep=0)

    def take_finished(self) -> pa.RecordBatch:
        rows, self.finished = self.finished, []
        columns = zip(*rows) if rows else [[]] * len(SCHEMA)
        return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, SCHEMA)], schema=SCHEMA)
