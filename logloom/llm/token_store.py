"""Store token ids as directly addressable codes, and read any of them back.

An id is split into chunks of a few bits, lowest first. Each level keeps one chunk
of every id that reaches it, and a bitmap that tells which ids go on in the next
level; counting the set bits before a position (kept as a directory of running
counts) gives the id's place there. Frequent short ids take few bits, and any single
token is read without decoding its neighbours.

The files are Parquet. Each row is a block: some consecutive documents' ids, their
bounds, and the levels as bytes. Blocks stand in ascending document order.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logloom.llm.pieces import encode, share_tokenizer
from logloom.llm.tables import texts

BLOCK_TOKENS = 1 << 18
#: Bits of an id that each level holds; the last takes what is left of 32.
LEVEL_BITS = (8, 4, 4, 16)
RANK_STEP = 64  # bytes of bitmap for each count in the directory

BLOCKS = (
    "first_in_part long, doc_ids array<long>, bounds array<long>, "
    "levels array<struct<chunks:binary,more:binary,ranks:binary>>"
)
_LEVELS = pa.list_(pa.struct([("chunks", pa.binary()), ("more", pa.binary()), ("ranks", pa.binary())]))


class Level(NamedTuple):
    chunks: np.ndarray  # one chunk for each id that reaches this level
    more: np.ndarray  # bitmap: which of them go on
    ranks: np.ndarray  # set bits before every RANK_STEP-th byte of the bitmap


def write_tokens(docs: DataFrame, path: str, end_id: int = 0, tokenizer: str | None = None) -> None:
    """Encode all documents and write their ids, in ascending ``doc_id`` order, to ``path``.

    Each document's ids end with ``end_id``; null and empty texts have that id alone.
    Documents without an id come first; repeated ids stand side by side, and their
    rows may be dealt to different files. ``part`` counts the tasks that wrote, in
    document order. An empty table leaves files without rows.
    """
    spark = docs.sparkSession
    shared = share_tokenizer(spark, tokenizer)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, n_waiting, n_before = [], 0, 0
        for batch in batches:
            doc_ids = batch.column("doc_id").to_pylist()
            found = [None] * len(doc_ids)
            for rows, ids, bounds in encode(batch.column("text"), shared.value):
                for k, row in enumerate(rows):
                    found[row] = np.append(ids[bounds[k] : bounds[k + 1]], np.uint32(end_id))
            for item in zip(doc_ids, found):
                waiting.append(item)
                n_waiting += len(item[1])
                if n_waiting >= BLOCK_TOKENS:
                    yield _block(waiting, n_before)
                    waiting, n_waiting, n_before = [], 0, n_before + n_waiting
        if waiting:
            yield _block(waiting, n_before)

    ordered = texts(docs).withColumn("tie", F.xxhash64("text"))
    ordered = ordered.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").select("doc_id", "text")
    ordered.mapInArrow(blocks, BLOCKS).select(F.spark_partition_id().alias("part"), "*").write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Each stored document with its ids and the number of ids before it.

    ``ids`` are little-endian unsigned 32-bit integers.
    """
    blocks = spark.read.parquet(path)
    parts = blocks.groupBy("part").agg(F.sum(F.element_at("bounds", -1)).alias("n_tokens"))
    before = F.sum("n_tokens").over(Window.orderBy("part")) - F.col("n_tokens")
    parts = parts.select("part", before.alias("before_part"))  # two numbers for each task that wrote

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                bounds = np.array(row["bounds"])
                ids = read_all(open_levels(row["levels"]), bounds[-1])
                parts = [ids[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
                yield pa.record_batch(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(row["first"] + bounds[:-1]), pa.array(np.diff(bounds)), pa.array(parts, pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

    first = (F.col("before_part") + F.col("first_in_part")).alias("first")
    located = blocks.join(F.broadcast(parts), "part").select("doc_ids", "bounds", "levels", first)
    return located.mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")


def _block(documents: list[tuple[int | None, np.ndarray]], n_before: int) -> pa.RecordBatch:
    doc_ids, ids = zip(*documents)
    levels = [{k: v.tobytes() for k, v in level._asdict().items()} for level in split_levels(np.concatenate(ids))]
    longs = pa.list_(pa.int64())
    columns = [pa.array([n_before]), pa.array([doc_ids], longs), pa.array([np.cumsum([0, *map(len, ids)])], longs), pa.array([levels], _LEVELS)]
    return pa.record_batch(columns, ["first_in_part", "doc_ids", "bounds", "levels"])


def split_levels(ids: np.ndarray) -> list[Level]:
    """Split ids into levels of chunks; levels that no id reaches are left out."""
    levels, rest = [], ids.astype(np.uint32)
    for bits in LEVEL_BITS:
        chunks, rest = rest & np.uint32((1 << bits) - 1), rest >> np.uint32(bits)
        goes_on = rest > 0
        more = np.packbits(goes_on, bitorder="little")
        counts = np.cumsum(np.bitwise_count(more), dtype=np.uint32)
        ranks = np.concatenate([[0], counts[RANK_STEP - 1 :: RANK_STEP]]).astype("<u4")
        levels.append(Level(_pack(chunks, bits), more, ranks))
        rest = rest[goes_on]
        if not len(rest):
            break
    return levels


def open_levels(stored: list[dict[str, bytes]]) -> list[Level]:
    return [Level(*(np.frombuffer(level[name], kind) for name, kind in (("chunks", "u1"), ("more", "u1"), ("ranks", "<u4")))) for level in stored]


def read_token(levels: list[Level], position: int) -> int:
    """A single id, from one chunk in each level that it reaches."""
    value = shift = 0
    for level, bits in zip(levels, LEVEL_BITS):
        value |= _chunk(level.chunks, bits, position) << shift
        shift += bits
        byte, bit = divmod(position, 8)
        if not level.more[byte] >> bit & 1:
            break
        step = byte // RANK_STEP
        between = np.bitwise_count(level.more[step * RANK_STEP : byte]).sum()
        position = int(level.ranks[step]) + int(between) + (int(level.more[byte]) & (1 << bit) - 1).bit_count()
    return value


def read_all(levels: list[Level], n: int) -> np.ndarray:
    """All n ids, level by level."""
    ids = np.zeros(n, "<u4")
    there = np.arange(n)  # the ids that reach the level
    shift = 0
    for level, bits in zip(levels, LEVEL_BITS):
        ids[there] |= _unpack(level.chunks, bits, len(there)) << np.uint32(shift)
        there = there[np.unpackbits(level.more, count=len(there), bitorder="little").view(bool)]
        shift += bits
    return ids


def _pack(chunks: np.ndarray, bits: int) -> np.ndarray:
    if bits > 4:
        return chunks.astype(f"<u{bits // 8}")
    pairs = np.append(chunks, np.uint32(0))[: len(chunks) + len(chunks) % 2].astype(np.uint8)
    return pairs[::2] | pairs[1::2] << 4


def _unpack(stored: np.ndarray, bits: int, n: int) -> np.ndarray:
    if bits > 4:
        return stored.view(f"<u{bits // 8}").astype(np.uint32)
    return np.stack([stored & 15, stored >> 4], axis=1).ravel()[:n].astype(np.uint32)


def _chunk(stored: np.ndarray, bits: int, position: int) -> int:
    if bits > 4:
        return int(stored.view(f"<u{bits // 8}")[position])
    return int(stored[position // 2]) >> position % 2 * 4 & 15
