"""Encode texts with a lexicon of frequent words, and decode them again.

The most frequent words of the corpus are compiled, with their ids, into a minimal
acyclic transducer: words share both their beginnings and their endings, and each arc
carries the ids that are certain once it is passed. The file is shipped to every
executor once and memory-mapped by all of its Python workers. Words outside the
lexicon are merged exactly by the tokenizer itself, so the lexicon changes the speed
and never the ids.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logloom.llm.pieces import by_size, byte_letters, cut, library_ids, load_tokenizer, share_tokenizer, special_strings, spread
from logloom.llm.tables import texts
from logloom.session import new_work_dir
from logloom.storage import Folder

LEXICON_WORDS = 1 << 16
#: Words outside the lexicon are rare, so that keeping more of them costs memory and saves little.
RARE_WORDS = 20_000
#: Encoding and decoding run side by side in every task, so each works on small parts of what it gets.
PART_BYTES = 1 << 20

Ids = tuple[int, ...]


def frequent_words(docs: DataFrame, limit: int, tokenizer: str | None = None) -> list[str]:
    """The corpus's most frequent words, counted over all of its texts.

    The driver only gets words that are frequent enough to be chosen, about ``limit``,
    however many tasks counted them.
    """
    spark = docs.sparkSession
    shared = share_tokenizer(spark, tokenizer)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        specials = special_strings(load_tokenizer(shared.value))
        for batch in batches:
            for pieces in cut(batch.column("text"), specials):
                counts = np.bincount(pieces.codes, minlength=len(pieces.distinct))
                yield pa.record_batch([pa.array(pieces.distinct, pa.string()), pa.array(counts)], ["word", "n"])

    counted = texts(docs).select("text").mapInArrow(count, "word string, n long").where("word != ''").groupBy("word")
    path = new_work_dir(spark, "words")
    counted.agg(F.sum("n").alias("n")).write.parquet(path)
    words = spark.read.parquet(path)
    so_far = F.sum("words").over(Window.orderBy(F.desc("n")))  # a row for each frequency that occurs
    frequencies = words.groupBy("n").agg(F.count("*").alias("words")).withColumn("so_far", so_far)
    least = frequencies.where(F.col("so_far") >= limit).agg(F.max("n")).first()[0] or 0
    chosen = words.where(F.col("n") >= least).orderBy(F.desc("n"), "word").limit(limit).collect()
    Folder(spark, path).delete()
    return [r.word for r in chosen]


def encode_documents(docs: DataFrame, lexicon_words: int = LEXICON_WORDS, tokenizer: str | None = None) -> DataFrame:
    """``doc_id`` and ``ids``, the tokenizer's ids as little-endian unsigned 32-bit integers.

    Null and empty texts have no ids; repeated rows give equal rows.
    """
    spark = docs.sparkSession
    shared = share_tokenizer(spark, tokenizer)
    words = frequent_words(docs, lexicon_words, tokenizer)
    found = library_ids(shared.value).find(words)
    entries = ((word, tuple(np.frombuffer(ids, "<u4").tolist())) for word, ids in zip(words, found))
    name = ship(spark, compile_lexicon(entries))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon, merged = open_lexicon(SparkFiles.get(name)), library_ids(shared.value, RARE_WORDS)
        specials = special_strings(load_tokenizer(shared.value))
        for batch in batches:
            for pieces in cut(batch.column("text"), specials, PART_BYTES):
                values = lexicon.find(pieces.distinct)
                unknown = [k for k, ids in enumerate(values) if ids is None]
                for k, ids in zip(unknown, merged.find([pieces.distinct[k] for k in unknown])):
                    values[k] = ids
                ids, bounds = spread(pieces, values, "<u4")
                column = pa.array([ids[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())
                yield pa.record_batch([batch.column("doc_id").take(pa.array(pieces.rows)), column], ["doc_id", "ids"])

    return texts(docs).mapInArrow(encode, "doc_id long, ids binary")


def decode_documents(encoded: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """The rows of :func:`encode_documents` with their ``text``; bytes that are no UTF-8 become U+FFFD."""
    spark = encoded.sparkSession
    shared = spark.sparkContext.broadcast(token_bytes(share_tokenizer(spark, tokenizer).value))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = shared.value
        for part in chain.from_iterable(map(small_parts, batches)):
            decoded = [b"".join([words[i] for i in np.frombuffer(ids.as_py(), "<u4").tolist()]).decode("utf-8", "replace") for ids in part.column("ids")]
            yield pa.record_batch([*part.columns, pa.array(decoded, pa.string())], [*part.schema.names, "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids binary, text string")


def small_parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of a batch, in order, about :data:`PART_BYTES` of ids at a time."""
    for rows in by_size(batch.column("ids"), PART_BYTES):
        yield batch.slice(rows[0], len(rows))


@lru_cache(maxsize=2)
def token_bytes(tokenizer_text: str) -> dict[int, bytes]:
    """The bytes that each id stands for."""
    byte_of = {letter: b for b, letter in byte_letters().items()}
    plain = {t["content"] for t in json.loads(tokenizer_text)["added_tokens"]}
    vocabulary = load_tokenizer(tokenizer_text).get_vocab(with_added_tokens=True)
    spelled = lambda token: bytes(byte_of.get(c, ord(c) & 255) for c in token)
    return {i: token.encode("utf-8") if token in plain else spelled(token) for token, i in vocabulary.items()}


class _State:
    __slots__ = ("arcs", "final")

    def __init__(self):
        self.arcs: dict[int, list] = {}  # byte: [next state, ids]
        self.final: Ids | None = None


def compile_lexicon(entries: Iterable[tuple[str, Ids]]) -> pa.RecordBatch:
    """Build the minimal transducer of distinct, non-empty words, as flat arrays.

    Words are added in byte order. Once the next word leaves a branch, the branch's
    states cannot change any more, and equal ones are stored once.
    """
    numbers: dict[tuple, int] = {}
    path, previous = [_State()], b""

    def close(depth: int) -> None:
        while len(path) - 1 > depth:
            state = path.pop()
            path[-1].arcs[previous[len(path) - 1]][0] = store(state)

    def store(state: _State) -> int:
        arcs = tuple((byte, *arc) for byte, arc in state.arcs.items())
        return numbers.setdefault((state.final, arcs), len(numbers))

    for word, ids in sorted((w.encode("utf-8"), ids) for w, ids in entries):
        shared = len(os.path.commonprefix([previous, word]))
        close(shared)
        for depth in range(shared):
            arc, after = path[depth].arcs[word[depth]], path[depth + 1]
            certain = tuple(os.path.commonprefix([arc[1], ids]))
            late, ids = arc[1][len(certain) :], ids[len(certain) :]
            if late:  # these ids now depend on what follows
                arc[1] = certain
                for later in after.arcs.values():
                    later[1] = late + later[1]
                if after.final is not None:
                    after.final = late + after.final
        for byte in word[shared:]:
            path[-1].arcs[byte] = [None, ids]
            path.append(_State())
            ids = ()
        path[-1].final = ids
        previous = word
    close(0)
    root = store(path[0])

    outputs: dict[Ids, int] = {(): 0}
    place = lambda ids: outputs.setdefault(ids, len(outputs))
    states = sorted(numbers.items(), key=lambda item: item[1])
    arcs = sorted((number * 256 + byte, target, place(ids)) for (_, own), number in states for byte, target, ids in own)
    finals = [-1 if final is None else place(final) for (final, _), _ in states]
    keys, targets, arc_ids = zip(*arcs) if arcs else ((), (), ())
    columns = {
        "root": np.array([root]),
        "arcs": np.array(keys, np.int64),
        "targets": np.array(targets, np.int64),
        "arc_outputs": np.array(arc_ids, np.int64),
        "finals": np.array(finals, np.int64),
        "ids": np.array([i for ids in outputs for i in ids], np.int64),
        "bounds": np.cumsum([0, *map(len, outputs)]),
    }
    return pa.record_batch([pa.array([c], pa.list_(pa.int64())) for c in columns.values()], list(columns))


def ship(spark: SparkSession, lexicon: pa.RecordBatch) -> str:
    """Write the lexicon to the shared folder and have Spark bring it to every executor."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, lexicon.schema) as writer:
        writer.write_batch(lexicon)
    name = f"lexicon-{uuid.uuid4().hex}.arrow"
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{new_work_dir(spark, 'lexicon')}/{name}")
    file = path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path)
    file.write(bytearray(sink.getvalue().to_pybytes()))
    file.close()
    spark.sparkContext.addFile(path.toString())
    return name


@lru_cache(maxsize=2)
def open_lexicon(path: str) -> "Lexicon":
    return Lexicon(pa.ipc.open_file(pa.memory_map(path)).get_batch(0))


class Lexicon:
    """Looks up many words at once, one byte of each at a time."""

    def __init__(self, stored: pa.RecordBatch):
        column = {name: stored.column(name).flatten().to_numpy() for name in stored.schema.names}
        self.root = int(column["root"][0])
        self.arcs, self.targets, self.arc_outputs = column["arcs"], column["targets"], column["arc_outputs"]
        self.finals, self.ids, self.bounds = column["finals"], column["ids"], column["bounds"]

    def find(self, words: list[str]) -> list[bytes | None]:
        """Each word's ids as little-endian unsigned 32-bit integers; None for unknown words."""
        found: list[bytes | None] = [None] * len(words)
        column = pa.array(words, pa.large_string())
        offsets = np.frombuffer(column.buffers()[1], np.int64)[: len(words) + 1]
        data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
        active = np.flatnonzero(np.diff(offsets)) if len(self.arcs) else np.array([], np.int64)
        state, outputs = np.full(len(active), self.root), np.zeros((len(active), 0), np.int64)
        step = 0
        while len(active):
            key = state * 256 + data[offsets[active] + step]
            arc = np.minimum(np.searchsorted(self.arcs, key), len(self.arcs) - 1)
            known = self.arcs[arc] == key
            active, arc = active[known], arc[known]
            state, outputs = self.targets[arc], np.column_stack([outputs[known], self.arc_outputs[arc]])
            step += 1
            ends = offsets[active] + step == offsets[active + 1]
            last = self.finals[state[ends]]
            whole = last >= 0
            self._collect(found, active[ends][whole], np.column_stack([outputs[ends], last])[whole])
            active, state, outputs = active[~ends], state[~ends], outputs[~ends]
        return found

    def _collect(self, found: list[bytes | None], words: np.ndarray, outputs: np.ndarray) -> None:
        """Join the ids met on the way of each word."""
        if not len(words):
            return
        begins, lengths = self.bounds[outputs], self.bounds[outputs + 1] - self.bounds[outputs]
        each, ends = lengths.ravel(), np.cumsum(lengths.ravel())
        joined = self.ids[np.arange(ends[-1]) + np.repeat(begins.ravel() - ends + each, each)].astype("<u4").tobytes()
        bounds = 4 * np.concatenate([[0], np.cumsum(lengths.sum(axis=1))])
        for word, a, b in zip(words.tolist(), bounds[:-1].tolist(), bounds[1:].tolist()):
            found[word] = joined[a:b]
