"""Cut texts at places where a byte-level BPE tokenizer always cuts too.

The tokenizer first splits a text into words by :data:`WORD`, then merges bytes
within each word. A single space between two visible characters always starts a
new word, so a text can be cut there and each piece encoded alone. Pieces repeat
a great deal: working once per distinct piece of a batch and spreading the
results with numpy gives the same ids several times faster than encoding texts
one by one.
"""

from __future__ import annotations

import os
import re
import string
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

#: How the tokenizer splits a text into words before it merges their bytes.
WORD = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

TOKENIZER_FILE = "byte_bpe_50k.json"
SLICE_BYTES = 4 << 20
CACHED_PIECES = 500_000
LONGEST_CACHED = 64
JOINED_CHARS = 20_000

#: Bytes that UTF-8 never uses mark the ends of words and of pieces.
INNER, END = 0xFE, 0xFF
_END = "\udcff"  # encoded as that byte

_CUT = re.compile(r" (?<=\S )(?=\S)")
_BLANK = r"[\x09-\x0d\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_BESIDE_BLANK = f"{_BLANK} | {_BLANK}"


def share_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """The tokenizer file's text (1 to 2 MB), sent once to each executor.

    Without a path, the file is taken from the folder that TOKENIZER_DIR names.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


@lru_cache(maxsize=2)
def load_tokenizer(text: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
    tokenizer = Tokenizer.from_str(text)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def special_strings(tokenizer: Tokenizer) -> tuple[str, ...]:
    """Strings that the tokenizer takes for one token wherever they stand in a text."""
    return tuple(t.content for t in tokenizer.get_added_tokens_decoder().values())


@lru_cache(maxsize=1)
def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves; the other bytes take the
    characters from U+0100 on, in order.
    """
    hidden = [b for b in range(256) if b <= 32 or 127 <= b <= 160 or b == 173]
    return {b: chr(256 + k) for k, b in enumerate(hidden)}


def letters_of(word: str) -> str:
    """A word as its tokens spell it: one character for each byte."""
    if word.isascii() and word.isprintable():
        return word.replace(" ", "\u0120")
    return word.encode("utf-8").decode("latin-1").translate(byte_letters())


class Pieces(NamedTuple):
    """Some texts of a batch, as pieces."""

    rows: np.ndarray  # positions of these texts in the batch
    distinct: list[str]
    codes: np.ndarray  # for each piece of each text, its place in distinct
    starts: np.ndarray  # each text's first piece, then the number of pieces


def by_size(values: pa.Array, most: int) -> list[np.ndarray]:
    """Positions of non-null strings or bytes, in groups of neighbours with about ``most`` bytes each."""
    sizes = pc.binary_length(values).to_numpy(zero_copy_only=False).astype(np.int64)
    groups = (np.cumsum(sizes) - sizes) // most
    return np.split(np.arange(len(values)), np.flatnonzero(np.diff(groups)) + 1) if len(values) else []


def cut(texts: pa.Array, specials: tuple[str, ...], slice_bytes: int = SLICE_BYTES) -> Iterator[Pieces]:
    """Cut non-null texts, a few megabytes at a time; every text has one piece at least."""
    for rows in by_size(texts, slice_bytes):
        part = texts.slice(rows[0], len(rows))
        odd = pc.match_substring_regex(part, _BESIDE_BLANK)
        for special in specials:
            odd = pc.or_(odd, pc.match_substring(part, special))
        is_odd = odd.to_numpy(zero_copy_only=False)
        if not is_odd.all():
            yield _cut_plain(rows[~is_odd], part.filter(pc.invert(odd)))
        if is_odd.any():
            yield _cut_odd(rows[is_odd], part.filter(odd), specials)


def _cut_plain(rows: np.ndarray, texts: pa.Array) -> Pieces:
    lists = pc.split_pattern(texts, " ")
    starts = lists.offsets.to_numpy().astype(np.int64)
    pieces = lists.flatten().dictionary_encode()
    codes = pieces.indices.to_numpy().astype(np.int64)
    distinct = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
    firsts = [distinct[c] for c in codes[starts[:-1]]]  # these have no space before them
    codes[starts[:-1]] = len(distinct) + np.arange(len(firsts))
    return Pieces(rows, [f" {p}" for p in distinct] + firsts, codes, starts)


def _cut_odd(rows: np.ndarray, texts: pa.Array, specials: tuple[str, ...]) -> Pieces:
    """Texts with runs of white space or special strings, cut with look-around.

    A special string stays at the end of the piece before it.
    """
    between = re.compile("|".join(f"(?<={re.escape(s)})" for s in specials) or r"(?!)")
    lists = []
    for text in texts.to_pylist():
        parts = []
        for segment in between.split(text):
            first, *rest = _CUT.split(segment)
            parts += [first, *(f" {p}" for p in rest)]
        lists.append(parts)
    pieces = pa.array(chain.from_iterable(lists), pa.string()).dictionary_encode()
    starts = np.cumsum([0, *map(len, lists)])
    return Pieces(rows, pieces.dictionary.to_pylist(), pieces.indices.to_numpy().astype(np.int64), starts)


class PieceCache(dict):
    """Results by piece, computed on first use; emptied when it holds too many."""

    def __init__(self, compute: Callable[[str], bytes], most: int = CACHED_PIECES):
        super().__init__()
        self.compute = compute
        self.most = most

    def __missing__(self, piece: str) -> bytes:
        value = self.compute(piece)
        if len(piece) <= LONGEST_CACHED:
            if len(self) >= self.most:
                self.clear()
            self[piece] = value
        return value


def spread(pieces: Pieces, values: list[bytes], kind: str) -> tuple[np.ndarray, np.ndarray]:
    """Lay each piece's numbers out along the texts.

    Returns the numbers of all texts in one array, and each text's bounds in it
    (one more than there are texts).
    """
    data = np.frombuffer(b"".join(values), kind)
    lengths = np.fromiter(map(len, values), np.int64, len(values)) // data.itemsize
    begins = np.cumsum(lengths) - lengths
    each = lengths[pieces.codes]
    ends = np.cumsum(each)
    flat = data[np.arange(ends[-1]) + np.repeat(begins[pieces.codes] - ends + each, each)]
    return flat, np.concatenate([[0], ends])[pieces.starts]


class LibraryIds(dict):
    """The tokenizer's ids of any pieces, of which up to ``most`` are kept (some 250 bytes each).

    Unknown pieces are joined, some thousand at a time, and merged by the library in one call.
    Between their words stand bytes that no text holds, so nothing merges across them.
    """

    def __init__(self, tokenizer: Tokenizer, most: int):
        super().__init__()
        self.most = most
        self.tokenizer = tokenizer
        self.merger = Tokenizer(tokenizer.model)  # merges what it gets as one word
        self.inner, self.end = (self.merger.token_to_id(byte_letters().get(b, chr(b))) for b in (INNER, END))

    def find(self, pieces: list[str]) -> list[bytes]:
        """Each piece's ids as little-endian unsigned 32-bit integers."""
        values = list(map(self.get, pieces))
        unknown = [k for k, value in enumerate(values) if value is None]
        groups = np.cumsum([len(pieces[k]) for k in unknown], dtype=np.int64) // JOINED_CHARS
        bounds = [0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), len(unknown)]
        for a, b in zip(bounds[:-1], bounds[1:]):
            part = unknown[a:b]
            names = [pieces[k] for k in part]
            if len(self) + len(names) > self.most:
                self.clear()
            for k, name, value in zip(part, names, self._merge(names)):
                values[k] = value
                if len(name) <= LONGEST_CACHED:
                    self[name] = value
        return values

    def _merge(self, pieces: list[str]) -> list[bytes]:
        data, unclear = _joined(pieces)
        letters = _letter_codes()[data].tobytes().decode("utf-16-le")
        ids = np.array(self.merger.encode_batch_fast([letters], add_special_tokens=False)[0].ids, "<u4")
        ids = ids[ids != self.inner]
        ends, found = (4 * np.flatnonzero(ids == self.end)).tolist(), ids.tobytes()
        values = [found[a + 4 : b] for a, b in zip(ends[:-1], ends[1:])]
        for k in unclear:
            values[k] = array("I", self.tokenizer.encode(pieces[k], add_special_tokens=False).ids).tobytes()
        return values


def _joined(pieces: list[str]) -> tuple[np.ndarray, list[int]]:
    """The bytes of all pieces with marks around each and between its words.

    Also returns the pieces whose words only the tokenizer can tell. Letters, digits, marks
    behind them and single line breaks are clear.
    """
    text = _END.join(["", *pieces, ""])
    if strange := [c for c in set(text) if c > "\x7f" and c != _END and not c.isalpha()]:
        text = re.sub(f"[{re.escape(''.join(strange))}]", "\0", text)
    data = np.frombuffer(text.encode("utf-8", "surrogateescape"), np.uint8)
    kinds = _KINDS[data]
    steps = _STEPS[kinds[:-1], kinds[1:]]
    unclear = np.searchsorted(np.flatnonzero(data == END), np.flatnonzero(steps == 2), "right") - 1
    return np.insert(data, np.flatnonzero(steps == 1) + 1, INNER), np.unique(unclear).tolist()


def _kinds_and_steps() -> tuple[np.ndarray, np.ndarray]:
    """The kind of each byte, and what lies between two kinds: 0 nothing, 1 a new word, 2 unclear."""
    end, space, line, letter, digit, mark, other = range(7)
    kinds = np.full(256, other, np.uint8)
    for kind, members in ((space, b" "), (line, b"\n"), (letter, string.ascii_letters.encode()), (digit, string.digits.encode()), (mark, string.punctuation.encode())):
        kinds[list(members)] = kind
    kinds[128:] = letter
    kinds[END] = end
    steps = np.full((7, 7), 2, np.uint8)
    for before, joined, cut_off in (
        (end, (end, space, letter, digit, mark), ()),
        (space, (letter, digit, mark), ()),
        (line, (), (space, letter, digit, mark)),
        (letter, (end, letter), (digit, mark, line)),
        (digit, (end, digit), (letter, mark, line)),
        (mark, (end, mark), (line,)),
    ):
        steps[before, joined], steps[before, cut_off] = 0, 1
    return kinds, steps


_KINDS, _STEPS = _kinds_and_steps()


@lru_cache(maxsize=1)
def _letter_codes() -> np.ndarray:
    """For each byte, the character that stands for it in a byte-level vocabulary."""
    return np.array([ord(byte_letters().get(b, chr(b))) for b in range(256)], "<u2")


@lru_cache(maxsize=2)
def library_ids(tokenizer_text: str, most: int = CACHED_PIECES) -> LibraryIds:
    return LibraryIds(load_tokenizer(tokenizer_text), most)


def encode(texts: pa.Array, tokenizer_text: str) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The tokenizer's ids for whole texts: rows of the batch, ids of all of them, bounds."""
    known = library_ids(tokenizer_text)
    for pieces in cut(texts, special_strings(load_tokenizer(tokenizer_text))):
        yield pieces.rows, *spread(pieces, known.find(pieces.distinct), "<u4")
