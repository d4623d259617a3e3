"""Keep or reject documents by how much of their text repeats.

Words are hashed once per document; rolling hashes of several n-gram lengths then
show which n-grams occur more than once, and the share of characters that lie
inside them decides, together with the share inside repeated lines. Shorter n-grams
also recur by chance, the more the longer a text is, so those only count when they
repeat something said shortly before.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from logloom.llm.tables import texts

#: Largest share of word characters inside n-grams found twice or more, by n. A longer
#: text may well quote one of its own passages.
NGRAM_LIMITS = dict.fromkeys(range(5, 11), 0.25)
#: How many words back an n-gram of fewer words counts as an echo of itself, by n. The
#: shorter it is, the sooner it recurs by chance.
ECHO_REACH = {1: 1, 2: 100, 3: 1000, 4: 10000}
#: Largest share of word characters inside echoes of one length. Only what is said again
#: counts, so a text may have a heading of few words twice.
ECHO_LIMIT = 0.40
#: Largest share of characters inside lines that repeat an earlier line.
LINE_LIMIT = 0.30
MIN_WORDS = 10
MAX_REPEATED_WORDS_PERCENT = 20
WINDOW = 5

_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_SYMBOL = re.compile(r"[#*$%&|<>]+")
_FACTOR = np.uint64(0x9E3779B97F4A7C15)

RESULT = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, repeated_share double, repeated_line_share double"
)

KEPT = 6  # place of the verdict among the figures of a text


def quality_rules(docs: DataFrame) -> DataFrame:
    """Repetition figures and the verdict ``kept``, one row per document.

    ``repeated_share`` is the largest share of word characters inside repeated
    n-grams over the lengths in :data:`NGRAM_LIMITS`, ``repeated_line_share`` the
    share of characters in repeated lines. Documents of fewer than ten words, null
    and empty texts among them, fail, as do those where more than a fifth of the
    words lie in repeated five-word windows. Texts that mostly repeat single words or
    short phrases are not kept either. Rows are judged one by one, so repeated
    rows get equal verdicts, and nothing is shuffled.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [judge_text(text.as_py()) for text in batch.column("text")]
            columns = [batch.column("doc_id"), *(pa.array(c) for c in zip(*rows))]
            if rows:
                yield pa.record_batch(columns, [c.split()[0] for c in RESULT.split(", ")])

    return texts(docs).mapInArrow(judge, RESULT)


def drop_repetitive(docs: DataFrame) -> DataFrame:
    """The rows, with all their columns, whose text :func:`quality_rules` keeps."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([judge_text(t.as_py() or "")[KEPT] for t in batch.column("text")], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def judge_text(text: str) -> tuple:
    words = _WORD.findall(text)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    covered = repeated_words(words, (WINDOW, *NGRAM_LIMITS))
    chars = int(lengths.sum())
    shares = {n: lengths[covered[n]].sum() / max(chars, 1) for n in NGRAM_LIMITS}
    n_repeat = int(covered[WINDOW].sum())
    n_lines, line_share = _repeated_lines(text)
    failed = len(words) < MIN_WORDS or 100 * n_repeat > MAX_REPEATED_WORDS_PERCENT * len(words)
    kept = not failed and line_share <= LINE_LIMIT and all(shares[n] <= limit for n, limit in NGRAM_LIMITS.items())
    kept = kept and all(lengths[echo].sum() <= ECHO_LIMIT * chars for echo in echoed_words(words, ECHO_REACH).values())
    symbols = sum(map(len, _SYMBOL.findall(text)))
    return len(words), chars, symbols, n_lines, n_repeat, failed, kept, float(max(shares.values())), line_share


def repeated_words(words: list[str], sizes: tuple[int, ...]) -> dict[int, np.ndarray]:
    """For each n, which words lie in an n-word window that occurs twice or more."""
    result = {}
    for n, rolling in _windows(words, sizes):
        order = np.argsort(rolling)
        same = np.concatenate([[False], np.diff(rolling[order]) == 0, [False]])
        result[n] = _covered(order[(same[1:] | same[:-1])[: len(order)]], n, len(words))
    return result


def echoed_words(words: list[str], reach: dict[int, int]) -> dict[int, np.ndarray]:
    """For each n, which words lie in an n-word window that also starts up to ``reach[n]`` words before."""
    result = {}
    for n, rolling in _windows(words, tuple(reach)):
        order = np.argsort(rolling, kind="stable")  # equal windows stay in the text's order
        again = (np.diff(rolling[order]) == 0) & (np.diff(order) <= reach[n])
        result[n] = _covered(order[1:][again], n, len(words))
    return result


def _windows(words: list[str], sizes: tuple[int, ...]) -> Iterator[tuple[int, np.ndarray]]:
    """Each n with the hashes of all n-word windows."""
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    rolling, done = codes, 1
    for n in sorted(set(sizes)):
        while done < n and len(rolling):
            rolling = rolling[:-1] * _FACTOR + codes[done:]  # wraps around at 64 bits
            done += 1
        yield n, rolling


def _covered(starts: np.ndarray, n: int, n_words: int) -> np.ndarray:
    """Which words lie in one of the n-word windows with these starts."""
    covered = np.zeros(n_words + 1, np.int64)
    np.add.at(covered, starts, 1)
    np.add.at(covered, starts + n, -1)
    return np.cumsum(covered)[:-1] > 0


def _repeated_lines(text: str) -> tuple[int, float]:
    """How many lines with a word equal an earlier one, and their share of the lines' characters."""
    seen, repeated, repeated_chars, chars = set(), 0, 0, 0
    for line in text.split("\n"):
        if _WORD.search(line):
            chars += len(line)
            if line in seen:
                repeated += 1
                repeated_chars += len(line)
            seen.add(line)
    return repeated, repeated_chars / max(chars, 1)
