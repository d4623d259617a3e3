"""Exact token counts of every prefix of a text.

A byte-level BPE tokenizer's tokens for a prefix follow from those of shorter
prefixes: exactly one vocabulary entry that ends there can follow the last token
of the prefix before it. Walking a word once therefore gives the count at every
position, and "does this text fit" or "where must it be cut" need no encoding.
"""

from __future__ import annotations

import json
import operator
import string
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from logloom.llm.pieces import WORD, PieceCache, byte_letters, cut, letters_of, load_tokenizer, share_tokenizer, special_strings, spread
from logloom.llm.tables import texts

_WORD = regex.compile(WORD)
_BLANKS = regex.compile(r"\s{2,}")


def token_counts(docs: DataFrame, budget: int = 1024, keep_prefixes: bool = False, tokenizer: str | None = None) -> DataFrame:
    """Bytes, tokens and the longest prefix within ``budget`` tokens, one row per document.

    ``fit_chars`` is the length in characters of the longest prefix that encodes to
    at most ``budget`` tokens. With ``keep_prefixes``, ``prefix_tokens`` holds the
    token count of each prefix of 1, 2, ... characters. Null and empty texts have
    zero tokens; repeated rows give equal rows. Nothing is shuffled.
    """
    shared = share_tokenizer(docs.sparkSession, tokenizer)
    schema = "doc_id long, n_bytes long, n_tokens long, fit_chars long" + ", prefix_tokens array<int>" * keep_prefixes

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        specials = special_strings(load_tokenizer(shared.value))
        known = prefix_counter(shared.value)
        for batch in batches:
            doc_ids, text = batch.column("doc_id"), batch.column("text")
            n_bytes = pc.binary_length(text)
            for pieces in cut(text, specials):
                for piece in sorted(p for p in pieces.distinct if p not in known):
                    known[piece]  # neighbours in this order share their beginnings
                steps, bounds = spread(pieces, [known[p] for p in pieces.distinct], "<i4")
                counts = running_counts(steps, bounds)
                filled = bounds[1:] > bounds[:-1]
                totals = np.zeros(len(pieces.rows), np.int64)
                totals[filled] = counts[bounds[1:][filled] - 1]
                fits = bounds[1:] - bounds[:-1]
                for k in np.flatnonzero(totals > budget):
                    within = np.flatnonzero(counts[bounds[k] : bounds[k + 1]] <= budget)
                    fits[k] = within[-1] + 1 if len(within) else 0
                columns = [doc_ids.take(pa.array(pieces.rows)), n_bytes.take(pa.array(pieces.rows)).cast(pa.int64()), pa.array(totals), pa.array(fits)]
                names = ["doc_id", "n_bytes", "n_tokens", "fit_chars"]
                if keep_prefixes:
                    columns.append(pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(counts.astype(np.int32))))
                    names.append("prefix_tokens")
                yield pa.record_batch(columns, names)

    return texts(docs).mapInArrow(count, schema)


def running_counts(steps: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each text's steps from its own start."""
    sums = np.cumsum(steps, dtype=np.int64)
    before = np.concatenate([[0], sums])[bounds[:-1]]
    return sums - np.repeat(before, np.diff(bounds))


@lru_cache(maxsize=2)
def prefix_counter(tokenizer_text: str) -> PieceCache:
    return PieceCache(PrefixCounts(tokenizer_text).steps)


class PrefixCounts:
    """Token counts of prefixes, from a tokenizer's vocabulary and merges."""

    def __init__(self, tokenizer_text: str):
        settings = json.loads(tokenizer_text)
        self.specials = special_strings(load_tokenizer(tokenizer_text))
        letters = [byte_letters().get(b, chr(b)) for b in range(256)]
        merges = [m.split(" ") if isinstance(m, str) else m for m in settings["model"]["merges"]]
        #: Each token's number: single bytes first, then in the order of the merges.
        self.number = {token: k for k, token in enumerate(letters)}
        self.halves: list[tuple[int, int] | None] = [None] * 256
        self.joined: dict[tuple[int, int], int] = {}
        for left, right in merges:
            pair = self.number[left], self.number[right]
            self.joined[pair] = len(self.halves)
            self.number.setdefault(left + right, len(self.halves))
            self.halves.append(pair)
        self.lengths = [0] * len(self.halves)
        for token, k in self.number.items():
            self.lengths[k] = len(token)
        #: The word walked last: its letters, and the count and last token after each.
        #: The next word goes on from where it differs.
        self.walked: tuple[str, list[int], list[int]] = "", [0], [-1]

    def may_follow(self, left: int, right: int) -> bool:
        """Whether encoding both tokens' bytes together gives back these two tokens.

        Undo the merges inside both tokens, latest first. Whenever the two parts that
        touch could merge earlier than the step just undone, they would have done so.
        """
        joined, halves = self.joined, self.halves
        undone, on_right = len(halves), False
        while True:
            merge = joined.get((left, right))
            if merge is not None and (merge < undone or on_right and merge == undone):
                return False
            if left < 256 and right < 256:
                return True
            on_right = right >= left  # of equal merges, the left one comes first
            if on_right:
                undone, right = right, halves[right][0]
            else:
                undone, left = left, halves[left][1]

    def word(self, word: str) -> list[int]:
        """Counts after each character of a single word."""
        letters = letters_of(word)
        number, lengths = self.number, self.lengths
        before, counts, last = self.walked
        shared = len(before)
        while not letters.startswith(before[:shared]):
            shared -= 1
        del counts[shared + 1 :], last[shared + 1 :]
        for end in range(shared + 1, len(letters) + 1):
            # Only one token fits. Most often it is the last one with another letter.
            start = end - 1 - (lengths[last[-1]] if end > 1 else 0)
            token = number.get(letters[start:end])
            if token is None or start and not self.may_follow(last[start], token):
                start = end - 1
                while (token := number.get(letters[start:end])) is None or start and not self.may_follow(last[start], token):
                    start -= 1
            counts.append(counts[start] + 1)
            last.append(token)
        self.walked = letters, counts, last
        if len(letters) == len(word):
            return counts[1:]
        ends = np.cumsum([len(c.encode("utf-8")) for c in word])
        return [counts[e] for e in ends]

    def piece(self, piece: str) -> list[int]:
        """Counts after each character of a piece, as if the text ended there."""
        word = piece.rstrip(string.punctuation)
        if word[:1] == " " and word[1:].isalpha():  # one word, or one with marks behind it
            counts = self.word(word)
            return counts + [counts[-1] + c for c in self.word(piece[len(word) :])] if len(word) < len(piece) else counts
        for special in self.specials:
            if piece.endswith(special):
                body = piece[: -len(special)]
                counts = self.piece(body)
                cut_short = [self.piece(body + special[:k])[-1] for k in range(1, len(special))]
                return [*counts, *cut_short, (counts[-1] if counts else 0) + 1]
        counts = []
        for match in _WORD.finditer(piece):
            before = counts[-1] if counts else 0
            word = match.group()
            found = self.word(word)
            if word[0] == "'" and len(word) == 3 and word[1:].isalpha():
                found[1] = 2  # the mark and one letter do not make a contraction yet
            counts += [before + c for c in found]
        # A run of white space at the end of a text is one word.
        for run in _BLANKS.finditer(piece):
            before = counts[run.start() - 1] if run.start() else 0
            counts[run.start() : run.end()] = [before + c for c in self.word(run.group())]
        return counts

    def steps(self, piece: str) -> bytes:
        """How the count changes with each character of a piece."""
        counts = self.piece(piece)
        return array("i", map(operator.sub, counts, [0, *counts])).tobytes()
