import random

import numpy as np
import pytest

from logloom.llm.pieces import LibraryIds, load_tokenizer, share_tokenizer


@pytest.fixture(scope="module")
def tokenizer(spark):
    return load_tokenizer(share_tokenizer(spark).value)


class Counted:
    """Counts the calls of a tokenizer's methods."""

    def __init__(self, tokenizer):
        self.tokenizer, self.calls = tokenizer, 0

    def __getattr__(self, name):
        self.calls += 1
        return getattr(self.tokenizer, name)


def test_any_piece_gets_the_library_ids(tokenizer):
    rng = random.Random(3)
    parts = ["a", "the", "ing", "B", "é", "日", "क", "ि", "1", "23", "²", "٣", "'", "s", "ll", "-", ".", "$", "\n", " ", "\t", "\x00", "\x1c", "<|endoftext|>"]
    pieces = sorted({"".join(rng.choices(parts, k=rng.randint(0, 8))) for _ in range(20_000)})
    found = LibraryIds(tokenizer, most=1000).find(pieces)
    for piece, ids in zip(pieces, found, strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(piece, add_special_tokens=False).ids


def test_new_words_share_their_calls(tokenizer):
    rng = random.Random(4)
    pieces = sorted({f" {''.join(rng.choices('aeinrstß', k=8))}{mark}" for mark in ("", ",", ".\nThe") for _ in range(2000)})
    ids = LibraryIds(tokenizer, most=10_000)
    ids.tokenizer, ids.merger = Counted(ids.tokenizer), Counted(ids.merger)
    ids.find(pieces)
    assert ids.tokenizer.calls + ids.merger.calls < len(pieces) / 500
    assert ids.find(pieces[:10]) == ids.find(pieces)[:10]
